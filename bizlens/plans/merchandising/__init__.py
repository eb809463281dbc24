"""Merchandising: sales by product and hierarchy level, baskets and product combinations.

Sales lines are ``lineitem`` rows priced from ``part``: the transaction is the
order key, the quantity is the line quantity, the price is the part's retail
price (exact decimal) and the discount is a whole percent.  The product
hierarchy is category (part type), segment (brand within a type) and style
(the part itself).

Money is summed in decimals, so totals carry no floating-point noise.
Per-transaction figures are built in two partial-aggregate steps (product
within transaction, then transaction), which avoids Spark's row expansion for
several distinct aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import money, pct
from bizlens.operators import exact_percentiles, top_with_ties, with_share
from bizlens.operators.ranking import with_group_edge
from bizlens.sources import read_table
from bizlens.sources.sinks import pin

REVENUE_QUARTILES = {"p25": 25, "p50": 50, "p75": 75}
COMBINATION_SIZE = 3


def hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product: product_id, price, product_name, category, segment and style names."""
    p = read_table(spark, data_dir, "part")
    return p.select(
        F.col("p_partkey").alias("product_id"), money("p_retailprice").alias("price"),
        F.concat(F.col("p_name"), F.lit(" "), F.col("p_brand"), F.lit(" - "), F.col("p_type"))
        .alias("product_name"),
        F.col("p_type").alias("category_name"), F.col("p_brand").alias("segment_name"),
        F.col("p_name").alias("style_name"))


def sales_lines(spark: SparkSession, data_dir: str, **names: str) -> DataFrame:
    """Priced sales lines: txn_id, product_id, qty, price, discount (whole percent).

    ``names`` adds columns of the product table, by their new names.
    """
    lines = read_table(spark, data_dir, "lineitem").select(
        F.col("l_orderkey").alias("txn_id"), F.col("l_partkey").alias("product_id"),
        F.col("l_quantity").cast("int").alias("qty"),
        F.round(F.col("l_discount") * 100).cast("int").alias("discount"))
    prices = read_table(spark, data_dir, "part").select(
        F.col("p_partkey").alias("product_id"), money("p_retailprice").alias("price"),
        *[F.col(source).alias(name) for name, source in names.items()])
    return lines.join(prices, "product_id")


def _gross() -> Column:
    return F.col("price") * F.col("qty")


def _discount_cents() -> Column:
    """qty * price * discount percent; divide the sum by 100 for the money amount."""
    return F.col("price") * F.col("qty") * F.col("discount")


def _sales_sums() -> list[Column]:
    return [F.sum("qty").cast("bigint").alias("qty"),
            F.sum(_gross()).cast("decimal(24,2)").alias("gross_revenue"),
            (F.sum(_discount_cents()) / 100).cast("decimal(26,4)").alias("discount")]


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, gross revenue and discount per product."""
    return sales_lines(spark, data_dir).groupBy("product_id").agg(*_sales_sums())


def flatten_product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product with category, segment and style names, price and combined name.

    Columns: product_id bigint, price decimal(12,2), product_name string, category_name string,
    segment_name string, style_name string.
    """
    return hierarchy(spark, data_dir)


def product_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: quantity sold, gross revenue before discount and exact total discount.

    Columns: product_id bigint, qty bigint, gross_revenue decimal(24,2), discount decimal(26,4).
    """
    return product_totals(spark, data_dir)


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity sold, gross revenue before discount and exact discount over all products.

    Columns: qty bigint, gross_revenue decimal(24,2), discount decimal(26,4).
    """
    return sales_lines(spark, data_dir).agg(*_sales_sums())


def level_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, revenue and discount per category and per (category, segment).

    Columns: level string, category_name string, segment_name string, qty bigint,
    gross_revenue decimal(24,2), discount decimal(26,4).
    """
    lines = sales_lines(spark, data_dir, category_name="p_type", segment_name="p_brand")
    per_segment = lines.groupBy("category_name", "segment_name").agg(
        F.sum("qty").alias("qty"), F.sum(_gross()).alias("g"), F.sum(_discount_cents()).alias("d"))
    segments = per_segment.select(F.lit("segment").alias("level"), "category_name",
                                  "segment_name", "qty", "g", "d")
    categories = (per_segment.groupBy("category_name")
                  .agg(F.sum("qty").alias("qty"), F.sum("g").alias("g"), F.sum("d").alias("d"))
                  .select(F.lit("category").alias("level"), "category_name",
                          F.lit(None).cast("string").alias("segment_name"), "qty", "g", "d"))
    return segments.unionByName(categories).select(
        "level", "category_name", "segment_name", F.col("qty").cast("bigint").alias("qty"),
        F.col("g").cast("decimal(24,2)").alias("gross_revenue"),
        (F.col("d") / 100).cast("decimal(26,4)").alias("discount"))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction: distinct products, revenue and discount rounded to a whole amount."""
    per_product = (sales_lines(spark, data_dir).groupBy("txn_id", "product_id")
                   .agg(F.sum(_gross()).alias("g"), F.sum(_discount_cents()).alias("d")))
    return per_product.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("g").cast("decimal(24,2)").alias("revenue"),
        F.round(F.sum("d") / 100, 0).alias("discount"))


def basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction count and share and per-transaction means, by membership and overall.

    A transaction is a member transaction when its order's customer key is
    not a multiple of three (an order without a customer is not a member's).
    Rows: member true, member false and member NULL for all transactions.
    Columns: member boolean, txns bigint, txn_pct double, avg_distinct_products double,
    avg_revenue double, avg_discount double.
    """
    orders = read_table(spark, data_dir, "orders").select(
        F.col("o_orderkey").alias("txn_id"),
        F.coalesce(F.col("o_custkey") % 3 != 0, F.lit(False)).alias("member"))
    txns = transactions(spark, data_dir).join(orders, "txn_id", "left").withColumn(
        "member", F.coalesce("member", F.lit(False)))
    stats = txns.rollup("member").agg(
        F.count(F.lit(1)).alias("txns"),
        F.avg("products").cast("double").alias("avg_distinct_products"),
        F.avg(F.col("revenue").cast("double")).alias("avg_revenue"),
        F.avg(F.col("discount").cast("double")).alias("avg_discount"))
    # Three rows: the overall count is the one with member NULL.
    total = F.max(F.when(F.col("member").isNull(), F.col("txns"))).over(Window.partitionBy())
    return stats.select("member", "txns", pct("txns", total).alias("txn_pct"),
                        "avg_distinct_products", "avg_revenue", "avg_discount")


def transaction_revenue_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 25th, 50th and 75th percentile of revenue per transaction.

    Computed with a distributed prefix sum over range-partitioned revenues, so
    no task ever sorts all transactions.
    Columns: p25 decimal(24,2), p50 decimal(24,2), p75 decimal(24,2).
    """
    return exact_percentiles(transactions(spark, data_dir), "revenue", REVENUE_QUARTILES)


def approx_transaction_revenue_quartiles(spark: SparkSession, data_dir: str,
                                         accuracy: int = 10000) -> DataFrame:
    """Approximate revenue quartiles for very large transaction sets, with the exact count.

    Columns: transactions bigint, p25 decimal(24,2), p50 decimal(24,2), p75 decimal(24,2).
    """
    return transactions(spark, data_dir).agg(
        F.count(F.lit(1)).alias("transactions"),
        *[F.percentile_approx("revenue", p / 100, accuracy).cast("decimal(24,2)").alias(n)
          for n, p in REVENUE_QUARTILES.items()])


def top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Products whose gross revenue ranks within the top k (rank with gaps, ties kept).

    Columns: product_id bigint, product_name string, gross_revenue decimal(24,2), rank int.
    """
    top = top_with_ties(product_totals(spark, data_dir), "gross_revenue", k, rank_col="rank")
    names = hierarchy(spark, data_dir).select("product_id", "product_name")
    return top.join(names, "product_id", "left").select("product_id", "product_name",
                                                        "gross_revenue", "rank")


def best_seller_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product(s) with the highest quantity in each category and each segment, ties kept.

    Columns: level string, category_name string, segment_name string, product_id bigint, qty bigint.
    """
    names = hierarchy(spark, data_dir).select("product_id", "category_name", "segment_name")
    qty = product_totals(spark, data_dir).select("product_id", "qty").join(names, "product_id")
    by_cat = (top_with_ties(qty, "qty", 1, partition_by=["category_name"])
              .select(F.lit("category").alias("level"), "category_name",
                      F.lit(None).cast("string").alias("segment_name"), "product_id", "qty"))
    by_seg = (top_with_ties(qty, "qty", 1, partition_by=["category_name", "segment_name"])
              .select(F.lit("segment").alias("level"), "category_name", "segment_name",
                      "product_id", "qty"))
    return by_cat.unionByName(by_seg)


def revenue_share_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue share of each product in its segment, segment in category, category in total.

    Columns: level string, parent string, child string, revenue decimal(24,2), pct double.
    """
    names = hierarchy(spark, data_dir).select("product_id", "category_name", "segment_name")
    # Stored once, as products and their segments' totals both read it.  The totals are joined
    # back, so that a segment with most of the products is not gathered in one task.
    prod = pin(product_totals(spark, data_dir).select("product_id", F.col("gross_revenue").alias("revenue"))
               .join(names, "product_id"), "product_revenue")
    in_segment = with_group_edge(prod, ["category_name", "segment_name"], F.sum("revenue"))
    products = in_segment.withColumn("pct", pct("revenue", "__edge")).select(
        F.lit("product").alias("level"),
        F.concat(F.col("category_name"), F.lit(" / "), F.col("segment_name")).alias("parent"),
        F.col("product_id").cast("string").alias("child"), "revenue", "pct")
    seg = prod.groupBy("category_name", "segment_name").agg(F.sum("revenue").alias("revenue"))
    segments = with_share(seg, "revenue", ["category_name"]).select(
        F.lit("segment").alias("level"), F.col("category_name").alias("parent"),
        F.col("segment_name").alias("child"), "revenue", "pct")
    cat = seg.groupBy("category_name").agg(F.sum("revenue").alias("revenue"))
    categories = with_share(cat, "revenue").select(
        F.lit("category").alias("level"), F.lit(None).cast("string").alias("parent"),
        F.col("category_name").alias("child"), "revenue", "pct")
    return (products.unionByName(segments).unionByName(categories)
            .withColumn("revenue", F.col("revenue").cast("decimal(24,2)")))


def product_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of all transactions that contain each product.

    Columns: product_id bigint, txns bigint, pct double.
    """
    # One row per transaction and product, stored once: both counts are taken from it.
    held = pin(sales_lines(spark, data_dir).groupBy("txn_id", "product_id")
               .agg(F.coalesce(F.max("qty") >= 1, F.lit(False)).alias("sold")), "products_in_transactions")
    per_product = held.groupBy("product_id").agg(
        F.count_if(F.col("sold") & F.col("txn_id").isNotNull()).alias("txns"))
    total = held.agg(F.count_distinct("txn_id").alias("all_txns"))
    return (per_product.crossJoin(F.broadcast(total))
            .select("product_id", "txns", pct("txns", "all_txns").alias("pct")))


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct baskets: ``items`` (the sorted brands of a transaction) and ``weight`` (transactions)."""
    brands = read_table(spark, data_dir, "part").select(
        F.col("p_partkey").alias("product_id"), F.col("p_brand").alias("item"))
    return (read_table(spark, data_dir, "lineitem")
            .select(F.col("l_orderkey").alias("txn_id"), F.col("l_partkey").alias("product_id"))
            .join(brands, "product_id").where(F.col("item").isNotNull())
            .groupBy("txn_id").agg(F.sort_array(F.collect_set("item")).alias("items"))
            .groupBy("items").agg(F.count(F.lit(1)).alias("weight")))


def subsets(sets: DataFrame, items: str, size: int) -> DataFrame:
    """All subsets of ``size`` members of each row's sorted ``items``, as ``subset``.

    The members are chosen one after another, each by an explode of its own, so
    the subsets of a large set are streamed and never held in one row.
    """
    out = sets.withColumn("subset", F.slice(items, 1, 0)).withColumn("__at", F.lit(0))
    for left in range(size, 0, -1):
        last = F.size(items) - left + 1
        out = (out.where(last > F.col("__at"))
               .withColumn("__at", F.explode(F.sequence(F.col("__at") + 1, last)))
               .withColumn("subset", F.concat("subset", F.array(F.element_at(items, F.col("__at"))))))
    return out.drop("__at")


def top_product_combinations(spark: SparkSession, data_dir: str, size: int = COMBINATION_SIZE,
                             exact_size: bool = False) -> DataFrame:
    """The most frequent set of ``size`` distinct brands bought together in one transaction.

    With ``exact_size`` only transactions with no other brand count.

    Transactions with the same brands are collapsed into one weighted row
    first, so subsets are formed once per distinct basket.  Before that, brands
    that cannot reach the best count are pruned: the count of the set of the
    most common brands is an exact lower bound on the best count, and a brand
    found in fewer transactions than that cannot belong to a winning set.  Each
    member of the set has a column of its own.
    Columns: item_1 string, item_2 string, item_3 string, txns bigint.
    """
    enough = F.size("items") == size if exact_size else F.size("items") >= size
    sets = pin(baskets(spark, data_dir).where(enough), "baskets")
    set_items = sets.select("items", "weight", F.explode("items").alias("item"))
    support = set_items.groupBy("item").agg(F.sum("weight").alias("support"))
    seed = (support.orderBy(F.col("support").desc(), F.col("item")).limit(size)
            .agg(F.sort_array(F.collect_list("item")).alias("seed")))
    contains_seed = F.size(F.array_except("seed", "items")) == 0
    bound = (sets.crossJoin(F.broadcast(seed))
             .agg(F.coalesce(F.sum(F.when(contains_seed, F.col("weight"))), F.lit(0))
                  .alias("bound")))
    frequent = (support.crossJoin(F.broadcast(bound)).where(F.col("support") >= F.col("bound"))
                .select("item"))
    kept = (set_items.join(frequent, "item", "left_semi")
            .groupBy("items", "weight").agg(F.sort_array(F.collect_list("item")).alias("kept")))
    counts = (subsets(kept, "kept", size).groupBy("subset")
              .agg(F.sum("weight").cast("bigint").alias("txns")))
    return top_with_ties(counts, "txns", 1).select(
        *[F.element_at("subset", i).alias(f"item_{i}") for i in range(1, size + 1)], "txns")


def frequent_brand_sets(spark: SparkSession, data_dir: str, one_in: int = 1000) -> DataFrame:
    """All sets of brands, of any size, found together in at least one of ``one_in`` transactions.

    Sets grow by one brand at a time, and only frequent ones grow further, as no
    set is more frequent than its parts.  Each distinct basket is one weighted row.
    ``whole_baskets`` counts the transactions with exactly these brands.
    Columns: brands string, size int, txns bigint, whole_baskets bigint, pct double.
    """
    sets = pin(baskets(spark, data_dir), "baskets")
    total = sets.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    # Rare brands are in no frequent set.  The frequent ones are few, at most one_in times the mean basket.
    frequent = (sets.select("weight", F.explode("items").alias("item")).groupBy("item").agg(F.sum("weight").alias("txns"))
                .where(F.col("txns") * one_in >= total).agg(F.collect_list("item").alias("frequent")))
    sets = sets.crossJoin(F.broadcast(frequent)).select(
        F.array_intersect("items", "frequent").alias("items"), F.size("items").alias("brands"), "weight")
    grown = sets.withColumn("subset", F.slice("items", 1, 0)).withColumn("at", F.lit(0))
    levels: list[DataFrame] = []
    while not levels or not levels[-1].isEmpty():
        grown = (grown.where(F.size("items") > F.col("at"))
                 .withColumn("at", F.explode(F.sequence(F.col("at") + 1, F.size("items"))))
                 .withColumn("subset", F.concat("subset", F.array(F.element_at("items", F.col("at"))))))
        whole = F.size("subset") == F.col("brands")
        levels.append(pin(grown.groupBy("subset").agg(
            F.sum("weight").alias("txns"),
            F.coalesce(F.sum(F.when(whole, F.col("weight"))), F.lit(0)).alias("whole_baskets"))
            .where(F.col("txns") * one_in >= total), "frequent_sets"))
        grown = pin(grown.join(levels[-1].select("subset"), "subset", "left_semi"), "frequent_set_baskets")
    return reduce(DataFrame.unionByName, levels).select(
        F.array_join("subset", " , ").alias("brands"), F.size("subset").alias("size"), "txns", "whole_baskets",
        pct("txns", F.lit(total)).alias("pct"))
