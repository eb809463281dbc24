"""Restaurant loyalty analytics on purchases derived from order-entry tables.

A purchase is one ``lineitem`` row joined to its order (the buyer and the
date) and to its part (the product and its price).  Members are customers
whose key is not a multiple of three and who have at least three distinct
purchase days; they join on their third purchase day.  Bonus products are the
parts of type ``'PROMO'``; they earn double points.

The purchase table is a join of the two largest tables on the order key
(a sort-merge join at scale) followed by a join to parts on the part key;
every job reduces it with partial aggregates before any per-customer window,
so the windows see one row per customer and day, not per line.  Jobs about members
store the purchases once, as ids and a count per customer, day and product; names
and prices join the rows that are left in the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import money
from bizlens.operators import exact_percentiles, keep_max
from bizlens.operators.ranking import with_group_edge
from bizlens.sources import read_table
from bizlens.sources.sinks import pin

BONUS_TYPE = "PROMO"
POINTS_PER_UNIT = 10
PROMO_DAYS = 7
#: Members join on this one of their purchase days.
JOIN_DAY = 3
PROMO_PERIOD = (dt.date(1998, 1, 1), dt.date(1998, 1, 31))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """product_id, product_name, price and bonus of every product."""
    return read_table(spark, data_dir, "part").select(
        F.col("p_partkey").alias("product_id"), F.col("p_name").alias("product_name"), money("p_retailprice").alias("price"),
        F.coalesce(F.col("p_type") == BONUS_TYPE, F.lit(False)).alias("bonus"))


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per purchase: customer_id, order_date, product_id, product_name, price, bonus."""
    lines = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey")
    orders = read_table(spark, data_dir, "orders").select(
        F.col("o_orderkey").alias("l_orderkey"), F.col("o_custkey").alias("customer_id"),
        F.to_date("o_orderdate").alias("order_date"))
    bought = lines.join(orders, "l_orderkey").select("customer_id", "order_date", F.col("l_partkey").alias("product_id"))
    return bought.join(products(spark, data_dir), "product_id").select(
        "customer_id", "order_date", "product_id", "product_name", "price", "bonus")


def daily_items(spark: SparkSession, data_dir: str, members_only: bool = True) -> DataFrame:
    """The purchases of known products, stored once: ``n`` per ``customer_id``, ``order_date`` and ``product_id``.

    ``members_only`` leaves out customers who can never be members.
    """
    orders = read_table(spark, data_dir, "orders")
    if members_only:
        orders = orders.where(may_join("o_custkey") & F.col("o_orderdate").isNotNull())
    orders = orders.select("o_orderkey", F.col("o_custkey").alias("customer_id"), F.to_date("o_orderdate").alias("order_date"))
    lines = read_table(spark, data_dir, "lineitem").select(F.col("l_orderkey").alias("o_orderkey"), F.col("l_partkey").alias("product_id"))
    known = products(spark, data_dir).select("product_id")
    return pin(lines.join(orders, "o_orderkey").join(known, "product_id", "left_semi")
               .groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("n")), "daily_items")


def may_join(customer: str) -> Column:
    return F.col(customer) % 3 != 0


def member_days(spark: SparkSession, data_dir: str, bought: DataFrame) -> DataFrame:
    """Every purchase day of every member, numbered from 1 as ``nth``, with the ``join_date``.

    Members are the eligible customers with three purchase days or more; they join on
    the third.  Purchases without a date do not count as purchase days.
    """
    eligible = (read_table(spark, data_dir, "customer").select(F.col("c_custkey").alias("customer_id"))
                .where(may_join("customer_id")))
    days = bought.where(F.col("order_date").isNotNull()).select("customer_id", "order_date").distinct()
    of_customer = Window.partitionBy("customer_id")
    return (days.join(eligible, "customer_id", "left_semi")
            .withColumn("nth", F.row_number().over(of_customer.orderBy("order_date")))
            .withColumn("join_date", F.max(F.when(F.col("nth") == JOIN_DAY, F.col("order_date"))).over(of_customer))
            .where(F.col("join_date").isNotNull()))


def customer_spend_and_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend and distinct purchase days per customer.

    Columns: customer_id bigint, spend decimal(22,2), visit_days bigint.
    """
    return (purchases(spark, data_dir).groupBy("customer_id")
            .agg(F.sum("price").alias("spend"),
                 F.count_distinct("order_date").alias("visit_days")))


def first_day_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products each customer bought on their first purchase day.

    Columns: customer_id bigint, first_day date, product_id bigint, product_name string.
    """
    day_items = pin(purchases(spark, data_dir)
                    .select("customer_id", "order_date", "product_id", "product_name").distinct(),
                    "day_items")
    return (with_group_edge(day_items, ["customer_id"], F.min("order_date"))
            .where(F.col("order_date") == F.col("__edge"))
            .select("customer_id", F.col("__edge").alias("first_day"), "product_id",
                    "product_name"))


def most_purchased_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most purchased product(s) and the purchase count, ties kept.

    Columns: product_id bigint, product_name string, purchases bigint.
    """
    counts = (purchases(spark, data_dir).groupBy("product_id", "product_name")
              .agg(F.count(F.lit(1)).alias("purchases")))
    return keep_max(counts, "purchases")


def favourite_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most frequently bought products, ties kept.

    Columns: customer_id bigint, product_id bigint, product_name string, purchases bigint.
    """
    counts = (purchases(spark, data_dir).groupBy("customer_id", "product_id", "product_name")
              .agg(F.count(F.lit(1)).alias("purchases")))
    return keep_max(counts, "purchases", ["customer_id"])


def _member_purchases(spark: SparkSession, data_dir: str, which: Column) -> DataFrame:
    """The daily items of members on the days that ``which`` picks, with names and prices."""
    bought = daily_items(spark, data_dir)
    days = member_days(spark, data_dir, bought).where(which)
    return bought.join(days, ["customer_id", "order_date"]).join(products(spark, data_dir), "product_id")


def _items_on_day(spark: SparkSession, data_dir: str, nth: int) -> DataFrame:
    return _member_purchases(spark, data_dir, F.col("nth") == nth).select(
        "customer_id", "join_date", "order_date", "product_id", "product_name").distinct()


def first_items_after_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products each member bought on their first purchase day on or after joining.

    Columns: customer_id bigint, join_date date, order_date date, product_id bigint,
    product_name string.
    """
    return _items_on_day(spark, data_dir, JOIN_DAY)


def last_items_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products each member bought on their last purchase day before joining.

    Columns: customer_id bigint, join_date date, order_date date, product_id bigint,
    product_name string.
    """
    return _items_on_day(spark, data_dir, JOIN_DAY - 1)


def spend_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and spend of each member before joining.

    Columns: customer_id bigint, items bigint, spend decimal(22,2).
    """
    return (_member_purchases(spark, data_dir, F.col("nth") < JOIN_DAY)
            .groupBy("customer_id")
            .agg(F.sum("n").alias("items"),
                 F.sum(F.col("price") * F.col("n")).cast("decimal(22,2)").alias("spend")))


def _points(doubled: Column) -> Column:
    factor = F.when(doubled, F.lit(2 * POINTS_PER_UNIT)).otherwise(F.lit(POINTS_PER_UNIT))
    return (F.col("price") * factor).cast("decimal(24,2)")


def loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per customer: ten per unit of price, twenty for bonus products.

    Columns: customer_id bigint, points decimal(24,2).
    """
    return (purchases(spark, data_dir).groupBy("customer_id")
            .agg(F.sum(_points(F.col("bonus"))).cast("decimal(24,2)").alias("points")))


def promo_points(spark: SparkSession, data_dir: str,
                 period: tuple[dt.date, dt.date] = PROMO_PERIOD) -> DataFrame:
    """Members' points in a period where every purchase doubles in the first week after joining.

    The first-week doubling and the bonus-product doubling do not stack.
    Columns: customer_id bigint, points decimal(24,2).
    """
    mp = _member_purchases(spark, data_dir, F.col("order_date").between(F.lit(period[0]), F.lit(period[1])))
    days = F.datediff("order_date", "join_date")
    doubled = days.between(0, PROMO_DAYS - 1) | F.col("bonus")
    return (mp.groupBy("customer_id")
            .agg(F.sum(_points(doubled) * F.col("n")).cast("decimal(24,2)").alias("points")))


def member_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with a member flag and, for member purchases, the rank of its day.

    Columns: customer_id bigint, order_date date, product_id bigint, product_name string,
    price decimal(12,2), member string, ranking int.
    """
    bought = daily_items(spark, data_dir, members_only=False)
    ranked = member_days(spark, data_dir, bought).where(F.col("nth") >= JOIN_DAY).select(
        "customer_id", "order_date", (F.col("nth") - JOIN_DAY + 1).cast("int").alias("ranking"))
    return (bought.join(ranked, ["customer_id", "order_date"], "left").join(products(spark, data_dir), "product_id")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("n"))))
            .select("customer_id", "order_date", "product_id", "product_name", "price",
                    F.when(F.col("ranking").isNotNull(), "Y").otherwise("N").alias("member"), "ranking"))


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on how recently, how often and how much they bought.

    A score is 1 plus the whole fifths of all customers that do strictly worse:
    one point for each of the 20th to 80th percentiles that the value exceeds, so
    no task ranks all customers.  Purchases without a customer or date drop out.
    Columns: customer_id bigint, last_day date, recency_days int, visit_days bigint,
    spend decimal(22,2), recency_score int, frequency_score int, monetary_score int.
    """
    bought = purchases(spark, data_dir).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    customers = pin(
        bought.groupBy("customer_id", "order_date").agg(F.sum(F.coalesce("price", F.lit(0))).alias("spent"))
        .groupBy("customer_id").agg(F.max("order_date").alias("last_day"), F.count(F.lit(1)).alias("visit_days"),
                                    F.sum("spent").cast("decimal(22,2)").alias("spend")), "customer_purchases")
    scored = customers.crossJoin(F.broadcast(customers.agg(F.max("last_day").alias("latest"))))
    measures = {"recency_score": "last_day", "frequency_score": "visit_days", "monetary_score": "spend"}
    for score, value in measures.items():
        fifths = {f"{score}_{p}": p for p in (20, 40, 60, 80)}
        scored = scored.crossJoin(F.broadcast(exact_percentiles(customers, value, fifths))).withColumn(
            score, sum(((F.col(value) > F.col(name)).cast("int") for name in fifths), F.lit(1)))
    return scored.select("customer_id", "last_day", F.datediff("latest", "last_day").alias("recency_days"),
                         "visit_days", "spend", *measures)
