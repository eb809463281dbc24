"""Checks of the links between raw tables, to run before other jobs join them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.sources import read_table

# Each column that names rows of another table, and the column it refers to.
LINKS = [
    ("web_events.cookie_id", "web_users.cookie_id"),
    ("web_events.page_id", "page_hierarchy.page_id"),
    ("customer_orders.order_id", "runner_orders.order_id"),
    ("runner_orders.order_id", "customer_orders.order_id"),
    ("runner_orders.runner_id", "runners.runner_id"),
    ("ratings.order_id", "runner_orders.order_id"),
    ("customer_orders.pizza_id", "pizza_recipes.pizza_id"),
    ("pizza_recipes.topping_id", "pizza_toppings.topping_id"),
    ("customer_transactions.customer_id", "customer_nodes.customer_id"),
    ("interest_metrics.interest_id", "interest_map.id"),
]


def _audit(spark: SparkSession, data_dir: str, child: str, parent: str) -> DataFrame:
    def keys(column: str) -> DataFrame:
        table, name = column.split(".")
        return read_table(spark, data_dir, table).select(F.col(name).alias("key"))

    # Rows are counted per key first, so a frequent key joins as a single row.
    counts = keys(child).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    known = keys(parent).distinct().withColumn("known", F.lit(True))
    missing, orphan = F.col("key").isNull(), F.col("key").isNotNull() & F.col("known").isNull()

    def rows(of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col("n"))), F.lit(0))

    return counts.join(known, "key", "left").agg(
        rows(F.lit(True)).alias("child_rows"), rows(missing).alias("null_rows"),
        rows(orphan).alias("orphan_rows"), F.count_if(orphan).alias("orphan_keys"),
    ).select(F.lit(child).alias("child"), F.lit(parent).alias("parent"),
             "child_rows", "null_rows", "orphan_rows", "orphan_keys")


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per link between two tables: rows without a key, and rows and keys without a match.

    Every link has a row, also when nothing is wrong; repeated rows all count.
    Columns: child string, parent string, child_rows bigint, null_rows bigint,
    orphan_rows bigint, orphan_keys bigint.
    """
    return reduce(DataFrame.unionByName, [_audit(spark, data_dir, *link) for link in LINKS])
