"""Declared schemas of the raw tables and readers that apply them.

Raw tables are read under a declared schema, never by inference, so that a
file with an unexpected type fails loudly at the scan instead of silently
changing a job's arithmetic.  Only the columns a job selects are read: Spark
prunes the rest at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
DATE, TS = T.DateType(), T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    # Web shop clickstream.
    "web_events": _schema(("visit_id", S), ("cookie_id", S), ("page_id", I), ("event_type", I),
                          ("sequence_number", I), ("event_time", TS)),
    "web_users": _schema(("user_id", L), ("cookie_id", S), ("start_date", TS)),
    "page_hierarchy": _schema(("page_id", I), ("page_name", S), ("product_category", S),
                              ("product_id", I)),
    "campaign_identifier": _schema(("campaign_id", I), ("products", S), ("campaign_name", S),
                                   ("start_date", TS), ("end_date", TS)),
    # Food delivery.
    "customer_orders": _schema(("order_id", L), ("customer_id", L), ("pizza_id", I),
                               ("exclusions", S), ("extras", S), ("order_time", TS)),
    "runner_orders": _schema(("order_id", L), ("runner_id", L), ("pickup_time", S),
                             ("distance", S), ("duration", S), ("cancellation", S)),
    "runners": _schema(("runner_id", L), ("registration_date", DATE)),
    "ratings": _schema(("order_id", L), ("rating", I)),
    "pizza_recipes": _schema(("pizza_id", L), ("pizza_name", S), ("topping_id", L)),
    "pizza_toppings": _schema(("topping_id", L), ("topping_name", S)),
    # Subscriptions.
    "subscriptions": _schema(("customer_id", L), ("plan_id", I), ("start_date", DATE)),
    # Banking.
    "customer_nodes": _schema(("customer_id", L), ("region_id", I), ("node_id", I),
                              ("start_date", DATE), ("end_date", DATE)),
    "customer_transactions": _schema(("customer_id", L), ("txn_date", DATE), ("txn_type", S),
                                     ("txn_amount", I)),
    # Weekly retail sales.
    "weekly_sales": _schema(("week_date", S), ("region", S), ("platform", S), ("segment", S),
                            ("customer_type", S), ("transactions", I), ("sales", L)),
    # Interest segments.
    "interest_map": _schema(("id", L), ("interest_name", S), ("interest_summary", S),
                            ("created_at", TS), ("last_modified", TS)),
    "interest_metrics": _schema(("_month", I), ("_year", I), ("month_year", S),
                                ("interest_id", L), ("composition", D), ("index_value", D),
                                ("ranking", I), ("percentile_ranking", D)),
    # Order-entry tables that stand in for restaurant sales and merchandise baskets.
    "customer": _schema(("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", D),
                        ("c_mktsegment", S)),
    "part": _schema(("p_partkey", L), ("p_name", S), ("p_brand", S), ("p_type", S),
                    ("p_size", I), ("p_retailprice", D)),
    "orders": _schema(("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S),
                      ("o_totalprice", D), ("o_orderdate", TS), ("o_orderpriority", S)),
    "lineitem": _schema(("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L),
                        ("l_linenumber", I), ("l_quantity", D), ("l_extendedprice", D),
                        ("l_discount", D), ("l_tax", D), ("l_returnflag", S),
                        ("l_linestatus", S), ("l_shipdate", TS)),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet file or folder each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


#: New files that one micro-batch takes; a backlog of more is worked off in several batches.
FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Read raw table ``name`` as a stream of appended Parquet files under ``path``."""
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", str(max_files_per_trigger))
            .parquet(path))
