"""Invariants that hold whatever the data: shares, funnel laws, balances, partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bizlens.plans import banking, interests, merchandising, retail
from helpers import assert_same_rows, spark_rows


@pytest.fixture(params=["sf0.001", "odd"])
def data(request, data_root):
    return f"{data_root}/{request.param}"


def test_shares_sum_to_100(spark, data):
    for df, keys in [(retail.platform_share_by_month(spark, data), ["calendar_year", "month_number"]),
                     (retail.demographic_share_by_year(spark, data), ["calendar_year"]),
                     (retail.retail_sales_by_age_demographic(spark, data), [])]:
        sums = (df.groupBy(*keys) if keys else df.groupBy()).agg(F.sum("pct").alias("s")).collect()
        assert all(r.s is None or abs(r.s - 100.0) < 1e-6 for r in sums)
    # A NULL category or segment name gives a NULL parent label shared by
    # several groups, so the law is checked for named parents.
    shares = merchandising.revenue_share_hierarchy(spark, data).where(
        F.col("parent").isNotNull() | (F.col("level") == "category"))
    for r in shares.groupBy("level", "parent").agg(F.sum("pct").alias("s")).collect():
        assert r.s is None or abs(r.s - 100.0) < 1e-6


def test_last_balance_is_total_net_flow(spark, data):
    balances = banking.monthly_closing_balance(spark, data)
    last = balances.groupBy("customer_id").agg(
        F.max_by("closing_balance", "month_start").alias("last"),
        F.sum("net_flow").alias("total"))
    assert last.where(F.col("last") != F.col("total")).count() == 0


def test_kept_plus_removed_is_the_input(spark, data):
    report = interests.drop_sparse_interests(spark, data).agg(
        F.sum(F.col("rows_kept") + F.col("rows_removed")).alias("n")).first().n
    dated = interests.panel_rows(spark, data).where(F.col("month_date").isNotNull()).count()
    assert report == dated


def test_results_do_not_depend_on_partitioning(spark, data_root):
    data = f"{data_root}/sf0.001"
    default = spark_rows(banking.monthly_closing_balance(spark, data))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        again = spark_rows(banking.monthly_closing_balance(spark, data))
        quartiles = spark_rows(merchandising.transaction_revenue_quartiles(spark, data))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(again, default, "balances")
    assert_same_rows(quartiles, spark_rows(merchandising.transaction_revenue_quartiles(spark, data)),
                     "quartiles")
