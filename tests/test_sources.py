"""Readers apply declared schemas: a mistyped file fails at the scan instead of being coerced."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from bizlens.sources import materialize, read_table


def test_mistyped_table_fails_loudly(spark, scratch_dir):
    folder = f"{scratch_dir}/{uuid.uuid4().hex}"
    # A made-up ledger whose customer ids arrive as text.
    spark.createDataFrame([("c-1", dt.date(2025, 1, 2), "deposit", 5)],
                          "customer_id string, txn_date date, txn_type string, txn_amount int"
                          ).write.parquet(f"{folder}/customer_transactions.parquet")
    with pytest.raises(Exception):
        read_table(spark, folder, "customer_transactions").collect()


def test_materialize_writes_a_new_table_and_never_overwrites(spark, scratch_dir):
    path = f"{scratch_dir}/{uuid.uuid4().hex}/t"
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    assert materialize(spark, df, "t", path).collect() == df.collect()
    with pytest.raises(Exception):
        materialize(spark, df, "t", path)

