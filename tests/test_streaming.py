"""Streaming jobs over several micro-batches, with late rows, repeats, a restart and a replay.

The source rows are the small test tables split into files by a key, so that
later files hold earlier dates (late arrivals); a last file repeats rows that
were already sent.  The stream runs over the first files, stops, and is
restarted on the same checkpoint after more files arrive.  The final tables
must equal the batch jobs over all rows.
"""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.plans import banking, delivery, subscriptions
from bizlens.sources import read_table
from bizlens.streaming import jobs
from bizlens.streaming.batches import BatchTable
from helpers import assert_same_rows, spark_rows


def _split_into_files(df: DataFrame, folder: str, order_col: str, parts: int = 3) -> list[str]:
    """Write ``df`` as ``parts`` files, latest ``order_col`` values first, plus one file of repeats."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(F.col(order_col).desc())))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i}"
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    path = f"{folder}/part{parts + 1}"
    df.sample(fraction=0.2, seed=7).coalesce(1).write.parquet(path)
    paths.append(path)
    return paths


def _stage(paths: list[str], source: str) -> None:
    """Copy the prepared part folders' files into the watched source folder, one file each."""
    import glob
    import os
    import shutil
    os.makedirs(source, exist_ok=True)
    for p in paths:
        for f in glob.glob(f"{p}/*.parquet"):
            shutil.copy(f, f"{source}/{uuid.uuid4().hex}.parquet")


@pytest.fixture()
def small(data_root):
    return f"{data_root}/sf0.001"


def _two_runs(run, paths, source, location):
    _stage(paths[:2], source)
    run(source, location)
    _stage(paths[2:], source)
    return run(source, location)


def test_closing_balance_stream(spark, small, scratch_dir):
    base = f"{scratch_dir}/{uuid.uuid4().hex}"
    rows = read_table(spark, small, "customer_transactions")
    paths = _split_into_files(rows, f"{base}/prep", "txn_date")
    got = _two_runs(lambda s, loc: jobs.run_closing_balance_stream(spark, s, loc, 1),
                    paths, f"{base}/src", f"{base}/out")
    # The batch job over every file sent (repeats are separate transactions here).
    every = spark.read.schema(rows.schema).parquet(*paths)
    flows = (every.withColumn("txn_type", banking.normalized_type())
             .select("customer_id", F.trunc("txn_date", "month").alias("month_start"),
                     banking.signed_amount().alias("signed"))
             .where(F.col("signed").isNotNull())
             .groupBy("customer_id", "month_start").agg(F.sum("signed").alias("net_flow")))
    want = banking.closing_balances(flows).select("customer_id", "month_start", "net_flow",
                                                  "closing_balance")
    assert_same_rows(spark_rows(got), spark_rows(want), "closing balances")


def test_current_plan_stream(spark, small, scratch_dir):
    base = f"{scratch_dir}/{uuid.uuid4().hex}"
    paths = _split_into_files(read_table(spark, small, "subscriptions"), f"{base}/prep",
                              "start_date")
    got = _two_runs(lambda s, loc: jobs.run_current_plan_upsert(spark, s, loc, 1),
                    paths, f"{base}/src", f"{base}/out")
    hist = subscriptions.plan_history(spark, small)
    w = Window.partitionBy("customer_id").orderBy(F.col("step").desc())
    want = (hist.withColumn("r", F.row_number().over(w)).where("r = 1")
            .select("customer_id", "plan_id", "plan_name", F.col("start_date").alias("since")))
    assert_same_rows(spark_rows(got), spark_rows(want), "current plan")


def test_order_lines_stream(spark, small, scratch_dir):
    base = f"{scratch_dir}/{uuid.uuid4().hex}"
    rows = read_table(spark, small, "customer_orders")
    paths = _split_into_files(rows, f"{base}/prep", "order_time")
    got = _two_runs(lambda s, loc: jobs.run_incremental_order_lines(spark, s, loc, 1),
                    paths, f"{base}/src", f"{base}/out")
    every = spark.read.schema(rows.schema).parquet(*paths)
    want = delivery.number_lines(delivery.parse_lines(every))
    assert_same_rows(spark_rows(got), spark_rows(want), "order lines")


def test_replayed_batch_counts_once(spark, small, scratch_dir):
    """A batch handed over twice (as after a failure) leaves the table unchanged."""
    base = f"{scratch_dir}/{uuid.uuid4().hex}"
    rows = read_table(spark, small, "customer_transactions")
    first, second = rows.randomSplit([0.5, 0.5], seed=3)
    table = BatchTable(spark, f"{base}/table", jobs.BALANCE_SCHEMA, bucket_by="customer_id")
    handle = jobs.closing_balance_handler(table)
    handle(first, 0)
    handle(second, 1)
    once = spark_rows(table.current(["customer_id", "month_start"]))
    handle(second, 1)
    assert_same_rows(spark_rows(table.current(["customer_id", "month_start"])), once, "replay")
    assert_same_rows(once, spark_rows(banking.monthly_closing_balance(spark, small)), "total")


def test_compacted_table_reads_the_same_and_takes_new_batches(spark, small, scratch_dir):
    base = f"{scratch_dir}/{uuid.uuid4().hex}"
    rows = read_table(spark, small, "customer_transactions")
    first, second = rows.randomSplit([0.5, 0.5], seed=9)
    keys = ["customer_id", "month_start"]
    table = BatchTable(spark, f"{base}/table", jobs.BALANCE_SCHEMA, bucket_by="customer_id")
    jobs.closing_balance_handler(table)(first, 0)
    compacted = table.compact(keys, f"{base}/compacted")
    assert_same_rows(spark_rows(compacted.current(keys)), spark_rows(table.current(keys)),
                     "compacted")
    jobs.closing_balance_handler(compacted)(second, 1)
    assert_same_rows(spark_rows(compacted.current(keys)),
                     spark_rows(banking.monthly_closing_balance(spark, small)), "after compaction")


@pytest.mark.parametrize("keys", [["id"], None])
def test_reads_open_few_batches_however_many_are_stored(spark, scratch_dir, keys):
    schema = jobs.T.StructType([jobs.T.StructField("id", jobs.T.LongType()), jobs.T.StructField("value", jobs.T.LongType())])
    table = BatchTable(spark, f"{scratch_dir}/{uuid.uuid4().hex}", schema)
    want = {}
    for batch in [*range(17), 16, *range(17, 26)]:  # one batch is handed over twice, after a merge
        table.merge(batch, keys)
        before = table.rows(before=batch).count()
        assert keys or before == 2 * batch
        rows = [(batch % 5, batch), (100 + batch, batch)]
        table.append(spark.createDataFrame(rows, schema).coalesce(1), batch)
        want |= dict(rows)
    assert len(BatchTable.blocks(50)) <= 10
    blocks = {name.split("/attempt=")[0] for name in table.rows().inputFiles()}
    assert len(blocks) == 5  # three of eight batches each, and two single ones
    if keys:
        assert {r.id: r.value for r in table.current(keys).collect()} == want
    else:
        assert sorted(r.value for r in table.rows().collect()) == sorted([*range(26)] * 2)
