"""Exact discrete percentiles.

The exact percentile ``p`` of a group is the smallest value whose cumulative
share of the group's rows, sorted ascending with repeats counted, is at least
``p``.  It is computed from per-value counts: the input first shrinks to one
row per distinct value (a partial aggregate before the shuffle), then a
running count finds the crossing value.  Shares are compared in exact integer
arithmetic (``100 * running >= percent * total``).

For a single global group the running count is a distributed prefix sum: the
distinct values are range-partitioned (and stored in the cluster's
checkpoint folder so the assignment is fixed), each range is summed, the few
range totals are offset with a small window, and each range accumulates on
its own.  No step gathers the whole table into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.sources.sinks import pin

_UNBOUNDED = Window.unboundedPreceding


def _pick(counted: DataFrame, keys: list[str], value: str, percents: Mapping[str, int]
          ) -> DataFrame:
    """From rows (keys, value, __n, __cum, __total) pick each percentile's crossing value."""
    aggs = []
    for name, percent in percents.items():
        reached = F.col("__cum") * 100 >= F.lit(percent) * F.col("__total")
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    if keys:
        return counted.groupBy(*keys).agg(*aggs)
    return counted.agg(*aggs)


def exact_percentiles(df: DataFrame, value: str, percents: Mapping[str, int],
                      group_by: Sequence[str] = (), range_partitions: int | None = None
                      ) -> DataFrame:
    """One row per group with one column per entry of ``percents`` (name -> whole percent).

    NULL values are ignored.  Groups are given by ``group_by``; with no groups
    the result is a single row computed with a distributed prefix sum over
    ``range_partitions`` value ranges (by default, the session's shuffle
    partition count).
    """
    keys = list(group_by)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n")))
    return percentiles_from_counts(counts, value, "__n", percents, keys, range_partitions)


def percentiles_from_counts(counts: DataFrame, value: str, n_col: str,
                            percents: Mapping[str, int], group_by: Sequence[str] = (),
                            range_partitions: int | None = None) -> DataFrame:
    """Exact percentiles from rows of (group..., value, count); see :func:`exact_percentiles`.

    Each (group, value) pair must appear once.  Group keys may be NULL; NULL is
    a group of its own.
    """
    keys = list(group_by)
    counts = counts.withColumnRenamed(n_col, "__n") if n_col != "__n" else counts
    if keys:
        w_run = Window.partitionBy(*keys).orderBy(value).rowsBetween(_UNBOUNDED, 0)
        counted = (counts
                   .withColumn("__cum", F.sum("__n").over(w_run))
                   .withColumn("__total", F.sum("__n").over(Window.partitionBy(*keys))))
        return _pick(counted, keys, value, percents)

    # Range bounds come from a sample, so two evaluations could disagree on the
    # range of a value; storing the assignment fixes it once, for both uses
    # below and for any recomputation after a lost executor.
    if range_partitions is None:
        range_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = pin(counts.repartitionByRange(range_partitions, value)
                 .withColumn("__range", F.spark_partition_id()), "percentile_ranges")
    totals = ranged.groupBy("__range").agg(F.sum("__n").alias("__range_n"))
    # One row per value range: at most ``range_partitions`` rows, safe in one task.
    w_ranges = Window.orderBy("__range").rowsBetween(_UNBOUNDED, 0)
    offsets = (totals
               .withColumn("__offset", F.sum("__range_n").over(w_ranges) - F.col("__range_n"))
               .withColumn("__total", F.sum("__range_n").over(Window.partitionBy())))
    w_in_range = Window.partitionBy("__range").orderBy(value).rowsBetween(_UNBOUNDED, 0)
    counted = (ranged.join(F.broadcast(offsets.select("__range", "__offset", "__total")),
                           "__range")
               .withColumn("__cum", F.col("__offset") + F.sum("__n").over(w_in_range)))
    return _pick(counted, [], value, percents)
