"""Point-in-interval matching without a nested-loop join.

Spark has no range join; a plain ``BETWEEN`` condition becomes a nested loop.
Instead each interval is laid out over time bins of its own size: an interval of
2^k up to 2^(k+1) - 1 days takes bins of 2^k days, of which it touches at most
three, however long it is.  Points look up the one bin of each size that holds
them, an equality key, and take the best of the intervals found there.  No point
is duplicated or moved: the lookups are one join for each size that occurs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.operators.sizing import checked_broadcast


def _latest_first(a: Column, b: Column) -> Column:
    return (F.when(a["s"] > b["s"], -1).when(a["s"] < b["s"], 1)
            .when(a["rank"] < b["rank"], -1).when(a["rank"] > b["rank"], 1).otherwise(0))


def _day(time: str) -> Column:
    return F.unix_date(F.to_date(time))


def interval_bins(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """One row for each bin that an interval touches, with the bins' size as a power of two.

    Adds ``level`` and ``bin``; intervals that end before they start have no bins.
    """
    days = _day(end) - _day(start) + 1
    return (intervals.where(F.col(start) <= F.col(end))
            .withColumn("level", F.length(F.bin(days)) - 1)
            .withColumn("bin", F.explode(F.sequence(*[F.call_function("shiftright", _day(c), F.col("level")) for c in (start, end)]))))


def match_latest_interval(points: DataFrame, intervals: DataFrame, point_ts: str,
                          start: str, end: str, carry: Sequence[str]) -> DataFrame:
    """Left-join each point to the interval with ``start <= point_ts <= end`` and the latest start.

    ``carry`` names the interval columns to bring along (NULL when no interval
    matches).  Ties on the start are broken by the carried columns, NULL last,
    so the result is repeatable.  The sizes that occur, one for each power of two
    days at most, are read when the join is built.
    """
    # NULL sorts first within a struct, so a flag before each value puts it last.
    rank = F.struct(*[x for i, c in enumerate(carry)
                      for x in (F.col(c).isNull().alias(f"missing_{i}"), F.col(c).alias(f"value_{i}"))])
    bins = (interval_bins(intervals.select(F.col(start).alias("s"), F.col(end).alias("e"), rank.alias("rank")), "s", "e")
            .groupBy("level", "bin").agg(F.array_sort(F.collect_list(F.struct("s", "e", "rank")), _latest_first).alias("held")))
    levels = sorted(r.level for r in bins.select("level").distinct().collect())
    found, best = points, []
    for level in levels:
        of_level = bins.where(F.col("level") == level).select(F.col("bin").alias(f"__bin_{level}"), F.col("held").alias(f"__held_{level}"))
        found = (found.withColumn(f"__bin_{level}", F.shiftright(_day(point_ts), level))
                 .join(checked_broadcast(of_level), f"__bin_{level}", "left"))
        best.append(F.get(F.filter(f"__held_{level}", lambda i: (i["s"] <= F.col(point_ts)) & (F.col(point_ts) <= i["e"])), F.lit(0)))
    if not levels:
        kinds = {c: intervals.schema[c].dataType for c in carry}
        return points.select("*", *[F.lit(None).cast(kinds[c]).alias(c) for c in carry])
    latest = F.get(F.array_sort(F.array_compact(F.array(*best)), _latest_first), F.lit(0))
    found = found.withColumn("__found", latest["rank"])
    return found.select(*points.columns, *[F.col("__found")[f"value_{i}"].alias(c) for i, c in enumerate(carry)])
