"""Shares of a parent total, computed on already aggregated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.functions.numbers import pct


def with_share(df: DataFrame, measure: str, parent: Sequence[str] = (),
               out: str = "pct") -> DataFrame:
    """Add ``out`` = 100 * measure / (sum of measure within ``parent``).

    Meant for aggregated rows (a few per parent).  With no ``parent`` the
    denominator is the grand total, so the input must already be small.
    """
    w = Window.partitionBy(*parent) if parent else Window.partitionBy()
    return df.withColumn(out, pct(F.col(measure), F.sum(measure).over(w)))
