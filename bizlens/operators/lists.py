"""Row generators over array columns: one row per zipped position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zip_lists(df: DataFrame, left: str, right: str, left_item: str, right_item: str,
              pos_col: str = "pos") -> DataFrame:
    """Pair two lists position by position, padding the shorter with NULL.

    A row whose longer list has n > 0 items yields n rows; a row with both lists
    empty yields one row with position 1 and both items NULL.  This is a zip,
    never a cross product.
    """
    others = [c for c in df.columns if c not in (left, right)]
    zipped = F.arrays_zip(F.col(left).alias("l"), F.col(right).alias("r"))
    out = df.select(*others, F.posexplode_outer(zipped).alias("__pos", "__pair"))
    return (out.withColumn(pos_col, F.coalesce(F.col("__pos") + 1, F.lit(0) + 1).cast("int"))
            .withColumn(left_item, F.col("__pair.l"))
            .withColumn(right_item, F.col("__pair.r"))
            .drop("__pos", "__pair"))
