"""Top-k with ties kept, per group or over a whole table.

Per-group ranking uses a window partitioned by the group, which Spark turns
into a group-limited sort after the shuffle.  A global top-k never uses an
unpartitioned window over the input: the k-th value is found with a
distributed top-k (``orderBy().limit()``, executed as a per-partition heap and
one small merge), and the input is filtered against it through a one-row
broadcast.  Only the small result, k rows plus ties, is ever ranked in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.sources.sinks import pin


def _order(value: str, ascending: bool) -> Column:
    return F.col(value).asc_nulls_last() if ascending else F.col(value).desc_nulls_last()


def top_with_ties(df: DataFrame, value: str, k: int = 1, partition_by: Sequence[str] = (),
                  dense: bool = False, ascending: bool = False,
                  rank_col: str | None = None, pin_input: bool = True) -> DataFrame:
    """Rows whose ``value`` ranks within the best ``k``; tied rows are all kept.

    ``dense=False`` ranks with gaps (SQL ``RANK``), ``dense=True`` without
    (``DENSE_RANK``).  Rows with a NULL ``value`` never qualify.  When
    ``rank_col`` is given the rank is added as an int column.

    Without groups the input is read twice (for the k-th value and for the
    filter); ``pin_input`` stores it first (in the cluster's checkpoint folder)
    so that its upstream plan runs once.  Pass ``pin_input=False`` when the
    input is already stored.
    """
    partition_by = list(partition_by)
    rank_fn = F.dense_rank if dense else F.rank
    nonnull = df.where(F.col(value).isNotNull())
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(_order(value, ascending))
        ranked = nonnull.withColumn("__rank", rank_fn().over(w)).where(F.col("__rank") <= k)
        if rank_col:
            return ranked.withColumnRenamed("__rank", rank_col).withColumn(
                rank_col, F.col(rank_col).cast("int"))
        return ranked.drop("__rank")

    if pin_input:
        nonnull = pin(nonnull, "top_k_input")
    values = nonnull.select(value)
    if dense:
        values = values.distinct()
    edge = F.max(value) if ascending else F.min(value)
    kth = values.orderBy(_order(value, ascending)).limit(k).agg(edge.alias("__kth"))
    cmp = (F.col(value) <= F.col("__kth")) if ascending else (F.col(value) >= F.col("__kth"))
    kept = nonnull.crossJoin(F.broadcast(kth)).where(cmp).drop("__kth")
    if rank_col:
        # The filtered result holds k rows plus ties, so one task can rank it.
        w = Window.orderBy(_order(value, ascending))
        kept = kept.withColumn(rank_col, rank_fn().over(w).cast("int"))
    return kept


def keep_max(df: DataFrame, value: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rows holding the largest ``value`` (per group when ``partition_by`` is given).

    Per group, the maximum comes from a partial aggregate and is joined back on
    the group keys (NULL keys match each other), so a group holding a large
    share of the rows is split by adaptive skew-join handling instead of being
    sorted in one task.
    """
    keys = list(partition_by)
    if not keys:
        return top_with_ties(df, value, k=1)
    return with_group_edge(df, keys, F.max(value)).where(F.col(value) == F.col("__edge")).drop(
        "__edge")


def with_group_edge(df: DataFrame, keys: Sequence[str], agg: Column) -> DataFrame:
    """Add ``__edge``: the aggregate ``agg`` of each group of ``keys``, joined back null-safely."""
    keys = list(keys)
    edges = df.groupBy(*keys).agg(agg.alias("__edge"))
    renamed = edges.select(*[F.col(k).alias(f"__k_{k}") for k in keys], "__edge")
    cond = [df[k].eqNullSafe(renamed[f"__k_{k}"]) for k in keys]
    return df.join(renamed, cond).drop(*[f"__k_{k}" for k in keys])
