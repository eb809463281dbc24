"""Per-batch tables for exactly-once upserts from ``foreachBatch``.

Structured Streaming may hand a micro-batch to ``foreachBatch`` again after a
restart.  A :class:`BatchTable` makes that harmless: batch ``b`` writes its
rows under ``tier=0/batch=b/attempt=<new id>``; readers use, for every batch, only
its latest attempt, and everything a batch computes is derived from batches
before it.  A replayed batch therefore recomputes exactly the same rows, and
no file is ever overwritten or deleted.

Stored batches are merged in tiers of growing size.  Whenever FAN_IN blocks of a tier
are full, the next batch first writes them as one block of the tier above, so block
``n`` of tier ``t`` always holds the FAN_IN^t batches from ``n * FAN_IN^t`` on.  Which
blocks hold the batches before a given one follows from its number alone: fewer than
FAN_IN of each tier.  A batch is handed over only after all before it are done, so a
merge reads finished batches; if it fails, the replayed batch merges again.

Used as an upsert target, the current table holds, for each key, the rows
written by the latest batch that touched that key (merge on read: one
window over the key when the table is read).  Used as an input log, it holds
every batch's input rows once.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIER, BATCH, ATTEMPT, BUCKET = "tier", "batch", "attempt", "bucket"
#: Blocks of one tier that are merged into one of the next.
FAN_IN = 8
#: The batch number of a snapshot, which comes before all batches.
SNAPSHOT = -1


class BatchTable:
    """A table written one micro-batch at a time under ``root``.

    ``bucket_by`` names a column whose hash spreads rows over ``buckets``
    sub-folders, so a lookup of a few keys reads only their buckets (dynamic
    partition pruning on the bucket column).  ``partition_by`` names data
    columns (such as an event date) that become folders as well, so lookups
    that join on them read only the matching folders.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 bucket_by: str | None = None, buckets: int = 64,
                 partition_by: list[str] | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.bucket_by, self.buckets = bucket_by, buckets
        self.partition_by = list(partition_by or [])
        data = [f for f in schema.fields if f.name not in self.partition_by]
        by_name = {f.name: f for f in schema.fields}
        self.schema = schema
        parts = [T.StructField(TIER, T.IntegerType()), T.StructField(BATCH, T.LongType()), T.StructField(ATTEMPT, T.StringType())]
        parts += [by_name[c] for c in self.partition_by]
        if bucket_by:
            parts.append(T.StructField(BUCKET, T.IntegerType()))
        self.stored_schema = T.StructType(data + parts)

    def bucket_of(self, c: str) -> F.Column:
        return F.pmod(F.xxhash64(F.col(c)), F.lit(self.buckets)).cast("int")

    def append(self, df: DataFrame, batch_id: int, tier: int = 0) -> None:
        """Write ``df`` as a new attempt of batch ``batch_id``, or of a block of merged batches."""
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{TIER}={tier}/{BATCH}={batch_id}/{ATTEMPT}={attempt}"
        out = df.select(*[f.name for f in self.schema.fields])
        folders = list(self.partition_by)
        if self.bucket_by:
            out = out.withColumn(BUCKET, self.bucket_of(self.bucket_by))
            folders.append(BUCKET)
        if folders:
            # Gather each folder's rows, so a batch writes few files per folder;
            # adaptive execution splits a folder that is too large for one task.
            out.hint("rebalance", *folders).write.partitionBy(*folders).parquet(path)
        else:
            out.write.parquet(path)

    def merge(self, batch_id: int, keys: list[str] | None = None) -> None:
        """Merge the blocks that are full before batch ``batch_id``; call this first in its handler.

        ``keys`` are those of :meth:`current`: only each key's latest rows are kept.
        Without them, every row is.
        """
        tier, size = 1, FAN_IN
        while batch_id > 0 and batch_id % size == 0:
            block = batch_id // size - 1
            parts = self._read([(tier - 1, block * FAN_IN + i) for i in range(FAN_IN)])
            self.append(self._latest(parts, keys) if keys else parts, block, tier)
            tier, size = tier + 1, size * FAN_IN

    @staticmethod
    def blocks(stop: int) -> list[tuple[int, int]]:
        """Tier and number of the blocks that together hold all batches before ``stop``."""
        found, tier = [(0, SNAPSHOT)], 0
        while stop > 0:
            found += [(tier, n) for n in range(stop - stop % FAN_IN, stop)]
            stop, tier = stop // FAN_IN, tier + 1
        return found

    def _attempts(self, pattern: str) -> dict[tuple[int, int], str]:
        """The latest attempt of every stored block whose folder matches ``pattern``, from the names of its files."""
        try:
            stored = self.spark.read.schema(self.stored_schema).option("basePath", self.root).parquet(f"{self.root}/{pattern}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        found: dict[tuple[int, int], str] = {}
        for name in stored.inputFiles():
            tier, batch, attempt = re.search(f"{TIER}=([0-9]+)/{BATCH}=(-?[0-9]+)/{ATTEMPT}=([^/]+)", name).groups()
            block = int(tier), int(batch)
            found[block] = max(found.get(block, ""), attempt)
        return found

    def _read(self, blocks: list[tuple[int, int]]) -> DataFrame:
        """The stored rows of the latest attempt of each of the given blocks."""
        found = self._attempts("{" + ",".join(f"{TIER}={t}/{BATCH}={n}" for t, n in blocks) + "}")
        if not found:
            return self.spark.createDataFrame([], self.stored_schema)
        folders = [f"{self.root}/{TIER}={t}/{BATCH}={n}/{ATTEMPT}={attempt}" for (t, n), attempt in found.items()]
        return self.spark.read.schema(self.stored_schema).option("basePath", self.root).parquet(*folders)

    def _stored(self, before: int | None = None, upto: int | None = None) -> DataFrame:
        if before is not None:
            return self._read(self.blocks(before))
        if upto is None:
            upto = max((batch for _, batch in self._attempts(f"{TIER}=0")), default=SNAPSHOT)
        # Blocks that are full after ``upto`` are merged by the next batch.
        return self._read([*self.blocks(upto), (0, upto)])

    def rows(self, before: int | None = None, upto: int | None = None) -> DataFrame:
        """All rows of all batches, optionally of those before or up to one.

        Keeps the ``bucket`` column.
        """
        return self._stored(before, upto).drop(TIER, BATCH, ATTEMPT)

    def _latest(self, stored: DataFrame, keys: list[str]) -> DataFrame:
        """Of each key, the stored rows of the latest block that wrote it."""
        first_batch = F.col(BATCH) * F.pow(F.lit(FAN_IN), F.col(TIER)).cast("long")
        latest = F.max("__first").over(Window.partitionBy(*keys))
        return (stored.withColumn("__first", first_batch).withColumn("__last", latest)
                .where(F.col("__first") == F.col("__last")).select(*[f.name for f in self.schema.fields]))

    def current(self, keys: list[str], before: int | None = None,
                only: DataFrame | None = None) -> DataFrame:
        """Per key, the rows written by the latest batch that wrote the key.

        ``only`` restricts the read to the keys it holds (its columns must
        include ``bucket_by``); the restriction is applied before the window,
        so only those keys' buckets and rows are read and sorted.
        """
        stored = self._stored(before)
        if only is not None:
            cols = list(only.columns)
            if self.bucket_by:
                only = only.withColumn(BUCKET, self.bucket_of(self.bucket_by))
                cols.append(BUCKET)
            stored = stored.join(only.select(*cols).distinct(), cols, "left_semi")
        return self._latest(stored, keys)

    def compact(self, keys: list[str], new_root: str) -> BatchTable:
        """Write this table's current rows once under ``new_root`` and return that table.

        The snapshot comes before all batches, so every later batch written to the
        new table supersedes it key by key.  Restart the stream with the new
        location to stop reading the old batches; the old folder is left as it is.
        """
        compacted = BatchTable(self.spark, new_root, self.schema, self.bucket_by, self.buckets,
                               self.partition_by)
        compacted.append(self.current(keys), SNAPSHOT)
        return compacted
