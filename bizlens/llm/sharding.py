"""Sharding of a table into parts of equal bytes by histogram sort.

Rows are ordered by a hash of their text and then of their other columns, so
that equal texts lie side by side and even a text that fills several shards can
be cut anywhere.  Exact bytes are counted below candidate boundaries of the key
range; the ranges that hold a wanted splitter are divided further until each
splitter is close enough.  Rows equal in all columns are numbered where a
splitter has to fall among them.  Then the rows are exchanged once.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.sources.sinks import pin

KEY_BITS = 62
PROBE_BITS = 9
#: Equal rows that one task writes out from their count.
COPIES = 10_000


@dataclass(frozen=True)
class Splitter:
    """The first key of a part and how many of its equal rows lie before, and the exact rows and bytes before the part."""

    key: int
    copy: int
    rows: int
    bytes: int


def order_key(docs: DataFrame) -> Column:
    """31 bits of the text's hash, then 31 bits of the hash of all other columns."""
    half = F.lit(1 << 31)
    others = [F.to_json(F.struct(c)) if "map<" in kind else F.col(c) for c, kind in docs.dtypes if c != "text"]
    return F.pmod(F.xxhash64("text"), half) * half + F.pmod(F.xxhash64(*others, F.lit(1)), half)


def find_splitters(sizes: DataFrame, shards: int, per_shard: int, tolerance: float) -> list[Splitter]:
    """Splitters of ``key``, ``size`` rows into shards of ``per_shard`` parts each.

    Shards are equal within ``tolerance`` of a shard; the parts of a shard, which
    only spread its work, within a quarter of a part.
    """
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    parts = shards * per_shard
    slack = [total[0] / parts / 4 if i % per_shard else tolerance * total[0] / shards / 2 for i in range(parts)]
    found, wanted = {0: Splitter(0, 0, 0, 0)}, list(range(1, parts))
    ranges, bits = {0: Splitter(0, 0, 0, 0)}, KEY_BITS
    while wanted and total[1]:
        shift = max(0, bits - PROBE_BITS)
        rows = sizes if bits == KEY_BITS else sizes.where(F.shiftright("key", bits).isin(list(ranges)))
        counts = (rows.groupBy(F.shiftright("key", shift).alias("probe"))
                  .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).orderBy("probe").collect())
        inner, later, next_wanted, at, last = {}, [], 0, None, None
        for r in counts:
            outer = r["probe"] >> (bits - shift)
            if outer != last:
                at, last = ranges[outer], outer
            low = Splitter(r["probe"] << shift, 0, at.rows, at.bytes)
            high = Splitter((r["probe"] + 1) << shift, 0, at.rows + r["rows"], at.bytes + r["bytes"])
            while next_wanted < len(wanted) and (place := total[0] * wanted[next_wanted] / parts) <= high.bytes:
                i = wanted[next_wanted]
                next_wanted += 1
                near = min(low, high, key=lambda s: abs(s.bytes - place))
                if abs(near.bytes - place) <= slack[i]:
                    found[i] = near
                elif shift:
                    inner[r["probe"]] = low
                    later.append(i)
                else:
                    size = r["bytes"] // r["rows"]
                    copy = min(r["rows"] - 1, round((place - low.bytes) / size))
                    found[i] = Splitter(low.key, copy, low.rows + copy, low.bytes + copy * size)
            at = high
        ranges, bits, wanted = inner, shift, later
    end = Splitter(1 << KEY_BITS, 0, total[1], total[0])
    return [found.get(i, end) for i in range(parts)]


def number_copies(docs: DataFrame, keys: list[int]) -> DataFrame:
    """Add ``__copy``, which numbers the equal rows of each of the given keys from 0 and is 0 in all other rows.

    Equal rows are counted and written out again from their count, in blocks, so
    that no task holds them all.
    """
    if not keys:
        return docs.withColumn("__copy", F.lit(0).cast("long"))
    chosen = F.col("__key").isin(keys)
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (docs.where(chosen).groupBy(*docs.columns).agg(F.count("*").alias("__n"))
              .withColumn("__first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__n") - 1, F.lit(COPIES).cast("long"))))
              .repartition(tasks, "__first"))
    copies = F.explode(F.sequence("__first", F.least(F.col("__first") + COPIES, "__n") - 1))
    return docs.where(~chosen).withColumn("__copy", F.lit(0).cast("long")).union(
        blocks.withColumn("__copy", copies).drop("__n", "__first"))


def shard_by_bytes(docs: DataFrame, shards: int = 40, tolerance: float = 0.002, task_bytes: int = 8 << 30) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every document.

    ``size`` is the text's UTF-8 bytes plus 16, and the shards' sums of it differ
    by little more than ``tolerance`` of a shard, or one row.  ``slot`` numbers the
    rows of a shard from 0 in key order.  A shard of more than ``task_bytes`` is
    sorted in several tasks.  A null text counts as empty, repeated rows are
    divided like any others, and input columns with these names are replaced.
    """
    docs = docs.drop("shard", "slot").withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16)
    docs = docs.withColumn("__key", order_key(docs))
    sizes = pin(docs.select(F.col("__key").alias("key"), "size"), "shard_keys")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    per_shard = max(1, -(-total // (shards * task_bytes)))
    splitters = find_splitters(sizes, shards, per_shard, tolerance)
    here = F.struct(F.col("__key").alias("key"), F.col("__copy").alias("copy"))

    def passed(options: Column) -> Column:
        """How many of the sorted splitters lie at or before the row, less one."""
        return F.size(F.filter(options, lambda s: s <= here)) - 1

    def borders(chosen: list[Splitter]) -> Column:
        return F.from_json(F.lit(json.dumps([{"key": s.key, "copy": s.copy} for s in chosen])), "array<struct<key:bigint,copy:bigint>>")

    placed = number_copies(docs, sorted({s.key for s in splitters if s.copy})).withColumn("shard", passed(borders(splitters[::per_shard])))
    first = F.col("shard") * per_shard
    part = first if per_shard == 1 else first + passed(F.slice(borders(splitters), first + 1, F.lit(per_shard)))
    before = F.from_json(F.lit(json.dumps([s.rows - splitters[i - i % per_shard].rows for i, s in enumerate(splitters)])), "array<bigint>")
    number = F.row_number().over(Window.partitionBy("__part").orderBy("__key", "doc_id"))
    return (placed.withColumn("__part", part).withColumn("slot", number - 1 + before[F.col("__part")])
            .drop("__key", "__copy", "__part"))
