"""Near-duplicate documents: a similarity join on word shingles with Bayesian pruning.

Equal texts are joined first, so that only distinct texts are compared.  MinHash
bands bring together texts that may be similar; texts connected through bands
form neighbourhoods, and all pairs within a neighbourhood are compared, a few
MinHash values at a time.  Given the values that agree so far, a pair is dropped
once the chance that its Jaccard similarity reaches the threshold falls below a
tolerance.  What remains is verified on the shingles themselves.

A neighbourhood larger than a block is cut into blocks, and each pair of blocks
is a task of its own; pairs are counted where they are found and never emitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.llm.components import connected_components
from bizlens.llm.texts import shingle_codes, with_text_columns, word_codes
from bizlens.sources.sinks import pin

SHINGLE_WORDS = 5
#: Texts of similarity 0.8 share a band of 6 values with probability 0.26, and one of 28 bands with 0.9998.
BANDS, BAND_VALUES = 28, 6
#: MinHash values that a pair must pass before the next ones are compared.
STEP = 24
#: A pair is dropped when its chance of reaching the threshold is below this.
TOLERANCE = 1e-6
#: Text that one side of a comparison task holds.
BLOCK_CHARS = 6_000_000
MULTIPLIERS = (np.random.default_rng(7).integers(0, 2 ** 31, BANDS * BAND_VALUES, dtype=np.uint64) * 2 + 1).astype(np.uint32)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Each text's distinct shingles; a text of one to four words is a single shingle."""
    codes, counts = word_codes(False)(texts)
    parts = np.split(codes, np.cumsum(counts)[:-1])
    return [np.unique(shingle_codes(p, min(SHINGLE_WORDS, len(p)))) if len(p) else p for p in parts]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of each set, one row per set; sets must not be empty."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(MULTIPLIERS), len(sets)), np.uint32)
    for k, by in enumerate(MULTIPLIERS):
        out[k] = np.minimum.reduceat(values * by, starts)
    return out.T.copy()


def band_codes(texts: list[str | None]) -> list:
    """For each text one code per band; none for texts without words."""
    sets = shingle_sets(texts)
    full = [i for i, s in enumerate(sets) if len(s)]
    out: list = [[] for _ in texts]
    if full:
        bands = signatures([sets[i] for i in full]).reshape(len(full), BANDS, BAND_VALUES).astype(np.uint64)
        codes = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2]).copy()
        for k in range(BAND_VALUES):
            codes = (codes ^ bands[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
            codes ^= codes >> np.uint64(29)
        for i, row in zip(full, codes.view(np.int64)):
            out[i] = row
    return [out]


def least_agreeing(threshold: float) -> dict[int, int]:
    """After so many compared values, the fewest that must agree for a pair to stay.

    With every similarity equally likely beforehand, the chance that it reaches
    the threshold after m of n agree is that of at most m successes in n + 1
    draws of probability ``threshold``.
    """
    out = {}
    for n in range(STEP, len(MULTIPLIERS) + 1, STEP):
        chance = 0.0
        for m in range(n + 1):
            chance += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
            if chance >= TOLERANCE:
                break
        out[n] = m
    return out


def linked(texts: list[str], threshold: float) -> np.ndarray:
    """For all pairs of texts whether their similarity reaches the threshold."""
    sets = shingle_sets(texts)
    sizes = np.array([len(s) for s in sets])
    values = signatures(sets)
    n = len(texts)
    left, right, steps = [], [], least_agreeing(threshold).items()
    for i in range(n - 1):
        others = np.arange(i + 1, n)
        agreeing = np.zeros(len(others), np.int64)
        for seen, least in steps:
            agreeing += (values[others, seen - STEP:seen] == values[i, seen - STEP:seen]).sum(1)
            stays = agreeing >= least
            others, agreeing = others[stays], agreeing[stays]
        left.append(np.full(len(others), i))
        right.append(others)
    out = np.zeros((n, n), bool)
    if not left or not sum(map(len, left)):
        return out
    i, j = np.concatenate(left), np.concatenate(right)
    used = np.unique(np.concatenate([i, j]))
    place = np.zeros(n, np.int64)
    place[used] = np.arange(len(used))
    codes, column = np.unique(np.concatenate([sets[k] for k in used]), return_inverse=True)
    row = np.repeat(np.arange(len(used)), sizes[used])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(used), len(used)), np.float32)
    width = 4096
    for at in range(0, len(codes), width):
        a, b = np.searchsorted(column, [at, at + width])
        held = np.zeros((len(used), width), np.float32)
        held[row[a:b], column[a:b] - at] = 1
        shared += held @ held.T
    common = shared[place[i], place[j]]
    similar = common >= threshold * (sizes[i] + sizes[j] - common) - 1e-6
    out[i[similar], j[similar]] = True
    return out | out.T


def _compared(rows: list[dict], threshold: float) -> pa.RecordBatch:
    """Links of each text of one task, in documents, and the least text that it is connected to here."""
    rows = list({r["node"]: r for r in rows}.values())
    links = linked([r["text"] for r in rows], threshold)
    if rows[0]["first"] != rows[0]["second"]:
        block = np.array([r["block"] for r in rows])
        links &= block[:, None] != block[None, :]
    node = np.array([r["node"] for r in rows])
    root = node.copy()
    while True:
        least = np.minimum(root, np.where(links, root[None, :], np.iinfo(np.int64).max).min(1))
        if (least == root).all():
            break
        root = least
    count = links @ np.array([r["copies"] for r in rows])
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(count.astype(np.int64)), pa.array(root)],
                                      names=["node", "links", "root"])


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Every document with its group of near-duplicates.

    Two documents are linked if the Jaccard similarity of their sets of five-word
    shingles is at least ``threshold``, and equal texts always; a group is all
    that links connect.  Returns ``doc_id``, ``digest`` (of the text), ``group_id``
    (the least id in the group), ``links`` (documents that this one is linked
    to) and ``first`` (whether it is the one to keep of its group).

    Texts that are null or without words form no groups.  Rows equal in id and
    text are linked like other copies, and all of them count as first or none.
    """
    keyed = docs.select("doc_id", "text", F.md5("text").alias("digest"))
    sketched = pin(with_text_columns(keyed, {"bands": T.ArrayType(T.LongType())}, band_codes, ["doc_id", "digest"]),
                   "near_duplicate_bands")
    texts = pin(sketched.where(F.size("bands") > 0).groupBy("digest")
                .agg(F.min("doc_id").alias("least_id"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
                .withColumn("node", F.monotonically_increasing_id()), "distinct_texts")
    banded = texts.select("node", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("node").alias("v"), F.count("*").alias("n")).where("n > 1")
    near = pin(connected_components(banded.join(met, "band").select(F.col("node").alias("u"), "v"))
               .join(texts.drop("bands"), "node"), "neighbourhoods")

    members = pin(keyed.join(near.select("node", "component", "copies", "digest", F.col("least_id").alias("doc")), "digest")
                  .where(F.col("doc_id").eqNullSafe(F.col("doc"))).select("node", "component", "copies", "text"),
                  "neighbourhood_texts")
    blocks = (members.groupBy("component").agg(F.sum(F.length("text") + 1000).alias("size"))
              .select("component", F.ceil(F.col("size") / BLOCK_CHARS).cast("int").alias("blocks")))
    tasks = (members.join(blocks, "component")
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
             .select("component", "first", "second", "node", "block", "copies", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []
        for batch in batches:
            for r in batch.to_pylist():
                if (found := (r["component"], r["first"], r["second"])) != key:
                    if rows:
                        yield _compared(rows, threshold)
                    key, rows = found, []
                rows.append(r)
        if rows:
            yield _compared(rows, threshold)

    keys = ["component", "first", "second"]
    found = pin(tasks.repartition(*keys).sortWithinPartitions(*keys)
                .mapInArrow(compare, "node long, links long, root long"), "near_duplicate_links")
    groups = connected_components(found.select(F.col("node").alias("u"), F.col("root").alias("v")))
    grouped = (texts.drop("bands").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    kept = grouped.groupBy("component").agg(
        F.min(F.struct(F.col("least_id").isNull(), "least_id", "node")).alias("kept"))
    classes = grouped.join(kept, "component").select(
        "digest", F.col("kept.least_id").alias("group_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        "least_id", (F.col("kept.node") == F.col("node")).alias("leads"))
    return (sketched.select("doc_id", "digest").join(classes, "digest", "left")
            .select("doc_id", "digest", F.coalesce("group_id", "doc_id").alias("group_id"),
                    F.coalesce("links", F.lit(0)).alias("links"),
                    (F.col("leads").isNull() | F.col("leads") & F.col("doc_id").eqNullSafe(F.col("least_id"))).alias("first")))


def keep_first(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each group of near-duplicates, with its columns; of repeated rows one stays.

    Documents without words all stay.
    """
    first = (near_duplicates(docs, threshold).where("first").select(F.col("doc_id").alias("__id"), F.col("digest").alias("__digest"))
             .distinct())
    rows = docs.select(F.struct("*").alias("__row"), F.md5("text").alias("__text"))
    kept = rows.join(first, F.col("__row.doc_id").eqNullSafe(F.col("__id")) & F.col("__text").eqNullSafe(F.col("__digest")))
    return kept.dropDuplicates(["__id", "__digest"]).select("__row.*")
