"""Runs of words that repeat with a period, such as a looped sentence or a pasted table row.

A run is a stretch of words in which every word equals the one a period later, with the
smallest such period, at least two periods and LEAST_RUN words long, that no word beside
it extends.

Periods are searched by octave, from P up to 2 P - 1.  For each octave a document falls
into overlapping tiles around boundaries P words apart.  Every run of such a period
crosses a boundary, and two Z-functions, one forwards and one backwards from the boundary,
tell how far each period holds within the tile.  Tiles are solved on their own; what they
find of a run are fragments, which meet in a shuffle by document and period and are
stitched there.

Tiles near which no short row of words returns within two P words cannot hold a run and
are not solved, so ordinary prose costs little.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.llm.texts import shingle_codes, slices

LEAST_RUN = 12
#: Words in a row that every run holds twice, one period apart.
SEED_WORDS = LEAST_RUN // 2


def z_function(items: list) -> list[int]:
    """For every place but the first, how many items from there on equal those from the first on."""
    size = len(items)
    out = [0] * size
    left = right = 0
    for i in range(1, size):
        same = min(right - i, out[i - left]) if i < right else 0
        if i + same >= right:
            while i + same < size and items[same] == items[i + same]:
                same += 1
            left, right = i, i + same
        out[i] = same
    return out


@cache
def prime_factors(number: int) -> tuple[int, ...]:
    found, factor = [], 2
    while factor * factor <= number:
        if number % factor == 0:
            found.append(factor)
            while number % factor == 0:
                number //= factor
        factor += 1
    return (*found, number) if number > 1 else tuple(found)


def next_return(words: np.ndarray) -> np.ndarray:
    """At each place, how many words later the next SEED_WORDS words come again; the number of words if never."""
    seeds = shingle_codes(words, SEED_WORDS)
    order = np.argsort(seeds, kind="stable")
    equal = seeds[order[1:]] == seeds[order[:-1]]
    out = np.full(len(words), len(words))
    out[order[:-1][equal]] = (order[1:] - order[:-1])[equal]
    return out


def solve_tile(words: np.ndarray, boundary: int, octave: int, reach: int) -> Iterator[tuple[int, int, int]]:
    """``period``, ``start`` and ``end`` of the stretches around a boundary whose words come again a period later."""
    low, high = max(boundary - reach, 0), min(boundary + 2 * octave + reach, len(words))
    top = min(boundary + 2 * octave, len(words))
    forwards = z_function(words[boundary:high].tolist()) + [0]
    before = boundary - low
    backwards = z_function(words[low:boundary][::-1].tolist() + [None] + words[low:top][::-1].tolist())
    origin = before + 1 + top - boundary
    for period in range(octave, min(2 * octave, len(words) - boundary + 1)):
        ahead, behind = forwards[period], backwards[origin - period]
        if min(ahead, reach) + behind < max(period, LEAST_RUN - period):
            continue
        parts = (period // factor for factor in prime_factors(period))
        if not any(forwards[p] + p >= ahead + period and backwards[origin - p] >= behind for p in parts):
            yield period, boundary - behind, boundary + min(ahead, reach)


def run_fragments(words: np.ndarray) -> list[tuple[int, int, int]]:
    """The fragments that all tiles of a document find."""
    if len(words) < LEAST_RUN:
        return []
    returns = next_return(words)
    if returns.min() == len(words):
        return []
    padded = np.concatenate([np.full(SEED_WORDS, len(words)), returns])
    nearest = np.lib.stride_tricks.sliding_window_view(padded, SEED_WORDS + 1).min(1)
    found, octave = [], 1
    while 2 * octave <= len(words):
        reach = max(2 * octave, LEAST_RUN)
        for boundary in (np.flatnonzero(nearest[::octave] < 2 * octave) * octave).tolist():
            shorter = int(nearest[boundary])
            tile = words[max(boundary - reach, 0):boundary + 2 * octave + reach]
            # A tile that repeats throughout with a period below the octave holds no run of a smallest period in it.
            if shorter >= octave or not np.array_equal(tile[shorter:], tile[:-shorter]):
                found += solve_tile(words, boundary, octave, reach)
        octave *= 2
    return found


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """All runs: ``doc_id``, ``text_key`` (a hash of id and text), ``start``, ``length`` and ``period``, counted in words.

    Words are separated by ASCII white space and compared as they are written.  Null and
    empty texts have no runs.  Rows equal in id and text count as one document.
    """
    source = _keyed(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows, found = [], []
                for i, text in enumerate(part["text"].to_pylist()):
                    words = (text or "").encode("utf-8", "surrogatepass").split()
                    # Words are numbered anew in each document, by their first places.
                    fragments = run_fragments(np.fromiter(map({}.setdefault, words, count()), np.uint64, len(words)))
                    rows += [i] * len(fragments)
                    found += fragments
                at = pa.array(rows, pa.int64())
                columns = np.array(found, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(at), part["text_key"].take(at), *map(pa.array, columns)],
                                                 names=["doc_id", "text_key", "period", "start", "end"])

    schema = T.StructType([source.schema["doc_id"], source.schema["text_key"],
                           *[T.StructField(c, T.LongType()) for c in ("period", "start", "end")]])
    of_period = Window.partitionBy("doc_id", "text_key", "period").orderBy("start", "end")
    apart = F.col("start") > F.max("end").over(of_period.rowsBetween(Window.unboundedPreceding, -1))
    return (source.mapInArrow(run, schema).withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("apart").over(of_period.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "text_key", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .select("doc_id", "text_key", "start", (F.col("end") - F.col("start") + F.col("period")).alias("length"), "period"))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The documents with only the first period of each run, and the runs found.

    ``text`` becomes the remaining words with one space between them; a null text stays
    null.  ``runs`` is added, an array of ``start``, ``period`` and ``length`` in this
    order, empty if there are none; an input column of that name is replaced.
    """
    runs = (periodic_runs(docs).groupBy("doc_id", "text_key")
            .agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("__runs")))
    runs = runs.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__of"), "__runs")
    names = [c for c in docs.columns if c != "runs"]
    rows = docs.select(*names, F.xxhash64("doc_id", "text").alias("__key"))
    joined = rows.join(runs, (F.col("__key") == F.col("__of")) & F.col("doc_id").eqNullSafe(F.col("__id")), "left")
    kind = "array<struct<start:bigint,period:bigint,length:bigint>>"
    found = joined.select(*names, F.coalesce("__runs", F.array().cast(kind)).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = []
                for text, of_text in zip(part["text"].to_pylist(), part["runs"]):
                    words = (text or "").encode("utf-8", "surrogatepass").split()
                    if len(of_text):
                        kept = np.ones(len(words), bool)
                        for r in of_text.as_py():
                            kept[r["start"] + r["period"]:r["start"] + r["length"]] = False
                        words = [words[i] for i in np.flatnonzero(kept)]
                    texts.append(None if text is None else b" ".join(words).decode("utf-8", "surrogatepass"))
                yield part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return found.mapInArrow(run, found.schema)
