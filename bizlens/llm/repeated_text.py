"""Removal of passages that repeat across documents, by hashing normalised units of text.

There are two kinds of units.  Sentences and lines find short passages; one of
few words is joined to what follows it, so that chance repeats of single words
stay.  Runs of RUN_WORDS words, one starting at every word, find longer passages
to the word wherever they begin and end.  Units are compared in lower case and
with plain spacing.  Of equal units anywhere in the corpus, the earliest one (by
document id, then place) stays, and the others are removed.

Only runs that may repeat are compared.  Each run has two anchors, the shorter runs
inside it with the least and the greatest code, so equal runs have equal anchors at
different places.  About one word in nine starts an anchor; runs with an anchor that
occurs once in the corpus are left out.

All units meet in one shuffle.  Before it, each task compares the units of many
documents at once and settles all but the earliest of equal ones, so a passage that
stands in a large part of the corpus sends few rows to its task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from bizlens.llm.texts import shingle_codes, slices, with_text_columns, word_codes

#: A unit ends after a line end, or after a closing mark and white space.
UNIT = re.compile(r"[^\n.!?]*(?:[.!?]+(?!\s)[^\n.!?]*)*(?:[.!?]*\s+|[.!?]*$)")
LEAST_WORDS = 5
RUN_WORDS = 50
ANCHOR_WORDS = 16
#: Stands for half of a digest where none is needed any more.
KNOWN = 0
#: Code points of white space, none of which lies beyond the last one listed.
WHITE = np.array([chr(c).isspace() for c in range(0x3002)])


def units(text: str | None) -> list[tuple[int, int, bytes]]:
    """Start, end and digest of each unit; a short end of the text belongs to none."""
    out, start, words = [], 0, []
    for match in UNIT.finditer(text or ""):
        words += match[0].lower().split()
        if len(words) >= LEAST_WORDS:
            out.append((start, match.end(), xxh3_128_digest(" ".join(words).encode("utf-8", "surrogatepass"))))
            start, words = match.end(), []
    return out


def lowered_codes(texts: list[str | None]) -> list[np.ndarray]:
    """The codes of each text's words in lower case."""
    codes, counts = word_codes(False)([" ".join((t or "").lower().split()) for t in texts])
    return np.split(codes, np.cumsum(counts)[:-1])


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every ``width`` neighbours."""
    step = 1
    while step < width:
        by = min(step, width - step)
        values = np.minimum(values[:-by], values[by:])
        step += by
    return values


def run_anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of the two anchors of every run of RUN_WORDS words."""
    codes, width = shingle_codes(words, ANCHOR_WORDS), RUN_WORDS - ANCHOR_WORDS + 1
    return least_of(codes, width), ~least_of(~codes, width)


def anchors(words: np.ndarray) -> np.ndarray:
    """The codes of all places that are an anchor of some run."""
    least, greatest = run_anchors(words)
    if not len(least):
        return least
    width = RUN_WORDS - ANCHOR_WORDS + 1
    codes = shingle_codes(words, ANCHOR_WORDS)
    edge = np.zeros(width - 1, np.uint64)

    def at_places(of_runs: np.ndarray, of_words: np.ndarray) -> np.ndarray:
        """Whether each place holds the least code of one of the runs around it."""
        return ~least_of(~np.concatenate([edge, of_runs, edge]), width) == of_words

    return codes[at_places(least, codes) | at_places(~greatest, ~codes)]


def counted_anchors(texts: list[str | None]) -> list[list[np.ndarray]]:
    """Each text's anchors, and the keys to count them by: the anchors themselves for the first two of equal ones.

    Others are known to occur several times.  Keys of their own spare the task that counts a common anchor.
    """
    found = [anchors(words) for words in lowered_codes(texts)]
    codes = np.concatenate([np.zeros(0, np.uint64), *found])
    order = np.argsort(codes, kind="stable")
    new = np.append(True, codes[order][1:] != codes[order][:-1])[:len(order)]
    places = np.arange(len(order))
    nth = np.empty(len(order), np.uint64)
    nth[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    keys = np.where(nth < 2, codes, codes + nth * np.uint64(0x9E3779B97F4A7C15))
    ends = np.cumsum([len(f) for f in found])[:-1]
    return [np.split(x.view(np.int64), ends) for x in (codes, keys)]


def word_starts(text: str) -> np.ndarray:
    """Where each word starts, and the end of the text."""
    white = WHITE[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), len(WHITE) - 1)]
    return np.append(np.flatnonzero(~white & np.concatenate([[True], white[:-1]])), len(text))


def settled(digests: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which rows equal a row at a smaller place; ``digests`` has two columns."""
    order = np.lexsort((places, digests[:, 1], digests[:, 0]))
    ordered = digests[order]
    new = np.append(True, (ordered[1:] != ordered[:-1]).any(1))[:len(order)]
    first = places[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    out = np.zeros(len(order), bool)
    out[order] = places[order] > first
    return out


def stretches(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans of the same row that touch or overlap."""
    order = np.lexsort((starts, rows))
    rows, starts, ends = rows[order], starts[order], ends[order]
    reached = np.maximum.accumulate((rows << 32) + ends)
    new = np.append(True, (rows[1:] << 32) + starts[1:] > reached[:-1])[:len(rows)]
    last = np.append(new[1:], True)[:len(rows)]
    return rows[new], starts[new], reached[last] & 0xFFFFFFFF


def all_units(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``span`` and the digest ``code``, ``more`` of all units that may repeat.

    ``shared`` has the anchors of each ``text_key`` that occur at several places.  A span is
    the start times 2^31 plus the length, which takes less room on the way than two columns.
    Stretches that earlier places are known to hold have KNOWN in place of ``more``, and a ``code`` of their own.
    """
    rows = docs.join(shared, "text_key", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts, keys = part["text"].to_pylist(), part["text_key"].to_pylist()
                ids = [i.encode() if isinstance(i, str) else i for i in part["doc_id"].to_pylist()]
                names = [(i is not None, i or 0 if not isinstance(i, bytes) else i, k) for i, k in zip(ids, keys)]
                ranks = {name: rank for rank, name in enumerate(sorted(set(names)))}
                of, starts, ends, digests = [], [], [], []
                for i, words in enumerate(lowered_codes(texts)):
                    found = units(texts[i])
                    starts.append(np.array([u[0] for u in found], np.int64))
                    ends.append(np.array([u[1] for u in found], np.int64))
                    digests.append(np.frombuffer(b"".join(u[2] for u in found), np.uint64).reshape(-1, 2))
                    of.append(np.full(len(found), i))
                    if not part["anchors"][i].is_valid:
                        continue
                    held = part["anchors"][i].values.to_numpy().view(np.uint64)
                    least, greatest = run_anchors(words)
                    at = np.flatnonzero(np.isin(least, held) & np.isin(greatest, held))
                    letters = word_starts(texts[i])
                    starts.append(letters[at])
                    ends.append(letters[at + RUN_WORDS])
                    digests.append(np.stack([least, shingle_codes(words, RUN_WORDS)], 1)[at])
                    of.append(np.full(len(at), i))
                row, start, digest = np.concatenate(of), np.concatenate(starts), np.concatenate(digests)
                end = np.concatenate(ends)
                again = settled(digest, np.array([ranks[n] for n in names])[row] << 32 | start)
                held_row, held_start, held_end = stretches(row[again], start[again], end[again])
                row, start, end = (np.concatenate(x) for x in ((row[~again], held_row), (start[~again], held_start), (end[~again], held_end)))
                digest = digest.view(np.int64)
                digest[digest[:, 1] == KNOWN, 1] = ~KNOWN
                own = np.stack([np.array(keys, np.int64)[held_row] + held_start, np.full(len(held_row), KNOWN)], 1)
                codes = np.concatenate([digest[~again], own])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(row)), part["text_key"].take(pa.array(row)), pa.array(start << 31 | end - start),
                     *map(pa.array, codes.T)],
                    names=["doc_id", "text_key", "span", "code", "more"])

    schema = T.StructType([docs.schema["doc_id"], docs.schema["text_key"], *[T.StructField(c, T.LongType()) for c in ("span", "code", "more")]])
    return rows.select("doc_id", "text_key", "text", "anchors").mapInArrow(run, schema)


def repeated_units(docs: DataFrame) -> DataFrame:
    """The stretches to remove: ``doc_id``, ``text_key`` (a hash of id and text), ``start`` and ``end``.

    Repeated units that touch or overlap make one stretch.  Offsets count the
    characters of the original text.  Null and empty texts have no units.  Rows
    equal in id and text count as one document; a missing id ranks first.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key"))
    lists = {"anchors": T.ArrayType(T.LongType()), "keys": T.ArrayType(T.LongType())}
    places = (with_text_columns(keyed, lists, counted_anchors, ["text_key"])
              .select("text_key", F.explode(F.arrays_zip("anchors", "keys")).alias("at")).select("text_key", "at.*"))
    several = (F.count("*").over(Window.partitionBy("keys")) > 1) | (F.col("keys") != F.col("anchors"))
    shared = (places.withColumn("several", several).where("several")
              .groupBy("text_key").agg(F.collect_set("anchors").alias("anchors")))
    # Copies of one row have equal places and thus equal ranks.
    by_place = Window.partitionBy("code", "more").orderBy("doc_id", "text_key", "span")
    # The runs of one anchor travel together, which packs them tighter.
    repeats = (all_units(keyed, shared).repartition("code").withColumn("rank", F.rank().over(by_place)).where((F.col("rank") > 1) | (F.col("more") == KNOWN))
               .select("doc_id", "text_key", "span").repartition("doc_id", "text_key")
               .withColumn("start", F.shiftright("span", 31)).withColumn("end", F.col("start") + F.col("span").bitwiseAND(2 ** 31 - 1)))
    in_order = Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
    apart = F.col("start") > F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (repeats.select("doc_id", "text_key", "start", "end", F.coalesce(apart, F.lit(True)).cast("int").alias("apart"))
            .withColumn("stretch", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "text_key", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .drop("stretch"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents without their repeated units, with their columns; a text may end up empty."""
    spans = (repeated_units(docs).groupBy("doc_id", "text_key")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("__spans")))
    rows = docs.select(F.struct("*").alias("__row"), F.xxhash64("doc_id", "text").alias("__key"))
    spans = spans.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__of"), "__spans")
    joined = rows.join(spans, (F.col("__key") == F.col("__of")) & F.col("__row.doc_id").eqNullSafe(F.col("__id")), "left")
    ends = F.transform("__spans", lambda s: s["end"])
    starts = F.concat(F.transform("__spans", lambda s: s["start"]), F.array(F.length("__row.text").cast("long")))
    kept = F.zip_with(F.concat(F.array(F.lit(0).cast("long")), ends), starts,
                      lambda a, b: F.substring(F.col("__row.text"), (a + 1).cast("int"), (b - a).cast("int")))
    text = F.when(F.col("__spans").isNull(), F.col("__row.text")).otherwise(F.array_join(kept, ""))
    return joined.select(*[text.alias(c) if c == "text" else F.col("__row")[c].alias(c) for c in docs.columns])
