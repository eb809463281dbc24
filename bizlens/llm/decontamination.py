"""Finding test items inside training documents by size-partitioned MinHash containment search.

A short item makes up a tiny part of a long document, so two sketches of equal
length would hardly ever agree.  Documents are therefore partitioned by size:
the hash range is cut into bins in proportion to the size class, and the sketch
keeps each bin's least shingle code, so that a shingle survives about as often
in a long document as in a short one.  An item is sketched at each size class.
Where sketches meet, the share of the item's shingles in the document is
counted on the words themselves.

Items are taken in blocks of bounded size, each compared with all documents in
one pass without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.llm.texts import shingle_codes, with_text_columns, word_codes

SHINGLE_WORDS = 5
#: Bins for each shingle of the largest document of a size class.
BINS_PER_SHINGLE = 16
#: Items with fewer shingles skip the sketch: any shared shingle leads to the count.
SMALL_ITEM = 4
FILTER_BITS = 22


def words_of(text: str) -> list[str]:
    """The words that :func:`word_codes` codes, spelled out."""
    edges = word_codes(True).EDGES.decode()
    return [w.strip(edges) or w for w in text.lower().translate(ASCII_SPACE_ONLY).split(" ") if w]


#: White space as bytes see it: only these characters part words.
ASCII_SPACE_ONLY = {c: " " for c in b"\t\n\v\f\r"}


def sketch(codes: np.ndarray, bits: int) -> np.ndarray:
    """The least code of each of 2**bits equal ranges; ``codes`` must be sorted."""
    bins = codes >> np.uint64(64 - bits)
    return codes[np.concatenate([[True], bins[1:] != bins[:-1]])] if len(codes) else codes


class ItemIndex:
    """A block of items: a filter over all shingles, and sketches by document size class."""

    def __init__(self, items: list[tuple[object, str]]):
        self.items = items

    def __getstate__(self) -> dict:
        return {"items": self.items}

    @cached_property
    def shingles(self) -> list[np.ndarray]:
        return [np.unique(shingle_codes(word_codes(True)([text])[0], SHINGLE_WORDS)) for _, text in self.items]

    @cached_property
    def filter(self) -> np.ndarray:
        out = np.zeros(1 << FILTER_BITS, bool)
        for codes in self.shingles:
            out[codes >> np.uint64(64 - FILTER_BITS)] = True
        return out

    @cached_property
    def by_class(self) -> dict[int, dict[int, list[int]]]:
        return {}

    def sketches(self, bits: int) -> dict[int, list[int]]:
        """The items that hold each sketch code at a size class."""
        if bits not in self.by_class:
            held = defaultdict(list)
            for i, codes in enumerate(self.shingles):
                for code in (codes if len(codes) < SMALL_ITEM else sketch(codes, bits)).tolist():
                    held[code].append(i)
            self.by_class[bits] = held
        return self.by_class[bits]

    def contained(self, text: str, codes: np.ndarray, threshold: float) -> list[int]:
        """The items of which at least ``threshold`` of the shingles occur in the text."""
        codes = np.unique(codes)
        bits = min(60, int(len(codes) - 1).bit_length() + BINS_PER_SHINGLE.bit_length() - 1)
        held = self.sketches(bits)
        likely = codes[self.filter[codes >> np.uint64(64 - FILTER_BITS)]]
        least = set(np.intersect1d(likely, sketch(codes, bits), assume_unique=True).tolist())
        found = {i for code in likely.tolist() for i in held.get(code, ())
                 if code in least or len(self.shingles[i]) < SMALL_ITEM}
        if not found:
            return []
        runs = self.runs(text)
        return [i for i in sorted(found) if len(self.item_runs(i) & runs) >= threshold * len(self.item_runs(i))]

    @staticmethod
    def runs(text: str) -> set[tuple[str, ...]]:
        words = words_of(text)
        return set(zip(*(words[k:] for k in range(SHINGLE_WORDS))))

    def item_runs(self, i: int) -> set[tuple[str, ...]]:
        return self.runs(self.items[i][1])

    def search(self, texts: list[str | None], threshold: float) -> list[list[int]]:
        """For each text the items that it contains."""
        codes, counts = word_codes(True)(texts)
        shingles = shingle_codes(codes, SHINGLE_WORDS)
        hits = np.flatnonzero(self.filter[shingles >> np.uint64(64 - FILTER_BITS)])
        ends = np.cumsum(counts)
        owners = np.searchsorted(ends, hits, side="right")
        out: list[list[int]] = [[] for _ in texts]
        for i in np.unique(owners[hits + SHINGLE_WORDS <= ends[owners]]).tolist() if len(hits) else []:
            out[i] = self.contained(texts[i], shingles[ends[i] - counts[i]:ends[i] - SHINGLE_WORDS + 1], threshold)
        return out


def item_blocks(items: DataFrame, block_bytes: int = 20_000_000) -> Iterator[list[tuple[object, str]]]:
    """The items in blocks of bounded size; items without a text are left out."""
    block, size = [], 0
    for row in items.where(F.col("text").isNotNull()).select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"]) + 200
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8,
               carry: list[str] | None = None) -> DataFrame:
    """Add ``items``, the ids of the contained items, to every document; one set of rows per block of items.

    An item is contained if the document holds at least ``threshold`` of its
    distinct runs of five words, compared without case and outer punctuation.
    Items and texts of fewer than five words contain nothing and match nothing.
    Equal items are reported each; without items every list is empty.
    """
    id_type = items.schema["item_id"].dataType
    parts = []
    for block in item_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndex(block))
        parts.append(with_text_columns(
            docs, {"items": T.ArrayType(id_type)},
            lambda texts, b=shared: [[[b.value.items[i][0] for i in found] for found in b.value.search(texts, threshold)]],
            carry))
    if not parts:
        kept = [c for c in (docs.columns if carry is None else carry) if c != "items"]
        return docs.select(*kept, F.array().cast(T.ArrayType(id_type)).alias("items"))
    return reduce(DataFrame.unionByName, parts)


def remove_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that contain no item, with their columns; a missing text contains none."""
    columns = docs.columns
    for block in item_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(ItemIndex(block))
        docs = with_text_columns(
            docs.withColumn("__row", F.struct("*")).select("__row", "text"), {"__clean": T.BooleanType()},
            lambda texts, b=shared: [[not found for found in b.value.search(texts, threshold)]], ["__row"],
        ).where("__clean").select("__row.*")
    return docs.select(*columns)
