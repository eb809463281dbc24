"""Reading document tables and computing columns from whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from bizlens.sources.tables import table_path

#: Text bytes handled at once by one Python worker.
SLICE_BYTES = 2_000_000

ARROW_TYPES = {
    T.LongType(): pa.int64(), T.IntegerType(): pa.int32(), T.DoubleType(): pa.float64(),
    T.BooleanType(): pa.bool_(), T.StringType(): pa.string(), T.BinaryType(): pa.binary(),
    T.ArrayType(T.LongType()): pa.list_(pa.int64()),
    T.ArrayType(T.IntegerType()): pa.list_(pa.int32()),
    T.ArrayType(T.StringType()): pa.list_(pa.string()), T.ArrayType(T.BinaryType()): pa.list_(pa.binary()),
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``; a missing id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % divisor


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each."""
    start = held = 0
    for i, n in enumerate(pc.binary_length(batch[column]).to_pylist()):
        held += n or 0
        if held >= size:
            yield batch.slice(start, i + 1 - start)
            start, held = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def with_text_columns(docs: DataFrame, added: dict[str, T.DataType],
                      compute: Callable[[list[str | None]], list],
                      carry: list[str] | None = None) -> DataFrame:
    """Add columns that ``compute`` derives from a list of texts, one value per text and column.

    ``carry`` names the input columns to keep (all by default).  An input column
    with the name of an added one is replaced.
    """
    names = [c for c in (docs.columns if carry is None else carry) if c not in added]
    source = docs.select(*names, F.col("text").alias("__text"))
    schema = T.StructType([source.schema[c] for c in names]
                          + [T.StructField(c, kind) for c, kind in added.items()])
    kinds = [ARROW_TYPES[kind] for kind in added.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "__text"):
                found = compute(part["__text"].to_pylist())
                columns = [part[c] for c in names] + [pa.array(v, k) for v, k in zip(found, kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, *added])

    return source.mapInArrow(run, schema)


_helper: dict[tuple, Any] = {}


def worker_helper(make: Callable, *arguments) -> Any:
    """``make(*arguments)``, kept by the worker for later tasks until they need another helper.

    Workers outlive the steps of a job; holding one helper at a time keeps the
    words that one step remembered from taking memory in the next.
    """
    key = (make, *arguments)
    if key not in _helper:
        _helper.clear()
        _helper[key] = make(*arguments)
    return _helper[key]


class WordCodes:
    """64-bit codes of the white-space-delimited words of texts.

    With ``fold``, words are coded in lower case and without the punctuation
    and digits at their ends, unless nothing else is left of them.
    """

    #: Distinct words that a worker remembers before it starts anew.
    REMEMBERED = 600_000
    EDGES = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~0123456789"

    def __init__(self, fold: bool):
        self.fold = fold
        self.known: dict[bytes, int] = {}

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The codes of all words in order, and the number of words of each text."""
        words: list[bytes] = []
        counts = []
        for text in texts:
            before = len(words)
            words += ((text or "").lower() if self.fold else text or "").encode("utf-8", "surrogatepass").split()
            counts.append(len(words) - before)
        if len(self.known) > self.REMEMBERED:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = xxh64_intdigest((word.strip(self.EDGES) or word) if self.fold else word)
        return np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words)), np.array(counts, np.int64)


def word_codes(fold: bool) -> WordCodes:
    """The worker's coder of words."""
    return worker_helper(WordCodes, fold)


def shingle_codes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Codes of all runs of ``size`` words, one for each word that starts a run."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    out = words[:len(words) - size + 1].copy()
    for i in range(1, size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += words[i:len(words) - size + 1 + i]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out
