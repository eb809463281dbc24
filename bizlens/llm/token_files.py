"""Token ids of a corpus in binary files that give any token without decoding its neighbours.

A file holds the ids of many documents as directly addressable codes.  Each id is
split into chunks of eight bits, the lowest first.  Level 0 stores the first chunk
of every id, level 1 the second chunk of those ids that have one, and so on.  One
continuation bit per chunk tells whether its id goes on in the next level, and the
number of set bits before it, its rank, tells where.  A directory keeps the rank of
every block of 512 bits, so one id costs a few small reads wherever it lies.

Layout, all numbers little-endian::

    8 bytes   FORMAT
    8 bytes   number of levels
    8 bytes   chunks of each level
    then, level by level:
      chunks              one byte each
      ranks               8 bytes for each block of 512 bits (not in the last level)
      continuation bits   64 bytes for each block, lowest bit first (not in the last level)

The folder of a corpus holds ``tokens/``, these files, and ``documents/``, a Parquet
table that tells where the ids of each document lie.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.packing import WordEncoder
from bizlens.llm.texts import slices, worker_helper

FORMAT = b"TOKDAC01"
BLOCK_BITS = 512
BLOCK_BYTES = BLOCK_BITS // 8


class TokenWriter:
    """Collects ids and writes them as one file."""

    def __init__(self):
        self.chunks: list[list[np.ndarray]] = []
        self.more: list[list[np.ndarray]] = []
        self.count = 0

    def add(self, ids: np.ndarray) -> None:
        """Append unsigned 32-bit ids."""
        self.count += len(ids)
        level = 0
        while len(ids):
            if level == len(self.chunks):
                self.chunks.append([])
                self.more.append([])
            more = ids > 0xFF
            self.chunks[level].append(ids.astype(np.uint8))
            self.more[level].append(more)
            ids = ids[more] >> np.uint32(8)
            level += 1

    def write(self, out: pa.NativeFile) -> None:
        sizes = [sum(map(len, level)) for level in self.chunks]
        out.write(FORMAT + np.array([len(sizes), *sizes], "<i8").tobytes())
        for level, size in enumerate(sizes):
            for part in self.chunks[level]:
                out.write(part)
            if level + 1 < len(sizes):
                bits = np.zeros(-(-size // BLOCK_BITS) * BLOCK_BYTES, np.uint8)
                packed = np.packbits(np.concatenate(self.more[level]), bitorder="little")
                bits[:len(packed)] = packed
                ones = np.bitwise_count(bits).reshape(-1, BLOCK_BYTES).sum(1, dtype=np.int64)
                out.write((np.cumsum(ones) - ones).astype("<i8"))
                out.write(bits)


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        if source.read(8) != FORMAT:
            raise ValueError("not a file of token ids")
        levels = int.from_bytes(source.read(8), "little")
        self.sizes = np.frombuffer(source.read(8 * levels), "<i8").tolist()
        self.chunks, self.ranks, self.bits = [], [], []
        at = 16 + 8 * levels
        for size in self.sizes:
            blocks = -(-size // BLOCK_BITS)
            self.chunks.append(at)
            self.ranks.append(at + size)
            self.bits.append(at + size + 8 * blocks)
            at += size + (8 + BLOCK_BYTES) * blocks

    def __len__(self) -> int:
        return self.sizes[0] if self.sizes else 0

    def _read(self, at: int, size: int, kind: str = "u1") -> np.ndarray:
        self.source.seek(at)
        return np.frombuffer(self.source.read(size), kind)

    def _continued(self, level: int, start: int, stop: int) -> tuple[int, np.ndarray]:
        """The rank of ``start`` and the continuation bits from there to ``stop``."""
        block = start // BLOCK_BITS
        bits = np.unpackbits(self._read(self.bits[level] + block * BLOCK_BYTES, -(-stop // 8) - block * BLOCK_BYTES), bitorder="little")
        rank = int(self._read(self.ranks[level] + 8 * block, 8, "<i8")[0])
        skipped = start - block * BLOCK_BITS
        return rank + int(np.count_nonzero(bits[:skipped])), bits[skipped:stop - block * BLOCK_BITS].view(bool)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from place ``start`` up to ``stop``."""
        out = np.zeros(max(stop - start, 0), np.uint32)
        where: np.ndarray | slice = slice(None)
        for level in range(len(self.sizes)):
            if stop <= start:
                break
            out[where] |= self._read(self.chunks[level] + start, stop - start).astype(np.uint32) << np.uint32(8 * level)
            if level + 1 < len(self.sizes):
                start, more = self._continued(level, start, stop)
                where = np.flatnonzero(more) if level == 0 else where[more]
                stop = start + len(where)
        return out

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < len(self):
            raise IndexError(place)
        return int(self.ids(place, place + 1)[0])


def write_tokens(docs: DataFrame, location: str, tokenizer_path: str | None = None, end_id: int = 1,
                 file_tokens: int = 32_000_000) -> None:
    """Tokenize all documents and write them to a new folder in ascending order of ``doc_id``.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.  ``end_id`` closes each document, so a
    null or empty text is one token long.  A missing id ranks first; rows with equal
    ids are written one by one, in an order that depends on their texts alone.  Columns
    besides ``doc_id`` and ``text`` are left out.  An empty table gives no files.

    A file is closed after the document that fills it to ``file_tokens``.  Its name is
    new for every attempt of a task, and only files of finished tasks are listed, so a
    lost executor leaves at most files that nobody reads.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = end_id.to_bytes(4, "little")
    order = ["doc_id", "__tie"]
    source = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .withColumn("__tie", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order))
    id_type = source.schema["doc_id"].dataType.simpleString()
    folder = f"{location.rstrip('/')}/tokens"

    def save(writer: TokenWriter, number: int) -> str:
        name = f"{TaskContext.get().partitionId():08d}-{number:06d}-{uuid.uuid4().hex}"
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root)
        with files.open_output_stream(f"{root}/{name}") as out:
            writer.write(out)
        return name

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_helper(WordEncoder, path).encode
        writer, number, ids, firsts, counts = TokenWriter(), 0, [], [], []

        def listed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays(ids), pa.array([save(writer, number)] * len(firsts)), pa.array(firsts, pa.int64()), pa.array(counts, pa.int64())],
                names=["doc_id", "file", "first", "n_tokens"])

        for batch in batches:
            for part in slices(batch):
                tokens = [encode(text) + end for text in part["text"].to_pylist()]
                sizes = [len(t) // 4 for t in tokens]
                firsts += (writer.count + np.cumsum([0, *sizes[:-1]])).tolist()
                counts += sizes
                ids.append(part["doc_id"])
                writer.add(np.frombuffer(b"".join(tokens), "<u4"))
                if writer.count >= file_tokens:
                    yield listed()
                    writer, number, ids, firsts, counts = TokenWriter(), number + 1, [], [], []
        if counts:
            yield listed()

    source.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, file string, first long, n_tokens long").write.parquet(
        f"{location.rstrip('/')}/documents")


def read_tokens(spark: SparkSession, location: str, with_ids: bool = True) -> DataFrame:
    """Every document of a folder of token files, read from these files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of the little-endian 32-bit ids) and, unless ``with_ids`` is false, ``ids``.
    """
    places = spark.read.parquet(f"{location.rstrip('/')}/documents")
    # One row for each file; their names ascend as the documents do.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (places.groupBy("file").agg(F.sum("n_tokens").alias("held"))
             .select("file", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before")))
    folder = f"{location.rstrip('/')}/tokens"
    id_type = places.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        for batch in batches:
            at = 0
            names, firsts, counts = (batch[c].to_pylist() for c in ("file", "first", "n_tokens"))
            while at < len(names):
                stop = at + 1
                while (stop < len(names) and names[stop] == names[at] and firsts[stop] == firsts[stop - 1] + counts[stop - 1]
                       and firsts[stop] - firsts[at] < 1_000_000):
                    stop += 1
                with system.open_input_file(f"{root}/{names[at]}") as source:
                    ids = TokenFile(source).ids(firsts[at], firsts[stop - 1] + counts[stop - 1])
                bounds = np.array([*firsts[at:stop], firsts[stop - 1] + counts[stop - 1]]) - firsts[at]
                part = batch.slice(at, stop - at)
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
                columns = [part["doc_id"], part["file"], part["first"], part["n_tokens"], pa.array(crcs, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "file", "first", "n_tokens", "ids_crc32", *["ids"] * with_ids])
                at = stop

    read = places.mapInArrow(run, f"doc_id {id_type}, file string, first long, n_tokens long, ids_crc32 long"
                                  + ", ids array<long>" * with_ids)
    return read.join(files, "file").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32",
                                           *["ids"] * with_ids)
