"""Packing of tokenized documents into training sequences of a fixed length.

Best-fit decreasing: a document longer than a sequence is first cut into full
sequences; what remains of all documents is placed from the longest piece to
the shortest, each into the open sequence with the least sufficient room.  A
segment tree over remaining room finds that sequence in a few steps.  Sequences
that stay far from full are joined and cut again without any padding.

Every task packs the documents of its own partition in bounded groups, so no
token is shuffled and memory does not grow with the table.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bizlens.llm.texts import slices, worker_helper

#: Distinct words whose ids a worker remembers before it starts anew.
REMEMBERED_WORDS = 600_000


def byte_symbols() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers.

    The tokenizer drops white space and never joins across it, so the ids of a
    text are those of its words in order, and each distinct word is encoded once:
    normalised, split by the tokenizer's own pattern, and each piece merged.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        splitter = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]
        self.split = regex.compile(splitter["pattern"]["Regex"]).findall
        self.normalize = self.tokenizer.normalizer.normalize_str
        self.merge = self.tokenizer.model.tokenize
        self.symbols = byte_symbols()
        self.pieces: dict[str, bytes] = {}
        self.words: dict[bytes, bytes] = {}

    def _ids(self, ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        found = self.pieces.get(piece)
        if found is None:
            symbols = piece.encode().decode("latin-1").translate(self.symbols)
            found = self.pieces[piece] = self._ids([token.id for token in self.merge(symbols)])
        return found

    def _word(self, word: str) -> bytes:
        word = word.lower() if word.isascii() else self.normalize(word)
        return self._piece(word) if word.isalpha() else b"".join(map(self._piece, self.split(word)))

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self._ids(self.tokenizer.encode(text, add_special_tokens=False).ids)
        words = text.encode().split()
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
            self.pieces.clear()
        for word in set(words).difference(self.words):
            self.words[word] = self._word(word.decode())
        return b"".join(map(self.words.__getitem__, words))


class OpenSequences:
    """Open sequences by remaining room, under a segment tree of counts."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``length``."""
        node = self.leaves + length
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self.leaves:
                node *= 2
                node += not self.count[node]
        room = node - self.leaves
        self._change(room, -1)
        return self.by_room[room].pop(), room


def best_fit(lengths: list[int], capacity: int) -> tuple[list[tuple[int, int, int, int]], int]:
    """Place documents of the given lengths; return (document, start, sequence, offset), and the count of sequences."""
    placed, rest, sequences = [], [], 0
    for i, n in enumerate(lengths):
        full = n - n % capacity
        for start in range(0, full, capacity):
            placed.append((i, start, sequences, 0))
            sequences += 1
        if n > full:
            rest.append((n - full, i, full))
    rest.sort(key=lambda piece: (-piece[0], piece[1]))
    open_sequences = OpenSequences(capacity)
    for n, i, start in rest:
        found = open_sequences.take_tightest(n)
        if found is None:
            found = sequences, capacity
            sequences += 1
        sequence, room = found
        placed.append((i, start, sequence, capacity - room))
        if room > n:
            open_sequences.add(sequence, room - n)
    return placed, sequences


def close_gaps(placed: list[tuple[int, int, int, int]], sequences: int, lengths: list[int],
               capacity: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Add the length to each placed piece, and cut anew what lies in sequences less than 15/16 full.

    Their pieces form full sequences and, for the last tokens, sequences whose
    lengths are falling powers of two, which need no padding.
    """
    pieces, filled = [], [0] * sequences
    for i, start, sequence, offset in placed:
        n = min(capacity, lengths[i] - start)
        pieces.append((i, start, sequence, offset, n))
        filled[sequence] += n
    loose = {s for s, n in enumerate(filled) if n < capacity - capacity // 16}
    kept = [p for p in pieces if p[2] not in loose]
    left = sum(filled[s] for s in loose)
    size = offset = 0
    for i, start, _, _, n in sorted((p for p in pieces if p[2] in loose), key=lambda p: (p[2], p[3])):
        while n:
            if offset == size:
                size = capacity if left >= capacity else 1 << left.bit_length() - 1
                offset, sequences = 0, sequences + 1
            part = min(n, size - offset)
            kept.append((i, start, sequences - 1, offset, part))
            start, n, offset, left = start + part, n - part, offset + part, left - part
    return kept, sequences


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096,
                   end_id: int = 2, group_tokens: int = 8_000_000, with_ids: bool = True) -> DataFrame:
    """Cut and place all documents; one row per piece.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.  ``end_id`` closes each document,
    so an empty or missing text is one token long.  A task packs groups of about
    ``group_tokens`` tokens.  A sequence is to be padded to ``capacity`` unless its
    length is a power of two; such short ones, at most one of each length, close
    a group.  A repeated row is packed as often as it occurs, and
    columns besides ``doc_id`` and ``text`` are left out.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids_crc32`` (of the little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id``, ``offset`` (within the sequence) and, unless ``with_ids`` is
    false, ``ids``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    source = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def pieces(ids: list, tokens: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        lengths = [len(t) // 4 for t in tokens]
        placed, sequences = close_gaps(*best_fit(lengths, capacity), lengths, capacity)
        parts = [tokens[i][4 * start:4 * (start + n)] for i, start, _, _, n in placed]
        columns = {
            "doc_id": ids.take(pa.array([p[0] for p in placed], pa.int64())),
            "start": pa.array([p[1] for p in placed], pa.int64()),
            "length": pa.array([p[4] for p in placed], pa.int64()),
            "ids_crc32": pa.array([zlib.crc32(b) for b in parts], pa.int64()),
            "doc_tokens": pa.array([len(tokens[p[0]]) // 4 for p in placed], pa.int64()),
            "sequence_id": pa.array([first + p[2] for p in placed], pa.int64()),
            "offset": pa.array([p[3] for p in placed], pa.int64()),
        }
        if with_ids:
            bounds, at = [0], 0
            for b in parts:
                bounds.append(at := at + len(b) // 4)
            values = pa.Array.from_buffers(pa.int32(), at, [None, pa.py_buffer(b"".join(parts))])
            columns["ids"] = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
        return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns)), first + sequences

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_helper(WordEncoder, path).encode
        first = TaskContext.get().partitionId() << 40
        ids, tokens, size = [], [], 0
        for batch in batches:
            for part in slices(batch):
                ids.append(part["doc_id"])
                for text in part["text"].to_pylist():
                    tokens.append(encode(text) + end)
                    size += len(tokens[-1]) // 4
                if size >= group_tokens:
                    packed, first = pieces(pa.concat_arrays(ids), tokens, first)
                    yield packed
                    ids, tokens, size = [], [], 0
        if tokens:
            yield pieces(pa.concat_arrays(ids), tokens, first)[0]

    return source.mapInArrow(run, f"doc_id {id_type}, start long, length long, ids_crc32 long, "
                                  "doc_tokens long, sequence_id long, offset long"
                                  + (", ids array<int>" if with_ids else ""))
