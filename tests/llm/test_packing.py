"""Packing: tokens survive whole, sequences never overflow, and little room is left."""

from __future__ import annotations

import os
import random
import zlib

import pytest
from tokenizers import Tokenizer

from bizlens.llm.packing import WordEncoder, best_fit, close_gaps, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = ["", "  \n\t ", "The cat's naïve café, isn't it?", "a<|endoftext|>b <|startoftext|>", "ÀÉ ΣΑΣ İstanbul 1234",
             "x y z\x1cq", "é ño", "漢字かな交じり文 🙂👍🏽", "word " * 9000]


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_ids_equal_those_of_the_tokenizer(text):
    want = Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).ids
    got = WordEncoder(PATH).encode(text)
    assert [int.from_bytes(got[i:i + 4], "little") for i in range(0, len(got), 4)] == want


def naive_best_fit(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= n]
        if fits:
            best = min(fits, key=rooms.__getitem__)
            rooms[best] -= n
        else:
            rooms.append(capacity - n)
    return len(rooms)


def test_tree_finds_as_few_sequences_as_a_full_search():
    rng = random.Random(5)
    for capacity in (7, 16, 100):
        lengths = [rng.randint(1, capacity) for _ in range(300)]
        assert best_fit(lengths, capacity)[1] == naive_best_fit(lengths, capacity)


def test_pieces_restore_every_document(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["alpha", "beta", "gamma!", "δέλτα"], k=rng.randint(1, 60))) for _ in range(200)]
    rows = [(i, t, "x") for i, t in enumerate([*texts, *ODD_TEXTS, None])] + [(None, "no id", "x"), (3, texts[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    out = pack_documents(docs, PATH, capacity=64, group_tokens=2000).collect()
    whole, sequences = {}, {}
    for r in sorted(out, key=lambda r: r.start):
        assert r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if r.doc_id != 3:
            whole.setdefault(r.doc_id, []).extend(r.ids)
    tokenizer = Tokenizer.from_file(PATH)
    for doc_id, text, _ in rows:
        if doc_id != 3:
            assert whole[doc_id] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64


@pytest.mark.parametrize("capacity", [64, 100])
def test_small_groups_leave_little_padding(capacity):
    rng = random.Random(6)
    for count in (1, 2, 5, 40):
        lengths = [rng.randint(1, 3 * capacity // 2) for _ in range(count)]
        placed, sequences = close_gaps(*best_fit(lengths, capacity), lengths, capacity)
        tokens, filled = set(), {}
        for i, start, sequence, offset, n in placed:
            tokens |= {(i, k) for k in range(start, start + n)}
            filled.setdefault(sequence, []).append((offset, n))
        assert len(tokens) == sum(lengths) == sum(p[4] for p in placed) and len(filled) <= sequences
        for pieces in filled.values():
            pieces.sort()
            size = sum(n for _, n in pieces)
            assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
            assert capacity - capacity // 16 <= size <= capacity or size & size - 1 == 0


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
