"""Token files: ids come back whole and in order, from a whole read and one by one."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyarrow.fs import FileSystem
from tokenizers import Tokenizer

from bizlens.llm.token_files import TokenFile, TokenWriter, read_tokens, write_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 5000])
def test_any_range_of_ids_reads_back(count):
    rng = random.Random(count)
    ids = np.array([rng.randrange(256 ** rng.randint(1, 4)) for _ in range(count)], np.uint32)
    writer = TokenWriter()
    for part in np.array_split(ids, 3):
        writer.add(part)
    sink = pa.BufferOutputStream()
    writer.write(sink)
    file = TokenFile(pa.BufferReader(sink.getvalue()))
    assert len(file) == count
    assert [file[i] for i in range(0, count, 7)] == ids[::7].tolist()
    for _ in range(50):
        start, stop = sorted(rng.choices(range(count + 1), k=2))
        assert file.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        file[count]


def test_documents_lie_in_files_in_order_of_their_ids(spark, scratch_dir):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["alpha", "beta", "gamma!", "δέλτα", "zyx"], k=rng.randint(0, 60))) for _ in range(150)]
    rows = [(i, t, "x") for i, t in enumerate([*texts, None, "", " \n ", "word " * 9000])] + [(7, texts[7], "x"), (8, "twice", "y"), (None, None, "z")]
    rng.shuffle(rows)
    location = f"file://{scratch_dir}/token_files"
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string, file string").repartition(5), location, PATH, file_tokens=700)
    found = sorted(read_tokens(spark, location).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(PATH)
    want = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t, _ in rows]
    assert sorted(((r.doc_id is not None, r.doc_id, r.ids) for r in found), key=repr) == sorted(((i is not None, i, ids) for i, ids in want), key=repr)
    ids_in_order = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert ids_in_order == sorted(ids_in_order)
    at = 0
    for r in found:
        assert (r.start, r.n_tokens) == (at, len(r.ids))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        at += r.n_tokens
    place = spark.read.parquet(f"{location}/documents").where("doc_id = 11").first()
    files, root = FileSystem.from_uri(f"{location}/tokens/{place.file}")
    with files.open_input_file(root) as source:
        file = TokenFile(source)
        assert [file[place["first"] + i] for i in range(place.n_tokens)] == dict(want)[11]


def test_empty_table(spark, scratch_dir):
    location = f"file://{scratch_dir}/no_tokens"
    write_tokens(spark.createDataFrame([], "doc_id string, text string"), location, PATH)
    assert read_tokens(spark, location).collect() == []
