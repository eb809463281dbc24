"""Periodic runs against a search over all periods, on word sequences made up for the test."""

from __future__ import annotations

import random

from bizlens.llm.periodic import collapse_runs, periodic_runs, z_function


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i - start + period >= max(12, 2 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted((*k, p) for k, p in found.items())


def made_up_texts(count: int) -> list[str]:
    rng = random.Random(8)
    texts = []
    for _ in range(count):
        size = rng.choice([0, 5, 11, 12, 13, 30, 100, 300])
        words = [rng.choice("abcdefgh"[:rng.choice([1, 2, 8])]) for _ in range(size)]
        for _ in range(rng.randrange(4) if size > 11 else 0):
            start, period = rng.randrange(size), rng.randint(1, size // 2)
            for i in range(start + period, min(size, start + period * rng.randint(2, 6) + rng.randrange(period))):
                words[i] = words[i - period]
        texts.append(rng.choice([" ", "  ", "\n", "\t "]).join(words))
    return texts


def test_z_function():
    rng = random.Random(2)
    for _ in range(200):
        items = rng.choices([1, 2], k=rng.randint(0, 12))
        want = [next((k for k in range(len(items) - i) if items[k] != items[i + k]), len(items) - i) for i in range(len(items))]
        assert z_function(items)[1:] == want[1:]


def test_runs_and_collapsed_texts_equal_a_full_search(spark):
    texts = [*made_up_texts(300), None, "", " \n", "la " * 20_000 + "end", "  x" * 12]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, texts[6], "x"), (4, "b " * 20, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(4)
    found = {}
    for r in periodic_runs(docs).collect():
        found.setdefault((r.doc_id, r.text_key), []).append((r.start, r.length, r.period))
    got = collapse_runs(docs).collect()
    assert len(got) == len(rows)
    want = []
    for doc_id, text, _ in rows:
        words = (text or "").split(" ") if text and len(text) > 50_000 else (text or "").encode().split()
        words = [w if isinstance(w, str) else w.decode() for w in words]
        runs = [(0, 20_000, 1)] if len(words) > 20_000 else all_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((doc_id, None if text is None else " ".join(w for i, w in enumerate(words) if i not in dropped), runs))
    assert sorted(((r.doc_id, r.text, [(x.start, x.length, x.period) for x in r.runs]) for r in got), key=repr) == sorted(want, key=repr)
    assert sum(map(len, found.values())) == sum(len(runs) for runs in {(i, t): r for (i, t, _), (_, _, r) in zip(rows, want)}.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert collapse_runs(docs).collect() == [] and periodic_runs(docs).collect() == []
