"""Spelling variants against a comparison of all pairs of words, on words made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from bizlens.llm.spelling import count_words, near_words, spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    return a != b and len(b) - len(a) < 2 and any(
        a[:i] + a[i + (len(a) == len(b)):] == b[:i] + b[i + 1:] for i in range(len(b)))


def made_up_words(count: int) -> dict[str, int]:
    """Words of few letters and their misspellings."""
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 12))) for _ in range(count)}
    for word in sorted(words)[::2]:
        at = rng.randrange(len(word) + 1)
        words |= {word[:at] + "x" + word[at:], word[:at] + word[at + 1:], word[:at] + "b" + word[at + 1:]}
    return {w: rng.choice([3, 4, 6, 8, 12, 30]) for w in sorted(words) if len(w) >= 5}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    words = made_up_words(250)
    near = {a: [b for b in words if one_edit_apart(a, b)] for a in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-words[w], w), default=None)
        form[word] = best if best and words[best] >= 2 * words[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    table = spark.createDataFrame(list(words.items()), "word string, n long")
    pairs = near_words(table).collect()
    assert sorted((p.word, p.near) for p in pairs) == sorted((a, b) for a in near for b in near[a])
    got = {tuple(r) for r in spelling_variants(table).select("word", "n", "n_near", "form", "form_n", "root").collect()}
    assert got == {(w, n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}


def test_counts_cover_whole_texts(spark):
    rows = [(1, None, 1), (2, "", 1), (3, "Straße straße STRASSE École école École, a-b", 1), (4, "straße " * 50_000, 1),
            (4, "straße " * 50_000, 1), (None, "École!école?Ünder×under", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long")
    want = Counter(w for _, t, _ in rows for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    got = {r.word: r.n for r in count_words(docs).collect()}
    assert got == {w: n for w, n in want.items() if n >= 3 and len(w) >= 5}
    assert got["straße"] == 100_002


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling_variants(count_words(docs)).collect() == []
