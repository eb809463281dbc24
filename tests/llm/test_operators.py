"""The corpus operators against brute-force versions and held-out rows, on rows made up for the tests.

ODD_ROWS has missing ids and texts, blank and long texts, repeated rows and
columns whose names an operator also uses.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.llm.decontamination import find_items, remove_contaminated
from bizlens.llm.language import fit_language_filters, identify_languages, keep_recognised
from bizlens.llm.language_model import score_texts, tokens
from bizlens.llm.line_rules import clean_lines
from bizlens.llm.near_duplicates import keep_first, near_duplicates
from bizlens.llm.quality import FEATURES, features, fit_quality, score_quality, with_features
from bizlens.llm.repeated_text import remove_repeats, repeated_units
from bizlens.llm.sharding import shard_by_bytes
from bizlens.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, score string, size string, shard string, items string, kept string"
SYLLABLES = ["ka", "to", "mi", "ren", "sol", "ba", "du", "vi", "lor", "esh"]


def words(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def prose(rng, n):
    """Sentences of random words on lines of up to three sentences."""
    out = []
    while n > 0:
        k = rng.randint(4, 12)
        out.append(" ".join(words(rng, k)).capitalize() + "." + rng.choice([" ", " ", "\n"]))
        n -= k
    return "".join(out).strip()


def table(spark, texts, first=0):
    rows = [(i, t, *"abcde") for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    rng = random.Random(9)
    long_text = prose(rng, 30_000)
    rows = [(1, None), (2, ""), (3, " \n\t\n "), (4, long_text), (5, long_text), (5, long_text), (None, "Ba to mi."),
            (None, None), (6, "one"), (7, "1234 !! ??"), (8, "a\x1cb   c"), (9, "x\n\n\nx\n\nx"), (10, "Ba to mi.")]
    return spark.createDataFrame([(*r, *"abcde") for r in rows], SCHEMA)


def same_ids(out, docs):
    return Counter(r.doc_id for r in out.select("doc_id").collect()) == Counter(r.doc_id for r in docs.select("doc_id").collect())


def test_line_rules_count_as_plain_code_does(spark, odd):
    rng = random.Random(3)
    texts = [prose(rng, n) for n in (60, 200, 900)]
    texts += [texts[0] + "\n" + texts[0], "spam and eggs " * 40, "#a $$b |c| <d>\n" * 30]
    got = {r.doc_id: r for r in clean_lines(table(spark, texts, 100).union(odd)).collect()}
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for i, text in [*enumerate(texts, 100), *((r.doc_id, r.text) for r in odd.collect() if r.doc_id)]:
        w = word.findall(text or "")
        runs = list(zip(w, w[1:], w[2:]))
        counts = Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if counts[run] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if word.search(line)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))


def test_line_rules_keep_prose_and_reject_furniture(spark):
    rng = random.Random(4)
    good = prose(rng, 300)
    menu = "\n".join(" | ".join(words(rng, 6)) for _ in range(40))
    notice = "\n".join(f"{' '.join(words(rng, 8))}, all rights reserved." for _ in range(30))
    got = {r.doc_id: r for r in clean_lines(table(spark, [good, menu, notice, good + "\nHome | News | About | Help"])).collect()}
    assert [got[i].kept for i in range(4)] == [True, False, False, True]
    assert got[3].clean_text == "\n".join(line for line in good.split("\n") if line)


def test_prose_of_all_scripts_and_articles_on_one_line_stay(spark):
    rng = random.Random(6)
    letters = {"hindi": ("कखगचजटडतदनपबमयरलवसह", "।"), "arabic": ("ابتثجحدرسشصطعفقكلمنهوي", "؟"), "thai": ("กขคงจชซดตทนบปผพมยรลวสห", "")}
    texts = []
    for script, end in letters.values():
        lines = [" ".join("".join(rng.choices(script, k=5)) for _ in range(12)) + end for _ in range(12)]
        texts.append("\n".join(lines))
    article = prose(rng, 150).replace("\n", " ")
    texts.append(article + " To learn how it ended, read more next week.")
    assert [r.kept for r in clean_lines(table(spark, texts)).orderBy("doc_id").collect()] == [True] * 4


def test_toxicity_and_quality_on_held_out_rows(spark, odd):
    rng = random.Random(5)
    texts, labels = [], []
    for i in range(600):
        w, bad = prose(rng, 120).split(" "), i % 3 == 0
        if bad:  # made-up insults
            for k in rng.sample(range(len(w)), 6):
                w[k] = rng.choice(["gronk", "zwibble", "fnordling"])
        texts.append(" ".join(w) if i % 2 else " ".join(w).upper())
        labels.append((i, int(bad), i % 2))
    docs = table(spark, texts)
    marks = spark.createDataFrame([*labels, (None, 1, 1), (7000, 0, 0)], "doc_id long, toxic int, quality int")
    model = fit_toxicity(docs, marks.where("doc_id % 5 > 0"))
    got = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert sum((got[i] >= 0.5) == bool(t) for i, t, _ in labels if i % 5 == 0) >= 115
    assert same_ids(score_toxicity(odd, model), odd)
    assert all(0 <= r.score <= 1 for r in score_toxicity(odd, model).collect())
    additive = fit_quality(with_features(docs, ["doc_id"]), marks.where("doc_id % 5 > 0"))
    got = {r.doc_id: r.score for r in score_quality(with_features(docs, ["doc_id"]), additive).collect()}
    assert sum((got[i] >= 0.5) == bool(q) for i, _, q in labels if i % 5 == 0) >= 118
    assert same_ids(score_quality(with_features(odd), additive), odd)


def test_models_without_labels_stay_neutral(spark, odd):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert {r.score for r in score_toxicity(odd, fit_toxicity(odd, none)).collect()} == {0.5}
    featured = with_features(odd)
    assert {r.score for r in score_quality(featured, fit_quality(featured, none)).collect()} == {0.5}


def test_the_most_frequent_word_is_counted_in_the_whole_text():
    text = " ".join(f"ka w{i}" for i in range(128))
    assert features(text)[FEATURES.index("top_word")] == features("x " + text + " x")[FEATURES.index("top_word")] * 258 / 256 == 0.5


def test_languages(spark, odd):
    rng = random.Random(6)
    sounds = {"aa": ["bra", "kul", "zeg"], "bb": ["fio", "neu", "lia"], "cc": ["жук", "дом", "лес"]}
    rows = []
    for i in range(300):
        lang = "aabbcc"[i % 3 * 2:i % 3 * 2 + 2]
        rows.append((i, " ".join("".join(rng.choices(sounds[lang], k=rng.randint(1, 3))) for _ in range(40)), lang))
    docs = spark.createDataFrame([*rows, (900, "bra kul", None), (901, None, "aa")], "doc_id long, text string, lang string")
    filters = fit_language_filters(docs.where("doc_id % 3 > 0 or doc_id % 2 = 0"))
    got = {r.doc_id: r for r in identify_languages(docs, filters).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert got[901].lang_pred == "und" and got[901].score == 0
    judged = {r.doc_id: r.lang_pred for r in identify_languages(odd, filters).collect() if r.doc_id}
    assert [judged[i] for i in (1, 2, 3, 7)] == ["und"] * 4
    assert {r.doc_id for r in keep_recognised(docs, filters).collect()} == set(range(300)) | {900}


def test_many_and_rare_languages_are_learned(spark):
    rng = random.Random(14)
    rows = []
    for k in range(70):
        sounds = ["".join(chr(0x4E00 + 20 * k + rng.randrange(20)) for _ in range(3)) for _ in range(6)]
        rows += [(len(rows) + i, " ".join("".join(rng.choices(sounds, k=2)) for _ in range(60)), f"l{k:02}")
                 for i in range(1 + (k < 66))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = fit_language_filters(docs)
    assert len(filters.languages) == 70
    assert all(r.lang_pred == r.lang and r.score > 0.9 for r in identify_languages(docs, filters).collect())
    assert keep_recognised(docs, filters).count() == len(rows)


def test_shards_have_equal_bytes_and_gapless_slots(spark, odd):
    rng = random.Random(7)
    copies = ["One text that fills a third of the table."] * 1000
    docs = table(spark, [prose(rng, rng.randint(5, 60)) for _ in range(2000)] + copies, 100).union(odd.where("doc_id != 4 and doc_id != 5"))
    for task_bytes in (1 << 30, 5000):
        out = shard_by_bytes(docs, 8, task_bytes=task_bytes).collect()
        assert len(out) == docs.count()
        sizes, slots = Counter(), {}
        for r in out:
            assert r.size == len((r.text or "").encode()) + 16
            sizes[r.shard] += r.size
            slots.setdefault(r.shard, []).append(r.slot)
        assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) < 1000
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_repeated_rows_are_divided_among_shards(spark):
    rng = random.Random(8)
    texts = [prose(rng, 6) for _ in range(500)]
    rows = [(i, t, {"made": "up"}) for i, t in enumerate(texts)] + [(-1, "The same row again and again.", {"a": "b"})] * 25_000 + [(-1, None, None)] * 300
    docs = spark.createDataFrame(rows, "doc_id long, text string, notes map<string,string>")
    for task_bytes in (1 << 30, 20_000):
        out = shard_by_bytes(docs, 7, task_bytes=task_bytes).collect()
        assert Counter((r.doc_id, r.text) for r in out) == Counter((i, t) for i, t, _ in rows)
        sizes, slots = Counter(), {}
        for r in out:
            sizes[r.shard] += r.size
            slots.setdefault(r.shard, []).append(r.slot)
        assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) < 500
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def brute_links(texts, threshold=0.8):
    sets = [set(zip(*(t.split()[k:] for k in range(5)))) for t in texts]
    return [{j for j, b in enumerate(sets) if j != i and len(a & b) >= threshold * len(a | b)} for i, a in enumerate(sets)]


def test_near_duplicates_equal_a_full_comparison(spark, odd, monkeypatch):
    rng = random.Random(8)
    texts = [prose(rng, 80) for _ in range(40)]
    for base in texts[:6]:
        for _ in range(12):
            w = base.split(" ")
            for k in rng.sample(range(len(w)), rng.randint(0, 3)):
                w[k] = "changed"
            texts.append(" ".join(w))
    want = brute_links(texts)
    for block in (6_000_000, 3000):
        monkeypatch.setattr("bizlens.llm.near_duplicates.BLOCK_CHARS", block)
        got = {r.doc_id: r for r in near_duplicates(table(spark, texts)).collect()}
        assert [got[i].links for i in range(len(texts))] == [len(w) for w in want]
        assert all(got[j].group_id == got[i].group_id for i, near in enumerate(want) for j in near)
        assert len({r.group_id for r in got.values()}) == sum(r.first for r in got.values())
    assert same_ids(near_duplicates(odd), odd)
    kept = Counter(r.doc_id for r in keep_first(odd).collect())
    assert kept[4] == 1 and kept[5] == 0 and kept[1] == kept[2] == kept[3] == 1


def test_repeats_go_and_offsets_hold(spark, odd):
    rng = random.Random(10)
    passage = prose(rng, 70).replace("\n", " ")
    own = [prose(rng, 90) for _ in range(6)]
    texts = [own[0] + " " + passage + " " + own[1], own[2] + "\n" + passage + "\n" + own[3], own[4], own[5] + "\n" + own[4]]
    docs = table(spark, texts)
    cut = {r.doc_id: r.text for r in remove_repeats(docs).collect()}
    assert cut[0] == texts[0] and cut[2] == texts[2]
    assert len(cut[1]) < len(own[2] + own[3]) + 100 and own[2][:60] in cut[1]
    assert own[4][-40:] not in cut[3] and own[5][:60] in cut[3]
    for r in repeated_units(docs).collect():
        assert texts[r.doc_id][r.start:r.end].strip() in passage + own[4]
    assert same_ids(remove_repeats(odd), odd)


def test_runs_of_fifty_words_go_wherever_they_begin(spark):
    rng = random.Random(13)
    texts = [words(rng, 400) for _ in range(12)]
    for i in range(1, 12):
        for n in (49, 50, 73):
            source, at, to = rng.choice(texts[:i]), rng.randrange(300), rng.randrange(len(texts[i]))
            texts[i][to:to] = source[at:at + n]
    texts.append(["ka", "to"] * 40)
    seen, want = set(), []
    for text in texts:
        gone = set()
        for k in range(len(text) - 49):
            run = tuple(text[k:k + 50])
            gone |= set(range(k, k + 50)) if run in seen else set()
            seen.add(run)
        want.append([w for k, w in enumerate(text) if k not in gone])
    cut = {r.doc_id: r.text.split() for r in remove_repeats(table(spark, ["\u00a0 ".join(t) for t in texts])).collect()}
    assert [cut[i] for i in range(13)] == want and sum(map(len, want)) < sum(map(len, texts)) - 1000


def test_contained_items_equal_a_full_search(spark, odd):
    rng = random.Random(11)
    items = [prose(rng, n) for n in (6, 12, 40, 40, 200)] + ["too short"]
    texts = [prose(rng, rng.choice([50, 400, 5000])) for _ in range(40)]
    for i in range(30):
        w = items[i % 5].split()
        if i % 4 == 3:
            w[len(w) // 2] = "changed"
        texts[i] += " " + " ".join(w).upper() + " " + prose(rng, 30)
    table_of_items = spark.createDataFrame([*enumerate(items), (90, None), (2, items[2])], "item_id long, text string")
    docs = table(spark, texts)
    edges = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~0123456789"
    runs = lambda t: set(zip(*([w.strip(edges) for w in t.lower().split()][k:] for k in range(5))))
    want = {(i, k) for i, t in enumerate(texts) for k, item in enumerate(items)
            if runs(item) and len(runs(item) & runs(t)) >= 0.8 * len(runs(item))}
    got = {(r.doc_id, k) for r in find_items(docs, table_of_items).collect() for k in r["items"]}
    assert got == want and len(want) > 20
    clean = {r.doc_id for r in remove_contaminated(docs, table_of_items).collect()}
    assert clean == set(range(40)) - {i for i, _ in want}
    assert same_ids(remove_contaminated(odd, table_of_items), odd)


def test_language_model_beats_word_frequencies(spark, odd):
    rng = random.Random(12)
    texts = [prose(rng, 80) for _ in range(300)]
    docs = table(spark, texts).union(odd.where("doc_id < 4"))
    out = score_texts(docs, docs.doc_id % 3 > 0, frequent_words=50).collect()
    counts = Counter(w for r in docs.collect() if r.doc_id % 3 for w in tokens(r.text))
    total = sum(counts.values())
    by_id = {}
    for r in out:
        by_id.setdefault(r.doc_id, []).append(r)
    for r in docs.collect():
        w = tokens(r.text)
        base = sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w)
        assert any(s.n_tokens == len(w) and s.n_known == sum(counts[x] > 0 for x in w) and s.train_tokens == total
                   and abs(s.base_score - base) < 1e-6 for s in by_id[r.doc_id])
    held = [r for r in out if r.doc_id % 3 == 0 and r.n_tokens > 50]
    assert sum(r["score"] for r in held) > sum(r.base_score for r in held)


def test_language_model_hears_the_word_before(spark):
    rng = random.Random(15)
    ring = sorted(set(words(rng, 60)))
    texts = [" ".join(ring[(start + k) % len(ring)] for k in range(40)) for start in rng.choices(range(len(ring)), k=90)]
    mixed = [" ".join(rng.sample(t.split(), 40)) for t in texts[:10]]
    out = {r.doc_id: r["score"] for r in score_texts(table(spark, texts + mixed), F.col("doc_id").between(10, 89), 20).collect()}
    assert all(out[i] > out[90 + i] + 20 for i in range(10))


def test_language_model_scores_do_not_depend_on_partitions(spark):
    rng = random.Random(16)
    docs = table(spark, [prose(rng, rng.randint(1, 90)) for _ in range(200)])
    one, many = ({r.doc_id: r["score"] for r in score_texts(docs.repartition(n, by), F.col("doc_id") > 50, 30).collect()}
                 for n, by in ((1, "doc_id"), (7, "text")))
    assert all(abs(one[i] - many[i]) < 1e-6 for i in one)


def test_language_model_stores_less_than_the_texts(spark):
    from pathlib import Path

    from bizlens.session import work_root
    rng = random.Random(17)
    ring = [f"w{i:x}" for i in range(3000)]
    texts = [" ".join(ring[int(3000 * rng.random() ** 3)] for _ in range(1000)) for _ in range(400)]
    folder = Path(work_root(spark).removeprefix("file:"))
    stored = lambda: sum(f.stat().st_size for f in folder.rglob("*.parquet"))
    before = stored()
    assert score_texts(table(spark, texts), F.col("doc_id") > 50, 1000).count() == 400
    assert stored() - before < sum(map(len, texts))


def test_word_pairs_survive_packing():
    from bizlens.llm.language_model import from_keys, pack, to_keys, unpack
    rare = [-2 ** 62, -5_000_000_000, 7_000_000_000, 2 ** 62]
    before, word = np.array([(b, w) for b in [0, 1, 9, *rare] for w in [0, 1, 9, *rare]]).T
    key, other = to_keys(before, word, 10)
    order = np.argsort(key)
    found = from_keys(*unpack(pack(key[order], other[order]), 2), 10)
    assert (found[0] == before[order]).all() and (found[1] == word[order]).all()
    assert unpack(pack(key[:1], other[:1]), 2).tolist() == [[key[0]], [other[0]]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    with_lang = spark.createDataFrame([], "doc_id long, text string, lang string")
    items = spark.createDataFrame([], "item_id long, text string")
    for out in (clean_lines(docs), shard_by_bytes(docs), near_duplicates(docs), keep_first(docs), remove_repeats(docs),
                find_items(docs, items), remove_contaminated(docs, items), score_texts(docs, docs.doc_id > 0),
                identify_languages(docs, fit_language_filters(with_lang)), with_features(docs)):
        assert out.count() == 0


def test_checksums_choose_the_same_rows_in_spark(spark):
    from bizlens.llm.texts import id_remainder
    docs = spark.range(200)
    assert all(r.m == zlib.crc32(str(r.id).encode()) % 7 for r in docs.select("id", id_remainder(docs.id, 7).alias("m")).collect())
