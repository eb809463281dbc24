"""Grouping of words that are spelling variants of each other, by asymmetric chunks.

Two words are near if one letter inserted, deleted or replaced turns one into the
other.  One word is cut into two disjoint chunks, its halves.  An edit spoils at most
one of them, so the other one stands in the near word too, moved by at most one place.
Half a word is still common to many words, so the spoiled half is cut in two again, of
which one part is intact as well.  The near word contributes its substrings at all
places where these chunks can lie, an equality join on them finds the candidates, and
each candidate is verified.

Each word also has a form, the near word that is used most, if that is used at least
twice as often; following forms to the last gives the root of a group of variants.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.texts import slices
from bizlens.sources.sinks import pin

#: Letters of words: the basic alphabet and the accented letters of Western European languages.
LETTERS = "a-zÀ-ÿ"
#: Distinct words that a task counts before it hands on its counts and starts anew.
COUNTED_WORDS = 300_000


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all texts.

    Words are unbroken runs of LETTERS, with A to Z in lower case.  Words of fewer than
    ``least_letters`` letters or ``least_count`` occurrences are left out.  Null and
    empty texts have no words; repeated rows count as often as they occur.
    """
    words = re.compile(f"[{LETTERS}]{{{least_letters},}}").findall

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for part in slices(batch):
                for text in part["text"].to_pylist():
                    # Lower-casing bytes changes A to Z alone.
                    counts.update(words((text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return (docs.select("text").mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _without(word: Column, size: Column, length: Column) -> list[Column]:
    """What is left of a word when each quarter of a near word of ``length`` letters is taken out.

    Quarters are the halves of the two halves.  Letters before the quarter keep their
    place; letters after it keep their distance from the end of the word.
    """
    half = F.floor(length / 2).cast("int")
    cuts = [F.lit(0), F.floor(half / 2).cast("int"), half, half + F.floor((length - half) / 2).cast("int"), length]
    return [F.concat(F.substring(word, F.lit(1), start), F.lit(" "), F.substring(word, size - (length - end) + 1, size))
            for start, end in zip(cuts, cuts[1:])]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``near`` of distinct words that are one edit apart, in both directions.

    ``words`` holds each ``word`` once, of four letters or more; the count ``n`` of the near one is carried.
    """
    size = F.length("word")

    def keys(length: Column) -> list[Column]:
        return [F.xxhash64(length, F.lit(i), part) for i, part in enumerate(_without(F.col("word"), size, length))]

    chunks = words.select("word", F.posexplode(F.array(*keys(size))).alias("quarter", "key"))
    grams = words.select(F.col("word").alias("near"), "n", F.explode(F.array(*keys(size - 1), *keys(size), *keys(size + 1))).alias("key"))
    # A letter added or lost at a border leaves several keys intact; such a pair counts for the first of them.
    same = [a == b for a, b in zip(_without(F.col("word"), size, size), _without(F.col("near"), F.length("near"), size))]
    first = F.coalesce(*[F.when(equal, i) for i, equal in enumerate(same)])
    return (chunks.join(grams, "key").where((F.levenshtein("word", "near", 1) == 1) & (first == F.col("quarter")))
            .select("word", "near", "n"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """The near words, form and root of every word of a table of distinct ``word`` and count ``n``.

    Returns ``word``, ``n``, ``n_near`` (number of near words), ``form``, ``form_n`` and
    ``root``.  Of near words used equally often, the first in code-point order is the
    form.  A word without a form is its own root.
    """
    words = pin(words, "spelling_words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("rank"), F.col("near").alias("form"))).alias("best"))
    used = F.col("best.rank") <= -2 * F.col("n")
    found = pin(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(used, F.col("best.form")).alias("form"), F.when(used, -F.col("best.rank")).alias("form_n")), "spelling_forms")
    # Each form is used at least twice as often as its word, so chains are short; every pass doubles the step.
    steps = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = pin(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                    "spelling_roots")
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))
