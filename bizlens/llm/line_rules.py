"""Line-first cleaning: rules remove lines, then documents that lose too much are rejected.

Every line with a word must pass three rules: it reads as prose by its
punctuation, it is no navigation bar, and it is not a boilerplate phrase with little around it.
Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "\\x20\\x09-\\x0D"
#: What a line of prose ends with, closing quotes and brackets aside: the end marks of
#: all scripts, or any letter of the scripts that write none.
SENTENCE_END = "[.!?:;…。！？．｡।॥؟۔։።។။།\\p{IsThai}\\p{IsLao}][\"'”’»)\\]]*\\s*$"
#: Marks that make up little of ordinary prose.
NOISE = "#*$%&|<>{}[]=+~^_\\/!?"
#: Signs between the entries of menus, breadcrumbs and link lists.
SEPARATORS = "(?:\\s[|»›>·•]\\s.*){2,}"
#: Phrases of page furniture, in lower case.  They remove a line of which they are a fifth or more.
BOILERPLATE = ["all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "use of cookies",
               "accept cookies", "enable javascript", "javascript is disabled", "click here", "read more", "sign up for",
               "subscribe to our", "log in to", "share this", "follow us on", "back to top", "lorem ipsum", "skip to content"]


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once for each row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of three words that occurs twice or more."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(placed, lambda p: F.filter(p, lambda x, i: (x["h"] == F.get(p, i - 1)["h"]) | (x["h"] == F.get(p, i + 1)["h"])
                                               .eqNullSafe(True)))
        places = F.sort_array(F.transform(again, lambda x: x["i"]))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))), F.lit(0), lambda a, b: a + b))

    runs = let(words, lambda w: F.when(F.size(w) >= 3, F.slice(
        F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))), F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)))))
    return F.coalesce(let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r))), F.lit(0)).cast("long")


def passes_rules(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules."""
    noise = F.length(line) - F.length(without(line, NOISE))
    prose = line.rlike(SENTENCE_END) & (noise * 10 <= F.length(line))
    phrases = "(?i)" + "|".join(BOILERPLATE)
    furniture = line.rlike(phrases) & (5 * F.length(F.regexp_replace(line, phrases, "")) <= 4 * F.length(line))
    return prose & ~line.rlike(SEPARATORS) & ~furniture


def clean_lines(docs: DataFrame, least_words: int = 50, most_lost: float = 0.5, most_repeated: int = 50) -> DataFrame:
    """Clean every document line by line and decide whether to keep it.

    Adds ``clean_text`` (the lines that pass), ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in repeated runs of three), ``base_failed`` (fewer
    than ``least_words`` words, or over ``most_repeated`` percent of them
    repeated) and ``kept``: false if ``base_failed``, or if the removed lines held
    more than the share ``most_lost`` of the characters.  Counts are of the whole
    original text.  A null text counts as empty; input columns with these names
    are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, f"[{SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    size = F.length(without(text, " \t\n\v\f\r"))
    counted = docs.withColumns({
        "clean_text": F.array_join(F.filter(lines, passes_rules), "\n"),
        "n_words": F.size(words).cast("long"),
        "word_chars": size.cast("long"),
        "n_symbols": (F.length(text) - F.length(without(text, "#*$%&|<>"))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words),
    })
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    left = F.length(without(F.col("clean_text"), " \t\n\v\f\r"))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (left >= (1 - most_lost) * F.col("word_chars")))
