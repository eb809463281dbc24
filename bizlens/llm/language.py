"""Language identification with Bloom filters that answer for many languages at once.

Letters are folded to lower case and everything else to a gap; the features of a
text are its runs of four symbols around at least two letters.  A table of slots
holds a bit for each of up to 63 languages: an n-gram sets its languages' bits in
a few slots, and the AND of these slots names every language that contains it.
More languages take more tables.  The hits of each language are corrected for the
share that its bits hit by chance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.llm.texts import with_text_columns, worker_helper

SLOT_BITS = 20
#: Languages in one table; a slot is a signed 64-bit number in Spark.
TABLE_LANGUAGES = 63
#: Odd multipliers that spread an n-gram's 32-bit code over its slots.
SPREAD = (0x2C1B3C6D, 0x297A2D39, 0x1B56C4E9)
#: Odd multipliers that join four symbols into one code.
MIX = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)
UNKNOWN = "und"


def folded() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    out = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if chr(c).isalpha():
            out[c] = ord(chr(c).lower()[0])
    return out


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit codes of all n-grams of the texts, and the number of them in each text."""
    joined = "\n" + "\n\n\n".join(t or "" for t in texts) + "\n" * 5
    symbols = worker_helper(folded)[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    a, b, c, d = symbols[:-3], symbols[1:-2], symbols[2:-1], symbols[3:]
    codes = a * np.uint32(MIX[0]) + b * np.uint32(MIX[1]) + c * np.uint32(MIX[2]) + d * np.uint32(MIX[3])
    codes ^= codes >> np.uint32(15)
    inside = (b != 0) & (c != 0)
    ends = np.cumsum([len(t or "") + 3 for t in texts])
    counts = np.diff(np.concatenate([[0], np.cumsum(inside)[ends - 1]]))
    return codes[inside], counts


@dataclass(frozen=True)
class LanguageFilters:
    """Each row of ``slots`` is a table for the next 63 of ``languages``; ``chance`` is each one's rate of false hits."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Each text's likeliest language and the share of its n-grams that this language holds."""
        codes, counts = ngrams(texts)
        shift = np.uint32(32 - SLOT_BITS)
        ends = np.cumsum(counts)
        rates = np.zeros((len(self.languages), len(texts)))
        for i in range(len(self.languages)):
            table, bit = divmod(i, TABLE_LANGUAGES)
            if bit == 0:
                held = self.slots[table][(codes * np.uint32(SPREAD[0])) >> shift]
                for by in SPREAD[1:]:
                    held &= self.slots[table][(codes * np.uint32(by)) >> shift]
            running = np.concatenate([[0], np.cumsum((held >> bit) & 1, dtype=np.int64)])
            hits = running[ends] - running[ends - counts]
            rates[i] = (hits / np.maximum(counts, 1) - self.chance[i]) / (1 - self.chance[i])
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        best = rates.argmax(0)
        score = np.where(counts > 0, rates.max(0).clip(0, 1), 0.0)
        letters = [any(map(str.isalpha, t or "")) if n == 0 else True for t, n in zip(texts, counts)]
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)], score.tolist()


def fit_language_filters(labelled: DataFrame, sample_per_language: int = 3000,
                         least_documents: int = 3) -> LanguageFilters:
    """Fill the filters from documents with a ``lang``.

    About ``sample_per_language`` documents of each language are used, chosen by
    a hash of the id and text; rows without a language or text are left out.
    N-grams in fewer than ``least_documents`` of a language's documents are taken
    for noise; a language with few documents needs one for every ten, at least one.
    """
    known = labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = known.groupBy("lang").count().orderBy("lang").collect()
    languages = [r["lang"] for r in sizes]
    slots = np.zeros((-(-len(languages) // TABLE_LANGUAGES), 1 << SLOT_BITS), np.uint64 if len(languages) > 8 else np.uint8)
    if not languages:
        return LanguageFilters([], slots, np.zeros(0))
    learned = F.broadcast(labelled.sparkSession.createDataFrame(
        [(r["lang"], *divmod(i, TABLE_LANGUAGES), min(1.0, sample_per_language / r["count"]),
          max(1, min(least_documents, r["count"] // 10))) for i, r in enumerate(sizes)],
        "lang string, table int, bit int, share double, least int"))
    chosen = known.join(learned, "lang").where(
        F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 50)), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def distinct(texts: list[str | None]) -> list:
        codes, counts = ngrams(texts)
        return [[np.unique(part).astype(np.int64) for part in np.split(codes, np.cumsum(counts)[:-1])]]

    found = (with_text_columns(chosen, {"code": T.ArrayType(T.LongType())}, distinct, ["lang"])
             .select("lang", F.explode("code").alias("code")).groupBy("lang", "code").count()
             .join(learned, "lang").where(F.col("count") >= F.col("least")))
    places = [F.shiftright((F.col("code") * by).bitwiseAND(0xFFFFFFFF), 32 - SLOT_BITS) for by in SPREAD]
    filled = (found.select("table", F.explode(F.array(*places)).alias("slot"), F.expr("shiftleft(1L, bit)").alias("bits"))
              .groupBy("table", "slot").agg(F.bit_or("bits").alias("bits")).toPandas())
    slots[filled["table"].to_numpy(), filled["slot"].to_numpy()] = filled["bits"].to_numpy().astype(slots.dtype)
    density = np.array([((slots[i // TABLE_LANGUAGES] >> (i % TABLE_LANGUAGES)) & 1).mean() for i in range(len(languages))])
    return LanguageFilters(languages, slots, np.minimum(density ** len(SPREAD), 0.99))


def identify_languages(docs: DataFrame, filters: LanguageFilters, carry: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every document, judged by its whole text.

    A text that is null, empty or without letters gets ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    return with_text_columns(docs, {"lang_pred": T.StringType(), "score": T.DoubleType()},
                             lambda texts: list(shared.value.predict(texts)), carry)


def keep_recognised(docs: DataFrame, filters: LanguageFilters, least_score: float = 0.35) -> DataFrame:
    """The documents, with their columns, in which a language holds at least ``least_score`` of the n-grams.

    Texts that are null, empty or without letters go.  Without any learned
    language there is nothing to judge by, and all documents stay.
    """
    if not filters.languages:
        return docs
    rows = docs.select(F.struct("*").alias("__row"), "text")
    judged = identify_languages(rows, filters, ["__row"])
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).select("__row.*")
