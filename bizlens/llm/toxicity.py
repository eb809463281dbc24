"""Toxicity by compression distance: which of two zstandard dictionaries shortens a text more.

Texts are compressed as fixed-length word codes.  Spelled-out words would match
a dictionary in chance runs of letters, which drowns the few bytes that a short
insult saves; codes match as whole words or not at all.  One dictionary holds the
words that mark toxic documents, the other those of ordinary text; both hold the
words common everywhere, so these shorten a window alike.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.llm.texts import with_text_columns, word_codes
from bizlens.sources.sinks import pin

WINDOW_WORDS = 64
#: Bytes that the toxic dictionary must save in a window to count at each level.
SAVINGS = (3, 8)
EVERY_TEXT = 0
#: Chained matching finds every code that a dictionary holds; quicker modes overwrite some.
SETTINGS = zstandard.ZstdCompressionParameters(strategy=zstandard.STRATEGY_LAZY2, hash_log=15, chain_log=16, search_log=6,
                                               window_log=17, min_match=5, write_content_size=0, write_dict_id=0)


@dataclass
class ToxicityModel:
    """Two dictionaries of word codes and the calibrated weights of the window savings."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("toxic", "ordinary", "weights")}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.ordinary, self.toxic):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=SETTINGS)
            out.append(zstandard.ZstdCompressor(dict_data=words, compression_params=SETTINGS))
        return out

    def savings(self, texts: list[str | None]) -> np.ndarray:
        """For each text the share of its windows at each level of SAVINGS, and the mean saved bytes."""
        ordinary, toxic = (c.compress for c in self.compressors)
        codes, counts = word_codes(True)(texts)
        raw, at, out = codes.tobytes(), 0, np.zeros((len(texts), len(SAVINGS) + 1))
        for i, n in enumerate(8 * counts):
            windows = [raw[j:min(j + 8 * WINDOW_WORDS, at + n)] for j in range(at, at + n, 8 * WINDOW_WORDS)]
            at += n
            if windows:
                saved = np.array([len(ordinary(w)) - len(toxic(w)) for w in windows])
                out[i] = [*((saved >= k).mean() for k in SAVINGS), saved.clip(-8, 40).mean() / 8]
        return out

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-(self.savings(texts) @ self.weights[1:] + self.weights[0])))


def _calibrate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, intercept first, by Newton's method with a slight pull to 0."""
    x = np.column_stack([np.ones(len(x)), x])
    weights, pull = np.zeros(x.shape[1]), np.diag([1e-3, *[0.05] * (x.shape[1] - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve((x.T * (p * (1 - p))) @ x + pull, x.T @ (y - p) - pull @ weights)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = 20_000,
                 common_words: int = 300, marking_words: int = 4000) -> ToxicityModel:
    """Learn from documents that ``labels`` marks with 0 or 1.

    About ``sample_rows`` labelled rows are used, chosen by a hash of the id, and
    of equal texts one.  Three quarters fill the dictionaries and the rest
    calibrates the weights.  Rows without an id, text or label are left out;
    without any row every text scores 0.5.
    """
    marked = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", F.col(label).alias("y"))
    share = min(1.0, sample_rows / max(1, marked.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = (docs.select("doc_id", "text").where(F.col("text").isNotNull() & (place < share * 1_000_000))
              .join(marked, "doc_id").dropDuplicates(["text"]))
    learning = F.pmod(F.xxhash64("text"), F.lit(4)) > 0

    def distinct(texts: list[str | None]) -> list:
        """Each text's distinct codes, and EVERY_TEXT to count the texts themselves."""
        codes, counts = word_codes(True)(texts)
        return [[np.append(np.unique(part).view(np.int64), EVERY_TEXT) for part in np.split(codes, np.cumsum(counts)[:-1])]]

    words = pin(with_text_columns(chosen.where(learning), {"codes": T.ArrayType(T.LongType())}, distinct, ["y"])
                .select("y", F.explode("codes").alias("code")).groupBy("code")
                .agg(F.sum("y").cast("double").alias("t"), F.sum(1 - F.col("y")).cast("double").alias("o"))
                .where((F.col("t") + F.col("o") >= 5) | (F.col("code") == EVERY_TEXT)), "toxicity_words")
    n = words.where(F.col("code") == EVERY_TEXT).first() or {"t": 0, "o": 0}
    words = (words.where(F.col("code") != EVERY_TEXT)
             .withColumn("odds", F.log((F.col("t") + 0.5) / (n["t"] + 1) / ((F.col("o") + 0.5) / (n["o"] + 1))))
             .withColumn("sure", F.col("odds") / F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("o") + 0.5))))

    def dictionary(rows: DataFrame, order: str, limit: int) -> bytes:
        """Codes of the first rows in this order, the first of them last, where matches cost least."""
        found = rows.orderBy(F.desc(order), "code").limit(limit).toPandas()["code"].to_numpy(np.int64)
        return found[::-1].tobytes()

    common = dictionary(words.where(F.abs("odds") < 1), "o", common_words)
    toxic = dictionary(words.where((F.col("sure") > 3.7) & (F.col("odds") > 1.4)), "sure", marking_words)
    ordinary = dictionary(words.where((F.col("sure") < -3.7) & (F.col("odds") < -1.4)), "o", marking_words)
    model = ToxicityModel(toxic + common or bytes(8), ordinary + common or bytes(8))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = with_text_columns(chosen.where(~learning), {"saved": T.BinaryType()},
                             lambda texts: [[row.tobytes() for row in shared.value.savings(texts)]], ["y"]).toPandas()
    x = np.frombuffer(b"".join(rest["saved"]), float).reshape(-1, len(SAVINGS) + 1)
    model.weights = _calibrate(x, rest["y"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, carry: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, to every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, {"score": T.DoubleType()}, lambda texts: [shared.value.predict(texts)], carry)
