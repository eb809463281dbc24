"""Quality of documents: surface features of whole texts, scored by an additive model."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.llm.additive_model import AdditiveModel, fit_additive_model
from bizlens.llm.texts import with_text_columns

FEATURES = ["log_words", "word_bytes", "upper", "digits", "symbols", "marks", "beyond_ascii", "distinct_words",
            "top_word", "next_repeats", "repeated_lines", "log_line_words", "ended_lines", "marked_words"]
SYMBOLS, MARKS = b"#*$%&|<>", b"!?.,;:'\"()[]{}-_/\\@+=~^`"
ENDS = (".", "!", "?", '"', "…", ":")


def _byte_kinds() -> np.ndarray:
    """0 other, 1 upper case, 2 digit, 3 symbol, 4 punctuation mark, 5 beyond ASCII, 6 white space."""
    kinds = np.zeros(256, np.uint8)
    for kind, members in enumerate((range(65, 91), range(48, 58), SYMBOLS, MARKS, range(128, 256), b" \t\n\r\f\v"), 1):
        kinds[list(members)] = kind
    return kinds


KINDS = _byte_kinds()


def features(text: str | None) -> list[float]:
    """The values of FEATURES for a whole text; all 0 without words."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    kinds = np.bincount(KINDS[np.frombuffer(raw, np.uint8)], minlength=7)
    size = len(raw) - kinds[6]
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    return [math.log(n), size / n, *(kinds[1:6] / size), len(counts) / n ** 0.8,
            max(counts.values()) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
            1 - len(set(lines)) / len(lines), math.log(n / len(lines)),
            sum(line.rstrip().endswith(ENDS) for line in lines) / len(lines),
            sum(w[-1] in SYMBOLS for w in words) / n]


def with_features(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Add ``features``, the binary form of the 64-bit values of FEATURES, to every document."""
    return with_text_columns(docs, {"features": T.BinaryType()},
                             lambda texts: [[np.array(features(t)).tobytes() for t in texts]], carry)


def fit_quality(featured: DataFrame, labels: DataFrame, label: str = "quality",
                sample_rows: int = 40_000) -> AdditiveModel:
    """Fit the model to featured documents that ``labels`` marks with 0 or 1.

    About ``sample_rows`` labelled rows are used, chosen by a hash of the id;
    rows without an id or label are left out.
    """
    marked = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", F.col(label).alias("y"))
    share = min(1.0, sample_rows / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = featured.join(chosen, "doc_id").select("features", "y").toPandas()
    x = np.frombuffer(b"".join(rows["features"]), float).reshape(-1, len(FEATURES))
    return fit_additive_model(x, rows["y"].to_numpy(float))


def score_quality(featured: DataFrame, model: AdditiveModel) -> DataFrame:
    """Replace ``features`` by ``score``, the probability of good quality."""
    featured = featured.drop("score")

    def scores(values):
        for batch in values:
            x = np.frombuffer(b"".join(batch["features"]), float).reshape(-1, len(FEATURES))
            yield batch.drop(columns="features").assign(score=model.predict(x))

    schema = T.StructType([f for f in featured.schema if f.name != "features"] + [T.StructField("score", T.DoubleType())])
    return featured.mapInPandas(scores, schema)
