"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what the next one
reads; all but the last return the columns of the documents.  Between stages the
rows are stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.decontamination import remove_contaminated
from bizlens.llm.language import fit_language_filters, keep_recognised
from bizlens.llm.near_duplicates import keep_first
from bizlens.llm.packing import pack_documents
from bizlens.llm.repeated_text import remove_repeats
from bizlens.sources.sinks import materialize
from bizlens.sources.tables import table_path


def recognised_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that read like none of the languages that the corpus names."""
    return keep_recognised(docs, fit_language_filters(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_first(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds, and count the characters anew."""
    cut = remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def without_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", recognised_languages),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark items", without_test_items),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder; one row per packed piece."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '_')}")
    return STAGES[-1][1](spark, docs, data_dir)
