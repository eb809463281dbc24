"""The operators applied to the tables of a data folder with production settings.

Every job takes ``(spark, data_dir)`` and covers all rows and whole texts of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.decontamination import find_items
from bizlens.llm.language import fit_language_filters, identify_languages
from bizlens.llm.language_model import score_texts
from bizlens.llm.line_rules import clean_lines
from bizlens.llm.near_duplicates import near_duplicates
from bizlens.llm.packing import pack_documents
from bizlens.llm.quality import fit_quality, score_quality, with_features
from bizlens.llm.repeated_text import repeated_units
from bizlens.llm.sharding import shard_by_bytes
from bizlens.llm.texts import id_remainder, read_documents
from bizlens.llm.token_files import read_tokens, write_tokens
from bizlens.llm.toxicity import fit_toxicity, score_toxicity
from bizlens.sources.sinks import new_location, pin
from bizlens.sources.tables import table_path


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies when all are packed into sequences of 4096 tokens."""
    return pack_documents(read_documents(spark, data_dir), with_ids=False)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one in three is held out from learning."""
    docs = read_documents(spark, data_dir)
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    filters = fit_language_filters(docs.where(~held_out))
    return (identify_languages(docs, filters, ["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality for every document; one labelled row in five is held out."""
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    featured = pin(with_features(read_documents(spark, data_dir), ["doc_id"]), "quality_features")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = fit_quality(featured, labels.where(~held_out))
    return (score_quality(featured, model)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of toxicity for every document; one labelled row in five is held out."""
    docs = read_documents(spark, data_dir)
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = fit_toxicity(docs, labels.where(~held_out))
    return (score_toxicity(docs, model, ["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item's id; one row per pair."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = find_items(read_documents(spark, data_dir), items, carry=["doc_id"])
    return found.select("doc_id", F.explode("items").alias("item_id"))


def line_cleaning_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether line cleaning keeps it."""
    return clean_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def equal_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, with each text's checksum."""
    return shard_by_bytes(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id of its group of near-duplicates and its number of links."""
    return near_duplicates(read_documents(spark, data_dir)).select("doc_id", F.col("group_id").alias("class_id"), "links")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeated units of text that deduplication removes, by document and original offsets."""
    return repeated_units(read_documents(spark, data_dir)).select("doc_id", "start", "end")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under word frequencies and under the model; one in seven is held out."""
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    docs = read_documents(spark, data_dir).select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, ~F.col("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to new files; return where each document lies and its checksum, read from them."""
    location = new_location(spark, "corpus/tokens")
    write_tokens(read_documents(spark, data_dir), location)
    return read_tokens(spark, location, with_ids=False)
