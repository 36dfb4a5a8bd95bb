"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve their input
columns, including any extra ones. Every stage treats null text as empty, reads text without
truncation, drops rows with a null ``doc_id``, and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftercast.llm.decontamination import find_contamination, with_passages
from aftercast.llm.frames import settle
from aftercast.llm.queries import pack_for_training, read_table, read_training_labels
from aftercast.llm.ranking import classify_quality
from aftercast.llm.repeats import deduplicate_substrings
from aftercast.llm.simhash import group_near_duplicates
from aftercast.operators.relational import first_per_key


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Identical texts and duplicate rows are kept or dropped together.
    """
    predictions = classify_quality(docs, read_training_labels(spark, sf_dir))
    return _exclude_docs(docs, predictions.filter("predicted = 0"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash group, deduplicated by ``doc_id``."""
    duplicates = group_near_duplicates(docs).filter("doc_id != component_id")
    nested_df = docs.select("doc_id", F.struct("*").alias("doc"))
    return first_per_key(
        _exclude_docs(nested_df, duplicates), ["doc_id"], ["doc.text"]
    ).select("doc.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen substrings of at least 100 bytes and recompute ``n_chars``.

    Documents left empty are dropped. Duplicate rows are preserved and edited identically.
    """
    deduped_df = deduplicate_substrings(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Duplicate rows are kept or dropped together.

    A long passage from an item also counts as a match, since substring deduplication may have
    removed the rest, such as a prompt shared by many items.
    """
    benchmark = with_passages(read_table(spark, sf_dir, "benchmark"))
    return _exclude_docs(docs, find_contamination(docs, benchmark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return the position of each segment."""
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    valid_docs = docs.dropna(subset="doc_id")
    ids = excluded_docs.select(F.col("doc_id").alias("unwanted_id"))
    return valid_docs.join(ids, valid_docs["doc_id"] == ids["unwanted_id"], "left_anti")
