"""Queries that run each operator on a full table in a data directory, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aftercast.llm import chat, warc
from aftercast.llm.decontamination import flag_contaminated
from aftercast.llm.host_rules import apply_host_rules
from aftercast.llm.main_text import extract_main_text
from aftercast.llm.packing import list_pieces, pack_documents
from aftercast.llm.ranking import classify_quality
from aftercast.llm.repeats import remove_repeated_bytes
from aftercast.llm.simhash import group_near_duplicates
from aftercast.llm.tokens import TextEncoder, resolve_tokenizer_path
from aftercast.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rule_table
from aftercast.storage import scratch_folder

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
CHAT_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of the documents whose labels are held out for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 2048-token sequences and return one row per piece."""
    path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    encoder = TextEncoder(docs.sparkSession, path, word_by_word=True)
    return list_pieces(pack_documents(docs, encoder, END_OF_DOCUMENT))


def chat_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format plain-text turns and compute each conversation's digest from the formatted output."""
    encoder = TextEncoder(
        turns.sparkSession, resolve_tokenizer_path(CHAT_TOKENIZER, tokenizer_dir)
    )
    formatted = chat.format_conversations(chat.with_text_parts(turns), encoder)
    return chat.digest_conversations(formatted)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, then read back each payload's size, digest and record metadata."""
    archive_dir = output_dir or scratch_folder(spark, "archive")
    index = warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    payload_metrics = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = (
        warc.read_records(index, archive_dir)
        .withColumns(payload_metrics)
        .drop("payload", "url")
    )
    resolved = warc.resolve_revisits(records, *payload_metrics)
    return resolved.select(
        "page_id", *payload_metrics, "record_type", "refers_to", "record_id"
    )


def evaluate_host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics and whether the document and its source pass."""
    return apply_host_rules(read_table(spark, data_dir, "documents"))


def summarize_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts and a digest of the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out().alias("held_out")
    scored = classify_quality(docs, read_training_labels(spark, data_dir))
    return scored.select("doc_id", held_out, "score", "predicted", "strength")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def list_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return pack_for_training(read_table(spark, data_dir, "documents"))


def flag_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def evaluate_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, along with the matching rule."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
