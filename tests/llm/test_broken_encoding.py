"""Tests for invalid UTF-8, which occurs in web crawls. Inputs are synthetic and deliberately corrupted."""

import hashlib

import pytest
from pyspark.sql import functions as F

from aftercast.llm import queries, warc
from aftercast.llm.decontamination import find_contamination
from aftercast.llm.host_rules import measure_texts
from aftercast.llm.main_text import INITIAL_WEIGHTS, extract_main_text
from aftercast.llm.simhash import fingerprint, fingerprint_texts
from tests.support import collect_sorted_rows

INVALID_UTF8 = b"<article>one \xff two three"
REPAIRED_UTF8 = INVALID_UTF8.decode(errors="replace").encode()

TEXT_TRANSFORMS = {
    "chat": queries.chat_digests,
    "decontamination": lambda df: find_contamination(df, df),
    "extraction": lambda df: extract_main_text(df, INITIAL_WEIGHTS.values()),
    "packing": queries.pack_for_training,
    "rules": measure_texts,
}


def make_single_row_df(spark, data):
    """Build a single-row DataFrame usable as a document, page, benchmark item or chat turn."""
    id_cols = (
        F.lit(1).alias(name)
        for name in ("doc_id", "page_id", "item_id", "conv_id", "turn")
    )
    text_cols = (
        F.lit(data).cast("string").alias(name)
        for name in ("text", "html", "url", "role")
    )
    return spark.range(1, numPartitions=1).select(*id_cols, *text_cols)


@pytest.mark.parametrize("name", TEXT_TRANSFORMS)
def test_invalid_byte_decodes_as_replacement_character(spark, name):
    transform = TEXT_TRANSFORMS[name]
    actual, expected = (
        transform(make_single_row_df(spark, data)).collect()
        for data in (INVALID_UTF8, REPAIRED_UTF8)
    )
    assert len(actual) == 1 and actual == expected


def test_archives_and_fingerprints_use_raw_bytes(spark, tmp_path):
    df = make_single_row_df(spark, INVALID_UTF8)
    archive_dir = str(tmp_path)
    records_df = warc.read_records(warc.write_archive(df, archive_dir), archive_dir)
    assert (
        records_df.select(F.sha2("payload", 256)).first()[0]
        == hashlib.sha256(INVALID_UTF8).hexdigest()
    )
    assert collect_sorted_rows(fingerprint_texts(df)) == [
        (1, fingerprint(INVALID_UTF8))
    ]
