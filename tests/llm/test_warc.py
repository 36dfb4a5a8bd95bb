import io
from datetime import UTC, datetime
from uuid import UUID

import pytest
import zstandard

from aftercast.llm import queries, queries_sql, warc
from aftercast.llm.seekable import FrameReader, FrameWriter
from tests.llm.support import (
    PAGES_SCHEMA,
    assert_agrees_with_sql,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

# Synthetic pages. One payload mimics a WARC record boundary, and one URL attempts header injection.
EDGE_CASE_PAGES = [
    (9, "http://a/9", "é" * 50),
    (4, "http://a/4", "é" * 50),
    (4, "http://a/4", "é" * 50),
    (7, None, "é" * 50),
    (1, "http://a/1", "x" * 99),
    (2, "http://a/2", "x" * 99),
    (3, "http://a/3", None),
    (5, "http://a/5", ""),
    (6, "http://a/\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (-8, "http://a/8", prose(1, 200_000)),
    (None, "http://a/none", "no id"),
]


def test_pages_round_trip_and_duplicates_refer_to_lowest_page_id(build, tmp_path):
    archive_dir = str(tmp_path / "an archive")
    pages_df = with_conflicting_columns(build.frame(PAGES_SCHEMA, EDGE_CASE_PAGES))
    index_df = warc.write_archive(pages_df, archive_dir, frame_bytes=600)
    restored = warc.resolve_revisits(
        warc.read_records(index_df, archive_dir), "payload"
    ).collect()

    expected = {
        page_id: (html or "").encode()
        for page_id, _, html in EDGE_CASE_PAGES
        if page_id is not None
    }
    assert sorted((row.page_id, row.payload) for row in restored) == sorted(
        expected.items()
    )
    revisits = {
        row.page_id: row.refers_to for row in restored if row.record_type == "revisit"
    }
    assert revisits == {7: 4, 9: 4}
    urls = {row.page_id: row.url for row in restored}
    assert (urls[6], urls[7]) == ("http://a/%0D%0AWARC-Type: revisit", "about:blank")
    assert {UUID(row.record_id).version for row in restored} == {8}


def test_index_locates_records_in_zstandard_compatible_bundles(build, tmp_path):
    pages_df = build.frame(
        PAGES_SCHEMA,
        [(page_id, f"http://a/{page_id}", prose(page_id)) for page_id in range(60)],
    )
    captured_at = datetime(2026, 1, 2, tzinfo=UTC)
    index_df = warc.write_archive(
        pages_df, str(tmp_path), captured_at, frame_bytes=2000, bundle_bytes=4000
    )
    entries = index_df.collect()
    assert len({entry.bundle for entry in entries}) > 2
    assert any(entry.frame and entry.offset for entry in entries)

    for entry in entries:
        data = (tmp_path / "bundles" / entry.bundle).read_bytes()
        record = FrameReader(io.BytesIO(data)).frame(entry.frame)[entry.offset :][
            : entry.length
        ]
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert (
            f"<{entry.record_id}>\r\nWARC-Date: 2026-01-02T00:00:00Z".encode() in record
        )
        bundle_stream = zstandard.ZstdDecompressor().stream_reader(
            data, read_across_frames=True
        )
        assert record in bundle_stream.read()

    selected_df = warc.read_records(index_df.filter("page_id = 17"), str(tmp_path))
    assert collect_sorted_rows(selected_df, "page_id", "payload") == [
        (17, prose(17).encode())
    ]


def test_fetch_by_record_id_resolves_revisit_payload(build, tmp_path):
    index_df = warc.write_archive(
        build.frame(PAGES_SCHEMA, EDGE_CASE_PAGES[:6]), str(tmp_path), frame_bytes=1
    )
    record_ids = dict(collect_sorted_rows(index_df, "page_id", "record_id"))
    requested_df = build.frame(
        "record_id string",
        zip([record_ids[9], record_ids[9], record_ids[1], "unknown", None]),
    )
    fetched = collect_sorted_rows(
        warc.fetch_records(requested_df, str(tmp_path)),
        "page_id",
        "refers_to",
        "payload",
    )
    assert fetched == [(1, None, b"x" * 99), (9, 4, "é".encode() * 50)]


def test_corruption_is_detected_and_other_frames_remain_readable():
    file = io.BytesIO()
    writer = FrameWriter(file, frame_bytes=10)
    assert [writer.append(prose(seed).encode()) for seed in (1, 2)] == [(0, 0), (1, 0)]
    writer.finish()
    # Corrupt one byte of the first frame.
    file.getbuffer()[40] ^= 1
    reader = FrameReader(file)
    assert (len(reader), reader.frame(1)) == (2, prose(2).encode())
    with pytest.raises(ValueError, match="damaged"):
        reader.frame(0)
    for truncated in (file.getvalue()[:-1], b"abc"):
        with pytest.raises(ValueError, match="seek table"):
            FrameReader(io.BytesIO(truncated))


def test_empty_input_produces_empty_archive(build, tmp_path):
    index_df = warc.write_archive(build.frame(PAGES_SCHEMA, []), str(tmp_path))
    assert (
        warc.resolve_revisits(
            warc.read_records(index_df, str(tmp_path)), "payload"
        ).count()
        == 0
    )


def test_query_matches_sql(spark, data_dir):
    archived_df = queries.archive_pages(spark, data_dir)
    assert_agrees_with_sql(archived_df, queries_sql.ARCHIVED_PAYLOADS_SQL, data_dir)
