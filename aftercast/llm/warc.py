"""Web archives as WARC 1.1 records in seekable Zstandard bundles.

    <folder>/bundles/<name>.warc.zst    records, grouped into independent frames
    <folder>/index/                     Parquet: record id -> bundle, frame, offset, length

Tasks write bundles directly to the folder, which may be on any filesystem that PyArrow supports.
Each task attempt uses unique file names and Spark commits the index, so orphaned bundles from a
lost executor are never referenced.
"""

from __future__ import annotations

import re
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aftercast.llm.frames import Rows, salted_left_join, map_rows, select_pages, settle
from aftercast.llm.seekable import FrameReader, FrameWriter
from aftercast.storage.folder import Folder

RESPONSE = "response"
REVISIT = "revisit"

_INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)
_RECORD_SCHEMA = (
    "record_id string, page_id long, url string, record_type string, "
    "refers_to_record string, payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_FRAMES_PER_READ = 16


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 1 << 30,
) -> DataFrame:
    """Write a record per page (``page_id``, ``url``, ``html``) to a new archive; return its index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes a response and the rest become revisits. ``captured_at`` defaults to now.

    Null html is an empty payload, a null or empty URL is written as ``about:blank``, and control
    characters in a URL are percent-encoded. Rows are deduplicated on id and html, keeping the
    URL that sorts first. A payload larger than ``frame_bytes`` is not split across frames. Empty
    input gives an empty index.
    """
    spark = pages.sparkSession
    root = _resolve_storage_uri(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_bundles(rows: Rows) -> Rows:
        fs, path = FileSystem.from_uri(f"{root}/bundles")
        unique_rows = (
            next(duplicates) for _, duplicates in groupby(rows, itemgetter(0))
        )
        for first_row in unique_rows:
            bundle = f"{uuid4().hex}.warc.zst"
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{bundle}", compression=None) as file:
                writer = FrameWriter(file, frame_bytes)
                for row in chain([first_row], unique_rows):
                    record = _format_record(date, *row)
                    yield *row[:2], bundle, *writer.append(record), len(record)
                    if file.tell() >= bundle_bytes:
                        break
                writer.finish()

    planned = _plan_records(select_pages(pages), min_revisit_bytes)
    ordered = planned.sortWithinPartitions("page_id", "digest", F.asc_nulls_last("url"))
    map_rows(ordered, write_bundles, _INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(entries: DataFrame, folder: str) -> DataFrame:
    """Read the records for the given index ``entries``, decompressing only their frames.

    A revisit has a null ``payload``; see ``resolve_revisits``.
    """
    spark = entries.sparkSession
    root = _resolve_storage_uri(spark, folder)

    def read_frames(rows: Rows) -> Rows:
        fs, path = FileSystem.from_uri(f"{root}/bundles")
        for bundle, bundle_rows in groupby(rows, itemgetter(0)):
            with fs.open_input_file(f"{path}/{bundle}") as file:
                reader = FrameReader(file)
                for frame_index, frame_rows in groupby(bundle_rows, itemgetter(1)):
                    content = reader.frame(frame_index)
                    for _, _, offset, length in frame_rows:
                        yield _parse_record(content[offset : offset + length])

    # Index entries are far smaller than their records, so set the partition count explicitly
    # rather than letting Spark derive it from the input size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    locations = entries.select("bundle", "frame", "offset", "length")
    partitioned = locations.repartition(
        num_partitions, "bundle", F.floor(F.col("frame") / _FRAMES_PER_READ)
    )
    return map_rows(
        partitioned.sortWithinPartitions(*locations.columns),
        read_frames,
        _RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame, *inherited_cols: str) -> DataFrame:
    """Copy each response's ``inherited_cols`` and page id (as ``refers_to``) to its revisits.

    Include ``payload`` to restore page content. These columns are null if the response is missing.
    """
    records = settle(records, "records")
    responses = records.filter(F.col("record_type") == RESPONSE)
    response_lookup = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *inherited_cols,
    )
    revisits = records.filter(F.col("record_type") == REVISIT).drop(*inherited_cols)
    resolved = salted_left_join(
        revisits, response_lookup, "refers_to_record", spread_by="record_id"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def fetch_records(requested: DataFrame, folder: str) -> DataFrame:
    """Fetch one record, with its full payload, per distinct ``record_id`` in ``requested``.

    Revisits are resolved even if their response was not requested. Ids that are null or not in
    the archive are skipped.
    """
    index = read_index(requested.sparkSession, folder)
    ids = requested.select("record_id").distinct()

    def read_by_ids(record_ids: DataFrame) -> DataFrame:
        return read_records(index.join(record_ids, "record_id", "left_semi"), folder)

    fetched = settle(read_by_ids(ids).withColumn("is_wanted", F.lit(True)), "fetched")
    missing_ids = (
        fetched.select(F.col("refers_to_record").alias("record_id"))
        .distinct()
        .subtract(ids)
    )
    records = fetched.unionByName(read_by_ids(missing_ids), allowMissingColumns=True)
    return resolve_revisits(records, "payload").filter("is_wanted").drop("is_wanted")


def _resolve_storage_uri(spark: SparkSession, folder: str) -> str:
    return re.sub("^s3a:", "s3:", Folder(spark, folder).uri())


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page id and payload digest, deterministic across tasks."""
    name_hash = F.sha2(
        F.concat(F.col(page_id_col).cast("string"), F.lit(" "), "digest"), 256
    )
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(name_hash, uuid_pattern, "urn:uuid:$1-$2-8$3-8$4-$5")


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Find duplicates by digest alone; partition payloads by page so duplicates cause no skew."""
    payloads = pages.withColumn("payload", F.col("html").cast("binary"))
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    large_payloads = payloads.filter(F.length("payload") >= min_revisit_bytes)
    digests = settle(large_payloads.select("page_id", "digest").distinct(), "digests")
    originals = (
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    revisits = salted_left_join(digests, originals, "digest", "page_id").filter(
        "page_id != original"
    )
    join_keys = ["page_id", "digest"]
    return (
        payloads.repartition(*join_keys)
        .join(revisits, join_keys, "left")
        .select(
            _record_id("page_id").alias("record_id"),
            "page_id",
            "url",
            "digest",
            F.length("payload").alias("size"),
            _record_id("original").alias("refers_to"),
            F.when(F.isnull("original"), F.col("payload")).alias("payload"),
        )
    )


def _format_record(
    date: str,
    record_id: str,
    page_id: int,
    url: str | None,
    digest: str,
    size: int,
    refers_to: str | None,
    payload: bytes | None,
) -> bytes:
    block = _HTTP_HEADER_TEMPLATE % size + _BLANK_LINE + (payload or b"")
    target_uri = _CONTROL_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), url or "about:blank"
    )
    fields = {
        "WARC-Type": REVISIT if refers_to else RESPONSE,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to:
        fields |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": f"<{refers_to}>"}
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _parse_record(record: bytes) -> tuple:
    header, _, rest = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    refers_to = fields.get("WARC-Refers-To")
    return (
        fields["WARC-Record-ID"].strip("<>"),
        int(fields["Page-ID"]),
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        refers_to and refers_to.strip("<>"),
        None if refers_to else block.partition(_BLANK_LINE)[2],
    )
