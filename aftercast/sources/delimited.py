"""Read and write spreadsheet-compatible CSV files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aftercast.sources.schemas import enforce_schema, require_columns
from aftercast.sources.sheets import CELL_NAMES

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# By default Spark reads both an empty field and "" as null. With a Unicode noncharacter as
# the null marker, an empty field stays null and "" is read as an empty string.
_READ_OPTIONS = {**_CSV_OPTIONS, "nullValue": chr(0xFFFF)}
# Only a quote at the start of a field opens a quoted value, which may contain commas and newlines.
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+'
_FIELD_AND_COMMA_PATTERN = rf"\G{_FIELD_PATTERN},"
_RECORD_PATTERN = rf"(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r\n|\r|\n|\z)"


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with a header. The output directory must not already exist."""
    df.write.options(**_CSV_OPTIONS, header="true").csv(path)


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read CSV files with a header and apply the table's declared schema.

    Types are not inferred, so codes keep their leading zeros. Columns may be in any order, but
    all files must have the same header. Raises ``InputError`` if a column is missing.
    """
    reader = spark.read.options(
        **_READ_OPTIONS,
        header="true",
        multiLine="true",
        enforceSchema="false",
        mode="FAILFAST",
    )
    header = reader.csv(path).columns
    require_columns(table, header)
    string_schema = StructType([StructField(name, StringType()) for name in header])
    return enforce_schema(reader.schema(string_schema).csv(path), table)


def read_sheet_exports(
    spark: SparkSession, path: str, snapshot_month: date
) -> DataFrame:
    """Read headerless sheet exports, one file per sheet, as ``marketing_sheet`` rows.

    Spark's CSV reader does not provide line numbers, so each file (at most spreadsheet-sized)
    is read whole and split on the executor. ``cells`` holds a line's fields, including empty
    ones, up to the length of ``CELL_NAMES``. ``sheet_id`` is a hash of the file path.
    """
    text = F.regexp_replace("value", r"\A\x{FEFF}", "")
    records = F.posexplode(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN)))
    schema_ddl = ", ".join(f"{name} string" for name in CELL_NAMES)
    delimiter_count = F.regexp_count("text", F.lit(_FIELD_AND_COMMA_PATTERN))
    field_count = F.when(F.col("text") == "", 0).otherwise(delimiter_count + 1)
    return (
        spark.read.text(path, wholetext=True)
        .select(
            F.xxhash64("_metadata.file_path").alias("sheet_id"),
            records.alias("index", "text"),
        )
        .withColumn("line", F.from_csv("text", schema_ddl, _READ_OPTIONS))
        .select(
            "sheet_id",
            (F.col("index") + 1).cast("bigint").alias("line_no"),
            F.lit(snapshot_month).alias("snapshot_month"),
            F.slice(F.array("line.*"), 1, field_count).alias("cells"),
        )
    )
