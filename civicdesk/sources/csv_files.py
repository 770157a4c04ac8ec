"""Reading and writing CSV files."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicdesk.sources.csv_ranges import split_into_pages
from civicdesk.sources.csv_text import MISSING_TOKENS, decode_pages

WHOLE_FILE_BYTES = 8 * 2**20

# Standard CSV that preserves text: quotes are doubled, whitespace and line breaks are unchanged.
_VERBATIM_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_request_csv(
    spark: SparkSession,
    path: str,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read saved pages or bulk files into ``file``, ``record_no`` and the 41 source columns.

    Columns are resolved by name from each file's header, which may follow a byte-order mark. A
    malformed file fails the read. Files larger than ``whole_file_bytes`` are split into pages and
    parsed in parallel, which does not affect the result.
    """
    is_large = F.col("_metadata.file_size") > whole_file_bytes
    small_files = spark.read.text(path, wholetext=True).filter(~is_large)
    pages = small_files.select(
        F.col("_metadata.file_path").alias("file"),
        F.lit(0).cast("long").alias("first_record"),
        F.col("value").alias("body"),
    )
    lines = spark.read.text(path, lineSep="\n").filter(is_large)
    if not lines.isEmpty():
        pages = pages.unionByName(split_into_pages(lines))
    pages = pages.withColumn("body", F.regexp_replace("body", r"\A\uFEFF", ""))
    rows = decode_pages(
        pages, ["file", "first_record"], missing_tokens=missing_tokens, strict=True
    )
    record_no = F.col("first_record") + F.col("record_no")
    return rows.withColumn("record_no", record_no).drop("first_record")


def write_csv(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    records_per_file: int = 0,
    mode: Literal["error", "append"] = "error",
) -> None:
    """Write CSV files with headers. By default ``folder`` must be new and file size is uncapped."""
    writer = rows.write.mode(mode).options(
        **_VERBATIM_CSV_OPTIONS, maxRecordsPerFile=records_per_file
    )
    writer.partitionBy(*partition_by).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_csv`. Empty strings are read as null."""
    return spark.read.schema(schema).options(**_VERBATIM_CSV_OPTIONS).csv(folder)
