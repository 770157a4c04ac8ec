"""CSV export of the store in the source layout, with offset/limit pagination."""

from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from civicdesk.defaults import PAGE_SIZE
from civicdesk.functions.columns import array_literal
from civicdesk.operators.joins import join_lookup
from civicdesk.operators.ordering import with_position
from civicdesk.schema import KEY, SOURCE_COLUMNS, SOURCE_SCHEMA
from civicdesk.sources.csv_files import read_csv, write_csv

PAGED_SCHEMA = StructType([*SOURCE_SCHEMA, StructField("page_offset", LongType())])

# Limits the page boundary keys embedded in one query plan; larger exports use multiple writes.
_PAGES_PER_WRITE = 200_000


def write_pages(
    requests: DataFrame, agencies: DataFrame, folder: str, page_size: int = PAGE_SIZE
) -> None:
    """Write the requests in key order, as one CSV file per ``page_offset=<n>`` subfolder."""
    for batch in iter_page_ranges(requests, agencies, page_size):
        write_csv(batch, folder, ["page_offset"], mode="append")


def iter_page_ranges(
    requests: DataFrame, agencies: DataFrame, page_size: int
) -> Iterator[DataFrame]:
    """Yield consecutive key ranges of requests, with each page sorted within a single partition.

    Only the keys are globally sorted, to find each page's first key. Rows are then assigned to
    pages using these boundaries, so full rows are shuffled only once.
    """
    position, key = F.col("position"), F.col(KEY)
    page_starts = with_position(requests.select(KEY), [KEY]).filter(
        position % page_size == 0
    )
    joined = join_lookup(requests, agencies, "agency", KEY, "left")
    batch_size = _PAGES_PER_WRITE * page_size
    for start in count(0, batch_size):
        batch_page_starts = page_starts.filter(
            position.between(start, start + batch_size)
        )
        boundary_keys = sorted(row[KEY] for row in batch_page_starts.collect())
        is_last_batch = len(boundary_keys) <= _PAGES_PER_WRITE
        batch = joined.filter(key >= boundary_keys[0]) if start else joined
        batch = batch if is_last_batch else batch.filter(key < boundary_keys[-1])
        offset = (start + _page_index(key, boundary_keys) * page_size).alias(
            "page_offset"
        )
        paged = batch.select(*SOURCE_COLUMNS, offset)
        yield paged.repartition("page_offset").sortWithinPartitions("page_offset", KEY)
        if is_last_batch:
            return


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported pages with ``page_offset`` and each record's zero-based index in its file."""
    # Multi-line CSV files are not splittable, so IDs increase in record order within each file.
    records = read_csv(spark, folder, PAGED_SCHEMA).withColumn(
        "record_no", F.monotonically_increasing_id()
    )
    record_index = (
        F.row_number().over(Window.partitionBy("page_offset").orderBy("record_no")) - 1
    )
    return records.withColumn("record_no", record_index.cast("bigint"))


def _page_index(key: Column, boundary_keys: Sequence[str]) -> Column:
    """Binary search the sorted ``boundary_keys`` for the index of the last one <= ``key``."""
    bounds = array_literal(boundary_keys, "string")
    steps = [2**power for power in reversed(range(len(boundary_keys).bit_length()))]

    def advance(page: Column, step: Column) -> Column:
        return F.when(F.get(bounds, page + step) <= key, page + step).otherwise(page)

    return F.aggregate(array_literal(steps, "int"), F.lit(0), advance).cast("bigint")
