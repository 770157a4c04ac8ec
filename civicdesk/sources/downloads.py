"""Completeness checks for paginated downloads.

For each page, the successful response with the lowest ID is used. Pages are read from 0 up to the
first missing, unreadable or empty page. Only an empty page marks a download as complete: a failed
page must never be mistaken for the end of the data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.operators.dedup import dedup_first
from civicdesk.operators.joins import salted_join
from civicdesk.operators.projection import explode_rows
from civicdesk.schema import SOURCE_COLUMNS
from civicdesk.sources.csv_text import validate_pages, is_record, parse_pages
from civicdesk.storage.scratch import materialize

HTTP_OK = 200
COMPLETE = "complete"


def is_successful() -> Column:
    """Return a null-safe predicate for responses with HTTP status 200."""
    return F.col("http_status").eqNullSafe(HTTP_OK)


def inspect_responses(responses: DataFrame) -> DataFrame:
    """Validate responses, replacing ``body`` with ``problem`` and a count in ``records``."""
    validated = validate_pages(
        responses.withColumn("body", F.when(is_successful(), F.col("body")))
    )
    return validated.withColumn("problem", F.coalesce(_failure_reason(), "problem"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Return a summary row per response, plus the records of successful, readable responses."""
    return parse_pages(responses.withColumn("problem", _failure_reason()))


def get_response_summaries(parsed: DataFrame) -> DataFrame:
    """Extract summaries from :func:`parse_responses` rows, matching :func:`inspect_responses`."""
    return parsed.filter(~is_record()).drop("body", "record_no", *SOURCE_COLUMNS)


def _failure_reason() -> Column:
    return F.when(~is_successful(), "request_failed")


class Downloads:
    """Evaluates download completeness from one small, materialized summary row per response.

    ``stops`` holds the ``outcome``, ``stop_page`` and ``reason`` of each download.
    """

    def __init__(self, summaries: DataFrame) -> None:
        self._inspected = materialize(summaries)
        successful = self._inspected.filter(is_successful() & (F.col("page_no") >= 0))
        self._pages = dedup_first(successful, ["fetch_id", "page_no"], ["response_id"])
        self.stops = materialize(self._find_stops())

    def outcomes(self) -> DataFrame:
        """Return each download's outcome, stop page, row count and failed response count."""
        rows_read = (
            self._pages_read()
            .groupBy("fetch_id")
            .agg(F.sum("records").alias("rows_read"))
        )
        return self.stops.join(rows_read, "fetch_id", "left").fillna(0, ["rows_read"])

    def complete_records(self, parsed: DataFrame) -> DataFrame:
        """Return records of complete downloads with ``fetch_id``, ``page_no`` and ``record_no``."""
        accepted_ids = (
            self._pages_read()
            .filter(F.col("outcome") == COMPLETE)
            .select("response_id")
        )
        records = parsed.filter(is_record()).join(
            materialize(accepted_ids), "response_id", "left_semi"
        )
        return records.select("fetch_id", "page_no", "record_no", *SOURCE_COLUMNS)

    def _pages_read(self) -> DataFrame:
        pages = salted_join(
            self._pages,
            self.stops,
            ["fetch_id"],
            "response_id",
            measured_on=self._inspected,
        )
        return pages.filter(F.col("page_no") < F.col("stop_page"))

    def _find_stops(self) -> DataFrame:
        """Find the first page without records in each download.

        It must be page 0, a requested page or the page after a requested one, so two aggregations
        find it without iterating over the download's pages.
        """
        page_no = F.col("page_no").cast("bigint")
        response = F.when(
            is_successful(), F.struct("response_id", "problem", "records")
        )
        no_response = {"answer": F.lit(None), "failed": F.lit(False)}
        candidates = self._inspected.select(
            "fetch_id",
            explode_rows(
                {"page": page_no, "answer": response, "failed": ~is_successful()},
                {"page": page_no + 1, **no_response},
                {"page": F.lit(0).cast("bigint"), **no_response},
            ),
        )
        pages = candidates.groupBy("fetch_id", "page").agg(
            F.min("answer").alias("answer"), F.count_if("failed").alias("failed")
        )
        has_no_records = (F.col("page") >= 0) & (
            F.coalesce("answer.records", F.lit(0)) == 0
        )
        stop_pages = pages.groupBy("fetch_id").agg(
            F.min(F.when(has_no_records, F.struct("page", "answer"))).alias("stop"),
            F.sum("failed").alias("failed_responses"),
        )
        outcome = (
            F.when(F.col("stop.answer").isNull(), "missing_page")
            .when(F.col("stop.answer.problem").isNotNull(), "unreadable_page")
            .otherwise(COMPLETE)
        )
        return stop_pages.select(
            "fetch_id",
            outcome.alias("outcome"),
            F.col("stop.page").cast("int").alias("stop_page"),
            F.col("stop.answer.problem").alias("reason"),
            "failed_responses",
        )
