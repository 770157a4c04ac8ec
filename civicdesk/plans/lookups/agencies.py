"""Change detection for the agency lookup table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.operators.merge import INSERTED, UNCHANGED, get_latest_attributes
from civicdesk.sources.pulls import sightings


def with_change_type(updated: DataFrame, stored: DataFrame) -> DataFrame:
    """Label each agency in ``updated`` with its ``change`` type relative to ``stored``."""
    previous = stored.select("agency", F.struct("agency_name").alias("before"))
    joined = updated.join(previous, "agency", "left")
    return joined.select("agency", "agency_name", _change_type().alias("change"))


def get_name_changes(pulls: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per agency insert or rename in ``pulls``, with ``stored`` as the baseline."""
    names = get_latest_attributes(
        sightings(pulls), ["agency", "pulled_at"], ["agency_name"], ["seq"]
    )
    agency_window = Window.partitionBy("agency").orderBy(F.asc_nulls_first("pulled_at"))
    return (
        names.unionByName(stored, allowMissingColumns=True)
        .withColumn("before", F.lag(F.struct("agency_name")).over(agency_window))
        .filter(F.col("pulled_at").isNotNull() & (_change_type() != UNCHANGED))
        .select(
            "agency",
            "pulled_at",
            _change_type().alias("change"),
            F.col("before.agency_name").alias("old_name"),
            F.col("agency_name").alias("new_name"),
        )
    )


def _change_type() -> Column:
    """Classify the change. ``before`` is a struct to distinguish a new agency from a null name."""
    return (
        F.when(F.col("before").isNull(), INSERTED)
        .when(F.col("before.agency_name").eqNullSafe(F.col("agency_name")), UNCHANGED)
        .otherwise("renamed")
    )
