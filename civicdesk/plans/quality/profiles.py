"""Exact column profiles and functional dependency checks, each computed in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.functions.columns import array_literal
from civicdesk.operators.aggregates import count_by, most_frequent

# (determinant, dependent) column pairs that could be normalised into a lookup table.
LOOKUP_CANDIDATES = (
    ("agency", "agency_name"),
    ("descriptor", "complaint_type"),
    ("incident_zip", "city"),
    ("incident_zip", "borough"),
    ("community_board", "borough"),
    ("bbl", "incident_address"),
)


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count, distinct count, maximum length and mode of each text column."""
    unpivoted_df = df.select(F.posexplode(F.array(*columns)).alias("number", "value"))
    counts_df = _add_zero_weight_rows(
        count_by(unpivoted_df, ["number", "value"], "rows"), len(columns)
    )
    has_value = F.col("value").isNotNull()
    profiles_df = counts_df.groupBy("number").agg(
        _name_at_index(columns).alias("column_name"),
        F.sum("rows").alias("total_rows"),
        F.sum(F.when(has_value, 0).otherwise(F.col("rows"))).alias("null_rows"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
        most_frequent("value", "rows").alias("top_value"),
        F.max(F.when(has_value, F.col("rows")).otherwise(0)).alias("top_rows"),
    )
    return profiles_df.drop("number")


def check_dependencies(
    df: DataFrame, column_pairs: Sequence[tuple[str, str]] = LOOKUP_CANDIDATES
) -> DataFrame:
    """Measure functional dependency violations per text column pair, treating null as a value.

    ``minority_rows`` is the number of rows that would get the wrong value if the dependent column
    were replaced by a lookup on the determinant.
    """
    pair_structs = [
        F.struct(F.col(a).alias("cause"), F.col(b).alias("effect"))
        for a, b in column_pairs
    ]
    unpivoted_df = df.select(
        F.posexplode(F.array(*pair_structs)).alias("number", "pair")
    )
    determinants_df = (
        count_by(unpivoted_df, ["number", "pair.cause", "pair.effect"], "rows")
        .groupBy("number", "cause")
        .agg(
            F.count("*").alias("effects"), (F.sum("rows") - F.max("rows")).alias("rows")
        )
    )
    dependents_of_null = F.max(F.when(F.col("cause").isNull(), F.col("effects")))
    by_pair = _add_zero_weight_rows(determinants_df, len(column_pairs)).groupBy(
        "number"
    )
    return by_pair.agg(
        _name_at_index([a for a, _ in column_pairs]).alias("determinant"),
        _name_at_index([b for _, b in column_pairs]).alias("dependent"),
        F.count("effects").alias("determinant_values"),
        F.count_if(F.col("effects") > 1).alias("ambiguous_values"),
        F.sum("rows").alias("minority_rows"),
        F.coalesce(dependents_of_null, F.lit(0)).alias("dependents_of_null"),
    ).drop("number")


def _add_zero_weight_rows(counts_df: DataFrame, num_groups: int) -> DataFrame:
    """Add a zero-weight placeholder row per group so that an empty table still gets a profile."""
    placeholders_df = counts_df.sparkSession.range(0, num_groups, 1, 1).select(
        F.col("id").cast("int").alias("number"), F.lit(0).alias("rows")
    )
    return counts_df.unionByName(placeholders_df, allowMissingColumns=True)


def _name_at_index(names: Sequence[str]) -> Column:
    return F.get(array_literal(names, "string"), "number")
