"""Site resolution and borough imputation for lots and addresses."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.functions.requests import has_borough
from civicdesk.operators.aggregates import count_by, most_frequent
from civicdesk.operators.components import label_components
from civicdesk.operators.filters import filter_not_null
from civicdesk.operators.joins import salted_join
from civicdesk.schema import KEY
from civicdesk.storage.scratch import materialize

# Join keys used to impute a missing borough, in priority order.
_IMPUTATION_KEYS = {"bbl": "bbl", "zip": "incident_zip"}


def normalised_address() -> Column:
    """Return the address with ASCII letters uppercased and spaces collapsed and trimmed."""
    uppercased = F.translate("incident_address", ascii_lowercase, ascii_uppercase)
    return F.trim(F.regexp_replace(uppercased, " +", " "))


def impute_boroughs(requests: DataFrame) -> DataFrame:
    """Impute each missing borough with the most frequent one for the request's lot or ZIP code."""
    known_df = requests.filter(has_borough())
    missing_df = requests.filter(~has_borough()).select(KEY, *_IMPUTATION_KEYS.values())
    imputed_df = missing_df
    for basis, join_key in _IMPUTATION_KEYS.items():
        counts_df = count_by(
            filter_not_null(known_df, [join_key]), [join_key, "borough"]
        )
        imputation = F.struct(
            F.lit(basis).alias("basis"),
            most_frequent("borough", "requests").alias("filled_borough"),
            F.max("requests").alias("votes"),
            F.sum("requests").alias("voters"),
        )
        lookup_df = counts_df.groupBy(join_key).agg(imputation.alias(f"by_{basis}"))
        imputed_df = salted_join(
            imputed_df, lookup_df, [join_key], KEY, "left", measured_on=missing_df
        )
    best_match = F.coalesce(*[f"by_{basis}" for basis in _IMPUTATION_KEYS]).alias(
        "best"
    )
    defaults = {"basis": "none", "votes": 0, "voters": 0}
    return imputed_df.select(KEY, best_match).select(KEY, "best.*").fillna(defaults)


def resolve_sites(requests: DataFrame) -> DataFrame:
    """Assign each lot to a site, a connected component of lots linked by shared addresses.

    Each lot at an address is linked to that address's minimum ``bbl``, which keeps the edge count
    linear rather than quadratic in the number of lots.
    """
    raw_counts_df = count_by(
        filter_not_null(requests, ["bbl"]), ["bbl", "borough", "incident_address"]
    )
    normalised_df = materialize(
        raw_counts_df.withColumn("incident_address", normalised_address())
    )
    address_cols = ["borough", "incident_address"]
    with_address_df = filter_not_null(normalised_df, address_cols).filter(
        F.col("incident_address") != ""
    )
    shared_addresses_df = (
        with_address_df.groupBy(*address_cols)
        .agg(F.min("bbl").alias("lowest"), F.max("bbl").alias("highest"))
        .filter(F.col("lowest") != F.col("highest"))
    )
    edges_df = salted_join(
        with_address_df, shared_addresses_df, address_cols, "bbl"
    ).filter(F.col("bbl") != F.col("lowest"))
    lots_df = normalised_df.groupBy("bbl").agg(F.sum("requests").alias("requests"))
    return label_components(
        lots_df, edges_df.select("bbl", "lowest"), "bbl", "requests"
    ).select(
        "bbl",
        F.col("group_id").alias("site_id"),
        F.col("group_size").alias("site_lots"),
        F.col("group_weight").alias("site_requests"),
    )
