"""Market basket analysis of complaint types. A basket is the set of types per lot and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicdesk.operators.aggregates import count_by
from civicdesk.operators.filters import filter_not_null
from civicdesk.plans.facts import with_month
from civicdesk.session import get_shuffle_partitions
from civicdesk.storage.scratch import materialize

# Baskets with more types than this are split into blocks and distributed across tasks.
_BLOCK_SIZE = 32


def find_frequent_type_pairs(requests: DataFrame, min_support: int = 2) -> DataFrame:
    """Return the type pairs that co-occur in at least ``min_support`` baskets, with their lift.

    Avoids a self-join on requests. A basket is a set, so its size is bounded by the number of
    complaint types regardless of the lot's request volume. Identical baskets are deduplicated into
    one weighted row, and types below the minimum support are pruned. Contributions to the
    co-occurrence matrix are then aggregated map-side.
    """
    with_month_df = with_month(filter_not_null(requests, ["bbl", "complaint_type"]))
    sorted_types = F.sort_array(F.collect_set("complaint_type")).alias("types")
    distinct_df = count_by(
        with_month_df.groupBy("bbl", "month").agg(sorted_types), ["types"], "weight"
    )
    baskets_df = materialize(
        distinct_df.withColumn("basket", F.monotonically_increasing_id())
    )
    items_df = baskets_df.select(
        "basket", "weight", F.explode("types").alias("complaint_type")
    )
    support_df = items_df.groupBy("complaint_type").agg(
        F.sum("weight").alias("baskets")
    )
    frequent_df = materialize(support_df.filter(F.col("baskets") >= min_support))
    pruned_df = (
        items_df.join(frequent_df, "complaint_type")
        .groupBy("basket", "weight")
        .agg(sorted_types)
    )

    support_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = (
        F.col("together").cast("double")
        * baskets_df.agg(F.sum("weight")).scalar()
        / support_product
    )
    return (
        _count_co_occurrences(pruned_df)
        .filter(F.col("together") >= min_support)
        .join(frequent_df.toDF("type_a", "baskets_a"), "type_a")
        .join(frequent_df.toDF("type_b", "baskets_b"), "type_b")
        .select(
            "type_a", "type_b", "together", "baskets_a", "baskets_b", lift.alias("lift")
        )
    )


def _count_co_occurrences(baskets_df: DataFrame) -> DataFrame:
    """Compute the co-occurrence matrix's upper triangle from weighted, sorted ``types`` arrays."""
    basket_size = F.size("types")
    blocks_df = (
        baskets_df.filter(basket_size > 1)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), basket_size - 1, F.lit(_BLOCK_SIZE))),
        )
        .select(F.slice("types", F.col("start"), basket_size).alias("types"), "weight")
        .repartition(get_shuffle_partitions(baskets_df.sparkSession), "types")
    )
    return (
        blocks_df.select(
            "*", F.posexplode(F.slice("types", 1, _BLOCK_SIZE)).alias("place", "type_a")
        )
        .withColumn(
            "type_b", F.explode(F.slice("types", F.col("place") + 2, basket_size))
        )
        .groupBy("type_a", "type_b")
        .agg(F.sum("weight").alias("together"))
    )
