"""Train and apply a model that routes requests to agencies.

The model is a human-readable rule table that maps a context, such as a complaint type and location
type, to the agency that handled the most matching requests. Prediction uses the most specific rule
with sufficient support and falls back to more general ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.operators.aggregates import count_by, most_frequent
from civicdesk.operators.filters import filter_not_null
from civicdesk.operators.joins import salted_join
from civicdesk.plans.models.features import category_token
from civicdesk.schema import KEY
from civicdesk.storage.scratch import materialize

# Ordered from most to least specific. The last two levels yield a rule regardless of support.
_RULE_LEVELS = (
    ("complaint_type", "location_type", "descriptor"),
    ("complaint_type", "location_type"),
    ("complaint_type", "descriptor"),
    ("complaint_type",),
    (),
)
_FIRST_FALLBACK_LEVEL = len(_RULE_LEVELS) - 2
_MIN_SUPPORT = 3


def train_routing_rules(requests: DataFrame) -> DataFrame:
    """Learn routing rules in a single scan of the requests with a non-null agency."""
    counts_df = count_by(
        filter_not_null(requests, ["agency"]), [*_RULE_LEVELS[0], "agency"]
    )
    votes_df = (
        counts_df.select(
            "*", F.posexplode(F.array(*_build_rule_keys())).alias("level", "context")
        )
        .groupBy("level", "context", "agency")
        .agg(F.sum("requests").alias("requests"))
    )
    rules = votes_df.groupBy("level", "context").agg(
        most_frequent("agency", "requests").alias("agency"),
        F.max("requests").alias("votes"),
        F.sum("requests").alias("voters"),
    )
    is_supported = (F.col("votes") >= _MIN_SUPPORT) & (
        2 * F.col("votes") > F.col("voters")
    )
    return rules.filter(is_supported | (F.col("level") >= _FIRST_FALLBACK_LEVEL))


def predict_agency(rules: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``predicted_agency`` using the persisted ``rules``; null only if ``rules`` is empty.

    Rules are looked up once per distinct feature combination, then joined back to the requests.
    """
    *rule_keys, _ = _build_rule_keys()
    keyed_df = requests.withColumn("_kind", rule_keys[0])
    contexts_df = keyed_df.select("_kind", *_RULE_LEVELS[0]).dropDuplicates(["_kind"])
    candidate_cols = []
    for level, rule_key in enumerate(rule_keys):
        candidate_cols.append(f"_choice_{level}")
        level_rules_df = rules.filter(F.col("level") == level).select(
            "context", "agency"
        )
        contexts_df = contexts_df.withColumn("_context", rule_key).join(
            level_rules_df.toDF("_context", candidate_cols[-1]), "_context", "left"
        )
    default_agency = (
        rules.filter(F.col("level") == len(rule_keys)).select("agency").scalar()
    )
    routes_df = contexts_df.select(
        "_kind", F.coalesce(*candidate_cols, default_agency).alias("predicted_agency")
    )
    return salted_join(keyed_df, materialize(routes_df), ["_kind"], KEY, "left").drop(
        "_kind"
    )


def _build_rule_keys() -> list[Column]:
    return [
        category_token(*columns) if columns else F.lit("{}") for columns in _RULE_LEVELS
    ]
