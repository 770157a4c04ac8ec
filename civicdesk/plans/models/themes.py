"""Cluster resolution descriptions into themes.

Descriptions are mostly boilerplate, so they deduplicate to far fewer distinct token sets. These are
clustered by the cosine similarity of their TF-IDF vectors, weighted by request count. Feature
hashing keeps every token regardless of vocabulary size. Each theme is named after its top-scoring
terms, and outcome rules classify the result for the complainant.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, Normalizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.functions.columns import array_literal
from civicdesk.functions.requests import is_closed
from civicdesk.operators.filters import filter_not_null
from civicdesk.operators.ordering import top_per_group
from civicdesk.plans.models.features import hash_tokens, build_count_vectorizer
from civicdesk.plans.models.outcomes import (
    DEFAULT_OUTCOME_RULES,
    NEGATIONS,
    OutcomeRule,
    normalise_text,
    with_outcome,
)
from civicdesk.storage.scratch import materialize

DESCRIPTION = "resolution_description"

_NUM_HASH_BUCKETS = 2**17
_MAX_THEME_NAME_WORDS = 5

# Upweight the first sentence: it states the action taken, while later ones are boilerplate.
_OPENING_WEIGHT = 5

# Over-cluster so that a poor k-means initialisation can't group dissimilar descriptions. Clusters
# are then merged, always if their cosine similarity exceeds _THEME_SIMILARITY_THRESHOLD.
_CLUSTERS_PER_THEME = 3
_THEME_SIMILARITY_THRESHOLD = 0.6


def summarise_themes_by_agency(
    requests: DataFrame,
    max_themes: int = 12,
    rules: Sequence[OutcomeRule] = DEFAULT_OUTCOME_RULES,
) -> DataFrame:
    """Return the request count, share, and closed and fixed counts per agency and theme.

    Produces at most ``max_themes`` themes. ``example`` is the group's most frequent description,
    and ``outcome`` is its classification under ``rules``. ``fixed`` is based on each request's own
    description.
    """
    by_description = filter_not_null(requests, [DESCRIPTION]).groupBy(
        "agency", DESCRIPTION
    )
    counts_df = by_description.agg(
        F.count("*").alias("requests"), F.count_if(is_closed()).alias("closed")
    )
    tokenised_df = with_outcome(counts_df, DESCRIPTION, rules).withColumn(
        "words", _tokenise_description()
    )
    docs_df = _with_theme_id(
        materialize(
            tokenised_df.select("*", hash_tokens(F.col("words"), _NUM_HASH_BUCKETS))
        ),
        max_themes,
    )
    fixed_count = F.when(F.col("outcome") == "fixed", F.col("requests")).otherwise(0)
    summary_df = docs_df.groupBy("agency", "theme_id").agg(
        F.max(F.struct("requests", DESCRIPTION, "outcome")).alias("most_used"),
        F.sum("requests").alias("requests"),
        F.sum("closed").alias("closed"),
        F.sum(fixed_count).alias("fixed"),
    )
    return summary_df.select(
        "agency",
        "theme_id",
        F.get(
            array_literal(_build_theme_names(docs_df, max_themes), "string"), "theme_id"
        ).alias("theme"),
        "most_used.outcome",
        "requests",
        (
            F.col("requests") / F.sum("requests").over(Window.partitionBy("agency"))
        ).alias("share"),
        "closed",
        "fixed",
        F.col("most_used")[DESCRIPTION].alias("example"),
    )


def _tokenise_description() -> Column:
    """Return the description's distinct tokens, repeating the first sentence's non-stop words."""

    def tokenise(text: Column) -> Column:
        return F.array_distinct(
            F.regexp_extract_all(normalise_text(text), F.lit(r"\p{L}+"), 0)
        )

    opening_tokens = F.array_except(
        tokenise(F.split(DESCRIPTION, r"[.!?]\s", 2)[0]), _stop_words()
    )
    repeated_tokens = F.flatten(F.array_repeat(opening_tokens, _OPENING_WEIGHT - 1))
    return F.sort_array(F.concat(tokenise(F.col(DESCRIPTION)), repeated_tokens))


def _stop_words() -> Column:
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return array_literal(
        [word for word in stop_words if word not in NEGATIONS], "string"
    )


def _compute_idf(docs_df: DataFrame, terms_col: str) -> DataFrame:
    """Compute the IDF of each ``term`` in an array column, counting each request as a document."""
    terms_df = docs_df.select(
        F.explode(F.array_distinct(terms_col)).alias("term"), "requests"
    )
    doc_freq_df = terms_df.groupBy("term").agg(F.sum("requests").alias("uses"))
    total_requests = docs_df.agg(F.sum("requests")).scalar()
    return doc_freq_df.select(
        "term", F.log((total_requests + 1) / F.col("uses")).alias("rarity")
    )


def _with_theme_id(docs_df: DataFrame, max_themes: int) -> DataFrame:
    idf_by_bucket = dict(_compute_idf(docs_df, "slots").collect())
    if not idf_by_bucket:
        return docs_df.withColumn("theme_id", F.lit(0))
    count_model = build_count_vectorizer(_NUM_HASH_BUCKETS, "counts").fit(docs_df)
    idf_weights = [idf_by_bucket[bucket] for bucket in count_model.vocabulary]
    vectoriser = PipelineModel(
        [
            count_model,
            ElementwiseProduct(
                scalingVec=idf_weights, inputCol="counts", outputCol="weighted"
            ),
            Normalizer(inputCol="weighted", outputCol="features"),
        ]
    )
    distinct_docs_df = docs_df.groupBy("slots").agg(F.sum("requests").alias("weight"))
    # Unlike the block solver, the row solver handles having fewer distinct documents than clusters.
    kmeans = KMeans(
        k=_CLUSTERS_PER_THEME * max_themes, weightCol="weight", solver="row", seed=0
    )
    model = kmeans.fit(
        materialize(vectoriser.transform(distinct_docs_df).select("features", "weight"))
    )
    cluster_to_theme = array_literal(
        _merge_similar_clusters(np.array(model.clusterCenters()), max_themes).tolist(),
        "int",
    )
    clustered_df = model.transform(vectoriser.transform(docs_df))
    return clustered_df.withColumn("theme_id", F.get(cluster_to_theme, "prediction"))


def _build_theme_names(docs_df: DataFrame, max_themes: int) -> list[str]:
    """Name each theme after its top TF-IDF terms that score above a third of its highest score."""
    token_weight = F.col("requests") / F.size("words")
    scores_df = (
        docs_df.withColumn("term", F.explode("words"))
        .groupBy("theme_id", "term")
        .agg(F.sum(token_weight).alias("use"))
        .filter(~F.array_contains(_stop_words(), F.col("term")))
        .join(_compute_idf(docs_df, "words"), "term")
        .withColumn("strength", F.col("use") * F.col("rarity"))
    )
    order = [F.desc("strength"), "term"]
    top_terms = top_per_group(
        scores_df, ["theme_id"], order, _MAX_THEME_NAME_WORDS, "place"
    ).collect()

    def build_name(theme_id: int) -> str:
        theme_terms = sorted(
            (row for row in top_terms if row.theme_id == theme_id),
            key=lambda row: row.place,
        )
        return " ".join(
            row.term
            for row in theme_terms
            if row.strength > theme_terms[0].strength / 3
        )

    return [build_name(theme_id) for theme_id in range(max_themes)]


def _merge_similar_clusters(centres: np.ndarray, max_themes: int) -> np.ndarray:
    """Merge clusters agglomeratively by cosine similarity and return each cluster's theme ID."""
    cluster_to_theme = np.arange(len(centres))
    while cluster_to_theme.max() > 0:
        theme_vectors = _sum_theme_weights(centres, cluster_to_theme)
        unit_vectors = theme_vectors / np.linalg.norm(
            theme_vectors, axis=1, keepdims=True
        ).clip(min=1e-12)
        similarities = unit_vectors @ unit_vectors.T
        np.fill_diagonal(similarities, -1)
        if (
            len(theme_vectors) <= max_themes
            and similarities.max() <= _THEME_SIMILARITY_THRESHOLD
        ):
            break
        target_id, source_id = np.unravel_index(
            similarities.argmax(), similarities.shape
        )
        _, cluster_to_theme = np.unique(
            np.where(cluster_to_theme == source_id, target_id, cluster_to_theme),
            return_inverse=True,
        )
    return cluster_to_theme


def _sum_theme_weights(centres: np.ndarray, cluster_to_theme: np.ndarray) -> np.ndarray:
    """Sum the term weights of the cluster centres in each theme."""
    return np.eye(cluster_to_theme.max() + 1)[cluster_to_theme].T @ centres
