"""Models that predict a request's time to close and its risk of missing the due date.

Both are linear models on hashed categorical features. Requests with identical features affect the
fit only through their count and mean label, so the training set is aggregated into weighted samples
without changing the result. Scoring requires no shuffle.
"""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicdesk.functions.dates import days_between, parse_timestamp, wall_clock
from civicdesk.operators.aggregates import count_by
from civicdesk.operators.filters import filter_not_null
from civicdesk.operators.projection import compute_once
from civicdesk.plans.facts import with_created_at
from civicdesk.plans.models.features import (
    feature_tokens,
    hash_tokens,
    build_count_vectorizer,
    token,
)
from civicdesk.schema import CLOSED_DATE, DUE_DATE, KEY
from civicdesk.storage.scratch import materialize

# Feature values that hash to the same bucket share a coefficient.
_NUM_HASH_BUCKETS = 2**20
_TOLERANCE = 1e-5

# Ridge penalty strength as an equivalent number of requests, so its effect shrinks with more data.
_PRIOR_WEIGHT = 30
_MIN_REG_PARAM = 1e-6


def train_days_model(requests: DataFrame) -> PipelineModel | None:
    """Fit ``ln(1 + days to close)`` on requests with a duration, or return ``None`` if none do."""
    examples = filter_not_null(_build_days_features(requests), ["actual_days"])
    weighted_samples = examples.groupBy("slots").agg(
        F.avg(F.log1p("actual_days")).alias("label"), F.count("*").alias("weight")
    )
    return _fit_pipeline(weighted_samples, LinearRegression(solver="l-bfgs"))


def predict_days(model: PipelineModel | None, requests: DataFrame) -> DataFrame:
    """Return ``predicted_days`` for each dated request, with ``actual_days`` if it has closed."""
    examples = _build_days_features(requests)
    days = F.lit(None).cast("double")
    if model is not None:
        examples = model.transform(examples)
        days = F.expm1(F.greatest("prediction", F.lit(0.0)))
    return examples.select(KEY, "actual_days", days.alias("predicted_days"))


def train_risk_model(requests: DataFrame, as_of: datetime) -> PipelineModel | None:
    """Fit a classifier for missed due dates on requests that were due before ``as_of``."""
    label = F.col("missed").cast("double").alias("label")
    weighted_samples = count_by(
        _build_risk_features(requests, as_of), ["slots", label], "weight"
    )
    return _fit_pipeline(weighted_samples, LogisticRegression(family="binomial"))


def predict_risk(
    model: PipelineModel | None,
    requests: DataFrame,
    due_before: datetime = datetime.max,
) -> DataFrame:
    """Return the ``risk`` score and current ``missed`` flag for each request with a due date."""
    examples = _build_risk_features(requests, due_before)
    risk = F.lit(0.5)
    if model is not None:
        examples = model.transform(examples)
        risk = vector_to_array(F.col("probability"))[1]
    return examples.select(KEY, "missed", risk.alias("risk"))


def _build_days_features(requests: DataFrame) -> DataFrame:
    days_to_close = days_between("created_at", parse_timestamp(CLOSED_DATE))
    return compute_once(with_created_at(requests), days=days_to_close).select(
        KEY,
        F.when(F.col("days") >= 0, F.col("days")).alias("actual_days"),
        hash_tokens(feature_tokens(), _NUM_HASH_BUCKETS),
    )


def _build_risk_features(requests: DataFrame, due_before: datetime) -> DataFrame:
    dated = with_created_at(filter_not_null(requests, [DUE_DATE]))
    due_at = F.col("due_at")
    parsed = compute_once(dated, due_at=parse_timestamp(DUE_DATE))
    due = parsed.filter(due_at < wall_clock(due_before))
    is_on_time = F.coalesce(parse_timestamp(CLOSED_DATE) <= due_at, F.lit(False))
    sla_token = token("allowance", F.floor(F.log2(days_between("created_at", due_at))))
    return due.select(
        KEY,
        (~is_on_time).alias("missed"),
        hash_tokens(feature_tokens(sla_token), _NUM_HASH_BUCKETS),
    )


def _fit_pipeline(
    weighted_samples: DataFrame, estimator: LinearRegression | LogisticRegression
) -> PipelineModel | None:
    """Fit a pipeline on samples with ``slots``, ``label`` and ``weight`` (the request count)."""
    weighted_samples = materialize(weighted_samples)
    request_count = weighted_samples.agg(F.sum("weight")).first()[0]
    if not request_count:
        return None
    estimator.setParams(
        weightCol="weight",
        regParam=max(_PRIOR_WEIGHT / request_count, _MIN_REG_PARAM),
        tol=_TOLERANCE,
    )
    return Pipeline(
        stages=[build_count_vectorizer(_NUM_HASH_BUCKETS, "features"), estimator]
    ).fit(weighted_samples)
