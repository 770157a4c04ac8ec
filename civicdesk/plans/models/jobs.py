"""Jobs that train a model on earlier requests, save it and score later requests.

The manifest under ``output`` records the directory of each saved MLlib model, as ``days_model`` or
``risk_model``. Load the model from that directory with ``PipelineModel.load``.
"""

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicdesk.defaults import SNAPSHOT_AT, TRAINING_END
from civicdesk.plans.models import closing, forecast, routing, themes, zones
from civicdesk.schema import KEY
from civicdesk.sources.fetch import created_before, created_between
from civicdesk.sources.tables import read_requests
from civicdesk.storage.scratch import materialize
from civicdesk.storage.versions import publish_table, start_draft


def predict_days_to_close(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train on requests created before ``training_end``, and predict days to close for the rest."""
    train_df, test_df = _train_test_split(read_requests(spark, data_dir), training_end)
    model = closing.train_days_model(train_df)
    _save_model(spark, model, output, "days_model")
    return closing.predict_days(model, test_df)


def predict_missed_due_date(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    training_end: datetime = TRAINING_END,
    as_of: datetime = SNAPSHOT_AT,
) -> DataFrame:
    """Score requests by their risk of not being closed by the due date."""
    train_df, test_df = _train_test_split(read_requests(spark, data_dir), training_end)
    model = closing.train_risk_model(train_df, as_of)
    _save_model(spark, model, output, "risk_model")
    return closing.predict_risk(model, test_df, as_of)


def route_to_agency(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train routing rules, and predict the agency for later or unassigned requests."""
    requests = read_requests(spark, data_dir)
    is_training = F.col("agency").isNotNull() & created_before(training_end).condition()
    rules = publish_table(
        routing.train_routing_rules(requests.filter(is_training)), "routes", output
    )
    scoring_df = requests.filter(~is_training.eqNullSafe(True))
    return routing.predict_agency(rules, scoring_df).select(
        KEY, "agency", "predicted_agency"
    )


def forecast_daily_volume(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_AT, days: int = 28
) -> DataFrame:
    """Backtest each agency's daily volume forecast over the ``days`` days before ``as_of``."""
    counts = materialize(forecast.daily_counts(read_requests(spark, data_dir)))
    return forecast.backtest(counts, as_of.date() - timedelta(days), days)


def service_zones(
    spark: SparkSession, data_dir: str, *, output: str | None = None, count: int = 12
) -> DataFrame:
    """Cluster request locations into compact zones for crew placement, and write the centroids."""
    requests = read_requests(spark, data_dir)
    centroids = zones.find_centres(requests, count)
    centroids_df = spark.range(0, 1, 1, 1).select(
        F.inline(zones.centre_array(centroids))
    )
    publish_table(centroids_df, "zone_centres", output)
    return zones.assign_zones(requests, centroids)


def resolution_themes(
    spark: SparkSession, data_dir: str, *, count: int = 12
) -> DataFrame:
    """Extract resolution themes per agency, to distinguish fixed from merely closed requests."""
    return themes.summarise_themes_by_agency(read_requests(spark, data_dir), count)


def _train_test_split(
    requests: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    return created_before(cutoff).apply(requests), created_between(cutoff, None).apply(
        requests
    )


def _save_model(
    spark: SparkSession, model: PipelineModel | None, output: str | None, name: str
) -> None:
    if model is not None:
        draft = start_draft(spark, output, name)
        draft.replace_files(name, StructType(), model.save)
        draft.publish()
