"""Test model accuracy on held-out requests and robustness to edge-case and tiny training sets."""

from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from civicdesk.definitions import with_shared_relations
from civicdesk.plans.models import (
    closing,
    forecast,
    jobs,
    outcomes,
    routing,
    themes,
    zones,
)
from civicdesk.sources.tables import read_requests
from civicdesk.storage.versions import Snapshot
from tests.support import (
    assert_same_rows,
    make_dataframe,
    run_sql,
    sample_dir,
    to_tuples,
    values,
)
from tests.worked_cases import make_row_with_duration


@pytest.fixture(scope="module")
def large() -> str:
    return sample_dir("sf0.1")


def query(data_dir: str, sql: str):
    return run_sql(data_dir, with_shared_relations(sql))


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_days_model_outperforms_median_baseline(spark, large):
    scored = to_pandas(jobs.predict_days_to_close(spark, large)).dropna()
    baseline_sql = (
        "SELECT median(duration) FROM requests WHERE created_at < '2025-06-01'"
    )
    ((median,),) = to_tuples(query(large, baseline_sql))
    actual = np.log1p(scored.actual_days)
    error = (np.log1p(scored.predicted_days) - actual).abs().mean()
    assert error <= 0.5 * (np.log1p(median) - actual).abs().mean()


def test_saved_days_model_scores_edge_cases_without_target_leakage(
    spark, odd, tmp_path
):
    scored = to_tuples(jobs.predict_days_to_close(spark, odd, output=str(tmp_path)))
    holdout_sql = (
        "SELECT unique_key, duration FROM requests WHERE created_at >= '2025-06-01'"
    )
    assert_same_rows([row[:2] for row in scored], query(odd, holdout_sql))
    assert all(0 <= predicted < np.inf for *_, predicted in scored)

    (saved,) = Snapshot.latest(spark, str(tmp_path)).parts("days_model")
    leakage_columns = (
        "agency",
        "status",
        "closed_date",
        "due_date",
        "resolution_action_updated_date",
    )
    masked = read_requests(spark, odd).withColumns(
        dict.fromkeys(leakage_columns, F.lit("?"))
    )
    rescored = to_tuples(closing.predict_days(PipelineModel.load(saved.path), masked))
    assert {(key, days) for key, _, days in scored} < {
        (key, days) for key, _, days in rescored
    }


def test_risk_model_meets_auc_threshold(spark, large):
    scored = to_pandas(jobs.predict_missed_due_date(spark, large))
    missed_count = scored.missed.sum()
    met_count = (~scored.missed).sum()
    u_statistic = (
        scored.risk.rank()[scored.missed].sum() - missed_count * (missed_count + 1) / 2
    )
    assert u_statistic / (missed_count * met_count) >= 0.7


def test_risk_model_scores_all_due_edge_case_requests(spark, odd):
    scored = to_tuples(jobs.predict_missed_due_date(spark, odd))
    due_sql = """SELECT unique_key, (closed_at <= due_at) IS NOT TRUE FROM requests
             WHERE created_at >= '2025-06-01' AND due_at < '2025-09-01'"""
    assert_same_rows([row[:2] for row in scored], query(odd, due_sql))
    assert all(0 <= risk <= 1 for *_, risk in scored)


@pytest.mark.parametrize("closed_days", [[2], [4, 4], [2, 4]])
def test_models_train_on_constant_features(spark, closed_days):
    base_row = {
        "created_date": "2025-01-01T00:00:00",
        "due_date": "2025-01-03T00:00:00",
    }
    rows = [
        base_row | {"closed_date": f"2025-01-0{day}T00:00:00"} for day in closed_days
    ]
    requests = make_dataframe(spark, "stored_requests", rows)
    days = closing.predict_days(closing.train_days_model(requests), requests).first()
    assert days.predicted_days == pytest.approx(np.exp(np.log(closed_days).mean()) - 1)
    risk = closing.predict_risk(
        closing.train_risk_model(requests, datetime.max), requests
    ).first()
    assert risk.risk == pytest.approx(
        np.mean([day > 3 for day in closed_days]), abs=0.01
    )


def test_routing_outperforms_most_frequent_agency_per_complaint_type(spark, large):
    routed = to_pandas(jobs.route_to_agency(spark, large)).dropna(subset="agency")
    baseline_sql = """
        SELECT avg((r.agency = usual)::INTEGER)
        FROM requests r
        JOIN (SELECT complaint_type, mode(agency) AS usual FROM requests
              WHERE created_at < '2025-06-01' GROUP BY ALL) t
          ON t.complaint_type IS NOT DISTINCT FROM r.complaint_type
        WHERE (created_at < '2025-06-01') IS NOT TRUE"""
    assert (routed.agency == routed.predicted_agency).mean() > to_tuples(
        query(large, baseline_sql)
    )[0][0]


def test_routing_covers_all_held_out_edge_case_requests(spark, odd):
    routed = to_tuples(jobs.route_to_agency(spark, odd))
    is_training = "agency IS NOT NULL AND created_at < '2025-06-01'"
    holdout = query(
        odd,
        f"SELECT unique_key, agency FROM requests WHERE ({is_training}) IS NOT TRUE",
    )
    assert_same_rows([row[:2] for row in routed], holdout)
    training_agencies = to_tuples(
        query(odd, f"SELECT agency FROM requests WHERE {is_training}")
    )
    assert {row[2:] for row in routed} <= set(training_agencies)


def test_routing_falls_back_to_most_specific_supported_rule(spark):
    def make_df(*cases):
        columns = ("complaint_type", "location_type", "agency")
        return make_dataframe(
            spark,
            "stored_requests",
            [dict(zip(columns, c, strict=True)) for c in cases],
        )

    training = (
        [("Tree", "Road", "A")] * 5
        + [("Tree", "Park", "B")] * 3
        + [("Tree", "Pier", "C")]
    )
    rules = routing.train_routing_rules(make_df(*training, *[("Noise", None, "D")] * 9))
    cases = [("tree ", "Park", "B"), ("Tree", "Pier", "A"), ("Unseen", "Park", "D")]
    assert all(
        r.agency == r.predicted_agency
        for r in routing.predict_agency(rules, make_df(*cases)).collect()
    )


def test_forecast_outperforms_trailing_mean_baseline(spark, large):
    result = to_pandas(jobs.forecast_daily_volume(spark, large))
    baseline_sql = """SELECT agency, count(*) / 28 FROM requests
                WHERE created_at >= '2025-07-07' AND created_at < '2025-08-04' GROUP BY ALL"""
    baseline = result.agency.map(dict(to_tuples(query(large, baseline_sql)))).fillna(0)
    error = (result.forecast - result.actual).abs().sum()
    assert error < 0.85 * (baseline - result.actual).abs().sum()


def test_forecast_covers_every_known_agency_and_day(spark, odd):
    result = to_tuples(jobs.forecast_daily_volume(spark, odd))
    actuals_sql = """
        SELECT agency, day::DATE, count(*) FILTER (created_at::DATE = day)
        FROM requests, generate_series(DATE '2025-08-04', DATE '2025-08-31', INTERVAL 1 DAY) t (day)
        WHERE agency IS NOT NULL GROUP BY ALL HAVING min(created_at) < '2025-08-04'"""
    assert_same_rows([row[:3] for row in result], query(odd, actuals_sql))
    assert all(0 <= row[3] < np.inf for row in result)


def test_forecast_reproduces_weekly_seasonality_without_lookahead(spark):
    monday = date(2025, 8, 4)
    weekly_pattern = [900, 800, 800, 700, 700, 100, 0]
    history = [
        ("A", monday - timedelta(lag), weekly_pattern[-lag % 7]) for lag in range(1, 22)
    ]
    counts = values(
        spark,
        "agency string, day date, requests long",
        [*history, ("A", monday, 10**9)],
    )
    predicted = [
        row.forecast
        for row in forecast.forecast(counts, monday, 7).sort("day").collect()
    ]
    assert predicted == pytest.approx(weekly_pattern, abs=1)


def test_zones_are_compact_and_converged(spark, data_dir, tmp_path):
    zoned = to_pandas(jobs.service_zones(spark, data_dir, output=str(tmp_path)))
    geolocated_sql = """SELECT unique_key, latitude, longitude FROM stored_requests
        WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)"""
    assert_same_rows(zoned.iloc[:, :3].to_numpy(), run_sql(data_dir, geolocated_sql))

    saved_centres = sorted(
        to_tuples(Snapshot.latest(spark, str(tmp_path)).read("zone_centres"))
    )
    assert sorted(set(zoned.iloc[:, 3:].itertuples(index=False))) == saved_centres
    assert [zone for zone, *_ in saved_centres] == list(range(12))

    points = zoned[["latitude", "longitude"]]
    centres = np.array(saved_centres)[:, 1:]
    distances = np.linalg.norm(points.to_numpy()[:, None] - centres, axis=2)
    assigned_distances = distances[np.arange(len(zoned)), zoned.zone]
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).all()
    assert (
        np.linalg.norm(points.groupby(zoned.zone).mean() - centres, axis=1).max()
        <= 0.001
    )
    assert (assigned_distances**2).sum() <= 0.15 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()


def test_find_centres_with_fewer_distinct_points_than_zones(spark):
    rows = [{"latitude": float(n % 3), "longitude": 5.0} for n in range(9)]
    centres = zones.find_centres(make_dataframe(spark, "stored_requests", rows), 12)
    assert centres == [(0.0, 5.0), (1.0, 5.0), (2.0, 5.0)]


def test_refine_centres_reseeds_empty_and_missing_zones(spark):
    rows = [(0.1, 1.0, 3), (10.0, 1.0, 1), (20.0, 1.0, 1), (21.0, 1.0, 1)]
    points = values(spark, "latitude double, longitude double, weight long", rows)
    centres = zones.refine_centres(points, [(5.0, 1.0), (-80.0, 0.0)], zones=3)
    assert sorted(latitude for latitude, _ in centres) == pytest.approx(
        [0.1, 10.0, 20.5]
    )


def test_themes_cover_all_requests_with_resolution_description(spark, data_dir):
    result = jobs.resolution_themes(spark, data_dir)
    totals = result.groupBy("agency").agg(
        F.sum("requests"), F.sum("closed"), F.sum("share")
    )
    expected_sql = """SELECT agency, count(*), count(*) FILTER (status = 'Closed'), 1::DOUBLE
                  FROM stored_requests WHERE resolution_description IS NOT NULL GROUP BY agency"""
    assert_same_rows(totals, run_sql(data_dir, expected_sql))


def test_themes_recover_known_resolution_templates(spark):
    # Synthetic resolution templates, each used by a different agency.
    templates = {
        "fixed": "A crew repaired the broken pipe.",
        "referred": "This complaint was forwarded to state officials.",
        "nothing found": "Inspectors saw no evidence of any problem.",
    }
    suffixes = ["", " Thank you.", " Slip 4711.", " Call again soon."]
    rows = [
        {"agency": outcome, "resolution_description": text + suffix}
        for outcome, text in templates.items()
        for suffix in suffixes
    ]
    summary = themes.summarise_themes_by_agency(
        make_dataframe(spark, "stored_requests", rows), 3
    ).collect()
    assert len({row.theme_id for row in summary}) == len(summary) == 3
    for row in summary:
        assert (row.outcome, row.requests) == (row.agency, 4)
        assert row.fixed == (4 if row.agency == "fixed" else 0)
        assert all(word in templates[row.agency].lower() for word in row.theme.split())


def test_rare_descriptions_get_distinct_themes_with_large_vocabulary(spark):
    common = " ".join("".join(letters) for letters in product("bcdfghjk", repeat=4))
    rare = ["Crew repaired broken pipe.", "Complaint forwarded state officials."]
    rows = [{"resolution_description": text} for text in [common] * 3 + rare]
    summary = themes.summarise_themes_by_agency(
        make_dataframe(spark, "stored_requests", rows)
    )
    by_example = {row.example: row for row in summary.collect()}
    assert len({row.theme_id for row in by_example.values()}) == 3
    assert all(
        set(by_example[text].theme.split()) == set(text[:-1].lower().split())
        for text in rare
    )


def test_outcome_classification_handles_negation_and_tense(spark):
    # Synthetic resolution descriptions.
    expected = {
        "The condition was not fixed.": "not fixed",
        "The pipe could not be repaired.": "not fixed",
        "Nothing was removed.": "not fixed",
        "We couldn't fix the lamp.": "not fixed",
        "The drain was cleaned, but the smell persists.": "not fixed",
        "The leak will be repaired next month.": "pending",
        "The sign will be inspected and replaced.": "pending",
        "The fence is being repaired.": "pending",
        "The violation was corrected.": "fixed",
        "The crew found no leak and replaced the valve.": "fixed",
        "The owner has removed the debris without delay. No further action will be taken.": "fixed",
        "Officers found no evidence of a violation.": "nothing found",
        "The inspector was unable to gain access.": "not reached",
        "A summons was issued.": "enforced",
        "No summons was issued.": "unclear",
        "This is not within our jurisdiction.": "referred",
    }
    df = values(spark, "text string", [(text,) for text in expected])
    assert dict(to_tuples(outcomes.with_outcome(df, "text"))) == expected
    custom_df = outcomes.with_outcome(
        df, "text", [outcomes.OutcomeRule("court", "done", "summons")]
    )
    assert to_tuples(custom_df.where("outcome = 'court'")) == [
        ("A summons was issued.", "court")
    ]


def test_models_fit_high_cardinality_descriptors(spark):
    days = np.expm1(np.random.default_rng(0).uniform(0, 5, 4000))
    due = {"due_date": "2025-01-12T00:00:00"}
    rows = [
        make_row_with_duration(d, descriptor=f"kind {n}") | due
        for n, d in enumerate(days)
    ] * 2
    requests = make_dataframe(spark, "stored_requests", rows)
    scored = to_pandas(
        closing.predict_days(closing.train_days_model(requests), requests)
    )
    actual = np.log1p(scored.actual_days)
    error = (np.log1p(scored.predicted_days) - actual).abs().mean()
    assert error <= 0.1 * (actual.median() - actual).abs().mean()
    model = closing.train_risk_model(requests, datetime.max)
    risks = to_pandas(closing.predict_risk(model, requests))
    assert ((risks.risk > 0.5) == risks.missed).mean() > 0.99
