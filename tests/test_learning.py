"""Tests for the ML models, evaluated on held-out data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from hiretide.learning import closure, forecast, job_family, occupations, pay
from hiretide.operators.marts import posting_states
from hiretide.queries import models
from hiretide.queries.common import load_history
from tests.building import TAXONOMY, day, make_df, job
from tests.comparing import DefinitionRunner, collect_sorted_rows, table_to_tuples


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def sql(folder):
    return DefinitionRunner(folder)


def held_out(rows):
    return [row for row in rows if row.split == "test"]


def test_implied_skills_model_outperforms_pattern_matching(spark, folder, sql):
    rows = models.infer_implied_skills(spark, folder).collect()
    labelled_rows = sql["labelled_versions"].to_pylist()
    versions = {(row["posting_key"], row["payload_hash"]): row for row in labelled_rows}
    assert len(rows) == len(versions)
    assert all(
        row.matched_skills == versions[row[:2]]["matched_skills"] for row in rows
    )

    def compute_f1(column):
        pairs = [
            ({*row[column]}, {*versions[row[:2]]["labels"]}) for row in held_out(rows)
        ]
        return (
            2
            * sum(len(a & b) for a, b in pairs)
            / sum(len(a) + len(b) for a, b in pairs)
        )

    assert compute_f1("predicted_skills") >= compute_f1("matched_skills") + 0.08


def test_model_distinguishes_required_from_preferred_skills(spark, folder, sql):
    rows = models.infer_required_skills(spark, folder).collect()
    labels = {
        (key, payload_hash, skill): (
            True if skill in required else False if skill in preferred else None
        )
        for key, payload_hash, matched, _, required, preferred, _ in table_to_tuples(
            sql["labelled_versions"]
        )
        for skill in matched
    }
    assert len(rows) == len(labels)
    assert {row[:3]: row.labelled_required for row in rows} == labels
    is_correct = [
        (row.required_probability >= 0.5) == row.labelled_required
        for row in held_out(rows)
    ]
    assert np.mean(is_correct) >= 0.9


def test_closure_backtest_auc_exceeds_random_baseline(spark, folder, tmp_path):
    backtest = closure.backtest_closure(load_history(spark, folder), str(tmp_path))
    closed, probability = map(
        np.array,
        zip(*collect_sorted_rows(backtest.rows, "closed", "close_probability")),
    )
    auc = (np.sign(probability[closed][:, None] - probability[~closed]).mean() + 1) / 2
    assert backtest.quality.area_under_roc == pytest.approx(auc)
    assert auc >= 0.65
    assert (tmp_path / "model").exists() and (tmp_path / "quality").exists()


def test_future_rows_do_not_leak_into_closure_predictions(market, tmp_path):
    for i in range(30):
        title = "Recruiter" if i % 3 else "Staff Engineer"
        market.lists(job(i, title), range(i, i + (10 if i % 3 else 35)))

    def collect_predictions(run_name):
        return collect_sorted_rows(
            closure.predict_closure(market.history(), day(30), str(tmp_path / run_name))
        )

    baseline = collect_predictions("before")
    market.lists(job(1), [31, 32]).lists(job(29, "Intern"), [31], hour=9).lists(
        job("new"), [33]
    )
    assert collect_predictions("after") == baseline
    saved_model_predictions = closure.score_closure(
        market.history().until(day(30)), str(tmp_path / "before")
    )
    assert collect_sorted_rows(saved_model_predictions) == baseline
    assert dict(baseline)["acme:29"] > 0.5 > dict(baseline)["acme:27"]


# The role key for "Recruiter" falls in the 25% test split, leaving the training set empty.
@pytest.mark.parametrize(
    "title, family, midpoint",
    [("People Partner", "people", 15), ("Recruiter", None, None), (None, None, 15)],
)
def test_models_handle_single_posting(market, tmp_path, title, family, midpoint):
    market.lists(
        job(1, title, compensation={"compensationTierSummary": "$10K-$20K"}), [0]
    )
    postings = posting_states(market.history())
    family_predictions = job_family.infer_job_family(
        postings, str(tmp_path / "family")
    ).rows
    assert collect_sorted_rows(family_predictions, "predicted_family") == [(family,)]
    pay_estimates = pay.estimate_pay(postings, str(tmp_path / "pay")).rows
    assert pay_estimates.first().estimated_midpoint == pytest.approx(midpoint)


def test_prediction_intervals_cover_most_held_out_weeks(spark, folder):
    shares = forecast.compute_weekly_shares(
        load_history(spark, folder, (), skills=True)
    )
    actual = {
        row[:3]: row[3]
        for row in collect_sorted_rows(shares, "kind", "name", "week_start", "share")
    }
    training_cutoff = max(key[2] for key in actual) - timedelta(
        weeks=forecast.WEEKS_AHEAD
    )
    rows = forecast.forecast_shares(
        shares.where(shares.week_start <= training_cutoff)
    ).collect()
    assert all(row.lower <= row.forecast_share <= row.upper for row in rows)
    assert (
        0.8
        <= np.mean([row.lower <= actual[row[:3]] <= row.upper for row in rows])
        <= 0.99
    )


def test_weekly_shares_include_posting_listed_only_midweek(market):
    market.lists(job(1, text="SQL"), range(14)).lists(job(2, "Recruiter", "Spark"), [8])
    shares = forecast.compute_weekly_shares(market.history(TAXONOMY)).where(
        "name = 'Spark'"
    )
    assert collect_sorted_rows(shares, "week_start", "share") == [
        (day(0), 0),
        (day(7), 0.5),
    ]


def test_forecast_extrapolates_trend_but_not_noise(spark):
    series = {
        "rising": [0.1 + 0.01 * n for n in range(12)],
        "noisy": [0.1, 0.2] * 6,
        "new": [0.3],
    }
    shares = make_df(
        spark,
        "kind STRING, name STRING, week_start DATE, open_roles BIGINT, share DOUBLE",
        [
            ("skill", name, day(7 * week), 1000, share)
            for name in series
            for week, share in enumerate(series[name])
        ],
    )
    forecasts = dict(
        collect_sorted_rows(
            forecast.forecast_shares(shares, 1), "name", "forecast_share"
        )
    )
    assert forecasts == pytest.approx(
        {"rising": 0.22, "noisy": 0.2, "new": 0.3}, abs=0.002
    )


def test_titles_map_to_canonical_occupations(market):
    expected = {
        "Senior ML Engineer (Travel)": "machine learning engineer",
        "Sr. Machine Learning Engineer II, Cards": "machine learning engineer",
        "　AI Engineer Intern - Risk": "machine learning engineer",
        "Founding Machine Learning Developer 🚀": "machine learning engineer",
        "Staff Front-End Developer": "frontend engineer",
        "Head of Data Science, Maps": "data science leader",
        "Associate Director, Data Science": "data science leader",
        "Chief of Staff": "chief of staff",
        "Product Lead": "product lead",
        "Intern": "intern",
        "Manager, Data Science": "data science manager",
        "Data Science Manager": "data science manager",
        "Senior Manager, Sales": "sales manager",
        "Engineer, Machine Learning": "machine learning engineer",
        "Remote - Data Engineer": "data engineer",
        "Oslo | Payments | ML Engineer": "machine learning engineer",
        "Head of Marketing </script><b>now</b>": "marketing leader",
        "Director of Engineering\u2028Apply Today": "engineering leader",
    }
    for i, title in enumerate([*expected, None]):
        market.lists(job(1, title), [0], token=f"company{i}")
    mapped_df = occupations.map_titles_to_occupations(posting_states(market.history()))
    assert dict(collect_sorted_rows(mapped_df, "title", "occupation")) == expected
