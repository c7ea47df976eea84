"""Tests that saved models reproduce their training-time predictions in later scoring jobs."""

import pytest

from hiretide.errors import MissingInputError
from hiretide.learning import closure
from hiretide.plans.scoring import SCORERS
from hiretide.queries import models
from hiretide.sources.inputs import InputReader
from tests.building import day, job
from tests.comparing import collect_sorted_rows


@pytest.fixture
def inputs(spark, data_dir):
    return InputReader(spark, str(data_dir / "sf0.001"))


@pytest.mark.parametrize(
    "model, train",
    [
        ("implied-skills", models.infer_implied_skills),
        ("required-skills", models.infer_required_skills),
    ],
)
def test_saved_skill_models_reproduce_training_predictions(
    spark, inputs, tmp_path, model, train
):
    expected_df = train(spark, inputs.folder, str(tmp_path))
    scored_df = SCORERS[model](inputs, str(tmp_path))
    assert (
        collect_sorted_rows(scored_df)
        == collect_sorted_rows(expected_df, *scored_df.columns)
        != []
    )


def test_closure_model_without_labels_scores_open_postings_at_50_percent(
    market, tmp_path
):
    market.lists(job(1), [0]).lists(job(2), [0, 1])
    closure.predict_closure(market.history(), day(0), str(tmp_path))
    market.lists(job(3), [1])
    scored_df = closure.score_closure(market.history(), str(tmp_path))
    assert collect_sorted_rows(scored_df) == [("acme:2", 0.5), ("acme:3", 0.5)]


@pytest.mark.parametrize("model", SCORERS)
def test_scoring_raises_when_model_is_missing(inputs, tmp_path, model):
    with pytest.raises(MissingInputError):
        SCORERS[model](inputs, str(tmp_path))
