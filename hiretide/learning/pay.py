"""Estimate pay for postings that don't publish it, by training on those with a dollar pay band."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from hiretide.functions.pay import parse_pay_band
from hiretide.functions.text import words
from hiretide.learning.training import (
    IS_TEST,
    IS_TRAIN,
    ScoringResult,
    fit_and_save,
    load_model,
    report_metrics,
    split_by_digest,
)
from hiretide.sources.scratch import materialize_and_count

_ATTRIBUTES = (
    "job_family",
    "seniority_band",
    "is_people_leadership",
    "company_token",
    "segment",
    "department",
    "employment_type",
    "location_raw",
    "is_remote",
)
# The ridge penalty, expressed as a pseudo-count of postings in which each feature has no effect.
PRIOR_POSTINGS = 2
# Pay floor in thousands; avoids ln(0) when a band's midpoint is zero.
_MIN_PAY = 1


def estimate_pay(postings: DataFrame, folder: str) -> ScoringResult:
    """Train a pay model and return each posting's dollar `midpoint` and `estimated_midpoint`.

    `midpoint` is null unless a dollar band is published. The model is fitted on log pay because
    seniority, job family and employer have multiplicative effects.
    """
    examples, train_count = materialize_and_count(
        postings.selectExpr("*", parse_pay_band("compensation_summary") + " AS band")
        .selectExpr("*", "IF(band.currency = '$', band.midpoint, NULL) AS midpoint")
        .selectExpr(
            "posting_key",
            split_by_digest("requisition_key", "midpoint IS NOT NULL"),
            "midpoint",
            _feature_terms(),
        ),
        IS_TRAIN,
    )
    if train_count:
        fit_and_save(
            [
                HashingTF(
                    numFeatures=1 << 16,
                    binary=True,
                    inputCol="terms",
                    outputCol="features",
                )
            ],
            LinearRegression(
                regParam=PRIOR_POSTINGS / train_count,
                standardization=False,
                maxIter=40,
                tol=1e-4,
            ),
            examples.filter(IS_TRAIN).selectExpr(
                "*", f"ln(greatest(midpoint, {_MIN_PAY})) label"
            ),
            folder,
        )
        predictions = load_model(postings.sparkSession, folder).transform(examples)
    else:
        predictions = examples.selectExpr("*", "double(NULL) AS prediction")
    scored = predictions.selectExpr(
        "posting_key", "split", "midpoint", "exp(prediction) AS estimated_midpoint"
    )
    metrics = scored.filter(IS_TEST).selectExpr(
        "count(*) AS test_rows",
        "avg(abs(estimated_midpoint - midpoint)) AS mean_absolute_error",
    )
    return ScoringResult(scored, report_metrics(metrics, folder))


def score_pay(postings: DataFrame, folder: str) -> DataFrame:
    """Return each posting's `estimated_midpoint` using a model saved by `estimate_pay`."""
    model = load_model(postings.sparkSession, folder)
    predictions = model.transform(postings.selectExpr("posting_key", _feature_terms()))
    return predictions.selectExpr(
        "posting_key", "exp(prediction) AS estimated_midpoint"
    )


def _feature_terms() -> str:
    attribute_terms = ", ".join(f"concat('{name}=', {name})" for name in _ATTRIBUTES)
    return f"array_compact(array({attribute_terms})) || nvl({words('role_title')}, array()) AS terms"
