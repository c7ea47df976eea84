"""Batch scoring of the current postings with saved models. Requires no labels or training."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hiretide.learning.closure import score_closure
from hiretide.learning.implied_skills import score_implied_skills
from hiretide.learning.job_family import score_job_family
from hiretide.learning.pay import score_pay
from hiretide.learning.required_skills import score_required_skills
from hiretide.operators.history import PostingHistory
from hiretide.operators.marts import posting_states
from hiretide.operators.staging import DESCRIPTION_COLUMN
from hiretide.sources.inputs import InputReader


def _run_job_family_scorer(inputs: InputReader, folder: str) -> DataFrame:
    history = PostingHistory.in_store(inputs.store(), fields=[DESCRIPTION_COLUMN])
    return score_job_family(posting_states(history), folder)


def _run_pay_scorer(inputs: InputReader, folder: str) -> DataFrame:
    return score_pay(posting_states(PostingHistory.in_store(inputs.store())), folder)


def _run_closure_scorer(inputs: InputReader, folder: str) -> DataFrame:
    return score_closure(PostingHistory.in_store(inputs.store()), folder)


def _run_implied_skills_scorer(inputs: InputReader, folder: str) -> DataFrame:
    payloads = inputs.read_for_parsing("store_payloads")
    return score_implied_skills(payloads, inputs.read("skills"), folder)


def _run_required_skills_scorer(inputs: InputReader, folder: str) -> DataFrame:
    payloads = inputs.read_for_parsing("store_payloads")
    return score_required_skills(payloads, inputs.read("skills"), folder)


# Each scorer takes an input reader and the folder containing its saved model.
SCORERS: dict[str, Callable[[InputReader, str], DataFrame]] = {
    "job-family": _run_job_family_scorer,
    "pay": _run_pay_scorer,
    "closure": _run_closure_scorer,
    "implied-skills": _run_implied_skills_scorer,
    "required-skills": _run_required_skills_scorer,
}
