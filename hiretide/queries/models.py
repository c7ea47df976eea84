"""Machine learning queries. Models are saved to `model_folder`, or a scratch folder by default."""

from pyspark.sql import DataFrame, SparkSession

from hiretide.learning import (
    closure,
    company_clusters,
    forecast,
    implied_skills,
    job_family,
    occupations,
    pay,
    required_skills,
    skill_discovery,
)
from hiretide.learning.skill_communities import detect_skill_communities
from hiretide.operators.marts import posting_states
from hiretide.queries.common import TITLE_ONLY, load_history
from hiretide.queries.skills import skill_cooccurrence
from hiretide.sources.inputs import InputReader
from hiretide.sources.scratch import new_scratch_folder


def infer_job_family(
    spark: SparkSession, sf_dir: str, model_folder: str = ""
) -> DataFrame:
    """Predict each posting's job family from its description alone."""
    postings = posting_states(load_history(spark, sf_dir, ["description_text"]))
    return job_family.infer_job_family(
        postings, _resolve_model_folder(spark, model_folder)
    ).rows


def infer_implied_skills(
    spark: SparkSession, sf_dir: str, model_folder: str = ""
) -> DataFrame:
    """Infer each posting version's skills, including those its description only implies."""
    tables = _read_labelled_inputs(spark, sf_dir)
    return implied_skills.infer_implied_skills(
        *tables, _resolve_model_folder(spark, model_folder)
    ).rows


def infer_required_skills(
    spark: SparkSession, sf_dir: str, model_folder: str = ""
) -> DataFrame:
    """Predict the probability that each skill matched in a posting version is required."""
    tables = _read_labelled_inputs(spark, sf_dir)
    return required_skills.infer_required_skills(
        *tables, _resolve_model_folder(spark, model_folder)
    ).rows


def predict_posting_closure(
    spark: SparkSession, sf_dir: str, model_folder: str = ""
) -> DataFrame:
    """Backtest on postings from two weeks ago, returning closure probabilities and outcomes."""
    history = load_history(spark, sf_dir)
    return closure.backtest_closure(
        history, _resolve_model_folder(spark, model_folder)
    ).rows


def estimate_undisclosed_pay(
    spark: SparkSession, sf_dir: str, model_folder: str = ""
) -> DataFrame:
    """Estimate each posting's pay, in thousands of dollars."""
    postings = posting_states(load_history(spark, sf_dir))
    return pay.estimate_pay(postings, _resolve_model_folder(spark, model_folder)).rows


def cluster_company_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster companies by their job family distribution."""
    postings = posting_states(load_history(spark, sf_dir, TITLE_ONLY))
    return company_clusters.cluster_companies(postings)


def skill_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect communities in the skill co-occurrence graph."""
    return detect_skill_communities(
        skill_cooccurrence(spark, sf_dir), InputReader(spark, sf_dir).read("skills")
    )


def discover_missing_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Propose taxonomy additions: tool names and aliases that no existing pattern matches."""
    inputs = InputReader(spark, sf_dir)
    payloads = inputs.read_for_parsing("store_payloads")
    return skill_discovery.discover_skills(payloads, inputs.read("skills"))


def forecast_skill_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast four weeks of open-role share per skill and job family, with 90% intervals."""
    history = load_history(spark, sf_dir, TITLE_ONLY, skills=True)
    return forecast.forecast_shares(forecast.compute_weekly_shares(history))


def canonical_job_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each current title to its canonical occupation."""
    return occupations.map_titles_to_occupations(
        posting_states(load_history(spark, sf_dir, TITLE_ONLY))
    )


def _resolve_model_folder(spark: SparkSession, model_folder: str) -> str:
    return model_folder or new_scratch_folder(spark, "model")


def _read_labelled_inputs(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    inputs = InputReader(spark, sf_dir)
    payloads = inputs.read_for_parsing("store_payloads")
    return payloads, inputs.read("skills"), inputs.read("skill_reviews")
