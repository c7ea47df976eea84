"""Queries for skill analysis and taxonomy maintenance."""

from pyspark.sql import DataFrame, SparkSession

from hiretide.operators import demand, labels, marts, similarity, skill_mix
from hiretide.operators.skill_lists import build_all_skill_lists, postings_with_skills
from hiretide.queries.common import TITLE_ONLY, load_history
from hiretide.sources.inputs import InputReader


def skill_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each skill's daily share of postings and its change since the previous snapshot."""
    return demand.skill_trend(load_history(spark, sf_dir, TITLE_ONLY, skills=True))


def family_skill_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most requested skills in each job family's open postings."""
    latest_snapshot = load_history(spark, sf_dir, TITLE_ONLY, skills=True).latest_day()
    return skill_mix.build_family_profiles(
        postings_with_skills(latest_snapshot.narrowed())
    )


def skill_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute skill co-occurrence across postings."""
    history = load_history(spark, sf_dir, TITLE_ONLY, skills=True)
    return skill_mix.cooccurrence(build_all_skill_lists(history))


def frequent_skill_stacks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine frequent skill combinations (itemsets) across roles."""
    postings = postings_with_skills(
        load_history(spark, sf_dir, TITLE_ONLY, skills=True)
    )
    return skill_mix.mine_frequent_stacks(skill_mix.get_role_skill_sets(postings))


def similar_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each posting, find up to five open postings at other companies with similar skills."""
    history = load_history(spark, sf_dir, TITLE_ONLY, skills=True)
    postings = marts.with_open_state(postings_with_skills(history), history.latest_date)
    return similarity.similar_postings(postings)


def review_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample the next open postings to label, stratified by job family."""
    latest_snapshot = load_history(spark, sf_dir, ["description_text"]).latest_day()
    reviews = InputReader(spark, sf_dir).read("skill_reviews")
    return labels.sample_for_labelling(
        marts.posting_states(latest_snapshot.narrowed()), reviews
    )


def taxonomy_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the precision and recall of each skill's patterns against the labels."""
    inputs = InputReader(spark, sf_dir)
    return labels.audit_taxonomy(
        inputs.read("store_payloads"),
        inputs.read("skills"),
        inputs.read("skill_reviews"),
    )
