"""Evaluate the skill patterns against hand-labelled postings."""

from pyspark.sql import DataFrame

from hiretide.functions.sql import to_columns
from hiretide.operators.grouping import top_n_per_group, join_group_aggregates
from hiretide.operators.staging import DESCRIPTION_COLUMN, extract_version_descriptions
from hiretide.operators.tagging import skill_names_expr, tag_skills
from hiretide.schemas import VERSION_KEY
from hiretide.sources.scratch import materialize

SAMPLE_PER_FAMILY = 15


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return each version's latest `required` and `preferred` skills, and their union as `labels`."""
    recency = "struct(reviewed_at, review_id)"
    return (
        reviews.groupBy(*VERSION_KEY)
        .agg(
            *to_columns(
                f"array_compact(nvl(max_by(required_skills, {recency}), array())) AS required",
                f"array_compact(nvl(max_by(preferred_skills, {recency}), array())) AS preferred",
            )
        )
        .selectExpr("*", "sort_array(array_union(required, preferred)) AS labels")
    )


def tag_descriptions(payloads: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Tag each stored version that has a description, adding `matches` and `matched_skills`."""
    descriptions = extract_version_descriptions(payloads)
    tagged = tag_skills(
        descriptions, taxonomy, {DESCRIPTION_COLUMN: "matches"}, ("skill", "regex")
    )
    return tagged.selectExpr("*", skill_names_expr("matches") + " AS matched_skills")


def sample_for_labelling(
    open_postings: DataFrame, reviews: DataFrame, per_family: int = SAMPLE_PER_FAMILY
) -> DataFrame:
    """Draw a deterministic sample of unlabelled open postings, stratified by job family.

    The sample has at most one posting per role and `per_family` postings per job family.
    """
    candidates = open_postings.filter(
        f"requisition_key IS NOT NULL AND {DESCRIPTION_COLUMN} IS NOT NULL"
    ).join(reviews.selectExpr("posting_key").distinct(), "posting_key", "left_anti")
    sample_expr = (
        "min(struct(md5(posting_key) AS lot, posting_key, title, job_family)) AS drawn"
    )
    per_role = candidates.groupBy("requisition_key").agg(*to_columns(sample_expr))
    roles = materialize(per_role.selectExpr("drawn.*"))
    family_sizes = roles.groupBy("job_family").agg(
        *to_columns("count(*) AS family_roles")
    )
    return (
        top_n_per_group(roles, ["job_family"], "lot, posting_key", per_family)
        .join(family_sizes, "job_family")
        .selectExpr("job_family", "position", "posting_key", "title", "family_roles")
    )


def audit_taxonomy(
    payloads: DataFrame, taxonomy: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compare pattern matches to labels, returning agreement counts, precision and recall per skill."""
    labels = materialize(get_latest_labels(reviews).selectExpr(*VERSION_KEY, "labels"))
    labelled_payloads = join_group_aggregates(
        payloads, labels, VERSION_KEY, "left_semi"
    )
    comparisons = (
        tag_descriptions(labelled_payloads, taxonomy)
        .join(labels, VERSION_KEY)
        .selectExpr("*", "explode(array_union(matched_skills, labels)) AS skill")
        .selectExpr(
            "skill",
            "false AS listed",
            "array_contains(matched_skills, skill) AS matched",
            "array_contains(labels, skill) AS labelled",
        )
    )
    confusion_counts = (
        comparisons.union(taxonomy.selectExpr("skill", "true", "false", "false"))
        .groupBy("skill")
        .agg(
            *to_columns(
                "bool_or(listed) AS in_taxonomy",
                "count_if(matched AND labelled) AS agreed",
                "count_if(matched AND NOT labelled) AS matched_only",
                "count_if(labelled AND NOT matched) AS labelled_only",
            )
        )
    )
    return confusion_counts.selectExpr(
        "*",
        "try_divide(agreed, agreed + matched_only) AS match_precision",
        "try_divide(agreed, agreed + labelled_only) AS match_recall",
    )
