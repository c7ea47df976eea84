"""Normalize differently worded job titles to common occupations.

Each title is split into parts, with seniority and level removed and abbreviations expanded. A bare
noun such as "Manager" is qualified with an adjacent part. The first part containing a job noun is
the title's core, and cores used by several companies become the occupations. Each title is then
mapped to the best occupation contained in any of its parts, falling back to its own core.
"""

from pyspark.sql import DataFrame

from hiretide.functions.sql import to_columns, matches, is_in, quoted, regex_replace
from hiretide.functions.text import words
from hiretide.functions.titles import job_family
from hiretide.operators.grouping import join_group_aggregates
from hiretide.sources.scratch import materialize

MIN_COMPANIES = 3

# Generic nouns that need a qualifier (such as "data") to identify an occupation.
JOB_NOUNS = """
    administrator analyst architect assistant consultant coordinator engineer executive lead leader
    manager officer partner representative scientist specialist technician
""".split()

_TITLE_SEPARATOR = r"<[^>]*>|[,;:|()\[\]\v]|[\s\p{Z}][-–—/][\s\p{Z}]"
# Applied in order to each part of the lower-cased title.
_NORMALIZATION_RULES = (
    (r"[\s\p{Z}]+", " "),
    (r"\b(?:remote|hybrid|on.?site|(?:full|part).time)\b(?! sensing)", " "),
    (
        r"\b(?:senior|sr|junior|jr|associate|principal|distinguished|fellow|entry.level)\b",
        " ",
    ),
    (
        r"(?<!of )\bstaff\b|\blead (?=\p{L})|\b(?:intern|internship|(?:new|university) grad)\b",
        " ",
    ),
    (r"\b(?:i{1,3}|iv|[1-5])\b", " "),
    (
        r"^.*?\b(?:head|director|vp|vice president)\b(?: of\b)?+(?=.*\p{L})(.*)",
        "$1 leader",
    ),
    (r"\b(?:head|director|vp|vice president)\b", "leader"),
    (r"^\W*(manager) of (.*)", "$2 $1"),
    (r"\b(front|back).?end\b", "$1end"),
    (r"\bfull.?stack\b", "fullstack"),
    (r"\b(?:developer|programmer|dev|eng)\b", "engineer"),
    (r"\b(?:ml|ai)\b", "machine learning"),
    (r"\bsre\b(?: engineer)?", "site reliability engineer"),
    (r"\bbi\b", "business intelligence"),
    (r"\bbizops\b", "business operations"),
    (r"\binfosec\b", "security"),
    (r"\b(solution|system)\b", "$1s"),
    (r"\bmgr\b", "manager"),
    (r"\brep\b", "representative"),
)


def map_titles_to_occupations(
    postings: DataFrame, min_companies: int = MIN_COMPANIES
) -> DataFrame:
    """Return one row per title with its `occupation`, match type and occupation's job family."""
    company_titles = materialize(
        postings.filter("title IS NOT NULL")
        .groupBy("title", "role_title", "company_token")
        .agg(*to_columns("count(*) AS postings"))
        .transform(_with_normalized_parts)
    )
    occupations = materialize(
        company_titles.groupBy(*to_columns("core AS occupation"))
        .agg(*to_columns("count(DISTINCT company_token) AS users"))
        .filter(f"users >= {min_companies}")
    )
    ((max_words,),) = occupations.selectExpr(
        "nvl(max(size(split(occupation, ' '))), 1)"
    ).collect()
    titles = company_titles.groupBy("title", "core", "readings").agg(
        *to_columns("sum(postings) AS postings", "count(*) AS companies")
    )
    rank_key = "struct(reading = core, length, users, occupation)"
    best_matches = (
        titles.selectExpr("title", "core", "explode(readings) AS reading")
        .selectExpr("*", "split(reading, ' ') AS words")
        .selectExpr(
            "*", f"explode(sequence(1, least(size(words), {max_words}))) AS length"
        )
        .selectExpr("*", "explode(sequence(1, size(words) - length + 1)) AS start")
        .selectExpr("*", "array_join(slice(words, start, length), ' ') AS occupation")
        .filter(f"occupation = core OR NOT {is_in('occupation', JOB_NOUNS)}")
        .join(occupations, "occupation")
        .groupBy("title")
        .agg(*to_columns(f"max_by(occupation, {rank_key}) AS occupation"))
    )
    return (
        join_group_aggregates(titles, best_matches, ["title"], "left")
        .selectExpr(
            "title",
            "nvl(occupation, core) AS occupation",
            "CASE WHEN occupation = core THEN 'common' WHEN occupation != core THEN 'contained' "
            "ELSE 'rare' END AS matched_as",
            "postings",
            "companies",
        )
        .selectExpr("*", job_family("occupation") + " AS job_family")
    )


def _with_normalized_parts(titles: DataFrame) -> DataFrame:
    """Add `readings` (the title's normalized, non-empty parts) and the title's `core`."""
    normalized_part = "part"
    for pattern, replacement in _NORMALIZATION_RULES:
        normalized_part = regex_replace(normalized_part, pattern, replacement)
    raw_parts = f"split(role_title, {quoted(_TITLE_SEPARATOR)})"
    cleaned_parts = f"array_remove(transform({raw_parts}, part -> array_join({words(normalized_part)}, ' ')), '')"
    qualified_noun = "concat_ws(' ', nvl(get(parts, i + 1), get(parts, i - 1)), part)"
    qualified_parts = f"transform(parts, (part, i) -> IF({is_in('part', JOB_NOUNS)}, {qualified_noun}, part))"
    has_job_noun = matches("reading", rf"\b(?:{'|'.join(JOB_NOUNS)})\b")
    return (
        titles.selectExpr("*", f"{cleaned_parts} AS parts")
        .selectExpr(
            "*",
            f"IF(size(parts) > 0, {qualified_parts}, array(role_title)) AS readings",
        )
        .selectExpr(
            "* EXCEPT (role_title, parts)",
            f"nvl(get(filter(readings, reading -> {has_job_noun}), 0), readings[0]) AS core",
        )
    )
