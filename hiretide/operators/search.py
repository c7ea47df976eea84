"""Saved searches over postings.

Each search gets one blocking key (`anchor`) that all its matches share: its skill, the first
trigram of its text, its family or its seniority. Postings are joined to searches on that key, so
each posting is evaluated only against candidate searches, regardless of the total number.
"""

from pyspark.sql import DataFrame

from hiretide.functions.sql import to_columns, is_in
from hiretide.functions.text import WHITE_SPACE, lowercase_chars, trim_spaces
from hiretide.operators.grouping import top_n_per_group
from hiretide.sources.scratch import materialize

PAGE_SIZE = 400
PAGE_SKILLS = 8

# Job families included by the "data roles" filter.
DATA_FAMILIES = (
    "analytics",
    "analytics engineering",
    "data engineering",
    "data science",
    "ml engineering",
    "research",
)
TEXT_SORT_COLUMNS = ("company", "title", "family", "seniority", "location", "pay")


def normalize_searches(searches: DataFrame) -> DataFrame:
    """Trim and lowercase the search text, and apply the default sort column and direction."""
    is_sortable = is_in("sort_by", (*TEXT_SORT_COLUMNS, "age"))
    return searches.selectExpr(
        "* EXCEPT (search_text, sort_by, sort_ascending)",
        lowercase_chars(trim_spaces("search_text", WHITE_SPACE)) + " AS search_text",
        f"IF({is_sortable}, sort_by, 'company') AS sort_by",
        "nvl(sort_ascending, true) AS sort_ascending",
    )


def run_searches(feed: DataFrame, searches: DataFrame) -> DataFrame:
    """Return one row per saved search and matching feed row.

    Null or empty filter values and unset flags are ignored.
    """
    keyed_searches = normalize_searches(searches).selectExpr(
        "struct(*) AS search",
        """CASE WHEN skill != '' THEN 'k' || skill
                WHEN length(search_text) >= 3 THEN 't' || left(search_text, 3)
                WHEN family != '' THEN 'f' || family
                WHEN seniority != '' THEN 's' || seniority ELSE '' END AS anchor""",
    )
    searchable = lowercase_chars(
        "concat(nvl(title, ''), ' ', nvl(company, ''), ' ', nvl(location, ''))"
    )
    blocking_keys = """array_distinct(concat(
        array('', 'f' || family, 's' || seniority),
        transform(array_distinct(nvl(skills, array())), skill -> 'k' || skill),
        transform(regexp_extract_all(searchable, '(?s)(?=(...)).', 1), letters -> 't' || letters)
    ))"""
    match_condition = f"""(search.remote_only IS NOT TRUE OR remote)
        AND (search.pay_only IS NOT TRUE OR pay != '')
        AND (search.data_only IS NOT TRUE OR {is_in("family", DATA_FAMILIES)})
        AND nvl(search.family, '') IN ('', family)
        AND nvl(search.seniority, '') IN ('', seniority)
        AND contains(searchable, nvl(search.search_text, ''))"""
    return (
        feed.selectExpr("*", f"{searchable} AS searchable")
        .selectExpr("*", f"explode({blocking_keys}) AS anchor")
        .join(keyed_searches, "anchor")
        .filter(match_condition)
        .selectExpr(
            "search.search_id", "search.sort_by", "search.sort_ascending", *feed.columns
        )
    )


def get_first_pages(
    feed: DataFrame, searches: DataFrame, rows: int = PAGE_SIZE
) -> DataFrame:
    """Return the first page of each search in its own sort order, with the total match count."""
    matches = run_searches(materialize(feed), searches)
    when_clauses = " ".join(
        f"WHEN '{column}' THEN {column}" for column in TEXT_SORT_COLUMNS
    )
    display_columns = ["posting_key", *TEXT_SORT_COLUMNS, "age"]
    with_sort_keys = matches.selectExpr(
        "search_id",
        "sort_ascending",
        *display_columns,
        f"slice(skills, 1, {PAGE_SKILLS}) AS skills",
        f"collate(CASE sort_by {when_clauses} END, 'UNICODE') AS sort_text",
        "IF(sort_by = 'age', age, NULL) AS sort_number",
    )
    order_by = [
        template.format(key)
        for key in ("sort_text", "sort_number")
        for template in (
            "IF(sort_ascending, {}, NULL) ASC NULLS LAST",
            "IF(sort_ascending, NULL, {}) DESC NULLS FIRST",
        )
    ]
    order_by += ["company NULLS LAST", "title NULLS LAST", "posting_key"]
    pages = top_n_per_group(with_sort_keys, ["search_id"], ", ".join(order_by), rows)
    totals = matches.groupBy("search_id").agg(*to_columns("count(*) AS total_matches"))
    return pages.join(totals, "search_id").selectExpr(
        "search_id", "position", *display_columns, "skills", "total_matches"
    )
