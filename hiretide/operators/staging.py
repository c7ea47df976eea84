"""Normalize the vendors' JSON payloads into a unified schema.

Postings stay listed for weeks but are rarely edited, so parsing, classification and tagging run
once per stored version, before the join with the daily snapshots. A payload does not identify its
vendor, so it is parsed with every vendor's JSON paths into columns such as `ashby_team`, and the
snapshot row's `ats` selects among them. The raw text is never shuffled.
"""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame

from hiretide.functions import titles
from hiretide.functions.dates import parse_iso_timestamp
from hiretide.functions.json_text import (
    decode_field_text,
    wrap_lossy_field_tokens,
    unwrap_lossy_tokens,
)
from hiretide.functions.sql import matches, once, quoted
from hiretide.functions.text import trim_spaces, strip_html
from hiretide.operators.tagging import tag_skills
from hiretide.operators.vendors import IS_SUPPORTED_VENDOR, VENDORS, Vendor
from hiretide.schemas import UNIFIED_COLUMNS, VERSION_KEY

DESCRIPTION_COLUMN = "description_text"
# Unified columns parsed from a payload besides the title, with and without the description.
ALL_FIELDS = tuple(
    dict.fromkeys(column for vendor in VENDORS for column in vendor.paths)
)
SHORT_FIELDS = tuple(column for column in ALL_FIELDS if column != DESCRIPTION_COLUMN)
_NON_TEXT_FIELDS = ("published_at", "updated_at", "is_remote")


def parse_versions(
    payloads: DataFrame,
    taxonomy: DataFrame | None = None,
    fields: Collection[str] = SHORT_FIELDS,
) -> DataFrame:
    """Parse each payload into one row with title labels and per-vendor columns for `fields`.

    If a taxonomy is given, also add the skills found in the description. They become the `matches`
    column after `select_vendor_columns`.
    """
    versions = payloads
    for projection in _build_parsing_projections(
        fields if taxonomy is None else {*fields, DESCRIPTION_COLUMN}
    ):
        versions = versions.selectExpr(*projection)
    if taxonomy is None:
        return versions
    text_columns = {
        f"{vendor.name}_{DESCRIPTION_COLUMN}": f"{vendor.name}_matches"
        for vendor in VENDORS
    }
    tagged = tag_skills(versions, taxonomy, text_columns)
    return tagged if DESCRIPTION_COLUMN in fields else tagged.drop(*text_columns)


def select_vendor_columns(joined: DataFrame) -> DataFrame:
    """Select each row's vendor columns after a join with `parse_versions`, and add the role key."""
    return joined.selectExpr(*_vendor_select_exprs(joined.columns))


def build_unified_view_sql(snapshots_table: str, payloads_table: str) -> str:
    """Build the SQL query for the unified postings view over the two named tables."""
    versions = payloads_table
    for projection in _build_parsing_projections(ALL_FIELDS):
        versions = f"(SELECT {', '.join(projection)} FROM {versions})"
    vendor_columns = [
        f"{vendor.name}_{column}" for vendor in VENDORS for column in vendor.paths
    ]
    return f"""SELECT {", ".join(UNIFIED_COLUMNS)} FROM (
        SELECT /*+ MERGE(versions) */ {", ".join(_vendor_select_exprs(vendor_columns))}
        FROM {snapshots_table} JOIN {versions} AS versions USING ({", ".join(VERSION_KEY)})
        WHERE {IS_SUPPORTED_VENDOR}
    )"""


def get_distinct_titles(payloads: DataFrame) -> DataFrame:
    """Return the distinct payload titles with their seniority, leadership flag and job family."""
    raw_titles = payloads.selectExpr(
        f"json_tuple({wrap_lossy_field_tokens('payload')}, 'title') AS title"
    )
    distinct_titles = (
        raw_titles.dropna()
        .selectExpr(unwrap_lossy_tokens("title") + " AS title")
        .distinct()
    )
    return distinct_titles.selectExpr(
        "title", titles.role_title("title") + " AS role_title"
    ).selectExpr("*", *_TITLE_LABEL_EXPRS)


def extract_html_descriptions(payloads: DataFrame) -> DataFrame:
    """Extract plain text from each stored version with HTML content, or null if the text is empty."""
    content = payloads.filter("posting_key IS NOT NULL").selectExpr(
        *VERSION_KEY,
        f"json_tuple({wrap_lossy_field_tokens('payload')}, 'content') AS content",
    )
    text_expr = _description_expr("content", is_html=True)
    return (
        content.filter("content IS NOT NULL")
        .selectExpr("posting_key", "payload_hash", f"{text_expr} AS text")
        .selectExpr(
            "posting_key", "payload_hash", f"nullif(text, '') AS {DESCRIPTION_COLUMN}"
        )
        .dropDuplicates(VERSION_KEY)
    )


def extract_version_descriptions(payloads: DataFrame) -> DataFrame:
    """Return one row per stored version with a description, without joining to the snapshots.

    The vendor is inferred as the first one whose description field is present.
    """
    fields = [
        _split_json_path(vendor.paths[DESCRIPTION_COLUMN])[0] for vendor in VENDORS
    ]
    when_clauses = " ".join(
        f"WHEN json_{field} IS NOT NULL THEN {_vendor_field_expr(vendor, DESCRIPTION_COLUMN)}"
        for vendor, field in zip(VENDORS, fields)
    )
    return (
        payloads.filter("posting_key IS NOT NULL")
        .selectExpr(*VERSION_KEY, _extract_fields_expr(fields))
        .selectExpr(
            "posting_key",
            "payload_hash",
            f"{once(f'CASE {when_clauses} END')} AS {DESCRIPTION_COLUMN}",
        )
        .filter(f"{DESCRIPTION_COLUMN} != ''")
        .dropDuplicates(VERSION_KEY)
    )


_TITLE_LABEL_EXPRS = [
    titles.seniority_band("role_title") + " AS seniority_band",
    titles.is_people_leadership("role_title") + " AS is_people_leadership",
    titles.job_family("role_title") + " AS job_family",
]


def _build_parsing_projections(columns: Collection[str]) -> list[list[str]]:
    """Build chained projections. Each expensive expression gets its own so it is evaluated once."""
    vendor_columns = [
        (vendor, name) for vendor in VENDORS for name in vendor.paths if name in columns
    ]
    fields = [
        "title",
        *(
            _split_json_path(vendor.paths[column])[0]
            for vendor, column in vendor_columns
        ),
    ]
    aliases = [f"{vendor.name}_{column}" for vendor, column in vendor_columns]
    paths = (
        _split_json_path(vendor.paths[column]) for vendor, column in vendor_columns
    )
    parent_fields = sorted({field for field, subpath in paths if subpath})
    return [
        [
            *VERSION_KEY,
            _extract_fields_expr(dict.fromkeys(fields)),
            _ambiguous_payload_expr(parent_fields) + " AS ambiguous",
        ],
        [
            *VERSION_KEY,
            unwrap_lossy_tokens("json_title") + " AS title",
            *(
                f"{_vendor_field_expr(*vendor_column)} AS {name}"
                for vendor_column, name in zip(vendor_columns, aliases)
            ),
        ],
        [
            *VERSION_KEY,
            *(f"{_final_field_expr(name)} AS {name}" for name in ("title", *aliases)),
        ],
        [
            *VERSION_KEY,
            "title",
            titles.role_title("title") + " AS role_title",
            *aliases,
        ],
        ["*", *_TITLE_LABEL_EXPRS],
    ]


def _extract_fields_expr(fields: Collection[str]) -> str:
    """Extract top-level fields in one pass over the payload, into columns named `json_<field>`."""
    aliases = ", ".join(f"json_{field}" for field in fields)
    return f"json_tuple({wrap_lossy_field_tokens('payload')}, {', '.join(map(quoted, fields))}) AS ({aliases})"


def _ambiguous_payload_expr(parent_fields: Collection[str]) -> str:
    """Return SQL that keeps the payload only in the rare case of a JSON-like string parent field.

    Once extracted, such a string is indistinguishable from a real object or array.
    """
    looks_nested = matches(
        "payload", rf'"(?:{"|".join(parent_fields)})"\s*:\s*"(?:\s|\\[nrt])*+[\[{{]'
    )
    return f"IF({looks_nested if parent_fields else 'false'}, {wrap_lossy_field_tokens('payload')}, NULL)"


def _final_field_expr(name: str) -> str:
    if name.endswith(_NON_TEXT_FIELDS):
        return name
    return (
        f"nullif({decode_field_text(name)}, '')"
        if name.endswith(DESCRIPTION_COLUMN)
        else decode_field_text(name)
    )


def _split_json_path(path: str) -> tuple[str, str]:
    """Split a JSON path into its top-level field and the remaining subpath."""
    return re.fullmatch(r"(\w+)(.*)", path).groups()


def _vendor_field_expr(vendor: Vendor, column: str) -> str:
    field, subpath = _split_json_path(vendor.paths[column])
    value = f"json_{field}"
    if subpath:
        value = f"""nvl2(ambiguous,
            get_json_object(ambiguous, '$.{field}{subpath}'), get_json_object({value}, '${subpath}'))"""
    if column in ("published_at", "updated_at"):
        return parse_iso_timestamp(value)
    if column == "is_remote":
        return f"coalesce({vendor.means_remote(value)}, false)"
    if column == DESCRIPTION_COLUMN:
        return _description_expr(value, vendor.describes_in_html)
    return unwrap_lossy_tokens(value)


def _description_expr(value: str, is_html: bool) -> str:
    return trim_spaces(
        strip_html(unwrap_lossy_tokens(value))
        if is_html
        else unwrap_lossy_tokens(value)
    )


def _vendor_select_exprs(columns: Collection[str]) -> list[str]:
    clauses_by_column, vendor_columns = {}, []
    for vendor in VENDORS:
        for name in columns:
            if name.startswith(f"{vendor.name}_"):
                unified_name = name.removeprefix(f"{vendor.name}_")
                clauses_by_column.setdefault(unified_name, []).append(
                    f"WHEN '{vendor.name}' THEN {name}"
                )
                vendor_columns.append(name)
    return [
        f"* EXCEPT ({', '.join(vendor_columns)})" if vendor_columns else "*",
        *(
            f"CASE ats {' '.join(when_clauses)} END AS {unified_name}"
            for unified_name, when_clauses in clauses_by_column.items()
        ),
        titles.requisition_key("company_token", "role_title") + " AS requisition_key",
    ]
