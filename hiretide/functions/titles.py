"""Derive the requisition key, seniority, leadership flag and job family from a job title.

The classifiers expect a lowercased title, such as the output of `role_title`.
"""

from hiretide.functions.sql import matches, quoted
from hiretide.functions.text import lowercase_chars, trim_spaces


def _whole_word_regex(alternatives: str) -> str:
    """Add word boundaries on both sides. Java's built-in boundary treats accented letters as word characters."""
    return rf"(?<!\w)(?:{alternatives})(?!\w)"


def _word_prefix_regex(alternatives: str) -> str:
    """Add a word boundary on the left only."""
    return rf"(?<!\w)(?:{alternatives})"


# Seniority bands in career order.
SENIORITY_BANDS = (
    "intern",
    "entry",
    "mid",
    "senior",
    "staff+",
    "executive",
    "unspecified",
)

# (seniority band, title regex) pairs. The first matching rule wins.
SENIORITY_RULES = (
    ("intern", _whole_word_regex("intern|internship")),
    ("entry", _whole_word_regex("new grad|university grad")),
    ("executive", _whole_word_regex("vp|vice president|head of|director|chief")),
    ("staff+", _whole_word_regex("principal|staff|distinguished|fellow")),
    ("senior", _whole_word_regex("senior|sr|lead")),
    ("entry", _whole_word_regex("junior|jr|associate|entry")),
    # The level in "Manager II" is on a separate career track, so the numeral rules must not apply.
    ("unspecified", _whole_word_regex("manager|head")),
    ("mid", _whole_word_regex("ii|iii|2|3")),
    ("entry", _whole_word_regex("i|1")),
)

# People-management keywords, and exclusions for manager titles that don't imply managing people.
LEADERSHIP_PATTERN = _whole_word_regex("manager|management|head of|director|vp|chief")
NON_PEOPLE_MANAGER_PATTERN = _whole_word_regex(
    "(product|program|project|account|success|community) manager"
)

# (job family, title regex) pairs. The first matching rule wins.
FAMILY_RULES = (
    ("analytics engineering", "analytics engineer"),
    ("data science", "data (scientist|science)"),
    ("ml engineering", _word_prefix_regex("(machine learning|ml|ai) engineer")),
    ("research", _word_prefix_regex("research (scientist|engineer)")),
    ("data engineering", "data engineer"),
    ("analytics", "(data|business|bi|financial|quantitative) analyst"),
    (
        "analytics",
        _whole_word_regex("analytics|bizops|business (intelligence|operations)"),
    ),
    (
        "solutions engineering",
        "(solutions?|sales|field|forward deployed|partner) (architect|engineer)",
    ),
    (
        "customer success",
        "customer (success|engineer)|technical account|support engineer",
    ),
    ("security", _whole_word_regex("security|infosec|trust and safety|privacy")),
    (
        "infrastructure",
        _word_prefix_regex(
            "(sre|site reliability|infrastructure|platform|devops|systems) engineer"
        ),
    ),
    (
        "software engineering",
        r"(?d)(software|back.?end|front.?end|full.?stack|mobile|ios|android|web) engineer",
    ),
    ("product", "product (manager|management|lead)"),
    ("design", _whole_word_regex("designer|design|ux|ui")),
    (
        "sales",
        "account (executive|manager)|sales|revenue|deal desk|business development",
    ),
    ("people", r"recruiter|recruiting|people|talent|hr(?!\w)|compensation"),
    ("marketing", "marketing|growth|brand|content|communications"),
    ("legal", _whole_word_regex("counsel|legal|attorney|paralegal|compliance")),
    ("finance", _whole_word_regex("finance|accounting|controller|treasury|fp&a|audit")),
    (
        "operations",
        _whole_word_regex(
            "operations|(program|project) manager|chief of staff|strategy"
        ),
    ),
    ("software engineering", _whole_word_regex("engineer")),
)
DEFAULT_FAMILY = "other"
JOB_FAMILIES = (*dict.fromkeys(family for family, _ in FAMILY_RULES), DEFAULT_FAMILY)


def _first_matching_label(
    title: str, rules: tuple[tuple[str, str], ...], default: str
) -> str:
    when_clauses = " ".join(
        f"WHEN {matches(title, regex)} THEN {quoted(label)}" for label, regex in rules
    )
    return f"CASE {when_clauses} ELSE {quoted(default)} END"


def role_title(title: str) -> str:
    """Lowercase and trim a title so that all postings for the same role match."""
    return trim_spaces(lowercase_chars(title))


def requisition_key(company_token: str, title: str) -> str:
    """Return a hash key for a company's role, shared across locations; null if the title is null."""
    return f"md5(concat({company_token}, '|', {title}))"


def seniority_band(title: str) -> str:
    """Classify a title into one of `SENIORITY_BANDS`; never null."""
    return _first_matching_label(title, SENIORITY_RULES, "unspecified")


def is_people_leadership(title: str) -> str:
    """Return whether the role manages people; null if the title is null."""
    return f"({matches(title, LEADERSHIP_PATTERN)} AND NOT {matches(title, NON_PEOPLE_MANAGER_PATTERN)})"


def job_family(title: str) -> str:
    """Classify a title into one of `JOB_FAMILIES`; never null."""
    return _first_matching_label(title, FAMILY_RULES, DEFAULT_FAMILY)
