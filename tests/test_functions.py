import sys
import unicodedata
from datetime import date
from fractions import Fraction

import pytest

from hiretide.functions import dates, numbers, pay, text, titles
from hiretide.functions.sql import collection_literal, quoted

TITLE_CASES = [
    ("Senior Data Engineer Intern", "intern", False, "data engineering"),
    ("Sr. Analytics Engineer", "senior", False, "analytics engineering"),
    ("Software Engineer II", "mid", False, "software engineering"),
    ("Full-Stack Engineer, New Grad", "entry", False, "software engineering"),
    ("Engineering Manager I", "unspecified", True, "other"),
    ("Product Manager II", "unspecified", False, "product"),
    ("Product Management Intern", "intern", True, "product"),
    ("Associate Director, Finance", "executive", True, "finance"),
    ("Chief of Staff", "executive", True, "operations"),
    ("Staff Software Engineer, Security", "staff+", False, "security"),
    ("Sales Engineer", "unspecified", False, "solutions engineering"),
    ("Salesforce Administrator", "unspecified", False, "sales"),
    ("Internal Audit Lead", "senior", False, "finance"),
    ("HTML Engineer", "unspecified", False, "software engineering"),
    ("シニアSeniorデータ UX担当", "senior", False, "design"),
    ("Back\rend Engineer, Sales", "unspecified", False, "software engineering"),
    ("Back\nend Engineer, Sales", "unspecified", False, "sales"),
    ("", "unspecified", False, "other"),
    (None, "unspecified", None, "other"),
]


def test_titles_are_classified_by_first_matching_rule(evaluate):
    title = titles.role_title("x")
    classifiers = [
        titles.seniority_band,
        titles.is_people_leadership,
        titles.job_family,
    ]
    expression = f"struct({', '.join(classify(title) for classify in classifiers)})"
    actual = evaluate(expression, [case[0] for case in TITLE_CASES])
    assert [tuple(row) for row in actual] == [case[1:] for case in TITLE_CASES]


def test_role_title_lowercases_and_trims_spaces_but_not_tabs(evaluate):
    raw_titles = ["\u3000 DATA Engineer\u00a0", "\tLead\n", "İK ΟΜΑΔΑΣ"]
    assert evaluate(titles.role_title("x"), raw_titles) == [
        "data engineer",
        "\tlead\n",
        "ik ομαδασ",
    ]


def test_spaces_constant_lists_all_unicode_space_separators():
    separators = [
        c for c in map(chr, range(sys.maxunicode)) if unicodedata.category(c) == "Zs"
    ]
    assert list(text.SPACES) == separators


def test_strip_html_decodes_entities_once_and_removes_tags(evaluate):
    cases = {
        "&lt;p&gt;One&lt;/p&gt;&lt;p&gt;Two&lt;/p&gt;": "One Two",
        "it&#39;s&nbsp;&quot;ok&quot;": 'it\'s "ok"',
        "a&amp;nbsp;b &eacute;": "a&nbsp;b &eacute;",
        "&amp;lt;b&amp;gt;": "&lt;b&gt;",
        "1 &lt; 2 and 3 &gt; 2": "1 2",
        "<script>go()</script>Hi": "go() Hi",
        "<a\nhref=x>a \t\r\n b\vc < d": "a b\vc < d",
        "<p> </p>": "",
        None: None,
    }
    assert evaluate(text.trim_spaces(text.strip_html("x")), cases) == list(
        cases.values()
    )


def test_tokenization_and_word_ngrams(evaluate):
    assert evaluate(text.words("x"), ["C++, node.js/Élan. It's zq-learn!"]) == [
        ["C++", "node.js", "Élan", "It's", "zq-learn"]
    ]
    assert evaluate(text.word_ngrams(text.words("x"), 3), ["a b a b", "a", ""]) == [
        ["a", "b", "a b", "b a", "a b a", "b a b"],
        ["a"],
        [],
    ]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland"])
def test_timestamps_require_full_date_and_default_to_utc(spark, evaluate, zone):
    cases = {
        "1970-01-02": 86400,
        "1970-01-01T01:00": 3600,
        "1970-01-01T01:00Z": 3600,
        "1970-01-01 01:00:30": 3630,
        "1970-01-01T22:30:00-05:00": 99000,
        "1970-01-01T06:30:00.250+0530": 3600,
        "1970": None,
        "1970-01": None,
        "1970-02-30": None,
        "1970-01-01 or so": None,
        "": None,
    }
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert evaluate(
            f"unix_seconds({dates.parse_iso_timestamp('x')})", cases
        ) == list(cases.values())
        boundary_timestamps = ["1969-12-31T23:59:59.5Z", "2025-01-01T22:30:00-05:00"]
        utc_dates = evaluate(
            dates.utc_date(dates.parse_iso_timestamp("x")), boundary_timestamps
        )
        assert utc_dates == [date(1969, 12, 31), date(2025, 1, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_ratios_round_half_up(spark):
    pairs = spark.range(1, 402).selectExpr(
        "id AS whole", "explode(sequence(0, 401, 3)) AS part"
    )
    ratios = pairs.selectExpr("*", numbers.rounded_ratio("part", "whole", 2))
    for denominator, numerator, ratio in ratios.collect():
        assert (
            ratio == int(Fraction(100 * numerator, denominator) + Fraction(1, 2)) / 100
        )
    assert spark.sql(f"SELECT {numbers.percentage('1', '0')}").first()[0] is None


def test_pay_bands_require_two_ordered_amounts_in_same_currency(evaluate):
    cases = {
        "$100K – $130K • plus shares": ("$", 100, 130, 115),
        "€60.5K-€70K": ("€", 60.5, 70, 65.25),
        "£50K - £50K": ("£", 50, 50, 50),
        "$130K - $100K": None,
        "$100K - €130K": None,
        "CA$100K - CA$130K": None,
        "$100K": None,
        "": None,
        None: None,
    }
    bands = evaluate(pay.parse_pay_band("x"), cases)
    assert [band and tuple(band) for band in bands] == list(cases.values())


def test_values_round_trip_through_sql_literals(spark):
    values = [
        "it's",
        "a\\b\\",
        r"\u0041\n\%",
        "${env:HOME}",
        "$${x}",
        '"\n\0🚀',
        "'); --",
    ]
    result = spark.range(1).selectExpr(
        *map(quoted, values), collection_literal(values, "ARRAY<STRING>")
    )
    assert list(result.first()) == [*values, values]
