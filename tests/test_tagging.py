import random
import re

import pytest

from hiretide import schemas
from hiretide.functions.patterns import compile_pattern
from hiretide.operators.tagging import tag_skills
from tests.building import make_df


def tag_texts(spark, texts, patterns, **options):
    """Return a mapping from each text to the sorted list of patterns that match it."""
    taxonomy_df = make_df(
        spark, schemas.TAXONOMY, [(str(p), "tool", p, "high") for p in patterns]
    )
    texts_df = make_df(spark, "text STRING", [(text,) for text in texts]).repartition(2)
    tagged_df = tag_skills(texts_df, taxonomy_df, {"text": "matches"}, **options)
    return dict(tagged_df.selectExpr("text", "sort_array(matches.skill)").collect())


def test_typical_patterns(spark):
    python = r"\bpython\b"
    r = r"(^|[ ,/(])r([ ,/).]|$)"
    java = r"\bjava\b"
    go = r"\bgolang\b|\bgo\s+(language|developer)"
    cpp = r"c\+\+"
    expected = {
        "Python, R. More PYTHON.": [r, python],
        "Join R&D, go to market": [],
        "JavaScript and python_3": [],
        "日本Python語 caféJava": [java, python],
        "Go\tdeveloper or C++": [go, cpp],
        "go\vdeveloper": [],
        "we like r\n": [],
        "r": [r],
        "": [],
        None: [],
    }
    assert tag_texts(spark, expected, [python, r, java, go, cpp]) == expected


def test_null_invalid_and_uppercase_patterns_match_nothing(spark):
    patterns = [None, "(sql", "sql)", "[sql", "c++", "*sql", "sql\\", r"\bSQL\b"]
    assert tag_texts(spark, ["SQL and C++"], patterns) == {"SQL and C++": []}


def test_taxonomy_rows_match_independently(spark):
    patterns = [r"\ba\b|\bb\b|a b", "a", "a"]
    assert tag_texts(spark, ["a b"], patterns) == {"a b": patterns}


def test_empty_taxonomy_matches_nothing(spark):
    assert tag_texts(spark, ["python"], []) == {"python": []}


@pytest.mark.parametrize("rules_per_pass", [1000, 70])
def test_optimized_matching_agrees_with_python_regex(spark, rules_per_pass):
    rng = random.Random(5)
    regex_fragments = r"""
        a b ab é 🚀 \b \b \s . \. \+ \\ ^ $ | a? b+ (a|b) (ab)? (^|\s) [ab] [^a] [\s.]
    """.split()
    patterns = {
        "".join(rng.choices(regex_fragments, k=rng.randint(1, 5))) for _ in range(250)
    }
    texts = {
        "".join(rng.choices("aabb é.+\\\n🚀", k=rng.randint(1, 6))) for _ in range(300)
    }
    regexes = {
        pattern: re.compile(pattern.replace("$", r"\Z"), re.ASCII)
        for pattern in patterns
    }
    expected = {
        text: sorted(p for p in patterns if regexes[p].search(text)) for text in texts
    }
    assert tag_texts(spark, texts, patterns, rules_per_pass=rules_per_pass) == expected


def test_compile_pattern_extracts_whole_words_and_search_literals():
    pattern = compile_pattern(r"\bspark\b|data model(l?ing)?\b|colou?rs|\bk8s\b")
    assert pattern.words == ("spark", "k8s")
    assert [search.literal for search in pattern.searches] == ["data model", "colo"]
