import re
from itertools import product

import pytest

from hiretide.functions.patterns import compile_pattern
from hiretide.functions.text import strip_html
from hiretide.plans.build import build_fact_by_date
from tests.building import TAXONOMY, job
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    ("pattern", "word"),
    [
        (r"\bdata modelling\b", "modelling"),
        (r"\bdata model", "data"),
        (r"\bgo\s+(language|developer)", "go"),
        (r"\.net\b", "net"),
        (r"data model", ""),
        (r"\bdata ?lake\b", ""),
        (r"\bdata\s*lake\b", ""),
        (r"\blakes?\b", ""),
        (r"( big )?data", ""),
    ],
)
def test_word_prefilter_requires_whole_word_in_every_match(pattern, word):
    assert [search.word for search in compile_pattern(pattern).searches] == [word]


def test_strip_html_single_space_optimization_matches_reference_regex(evaluate):
    texts = ["".join(chars) for chars in product("a <>\n", repeat=5)]
    expected = [re.sub(r"(?:<[^>]*>|[ \n])+", " ", text) for text in texts]
    assert evaluate(strip_html("x"), texts) == expected


def test_retagging_processes_only_snapshots_of_tagged_versions(market):
    market.lists(job(1), [0, 1, 1, 8], copies=2).lists(
        job(2, text="No skills"), range(9)
    )
    market.lists({"id": 3, "content": "&lt;p&gt;SQL"}, [2], ats="greenhouse")
    history = market.history(TAXONOMY).parsed_once()
    tagged_history = history.only_tagged()
    assert tagged_history.snapshots.count() == 5
    assert_same_rows(
        *(
            build_fact_by_date("fct_posting_skill", source)
            for source in (tagged_history, history)
        )
    )
