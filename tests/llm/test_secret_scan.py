"""Tests for secret scanning. All keys, tokens and passwords here are fake."""

import hashlib
import math
import re
import string
from collections import Counter

import pytest

from hiretide.llm import queries
from hiretide.llm.secret_scan import (
    ALLOW_LIST,
    ENTROPY_RULES,
    max_window_entropy,
    scan_secrets,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, get_executed_plan

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
RANDOM_KEY = "q8Zr4TbV1xNw7Kd2YpLs9GhC3mJe"


def highest_entropy(value, window):
    window_counts = (
        Counter(value[i : i + window]).values() for i in range(len(value) - window + 1)
    )
    return max(
        -sum(n / window * math.log2(n / window) for n in char_counts)
        for char_counts in window_counts
    )


def is_high_entropy(candidate, rule):
    if len(candidate) >= rule.window:
        window, min_bits = rule.window, rule.min_bits
    elif len(candidate) >= 16 and rule.short_bits:
        window, min_bits = 16, rule.short_bits
    else:
        return False
    return (
        min_bits
        <= round(highest_entropy(candidate, window), 6)
        < (rule.max_bits or math.inf)
    )


def brute_force(text):
    matches = [
        ("assign", m) for m in re.finditer(ASSIGNMENT_PATTERN, text) if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    matches += [
        (rule.kind, m)
        for rule in ENTROPY_RULES
        for m in re.finditer(f"[{rule.characters}]+", text)
        if is_high_entropy(m[0], rule)
        and not any(re.fullmatch(pattern, m[0]) for pattern in ALLOW_LIST)
    ]
    return sorted(((kind, *m.span()) for kind, m in matches), key=lambda span: span[1])


def collect_finding_spans(spark, texts, **scan_options):
    scanned_df = scan_secrets(
        make_corpus(spark, enumerate(texts)), **scan_options
    ).orderBy("doc_id")
    return [[finding[:3] for finding in row.findings] for row in scanned_df.collect()]


def test_random_texts_match_brute_force(spark, rng):
    alphabets = ["0123456789abcdef", "ABCDEFGHJKLMN2345", string.ascii_letters + "0+"]

    def generate_fragment():
        alphabet = rng.choice(alphabets)
        random_string = "".join(
            rng.choices(alphabet, k=rng.choice([5, 6, 15, 16, 23, 24, 60]))
        )
        literals = [
            "token",
            "API_KEY",
            "paſſword",
            "AKIA",
            "=",
            ": '",
            " ",
            "\n",
            "\U0001f511",
            "é",
        ]
        return rng.choice(
            [random_string, rng.choice(literals), rng.choice(literals), "secret="]
        )

    texts = ["".join(generate_fragment() for _ in range(30)) for _ in range(150)]
    expected = list(map(brute_force, texts))
    assert len({kind for findings in expected for kind, _, _ in findings}) == 8
    assert collect_finding_spans(spark, texts) == expected


def test_detects_random_keys_across_alphabets_and_lengths(spark, rng):
    letter_sets = [
        "abcdef",
        string.ascii_uppercase,
        string.ascii_lowercase,
        string.ascii_letters,
    ]
    alphabets = [
        chars + string.digits for chars in (*letter_sets, string.ascii_letters + "+/")
    ]
    cases = [
        (alphabet, length)
        for alphabet in alphabets
        for length in (16, 20, 23, 24, 32, 40)
    ]
    trials = cases * 400
    texts = [
        f"use {''.join(rng.choices(alphabet, k=length))} here"
        for alphabet, length in trials
    ]
    hits = Counter(
        (alphabet, length)
        for (alphabet, length), findings in zip(
            trials, collect_finding_spans(spark, texts, shapes=()), strict=True
        )
        if any(span[1:] == (4, 4 + length) for span in findings)
    )
    assert {case: hits[case] for case in cases if hits[case] < 0.9 * 400} == {}
    assert hits[string.ascii_letters + string.digits, 24] >= 0.96 * 400


def test_long_words_and_identifiers_are_not_flagged(spark):
    texts = [
        "uncopyrightables",
        "sha256withrsaencryption",
        "getUserAccountKey",
        "src/main/python3",
    ]
    assert collect_finding_spans(spark, texts) == [[]] * 4


def test_incremental_entropy_matches_brute_force(evaluate, rng):
    values = ["".join(rng.choices("abcXYZ019+/"[:n], k=70)) for n in range(1, 12)]
    expected = [highest_entropy(value, 16) for value in values]
    assert evaluate(max_window_entropy("x", 16), values) == pytest.approx(
        expected, abs=1e-6
    )


def test_rejected_match_still_consumes_input(spark):
    assert collect_finding_spans(spark, ["token=token: abcdefg"]) == [[]]


def test_detects_key_inside_low_entropy_string(spark):
    text = "z" * 500 + RANDOM_KEY + "z" * 500
    assert collect_finding_spans(spark, [text]) == [[("entropy_mixed", 0, len(text))]]


def test_allow_list_suppresses_only_entropy_findings(spark):
    texts = [
        f"{RANDOM_KEY}EXAMPLE",
        f"secret={RANDOM_KEY}EXAMPLE",
        "quickBrownFoxJumpsOverLazyDog",
    ]
    assert collect_finding_spans(spark, texts) == [[], [("assign", 0, 42)], []]
    assert all(
        findings[-1][0] == "entropy_mixed"
        for findings in collect_finding_spans(spark, texts, allow_list=())
    )


def test_long_text_with_many_secrets(spark):
    text = "é passwd: hunter22 " * 30_000
    assert collect_finding_spans(spark, [text]) == [brute_force(text)]


def test_edge_case_rows_and_empty_table(spark):
    assert [
        row.findings
        for row in scan_secrets(make_corpus(spark, EDGE_CASE_ROWS)).collect()
    ] == [[]] * 8
    assert scan_secrets(make_corpus(spark, [])).isEmpty()


def test_sample_documents(spark, sample_dir, sample_docs):
    def format_findings(findings):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)

    expected = []
    for doc in sample_docs:
        findings = brute_force(doc["text"])
        pattern_findings = [
            span for span in findings if not span[0].startswith("entropy")
        ]
        counts = [
            sum(span[0] == kind for span in findings)
            for kind in ("assign", "access", "hex")
        ]
        digest = hashlib.sha256(format_findings(pattern_findings).encode()).hexdigest()
        expected.append((doc["doc_id"], *counts, digest, format_findings(findings)))
    result_df = queries.secret_spans(spark, sample_dir)
    assert collect_sorted_rows(result_df.drop("peak_bits")) == expected
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result_df))
