import random
from collections import Counter

import pytest

from hiretide.llm import queries
from hiretide.llm.domains import predict_domain_posteriors, fit_domain_classifier
from hiretide.llm.mixing import fit_mixture, resample
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text

DOMAINS = ["aa", "aa", "aa", "bb", "cc"]


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus with about half its documents from one source. IDs from 300 up add a random second domain."""
    rng, rows = random.Random(3), []
    for i in range(600):
        suffix = generate_text(rng, 30, rng.choice(DOMAINS)) if i >= 300 else ""
        text = f"{generate_text(rng, rng.randint(20, 40), DOMAINS[i % 5])} {suffix}"
        rows.append(
            (i, text, DOMAINS[i % 5], rng.choice(["hot", "hot", "small", None]))
        )
    return make_corpus(spark, rows, "lang", "source")


@pytest.fixture(scope="module")
def classifier(docs):
    return fit_domain_classifier(
        docs, docs.filter("doc_id < 150").selectExpr("doc_id", "lang AS label")
    )


def expected_tokens(rates_df):
    totals = Counter()
    for row in rates_df.collect():
        assert row.rate >= 0 and abs(row.copies - row.rate) < 1
        for name, share in [*row.posteriors.items(), (row.source, 1)]:
            totals[name] += row.rate * row.n_tokens * share
    return totals


def test_held_out_posteriors_are_correct_for_single_domain_and_soft_for_mixed(
    docs, classifier
):
    rows = predict_domain_posteriors(docs.filter("doc_id >= 150"), classifier).collect()
    assert all(sum(row.posteriors) == pytest.approx(1) for row in rows)
    single_domain_rows = [row for row in rows if row.doc_id < 300]
    assert all(
        r.posteriors[classifier.domains.index(DOMAINS[r.doc_id % 5])] > 0.9
        for r in single_domain_rows
    )
    assert sum(max(row.posteriors) < 0.9 for row in rows) > 30


def test_expected_totals_meet_domain_and_source_targets(docs, classifier):
    domain_weights = {"aa": 2, "bb": 5, "cc": 3}
    source_weights = {"hot": 1, "small": 2, None: 1, "absent": 9}
    mixture = fit_mixture(
        docs, classifier, domain_weights, source_weights, total_tokens=40_000
    )
    targets = {"aa": 8_000, "bb": 20_000, "cc": 12_000}
    targets |= {"hot": 10_000, "small": 20_000, None: 10_000}
    assert expected_tokens(mixture.rates) == pytest.approx(targets, rel=0.005)
    assert dict(
        collect_sorted_rows(mixture.totals, "name", "target_tokens")
    ) == pytest.approx(targets)

    resampled_df = resample(docs, mixture.rates)
    assert (
        resampled_df.columns == docs.columns and resampled_df.subtract(docs).isEmpty()
    )
    word_counts = Counter()
    for row in resampled_df.collect():
        word_counts[row.source] += len(row.text.split())
    assert word_counts == pytest.approx(
        {name: targets[name] for name in word_counts}, rel=0.1
    )


def test_source_without_weight_is_projected_to_zero(docs, classifier):
    totals = expected_tokens(
        fit_mixture(docs, classifier, 1.0, {"hot": 1, "small": 1}).rates
    )
    assert totals[None] < 0.001 * totals["hot"]
    assert totals["hot"] == pytest.approx(totals["small"], rel=0.005)


def test_conflicting_targets_return_closest_mixture(spark, rng, classifier, caplog):
    rows = [
        (1, generate_text(rng, 200, "aa"), "x"),
        (2, generate_text(rng, 200, "bb"), "y"),
    ]
    mixture = fit_mixture(
        make_corpus(spark, rows, "source"), classifier, {"aa": 9, "bb": 1}, 0.0
    )
    assert [
        r for _, r in collect_sorted_rows(mixture.rates, "doc_id", "rate")
    ] == pytest.approx([1.4, 0.6])
    assert "misses a target" in caplog.text


def test_high_cardinality_sources_meet_targets(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('ka ', 1 + id % 7) AS text",
        "IF(id % 3 = 0, -1, id) AS source",
    )
    classifier = fit_domain_classifier(docs, docs.selectExpr("doc_id", "NULL AS label"))
    totals = expected_tokens(fit_mixture(docs, classifier, source_weights=0.0).rates)
    uniform_target = totals.pop("unknown") / len(totals)
    assert len(totals) == 20_001
    assert totals.pop(-1) == pytest.approx(uniform_target, abs=40)
    assert (min(totals.values()), max(totals.values())) == pytest.approx(
        (uniform_target, uniform_target), rel=0.005
    )


def test_materializing_between_steps_preserves_rates(docs, classifier, monkeypatch):
    def fit_rates():
        return dict(
            collect_sorted_rows(
                fit_mixture(docs, classifier, max_steps=4).rates, "doc_id", "rate"
            )
        )

    expected = fit_rates()
    monkeypatch.setattr("hiretide.llm.mixing.STEPS_PER_WRITE", 2)
    assert fit_rates() == pytest.approx(expected, abs=1e-5)


def test_edge_case_rows_without_labels(spark, rng):
    docs = make_corpus(
        spark, [*EDGE_CASE_ROWS, (8, generate_text(rng, 100_000))], "source"
    )
    classifier = fit_domain_classifier(docs, docs.selectExpr("doc_id", "NULL AS label"))
    rates_df = fit_mixture(docs, classifier).rates
    assert classifier.domains == ["unknown"]
    assert collect_sorted_rows(
        rates_df.filter("doc_id BETWEEN 1 AND 8"), "doc_id", "n_tokens", "rate"
    ) == [
        *((doc_id, 0, 0) for doc_id in (1, 2, 3)),
        (4, 4, 1),
        (8, 100_000, 1),
    ]
    assert collect_sorted_rows(resample(docs, rates_df)) == collect_sorted_rows(
        docs.filter("nvl(doc_id, 0) NOT IN (1, 2, 3)")
    )


def test_empty_table(spark, classifier):
    assert fit_mixture(make_corpus(spark, [], "source"), classifier).rates.isEmpty()


def test_sample_documents_are_weighted_by_sqrt_of_token_share(spark, sample_dir):
    rates_df = queries.mixture_rates(spark, sample_dir)
    original_totals = expected_tokens(
        rates_df.selectExpr("* EXCEPT (rate, copies)", "1 rate", "1 copies")
    )
    resampled_totals = expected_tokens(rates_df)
    for a, b in [("en", "es"), ("src0", "src9")]:
        assert resampled_totals[a] / resampled_totals[b] == pytest.approx(
            (original_totals[a] / original_totals[b]) ** 0.5, rel=0.005
        )
