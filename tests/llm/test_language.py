import zlib

import numpy as np
import pytest

from hiretide.llm import kneser_ney, queries
from hiretide.llm.frames import sample_per_label
from hiretide.llm.kneser_ney import (
    CharacterModel,
    count_ngrams,
    compute_cross_entropies,
    hash_suffixes,
)
from hiretide.llm.language import drop_rejected, fit_identifier, identify_languages
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text

KNOWN_LANGUAGES = ("aa", "bb", "cc")


def fit_character_model(texts, order=3):
    return CharacterModel.fit(*map(np.concatenate, zip(*count_ngrams(texts, order))))


def get_ngram_probabilities(model, ngrams):
    return model.probabilities(
        hash_suffixes(np.uint32([list(map(ord, ngram)) for ngram in ngrams]))
    )


@pytest.fixture
def identifier(spark, rng):
    rows = [
        (i, generate_text(rng, 60, KNOWN_LANGUAGES[i % 3]), KNOWN_LANGUAGES[i % 3])
        for i in range(150)
    ]
    rows += [
        (200, generate_text(rng, 60, "dd"), None),
        (201, None, "aa"),
        (202, "1 2 3", "digits"),
    ]
    return fit_identifier(make_corpus(spark, rows, "lang"))


@pytest.mark.parametrize("context", ["ka", " l", "zk", "zz"])
def test_probabilities_sum_to_one(rng, context):
    text = generate_text(rng, 300)
    *seen_probs, unseen_prob = get_ngram_probabilities(
        fit_character_model([text]), [context + c for c in [*set(text), "ж"]]
    )
    assert sum(seen_probs) + unseen_prob * (
        kneser_ney.ALPHABET_SIZE - len(seen_probs)
    ) == pytest.approx(1, abs=1e-5)


def test_unseen_context_favours_higher_continuation_count():
    model = fit_character_model(["qu " * 50 + "ax bx cx dx"], order=2)
    high_frequency_prob, high_continuation_prob = get_ngram_probabilities(
        model, ["zu", "zx"]
    )
    assert high_continuation_prob > high_frequency_prob


def test_batched_cross_entropy_matches_direct_computation(rng, monkeypatch):
    model = fit_character_model([generate_text(rng, 300)])
    texts = [generate_text(rng, n, "bb") for n in (1, 40, 0, 9)]
    monkeypatch.setattr(kneser_ney, "GRAMS_PER_STEP", 17)
    entropies, lengths = compute_cross_entropies([model], texts, 3)
    for text, entropy, length in zip(texts, entropies[:, 0], lengths):
        ngrams = [f"  {text} "[i : i + 3] for i in range(len(text) + 1)]
        expected = (
            (-np.log2(get_ngram_probabilities(model, ngrams)).mean(), len(ngrams))
            if text
            else (0, 0)
        )
        assert (entropy, length) == pytest.approx(expected, abs=1e-4)


def test_accepts_known_languages_and_rejects_unknown(spark, rng, identifier):
    langs = [*KNOWN_LANGUAGES, "dd"] * 20
    docs = make_corpus(
        spark,
        [(i, generate_text(rng, 25, lang).title()) for i, lang in enumerate(langs)],
    )
    for row in identify_languages(docs, identifier).collect():
        if langs[row.doc_id] in KNOWN_LANGUAGES:
            assert (row.lang_pred, row.rejected) == (langs[row.doc_id], False)
            assert 0.9 < row.score <= 1
        else:
            assert (
                row.rejected
                and row.lang_pred in KNOWN_LANGUAGES
                and 0 <= row.score < 0.5
            )


def test_long_text_is_scored_in_full(spark, rng, identifier):
    docs = make_corpus(
        spark,
        [
            (
                1,
                generate_text(rng, 20_000, "aa")
                + " "
                + generate_text(rng, 200_000, "bb"),
            )
        ],
    )
    assert identify_languages(docs, identifier).first().lang_pred == "bb"


def test_edge_case_rows(spark, rng, identifier):
    valid_rows = [(None, generate_text(rng, 30)), *[(7, generate_text(rng, 30))] * 2]
    undetermined_df = identify_languages(
        make_corpus(spark, EDGE_CASE_ROWS), identifier
    ).filter("lang_pred = 'und'")
    assert collect_sorted_rows(undetermined_df) == [
        (i, "und", 0, None, True) for i in (1, 2, 3, 2**63 - 1)
    ]
    accepted_df = drop_rejected(
        make_corpus(spark, [*EDGE_CASE_ROWS[:3], *valid_rows]), identifier
    )
    assert collect_sorted_rows(accepted_df) == collect_sorted_rows(
        make_corpus(spark, valid_rows)
    )
    assert identify_languages(make_corpus(spark, []), identifier).isEmpty()


def test_empty_training_set_and_tied_scores(spark):
    def fit_and_predict(training_rows):
        identifier = fit_identifier(make_corpus(spark, training_rows, "lang"))
        row = identify_languages(make_corpus(spark, [(1, "kalo")]), identifier).first()
        return row.lang_pred, row.score, row.rejected

    assert fit_and_predict([]) == ("und", 0, False)
    assert fit_and_predict([(1, "kalo", "y"), (2, "kalo", "x")]) == ("x", 0.5, False)


def test_training_sample_is_capped_per_label(spark):
    df = spark.range(5_000).selectExpr(
        "id AS doc_id", "IF(id < 7, 'rare', 'common') AS label"
    )
    label_counts_df = sample_per_label(df, 40).groupBy("label").count()
    assert collect_sorted_rows(label_counts_df) == [("common", 40), ("rare", 7)]


def test_held_out_accuracy_on_sample_documents(spark, sample_dir, sample_docs):
    rows = queries.predicted_languages(spark, sample_dir).orderBy("doc_id").collect()
    assert [r.held_out for r in rows] == [
        zlib.crc32(b"%d" % r.doc_id) % 3 == 1 for r in rows
    ]
    eval_pairs = [
        (r, doc)
        for r, doc in zip(rows, sample_docs)
        if r.held_out and r.lang_pred != "und"
    ]
    assert np.mean([r.lang_pred == doc["lang"] for r, doc in eval_pairs]) > 0.97
    assert np.mean([r.rejected for r, _ in eval_pairs]) < 0.02
