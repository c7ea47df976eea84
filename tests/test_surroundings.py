import random

import pytest
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF

from hiretide.learning import surroundings
from hiretide.sources.workers import prepare_workers
from tests.building import make_df

SPAN_EXPRESSIONS = [
    *(f"slice(before, 1, {length})" for length in (3, 10, 30)),
    "before",
    "slice(after, 1, 4)",
    "after",
]


@pytest.fixture(scope="module")
def mentions(spark):
    """Build synthetic texts with empty and repeated words, plus reference `terms` from plain SQL."""
    rng = random.Random(3)
    vocabulary = ["", "", *"abcdefghijklmnopqrstuvwxyzé"]
    texts = [[""], ["a"], *(rng.choices(vocabulary, k=size) for size in range(2, 80))]
    rows = [(text, rng.randint(0, len(text)), len(text) % 2) for text in texts]
    term_exprs = (
        f"transform({span_expr}, word -> hash({span_index}, word))"
        for span_index, span_expr in enumerate(SPAN_EXPRESSIONS)
    )
    return (
        make_df(
            prepare_workers(spark), "text ARRAY<STRING>, position INT, label INT", rows
        )
        .selectExpr("*", "transform(text, word -> hash(word)) AS words")
        .selectExpr(
            "*",
            "reverse(array_remove(slice(words, 1, position), hash(''))) AS before",
            "array_remove(slice(words, position + 1, array_size(words)), hash('')) AS after",
        )
        .selectExpr("*", f"concat({', '.join(term_exprs)}) AS terms")
    )


def test_batched_terms_match_sql_reference(mentions):
    for expected, actual in mentions.select(
        "terms", surroundings.terms("words", "position")
    ).collect():
        assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("features", [50, 1 << 16])
def test_batched_scores_match_model_despite_hash_collisions(
    mentions, features, tmp_path
):
    hashing_tf = HashingTF(
        numFeatures=features, binary=True, inputCol="terms", outputCol="features"
    )
    features_df = hashing_tf.transform(mentions)
    LogisticRegression(regParam=0.1, maxIter=3).fit(features_df).save(
        f"{tmp_path}/model"
    )
    model = LogisticRegressionModel.load(f"{tmp_path}/model")
    batched_probability = surroundings.probability("words", "position", model)
    for expected, actual in (
        model.transform(features_df)
        .select("probability", batched_probability)
        .collect()
    ):
        assert actual == pytest.approx(expected[1], abs=1e-12)
