import pytest

import corpus_pipeline
from hiretide.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text


@pytest.fixture
def folder(spark, tmp_path):
    labels_df = spark.range(0, 120, 3).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def collect_ids_per_stage(spark, docs, folder):
    columns, ids_per_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, folder))
        ids_per_stage.append([row.doc_id for row in docs.collect()])
    return ids_per_stage


def test_each_stage_drops_expected_rows(spark, rng, folder):
    lang_source_pairs = [("aa", "hot")] * 5 + [
        ("bb", "hot"),
        ("aa", "small"),
        ("bb", None),
    ]
    rows = [
        (
            i,
            generate_text(rng, 80, lang_source_pairs[i % 8][0]),
            *lang_source_pairs[i % 8],
        )
        for i in range(10, 130)
    ]
    clean_ids = {row[0] for row in rows} | {None}
    rows += [
        *EDGE_CASE_ROWS[:3],
        rows[2],
        (None, generate_text(rng, 80)),
        (200, generate_text(rng, 80, "dd")),
        (5, rows[0][1].upper()),
        (201, rows[1][1] + " kalo"),
    ]
    docs = make_corpus(spark, rows, "lang", "source")
    (
        lang_filtered_ids,
        exact_deduped_ids,
        near_deduped_ids,
        resampled_ids,
        encoded_ids,
    ) = collect_ids_per_stage(spark, docs, folder)
    assert (
        set(lang_filtered_ids) == clean_ids | {5, 201}
        and lang_filtered_ids.count(12) == 2
    )
    assert (
        set(exact_deduped_ids) == clean_ids | {201} and exact_deduped_ids.count(12) == 1
    )
    assert set(near_deduped_ids) == clean_ids
    assert set(resampled_ids) < clean_ids and len(resampled_ids) > len(
        set(resampled_ids)
    )
    assert sorted(encoded_ids, key=repr) == sorted(resampled_ids, key=repr)


def test_empty_corpus(spark, folder):
    make_corpus(spark, [], "lang", "source").write.parquet(
        f"{folder}/documents.parquet"
    )
    tokens_df = corpus_pipeline.run(spark, folder)
    assert tokens_df.isEmpty() and tokens_df.columns == [
        "doc_id",
        "n_tokens",
        "ids",
        "bounds",
    ]
