"""Five-stage pipeline that turns raw documents into training tokens.

    spark-submit --py-files hiretide.zip corpus_pipeline.py <input folder> <new output folder>

Each stage takes (spark, docs, folder) and processes the full output of the previous stage. All but
the last return rows of `docs` and preserve its schema, regardless of column names. Empty input
yields empty output. Each result is materialized to shared storage, so losing an executor does not
recompute earlier stages.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from hiretide.llm import exact_dedup, language, mixing, near_duplicates, pieces, queries
from hiretide.session import get_spark_session, configure_session
from hiretide.sources.scratch import delete_materialized, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no corpus language."""
    configure_session(spark)
    return language.drop_rejected(docs, queries.train_language_identifier(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id."""
    configure_session(spark)
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Blank texts and null ids are not clustered."""
    configure_session(spark)
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Downsample large sources and languages, upsample small ones, and drop blank texts."""
    return mixing.resample(
        docs, queries.fit_balanced_mixture(configure_session(spark), docs, folder).rates
    )


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize every row, duplicates included, into doc_id, n_tokens, SentencePiece ids and byte offsets."""
    configure_session(spark)
    encoded_df = pieces.encode_pieces(docs, queries.load_piece_encoder())
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "bounds"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_duplicate),
    ("source_mixing", mix_sources),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `input_dir`, storing at most two stage outputs at a time."""
    docs = queries.read_table(spark, input_dir)
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, input_dir))
        delete_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "inputs", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens, as Parquet")
    arguments = parser.parse_args()
    run(get_spark_session(), arguments.inputs).write.parquet(arguments.output)
