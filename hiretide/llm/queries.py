"""Queries that run the corpus operators with production settings on a folder of input tables.

Each takes (spark, folder) and returns a compact summary of the operator's output. Texts and token
ids are replaced by hashes, so that two runs can be compared row by row.
"""

from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretide.functions.sql import is_in
from hiretide.llm import (
    domains,
    exact_dedup,
    language,
    mixing,
    near_duplicates,
    pieces,
    records,
    secret_scan,
    sharding,
    token_counts,
    vector_search,
)
from hiretide.llm.arrays import binary_column, flatten_lists
from hiretide.llm.byte_pairs import TextEncoder
from hiretide.llm.word_cache import read_vocabulary
from hiretide.session import configure_session
from hiretide.sources.scratch import new_scratch_folder

BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
EOS_ID = 2
NUM_SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 3 <=> 1"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return configure_session(spark).read.parquet(f"{folder}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret count per known pattern, and the spans of all findings."""
    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def format_spans(findings: str) -> str:
        return f"concat_ws(',', transform({findings}, f -> concat_ws(':', f.kind, f.start, f.end)))"

    pattern_findings = f"filter(findings, f -> {is_in('f.kind', kinds)})"
    return secret_scan.scan_secrets(read_table(spark, folder)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, f -> f.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(pattern_findings)}, 256) AS base_sha256",
        f"{format_spans('findings')} AS spans",
        "array_max(findings.bits) AS peak_bits",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicates.find_near_duplicate_groups(read_table(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbors by inner product for every 50th embedding, excluding itself."""
    vectors = vector_search.quantize(read_table(spark, folder, "embeddings"), scale=256)
    return vector_search.find_top_inner_products(
        vectors, vectors.filter("vec_id % 50 = 0"), k=5
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using models trained without the held-out third."""
    docs = read_table(spark, folder)
    predictions = language.identify_languages(docs, train_language_identifier(docs))
    return predictions.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "* EXCEPT (doc_id)"
    )


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents by token length, with each length's quantile and the tokens that fit it."""
    histogram = token_counts.compute_length_histogram(
        read_table(spark, folder), load_byte_pair_encoder()
    )
    return histogram.selectExpr(
        "*",
        "(total_documents - documents_at_least + documents) / total_documents AS quantile",
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return hashes of each document's SentencePiece ids, decoded text and piece spans."""
    encoder = load_piece_encoder()
    return pieces.encode_pieces(read_table(spark, folder), encoder).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(_pack_little_endian("ids"), 256).alias("ids_sha256"),
        F.sha2(pieces.decode_pieces(spark, F.col("ids"), encoder), 256).alias(
            "decoded_sha256"
        ),
        F.xxhash64("bounds").alias("bounds_hash"),
    )


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling rate in a mixture that rebalances languages and sources."""
    return fit_balanced_mixture(spark, read_table(spark, folder), folder).rates


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Write 40 shards clustered by language, source and length, and return each row's location."""
    sharded = sharding.assign_hilbert_shards(
        read_table(spark, folder), SHARD_DIMENSIONS, NUM_SHARDS, row_bytes="n_chars"
    )
    return sharding.write_shards(
        sharded, new_scratch_folder(spark, "shards")
    ).selectExpr(
        "doc_id",
        "octet_length(nvl(text, '')) + 16L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "curve_index",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    return exact_dedup.mark_exact_duplicates(read_table(spark, folder), keep="largest")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token id records, then read them back and checksum them."""
    path = new_scratch_folder(spark, "records")
    records.write_records(
        read_table(spark, folder), path, load_byte_pair_encoder(), EOS_ID
    )
    return records.read_records(spark, path, packed=True).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def train_language_identifier(docs: DataFrame) -> language.LanguageIdentifier:
    """Train a language identifier on the two thirds of the documents that are not held out."""
    return language.fit_identifier(docs.filter(f"NOT ({IS_HELD_OUT})"))


def fit_balanced_mixture(
    spark: SparkSession, docs: DataFrame, folder: str
) -> mixing.Mixture:
    """Fit a mixture that weights languages and sources by the square root of their size.

    The domain classifier is trained on the language labels of high-quality, non-toxic documents.
    """
    clean_labels = read_table(spark, folder, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    training_labels = docs.selectExpr("doc_id", "lang AS label").join(
        clean_labels, "doc_id", "left_semi"
    )
    classifier = domains.fit_domain_classifier(docs, training_labels)
    return mixing.fit_mixture(docs, classifier, domain_weights=0.5, source_weights=0.5)


def load_byte_pair_encoder() -> TextEncoder:
    return TextEncoder(read_vocabulary(BYTE_PAIR_FILE))


def load_piece_encoder() -> pieces.PieceEncoder:
    return pieces.PieceEncoder(read_vocabulary(PIECE_MODEL_FILE))


def _pack_little_endian(column_name: str) -> Column:
    """Pack a column of id arrays into binary as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("BINARY")
    def pack(id_lists: pa.Array) -> pa.Array:
        values, offsets = flatten_lists(id_lists)
        return binary_column(values.astype("<u4"), offsets)

    return pack(column_name)
