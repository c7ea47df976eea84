"""Language identification: predict the language whose character model has the lowest cross-entropy.

A text is rejected if even that cross-entropy exceeds a threshold. Each language's threshold is
calibrated on held-out texts: it lies halfway between their cross-entropy under their own model and
under the best other model, which approximates the cross-entropy of text in an unknown language.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiretide.errors import SizeLimitError
from hiretide.llm.arrays import binary_column, flatten_bytes
from hiretide.llm.frames import (
    SANITIZED_TEXT,
    deterministic_uniform,
    sample_per_label,
    map_batches,
)
from hiretide.llm.kneser_ney import (
    CharacterModel,
    count_ngrams,
    compute_cross_entropies,
)
from hiretide.sources.scratch import materialize, materialize_and_count
from hiretide.sources.workers import prepare_workers

UNDETERMINED = "und"
CALIBRATION_SHARE = 0.25
MIN_CALIBRATION_TEXTS = 3
# The models are broadcast. This many n-gram counts produce about 200 MB of lookup tables.
MAX_NGRAMS = 8_000_000

PREDICTION_SCHEMA = (
    "lang_pred STRING, score DOUBLE, bits_per_symbol DOUBLE, rejected BOOLEAN"
)


@dataclass(frozen=True)
class RejectionThreshold:
    """A logistic acceptance curve: 50% at `bits` per symbol, with log-odds falling by 1 per `scale`."""

    bits: float = np.inf
    scale: float = 1.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A character model and a rejection threshold for each language, sorted by language name."""

    order: int
    models: dict[str, CharacterModel]
    limits: list[RejectionThreshold]

    def judge(self, texts: Sequence[str]) -> pa.StructArray:
        """Compute the prediction columns of `identify_languages` for a batch of texts."""
        bits, lengths = compute_cross_entropies(
            list(self.models.values()), texts, self.order
        )
        undetermined = (lengths == 0) | (not self.models)
        best_index = np.zeros(len(texts), int)
        min_bits = np.zeros(len(texts))
        score = np.zeros(len(texts))
        rejected = lengths == 0
        if self.models:
            best_index = bits.argmin(axis=1)
            min_bits = bits.min(axis=1)
            threshold, scale = np.array(
                [(threshold.bits, threshold.scale) for threshold in self.limits]
            )[best_index].T
            acceptance = (1 + np.tanh((threshold - min_bits) / scale / 2)) / 2
            # Adjacent symbols are not independent, so scale by sqrt(length) rather than length.
            normalizer = np.exp2(
                (min_bits[:, None] - bits) * np.sqrt(lengths)[:, None]
            ).sum(axis=1)
            score = acceptance / normalizer
            rejected = rejected | (min_bits > threshold)
        languages = pa.array([UNDETERMINED, *self.models])
        columns = {
            "lang_pred": languages.take(np.where(undetermined, 0, best_index + 1)),
            "score": np.where(undetermined, 0, score),
            "bits_per_symbol": pa.array(min_bits, mask=undetermined),
            "rejected": rejected,
        }
        return pa.record_batch(columns).to_struct_array()


def fit_identifier(
    labelled: DataFrame,
    order: int = 4,
    rows_per_language: int = 2_000,
    min_recall: float = 0.999,
) -> LanguageIdentifier:
    """Fit an identifier on `text` and `lang`, using at most `rows_per_language` rows per language.

    Rows with a null language or no letters contribute nothing. A threshold is raised if recall on
    its own language would be below `min_recall`. A language with too few texts to calibrate never
    rejects a text.
    """
    if order < 2:
        raise ValueError("the order must be 2 or more")
    examples = labelled.selectExpr(
        "doc_id", "CAST(lang AS STRING) AS label", f"{SANITIZED_TEXT} AS text"
    )
    sample = sample_per_label(examples, rows_per_language).selectExpr(
        "label",
        "text",
        f"{deterministic_uniform('calibration')} < {CALIBRATION_SHARE} AS set_aside",
    )
    sample = materialize(
        sample.repartition(labelled.sparkSession.sparkContext.defaultParallelism)
    )
    counts = _collect_ngram_counts(sample, order)
    calibration_models = _build_models(counts.filter(~pc.field("set_aside")), order)
    thresholds = _calibrate_thresholds(
        calibration_models, sample.filter("set_aside"), order, min_recall
    )
    models = _build_models(counts, order)
    return LanguageIdentifier(
        order, models, [thresholds.get(lang, RejectionThreshold()) for lang in models]
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return doc_id, lang_pred, score, bits_per_symbol and rejected per row, using only its full text.

    `lang_pred` is the language with the lowest cross-entropy, even if the text is `rejected`; ties
    are broken by language name. `score`, from 0 to 1, is the probability that the text is in a
    known language, multiplied by the predicted language's posterior among the known languages.

    A text that is null or has no letters is labelled `und`, scores 0 and is rejected. If the
    identifier has no models, other texts are also `und` but are not rejected. Null and duplicate
    ids pass through, other columns are ignored, and empty input returns no rows.
    """
    prediction = _predict_language(docs.sparkSession, identifier)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return the rows that `identify_languages` doesn't reject, with all columns unchanged."""
    return docs.filter(~_predict_language(docs.sparkSession, identifier)["rejected"])


def _predict_language(spark: SparkSession, identifier: LanguageIdentifier) -> Column:
    broadcast_identifier = prepare_workers(spark).sparkContext.broadcast(identifier)

    @F.arrow_udf(PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_identifier.value.judge(texts.to_pylist())

    return predict(F.expr(SANITIZED_TEXT))


def _collect_ngram_counts(sample: DataFrame, order: int) -> pa.Table:
    def count_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        groups = defaultdict(list)
        for row in batch.to_pylist():
            groups[row["label"], row["set_aside"]].append(row["text"])
        for (label, is_holdout), texts in groups.items():
            for ngrams, counts in count_ngrams(texts, order):
                yield {
                    "label": pa.repeat(label, len(ngrams)),
                    "set_aside": pa.repeat(is_holdout, len(ngrams)),
                    "gram": binary_column(
                        ngrams.ravel(), order * np.arange(len(ngrams) + 1)
                    ),
                    "n": counts,
                }

    partial_counts = map_batches(
        sample, "label STRING, set_aside BOOLEAN, gram BINARY, n BIGINT", count_batch
    )
    counts, num_ngrams = materialize_and_count(
        partial_counts.groupBy("label", "set_aside", "gram").agg(F.sum("n").alias("n"))
    )
    if num_ngrams > MAX_NGRAMS:
        raise SizeLimitError(
            f"{num_ngrams:,} n-grams are too many; lower rows_per_language or the order"
        )
    return counts.toArrow()


def _build_models(counts: pa.Table, order: int) -> dict[str, CharacterModel]:
    models = {}
    for label in sorted(counts["label"].unique().to_pylist()):
        label_counts = counts.filter(pc.field("label") == label)
        ngrams = (
            flatten_bytes(label_counts["gram"].combine_chunks())[0]
            .view(np.uint32)
            .reshape(-1, order)
        )
        models[label] = CharacterModel.fit(ngrams, label_counts["n"].to_numpy())
    return models


def _calibrate_thresholds(
    models: dict[str, CharacterModel], holdout: DataFrame, order: int, min_recall: float
) -> dict[str, RejectionThreshold]:
    languages = list(models)
    broadcast_models = holdout.sparkSession.sparkContext.broadcast(
        list(models.values())
    )

    def score_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        bits, lengths = compute_cross_entropies(
            broadcast_models.value, batch["text"].to_pylist(), order
        )
        is_true_label = np.equal.outer(batch["label"].to_pylist(), languages)
        other_bits = np.where(is_true_label, np.inf, bits).min(axis=1)
        yield {
            "label": batch["label"],
            "length": lengths,
            "own": bits[is_true_label],
            "other": other_bits,
        }

    known_language_docs = holdout.filter(F.col("label").isin(languages))
    summary = (
        map_batches(
            known_language_docs,
            "label STRING, length BIGINT, own DOUBLE, other DOUBLE",
            score_batch,
        )
        .filter("length > 0")
        .groupBy("label")
        .agg(
            F.count("*"),
            F.median("own"),
            F.percentile("own", min_recall),
            F.median("other"),
        )
    )
    thresholds = {}
    for label, num_texts, median_bits, recall_bits, other_bits in summary.collect():
        if num_texts >= MIN_CALIBRATION_TEXTS:
            # Use the uniform baseline as a lower bound: a closely related language is a poor proxy
            # for unknown languages, and there may be no other language at all.
            unknown_bits = max(
                other_bits if other_bits < np.inf else 0,
                models[label].guessing_bits(),
                median_bits + 2,
            )
            thresholds[label] = RejectionThreshold(
                max((median_bits + unknown_bits) / 2, recall_bits),
                (unknown_bits - median_bits) / 10,
            )
    return thresholds
