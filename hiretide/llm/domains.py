"""Soft domain membership: a naive Bayes classifier over hashed words, in built-in functions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretide.functions.sql import to_columns, quoted
from hiretide.llm.frames import filter_by_ids, sample_per_label
from hiretide.sources.scratch import materialize
from hiretide.sources.small import collect_at_most

# The model is broadcast. It has at most FEATURES rows of MAX_DOMAINS numbers, which is 34 MB.
NUM_FEATURES = 1 << 16
MAX_DOMAINS = 64
# The share of a domain's word distribution that is taken from the average of all domains.
SMOOTHING = 0.1
UNKNOWN = "unknown"

WORDS_EXPR = r"array_remove(split(nvl(text, ''), '\\s+'), '')"
FEATURE_HASH_EXPR = f"pmod(xxhash64(lower(word)), {NUM_FEATURES})"


@dataclass(frozen=True)
class DomainClassifier:
    """The domains' names, and per `feature` its `evidence` for each: a log likelihood ratio."""

    domains: list[str]
    evidence: DataFrame


def fit_domain_classifier(
    docs: DataFrame, labelled: DataFrame, rows_per_domain: int = 1_000
) -> DomainClassifier:
    """Learn from a table of (doc_id, label), using at most `rows_per_domain` rows of each label.

    Null labels and unknown ids are ignored, and repeated rows count once. If that leaves nothing to
    learn from, there is the single domain `unknown`.
    """
    pairs = labelled.selectExpr("doc_id", "CAST(label AS STRING) AS label").distinct()
    present = materialize(pairs.join(docs.select("doc_id"), "doc_id", "left_semi"))
    sample = materialize(sample_per_label(present, rows_per_domain))
    counts = materialize(
        filter_by_ids(docs.select("doc_id", "text"), sample, "left_semi")
        .join(sample, "doc_id")
        .selectExpr("label", f"explode(array_distinct({WORDS_EXPR})) AS word")
        .groupBy("label", F.expr(f"{FEATURE_HASH_EXPR} AS feature"))
        .count()
    )
    sizes = sorted(
        collect_at_most(counts.groupBy("label").sum("count"), MAX_DOMAINS, "domains")
    )
    totals = dict(sizes) or {UNKNOWN: 1}
    shares = [
        f"sum(IF(label = {quoted(name)}, count, 0)) / {n}" for name, n in totals.items()
    ]
    ratio = f"share -> ln({1 - SMOOTHING}D * share / average + {SMOOTHING}D)"
    evidence = (
        counts.groupBy("feature")
        .agg(*to_columns(f"array({', '.join(shares)}) AS shares"))
        .selectExpr(
            "*", "aggregate(shares, 0D, (a, b) -> a + b) / size(shares) AS average"
        )
        .selectExpr("feature", f"transform(shares, {ratio}) AS evidence")
    )
    return DomainClassifier(list(totals), evidence)


def predict_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """For each `doc_id` and `source`: `n_tokens`, its number of words, and `posteriors` by domain.

    Evidence is divided by the root of the number of words. Words are not independent, and plain
    naive Bayes would be certain even of a text that mixes two domains evenly.

    A null or blank text has no tokens and equal posteriors. Rows that agree in id and source, null
    or not, are one document with all their words.
    """
    domains = range(len(classifier.domains))
    sums = ", ".join(f"nvl(sum(evidence[{i}]), 0)" for i in domains)
    return (
        docs.selectExpr("doc_id", "source", f"explode_outer({WORDS_EXPR}) AS word")
        .selectExpr(
            "doc_id",
            "source",
            f"IF(word IS NULL, NULL, {FEATURE_HASH_EXPR}) AS feature",
        )
        .join(F.broadcast(classifier.evidence), "feature", "left")
        .groupBy("doc_id", "source")
        .agg(*to_columns("count(feature) AS n_tokens", f"array({sums}) AS sums"))
        .selectExpr(
            "doc_id",
            "source",
            "n_tokens",
            "transform(sums, x -> exp((x - array_max(sums)) / sqrt(n_tokens + 1))) AS odds",
            "aggregate(odds, 0D, (a, b) -> a + b) AS all_odds",
            "transform(odds, x -> x / all_odds) AS posteriors",
        )
        .drop("odds", "all_odds")
    )
