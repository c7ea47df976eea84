"""Mixing a corpus to target weights, when a document belongs to domains only with some probability.

Each document gets a rate: how often it is expected to appear. A domain's tokens are then the sum
of rate * tokens * posterior, and a source's are the sum of rate * tokens over its documents. The
rates minimise the squared distance of these totals from their targets, each divided by its size in
the corpus, by projected gradient descent from 1.

A step is one join and aggregation over a table without texts, in built-in functions. The totals are
a table too, so there may be as many sources as documents. Only a number per domain and four
measures of progress leave the executors.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hiretide.functions.sql import collection_literal, to_columns, quoted
from hiretide.llm.domains import DomainClassifier, predict_domain_posteriors
from hiretide.llm.frames import deterministic_uniform
from hiretide.sources.scratch import delete_materialized, materialize

log = logging.getLogger(__name__)

# Weights by name, or an exponent for the natural shares: 1 keeps them and 0 makes them equal.
Weights = Mapping[str | None, float] | float

# A rate is an expression of the steps so far. After this many it is written down.
STEPS_PER_WRITE = 12
# A document is in two totals in all, so a step of this length never makes the fit worse.
SAFE_STEP_SIZE = 0.5

TOTALS_COLUMNS = ("facet", "name", "natural_tokens", "target_tokens", "expected_tokens")
_SIZE = "greatest(natural_tokens, 1)"
_RELATIVE_ERROR = f"((expected_tokens - target_tokens) / {_SIZE})"


@dataclass(frozen=True)
class Mixture:
    """`rates` has a row per document, and `totals` one per domain and source."""

    rates: DataFrame
    totals: DataFrame


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    domain_weights: Weights = 0.5,
    source_weights: Weights = 0.5,
    total_tokens: int | None = None,
    tolerance: float = 1e-3,
    max_steps: int = 60,
) -> Mixture:
    """Fit nonnegative rates, until no total is off by more than `tolerance` of its natural size.

    rates: doc_id, source, n_tokens, posteriors (by domain), rate, and `copies`, which is the rate
    rounded up or down at random by a hash of the id.
    totals: facet (domain or source), name, natural_tokens, target_tokens and expected_tokens.

    Tokens are words. The mixture is as large as the corpus, unless `total_tokens` is given. Weights
    are scaled to sum to 1 over the names that have tokens, and a name without a weight gets none.
    Targets that contradict each other give the closest mixture, and a warning.

    A null source is a source of its own. A null or blank text has rate 0. Rows that agree in id and
    source are one document. Other columns are ignored, and an empty table gives no rows.
    """
    weight = f"IF(facet = 'domain', {_weight_expr(domain_weights)}, {_weight_expr(source_weights)})"
    members = materialize(
        predict_domain_posteriors(docs, classifier).selectExpr("*", "1D AS rate")
    )
    natural = _sum_expected_tokens(
        members.selectExpr("*", "rate AS last_rate"), classifier.domains
    )
    totals = materialize(_with_targets(natural, weight, total_tokens))
    fitted = _run_descent(
        _DescentState(members, totals, classifier.domains), tolerance, max_steps
    )

    domains = collection_literal(classifier.domains, "ARRAY<STRING>")
    rates = fitted.rated().selectExpr(
        "doc_id",
        "source",
        "n_tokens",
        f"map_from_arrays({domains}, posteriors) AS posteriors",
        "IF(n_tokens > 0, round(rate, 6), 0D) AS rate",
    )
    copies = f"int(floor(rate + {deterministic_uniform('copies')})) AS copies"
    return Mixture(rates.selectExpr("*", copies), fitted.totals.select(*TOTALS_COLUMNS))


def resample(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Each row, with all its columns unchanged, as many times as its document has `copies`."""
    key = "struct(doc_id, source) AS document"
    return (
        docs.selectExpr(key, "struct(*) AS original")
        .join(rates.filter("copies > 0").selectExpr(key, "copies"), "document")
        .selectExpr("original", "explode(sequence(1, copies))")
        .select("original.*")
    )


@dataclass(frozen=True)
class _DescentState:
    """Where the descent stands: the rates as last written, and the steps taken since.

    In a step every total pulls at its documents. A source's `pulls` are a column of `totals`, and
    those of the few domains are kept here, to become constants in the plan.
    """

    members: DataFrame
    totals: DataFrame
    domains: list[str]
    domain_pulls: tuple[list[float], ...] = ()

    @cached_property
    def measures(self) -> Row:
        """How good the fit is. The next step's length follows Barzilai and Borwein (1988)."""
        domain_error = f"IF(facet = 'domain', struct(name, {_RELATIVE_ERROR}), NULL)"
        return self.totals.selectExpr(
            f"nvl(max(abs({_RELATIVE_ERROR})), 0) AS worst_error",
            f"sum(pow({_RELATIVE_ERROR}, 2) * {_SIZE}) AS loss",
            f"max(abs(change) / {_SIZE}) AS progress",
            f"try_divide(sum(distance), sum(change * change / {_SIZE})) AS next_length",
            f"map_from_entries(collect_list({domain_error})) AS domain_errors",
        ).first()

    def rated(self) -> DataFrame:
        """The members with their `rate` after all steps, and their `last_rate` a step earlier."""
        moves = []
        for step, pulls in enumerate(self.domain_pulls):
            by_domain = (f"posteriors[{i}] * {pull}D" for i, pull in enumerate(pulls))
            moves.append(" + ".join([f"pulls[{step}]", *by_domain]))
        *earlier, last = moves or ["0"]
        rate = "rate"
        for move in earlier:
            rate = f"greatest({rate} - ({move}), 0D)"
        sources = self.totals.filter("facet = 'source'").select("name", "pulls")
        return (
            self.members.join(sources, F.expr("string(source) <=> name"))
            .selectExpr("* EXCEPT (name, rate)", f"{rate} AS last_rate")
            .selectExpr(
                "* EXCEPT (pulls)", f"greatest(last_rate - ({last}), 0D) AS rate"
            )
        )

    def step(self, length: float) -> Self:
        """Move each rate against its gradient, and project it back to zero or more."""
        by_domain = [
            length * self.measures.domain_errors[name] for name in self.domains
        ]
        pulls = f"array_append(slice(pulls, 1, {len(self.domain_pulls)}), {length}D * {_RELATIVE_ERROR})"
        pulled = self.totals.selectExpr(*TOTALS_COLUMNS, f"{pulls} AS pulls")
        moved = replace(
            self, totals=pulled, domain_pulls=(*self.domain_pulls, by_domain)
        )
        reached = _sum_expected_tokens(moved.rated(), self.domains).selectExpr(
            "struct(*) AS reached"
        )
        totals = pulled.join(
            reached, F.expr("facet = reached.facet AND name <=> reached.name")
        )
        totals = totals.selectExpr(
            "* EXCEPT (expected_tokens, reached)",
            "reached.tokens AS expected_tokens",
            "reached.tokens - expected_tokens AS change",
            "reached.distance",
        )
        return replace(moved, totals=materialize(totals))

    def written(self) -> Self:
        """The same point, with its steps folded into the members' rates."""
        members = materialize(self.rated().drop("last_rate"))
        delete_materialized(self.members)
        return replace(self, members=members, domain_pulls=())


def _run_descent(point: _DescentState, tolerance: float, steps: int) -> _DescentState:
    length = SAFE_STEP_SIZE
    for _ in range(steps):
        if point.measures.worst_error <= tolerance:
            break
        if len(point.domain_pulls) == STEPS_PER_WRITE:
            point = point.written()
        trial = point.step(length)
        if length > SAFE_STEP_SIZE and trial.measures.loss > point.measures.loss:
            delete_materialized(trial.totals)
            length = max(length / 4, SAFE_STEP_SIZE)
            continue
        delete_materialized(point.totals)
        point = trial
        if point.measures.progress <= tolerance / 1000:
            break
        length = max(point.measures.next_length, SAFE_STEP_SIZE)
    if (worst := point.measures.worst_error) > tolerance:
        log.warning(
            "the mixture misses a target by %.2f%% of its natural size", 100 * worst
        )
    return point


def _sum_expected_tokens(rated: DataFrame, domains: list[str]) -> DataFrame:
    """Per facet and name, the expected `tokens`. Sources also have the last step's `distance`."""
    entry = "struct('{}' AS facet, {} AS name, sum(rate * n_tokens * {}) AS tokens, {} AS distance)"
    distance = "sum(n_tokens * pow(rate - last_rate, 2))"
    entries = [entry.format("source", "string(source)", 1, distance)]
    for i, name in enumerate(domains):
        entries.append(entry.format("domain", quoted(name), f"posteriors[{i}]", "0D"))
    return (
        rated.groupBy("source")
        .agg(*to_columns(f"array({', '.join(entries)}) AS entries"))
        .selectExpr("inline(entries)")
        .groupBy("facet", "name")
        .agg(*to_columns("sum(tokens) AS tokens", "sum(distance) AS distance"))
    )


def _with_targets(
    natural: DataFrame, weight: str, total_tokens: int | None
) -> DataFrame:
    """The totals before the first step. Each of the two facets shares out the whole budget."""
    weighted = natural.selectExpr("*", f"IF(tokens > 0, {weight}, 0D) AS weight")
    facets = weighted.groupBy("facet").agg(
        *to_columns("sum(weight) AS weights", "sum(tokens) AS whole")
    )
    budget = "whole" if total_tokens is None else total_tokens
    return weighted.join(F.broadcast(facets), "facet").selectExpr(
        "facet",
        "name",
        "tokens AS natural_tokens",
        f"{budget} * nvl(try_divide(weight, weights), 0) AS target_tokens",
        "tokens AS expected_tokens",
        "CAST(array() AS ARRAY<DOUBLE>) AS pulls",
        "0D AS change",
        "distance",
    )


def _weight_expr(weights: Weights) -> str:
    """The weight of a `name` that has so many `tokens`."""
    if not isinstance(weights, Mapping):
        return f"pow(greatest(tokens, 1), {weights}D)"
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("a weight can't be negative")
    named = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    listed = f"nvl({collection_literal(named, 'MAP<STRING, DOUBLE>')}[name], 0)"
    return f"IF(name IS NULL, {weights.get(None, 0)}D, {listed})"
