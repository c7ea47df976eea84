"""Finding credentials in text: known shapes by pattern, unknown ones by their randomness.

The scan is one expression of built-in functions. It shuffles nothing, and its work is linear in
the length of a text, up to a logarithm of the number of matches.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hiretide.functions.sql import collection_literal, matches, quoted
from hiretide.llm.frames import let, select_texts

SHORT_WINDOW = 16


@dataclass(frozen=True)
class SecretPattern:
    """A Java pattern whose matches are secrets if the given group has enough characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class EntropyRule:
    """Runs of these ASCII characters are secrets if some window has `min_bits` per character.

    With `short_bits`, a run too short for that window needs so many in one of `SHORT_WINDOW`.
    Runs that reach `max_bits` are left to a wider class, which reports them anyway.
    """

    kind: str
    characters: str
    window: int
    min_bits: float
    short_bits: float | None = None
    max_bits: float | None = None

    def __post_init__(self):
        if not 2 <= self.window <= 127:
            raise ValueError("a window has 2 to 127 characters")


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# With 16, 36 and 62 characters to choose from, a random window of 24 has about 3.45, 4.05 and 4.25
# bits, and one of 16 about 3.2, 3.6 and 3.75.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", "0-9A-Fa-f", 24, 3.0, short_bits=2.7),
    EntropyRule("entropy_upper", "A-Z0-9", 24, 3.7, short_bits=3.2),
    EntropyRule("entropy_lower", "a-z0-9", 24, 3.7, short_bits=3.2),
    EntropyRule("entropy_alnum", "A-Za-z0-9", 24, 3.9, max_bits=4.05),
    EntropyRule("entropy_mixed", "A-Za-z0-9+/_-", 24, 4.05, short_bits=3.45),
)

# Lower-case letters and digits that keep taking turns, with nothing to set words apart.
_INTERLEAVED = r"[a-z]*+[0-9]++[a-z]++[0-9][a-z0-9]*+$"

# Strings that look random but are harmless. Each pattern has to match a whole candidate.
ALLOW_LIST = (
    "[0-9]+",
    "[A-Z_-]+",
    "[a-z/_-]+",
    f"(?!{_INTERLEAVED})"
    + "(?:[A-Za-z][a-z]{2,}+|[0-9]++|[/_-])++",  # words in a name or path
    "(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUID
    "(?i).*(?:example|placeholder|abcdefgh|01234567).*",
)


def scan_secrets(
    docs: DataFrame,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[EntropyRule] = ENTROPY_RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """For each row, its `doc_id` and `findings`: an array of (kind, start, end, bits).

    Positions count code points from 0, the end excluded. Findings are ordered by start, and then
    as their shapes and classes are listed. Those of one kind never overlap; others may.

    A shape's finding is its whole match, and is never suppressed. A class's finding is a longest
    run of its characters that no pattern of the allow list matches, and `bits` is the highest
    Shannon entropy of any window in it. So a key is found inside a long, dull string too.

    A null or empty text has no findings. Rows are scanned on their own: null and repeated ids pass
    through, other columns are ignored, and an empty table gives no rows.
    """
    found = [
        *map(_find_pattern_matches, shapes),
        *(_find_high_entropy_runs(chars, allow_list) for chars in classes),
    ]
    ranked = [
        f"transform({spans}, span -> struct(span.start, {rank} AS rank, span.end, span.bits))"
        for rank, spans in enumerate(found)
    ]
    kinds = collection_literal(
        [rule.kind for rule in (*shapes, *classes)], "ARRAY<STRING>"
    )
    finding = f"struct({kinds}[span.rank] AS kind, span.start, span.end, span.bits)"
    findings = f"transform(sort_array(concat({', '.join(ranked)})), span -> {finding})"
    return select_texts(docs).selectExpr("doc_id", f"{findings} AS findings")


def _find_pattern_matches(shape: SecretPattern) -> str:
    value = f"regexp_extract(hit.value, {quoted(shape.regex)}, {shape.group})"
    hits = f"filter({_locate_matches(shape.regex)}, hit -> length({value}) >= {shape.min_length})"
    return f"transform({hits}, hit -> struct(hit.start, hit.end, CAST(NULL AS DOUBLE) AS bits))"


def _find_high_entropy_runs(chars: EntropyRule, allow_list: Sequence[str]) -> str:
    shortest = chars.window
    needed = f"{chars.min_bits}D"
    bits = max_window_entropy("hit.value", chars.window)
    if chars.short_bits is not None and SHORT_WINDOW < chars.window:
        shortest = SHORT_WINDOW
        short = max_window_entropy("hit.value", SHORT_WINDOW)
        bits = f"IF(hit.end - hit.start < {chars.window}, {short}, {bits})"
        needed = (
            f"IF(span.end - span.start < {chars.window}, {chars.short_bits}D, {needed})"
        )
    ceiling = "true" if chars.max_bits is None else f"span.bits < {chars.max_bits}D"

    runs = _locate_matches(f"[{chars.characters}]{{{shortest},}}")
    allowed = " OR ".join(
        matches("hit.value", rf"\A(?:{regex})\z") for regex in allow_list
    )
    candidates = f"filter({runs}, hit -> NOT ({allowed or 'false'}))"
    measured = (
        f"transform({candidates}, hit -> struct(hit.start, hit.end, {bits} AS bits))"
    )
    return f"filter({measured}, span -> span.bits >= {needed} AND {ceiling})"


def max_window_entropy(value: str, window: int) -> str:
    """The highest entropy, in bits per character, of any full window of an ASCII string.

    With c the count of a character in the window, the entropy is log2(w) - sum(c * log2(c)) / w.
    A character that enters or leaves changes one count, and so one term of that `mass`. The counts
    are kept as the codes of a 128-character string, in which one can be replaced cheaply.
    """
    terms = collection_literal(
        [n * math.log2(n or 1) for n in range(window + 1)], "ARRAY<DOUBLE>"
    )
    enters = "struct(ascii(letter) + 1 AS slot, 1 AS change)"
    leaves = f"struct(ascii(letters[i - {window}]) + 1 AS slot, -1 AS change)"
    slide = (
        f"(letter, i) -> IF(i < {window}, array({enters}), array({leaves}, {enters}))"
    )
    moves = let(
        "letters", f"split({value}, '')", f"flatten(transform(letters, {slide}))"
    )
    count = "ascii(substr(state.counts, move.slot, 1))"
    mass = f"state.mass - {terms}[n] + {terms}[n + move.change]"
    updated = f"""struct(
        overlay(state.counts PLACING chr(n + move.change) FROM move.slot) AS counts,
        state.held + move.change AS held,
        {mass} AS mass,
        IF(state.held + move.change = {window}, least(state.low, {mass}), state.low) AS low)"""
    empty = "struct(repeat(chr(0), 128) AS counts, 0 AS held, 0D AS mass, double(NULL) AS low)"
    return f"""aggregate({moves}, {empty},
        (state, move) -> {let("n", count, updated)},
        state -> round(log2({window}) - state.low / {window}, 6))"""


def _locate_matches(regex: str) -> str:
    """The matches in `text` as (start, end, value), placed by adding up matches and gaps."""
    gaps = f"slice(split(text, {quoted(regex)}), 1, size(found))"
    ends = _prefix_sums(
        f"zip_with({gaps}, found, (gap, value) -> length(gap) + length(value))"
    )
    hit = "struct(stop - length(value) AS start, stop AS end, value AS value)"
    hits = (
        f"IF(size(found) = 0, array(), zip_with(found, {ends}, (value, stop) -> {hit}))"
    )
    return let("found", f"regexp_extract_all(text, {quoted(regex)}, 0)", hits)


def _prefix_sums(numbers: str) -> str:
    """Prefix sums of a non-empty array, by doubling. Appending them one by one is quadratic."""
    widen = "transform(sums, (total, i) -> total + nvl(get(sums, i - shiftleft(1, level)), 0))"
    levels = "sequence(0, int(log2(size(terms))))"
    return let(
        "terms", numbers, f"aggregate({levels}, terms, (sums, level) -> {widen})"
    )
