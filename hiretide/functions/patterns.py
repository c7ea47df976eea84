r"""Compile the taxonomy's regular expressions for fast matching in Spark.

Taxonomy patterns use a portable dialect: `\b` considers only ASCII word characters, `\s` excludes
the vertical tab, `.` matches anything but a line feed and `$` matches only at the end of input.
Java differs on all four, so they are translated to explicit equivalents.

Most patterns are alternations of whole words (`\bspark\b|\bpyspark\b`). These need no regex:
each description is tokenized once and the words are looked up. Any other alternative is evaluated
only on descriptions that pass a prefilter: a required whole word or, if there is none, the
alternative's longest literal substring.
"""

import re
from dataclasses import dataclass

from hiretide.functions.sql import matches, quoted

_QUANTIFIER = r"(?:[?*+]|\{\d+(?:,\d*)?\})\??"
_TOKEN = re.compile(
    rf"""\[\^?\]?(?:\\.|[^\]\\])*\]               # a character class
       | \\[pPx]\{{\w+\}} | \\x\w\w | \\[pP]\w | \\u\w{{4}} | \\\d+ | \\.
       | \(\?[a-zA-Z-]*:?                         # the opening of a group with options
       | {_QUANTIFIER}
       | .""",
    re.VERBOSE | re.DOTALL,
)
_LITERAL = re.compile(r"\\\W|[^\\.^$|?*+()\[]")
# Java lookbehind supports only a bounded number of 16-bit characters.
_LOOKBEHIND_SAFE = re.compile(
    r"(?:\\[bsdw]|\[(?!\^)[ -Z_-~]+\]|[\w ,/^|()-])+", re.ASCII
)
_WHOLE_WORD = re.compile(r"\\b(\w+)\\b", re.ASCII)
_WORD_CHARACTER = re.compile(r"\w", re.ASCII)
_BOUNDARY_TOKENS = (r"\b", r"\s", "^", "$")
_MODE_MODIFIER = re.compile(r"\(\?[a-zA-Z-]|\\Q")

_JAVA_TRANSLATIONS = {
    r"\b": r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))",
    r"\B": r"(?:(?<=\w)(?=\w)|(?<!\w)(?!\w))",
    r"\s": r"[ \t\n\f\r]",
    r"\S": r"[^ \t\n\f\r]",
    ".": r"[^\n]",
    "$": r"\z",
    "{": r"\{",
}
_JAVA_CHAR_CLASS_TRANSLATIONS = {
    r"\s": _JAVA_TRANSLATIONS[r"\s"],
    r"\S": _JAVA_TRANSLATIONS[r"\S"],
    "[": r"\[",
    "&": r"\&",
}


@dataclass(frozen=True)
class RegexSearch:
    """A Java regex with prefilters for fast match tests.

    Every match contains `literal`, and `probe` matches exactly the same strings as `regex`.
    If `word` is set, every matching string contains it as a whole word.
    """

    regex: str
    literal: str
    probe: str
    word: str = ""

    def found_in(self, text: str, words: str) -> str:
        """Build a match predicate. The `words` array must contain `word` whenever `text` does."""
        prefilter = f"contains({text}, {quoted(self.literal)})"
        if self.word:
            prefilter = f"array_contains({words}, {quoted(self.word)}) AND {prefilter}"
        return f"({prefilter} AND {matches(text, self.probe)})"


@dataclass(frozen=True)
class Pattern:
    """A compiled pattern that matches if the text contains any of `words` or matches any of `searches`."""

    words: tuple[str, ...] = ()
    searches: tuple[RegexSearch, ...] = ()

    @property
    def regex(self) -> str:
        """The full pattern as a Java regex, for finding match positions."""
        word_regexes = [rf"(?<!\w){word}(?!\w)" for word in self.words]
        return "|".join([*word_regexes, *(search.regex for search in self.searches)])


def compile_pattern(pattern: str) -> Pattern:
    """Split a pattern's alternatives into whole-word lookups and prefiltered regex searches."""
    tokens = _TOKEN.findall(pattern)
    if any(
        _is_quantifier(token) and _is_quantifier(next_token)
        for token, next_token in zip(tokens, tokens[1:])
    ):
        # Java would parse an unescaped `c++` as a possessive "one or more c" and tag almost every posting.
        raise ValueError("a quantifier follows another")
    if _MODE_MODIFIER.search(pattern):
        return Pattern(
            searches=(RegexSearch(_to_java_regex(tokens), "", _to_java_regex(tokens)),)
        )
    words, searches = [], []
    for alternative in _split_alternatives(tokens):
        if word_match := _WHOLE_WORD.fullmatch("".join(alternative)):
            words.append(word_match[1])
        else:
            searches.append(_build_search(alternative))
    return Pattern(tuple(words), tuple(searches))


def _is_quantifier(token: str) -> bool:
    return re.fullmatch(_QUANTIFIER, token) is not None


def _nesting_delta(token: str) -> int:
    return token.startswith("(") - (token == ")")


def _split_alternatives(tokens: list[str]) -> list[list[str]]:
    alternatives, depth = [[]], 0
    for token in tokens:
        depth += _nesting_delta(token)
        if token == "|" and depth == 0:
            alternatives.append([])
        else:
            alternatives[-1].append(token)
    return alternatives


def _build_search(tokens: list[str]) -> RegexSearch:
    start, end = _find_longest_literal(tokens)
    literal = "".join(token[-1] for token in tokens[start:end])
    regex = probe = _to_java_regex(tokens)
    if literal and _LOOKBEHIND_SAFE.fullmatch("".join(tokens[:start])):
        # Java tries a pattern at every position and fails fastest when it starts with a literal.
        literal_regex = _to_java_regex(tokens[start:end])
        lookbehind = _to_java_regex(tokens[:end])
        probe = f"{literal_regex}(?<={lookbehind}){_to_java_regex(tokens[end:])}"
    return RegexSearch(regex, literal, probe, _find_longest_word(tokens))


def _find_longest_word(tokens: list[str]) -> str:
    """Return the longest word that appears between word boundaries in every match."""
    token_types, depth = "", 0
    for token in tokens:
        depth += _nesting_delta(token)
        if depth == 0 and _WORD_CHARACTER.fullmatch(token):
            token_types += "w"
        elif depth == 0 and (token in _BOUNDARY_TOKENS or _LITERAL.fullmatch(token)):
            token_types += " "
        elif _is_quantifier(token):
            token_types += "+" if token == "+" else "?"
        else:
            token_types += "."
    word_matches = re.finditer(r" \+?(w+)(?= (?!\?))", token_types)
    return max(
        ("".join(tokens[match.start(1) : match.end(1)]) for match in word_matches),
        key=len,
        default="",
    )


def _find_longest_literal(tokens: list[str]) -> tuple[int, int]:
    """Return the (start, end) token span of the longest literal required by every match."""
    spans, start, depth = [(0, 0)], 0, 0
    for end, (token, next_token) in enumerate(zip(tokens, [*tokens[1:], ""]), start=1):
        depth += _nesting_delta(token)
        if _LITERAL.fullmatch(token) and depth == 0 and not _is_quantifier(next_token):
            spans.append((start, end))
        else:
            start = end
    return max(spans, key=lambda span: span[1] - span[0])


def _to_java_regex(tokens: list[str]) -> str:
    def translate(token: str) -> str:
        if not token.startswith("["):
            return _JAVA_TRANSLATIONS.get(token, token)
        members = re.findall(r"\\.|.", token[1:], re.DOTALL)
        return "[" + "".join(
            _JAVA_CHAR_CLASS_TRANSLATIONS.get(member, member) for member in members
        )

    return "".join(map(translate, tokens))
