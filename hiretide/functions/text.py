"""Lowercasing, trimming, HTML cleaning and tokenization."""

from hiretide.functions.sql import quoted, regex_replace

# The Unicode space separators (category Zs).
SPACES = (
    " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)
# Characters trimmed from search input: spaces, tabs, line breaks and the byte order mark.
WHITE_SPACE = SPACES + "\t\n\v\f\r\u2028\u2029\ufeff"

# HTML entities that job boards use in descriptions, in decoding order. The ampersand comes
# last to avoid double decoding.
HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}


def lowercase_chars(text: str) -> str:
    """Lowercase each character independently of its context.

    Spark turns İ into two characters and a final Σ into ς, which would make keys depend on
    adjacent characters.
    """
    return f"lower(replace(replace({text}, 'İ', 'i'), 'Σ', 'σ'))"


def trim_spaces(text: str, characters: str = SPACES) -> str:
    """Trim Unicode spaces from both ends; tabs and line breaks are preserved by default."""
    return f"btrim({text}, {quoted(characters)})"


def strip_html(html: str) -> str:
    """Decode HTML entities and collapse each run of tags and whitespace into a single space."""
    for entity, character in HTML_ENTITIES.items():
        html = f"replace({html}, {quoted(entity)}, {quoted(character)})"
    # Replacing a single space is a no-op, and skipping those avoids nearly all replacements.
    prefix_regex = r"[< \t\n\f\r](?:(?=[< \t\n\f\r])(?<!<)|(?<! )(?:(?<!<)|[^>]*+>))"
    return regex_replace(html, prefix_regex + r"(?:<[^>]*+>|[ \t\n\f\r])*+", " ")


def words(text: str) -> str:
    """Tokenize text into words, in order. Terms such as `c++`, `c#` and `node.js` are single tokens."""
    word_regex = r"[\p{L}\p{N}]++(?:[.'&_-][\p{L}\p{N}]++)*+[+#]*+"
    return f"regexp_extract_all({text}, {quoted(word_regex)}, 0)"


def word_ngrams(tokens: str, max_n: int) -> str:
    """Return the distinct n-grams of length 1 to `max_n` from a token array produced by `words`."""
    ngram_arrays = [tokens]
    for n in range(2, max_n + 1):
        ngram_tokens = ", ".join(f"{tokens}[i + {offset}]" for offset in range(n))
        end_tokens = f"slice({tokens}, {n}, array_size({tokens}))"
        ngram_arrays.append(
            f"transform({end_tokens}, (run_end, i) -> concat_ws(' ', {ngram_tokens}))"
        )
    return f"array_distinct(concat({', '.join(ngram_arrays)}))"
