"""Strict JSON parsing that preserves nested values as compact strings suitable for hashing.

When Spark parses a nested value into a string, it strips whitespace, preserves key order and
normalises escapes, which is what a content hash needs. It also has three side effects that would
make an unchanged job posting look modified, and this module reverses them:

* numbers are reformatted (`1.50` becomes `1.5`);
* a string inside an array loses its quotes, and can then be mistaken for another type;
* emoji are written as escaped surrogate pairs.

`wrap_lossy_tokens` wraps such numbers and strings in sentinel objects that survive parsing, and
`unwrap_lossy_tokens` restores them: `[1.50,"a"]` is encoded as
`[{"<sentinel>1.50":""},{"<sentinel>":"a"}]`.
"""

from hiretide.functions.sql import matches, quoted, regex_replace

# A Unicode noncharacter, reserved for internal use by applications.
_SENTINEL = "\ufdd0"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_KEY_AND_STRING_VALUE = rf'"{_STRING_BODY}"\s*+:\s*+(?:"{_STRING_BODY}")?+'
_INTEGER = r"(?:0|-?[1-9]\d*+)(?![.eE])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_SAFE_TOKENS = rf'(?:{_KEY_AND_STRING_VALUE}|[^"\d-]++|{_INTEGER})*+'
_NEXT_LOSSY_TOKEN = rf'\G({_SAFE_TOKENS})(?:({_NUMBER})|"({_STRING_BODY})")'
_WRAPPED_TOKEN = rf'\{{"{_SENTINEL}(?:([^"]++)":""|":("{_STRING_BODY}"))\}}'
_EMOJI_OR_BACKSLASHES = r"(\\uD[89AB]\w\w\\uD[C-F]\w\w)|(\\\\?)"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def wrap_lossy_tokens(document: str) -> str:
    """Wrap the tokens that parsing would alter. Invalid JSON stays invalid."""
    return regex_replace(document, _NEXT_LOSSY_TOKEN, f'$1{{"{_SENTINEL}$2":"$3"}}')


def wrap_lossy_field_tokens(compact_json: str) -> str:
    """Apply `wrap_lossy_tokens` for field extraction, only if compact JSON has a float-valued field."""
    has_float = matches(compact_json, r'":(?:-?\d++[.eE]|-0)')
    return f"IF({has_float}, {wrap_lossy_tokens(compact_json)}, {compact_json})"


def unwrap_lossy_tokens(value: str) -> str:
    """Reverse `wrap_lossy_tokens` on a value extracted from a wrapped document."""
    unwrapped = regex_replace(value, _WRAPPED_TOKEN, "$1$2")
    return f"IF(contains({value}, '{_SENTINEL}'), {unwrapped}, {value})"


def unescape_emoji(compact_json: str) -> str:
    """Decode escaped surrogate pairs into the characters they represent."""
    # Re-escape everything except the surrogate pairs, then parse the result as a JSON string.
    backslashes_escaped = regex_replace(compact_json, _EMOJI_OR_BACKSLASHES, "$1$2$2")
    escaped = f"""replace({backslashes_escaped}, '"', {quoted(r'\"')})"""
    decoded = f"""get_json_object(concat('["', {escaped}, '"]'), '$[0]')"""
    return f"IF(contains({compact_json}, {quoted(r'\uD')}), {decoded}, {compact_json})"


def decode_field_text(value: str) -> str:
    """Apply `unescape_emoji` to a field parsed as a string if it holds a JSON object or array."""
    return f"IF(left({value}, 1) IN ('{{', '['), {unescape_emoji(value)}, {value})"


def parse_json_object(document: str, data_type: str) -> str:
    """Parse a string containing exactly one JSON object; return null for any other input.

    Plain `from_json` returns a partial result for truncated input and ignores anything after the
    first value. To detect both, the input is parsed inside a wrapper object with an end marker.
    """
    wrapped_json = f"""concat('{{"values":[', {document}, '],"complete":true}}')"""
    wrapper_schema = quoted(f"values ARRAY<{data_type}>, complete BOOLEAN")
    return f"""transform(
        array(from_json({wrapped_json}, {wrapper_schema}, {_STRICT_JSON_OPTIONS})),
        frame -> IF(frame.complete AND array_size(frame.values) = 1, frame.values[0], NULL)
    )[0]"""
