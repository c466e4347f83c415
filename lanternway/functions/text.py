"""SQL expressions for cleaning, matching, hashing and parsing strings."""

from collections.abc import Iterable

from lanternway.functions.sql import literal

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def strip(text: str) -> str:
    """Strip surrounding whitespace. Plain `trim` would leave tabs and ideographic spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def strip_to_null(text: str) -> str:
    """Strip surrounding whitespace, returning null if the result is empty."""
    return f"nullif({strip(text)}, '')"


def contains_any(text: str, keywords: Iterable[str]) -> str:
    return (
        "("
        + " OR ".join(f"contains({text}, {literal(keyword)})" for keyword in keywords)
        + ")"
    )


def matches(text: str, pattern: str) -> str:
    """Test whether the entire string matches a regex, where `\\s` is any Unicode whitespace."""
    anchored_pattern = "(?U)^(?:" + pattern + r")\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def padded(pattern: str) -> str:
    """Return a regex that matches `pattern` with optional surrounding whitespace."""
    return rf"\s*+{pattern}\s*+"


def number(text: str, data_type: str = "INT") -> str:
    """Cast a possibly padded string to a number, or null. Casts already ignore ASCII whitespace."""
    return f"try_cast(IF(octet_length({text}) = length({text}), {text}, {strip(text)}) AS {data_type})"


def parse_integer(text: str, pattern: str) -> str:
    """Parse a possibly padded string as an integer, returning null unless it matches `pattern`."""
    return f"IF({matches(text, padded(pattern))}, {number(text)}, NULL)"


def sha256_prefix(*parts: str, length: int) -> str:
    """Return the first `length` hex digits of the SHA-256 hash of the parts joined with '|'."""
    return f"substring(sha2(concat_ws('|', {', '.join(parts)}), 256), 1, {length})"


def surrogate_key(*attributes: str) -> str:
    """Hash the attributes to a deterministic 60-bit key that stays stable across reloads."""
    serialized = f"to_json(array({', '.join(attributes)}))"
    return f"CAST(conv({sha256_prefix(serialized, length=15)}, 16, 10) AS BIGINT)"


def parse_json(text: str, schema: str) -> str:
    """Parse one JSON document with an explicit schema, returning null unless all of it is valid.

    `from_json` alone ignores trailing content and may return partial results for malformed input.
    To catch both, the text is first wrapped as a value in an object that ends with a sentinel key.
    The sentinel is the hash of the text, so the input cannot spoof it.
    """
    sentinel_key = f"string(xxhash64({text}))"
    wrapped = f"""concat('{{"text":', {text}, ',"', {sentinel_key}, '":0}}')"""
    is_single_value = f"json_object_keys({wrapped}) = array('text', {sentinel_key})"
    return f"from_json(IF({is_single_value}, {text}, NULL), {literal(schema)}, {_STRICT_JSON_OPTIONS})"
