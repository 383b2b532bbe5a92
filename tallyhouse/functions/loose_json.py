"""Parse loosely typed JSON and coerce its values the same way the service does.

Spark's typed JSON reader cannot distinguish the string "5.7" from the number 5.7, and its variant
reader rejects duplicate keys. To work around this, a marker is inserted after the opening quote of
every string, and the document is parsed as a map of strings. A *token* is one value of that map: a
marked string, the raw text of a number, boolean, object or array, or "null". A missing key has no
token.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    substr,
    try_element_at,
    when,
)

from tallyhouse.functions.numbers import INTEGER_PATTERN, parse_integer
from tallyhouse.functions.text import strip

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_MARKER = "~"
# The closing quote is optional so that a truncated string is scanned only once.
_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_NON_EMPTY_CONTAINER_PATTERN = r"\A\s*+(\{\s*+[^}]|\[\s*+[^\]])"

# The service's string representations of the three JSON literals.
_CONSTANTS_AS_TEXT = {"null": "None", "true": "True", "false": "False"}


def mark_strings(document: Column | str) -> Column:
    return regexp_replace(document, _STRING_PATTERN, f'"{_STRING_MARKER}$1')


def is_non_empty_container(marked_json: Column) -> Column:
    """Check that a marked document is strictly valid JSON and a non-empty object or array.

    The JSON reader ignores anything after the first value. To detect trailing content, the
    document is parsed as the first element of a two-element array. The second is an unmarked
    sentinel string, which cannot occur in a marked document.
    """
    elements = from_json(
        concat(lit("["), marked_json, lit(',"end"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    is_single_value = get(elements, 1) == "end"
    return coalesce(
        marked_json.rlike(_NON_EMPTY_CONTAINER_PATTERN) & is_single_value, lit(False)
    )


def parse_object_entries(marked_json: Column) -> Column:
    """Return a marked object's entries in order, including duplicate keys; null if not an object."""
    return map_entries(
        from_json(marked_json, "map<string,string>", _STRICT_JSON_OPTIONS)
    )


def get_last_value(entries: Column, key: str) -> Column:
    """Return the token of the last entry with the given key."""
    entry = try_element_at(
        F.filter(entries, lambda e: e["key"] == _STRING_MARKER + key), lit(-1)
    )
    return when(entry.isNotNull(), coalesce(entry["value"], lit("null")))


def _extract_string(value: Column) -> Column:
    return when(
        value.startswith(_STRING_MARKER),
        strip(substr(value, lit(len(_STRING_MARKER) + 1))),
    )


def as_text(value: Column) -> Column:
    """Coerce a token to text: strip whitespace from strings, and stringify numbers and literals."""
    text = when(value.startswith(_STRING_MARKER), _extract_string(value))
    for literal, literal_text in _CONSTANTS_AS_TEXT.items():
        text = text.when(value == literal, literal_text)
    return text.when(value.rlike(r"\A-?[0-9]"), value)


def as_number_text(value: Column) -> Column:
    """Return the text to parse as a number, whether it was sent as a JSON number or a string."""
    # The reader returns a quoted infinity for numbers that overflow a double.
    return coalesce(_extract_string(value), btrim(value, lit('"')))


def as_integer(value: Column) -> Column:
    """Coerce a number (truncated toward zero), boolean (1 or 0) or digit string to a bigint."""
    number = value.try_cast("double")
    return (
        when(value.startswith(_STRING_MARKER), parse_integer(_extract_string(value)))
        .when(value.rlike(INTEGER_PATTERN), value.try_cast("bigint"))
        .when(value.isin("true", "false"), (value == "true").cast("bigint"))
        .when(F.abs(number) < float(2**63), number.try_cast("bigint"))
    )
