"""Normalization of names, SKUs and contact details."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    length,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    trim,
    upper,
    when,
)

# Unicode's White_Space characters, plus the separators U+001C to U+001F.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code) for first, last in _WHITE_SPACE_RANGES for code in range(first, last + 1)
)

MIN_PHONE_DIGITS = 7


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def clean_sku(sku: Column | str) -> Column:
    return upper(strip(sku))


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a label for comparison."""
    return lower(trim(text))


def distinct_words(text: Column | str) -> Column:
    """Return the distinct words of a text, lowercased and sorted."""
    words = split(lower(text), f"[{WHITE_SPACE}]+")
    return sort_array(array_distinct(array_remove(words, "")))


def normalize_email(email: Column | str) -> Column:
    """Normalize an email address for comparison; null for placeholders such as "n/a"."""
    address = normalize_label(email)
    return when(address.contains("@"), address)


def normalize_phone(phone: Column | str) -> Column:
    """Extract the digits of a phone number; null if there are too few to identify a contact."""
    digits = regexp_replace(phone, "[^0-9]", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)
