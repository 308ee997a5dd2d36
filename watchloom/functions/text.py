"""Text decoding and tokenisation functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchloom.functions.columns import column, coalesce_to_empty_array

_REPLACEMENT = "\ufffd"
_ESCAPE = "\x01"


def decode_dropping_invalid(data: Column | str) -> Column:
    """Decode ``data`` as UTF-8, dropping invalid bytes.

    Spark replaces invalid bytes with U+FFFD, so existing U+FFFD characters are escaped first and restored after the
    replacements are removed.
    """

    def replace_all(text: Column, *replacements: tuple[str, str]) -> Column:
        for old, new in replacements:
            text = F.replace(text, F.lit(old), F.lit(new))
        return text

    text = column(data).cast("string")
    escaped = F.make_valid_utf8(
        replace_all(text, (_ESCAPE, f"{_ESCAPE}0"), (_REPLACEMENT, f"{_ESCAPE}1"))
    )
    cleaned = replace_all(
        escaped,
        (_REPLACEMENT, ""),
        (f"{_ESCAPE}1", _REPLACEMENT),
        (f"{_ESCAPE}0", _ESCAPE),
    )
    return F.when(F.is_valid_utf8(text), text).otherwise(cleaned)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def collapse_spaces(text: Column | str) -> Column:
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def ascii_terms(text: Column | str, also: str = "") -> Column:
    """Split text into lowercase tokens of ASCII letters, digits and the characters in ``also``."""
    normalized = F.lower(F.regexp_replace(text, f"[^A-Za-z0-9{also}]+", " "))
    return coalesce_to_empty_array(F.array_remove(F.split(normalized, " "), ""))


def unicode_terms(text: Column | str) -> Column:
    """Lowercase text and split it into tokens of Unicode letters and decimal digits."""
    return coalesce_to_empty_array(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]++"), 0)
    )
