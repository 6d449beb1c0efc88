"""Column expressions for word tokenisation, shared by the text operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = r"\x20\x09-\x0D"
# All non-alphanumeric ASCII characters. Java regexes match an explicit list faster than ranges.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())


def text_or_empty(col_name: str) -> Column:
    return F.coalesce(F.col(col_name), F.lit(""))


def find_all(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_on_whitespace(text: Column | str) -> Column:
    """Split on ASCII whitespace, preserving case and punctuation."""
    return find_all(text, f"[^{ASCII_WHITESPACE}]+")


def normalised_words(text: Column | str) -> Column:
    """Extract runs of ASCII letters, digits and non-ASCII characters, lower-casing only A-Z."""
    return find_all(
        F.translate(text, ascii_uppercase, ascii_lowercase), f"[^{SEPARATORS}]+"
    )


def letter_words(text: Column | str) -> Column:
    """Extract runs of Unicode letters. Case is kept, as lower-casing is cheaper word by word."""
    return find_all(text, r"\p{L}+")
