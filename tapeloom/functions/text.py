"""Column functions for strict numeric parsing, tokenization, recoding and message text cleaning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeloom.functions.numeric import any_of, as_column, finite

# Strings that source feeds use to represent missing values.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null")

# A line of a post counts as a quotation if it contains one of these phrases or starts with one of these prefixes.
QUOTE_PHRASES = ("writes in", "writes:", "wrote:", "says:", "said:")
QUOTE_PREFIXES = ("In article", "Quoted from", "|", ">")

WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Matches a decimal number. Capture groups: integer digits, fractional digits and exponent.
_DECIMAL_PATTERN = r"\A[+-]?(?=\.?\d)(\d*+)\.?+(\d*+)(?:[eE]([+-]?\d++))?\z"


def is_blank(text: Column | str, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return whether the value is null or one of ``null_tokens``."""
    text = as_column(text)
    return text.isNull() | text.isin(*null_tokens)


def parse_decimal(text: Column | str) -> Column:
    """Parse a finite decimal as a double, or return null. Unlike a plain cast, rejects ``7.5d``, ``inf`` and hex."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_integer(text: Column | str) -> Column:
    """Parse a string such as ``1200`` or ``1.2E+07`` as a long, or return null if it is not a 64-bit integer.

    The integer check uses the digits themselves, so neither rounding nor a long input can hide a fractional part.
    """
    text = as_column(text)
    int_part, frac_part, exponent = (
        F.regexp_extract(text, _DECIMAL_PATTERN, group) for group in (1, 2, 3)
    )
    n_significant = F.length(
        F.regexp_replace(F.concat(int_part, frac_part), r"(?<!0)0++\z", "")
    )
    is_integer = n_significant - F.length(int_part) <= F.coalesce(
        exponent.try_cast("double"), F.lit(0.0)
    )
    value = F.when(n_significant == 0, 0).when(
        is_integer, text.try_cast("decimal(38,0)").try_cast("long")
    )
    return F.when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("long")).when(
        text.rlike(_DECIMAL_PATTERN), value
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive spaces, tabs and line breaks to one space and trim. Return null if the result is empty."""
    return F.nullif(F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " ")), F.lit(""))


def recode(
    value: Column | str, mapping: Mapping, default: Column | float | None = None
) -> Column:
    """Map values through a small lookup table, returning ``default`` for null or unmapped values."""
    lookup = F.create_map(*[F.lit(item) for pair in mapping.items() for item in pair])
    return F.coalesce(F.try_element_at(lookup, as_column(value)), F.lit(default))


def ordinal_encode(value: Column | str, levels: Sequence[str]) -> Column:
    """Return the value's zero-based index in ``levels``, or null if absent. Use it to sort in level order."""
    position = F.array_position(
        F.lit(list(levels)).cast("array<string>"), as_column(value)
    )
    return (F.nullif(position, F.lit(0)) - 1).cast("int")


def tokens(text: Column | str) -> Column:
    """Extract lowercase tokens of two or more letters, digits or underscores. Null input yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )


def strip_header(text: Column | str) -> Column:
    """Return the text after the first blank line, or an empty string if there is no blank line."""
    parts = F.split(text, "\n\n", 2)
    return F.array_join(F.slice(parts, 2, 1), "")


def strip_signature(text: Column | str) -> Column:
    """Truncate the text before its last blank or all-hyphen line, unless that is the first line."""
    whitespace = F.lit(WHITE_SPACE)
    lines = F.split(F.btrim(text, whitespace), "\n")
    separators = F.transform(
        lines,
        lambda line, i: F.when(F.btrim(F.btrim(line, whitespace), F.lit("-")) == "", i),
    )
    last_separator = F.array_max(separators)
    return F.when(
        last_separator > 0, F.array_join(F.slice(lines, 1, last_separator), "\n")
    ).otherwise(as_column(text))


def strip_quotations(text: Column | str) -> Column:
    """Remove lines that quote another post or introduce a quotation."""

    def is_unquoted(line: Column) -> Column:
        return ~any_of(
            [*map(line.contains, QUOTE_PHRASES), *map(line.startswith, QUOTE_PREFIXES)]
        )

    return F.array_join(F.filter(F.split(text, "\n"), is_unquoted), "\n")


def fingerprint(*values: Column | str) -> Column:
    """Return a 64-bit hash of the values that, unlike plain ``xxhash64``, also depends on which of them are null."""
    columns = [as_column(value) for value in values]
    return F.xxhash64(*columns, *[column.isNull() for column in columns])
