"""Column expressions for cleaning strings and normalizing them for comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\r\n"
TAX_ID_DIGITS = 9


def empty_if_null(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def trim_whitespace(text: Column | str, characters: str = WHITE_SPACE) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(characters))


def normalize_code(text: Column | str) -> Column:
    """Trim and lowercase a user-entered code for comparison."""
    return F.lower(trim_whitespace(text))


def clean_tax_id(tax_id: Column | str) -> Column:
    """Extract and zero-pad a tax ID's ASCII digits; null if it has none or more than nine."""
    digits = F.regexp_replace(tax_id, "[^0-9]", "")
    return F.when(
        F.length(digits).between(1, TAX_ID_DIGITS), F.lpad(digits, TAX_ID_DIGITS, "0")
    )


def normalize_number(text: Column) -> Column:
    """Return the canonical form of a plain decimal string of any length; null for other input."""
    no_leading_zeros = F.regexp_replace(text, r"^(-?)0+(?=[0-9])", "$1")
    trimmed = F.regexp_replace(no_leading_zeros, r"\.0+\z|(\.[0-9]*[1-9])0+\z", "$1")
    return F.when(
        text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), F.regexp_replace(trimmed, r"^-0\z", "0")
    )


def split_addresses(addresses: Column | str) -> Column:
    """Split a comma- or semicolon-separated list into trimmed, non-empty addresses."""
    trimmed = F.transform(
        F.split(empty_if_null(addresses), "[,;]"),
        lambda address: trim_whitespace(address),
    )
    return F.array_remove(trimmed, "")
