"""Parsers for review text fields. Malformed input yields a default value instead of an error."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratingmill.schema import KEY_LENGTH

# Product keys are uppercase alphanumeric, but input may contain lowercase or full-width characters
# and pasted whitespace. Full-width code points are at a fixed offset from their ASCII equivalents.
_ASCII_ALPHANUMERIC = string.ascii_letters + string.digits
_FULL_WIDTH = "".join(chr(ord(char) + 0xFEE0) for char in _ASCII_ALPHANUMERIC)
_SPACES = " \t\r\n\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}"

# Supported date formats: "07 4, 2023" and "2023-07-04", for the years 1970 to 2099.
_YEAR = "(19[7-9][0-9]|20[0-9]{2})"
_SPACED_DATE = r"\A([0-9]{1,2}) ([0-9]{1,2}), " + _YEAR + r"\z"
_ISO_DATE = r"\A" + _YEAR + r"-[0-9]{2}-[0-9]{2}\z"


def helpful_votes(vote: Column) -> Column:
    """Parse a vote count such as "1,024". Return 0 for null or malformed input."""
    digits = F.replace(vote, F.lit(","))
    return F.when(digits.rlike(r"\A[0-9]{1,18}\z"), digits.try_cast("long")).otherwise(
        0
    )


def normalize_product_key(key: Column) -> Column:
    """Convert a product key to uppercase ASCII, remove whitespace and zero-pad numeric keys."""
    normalized = F.translate(
        key,
        _ASCII_ALPHANUMERIC + _FULL_WIDTH + _SPACES,
        _ASCII_ALPHANUMERIC.upper() * 2,
    )
    is_numeric = normalized.rlike(rf"\A[0-9]{{1,{KEY_LENGTH}}}\z")
    return F.when(is_numeric, F.lpad(normalized, KEY_LENGTH, "0")).otherwise(normalized)


def written_date(text: Column) -> Column:
    """Parse a date. Return null unless the entire string is a valid date in a supported format."""
    return (
        F.when(
            text.rlike(_SPACED_DATE), F.regexp_replace(text, _SPACED_DATE, "$3-$1-$2")
        )
        .when(text.rlike(_ISO_DATE), text)
        .try_cast("date")
    )


def combined_review_text() -> Column:
    """Concatenate and lowercase a review's summary and body. Return "" if both are null."""
    return F.lower(F.concat_ws("\n", "summary", "reviewText"))


def sentences(text: Column) -> Column:
    """Split text on sentence punctuation and line breaks."""
    return F.regexp_extract_all(text, F.lit(r"[^.!?;\n]+"), 0)


def words(text: Column) -> Column:
    """Tokenize text into runs of Unicode letters and apostrophes, normalizing curly apostrophes."""
    normalized = F.replace(text, F.lit("\N{RIGHT SINGLE QUOTATION MARK}"), F.lit("'"))
    # Unlike split, this compiles its pattern once instead of for every row.
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}']+"), 0)
