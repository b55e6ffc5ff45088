"""String trimming, Unicode normalisation and checksums."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, crc32, lit, lower, pandas_udf

WHITESPACE = " \t\r\n"
NORMAL_FORMS = ("NFC", "NFD", "NFKC", "NFKD")


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(WHITESPACE))


def compute_crc32(text: Column) -> Column:
    """Return the standard CRC-32 checksum of the UTF-8 encoded text as an integer."""
    return crc32(text.cast("binary"))


def to_lower_hex(number: Column) -> Column:
    """Format a number as lowercase hexadecimal without leading zeros."""
    return lower(F.hex(number))


def normalize_unicode(text: Column, form: str = "NFC") -> Column:
    """Apply Unicode normalisation using a pandas UDF, since Spark has no built-in equivalent."""
    if form not in NORMAL_FORMS:
        raise ValueError(f"unknown normal form {form!r}; choose from {NORMAL_FORMS}")

    @pandas_udf("string")
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.str.normalize(form)

    return normalize(text)
