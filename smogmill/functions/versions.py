"""Natural sort order for version strings, so that ``1.9`` precedes ``1.10``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    ltrim,
    regexp_extract_all,
    struct,
    substring,
    transform,
    when,
)

_VERSION_TOKEN_PATTERN = r"[0-9]+|[a-z]+|[^0-9a-z.]+"


def version_sort_key(version: Column) -> Column:
    """Build a natural sort key for a version string.

    The string is split into tokens of digits, letters a-z or other characters; dots act only as
    separators. Numeric tokens sort before text tokens and are compared by length and then by
    digits, which supports arbitrarily large numbers.
    """

    def build_token_key(token: Column) -> Column:
        is_number = substring(token, 1, 1).between("0", "9")
        digits = ltrim(token, lit("0"))
        return struct(
            (~is_number).alias("is_text"),
            when(is_number, length(digits)).otherwise(0).alias("digits"),
            when(is_number, digits).otherwise(token).alias("text"),
        )

    return transform(
        regexp_extract_all(version, lit(_VERSION_TOKEN_PATTERN), 0), build_token_key
    )
