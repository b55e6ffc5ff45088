"""Strict parsing of a single quoted CSV record.

Spark's CSV reader silently repairs malformed quoting, even in FAILFAST mode, so records are
validated with a regular expression instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)


def parse_csv_line(
    line: Column, delimiter: str = ",", skip_initial_space: bool = True
) -> Column:
    """Parse a CSV line into an array of strings, or return null if its quoting is malformed.

    A field that starts with a double quote may contain the delimiter and escapes quotes by doubling
    them. Its closing quote must be followed by the delimiter or the end of the line.
    """
    if len(delimiter) != 1 or delimiter in '" \r\n':
        raise ValueError(
            "the delimiter must be one character, not a quote, space or line end"
        )
    delimiter_pattern = rf"\x{{{ord(delimiter):x}}}"
    padding = " *+" if skip_initial_space else ""
    field_pattern = rf'{padding}("(?:[^"]++|"")*+"|(?!")[^{delimiter_pattern}]*+){delimiter_pattern}'
    terminated_line = concat(line, lit(delimiter))
    return when(
        terminated_line.rlike(rf"\A(?:{field_pattern})++\z"),
        transform(regexp_extract_all(terminated_line, lit(field_pattern), 1), _unquote),
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
