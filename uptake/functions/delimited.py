"""Column expressions for parsing delimited lines.

Spark's CSV functions repair malformed quoting and map columns by position. These expressions exist
because malformed input files must be rejected and columns must be mapped by each file's header.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from uptake.functions.numbers import finite_or_null

SEPARATOR = ";"

# An optional minus sign followed by digits. Doubles may also have a fractional part.
STRICT_NUMBER_PATTERNS = {
    "bigint": r"\A-?[0-9]+\z",
    "double": r"\A-?[0-9]+(\.[0-9]+)?\z",
}


def split_fields(line: Column, separator: str = SEPARATOR) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    escaped_sep = re.escape(separator)
    # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
    field = f'(?:"[^"]*+(?:""[^"]*+)*+"|[^{escaped_sep}"]*+)'
    has_valid_quoting = line.rlike(rf"\A{field}(?:{escaped_sep}{field})*+\z")
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(f"({field}){escaped_sep}")
    )
    return F.when(~line.contains('"'), F.split(line, escaped_sep)).when(
        has_valid_quoting, quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_header(line: Column, separator: str = SEPARATOR) -> Column:
    """Parse a header line into lowercase column names, or null if the quoting is malformed."""
    return F.transform(
        split_fields(line, separator), lambda field: F.lower(unquote(field))
    )


def parse_strict_number(text: Column, data_type: str) -> Column:
    """Strictly parse a string as a `bigint` or `double`; null if malformed or out of range."""
    number = F.when(text.rlike(STRICT_NUMBER_PATTERNS[data_type]), text).try_cast(
        data_type
    )
    return finite_or_null(number) if data_type == "double" else number
