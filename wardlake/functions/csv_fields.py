"""Split CSV lines into fields without a fixed schema.

Spark's CSV reader pads or truncates every line to fit the schema, so it cannot distinguish a complete line
from one with extra empty fields. Auditing malformed files requires the actual field count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Matches a quoted field (with quotes escaped by doubling), or else everything up to the next comma.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def csv_fields(line: Column) -> Column:
    """Split ``line`` into an array of unquoted fields. Empty fields become empty strings."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(line, ",")
    )


def field_at(fields: Column, index: int) -> Column:
    """Return the field at zero-based ``index``, or null if it is empty or missing."""
    return nullif(get(fields, index), lit(""))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)
