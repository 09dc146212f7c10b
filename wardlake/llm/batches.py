"""Apply Python functions to text columns using batched Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def as_bytes(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def decode_texts(texts: pa.Array) -> Iterator[str]:
    """Lazily decode the output of :func:`as_bytes`. Invalid UTF-8 becomes U+FFFD instead of failing the job."""
    return (text.as_py().decode("utf-8", "replace") for text in texts)


def apply_batch_udf(
    func: Callable[[Iterator[str]], Iterable[Any]], column: str, return_type: str
) -> Column:
    """Apply ``func`` to each batch of texts. It must yield one value of SQL type ``return_type`` per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(func(decode_texts(texts))), arrow_type)

    return arrow_udf(process_batch, spark_type)(as_bytes(column))


def apply_text_udf(func: Callable[[str], Any], column: str, return_type: str) -> Column:
    """Apply ``func`` to each text, returning a column of SQL type ``return_type``."""
    return apply_batch_udf(lambda texts: map(func, texts), column, return_type)
