"""Filtering large tables by a set of keys, avoiding a shuffle when the set is small enough to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType

from wardlake.operators.lookup import Lookup
from wardlake.operators.skew import HotKeys


class KeySet:
    """The distinct rows of ``keys`` that contain no nulls, stored as a :class:`Lookup`.

    For integral keys, such as a day, a min/max filter is also pushed down to the scan for file skipping.
    """

    def __init__(self, keys: DataFrame) -> None:
        integral_columns = [
            field.name
            for field in keys.schema
            if isinstance(field.dataType, IntegralType)
        ]
        self._lookup = Lookup(
            keys.dropna().distinct(),
            **{f"lowest_{name}": F.min(name) for name in integral_columns},
            **{f"highest_{name}": F.max(name) for name in integral_columns},
        )
        self.keys, self.count, metrics = (
            self._lookup.rows,
            self._lookup.count,
            self._lookup.figures,
        )
        self._ranges = {
            name: (metrics[f"lowest_{name}"], metrics[f"highest_{name}"])
            for name in integral_columns
        }

    def matching(
        self, df: DataFrame, *columns: str, hot: HotKeys | None = None
    ) -> DataFrame:
        """Return the rows whose ``columns`` match a key in the set (semi join).

        ``columns`` defaults to the key column names. If the hot keys of ``df`` are known, pass them as
        ``hot`` to skip hot key detection when the set is large.
        """
        if not self.count:
            return df.limit(0)
        columns = columns or tuple(self.keys.columns)
        for key, column in zip(self.keys.columns, columns, strict=True):
            if key in self._ranges:
                df = df.filter(col(column).between(*self._ranges[key]))
        return self._lookup.join(df, columns, "left_semi", hot).select(*df.columns)

    def others(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return the rows that :meth:`matching` excludes, including those with a null key (anti join)."""
        if not self.count:
            return df
        return self._lookup.join(df, columns or self.keys.columns, "left_anti").select(
            *df.columns
        )
