"""Restricted crosswalk tables that map source ids to random tokens.

Each token is generated once and stored. It is never derived from the id, because anyone who knows the ids
could then recompute it. All tables look up their tokens in the stored crosswalk, so join keys stay
consistent across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, uuid

from wardlake.errors import VerificationError
from wardlake.operators.key_set import KeySet
from wardlake.operators.skew import HotKeys, salted_join
from wardlake.sources.commit_log import Change, Version
from wardlake.sources.lake import Lake


class Crosswalk:
    """Token mapping for one id type, with columns ``source_id``, ``token`` and ``minted_in_run``.

    A job that handles only a few ids can pass all of them in ``among`` to avoid shuffling the other entries.
    """

    def __init__(
        self, lake: Lake, subject: str = "patient", among: KeySet | None = None
    ) -> None:
        self.table = lake.restricted(f"{subject}_crosswalk")
        self._among = among

    def extend(self, ids_df: DataFrame, run_id: str | None = None) -> Version:
        """Generate tokens for the unmapped ids in a single-column DataFrame and append them atomically."""
        new_ids_df = ids_df.toDF("source_id").dropna().distinct()
        if self.table.current():
            new_ids_df = new_ids_df.join(
                self.lookup("source_id", "token"), "source_id", "left_anti"
            )
        run_number = 1 + sum(
            version.change.operation == "mint" for version in self.table.history()
        )
        new_entries_df = new_ids_df.withColumns(
            {"token": uuid(), "minted_in_run": lit(run_number)}
        )
        return self.table.append(new_entries_df, Change("mint", run_id))

    def verify(self) -> None:
        """Verify that ids and tokens are unique and that the last commit changed no existing token."""
        entries_df = self.table.read()
        values_df = entries_df.select(
            explode(array("source_id", "token")).alias("value")
        )
        violations_df = (
            values_df.groupBy("value")
            .count()
            .filter((col("count") > 1) | col("value").isNull())
        )
        violations_df = violations_df.select(lit("is not one-to-one").alias("fault"))
        previous_version = len(self.table.history()) - 1
        if previous_version >= self.table.oldest_readable():
            missing_df = self.table.read(previous_version).join(
                entries_df, ["source_id", "token"], "left_anti"
            )
            violations_df = violations_df.union(
                missing_df.select(lit("has lost or changed earlier tokens"))
            )
        if errors := sorted(row.fault for row in violations_df.distinct().collect()):
            raise VerificationError(f"the crosswalk {' and '.join(errors)}")

    def lookup(self, id_column: str, token_column: str) -> DataFrame:
        """Return the id-to-token mapping with the given column names."""
        entries_df = (
            self._among.matching(self.table.read(), "source_id")
            if self._among
            else self.table.read()
        )
        return entries_df.select(
            col("source_id").alias(id_column), col("token").alias(token_column)
        )

    def tokenize(
        self, df: DataFrame, column: str, how: str = "inner", hot: HotKeys | None = None
    ) -> DataFrame:
        """Replace ids in ``column`` with tokens. Unmatched rows are dropped, or get null if ``how`` is ``left``."""
        joined_df = salted_join(df, self.lookup(column, "_token"), [column], how, hot)
        return joined_df.withColumn(column, col("_token")).select(*df.columns)

    def tokenize_patients(
        self, patients_df: DataFrame, hot: HotKeys | None = None
    ) -> DataFrame:
        """Replace ``id`` with its token. A row without an id gets a unique token that matches no other row."""
        return self.tokenize(patients_df, "id", "left", hot).withColumn(
            "id", coalesce("id", uuid())
        )

    def rows_without_token(
        self, df: DataFrame, column: str, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return rows whose ``column`` is null or unmapped. Unmapped ids are few, so this rarely shuffles rows.

        Pass a narrower ``keys_df`` containing that column to avoid an extra scan of ``df``.
        """
        ids_df = (
            (df if keys_df is None else keys_df)
            .select(col(column).alias("source_id"))
            .distinct()
        )
        unmatched_df = ids_df.join(
            self.lookup("source_id", "token"), "source_id", "left_anti"
        )
        # Wrap the key in an array to make the join null-safe.
        unmatched_keys = KeySet(unmatched_df.select(array("source_id").alias("_key")))
        return unmatched_keys.matching(df.withColumn("_key", array(column))).drop(
            "_key"
        )
