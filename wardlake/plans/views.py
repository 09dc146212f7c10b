"""Role-based views that expose only the silver columns each role needs.

Views limit columns but do not enforce access control: roles must be denied access to the underlying files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from wardlake.functions.text import quoted_name
from wardlake.schemas import QUASI_IDENTIFIERS
from wardlake.sources.table import Table

ROLE_COLUMNS = {
    "demographics": ("id", *QUASI_IDENTIFIERS),
    "financials": ("id", "income", "healthcare_expenses", "healthcare_coverage"),
}


def create_role_view(
    spark: SparkSession, role: str, source: str, database: str | None = None
) -> str:
    """Create or replace the role's view over the SQL relation ``source``, and return its name.

    The view is stored as SQL text, so each query sees the source's current rows. It is a session-scoped
    temporary view, or a permanent catalog view if ``database`` is given.
    """
    view_name = f"{database}.vw_patient_{role}" if database else f"vw_patient_{role}"
    view_type = "VIEW" if database else "TEMPORARY VIEW"
    spark.sql(
        f"CREATE OR REPLACE {view_type} {view_name} AS SELECT {', '.join(ROLE_COLUMNS[role])} FROM {source}"
    )
    return view_name


def create_role_views(
    spark: SparkSession, source: str, database: str | None = None
) -> dict[str, str]:
    """Call :func:`create_role_view` for every role and return a mapping of role to view name."""
    return {
        role: create_role_view(spark, role, source, database) for role in ROLE_COLUMNS
    }


def register_patient_views(silver: Table, database: str) -> None:
    """Register ``patients`` and the role views in a catalog database. They copy no data and reflect every commit."""
    silver.serve_as(f"{database}.patients")
    create_role_views(silver.spark, f"{database}.patients", database)


def resolve_sql_relation(spark: SparkSession, path: str) -> str:
    """Return the SQL relation for the current table version or the plain Parquet files at ``path``."""
    table = Table(spark, path)
    return table.view_name() if table.current() else f"parquet.{quoted_name(path)}"
