"""CLI commands that read their inputs and pass them to a job. Each module registers its commands on import."""

from wardlake.cli.commands import consent, ingestion, inspection, publishing, tables
from wardlake.cli.registry import COMMANDS

__all__ = ["COMMANDS", "consent", "ingestion", "inspection", "publishing", "tables"]
