"""Tests that the documentation stays in sync with the queries and CLI commands."""

import re
from pathlib import Path

from wardlake.cli.commands import COMMANDS
from wardlake.queries.index import QUERIES

PROJECT_ROOT = Path(__file__).parent.parent


def test_every_query_is_documented():
    assert re.findall(
        r"^### (\w+)", (PROJECT_ROOT / "docs" / "queries.md").read_text(), re.MULTILINE
    ) == list(QUERIES)


def test_every_command_is_listed_in_readme():
    readme = (PROJECT_ROOT / "README.md").read_text()
    assert [name for name in COMMANDS if not re.search(f"`{name}[` ]", readme)] == []
