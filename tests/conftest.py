"""Fixtures for the shared Spark session and the query test data sets."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.dense_data import write_dense_tables
from tests.hard_data import write_empty_tables, write_skewed_tables
from tests.support import LARGE_DATA_SETTINGS, DataSet, local_session, settings
from wardlake.operators.skew import MIN_HOT_ROWS_SETTING
from wardlake.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_sets(spark, data_root, tmp_path_factory) -> dict[str, DataSet]:
    """Return regular, skewed, dense and empty data sets, plus one with many nulls and duplicates if available."""
    skewed_dir, dense_dir, empty_dir = (
        tmp_path_factory.mktemp(name) for name in ("skewed", "dense", "empty")
    )
    write_skewed_tables(data_root / "sf0.001", skewed_dir)
    write_dense_tables(data_root / "sf0.001", dense_dir)
    write_empty_tables(data_root / "sf0.001", empty_dir)
    data_sets_by_name = {
        "regular": DataSet(spark, data_root / "sf0.01"),
        "skewed": DataSet(spark, skewed_dir, LARGE_DATA_SETTINGS),
        "dense": DataSet(spark, dense_dir),
        "empty": DataSet(spark, empty_dir),
    }
    if (data_root / "odd").is_dir():
        data_sets_by_name["odd"] = DataSet(spark, data_root / "odd")
    return data_sets_by_name


@pytest.fixture
def on_all_data(data_sets) -> Callable:
    """Return a function that runs a check on all data sets concurrently, since small jobs leave most cores idle."""

    def run_check(check: Callable[[DataSet], None]) -> None:
        with ThreadPoolExecutor(len(data_sets)) as pool:
            futures = {
                name: pool.submit(check, data_set)
                for name, data_set in data_sets.items()
            }
        for name, future in futures.items():
            if error := future.exception():
                error.add_note(f"on the {name} data set")
                raise error

    return run_check


@pytest.fixture(params=["plain", "split"])
def both_ways(request, spark):
    """Run a test with default settings, then again with any key of more than three rows treated as a hot key."""
    with settings(
        spark,
        (
            {**LARGE_DATA_SETTINGS, MIN_HOT_ROWS_SETTING: 3}
            if request.param == "split"
            else {}
        ),
    ):
        yield
