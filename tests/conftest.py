"""Shared Spark session and data directory fixtures."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature
from itertools import chain
from pathlib import Path

import pytest

from quotewright import build_session
from quotewright.sources import store
from tests import odd_tables
from tests.builders import write_folder

_OUTCOME = pytest.StashKey[Future]()
_SESSIONS = {"spark", "at_scale"}
_SHARED = _SESSIONS | set(
    "data_dir small_dir empty_dir odd_rows odd_dir tmp_path_factory".split()
)


def _fixture_names(item) -> set[str]:
    return set(signature(item.function).parameters) - set(_parametrized_values(item))


def _parametrized_values(item) -> dict:
    """Return the test arguments supplied by ``parametrize`` rather than by fixtures."""
    declared = (mark.args[0] for mark in item.iter_markers("parametrize"))
    names = chain(
        *(
            [argnames] if isinstance(argnames, str) else argnames
            for argnames in declared
        )
    )
    return {name: item.callspec.params[name] for name in names}


def _can_run_concurrently(item) -> bool:
    fixture_names = _fixture_names(item) - {"tmp_path"}
    has_no_serial_marker = not any(
        map(item.get_closest_marker, ("alone", "hypothesis"))
    )
    return (
        has_no_serial_marker
        and fixture_names <= _SHARED
        and not fixture_names.isdisjoint(_SESSIONS)
    )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run a module's Spark tests concurrently and report each result separately.

    A single small query leaves most cores idle. A test runs serially if it is marked ``alone`` or
    ``hypothesis``, or if it uses any fixture other than ``tmp_path`` and the shared ones.
    """
    if not _can_run_concurrently(pyfuncitem):
        return None

    def resolve_fixture(name: str):
        if name == "tmp_path":
            return resolve_fixture("tmp_path_factory").mktemp("case")
        return pyfuncitem._request.getfixturevalue(name)

    if _OUTCOME not in pyfuncitem.stash:
        with ThreadPoolExecutor(5) as pool:
            for item in pyfuncitem.session.items:
                if item.module is pyfuncitem.module and _can_run_concurrently(item):
                    fixtures = {
                        name: resolve_fixture(name) for name in _fixture_names(item)
                    }
                    item.stash[_OUTCOME] = pool.submit(
                        item.function, **fixtures, **_parametrized_values(item)
                    )
    pyfuncitem.stash[_OUTCOME].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    # The tests run many short queries, so they are fastest with only the C1 JIT compiler.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={tmp_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # A non-UTC time zone with daylight saving exposes accidental shifts of ERP timestamps.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.ui.showConsoleProgress": "false",
            store.PARTITIONS_SETTING: "8",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def at_scale(spark):
    """Return a session that simulates large-scale execution on small tables.

    Automatic broadcast joins and AQE partition coalescing are disabled, and the store's partition
    size is set low enough that stored tables exceed it.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set(store.PARTITIONS_SETTING, "1")
    session.conf.set(store.PARTITION_BYTES_SETTING, "16000")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to a realistic ERP extract."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to a small, realistic ERP extract."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_rows():
    """Generate edge-case tables with ties, nulls, duplicates and cycles, as lists of rows."""
    return odd_tables.generate_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(odd_rows, tmp_path_factory):
    """Write the edge-case tables to a data directory and return its path."""
    return write_folder(tmp_path_factory.mktemp("odd"), odd_rows)
