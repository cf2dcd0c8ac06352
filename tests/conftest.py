import itertools
import os
from pathlib import Path

import pytest

from farelens.session import session_builder
from farelens.sources.tables import read_table
from tests import brute_force, harness, made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run a lot of code on few rows, so full JIT compilation is not worth its cost.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # A zone with daylight saving time exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    builder = session_builder("farelens-tests").master("local[*]").config(map=settings)
    with builder.getOrCreate() as session:
        session.sparkContext.setLogLevel("ERROR")
        if session.sparkContext.getCheckpointDir() is None:
            session.sparkContext.setCheckpointDir(
                str(tmp_path_factory.mktemp("checkpoints"))
            )
        yield session


@pytest.fixture(scope="session")
def sample_warehouse():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample warehouse sf0.01."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_tables():
    return made_up.generate_tables()


@pytest.fixture(scope="session")
def odd_warehouse(tmp_path_factory, odd_tables):
    return made_up.write_warehouse(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture(scope="session")
def empty_warehouse(tmp_path_factory, odd_tables):
    """Return a warehouse with stored models but no trips, messages, predictions or runs."""
    models = {name: odd_tables[name] for name in ("linear_models", "tree_nodes")}
    return made_up.write_warehouse(tmp_path_factory.mktemp("empty"), models)


@pytest.fixture
def many_chunks(spark):
    with harness.small_chunks(spark):
        yield


@pytest.fixture(scope="session")
def valid_trips(odd_tables):
    """Return the valid trips in ``odd_warehouse``, computed independently of the library."""
    return brute_force.valid(odd_tables["trips"])


@pytest.fixture(scope="session")
def train(valid_trips):
    return valid_trips.query("bucket < 8000")


@pytest.fixture(scope="session")
def held_out(valid_trips):
    return valid_trips.query("bucket >= 8000")


@pytest.fixture
def table(spark, tmp_path_factory):
    """Return a factory that writes rows to a warehouse table and reads it back."""

    def create_table(name, rows):
        warehouse_dir = tmp_path_factory.mktemp(name)
        made_up.write_table(warehouse_dir / f"{name}.parquet", name, rows)
        return read_table(spark, str(warehouse_dir), name)

    return create_table


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that patches a function to raise instead of running on its n-th call."""

    def inject_failure(target, name, on_call=1):
        original = getattr(target, name)
        call_counter = itertools.count(1)

        def fail_once(*args, **kwargs):
            if next(call_counter) == on_call:
                raise RuntimeError("killed")
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, fail_once)

    return inject_failure
