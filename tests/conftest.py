import os
from pathlib import Path

import pytest

from courtside.session import build_session
from courtside.sources.warehouse import Warehouse
from tests import awkward
from tests.rows import append_input_file

pytest.register_assert_rewrite("tests.brute_force", "tests.compare")

LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with one far from UTC.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable partition coalescing and automatic broadcast joins so small inputs exercise large-data plans."""
    configure(LARGE_DATA_CONF)


@pytest.fixture
def warehouse(spark):
    new_warehouse = Warehouse.fresh(spark)
    new_warehouse.create_raw_tables()
    return new_warehouse


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Map dataset names to directories: three sample scale factors, the ``odd`` variant, edge cases and empty tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    sample_dir = Path(os.environ["TEST_DATA_DIR"])
    generated_dir = tmp_path_factory.mktemp("data")
    for name, rows in awkward.TABLES.items():
        append_input_file(generated_dir / "empty", name, [])
        for start in range(3):
            append_input_file(generated_dir / "awkward", name, rows[start::3])
    return {
        "small": str(sample_dir / "sf0.001"),
        "medium": str(sample_dir / "sf0.01"),
        "large": str(sample_dir / "sf0.1"),
        "odd": str(sample_dir / "odd"),
        "awkward": str(generated_dir / "awkward"),
        "empty": str(generated_dir / "empty"),
    }
