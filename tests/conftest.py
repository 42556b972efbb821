"""Shared fixtures for the Spark session and test tables."""

import json
import os
from pathlib import Path

import pytest

from dwellmap.cli import USAGE_ERROR, main
from dwellmap.session import build_session
from tests.support.hostile import generate_adversarial_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with daylight saving time, which must not affect any result."""
    session = build_session(
        "dwellmap tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    """Directory of sample tables with a few hundred subscribers."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    """Directory of sample tables with a few thousand subscribers, enough to evaluate a model."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    """Directory of small adversarial tables with ties, boundary values and malformed lines."""
    return write_tables(
        tmp_path_factory.mktemp("hostile"), generate_adversarial_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every table exists but is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["small_dir", "hostile_dir"])
def tables_dir(request):
    """Table directory, parametrized over the realistic and adversarial datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def job(spark, capsys):
    """Helper that runs a CLI job with keyword options and returns its counters or usage error."""

    def run_job(job_name, **options):
        argv = ["job", job_name]
        for option, value in options.items():
            values = value if isinstance(value, list) else [value]
            argv += [f"--{option.replace('_', '-')}", *map(str, values)]
        exit_code = main(argv)
        captured = capsys.readouterr()
        return captured.err if exit_code == USAGE_ERROR else json.loads(captured.out)

    return run_job
