import os
import threading
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from fleetposture.session import build_session
from tests import fleets
from tests.awkward_fleet import EdgeCaseFleet

SECONDS_BETWEEN_LOSSES = 1.5

# Spark aborts a stage after four failed attempts.
LOSSES_PER_JOB = 2


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local Spark session. The time zone is deliberately not UTC, since results must not depend on it."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the folder that contains the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def office(tmp_path_factory: pytest.TempPathFactory) -> str:
    return fleets.write_tables(
        tmp_path_factory.mktemp("office"), **fleets.make_small_office()
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return fleets.write_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseFleet(1).tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return fleets.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory: pytest.TempPathFactory):
    """Return a factory that writes the given rows as source tables, leaves the rest empty, and returns their folder."""
    return lambda **rows_by_table: fleets.write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    plans: list[str] = []

    def with_plan_capture(write_method):
        def wrapper(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
            return write_method(writer, *args, **kwargs)

        return wrapper

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    return plans


@pytest.fixture
def losses(spark):
    """Simulate repeated loss of shuffle output and cached blocks. Yield a live list of job ids active at each loss."""
    sc = spark.sparkContext
    scheduler = sc._jsc.sc().dagScheduler()
    block_manager = sc._jsc.sc().env().blockManager()
    stop_event = threading.Event()
    affected_job_ids = []

    def inject_faults() -> None:
        while not stop_event.wait(0.05):
            active_job_ids = sc.statusTracker().getActiveJobsIds()
            if active_job_ids and all(
                affected_job_ids.count(job_id) < LOSSES_PER_JOB
                for job_id in active_job_ids
            ):
                scheduler.workerRemoved(
                    "worker", block_manager.blockManagerId().host(), "made-up loss"
                )
                for rdd_id in sc._jsc.getPersistentRDDs():
                    block_manager.master().removeRdd(rdd_id, False)
                affected_job_ids.extend(active_job_ids)
                stop_event.wait(SECONDS_BETWEEN_LOSSES)

    fault_injector = threading.Thread(target=inject_faults)
    fault_injector.start()
    yield affected_job_ids
    stop_event.set()
    fault_injector.join()
