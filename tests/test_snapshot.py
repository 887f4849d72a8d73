"""Tests for snapshot error handling. All failures are simulated."""

import pytest
from pyspark.sql.functions import raise_error

from fleetposture import storage
from fleetposture.errors import FleetPostureError, OutputExists, SourceUnavailable
from fleetposture.plans.diagnostics import registry_load
from fleetposture.sources import Location, Warehouse
from fleetposture.sources.snapshot import Snapshot


def append_failing_row(df, message: str):
    """Return ``df`` with an extra row that raises ``message`` when evaluated."""
    error_cols = (
        raise_error(message).cast(dtype).alias(name) for name, dtype in df.dtypes
    )
    return df.union(df.sparkSession.range(1, numPartitions=1).select(*error_cols))


def make_scripted_source(*outcomes):
    """Build a source that returns or raises each outcome in turn, then keeps repeating the last one."""
    remaining = list(outcomes)

    def read_source():
        outcome = remaining.pop(0) if len(remaining) > 1 else remaining[0]
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    return read_source


def make_minimal_warehouse(spark, folder: str, **sources) -> Warehouse:
    warehouse = Warehouse(spark, folder)
    return warehouse.with_tables(
        **{entry.label: None for entry in warehouse.registry if not entry.required}
        | sources
    )


def test_snapshot_is_unusable_when_required_table_exhausts_retries(
    spark, office, tmp_path
):
    warehouse = make_minimal_warehouse(
        spark, office, devices=make_scripted_source(ConnectionError("refused"))
    )
    folder = f"{tmp_path}/snapshot"
    with pytest.raises(SourceUnavailable, match="devices failed 2 times: refused"):
        Snapshot.take(warehouse, folder, waits=[0])
    with pytest.raises(SourceUnavailable, match="not a finished snapshot"):
        Snapshot.open(spark, folder)
    with pytest.raises(OutputExists):
        Snapshot.take(warehouse, folder)
    with pytest.raises(SourceUnavailable, match="location for windows_update"):
        Snapshot.take(warehouse.with_tables(windows_update=None), f"{tmp_path}/other")


def test_optional_view_failing_mid_read_is_marked_absent(spark, office, caplog):
    warehouse = Warehouse(spark, office)
    append_failing_row(
        warehouse.raw("antivirus_product"), "revoked"
    ).createOrReplaceTempView("failing")
    warehouse = warehouse.with_tables(antivirus_product=Location("failing"))
    assert (
        registry_load(spark, warehouse)
        .filter("label = 'antivirus_product'")
        .first()
        .state
        == "absent"
    )
    assert (
        "antivirus_product cannot be read to its end" in caplog.text
        and "revoked" in caplog.text
    )


@pytest.mark.parametrize(
    "fault",
    ["No space left on device", "java.lang.OutOfMemoryError", "[SPARK_JOB_CANCELLED]"],
)
def test_job_level_failure_does_not_mark_table_absent(spark, office, tmp_path, fault):
    warehouse = make_minimal_warehouse(
        spark,
        office,
        bitlocker=append_failing_row(Warehouse(spark, office).raw("bitlocker"), fault),
    )
    for action in (
        warehouse.find_lost_tables,
        lambda: Snapshot.take(warehouse, f"{tmp_path}/snapshot", pause=pytest.fail),
    ):
        with pytest.raises(Exception, match=fault.strip("[]")):
            action()
    assert warehouse.lost_tables == set()


def test_unwritable_scratch_storage_does_not_mark_valid_chunks_absent(
    spark, office, tmp_path, monkeypatch
):
    (tmp_path / "chunk.csv").write_text("7,1\n")
    chunks = Location(
        f"{tmp_path}/chunk.csv", "csv", column_names=["resource_id", "protectionstatus"]
    )
    assert (
        make_minimal_warehouse(spark, office, bitlocker=chunks)
        .inventory()["bitlocker"]
        .count()
        == 1
    )

    monkeypatch.setattr(
        storage, "_shared_root", lambda _: f"{tmp_path}/chunk.csv/no-folder"
    )
    warehouse = make_minimal_warehouse(spark, office, bitlocker=chunks)
    for action in (
        warehouse.inventory,
        lambda: Snapshot.take(warehouse, f"{tmp_path}/snapshot", waits=[]),
    ):
        with pytest.raises(FleetPostureError, match="even without its sources"):
            action()
    assert warehouse.lost_tables == set()
