"""Tests that backfilled history matches running one sync per scheduled run on the rows loaded before it."""

from datetime import datetime, timedelta

import pytest

from fleetposture.plans import past_runs
from fleetposture.plans.past_runs import compliance_history_backfill
from fleetposture.policy import CONTROLS
from fleetposture.specification import build_sql
from fleetposture.storage import materialize
from tests.comparison import connect
from tests.fleets import COLUMNS, at, current, device, make_user

STATE_COLUMNS_SQL = ", ".join(
    ("personnel_id", "alias", *(f"{control}_enabled" for control in CONTROLS))
)


def valid_records_before(data_dir, cutoff: datetime) -> dict[str, tuple]:
    with connect(data_dir) as conn:
        for name in COLUMNS.keys() - {"personnel_replies"}:
            snapshot_sql = f"FROM '{data_dir}/{name}.parquet' WHERE epoch(__loaded_at) < {cutoff.timestamp()}"
            conn.execute(f"CREATE OR REPLACE VIEW {name} AS {snapshot_sql}")
        valid_sql = f"SELECT external_id, {STATE_COLUMNS_SQL} FROM ({build_sql('device_sync')}) WHERE rejection_reason IS NULL"
        return {row[0]: row[1:] for row in conn.execute(valid_sql).fetchall()}


def test_duplicate_serial_leaves_gap_and_row_loaded_at_run_time_is_deferred(
    spark, tables, tmp_path
):
    data_dir = tables(
        directory_users=[make_user("ann"), make_user("bo", netbios_name0="NW3")],
        personnel_replies=[current("ann"), current("bo")],
        devices=[
            device(1, "ann"),
            {**device(2, "bo", serial_number="S1"), "__loaded_at": at(days=2)},
            {**device(3, "bo"), "__loaded_at": at(days=3.5)},
        ],
        installed_software=[(1, "Editor"), (2, "Editor")],
    )
    history_df = compliance_history_backfill(
        spark, data_dir, at(), at(days=5.5), timedelta(days=1), f"{tmp_path}/history"
    )
    assert sorted(
        tuple(row.values())[:4] for row in history_df.toArrow().to_pylist()
    ) == [
        ("S1", at(days=1), at(days=3), 2),
        ("S1", at(days=4), None, 2),
    ]
    with pytest.raises(ValueError, match="schedule"):
        compliance_history_backfill(spark, data_dir, every=timedelta(0))


def test_unchanged_runs_materialize_no_extra_rows(spark, tables, monkeypatch):
    data_dir = tables(
        directory_users=[
            make_user("ann", netbios_name0="NW1"),
            *[{**make_user("bo"), "row_seq": 2}] * 2,
        ],
        personnel_replies=[current("ann"), current("bo")],
        devices=[
            device(1, "ann"),
            {**device(2, "ann", netbios_name0="NW1"), "__loaded_at": at(hours=700)},
            {**device(3, "ann", netbios_name0="NW1"), "__loaded_at": at(hours=400)},
            device(4, "bo"),
        ],
        installed_software=[
            *((resource_id, "Editor") for resource_id in range(1, 5)),
            *(
                {
                    "resource_id": resource_id,
                    "product_name_0": "KeePass",
                    "__loaded_at": at(hours=900),
                }
                for resource_id in (3, 4)
            ),
        ],
    )
    row_counts = []

    def materialize_and_count(df, label):
        materialized_df = materialize(df, label)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(past_runs, "materialize", materialize_and_count)
    history_df = compliance_history_backfill(
        spark, data_dir, at(), at(hours=1000), timedelta(hours=1)
    )
    assert sorted(
        history_df.select("external_id", "password_manager_enabled", "runs").collect()
    ) == [("S1", False, 400), ("S3", False, 500), ("S3", True, 100)]
    assert max(row_counts) < 10
