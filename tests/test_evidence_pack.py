from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetposture.errors import OutputExists
from fleetposture.plans.evidence_pack import control_evidence_trail, write_evidence_pack
from fleetposture.plans.sync import SyncPlan
from fleetposture.sources import Warehouse
from tests.fleets import OFF, START, at, current, device, read_rows, make_user


def test_each_control_cites_highest_precedence_source_row(spark, tables):
    folder = tables(
        directory_users=[make_user("ann")],
        personnel_replies=[current("ann")],
        devices=[
            device(1, "ann", sense_id="sensor"),
            device(2, "ann", sense_id="sensor", disable_windows_update_access="yes"),
            device(3, "ann", sense_id=" "),
            device(4, "ann"),
        ],
        installed_software=[
            (1, "Preset"),
            (1, "Norton Keeper"),
            (1, "AVG"),
            (2, "Editor"),
            (3, "Editor"),
        ],
        antivirus_product=[
            (2, "Guard", OFF),
            (3, None, OFF, at(days=3)),
            (3, "Guard", OFF),
        ],
        windows_update=[(1, "1"), (1, "4"), (2, "4")],
        bitlocker=[(1, "1", "100"), (1, "0", "0")],
        device_services=[
            (1, "Spooler"),
            (1, "MpsSvc", None, None, "Running"),
            (1, "MpsSvc", None, None, "Stopped"),
        ],
    )
    warehouse = Warehouse(spark, folder).with_tables(screensaver=None)
    trail = {
        row[:2]: row[3:] for row in control_evidence_trail(spark, warehouse).collect()
    }
    assert len(trail) == 3 * 6
    assert {key: evidence[:3] for key, evidence in trail.items() if evidence[1]} == {
        ("S1", "antivirus"): (True, "installed_software", 2),
        ("S1", "password_manager"): (True, "installed_software", 2),
        ("S1", "auto_update"): (True, "windows_update", 2),
        ("S1", "encryption"): (False, "bitlocker", 2),
        ("S1", "firewall"): (True, "device_services", 2),
        ("S2", "antivirus"): (True, "devices", 2),
        ("S2", "auto_update"): (False, "devices", 2),
        ("S3", "antivirus"): (True, "antivirus_product", 2),
    }
    assert [timestamp.astimezone() for timestamp in trail["S3", "antivirus"][3:]] == [
        at(days=3),
        START,
    ]
    assert (trail["S3", "firewall"], trail["S1", "screen_lock"]) == (
        (False, *[None] * 4),
        (None,) * 5,
    )


def test_evidence_pack_contains_each_cited_source_row_once_unmodified(
    spark, awkward, tmp_path
):
    plan = SyncPlan.from_reply_log(spark, awkward)
    folder = f"{tmp_path}/pack"
    cited = set(
        write_evidence_pack(plan, folder)
        .select("source_table", "source_seq")
        .dropna()
        .collect()
    )
    exported_tables = {
        path.stem: pq.read_table(path).sort_by("row_seq")
        for path in Path(folder, "rows").iterdir()
    }
    assert (
        exported_tables.keys() == {label for label, _ in cited}
        and len(exported_tables) == 7
    )
    for label, table in exported_tables.items():
        expected = {
            row["row_seq"]: row
            for row in read_rows(awkward, label)
            if (label, row["row_seq"]) in cited
        }
        assert table.cast(
            pq.read_schema(f"{awkward}/{label}.parquet")
        ).to_pylist() == list(expected.values())
    with pytest.raises(OutputExists):
        write_evidence_pack(plan, folder)
