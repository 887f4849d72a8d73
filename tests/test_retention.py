"""Tests that splitting inventory into retention tiers preserves all rows and leaves payloads unchanged."""

import pytest
from fleetposture.plans.retention import inventory_retention
from tests.fleets import at


def test_evidence_and_recent_rows_stay_in_live_tier(spark, tables):
    data_dir = tables(
        windows_update=[
            (1, "1"),
            {"resource_id": 1, "__loaded_at": at(days=9)},
            (1, "4"),
            (None, "4"),
        ],
        installed_software=[
            (1, "A", ""),
            (1, "A", "Unknown"),
            (1, "A", "2"),
            (1, "NULL"),
            *[{"row_seq": 5}] * 2,
        ],
        firewall_product=[(1, None), (1, ""), (1, "null"), (1, "Wall")],
        device_services=[(1, "a"), (1, "a"), (None, "a")],
    )
    actual = sorted(inventory_retention(spark, data_dir, cut_off=at(days=9)).collect())
    assert [(row.table_name, row.row_seq) for row in actual if row.tier == "live"] == [
        *(("device_services", seq) for seq in (1, 2)),
        *(("firewall_product", seq) for seq in (1, 3, 4)),
        *(("installed_software", seq) for seq in (1, 3)),
        *(("windows_update", seq) for seq in (2, 3)),
    ]
    assert len(actual) == 16
    assert [row for row in actual if row.copies > 1] == [
        ("installed_software", 5, None, "cold", 2)
    ]
