"""Tests that merged records preserve the source rows exactly, regardless of the row count per device."""

import math

import pytest

from fleetposture.plans import stages
from fleetposture.plans.archive import to_archive_lines
from fleetposture.plans.assembly import (
    assemble_records,
    find_long_lists,
    count_inventory_rows,
)
from fleetposture.plans.merging import ROWS_PER_PART, merge_inventory
from fleetposture.plans.payload import parse_rendered_records
from fleetposture.plans.replay import replay_archive
from fleetposture.plans.sync import SyncPlan
from fleetposture.policy import DEFAULT_POLICY
from fleetposture.reports.inventory import report_lists
from fleetposture.sinks.datasets import read_dataset, write_dataset, write_json_lines
from fleetposture.sources import Warehouse
from fleetposture.sources.layout import INVENTORY_LABELS, SETTINGS_LABELS
from tests.comparison import assert_same_table
from tests.fleets import OFF, ON, current, device, read_rows, make_user

LIST_LABELS = [label for label in INVENTORY_LABELS if label not in SETTINGS_LABELS]


def read_rows_by_device(folder: str, label: str) -> dict[int, list[dict]]:
    by_device = {}
    for row in read_rows(folder, label):
        entry = {
            name: None if value in ("null", "NULL", "Null") else value
            for name, value in row.items()
        }
        del entry["__loaded_at"]
        by_device.setdefault(entry.pop("resource_id"), []).append(entry)
    by_device.pop(None, None)
    return by_device


@pytest.fixture(scope="module")
def plan(spark, awkward) -> SyncPlan:
    return SyncPlan.from_reply_log(spark, awkward)


def test_attaches_last_row_of_each_settings_table_to_pairs(spark, awkward, plan):
    records = stages.attach_single_row(spark, awkward).toArrow().to_pylist()
    assert len(records) == plan.stored_pairs.count()
    for label in SETTINGS_LABELS:
        rows = read_rows_by_device(awkward, label)
        assert all(
            record[label] == rows.get(record["resource_id"], [None])[-1]
            for record in records
        )


def test_attaches_all_rows_of_each_list_table_to_pairs(spark, awkward, plan):
    records = stages.attach_row_lists(spark, awkward).toArrow().to_pylist()
    assert len(records) == plan.stored_pairs.count()
    for label in LIST_LABELS:
        rows = read_rows_by_device(awkward, label)
        assert [record[label] for record in records] == [
            rows.get(record["resource_id"], []) for record in records
        ]


def test_report_lists_groups_rows_by_resource_id(spark, awkward):
    lists = {
        row["resource_id"]: row["antivirus_product"]
        for row in report_lists(spark, awkward).toArrow().to_pylist()
    }
    assert lists == read_rows_by_device(awkward, "antivirus_product")


def test_merged_records_round_trip_through_json(spark, plan, tmp_path):
    merged = plan.archive()
    write_dataset(merged, f"{tmp_path}/merged")
    assert_same_table(
        read_dataset(spark, f"{tmp_path}/merged").toArrow(), merged.toArrow()
    )


@pytest.mark.parametrize(
    "absent",
    [{}, {"device_services": None, "bitlocker": None}],
    ids=["all tables", "two absent"],
)
def test_single_assembly_produces_archive_and_records_regardless_of_part_count(
    spark, plan, tmp_path, absent
):
    plan = SyncPlan.from_reply_log(spark, plan.warehouse.with_tables(**absent))
    inventory = plan.warehouse.inventory()
    pairs = plan.stored_pairs
    assembly = assemble_records(
        plan,
        pairs,
        find_long_lists(plan, count_inventory_rows(inventory, pairs), rows_per_part=6),
    )
    write_json_lines(assembly.lines, f"{tmp_path}/merged", assembly.line_schema)
    lines = read_dataset(spark, f"{tmp_path}/merged").toArrow()
    assert {1, 2} <= set(lines["parts"].to_pylist())

    merged = merge_inventory(pairs, plan.record_key, inventory, rows_per_part=6)
    assert_same_table(
        lines,
        to_archive_lines(merged, plan.record_key, plan.warehouse.registry).toArrow(),
    )
    assert_same_table(
        parse_rendered_records(assembly.records).toArrow(),
        plan.records(pairs).toArrow(),
    )


def test_lists_split_into_parts_consistently_at_every_size(spark, tables):
    sizes = {1: 0, 2: ROWS_PER_PART, 3: 19_999, 4: 20_000, 5: 100_000}
    folder = tables(
        directory_users=[make_user("ann")],
        personnel_replies=[current("ann")],
        devices=[device(device_id, "ann") for device_id in sizes],
        installed_software=[
            (device_id, "Editor")
            for i in range(100_000)
            for device_id in sizes
            if i < sizes[device_id]
        ],
        antivirus_product=[
            (device_id, "Guard", state) for state in (ON, OFF) for device_id in sizes
        ],
        firewall_product=[
            (device_id, name, ON) for name in ("Wall", "Moat") for device_id in sizes
        ],
    )
    software = read_rows_by_device(folder, "installed_software")
    merged = stages.merged_records(spark, folder)
    lists = report_lists(spark, folder, "installed_software")
    for result, device_ids in ((merged, sizes), (lists, software)):
        actual = (
            result.select("resource_id", "part", "parts", "installed_software.row_seq")
            .toArrow()
            .to_pylist()
        )
        expected = []
        for device_id in device_ids:
            seqs, parts = [
                row["row_seq"] for row in software.get(device_id, [])
            ], math.ceil(sizes[device_id] / ROWS_PER_PART)
            slices = [
                seqs[n * ROWS_PER_PART : (n + 1) * ROWS_PER_PART] for n in range(parts)
            ] or [[]]
            expected += [
                (device_id, n, len(slices), part_seqs)
                for n, part_seqs in enumerate(slices, 1)
            ]
        assert sorted(tuple(line.values()) for line in actual) == sorted(expected)
    first_parts = merged.filter("part = 1").select(
        "firewall_product.display_name0", "antivirus_product.product_state0"
    )
    assert first_parts.collect() == [(["Wall", "Moat"], [ON, OFF])] * len(sizes)


@pytest.mark.parametrize("rows_per_part", [1, ROWS_PER_PART])
def test_missing_tables_stay_missing_on_replay(spark, office, tmp_path, rows_per_part):
    plan = SyncPlan.from_reply_log(
        spark,
        Warehouse(spark, office).with_tables(device_services=None, bitlocker=None),
    )
    inventory = plan.warehouse.inventory()
    merged = merge_inventory(
        plan.stored_pairs, plan.record_key, inventory, rows_per_part=rows_per_part
    )
    write_dataset(
        to_archive_lines(merged, plan.record_key, plan.warehouse.registry),
        f"{tmp_path}/merged",
    )
    records = replay_archive(
        spark, f"{tmp_path}/merged", f"{tmp_path}/payload", DEFAULT_POLICY
    )
    assert_same_table(records.toArrow(), plan.records(plan.stored_pairs).toArrow())
    assert {row.firewallEnabled for row in records.collect()} == {None}
