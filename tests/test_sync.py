"""End-to-end tests for the sync job."""

import re
import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from fleetposture import storage
from fleetposture.errors import (
    NothingToSync,
    OutputExists,
    SourceUnavailable,
    UnknownRun,
)
from fleetposture.plans import rehearsals
from fleetposture.plans.diagnostics import registry_load
from fleetposture.plans.gates import filter_valid
from fleetposture.plans.job import SyncOutputs, run_sync
from fleetposture.plans.payload import RECORD_FIELDS
from fleetposture.plans.register import (
    open_register,
    register_entries,
    with_change_type,
)
from fleetposture.plans.sync import SyncOptions, SyncPlan
from fleetposture.remote.service import ComplianceService
from fleetposture.remote.stand_ins import InterruptingReceiver, StoringReceiver
from fleetposture.sinks.datasets import read_dataset
from fleetposture.sources import Location, Warehouse
from fleetposture.sources.csv_files import roster_scan
from tests.comparison import assert_same_table, read_json_lines, read_sync_outputs
from tests.fleets import current, device, make_user


@pytest.fixture
def store(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("receiver")


@pytest.fixture
def service(store) -> ComplianceService:
    return ComplianceService(StoringReceiver(str(store)))


@pytest.fixture
def outputs(tmp_path) -> SyncOutputs:
    return SyncOutputs.under(str(tmp_path))


def read_delivered_ids(store: Path) -> list[str]:
    return sorted(entry["record"]["externalId"] for entry in read_json_lines(store))


def test_full_run_writes_three_outputs_and_delivers_valid_records(
    spark, office, outputs, service, store
):
    report = run_sync(SyncPlan.from_reply_log(spark, office), outputs, service)

    assert report.counts == {
        "users_read": 5,
        "users_active": 3,
        "devices_pulled": 9,
        "devices_dropped_prefix": 1,
        "devices_unmatched": 1,
        "records_assembled": 7,
        "missing_personnelId": 0,
        "empty_applist": 1,
        "missing_externalId": 1,
        "duplicate_externalId": 2,
        "records_valid": 3,
    }
    assert [
        (state.display_name, state.decoded) for state in report.antivirus_states
    ] == [("Guard", "DISABLED")]
    assert read_delivered_ids(store) == ["2", "S1", "S3"]
    assert (report.delivery.total, report.delivery.failed) == (3, 0)
    assert len(read_json_lines(outputs.merged)) == 7
    assert {
        record["alias"]: record["rejection_reason"]
        for record in read_json_lines(outputs.rejected)
    } == {
        "NW6": "empty_applist",
        "NW7": "missing_externalId",
        "NW8": "duplicate_externalId",
        "NW9": "duplicate_externalId",
    }

    payload = {record["alias"]: record for record in read_json_lines(outputs.payload)}
    assert len(payload) == 7
    assert list(payload["NW1"].items()) == [
        ("personnelId", "email:ann@example.com"),
        ("serialNumber", "S1"),
        ("alias", "NW1"),
        ("externalId", "S1"),
        ("model", None),
        ("macAddress", None),
        ("platformName", "WINDOWS"),
        ("platformVersion", "Unknown"),
        ("antivirusEnabled", True),
        ("antivirusExplanation", {"antivirusApps": ["AVG Free"]}),
        (
            "appList",
            [
                {"name": name, "version": "Unknown", "description": name}
                for name in ("AVG Free", "KeePass 2")
            ],
        ),
        ("browserExtensions", []),
        ("autoUpdateEnabled", True),
        ("autoUpdateExplanation", "Auto download and install"),
        ("firewallEnabled", False),
        ("firewallExplanation", "Service not found"),
        ("encryptionEnabled", None),
        ("encryptionExplanation", None),
        ("screenLockEnabled", None),
        ("screenLockExplanation", None),
        ("screenLockTime", None),
        ("passwordManagerEnabled", True),
        ("passwordManagerExplanation", {"passwordManagerApps": ["KeePass 2"]}),
        ("windowsServices", []),
    ]


def test_run_without_service_skips_personnel_filter_and_nulls_absent_tables(
    spark, office, outputs, caplog
):
    warehouse = Warehouse(spark, office).with_tables(device_services=None)
    report = run_sync(SyncPlan.unchecked(spark, warehouse), outputs)

    assert "personnel filter is skipped" in caplog.text
    assert re.findall(r"Table (\w+) has no rows", caplog.text) == [
        "firewall_product",
        "bitlocker",
        "screensaver",
        "network_adapter",
    ]
    assert report.delivery is None
    reasons = dict(report.records.select("alias", "rejection_reason").collect())
    assert (reasons["NW5"], reasons["NW1"], reasons["NW13"], len(reasons)) == (
        "missing_personnelId",
        None,
        None,
        9,
    )
    merged = read_json_lines(outputs.merged)[0]
    assert (merged["device_services"], merged["firewall_product"]) == (None, [])
    record = read_json_lines(outputs.payload)[0]
    assert (record["firewallEnabled"], record["windowsServices"]) == (None, [])


def test_small_run_writes_single_payload_file_regardless_of_shuffle_partitions(
    spark, awkward, outputs
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    run_sync(SyncPlan.from_reply_log(session, awkward), outputs)
    assert len(list(Path(outputs.payload).glob("part-*"))) == 1


def test_compressed_outputs_round_trip(spark, awkward, outputs):
    plan = SyncPlan.from_reply_log(spark, awkward)
    run_sync(plan, replace(outputs, compression="gzip"))
    for folder in (outputs.merged, outputs.payload, outputs.rejected):
        assert {file.suffix for file in Path(folder).glob("part-*")} == {".gz"}
    expected_df = plan.records(plan.stored_pairs).select(*RECORD_FIELDS)
    assert_same_table(
        read_dataset(spark, outputs.payload).toArrow(), expected_df.toArrow()
    )


def test_test_mode_tags_output_names_and_leaves_merged_records_unchanged(
    spark, office, tmp_path
):
    outputs = SyncOutputs.under(str(tmp_path), test_mode=True)
    run_sync(
        SyncPlan.from_reply_log(spark, office, test_mode=True, sandbox=True), outputs
    )

    assert all(
        re.fullmatch(r"devices_\d{8}_\d{6}_test_(\w+\.json|log)", path.name)
        for path in tmp_path.iterdir()
    )
    assert {
        (r["personnelId"], r["encryptionEnabled"], r["firewallEnabled"])
        for r in read_json_lines(outputs.payload)
    } == {("email:ann@sandbox.example.com", True, False)}
    assert {
        (r["user"]["user_principal_name0"], r["bitlocker"])
        for r in read_json_lines(outputs.merged)
    } == {("ann@example.com", None)}


@pytest.mark.parametrize(
    ("options", "reason"),
    [({"limit": 3}, None), ({"limit": 3, "full": True}, "duplicate_externalId")],
)
def test_limit_applies_before_personnel_check_and_validation(
    spark, office, options, reason
):
    pairs_df = SyncPlan.from_reply_log(spark, office, **options).gated_pairs
    assert pairs_df.filter("resource_id = 9").first().rejection_reason == reason


def test_interrupted_delivery_resumes_from_output_files(
    spark, office, outputs, service, store
):
    with pytest.raises(Exception, match=InterruptingReceiver.MESSAGE):
        run_sync(
            SyncPlan.from_reply_log(spark, office),
            outputs,
            rehearsals.with_midway_failure(service, records=3),
        )
    assert 0 < len(read_delivered_ids(store)) < 3
    assert (
        len(read_json_lines(outputs.merged))
        == len(read_json_lines(outputs.payload))
        == 7
    )

    plan_without_sources = SyncPlan(Warehouse(spark))
    with pytest.raises(OutputExists):
        run_sync(plan_without_sources, outputs, service)
    run_sync(plan_without_sources, outputs, service, resume=True)
    assert set(read_delivered_ids(store)) == {"2", "S1", "S3"}


def make_edge_case_plan(spark, office: str) -> SyncPlan:
    warehouse = Warehouse(spark, office).with_policy(antivirus_signatures=["editor"])
    return SyncPlan(warehouse, SyncOptions(limit=4, sandbox=True))


@pytest.fixture(scope="module")
def unbroken(spark, office, tmp_path_factory) -> SyncOutputs:
    outputs = SyncOutputs.under(str(tmp_path_factory.mktemp("unbroken")))
    run_sync(make_edge_case_plan(spark, office), outputs)
    return outputs


@pytest.mark.parametrize("unfinished", ["merged", "payload", "rejected"])
def test_interrupted_write_resumes_with_original_settings(
    spark, office, outputs, unbroken, service, store, monkeypatch, unfinished
):
    original_write_text = storage.write_text

    def interrupt_final_write(session, location, text):
        if location.startswith(getattr(outputs, unfinished)):
            raise KeyboardInterrupt
        original_write_text(session, location, text)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "write_text", interrupt_final_write)
        run_sync(make_edge_case_plan(spark, office), outputs, service)
    assert read_delivered_ids(store) == []
    assert not Path(getattr(outputs, unfinished)).exists()

    run_sync(
        SyncPlan(Warehouse(spark, office if unfinished == "merged" else None)),
        outputs,
        service,
        resume=True,
    )
    assert sorted(
        (entry["record"]["externalId"], entry["record"]["personnelId"])
        for entry in read_json_lines(store)
    ) == [
        ("2", "email:ann@sandbox.example.com"),
        ("S1", "email:ann@sandbox.example.com"),
        ("S3", "email:bo@sandbox.example.com"),
    ]
    assert [
        len(read_json_lines(path))
        for path in (outputs.merged, outputs.payload, outputs.rejected)
    ] == [8, 8, 5]
    assert read_sync_outputs(outputs) == read_sync_outputs(unbroken)


def test_resuming_unknown_run_raises(spark, office, outputs, service, tmp_path):
    with pytest.raises(UnknownRun):
        run_sync(SyncPlan.from_reply_log(spark, office), outputs, service, resume=True)
    assert list(tmp_path.iterdir()) == []


def make_corrupt_copy(folder: str, label: str, target: Path) -> dict[str, Location]:
    """Copy the table to ``target``, add a corrupt Parquet part file and return the location override."""
    shutil.copy(f"{folder}/{label}.parquet", target / "part-1.parquet")
    (target / "part-2.parquet").write_text("made-up rubbish")
    return {label: Location(str(target), "parquet")}


def test_table_failing_mid_read_is_absent_if_optional_and_raises_if_required(
    spark, office, outputs, tmp_path_factory
):
    corrupt_optional, corrupt_required = (
        Warehouse(
            spark,
            office,
            make_corrupt_copy(office, label, tmp_path_factory.mktemp("damaged")),
        )
        for label in ("antivirus_product", "windows_update")
    )
    assert (
        registry_load(spark, corrupt_optional)
        .filter("label = 'antivirus_product'")
        .first()
        .state
        == "absent"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        registry_load(spark, corrupt_required)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_sync(SyncPlan.from_reply_log(spark, corrupt_required), outputs)


@pytest.mark.parametrize(
    ("replies", "message"),
    [([], "No users remain"), ([current("ann")], "No records result")],
)
def test_run_without_users_or_records_raises_and_writes_nothing(
    spark, tables, outputs, tmp_path, replies, message
):
    folder = tables(
        directory_users=[make_user("ann")],
        personnel_replies=replies,
        devices=[device(1, "bo")],
    )
    with pytest.raises(NothingToSync, match=message):
        run_sync(SyncPlan.from_reply_log(spark, folder), outputs)
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    ("table", "source"), [("installed_software", "directory"), ("csv_files", "roster")]
)
def test_missing_required_source_raises(spark, office, outputs, table, source):
    warehouse = Warehouse(spark, office).with_tables(**{table: None})
    with pytest.raises(SourceUnavailable, match=table):
        run_sync(SyncPlan.from_reply_log(spark, warehouse, user_source=source), outputs)


def test_missing_table_raises_before_personnel_lookup(spark, office, outputs):
    lookup_calls = []
    plan = SyncPlan(
        Warehouse(spark, office).with_tables(windows_update=None),
        personnel=lookup_calls.append,
    )
    with pytest.raises(SourceUnavailable, match="windows_update"):
        run_sync(plan, outputs)
    assert lookup_calls == []


def test_invalid_options_are_rejected():
    with pytest.raises(ValueError):
        SyncOptions(limit=-1)
    with pytest.raises(ValueError):
        SyncOutputs("raw", "same", "same", "deliveries")


def test_roster_accepts_custom_table_and_includes_virtual_machines(
    spark, office, tmp_path
):
    (tmp_path / "roster.csv").write_text(
        "Netbios_Name0,,User_Principal_Name0\nNW11,note,Ann@example.com\n"
    )
    warehouse = Warehouse(spark, office, {"roster": Location(str(tmp_path), "csv")})
    (record,) = rehearsals.device_sync_roster_file(spark, warehouse).collect()
    assert (record.personnel_id, record.alias, record.rejection_reason) == (
        "email:Ann@example.com",
        "NW11",
        None,
    )


def test_register_upsert_is_idempotent(spark, office, tmp_path):
    plan = SyncPlan.from_reply_log(spark, office)
    entries_df = register_entries(plan.records(filter_valid(plan.gated_pairs)))
    register = open_register(spark, str(tmp_path))
    first_version = register.commit(entries_df)
    second_version = register.commit(entries_df)

    assert register.read().columns == [*RECORD_FIELDS, "digest"]
    assert (
        register.read(first_version).orderBy("externalId").collect()
        == register.read(second_version).orderBy("externalId").collect()
    )
    assert {
        row.change for row in with_change_type(register, first_version).collect()
    } == {"inserted"}
    assert {
        row.change for row in with_change_type(register, second_version).collect()
    } == {"unchanged"}
