"""Tests that compare reports on small synthetic fleets with hand-computed results."""

import math
from datetime import date

import pytest

from fleetposture.plans import diagnostics
from fleetposture.reports import (
    audits,
    compliance,
    data_quality,
    history,
    ownership,
    signals,
    software,
)
from tests.fleets import (
    OFF,
    ON,
    UNKNOWN_STATE,
    at,
    current,
    device,
    make_user,
    write_tables,
)

ENCRYPTED, PLAIN = ("1", "100"), ("0", "0")


def collect_sorted_rows(df) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first and with timestamps in UTC."""
    return [
        tuple(row.values()) for row in df.orderBy(*df.columns).toArrow().to_pylist()
    ]


@pytest.fixture(scope="module")
def team(tmp_path_factory) -> str:
    """Write a fleet where device 1 passes all controls, 2 lacks a BitLocker report, 3 fails all and 4 has no software."""
    return write_tables(
        tmp_path_factory.mktemp("team"),
        directory_users=[
            make_user("ann", department0="Ops"),
            make_user("bo", department0="Ops"),
            make_user("cy", department0="NULL"),
            make_user("di"),
            make_user("eve"),
            make_user("ann2", user_principal_name0="ANN@example.com"),
        ],
        personnel_replies=list(map(current, ("ann", "bo", "cy", "di", "eve"))),
        devices=[
            device(1, "ann"),
            device(2, "bo", operating_system_name_and0="Linux"),
            device(3, "cy"),
            device(4, "di"),
        ],
        installed_software=[
            (1, "AVG"),
            (1, "KeePass"),
            (2, "AVG"),
            (2, "KeePass"),
            (3, "Editor"),
        ],
        windows_update=[(1, "4"), (2, "4"), (3, "2")],
        bitlocker=[(1, *ENCRYPTED), (3, "1", "99", "D:")],
        screensaver=[(1, "1", "1"), (2, "yes", "t"), (3, "1", "0", "5")],
        device_services=[
            (1, "MpsSvc", None, None, "Running"),
            (3, "MpsSvc", None, None, None),
        ],
    )


def test_rollup_counts_unknown_as_neither_pass_nor_fail(spark, team):
    assert collect_sorted_rows(compliance.fleet_compliance_rollup(spark, team)) == [
        ("all", None, None, 3, 2, 2, 2, 1, 2, 1, 1, 1 / 3),
        ("department", "Ops", None, 2, 2, 2, 2, 1, 2, 1, 0, 0.5),
        ("department", "Unknown", None, 1, 0, 0, 0, 0, 0, 0, 1, 0.0),
        ("platform", "Ops", "LINUX", 1, 1, 1, 1, 0, 1, 0, 0, 0.0),
        ("platform", "Ops", "WINDOWS", 1, 1, 1, 1, 1, 1, 1, 0, 1.0),
        ("platform", "Unknown", "WINDOWS", 1, 0, 0, 0, 0, 0, 0, 1, 0.0),
    ]


def test_employee_compliance_assigns_each_verdict(spark, team):
    assert collect_sorted_rows(compliance.employee_compliance(spark, team)) == [
        ("ann@example.com", 2, 1, 0, 0, "passing"),
        ("bo@example.com", 1, 1, 0, 0, "incomplete"),
        ("cy@example.com", 1, 1, 0, 1, "failing"),
        ("di@example.com", 1, 0, 1, 0, "incomplete"),
        ("eve@example.com", 1, 0, 0, 0, "no_device"),
    ]


def test_worklist_has_one_item_per_false_flag(spark, team):
    cy = ("email:cy@example.com", "NW3")
    assert collect_sorted_rows(compliance.remediation_worklist(spark, team)) == [
        ("S2", "firewall", "email:bo@example.com", "NW2", "Service not found", 1),
        ("S3", "antivirus", *cy, None, 6),
        ("S3", "auto_update", *cy, "Notify before download", 6),
        ("S3", "encryption", *cy, "D:", 6),
        ("S3", "firewall", *cy, "", 6),
        ("S3", "password_manager", *cy, None, 6),
        ("S3", "screen_lock", *cy, "ScreenLock delay is 5 minutes", 6),
    ]


def test_drift_baseline_uses_exclusive_load_time_cutoff(spark, tables):
    loaded_at_cutoff = {"__loaded_at": at(days=59)}
    data_dir = tables(
        devices=[device(1), {**device(2), **loaded_at_cutoff}],
        windows_update=[
            (1, "4"),
            {"resource_id": 1, "auoptions0": "1", **loaded_at_cutoff},
        ],
        installed_software=[
            {"resource_id": key, "product_name_0": "AVG", **loaded_at_cutoff}
            for key in (1, 2)
        ],
        bitlocker=[{"resource_id": 1, **loaded_at_cutoff}],
    )
    assert collect_sorted_rows(compliance.compliance_drift(spark, data_dir)) == [
        (1, 1, "antivirus", False, True, "fixed"),
        (1, 1, "auto_update", True, False, "regressed"),
        (1, 1, "encryption", None, False, "first_report"),
    ]


def test_daily_trend_forward_fills_states_and_breaks_ties_by_last_row(spark, tables):
    scans = [
        (1, PLAIN, 0),
        (1, ENCRYPTED, 0),
        (2, PLAIN, 1),
        (1, ("1", "100.0"), 4.99),
        (2, ENCRYPTED, 0.99),
    ]
    data_dir = tables(
        bitlocker=[(key, *state, None, at(days=day)) for key, state, day in scans]
        + [(3, *ENCRYPTED)]
    )
    assert collect_sorted_rows(history.daily_encryption_trend(spark, data_dir)) == [
        (date(2025, 1, 1), 2, 2, 1.0),
        (date(2025, 1, 2), 2, 1, 0.5),
        (date(2025, 1, 5), 2, 0, 0.0),
    ]


def test_setting_history_keeps_zero_length_intervals_and_orders_late_arriving_rows(
    spark, tables
):
    scans = [
        (1, " 4", at()),
        (1, "2", at(days=2)),
        (1, "4.0", at(days=2)),
        (1, None, at(days=3)),
        (1, "4", at(days=1)),
    ]
    duplicate = {
        "row_seq": 2,
        "resource_id": 1,
        "auoptions0": "2",
        "scanned_at": at(days=2),
    }
    assert collect_sorted_rows(
        history.update_setting_history(
            spark, tables(windows_update=[*scans, duplicate, (1, "1", None)])
        )
    ) == [
        (1, 1, "4", at(), at(days=2), 2),
        (1, 2, "2", at(days=2), at(days=2), 1),
        (1, 3, "Unknown", at(days=2), None, 2),
    ]


def test_encryption_lapses_and_median_time_to_fix_with_even_count(spark, tables):
    hours_to_fix = {1: 0, 2: 2, 3: 5, 4: 13}
    scans = [(key, *PLAIN, "", at()) for key in hours_to_fix]
    scans += [
        (key, *ENCRYPTED, "C:", at(hours=hours)) for key, hours in hours_to_fix.items()
    ]
    data_dir = tables(
        bitlocker=[
            *scans,
            (1, *PLAIN, "D:", at(days=31)),
            (1, None, None, "D:", at(days=40)),
        ]
    )
    assert collect_sorted_rows(history.encryption_lapses(spark, data_dir))[:3] == [
        (1, "C:", at(), at(), 1),
        (1, "D:", at(days=31), None, 2),
        (2, "C:", at(), at(hours=2), 1),
    ]
    assert collect_sorted_rows(history.encryption_time_to_fix(spark, data_dir)) == [
        (date(2025, 1, 1), 4, 4, 5.0, 3.5),
        (date(2025, 2, 1), 1, 0, None, None),
    ]


def test_coverage_counts_duplicates_orphans_and_missing_inventory(spark, tables):
    scans = [
        (1, "4"),
        (9, "4"),
        {"row_seq": 2, "resource_id": 9, "auoptions0": "4"},
        (None, "4"),
    ]
    data_dir = tables(
        devices=[device(1), device(1), device(2), device(None)], windows_update=scans
    )
    *other_rows, update_row = collect_sorted_rows(
        data_quality.inventory_coverage(spark, data_dir)
    )
    assert update_row == ("windows_update", 4, 1, 1, 2, 1, 1)
    assert [row[1:] for row in other_rows] == [(0, 0, 0, 0, 0, 2)] * 7


def test_device_is_stale_only_after_more_than_thirty_days(spark, tables):
    cutoff = at(days=60)
    before_cutoff = at(days=60, microseconds=-1)
    data_dir = tables(
        devices=[device(1), device(2), device(3), device(None)],
        windows_update=[
            (1, "4", cutoff),
            (2, "4", before_cutoff),
            (3, "4", None),
            (None, "4", cutoff),
        ],
        network_adapter=[(1, None, None, at()), (2, None, None, at())],
    )
    assert collect_sorted_rows(data_quality.stale_devices(spark, data_dir)) == [
        (2, 2, before_cutoff, 30, 2),
        (3, 3, None, None, 1),
        (4, None, None, None, 0),
    ]


def test_last_row_is_late_override_only_if_scan_time_is_older_or_null(spark, tables):
    scan_days = {1: (2, 2, 1), 2: (2, 2), 3: (2, None), 4: (None, None)}
    scans = [
        (key, "4", day and at(days=day)) for key in scan_days for day in scan_days[key]
    ]
    assert collect_sorted_rows(
        data_quality.late_row_overrides(spark, tables(windows_update=scans))
    ) == [
        ("windows_update", 1, 3, at(days=1), 2, at(days=2)),
        ("windows_update", 3, 7, None, 6, at(days=2)),
    ]


def test_profile_distinguishes_nulls_null_tokens_and_padding(spark, tables):
    data_dir = tables(
        windows_update=[
            (1, text) for text in (None, "NULL", "nUll", "", "4 ", "4 ", "🔒" * 5)
        ]
    )
    profile = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            data_quality.source_column_profile(spark, data_dir)
        )
    }
    assert profile["windows_update", "auoptions0"] == (7, 1, 1, 1, 2, 5, 5)
    assert profile["devices", "name0"] == (0, 0, 0, 0, 0, 0, None)


def test_evidence_audits_use_latest_state_per_product(spark, tables):
    products = [
        (1, None, ON),
        (1, "", OFF),
        (1, "B", OFF),
        (2, "A", OFF),
        (2, "B", UNKNOWN_STATE),
        (3, "A", ON),
    ]
    data_dir = tables(
        devices=[device(1, sense_id=" "), device(2), device(3), device(None)],
        antivirus_product=products,
        firewall_product=products,
        installed_software=[(1, "AVG")],
        device_services=[
            (3, "MpsSvc", None, None, "running"),
            (3, "MpsSvc", None, None, "Stopped"),
        ],
    )
    assert collect_sorted_rows(audits.antivirus_evidence_audit(spark, data_dir)) == [
        (1, 1, 2, True, False)
    ]
    assert collect_sorted_rows(audits.firewall_evidence_audit(spark, data_dir)) == [
        (False, "DISABLED", 1, 0.25),
        (False, "NONE", 1, 0.25),
        (False, "UNKNOWN", 1, 0.25),
        (True, "ENABLED", 1, 0.25),
    ]
    assert collect_sorted_rows(audits.outdated_firewall_signals(spark, data_dir)) == [
        (3, "running", "Stopped", False)
    ]


def test_encryption_status_uses_last_row_when_drives_differ(spark, tables):
    data_dir = tables(
        bitlocker=[
            (1, *PLAIN, None),
            (1, *ENCRYPTED, "D:"),
            (2, *PLAIN, "C:"),
            (2, *ENCRYPTED, "C:"),
        ]
    )
    assert collect_sorted_rows(audits.encryption_evidence_audit(spark, data_dir)) == [
        (1, True, "D:", False, 1, 1)
    ]


def test_detects_software_changes_between_last_two_scans(spark, tables):
    scans = {
        2: ["Editor 2", "Editor 10", "Norton 1", "Same 1"],
        1: ["Editor 2", "AVG ", "Same 1"],
        0: ["KeePass 1"],
    }
    rows = [
        (1, *app.split(" "), None, None, at(days=day))
        for day, apps in scans.items()
        for app in apps
    ]
    data_dir = tables(
        installed_software=[*rows, (2, "AVG", "1", None, None, at()), (1, "Undated")]
    )
    assert collect_sorted_rows(software.software_changes(spark, data_dir)) == [
        (1, "AVG", "removed", ["Unknown"], [], at(days=2)),
        (1, "Editor", "version_changed", ["2"], ["10", "2"], at(days=2)),
        (1, "Norton", "added", [], ["1"], at(days=2)),
    ]
    assert collect_sorted_rows(audits.removed_security_software(spark, data_dir)) == [
        (1, "antivirus", "AVG", at(days=1), at(days=2), True),
        (1, "password_manager", "KeePass", at(), at(days=2), False),
    ]


def test_software_prevalence_outdated_versions_and_rarity_scores(spark, tables):
    versions = [
        (1, "9.2"),
        (1, "9.2"),
        (2, "9.2"),
        (2, " 09.10"),
        (3, "9.12"),
        (4, "9.12"),
        (4, "9.12.0"),
        (4, "10b"),
    ]
    editor_rows = [(key, "Editor", version) for key, version in versions]
    data_dir = tables(installed_software=[*editor_rows, (1, "b"), (1, "Z"), (5, "")])
    assert collect_sorted_rows(software.software_prevalence(spark, data_dir)) == [
        ("Editor", 4, 5, "9.12", 2, 1.0),
        ("Z", 1, 1, "Unknown", 1, 0.25),
        ("b", 1, 1, "Unknown", 1, 0.25),
    ]
    assert collect_sorted_rows(software.outdated_software(spark, data_dir)) == [
        (1, "Editor", "9.2.0.0", "9.12.0.0", 2),
        (2, "Editor", "9.10.0.0", "9.12.0.0", 1),
    ]
    assert collect_sorted_rows(software.rare_software_scores(spark, data_dir))[:2] == [
        (1, 3, 2, pytest.approx(2 * math.log(4) / 3), "Z"),
        (2, 1, 0, 0.0, "Editor"),
    ]


def test_near_misses_exclude_names_matching_same_signature_list(spark, tables):
    names = ["Preset Editor", "Bitdefender", "KeePassXC", "AVG Gatekeeper"]
    data_dir = tables(
        installed_software=[*((1, name) for name in names * 2), (2, "Preset Editor")]
    )
    assert collect_sorted_rows(software.signature_near_misses(spark, data_dir)) == [
        ("AVG Gatekeeper", "keeper", "password_manager", 1),
        ("KeePassXC", "keepass", "password_manager", 1),
        ("Preset Editor", "eset", "antivirus", 2),
    ]


def test_finds_former_employee_devices_and_suggests_owners_for_typos(spark, tables):
    former_employees = [
        (f"{name}@example.com", 200, None, "FORMER_EMPLOYEE") for name in ("eve", "joe")
    ]
    data_dir = tables(
        directory_users=[
            make_user("eve"),
            make_user("joe"),
            make_user("joe", user_principal_name0="ann@example.com"),
        ],
        personnel_replies=[current("ann"), *former_employees],
        devices=[
            device(1, " EVE", is_virtual_machine0=True),
            device(2, "eve", obsolete0=1),
            device(3, "joe"),
            device(4, "Jo"),
            device(5, "jo", user_domain0="lab"),
            device(6, "oje"),
        ],
    )
    assert collect_sorted_rows(ownership.leaver_devices(spark, data_dir)) == [
        (1, 1, "NW1", "eve@example.com", "FORMER_EMPLOYEE")
    ]
    assert collect_sorted_rows(ownership.owner_suggestions(spark, data_dir)) == [
        (4, 2, "jo", "joe"),
        (4, 3, "jo", "joe"),
    ]


def test_device_exclusion_reasons_and_duplicate_external_id_repairs(spark, office):
    assert collect_sorted_rows(diagnostics.device_exclusion_reasons(spark, office)) == [
        (4, 4, "unmatched"),
        (5, 5, "no_active_user"),
        (10, 10, "name_prefix"),
        (11, 11, "virtual"),
        (12, 12, "user_spelling"),
        (13, 13, "no_active_user"),
    ]
    assert collect_sorted_rows(diagnostics.external_id_repairs(spark, office)) == [
        (1, 9, "DUP", "9"),
        (4, 8, "DUP", "8"),
    ]


def test_services_preserve_order_duplicates_and_unnamed_rows(spark, tables):
    spooler = (1, "Spooler", "Prints", "Auto", " Running")
    services = [spooler, (1, "NULL"), spooler, (None, "Spooler")]
    data_dir = tables(
        devices=[device(1), device(None), device(1)], device_services=services
    )
    entry = {
        "description": "Prints",
        "name": "Spooler",
        "startType": "Auto",
        "status": " Running",
    }
    expected = [entry, dict.fromkeys(entry, ""), entry]
    assert collect_sorted_rows(signals.windows_services(spark, data_dir)) == [
        (1, 1, expected, 3),
        (2, None, [], 0),
        (3, 1, expected, 3),
    ]
