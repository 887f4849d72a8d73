"""Tests for the six posture signals and the list outputs, with test devices covering each case."""

from fleetposture.reports import signals
from fleetposture.sources import Warehouse
from tests.fleets import OFF, ON, device


def collect_by_id(df) -> dict:
    return {row.resource_id: tuple(row[2:]) for row in df.collect()}


def test_antivirus_names_are_ordered_by_software_then_sensor_then_registered_products(
    spark, tables
):
    folder = tables(
        devices=[
            device(1, sense_id="s"),
            device(2),
            device(3, sense_id=" \t"),
            device(None),
        ],
        installed_software=[
            (1, "Sophos"),
            (1, "Editor"),
            (1, "AVG Free"),
            (1, "Sophos", "2"),
            (None, "AVG Free"),
        ],
        antivirus_product=[(1, "Guard", ON), (1, "AVG Free", ON), (2, None, OFF)],
    )
    assert collect_by_id(signals.antivirus_signal(spark, folder)) == {
        1: (True, ["Sophos", "AVG Free", "Microsoft Defender for Endpoint", "Guard"]),
        2: (True, []),
        3: (False, []),
        None: (False, []),
    }


def test_signatures_can_be_overridden(spark, tables):
    folder = tables(
        devices=[device(1)], installed_software=[(1, "KeePass 2"), (1, "My Vault")]
    )
    assert collect_by_id(signals.password_manager_signal(spark, folder, ["Vault"])) == {
        1: (True, ["My Vault"])
    }
    assert collect_by_id(signals.password_manager_signal(spark, folder, [])) == {
        1: (False, [])
    }


def test_blocking_policy_overrides_last_update_option(spark, tables):
    folder = tables(
        devices=[
            device(1, disable_windows_update_access="false"),
            device(2),
            device(3),
            device(4, do_not_connect_to_wu_locations=" T "),
        ],
        windows_update=[(1, "1"), (1, " 4 "), (2, "4"), (2, "3"), (4, "4")],
    )
    assert collect_by_id(signals.auto_update_signal(spark, folder)) == {
        1: (True, "Auto download and install"),
        2: (False, "Auto download, notify before install"),
        3: (False, "Unknown"),
        4: (False, "Windows Update disabled by policy"),
    }


def test_encryption_is_false_for_null_row_and_null_for_missing_row(spark, tables):
    folder = tables(
        devices=[device(resource_id) for resource_id in range(1, 5)],
        bitlocker=[(1, "1", "100"), (2, "1", "100.0", "D:"), (3, "1", "100"), (3,)],
    )
    assert collect_by_id(signals.encryption_signal(spark, folder)) == {
        1: (True, 100, "ENCRYPTED", "C:"),
        2: (False, None, "DECRYPTED", "D:"),
        3: (False, None, "DECRYPTED", "C:"),
        4: (None, None, None, None),
    }


def test_screen_lock_delay_is_reported_when_lock_is_disabled(spark, tables):
    folder = tables(
        devices=[device(resource_id) for resource_id in range(1, 5)],
        screensaver=[(1, "true", "false", "010"), (2, "1", "1", "x"), (3,)],
    )
    assert collect_by_id(signals.screen_lock_signal(spark, folder)) == {
        1: (False, "ScreenLock delay is 10 minutes", 10),
        2: (True, "Enabled", None),
        3: (False, "Disabled", None),
        4: (None, None, None),
    }


def test_firewall_uses_first_matching_service_and_is_null_when_table_is_absent(
    spark, tables
):
    folder = tables(
        devices=[device(resource_id) for resource_id in range(1, 5)],
        device_services=[
            (1, "MpsSvc", None, None, "Stopped"),
            (1, "Windows Firewall", None, None, "Running"),
            (2, "mpssvc", None, None, "RUNNING"),
            (3, "mpssvc"),
            (4, "Spooler", None, None, "Running"),
        ],
    )
    assert collect_by_id(signals.firewall_signal(spark, folder)) == {
        1: (False, "Stopped"),
        2: (True, "RUNNING"),
        3: (False, ""),
        4: (False, "Service not found"),
    }
    without_services = Warehouse(spark, folder).with_tables(device_services=None)
    assert set(
        collect_by_id(signals.firewall_signal(spark, without_services)).values()
    ) == {(None, None)}


def test_app_list_deduplicates_null_and_unknown_versions(spark, tables):
    folder = tables(
        installed_software=[
            (1, "B"),
            (1, "A", "1"),
            (1, "B", "Unknown"),
            (1, "", "2"),
            (1, "A", "2"),
        ]
    )
    apps_df = (
        signals.app_list(spark, folder)
        .orderBy("position")
        .select("position", "name", "version")
    )
    assert apps_df.collect() == [(1, "B", "Unknown"), (2, "A", "1"), (3, "A", "2")]
