"""Tests for reconciling roster lines against directory users and devices."""

import pytest

from fleetposture.reports.ownership import roster_reconciliation
from fleetposture.sources.csv_files import roster_scan
from tests.fleets import device, read_rows, make_user


def first_non_empty_value(row: dict, *columns: str) -> str:
    return next(
        (
            row[name]
            for name in columns
            if row[name] not in (None, "", "null", "NULL", "Null")
        ),
        "",
    )


def account(row: dict, domain: str) -> tuple[str, str]:
    return (
        first_non_empty_value(row, "user_name0").strip().lower(),
        first_non_empty_value(row, domain).strip().lower(),
    )


def test_roster_reconciliation_assigns_each_verdict(spark, tables):
    lines = [
        "NW1,Ann@example.com",
        "NW2,ann@example.com",
        "NW9,ann@example.com",
        "NW1,zed@example.com",
        "NW1,ann",
    ]
    data_dir = tables(
        directory_users=[make_user("ann")],
        devices=[device(1, "bo"), device(1, " ANN "), device(2, "bo")],
        csv_files=[
            ("roster", None, "\n".join(["Netbios_Name0,User_Principal_Name0", *lines]))
        ],
    )
    verdicts = [
        row.verdict
        for row in roster_reconciliation(spark, data_dir).orderBy("line_no").collect()
    ]
    assert verdicts == [
        "confirmed",
        "other_user",
        "unknown_machine",
        "unknown_person",
        "no_email",
    ]


@pytest.mark.parametrize("fleet", ["sample", "awkward", "empty"])
def test_roster_reconciliation_matches_reference(spark, request, sample_data, fleet):
    data_dir = (
        sample_data / "sf0.01" if fleet == "sample" else request.getfixturevalue(fleet)
    )
    logons = {
        first_non_empty_value(row, "netbios_name0", "name0"): account(
            row, "user_domain0"
        )
        for row in read_rows(data_dir, "devices")
    }
    accounts = {}
    for row in read_rows(data_dir, "directory_users"):
        email = first_non_empty_value(
            row, "user_princiipal_name0", "user_principal_name0"
        ).lower()
        accounts.setdefault(email, set()).add(account(row, "windows_nt_domain0"))

    def get_expected_verdict(email: str, machine: str | None) -> str:
        if "@" not in email:
            return "no_email"
        if email not in accounts:
            return "unknown_person"
        if machine not in logons:
            return "unknown_machine"
        return (
            "confirmed"
            if logons[machine][0] and logons[machine] in accounts[email]
            else "other_user"
        )

    lines = roster_scan(spark, data_dir).collect()
    expected = [
        (*line[:2], get_expected_verdict((line.email or "").lower(), line.machine_name))
        for line in lines
    ]
    actual = (
        roster_reconciliation(spark, data_dir)
        .select("file_seq", "line_no", "verdict")
        .collect()
    )
    assert sorted(actual) == sorted(expected)
