import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetposture.cli import main
from fleetposture.remote.service import ComplianceService
from fleetposture.remote.stand_ins import AcceptingReceiver, StoringReceiver
from fleetposture.site_config import TOKEN_ENV_VAR, SiteConfig
from fleetposture.sources import Location
from tests.comparison import read_json_lines

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def config(tmp_path_factory, office):
    def write_config(text: str) -> str:
        path = tmp_path_factory.mktemp("config") / "site.toml"
        path.write_text(f"folder = {json.dumps(office)}\n{text}")
        return str(path)

    return write_config


def test_sync_applies_site_policy_and_can_be_replayed_with_different_policy(
    config, tmp_path, caplog
):
    sync_args = [
        "sync",
        "--reply-log",
        "--dry-run",
        "--output",
        str(tmp_path),
        "--output-raw",
        f"{tmp_path}/raw",
    ]
    sync_config = config('[policy]\ndevice_name_prefixes = ["xx"]')
    assert (
        main(["--config", sync_config, *sync_args, "--register", f"{tmp_path}/r"]) == 0
    )
    (payload,) = tmp_path.glob("*_payload.json")
    assert [
        (record["alias"], record["antivirusEnabled"])
        for record in read_json_lines(payload)
    ] == [("XX10", False)]
    assert "1 records would be sent" in caplog.text and "'inserted': 1" in caplog.text

    replay_config = config('[policy]\nantivirus_signatures = ["editor"]')
    assert (
        main(
            [
                "--config",
                replay_config,
                "replay",
                f"{tmp_path}/raw",
                "--output",
                f"{tmp_path}/again",
            ]
        )
        == 0
    )
    assert [
        record["antivirusEnabled"] for record in read_json_lines(tmp_path / "again")
    ] == [True]


def test_sync_progress_and_evidence_commands_work_from_snapshot(
    office, tmp_path, monkeypatch, capsys
):
    assert main(["--folder", office, "snapshot", f"{tmp_path}/pulled"]) == 0
    locations = {
        "personnel_replies": Location(f"{office}/personnel_replies.parquet", "parquet")
    }
    site = SiteConfig(tables=locations, service=ComplianceService(AcceptingReceiver()))
    monkeypatch.setattr(SiteConfig, "load", lambda path: site)
    source_args = ["--snapshot", f"{tmp_path}/pulled", "--reply-log"]
    assert (
        main(["--config", "site.toml", "sync", *source_args, "--output", str(tmp_path)])
        == 0
    )
    assert (
        main(["--config", "site.toml", "progress", str(*tmp_path.glob("*_log"))]) == 0
    )
    assert "push: 3 of 3 done, 3 succeeded, 0 failed" in capsys.readouterr().out
    assert (
        main(["--config", "site.toml", "evidence", f"{tmp_path}/pack", *source_args])
        == 0
    )
    assert len(pq.read_table(tmp_path / "pack" / "trail")) == 3 * 6


def test_runs_sharing_a_ledger_do_not_resend_unchanged_records(
    office, tmp_path, monkeypatch
):
    (tmp_path / "received").mkdir()
    site = SiteConfig(
        office, service=ComplianceService(StoringReceiver(f"{tmp_path}/received"))
    )
    monkeypatch.setattr(SiteConfig, "load", lambda path: site)
    sync_args = [
        "--config",
        "site.toml",
        "sync",
        "--reply-log",
        "--ledger",
        f"{tmp_path}/ledger",
    ]
    for run in ("first", "second"):
        assert main([*sync_args, "--output", f"{tmp_path}/{run}"]) == 0
        assert sorted(
            entry["record"]["externalId"]
            for entry in read_json_lines(tmp_path / "received")
        ) == ["2", "S1", "S3"]


def test_failure_logs_message_and_returns_nonzero_exit_code(empty, tmp_path, caplog):
    assert main(["--folder", empty, "sync", "--output", str(tmp_path)]) == 1
    assert "No users remain" in caplog.text


def test_check_distinguishes_readable_optional_and_missing_tables(
    office, config, capsys
):
    assert main(["--folder", office, "check"]) == 0
    assert (
        main(
            ["--config", config('[tables.devices]\naddress = "no.such_table"'), "check"]
        )
        == 1
    )
    stdout = capsys.readouterr().out
    assert all(
        line in stdout
        for line in (
            "OK    bitlocker",
            "SKIP  Table browser_extensions",
            "FAIL  Table devices",
        )
    )


def test_report_accepts_and_validates_parameters(office, tmp_path, caplog):
    report_args = ["--folder", office, "report", "limit_users"]
    assert (
        main(
            [
                *report_args,
                "--set",
                "limit=2",
                "--output",
                f"{tmp_path}/out",
                "--format",
                "json",
            ]
        )
        == 0
    )
    assert [row["user_name"] for row in read_json_lines(tmp_path / "out")] == [
        "ann",
        "bo",
    ]
    assert main([*report_args, "--set", "limit=few"]) == 1
    assert "cannot take limit=few" in caplog.text


def test_export_and_sql_write_json(office, tmp_path):
    assert (
        main(
            [
                "--folder",
                office,
                "export",
                "windows_update",
                "--output",
                f"{tmp_path}/table",
            ]
        )
        == 0
    )
    assert [row["auoptions0"] for row in read_json_lines(tmp_path / "table")] == [
        "2",
        "4",
    ]
    assert (
        main(
            [
                "sql",
                "SELECT 1 AS ping, '{x}' AS braces",
                "--output",
                f"{tmp_path}/sql",
                "--format",
                "json",
            ]
        )
        == 0
    )
    assert read_json_lines(tmp_path / "sql") == [{"ping": "1", "braces": "{x}"}]


def test_sql_statement_can_reference_site_tables(office, tmp_path):
    statement = "SELECT count(*) AS n FROM devices WHERE netbios_name0 RLIKE '[0-9]{2}'"
    options = [
        "--catalog",
        "spark_catalog",
        "--schema",
        "default",
        "--output",
        f"{tmp_path}/sql",
        "--format",
        "json",
    ]
    assert main(["--folder", office, "sql", statement, *options]) == 0
    assert read_json_lines(tmp_path / "sql") == [{"n": "4"}]


def test_resume_fails_for_unknown_run_timestamp(office, tmp_path, caplog):
    assert (
        main(
            [
                "--folder",
                office,
                "sync",
                "--output",
                str(tmp_path),
                "--resume",
                "20250101_000000",
            ]
        )
        == 1
    )
    assert "no run to resume" in caplog.text


def test_stream_processes_available_data_and_stops(office, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "first.parquet").write_bytes(
        Path(office, "windows_update.parquet").read_bytes()
    )
    stream_args = ["stream", "update-settings", "--state", f"{tmp_path}/state"]
    stream_args += ["--output", f"{tmp_path}/out", "--format", "json"]
    assert main([*stream_args, "--feed", f"bitlocker={tmp_path}/feed"]) == 1
    assert main([*stream_args, "--feed", f"windows_update={tmp_path}/feed"]) == 0
    assert [
        (row["resource_id"], row["enabled"])
        for row in read_json_lines(tmp_path / "out")
    ] == [(1, True)]


def test_service_requires_base_url_and_token(config, monkeypatch):
    # The URL and token are dummy values.
    path = config(
        '[service]\nbase_url = "https://service.invalid"\npush_concurrency = 40'
    )
    monkeypatch.delenv(TOKEN_ENV_VAR, raising=False)
    assert SiteConfig.load(path).service is None
    monkeypatch.setenv(TOKEN_ENV_VAR, "made-up-token")
    assert SiteConfig.load(path).service.push_concurrency == 40
    assert "made-up-token" not in repr(SiteConfig.load(path))


def test_rejects_unknown_config_key(config, caplog):
    assert main(["--config", config("[policy]\nprefixes = []"), "check"]) == 1
    assert "prefixes" in caplog.text
