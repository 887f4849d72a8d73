"""Source tables for tests. All users, devices and products are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 1, 1, tzinfo=UTC)
ON, OFF, UNKNOWN_STATE = 397568, 393472, 1

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_FLAG = pa.bool_()
_TIME = pa.timestamp("us", "UTC")


def _text_columns(names: str) -> dict:
    return dict.fromkeys(names.split(), _TEXT)


def _inventory_columns(data_columns: dict) -> dict:
    return {"resource_id": _LONG, **data_columns, "scanned_at": _TIME}


COLUMNS = {
    "directory_users": _text_columns(
        "user_name0 windows_nt_domain0 user_princiipal_name0 user_principal_name0 netbios_name0 full_user_name0"
        " department0"
    ),
    "personnel_replies": {
        "email": _TEXT,
        "http_status": _INT,
        "retry_after": _INT,
        "employment_status": _TEXT,
    },
    "devices": {
        "resource_id": _LONG,
        **_text_columns("netbios_name0 name0 user_name0 user_domain0"),
        **dict.fromkeys(("is_assigned_to_user0", "is_virtual_machine0"), _FLAG),
        **dict.fromkeys(("decommissioned0", "obsolete0", "active0"), _INT),
        **_text_columns(
            "operating_system_name_and0 serial_number aad_device_id cputype0 build01 buildext sense_id"
        ),
        **_text_columns("disable_windows_update_access do_not_connect_to_wu_locations"),
        "resourcetype": _INT,
    },
    "csv_files": {
        "file_kind": _TEXT,
        "column_names": pa.list_(_TEXT),
        "csv_text": _TEXT,
    },
    "installed_software": _inventory_columns(
        _text_columns("product_name_0 product_version_0 publisher_0 category_0")
    ),
    "windows_update": _inventory_columns(_text_columns("auoptions0")),
    "antivirus_product": _inventory_columns(
        {"display_name0": _TEXT, "product_state0": _LONG}
    ),
    "firewall_product": _inventory_columns(
        {"display_name0": _TEXT, "product_state0": _LONG}
    ),
    "bitlocker": _inventory_columns(
        _text_columns("protectionstatus encryptionpercentage driveletter")
    ),
    "screensaver": _inventory_columns(_text_columns("isenabled issecure waitinterval")),
    "device_services": _inventory_columns(
        _text_columns("name description starttype status")
    ),
    "network_adapter": _inventory_columns(_text_columns("macaddress0 macaddress")),
}


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def to_arrow_table(name: str, rows: list[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples of the leading columns. ``row_seq`` defaults to the 1-based index."""
    schema = pa.schema({"row_seq": _LONG, **COLUMNS[name], "__loaded_at": _TIME})
    records = (
        row if isinstance(row, dict) else dict(zip(COLUMNS[name], row)) for row in rows
    )
    return pa.Table.from_pylist(
        [
            {"row_seq": n, "__loaded_at": START, **row}
            for n, row in enumerate(records, 1)
        ],
        schema,
    )


def write_tables(folder: Path, **rows: list) -> str:
    """Write each source table to Parquet, reversing the rows so that tests cannot depend on storage order."""
    for name in COLUMNS:
        table = to_arrow_table(name, rows.pop(name, []))
        pq.write_table(
            table.sort_by([("row_seq", "descending")]), folder / f"{name}.parquet"
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def read_rows(folder: Path | str, name: str) -> list[dict]:
    return sorted(
        pq.read_table(f"{folder}/{name}.parquet").to_pylist(),
        key=lambda row: row["row_seq"],
    )


def make_user(name: str | None, **columns) -> dict:
    return {
        "user_name0": name,
        "windows_nt_domain0": "corp",
        "user_principal_name0": f"{name}@example.com",
        **columns,
    }


def current(name: str, domain: str = "example.com") -> tuple:
    return f"{name}@{domain}", 200, None, "CURRENT_EMPLOYEE"


def device(resource_id: int | None, owner: str | None = None, **columns) -> dict:
    identifiers = {
        "resource_id": resource_id,
        "netbios_name0": f"NW{resource_id}",
        "serial_number": f"S{resource_id}",
    }
    return {**identifiers, "user_name0": owner, "user_domain0": "corp", **columns}


def make_small_office() -> dict[str, list]:
    """Return source rows for five users and thirteen devices, covering both matching methods and all four filters."""
    return {
        "directory_users": [
            make_user("ann"),
            make_user("bo", netbios_name0="NW3"),
            make_user("cy", user_principal_name0=None),
            make_user("di", netbios_name0="NW404"),
            make_user("eve"),
        ],
        "personnel_replies": [
            *map(current, ("ann", "bo", "di")),
            ("eve@example.com", 200, None, "FORMER_EMPLOYEE"),
            current("ann", "sandbox.example.com"),
        ],
        "devices": [
            device(1, "ann", user_domain0="CORP"),
            device(2, "ann", netbios_name0="gi2", serial_number="N/A"),
            device(3, "bo", user_domain0="lab", sense_id="x"),
            device(4, "bo"),
            device(5, "cy", serial_number="S1"),
            device(6, "di"),
            device(7, "di", serial_number=None, aad_device_id="None"),
            device(8, "di", serial_number="DUP"),
            device(9, "ann", serial_number="DUP"),
            device(10, "ann", netbios_name0="XX10"),
            device(11, "ann", is_virtual_machine0=True),
            device(12, "ANN"),
            device(13, "eve"),
        ],
        "windows_update": [(1, "2"), (1, "4")],
        "installed_software": [
            (1, "AVG Free"),
            (1, "KeePass 2"),
            *((n, "Editor") for n in range(2, 14) if n != 6),
        ],
        "antivirus_product": [(4, "Guard", OFF)],
    }
