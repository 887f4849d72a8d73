"""Standard schemas: the columns that the rules read from each table, and their source aliases."""

from collections.abc import Mapping
from dataclasses import dataclass, field

Columns = Mapping[str, str]


def _text(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


USER_COLUMNS = _text(
    "user_name0",
    "windows_nt_domain0",
    "user_princiipal_name0",
    "user_principal_name0",
    "netbios_name0",
    "department0",
)

DEVICE_COLUMNS = {
    "resource_id": "bigint",
    **_text("netbios_name0", "name0", "user_name0", "user_domain0"),
    "is_assigned_to_user0": "boolean",
    "is_virtual_machine0": "boolean",
    "decommissioned0": "int",
    "obsolete0": "int",
    "active0": "int",
    **_text(
        "operating_system_name_and0",
        "serial_number",
        "aad_device_id",
        "cputype0",
        "build01",
        "buildext",
    ),
    **_text(
        "sense_id", "disable_windows_update_access", "do_not_connect_to_wu_locations"
    ),
}

# Source aliases for standard columns, in order of preference. Column names also match case-insensitively.
COLUMN_ALIASES = {
    "resource_id": ("resource_id", "ResourceID", "RESOURCEID"),
    "netbios_name0": ("Netbios_Name0", "netbios_name0"),
    "user_name0": ("user_name0", "User_Name0"),
    "user_domain0": ("user_domain0", "User_Domain0"),
    "serial_number": ("SerialNumber", "serial_number"),
    "aad_device_id": ("AADDeviceID", "aad_device_id"),
}


@dataclass(frozen=True)
class InventoryTable:
    """A table reported by device agents, keyed by ``resource_id``, or by machine name if ``by_machine_name`` is set.

    ``label`` also names the table's location and its field in the merged records. ``many`` keeps all of a device's
    rows; otherwise only the last one is used. A sync fails if a ``required`` table is missing.
    """

    label: str
    readings: Columns = field(default_factory=dict, hash=False)
    many: bool = False
    required: bool = False
    by_machine_name: bool = False

    @property
    def columns(self) -> Columns:
        key_columns = (
            _text("netbios_name0")
            if self.by_machine_name
            else {"resource_id": "bigint"}
        )
        return {**key_columns, **self.readings, "scanned_at": "timestamp"}


_PRODUCT_STATE_COLUMNS = {"display_name0": "string", "product_state0": "bigint"}

INVENTORY_TABLES = (
    InventoryTable("windows_update", _text("auoptions0"), required=True),
    InventoryTable(
        "installed_software",
        _text("product_name_0", "product_version_0", "publisher_0", "category_0"),
        many=True,
        required=True,
    ),
    InventoryTable("antivirus_product", _PRODUCT_STATE_COLUMNS, many=True),
    InventoryTable("firewall_product", _PRODUCT_STATE_COLUMNS, many=True),
    InventoryTable(
        "bitlocker", _text("protectionstatus", "encryptionpercentage", "driveletter")
    ),
    InventoryTable("screensaver", _text("isenabled", "issecure", "waitinterval")),
    InventoryTable(
        "device_services",
        _text("name", "description", "starttype", "status"),
        many=True,
    ),
    InventoryTable("network_adapter", _text("macaddress0", "macaddress")),
)
INVENTORY_LABELS = tuple(table.label for table in INVENTORY_TABLES)
SETTINGS_LABELS = tuple(table.label for table in INVENTORY_TABLES if not table.many)

# The tables that a sync loads and archives. A new table needs only an entry here and a location.
INVENTORY_REGISTRY = (
    *INVENTORY_TABLES,
    InventoryTable("browser_extensions", many=True),
)

STANDARD_COLUMNS = {
    "directory_users": USER_COLUMNS,
    "roster": USER_COLUMNS,
    "devices": DEVICE_COLUMNS,
    **{table.label: table.columns for table in INVENTORY_REGISTRY},
}
