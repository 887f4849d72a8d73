"""Build compliance records: 24 nested fields per user-device pair, in the schema the service expects."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    from_json,
    length,
    lit,
    struct,
    substring,
    to_json,
)

from fleetposture.functions.identity import (
    DEVICE,
    USER,
    get_device_identity,
    in_sandbox,
    get_mac_address,
    personnel_id,
)
from fleetposture.functions.signals import SIGNALS, format_lock_delay
from fleetposture.operators.frames import named
from fleetposture.plans.evidence import read_evidence
from fleetposture.policy import (
    AUTOMATIC_UPDATE_OPTION,
    CONTROLS,
    DEFAULT_POLICY,
    MONITORED_CONTROLS,
    UPDATE_OPTIONS,
    Policy,
)
from fleetposture.session import SMALL_SPLIT_SETTINGS, unless_set
from fleetposture.storage import LONG_TEXT_WRITE_OPTIONS, materialize

# Maps each record field, named and ordered as the service expects, to its type and SQL expression over the features.
_RECORD_FIELD_SPECS = {
    "personnelId": ("string", "personnel_id"),
    "serialNumber": ("string", "serial_number"),
    "alias": ("string", "alias"),
    "externalId": ("string", "external_id"),
    "model": ("string", "model"),
    "macAddress": ("string", "mac_address"),
    "platformName": ("string", "platform_name"),
    "platformVersion": ("string", "platform_version"),
    "antivirusEnabled": ("boolean", "antivirus_enabled"),
    "antivirusExplanation": (
        "struct<antivirusApps: array<string>>",
        "struct(antivirus_apps)",
    ),
    "appList": (
        "array<struct<name: string, version: string, description: string>>",
        "apps",
    ),
    "browserExtensions": ("array<string>", "array()"),
    "autoUpdateEnabled": ("boolean", "auto_update_enabled"),
    "autoUpdateExplanation": ("string", "auto_update_explanation"),
    "firewallEnabled": ("boolean", "firewall_enabled"),
    "firewallExplanation": ("string", "firewall_explanation"),
    "encryptionEnabled": ("boolean", "encryption_enabled"),
    "encryptionExplanation": (
        "struct<bootPartitionEncryptionDetails:"
        " struct<partitionFileVault2Percent: bigint, partitionFileVault2State: string, partitionName: string>>",
        "nvl2(encryption_enabled, struct(struct(encryption_percentage, encryption_state, encryption_drive)), NULL)",
    ),
    "screenLockEnabled": ("boolean", "screen_lock_enabled"),
    "screenLockExplanation": ("string", "screen_lock_explanation"),
    "screenLockTime": ("bigint", "screen_lock_lock_time"),
    "passwordManagerEnabled": ("boolean", "password_manager_enabled"),
    "passwordManagerExplanation": (
        "struct<passwordManagerApps: array<string>>",
        "struct(password_manager_apps)",
    ),
    "windowsServices": (
        "array<struct<description: string, name: string, startType: string, status: string>>",
        "services",
    ),
}
RECORD_FIELDS = tuple(_RECORD_FIELD_SPECS)
RECORD_SCHEMA = ", ".join(
    f"{field} {dtype}" for field, (dtype, _) in _RECORD_FIELD_SPECS.items()
)

_FIELD_BY_FEATURE = {
    feature: field for field, (_, feature) in _RECORD_FIELD_SPECS.items()
}


def with_features(pairs: DataFrame, controls: Iterable[str] = CONTROLS) -> DataFrame:
    """Add identity columns and ``<control>_<field>`` signal columns to pairs that have evidence columns."""
    identity_columns = {
        "personnel_id": personnel_id(USER),
        **get_device_identity(DEVICE),
    }
    if "network_adapter" in pairs.columns:
        identity_columns["mac_address"] = get_mac_address("network_adapter.")
    signal_columns = (
        column
        for control in controls
        for column in named(SIGNALS[control](), f"{control}_")
    )
    return pairs.select("*", *named(identity_columns), *signal_columns)


def record_features(pairs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add all payload features as flat columns to pairs that have their inventory arrays. Requires no shuffle."""
    return with_features(read_evidence(pairs, policy))


def force_passing(features: DataFrame) -> DataFrame:
    """Test mode: force the monitored controls to pass, so that delivery can be tested with real identities."""
    lock_minutes = lit(15).cast("bigint")
    return features.withColumns(
        {
            **{f"{control}_enabled": lit(True) for control in MONITORED_CONTROLS},
            "antivirus_apps": lit(["Test Mode"]),
            "password_manager_apps": lit(["Test Mode"]),
            "auto_update_explanation": lit(UPDATE_OPTIONS[AUTOMATIC_UPDATE_OPTION]),
            "encryption_percentage": lit(100).cast("bigint"),
            "encryption_state": lit("ENCRYPTED"),
            "encryption_drive": lit("C:"),
            "screen_lock_explanation": format_lock_delay(lock_minutes),
            "screen_lock_lock_time": lock_minutes,
        }
    )


def with_sandbox_accounts(features: DataFrame, domain: str) -> DataFrame:
    """Sandbox mode: attribute the records to the sandbox accounts of ``domain``."""
    return features.withColumn("personnel_id", in_sandbox("personnel_id", domain))


def as_records(features: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Select the ``key`` columns, the record fields and, if the pairs have been validated, ``rejection_reason``."""
    # Feature columns already have the right type, and casting an array would copy every element.
    field_exprs = (
        (
            f"{expr} AS {field}"
            if expr.isidentifier()
            else f"CAST({expr} AS {dtype}) AS {field}"
        )
        for field, (dtype, expr) in _RECORD_FIELD_SPECS.items()
    )
    return features.selectExpr(*key, *field_exprs, *_rejection_columns(features))


def record_json() -> Column:
    """Serialize a record to the JSON that the service receives, including null fields."""
    return F.expr(
        f"to_json(struct({', '.join(RECORD_FIELDS)}), map('ignoreNullFields', 'false'))"
    )


def render_records(records: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Materialize each record's ``key``, summary columns, rejection reason and JSON ``body``.

    Delivery can take hours, and reads from this table so that retries never re-read the sources.
    """
    with unless_set(records.sparkSession, SMALL_SPLIT_SETTINGS):
        return materialize(
            with_body(records, key), "records", **LONG_TEXT_WRITE_OPTIONS
        )


def with_body(records: DataFrame, key: Sequence[str]) -> DataFrame:
    summary_exprs = (
        *key,
        *record_summary_exprs("personnel_id", "external_id", "alias"),
        *_rejection_columns(records),
    )
    return records.withColumn("body", record_json()).selectExpr(*summary_exprs, "body")


def parse_rendered_records(rendered: DataFrame) -> DataFrame:
    """Parse the output of ``render_records`` back into full records, with their key and rejection reason."""
    parsed = rendered.withColumn(
        "record", from_json("body", RECORD_SCHEMA, {"mode": "FAILFAST"})
    )
    return parsed.selectExpr(
        *_key_columns(rendered), "record.*", *_rejection_columns(rendered)
    )


def full_record_json(rendered: DataFrame) -> Column:
    """Build the JSON equivalent of ``parse_rendered_records`` by string concatenation, without parsing ``body``."""
    key_json, rejection_json = (
        to_json(struct(*names)) if names else None
        for names in (_key_columns(rendered), _rejection_columns(rendered))
    )
    json_objects = (
        obj for obj in (key_json, col("body"), rejection_json) if obj is not None
    )
    members = concat_ws(
        ",", *(substring(obj, 2, length(obj) - 2) for obj in json_objects)
    )
    return concat(lit("{"), members, lit("}"))


def record_summary_exprs(*identity_features: str) -> list[str]:
    """Return SQL expressions that summarize a record: the given identity features, the six flags and the app count."""
    features = (*identity_features, *(f"{control}_enabled" for control in CONTROLS))
    return [
        *(f"{_FIELD_BY_FEATURE[name]} AS {name}" for name in features),
        "bigint(size(appList)) AS app_count",
    ]


def _key_columns(rendered: DataFrame) -> list[str]:
    return rendered.columns[: rendered.columns.index("personnel_id")]


def _rejection_columns(df: DataFrame) -> list[str]:
    return ["rejection_reason"] if "rejection_reason" in df.columns else []
