"""The archive format for merged records, which serves as a run's audit trail and is enough to rebuild its payload."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline, isnotnull, struct

from fleetposture.functions.identity import DEVICE, USER
from fleetposture.functions.lists import build_app_entries, build_service_entries
from fleetposture.operators.frames import quoted, union_by_name
from fleetposture.operators.input_order import top_n_per_key
from fleetposture.plans.deciding_rows import attach_deciding_rows
from fleetposture.plans.evidence import PAYLOAD_COLUMNS_BY_TABLE
from fleetposture.sources.layout import SETTINGS_LABELS, InventoryTable
from fleetposture.storage import materialize

_ENTITY_PREFIXES = {"device": DEVICE, "user": USER}
_LIST_LABELS = [
    label for label in PAYLOAD_COLUMNS_BY_TABLE if label not in SETTINGS_LABELS
]


def to_archive_lines(
    merged: DataFrame, key_cols: Sequence[str], registry: Sequence[InventoryTable]
) -> DataFrame:
    return merged.selectExpr(*archive_fields(merged, key_cols, registry))


def archive_fields(
    merged: DataFrame, key_cols: Sequence[str], registry: Sequence[InventoryTable]
) -> list[str]:
    """Return expressions for the key, id, part, ``device``, ``user`` and inventory, omitting the assigned machine."""
    entity_structs = (
        _entity_struct_expr(merged.drop("user__netbios_name0"), entity)
        for entity in _ENTITY_PREFIXES
    )
    return [
        *key_cols,
        "resource_id",
        "part",
        "parts",
        *entity_structs,
        *(entry.label for entry in registry),
    ]


def payload_lists() -> dict[str, Column]:
    """Build a compliance record's list columns from a single-part merged record."""
    return {
        "apps": build_app_entries("installed_software"),
        "services": build_service_entries("device_services"),
    }


def archive_key_columns(lines: DataFrame) -> list[str]:
    return lines.columns[: lines.columns.index("resource_id")]


def pairs_from_archive(lines: DataFrame) -> DataFrame:
    """Return one row per record in ``lines``, with the columns that ``read_evidence`` needs.

    Single-part records are read without a shuffle. Only the lists of multipart records are reduced and re-aggregated.
    """
    flattened_fields = (
        f"`{entity}`.{quoted(name)} AS {quoted(prefix + name)}"
        for entity, prefix in _ENTITY_PREFIXES.items()
        for name in lines.schema[entity].dataType.names
    )
    parts = lines.selectExpr("*", *flattened_fields).drop(*_ENTITY_PREFIXES)
    single_part = parts.filter("parts = 1").withColumns(payload_lists())

    multipart = materialize(parts.filter("parts > 1"), "parts")
    table_flags = multipart.select(*map(isnotnull, _LIST_LABELS)).first()
    if table_flags is None:
        return single_part
    key_cols = archive_key_columns(lines)
    deduplicated = top_n_per_key(
        multipart, ["resource_id", "part"], struct(*key_cols).asc()
    )
    inventory = {
        label: deduplicated.select("resource_id", inline(label)) if has_table else None
        for label, has_table in zip(_LIST_LABELS, table_flags)
    }
    return union_by_name(
        [
            single_part,
            attach_deciding_rows(
                multipart.filter("part = 1").drop(*_LIST_LABELS), key_cols, inventory
            ),
        ]
    )


def _entity_struct_expr(records: DataFrame, entity: str) -> str:
    prefix = _ENTITY_PREFIXES[entity]
    entity_cols = [name for name in records.columns if name.startswith(prefix)]
    fields = ", ".join(
        f"{quoted(name)} AS {quoted(name.removeprefix(prefix))}" for name in entity_cols
    )
    return f"struct({fields}) AS {entity}"
