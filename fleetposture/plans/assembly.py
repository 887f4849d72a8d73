"""Build a sync's archive and compliance records from a single aggregation of the inventory.

A lightweight first pass only counts rows per device. That is enough to validate the pairs and to find the few ids
whose lists need multiple parts. Each row is then joined to its pair once, and the task that holds a merged record
renders both its archive line and its compliance record. Multipart records are the exception: they are built from
the reduced inventory of their id (see ``DecidingRows``) instead.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, to_json, when
from pyspark.sql.types import StructType

from fleetposture.operators.frames import union_by_name
from fleetposture.operators.joins import semi_join
from fleetposture.plans.archive import archive_fields, payload_lists
from fleetposture.plans.deciding_rows import DecidingRows
from fleetposture.plans.evidence import PAYLOAD_COLUMNS_BY_TABLE, Inventory
from fleetposture.plans.merging import ROWS_PER_PART, LongLists, merge_in_parts
from fleetposture.plans.payload import as_records, with_body
from fleetposture.plans.sync import SyncPlan
from fleetposture.session import SMALL_SPLIT_SETTINGS, unless_set
from fleetposture.sinks.datasets import JSON_OPTIONS
from fleetposture.storage import LONG_TEXT_WRITE_OPTIONS, materialize

# Small row groups cap the read batch size. A full batch of archive lines would take over 100 MB in every task.
_WRITE_OPTIONS = {**LONG_TEXT_WRITE_OPTIONS, "parquet.block.row.count.limit": "1000"}


@dataclass(frozen=True)
class AssembledRecords:
    """Materialized ``records`` in ``render_records`` format, and the archive ``lines`` as JSON with their schema."""

    records: DataFrame
    lines: DataFrame
    line_schema: StructType


def count_inventory_rows(inventory: Inventory, scope: DataFrame) -> DataFrame:
    """Return ``row_count`` and ``has_apps`` for each ``resource_id`` in ``scope`` and each table ``label``."""
    app_predicates = {"installed_software": "product_name_0 <> ''"}
    rows = union_by_name(
        table.selectExpr(
            "resource_id",
            f"'{label}' AS label",
            f"{app_predicates.get(label, 'false')} AS app",
        )
        for label, table in inventory.items()
        if table is not None
    )
    counts = rows.groupBy("resource_id", "label").agg(
        count("*").alias("row_count"), F.max("app").alias("has_apps")
    )
    return materialize(semi_join(counts, scope, "resource_id"), "census")


def find_long_lists(
    plan: SyncPlan, census: DataFrame, rows_per_part: int = ROWS_PER_PART
) -> LongLists | None:
    return LongLists.of(
        plan.stored_pairs,
        plan.warehouse.inventory(),
        plan.warehouse.registry,
        census,
        rows_per_part,
    )


def assemble_records(
    plan: SyncPlan,
    validated_pairs: DataFrame,
    long_lists: LongLists | None,
    under: str | None = None,
    census: DataFrame | None = None,
) -> AssembledRecords:
    """Render the ``validated_pairs`` of ``plan`` into one materialized table, optionally in the directory ``under``.

    The row counts in ``census`` determine the number of partitions for the inventory.
    """
    inventory = plan.warehouse.inventory()
    registry = plan.warehouse.registry
    key_cols = plan.record_key
    entry_count = (
        0
        if census is None
        else census.selectExpr("coalesce(sum(row_count), 0)").first()[0]
    )
    merged = merge_in_parts(
        validated_pairs, inventory, registry, plan.gathering, long_lists, entry_count
    )
    fields = archive_fields(merged, key_cols, registry)
    is_single_part = col("parts") == 1
    sources = [
        merged.withColumns(
            {
                "line": to_json(struct(*map(expr, fields)), JSON_OPTIONS),
                "is_record": is_single_part,
                **{
                    name: when(is_single_part, entries)
                    for name, entries in payload_lists().items()
                },
            }
        )
    ]
    if long_lists is not None:
        reduced_inventory = DecidingRows.of(
            {label: long_lists.table(label) for label in PAYLOAD_COLUMNS_BY_TABLE},
            long_lists.ids,
        )
        multipart = reduced_inventory.attach(
            semi_join(validated_pairs, long_lists.ids, "resource_id"), plan.gathering
        )
        sources.append(
            multipart.withColumns(
                {"line": lit(None).cast("string"), "is_record": lit(True)}
            )
        )

    passthrough_cols = ("line", "is_record", *key_cols)
    rendered = union_by_name(
        with_body(as_records(plan.judged(pairs), passthrough_cols), passthrough_cols)
        for pairs in sources
    )
    with unless_set(validated_pairs.sparkSession, SMALL_SPLIT_SETTINGS):
        materialized = materialize(rendered, "records", under=under, **_WRITE_OPTIONS)
    return AssembledRecords(
        materialized.filter("is_record").drop("line", "is_record"),
        materialized.select("line").dropna(),
        merged.selectExpr(*fields).schema,
    )
