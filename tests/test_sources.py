import csv
import io
import re
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from fleetposture.errors import SourceUnavailable, StatementFailed
from fleetposture.plans import diagnostics, stages
from fleetposture.sources import Location, Warehouse, csv_files, previews
from fleetposture.sources.cleaning import conform_to_schema, replace_null_tokens
from fleetposture.sources.layout import INVENTORY_REGISTRY, InventoryTable
from fleetposture.sources.statements import run_statement, sql_source
from tests.comparison import assert_same_table
from tests.fleets import read_rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, sample_data):
    return (
        sample_data / "sf0.01"
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def parse_csv_records(text: str) -> list[list[str]]:
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def expected_chunk_rows(folder) -> list[tuple]:
    rows = []
    for file in read_rows(folder, "csv_files"):
        if file["file_kind"] != "software_chunk" or file["column_names"] is None:
            continue
        records = parse_csv_records(file["csv_text"])
        for line_no, record in enumerate(
            records[records[:1] == [file["column_names"]] :], 1
        ):
            cells = dict(zip(file["column_names"], record))
            raw_id = cells.get(
                "resource_id", cells.get("ResourceID", cells.get("RESOURCEID", ""))
            )
            is_valid_id = (
                re.fullmatch(r"[+-]?[0-9]+", raw_id.strip())
                and abs(int(raw_id)) < 2**63
            )
            raw_values = (cells.get(name) for name in csv_files.SOFTWARE_CHUNK_COLUMNS)
            values = (
                None if value in ("null", "NULL", "Null") else value
                for value in raw_values
            )
            rows.append(
                (
                    file["row_seq"],
                    line_no,
                    int(raw_id) if is_valid_id else None,
                    *values,
                )
            )
    return rows


def test_chunk_ingest_matches_stdlib_csv_reader(spark, folder):
    assert sorted(
        csv_files.csv_chunk_ingest(spark, folder).collect()
    ) == expected_chunk_rows(folder)


def test_chunk_id_quality_counts_total_valid_and_distinct_ids(spark, awkward):
    ids_by_file = {}
    for file_seq, _, resource_id, *_ in expected_chunk_rows(awkward):
        ids_by_file.setdefault(file_seq, []).append(resource_id)
    expected = [
        (seq, len(ids), len(ids) - ids.count(None), len(set(ids) - {None}))
        for seq, ids in ids_by_file.items()
    ]
    assert sorted(previews.chunk_id_quality(spark, awkward).collect()) == expected


def test_roster_scan_uses_per_file_headers(spark, folder):
    machine_names = {row["netbios_name0"] for row in read_rows(folder, "devices")} - {
        None
    }
    expected = []
    for file in read_rows(folder, "csv_files"):
        header, *records = parse_csv_records(file["csv_text"]) or [[]]
        for line_no, record in enumerate(
            records if file["file_kind"] == "roster" else [], 1
        ):
            get_cell = {name: value for name, value in zip(header, record) if value}.get
            expected.append(
                (
                    file["row_seq"],
                    line_no,
                    get_cell("Netbios_Name0", get_cell("netbios_name0")),
                    get_cell(
                        "User_Princiipal_Name0",
                        get_cell(
                            "User_Principal_Name0", get_cell("user_principal_name0")
                        ),
                    ),
                    get_cell("user_name0"),
                    get_cell("windows_nt_domain0"),
                    get_cell("Netbios_Name0") in machine_names,
                )
            )
    assert sorted(csv_files.roster_scan(spark, folder).collect()) == expected
    assert sorted(
        csv_files.roster_scan(spark, folder, only_allowed=True).collect()
    ) == [r for r in expected if r[-1]]


CELL_STRATEGY = st.text(alphabet='ab,"\n\r \\é \U0001f512', max_size=6)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(CELL_STRATEGY, CELL_STRATEGY), min_size=10, max_size=40))
def test_arbitrary_cells_round_trip_through_csv(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    files_df = spark.range(1).select(
        lit(1).alias("row_seq"),
        lit(["x", "y"]).alias("column_names"),
        lit(buffer.getvalue()).alias("csv_text"),
    )
    assert (
        csv_files.parse_chunk_rows(files_df, ["x", "y"]).select("x", "y").collect()
        == records
    )


def test_long_quoted_cell_is_not_truncated(spark, tmp_path):
    (tmp_path / "chunk.csv").write_text(
        '﻿7,"' + '"",\n' * 200_000 + '"\n', encoding="utf-8"
    )
    files_df = csv_files.read_files(
        spark, str(tmp_path), "software_chunk", ["resource_id", "x"]
    )
    assert csv_files.parse_chunk_rows(files_df, ["x"]).select(
        "resource_id", "x"
    ).collect() == [(7, '",\n' * 200_000)]


def test_reads_folder_of_headerless_chunks_as_table(spark, tmp_path):
    (tmp_path / "1.csv").write_text('7,"a,""b""\nc"\n 8 ,\n')
    (tmp_path / "2.csv").write_text("ResourceID,AUOptions0\n7.0,NULL\n9,back\\slash\n")
    chunks = Location(str(tmp_path), "csv", column_names=["ResourceID", "AUOptions0"])
    df = Warehouse(spark, locations={"windows_update": chunks}).table("windows_update")
    rows = df.orderBy("row_seq").select("resource_id", "auoptions0").collect()
    assert rows == [(7, 'a,"b"\nc'), (8, ""), (None, None), (9, "back\\slash")]


def test_chunk_parses_identically_from_folder_and_landing_table(spark, tmp_path):
    (tmp_path / "chunk.csv").write_text("x,y\nshort\nx,y\nempty,\n")
    expected = [("short", None), ("x", "y"), ("empty", "")]
    assert (
        Location(str(tmp_path), "csv", column_names=["x", "y"]).read(spark).collect()
        == expected
    )
    landing_df = csv_files.read_files(
        spark, str(tmp_path), "software_chunk", ["x", "y"]
    )
    assert (
        csv_files.parse_chunk_rows(landing_df, ["x", "y"]).select("x", "y").collect()
        == expected
    )


def test_replace_null_tokens_requires_exact_match(spark):
    values = ["null", "NULL", "Null", "nUll", " null", ""]
    df = spark.createDataFrame(
        [(value, value) for value in values], "`a.b` string, `A.B` string"
    )
    assert replace_null_tokens(df).collect() == [
        (value, value) for value in (None, None, None, "nUll", " null", "")
    ]


def test_conform_to_schema_resolves_column_name_variants(spark):
    df = spark.createDataFrame(
        [("x", "7", "low", "", "extra"), (" 8 ", "9", "low", "Mixed", None)],
        "resource_id string, ResourceID string, name0 string, Name0 string, Note string",
    )
    conformed_df = conform_to_schema(
        df, {"resource_id": "bigint", "name0": "string", "active0": "int"}
    )
    assert conformed_df.dtypes == [
        ("resource_id", "bigint"),
        ("name0", "string"),
        ("active0", "int"),
        ("Note", "string"),
    ]
    assert conformed_df.collect() == [
        (None, "low", None, "extra"),
        (8, "Mixed", None, None),
    ]


def test_string_typed_export_with_source_column_names_yields_same_features(
    spark, awkward
):
    source_names = {
        "resource_id": "ResourceID",
        "netbios_name0": "Netbios_Name0",
        "serial_number": "SerialNumber",
        "aad_device_id": "AADDeviceID",
        "cputype0": "CPUType0",
        "protectionstatus": "ProtectionStatus",
        "starttype": "StartType",
    }
    warehouse = Warehouse(spark, awkward)
    exports = {
        name: df.select(
            "row_seq",
            *(
                col(c).cast("string").alias(source_names.get(c, c))
                for c in df.columns[1:]
            ),
        )
        for name, df in warehouse.tables(
            ["devices", "bitlocker", "device_services"], raw=True
        ).items()
    }
    features = (
        stages.device_features(spark, source).toArrow()
        for source in (warehouse.with_tables(**exports), warehouse)
    )
    assert_same_table(*features)


def test_generated_row_seq_follows_file_order_or_order_by(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ResourceID,AUOptions0\n1,3\n1,1\n")
    (tmp_path / "b.csv").write_text("ResourceID,AUOptions0\n" + "1,4\n" * 3 + "1,2\n")

    def read_update_options(**kwargs) -> str:
        warehouse = Warehouse(
            spark,
            locations={"windows_update": Location(str(tmp_path), "csv", **kwargs)},
        )
        return "".join(
            row.auoptions0
            for row in warehouse.table("windows_update").orderBy("row_seq").collect()
        )

    assert read_update_options() == "314442"
    assert read_update_options(order_by=["auoptions0"]) == "123444"


def test_scan_applies_filter_before_limit(spark, office):
    df = Warehouse(spark, office).scan("devices", where="user_name0 = 'di'", limit=2)
    assert [row.resource_id for row in df.collect()] == [6, 7]
    assert "__loaded_at" not in df.columns


def test_unreadable_table_raises_only_if_required(spark, tables):
    folder = tables()
    # Simulate a corrupt Parquet file.
    Path(folder, "bitlocker.parquet").write_text("made-up rubbish")
    warehouse = Warehouse(spark, folder)
    absent_tables = {label for label, df in warehouse.inventory().items() if df is None}
    assert absent_tables == {"bitlocker", "browser_extensions"}
    for location in (None, warehouse.location("bitlocker"), Location("no_such_table")):
        with pytest.raises(SourceUnavailable, match="windows_update"):
            warehouse.with_tables(windows_update=location).inventory()


def test_new_table_requires_only_registry_entry(spark, office, caplog):
    tpm_df = spark.createDataFrame(
        [(1, 1, "2.0", "x"), (2, 99, "NULL", "x")],
        "row_seq long, ResourceID long, v string, __batch string",
    )
    warehouse = Warehouse(
        spark,
        office,
        {"tpm": tpm_df},
        registry=(*INVENTORY_REGISTRY, InventoryTable("tpm")),
    )

    states = {
        row.label: tuple(row[2:])
        for row in diagnostics.registry_load(spark, warehouse).collect()
    }
    assert (states["tpm"], states["bitlocker"]) == (("loaded", 1, 1), ("empty", 0, 0))
    assert "bitlocker has no rows" in caplog.text
    record = stages.merged_records(spark, warehouse).filter("resource_id = 1").first()
    assert record.tpm.asDict() == {"row_seq": 1, "v": "2.0", "scanned_at": None}


def test_view_keyed_by_machine_name_can_be_registered(spark, office):
    devices_df = Warehouse(spark, office).raw("devices")
    machines_df = devices_df.selectExpr(
        "netbios_name0 AS Netbios_Name0", "map('k', 1) AS tags"
    )
    labels_df = machines_df.filter("Netbios_Name0 = 'NW1'").union(
        machines_df.filter("Netbios_Name0 = 'NW4'")
    )
    entry = InventoryTable("labels", many=True, by_machine_name=True)
    merged_df = stages.merged_records(
        spark,
        Warehouse(
            spark, office, {"labels": labels_df}, registry=(*INVENTORY_REGISTRY, entry)
        ),
    )
    assert merged_df.filter("size(labels) > 0").select(
        "resource_id", "labels.tags"
    ).collect() == [(1, ['{"k":1}'])]


def test_default_schema_is_scoped_to_single_statement(spark):
    spark.sql("CREATE DATABASE elsewhere")
    spark.sql(
        "CREATE VIEW elsewhere.flags AS SELECT 1 AS n, true AS flag, 'NULL' AS token, '' AS blank"
    )
    df = run_statement(
        spark, "SELECT *, n FROM flags", catalog="spark_catalog", schema="elsewhere"
    )
    assert spark.catalog.currentDatabase() == "default"
    assert df.collect() == [("1", "true", None, "", "1")]

    with pytest.raises(StatementFailed, match="no_such_column"):
        run_statement(spark, "SELECT no_such_column FROM flags", schema="elsewhere")
    assert spark.catalog.currentDatabase() == "default"


def test_statement_with_braces_resolves_warehouse_and_default_schema_tables(
    spark, office
):
    spark.sql("CREATE DATABASE lists")
    spark.sql(
        "CREATE VIEW lists.wanted AS SELECT explode(array(1, 10, 12)) AS resource_id"
    )
    spark.range(3).createTempView("devices")
    statement = "SELECT netbios_name0 FROM Devices JOIN wanted USING (resource_id) WHERE netbios_name0 RLIKE '[0-9]{2}'"
    df = sql_source(spark, office, statement, catalog="spark_catalog", schema="lists")
    assert sorted(df.collect()) == [("NW12",), ("XX10",)]
    assert spark.table("devices").count() == 3
    assert spark.catalog.dropTempView("devices")
