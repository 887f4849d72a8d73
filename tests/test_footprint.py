"""Tests for the shuffle volume, storage footprint and step count of a sync. All records are synthetic."""

import gzip
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, rpad, size, spark_partition_id

from fleetposture.operators.frames import union_by_name
from fleetposture.plans import rehearsals
from fleetposture.plans.assembly import assemble_records
from fleetposture.plans.deciding_rows import attach_deciding_rows
from fleetposture.plans.delivery import open_ledger, push_records
from fleetposture.plans.gathering import ScopeFilter
from fleetposture.plans.job import SyncOutputs, run_sync
from fleetposture.plans.merging import merge_inventory
from fleetposture.plans.register import open_register, with_change_type
from fleetposture.plans.replay import payload_replay
from fleetposture.plans.sync import SyncPlan
from fleetposture.remote.service import ComplianceService
from fleetposture.remote.stand_ins import (
    AcceptingReceiver,
    InterruptingReceiver,
    StoringReceiver,
)
from fleetposture.sources import Warehouse
from fleetposture.storage import materialize
from tests.comparison import read_json_lines
from tests.test_plans import get_plan_nodes, get_ancestor_nodes


@pytest.fixture
def cluster(spark, tmp_path):
    """Yield a session with its own scratch directory and auto-broadcast disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            "fleetposture.storage._shared_root", lambda _: f"{tmp_path}/scratch"
        )
        yield session


@pytest.fixture(params=[True, False], ids=["small scope", "large scope"])
def scope(cluster, request, monkeypatch) -> DataFrame:
    monkeypatch.setattr(
        "fleetposture.plans.gathering.fits_broadcast", lambda ids: request.param
    )
    return cluster.range(1, 4).selectExpr("id AS resource_id")


@pytest.fixture
def software(cluster) -> dict[str, DataFrame]:
    """Return a skewed inventory: IDs 0 and 1 are hot keys, IDs 2 and 4 have six rows. Each repeats three products."""
    df = cluster.range(24_012).selectExpr(
        "id AS row_seq",
        "IF(id < 24000, id % 2, 2 + id % 2 * 2) AS resource_id",
        "string(id % 3) AS product_name_0",
    )
    return Warehouse(cluster, locations={"installed_software": df}).inventory(
        ["installed_software"]
    )


@pytest.fixture
def long_inventory(cluster) -> dict[str, DataFrame]:
    """Return an inventory too large to aggregate in one task: 6,000 IDs with 100 products each."""
    df = cluster.range(600_000).selectExpr(
        "id AS row_seq", "id % 6000 AS resource_id", "string(id) AS product_name_0"
    )
    return Warehouse(cluster, locations={"installed_software": df}).inventory(
        ["installed_software"]
    )


def count_entries_by_task(df: DataFrame, array_column: str) -> list[int]:
    sizes = df.select(
        spark_partition_id().alias("task"), size(array_column).alias("size")
    )
    return [total for _, total in sizes.groupBy("task").sum("size").collect()]


def count_shuffles(df: DataFrame, source: str) -> int:
    """Return the maximum number of hash shuffles downstream of any plan node that mentions ``source``."""
    nodes = get_plan_nodes(df)
    paths = (
        get_ancestor_nodes(nodes, index)
        for index, node in enumerate(nodes)
        if source in node
    )
    return max(
        sum("Exchange hashpartitioning" in node for node in path) for path in paths
    )


def make_numbered_records(spark, count: int) -> DataFrame:
    columns = ("external_id", "personnel_id", "alias", "body")
    return spark.range(count).selectExpr(*(f"string(id) AS {name}" for name in columns))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_output_suffixes(folder: Path) -> set[tuple[str, str]]:
    return {
        (file.parent.stem.rpartition("_")[2], file.suffix)
        for file in folder.rglob("*.json/part-*")
    }


def get_compression_codecs(folder: Path, label: str) -> set[str]:
    files = map(pq.read_metadata, folder.rglob(f"fleetposture-{label}-*/**/*.parquet"))
    return {file.row_group(0).column(0).compression for file in files if file.num_rows}


def test_resumed_run_keeps_compressed_outputs_and_validates_records_without_shuffle(
    cluster, office, tmp_path
):
    plan = SyncPlan.from_reply_log(cluster, office)
    outputs = SyncOutputs.under(str(tmp_path))
    first = run_sync(plan, outputs)
    resumed = run_sync(plan, outputs, resume=True)
    assert get_output_suffixes(tmp_path) == {
        ("raw", ".gz"),
        ("payload", ".gz"),
        ("rejected", ".gz"),
    }
    assert "hashpartitioning" not in get_physical_plan(resumed.records)
    assert sorted(resumed.records.select(first.records.columns).collect()) == sorted(
        first.records.collect()
    )


def test_injected_failure_interrupts_multi_batch_delivery(spark, tmp_path_factory):
    store = tmp_path_factory.mktemp("store")
    ledger = str(tmp_path_factory.mktemp("ledger"))
    service = ComplianceService(
        StoringReceiver(str(store)), push_concurrency=2, requests_per_task=20
    )
    with pytest.raises(Exception, match=InterruptingReceiver.MESSAGE):
        push_records(
            make_numbered_records(spark, 200),
            rehearsals.with_midway_failure(service, 200),
            ledger,
        )
    assert 0 < len(read_json_lines(store)) < 200


def test_more_lookups_increase_batch_size_not_batch_count(spark):
    service = ComplianceService(AcceptingReceiver(), requests_per_task=1)
    for count in (400, 40):
        lookups = spark.range(count).selectExpr("id", "string(id) AS resource")
        batches = list(service.call_in_waves(lookups, "GET", "/", 1))
        assert len(batches) == 16
    assert sorted(row.id for row in union_by_name(batches).collect()) == list(range(40))


def test_inventory_merge_uses_one_shuffle_regardless_of_scope_size(scope, software):
    merged = merge_inventory(scope.filter("resource_id > 1"), ["resource_id"], software)
    lengths = merged.selectExpr("resource_id", "size(installed_software)")
    assert count_shuffles(lengths, "Range (0, 24012") == 1
    assert dict(lengths.collect()) == {2: 6, 3: 0}


def test_aggregates_only_in_scope_hot_keys(scope, software):
    (df,) = software.values()
    assert ScopeFilter([df], scope).apply(df).filter("resource_id = 0").isEmpty()
    parts = merge_inventory(scope, ["resource_id"], software).selectExpr(
        "resource_id", "size(installed_software)"
    )
    assert sorted(parts.collect()) == [(1, 2_000), (1, 10_000), (2, 6), (3, 0)]


def test_splits_records_into_batches_without_shuffle(cluster, tmp_path, written_plans):
    service = ComplianceService(AcceptingReceiver(), requests_per_task=10)
    batches = list(
        service.call_in_waves(make_numbered_records(cluster, 40), "POST", "/", 2)
    )
    assert ["Exchange" in plan for plan in written_plans] == [False]
    assert get_compression_codecs(tmp_path, "waves") == {"ZSTD"}
    assert sorted(
        int(row.external_id) for row in union_by_name(batches).collect()
    ) == list(range(40))


def test_app_lists_use_one_shuffle_without_skew_and_are_consistent_for_hot_keys(
    scope, software
):
    def get_app_names(inventory: dict) -> DataFrame:
        return attach_deciding_rows(scope, ["resource_id"], inventory).select(
            "resource_id", "apps.name"
        )

    assert dict(get_app_names(software).collect()) == {
        1: ["1", "0", "2"],
        2: ["0", "2", "1"],
        3: [],
    }
    without_hot_keys = {
        label: df.filter("resource_id > 1") for label, df in software.items()
    }
    assert count_shuffles(get_app_names(without_hot_keys), "Range (0, 24012") == 1


def test_compressed_outputs_limit_lines_per_file_and_keep_all_records(
    cluster, office, tmp_path, monkeypatch
):
    monkeypatch.setattr("fleetposture.sinks.datasets.LINES_PER_PACKED_FILE", 2)
    assert dict(rehearsals.output_sizes(cluster, office).collect()) == {
        "merged": 7,
        "payload": 7,
        "rejected": 4,
    }
    line_counts = [
        len(gzip.decompress(file.read_bytes()).splitlines())
        for file in tmp_path.rglob("*.json/part-*")
    ]
    assert (sum(line_counts), max(line_counts)) == (18, 2)


def test_register_computes_list_sizes_before_comparing_versions(cluster, tmp_path):
    register = open_register(cluster, str(tmp_path))
    for apps in (1, 2):
        entries = cluster.range(apps, apps + 2).withColumns(
            {"digest": lit(apps), "appList": lit(["app"] * apps)}
        )
        version = register.commit(entries.withColumnRenamed("id", "externalId"))
    changes = with_change_type(register, version, "size(appList) AS apps").drop(
        "digest"
    )
    assert count_shuffles(changes, "size(appList") == 1
    assert sorted(changes.collect()) == [
        (1, 1, "retained"),
        (2, 2, "updated"),
        (3, 2, "inserted"),
    ]


def test_offline_sync_compresses_all_stored_records(cluster, office, tmp_path):
    assert rehearsals.device_sync_offline(cluster, office).count() == 9
    assert get_output_suffixes(tmp_path) == {
        ("raw", ".gz"),
        ("payload", ".gz"),
        ("rejected", ".gz"),
    }
    assert get_compression_codecs(tmp_path, "records") == {"ZSTD"}


def test_replay_compresses_archive_and_payload(cluster, office, tmp_path):
    assert payload_replay(cluster, office).count() == 7
    assert get_output_suffixes(tmp_path) == {("raw", ".gz"), ("payload", ".gz")}


def test_sandbox_sync_writes_compressed_records_with_controls_forced_to_pass(
    cluster, office, tmp_path
):
    records = (
        rehearsals.device_sync_sandbox_test(cluster, office)
        .select("alias", "encryptionEnabled")
        .collect()
    )
    (payload,) = tmp_path.rglob("*_test_payload.json")
    assert sorted(
        (record["alias"], True) for record in read_json_lines(payload)
    ) == sorted(records)
    assert get_output_suffixes(tmp_path) == {("raw", ".gz"), ("payload", ".gz")}


def test_large_delivery_has_bounded_ledger_commit_count(spark, tmp_path):
    service = ComplianceService(
        AcceptingReceiver(), push_concurrency=2, requests_per_task=1, max_waves=3
    )
    assert (
        push_records(make_numbered_records(spark, 60), service, str(tmp_path))
        .filter("ok AND attempts = 1")
        .count()
        == 60
    )
    assert open_ledger(spark, str(tmp_path)).versions() == [0, 1, 2]


def test_large_inventory_merge_uses_more_partitions_than_session_setting(
    cluster, long_inventory
):
    cluster.conf.set("spark.sql.shuffle.partitions", "1")
    merged = merge_inventory(
        cluster.range(6_000).toDF("resource_id"), ["resource_id"], long_inventory
    )
    entries_per_task = count_entries_by_task(merged, "installed_software")
    assert sum(entries_per_task) == 600_000 and max(entries_per_task) < 250_000


def test_sync_repartitions_inventory_based_on_row_counts(
    cluster, office, written_plans, monkeypatch
):
    monkeypatch.setattr("fleetposture.plans.gathering.ENTRIES_PER_TASK", 4)
    assert dict(rehearsals.output_sizes(cluster, office).collect()) == {
        "merged": 7,
        "payload": 7,
        "rejected": 4,
    }
    (aggregation_plan,) = (
        plan for plan in written_plans if "collect_list(installed_software" in plan
    )
    assert "REPARTITION_BY_NUM" in aggregation_plan
    assert cluster.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_scope_too_large_to_broadcast_still_prefilters_out_of_scope_rows(cluster):
    scope = cluster.range(-2_200_000, 2_200_000, 2).toDF("resource_id")
    df = union_by_name(
        [cluster.range(-50_000, 50_000), cluster.sql("SELECT bigint(NULL) AS id")]
    ).toDF("resource_id")
    filtered = ScopeFilter([df], scope).apply(df)
    in_scope_count, total = filtered.selectExpr(
        "count_if(resource_id % 2 = 0)", "count(*)"
    ).first()
    assert in_scope_count == 50_000 and total < 50_500
    assert count_shuffles(filtered, "Range (-50000") == 0


def test_batching_distributes_sort_across_tasks(cluster, tmp_path):
    cluster.conf.set("spark.sql.files.minPartitionNum", "1")
    records = (
        make_numbered_records(cluster, 40_000)
        .withColumn("body", rpad("body", 1_000, "x"))
        .coalesce(1)
    )
    materialized = materialize(
        records, "records", **{"compression": "none", "parquet.block.size": str(2**20)}
    )
    batches = list(
        ComplianceService(AcceptingReceiver()).call_in_waves(
            materialized, "POST", "/", 10
        )
    )
    rows_per_task = Counter()
    for file in tmp_path.rglob("fleetposture-waves-*/**/*.parquet"):
        rows_per_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert (len(batches), rows_per_task.total()) == (4, 40_000)
    assert max(rows_per_task.values()) < 20_000


def test_sync_limits_row_group_size_to_keep_reader_batches_small(
    cluster, office, tmp_path
):
    plan = SyncPlan.from_reply_log(cluster, office, test_mode=True)
    pairs = plan.stored_pairs.limit(1).withColumn(
        "user_seq", explode(expr("sequence(1L, 2500L)"))
    )
    assert (
        assemble_records(plan, materialize(pairs, "pairs"), None).records.count()
        == 2_500
    )
    files = map(pq.read_metadata, tmp_path.rglob("fleetposture-records-*/**/*.parquet"))
    assert (
        max(
            file.row_group(group).num_rows
            for file in files
            for group in range(file.num_row_groups)
        )
        == 1_000
    )


def test_large_inventory_record_build_uses_more_partitions_than_session_setting(
    cluster, long_inventory
):
    cluster.conf.set("spark.sql.shuffle.partitions", "1")
    devices = attach_deciding_rows(
        cluster.range(6_000).toDF("resource_id"), ["resource_id"], long_inventory
    )
    entries_per_task = count_entries_by_task(devices, "apps")
    assert sum(entries_per_task) == 600_000 and max(entries_per_task) < 250_000


def test_out_of_scope_hot_keys_do_not_trigger_second_scan(scope, software):
    apps = attach_deciding_rows(
        scope.filter("resource_id > 1"), ["resource_id"], software
    )
    assert sum("Range (0, 24012" in node for node in get_plan_nodes(apps)) == 1
    assert dict(apps.select("resource_id", "apps.name").collect()) == {
        2: ["0", "2", "1"],
        3: [],
    }
