"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from fleetposture.operators.joins import semi_join, lookup_join
from fleetposture.operators.similar_sets import find_similar_sets
from fleetposture.plans import rehearsals, stages
from fleetposture.plans.assembly import count_inventory_rows
from fleetposture.plans.deciding_rows import DecidingRows, attach_deciding_rows
from fleetposture.plans.evidence import attach_evidence
from fleetposture.plans.gates import validate_records
from fleetposture.plans.gathering import Gathering
from fleetposture.plans.matching import pair_by_account
from fleetposture.plans.merging import merge_inventory
from fleetposture.plans.sync import SyncPlan
from fleetposture.reports import signals
from fleetposture.sources import Warehouse
from tests.fleets import at


@pytest.fixture
def large_cluster(spark):
    """Return a session that simulates large tables by disabling auto-broadcast and lowering the AQE skew thresholds."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.shuffle.partitions": "40",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def skewed(large_cluster) -> DataFrame:
    range_df = large_cluster.range(90_000, numPartitions=8)
    return range_df.selectExpr(
        "xxhash64(id) AS id", "string(IF(id % 3 = 0, 0, id)) AS key"
    )


def get_executed_plan(df: DataFrame) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_plan_nodes(df: DataFrame) -> list[str]:
    return re.findall(r"^[ :]*[+:]- .*", get_executed_plan(df), re.MULTILINE)


def get_ancestor_nodes(nodes: list[str], index: int) -> list[str]:
    """Return the ancestors (downstream operators) of the node at ``index`` in a printed plan."""
    ancestors, depth = [], nodes[index].index("-")
    for node in reversed(nodes[:index]):
        if (indent := node.index("-")) < depth:
            ancestors.append(node)
            depth = indent
    return ancestors


def max_task_share(df: DataFrame) -> float:
    rows_per_task = Counter(
        df.select(spark_partition_id().alias("task"), "*").toArrow()["task"].to_pylist()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def capture_explain_output(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_skew_join_applies_between_aggregations_on_join_key(skewed):
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max("id"), F.max("count"))
    )
    assert "skew=true" in get_executed_plan(semi_join(skewed, skewed, "key"))


def test_pair_by_account_splits_skewed_account_across_tasks(skewed):
    users_df = skewed.selectExpr(
        "key AS user__user_name0", "'corp' AS user__windows_nt_domain0"
    ).distinct()
    devices_df = skewed.selectExpr(
        "id AS device_seq",
        "key AS device__user_name0",
        "'corp' AS device__user_domain0",
    )
    assert max_task_share(pair_by_account(users_df, devices_df)) < 0.1


@pytest.mark.parametrize("crowded_id", ["0", "NULL"])
def test_merge_inventory_splits_hot_or_null_key_across_tasks(skewed, crowded_id):
    pairs_df = skewed.selectExpr(
        "id", f"IF(key = '0', {crowded_id}, bigint(key)) AS resource_id"
    )
    services_df = skewed.selectExpr(
        "bigint(key) AS row_seq", "bigint(key) AS resource_id", "key AS name"
    ).distinct()
    records_df = merge_inventory(pairs_df, ["id"], {"device_services": services_df})
    assert max_task_share(records_df) < 0.1
    assert (
        records_df.filter(
            "device_services.row_seq = array_compact(array(resource_id))"
        ).count()
        == 90_000
    )


def test_no_shuffle_after_collect_list(large_cluster, office):
    plan = SyncPlan.from_reply_log(large_cluster, office)
    nodes = get_plan_nodes(plan.records(plan.stored_pairs))
    collect_list_index = next(
        i for i, node in enumerate(nodes) if "collect_list" in node
    )
    assert not any(
        "Exchange" in node for node in get_ancestor_nodes(nodes, collect_list_index)
    )


def test_validate_records_uses_skew_join_for_skewed_serial(skewed):
    plan = get_executed_plan(
        validate_records(
            skewed.withColumn("owner", lit("someone")), "owner", "key", lit(True)
        )
    )
    assert "skew=true" in plan and "Window" not in plan


def test_app_list_ranks_hot_key_in_multiple_blocks(spark):
    software_df = spark.range(30_000).selectExpr(
        "id * 100 AS row_seq",
        "IF(id < 25000, 1L, id) AS resource_id",
        "string(id) AS product_name_0",
    )
    apps_df = signals.app_list(
        spark, Warehouse(spark, locations={"installed_software": software_df})
    )
    assert "_cell" in get_executed_plan(apps_df)
    assert (
        apps_df.filter("position = IF(resource_id = 1, bigint(name) + 1, 1)").count()
        == apps_df.count()
        == 30_000
    )


def test_records_are_built_without_python_udfs_or_nested_loop_joins(
    spark, office, capsys
):
    plan = SyncPlan.from_reply_log(spark, office).read_once()
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        capture_explain_output(plan.records(plan.pairs), capsys),
    )


def test_eligibility_and_snapshot_filters_are_pushed_down(spark, office, capsys):
    snapshot = Warehouse(spark, office).as_of(at(days=30))
    (pushed_filters,) = re.findall(
        "PushedFilters: .*",
        capture_explain_output(stages.eligible_devices(spark, snapshot), capsys),
    )
    assert all(
        name in pushed_filters
        for name in ("is_virtual_machine0", "decommissioned0", "__loaded_at")
    )


def test_small_scope_is_semi_joined_before_inventory_aggregation(spark, office):
    warehouse = Warehouse(spark, office)
    devices_df = warehouse.table("devices").select("row_seq", "resource_id")
    inventory = warehouse.inventory(["bitlocker", "installed_software"])
    merged_df, deciding_rows_df = (
        attach(devices_df, ["row_seq"], inventory)
        for attach in (merge_inventory, attach_deciding_rows)
    )
    for df in (
        merged_df,
        deciding_rows_df,
        attach_evidence(devices_df, inventory, scope=devices_df),
    ):
        nodes = get_plan_nodes(df)
        semi_join_indices = [i for i, node in enumerate(nodes) if "LeftSemi" in node]
        assert len(semi_join_indices) == len(inventory)
        assert all(
            any("partial_" in node for node in get_ancestor_nodes(nodes, i))
            for i in semi_join_indices
        )


def test_signal_prunes_unused_columns(spark, office, capsys):
    assert set(
        re.findall(
            "ReadSchema: (.*)",
            capture_explain_output(
                signals.password_manager_signal(spark, office), capsys
            ),
        )
    ) == {
        "struct<row_seq:bigint,resource_id:bigint>",
        "struct<row_seq:bigint,resource_id:bigint,product_name_0:string>",
    }


def test_sync_scans_software_twice_but_aggregates_and_serializes_once(
    spark, office, written_plans
):
    rehearsals.device_sync(spark, office)
    plans = "".join(written_plans)
    assert len(re.findall(r"FileScan parquet \[[^]]*product_name_0#", plans)) == 2
    assert (
        sum("StructsToJson" in plan and "appList" in plan for plan in written_plans)
        == 1
    )
    assert sum("collect_list(installed_software" in plan for plan in written_plans) == 1


def test_rescans_and_repeated_service_values_are_deduplicated_before_aggregation(spark):
    scans_df = spark.range(30_000).selectExpr(
        "id AS row_seq", "id % 2 AS resource_id", "string(id % 3) AS text"
    )
    tables = {
        "installed_software": scans_df.withColumnRenamed("text", "product_name_0"),
        "device_services": scans_df.withColumnRenamed("text", "name"),
    }
    resource_ids_df = spark.range(1).selectExpr("id AS resource_id")
    inventory = Warehouse(spark, locations=tables).inventory(tables)
    deciding_rows = DecidingRows.of(inventory, resource_ids_df)
    row_counts_df = count_inventory_rows(inventory, resource_ids_df)
    assert deciding_rows.entries.count() == 6
    assert sorted(row_counts_df.collect()) == [
        (0, "device_services", 15_000, False),
        (0, "installed_software", 15_000, True),
    ]
    record_df = deciding_rows.attach(
        resource_ids_df, Gathering.of(resource_ids_df, ["resource_id"])
    )
    apps, services = record_df.select("apps.name", "services.name").first()
    assert (apps, services) == (["0", "2", "1"], ["0", "2", "1"] * 5_000)


def test_pairs_of_many_identical_sets_are_spread_across_tasks(spark):
    members_df = spark.range(3_000 * 12).selectExpr(
        "id DIV 12 AS id", "xxhash64(id % 12) AS token"
    )
    pairs_df = find_similar_sets(members_df, 0.8).withColumn(
        "task", spark_partition_id()
    )
    pairs_per_task = [
        row["count"] for row in pairs_df.groupBy("task").count().collect()
    ]
    assert sum(pairs_per_task) == 3_000 * 2_999 / 2
    assert max(pairs_per_task) < sum(pairs_per_task) / 5
