import json
import math
import re
import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import CALL_COMMAND_NAME

from fleetposture import storage
from fleetposture.concurrency import run_concurrently
from fleetposture.errors import FleetPostureError, OutputExists, SourceUnavailable
from fleetposture.sinks.datasets import read_dataset, write_dataset
from fleetposture.sinks.tables import (
    AppendTable,
    BucketSpec,
    KeyedTable,
    count_folders_to_keep,
)


@pytest.fixture
def rows(spark):
    return lambda **values: spark.createDataFrame(
        list(values.items()), "key string, value int"
    )


def test_write_dataset_does_not_overwrite_existing_output(rows, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(OutputExists):
        write_dataset(rows(a=1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["precious.txt"]


def test_read_dataset_rejects_incomplete_output(spark, tmp_path):
    (tmp_path / "part-0.json").write_text(json.dumps({"key": "a"}))
    with pytest.raises(SourceUnavailable):
        read_dataset(spark, str(tmp_path))


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in storage.materialize(rows(a=1), "test").inputFiles()
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_folder = Path(storage.create_scratch_folder(spark, "test"))
    with storage.scratch_scope(spark):
        scoped_folders = [
            storage.create_scratch_folder(spark, "test"),
            *run_concurrently(spark, lambda: storage.create_scratch_folder(spark, "x")),
        ]
        assert all(Path(folder).is_dir() for folder in scoped_folders)
    assert outer_folder.is_dir()
    assert not any(Path(folder).exists() for folder in scoped_folders)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(FleetPostureError, match="spark.checkpoint.dir"):
        storage.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "test"
        )


@pytest.mark.parametrize("max_folders", [1, 2, 16])
def test_read_applies_latest_change_per_key(spark, rows, tmp_path, max_folders):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_folders)
    table.commit(rows(a=1, b=1, c=1))
    table.commit(rows(a=2), withdrawals=rows(b=0, never_there=0))
    table.commit(rows(d=None))
    table.commit(rows(b=4), withdrawals=rows(c=0))
    assert dict(table.read().collect()) == {"a": 2, "b": 4, "d": None}
    assert dict(table.read(version=1).collect()) == {"a": 2, "c": 1}
    assert dict(table.read_versioned().select("key", "_version").collect()) == {
        "a": 1,
        "b": 3,
        "d": 2,
    }
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= max_folders


@pytest.mark.parametrize("commits", [100, 1_000, 100_000])
def test_compaction_write_amplification_is_logarithmic(commits):
    sizes, rows_written = [], commits
    for _ in range(commits):
        sizes.append(1)
        if len(sizes) > 16:
            num_to_keep = count_folders_to_keep(sizes, 16)
            sizes[num_to_keep:] = [sum(sizes[num_to_keep:])]
            rows_written += sizes[-1]
        assert len(sizes) <= 16
    assert rows_written <= commits * (1 + math.log2(commits / 16))


def test_compaction_does_not_rewrite_large_old_folders(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_folders=3)
    sizes = [50_000, *[1_000] * 8]
    for version, size in enumerate(sizes):
        table.commit(
            spark.range(size, numPartitions=1).selectExpr(
                f"xxhash64(id, {version}) AS id"
            )
        )
    assert (table.read().count(), table.read(version=4).count()) == (
        sum(sizes),
        sum(sizes[:5]),
    )
    assert len(table.changes.folders()) <= 3
    assert sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ) < 1.5 * sum(sizes)


def test_failed_compaction_leaves_table_unchanged(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for version in range(3):
        table.append(spark.range(version, version + 1), version)
    with pytest.raises(Exception, match="made-up failure"):
        table.compact(
            1,
            lambda df: df.selectExpr(
                "IF(id < 2, id, raise_error('made-up failure')) AS id"
            ),
        )
    assert (len(table.folders()), table.read().count()) == (3, 3)
    table.compact(1)
    assert (
        len(table.folders()),
        table.read().count(),
        table.read(up_to=1).count(),
    ) == (1, 3, 2)


def test_commit_is_atomic_and_idempotent(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.commit(rows(a=1), version=0)
    with pytest.raises(Exception, match="made-up failure"):
        table.commit(
            rows(a=2).selectExpr("key", "int(raise_error('made-up failure')) AS value"),
            version=1,
        )
    assert table.versions() == [0]

    table.commit(rows(a=3), version=1)
    table.commit(rows(a=4), version=1)
    assert dict(table.read().collect()) == {"a": 3}


def test_replace_groups_writes_only_changed_rows(spark, tmp_path):
    def make_members_df(*values):
        return spark.createDataFrame(values, "team string, seat int, name string")

    table = KeyedTable(spark, str(tmp_path), ["team", "seat"])
    table.commit(
        make_members_df(
            ("x", 1, None), ("x", 2, "old"), ("x", 3, "gone"), ("y", 1, "other")
        )
    )
    team_df = make_members_df(("x", 1, None), ("x", 2, "new"), ("x", 4, None))
    version = table.replace_groups(team_df, team_df, ["team"])
    assert sorted(table.read().collect()) == [
        ("x", 1, None),
        ("x", 2, "new"),
        ("x", 4, None),
        ("y", 1, "other"),
    ]
    assert dict(table.changes.read(version).select("seat", "_withdrawn").collect()) == {
        2: False,
        3: True,
        4: False,
    }


def test_read_prunes_buckets_across_many_commits(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), BucketSpec("id", 4))
    table.append(spark.range(40), 0)
    (first_commit_dir,) = tmp_path.iterdir()
    for version in range(1, 50):
        shutil.copytree(first_commit_dir, tmp_path / f"{version:010d}-copy")
    df = table.read(buckets=table.buckets.of(spark.range(7, 8)))
    assert df.filter("id = 7").count() == len(df.inputFiles()) == 50
    assert table.read(buckets=table.buckets.of(spark.range(0))).count() == 0


def test_read_lists_only_commits_in_version_range(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path), BucketSpec("id", 1))
    for version in (1, 2, 11):
        table.append(spark.range(version, version + 1), version)
    listed_paths, original_find = [], storage.find

    def spy_find(spark, pattern):
        listed_paths.extend(paths := original_find(spark, pattern))
        return paths

    monkeypatch.setattr(storage, "find", spy_find)
    assert sorted(table.read(1, 2, buckets=[0]).collect()) == [(1,), (2,)]
    assert {int(Path(path).parent.name.partition("-")[0]) for path in listed_paths} == {
        1,
        2,
    }


def test_materialized_result_is_readable_after_intermediate_cleanup(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(storage.materialize(spark.range(5), "test"))
        return intermediate_dfs[0]

    assert storage.materialize_and_clean_up(spark, "test", compute).count() == 5
    assert not any(
        storage.exists(spark, file) for file in intermediate_dfs[0].inputFiles()
    )


def test_listing_many_folders_uses_bounded_jvm_calls(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command
    names = [f"{i:04d}-é, x" for i in range(500)]
    for name in names:
        (tmp_path / name).mkdir()

    def spy_send_command(command, *args, **kwargs):
        calls.append(command.startswith(CALL_COMMAND_NAME))
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", spy_send_command)
    assert storage.find(spark, f"{tmp_path}/*-*") == [
        f"file:{tmp_path}/{name}" for name in names
    ]
    assert 0 < sum(calls) < 20
    assert (
        storage.find(spark, f"{tmp_path}/none")
        == storage.find(spark, f"{tmp_path}/none*")
        == []
    )
