"""Tests for API requests and retries. No sockets are opened; the host and token are fake."""

import http.client
import json
import os

import pytest
from pyspark.sql.functions import expr, lit, replace, spark_partition_id

from fleetposture.plans.delivery import open_ledger, push_records, summarize_push
from fleetposture.plans.gates import filter_valid
from fleetposture.plans.payload import RECORD_FIELDS, render_records
from fleetposture.plans.sync import SyncPlan
from fleetposture.remote.personnel import (
    statuses_from_reply_log,
    personnel_status_lookup,
)
from fleetposture.remote.service import ComplianceService
from fleetposture.remote.stand_ins import (
    AcceptingReceiver,
    ReplayReceiver,
    StoringReceiver,
)
from fleetposture.sinks.tables import KeyedTable
from fleetposture.sources import Warehouse
from tests.comparison import read_json_lines


@pytest.fixture(scope="module")
def records(spark, office):
    plan = SyncPlan.from_reply_log(spark, office)
    return render_records(plan.records(filter_valid(plan.gated_pairs)))


def test_reply_log_statuses_match_lookup_results(spark, awkward):
    columns = ("email", "status", "lookup_error")
    replies_df = Warehouse(spark, awkward).raw("personnel_replies")
    logged_statuses = {
        row.email: row[1:] for row in statuses_from_reply_log(replies_df).collect()
    }
    for email, *result in (
        personnel_status_lookup(spark, awkward).select(*columns).collect()
    ):
        assert tuple(result) == logged_statuses.get(email, (None, False))


def test_request_batches_respect_concurrency_limit(spark):
    requests_df = spark.range(1000, numPartitions=40).withColumn("body", lit("{}"))
    batches = ComplianceService(
        AcceptingReceiver(), requests_per_task=200
    ).call_in_waves(requests_df, "POST", "/", 3)
    batch_partitions = [
        dict(batch_df.select("id", spark_partition_id()).collect())
        for batch_df in batches
    ]
    assert [
        len(set(partition_by_id.values())) for partition_by_id in batch_partitions
    ] == [3, 3]
    assert sorted(
        request_id
        for partition_by_id in batch_partitions
        for request_id in partition_by_id
    ) == list(range(1000))


def test_each_record_is_sent_once_with_all_its_fields(records, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store")
    outcomes_df = push_records(
        records,
        ComplianceService(StoringReceiver(str(store_dir))),
        f"{store_dir}-outcomes",
    )
    assert outcomes_df.filter("ok").count() == outcomes_df.count() == 3
    bodies = [entry["record"] for entry in read_json_lines(store_dir)]
    assert [tuple(body) for body in bodies] == [RECORD_FIELDS] * 3
    assert len(RECORD_FIELDS) == 24 and bodies[0]["macAddress"] is None


def test_push_continues_on_error_and_summary_lists_first_failures(records, tmp_path):
    responses = expr(
        "array(struct(CASE external_id WHEN 'S1' THEN 201 WHEN '2' THEN 422 ELSE 403 END AS http_status))"
    )
    outcomes_df = push_records(
        records.withColumn("context", responses),
        ComplianceService(ReplayReceiver()),
        str(tmp_path),
    )
    errors = dict(outcomes_df.select("external_id", "error").collect())
    assert errors == {"S1": None, "2": "HTTP 422: {}", "S3": "HTTP 403: {}"}
    assert summarize_push(outcomes_df, listed=1).first() == (
        3,
        1,
        2,
        [("2", "email:ann@example.com", "gi2", 422)],
        1,
    )
    assert summarize_push(outcomes_df.filter("attempts < 0")).first() == (
        0,
        0,
        0,
        [],
        0,
    )


def test_second_push_retries_only_failed_records(records, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store")
    ledger_path = str(tmp_path_factory.mktemp("outcomes"))
    responses = expr("array(struct(IF(external_id = 'S3', 400, 201) AS http_status))")
    push_records(
        records.withColumn("context", responses),
        ComplianceService(ReplayReceiver()),
        ledger_path,
    )
    outcomes_df = push_records(
        records, ComplianceService(StoringReceiver(str(store_dir))), ledger_path
    )
    assert [entry["record"]["externalId"] for entry in read_json_lines(store_dir)] == [
        "S3"
    ]
    assert [row.ok for row in outcomes_df.collect()] == [True] * 3


def test_push_with_shared_ledger_sends_only_changed_records(records, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store")
    ledger_path = str(tmp_path_factory.mktemp("ledger"))
    push_records(records, ComplianceService(AcceptingReceiver()), ledger_path)
    updated_df = records.filter("external_id <> '2'").withColumn(
        "body", replace("body", lit("NW3"), lit("NW3B"))
    )
    outcomes_df = push_records(
        updated_df, ComplianceService(StoringReceiver(str(store_dir))), ledger_path
    )
    assert [entry["record"]["alias"] for entry in read_json_lines(store_dir)] == [
        "NW3B"
    ]
    assert dict(outcomes_df.select("external_id", "ok").collect()) == {
        "S1": True,
        "S3": True,
    }


def test_committed_batches_are_not_resent_after_interrupt(
    spark, tmp_path_factory, monkeypatch
):
    store_dir = tmp_path_factory.mktemp("store")
    ledger_path = str(tmp_path_factory.mktemp("ledger"))
    columns = ("external_id", "personnel_id", "alias", "body")
    records_df = spark.range(30).selectExpr(
        *(f"string(id) AS {name}" for name in columns)
    )
    service = ComplianceService(
        StoringReceiver(str(store_dir)), push_concurrency=2, requests_per_task=5
    )
    original_commit = KeyedTable.commit

    def commit_and_interrupt(*args):
        original_commit(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "commit", commit_and_interrupt)
        push_records(records_df, service, ledger_path)
    assert 0 < open_ledger(spark, ledger_path).read().count() < 30
    assert push_records(records_df, service, ledger_path).filter("ok").count() == 30
    assert sorted(entry["record"] for entry in read_json_lines(store_dir)) == list(
        range(30)
    )
