"""Rebuild a run's payload from its merged records, for example to see what additional signatures would match."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fleetposture.plans.archive import archive_key_columns, pairs_from_archive
from fleetposture.plans.job import OUTPUT_COMPRESSION, SyncOutputs, write_payload
from fleetposture.plans.payload import as_records, record_summary_exprs, record_features
from fleetposture.plans.sync import SyncPlan
from fleetposture.policy import Policy
from fleetposture.sinks.datasets import read_dataset, write_dataset
from fleetposture.sources import Source
from fleetposture.storage import materialize, create_scratch_folder

# Generic keywords that often appear in the product names of unlisted vendors.
EXTRA_ANTIVIRUS_SIGNATURES = ("antivirus", "malware")
EXTRA_PASSWORD_MANAGER_SIGNATURES = ("password",)


def replay_archive(
    spark: SparkSession,
    merged_path: str,
    payload_path: str,
    policy: Policy,
    compression: str | None = OUTPUT_COMPRESSION,
) -> DataFrame:
    """Rebuild records from an archive using ``policy``, then write and return them. No source tables are read."""
    archive = read_dataset(spark, merged_path)
    records = materialize(
        as_records(
            record_features(pairs_from_archive(archive), policy),
            archive_key_columns(archive),
        ),
        "records",
    )
    write_payload(records, payload_path, compression)
    return records


def payload_replay(
    spark: SparkSession,
    source: Source,
    more_antivirus: Sequence[str] = EXTRA_ANTIVIRUS_SIGNATURES,
    more_password_managers: Sequence[str] = EXTRA_PASSWORD_MANAGER_SIGNATURES,
) -> DataFrame:
    """Archive a full sync, replay it with additional signatures, and return each record's flags and security apps."""
    plan = SyncPlan.from_reply_log(spark, source)
    base_policy = plan.warehouse.policy
    policy = replace(
        base_policy,
        antivirus_signatures=(*base_policy.antivirus_signatures, *more_antivirus),
        password_manager_signatures=(
            *base_policy.password_manager_signatures,
            *more_password_managers,
        ),
    )
    outputs = SyncOutputs.under(create_scratch_folder(spark, "replay"))
    write_dataset(plan.archive(), outputs.merged, compression=outputs.compression)
    return replay_archive(spark, outputs.merged, outputs.payload, policy).selectExpr(
        *plan.record_key,
        *record_summary_exprs("personnel_id", "external_id"),
        "antivirusExplanation.antivirusApps AS antivirus_apps",
        "passwordManagerExplanation.passwordManagerApps AS password_manager_apps",
    )
