"""CLI command handlers. Each handler's docstring is used as its help text."""

import logging
from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from fleetposture.cli.catalogue import STREAM_JOBS, discover_reports, parse_parameters
from fleetposture.errors import FleetPostureError, SourceUnavailable
from fleetposture.operators.input_order import top_n_per_key
from fleetposture.plans.evidence_pack import write_evidence_pack
from fleetposture.plans.gates import filter_valid
from fleetposture.plans.job import SyncOutputs, run_sync
from fleetposture.plans.payload import parse_rendered_records
from fleetposture.plans.register import (
    open_register,
    register_entries,
    with_change_type,
)
from fleetposture.plans.replay import replay_archive
from fleetposture.plans.run_log import RunLog
from fleetposture.plans.sync import SyncOptions, SyncPlan
from fleetposture.remote.personnel import PersonnelLookup
from fleetposture.sinks.datasets import write_dataset
from fleetposture.sinks.export import export_table
from fleetposture.site_config import SiteConfig
from fleetposture.sources import Location, Warehouse
from fleetposture.sources.cleaning import find_missing_columns
from fleetposture.sources.csv_files import read_files
from fleetposture.sources.layout import STANDARD_COLUMNS
from fleetposture.sources.snapshot import Snapshot
from fleetposture.sources.statements import sql_source
from fleetposture.streaming.feeds import read_feed

log = logging.getLogger(__name__)


def sync(arguments: Namespace, site: SiteConfig, warehouse: Warehouse) -> None:
    """Build, validate, write and deliver the compliance records."""
    defaults = SyncOutputs.under(
        arguments.output, test_mode=arguments.test_mode, stamp=arguments.resume
    )
    outputs = replace(
        defaults,
        merged=arguments.output_raw or defaults.merged,
        payload=arguments.output_payload or defaults.payload,
        rejected=arguments.output_rejected or defaults.rejected,
        deliveries=arguments.ledger or defaults.deliveries,
        compression=arguments.compression,
    )
    plan = _build_sync_plan(
        arguments,
        site,
        warehouse,
        test_mode=arguments.test_mode,
        sandbox=arguments.sandbox,
    )
    result = run_sync(
        plan,
        outputs,
        site.service,
        dry_run=arguments.dry_run,
        resume=bool(arguments.resume),
    )

    if arguments.register:
        register = open_register(warehouse.spark, arguments.register)
        version = register.commit(
            register_entries(parse_rendered_records(filter_valid(result.records)))
        )
        log.info(
            "Register: %s",
            dict(
                with_change_type(register, version).groupBy("change").count().collect()
            ),
        )


def progress(arguments: Namespace, site: SiteConfig, warehouse: Warehouse) -> None:
    """Show the progress of each phase of a running or finished sync."""
    progress_df = RunLog(warehouse.spark, arguments.log).progress().read()
    for row in (
        top_n_per_key(progress_df, "phase", desc("done")).orderBy("phase").collect()
    ):
        print(
            "{phase}: {done} of {total} done, {succeeded} succeeded, {failed} failed".format(
                **row.asDict()
            )
        )


def snapshot(arguments: Namespace, site: SiteConfig, warehouse: Warehouse) -> None:
    """Save a snapshot of the sync's source tables, retrying on failure."""
    Snapshot.take(warehouse, arguments.target).report().show(truncate=False)


def evidence(arguments: Namespace, site: SiteConfig, warehouse: Warehouse) -> None:
    """Write an audit evidence pack linking each deliverable control result to the source row that determined it."""
    audit_trail_df = write_evidence_pack(
        _build_sync_plan(arguments, site, warehouse), arguments.target
    )
    log.info(
        "Traced %d control results into %s", audit_trail_df.count(), arguments.target
    )


def check(arguments: Namespace, site: SiteConfig, warehouse: Warehouse) -> None:
    """Check that every source table is readable."""
    optional_tables = {
        entry.label for entry in warehouse.registry if not entry.required
    }
    failed_tables = []
    for name in (
        "directory_users",
        "devices",
        *(entry.label for entry in warehouse.registry),
    ):
        try:
            missing_columns = find_missing_columns(
                warehouse.raw(name), STANDARD_COLUMNS[name]
            )
            print(
                f"OK    {name}"
                + (
                    f" (read as null: {', '.join(missing_columns)})"
                    if missing_columns
                    else ""
                )
            )
        except SourceUnavailable as error:
            print(f"{'SKIP' if name in optional_tables else 'FAIL'}  {error}")
            if name not in optional_tables:
                failed_tables.append(name)
    if failed_tables:
        raise SourceUnavailable(f"A sync cannot run without {', '.join(failed_tables)}")


def export(arguments: Namespace, site: SiteConfig, warehouse: Warehouse) -> None:
    """Write a table as JSON."""
    table = arguments.table
    if warehouse.location(table) is None:
        warehouse = warehouse.with_tables(**{table: Location(table)})
    export_table(warehouse, table, arguments.limit, arguments.output)


def sql(arguments: Namespace, site: SiteConfig, warehouse: Warehouse) -> None:
    """Run a SQL statement against the site's tables or the catalog and output the result as text records."""
    _write_or_show(
        sql_source(
            warehouse.spark,
            warehouse,
            arguments.statement,
            arguments.catalog,
            arguments.schema,
        ),
        arguments,
    )


def replay(arguments: Namespace, site: SiteConfig, warehouse: Warehouse) -> None:
    """Rebuild a payload from a run's merged records under the current policy."""
    records_df = replay_archive(
        warehouse.spark,
        arguments.archive,
        arguments.output,
        site.policy,
        arguments.compression,
    )
    log.info("Wrote %d records to %s", records_df.count(), arguments.output)


def report(arguments: Namespace, site: SiteConfig, warehouse: Warehouse) -> None:
    """Compute one report."""
    report_fn = discover_reports()[arguments.name]
    _write_or_show(
        report_fn(
            warehouse.spark, warehouse, **parse_parameters(report_fn, arguments.set)
        ),
        arguments,
    )


def stream(arguments: Namespace, site: SiteConfig, warehouse: Warehouse) -> None:
    """Run a streaming job that updates its result as inventory files arrive."""
    job = STREAM_JOBS[arguments.job](warehouse, arguments.state, arguments.buckets)
    feed_dirs = dict(arguments.feed)
    if set(feed_dirs) != set(job.feeds):
        raise FleetPostureError(
            f"{arguments.job} needs a --feed for exactly these tables: {', '.join(job.feeds)}"
        )
    streams = (
        read_feed(warehouse.spark, label, feed_dirs[label], arguments.files_per_batch)
        for label in job.feeds
    )
    job.start(*streams, every=arguments.every).awaitTermination()
    _write_or_show(job.result(), arguments)


def _build_sync_plan(
    arguments: Namespace, site: SiteConfig, warehouse: Warehouse, **overrides: bool
) -> SyncPlan:
    if arguments.snapshot:
        warehouse = Snapshot.open(warehouse.spark, arguments.snapshot).in_place_of(
            warehouse
        )
    options = {"limit": arguments.limit, "full": arguments.full, **overrides}
    options["user_source"] = "roster" if arguments.roster_files else arguments.users
    if arguments.roster_files:
        warehouse = warehouse.with_tables(
            csv_files=read_files(warehouse.spark, arguments.roster_files, "roster")
        )
    if arguments.reply_log:
        return SyncPlan.from_reply_log(warehouse.spark, warehouse, **options)
    return SyncPlan(
        warehouse,
        SyncOptions(**options),
        site.service and PersonnelLookup(site.service),
    )


def _write_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        log.info(
            "Wrote %d rows to %s",
            write_dataset(df, arguments.output, arguments.format),
            arguments.output,
        )
    else:
        df.show()
