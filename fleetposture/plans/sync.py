"""The stages of a sync as DataFrames, each built lazily on first access."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetposture.concurrency import run_concurrently
from fleetposture.operators.frames import quoted
from fleetposture.operators.joins import lookup_join
from fleetposture.plans import people, scope
from fleetposture.plans.archive import to_archive_lines
from fleetposture.plans.deciding_rows import attach_deciding_rows
from fleetposture.plans.evidence import (
    PAYLOAD_COLUMNS_BY_TABLE,
    attach_evidence,
    tables_for_controls,
)
from fleetposture.plans.gates import validate_records
from fleetposture.plans.gathering import Gathering
from fleetposture.plans.matching import pair_users
from fleetposture.plans.merging import merge_inventory
from fleetposture.plans.payload import (
    with_sandbox_accounts,
    as_records,
    force_passing,
    record_features,
    with_features,
)
from fleetposture.remote.personnel import statuses_from_reply_log
from fleetposture.sources import Source, Warehouse
from fleetposture.storage import materialize

log = logging.getLogger(__name__)

PILOT_USERS = 1000


@dataclass(frozen=True)
class SyncOptions:
    """Options that control the scope of a sync and its record overrides.

    The default is a pilot run of the first ``limit`` users; ``full`` or a limit of 0 includes all users. ``test_mode``
    forces the monitored controls to pass, and ``sandbox`` rewrites email addresses to the sandbox domain.
    """

    user_source: Literal["directory", "roster"] = "directory"
    limit: int = PILOT_USERS
    full: bool = False
    test_mode: bool = False
    sandbox: bool = False

    def __post_init__(self) -> None:
        if self.user_source not in ("directory", "roster"):
            raise ValueError(f"Unknown user source {self.user_source!r}")
        if self.limit < 0:
            raise ValueError("The user limit cannot be negative")


@dataclass(frozen=True)
class SyncPlan:
    """A sync plan over ``warehouse``. Without a ``personnel`` check, every user is treated as current.

    The in-scope users and devices are small relative to the inventory and feed several downstream stages, so they are
    materialized on first access, unless disabled with ``read_once``.
    """

    warehouse: Warehouse
    options: SyncOptions = SyncOptions()
    personnel: people.PersonnelCheck | None = None
    store_stages: bool = True

    @classmethod
    def from_reply_log(
        cls, spark: SparkSession, source: Source, **options
    ) -> "SyncPlan":
        """Create a plan that reads employment statuses from ``personnel_replies``. Includes all users by default."""
        warehouse = Warehouse.of(spark, source)
        statuses_df = statuses_from_reply_log(warehouse.raw("personnel_replies"))
        return cls(
            warehouse,
            SyncOptions(**{"limit": 0, **options}),
            lambda emails_df: statuses_df,
        )

    @classmethod
    def unchecked(cls, spark: SparkSession, source: Source) -> "SyncPlan":
        """Create a plan for all users that skips the personnel check."""
        return cls(Warehouse.of(spark, source), SyncOptions(full=True))

    def read_once(self) -> "SyncPlan":
        """Return a copy that skips materializing early stages, for callers that read one of them only once."""
        return replace(self, store_stages=False)

    @property
    def from_roster(self) -> bool:
        return self.options.user_source == "roster"

    @property
    def user_key(self) -> tuple[str, ...]:
        return people.ROSTER_KEY if self.from_roster else people.DIRECTORY_KEY

    @property
    def record_key(self) -> tuple[str, ...]:
        return *self.user_key, "device_seq"

    @cached_property
    def users(self) -> DataFrame:
        """The users in scope. The limit applies before the personnel check, so former staff count toward it."""
        users_df = (
            people.roster_users(self.warehouse)
            if self.from_roster
            else people.directory_users(self.warehouse)
        )
        if self.options.full or not self.options.limit:
            return users_df
        return self._stage(
            users_df.orderBy(*self.user_key).limit(self.options.limit), "users"
        )

    @cached_property
    def addressed_users(self) -> DataFrame:
        return people.with_email(
            self.users,
            self.warehouse.policy.email_domain if self.options.sandbox else None,
        )

    @cached_property
    def checked_users(self) -> DataFrame:
        """All users with the result of the personnel check."""
        return people.with_status(self.addressed_users, self.personnel)

    @cached_property
    def active_users(self) -> DataFrame:
        if self.personnel is None:
            log.warning(
                "No personnel service is set: the personnel filter is skipped and all users are processed"
            )
            return self._stage(self.users, "users") if self.from_roster else self.users
        return self._stage(
            self.checked_users.filter(people.is_current()).drop("lookup_error"), "users"
        )

    @cached_property
    def devices(self) -> DataFrame:
        return scope.all_devices(self.warehouse)

    @cached_property
    def pulled_devices(self) -> DataFrame:
        """The devices of active users. A roster is authoritative, so its machines bypass the eligibility rules."""
        devices_df, users_df = run_concurrently(
            self.warehouse.spark, lambda: self.devices, lambda: self.active_users
        )
        if self.from_roster:
            return self._stage(
                scope.filter_by_assigned_machine(devices_df, users_df), "devices"
            )
        return self._stage(
            scope.filter_by_last_user(
                devices_df.filter(scope.passes(*scope.ELIGIBILITY_RULES)), users_df
            ),
            "devices",
        )

    @cached_property
    def scoped_devices(self) -> DataFrame:
        return self.pulled_devices.filter(
            scope.has_name_prefix(self.warehouse.policy.device_name_prefixes)
        )

    @cached_property
    def pairs(self) -> DataFrame:
        devices_df = self.scoped_devices
        return pair_users(self.active_users, devices_df)

    @cached_property
    def stored_pairs(self) -> DataFrame:
        return materialize(self.pairs, "pairs")

    @cached_property
    def gathering(self) -> Gathering:
        return Gathering.of(self.stored_pairs, self.record_key)

    @cached_property
    def gated_pairs(self) -> DataFrame:
        """The materialized pairs with ``rejection_reason``, computed before the records become too wide to shuffle."""
        return self.verdicts((), *map(quoted, self.pairs.columns)).drop(
            "personnel_id", "external_id", "has_apps"
        )

    def findings(self, controls: Sequence[str]) -> DataFrame:
        """Return pairs with identity and ``controls`` signals. Much cheaper than records, as no lists are built."""
        read_inventory = partial(
            self.warehouse.inventory,
            {"installed_software", *tables_for_controls(controls)},
        )
        pairs_df, inventory = run_concurrently(
            self.warehouse.spark, lambda: self.pairs, read_inventory
        )
        policy = self.warehouse.policy.limited_to(controls)
        return with_features(
            attach_evidence(pairs_df, inventory, policy, self.scoped_devices), controls
        )

    def verdicts(self, controls: Sequence[str], *extra_columns: str) -> DataFrame:
        """Return each pair's IDs, ``controls`` flags, ``extra_columns`` from the findings, and rejection reason."""
        flag_columns = (f"{control}_enabled" for control in controls)
        projected_df = self.findings(controls).selectExpr(
            "personnel_id", "external_id", "has_apps", *flag_columns, *extra_columns
        )
        materialized_df = materialize(projected_df, "findings")
        return validate_records(
            materialized_df,
            "personnel_id",
            "external_id",
            col("has_apps"),
            store_shared_ids=True,
        )

    def gated_by(self, ids_with_apps_df: DataFrame) -> DataFrame:
        """Compute and materialize ``gated_pairs`` from the precomputed distinct IDs of devices with an app."""
        identified_df = with_features(self.stored_pairs, controls=())
        flagged_df = lookup_join(
            identified_df,
            ids_with_apps_df.selectExpr("resource_id", "true AS has_apps"),
            "resource_id",
        )
        validated_df = validate_records(
            flagged_df,
            "personnel_id",
            "external_id",
            col("has_apps"),
            store_shared_ids=True,
        )
        return materialize(
            validated_df.select(*map(quoted, self.pairs.columns), "rejection_reason"),
            "gated-pairs",
        )

    def archive(self) -> DataFrame:
        """Return the merged records of all pairs in the archive format."""
        registry = self.warehouse.registry
        merged_df = merge_inventory(
            self.stored_pairs, self.record_key, self.warehouse.inventory(), registry
        )
        return to_archive_lines(merged_df, self.record_key, registry)

    def features(self, pairs_df: DataFrame) -> DataFrame:
        """Compute the payload features for the materialized ``pairs_df``."""
        return self.judged(
            attach_deciding_rows(
                pairs_df,
                self.record_key,
                self.warehouse.inventory(PAYLOAD_COLUMNS_BY_TABLE),
            )
        )

    def judged(self, pairs_with_lists_df: DataFrame) -> DataFrame:
        """Add features using the site's policy, then apply any test mode and sandbox overrides."""
        policy = self.warehouse.policy
        features_df = record_features(pairs_with_lists_df, policy)
        if self.options.test_mode:
            features_df = force_passing(features_df)
        return (
            with_sandbox_accounts(features_df, policy.email_domain)
            if self.options.sandbox
            else features_df
        )

    def records(self, pairs_df: DataFrame) -> DataFrame:
        """Build records for the materialized ``pairs_df``, with key columns first and any ``rejection_reason`` last."""
        return as_records(self.features(pairs_df), self.record_key)

    def _stage(self, df: DataFrame, label: str) -> DataFrame:
        return materialize(df, label) if self.store_stages else df
