"""Sync diagnostics: row counts by stage, exclusion reasons and antivirus state summaries."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from fleetposture.functions.readings import product_label, product_state_label
from fleetposture.functions.text import normalize_text, non_empty
from fleetposture.operators.frames import (
    create_literal_df,
    union_by_name,
    union_with_label,
)
from fleetposture.operators.joins import anti_join, semi_join, lookup_join
from fleetposture.plans import scope
from fleetposture.plans.gates import (
    REJECTION_REASONS,
    SHARED_ID,
    is_usable_id,
    record_level_rejection_reason,
)
from fleetposture.plans.matching import machine_key
from fleetposture.plans.people import is_current
from fleetposture.plans.sync import SyncPlan
from fleetposture.sources import Source
from fleetposture.storage import materialize

log = logging.getLogger(__name__)

MAX_LISTED_ANTIVIRUS_STATES = 30


def stage_counts(plan: SyncPlan, validated_pairs: DataFrame) -> DataFrame:
    """Return a ``metric`` and its ``total`` for every stage of a sync, including zero counts."""
    has_prefix = scope.has_name_prefix(plan.warehouse.policy.device_name_prefixes)
    stages = [
        plan.users.selectExpr("count(*) AS users_read"),
        plan.active_users.selectExpr("count(*) AS users_active"),
        plan.pulled_devices.agg(
            count("*").alias("devices_pulled"),
            count_if(~has_prefix).alias("devices_dropped_prefix"),
            count_if(has_prefix).alias("devices_unmatched"),
        ),
        # Every in-scope row was counted as unmatched above, so subtract one for each matched machine.
        validated_pairs.select(machine_key())
        .distinct()
        .selectExpr("-count(*) AS devices_unmatched"),
        validated_pairs.selectExpr(
            "count(*) AS records_assembled",
            *(
                f"count_if(rejection_reason = '{reason}') AS {reason}"
                for reason in REJECTION_REASONS
            ),
            "count_if(rejection_reason IS NULL) AS records_valid",
        ),
    ]
    metrics = union_by_name(
        stage.unpivot([], stage.columns, "metric", "total") for stage in stages
    )
    return metrics.groupBy("metric").agg(F.sum("total").alias("total"))


def antivirus_states(plan: SyncPlan) -> DataFrame:
    """Count antivirus rows by product and raw state code for all in-scope devices, matched or not."""
    products = semi_join(
        plan.warehouse.table("antivirus_product"), plan.scoped_devices, "resource_id"
    )
    state_counts = products.groupBy(
        product_label("display_name0").alias("display_name"),
        col("product_state0").alias("product_state"),
    ).agg(count("*").alias("row_count"), F.min("row_seq").alias("first_seq"))
    return materialize(state_counts, "antivirus-states")


def most_common_states(
    states: DataFrame, listed: int = MAX_LISTED_ANTIVIRUS_STATES
) -> DataFrame:
    """Return the ``listed`` largest groups with their decoded state codes, breaking ties by first occurrence."""
    group_count = states.selectExpr("count(*)").scalar()
    top_states = states.orderBy(desc("row_count"), "first_seq").limit(listed)
    sorted_states = sort_array(
        collect_list(struct(-col("row_count"), "first_seq", struct("*").alias("state")))
    )
    return (
        top_states.agg(posexplode(sorted_states["state"]))
        .select("pos", "col.*")
        .select(
            (col("pos") + 1).alias("position"),
            "display_name",
            "product_state",
            "row_count",
            product_state_label(col("product_state")).alias("decoded"),
            greatest(group_count - listed, lit(0)).alias("groups_left_out"),
        )
    )


def run_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row counts for each stage of a full sync, without building its records."""
    plan = SyncPlan.from_reply_log(spark, source)
    return stage_counts(plan, plan.verdicts((), "resource_id", "device_name"))


def personnel_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count the accounts that the personnel check keeps, excludes, or drops because of lookup errors."""
    users = SyncPlan.from_reply_log(spark, source).checked_users
    total = count("*")
    active = count_if(is_current())
    errors = count_if("lookup_error")
    return users.agg(
        total.alias("user_count"),
        active.alias("active"),
        (total - active - errors).alias("excluded"),
        errors.alias("lookup_errors"),
    )


def av_state_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Return counts for every in-scope antivirus product and state code, with overall group and row totals."""
    states = antivirus_states(SyncPlan.from_reply_log(spark, source).read_once())
    totals = states.selectExpr(
        "struct(count(*) AS total_groups, sum(row_count) AS total_rows)"
    ).scalar()
    return states.withColumn("totals", totals).select(*states.columns, "totals.*")


def av_state_top_k(
    spark: SparkSession, source: Source, listed: int = MAX_LISTED_ANTIVIRUS_STATES
) -> DataFrame:
    """Return the most common antivirus products and state codes, for checking that the codes decode correctly."""
    return most_common_states(
        antivirus_states(SyncPlan.from_reply_log(spark, source).read_once()), listed
    )


def external_id_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find external ids shared by otherwise valid records, with counts to tell clones from duplicate accounts."""
    findings = SyncPlan.from_reply_log(spark, source).findings(())
    return (
        findings.filter(
            record_level_rejection_reason(
                "personnel_id", "external_id", col("has_apps")
            ).isNull()
        )
        .groupBy("external_id")
        .agg(
            count("*").alias("record_count"),
            count_distinct("resource_id").alias("device_count"),
            count_distinct("personnel_id").alias("person_count"),
            F.min("device_seq").alias("first_device_seq"),
        )
        .filter("record_count > 1")
    )


def external_id_repairs(spark: SparkSession, source: Source) -> DataFrame:
    """Propose an alternative device id for delivering each record rejected for a duplicate external id.

    The directory id is tried before the resource id. ``proposed_id`` is null if both would collide with other
    records, as when one device is paired with several accounts.
    """
    validation_results = SyncPlan.from_reply_log(spark, source).verdicts(
        (),
        "user_seq",
        "device_seq",
        "array(device__aad_device_id, string(resource_id)) AS other_ids",
    )
    has_collision = equal_null("rejection_reason", lit(SHARED_ID))
    candidate_ids = array_union(
        array("external_id"), when(has_collision, col("other_ids")).otherwise(array())
    )
    eligible = validation_results.filter(has_collision | isnull("rejection_reason"))
    candidates = eligible.select("*", posexplode(candidate_ids).alias("rank", "id"))
    unique_ids = (
        candidates.filter(is_usable_id("id")).groupBy("id").count().filter("count = 1")
    )
    return (
        lookup_join(candidates.filter(has_collision), unique_ids, "id")
        .groupBy("user_seq", "device_seq", "external_id")
        .agg(min_by("id", when(isnotnull("count"), col("rank"))).alias("proposed_id"))
    )


def registry_load(spark: SparkSession, source: Source) -> DataFrame:
    """Report each registered table's state (loaded, empty or absent) and size for the in-scope devices."""
    plan = SyncPlan.from_reply_log(spark, source).read_once()
    states = plan.warehouse.despite_lost_tables(
        lambda: materialize(_table_states(plan), "registry")
    )
    for entry in states.filter("state = 'empty'").collect():
        log.warning("Table %s has no rows for the devices in scope", entry.label)
    return states


def _table_states(plan: SyncPlan) -> DataFrame:
    spark = plan.warehouse.spark
    available_tables = {
        label: table
        for label, table in plan.warehouse.inventory().items()
        if table is not None
    }
    table_sizes = (
        union_with_label(available_tables, "label", "resource_id")
        .groupBy("label", "resource_id")
        .count()
        .join(plan.scoped_devices.select("resource_id").distinct(), "resource_id")
        .groupBy("label")
        .agg(F.sum("count").alias("row_count"), count("*").alias("device_count"))
    )
    registry = plan.warehouse.registry
    entries = create_literal_df(
        spark,
        ({"label": entry.label, "required": entry.required} for entry in registry),
    )
    entries = entries.withColumn("found", col("label").isin(*available_tables))
    return entries.join(table_sizes, "label", "left").selectExpr(
        "label",
        "required",
        "CASE WHEN NOT found THEN 'absent' WHEN row_count IS NULL THEN 'empty' ELSE 'loaded' END AS state",
        "IF(found, coalesce(row_count, 0), NULL) AS row_count",
        "IF(found, coalesce(device_count, 0), NULL) AS device_count",
    )


def device_exclusion_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first failed check for every device row that a full sync excludes."""
    plan = SyncPlan.from_reply_log(spark, source)
    user_names = plan.active_users.selectExpr(
        "user__user_name0 AS user_name"
    ).distinct()
    normalized_name = non_empty(normalize_text("user_name")).alias("folded_name")

    devices = anti_join(plan.devices, plan.pairs, "device_seq").select(
        "*", normalized_name
    )
    devices = lookup_join(
        devices, user_names.withColumn("spelled_alike", lit(True)), "user_name"
    )
    devices = lookup_join(
        devices,
        user_names.select(normalized_name, lit(True).alias("folded_alike")).distinct(),
        "folded_name",
    )

    user_mismatch_reason = (
        when(isnull("folded_name"), "no_user")
        .when(col("folded_alike"), "user_spelling")
        .otherwise("no_active_user")
    )
    reason = coalesce(
        when(isnull("spelled_alike"), user_mismatch_reason),
        *(when(~scope.passes(rule), rule) for rule in scope.ELIGIBILITY_RULES),
        when(
            ~scope.has_name_prefix(plan.warehouse.policy.device_name_prefixes),
            "name_prefix",
        ),
        lit("unmatched"),
    )
    return devices.select("device_seq", "resource_id", reason.alias("reason"))
