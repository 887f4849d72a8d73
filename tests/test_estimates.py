"""Tests for estimation, sampling and prediction jobs, validated against exact results and held-out rows."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from fleetposture.mining.baskets import software_profile_clusters
from fleetposture.mining.machines import similar_device_inventories
from fleetposture.mining.predictions import encryption_gap_model, product_category_model
from fleetposture.reports.audits import audit_sample
from fleetposture.reports.estimates import (
    approx_noisy_devices,
    approx_report_lag_quantiles,
    approx_software_reach,
)
from fleetposture.reports.software import software_name_families
from fleetposture.sources import Warehouse
from fleetposture.specification import build_sql
from tests.comparison import query
from tests.fleets import device

OPEN_ENDED = [
    approx_report_lag_quantiles,
    approx_software_reach,
    audit_sample,
    encryption_gap_model,
    product_category_model,
    similar_device_inventories,
    software_name_families,
    software_profile_clusters,
]


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request, sample_data):
    return sample_data / request.param


@pytest.fixture(params=["sample", "awkward"])
def folder(request, sample_data, awkward):
    return sample_data / "sf0.1" if request.param == "sample" else awkward


@pytest.mark.parametrize("job", OPEN_ENDED)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        audit_sample,
        encryption_gap_model,
        product_category_model,
        software_profile_clusters,
    ],
)
def test_result_is_independent_of_partitioning_and_row_order(spark, sample_data, job):
    warehouse = Warehouse.of(spark, sample_data / "sf0.01")
    shuffled = {
        name: df.repartition(5, F.hash("row_seq")).sortWithinPartitions(
            xxhash64("row_seq")
        )
        for name, df in warehouse.tables(
            ["devices", "bitlocker", "installed_software"], raw=True
        ).items()
    }
    assert sorted(job(spark, warehouse.with_tables(**shuffled)).collect()) == sorted(
        job(spark, warehouse).collect()
    )


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    lags = dict(
        query(
            folder,
            f"""SELECT table_name, list_sort(list((epoch_us(__loaded_at) - epoch_us(scanned_at)) / 1e6))
            FROM ({build_sql("inventory_rows")}) WHERE scanned_at IS NOT NULL GROUP BY ALL""",
        )
    )
    rows = approx_report_lag_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (name, pct) for name in sorted(lags) for pct in (50, 90, 95, 99)
    ]
    for name, pct, count, lag in rows:
        min_rank = bisect_left(lags[name], lag) + 1
        max_rank = bisect_right(lags[name], lag)
        tolerance = 1 + count / 1000
        assert count == len(lags[name]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_detects_heavy_hitter_spread_among_many_distinct_ids(spark, tables):
    rows = [
        (-1 if i % 500 == 0 else -2 if i % 1100 == 1 else i,) for i in range(50_000)
    ]
    actual = approx_noisy_devices(spark, tables(windows_update=rows)).collect()
    assert actual == [("windows_update", -1, 100, 50_000)]


def test_software_family_uses_most_common_spelling_and_counts_distinct_devices(
    spark, tables
):
    folder = tables(
        installed_software=[
            (1, "Acme Notes"),
            (2, "Acme Notes"),
            (2, "Acme Notes"),
            (2, "ACME NOTES"),
            (3, "Acme Notes (x64)"),
            (3, "Acme Mail"),
            (None, "Acme Mail 2024"),
            (4, "NULL"),
        ]
    )
    assert sorted(
        software_name_families(spark, folder).drop("family_key").collect()
    ) == [
        ("ACME NOTES", "Acme Notes", 3, 1, 3),
        ("Acme Mail", "Acme Mail", 1, 1, 1),
        ("Acme Notes", "Acme Notes", 3, 2, 3),
        ("Acme Notes (x64)", "Acme Notes", 3, 1, 3),
    ]


def test_category_model_meets_held_out_accuracy_threshold(spark, sample):
    rows = product_category_model(spark, sample).collect()
    held_out = [row for row in rows if row.held_out]
    assert all(0 <= row.confidence <= 1 for row in rows)
    assert len(held_out) >= 100
    assert sum(row.predicted == row.label for row in held_out) >= 0.75 * len(held_out)


def test_held_out_labels_do_not_leak_into_training(spark, tables):
    def predict(*labelled: tuple) -> list:
        rows = [
            {"row_seq": seq, "product_name_0": name, "category_0": label}
            for seq, name, label in labelled
        ]
        return sorted(
            product_category_model(spark, tables(installed_software=rows))
            .drop("label")
            .collect()
        )

    training = [
        (1, "Acme Player", "media"),
        (2, "Acme Ledger", "finance"),
        (3, "Acme Ledger", "office"),
        (4, "?", ""),
    ]
    predictions = predict(*training, (5, "Other Ledger", "media"))
    assert predictions == predict(*training, (5, "Other Ledger", "secret"))
    assert predictions[-1][:3] == ("Other Ledger", True, "finance")
    assert predict((-5, "Other Ledger", "media")) == [
        ("Other Ledger", True, None, None)
    ]


def test_encryption_gap_model_meets_held_out_auc_threshold(spark, sample):
    rows = encryption_gap_model(spark, sample).collect()
    neg = sorted(row.risk for row in rows if row.held_out and not row.unencrypted)
    pos = [row.risk for row in rows if row.held_out and row.unencrypted]
    auc = sum(bisect_left(neg, risk) + bisect_right(neg, risk) for risk in pos) / (
        2 * len(neg) * len(pos)
    )
    assert all(0 <= row.risk <= 1 for row in rows)
    assert auc >= (0.7 if len(neg) + len(pos) >= 2000 else 0.6)


def test_risk_defaults_to_one_half_without_training_rows(spark, tables):
    folder = tables(
        devices=[device(5), device(6), device(None)], bitlocker=[(5, "0", "0")]
    )
    assert sorted(encryption_gap_model(spark, folder).collect()) == [
        (1, 5, True, True, 0.5),
        (2, 6, None, False, 0.5),
        (3, None, None, False, 0.5),
    ]


@pytest.mark.parametrize("products", [["Same"] * 3, [f"Own {i}" for i in range(60)]])
def test_indistinguishable_devices_share_a_cluster(spark, tables, products):
    rows = software_profile_clusters(
        spark, tables(installed_software=list(enumerate(products)))
    ).collect()
    assert [row[1:] for row in rows] == [(0, 0.0)] * len(products)
