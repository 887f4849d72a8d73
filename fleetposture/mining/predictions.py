"""Predict missing inventory values with models trained on the labelled rows.

Each model excludes a fifth of the labelled rows from training and marks them ``held_out``, so that its
accuracy can be evaluated directly from its output. Every row gets a prediction.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    expr,
    lit,
    regexp_extract_all,
)

from fleetposture.functions import signals
from fleetposture.functions.product_names import family_key
from fleetposture.functions.text import non_empty
from fleetposture.operators.joins import lookup_join
from fleetposture.operators.naive_bayes import predict_probabilities, fit_weights
from fleetposture.plans.evidence import devices_with_evidence
from fleetposture.sources import Source, Warehouse
from fleetposture.storage import materialize

HOLDOUT_MODULUS = 5

ENCRYPTION_PREDICTORS = (
    "cputype0",
    "build01",
    "operating_system_name_and0",
    "is_virtual_machine0",
)


def product_category_model(
    spark: SparkSession, source: Source, smoothing: float = 2.0
) -> DataFrame:
    """Predict each product name's most likely category, training on the tokens of manually labelled names.

    Names classified as antivirus or password tools reveal gaps in the signature lists.
    """
    software = (
        Warehouse.of(spark, source)
        .table("installed_software")
        .filter("product_name_0 <> ''")
    )
    product_categories = software.groupBy(
        col("product_name_0").alias("product_name"), "category_0"
    ).agg(F.min("row_seq").alias("row_seq"))
    label = F.min(non_empty("category_0"))
    products = product_categories.groupBy("product_name").agg(
        label.alias("label"), _is_holdout(label, F.min("row_seq")).alias("held_out")
    )
    products = materialize(
        products.withColumn("features", _name_features("product_name")), "names"
    )

    weights = fit_weights(
        products.filter("label IS NOT NULL AND NOT held_out"), smoothing
    )
    return products.join(
        predict_probabilities(products, "product_name", weights), "product_name", "left"
    ).selectExpr(
        "product_name",
        "label",
        "held_out",
        "chances[0].label AS predicted",
        "chances[0].chance AS confidence",
    )


def encryption_gap_model(
    spark: SparkSession, source: Source, smoothing: float = 20.0
) -> DataFrame:
    """Predict each device's ``risk`` of being unencrypted from hardware and OS, to rank those with unknown status."""
    unencrypted = ~signals.encryption()["enabled"]
    features = (
        expr(f"concat_ws('=', '{name}', string(device__{name}))")
        for name in ENCRYPTION_PREDICTORS
    )
    devices = devices_with_evidence(Warehouse.of(spark, source), "encryption").select(
        "device_seq",
        "resource_id",
        unencrypted.alias("unencrypted"),
        _is_holdout(unencrypted, col("resource_id")).alias("held_out"),
        array(*features).alias("features"),
    )
    devices = materialize(devices, "devices")

    train_df = devices.filter("unencrypted IS NOT NULL AND NOT held_out").selectExpr(
        "features", "unencrypted AS label"
    )
    probs = predict_probabilities(
        devices.select("features").distinct(),
        "features",
        fit_weights(train_df, smoothing),
    )
    risks = probs.selectExpr(
        "features",
        "aggregate(chances, 0D, (risk, c) -> IF(c.label, c.chance, risk)) AS risk",
    )
    return (
        lookup_join(devices, risks, "features").drop("features").fillna({"risk": 0.5})
    )


def _is_holdout(label: Column, split_key: Column) -> Column:
    return label.isNotNull() & (split_key % HOLDOUT_MODULUS == 0)


def _name_features(name: str) -> Column:
    """Return a name's tokens plus its family key, which lets a label generalize across spelling variants."""
    family = family_key(name)
    return array_append(
        regexp_extract_all(family, lit(r"[\p{L}\p{N}]+"), 0),
        concat(lit("family:"), family),
    )
