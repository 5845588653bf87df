"""Early-retention propensity: which new installs will still be active 3+ days later.

Features use only what is known within 24 hours after the anchor install:
the app, whether the install is organic, and counts over the first day's
activity.  The label is ``day3_plus`` of the retention flags.  A logistic
regression from Spark ML is trained on installs before a cutoff and scores the
installs of the 14 days from it; training and scoring are distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortis.functions import SECONDS_PER_DAY
from cohortis.functions.columns import epoch_seconds
from cohortis.operators.retention import DEVICE_KEYS, retention_flags

SCORING_DAYS = 14

# Apps are hashed into so many features, however many there are.
APP_SLOTS = 1024

NUMERIC_FEATURES = [
    "events_1d",
    "matched_events_1d",
    "event_names_1d",
    "purchases_1d",
    "active_hours_1d",
    "last_offset_1d",
    "organic",
]


def first_day_features(ev: DataFrame, rows: DataFrame) -> DataFrame:
    """Per anchored device: flags, install time and first-day activity features.

    ``ev`` is the raw log (for event names and annotations) and ``rows`` its
    attribution rows; both describe the same records.
    """
    flags = retention_flags(rows)
    activity = (
        ev.select(
            F.coalesce("app_id", F.lit("NULL")).alias("app_id"),
            F.coalesce("ios_ifa", "android_id", "open_udid", F.lit("NULL")).alias("device_id"),
            F.coalesce("network_id", F.lit("NULL")).alias("act_network"),
            F.coalesce("site_id", F.lit("NULL")).alias("act_site"),
            "event_name",
            F.col("event_annotation").eqNullSafe("iap").alias("purchase"),
            F.col("event_annotation").eqNullSafe("install").alias("install_row"),
            epoch_seconds("timestamp").alias("t"),
        )
        .where(~F.col("install_row") & F.col("t").isNotNull())
        .drop("install_row")
        .distinct()
    )
    # An inner join lets adaptive execution split a hot device on either side; devices without activity come back after it.
    offset = F.try_subtract("t", "install_time")
    first_day = flags.join(activity, DEVICE_KEYS).where((offset > 0) & (offset <= SECONDS_PER_DAY))
    matched = (F.col("act_network") == F.col("network_id")) & (F.col("act_site") == F.col("site_id"))
    counted = first_day.groupBy(*DEVICE_KEYS).agg(
        F.count("*").cast("double").alias("events_1d"),
        F.count_if(matched).cast("double").alias("matched_events_1d"),
        F.count_distinct("event_name").cast("double").alias("event_names_1d"),
        F.count_if("purchase").cast("double").alias("purchases_1d"),
        F.count_distinct(F.floor(offset / 3600)).cast("double").alias("active_hours_1d"),
        (F.max(offset) / SECONDS_PER_DAY).alias("last_offset_1d"),
    )
    return (
        flags.join(counted, DEVICE_KEYS, "left")
        .withColumn("organic", (F.col("network_id") == F.lit("NULL")).cast("double"))
        .fillna(0.0, subset=NUMERIC_FEATURES)
    )


def _pipeline() -> Pipeline:
    app_vec = FeatureHasher(inputCols=["app_id"], outputCol="app_vec", numFeatures=APP_SLOTS)
    assembler = VectorAssembler(inputCols=[*NUMERIC_FEATURES, "app_vec"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    return Pipeline(stages=[app_vec, assembler, model])


def train_and_score(features: DataFrame, cutoff: int) -> DataFrame:
    """Fits on installs before ``cutoff`` and scores installs in [cutoff, cutoff + 14 days)."""
    labelled = features.withColumn("label", F.col("day3_plus").cast("double"))
    train = labelled.where(F.col("install_time") < cutoff)
    score_set = labelled.where(
        (F.col("install_time") >= cutoff) & (F.col("install_time") < cutoff + SCORING_DAYS * SECONDS_PER_DAY)
    )
    fitted = _pipeline().fit(train)
    return fitted.transform(score_set).select(
        *DEVICE_KEYS, vector_to_array("probability")[1].cast("double").alias("score")
    )


def default_cutoff(features: DataFrame) -> int:
    """Cutoff leaving the scored window three days before the latest install, so labels are observable."""
    latest = features.where(F.col("install_time").between(0, 253402300799)).agg(F.max("install_time")).first()[0]
    return int(latest) - (SCORING_DAYS + 3) * SECONDS_PER_DAY if latest is not None else 0
