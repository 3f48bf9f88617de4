"""Next-day prediction of device overheating alerts."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from emberlog.functions import zero_if_null
from emberlog.functions.time import DAY, period_index
from emberlog.jobs.telemetry import (
    degrees_over_threshold,
    plausible_temperature,
    read_devices,
    read_readings,
)
from emberlog.plans.lineage import cached, materialize

# Feature clipping bounds: degrees from the threshold and days of inactivity. Larger values add no signal.
_COLD_MARGIN = 15
_LONG_SILENCE = 4
_REGULARIZATION = 0.01


def overheat_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each device's alert probability for the latest day, alongside the actual outcome.

    A logistic regression is trained on the previous day's labels, with features from the days before
    it, and then scores the latest day. If the history is too short or the labels have only one class,
    the risk falls back to the device's smoothed fraction of days with an alert.
    """
    devices = materialize(read_devices(spark, data_dir))
    daily_stats = materialize(_aggregate_device_days(read_readings(spark, data_dir)))
    first_day, test_day = daily_stats.agg(
        zero_if_null(F.min("day")), zero_if_null(F.max("day"))
    ).first()
    history = devices.join(daily_stats, "record_key", "left")

    risk = col("alert_share")
    with cached(_build_examples(history, first_day, test_day - 1)) as training:
        if (
            test_day - first_day >= 2
            and training.select("alerted").distinct().count() == 2
        ):
            risk = _fit_risk_model(training)
    return _build_examples(history, first_day, test_day).select(
        "record_key", "alerted", risk.alias("risk")
    )


def _aggregate_device_days(readings: DataFrame) -> DataFrame:
    return readings.groupBy(
        "record_key", period_index("record_time", DAY).alias("day")
    ).agg(
        count("*").alias("readings"),
        F.max("temperature").alias("temperature"),
        avg(plausible_temperature()).alias("mean_temperature"),
    )


def _build_examples(history: DataFrame, first_day: int, label_day: int) -> DataFrame:
    """Build one example per device: whether it alerted on `label_day`, with features from earlier days only."""

    def if_prior_day(value: Column) -> Column:
        return when(col("day") < label_day, value)

    history_days = max(label_day - first_day, 1)
    alert_share = (count_if(if_prior_day(degrees_over_threshold() > 0)) + 0.5) / (
        history_days + 1
    )
    margin = avg(if_prior_day(col("mean_temperature") - col("temperature_threshold")))
    features = array(
        alert_share,
        least(greatest(margin, lit(-_COLD_MARGIN)), lit(_COLD_MARGIN)),
        log1p(zero_if_null(F.sum(if_prior_day(col("readings")))) / history_days),
        least(label_day - F.max(if_prior_day(col("day"))), lit(_LONG_SILENCE)),
    )
    return history.groupBy("record_key").agg(
        (
            count_if((col("day") == label_day) & (degrees_over_threshold() > 0)) > 0
        ).alias("alerted"),
        alert_share.alias("alert_share"),
        features.alias("features"),
    )


def _fit_risk_model(training: DataFrame) -> Column:
    labelled = training.select(
        col("alerted").cast("double").alias("label"),
        array_to_vector("features").alias("features"),
    )
    model = LogisticRegression(regParam=_REGULARIZATION, tol=1e-4).fit(labelled)
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, model.intercept)))
