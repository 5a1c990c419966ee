"""Users over time: the history of their attributes, and who is about to stop scanning."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRACKED = ("state", "role", "active")


def user_history(observations: list[tuple[dt.date | None, DataFrame]]) -> DataFrame:
    """One row per user and unbroken run of equal ``state, role, active``, with the period it was valid.

    ``observations`` pairs user tables with the day each was seen, in order of time; None stands for
    an unknown start. A table that repeats a user counts with the row of the latest login, then the
    greatest state, role and activity. A table without a user says nothing about them.
    """
    seen = []
    for number, (day, users) in enumerate(observations):
        latest = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max(F.struct("last_login", *TRACKED)).alias("row"))
        seen.append(latest.select("user_id", F.lit(number).alias("seen"), F.lit(day).cast("date").alias("valid_from"), *[f"row.{c}" for c in TRACKED]))
    # A user has as many rows at most as there are observations.
    in_time = Window.partitionBy("user_id").orderBy("seen")
    values = F.struct(*TRACKED)
    changed = F.lag("seen").over(in_time).isNull() | ~values.eqNullSafe(F.lag(values).over(in_time))
    versions = reduce(DataFrame.unionByName, seen).withColumn("changed", changed).where("changed")
    following = F.lead("valid_from").over(in_time)
    return versions.select(
        "user_id",
        F.row_number().over(in_time).alias("version"),
        *TRACKED,
        "valid_from",
        following.alias("valid_to"),
        F.lead("seen").over(in_time).isNull().alias("is_current"),
    )


# ---------------------------------------------------------------- lapse forecast

HISTORY_DAYS, AHEAD_DAYS = 180, 30
RECENT_DAYS = (7, 14, 30, 60, 90)
FEATURES = ["days_since_last", "days_since_first", "mean_gap", *[f"receipts_{d}d" for d in RECENT_DAYS], "receipts_180d"]


def _key(day: dt.date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day


def scanned_days(receipts: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """``user_id, receipt_id, day`` of receipts scanned from ``first`` until the day before ``end``.

    A key in that range that is no real date counts as ``first``.
    """
    within = receipts.where(F.col("user_id").isNotNull() & (F.col("scan_date_id") >= _key(first)) & (F.col("scan_date_id") < _key(end)))
    day = F.try_to_date(F.col("scan_date_id").cast("string"), "yyyyMMdd")
    return within.select("user_id", "receipt_id", F.coalesce(day, F.lit(first)).alias("day"))


def lapse_features(receipts: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per user who scanned a receipt in the 180 days before ``as_of``, described by those days alone."""
    scans = scanned_days(receipts, as_of - dt.timedelta(HISTORY_DAYS), as_of)
    # Per receipt first: a heavy user's receipts are counted in many tasks.
    per_receipt = scans.groupBy("user_id", "receipt_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    ago = lambda column: F.date_diff(F.lit(as_of), column)
    recent = [F.count(F.when(ago(F.col("last")) <= d, F.col("receipt_id"))).alias(f"receipts_{d}d") for d in RECENT_DAYS]
    users = per_receipt.groupBy("user_id").agg(
        F.min(ago(F.col("last"))).alias("days_since_last"), F.max(ago(F.col("first"))).alias("days_since_first"),
        *recent, F.count("receipt_id").alias("receipts_180d"),
    )
    gap = (F.col("days_since_first") - F.col("days_since_last")) / F.greatest(F.col("receipts_180d") - 1, F.lit(1))
    return users.withColumn("mean_gap", F.when(F.col("receipts_180d") > 1, gap).otherwise(HISTORY_DAYS))


def with_outcome(features: DataFrame, receipts: DataFrame, as_of: dt.date) -> DataFrame:
    """``lapsed``: 1.0 for users without a receipt scanned in the 30 days from ``as_of`` on."""
    after = scanned_days(receipts, as_of, as_of + dt.timedelta(AHEAD_DAYS)).select("user_id").distinct()
    return features.join(after.withColumn("scanned", F.lit(True)), "user_id", "left").withColumn(
        "lapsed", F.col("scanned").isNull().cast("double")
    ).drop("scanned")


def _ready(features: DataFrame) -> DataFrame:
    """Counts and days on a logarithmic scale, where one more receipt matters less the more there are."""
    return features.withColumns({f"log_{name}": F.log1p(F.col(name).cast("double")) for name in FEATURES})


def train_lapse_model(receipts: DataFrame, as_of: dt.date, periods: int = 6) -> PipelineModel | None:
    """A logistic regression on what users did after each of the ``periods`` dates 30, 60, ... days before ``as_of``.

    Every outcome it learns from lies before ``as_of``. None if all of them are the same.
    """
    dates = [as_of - dt.timedelta(AHEAD_DAYS * k) for k in range(1, periods + 1)]
    examples = reduce(DataFrame.unionByName, [with_outcome(lapse_features(receipts, d), receipts, d) for d in dates])
    examples = _ready(examples).checkpoint(eager=True)
    if examples.select("lapsed").distinct().count() < 2:
        return None
    steps = [
        VectorAssembler(inputCols=[f"log_{name}" for name in FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(labelCol="lapsed", regParam=0.001, maxIter=50),
    ]
    return Pipeline(stages=steps).fit(examples)


def lapse_forecast(receipts: DataFrame, as_of: dt.date, out: str) -> DataFrame:
    """Probability that each active user scans no receipt in the 30 days from ``as_of`` on.

    Writes the fitted model, the forecast and its quality on those 30 days (area under the ROC
    curve) below ``out``. Without past outcomes to tell apart, everybody gets one half.
    """
    spark = receipts.sparkSession
    model = train_lapse_model(receipts, as_of)
    users = _ready(lapse_features(receipts, as_of))
    if model is None:
        scored = users.withColumn("lapse_probability", F.lit(0.5))
    else:
        model.write().overwrite().save(f"{out}/model")
        scored = model.transform(users).withColumn("lapse_probability", vector_to_array("probability")[1])
    scored.select("user_id", "receipts_180d", "lapse_probability").write.mode("overwrite").parquet(f"{out}/forecast")
    forecast = spark.read.parquet(f"{out}/forecast")
    known = with_outcome(forecast, receipts, as_of)
    judge = BinaryClassificationEvaluator(rawPredictionCol="lapse_probability", labelCol="lapsed")
    both = known.select("lapsed").distinct().count() == 2
    quality = [(str(as_of), known.count(), judge.evaluate(known) if both else None)]
    spark.createDataFrame(quality, "as_of string, users bigint, area_under_roc double").write.mode("overwrite").parquet(f"{out}/quality")
    return forecast
