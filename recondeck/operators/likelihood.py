"""Which open failures are likely to clear by the next cycle.

A logistic regression (Spark ML, trained on the executors) learns from past
ledger rows whose next day is known: the label is whether the same message
and details were absent the next day. Today's open failures are then scored
and ranked, the least likely to clear first.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recondeck.operators.checks import as_date
from recondeck.operators.history import _islands, _next_day_recurs
from recondeck.operators.ledger import assign_ids

MSG, DET, DAY = "failure_message", "failure_details", "cycle_date"
NUMERIC = ["log_count", "streak_days", "has_ticket", "is_shard", "weekday", "run_days", "rows_today",
           "details_today"]


def features(ledger: DataFrame) -> DataFrame:
    """Per dated row: the count in its details, how many consecutive days
    the same finding has recurred up to it, whether it has a ticket, whether
    it is a per-shard check, the weekday and the check family. A row without a
    message has no history of its own and gets a first day's values."""
    rows = ledger.where(F.col(DAY).isNotNull())
    named = rows.where(F.col(MSG).isNotNull())
    pairs = named.where(F.col(DET).isNotNull()).select(MSG, DET, DAY).distinct()
    runs = _islands(pairs, [MSG, DET]).withColumn(
        "streak_days", F.datediff(F.col(DAY), F.min(DAY).over(Window.partitionBy(MSG, DET, "_grp"))) + 1)
    rows = rows.join(runs.select(MSG, DET, DAY, "streak_days"), [MSG, DET, DAY], "left")
    days = _islands(named.select(MSG, DAY).distinct(), [MSG]).withColumn(
        "run_days", F.datediff(F.col(DAY), F.min(DAY).over(Window.partitionBy(MSG, "_grp"))) + 1)
    per_day = named.groupBy(MSG, DAY).agg(F.count(F.lit(1)).alias("rows_today"),
                                         F.count_distinct(DET).alias("details_today"))
    rows = rows.join(days.select(MSG, DAY, "run_days"), [MSG, DAY], "left").join(per_day, [MSG, DAY], "left")
    count = F.regexp_extract(F.coalesce(F.col(DET), F.lit("")), r"^\s*(\d+)", 1)
    return rows.select(
        "id", MSG, DET, DAY, "status", "ticket",
        F.log1p(F.coalesce(count.try_cast("double"), F.lit(0.0))).alias("log_count"),
        F.coalesce("streak_days", F.lit(1)).cast("double").alias("streak_days"),
        F.col("ticket").isNotNull().cast("double").alias("has_ticket"),
        F.coalesce(F.col(MSG).contains("[shard"), F.lit(False)).cast("double").alias("is_shard"),
        F.dayofweek(DAY).cast("double").alias("weekday"),
        F.log1p(F.coalesce("run_days", F.lit(1)).cast("double")).alias("run_days"),
        F.log1p(F.coalesce("rows_today", F.lit(1)).cast("double")).alias("rows_today"),
        F.coalesce("details_today", F.lit(1)).cast("double").alias("details_today"),
        F.coalesce(F.nullif(F.lower(F.trim(F.regexp_extract(F.col(MSG), r"^([^\-\[]+)", 1))), F.lit("")),
                   F.lit("other")).alias("family"))


def labelled(ledger: DataFrame, before) -> DataFrame:
    """Rows dated before ``before``; label 1 when the finding cleared, and
    ``next_day_ran`` telling whether any cycle ran the next day."""
    f = features(ledger).where((F.col(DAY) < F.lit(as_date(before))) & F.col(MSG).isNotNull())
    ran = ledger.where(F.col(DAY).isNotNull()).select(F.date_sub(F.col(DAY), 1).alias(DAY)).distinct() \
        .withColumn("next_day_ran", F.lit(True))
    return _next_day_recurs(f, ledger).withColumn("label", (~F.col("_recurs")).cast("double")).drop("_recurs") \
        .join(ran, DAY, "left").withColumn("next_day_ran", F.coalesce("next_day_ran", F.lit(False)))


class ClearModel:
    """Logistic regression over the row features plus each message's
    smoothed clear rate so far. A training row's rate comes from earlier days
    only, so it never holds the row's own label."""

    SMOOTHING = 5.0

    def __init__(self, pipeline, rates: DataFrame, prior: float):
        self.pipeline, self.rates, self.prior = pipeline, rates, prior

    @classmethod
    def encode(cls, rows: DataFrame, rates: DataFrame, prior: float) -> DataFrame:
        return rows.join(rates, MSG, "left").withColumn(
            "message_clear_rate", F.coalesce(F.col("_rate"), F.lit(prior))).drop("_rate")


def fit(train: DataFrame) -> ClearModel:
    # A row whose next day had no cycle clears whatever the data says; such
    # rows teach the scheduler's gaps, not the failure, so they are left out.
    train = train.where(F.col("next_day_ran"))
    prior = train.agg(F.avg("label")).first()[0] or 0.5
    m = ClearModel.SMOOTHING
    smoothed = ((F.col("_cleared") + F.lit(prior * m)) / (F.col("_seen") + F.lit(m))).alias("_rate")
    sums = [F.sum("label").alias("_cleared"), F.count(F.lit(1)).alias("_seen")]
    rates = train.groupBy(MSG).agg(*sums).select(MSG, smoothed)
    earlier = Window.partitionBy(MSG).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    so_far = train.groupBy(MSG, DAY).agg(*sums).select(
        MSG, DAY, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_cleared", "_seen")])
    train = train.join(so_far.select(MSG, DAY, smoothed.alias("message_clear_rate")), [MSG, DAY])
    enc = FeatureHasher(inputCols=["family"], outputCol="family_vec", numFeatures=256)
    vec = VectorAssembler(inputCols=[*NUMERIC, "message_clear_rate", "family_vec"], outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.01)
    pipe = Pipeline(stages=[enc, vec, lr]).fit(train)
    return ClearModel(pipe, rates, prior)


def clear_probability(model: ClearModel, rows: DataFrame) -> DataFrame:
    scored = model.pipeline.transform(ClearModel.encode(rows, model.rates, model.prior))
    return scored.withColumn("clear_probability", vector_to_array(F.col("probability")).getItem(1))


def rank_open_failures(ledger: DataFrame, cycle_date) -> DataFrame:
    """Score the cycle day's Unresolved rows with a model trained on every
    earlier day whose next day is known."""
    d = as_date(cycle_date)
    model = fit(labelled(ledger, d))
    today = features(ledger).where((F.col(DAY) == F.lit(d)) & (F.col("status") == "Unresolved"))
    scored = clear_probability(model, today)
    ranked = assign_ids(scored.select("id", MSG, DET, DAY, "clear_probability"), ["clear_probability", "id"], 0,
                        "attention_rank")
    return ranked.withColumn("attention_rank", F.col("attention_rank").cast("int"))
