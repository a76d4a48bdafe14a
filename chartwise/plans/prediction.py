"""Predicting which viral50 songs enter the same country's top200 soon.

Examples are (song, country, day) viral50 entries of songs not on that
country's top200 in the last ``horizon`` days; the label says whether the
song reaches that top200 within the next ``horizon`` days.  Features come
from range windows per (song, country), whose groups are bounded by calendar
days, and from per-(song, day) counts of the countries where the song charts.
A logistic regression (Spark ML, trained on executors) is fitted on older
days, checked on later held-out days, and scores the newest day's songs.

Daily streams of a country are forecast by the mean that would have served it
best so far: that of the last month, quarter or year, of all days, or of all
days of the same weekday.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwise.sources.sinks import materialize

HORIZON_DAYS = 30
FEATURES = [
    "viral_pos",
    "viral_days",
    "best_viral_pos",
    "week_mean_viral_pos",
    "top_countries",
    "viral_countries",
]


def entry_examples(charts: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """One row per viral50 (song, country, day) not on that top200 recently,
    with features and ``label`` (1.0 if it reaches that top200 within ``horizon`` days).

    One scan: chart rows become one row per (song, country, day) with the
    best viral50 position and a top200 flag.  Windows per (song, country)
    look back and ahead in calendar days; windows per (song, day) count the
    countries where the song charts, a group bounded by the region table.
    """
    days = (
        charts.where(F.col("chart").isin("viral50", "top200"))
        .groupBy("song_id", "country_id", "chart_date")
        .agg(
            F.min(F.when(F.col("chart") == "viral50", F.col("chart_pos"))).alias("viral_pos"),
            F.max(F.when(F.col("chart") == "top200", F.lit(1)).otherwise(F.lit(0))).alias("is_top"),
        )
    )
    key = Window.partitionBy("song_id", "country_id").orderBy(F.unix_date("chart_date"))
    same_day = Window.partitionBy("song_id", "chart_date")
    events = days.select(
        "*",
        F.max("is_top").over(key.rangeBetween(1, horizon)).alias("top_next"),
        F.max("is_top").over(key.rangeBetween(-horizon, 0)).alias("top_recent"),
        F.count("viral_pos").over(key.rangeBetween(Window.unboundedPreceding, 0)).alias("viral_days"),
        F.min("viral_pos").over(key.rangeBetween(Window.unboundedPreceding, 0)).alias("best_viral_pos"),
        F.avg("viral_pos").over(key.rangeBetween(-7, -1)).alias("week_mean_viral_pos"),
        F.sum("is_top").over(same_day).alias("top_countries"),
        F.count("viral_pos").over(same_day).alias("viral_countries"),
    )
    examples = events.where(F.col("viral_pos").isNotNull() & (F.col("top_recent") == 0))
    return examples.select(
        "song_id", "country_id", "chart_date",
        F.col("viral_pos").cast("double").alias("viral_pos"),
        F.col("viral_days").cast("double").alias("viral_days"),
        F.col("best_viral_pos").cast("double").alias("best_viral_pos"),
        F.coalesce("week_mean_viral_pos", F.col("viral_pos").cast("double")).alias("week_mean_viral_pos"),
        F.col("top_countries").cast("double").alias("top_countries"),
        F.col("viral_countries").cast("double").alias("viral_countries"),
        F.coalesce("top_next", F.lit(0)).cast("double").alias("label"),
    )


@dataclass
class EntryModel:
    """A fitted entry model, or a constant base rate when training days hold one class only."""

    model: PipelineModel | None
    base_rate: float
    held_out_auc: float | None
    train_until: dt.date
    scored_day: dt.date


def _has_label(df: DataFrame, value: float) -> bool:
    return df.where(F.col("label") == value).limit(1).count() > 0


def fit_entry_model(examples: DataFrame, horizon: int = HORIZON_DAYS, held_out_days: int = 180) -> EntryModel:
    """Fit on days up to ``held_out_days + horizon`` before the last labelled day;
    report the area under ROC on the later labelled days.

    When the training days hold only entries or only non-entries there is
    nothing to separate, and the model is their base rate.
    """
    last_day = examples.agg(F.max("chart_date")).first()[0]
    labelled_until = last_day - dt.timedelta(days=horizon)
    held_out_from = labelled_until - dt.timedelta(days=held_out_days)
    train_until = held_out_from - dt.timedelta(days=horizon)
    train = examples.where(F.col("chart_date") <= F.lit(train_until))
    held_out = examples.where(
        (F.col("chart_date") > F.lit(held_out_from)) & (F.col("chart_date") <= F.lit(labelled_until))
    )
    rate = train.agg(F.avg("label")).first()[0]
    base_rate = float(rate) if rate is not None else 0.0
    if not (_has_label(train, 1.0) and _has_label(train, 0.0)):
        return EntryModel(None, base_rate, None, train_until, last_day)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    auc = None
    if _has_label(held_out, 1.0) and _has_label(held_out, 0.0):
        scored = model.transform(held_out)
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    return EntryModel(model, base_rate, auc, train_until, last_day)


def score_latest(model: EntryModel, examples: DataFrame) -> DataFrame:
    """Entry probability for the viral songs of the newest day."""
    latest = examples.where(F.col("chart_date") == F.lit(model.scored_day))
    if model.model is None:
        probability = F.lit(model.base_rate)
        scored = latest
    else:
        scored = model.model.transform(latest)
        probability = vector_to_array("probability")[1]
    return scored.select(
        "country_id", "song_id", "chart_date",
        F.col("viral_pos").cast("int").alias("viral_pos"),
        probability.cast("double").alias("entry_probability"),
    )


def chart_entry_prediction(charts: DataFrame, horizon: int = HORIZON_DAYS) -> tuple[DataFrame, EntryModel]:
    """Train the entry model and score the newest day's viral songs."""
    examples = materialize(entry_examples(charts, horizon))
    model = fit_entry_model(examples, horizon)
    return score_latest(model, examples), model


def model_report(spark, examples: DataFrame, model: EntryModel, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Rows, positives, base rate and area under ROC of the training and held-out days."""
    labelled_until = model.scored_day - dt.timedelta(days=horizon)
    split = (
        F.when(F.col("chart_date") <= F.lit(model.train_until), F.lit("train"))
        .when(
            (F.col("chart_date") > F.lit(model.train_until + dt.timedelta(days=horizon)))
            & (F.col("chart_date") <= F.lit(labelled_until)),
            F.lit("held_out"),
        )
    )
    counts = (
        examples.withColumn("split", split)
        .where(F.col("split").isNotNull())
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("label").cast("bigint").alias("positives"))
        .withColumn("base_rate", F.col("positives") / F.col("rows"))
    )
    aucs = spark.createDataFrame(
        [("held_out", model.held_out_auc)], "split string, area_under_roc double"
    )
    return counts.join(aucs, "split", "left").select("split", "rows", "positives", "base_rate", "area_under_roc")


RECENT_DAYS = (28, 91, 364)


def forecast_streams(daily: DataFrame, origin: Column, horizon: int) -> DataFrame:
    """Forecast the ``horizon`` days after ``origin`` for each country, from its days up to ``origin``.

    Every past day is forecast too, from what was known ``horizon`` days before
    it, and the mean with the smallest sum of errors is the country's own.
    Windows hold the days of one country, so the calendar bounds them.
    """
    known = daily.where(F.col("chart_date") <= origin)
    days_ahead = F.explode(F.sequence(F.date_add(origin, 1), F.date_add(origin, horizon)))
    ahead = known.select("country_id").distinct().select("country_id", days_ahead.alias("chart_date"), F.lit(None).cast("long").alias("streams"))
    # All days ahead stand ``horizon`` days after the origin, so that windows reach up to it.
    day = F.when(F.col("streams").isNull(), F.unix_date(origin) + horizon).otherwise(F.unix_date("chart_date"))
    country = Window.partitionBy("country_id")
    weekday = Window.partitionBy("country_id", F.dayofweek("chart_date"))
    spans = [weekday.orderBy("_day").rangeBetween(Window.unboundedPreceding, -horizon)]
    spans += [country.orderBy("_day").rangeBetween(1 - horizon - n, -horizon) for n in RECENT_DAYS]
    always = F.avg("streams").over(country.orderBy("_day").rangeBetween(Window.unboundedPreceding, -horizon))
    means = [always, *[F.coalesce(F.avg("streams").over(span), always) for span in spans]]
    rated = known.union(ahead).withColumn("_day", day).withColumns({f"_mean{k}": mean for k, mean in enumerate(means)})
    errors = [F.coalesce(F.sum(F.abs(F.col(f"_mean{k}") - F.col("streams"))).over(country), F.lit(0.0)) for k in range(len(means))]
    best = F.array_min(F.array(*[F.struct(error.alias("error"), F.lit(k).alias("k"), F.col(f"_mean{k}").alias("mean")) for k, error in enumerate(errors)]))
    chosen = rated.withColumn("_best", best).where(F.col("streams").isNull())
    return chosen.select("country_id", "chart_date", F.greatest(F.col("_best.mean"), F.lit(0.0)).alias("forecast"))


def forecast_country_streams(charts: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast each country's daily top200 streams.

    Rows of kind ``future`` are the ``horizon`` days after the last day with
    streams.  Rows of kind ``held_out`` compare the last ``horizon`` days with a
    forecast made before them.  Days without streams are no zeros: they are
    left out of all means.
    """
    played = charts.where((F.col("chart") == "top200") & F.col("num_streams").isNotNull())
    daily = materialize(played.groupBy("country_id", "chart_date").agg(F.sum("num_streams").alias("streams")))
    last_day = F.lit(daily.agg(F.max("chart_date")).first()[0]).cast("date")
    checked = forecast_streams(daily, F.date_sub(last_day, horizon), horizon).join(daily, ["country_id", "chart_date"])
    future = forecast_streams(daily, last_day, horizon).withColumn("streams", F.lit(None).cast("long"))
    return checked.withColumn("kind", F.lit("held_out")).unionByName(future.withColumn("kind", F.lit("future"))).select(
        "kind", "country_id", "chart_date", "streams", "forecast"
    )
