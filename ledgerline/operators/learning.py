"""Learned views of trading behaviour, built with Spark ML.

Features are per-user or per-trade aggregates computed with the same
map-side-combined aggregations as the marts; models are Spark ML estimators
trained on the cluster (k-means, logistic regression over hashed text
features), so nothing is collected to the driver except model coefficients.
Held-out rows are chosen by a fixed rule on the id, never sampled, so
evaluation is repeatable.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF, HashingTF, IndexToString, RegexTokenizer, StandardScaler, StringIndexer, VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.timeline import epoch_micros

KNOWN_EVENT_TYPES = ("compliance_flag", "large_position", "rapid_trading", "concentration_risk",
                     "unusual_pattern", "margin_call", "login_anomaly")


def _log1p(c: str):
    return F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))


def user_features(stg_trades_df: DataFrame, stg_transactions_df: DataFrame) -> DataFrame:
    """Per-user behaviour features from filled trades and cash movements (no risk events)."""
    f = stg_trades_df.where((F.col("status") == "filled") & F.col("user_id").isNotNull())
    n = F.col("notional_value").cast("double")
    trades = f.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum(n).alias("notional"),
        F.max(n).alias("max_notional"),
        F.stddev_pop(F.log1p(F.abs(n))).alias("notional_spread"),
        F.avg(F.when(F.col("trade_type") == "buy", 1.0).otherwise(0.0)).alias("buy_share"),
        F.avg(F.hour("traded_at").between(0, 5).cast("double")).alias("night_share"),
    )
    # Each distinct count is its own aggregation, so no row is expanded before a shuffle.
    trades = (trades
              .join(f.groupBy("user_id").agg(F.count_distinct("instrument_id").alias("instruments")), "user_id")
              .join(f.groupBy("user_id").agg(F.count_distinct(F.col("traded_at").cast("date"))
                                              .alias("active_days")), "user_id"))
    t = F.col("transaction_type")
    cash = (stg_transactions_df.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum(F.col("fee").cast("double")).alias("fees"),
        F.sum(F.when(t == "deposit", F.col("amount").cast("double"))).alias("deposits"),
        F.count_if(t == "withdrawal").alias("withdrawals")))
    feats = trades.join(cash, "user_id", "left")
    out = feats.select(
        "user_id",
        _log1p("trades").alias("f_trades"), _log1p("notional").alias("f_notional"),
        _log1p("max_notional").alias("f_max_notional"),
        F.col("notional_spread").alias("f_spread"), F.col("buy_share").alias("f_buy_share"),
        _log1p("instruments").alias("f_instruments"), _log1p("active_days").alias("f_active_days"),
        (F.col("trades") / F.greatest(F.col("active_days"), F.lit(1))).alias("f_trades_per_day"),
        F.col("night_share").alias("f_night_share"),
        _log1p("fees").alias("f_fees"), _log1p("deposits").alias("f_deposits"),
        _log1p("withdrawals").alias("f_withdrawals"),
    )
    # A user whose trades all lack a price or time has no value for some features: use 0.
    return out.fillna(0.0, [c for c in out.columns if c.startswith("f_")])


def _feature_cols(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("f_")]


def behavior_clusters(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means segments of standardised behaviour features; one row per trading user."""
    cols = _feature_cols(features)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipe.fit(features)
    out = model.transform(features)
    centers = model.stages[-1].clusterCenters()
    spark = features.sparkSession
    centre_df = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centers)],
                                      "cluster int, centre array<double>")
    out = out.join(F.broadcast(centre_df), "cluster")
    dist = F.sqrt(F.aggregate(F.zip_with(vector_to_array("features"), "centre", lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    return out.select("user_id", F.col("cluster").cast("int").alias("cluster"), dist.alias("distance_to_centre"),
                      *cols)


def high_severity_user_model(features: DataFrame, stg_risk_events_df: DataFrame,
                             holdout_digits: tuple[str, ...] = ("0", "5")) -> DataFrame:
    """Probability that a trading user has a high-severity risk event, from trading behaviour only.

    Trains a regularised logistic regression on users whose id does not end
    in a holdout digit and scores every user.
    """
    high = (stg_risk_events_df.where((F.col("severity") == "high") & F.col("user_id").isNotNull())
            .select("user_id").distinct().withColumn("_high", F.lit(True)))
    data = (features.join(high, "user_id", "left")
            .withColumn("label", F.coalesce("_high", F.lit(False)))
            .withColumn("in_holdout", F.substring(F.col("user_id"), -1, 1).isin(*holdout_digits))
            .withColumn("_y", F.col("label").cast("double")))
    cols = _feature_cols(features)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="_y", regParam=0.01, maxIter=100),
    ])
    model = pipe.fit(data.where(~F.col("in_holdout")))
    scored = model.transform(data)
    return scored.select("user_id", vector_to_array("probability")[1].alias("score"), "label", "in_holdout")


def event_type_classifier(stg_risk_events_df: DataFrame, holdout_digits: tuple[str, ...] = ("3", "7")
                          ) -> DataFrame:
    """Predict an event's type from its description (hashed TF-IDF words and a multinomial model)."""
    rows = (stg_risk_events_df.where(F.col("event_id").isNotNull() & F.col("description").isNotNull())
            .select("event_id", "description",
                    F.when(F.col("event_type").isin(*KNOWN_EVENT_TYPES), F.col("event_type")).alias("label"),
                    F.substring(F.col("event_id"), -1, 1).isin(*holdout_digits).alias("in_holdout")))
    train = rows.where(~F.col("in_holdout") & F.col("label").isNotNull())
    indexer = StringIndexer(inputCol="label", outputCol="_y", handleInvalid="keep").fit(train)
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="description", outputCol="_words", pattern=r"[^\p{L}]+", toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=1 << 16),
        IDF(inputCol="_tf", outputCol="features"),
        indexer,
        LogisticRegression(featuresCol="features", labelCol="_y", regParam=0.001, maxIter=100),
        IndexToString(inputCol="prediction", outputCol="predicted_type", labels=indexer.labels),
    ])
    model = pipe.fit(train)
    return model.transform(rows).select("event_id", "predicted_type", "label", "in_holdout")


def trade_anomaly_scores(filled: DataFrame, stg_instruments_df: DataFrame) -> DataFrame:
    """How unusual each filled trade is against its user's and its instrument's usual trade size.

    The size is log notional; each trade gets a z-score against its user's
    and its instrument's mean and spread (per-key statistics from partial
    aggregation, joined back), and a burst factor: trades by the user in the
    same minute. ``anomaly_score`` is the root sum of squares of the two
    z-scores. Instrument type is attached for context.
    """
    t = filled.where(F.col("notional_value").isNotNull() & (F.col("notional_value") > 0))
    t = t.withColumn("_x", F.log10(F.col("notional_value").cast("double")))

    def stats(key: str, prefix: str) -> DataFrame:
        return t.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.avg("_x").alias(f"{prefix}_mean"), F.stddev_pop("_x").alias(f"{prefix}_std"),
            F.count(F.lit(1)).alias(f"{prefix}_n"))

    def z(prefix: str):
        std = F.col(f"{prefix}_std")
        return F.when((F.col(f"{prefix}_n") >= 5) & (std > 0), (F.col("_x") - F.col(f"{prefix}_mean")) / std)

    minute = F.floor(epoch_micros("traded_at") / F.lit(60_000_000))
    per_minute = (t.where(F.col("user_id").isNotNull() & F.col("traded_at").isNotNull())
                  .groupBy("user_id", minute.alias("_m")).agg(F.count(F.lit(1)).alias("same_minute_trades")))
    types = stg_instruments_df.groupBy("instrument_id").agg(F.min("instrument_type").alias("instrument_type"))
    s = (t.join(stats("user_id", "u"), "user_id", "left").join(stats("instrument_id", "i"), "instrument_id", "left")
         .withColumn("_m", minute).join(per_minute, ["user_id", "_m"], "left")
         .join(types, "instrument_id", "left"))
    uz, iz = z("u"), z("i")
    score = F.sqrt(F.coalesce(uz * uz, F.lit(0.0)) + F.coalesce(iz * iz, F.lit(0.0)))
    return s.select("trade_id", "user_id", "instrument_id", "instrument_type", "traded_at", "notional_value",
                    uz.alias("user_z"), iz.alias("instrument_z"),
                    F.coalesce("same_minute_trades", F.lit(1)).alias("same_minute_trades"),
                    score.alias("anomaly_score"))


NO_TYPE = "\u0000"


def notional_forecast(trading_volume: DataFrame, horizon_days: int = 14, history_weeks: int = 8) -> DataFrame:
    """Daily filled notional per instrument type for ``horizon_days`` after the data ends.

    Seasonal-average forecast: each future date gets the mean notional of the
    same weekday over the last ``history_weeks`` weeks (days without trades
    count as zero), scaled by the ratio of the last four weeks to the whole
    history window to follow the recent level.
    """
    # Trades of instruments without a type are forecast too; joins need a value that equals itself.
    daily = (trading_volume.where(F.col("trade_date").isNotNull())
             .withColumn("instrument_type", F.coalesce("instrument_type", F.lit(NO_TYPE)))
             .groupBy("instrument_type", "trade_date")
             .agg(F.sum("total_notional").cast("double").alias("notional")))
    last = daily.agg(F.max("trade_date")).scalar()
    first_hist = F.date_sub(last, history_weeks * 7 - 1)
    calendar = daily.select("instrument_type").distinct().select(
        "instrument_type", F.explode(F.sequence(first_hist, last)).alias("trade_date"))
    hist = (calendar.join(daily, ["instrument_type", "trade_date"], "left")
            .withColumn("notional", F.coalesce("notional", F.lit(0.0)))
            .withColumn("dow", F.dayofweek("trade_date"))
            .withColumn("recent", F.col("trade_date") > F.date_sub(last, 28)))
    level = hist.groupBy("instrument_type").agg(
        F.try_divide(F.avg(F.when(F.col("recent"), F.col("notional"))), F.avg("notional")).alias("level"))
    by_dow = hist.groupBy("instrument_type", "dow").agg(F.avg("notional").alias("dow_mean"))
    future = level.select("instrument_type", "level", F.explode(
        F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))).alias("forecast_date"))
    w = Window.partitionBy("instrument_type").orderBy("forecast_date")
    return (future.withColumn("dow", F.dayofweek("forecast_date"))
            .join(by_dow, ["instrument_type", "dow"], "left")
            .select(F.nullif("instrument_type", F.lit(NO_TYPE)).alias("instrument_type"), "forecast_date",
                    F.row_number().over(w).alias("days_ahead"),
                    (F.coalesce("dow_mean", F.lit(0.0)) * F.coalesce("level", F.lit(1.0))).alias(
                        "forecast_notional")))
