"""Forecast of how many vehicles a lane will hold in the next window, from its counts so far.

A linear model weighs the counts of the last windows, their mean over a longer
time and the mean since the beginning: it learns how far a lane's count moves back to what is usual
there.  Features of a window come from earlier ones only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.session import spread

WINDOW_SECONDS = 120
LAGS = 4
RECENT = 10
FEATURES = [*(f"before_{k}" for k in range(1, LAGS + 1)), "recent", "usual"]
PREVIOUS = "before_1"


def lane_counts(df: DataFrame, learn_until: int, until: int) -> DataFrame:
    """``vehicle_lane, window, observed``: distinct vehicles, for lanes seen before ``learn_until`` and each window before ``until``.

    Records without a vehicle, a time or a lane don't count.
    """
    known = F.col("vehicle_id").isNotNull() & (F.col("vehicle_lane") != "") & F.col("timestep_time").between(0, until)
    window = F.floor(F.col("timestep_time") / WINDOW_SECONDS)
    seen = df.filter(known).select("vehicle_lane", window.alias("window"), "vehicle_id").distinct()
    counts = seen.groupBy("vehicle_lane", "window").agg(F.count(F.lit(1)).alias("observed"))
    lanes = counts.filter(F.col("window") < learn_until // WINDOW_SECONDS).select("vehicle_lane").distinct()
    windows = F.explode(F.sequence(*[F.lit(n).cast("bigint") for n in (0, until // WINDOW_SECONDS - 1)]))
    grid = lanes.select("vehicle_lane", windows.alias("window"))
    return grid.join(counts, ["vehicle_lane", "window"], "left").withColumn("observed", F.coalesce("observed", F.lit(0)))


def with_history(counts: DataFrame) -> DataFrame:
    """Counts with the features of each window; a lane has as many rows as there are windows."""
    order = Window.partitionBy("vehicle_lane").orderBy("window")

    def mean(first: int) -> Column:
        return F.coalesce(F.avg("observed").over(order.rowsBetween(first, -1)), F.lit(0.0))

    lags = {f"before_{k}": F.lag("observed", k, 0).over(order).cast("double") for k in range(1, LAGS + 1)}
    return counts.withColumns({**lags, "recent": mean(-RECENT), "usual": mean(Window.unboundedPreceding)})


def fit_forecast(history: DataFrame) -> PipelineModel:
    """Fit the model on windows with a history; rows are dealt out alike on any cluster."""
    rows = history.filter(F.col("window") >= LAGS).select(*FEATURES, F.col("observed").cast("double").alias("observed"))
    model = LinearRegression(featuresCol="history", labelCol="observed", predictionCol="forecast", solver="normal", regParam=1e-6)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="history"), model]).fit(spread(rows))


def forecasts(model: PipelineModel, history: DataFrame) -> DataFrame:
    """Each row's forecast, never below zero."""
    return model.transform(history).withColumn("forecast", F.greatest("forecast", F.lit(0.0)))
