"""Model training, evaluation and scoring over the emission trace.

Both models train on one split of the emission rows, keyed by vehicle so a
vehicle's rows never sit on both sides: k-means position clusters on the
unscaled (vehicle_x, vehicle_y), and a random forest that predicts NOx from
fuel use, speed and noise.  Every job reads the whole table.  Trained models
are saved under the shared folder, taking the place of earlier ones of the same
data, and every job that scores loads them instead of training again.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.clock import simulation_time, window_end_label
from lanewise.ml.clusters import (
    CLUSTER_COL,
    POSITION_FEATURES,
    KMeansParams,
    assign_clusters,
    centres,
    cluster_sizes,
    fit_kmeans,
    silhouette,
    with_position,
)
from lanewise.ml.forest import (
    NOX_FEATURES,
    NOX_LABEL,
    PREDICTION_COL,
    ForestParams,
    dealt_rows,
    error_metrics,
    fit_forest,
    mean_abs_deviation,
    predict,
    with_label,
)
from lanewise.ml.lane_forecast import PREVIOUS, WINDOW_SECONDS, fit_forecast, forecasts, lane_counts, with_history
from lanewise.ml.split import sides, with_split
from lanewise.operators.windows import TUMBLING_2M
from lanewise.session import path_exists, stable_dir, stored, use_utc, work_dir
from lanewise.sources.tables import emission_trace, fcd_trace

CLUSTER_MODEL = "position-clusters"
FOREST_MODEL = "nox-forest"
FORECAST_MODEL = "lane-forecast"
SAVED = "models"
SAVED_SCHEMA = "kind string, data string, folder string, saved_at timestamp"

SPLIT_KEY = "vehicle_id"
TRAIN_SHARE = 0.7
SPLIT_SEED = 42


def save_model(spark: SparkSession, data_dir: str, kind: str, model: PipelineModel) -> None:
    """Save a model in a new folder and make it the current one of its kind for this data."""
    folder = work_dir(spark, f"model-{kind}")
    model.save(folder)
    row = spark.createDataFrame([(kind, data_dir.rstrip("/"), folder)], "kind string, data string, folder string")
    row.withColumn("saved_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(stable_dir(spark, SAVED))


def saved_folder(spark: SparkSession, data_dir: str, kind: str) -> str | None:
    """The folder of the current model of a kind for this data, if any was saved."""
    if not path_exists(spark, stable_dir(spark, SAVED)):
        return None
    rows = spark.read.schema(SAVED_SCHEMA).parquet(stable_dir(spark, SAVED))
    rows = rows.filter((F.col("kind") == kind) & (F.col("data") == data_dir.rstrip("/")))
    return rows.agg(F.max_by("folder", "saved_at")).first()[0]


def saved_model(spark: SparkSession, data_dir: str, kind: str) -> PipelineModel | None:
    """The current model of a kind for this data, if any was saved."""
    folder = saved_folder(spark, data_dir, kind)
    return PipelineModel.load(folder) if folder else None


def cluster_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved clustering model of this data; trained and saved first if there is none."""
    return saved_model(spark, data_dir, CLUSTER_MODEL) or train_clusters(spark, data_dir, save=True)


def nox_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved NOx forest of this data; trained and saved first if there is none."""
    return saved_model(spark, data_dir, FOREST_MODEL) or train_forest(spark, data_dir, save=True)


def emission_sides(spark: SparkSession, data_dir: str):
    """Training and test rows of the emission trace (70/30 by vehicle)."""
    return sides(emission_trace(spark, data_dir), SPLIT_KEY, TRAIN_SHARE, SPLIT_SEED)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every emission row, unchanged, with the side it falls on."""
    return with_split(emission_trace(spark, data_dir), SPLIT_KEY, TRAIN_SHARE, SPLIT_SEED)


def training_row_cap(spark: SparkSession, data_dir: str, n: int = 1000, order_by=None) -> DataFrame:
    """A small training set: ``n`` emission rows (all of them when fewer).

    Without ``order_by`` any ``n`` rows are taken, which needs no sort.  With
    it, the first ``n`` in that order, ties broken by every column; Spark
    plans this as a per-partition top-n followed by a final top-n, so only
    ``n`` rows per partition move.
    """
    rows = emission_trace(spark, data_dir)
    if order_by is None:
        return rows.limit(n)
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    ties = [c for c in rows.columns if c not in keys]
    return rows.orderBy(*[F.col(c).asc_nulls_first() for c in keys + ties]).limit(n)


# ---------------------------------------------------------------- clusters


def train_clusters(
    spark: SparkSession, data_dir: str, params: KMeansParams = KMeansParams(), save: bool = False
) -> PipelineModel:
    """Fit k-means on the training positions; with ``save`` it becomes the current model of this data."""
    train, _ = emission_sides(spark, data_dir)
    model = fit_kmeans(train, params)
    if save:
        save_model(spark, data_dir, CLUSTER_MODEL, model)
    return model


def fit_position_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres of four position clusters and the training rows nearest to each.

    The fitted model is saved under the shared folder.
    """
    model = train_clusters(spark, data_dir, save=True)
    cents = centres(model)
    train, _ = emission_sides(spark, data_dir)
    labelled = assign_clusters(train, cents, POSITION_FEATURES)
    return cluster_sizes(spark, labelled, cents)


def assign_position_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position record with coordinates, labelled with its nearest centre."""
    cents = centres(cluster_model(spark, data_dir))
    cols = ["vehicle_id", "timestep_time", "vehicle_x", "vehicle_y"]
    return assign_clusters(fcd_trace(spark, data_dir), cents, cols)


def test_silhouette(spark: SparkSession, data_dir: str, params: KMeansParams = KMeansParams(), model=None) -> float:
    """Mean silhouette of the held-out rows under clusters fitted on the training rows."""
    _, test = emission_sides(spark, data_dir)
    model = model or train_clusters(spark, data_dir, params)
    return silhouette(assign_clusters(with_position(test), centres(model), POSITION_FEATURES))


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the held-out rows, one row."""
    return spark.createDataFrame([(test_silhouette(spark, data_dir),)], "silhouette double")


def sweep_cluster_count(spark: SparkSession, data_dir: str, counts=range(2, 10)) -> DataFrame:
    """Held-out silhouette for each cluster count, on one split reused for all."""
    train, test = emission_sides(spark, data_dir)
    train_pos = with_position(train).select(*POSITION_FEATURES).persist()
    test_pos = with_position(test).select(*POSITION_FEATURES).persist()
    try:
        rows = []
        for k in counts:
            model = fit_kmeans(train_pos, KMeansParams(k=k))
            rows.append((int(k), silhouette(assign_clusters(test_pos, centres(model)))))
    finally:
        train_pos.unpersist()
        test_pos.unpersist()
    return spark.createDataFrame(rows, "k int, silhouette double")


def cluster_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position records and distinct vehicles per cluster and 2-minute simulation-time window."""
    use_utc(spark)
    cents = centres(cluster_model(spark, data_dir))
    rows = assign_clusters(
        fcd_trace(spark, data_dir).filter(F.col("timestep_time").isNotNull()),
        cents,
        ["vehicle_id", "timestep_time", "vehicle_x", "vehicle_y"],
    ).withColumn("event_time", simulation_time("timestep_time"))
    agg = rows.groupBy(TUMBLING_2M.column().alias("window"), F.col(CLUSTER_COL)).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("vehicle_id").alias("vehicles"),
    )
    return agg.select(window_end_label("window").alias("Date"), CLUSTER_COL, "records", "vehicles")


# ---------------------------------------------------------------- NOx forest


def train_forest(
    spark: SparkSession, data_dir: str, params: ForestParams = ForestParams(), save: bool = False
) -> PipelineModel:
    """Fit the NOx forest on the training rows; with ``save`` it becomes the current model of this data."""
    train, _ = emission_sides(spark, data_dir)
    model = fit_forest(train, params)
    if save:
        save_model(spark, data_dir, FOREST_MODEL, model)
    return model


def fit_nox_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows used, held-out MAE and the MAE of predicting the training mean."""
    train, test = emission_sides(spark, data_dir)
    model = train_forest(spark, data_dir, save=True)
    # Row count and label mean of the training side in one pass.
    seen = with_label(train).agg(F.count(F.lit(1)).alias("rows"), F.avg(NOX_LABEL).alias("mean")).first()
    test_rows = with_label(test)
    scored = predict(model, test_rows)
    err = error_metrics(scored).first()
    baseline = mean_abs_deviation(test_rows, seen["mean"]).first()["mad"]
    return spark.createDataFrame(
        [(int(seen["rows"]), int(err["rows"]), err["mae"], baseline)],
        "train_rows long, test_rows long, mae double, baseline_mae double",
    )


def predict_nox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows with features, their observed NOx and the forest's prediction."""
    _, test = emission_sides(spark, data_dir)
    return predict(nox_model(spark, data_dir), test)


def nox_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """rows, mae and rmse of the forest on held-out rows with an observed NOx."""
    return error_metrics(predict_nox(spark, data_dir))


def excess_emitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, its mean NOx, what the saved forest expects of its fuel use, speed and noise, and the excess.

    Every vehicle is listed; large excesses point to faulty exhaust cleaning.
    """
    rows = with_label(emission_trace(spark, data_dir)).filter("vehicle_id is not null")
    scored = nox_model(spark, data_dir).transform(rows.select("vehicle_id", *NOX_FEATURES, NOX_LABEL))
    means = scored.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("records"), F.avg(NOX_LABEL).alias("observed"), F.avg(PREDICTION_COL).alias("predicted"))
    return means.withColumn("excess", F.col("observed") - F.col("predicted"))


def sweep_forest_depth(spark: SparkSession, data_dir: str, depths=(10, 15, 20, 30)) -> DataFrame:
    """Held-out rmse and mae of 20-tree forests of each maximum depth, one split for all."""
    train, test = emission_sides(spark, data_dir)
    train_rows = dealt_rows(train).persist()
    test_rows = with_label(test).select(*NOX_FEATURES, NOX_LABEL).persist()
    try:
        rows = []
        for depth in depths:
            model = fit_forest(train_rows, ForestParams(max_depth=int(depth)), dealt=True)
            m = error_metrics(predict(model, test_rows)).first()
            rows.append((int(depth), m["rmse"], m["mae"]))
    finally:
        train_rows.unpersist()
        test_rows.unpersist()
    return spark.createDataFrame(rows, "max_depth int, rmse double, mae double")


# ---------------------------------------------------------------- traffic forecast


def forecast_lane_traffic(spark: SparkSession, data_dir: str, learn_until: int = 15_000, until: int = 21_480) -> DataFrame:
    """Vehicles that each lane is forecast to hold in every two-minute window after ``learn_until``, beside those that came.

    The fitted model is saved; its error is printed beside that of repeating the count before.
    """
    history = stored(with_history(lane_counts(fcd_trace(spark, data_dir), learn_until, until)), "lane-history")
    ended = (F.col("window") + 1) * WINDOW_SECONDS <= learn_until
    columns = "window_start bigint, vehicle_lane string, observed bigint, forecast double"
    if history.isEmpty():
        return spark.createDataFrame([], columns)
    model = fit_forecast(history.filter(ended))
    save_model(spark, data_dir, FORECAST_MODEL, model)
    found = stored(forecasts(model, history.filter(~ended)), "lane-forecasts")
    error = {name: F.sqrt(F.avg((F.col(name) - F.col("observed")) ** 2)) for name in ("forecast", PREVIOUS)}
    rmse = found.agg(*[e.alias(name) for name, e in error.items()]).first()
    print(f"forecast rmse: {rmse['forecast']}, repeating the count before: {rmse[PREVIOUS]}")
    return found.select((F.col("window") * WINDOW_SECONDS).alias("window_start"), "vehicle_lane", "observed", "forecast")


# ---------------------------------------------------------------- both


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, evaluate and save both models; print and return their held-out metrics."""
    clusters = train_clusters(spark, data_dir, save=True)
    sil = test_silhouette(spark, data_dir, model=clusters)
    forest = train_forest(spark, data_dir, save=True)
    _, test = emission_sides(spark, data_dir)
    mae = error_metrics(predict(forest, with_label(test))).first()["mae"]
    print(f"clusters silhouette: {sil}")
    print(f"nox mae: {mae}")
    return spark.createDataFrame(
        [("clusters", "silhouette", sil), ("nox", "mae", mae)], "model string, metric string, value double"
    )
