"""Model jobs: the split, the clusters and the forest, checked by their laws
and against brute-force numpy computations on small tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewise.ml.clusters import assign_clusters, centres, silhouette
from lanewise.plans import models


def _brute_silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    d = ((points[:, None, :] - points[None, :, :]) ** 2).sum(-1)
    scores = []
    for i in range(len(points)):
        own = labels == labels[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in np.unique(labels) if c != labels[i])
        scores.append((b - a) / max(a, b))
    return float(np.mean(scores))


def test_silhouette_matches_pairwise_definition(spark, small_dir):
    model = models.train_clusters(spark, small_dir)
    _, test = models.emission_sides(spark, small_dir)
    labelled = assign_clusters(test, centres(model), ["vehicle_x", "vehicle_y"])
    pdf = labelled.toPandas()
    want = _brute_silhouette(pdf[["vehicle_x", "vehicle_y"]].to_numpy(), pdf["congestion_cluster"].to_numpy())
    assert silhouette(labelled) == pytest.approx(want, abs=1e-6)
    assert 0.3 <= want <= 1.0


def test_assignment_is_the_nearest_centre_rule(spark, small_dir):
    cents = centres(models.train_clusters(spark, small_dir))
    got = models.assign_position_clusters(spark, small_dir).toPandas()
    c = np.array(cents)
    xy = got[["vehicle_x", "vehicle_y"]].to_numpy()
    want = ((xy[:, None, :] - c[None, :, :]) ** 2).sum(-1).argmin(1)
    assert (got["congestion_cluster"].to_numpy() == want).all()
    fcd = spark.read.parquet(f"{small_dir}/fcd_trace.parquet")
    assert len(got) == fcd.filter("vehicle_x is not null and vehicle_y is not null").count()


def test_nearest_centre_ties_go_to_lower_index(spark):
    # Made-up points: (0, 0) is equally far from both centres.
    df = spark.createDataFrame([(0.0, 0.0), (0.9, 0.0), (-2.0, 0.0)], "vehicle_x double, vehicle_y double")
    got = [r[-1] for r in assign_clusters(df, [(1.0, 0.0), (-1.0, 0.0)]).orderBy("vehicle_x").collect()]
    assert got == [1, 0, 0]


def test_cluster_centres_sizes_and_means(spark, small_dir):
    out = models.fit_position_clusters(spark, small_dir).orderBy("cluster").toPandas()
    train, _ = models.emission_sides(spark, small_dir)
    pts = train.filter("vehicle_x is not null and vehicle_y is not null").select("vehicle_x", "vehicle_y").toPandas()
    assert out["size"].sum() == len(pts)
    c = out[["center_x", "center_y"]].to_numpy()
    xy = pts.to_numpy()
    lab = ((xy[:, None, :] - c[None, :, :]) ** 2).sum(-1).argmin(1)
    for i in range(len(c)):
        assert (lab == i).sum() == out["size"][i]
        if (lab == i).any():
            assert np.abs(xy[lab == i].mean(0) - c[i]).max() < 1e-3
    assert (c[:, 0] >= xy[:, 0].min()).all() and (c[:, 0] <= xy[:, 0].max()).all()


def test_forest_beats_the_mean_and_metrics_are_exact(spark, small_dir):
    fit = models.fit_nox_forest(spark, small_dir).first()
    full = spark.read.parquet(f"{small_dir}/emission_trace.parquet")
    usable = full.filter(
        "vehicle_fuel is not null and vehicle_speed is not null and vehicle_noise is not null and vehicle_NOx is not null"
    ).count()
    assert fit["train_rows"] + fit["test_rows"] == usable
    assert 0 <= fit["mae"] < 0.8 * fit["baseline_mae"]

    scored = models.predict_nox(spark, small_dir).toPandas()
    lab = scored.dropna(subset=["vehicle_NOx"])
    err = lab["prediction"] - lab["vehicle_NOx"]
    m = models.nox_error_metrics(spark, small_dir).first()
    assert m["rows"] == len(lab)
    assert m["mae"] == pytest.approx(err.abs().mean(), rel=1e-9)
    assert m["rmse"] == pytest.approx(float(np.sqrt((err**2).mean())), rel=1e-9)
    assert 0 <= m["mae"] <= m["rmse"]
    train, _ = models.emission_sides(spark, small_dir)
    lo, hi = train.filter("vehicle_NOx is not null").agg(F.min("vehicle_NOx"), F.max("vehicle_NOx")).first()
    assert scored["prediction"].between(lo, hi).all()


def test_train_models_meets_acceptance(spark, small_dir):
    out = {(r["model"], r["metric"]): r["value"] for r in models.train_models(spark, small_dir).collect()}
    assert 0.3 <= out[("clusters", "silhouette")] <= 1.0
    assert out[("nox", "mae")] >= 0
    assert len(centres(models.saved_model(spark, small_dir, models.CLUSTER_MODEL))) == 4
    assert models.saved_model(spark, small_dir, models.FOREST_MODEL) is not None


def test_training_row_cap(spark, small_dir):
    rows = models.training_row_cap(spark, small_dir, n=50)
    assert rows.count() == 50
    assert rows.columns == spark.read.parquet(f"{small_dir}/emission_trace.parquet").columns


def test_cluster_traffic_laws(spark, small_dir):
    out = models.cluster_traffic_windows(spark, small_dir)
    assert out.filter("vehicles > records").count() == 0
    fcd = spark.read.parquet(f"{small_dir}/fcd_trace.parquet").filter(
        "timestep_time is not null and vehicle_x is not null and vehicle_y is not null"
    )
    assert out.agg(F.sum("records")).first()[0] == fcd.count()


def test_cluster_count_sweep(spark, small_dir):
    got = {r["k"]: r["silhouette"] for r in models.sweep_cluster_count(spark, small_dir).collect()}
    assert sorted(got) == list(range(2, 10))
    assert all(-1.0 <= s <= 1.0 for s in got.values())
    assert got[4] == pytest.approx(models.test_silhouette(spark, small_dir), rel=1e-9, abs=1e-12)


def test_rows_are_dealt_evenly_and_alike_when_a_third_are_equal(spark):
    from lanewise.session import spread

    rows = spark.range(300_000).select(F.when(F.col("id") % 3 == 0, 0.0).otherwise(F.col("id").cast("double")).alias("a"), F.lit(None).cast("double").alias("b"))

    def dealt(df):
        out = spread(df, rows_per_task=20_000, copies_per_task=1_000)
        return out.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n"), F.sum("a").alias("total")).orderBy("task").collect()

    found = dealt(rows)
    assert sum(r.n for r in found) == 300_000
    assert max(r.n for r in found) < 2 * 300_000 / len(found)
    assert found == dealt(rows.repartition(7))


def test_tasks_stay_small_when_rows_grow(spark):
    from lanewise.session import spread

    rows = spark.range(16_000_000).select((F.col("id") % 4_000).cast("double").alias("a"))
    sizes = [r["count"] for r in spread(rows).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 16_000_000
    assert max(sizes) < 500_000
