"""Position clustering: k-means on unscaled coordinates, labelling, silhouette.

Fitting uses Spark ML's distributed k-means (k-means|| start, Lloyd steps
over the cached training rows).  Labelling does not go through the model's
own predictor: the k centres are pulled into one Catalyst expression that
computes the exact squared distance to each and picks the smallest, lower
index first on exact ties.  The expression runs inside whole-stage codegen,
in streams and batches alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.session import spread

POSITION_FEATURES = ["vehicle_x", "vehicle_y"]
FEATURES_COL = "position_features"
CLUSTER_COL = "congestion_cluster"


@dataclass(frozen=True)
class KMeansParams:
    k: int = 4
    seed: int = 1
    max_iter: int = 20
    tol: float = 1e-4


def with_position(df: DataFrame) -> DataFrame:
    """Rows whose coordinates are both present."""
    return df.filter(F.col("vehicle_x").isNotNull() & F.col("vehicle_y").isNotNull())


def fit_kmeans(train: DataFrame, params: KMeansParams = KMeansParams()) -> PipelineModel:
    """Fit k-means on the (vehicle_x, vehicle_y) of rows with both coordinates.

    The model is a pipeline (assembler plus k-means), so it can be saved and
    applied to raw position rows.
    """
    assembler = VectorAssembler(inputCols=POSITION_FEATURES, outputCol=FEATURES_COL)
    kmeans = KMeans(
        k=params.k,
        seed=params.seed,
        maxIter=params.max_iter,
        tol=params.tol,
        distanceMeasure="euclidean",
        featuresCol=FEATURES_COL,
        predictionCol=CLUSTER_COL,
    )
    return Pipeline(stages=[assembler, kmeans]).fit(spread(with_position(train).select(*POSITION_FEATURES)))


def centres(model: PipelineModel) -> list[tuple[float, float]]:
    """The fitted centres, in the model's cluster numbering."""
    return [(float(c[0]), float(c[1])) for c in model.stages[-1].clusterCenters()]


def nearest_centre(cents, x: str = "vehicle_x", y: str = "vehicle_y") -> Column:
    """Index of the centre nearest to (x, y); exact ties go to the lower index.

    Structs compare field by field, so the minimum of (distance, index) pairs
    is the nearest centre with the lowest index among equals.
    """
    pairs = [
        F.struct(
            ((F.col(x) - F.lit(cx)) * (F.col(x) - F.lit(cx)) + (F.col(y) - F.lit(cy)) * (F.col(y) - F.lit(cy))).alias(
                "d"
            ),
            F.lit(i).alias("i"),
        )
        for i, (cx, cy) in enumerate(cents)
    ]
    return F.array_min(F.array(*pairs))["i"].cast("int")


def assign_clusters(df: DataFrame, cents, columns=None) -> DataFrame:
    """``columns`` (all by default) of rows with coordinates, plus their cluster."""
    cols = list(columns) if columns is not None else df.columns
    return with_position(df).select(*cols, nearest_centre(cents).alias(CLUSTER_COL))


def cluster_sizes(spark: SparkSession, labelled: DataFrame, cents) -> DataFrame:
    """One row per centre: cluster, center_x, center_y and size (rows nearest to it)."""
    counts = labelled.groupBy(CLUSTER_COL).agg(F.count(F.lit(1)).alias("size"))
    table = spark.createDataFrame(
        [(i, cx, cy) for i, (cx, cy) in enumerate(cents)], "cluster int, center_x double, center_y double"
    )
    return (
        table.join(counts, table["cluster"] == counts[CLUSTER_COL], "left")
        .select("cluster", "center_x", "center_y", F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"))
    )


def silhouette(labelled: DataFrame) -> float:
    """Mean silhouette of labelled rows under squared Euclidean distance.

    Spark's evaluator uses the closed form of the mean squared distance from
    a point to a cluster (from per-cluster counts, sums and sums of squared
    norms), so it makes one pass over the rows and never pairs them up.  A
    row alone in its cluster scores 0.
    """
    assembled = VectorAssembler(inputCols=POSITION_FEATURES, outputCol=FEATURES_COL).transform(
        labelled.select(*POSITION_FEATURES, F.col(CLUSTER_COL).cast("double").alias(CLUSTER_COL))
    )
    evaluator = ClusteringEvaluator(
        featuresCol=FEATURES_COL,
        predictionCol=CLUSTER_COL,
        metricName="silhouette",
        distanceMeasure="squaredEuclidean",
    )
    return float(evaluator.evaluate(assembled))
