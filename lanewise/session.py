"""Session-level settings the jobs rely on.

Every label and timestamp in the result feeds is UTC, so jobs pin the session
time zone.  Jobs that write intermediate tables, models, stream checkpoints or
sink folders put them under the cluster's shared checkpoint folder, read from
``spark.checkpoint.dir``.  A private folder is made only when that is unset
and the session runs in local mode; a cluster session without it is refused,
since a folder on one machine is invisible to the executors and lost with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_utc(spark: SparkSession) -> None:
    """Render and parse timestamps in UTC for the rest of the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_small_batches(spark: SparkSession) -> None:
    """Send rows to Python in batches of about 4 MB for the rest of the session, unless it has a limit of its own.

    Ten thousand long texts otherwise make one batch of up to 64 MB, which an executor and its
    Python worker each hold more than once.
    """
    if _BATCH_KEY not in spark.conf.getAll:
        spark.conf.set(_BATCH_KEY, "4m")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; made locally only for a local session."""
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(
        _CHECKPOINT_KEY, None
    )
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir appends a per-application folder; share its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach "
            "(HDFS, S3, a shared mount); jobs keep models, stream state and "
            "intermediate tables there"
        )
    local = tempfile.mkdtemp(prefix="lanewise-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/lanewise/{name}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared folder that keeps its name across runs."""
    return f"{shared_dir(spark)}/lanewise/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared folder and read back, so that it isn't worked out again."""
    folder = work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def spread(df: DataFrame, rows_per_task: int = 250_000, least: int = 16, copies_per_task: int = 10_000) -> DataFrame:
    """Deal rows out by their values for iterative work, in an order of their own.

    Neither the number of cores nor the layout of the files has a say, so a
    model fitted with a seed comes out the same on any cluster.  Equal rows are
    first counted, then dealt out in lots of ``copies_per_task``, so a value that many
    rows share doesn't fill one task.  A forest keeps about half a kilobyte per row
    between its passes, so a task reads some 120 MB in each, however large the table.
    """
    columns = [F.col(c) for c in df.columns]
    lots = F.sequence(F.lit(0), F.floor((F.col("__copies") - 1) / copies_per_task))
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    dealt = counted.select(*columns, "__copies", F.explode(lots).alias("__lot"))
    size = F.least(F.lit(copies_per_task), F.col("__copies") - F.col("__lot") * copies_per_task).cast("int")
    parts = max(least, -(-df.count() // rows_per_task))
    dealt = dealt.repartition(parts, *df.columns, "__lot").sortWithinPartitions(*df.columns, "__lot")
    return dealt.select(*columns, F.explode(F.array_repeat(F.lit(0), size)).alias("__copy")).drop("__copy")


def is_local_path(path: str) -> bool:
    return path.startswith("file:") or "://" not in path


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    if is_local_path(path):
        return os.path.exists(local_path(path))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that a Spark job has finished writing, on any Hadoop file system."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
    return [name for name in names if path_exists(spark, f"{path}/{name}/_SUCCESS")]
