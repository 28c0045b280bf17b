"""Starting stream queries, and the keyed tables their micro-batches write.

Every query keeps a checkpoint (offsets, state and sink commits) so that a
restart resumes where it stopped: nothing is lost or counted twice.  The
default trigger processes what is available and stops; long-running
deployments pass a processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lanewise.operators.dedup import newest_per_key
from lanewise.session import finished_folders

AVAILABLE_NOW = {"availableNow": True}
FILE_FORMATS = ("parquet", "orc", "json", "avro")


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start a stream query with its checkpoint and trigger."""
    w = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    if name:
        w = w.queryName(name)
    return w.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query with an ending trigger; re-raise its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
    return query


@dataclass(frozen=True)
class Store:
    """Where tables are kept: a Spark data source, named by its format and options.

    For a file format, ``options["path"]`` is the folder that holds a folder per
    table.  For any other source, such as a database connector, ``table_option``
    is the option that names a table; its connector must be on the cluster.
    """

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    table_option: str = "table"

    @property
    def holds_files(self) -> bool:
        return self.format.lower() in FILE_FORMATS

    def folder(self, table: str) -> str:
        return f"{self.options['path'].rstrip('/')}/{table}"

    def source_options(self, table: str) -> dict:
        return {**self.options, self.table_option: table}

    def file_options(self) -> dict:
        return {k: v for k, v in self.options.items() if k != "path"}


class KeyedLog:
    """A table written one micro-batch at a time, read as one row per key.

    Batches are only ever added, and rows of one key meet when the table is read:
    the largest by ``order`` wins, then that of the later batch, unless ``merge``
    combines them otherwise.  ``merge`` gets rows with a ``batch`` column and must
    give the same rows however they are grouped beforehand.

    In a file store each batch has a folder of its own, written in overwrite mode, so
    a batch replayed after a failure changes nothing.  After every ``FAN``
    batches their rows are merged into one folder, every ``FAN`` of those into a
    wider one, and so on.  A read takes the widest folders, at most ``FAN - 1`` of a width: it
    costs as the keys do, not as the batches ever stored, and a row is rewritten
    only once per width.  Narrower folders stay as they are; what reads them is never disturbed.

    Any other store gets each batch appended.  A table with a primary key there needs the
    ``order`` columns in it, so that an older message can't replace a newer one.
    """

    FAN = 8

    def __init__(
        self,
        path: str | None,
        keys: Sequence[str],
        order: Sequence[str] = (),
        schema: str | None = None,
        store: Store | None = None,
        table: str = "",
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.store = store or Store(options={"path": path})
        self.table = table
        self.path = self.store.folder(table).rstrip("/") if self.store.holds_files else None
        self.keys = list(keys)
        self.order = list(order)
        self.schema = schema
        self.merge = merge or (lambda rows: newest_per_key(rows, self.keys, [*self.order, "batch"]))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store one batch's rows; in a file store, then merge the folders that it completes."""
        rows = df.withColumn("batch", F.lit(int(batch_id)).cast("bigint"))
        if not self.store.holds_files:
            rows.write.format(self.store.format).options(**self.store.source_options(self.table)).mode("append").save()
            return
        self._write_files(rows, batch_id, batch_id)
        width = self.FAN
        while (batch_id + 1) % width == 0:
            first = batch_id + 1 - width
            self._write_files(self.merge(self._files(df.sparkSession, first, batch_id, width)), first, batch_id)
            width *= self.FAN

    def _write_files(self, rows: DataFrame, first: int, last: int) -> None:
        writer = rows.write.format(self.store.format).options(**self.store.file_options())
        writer.mode("overwrite").save(f"{self.path}/{first}-{last}")

    def _files(self, spark: SparkSession, first: int = 0, last: int | None = None, below: int | None = None) -> DataFrame:
        """Rows of the batches from ``first`` to ``last``, from as few folders as hold them, narrower than ``below``."""
        spans = [tuple(map(int, name.split("-"))) for name in finished_folders(spark, self.path)]
        spans = [(a, b) for a, b in spans if a >= first and (last is None or b <= last) and (below is None or b - a + 1 < below)]
        chosen: list[str] = []
        free = None
        for a, b in sorted(spans, key=lambda s: (-s[1], s[0])):
            if free is None or b < free:
                chosen.append(f"{self.path}/{a}-{b}")
                free = a
        if not chosen:
            if self.schema is None:
                raise FileNotFoundError(self.path)
            return spark.createDataFrame([], f"{self.schema}, batch bigint")
        reader = spark.read.format(self.store.format).options(**self.store.file_options())
        if self.schema:
            reader = reader.schema(f"{self.schema}, batch bigint")
        return reader.load(chosen)

    def sink(self, transform=None, console: bool = False):
        """A ``foreachBatch`` function that (optionally transforms and) stores each batch, printing it with ``console``."""

        def _store(df: DataFrame, batch_id: int) -> None:
            rows = transform(df) if transform else df
            if not console:
                self.write(rows, batch_id)
                return
            rows = rows.persist()  # printed and stored from one run of the batch
            rows.show(truncate=False)
            self.write(rows, batch_id)
            rows.unpersist()

        return _store

    def read(self, spark: SparkSession, keep_order: bool = False) -> DataFrame:
        """One row per key."""
        if self.store.holds_files:
            rows = self._files(spark)
        else:
            reader = spark.read.format(self.store.format).options(**self.store.source_options(self.table))
            rows = reader.load()
        merged = self.merge(rows).drop("batch")
        return merged if keep_order else merged.drop(*self.order)
