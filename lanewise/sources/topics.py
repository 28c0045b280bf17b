"""Message-broker endpoints: subscribe to topics and publish to them.

A :class:`Broker` is a format name plus options.  With ``format="kafka"`` the
jobs use Spark's Kafka source and sink.  Any file format (``"parquet"``)
stands in for a broker with the same record layout (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``):

* ``Broker.table(path)``: one recorded table holding every topic, told apart
  by its ``topic`` column (read only).
* ``Broker.folder(path)``: a folder per topic under ``path``; publishing
  appends files, which a file stream picks up as new messages.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.schemas import MESSAGE_SCHEMA


@dataclass(frozen=True)
class Broker:
    format: str = "kafka"
    options: dict = field(default_factory=dict)
    path: str | None = None
    single_table: bool = False

    @staticmethod
    def kafka(bootstrap_servers: str, **options) -> "Broker":
        return Broker("kafka", {"kafka.bootstrap.servers": bootstrap_servers, **options})

    @staticmethod
    def table(path: str, fmt: str = "parquet") -> "Broker":
        return Broker(fmt, {}, path, single_table=True)

    @staticmethod
    def folder(path: str, fmt: str = "parquet") -> "Broker":
        return Broker(fmt, {}, path, single_table=False)

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"

    def topic_path(self, topic: str) -> str:
        if self.single_table:
            return self.path
        return f"{self.path.rstrip('/')}/feed={topic}"


def kafka_source_options(broker: Broker, topic: str, starting: str) -> dict:
    """Options of Spark's Kafka source for one topic from ``starting`` offsets."""
    if starting not in ("earliest", "latest"):
        raise ValueError("starting must be 'earliest' or 'latest'")
    return {**broker.options, "subscribe": topic, "startingOffsets": starting}


def read_topic(
    spark: SparkSession, broker: Broker, topic: str, starting: str = "latest", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Subscribe to a topic as a stream of broker records.

    ``starting="latest"`` sees only messages published after subscribing, as a new
    Kafka consumer does by default; ``"earliest"`` replays the retained history
    first.  A file-backed topic has no latest offset: read it from the earliest, and
    run the query once over :func:`none_of` the stream, so that its own
    checkpoint marks what was there before.
    """
    options = kafka_source_options(broker, topic, starting)
    if broker.is_kafka:
        return spark.readStream.format("kafka").options(**options).load()
    if starting == "latest":
        raise ValueError("a file-backed topic is read from the earliest message")
    reader = spark.readStream.format(broker.format).schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(broker.topic_path(topic)).filter(F.col("topic") == topic)


def none_of(stream: DataFrame) -> DataFrame:
    """No message of a stream: a query over it passes the retained ones by, and goes on after them."""
    return stream.filter(F.col("offset") < 0)


def read_topic_history(spark: SparkSession, broker: Broker, topic: str, **kw) -> DataFrame:
    """Subscribe to a topic from its earliest retained message."""
    return read_topic(spark, broker, topic, starting="earliest", **kw)


def read_recorded(spark: SparkSession, broker: Broker, topic: str) -> DataFrame:
    """The messages of a topic retained so far, as a batch frame."""
    if broker.is_kafka:
        return (
            spark.read.format("kafka")
            .options(**kafka_source_options(broker, topic, "earliest"))
            .option("endingOffsets", "latest")
            .load()
        )
    data = spark.read.format(broker.format).schema(MESSAGE_SCHEMA).load(broker.topic_path(topic))
    return data.filter(F.col("topic") == topic)


# Offsets of published messages: the batch number above this bit, the row's
# position in its writing task below it.
BATCH_SHIFT = 34


def batch_of_offset(offset: str = "offset"):
    """The publishing batch number encoded in a published message's offset."""
    return F.shiftright(F.col(offset), BATCH_SHIFT)


def as_broker_records(df: DataFrame, batch_id: int = 0) -> DataFrame:
    """Messages (``topic``, ``key``, ``value``) in the full broker record layout.

    Offsets grow with the batch number and, within a batch, with the row's
    position in its partition; the partition is the writing task's.
    """
    pos = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return df.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.col("topic").cast("string").alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.lit(batch_id).cast("bigint") * F.lit(1 << BATCH_SHIFT) + pos).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish(df: DataFrame, broker: Broker, batch_id: int = 0) -> None:
    """Publish messages with columns ``topic``, ``key`` (may be null) and ``value``.

    Kafka receives them as they are; a file-backed broker appends them to the
    folder of each topic.
    """
    if broker.is_kafka:
        df.select("topic", "key", "value").write.format("kafka").options(**broker.options).save()
        return
    if broker.single_table:
        raise ValueError("a recorded table is read only; publish to a Broker.folder")
    records = as_broker_records(df, batch_id).withColumn("feed", F.col("topic"))
    # One folder per topic; the files keep their own topic column.
    records.write.mode("append").partitionBy("feed").format(broker.format).save(broker.path)
