"""Stream jobs over the recorded feeds.

Each job runs a stream query over a recorded broker table (from its
earliest offset, until the recorded messages are used up) and returns the
table that its sink holds at the end: the newest published snapshot per
window and lane, a keyed archive table, or the scored rows.  The same start
functions take a live broker, a processing-time trigger and a lasting
checkpoint to run indefinitely.

Checkpoints, published topics and sink tables lie under the shared checkpoint
folder.  Running monitors, the radius search and scoring keep theirs, so a later
run over the same feed reads only what has arrived since.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.clock import parse_label, window_end_label
from lanewise.functions.json import decode_frame, parse_object
from lanewise.ml.clusters import assign_clusters, centres
from lanewise.ml.forest import NOX_FEATURES, NOX_LABEL, PREDICTION_COL, predict
from lanewise.operators.dedup import first_per_key, newest_per_key, side_by_side
from lanewise.operators.feeds import (
    decode_emissions,
    decode_positions,
    landed_emissions,
    to_storage_names,
    to_storage_types,
    value_text,
    with_row_id,
)
from lanewise.operators.filters import valid_emissions, valid_positions
from lanewise.operators.windows import SLIDING_2M_30S, TUMBLING_50S, WindowSpec
from lanewise.plans import models
from lanewise.plans.feeds import DECODE_EMISSION_FEED_SQL, DECODE_POSITION_FEED_SQL, DECODE_RESULT_FEED_SQL
from lanewise.plans.search import (
    CENTRE_LAT,
    CENTRE_LON,
    RADIUS_KM,
    TIME_END,
    TIME_START,
    VEHICLE_TYPE,
    haversine_sql,
    qualifying_positions,
)
from lanewise.plans.windows import sql_label, sql_means, sql_tumbling
from lanewise.schemas import (
    CONGESTION_RESULT_FIELDS,
    CONGESTION_TOPIC,
    EMISSION_FIELDS,
    EMISSION_TOPIC,
    LANE_STATE_FIELDS,
    LANE_STATE_TOPIC,
    POLLUTION_RESULT_FIELDS,
    POLLUTION_TOPIC,
    POSITION_FEED_FIELDS,
    POSITION_TOPIC,
    TRAFFIC_RESULT_FIELDS,
    TRAFFIC_TOPIC,
    WINDOW_POLLUTANTS,
    ddl,
)
from lanewise.session import finished_folders, path_exists, stable_dir, use_utc, work_dir
from lanewise.sources.tables import read_table, table_glob
from lanewise.sources.topics import Broker, batch_of_offset, none_of, read_recorded, read_topic
from lanewise.streaming import monitors
from lanewise.streaming.runs import KeyedLog, Store, run_to_end, start

_KEY = ["Date", "LaneId"]
FIRED_POLLUTION_FIELDS = [("Date", "string"), ("WindowEnd", "string")] + POLLUTION_RESULT_FIELDS[1:]


def recorded_feed(data_dir: str) -> Broker:
    """The recorded raw feeds (both topics) as a read-only broker."""
    return Broker.table(table_glob(data_dir, "feed_messages"))


def recorded_results(data_dir: str) -> Broker:
    """The recorded result feeds as a read-only broker."""
    return Broker.table(table_glob(data_dir, "result_messages"))


def published(spark: SparkSession, out: Broker, topic: str, fields, keys=_KEY) -> DataFrame:
    """The newest published message per key of a result topic, decoded."""
    names = [n for n, _ in fields]
    if not path_exists(spark, out.topic_path(topic)):
        return spark.createDataFrame([], ddl(fields))
    msgs = read_recorded(spark, out, topic)
    decoded = decode_frame(msgs, ["offset"], value_text(), fields)
    return newest_per_key(decoded, keys, ["offset"]).select(*names)


class _Run:
    """Folders of a job: checkpoint, published results, sink tables.

    With ``feed`` (the recorded messages it reads) they are the same for every run over that feed, or lie in
    ``folder``: a later run reads only what has been added since.  Once a message file that an
    earlier run may have read is changed or gone, they are new, since its messages are
    in the old results.  Without ``feed`` they are always new.
    """

    def __init__(self, spark: SparkSession, name: str, feed: Broker | None = None, folder: str | None = None):
        if feed:
            digest = hashlib.md5(feed.path.encode()).hexdigest()[:12]
            self.dir = _lasting_folder(spark, folder or stable_dir(spark, f"{name}-{digest}"), feed.path)
        else:
            self.dir = folder or work_dir(spark, name)
        self.checkpoint = f"{self.dir}/checkpoint"
        self.out = Broker.folder(f"{self.dir}/results")

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}"


def _lasting_folder(spark: SparkSession, folder: str, feed: str) -> str:
    """The newest ``run-N`` in ``folder`` whose message files are all unchanged, or the next one."""
    identity = ["path", "length", "modificationTime"]
    files = spark.read.format("binaryFile").load(feed).select(*identity)
    runs = [int(name.removeprefix("files-")) for name in finished_folders(spark, folder) if name.startswith("files-")]
    newest = max(runs, default=-1)
    if runs:
        known = spark.read.parquet(f"{folder}/files-{newest}")
        if known.join(files, identity, "left_anti").isEmpty():
            files = files.join(known, identity, "left_anti")
        else:
            newest += 1
    else:
        newest = 0
    if newest not in runs or not files.isEmpty():
        files.write.mode("append").parquet(f"{folder}/files-{newest}")
    return f"{folder}/run-{newest}"


# ------------------------------------------------------------ running monitors


def running_lane_pollution(
    spark: SparkSession, data_dir: str, console: bool = False, folder: str | None = None
) -> DataFrame:
    """Running mean pollution per lane and 50-second window; the final published snapshot.

    ``folder`` keeps the checkpoint and the published results between runs.
    """
    use_utc(spark)
    run = _Run(spark, "running-lane-pollution", recorded_feed(data_dir), folder)
    raw = read_topic(spark, recorded_feed(data_dir), EMISSION_TOPIC, "earliest")
    run_to_end(monitors.start_running_pollution(raw, run.out, run.checkpoint, console=console))
    return published(spark, run.out, POLLUTION_TOPIC, POLLUTION_RESULT_FIELDS)


def running_lane_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct-vehicle estimate per lane and 50-second window; the final snapshot."""
    use_utc(spark)
    run = _Run(spark, "running-lane-traffic", recorded_feed(data_dir))
    raw = read_topic(spark, recorded_feed(data_dir), POSITION_TOPIC, "earliest")
    run_to_end(monitors.start_running_traffic(raw, run.out, run.checkpoint))
    return published(spark, run.out, TRAFFIC_TOPIC, TRAFFIC_RESULT_FIELDS)


def running_lane_congestion(
    spark: SparkSession, data_dir: str, console: bool = False, folder: str | None = None
) -> DataFrame:
    """Running congestion per lane and 50-second window: vehicles, those that stood still, and mean speed.

    ``folder`` keeps the checkpoint and the published results between runs.
    """
    use_utc(spark)
    run = _Run(spark, "running-lane-congestion", recorded_feed(data_dir), folder)
    raw = read_topic(spark, recorded_feed(data_dir), POSITION_TOPIC, "earliest")
    run_to_end(monitors.start_running_congestion(raw, run.out, run.checkpoint, console=console))
    return published(spark, run.out, CONGESTION_TOPIC, CONGESTION_RESULT_FIELDS)


def running_lane_traffic_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct-vehicle estimate per lane over two-minute windows sliding every 30 s.

    Each position record falls in four overlapping windows; the sketch state
    is kept per window and lane, as with tumbling windows.
    """
    use_utc(spark)
    run = _Run(spark, "running-lane-traffic-sliding", recorded_feed(data_dir))
    raw = read_topic(spark, recorded_feed(data_dir), POSITION_TOPIC, "earliest")
    run_to_end(monitors.start_running_traffic(raw, run.out, run.checkpoint, spec=SLIDING_2M_30S))
    return published(spark, run.out, TRAFFIC_TOPIC, TRAFFIC_RESULT_FIELDS)


def final_lane_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed pollution per lane of each closed two-minute message-time window."""
    use_utc(spark)
    run = _Run(spark, "final-lane-pollution")
    raw = read_topic(spark, recorded_feed(data_dir), EMISSION_TOPIC, "earliest")
    run_to_end(monitors.start_closed_pollution(raw, run.out, run.checkpoint))
    return published(spark, run.out, POLLUTION_TOPIC, POLLUTION_RESULT_FIELDS)


def final_lane_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid position records per lane of each closed two-minute message-time window."""
    use_utc(spark)
    run = _Run(spark, "final-lane-traffic")
    raw = read_topic(spark, recorded_feed(data_dir), POSITION_TOPIC, "earliest")
    run_to_end(monitors.start_closed_traffic(raw, run.out, run.checkpoint))
    return published(spark, run.out, TRAFFIC_TOPIC, TRAFFIC_RESULT_FIELDS)


def final_lane_state(spark: SparkSession, data_dir: str, spec: WindowSpec = SLIDING_2M_30S, console: bool = False) -> DataFrame:
    """Each lane's summed pollution beside its number of vehicle records, once per closed window of both feeds."""
    use_utc(spark)
    run = _Run(spark, "final-lane-state")
    raw = [read_topic(spark, recorded_feed(data_dir), topic, "earliest") for topic in (EMISSION_TOPIC, POSITION_TOPIC)]
    run_to_end(monitors.start_closed_lane_states(*raw, run.out, run.checkpoint, console=console, spec=spec))
    return published(spark, run.out, LANE_STATE_TOPIC, LANE_STATE_FIELDS)


def emit_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-window pollution sums labelled by the wall-clock second each window fired.

    ``Date`` is the firing second, ``WindowEnd`` the end of the window.
    """
    use_utc(spark)
    run = _Run(spark, "emit-time-labels")
    raw = read_topic(spark, recorded_feed(data_dir), EMISSION_TOPIC, "earliest")
    run_to_end(monitors.start_closed_pollution(raw, run.out, run.checkpoint, label_fired=True))
    return published(spark, run.out, POLLUTION_TOPIC, FIRED_POLLUTION_FIELDS, keys=["WindowEnd", "LaneId"])


def processing_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pollution and estimated distinct vehicles per lane and 50-second wall-clock window.

    Windows follow the wall-clock time at which each micro-batch runs, not
    the time of the records, so the result depends on when the job runs.
    """
    use_utc(spark)
    run = _Run(spark, "processing-time-windows")
    feed = recorded_feed(data_dir)
    means = monitors.pollution_means(read_topic(spark, feed, EMISSION_TOPIC, "earliest"), clock="processing")
    counts = monitors.traffic_estimates(read_topic(spark, feed, POSITION_TOPIC, "earliest"), clock="processing")
    # Both run at once, so that their wall-clock windows line up.
    started = [
        monitors.start_publishing(means, run.out, POLLUTION_TOPIC, run.checkpoint + "-pollution"),
        monitors.start_publishing(counts, run.out, TRAFFIC_TOPIC, run.checkpoint + "-traffic"),
    ]
    for query in started:
        run_to_end(query)
    p = published(spark, run.out, POLLUTION_TOPIC, POLLUTION_RESULT_FIELDS)
    t = published(spark, run.out, TRAFFIC_TOPIC, TRAFFIC_RESULT_FIELDS)
    return side_by_side(p, t, _KEY)


# ------------------------------------------------------------ feeds arriving in parts


def topic_records(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """The recorded broker records of one raw topic, as they are."""
    return read_table(spark, data_dir, "feed_messages").filter(F.col("topic") == topic)


def in_parts(records: DataFrame, parts: int) -> list[DataFrame]:
    """Records split into ``parts`` consecutive offset ranges, in arrival order."""
    top = records.agg(F.max("offset")).first()[0]
    if top is None:
        return [records] + [records.limit(0)] * (parts - 1)
    width = top // parts + 1
    return [records.filter((F.col("offset") >= i * width) & (F.col("offset") < (i + 1) * width)) for i in range(parts)]


def deliver(records: DataFrame, broker: Broker, topic: str) -> None:
    """Append broker records, positions and times kept, to a folder-backed topic."""
    records.write.mode("append").parquet(broker.topic_path(topic))


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running pollution monitor stopped part-way through the feed and restarted.

    The first half of the feed arrives and the query processes it and stops;
    the rest arrives and the query restarts from the same checkpoint, whose
    offsets and state make the final snapshot equal to an uninterrupted run.
    """
    use_utc(spark)
    run = _Run(spark, "resume-after-stop")
    feed = Broker.folder(run.path("feed"))
    first, rest = in_parts(topic_records(spark, data_dir, EMISSION_TOPIC), 2)
    deliver(first, feed, EMISSION_TOPIC)
    run_to_end(monitors.start_running_pollution(read_topic(spark, feed, EMISSION_TOPIC, "earliest"), run.out, run.checkpoint))
    deliver(rest, feed, EMISSION_TOPIC)
    run_to_end(monitors.start_running_pollution(read_topic(spark, feed, EMISSION_TOPIC, "earliest"), run.out, run.checkpoint))
    return published(spark, run.out, POLLUTION_TOPIC, POLLUTION_RESULT_FIELDS)


def latest_only_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """A pollution monitor that subscribes mid-feed and sees only later messages.

    The first half of the feed is already there when the monitor subscribes: its
    first run passes those messages by, and its checkpoint remembers them.  The
    result covers only the second half.
    """
    use_utc(spark)
    run = _Run(spark, "latest-only-subscription")
    feed = Broker.folder(run.path("feed"))
    first, rest = in_parts(topic_records(spark, data_dir, EMISSION_TOPIC), 2)
    deliver(first, feed, EMISSION_TOPIC)
    raw = read_topic(spark, feed, EMISSION_TOPIC, "earliest")
    run_to_end(monitors.start_running_pollution(none_of(raw), run.out, run.checkpoint))
    deliver(rest, feed, EMISSION_TOPIC)
    run_to_end(monitors.start_running_pollution(raw, run.out, run.checkpoint))
    return published(spark, run.out, POLLUTION_TOPIC, POLLUTION_RESULT_FIELDS)


SNAPSHOT_FIELDS = [("snapshot", "bigint")] + POLLUTION_RESULT_FIELDS


def running_snapshot_messages(spark: SparkSession, data_dir: str, parts: int = 3) -> DataFrame:
    """Every complete snapshot the running monitor publishes, unkeyed, one per trigger.

    The feed arrives in ``parts`` consecutive pieces, one trigger each; every
    trigger republishes all windows seen so far.  ``snapshot`` numbers the
    triggers.
    """
    use_utc(spark)
    run = _Run(spark, "running-snapshots")
    feed = Broker.folder(run.path("feed"))
    for piece in in_parts(topic_records(spark, data_dir, EMISSION_TOPIC), parts):
        deliver(piece, feed, EMISSION_TOPIC)
        means = monitors.pollution_means(read_topic(spark, feed, EMISSION_TOPIC, "earliest"))
        run_to_end(monitors.start_publishing(means, run.out, POLLUTION_TOPIC, run.checkpoint, "complete", keyed=False))
    if not path_exists(spark, run.out.topic_path(POLLUTION_TOPIC)):
        return spark.createDataFrame([], ddl(SNAPSHOT_FIELDS))
    msgs = read_recorded(spark, run.out, POLLUTION_TOPIC).withColumn("snapshot", batch_of_offset())
    return decode_frame(msgs, ["snapshot"], value_text(), POLLUTION_RESULT_FIELDS)


def late_record_drop(spark: SparkSession, data_dir: str, parts: int = 3) -> DataFrame:
    """How many records the closed-window monitors drop as late, by topic and part of the feed.

    The feed arrives in ``parts`` consecutive pieces.  A stream with the monitors' windows and
    lateness counts the records that it takes; the valid records of a piece that it doesn't
    count are the late ones, each of them, however many share a lane and window.
    """
    use_utc(spark)
    found = []
    valid = {
        EMISSION_TOPIC: lambda raw: valid_emissions(decode_emissions(raw)),
        POSITION_TOPIC: lambda raw: valid_positions(decode_positions(raw)),
    }
    for topic, keep in valid.items():
        run = _Run(spark, "late-records")
        feed = Broker.folder(run.path("feed"))
        counted = KeyedLog(run.path("counted"), ["start"], schema="start timestamp, count bigint")
        before = 0
        for part, piece in enumerate(in_parts(topic_records(spark, data_dir, topic), parts)):
            deliver(piece, feed, topic)
            run_to_end(monitors.start_counting(read_topic(spark, feed, topic, "earliest"), keep, counted, run.checkpoint))
            taken = counted.read(spark).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
            dropped = keep(piece).count() - (taken - before)
            before = taken
            print(f"{topic}, part {part}: {dropped} records dropped as late")
            found.append((topic, part, dropped))
    return spark.createDataFrame(found, "topic string, part int, dropped bigint")


# ------------------------------------------------------------ radius search


_NEAR_COLS = [n for n, _ in POSITION_FEED_FIELDS] + ["partition", "offset"]
_NEAR_SCHEMA = ddl(POSITION_FEED_FIELDS + [("partition", "int"), ("offset", "bigint")])


def vehicles_near_stream(
    spark: SparkSession,
    data_dir: str,
    lat: float = CENTRE_LAT,
    lon: float = CENTRE_LON,
    km: float = RADIUS_KM,
    start_time: float = TIME_START,
    end_time: float = TIME_END,
    vehicle_type: str = VEHICLE_TYPE,
) -> DataFrame:
    """The radius search over the live position feed: each vehicle's earliest qualifying record."""
    search = hashlib.md5(repr((lat, lon, km, start_time, end_time, vehicle_type)).encode()).hexdigest()[:12]
    run = _Run(spark, f"vehicles-near-stream-{search}", recorded_feed(data_dir))
    raw = read_topic(spark, recorded_feed(data_dir), POSITION_TOPIC, "earliest")
    rows = qualifying_positions(decode_positions(raw), lat, lon, km, start_time, end_time, vehicle_type)
    best = first_per_key(rows.select(*_NEAR_COLS), "vehicle_id", ["timestep_time", "partition", "offset"])
    table = KeyedLog(run.path("vehicles"), ["vehicle_id"], schema=_NEAR_SCHEMA)
    run_to_end(start(best.writeStream.outputMode("update").foreachBatch(table.sink()), run.checkpoint))
    return table.read(spark).select(*_NEAR_COLS)


# ------------------------------------------------------------ archives


def storable_results(df: DataFrame, fields, table: str) -> DataFrame:
    """Result messages fit to store: renamed, retyped and keyed; the rest skipped.

    Keeps the broker position and time, which decide the newest message.
    """
    keep = ["timestamp", "partition", "offset"]
    marked = df.select(*keep, "value", parse_object(value_text()).isNotNull().alias("_object"))
    decoded = decode_frame(marked.filter(F.col("_object")), keep, value_text(), fields)
    kept = decoded.filter(parse_label(F.col("Date")).isNotNull())
    stored = with_row_id(to_storage_types(to_storage_names(kept)), table)
    return newest_per_key(stored, ["id"], ["timestamp", "partition", "offset"])


POLLUTION_TABLE_SCHEMA = (
    "id string, timestamp timestamp, partition int, offset bigint, date timestamp, laneid string, "
    "laneco double, laneco2 double, lanehc double, lanenox double, lanepmx double, lanenoise double"
)
TRAFFIC_TABLE_SCHEMA = (
    "id string, timestamp timestamp, partition int, offset bigint, date timestamp, laneid string, vehiclecount int"
)


def _archive(spark, data_dir, topic, fields, table, schema, name, store=None, console=False) -> DataFrame:
    use_utc(spark)
    run = _Run(spark, name)
    store = store or Store(options={"path": run.dir})
    log = KeyedLog(None, ["id"], ["timestamp", "partition", "offset"], schema=schema, store=store, table=table)
    raw = read_topic(spark, recorded_results(data_dir), topic, "earliest")
    writer = raw.writeStream.foreachBatch(log.sink(lambda df: storable_results(df, fields, table), console))
    run_to_end(start(writer, run.checkpoint))
    return log.read(spark)


def archive_pollution(spark: SparkSession, data_dir: str, store: Store | None = None, console: bool = False) -> DataFrame:
    """The pollution result feed stored by window and lane, newest snapshot of each, in ``store`` as table ``pollution``."""
    return _archive(
        spark, data_dir, POLLUTION_TOPIC, POLLUTION_RESULT_FIELDS, "pollution", POLLUTION_TABLE_SCHEMA, "archive-pollution",
        store, console,
    )


def archive_traffic(spark: SparkSession, data_dir: str, store: Store | None = None, console: bool = False) -> DataFrame:
    """The traffic result feed stored by window and lane, newest count of each, in ``store`` as table ``traffic``."""
    return _archive(
        spark, data_dir, TRAFFIC_TOPIC, TRAFFIC_RESULT_FIELDS, "traffic", TRAFFIC_TABLE_SCHEMA, "archive-traffic", store, console
    )


def lane_history(spark: SparkSession, data_dir: str, store: Store | None = None, console: bool = False) -> DataFrame:
    """Both result feeds archived in ``store`` and read back as one history: pollution beside vehicle count.

    A window and lane that only one feed knows keeps its row.  ``console`` prints the records stored.
    """
    pollution = archive_pollution(spark, data_dir, store, console).drop("id")
    traffic = archive_traffic(spark, data_dir, store, console).drop("id")
    return side_by_side(pollution, traffic, ["date", "laneid"])


OBSERVATION_FIELDS = [n for n, _ in EMISSION_FIELDS]
REJECTED_SCHEMA = "partition int, offset bigint, timestamp timestamp, value binary, reason string"


def _first_sent(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*OBSERVATION_FIELDS).agg(F.min("first_sent").alias("first_sent"))


def archive_emission_feed(
    spark: SparkSession, data_dir: str, folder: str | None = None, store: Store | None = None
) -> DataFrame:
    """The emission feed as a history table: each observation once, with the earliest time it was sent.

    Deliveries of one observation meet when the table is read or its folders are merged, so the
    stream keeps no state, however long the history.  Records without a lane go to
    table ``rejected`` with the reason.  ``folder`` keeps checkpoint and tables between runs.
    """
    use_utc(spark)
    run = _Run(spark, "archive-emission-feed", recorded_feed(data_dir), folder)
    store = store or Store(options={"path": run.dir})
    schema = f"{ddl(EMISSION_FIELDS)}, first_sent timestamp"
    observed = KeyedLog(None, OBSERVATION_FIELDS, schema=schema, store=store, table="observations", merge=_first_sent)
    rejected = KeyedLog(None, ["partition", "offset"], schema=REJECTED_SCHEMA, store=store, table="rejected")

    def land(df: DataFrame, batch_id: int) -> None:
        rows = landed_emissions(df).persist()  # both tables come from one parse of the batch
        sent = rows.filter("reason is null").withColumn("first_sent", F.col("timestamp"))
        observed.write(_first_sent(sent), batch_id)
        rejected.write(rows.filter("reason is not null").select("partition", "offset", "timestamp", "value", "reason"), batch_id)
        rows.unpersist()

    raw = read_topic(spark, recorded_feed(data_dir), EMISSION_TOPIC, "earliest")
    run_to_end(start(raw.writeStream.foreachBatch(land), run.checkpoint))
    return observed.read(spark)


# ------------------------------------------------------------ scoring


def export_csv(spark: SparkSession, src: str, dst: str, schema: str) -> str:
    """Copy what a streamed CSV folder has committed into one new export folder, written by parallel tasks."""
    _read_csv(spark, src, schema).write.option("header", False).csv(dst)
    print(f"merged export of {src}: {dst}")
    return dst


def _read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).csv(path)


def _scored(spark: SparkSession, scored: DataFrame, out: str, schema: str) -> DataFrame:
    """Append scored rows to a CSV folder that also holds the checkpoint, export it, and return all of it."""
    writer = scored.writeStream.format("csv").option("header", False).option("path", out).outputMode("append")
    run_to_end(start(writer, f"{out}/_checkpoint"))
    export_csv(spark, out, work_dir(spark, "scored-export"), schema)
    return _read_csv(spark, out, schema)


def _scored_folder(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Where messages scored with the current model of a kind are kept; a newly trained model starts a new folder."""
    model = hashlib.md5(models.saved_folder(spark, data_dir, kind).encode()).hexdigest()[:12]
    return _Run(spark, f"scored-{kind}-{model}", recorded_feed(data_dir)).path("csv")


def score_position_feed(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Cluster every position message with the saved clustering model, appended as CSV.

    A later run into the same folder adds the messages that came since.
    """
    model = models.cluster_model(spark, data_dir)
    out = out or _scored_folder(spark, data_dir, models.CLUSTER_MODEL)
    raw = read_topic(spark, recorded_feed(data_dir), POSITION_TOPIC, "earliest")
    scored = assign_clusters(decode_positions(raw), centres(model), ["vehicle_x", "vehicle_y"])
    return _scored(spark, scored, out, "vehicle_x double, vehicle_y double, congestion_cluster int")


SCORED_EMISSION_SCHEMA = "vehicle_fuel double, vehicle_speed double, vehicle_noise double, vehicle_NOx double, prediction double"


def score_emission_feed(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Predict NOx for every emission message with the saved forest, appended as CSV.

    A later run into the same folder adds the messages that came since.
    """
    model = models.nox_model(spark, data_dir)
    out = out or _scored_folder(spark, data_dir, models.FOREST_MODEL)
    raw = read_topic(spark, recorded_feed(data_dir), EMISSION_TOPIC, "earliest")
    scored = predict(model, decode_emissions(raw))
    return _scored(spark, scored, out, SCORED_EMISSION_SCHEMA)


def nox_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute NOx error of the saved forest per 50-second window of the live feed."""
    use_utc(spark)
    run = _Run(spark, "nox-error-windows")
    forest = models.nox_model(spark, data_dir)
    raw = read_topic(spark, recorded_feed(data_dir), EMISSION_TOPIC, "earliest")
    decoded = decode_emissions(raw).filter(F.col(NOX_LABEL).isNotNull() & F.col("timestep_time").isNotNull())
    scored = forest.transform(decoded.select("timestep_time", *NOX_FEATURES, NOX_LABEL).dropna(subset=NOX_FEATURES))
    rows = monitors.on_clock(scored, [NOX_LABEL, PREDICTION_COL])
    agg = rows.groupBy(TUMBLING_50S.column().alias("window")).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(F.abs(F.col(PREDICTION_COL) - F.col(NOX_LABEL))).alias("mae"),
    )
    out = agg.select(window_end_label("window").alias("Date"), "records", "mae")
    table = KeyedLog(run.path("nox-error"), ["Date"], schema="Date string, records bigint, mae double")
    run_to_end(start(out.writeStream.outputMode("update").foreachBatch(table.sink()), run.checkpoint))
    return table.read(spark)



# Reference SQL (DuckDB) ----------------------------------------------------
# A stream over a whole recorded feed, in one trigger, equals these batch queries.

RUNNING_LANE_POLLUTION_SQL = sql_means(sql_tumbling(50, DECODE_EMISSION_FEED_SQL))
RESUME_AFTER_STOP_SQL = RUNNING_LANE_POLLUTION_SQL


RUNNING_LANE_CONGESTION_SQL = f"""
SELECT Date, vehicle_lane AS LaneId, count(DISTINCT vehicle_id) AS VehicleCount,
       count(DISTINCT CASE WHEN vehicle_speed = 0 THEN vehicle_id END) AS StoppedCount, avg(vehicle_speed) AS MeanSpeed
FROM ({sql_tumbling(50, DECODE_POSITION_FEED_SQL)}) w GROUP BY ALL
"""


def _closed_windows_sql(decoded: str, keep: str, aggregates: str) -> str:
    wend = "(floor(epoch(timestamp) / 120) + 1) * 120"
    return f"""
WITH k AS (SELECT *, {wend} AS wend FROM ({decoded}) d WHERE {keep})
SELECT {sql_label('wend')} AS Date, vehicle_lane AS LaneId, {aggregates}
FROM k WHERE wend <= (SELECT epoch(max(timestamp)) - 20 FROM k)
GROUP BY wend, vehicle_lane
"""


FINAL_LANE_POLLUTION_SQL = _closed_windows_sql(
    DECODE_EMISSION_FEED_SQL,
    "vehicle_lane IS NOT NULL",
    ", ".join(f"sum({s}) AS {d}" for s, d in WINDOW_POLLUTANTS),
)

FINAL_LANE_TRAFFIC_SQL = _closed_windows_sql(
    DECODE_POSITION_FEED_SQL,
    "vehicle_lane IS NOT NULL AND vehicle_id IS NOT NULL",
    "CAST(count(*) AS BIGINT) AS VehicleCount",
)

_VALID_FEEDS = {
    "e": f"SELECT * FROM ({DECODE_EMISSION_FEED_SQL}) d WHERE vehicle_lane IS NOT NULL",
    "p": f"SELECT * FROM ({DECODE_POSITION_FEED_SQL}) d WHERE vehicle_lane IS NOT NULL AND vehicle_id IS NOT NULL",
}
_STATE_VALUES = {
    "e": ", ".join(s for s, _ in WINDOW_POLLUTANTS) + ", 0 AS seen",
    "p": ", ".join("NULL" for _ in WINDOW_POLLUTANTS) + ", 1",
}

FINAL_LANE_STATE_SQL = f"""
WITH e AS ({_VALID_FEEDS['e']}), p AS ({_VALID_FEEDS['p']}),
b AS ({" UNION ALL ".join(f"SELECT timestamp, vehicle_lane, {v} FROM {t}" for t, v in _STATE_VALUES.items())}),
w AS (SELECT *, (floor(epoch(timestamp) / 30) + 1 + unnest(range(4))) * 30 AS wend FROM b)
SELECT {sql_label('wend')} AS Date, vehicle_lane AS LaneId,
       {", ".join(f"sum({s}) AS {d}" for s, d in WINDOW_POLLUTANTS)}, CAST(sum(seen) AS BIGINT) AS VehicleCount
FROM w WHERE wend <= least((SELECT epoch(max(timestamp)) FROM e), (SELECT epoch(max(timestamp)) FROM p)) - 20
GROUP BY wend, vehicle_lane
"""

_NEAR_SQL_COLS = ", ".join(f'"{c}"' for c in _NEAR_COLS)

VEHICLES_NEAR_STREAM_SQL = f"""
SELECT {_NEAR_SQL_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY timestep_time, partition, "offset") AS rn
  FROM ({DECODE_POSITION_FEED_SQL}) d
  WHERE timestep_time BETWEEN {TIME_START} AND {TIME_END}
    AND contains(vehicle_type, '{VEHICLE_TYPE}')
    AND {haversine_sql(CENTRE_LAT, CENTRE_LON)} < {RADIUS_KM}
) WHERE rn = 1
"""


def _archive_sql(topic: str, table: str, values: str) -> str:
    lane = "coalesce('v:' || LaneId, 'n')"
    key = f"md5(concat_ws(chr(1), 'v:{table}', 'v:' || CAST(d AS VARCHAR), {lane}))"
    uuid = (
        f"substr({key}, 1, 8) || '-' || substr({key}, 9, 4) || '-' || substr({key}, 13, 4) || '-' "
        f"|| substr({key}, 17, 4) || '-' || substr({key}, 21, 12)"
    )
    return f"""
SELECT {uuid} AS id, d AS date, LaneId AS laneid, {values} FROM (
  SELECT *, try_strptime(Date, '%Y-%m-%d %H:%M:%S') AS d,
         row_number() OVER (PARTITION BY try_strptime(Date, '%Y-%m-%d %H:%M:%S'), LaneId
                            ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
  FROM ({DECODE_RESULT_FEED_SQL}) r
  WHERE topic = '{topic}'
) WHERE rn = 1 AND d IS NOT NULL
"""


ARCHIVE_POLLUTION_SQL = _archive_sql(
    POLLUTION_TOPIC, "pollution", ", ".join(f"{d} AS {d.lower()}" for _, d in WINDOW_POLLUTANTS)
)
ARCHIVE_TRAFFIC_SQL = _archive_sql(TRAFFIC_TOPIC, "traffic", "CAST(VehicleCount AS INTEGER) AS vehiclecount")

LANE_HISTORY_SQL = f"""
SELECT coalesce(p.date, t.date) AS date, coalesce(p.laneid, t.laneid) AS laneid,
       {", ".join(d.lower() for _, d in WINDOW_POLLUTANTS)}, vehiclecount
FROM ({ARCHIVE_POLLUTION_SQL}) p FULL JOIN ({ARCHIVE_TRAFFIC_SQL}) t
  ON p.date = t.date AND p.laneid IS NOT DISTINCT FROM t.laneid
"""

ARCHIVE_EMISSION_FEED_SQL = f"""
SELECT {", ".join(OBSERVATION_FIELDS)}, min(timestamp) AS first_sent
FROM ({DECODE_EMISSION_FEED_SQL}) d WHERE vehicle_lane IS NOT NULL GROUP BY ALL
"""
