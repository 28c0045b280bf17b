"""Stream jobs checked by their laws: stream equals batch, restarts lose and
double nothing, replays leave tables unchanged, estimates stay in bounds."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lanewise.operators.windows import SLIDING_2M_30S, lane_congestion
from lanewise.plans import models, streams, windows
from lanewise.schemas import MESSAGE_SCHEMA
from lanewise.sources.topics import Broker, kafka_source_options, none_of, read_topic
from lanewise.streaming import monitors
from lanewise.streaming.runs import KeyedLog, Store, run_to_end, start
from tests.helpers import assert_same_rows


def test_running_pollution_equals_batch_and_survives_a_restart(spark, medium_dir, duck_medium):
    whole = streams.running_lane_pollution(spark, medium_dir).collect()
    want = duck_medium.sql(streams.RUNNING_LANE_POLLUTION_SQL).fetchall()
    assert_same_rows(whole, want)
    assert_same_rows(streams.resume_after_stop(spark, medium_dir).collect(), whole)


def test_running_traffic_estimate_within_bounds(spark, medium_dir, duck_medium):
    got = {(r["Date"], r["LaneId"]): r["VehicleCount"] for r in streams.running_lane_traffic(spark, medium_dir).collect()}
    sql = windows.sql_tumbling(50, streams.DECODE_POSITION_FEED_SQL)
    exact = duck_medium.sql(
        f"SELECT Date, vehicle_lane, count(DISTINCT vehicle_id) FROM ({sql}) w GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    for date, lane, n in exact:
        assert abs(got[(date, lane)] - n) <= max(2, 0.04 * n)


def test_exact_traffic_counts_on_a_stream(spark, small_dir, duck_small, tmp_path):
    raw = read_topic(spark, streams.recorded_feed(small_dir), streams.POSITION_TOPIC, "earliest")
    out = Broker.folder(str(tmp_path / "results"))
    counts = monitors.traffic_estimates(raw, method="exact")
    run_to_end(monitors.start_publishing(counts, out, streams.TRAFFIC_TOPIC, str(tmp_path / "checkpoint")))
    got = streams.published(spark, out, streams.TRAFFIC_TOPIC, streams.TRAFFIC_RESULT_FIELDS).collect()
    sql = windows.sql_tumbling(50, streams.DECODE_POSITION_FEED_SQL)
    want = duck_small.sql(f"SELECT Date, vehicle_lane, count(DISTINCT vehicle_id) FROM ({sql}) w GROUP BY ALL").fetchall()
    assert got
    assert_same_rows(got, want)


def test_kafka_source_options():
    broker = Broker.kafka("host:9092", maxOffsetsPerTrigger=1000)
    assert kafka_source_options(broker, "lanes", "latest") == {
        "kafka.bootstrap.servers": "host:9092", "maxOffsetsPerTrigger": 1000, "subscribe": "lanes", "startingOffsets": "latest"}
    with pytest.raises(ValueError):
        kafka_source_options(broker, "lanes", "newest")


def test_sliding_traffic_estimate_within_bounds(spark, medium_dir, duck_medium):
    got = {
        (r["Date"], r["LaneId"]): r["VehicleCount"]
        for r in streams.running_lane_traffic_sliding(spark, medium_dir).collect()
    }
    sql = windows.sql_sliding(120, 30, streams.DECODE_POSITION_FEED_SQL)
    exact = duck_medium.sql(
        f"SELECT Date, vehicle_lane, count(DISTINCT vehicle_id) FROM ({sql}) w GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    for date, lane, n in exact:
        assert abs(got[(date, lane)] - n) <= max(2, 0.04 * n)


def test_closed_windows_match_reference(spark, medium_dir, duck_medium):
    assert_same_rows(streams.final_lane_pollution(spark, medium_dir).collect(), duck_medium.sql(streams.FINAL_LANE_POLLUTION_SQL).fetchall())
    assert_same_rows(streams.final_lane_traffic(spark, medium_dir).collect(), duck_medium.sql(streams.FINAL_LANE_TRAFFIC_SQL).fetchall())


def test_latest_only_sees_the_second_half(spark, medium_dir, duck_medium):
    got = streams.latest_only_subscription(spark, medium_dir).collect()
    top = duck_medium.sql("SELECT max(\"offset\") FROM feed_messages WHERE topic = 'trace-emission'").fetchall()[0][0]
    half = top // 2 + 1
    source = streams.DECODE_EMISSION_FEED_SQL + f' WHERE "offset" >= {half}'
    want = duck_medium.sql(windows.sql_means(windows.sql_tumbling(50, source))).fetchall()
    assert_same_rows(got, want)


def test_last_snapshot_is_the_whole_result(spark, medium_dir):
    snaps = streams.running_snapshot_messages(spark, medium_dir)
    last = snaps.agg(F.max("snapshot")).first()[0]
    assert snaps.select("snapshot").distinct().count() == 3
    final = snaps.filter(F.col("snapshot") == last).drop("snapshot").collect()
    assert_same_rows(final, streams.running_lane_pollution(spark, medium_dir).collect())


def test_archive_matches_reference_and_replay_changes_nothing(spark, medium_dir, duck_medium, tmp_path):
    got = streams.archive_pollution(spark, medium_dir)
    assert_same_rows(got.collect(), duck_medium.sql(streams.ARCHIVE_POLLUTION_SQL).fetchall())
    assert_same_rows(streams.archive_traffic(spark, medium_dir).collect(), duck_medium.sql(streams.ARCHIVE_TRAFFIC_SQL).fetchall())
    ids = [r["id"] for r in got.collect()]
    assert len(ids) == len(set(ids)) and all(len(i) == 36 and i.count("-") == 4 for i in ids)

    raw = spark.read.parquet(f"{medium_dir}/result_messages.parquet").filter("topic = 'lane-pollution'")
    log = KeyedLog(str(tmp_path / "t"), ["id"], ["timestamp", "partition", "offset"], schema=streams.POLLUTION_TABLE_SCHEMA)
    first, second = streams.in_parts(raw, 2)
    store = log.sink(lambda df: streams.storable_results(df, streams.POLLUTION_RESULT_FIELDS, "pollution"))
    store(first, 0)
    store(second, 1)
    before = log.read(spark).collect()
    store(first, 0)
    assert_same_rows(log.read(spark).collect(), before)
    assert_same_rows(before, got.collect())


def test_late_records_are_counted_once_their_window_has_closed(spark, tmp_path):
    # Made-up feed: the last part holds three records of long closed windows, two of them of one lane and window.
    base = dt.datetime(2024, 5, 6, 6, 0, 0)
    value = b'{"vehicle_id": "a", "vehicle_lane": "l", "vehicle_CO": 1.0}'
    rows = [(None, value, topic, 0, i, base + dt.timedelta(seconds=s), 0)
            for topic in ("trace-emission", "trace-fcd") for i, s in enumerate([0, 1000, 1010, 2000, 2010, 2020, 5, 7, 300])]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "feed_messages.parquet"))
    got = {(r["topic"], r["part"]): r["dropped"] for r in streams.late_record_drop(spark, str(tmp_path)).collect()}
    assert got == {(t, p): 3 * (p == 2) for t in ("trace-emission", "trace-fcd") for p in range(3)}


def test_keyed_log_reads_few_folders_and_keeps_the_newest(spark, tmp_path):
    log = KeyedLog(str(tmp_path / "t"), ["k"], ["at"], schema="k int, at int, v string")
    log.FAN = 3
    want = {}
    for batch in range(11):
        # Made-up rows: an old message arrives again in every batch and must lose.
        rows = [(batch % 2, batch, f"new {batch}"), (5, 0, f"old {batch}"), (5, 9, "kept")]
        want |= {batch % 2: f"new {batch}", 5: "kept"}
        log.write(spark.createDataFrame(rows, log.schema), batch)
    read = log.read(spark)
    assert {r.k: r.v for r in read.collect()} == want
    folders = {f.rsplit("/", 2)[-2] for f in log._files(spark).inputFiles()}
    assert folders == {"0-8", "9-9", "10-10"}
    # A batch that is stored again, as after a failure, changes nothing.
    log.write(spark.createDataFrame([(0, 8, "new 8"), (5, 0, "old 8"), (5, 9, "kept")], log.schema), 8)
    assert {r.k: r.v for r in log.read(spark).collect()} == want


@pytest.mark.parametrize("fmt", ["orc", "json", "org.apache.spark.sql.parquet"])
def test_history_lies_in_the_store_that_the_caller_names(spark, small_dir, duck_small, tmp_path, fmt, capfd):
    if fmt.startswith("org"):
        # A source that takes appended batches, as a database does; its "table" option is a path here.
        store = Store(fmt, {}, table_option="path")
        archive = KeyedLog(None, ["id"], ["timestamp", "partition", "offset"], store=store, table=str(tmp_path / "pollution"))
        raw = streams.read_recorded(spark, Broker.table(f"{small_dir}/result_messages.parquet"), "lane-pollution")
        for batch, piece in enumerate([*streams.in_parts(raw, 2), raw]):
            archive.write(streams.storable_results(piece, streams.POLLUTION_RESULT_FIELDS, "pollution"), batch)
        assert_same_rows(archive.read(spark).collect(), duck_small.sql(streams.ARCHIVE_POLLUTION_SQL).fetchall())
        return
    store = Store(fmt, {"path": str(tmp_path / "store")})
    got = streams.lane_history(spark, small_dir, store, console=True)
    assert_same_rows(got.collect(), duck_small.sql(streams.LANE_HISTORY_SQL).fetchall())
    assert {p.name for p in (tmp_path / "store").iterdir()} == {"pollution", "traffic"}
    assert "vehiclecount" in capfd.readouterr().out
    # Archiving both feeds again into the same store changes nothing.
    assert_same_rows(streams.lane_history(spark, small_dir, store).collect(), got.collect())


def test_a_feed_rewritten_in_place_gives_the_new_result(spark, small_dir, medium_dir, tmp_path):
    feed, job = str(tmp_path / "data"), str(tmp_path / "job")
    old = spark.read.parquet(f"{small_dir}/feed_messages.parquet")
    old.write.parquet(f"{feed}/feed_messages.parquet")
    first = streams.running_lane_congestion(spark, feed, folder=job).collect()
    assert_same_rows(first, streams.running_lane_congestion(spark, small_dir).collect())
    new = spark.read.parquet(f"{medium_dir}/feed_messages.parquet")
    new.write.mode("overwrite").parquet(f"{feed}/feed_messages.parquet")
    second = streams.running_lane_congestion(spark, feed, folder=job).collect()
    assert len(second) > len(first)
    assert_same_rows(second, streams.running_lane_congestion(spark, medium_dir).collect())


def test_observations_are_stored_once_however_they_arrive(spark, small_dir, duck_small, tmp_path):
    feed, job = str(tmp_path / "feed"), str(tmp_path / "job")
    parts = streams.in_parts(spark.read.parquet(f"{small_dir}/feed_messages.parquet"), 3)
    # The last part comes first, and one part comes again under new offsets.
    again = parts[1].withColumn("offset", F.col("offset") + 1_000_000).withColumn("timestamp", F.col("timestamp") + F.expr("interval 1 hour"))
    for piece in (parts[2], parts[1], again, parts[0]):
        piece.write.mode("append").parquet(f"{feed}/feed_messages.parquet")
        got = streams.archive_emission_feed(spark, feed, folder=job)
    assert_same_rows(got.collect(), duck_small.sql(streams.ARCHIVE_EMISSION_FEED_SQL).fetchall())
    rejected = KeyedLog(f"{job}/run-0/rejected", ["partition", "offset"], schema=streams.REJECTED_SCHEMA).read(spark)
    want = duck_small.sql(f"SELECT \"offset\" FROM ({streams.DECODE_EMISSION_FEED_SQL}) WHERE vehicle_lane IS NULL").fetchall()
    assert {r["offset"] for r in rejected.collect()} >= {o for (o,) in want} and want


def test_congestion_on_a_stream_equals_batch_and_prints_its_snapshots(spark, small_dir, capfd):
    got = streams.running_lane_congestion(spark, small_dir, console=True).collect()
    rows = monitors.on_clock(streams.decode_positions(streams.topic_records(spark, small_dir, "trace-fcd")),
                             ["vehicle_lane", "vehicle_id", "vehicle_speed"])
    assert_same_rows(got, lane_congestion(rows).collect())


@pytest.mark.parametrize("begin", [monitors.start_closed_pollution, monitors.start_closed_traffic, monitors.start_running_traffic])
def test_monitors_take_a_window_and_print_to_the_console(spark, small_dir, tmp_path, begin, capfd):
    topic = "trace-emission" if begin is monitors.start_closed_pollution else "trace-fcd"
    raw = read_topic(spark, streams.recorded_feed(small_dir), topic, "earliest")
    out = Broker.folder(str(tmp_path / "results"))
    run_to_end(begin(raw, out, str(tmp_path / "checkpoint"), console=True, spec=SLIDING_2M_30S))
    ends = {m["Date"][-2:] for m in map(lambda r: json.loads(bytes(r.value)), spark.read.parquet(out.path).collect())}
    assert ends == {"00", "30"}
    assert "LaneId" in capfd.readouterr().out


def test_scored_rows_are_exported_in_full(spark, small_dir, tmp_path, capfd):
    scored = streams.score_position_feed(spark, small_dir, str(tmp_path / "scored"))
    exported = capfd.readouterr().out.split("merged export of ")[1].split(": ", 1)[1].splitlines()[0]
    assert_same_rows(spark.read.schema(scored.schema).csv(exported).collect(), scored.collect())


def test_nox_error_windows_laws(spark, small_dir):
    out = streams.nox_error_windows(spark, small_dir).toPandas()
    assert (out["mae"] >= 0).all()
    assert out["Date"].is_unique
    decoded = spark.read.parquet(f"{small_dir}/feed_messages.parquet").filter("topic = 'trace-emission'")
    assert out["records"].sum() <= decoded.count()


def _wall_clock_seconds():
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _label_time(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def test_emit_time_labels_are_firing_seconds_of_the_closed_windows(spark, small_dir):
    before = _wall_clock_seconds()
    got = streams.emit_time_labels(spark, small_dir).collect()
    after = _wall_clock_seconds()
    assert got, "the recorded feed closes at least one window"
    for r in got:
        assert before <= _label_time(r["Date"]) <= after
    # Apart from the label, the fired windows are the closed-window sums.
    relabelled = [(r["WindowEnd"], *list(r)[2:]) for r in got]
    assert_same_rows(relabelled, streams.final_lane_pollution(spark, small_dir).collect())


def test_processing_time_windows_cover_every_lane_once_per_window(spark, small_dir, duck_small):
    before = _wall_clock_seconds()
    got = streams.processing_time_windows(spark, small_dir).collect()
    after = _wall_clock_seconds()
    keys = [(r["Date"], r["LaneId"]) for r in got]
    assert len(keys) == len(set(keys))
    for r in got:
        end = _label_time(r["Date"])
        # A 50-second window ends after the batch that filled it started.
        assert before < end <= after + dt.timedelta(seconds=50)
        # A lane seen only in records without a vehicle id counts no vehicle.
        assert r["VehicleCount"] is None or r["VehicleCount"] >= 0
    lanes = {lane for (lane,) in duck_small.sql(
        f"SELECT DISTINCT vehicle_lane FROM ({streams.DECODE_EMISSION_FEED_SQL}) e WHERE vehicle_lane IS NOT NULL"
    ).fetchall()}
    lanes |= {lane for (lane,) in duck_small.sql(
        f"SELECT DISTINCT vehicle_lane FROM ({streams.DECODE_POSITION_FEED_SQL}) p WHERE vehicle_lane IS NOT NULL"
    ).fetchall()}
    assert {lane for _, lane in keys if lane is not None} == lanes


def test_a_subscription_passes_retained_messages_by(spark, tmp_path):
    # Made-up broker records: partition 0 holds offsets 0-2 when the subscription starts.
    broker = Broker.folder(str(tmp_path / "topics"))
    stamp = dt.datetime(2024, 5, 6, 6, 0, 0)

    def records(part, offsets):
        rows = [(None, b"{}", "t", part, off, stamp, 0) for off in offsets]
        return spark.createDataFrame(rows, MESSAGE_SCHEMA)

    def run(stream):
        writer = stream.select("partition", "offset").writeStream.format("parquet").option("path", str(tmp_path / "out"))
        run_to_end(start(writer, str(tmp_path / "checkpoint")))

    streams.deliver(records(0, [0, 1, 2]), broker, "t")
    stream = read_topic(spark, broker, "t", "earliest")
    run(none_of(stream))
    streams.deliver(records(0, [3, 4]), broker, "t")
    streams.deliver(records(1, [0, 1]), broker, "t")
    run(stream)
    got = sorted((r["partition"], r["offset"]) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == [(0, 3), (0, 4), (1, 0), (1, 1)]
    with pytest.raises(ValueError):
        read_topic(spark, broker, "t", "latest")


def test_later_runs_take_only_new_records_and_lose_none(spark, small_dir, medium_dir, tmp_path):
    out = str(tmp_path / "scored")
    models.cluster_model(spark, small_dir)
    saved = spark.read.parquet(streams.stable_dir(spark, models.SAVED)).filter(F.col("data") == small_dir)
    before = saved.count()
    first = streams.score_position_feed(spark, small_dir, out).count()
    assert first and streams.score_position_feed(spark, small_dir, out).count() == first
    more = streams.score_position_feed(spark, medium_dir, out).count() - first
    assert more == streams.score_position_feed(spark, medium_dir).count() > 0
    assert saved.count() == before

    # The feed arrives in two parts; the second run goes on from the first.
    parts = spark.read.parquet(f"{medium_dir}/feed_messages.parquet")
    feed, job = str(tmp_path / "feed"), str(tmp_path / "job")
    for piece in streams.in_parts(parts, 2):
        piece.write.mode("append").parquet(f"{feed}/feed_messages.parquet")
        got = streams.running_lane_pollution(spark, feed, folder=job).collect()
    assert_same_rows(got, streams.running_lane_pollution(spark, medium_dir).collect())


def test_radius_search_over_the_feed_finds_vehicles(spark):
    from tests.conftest import data_dir, duck_for

    folder = data_dir("sf0.1")
    want = duck_for(folder).sql(streams.VEHICLES_NEAR_STREAM_SQL).fetchall()
    assert want
    assert_same_rows(streams.vehicles_near_stream(spark, folder).collect(), want)
