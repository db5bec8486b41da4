"""Streaming runs agree with batch runs, survive restarts and apply
watermarks; the alert chain keeps the first qualifying baseline."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from ledgerflow.jobs import documents as document_jobs
from ledgerflow.jobs import feeds
from ledgerflow.jobs.common import replay_clock
from ledgerflow.schemas import ACCOUNTS, CUSTOMERS, RAW_FEED_SCHEMA, TRADES
from ledgerflow.sources.tables import read_feed
from ledgerflow.streaming import alerts as stream_alerts
from ledgerflow.streaming import operations
from ledgerflow.streaming.sources import parquet_feed_stream, sliced_feed_glob, stage_time_slices
from tests.compare import _close, _sort_key
from tests.events import T0, feed, trade

COLLECTION = {"customers": CUSTOMERS, "accounts": ACCOUNTS, "transactions": TRADES}


def same_rows(a, b):
    ra = sorted((tuple(r) for r in a.collect()), key=_sort_key)
    rb = sorted((tuple(r) for r in b.collect()), key=_sort_key)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert all(_close(p, q) for p, q in zip(x, y)), (x, y)


def replay(spark, tables_dir, op, folder, clock=operations.wall_clock):
    stage = os.path.join(folder, "stage")
    stage_time_slices(read_feed(spark, tables_dir, op.collection), stage, slice_seconds=6 * 3600)
    raw = parquet_feed_stream(spark, sliced_feed_glob(stage), max_files_per_trigger=1)
    sink, ckpt = os.path.join(folder, "sink"), os.path.join(folder, "ckpt")
    q = operations.start(op, raw, sink, ckpt, clock=clock, available_now=True)
    q.awaitTermination()
    assert q.lastProgress is not None
    return operations.read_result(spark, op, sink)


@pytest.mark.parametrize(
    "name",
    ["customers_count", "transactions_count", "accounts_count", "price_at_an_instant",
     "product_relative_reach", "net_wealth", "transaction_stats", "age_demographic",
     "trending_list_of_symbols", "trending_list_of_products"],
)
def test_stream_replay_equals_batch(spark, odd_dir, tmp_path, name):
    op = operations.OPERATIONS[name]
    now = replay_clock(spark, odd_dir, op.collection)
    got = replay(spark, odd_dir, op, str(tmp_path), clock=lambda: now)
    job = getattr(feeds, name)
    expected = job(spark, odd_dir, now) if name in ("age_demographic", "trending_list_of_symbols",
                                                    "trending_list_of_products") else job(spark, odd_dir)
    assert got.columns == expected.columns
    same_rows(got, expected)


def test_large_slices_are_decoded_by_several_tasks(spark, tmp_path):
    raw = feed(spark, ["{}"]).drop("kafka_offset").crossJoin(spark.range(60_000).withColumnRenamed("id", "kafka_offset"))
    slices = stage_time_slices(raw.select(*RAW_FEED_SCHEMA.names), str(tmp_path / "stage"))
    assert len(slices) == 1 and len(spark.read.parquet(slices[0]).inputFiles()) >= 3


def test_restart_from_checkpoint_matches_unbroken_run(spark, odd_dir, tmp_path):
    op = operations.OPERATIONS["net_wealth"]
    stage = str(tmp_path / "stage")
    slices = stage_time_slices(read_feed(spark, odd_dir, TRADES), stage, slice_seconds=6 * 3600)
    live = str(tmp_path / "live")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")

    def publish(paths):
        for p in paths:
            spark.read.parquet(p).write.parquet(os.path.join(live, os.path.basename(p)))

    def run():
        raw = parquet_feed_stream(spark, os.path.join(live, "*", "*.parquet"), max_files_per_trigger=1)
        operations.start(op, raw, sink, ckpt, available_now=True).awaitTermination()

    half = len(slices) // 2
    publish(slices[:half])
    run()
    publish(slices[half:])
    run()
    same_rows(operations.read_result(spark, op, sink), feeds.net_wealth(spark, odd_dir))


def _write_files(spark, folder, batches):
    for i, values in enumerate(batches):
        feed(spark, values, start=T0 + dt.timedelta(hours=i)).coalesce(1).write.parquet(
            os.path.join(folder, f"{i:04d}")
        )


def test_watermark_drops_trades_behind_it(spark, tmp_path):
    def at(minutes):
        return T0 + dt.timedelta(minutes=minutes)

    src = str(tmp_path / "src")
    _write_files(spark, src, [
        [trade("a", 1.0, symbol="s", at=at(0))],
        [trade("a", 1.0, symbol="t", at=at(20))],
        [trade("a", 1.0, symbol="t", at=at(21))],
        [trade("a", 1.0, symbol="s", at=at(1))],
    ])
    raw = parquet_feed_stream(spark, os.path.join(src, "*", "*.parquet"), max_files_per_trigger=1)
    sink = str(tmp_path / "sink")
    stream_alerts.start_watermarked_trending(raw, sink, str(tmp_path / "ckpt"), available_now=True).awaitTermination()
    out = {(r["window_start"], r["symbol"]): r["count"] for r in stream_alerts.read_watermarked_trending(spark, sink).collect()}
    assert out[(dt.datetime(2024, 1, 1, 0, 0), "s")] == 1
    assert out[(dt.datetime(2024, 1, 1, 0, 20), "t")] == 2


@pytest.mark.parametrize("start", [stream_alerts.start_watermarked_trending, stream_alerts.start_watermarked_vwap])
def test_watermarked_streams_keep_no_more_state_partitions_than_cores(spark, tmp_path, start):
    src, before = str(tmp_path / "src"), spark.conf.get("spark.sql.shuffle.partitions")
    _write_files(spark, src, [[trade("a", 1.0, symbol="s", at=T0)]])
    many = str(spark.sparkContext.defaultParallelism + 3)
    spark.conf.set("spark.sql.shuffle.partitions", many)
    try:
        raw = parquet_feed_stream(spark, os.path.join(src, "*", "*.parquet"))
        start(raw, str(tmp_path / "sink"), str(tmp_path / "ckpt"), available_now=True).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == many
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [name for name in os.listdir(tmp_path / "ckpt" / "state" / "0") if name.isdigit()]
    assert 0 < len(partitions) <= spark.sparkContext.defaultParallelism


def test_alert_stream_keeps_the_first_baseline_and_waits_for_it(spark, tmp_path):
    from ledgerflow.sources import files
    from ledgerflow.streaming import sinks

    def baseline(account, count, mean, minute):
        return {"account_id": account, "transactions_count": count, "mean_total": mean, "stddev_total": 1.0,
                "last_updated": f"2024-01-01T00:{minute:02d}:00.000000Z"}

    def at(minutes):
        return T0 + dt.timedelta(minutes=minutes)

    feed_dir, src = tmp_path / "feed", str(tmp_path / "trades")
    sink, ckpt = str(tmp_path / "alerts"), str(tmp_path / "ckpt")

    def run(number, baselines, trades):
        folder = feed_dir / f"batch_id={number}"
        folder.mkdir(parents=True)
        (folder / "part-00000.txt").write_text("".join(json.dumps(b) + "\n" for b in baselines))
        feed(spark, trades).coalesce(1).write.parquet(os.path.join(src, str(number)))
        operations.start(
            "high_risk_accounts", parquet_feed_stream(spark, os.path.join(src, "*", "*.parquet")), sink, ckpt,
            clock=lambda: at(12), available_now=True,
            baselines=files.stream_stats_feed(spark, stream_alerts.feed_files(str(feed_dir))),
        ).awaitTermination()
        return sorted((r["account_id"], r["total"], r["z_score"]) for r in sinks.read_appended(spark, sink).collect())

    # Three baselines of one account at once: the earliest with enough history counts.
    first = run(0, [baseline("a", 7, 2000.0, 11), baseline("a", 5, 10.0, 10), baseline("a", 3, 0.0, 9)],
                [trade("a", 20.0, at=at(12)), trade("a", 30.0, at=at(10)), trade("a", 40.0, "sell", at=at(12)),
                 trade("b", 50.0, at=at(12)), trade("b", 60.0, at=at(6))])
    assert first == [("a", 20.0, 10.0)]
    # A restart repeats nothing; the buy of b that waited is scored, the one that fell behind is not.
    second = run(1, [baseline("b", 9, 40.0, 5), baseline("a", 9, 0.0, 11)],
                 [trade("a", 11.0, at=at(13)), trade("a", 15.0, at=at(13)), trade("b", 70.0, at=at(6))])
    assert second == [("a", 15.0, 5.0), ("a", 20.0, 10.0), ("b", 50.0, 10.0)]


def test_landing_and_quarantine_partition_the_records(spark, odd_dir):
    landed = document_jobs.land_trade_feed(spark, odd_dir).count()
    bad = document_jobs.quarantine_bad_records(spark, odd_dir).where("topic = 'mongodb.oltp.transactions'").count()
    distinct = read_feed(spark, odd_dir, TRADES).select("kafka_partition", "kafka_offset").distinct().count()
    assert landed + bad == distinct


def test_raw_schema_is_the_archived_layout(spark, odd_dir):
    assert read_feed(spark, odd_dir, TRADES).schema.simpleString() == RAW_FEED_SCHEMA.simpleString()


def test_streaming_landing_splits_records_once_across_restarts(spark, odd_dir, tmp_path):
    from ledgerflow.streaming import landing as stream_landing

    stage = str(tmp_path / "stage")
    slices = stage_time_slices(read_feed(spark, odd_dir, TRADES), stage, slice_seconds=6 * 3600)
    live = str(tmp_path / "live")
    landed, bad, ckpt = str(tmp_path / "landed"), str(tmp_path / "bad"), str(tmp_path / "ckpt")

    def run(paths):
        for p in paths:
            spark.read.parquet(p).write.parquet(os.path.join(live, os.path.basename(p)))
        raw = parquet_feed_stream(spark, os.path.join(live, "*", "*.parquet"), max_files_per_trigger=1)
        stream_landing.start_landing(raw, TRADES, landed, bad, ckpt, available_now=True).awaitTermination()

    run(slices[: len(slices) // 2])
    run(slices[len(slices) // 2:])
    got = spark.read.parquet(landed).drop("batch_id")
    same_rows(got, document_jobs.land_trade_feed(spark, odd_dir))
    quarantined = spark.read.parquet(bad).drop("batch_id").where("topic = 'mongodb.oltp.transactions'")
    assert quarantined.count() == document_jobs.quarantine_bad_records(spark, odd_dir).where(
        "topic = 'mongodb.oltp.transactions'").count()


def test_streaming_current_state_matches_batch(spark, odd_dir, tmp_path):
    from ledgerflow.streaming import landing as stream_landing

    stage = str(tmp_path / "stage")
    stage_time_slices(read_feed(spark, odd_dir, ACCOUNTS), stage, slice_seconds=6 * 3600)
    raw = parquet_feed_stream(spark, sliced_feed_glob(stage), max_files_per_trigger=1)
    changes = str(tmp_path / "changes")
    stream_landing.start_current_state(raw, ACCOUNTS, changes, str(tmp_path / "ckpt"), available_now=True).awaitTermination()
    same_rows(stream_landing.read_current_state(spark, ACCOUNTS, changes), document_jobs.account_current_state(spark, odd_dir))


def test_streaming_dedup_keeps_one_row_per_event_token(spark, odd_dir, tmp_path):
    from ledgerflow.streaming import landing as stream_landing

    raw = parquet_feed_stream(spark, os.path.join(odd_dir, "trade_feed*.parquet"))
    out = str(tmp_path / "dedup")
    stream_landing.start_dedup_trades(raw, TRADES, out, str(tmp_path / "ckpt"), available_now=True).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == got.select("event_token").distinct().count()
    assert got.count() == document_jobs.dedup_redelivered_trades(spark, odd_dir).count()


def test_late_records_go_to_a_side_table(spark, tmp_path):
    from ledgerflow.streaming import landing as stream_landing

    def at(minutes):
        return T0 + dt.timedelta(minutes=minutes)

    src = str(tmp_path / "src")
    _write_files(spark, src, [
        [trade("a", 1.0, at=at(0))],
        [trade("a", 1.0, at=at(20))],
        [trade("a", 1.0, at=at(14)), trade("a", 1.0, at=at(16))],
    ])
    raw = parquet_feed_stream(spark, os.path.join(src, "*", "*.parquet"), max_files_per_trigger=1)
    late = str(tmp_path / "late")
    stream_landing.start_late_side_output(
        raw, TRADES, late, str(tmp_path / "marks"), str(tmp_path / "ckpt"), available_now=True
    ).awaitTermination()
    rows = spark.read.parquet(late).collect()
    assert [(r["event_time"], r["lateness_s"]) for r in rows] == [(dt.datetime(2024, 1, 1, 0, 14), 60)]


def test_changelog_compaction_keeps_the_current_table(spark, odd_dir, tmp_path):
    from ledgerflow.streaming import sinks

    op = operations.OPERATIONS["net_wealth"]
    stage = str(tmp_path / "stage")
    stage_time_slices(read_feed(spark, odd_dir, TRADES), stage, slice_seconds=6 * 3600)
    raw = parquet_feed_stream(spark, sliced_feed_glob(stage), max_files_per_trigger=1)
    sink = str(tmp_path / "sink")
    operations.start(op, raw, sink, str(tmp_path / "ckpt"), available_now=True).awaitTermination()
    ids = sinks.committed_ids(spark, sink)
    assert len(ids) >= 3
    before = sinks.read_changelog(spark, sink, ["account_id"])
    assert sinks.compact_changelog(spark, sink, ["account_id"], upto=ids[1]) == ids[1]
    same_rows(sinks.read_changelog(spark, sink, ["account_id"]), before)
    same_rows(before, feeds.net_wealth(spark, odd_dir))


def test_streaming_version_log_gives_the_batch_history(spark, odd_dir, tmp_path):
    from ledgerflow.streaming import landing as stream_landing

    stage = str(tmp_path / "stage")
    stage_time_slices(read_feed(spark, odd_dir, CUSTOMERS), stage, slice_seconds=6 * 3600)
    raw = parquet_feed_stream(spark, sliced_feed_glob(stage), max_files_per_trigger=1)
    log = str(tmp_path / "versions")
    stream_landing.start_version_log(raw, CUSTOMERS, log, str(tmp_path / "ckpt"), available_now=True).awaitTermination()
    same_rows(stream_landing.read_history(spark, CUSTOMERS, log), document_jobs.customer_history(spark, odd_dir))


def test_json_lines_replay_survives_a_restart(spark, odd_dir, tmp_path):
    from ledgerflow.sources import files

    raw = read_feed(spark, odd_dir, TRADES)
    src = tmp_path / "src"
    first, second = str(src / "a"), str(src / "b")
    files.write_json_lines(raw.where("kafka_partition < 3"), first, files=2)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")

    def run():
        stream = files.stream_json_lines(spark, str(src / "*" / "part-*"))
        stream.writeStream.format("parquet").option("checkpointLocation", ckpt).trigger(
            availableNow=True).start(sink).awaitTermination()

    run()
    files.write_json_lines(raw.where("kafka_partition >= 3"), second, files=2)
    run()
    got = spark.read.parquet(sink)
    want = raw.where("value IS NOT NULL").select("value")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_watermarked_vwap_in_one_batch_equals_batch_vwap(spark, odd_dir, tmp_path):
    raw = parquet_feed_stream(spark, os.path.join(odd_dir, "trade_feed*.parquet"))
    sink = str(tmp_path / "sums")
    stream_alerts.start_watermarked_vwap(raw, sink, str(tmp_path / "ckpt"), available_now=True).awaitTermination()
    same_rows(stream_alerts.read_watermarked_vwap(spark, sink), feeds.symbol_vwap_per_window(spark, odd_dir))


def test_landing_keeps_a_lagging_partition_and_lands_repeats_once(spark, tmp_path):
    from ledgerflow.streaming import landing as stream_landing

    live, out, bad, ckpt = (str(tmp_path / n) for n in ("live", "landed", "bad", "ckpt"))
    early = feed(spark, [trade("1", float(i)) for i in range(8)], partition=1)
    late = feed(spark, [trade("2", 1.0)] * 3, partition=0, start=T0 + dt.timedelta(hours=3))
    for name, part in (("a", late), ("b", early.unionByName(late)), ("c", early)):
        part.coalesce(1).write.parquet(os.path.join(live, name))
        raw = parquet_feed_stream(spark, os.path.join(live, "*", "*.parquet"), max_files_per_trigger=1)
        stream_landing.start_landing(raw, TRADES, out, bad, ckpt, available_now=True).awaitTermination()
    keys = [tuple(r) for r in spark.read.parquet(out).select("kafka_partition", "kafka_offset").collect()]
    assert sorted(keys) == [(0, i) for i in range(3)] + [(1, i) for i in range(8)]
