"""All named operations run together, and alerts with baselines renewed every minute."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from ledgerflow.jobs import feeds, streams
from ledgerflow.jobs.common import replay_clock
from ledgerflow.schemas import TRADES
from ledgerflow.sources.tables import read_feed
from ledgerflow.streaming import operations, refreshing
from ledgerflow.streaming.sources import parquet_feed_stream, sliced_feed_glob, stage_time_slices
from tests.compare import assert_same_rows


def _rows(df) -> list:
    return sorted(repr([float(f"{v:.9g}") if isinstance(v, float) else v for v in row]) for row in df.collect())


def test_each_written_table_equals_the_operation_alone(spark, sf001, tmp_path):
    now = replay_clock(spark, sf001, TRADES)
    report = {r["operation"]: r for r in streams.run_all_operations(spark, sf001, now, str(tmp_path)).collect()}
    assert list(report) == list(operations.OPERATIONS)
    dated = {"trending_list_of_products", "trending_list_of_symbols", "age_demographic", "high_risk_accounts"}
    for name, op in operations.OPERATIONS.items():
        alone = _rows(getattr(feeds, name)(spark, sf001, *([now] if name in dated else [])))
        assert _rows(operations.read_result(spark, op, os.path.join(tmp_path, name, "sink"))) == alone, name
        assert report[name]["result_rows"] == len(alone)
    assert report["high_risk_accounts"]["result_rows"] > 0
    again = streams.run_all_operations(spark, sf001, now, str(tmp_path))
    assert {r["operation"]: r for r in again.collect()} == report


def test_alerts_with_renewed_baselines_match_duckdb_and_survive_a_restart(spark, odd_dir, sf001, tmp_path):
    assert_same_rows(streams.refreshing_baseline_alerts(spark, odd_dir), odd_dir, refreshing.REFRESHING_BASELINE_ALERTS_SQL)
    assert assert_same_rows(streams.refreshing_baseline_alerts(spark, sf001), sf001, refreshing.REFRESHING_BASELINE_ALERTS_SQL) > 0

    slices = stage_time_slices(read_feed(spark, odd_dir, TRADES), str(tmp_path / "replay"), 21600)
    assert len(slices) > 1
    sink, checkpoint = str(tmp_path / "alerts"), str(tmp_path / "checkpoint")
    for last in (1, len(slices)):  # the second run goes on where the first one ended
        source = os.path.join(slices[0], "*.parquet") if last == 1 else sliced_feed_glob(str(tmp_path / "replay"))
        refreshing.start_refreshing_alerts(parquet_feed_stream(spark, source, max_files_per_trigger=1), sink, checkpoint, available_now=True).awaitTermination()
    assert_same_rows(streams.sinks.read_appended(spark, sink), odd_dir, refreshing.REFRESHING_BASELINE_ALERTS_SQL)


def test_a_very_active_account_is_spread_over_its_minutes(spark):
    # Totals that differ by little beside their size, in ten minutes of one account; made up for the test.
    trades = spark.range(2000).select(
        F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"), F.lit("one").alias("account_id"), F.lit("buy").alias("transaction_code"),
        (F.lit(1e9) + F.col("id") % 2).alias("total"), *(F.timestamp_seconds(F.lit(1_700_000_040) + F.floor(F.col("id") * 0.3)).alias(c) for c in ("event_time", "broker_ts")))
    first, second = (refreshing.arrived(trades.where(half)) for half in ("kafka_offset < 1000", "kafka_offset >= 1000"))
    totals = refreshing.new_totals(refreshing.sums_by_minute(first, None))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        alerts = refreshing.judged(second, refreshing.sums_by_minute(second, totals), threshold=0.9)
        joins = re.findall(r"SortMergeJoin \[(.*?)\]", alerts._jdf.queryExecution().executedPlan().toString())
        found = alerts.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert joins and all(len(keys.split(", ")) == 2 for keys in joins)  # by account and minute
    assert len(found) == 500 and {r["transactions_count"] for r in found} == {1000, 1200, 1400, 1600, 1800}
    assert all(abs(r["z_score"] - (1 - 1 / r["transactions_count"]) ** 0.5) < 1e-6 for r in found)
