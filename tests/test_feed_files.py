"""Result documents, sliced replays, event times from digits and messages published to a broker."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from ledgerflow.jobs import feeds, steps
from ledgerflow.schemas import TRADES
from ledgerflow.sources import files, kafka
from ledgerflow.sources.tables import read_feed
from ledgerflow.streaming import operations
from ledgerflow.streaming.sources import archived_feed_stream, data_files, sliced_feed_stream, stage_time_slices


def test_result_documents_are_json_arrays_with_all_rows(spark, tmp_path):
    # Made-up rows: text with quotes, line ends and brackets, nulls, and partitions without rows.
    rows = [(1, 'a "b"\n]', 1.5), (2, None, None), (3, "é ,[", -0.0), (4, "", 1e300)]
    df = spark.createDataFrame(rows, "id long, name string, total double").repartition(7)
    path = str(tmp_path / "documents")
    files.write_json_documents(df, path)
    documents = [json.loads(text) for f in (tmp_path / "documents").glob("part-*") if (text := f.read_text())]
    assert sorted((tuple(row.values()) for document in documents for row in document)) == rows
    assert sorted(map(tuple, files.read_json_documents(spark, path, df.schema).collect())) == rows


def test_slices_of_many_files_are_replayed_one_per_micro_batch(spark, odd_dir, tmp_path):
    raw = read_feed(spark, odd_dir, TRADES)
    slices = stage_time_slices(raw, str(tmp_path / "replay"), 6 * 3600, rows_per_file=40)
    assert len(slices) > 1 and {data_files(spark, s) for s in slices} == {data_files(spark, slices[0])} and data_files(spark, slices[0]) > 1
    seen = {}
    query = sliced_feed_stream(spark, slices).writeStream.trigger(availableNow=True).option("checkpointLocation", str(tmp_path / "c")).foreachBatch(
        lambda batch, i: seen.update({i: sorted(r[0] for r in batch.select("broker_ts").collect())})).start()
    query.awaitTermination()
    batches = [seen[i] for i in sorted(seen)]
    assert [len(b) for b in batches] == [spark.read.parquet(s).count() for s in slices]
    assert sum(batches, []) == sorted(r[0] for r in raw.select("broker_ts").collect())


def test_event_time_from_the_first_ten_digits(spark, odd_dir):
    found = steps.event_time_from_prefix(spark, odd_dir).selectExpr(
        "cluster_time", "unix_seconds(event_time) as whole", "unix_seconds(event_time_from_prefix) as prefix").collect()
    assert any(r["prefix"] for r in found)
    for row in found:
        text = row["cluster_time"] or ""
        expected = int(text[:10]) if len(text) == 13 and text.isdigit() else None
        assert row["prefix"] == expected and (expected is None or row["whole"] == expected)


def test_results_are_published_as_keyed_messages(spark, odd_dir, tmp_path, monkeypatch):
    # A JSON folder stands in for the broker, whose connector isn't part of Spark itself.
    formats, plain = [], DataFrameWriter.format

    def to_folder(writer, source):
        if source != "kafka":
            return plain(writer, source)
        formats.append(source)
        return plain(writer, "json").mode("append").option("path", str(tmp_path / "topic"))

    monkeypatch.setattr(DataFrameWriter, "format", to_folder)
    query = operations.start_kafka_publish("net_wealth", archived_feed_stream(spark, odd_dir, TRADES), "account_id",
                                           kafka.sink_options("broker:9092", "net-wealth"), str(tmp_path / "checkpoint"),
                                           lambda: dt.datetime.now(dt.timezone.utc))
    query.processAllAvailable()
    query.stop()
    assert formats
    sent = {r["key"]: json.loads(r["value"]) for r in spark.read.json(str(tmp_path / "topic")).collect()}
    expected = {r["account_id"]: r.asDict() for r in feeds.net_wealth(spark, odd_dir).collect()}
    assert sent.keys() == expected.keys()
    for key, row in expected.items():
        assert sent[key] == pytest.approx({k: v for k, v in row.items() if v is not None and k != "account_id"} | {"account_id": key})
