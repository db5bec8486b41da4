"""Plan shape, SQL over feeds, Kafka option building and file round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerflow.jobs import common, documents, feeds
from ledgerflow.operators.sql import sql_over_feed
from ledgerflow.plans import event_counts
from ledgerflow.sources import files, kafka
from ledgerflow.sources.decode import decode_customers, decode_trades
from ledgerflow.sources.tables import read_feed
from ledgerflow.schemas import CUSTOMERS, TRADES, collection_for_topic
from ledgerflow.streaming import operations

NOW = dt.datetime(2024, 5, 6, 12, 0, tzinfo=dt.timezone.utc)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [feeds.net_wealth, feeds.transaction_stats, feeds.account_running_net_flow, feeds.symbol_price_bars,
     ],
)
def test_plans_stay_in_the_jvm_without_cross_products(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_each_record_is_parsed_once(spark, sf0001):
    trades = common.events(spark, sf0001, TRADES).where("account_id = '1' and transaction_code = 'buy' and event_time is not null")
    for decoded in (trades, feeds.net_wealth(spark, sf0001), documents.trade_current_state(spark, sf0001)):
        assert decoded._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_text_that_looks_like_another_type_is_told_apart(spark):
    # Made-up events: fields with a JSON type that isn't the declared one, and texts that only look like it.
    sent = ['"true"', "true", '"{}"', "{}", '"[1]"', "[1]", "12", "null", '"null"', '" x"']
    value = '{"_id":{"_data":"t"},"clusterTime":1,"documentKey":{"_id":{"$oid":"%s"}},"fullDocument":{"symbol":%s},"operationType":"insert"}'
    rows = spark.createDataFrame([(i, value % ("a" * 24, s)) for i, s in enumerate(sent)], "kafka_offset long, value string")
    found = decode_trades(rows).orderBy("kafka_offset").collect()
    assert [r["symbol"] for r in found] == ["true", None, "{}", None, "[1]", None, "12", None, "null", " x"]
    assert {r["doc_id"] for r in found} == {None}  # an object is no text


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(feeds.net_wealth(spark, sf0001))
    assert "ReadSchema: struct<value:string>" in plan or "ReadSchema: struct<kafka_offset" in plan


def test_sql_over_a_feed_matches_the_dataframe_plan(spark, odd_dir):
    customers = decode_customers(read_feed(spark, odd_dir, CUSTOMERS))
    by_sql = sql_over_feed(
        spark, "SELECT count(*) AS `COUNT` FROM {feed} WHERE document_id IS NOT NULL AND document_id <> 'null'",
        feed=customers,
    )
    assert by_sql.first()["COUNT"] == event_counts.customers_count(customers).first()["COUNT"]


def test_kafka_options_and_topics():
    opts = kafka.source_options("b:9092", kafka.feed_topic("accounts"), "latest", kafka.sasl_plain_options("u", "p"))
    assert opts["subscribe"] == "mongodb.oltp.accounts" and opts["failOnDataLoss"] == "false"
    assert opts["startingOffsets"] == "latest" and "PlainLoginModule" in opts["kafka.sasl.jaas.config"]
    assert kafka.result_topic("net_wealth") == "spark.net_wealth"
    assert collection_for_topic(opts["subscribe"]).table == "account_feed"
    with pytest.raises(ValueError):
        kafka.source_options("b:9092", "t", "yesterday")


def test_every_named_operation_is_bound(spark):
    assert set(operations.OPERATIONS) == {
        "customers_count", "transactions_count", "accounts_count", "price_at_an_instant",
        "product_relative_reach", "net_wealth", "trending_list_of_products", "trending_list_of_symbols",
        "age_demographic", "transaction_stats", "high_risk_accounts",
    }
    assert operations.OPERATIONS["transaction_stats"].trigger_seconds == 60.0
    assert operations.OPERATIONS["net_wealth"].mode == "update"


def test_json_lines_round_trip_keeps_every_message(spark, odd_dir, tmp_path):
    raw = read_feed(spark, odd_dir, collection_for_topic("mongodb.oltp.transactions"))
    path = str(tmp_path / "lines")
    files.write_json_lines(raw, path, files=4)
    back = files.scan_json_lines(spark, path)
    want = raw.where("value IS NOT NULL").select("value")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) >= 2


def test_console_sink_prints_each_trigger(spark, odd_dir, tmp_path, capfd):
    from ledgerflow.streaming.sources import archived_feed_stream

    raw = archived_feed_stream(spark, odd_dir, CUSTOMERS)
    q = operations.start_console("customers_count", raw, str(tmp_path / "ckpt"), available_now=True)
    q.awaitTermination()
    assert "COUNT" in capfd.readouterr().out


def test_published_alerts_parse_back_to_the_alert_rows(spark, sf001):
    from pyspark.sql import functions as F
    from ledgerflow.jobs import feeds_io

    msgs = feeds_io.publish_high_risk_alerts(spark, sf001)
    schema = "account_id string, total double, z_score double, transaction_time string"
    back = msgs.select("key", F.from_json("value", schema).alias("a")).select("key", "a.*")
    assert back.where("key <> account_id").count() == 0
    alerts = feeds.high_risk_accounts(spark, sf001)
    assert back.drop("key").exceptAll(alerts).count() == 0 and alerts.exceptAll(back.drop("key")).count() == 0


def test_sinks_keep_committed_batches_and_read_the_newest(spark, tmp_path):
    from ledgerflow.streaming import sinks

    path = str(tmp_path / "snap")
    sinks.write_batch(spark.createDataFrame([(1,)], "x int"), path, 0)
    sinks.write_batch(spark.createDataFrame([(2,)], "x int"), path, 1)
    # A replay of batch 1 with other rows keeps what batch 1 committed first.
    sinks.write_batch(spark.createDataFrame([(3,)], "x int"), path, 1)
    assert sinks.committed_ids(spark, path) == [0, 1]
    assert [r["x"] for r in sinks.read_snapshot(spark, path).collect()] == [2]
    assert sorted(r["x"] for r in sinks.read_appended(spark, path).collect()) == [1, 2]
    assert sinks.committed_ids(spark, str(tmp_path / "missing")) == []
