"""Edge cases of the analytics on small made-up feeds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.columns import age_band, age_years, event_time_from_millis
from ledgerflow.plans import alerts, cash_flow, demographics, enrichment, event_counts, products, symbols
from ledgerflow.sources.decode import decode_accounts, decode_customers, decode_trades
from tests.events import T0, event, feed, ms, trade

ACC = "mongodb.oltp.accounts"
CUS = "mongodb.oltp.customers"


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_valid_key_rule_and_null_groups(spark):
    raw = feed(spark, [trade("a", 1.0), trade("null", 2.0), trade(None, 3.0), '{"_id": {"_data": "x"}, "clus', None])
    t = decode_trades(raw)
    assert event_counts.transactions_count(t).first()["COUNT"] == 1
    groups = {r["account_id"] for r in alerts.transaction_stats(t).collect()}
    assert groups == {"a", "null", None}


def test_truncated_json_decodes_to_nulls_and_mistyped_field_alone(spark):
    good = trade("7", 5.0)
    raw = feed(spark, [good[: len(good) - 40], good.replace('"total": 5.0', '"total": "5.0"')])
    t = decode_trades(raw).orderBy("kafka_offset").collect()
    assert not t[0]["is_object"] and t[0]["account_id"] is None and t[0]["event_time"] is None
    assert t[1]["is_object"] and t[1]["account_id"] == "7" and t[1]["total"] is None


def test_events_not_documents_are_counted(spark):
    doc = {"username": "u", "birthdate": 0}
    raw = feed(spark, [event("customers", doc, ms(T0), doc_num=5), event("customers", doc, ms(T0), "update", doc_num=5),
                       event("customers", None, ms(T0), "delete", doc_num=5)], topic=CUS)
    assert event_counts.customers_count(decode_customers(raw)).first()["COUNT"] == 2


def test_signed_total_negates_exact_buy_only(spark):
    raw = feed(spark, [trade("a", 100.0, "buy"), trade("a", 30.0, "sell"), trade("a", 5.0, "BUY"),
                       trade("a", 2.0, None), trade("a", None, "buy")])
    assert rows(cash_flow.net_wealth(decode_trades(raw)), "account_id", "total") == [("a", -63.0)]


def test_product_occurrences_keep_repeats_and_skip_empty(spark):
    vals = [event("accounts", {"account_id": 1, "products": p}, ms(T0)) for p in (["x", "x"], ["y"], [], None)]
    out = products.product_relative_reach(decode_accounts(feed(spark, vals, topic=ACC)))
    assert rows(out, "product", "count") == [("x", 2), ("y", 1)]


def test_moments_skip_null_totals_but_keep_latest_time(spark):
    raw = feed(spark, [trade("a", 10.0, at=T0), trade("a", None, at=T0 + dt.timedelta(minutes=1))])
    r = alerts.transaction_stats(decode_trades(raw)).first()
    assert (r["transactions_count"], r["mean_total"], r["stddev_total"]) == (1, 10.0, None)
    assert r["last_updated"] == dt.datetime(2024, 1, 1, 0, 1)


def test_event_time_cuts_millis_and_rejects_text(spark):
    df = spark.createDataFrame(
        [("1704067200999",), ("abc",), (None,), ("1704067200",), ("9000000000000000",)], "t string"
    )
    out = [r[0] for r in df.select(event_time_from_millis("t")).collect()]
    assert out[0] == dt.datetime(2024, 1, 1, 0, 0, 0)
    assert out[1] is None and out[2] is None
    assert out[3] == dt.datetime(1970, 1, 20, 17, 21, 7)
    assert out[4] is None


def test_current_window_is_half_open(spark):
    raw = feed(spark, [trade("a", 1.0, symbol="early", at=T0 + dt.timedelta(minutes=4, seconds=59)),
                       trade("a", 1.0, symbol="late", at=T0 + dt.timedelta(minutes=5))])
    now = T0 + dt.timedelta(minutes=5)
    out = symbols.trending_list_of_symbols(decode_trades(raw), now)
    assert rows(out, "symbol", "count", "index") == [("late", 1, 1)]


def test_ties_break_by_key_with_nulls_last(spark):
    vals = [trade("a", 1.0, symbol=s) for s in ["d", "d", "c", "c", None, None, "b", "b", "a", "a"]]
    out = symbols.trending_list_of_symbols(decode_trades(feed(spark, vals)), T0)
    assert rows(out, "index", "symbol") == [(1, "a"), (2, "b"), (3, "c")]


def test_birthdate_before_1970_and_age_bands(spark):
    df = spark.createDataFrame([(-86_400_000,)], "b long")
    from ledgerflow.functions.columns import date_from_millis

    assert df.select(date_from_millis("b")).first()[0] == dt.date(1969, 12, 31)
    ages = spark.createDataFrame([(a,) for a in (None, -1, 17, 18, 24, 25, 74, 75)], "age int")
    counts = dict(rows(ages.groupBy(age_band("age").alias("b")).count(), "b", "count"))
    assert counts == {"< 18": 3, "18-25": 2, "25-35": 1, "65-75": 1, "75+": 1}
    born = spark.createDataFrame([(dt.date(2001, 1, 1),)], "d date")
    assert born.select(age_years("d", F.lit(dt.date(2019, 1, 1)))).first()[0] == 17


def test_age_demographic_counts_every_event(spark):
    vals = [event("customers", {"birthdate": ms(dt.datetime(1990, 1, 1, tzinfo=dt.timezone.utc))}, ms(T0)),
            event("customers", {"birthdate": "1990-01-01"}, ms(T0)), None, "{bad"]
    out = demographics.age_demographic(decode_customers(feed(spark, vals, topic=CUS)), T0)
    assert dict(rows(out, "age_range", "count")) == {"25-35": 1, "< 18": 3}


def _baseline_then(spark, base_totals, later, base_end=None):
    start = T0
    vals = [trade("a", t, "sell", at=start + dt.timedelta(minutes=i)) for i, t in enumerate(base_totals)]
    end = base_end or start + dt.timedelta(minutes=len(base_totals) - 1)
    vals += [trade("a", t, code, at=end + dt.timedelta(seconds=s)) for t, code, s in later]
    return decode_trades(feed(spark, vals)), end


def test_only_upper_tail_above_threshold_is_flagged(spark):
    t, end = _baseline_then(spark, [10.0, 20.0, 30.0, 40.0], [(46.0, "buy", 5), (47.0, "buy", 6), (100.0, "sell", 7)])
    out = alerts.high_risk_accounts(t, end)
    got = rows(out, "total", "z_score")
    assert [g[0] for g in got] == [47.0] and got[0][1] == pytest.approx(1.7041, abs=1e-4)
    assert out.first()["transaction_time"] == "01/01/2024 12:03:06 AM"


def test_baseline_needs_more_than_three_and_freshness(spark):
    t, end = _baseline_then(spark, [10.0, 20.0, 30.0], [(1000.0, "buy", 5)])
    assert alerts.high_risk_accounts(t, end).count() == 0
    t, end = _baseline_then(spark, [10.0, 20.0, 30.0, 40.0], [(1000.0, "buy", 21 * 60)])
    assert alerts.high_risk_accounts(t, end + dt.timedelta(minutes=20)).count() == 0
    assert alerts.high_risk_accounts(t, end + dt.timedelta(minutes=19, seconds=59)).count() == 1


def test_buy_in_same_second_as_baseline_is_not_scored(spark):
    t, end = _baseline_then(spark, [10.0, 20.0, 30.0, 40.0], [(1000.0, "buy", 0)])
    assert alerts.high_risk_accounts(t, end).count() == 0


def test_zero_deviation_gives_no_alert_and_no_error(spark):
    t, end = _baseline_then(spark, [5.0, 5.0, 5.0, 5.0], [(100.0, "buy", 5)])
    assert alerts.high_risk_accounts(t, end).count() == 0
    assert alerts.buy_z_scores_all_history(t).count() == 0


def test_all_history_scores_against_strictly_earlier_records(spark):
    vals = [trade("a", t, "sell", at=T0 + dt.timedelta(minutes=i)) for i, t in enumerate([10.0, 20.0, 30.0, 40.0])]
    vals += [trade("a", 47.0, "buy", at=T0 + dt.timedelta(minutes=9)),
             trade("a", 1000.0, "sell", at=T0 + dt.timedelta(minutes=9))]
    out = alerts.buy_z_scores_all_history(decode_trades(feed(spark, vals))).collect()
    assert len(out) == 1 and out[0]["history_count"] == 4
    assert out[0]["z_score"] == pytest.approx(1.7041, abs=1e-4)


def test_running_net_flow_matches_plain_sum_per_account(spark):
    vals = [trade("a", float(i), "buy" if i % 2 else "sell", at=T0 + dt.timedelta(seconds=37 * i)) for i in range(40)]
    vals += [trade("a", None, "buy", at=T0 + dt.timedelta(seconds=5))]
    out = cash_flow.account_running_net_flow(decode_trades(feed(spark, vals)), bucket_seconds=60)
    last = out.orderBy(F.col("event_time").desc(), F.col("kafka_offset").desc()).first()
    expected = sum(-float(i) if i % 2 else float(i) for i in range(40))
    assert last["running_total"] == pytest.approx(expected)


def test_connected_components_collapse_a_long_chain(spark):
    from ledgerflow.operators.graph import connected_components

    n = 64
    nodes = spark.createDataFrame([(f"c{i:03d}",) for i in range(n)], "c string")
    # Customer i lists accounts i and i + 1, so all customers form one chain.
    edges = spark.createDataFrame([(f"c{i:03d}", a) for i in range(n) for a in (i, i + 1)], "c string, a long")
    groups = connected_components(nodes, edges, "c", "a", max_rounds=20)
    assert {r["group_id"] for r in groups.collect()} == {"c000"}
    lone = spark.createDataFrame([("x",), ("y",)], "c string")
    none = spark.createDataFrame([], "c string, a long")
    assert sorted(tuple(r) for r in connected_components(lone, none, "c", "a").collect()) == [("x", "x"), ("y", "y")]


def test_only_one_complete_json_object_decodes(spark):
    good = trade("1", 5.0)
    # Deliberately broken messages, made up for the test.
    bad = ["", "  ", good.replace('"', "'"), good + " x", good + good, "5", "null", "[" + good + "]", None]
    rows = decode_trades(feed(spark, [good, *bad])).orderBy("kafka_offset").collect()
    assert [r.is_object for r in rows] == [True] + [False] * len(bad)
    assert {r.account_id for r in rows[1:]} == {None}


def test_text_fields_take_strings_and_numbers_only(spark):
    sent = ['"12"', "12", "1704067200000.5", "true", '{"a": 1}', "[1]", "null"]
    values = [trade("KEY", 1.0).replace('"KEY"', s) for s in sent]
    rows = decode_trades(feed(spark, values)).orderBy("kafka_offset").collect()
    assert [r.account_id for r in rows] == ["12", "12", "1704067200000.5", None, None, None, None]


def test_quoted_nan_is_no_number_and_padded_digits_are_no_time(spark):
    nan = trade("1", 7.5).replace("7.5", '"NaN"')
    padded = trade("1", 1.0).replace(f'{ms(T0)}', f'" {ms(T0)} "')
    rows = decode_trades(feed(spark, [nan, padded])).orderBy("kafka_offset").collect()
    assert rows[0].total is None and rows[0].is_object
    assert rows[1].event_time is None and rows[1].total == 1.0


def test_deviation_of_large_nearly_equal_totals(spark):
    totals = [1000000.01, 1000000.02, 1000000.03, 1000000.04]
    values = [trade("1", t, at=T0 + dt.timedelta(seconds=i)) for i, t in enumerate(totals)]
    rows = alerts.running_transaction_stats(decode_trades(feed(spark, values))).orderBy("kafka_offset").collect()
    assert rows[-1].stddev_total == pytest.approx(0.0129099, rel=1e-4)
    assert rows[-1].mean_total == pytest.approx(1000000.025)


def test_terms_without_an_end_hold_for_all_later_trades(spark):
    def at(hour):
        return T0 + dt.timedelta(hours=hour)

    trades = spark.createDataFrame(
        [(f"t{h}", "7", "abc", "buy", 1, 1.0, 1.0, at(h)) for h in range(24)],
        "doc_id string, account_id string, symbol string, transaction_code string, amount int, price double, total double, event_time timestamp")
    terms = [("a", "7", h, [], at(h), at(h + 0.5)) for h in range(10)] + [("a", "7", 10, [], at(10), None)]
    accounts = spark.createDataFrame(terms, "doc_id string, account_id string, account_limit int, products array<string>, valid_from timestamp, valid_to timestamp")
    customers = spark.createDataFrame([("c", [7], at(5), None)], "doc_id string, account_ids array<int>, valid_from timestamp, valid_to timestamp")
    found = {r["doc_id"]: r for r in enrichment.enriched_trades(trades, accounts, customers).collect()}
    assert [found[f"t{h}"]["account_limit"] for h in range(24)] == [min(h, 10) for h in range(24)]
    assert [found[f"t{h}"]["owner_ids"] for h in range(24)] == [["c"] if h >= 5 else [] for h in range(24)]
