"""Builders of small raw change feeds for tests.

Every event here is made up for the tests: ids, accounts, prices and
times are invented values in the shape of the real feeds.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json

from ledgerflow.schemas import RAW_FEED_SCHEMA

_ids = itertools.count(1)
UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def ms(t: dt.datetime) -> int:
    return int(t.timestamp() * 1000)


def oid(n: int) -> str:
    return f"{n:024x}"


def event(coll: str, doc: dict | None, cluster_time, op: str = "insert", doc_num: int | None = None,
          token: str | None = None) -> str:
    """One change event as JSON text; ``doc=None`` gives a delete."""
    n = doc_num if doc_num is not None else next(_ids)
    key = '{"$oid": "%s"}' % oid(n)
    env = {"_id": {"_data": token or f"T{next(_ids):08d}"}}
    if cluster_time is not ...:
        env["clusterTime"] = cluster_time
    env["documentKey"] = {"_id": key}
    if doc is not None:
        env["fullDocument"] = {"_id": key, **doc}
    env["ns"] = {"coll": coll, "db": "oltp"}
    env["operationType"] = op if doc is not None or op != "insert" else "delete"
    return json.dumps(env)


def trade(account, total, code="buy", at: dt.datetime = T0, symbol="abc", price=1.0, amount=1, **kw) -> str:
    doc = {"account_id": account, "amount": amount, "date": 0, "price": price, "symbol": symbol,
           "transaction_code": code, "total": total}
    return event("transactions", doc, ms(at), **kw)


def feed(spark, values: list[str | None], topic: str = "mongodb.oltp.transactions", start: dt.datetime = T0,
         partition: int = 0):
    """Raw feed rows: one per value, consecutive offsets, arrival one second apart."""
    rows = [
        (i, partition, topic, None, v, start + dt.timedelta(seconds=i))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, RAW_FEED_SCHEMA)
