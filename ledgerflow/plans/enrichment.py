"""Trades beside the account terms and owners that were valid at their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.plans import documents
from ledgerflow.plans.documents import TRADE_STATE_FIELDS

# Versions of one account that lie in the same part of its time on average.
VERSIONS_PER_PART = 8


def enriched_trades(trades: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Live trades with the account and the owners that were valid at their event time.

    ``trades`` is the current state of trade documents; ``accounts`` and
    ``customers`` are version histories.  A version counts from its
    ``valid_from`` until just before its ``valid_to``.  Of several account
    documents with the trade's account id the one changed last counts, then
    the one with the largest id.  Trades and versions are joined by account
    and part of its time.  Most accounts have one part; those with many
    versions have more, so that a trade meets few of them.  A version stands
    in every part that it touches.  Spark doesn't expect that when it
    estimates the size of the versions, so they are never broadcast.
    Columns: those of ``trades``, account_doc_id, account_limit, products,
    owner_ids (sorted, empty without owners).
    """
    # Nearly all trades lie in this span; the first and last part take what lies outside.
    span = trades.agg(F.percentile_approx(F.unix_seconds("event_time"), [0.01, 0.99]).alias("span")).first()["span"] or [0, 0]
    first, last = span

    def part(time: str) -> Column:
        seconds = F.least(F.greatest(F.unix_seconds(time), F.lit(first)), F.lit(last)) - F.lit(first)
        return F.floor(seconds * F.col("parts") / F.lit(last - first + 1))

    valid = ["valid_from", "valid_to"]
    terms = accounts.select(F.col("account_id").alias("of"), *valid, F.struct("doc_id", "account_limit", "products").alias("terms"))
    owners = customers.select(F.explode(F.col("account_ids").cast("array<string>")).alias("of"), *valid, F.col("doc_id").alias("owner"))
    versions = terms.unionByName(owners, allowMissingColumns=True).where("of is not null")
    busy = versions.groupBy(F.col("of").alias("busy")).agg(F.ceil(F.count("*") / VERSIONS_PER_PART).alias("parts")).where("parts > 1")

    def with_parts(rows: DataFrame, account: str) -> DataFrame:
        return rows.join(busy, F.col(account) == F.col("busy"), "left").withColumn("parts", F.coalesce("parts", F.lit(1)))

    until = F.when(F.col("valid_to").isNull(), F.col("parts") - 1).otherwise(F.greatest(part("valid_from"), part("valid_to")))
    versions = with_parts(versions, "of").withColumn("in_part", F.explode(F.sequence(part("valid_from"), until)))
    met = with_parts(trades, "account_id").withColumn("part", part("event_time")).join(
        versions.drop("busy", "parts").hint("merge"),
        (F.col("account_id") == F.col("of")) & (F.col("part") == F.col("in_part")) & (F.col("valid_from") <= F.col("event_time"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("event_time"))), "left")
    found = met.groupBy("doc_id", *TRADE_STATE_FIELDS, "event_time").agg(
        F.max_by("terms", F.when(F.col("terms").isNotNull(), F.struct("valid_from", "terms.doc_id"))).alias("terms"),
        F.array_sort(F.collect_set("owner")).alias("owner_ids"))
    return found.select("doc_id", *TRADE_STATE_FIELDS, "event_time", F.col("terms.doc_id").alias("account_doc_id"),
                        "terms.account_limit", "terms.products", "owner_ids")


ENRICHED_TRADES_SQL = f"""
WITH t AS ({documents.TRADE_CURRENT_STATE_SQL}), a AS ({documents.ACCOUNT_HISTORY_SQL}),
c AS (SELECT doc_id, valid_from, valid_to, unnest(account_ids)::VARCHAR AS account_id FROM ({documents.CUSTOMER_HISTORY_SQL})),
terms AS (SELECT t.doc_id, arg_max(struct_pack(d := a.doc_id, l := a.account_limit, p := a.products), (a.valid_from, a.doc_id)) AS v
  FROM t JOIN a ON a.account_id = t.account_id AND a.valid_from <= t.event_time AND (a.valid_to IS NULL OR a.valid_to > t.event_time)
  GROUP BY t.doc_id),
owners AS (SELECT t.doc_id, list_sort(list(DISTINCT c.doc_id)) AS o
  FROM t JOIN c ON c.account_id = t.account_id AND c.valid_from <= t.event_time AND (c.valid_to IS NULL OR c.valid_to > t.event_time)
  GROUP BY t.doc_id)
SELECT t.*, v.d AS account_doc_id, v.l AS account_limit, v.p AS products, coalesce(o, []) AS owner_ids
FROM t LEFT JOIN terms USING (doc_id) LEFT JOIN owners USING (doc_id)"""
