"""Mixing sources to target weights with capped water-filling.

Every source gets its weight's share of the words to hand out, but no more
than a number of epochs over its own words.  What a capped source can't
take is shared again by weight until no source is above its cap.  That
fixed point is a water level: sources ordered by cap per weight are capped
up to the first one that the level of the rest leaves below its cap.

A source then takes whole repetitions of all its documents, and a seeded
sample for the fraction that remains.  The sample is cut by a hash of the
document: all documents in hash buckets below the cut, none above, and in
the one bucket at the cut as many words as are still missing.  So no task
has to order a whole source, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import numbered, written

WORD = r"[^\x20\x09-\x0D]+"
HASH_BUCKETS = 4096


def over_sources(value: Column) -> Column:
    """An aggregate over the whole table of sources, for weights and totals."""
    return value.over(Window.partitionBy())


def cycled_weight(weights: tuple[float, ...]) -> Column:
    """Weights given to the sources in turn, in order of their names."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))


def water_fill(sources: DataFrame, weight: Column, total: Column, max_epochs: float) -> DataFrame:
    """Adds ``target`` words to a table with one row per source and its ``source_size``.

    ``weight`` and ``total`` may use ``source``, ``source_size`` and, for the
    total, ``weight``.  Sources without words get the target 0.
    """
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    return (
        sources.withColumn("weight", weight)
        .withColumn("total", total)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("capped_before", F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("weight_left", F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.coalesce("capped_before", F.lit(0.0))) / F.col("weight_left"))
        .withColumn("level", over_sources(F.max(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level")))))
        .withColumn("target", F.coalesce(F.least(F.col("cap"), F.col("level") * F.col("weight")), F.col("cap")))
        .select("source", "source_size", "target")
    )


ADDED = ("size", "source_size", "target", "taken")


def planned(df: DataFrame, weight: Column, total: Column | None, max_epochs: float, seed: int) -> DataFrame:
    """All rows with numbered columns, and what the mix takes of them (``ADDED``)."""
    rows = numbered(df)
    key, of, text = (F.col(f"c{df.columns.index(name)}") for name in ("doc_id", "source", "text"))
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    draw = F.xxhash64(F.lit(seed), key, text)
    bucket = F.pmod("mix_draw", F.lit(HASH_BUCKETS))

    drawn = written(rows.select(of.alias("source"), size.alias("size"), draw.alias("mix_draw")), "mix-sizes")
    buckets = drawn.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    sources = water_fill(buckets.groupBy("source").agg(F.sum("words").alias("source_size")),
                         weight, over_sources(F.sum("source_size")) if total is None else total, max_epochs)
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = written(
        buckets.withColumn("earlier", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")))
        .groupBy(F.col("source").alias("mix_source"), "source_size", "target", "whole")
        .agg(F.max(F.when(F.col("earlier") <= F.col("rest"), F.struct("bucket", (F.col("rest") - F.col("earlier")).alias("words")))).alias("cut")),
        "mix-plan",
    )
    earlier = Window.partitionBy("source").orderBy("mix_draw").rowsBetween(Window.unboundedPreceding, -1)
    at_cut = written(
        drawn.join(plan, F.col("source").eqNullSafe(F.col("mix_source"))).where(bucket == F.col("cut.bucket"))
        .groupBy("source", "mix_draw", F.col("cut.words").alias("words")).agg(F.sum("size").alias("size"))
        .withColumn("missing", F.col("words") - F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .where("missing > 0 and size > 0")
        .select(F.col("mix_draw").alias("cut_draw"), F.least(F.lit(1.0), F.col("missing") / F.col("size")).alias("share"))
        .groupBy("cut_draw").agg(F.max("share").alias("share")),
        "mix-cut",
    )
    sampled = (F.when(bucket < F.col("cut.bucket"), F.col("size"))
               .when(bucket == F.col("cut.bucket"), F.round(F.col("size") * F.coalesce("share", F.lit(0.0)))).otherwise(0))
    return (
        rows.withColumn("size", size).withColumn("mix_draw", draw)
        .join(plan, of.eqNullSafe(F.col("mix_source")), "left").join(at_cut, F.col("mix_draw") == F.col("cut_draw"), "left")
        .withColumn("taken", (F.col("whole") * F.col("size") + sampled).cast("long"))
        .select(*rows.columns, *ADDED)
    )


def mix(df: DataFrame, weight: Column, total: Column | None = None, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """Adds what the mix takes of each document to ``doc_id``, ``source``, ``text`` and further columns.

    New columns: ``size`` (words of the text), ``source_size``, ``target``
    (words that the source should give), ``taken`` (words that the mix takes
    of this document, repeats counted).  The taken words of a source add up
    to its target, up to rounding.  All rows stay, also those of which
    nothing is taken.  Null text has no words; null sources form one source.
    Equal rows are treated alike.  Reruns agree.  Input columns with the
    name of a new column are replaced; all others may have any name.
    """
    kept = [F.col(f"c{i}").alias(name) for i, name in enumerate(df.columns) if name not in ADDED]
    return planned(df, weight, total, max_epochs, seed).select(*kept, *ADDED)


def mixed_documents(df: DataFrame, weight: Column, total: Column | None = None, max_epochs: float = 3.0,
                    seed: int = 17) -> DataFrame:
    """The documents of the mix with the columns of ``df``: repeated, kept once or left out.

    Documents stay whole: the one document of a source of which the mix
    takes a part is included if that part is at least half of it.
    """
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    rows = planned(df, weight, total, max_epochs, seed).withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies)))
    return rows.select(*(f"c{i}" for i in range(len(df.columns)))).toDF(*df.columns)
