"""Idempotent micro-batch sinks for ``foreachBatch``.

Each micro-batch writes into its own ``batch_id=<n>`` folder.  A
micro-batch replayed after a failure reads the same input (the offsets of
a batch are logged before it runs), so a folder that was already committed
(it has ``_SUCCESS``) is kept as the batch's output and not written again;
only an uncommitted attempt of the same batch, which this sink itself left
behind, is replaced.  Readers resolve the current table:

* a *snapshot* table (complete mode) is the newest committed batch
  folder, found by listing folder names, so old snapshots are never read;
* a *changelog* table (update mode) keeps, per key, the row of the newest
  batch that changed it, which is an upsert by key; :func:`compact_changelog`
  folds the batches up to one id into a base folder, after which readers
  start from the newest base and only read the batches after it;
* a *message feed* is the union of all batch folders as JSON lines.

Only committed folders are ever read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def _batch_path(path: str, batch_id: int) -> str:
    return os.path.join(path, f"{BATCH_COLUMN}={batch_id}")


def _committed(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "_SUCCESS"))
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def _writer(df: DataFrame, path: str, batch_id: int):
    folder = _batch_path(path, batch_id)
    if _committed(df.sparkSession, folder):
        return None, folder
    return df.write.mode("overwrite"), folder


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as Parquet into its own batch folder."""
    writer, folder = _writer(df, path, batch_id)
    if writer is not None:
        writer.parquet(folder)


def write_value_batch(messages: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch of message values, one flat JSON text per line."""
    writer, folder = _writer(messages.select("value"), path, batch_id)
    if writer is not None:
        writer.text(folder)


BASE_FOLDER = "_base"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_ids(spark: SparkSession, path: str, prefix: str = f"{BATCH_COLUMN}=") -> list[int]:
    """Ids of the committed ``<prefix><id>`` folders under ``path``, sorted.
    Only folder names are listed; no data is read."""
    root, fs = _fs(spark, path)
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            if _committed(spark, os.path.join(path, name)):
                ids.append(int(name[len(prefix):]))
    return sorted(ids)


def _read_batches(spark: SparkSession, path: str, ids: list[int]) -> DataFrame:
    folders = [_batch_path(path, i) for i in ids]
    return spark.read.option("basePath", path).parquet(*folders)


def read_earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows that micro-batches before ``batch_id`` have committed; None without any."""
    ids = [i for i in committed_ids(spark, path) if i < batch_id]
    return _read_batches(spark, path, ids) if ids else None


def read_changelog_before(spark: SparkSession, path: str, key: list[str], batch_id: int) -> DataFrame | None:
    """The rows of a changelog table as they were before micro-batch ``batch_id``; None without any."""
    earlier = read_earlier(spark, path, batch_id)
    return None if earlier is None else _newest_per_key(earlier, key)


def read_one(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows that one micro-batch has committed; None if it has not."""
    folder = _batch_path(path, batch_id)
    return spark.read.parquet(folder) if _committed(spark, folder) else None


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed complete-mode snapshot of a snapshot table."""
    ids = committed_ids(spark, path)
    if not ids:
        raise FileNotFoundError(f"no committed snapshot under {path}")
    return spark.read.parquet(_batch_path(path, ids[-1]))


def _newest_base(spark: SparkSession, path: str) -> int | None:
    bases = committed_ids(spark, os.path.join(path, BASE_FOLDER), prefix="upto=")
    return bases[-1] if bases else None


def _changelog_rows(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame:
    base = _newest_base(spark, path)
    if upto is not None and base is not None and base > upto:
        base = None
    ids = [i for i in committed_ids(spark, path) if (base is None or i > base) and (upto is None or i <= upto)]
    parts = []
    if base is not None:
        parts.append(
            spark.read.parquet(os.path.join(path, BASE_FOLDER, f"upto={base}")).withColumn(BATCH_COLUMN, F.lit(base))
        )
    if ids:
        parts.append(_read_batches(spark, path, ids))
    if not parts:
        raise FileNotFoundError(f"no committed changelog batch under {path}")
    rows = parts[0]
    for extra in parts[1:]:
        rows = rows.unionByName(extra)
    return rows


def _newest_per_key(log: DataFrame, key: list[str]) -> DataFrame:
    payload = [c for c in log.columns if c not in key and c != BATCH_COLUMN]
    latest = log.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.col(BATCH_COLUMN)).alias("_row")
    )
    return latest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in payload])


def read_changelog(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The current rows of a changelog table: per key, the newest version."""
    return _newest_per_key(_changelog_rows(spark, path), key)


def compact_changelog(spark: SparkSession, path: str, key: list[str], upto: int | None = None) -> int:
    """Fold the committed batches up to ``upto`` (default: the newest) into
    a base folder ``_base/upto=<id>`` holding one row per key.

    Nothing is removed; readers simply stop reading the folded batches.  A
    base that was already committed is kept.  Returns the id folded up to.
    """
    ids = committed_ids(spark, path)
    if upto is None:
        if not ids:
            raise FileNotFoundError(f"no committed changelog batch under {path}")
        upto = ids[-1]
    target = os.path.join(path, BASE_FOLDER, f"upto={upto}")
    if not _committed(spark, target):
        _newest_per_key(_changelog_rows(spark, path, upto), key).write.mode("overwrite").parquet(target)
    return upto


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the committed batches of an append-only table."""
    ids = committed_ids(spark, path)
    if not ids:
        raise FileNotFoundError(f"no committed batch under {path}")
    return _read_batches(spark, path, ids).drop(BATCH_COLUMN)
