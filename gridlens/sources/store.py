"""Writers for the stored tables: day-partitioned upserts, compaction, retention, text and keyed files."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.sources.versions import PartitionedTable

DAY_MS = 86_400_000


def with_day(df: DataFrame, ts_col: str, day_col: str = "day") -> DataFrame:
    """Add the UTC date of a millisecond time, for partitioning (read back as a date)."""
    return df.withColumn(day_col, F.to_date(F.timestamp_millis(F.col(ts_col))))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def upsert_by_day(spark: SparkSession, new_rows: DataFrame, path: str, keys: Sequence[str],
                  ts_col: str, latest: Sequence[str] = (), day_col: str = "day") -> None:
    """Upsert rows keyed by ``keys`` into a table partitioned by the day of ``ts_col``; read it with ``read_days``.

    Only days that get new rows are rewritten, and rerunning the same input
    leaves the table unchanged.  ``latest`` names the columns that decide
    which of two rows with equal keys stays; without them it is the new one.
    """
    PartitionedTable(spark, path, day_col).upsert(with_day(new_rows, ts_col, day_col), keys, latest)


def overwrite_days(spark: SparkSession, rows: DataFrame, path: str, ts_col: str,
                   day_col: str = "day") -> None:
    """Replace whole day partitions with ``rows`` (for recomputed partitions such as backfills)."""
    PartitionedTable(spark, path, day_col).replace(with_day(rows, ts_col, day_col))


def replace_times(spark: SparkSession, rows: DataFrame, path: str, ts_col: str, times: DataFrame,
                  days: Sequence[date], day_col: str = "day") -> None:
    """Put ``rows`` in place of all stored rows of some times; read the table with ``read_days``.

    ``times`` holds these few times with their day, and ``days`` the days among them.  Other days are not read.
    """
    table = PartitionedTable(spark, path, day_col)
    rows = with_day(rows, ts_col, day_col)
    old = table.read([f"{day_col}={day.isoformat()}" for day in days])
    table.replace(rows if old is None else old.join(times, [day_col, ts_col], "left_anti").select(*rows.columns).unionByName(rows))


def read_days(spark: SparkSession, path: str, day_col: str = "day") -> DataFrame:
    """The rows of a table kept by ``upsert_by_day``, with their day."""
    rows = PartitionedTable(spark, path, day_col).read()
    if rows is None:
        raise FileNotFoundError(f"no table at {path}")
    return rows


def expire_days(spark: SparkSession, path: str, ts_col: str, now_ms: int, ttl_ms: int, day_col: str = "day") -> None:
    """Drop rows past their time to live from a table partitioned by the day of ``ts_col``.

    Whole expired days are dropped unread.
    """
    cutoff = now_ms - ttl_ms
    day = (datetime(1970, 1, 1) + timedelta(milliseconds=cutoff)).date().isoformat()
    PartitionedTable(spark, path, day_col).expire(ts_col, cutoff, day)


def _path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def files_digest(spark: SparkSession, path: str) -> str:
    """A short name for a table's present files: it changes with their names, sizes and times."""
    p, fs = _path(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:24]


def has_result(spark: SparkSession, path: str) -> bool:
    """Whether a job has finished writing the folder ``path``."""
    p, fs = _path(spark, path)
    return fs.exists(p.suffix("/_SUCCESS"))


def settle(spark: SparkSession, draft: str, path: str) -> str:
    """Give a finished folder its final name and return that; if another job was first, the draft stays and counts."""
    (p, fs), (to, _) = _path(spark, draft), _path(spark, path)
    return path if not fs.exists(to) and fs.rename(p, to) else draft


def compact(df: DataFrame, dst: str, n_files: int, order_by: Sequence[str] | None = None) -> None:
    """Rewrite ``df`` into a new folder as at most ``n_files`` files.

    Without an order the rows are spread evenly (``repartition``); with one
    they are range-partitioned so file order follows the order.  The source
    is only read, so it stays intact until the new folder has committed.
    """
    if order_by:
        out = df.repartitionByRange(n_files, *order_by).sortWithinPartitions(*order_by)
    else:
        out = df.repartition(n_files)
    out.write.mode("errorifexists").parquet(dst)


def retain(df: DataFrame, ts_col: str, now_ms: int, ttl_ms: int) -> DataFrame:
    """Rows whose stored time is within the time to live."""
    return df.filter(F.col(ts_col) >= F.lit(now_ms - ttl_ms))


def write_lines(lines: DataFrame, path: str, col: str = "line", mode: str = "errorifexists") -> None:
    """Write one text line per row."""
    lines.select(col).write.mode(mode).text(path)


SEQUENCE_CODEC = "org.apache.hadoop.io.compress.DefaultCodec"


def write_sequence(df: DataFrame, key: str, path: str, codec: str = SEQUENCE_CODEC) -> None:
    """Write ``(key, JSON of the other columns)`` as block-compressed, splittable SequenceFiles.

    SequenceFiles are an RDD-only format in Spark; rows cross to Python here,
    which is acceptable for an export format but not for a hot path.
    """
    rest = [c for c in df.columns if c != key]
    kv = df.select(F.col(key).cast("string").alias("k"), F.to_json(F.struct(*rest)).alias("v"))
    kv.rdd.map(lambda r: (r[0], r[1])).saveAsSequenceFile(path, compressionCodecClass=codec)


def read_sequence(spark: SparkSession, path: str, key: str, value_schema) -> DataFrame:
    """Read SequenceFiles written by ``write_sequence`` back into typed columns."""
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text")
    kv = spark.createDataFrame(rdd, "k string, v string")
    parsed = F.from_json(F.col("v"), value_schema)
    return kv.select(F.col("k").alias(key), parsed.alias("_v")).select(key, "_v.*")
