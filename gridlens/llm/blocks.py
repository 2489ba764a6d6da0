"""Dealing the rows of common keys to many tasks without losing a pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_cells(rows: DataFrame, keys: list[str], row_id: str, limit: int | Column) -> DataFrame:
    """``rows`` with a column ``cell`` so that two rows of one key meet in some cell.

    Rows of different groups (column ``side``) meet in one cell only; those of
    the same group meet again in others, but only once in a cell marked ``inner``.

    ``rows`` is a stored table.  A key with up to ``limit`` rows is one cell.
    The rows of a more frequent key are dealt by hash into groups of about that
    size, and each two groups (or one alone) make a cell, so no task gets more than about
    twice the limit, which may depend on the key.  Keys with a single row are left out.
    """
    sizes = (rows.groupBy(*keys).count().filter("count > 1")
             .select(*keys, F.ceil(F.col("count") / limit).cast("int").alias("groups")))
    own = F.pmod(F.xxhash64(row_id, F.lit(7)), F.col("groups")).cast("int")
    pair = F.struct(F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    return (rows.join(sizes, keys).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
            .withColumn("cell", F.xxhash64(*keys, pair)).withColumn("inner", F.col("own") == F.col("other"))
            .withColumnRenamed("own", "side").drop("other", "groups"))
