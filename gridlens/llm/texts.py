"""Shared pieces of the text operators: word splitting and per-document functions."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import ensure_checkpoint_dir, scratch_path

_ARROW = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(),
          "string": pa.string(), "binary": pa.binary()}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def byte_words(text: str) -> list[bytes]:
    """Runs of anything but space and U+0009 to U+000D, as UTF-8.

    ``bytes.split`` separates at exactly these six characters, unlike ``str.split``.
    """
    return text.encode().split()


def per_batch(fn: Callable[[list[str]], list[tuple]], fields: dict[str, str]):
    """A column function that gives the struct ``fields`` of each text; null counts as ''.

    ``fn`` gets the whole texts of one Arrow batch, so a task holds one batch
    of rows however large the table is.
    """
    kind = pa.struct([(name, _ARROW[t]) for name, t in fields.items()])

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array(fn([t or "" for t in texts.to_pylist()]), type=kind)

    # The annotation objects must be real types for Spark to see the kind of function.
    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(batch, ", ".join(f"{name}: {t}" for name, t in fields.items()))


def per_text(fn: Callable[[str], tuple], fields: dict[str, str]):
    """As ``per_batch`` for a function of one text."""
    return per_batch(lambda texts: [fn(t) for t in texts], fields)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs no recomputation of what
    came before, and the rows get no fixed partitioning, so adaptive execution
    can split a hot key in later joins.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


__all__ = ["byte_words", "ensure_checkpoint_dir", "per_text", "stored", "table"]
