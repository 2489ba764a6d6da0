"""Application history: pair start and finish records into apps, attempts and containers.

Each entity writes a start record and a finish record; either may be
missing and either may be repeated exactly.  Pairing is one ``groupBy`` on
the entity id that picks the start fields from the start record and the
finish fields from the finish record, so it costs one shuffle and needs no
outer join.  Missing times stay null; a missing finish record gives the
final status ``UNDEFINED``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

APP_START = ["name", "app_type", "queue", "user_name", "submit_ms", "start_ms", "tags"]
APP_FINISH = ["finish_ms", "diagnostics", "final_status", "state"]
ATTEMPT_START = ["host", "rpc_port", "master_container_id"]
ATTEMPT_FINISH = ["diagnostics", "tracking_url", "final_status", "state"]
CONTAINER_START = ["memory_mb", "vcores", "node_id", "priority", "start_ms"]
CONTAINER_FINISH = ["finish_ms", "diagnostics", "exit_status", "state"]


def _pick(kind: str, fields: Sequence[str]) -> Column:
    ordering = F.when(F.col("record") == F.lit(kind), F.col("written_ms"))
    return F.max_by(F.struct(*[F.col(f) for f in fields]), ordering)


def pair_records(records: DataFrame, key: str, start: Sequence[str], finish: Sequence[str],
                 common: Sequence[str] = ()) -> DataFrame:
    """One row per ``key`` with start fields, finish fields and ``has_start``/``has_finish``."""
    aggs = [_pick("start", start).alias("_s"), _pick("finish", finish).alias("_f"),
            F.max(F.col("record") == "start").alias("has_start"),
            F.max(F.col("record") == "finish").alias("has_finish")]
    aggs += [F.first(F.col(c), ignorenulls=True).alias(c) for c in common]
    out = records.groupBy(key).agg(*aggs)
    return out.select(key, *common, *[F.col("_s." + f).alias(f) for f in start],
                      *[F.col("_f." + f).alias(f) for f in finish], "has_start", "has_finish")


def build_apps(app_records: DataFrame) -> DataFrame:
    """One row per application; final status ``UNDEFINED`` without a finish record."""
    df = pair_records(app_records, "app_id", APP_START, APP_FINISH)
    return df.withColumn("final_status", F.when(F.col("has_finish"), F.col("final_status"))
                         .otherwise(F.lit("UNDEFINED")))


def build_attempts(attempt_records: DataFrame) -> DataFrame:
    """One row per application attempt."""
    df = pair_records(attempt_records, "app_attempt_id", ATTEMPT_START, ATTEMPT_FINISH,
                      common=["app_id", "attempt_no"])
    return df.withColumn("final_status", F.when(F.col("has_finish"), F.col("final_status"))
                         .otherwise(F.lit("UNDEFINED")))


def container_lineage(container_id: Column) -> dict[str, Column]:
    """Split ``container_<stamp>_<app>_<attempt>_<n>`` and rebuild parent ids.

    The application number is padded to at least 4 digits and the attempt to
    6 in attempt ids; any malformed id yields nulls in every derived column.
    """
    rx = r"^container_(\d+)_(\d+)_(\d+)_(\d+)$"
    valid = container_id.rlike(rx)

    def part(i):
        return F.when(valid, F.regexp_extract(container_id, rx, i))

    def pad(c, width):
        return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))

    stamp, app, attempt, n = part(1), part(2), part(3), part(4)
    app_id = F.concat(F.lit("application_"), stamp, F.lit("_"), pad(app, 4))
    attempt_id = F.concat(F.lit("appattempt_"), stamp, F.lit("_"), pad(app, 4), F.lit("_"),
                          pad(attempt, 6))
    return {
        "cluster_ts": stamp.try_cast("bigint"),
        "app_id": app_id,
        "app_attempt_id": attempt_id,
        "attempt_no": attempt.try_cast("int"),
        "container_no": n.try_cast("bigint"),
    }


def build_containers(container_records: DataFrame) -> DataFrame:
    """One row per container with its derived attempt and application ids."""
    df = pair_records(container_records, "container_id", CONTAINER_START, CONTAINER_FINISH)
    lin = container_lineage(F.col("container_id"))
    return df.withColumn("app_attempt_id", lin["app_attempt_id"]).withColumn("app_id", lin["app_id"])


def effective_state(apps: DataFrame | None = None) -> Column:
    """Upper-cased state, or RUNNING for a started application without a finish record."""
    return (F.when(F.col("has_start") & ~F.col("has_finish"), F.lit("RUNNING"))
            .otherwise(F.upper(F.col("state"))))


def running_at(now_ms: int) -> Column:
    """A container or application is running: started by now and not finished by now."""
    return (F.col("start_ms") <= F.lit(now_ms)) & (
        F.col("finish_ms").isNull() | (F.col("finish_ms") > F.lit(now_ms)))


def queue_prefixes(queue: Column) -> Column:
    """``root.eng.etl`` -> ``[root, root.eng, root.eng.etl]``."""
    parts = F.split(queue, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda i: F.array_join(F.slice(parts, 1, i), "."))
