"""Daemon metrics records (tagged records): running values, densify, latest, totals.

A *source* is ``(hostname, context, record, tags)`` compared exactly: null
fields are equal and tag order matters.  Within a source, records are
ordered by ``ts_ms`` then ``record_id``.  Each record carries a list of
metric entries of kind ``counter`` (increment since the source's previous
record) or ``gauge`` (current level).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions import bucket_start
from gridlens.operators.ordered import carry_last, carry_sum

SOURCE = ["hostname", "context", "record", "tags"]


def entries(tagged: DataFrame) -> DataFrame:
    """One row per metric entry, with its position in the record."""
    return (tagged.select(*SOURCE, "record_id", "ts_ms", F.posexplode("metrics").alias("pos", "_m"))
            .select(*SOURCE, "record_id", "ts_ms", "pos", F.col("_m.name").alias("metric"),
                    F.col("_m.kind").alias("kind"), F.col("_m.value").alias("value")))


def _order():
    return [F.col("ts_ms"), F.col("record_id"), F.col("pos")]


def running_values(tagged: DataFrame) -> DataFrame:
    """Running value per (source, metric): counters add, gauges set (and restart the sum).

    Each gauge starts a new stretch of entries, and values are summed inside
    their stretch only, so large totals of earlier stretches cost no digits.
    Both the numbering of stretches and the sums are bucketed scans, so a hot
    source is not sorted in one task.  A gauge without a value starts nothing.
    """
    e = entries(tagged)
    key = SOURCE + ["metric"]
    order = ["ts_ms", "record_id", "pos"]
    is_gauge = F.col("kind") == "gauge"
    e = e.withColumn("_starts", F.when(is_gauge & F.col("value").isNotNull(), 1.0).otherwise(0.0))
    e = carry_sum(e, key, order, "_starts", "_stretch", "ts_ms")
    e = carry_sum(e, [*key, "_stretch"], order, "value", "_sum", "ts_ms")
    running = F.when(is_gauge, F.col("value")).otherwise(F.col("_sum"))
    return e.select("record_id", "metric", "kind", running.alias("running_value"))


def changed_only(tagged: DataFrame, width_ms: int) -> DataFrame:
    """Per (source, interval, metric) the value of its last occurrence in the interval."""
    e = entries(tagged).withColumn("interval_ms", bucket_start("ts_ms", width_ms))
    return (e.groupBy(*SOURCE, "interval_ms", "metric")
            .agg(F.max_by("value", F.struct(*_order())).alias("value")))


def interval_totals(tagged: DataFrame, width_ms: int) -> DataFrame:
    """Sum and count of counter increments per (source, interval, metric)."""
    e = (entries(tagged).filter(F.col("kind") == "counter")
         .withColumn("interval_ms", bucket_start("ts_ms", width_ms)))
    return e.groupBy(*SOURCE, "interval_ms", "metric").agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("n"))


def latest(tagged: DataFrame) -> DataFrame:
    """Latest value and time of every metric per source (a partial aggregate, skew-safe)."""
    e = entries(tagged)
    return (e.groupBy(*SOURCE, "metric")
            .agg(F.max_by(F.struct("ts_ms", "value"), F.struct(*_order())).alias("_l"))
            .select(*SOURCE, "metric", F.col("_l.ts_ms").alias("ts_ms"), F.col("_l.value").alias("value")))


def densify(tagged: DataFrame) -> DataFrame:
    """Every record filled with all metrics its source reported so far, last values carried.

    Each (source, metric) contributes from its first occurrence on; the
    records of the source from then on get a row, filled with the latest
    value at or before the record.  The expansion joins each source's
    records with that source's metric first-occurrence table, so it emits
    only the output rows.
    """
    e = entries(tagged)
    recs = tagged.select(*SOURCE, "record_id", "ts_ms")
    first = (e.groupBy(*SOURCE, "metric")
             .agg(F.min(F.struct("ts_ms", "record_id")).alias("_first")))
    cond = [recs[c].eqNullSafe(first[c]) for c in SOURCE] + [
        F.struct(recs["ts_ms"], recs["record_id"]) >= first["_first"]]
    grid = recs.join(first, cond, "inner").select(
        *[recs[c] for c in SOURCE], recs["record_id"], recs["ts_ms"], first["metric"])
    own = e.groupBy("record_id", "metric").agg(F.max_by("value", "pos").alias("_own"),
                                               F.lit(True).alias("_has"))
    filled = grid.join(own, ["record_id", "metric"], "left")
    filled = carry_last(filled, SOURCE + ["metric"], ["ts_ms", "record_id"], "_own", "value", "ts_ms")
    return filled.select("record_id", "metric", "value", F.col("_has").isNull().alias("carried"))


def drop_series(tagged: DataFrame, tags: Sequence[tuple[str, str | None]]) -> DataFrame:
    """Remove records whose tags contain every given (name, value) pair exactly."""
    if not tags:
        return tagged.limit(0)
    def has_tag(name, value):
        v = F.lit(value).cast("string")
        return F.exists(F.col("tags"), lambda t: (t["name"] == F.lit(name)) & t["value"].eqNullSafe(v))

    cond = None
    for name, value in tags:
        has = has_tag(name, value)
        cond = has if cond is None else cond & has
    return tagged.filter(~F.coalesce(cond, F.lit(False)))


def _number_text(v: Column) -> Column:
    # Spark writes doubles from 1e7 up with an exponent.
    large = (v == F.rint(v)) & F.abs(v).between(1e7, 9e18)
    return F.when(large, F.concat(v.try_cast("bigint").cast("string"), F.lit(".0"))).otherwise(v.cast("string"))


def metric_line(tagged: DataFrame) -> DataFrame:
    """Render each record as ``ts context.record: tag=v, metric=v`` (record_id, line).

    Whole metric values end in ``.0`` at any size that a long holds; others use
    Spark's shortest round-trip text.
    """
    tag_items = F.transform(F.col("tags"), lambda t: F.concat(
        t["name"], F.lit("="), F.coalesce(t["value"], F.lit("null"))))
    metric_items = F.transform(F.col("metrics"), lambda m: F.concat(
        m["name"], F.lit("="), _number_text(m["value"])))
    items = F.concat(F.coalesce(tag_items, F.array().cast("array<string>")),
                     F.coalesce(metric_items, F.array().cast("array<string>")))
    head = F.concat(F.col("ts_ms").cast("string"), F.lit(" "), F.col("context"), F.lit("."),
                    F.col("record"))
    line = F.when(F.size(items) == 0, head).otherwise(
        F.concat(head, F.lit(": "), F.array_join(items, ", ")))
    return tagged.select("record_id", line.alias("line"))


def parse_metric_lines(lines: DataFrame, tag_counts: DataFrame | None = None) -> DataFrame:
    """Parse ``ts context.record: name=value, ...`` lines back into items.

    The line does not mark where tags end, so the number of leading tag
    items comes from ``tag_counts`` (record_id, n_tags); without it every
    item is read as a metric.  Output: record_id, position (0-based), kind,
    name, text value and, for metrics, the value as a double.
    """
    rx = r"(?s)^(\S+) (.*?)(?:: (.*))?$"
    df = lines.select("record_id",
                      F.regexp_extract("line", rx, 1).try_cast("bigint").alias("ts_ms"),
                      F.regexp_extract("line", rx, 2).alias("_name"),
                      F.regexp_extract("line", rx, 3).alias("_items"))
    df = df.withColumn("context", F.substring_index("_name", ".", 1)).withColumn(
        "record", F.expr("substring(_name, length(substring_index(_name, '.', 1)) + 2)"))
    if tag_counts is not None:
        df = df.join(tag_counts, "record_id", "left")
    else:
        df = df.withColumn("n_tags", F.lit(0))
    items = F.when(F.col("_items") == "", F.array().cast("array<string>")).otherwise(
        F.split(F.col("_items"), ", ", -1))
    out = df.select("record_id", "ts_ms", "context", "record", "n_tags",
                    F.posexplode(items).alias("position", "_item"))
    kind = F.when(F.col("position") < F.coalesce(F.col("n_tags"), F.lit(0)), F.lit("tag")).otherwise(
        F.lit("metric"))
    return out.select(
        "record_id", F.col("position").cast("int").alias("position"), kind.alias("kind"),
        F.substring_index("_item", "=", 1).alias("name"),
        F.expr("substring(_item, length(substring_index(_item, '=', 1)) + 2)").alias("text_value"),
        "ts_ms", "context", "record"
    ).withColumn("value", F.when(F.col("kind") == "metric", F.col("text_value").try_cast("double")))
