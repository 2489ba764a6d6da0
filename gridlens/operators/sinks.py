"""Delivery of metrics records to several sinks, each with its own period and filters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators.metrics import name_filter, tag_filter, tag_rule, whole_match


@dataclass(frozen=True)
class Filter:
    """Patterns to take and to leave out; without any, everything passes."""

    include: Sequence[str] = ()
    exclude: Sequence[str] = ()


@dataclass(frozen=True)
class Sink:
    """Where records go: every ``period_s`` seconds, from one context or all, as far as they pass the filters.

    ``syntax`` (glob or regex) holds for all patterns.  Those of tags are
    ``name:pattern``.
    """

    name: str
    period_s: int
    context: str | None = None
    syntax: str = "regex"
    records: Filter = Filter()
    tags: Filter = Filter()
    metrics: Filter = Filter()


def check_sinks(spark: SparkSession, sinks: Sequence[Sink]) -> None:
    """Raise ``ValueError`` for a sink that could not work: repeated names, periods, tag rules and patterns."""
    if len({s.name for s in sinks}) < len(sinks):
        raise ValueError("two sinks have the same name")
    for sink in sinks:
        if sink.period_s < 1:
            raise ValueError(f"sink {sink.name}: the period must be at least a second")
        tags = [tag_rule(r)[1] for r in (*sink.tags.include, *sink.tags.exclude)]
        for pattern in (*tags, *sink.records.include, *sink.records.exclude, *sink.metrics.include, *sink.metrics.exclude):
            try:
                spark.sparkContext._jvm.java.util.regex.Pattern.compile(whole_match(pattern, sink.syntax))
            except Exception as error:
                raise ValueError(f"sink {sink.name}: bad pattern {pattern!r}") from error


def route(records: DataFrame, sinks: Sequence[Sink]) -> DataFrame:
    """(sink, record_id, ts_ms, metrics) for every sink and record it gets, in one pass over the records.

    ``metrics`` lists those that pass, in stored order; it may be empty.
    """
    check_sinks(records.sparkSession, sinks)

    def delivery(sink: Sink):
        passes = ((F.col("ts_ms") % (sink.period_s * 1000) == 0)
                  & name_filter("record", sink.records.include, sink.records.exclude, sink.syntax)
                  & tag_filter("tags", sink.tags.include, sink.tags.exclude, sink.syntax))
        if sink.context is not None:
            passes = passes & (F.col("context") == sink.context)
        kept = F.filter("metrics", lambda m: name_filter(m["name"], sink.metrics.include, sink.metrics.exclude, sink.syntax))
        return F.when(passes, F.struct(F.lit(sink.name).alias("sink"), F.transform(kept, lambda m: F.struct(
            m["name"].alias("name"), m["value"].alias("value"))).alias("metrics")))

    given = F.filter(F.array(*map(delivery, sinks)), lambda d: d.isNotNull())
    return (records.select("record_id", "ts_ms", F.explode(given).alias("d"))
            .select("d.sink", "record_id", "ts_ms", "d.metrics"))
