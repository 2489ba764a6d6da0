"""Readers for raw telemetry files: entity put batches, metric envelopes, text lines, log trees.

Each reader turns files into the row shape the operators expect, with a
declared schema (JSON is parsed as ``VARIANT`` and cast field by field, so
nothing is inferred).  File modification times come from the file source's
``_metadata`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators.keyed import with_global_position
from gridlens.session import ensure_checkpoint_dir
from gridlens.sources.tables import SCHEMAS


def _mtime_ms() -> Column:
    return F.unix_millis(F.col("_metadata.file_modification_time"))


def read_entity_batches(spark: SparkSession, path: str, put_user: str | None = None) -> DataFrame:
    """Entity put batches, one JSON document per line, as rows of the put log.

    A batch is ``{"entities": [{"entitytype", "entity", "starttime",
    "events": [{"timestamp", "eventtype", "eventinfo": {...}}],
    "relatedentities": {type: [ids]}, "primaryfilters": {name: [values]},
    "otherinfo": {name: value}}]}``.  Values become JSON text.  ``seq``
    numbers the puts from 0 by file time, path, line and place in the batch;
    ``insert_ms`` is the file's modification time.
    """
    lines = (spark.read.text(path)
             .select(F.col("value").alias("_line"), _mtime_ms().alias("insert_ms"),
                     F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_block")))
    doc = F.try_parse_json(F.col("_line"))
    ensure_checkpoint_dir(spark)
    ents = (lines.select("insert_ms", "_file", "_block", F.monotonically_increasing_id().alias("_line_no"),
                         F.posexplode(F.try_variant_get(doc, "$.entities", "array<variant>")).alias("_i", "_e")))
    ents = with_global_position(ents, [F.col(c) for c in ("insert_ms", "_file", "_block", "_line_no", "_i")], "seq")

    def get(path_, typ="string"):
        return F.try_variant_get(F.col("_e"), path_, typ)

    def json_pairs(m: Column) -> Column:
        return F.transform(F.map_entries(m), lambda kv: F.struct(kv["key"].alias("name"),
                                                                  F.to_json(kv["value"]).alias("value_json")))

    events = F.transform(
        F.coalesce(get("$.events", "array<variant>"), F.array().cast("array<variant>")),
        lambda ev: F.struct(
            F.try_variant_get(ev, "$.timestamp", "bigint").alias("ts_ms"),
            F.try_variant_get(ev, "$.eventtype", "string").alias("event_type"),
            json_pairs(F.coalesce(F.try_variant_get(ev, "$.eventinfo", "map<string,variant>"),
                                  F.create_map().cast("map<string,variant>"))).alias("info")))
    related = F.flatten(F.transform(
        F.map_entries(F.coalesce(get("$.relatedentities", "map<string,array<string>>"),
                                 F.create_map().cast("map<string,array<string>>"))),
        lambda kv: F.transform(kv["value"], lambda rid: F.struct(kv["key"].alias("rel_type"),
                                                                 rid.alias("rel_id")))))
    primary = F.flatten(F.transform(
        F.map_entries(F.coalesce(get("$.primaryfilters", "map<string,array<variant>>"),
                                 F.create_map().cast("map<string,array<variant>>"))),
        lambda kv: F.transform(kv["value"], lambda v: F.struct(kv["key"].alias("name"),
                                                               F.to_json(v).alias("value_json")))))
    other = json_pairs(F.coalesce(get("$.otherinfo", "map<string,variant>"),
                                  F.create_map().cast("map<string,variant>")))
    out = ents.select(
        "seq", "insert_ms", get("$.entitytype").alias("entity_type"), get("$.entity").alias("entity_id"),
        get("$.starttime", "bigint").alias("start_ms"), events.alias("events"), related.alias("related"),
        primary.alias("primary_filters"), other.alias("other_info"),
        F.lit(put_user).cast("string").alias("put_user"))
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS["entity_puts"].fields])


def read_envelope_files(spark: SparkSession, path: str) -> DataFrame:
    """Metric envelope files, one JSON envelope per line, as received posts.

    ``received_ms`` is the file's modification time and ``post_id`` follows
    read order; the result feeds ``gridlens.sources.envelopes.ingest``.
    """
    return (spark.read.text(path)
            .select(F.monotonically_increasing_id().alias("post_id"), _mtime_ms().alias("received_ms"),
                    F.col("_metadata.file_path").alias("remote_host"), F.col("value").alias("body")))


def read_lines(spark: SparkSession, path: str, delimiter: str = "\n") -> DataFrame:
    """Text lines of every file matching ``path`` (globs allowed), split on ``delimiter``.

    Compressed files are decoded by the codec their suffix names.
    """
    return (spark.read.option("lineSep", delimiter).text(path)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")))


LOG_TREE_PATH = r"([^/]+)/logs/([^/]+)/([^/]+)/([^/]+)/([^/]+)$"


def read_log_tree(spark: SparkSession, root: str) -> DataFrame:
    """Aggregated container logs under ``root`` (``<owner>/logs/<app>/<host>_<port>/<container>/<type>``).

    Returns the columns of the logs table; files in other places are skipped.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length", F.unix_millis("modificationTime").alias("mtime_ms"), "content"))
    ok = F.col("path").rlike(LOG_TREE_PATH)

    def part(i):
        return F.regexp_extract("path", LOG_TREE_PATH, i)

    return files.filter(ok).select(
        "path", part(1).alias("owner"), part(2).alias("app_id"),
        F.regexp_replace(part(3), r"_([^_]*)$", ":$1").alias("node_id"), part(4).alias("container_id"),
        part(5).alias("log_type"), F.col("length").cast("bigint").alias("length"), "mtime_ms", "content")
