"""Timeline entity envelopes received over HTTP, as rows of a put log.

A body is ``{"entities": [{"entity", "entitytype", "starttime", "events":
[{"timestamp", "eventtype", "eventinfo": {}}], "relatedentities": {type: [ids]},
"primaryfilters": {name: [values]}, "otherinfo": {name: value}}]}``.  Only the
first two fields are needed; others of an unexpected form count as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _whole(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def _field(v: Column, name: str, kind: str = "variant") -> Column:
    return F.try_variant_get(v, f"$.{name}", kind)


def _list(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "array<variant>"), F.array().cast("array<variant>"))


def _entries(v: Column, name: str) -> Column:
    return F.map_entries(F.coalesce(_field(v, name, "map<string,variant>"), F.create_map().cast("map<string,variant>")))


def _tags(entries: Column) -> Column:
    return F.transform(entries, lambda x: F.struct(x["key"].alias("name"), F.to_json(x["value"]).alias("value_json")))


def entity_puts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(puts, quarantine)`` of rows (post_id, received_ms, remote_user, body).

    Puts are rows of the put log with ``post_id`` and ``place`` in the body in
    place of ``seq``.  The quarantine names bad bodies (``place`` null) and
    entries without an id or type, with the reason.
    """
    body = F.try_parse_json("body")
    listed = F.when(F.schema_of_variant(body).startswith("OBJECT"), F.try_variant_get(body, "$.entities", "array<variant>"))
    rows = posts.select("post_id", "received_ms", "remote_user", listed.alias("entries"))
    bodies = rows.filter("entries is null").select("post_id", F.lit(None).cast("int").alias("place"), F.lit("malformed").alias("reason"))
    e = F.col("e")
    entries = (rows.select("post_id", "received_ms", "remote_user", F.posexplode("entries").alias("place", "e"))
               .withColumn("entity_type", _text(_field(e, "entitytype"))).withColumn("entity_id", _text(_field(e, "entity"))))
    named = F.coalesce((F.col("entity_type") != "") & (F.col("entity_id") != ""), F.lit(False))
    nameless = entries.filter(~named).select("post_id", "place", F.lit("no_id_or_type").alias("reason"))
    events = F.filter(F.transform(_list(_field(e, "events")), lambda x: F.struct(
        _whole(_field(x, "timestamp")).alias("ts_ms"), _text(_field(x, "eventtype")).alias("event_type"),
        _tags(_entries(x, "eventinfo")).alias("info"))), lambda x: x["ts_ms"].isNotNull())
    related = F.flatten(F.transform(_entries(e, "relatedentities"), lambda x: F.filter(
        F.transform(_list(x["value"]), lambda i: F.struct(x["key"].alias("rel_type"), _text(i).alias("rel_id"))),
        lambda r: r["rel_id"].isNotNull())))
    primary = F.flatten(F.transform(_entries(e, "primaryfilters"), lambda x: F.transform(
        _list(x["value"]), lambda i: F.struct(x["key"].alias("name"), F.to_json(i).alias("value_json")))))
    puts = entries.filter(named).select(
        "post_id", "place", F.col("received_ms").alias("insert_ms"), "entity_type", "entity_id",
        _whole(_field(e, "starttime")).alias("start_ms"), events.alias("events"), related.alias("related"),
        primary.alias("primary_filters"), _tags(_entries(e, "otherinfo")).alias("other_info"), F.col("remote_user").alias("put_user"))
    return puts, bodies.unionByName(nameless)
