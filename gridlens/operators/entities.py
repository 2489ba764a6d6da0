"""Timeline entity store: fold a put log into entities, events, tags and relations.

Store rules, applied as if puts were taken one at a time in ``seq`` order:

* A put is valid if its entity already exists, or it carries a start time,
  or it carries at least one event.  Otherwise it is rejected
  (``NO_START_TIME``) and stores nothing.
* A new entity's start time is the put's ``start_ms``, else its earliest
  event time; its insert time is the put's ``insert_ms``.  Neither changes
  later.
* Each related entity named by a valid put gets the put's entity as a
  relation (edges are reversed).  A related entity that does not exist yet
  is created then, with the naming entity's start time and the put's insert
  time.

Validity only ever grows as more puts become valid, so the sequential rules
equal a least fixed point that Spark computes in rounds: start from the puts
that are valid on their own, find bare puts whose entity existed before
them, add those, repeat.  The number of rounds is the length of the longest
chain of bare puts, and each round looks only at the puts found in the one
before.  Round results are cached, and every few rounds written as a reliable
checkpoint to bound lineage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions import canonical_json
from gridlens.session import ensure_checkpoint_dir

ENTITY = ["entity_type", "entity_id"]
FIELDS = ("EVENTS", "LASTEVENTONLY", "RELATEDENTITIES", "PRIMARYFILTERS", "OTHERINFO")
EVENT_TYPE = "struct<ts_ms:bigint,event_type:string,info:map<string,string>>"


@dataclass
class EntityStore:
    """The folded store: every component is a DataFrame."""

    entities: DataFrame      # entity_type, entity_id, start_ms, insert_ms, owner, source
    events: DataFrame        # entity_type, entity_id, ts_ms, event_type, info
    tags: DataFrame          # entity_type, entity_id, kind, name, value_json
    relations: DataFrame     # entity_type, entity_id, rel_type, rel_id
    rejects: DataFrame       # seq, entity_type, entity_id, error
    owner_updates: DataFrame | None = None  # entity_type, entity_id, owner for earlier placeholders


def _put_meta(puts: DataFrame) -> DataFrame:
    has_events = F.coalesce(F.size(F.col("events")), F.lit(0)) > 0
    first_event = F.array_min(F.transform(F.col("events"), lambda e: e["ts_ms"]))
    return puts.select(
        "seq", *ENTITY, "insert_ms", "start_ms", "put_user",
        (F.col("start_ms").isNotNull() | has_events).alias("self_ok"),
        F.coalesce(F.col("start_ms"), first_event).alias("own_start"))


def _edges(puts: DataFrame) -> DataFrame:
    """(seq, namer entity, named entity) for every related entry of every put."""
    return (puts.select("seq", *ENTITY, "insert_ms", F.explode("related").alias("_r"))
            .select("seq", "insert_ms", F.col("entity_type").alias("namer_type"),
                    F.col("entity_id").alias("namer_id"),
                    F.col("_r.rel_type").alias("entity_type"), F.col("_r.rel_id").alias("entity_id"))
            .filter(F.col("entity_type").isNotNull() & F.col("entity_id").isNotNull()))


class _Cutter:
    """Materialize loop state: cached on most rounds, a reliable checkpoint every ``every``-th.

    Placeholder chains are usually a few rounds deep, so writing every
    intermediate result to the checkpoint folder would cost more than the
    fold itself; caching keeps rounds cheap, and the periodic checkpoint
    bounds lineage (and recomputation after a lost executor) for deep chains.
    """

    def __init__(self, every: int = 4):
        self.every, self.n = every, 0
        self.cached: list[DataFrame] = []

    def __call__(self, df: DataFrame) -> DataFrame:
        self.n += 1
        if self.n % self.every == 0:
            return df.checkpoint(eager=True)
        self.cached.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()
        self.cached.clear()


def resolve_valid_seqs(cut: _Cutter, meta: DataFrame, edges: DataFrame,
                       existing: DataFrame | None = None) -> DataFrame:
    """Seqs of valid puts: the least fixed point of the store rules.

    ``existing`` holds keys of entities stored before every put in ``meta``.
    """
    valid = new = cut(meta.filter("self_ok").select("seq", *ENTITY))
    pending = meta.filter(~F.col("self_ok")).select("seq", *ENTITY)
    if existing is not None:
        new = valid = cut(valid.unionByName(pending.join(existing.select(*ENTITY), ENTITY, "left_semi")))
        pending = pending.join(existing.select(*ENTITY), ENTITY, "left_anti")
    pending = cut(pending)
    while True:
        # An entity exists from the first valid put of its own or that names it; only new puts can bring new ones.
        # The first of these lists holds most of the log, so it must not be sent to every task.
        named = edges.join(new.select("seq").hint("merge"), "seq", "left_semi").select(*ENTITY, "seq")
        exist = new.unionByName(named).groupBy(*ENTITY).agg(F.min("seq").alias("first_seq"))
        new = cut(pending.join(exist, ENTITY, "inner").filter(F.col("first_seq") < F.col("seq")).select("seq", *ENTITY))
        if new.isEmpty():
            return valid
        # A union of checkpointed pieces keeps lineage short without another write.
        valid = valid.unionByName(new)
        pending = cut(pending.join(new.select("seq"), "seq", "left_anti"))


def _resolve_starts(creation: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Give placeholders the start time of the entity whose put created them, along chains.

    Each round a placeholder looks at what its namer looks at, so the steps
    double: a chain of 1,500 takes 11 rounds.  ``known`` holds start times of
    entities stored earlier, which may name new placeholders.
    """
    namer = ["namer_type", "namer_id"]
    rows = creation.select(*ENTITY, "start_ms", "insert_ms", "source", *namer, (F.col("source") != "relation").alias("fixed"))
    if known is not None:
        old = known.select(F.col("entity_type").alias("namer_type"), F.col("entity_id").alias("namer_id"),
                           F.col("start_ms").alias("old"), F.lit(True).alias("stored"))
        rows = rows.join(old, namer, "left").select(
            *ENTITY, F.when(F.col("stored"), F.col("old")).otherwise(F.col("start_ms")).alias("start_ms"), "insert_ms", "source",
            *namer, (F.col("fixed") | F.col("stored").isNotNull()).alias("fixed"))
    rows = rows.checkpoint(eager=True)
    done, waiting = rows.filter("fixed"), rows.filter("not fixed")
    while not waiting.isEmpty():
        ahead = done.unionByName(waiting).select(
            *[F.col(e).alias(n) for e, n in zip(ENTITY, namer)], F.col("start_ms").alias("s"), F.struct(*namer, "fixed").alias("next"))
        moved = (waiting.drop("start_ms", "fixed").join(ahead, namer)
                 .select(*ENTITY, F.col("s").alias("start_ms"), "insert_ms", "source", "next.*").checkpoint(eager=True))
        done, waiting = done.unionByName(moved.filter("fixed")), moved.filter("not fixed")
    return done.select(*ENTITY, "start_ms", "insert_ms", "source")


def _last_entry_map(entries: Column) -> Column:
    """Array of (name, value_json) to a map where the last entry wins a repeated name."""
    kept = F.filter(entries, lambda x, i: x["name"].isNotNull() & ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
        lambda y: y["name"] == x["name"]))
    return F.map_from_entries(F.transform(kept, lambda x: F.struct(x["name"], x["value_json"])))


def merge_events(valid_puts: DataFrame) -> DataFrame:
    """Union of events over valid puts; a later put (or later list entry) wins equal time and type."""
    ev = (valid_puts.select("seq", *ENTITY, F.posexplode("events").alias("_pos", "_e"))
          .select("seq", "_pos", *ENTITY, F.col("_e.ts_ms").alias("ts_ms"),
                  F.col("_e.event_type").alias("event_type"), F.col("_e.info").alias("_info")))
    return (ev.groupBy(*ENTITY, "ts_ms", "event_type")
            .agg(F.max_by("_info", F.struct("seq", "_pos")).alias("_info"))
            .select(*ENTITY, "ts_ms", "event_type",
                    _last_entry_map(F.coalesce(F.col("_info"), F.array())).alias("info")))


def merge_tags(valid_puts: DataFrame) -> DataFrame:
    """Primary filters as value sets (JSON-equal values once), other info last write per name."""
    prim = (valid_puts.select("seq", *ENTITY, F.posexplode("primary_filters").alias("_pos", "_t"))
            .select("seq", "_pos", *ENTITY, F.col("_t.name").alias("name"),
                    F.col("_t.value_json").alias("value_json"))
            .withColumn("_canon", canonical_json(F.col("value_json")))
            .groupBy(*ENTITY, "name", "_canon")
            .agg(F.min_by("value_json", F.struct("seq", "_pos")).alias("value_json"))
            .select(*ENTITY, F.lit("primary").alias("kind"), "name", "value_json"))
    other = (valid_puts.select("seq", *ENTITY, F.posexplode("other_info").alias("_pos", "_t"))
             .select("seq", "_pos", *ENTITY, F.col("_t.name").alias("name"),
                     F.col("_t.value_json").alias("value_json"))
             .groupBy(*ENTITY, "name")
             .agg(F.max_by("value_json", F.struct("seq", "_pos")).alias("value_json"))
             .select(*ENTITY, F.lit("other").alias("kind"), "name", "value_json"))
    return prim.unionByName(other)


def build_store(spark: SparkSession, puts: DataFrame, existing: DataFrame | None = None) -> EntityStore:
    """Fold a put log into the entity store.

    With ``existing`` (the entities table of an earlier fold over puts that
    all precede these), only the changes are returned: new entities, owners
    for earlier placeholders, and the events, tags and edges of these puts.
    """
    ensure_checkpoint_dir(spark)
    cut = _Cutter()
    meta = cut(_put_meta(puts))
    edges = _edges(puts)
    valid_seqs = resolve_valid_seqs(cut, meta, edges, existing).select("seq").checkpoint(eager=True)
    valid_meta = meta.join(valid_seqs, "seq", "left_semi")
    valid_edges = edges.join(valid_seqs, "seq", "left_semi")

    own = (valid_meta.groupBy(*ENTITY)
           .agg(F.min_by(F.struct("seq", "own_start", "insert_ms", "start_ms"), F.col("seq")).alias("_o"),
                F.min_by("put_user", F.col("seq")).alias("owner")))
    named = (valid_edges.groupBy(*ENTITY)
             .agg(F.min_by(F.struct("seq", "insert_ms", "namer_type", "namer_id"), F.col("seq"))
                  .alias("_n")))
    owner_updates = None
    if existing is not None:
        owner_updates = (own.join(existing.filter(F.col("owner").isNull()).select(*ENTITY), ENTITY,
                                  "left_semi").select(*ENTITY, "owner"))
        own = own.join(existing.select(*ENTITY), ENTITY, "left_anti")
        named = named.join(existing.select(*ENTITY), ENTITY, "left_anti")
    both = own.join(named, ENTITY, "full_outer")
    by_own = F.col("_n").isNull() | (F.col("_o").isNotNull() & (F.col("_o.seq") <= F.col("_n.seq")))
    creation = both.select(
        *ENTITY, "owner",
        F.when(by_own, F.col("_o.own_start")).alias("start_ms"),
        F.when(by_own, F.col("_o.insert_ms")).otherwise(F.col("_n.insert_ms")).alias("insert_ms"),
        F.when(~by_own, F.lit("relation"))
        .when(F.col("_o.start_ms").isNotNull(), F.lit("explicit")).otherwise(F.lit("event"))
        .alias("source"),
        F.when(~by_own, F.col("_n.namer_type")).alias("namer_type"),
        F.when(~by_own, F.col("_n.namer_id")).alias("namer_id"))
    creation = cut(creation)
    starts = _resolve_starts(creation, None if existing is None else existing.select(*ENTITY, "start_ms"))
    entities = (starts.join(creation.select(*ENTITY, "owner"), ENTITY, "left")
                .select(*ENTITY, "start_ms", "insert_ms", "owner", "source")).checkpoint(eager=True)
    cut.release()

    valid_puts = puts.join(valid_seqs, "seq", "left_semi")
    relations = valid_edges.select(
        *ENTITY, F.col("namer_type").alias("rel_type"), F.col("namer_id").alias("rel_id")).distinct()
    rejects = (meta.join(valid_seqs, "seq", "left_anti")
               .select("seq", *ENTITY, F.lit("NO_START_TIME").alias("error")))
    return EntityStore(entities=entities, events=merge_events(valid_puts), tags=merge_tags(valid_puts),
                       relations=relations, rejects=rejects, owner_updates=owner_updates)


def write_store(store: EntityStore, store_dir: str, mode: str = "errorifexists") -> None:
    """Write the tables of a store below ``store_dir``."""
    for name, rows in (("entities", store.entities), ("entity_events", store.events), ("entity_tags", store.tags),
                       ("entity_relations", store.relations), ("entity_rejects", store.rejects)):
        rows.write.mode(mode).parquet(f"{store_dir}/{name}")


# ----------------------------------------------------------------- reads

def window_filter(df: DataFrame, col: str, start_ms: int | None, end_ms: int | None) -> DataFrame:
    """Entity-style window: ``start < col <= end``; a missing bound is unbounded."""
    if start_ms is not None:
        df = df.filter(F.col(col) > F.lit(start_ms))
    if end_ms is not None:
        df = df.filter(F.col(col) <= F.lit(end_ms))
    return df


def ranked(df: DataFrame, limit: int) -> DataFrame:
    """Newest first, then id ascending; keep ``limit`` rows and number them from 1.

    The top-k runs before the numbering, so the un-partitioned window only
    ever sees ``limit`` rows.
    """
    top = df.orderBy(F.col("start_ms").desc_nulls_last(), F.col("entity_id").asc()).limit(int(limit))
    w = Window.orderBy(F.col("start_ms").desc_nulls_last(), F.col("entity_id").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def sort_events(events: Column) -> Column:
    """Events newest first, then by event type."""
    def cmp(a, b):
        return (F.when(a["ts_ms"] > b["ts_ms"], -1).when(a["ts_ms"] < b["ts_ms"], 1)
                .when(a["event_type"] < b["event_type"], -1)
                .when(a["event_type"] > b["event_type"], 1).otherwise(0))
    return F.array_sort(events, cmp)


def events_by_entity(events: DataFrame, limit: int | None = None) -> DataFrame:
    """Per entity, its events as a sorted array, optionally only the newest ``limit``.

    The per-entity limit is a ``row_number`` filter, which Spark plans as a
    group limit before the shuffle, so a busy entity never ships more than
    ``limit`` events per input partition.
    """
    if limit is not None:
        w = Window.partitionBy(*ENTITY).orderBy(F.col("ts_ms").desc(), F.col("event_type").asc())
        events = events.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= limit)
    entry = F.struct("ts_ms", "event_type", "info")
    return events.groupBy(*ENTITY).agg(sort_events(F.collect_list(entry)).alias("events"))


def lookup(store: EntityStore, entities: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Entity documents with only the requested parts; unrequested parts are null.

    ``entities`` holds the keys to look up (and ``start_ms``).  Child tables
    are restricted to those keys before they are grouped.
    """
    fields = {f.upper() for f in fields}
    keys = entities.select(*ENTITY)
    out = entities.select(*ENTITY, "start_ms")
    want_events = "EVENTS" in fields
    want_last = "LASTEVENTONLY" in fields and not want_events
    if want_events or want_last:
        ev = events_by_entity(store.events.join(keys, ENTITY, "left_semi"),
                              limit=1 if want_last else None)
        out = out.join(ev, ENTITY, "left").withColumn(
            "events", F.coalesce("events", F.array().cast(f"array<{EVENT_TYPE}>")))
    else:
        out = out.withColumn("events", F.lit(None).cast(f"array<{EVENT_TYPE}>"))
    rel_t = "array<struct<rel_type:string,rel_id:string>>"
    if "RELATEDENTITIES" in fields:
        rel = (store.relations.join(keys, ENTITY, "left_semi").groupBy(*ENTITY)
               .agg(F.array_sort(F.collect_set(F.struct("rel_type", "rel_id"))).alias("related")))
        out = out.join(rel, ENTITY, "left").withColumn(
            "related", F.coalesce("related", F.array().cast(rel_t)))
    else:
        out = out.withColumn("related", F.lit(None).cast(rel_t))
    tags = store.tags.join(keys, ENTITY, "left_semi")
    if "PRIMARYFILTERS" in fields:
        pf = (tags.filter(F.col("kind") == "primary").groupBy(*ENTITY, "name")
              .agg(F.array_sort(F.collect_set("value_json")).alias("_v"))
              .groupBy(*ENTITY).agg(F.map_from_entries(F.collect_list(F.struct("name", "_v")))
                                    .alias("primary_filters")))
        out = out.join(pf, ENTITY, "left").withColumn(
            "primary_filters", F.coalesce("primary_filters",
                                          F.create_map().cast("map<string,array<string>>")))
    else:
        out = out.withColumn("primary_filters", F.lit(None).cast("map<string,array<string>>"))
    if "OTHERINFO" in fields:
        oi = (tags.filter(F.col("kind") == "other").groupBy(*ENTITY)
              .agg(F.map_from_entries(F.collect_list(F.struct("name", "value_json"))).alias("other_info")))
        out = out.join(oi, ENTITY, "left").withColumn(
            "other_info", F.coalesce("other_info", F.create_map().cast("map<string,string>")))
    else:
        out = out.withColumn("other_info", F.lit(None).cast("map<string,string>"))
    return out.select(*ENTITY, "start_ms", "events", "related", "primary_filters", "other_info")


def matching_primary(store: EntityStore, name: str, value_json: str) -> DataFrame:
    """Entity keys whose primary filter ``name`` holds a value JSON-equal to ``value_json``.

    The operand is parsed as JSON; text that is not JSON is taken as a string.
    """
    probe = _operand(value_json)
    return (store.tags.filter((F.col("kind") == "primary") & (F.col("name") == F.lit(name))
                              & (canonical_json(F.col("value_json")) == canonical_json(F.lit(probe))))
            .select(*ENTITY).distinct())


def matching_secondary(store: EntityStore, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Entity keys where every (name, value) pair matches a primary filter or other info.

    A pair whose name the entity lacks is a mismatch.
    """
    value = canonical_json(F.col("value_json"))
    hits = [F.coalesce((F.col("name") == n) & (value == canonical_json(F.lit(_operand(v)))), F.lit(False))
            for n, v in pairs]
    found = store.tags.filter(F.col("name").isin([n for n, _ in pairs])).groupBy(*ENTITY).agg(
        F.array(*[F.bool_or(hit) for hit in hits]).alias("_hits"))
    return found.filter(F.forall("_hits", lambda hit: hit)).select(*ENTITY)


def _operand(value: str) -> str:
    """A filter operand as JSON text: valid JSON as is, anything else as a JSON string."""
    import json
    try:
        json.loads(value)
        return value
    except (ValueError, TypeError):
        return json.dumps(value)


def expire(store: EntityStore, cutoff_ms: int) -> EntityStore:
    """Drop entities started at or before the cutoff, their children and edges at either end."""
    gone = store.entities.filter(F.col("start_ms") <= F.lit(cutoff_ms)).select(*ENTITY)
    keep = store.entities.join(gone, ENTITY, "left_anti")
    rel = store.relations.join(gone, ENTITY, "left_anti")
    gone_rel = gone.select(F.col("entity_type").alias("rel_type"), F.col("entity_id").alias("rel_id"))
    rel = rel.join(gone_rel, ["rel_type", "rel_id"], "left_anti")
    return EntityStore(entities=keep, events=store.events.join(gone, ENTITY, "left_anti"),
                       tags=store.tags.join(gone, ENTITY, "left_anti"), relations=rel,
                       rejects=store.rejects)
