"""Continuous entity ingest from posts that may be logged in any order.

An entity depends on all puts received before it, also on those that are logged
later.  So the puts are kept, and each micro-batch folds anew the entities that
its puts are linked to, over any number of steps; all others stay as they are.
The tables then hold what one fold over all puts, in the order of their receipt,
would give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlens.operators import entities as E
from gridlens.operators.keyed import with_global_position
from gridlens.session import ensure_checkpoint_dir
from gridlens.sources import SCHEMAS
from gridlens.sources.entity_posts import entity_puts
from gridlens.sources.versions import PartitionedTable
from gridlens.streaming.jobs import file_stream

#: Parts that the tables are kept in; a micro-batch reads and writes only those of its entities.
BUCKETS = 16
ORDER = ["insert_ms", "post_id", "place"]


def _bucket(kind: str = "entity_type", name: str = "entity_id") -> Column:
    return F.pmod(F.xxhash64(kind, name), F.lit(BUCKETS)).cast("int").alias("bucket")


def _keep(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add a micro-batch's rows; when it runs again they replace themselves."""
    (rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket", "batch").parquet(path))


def _of(spark: SparkSession, path: str, entities: DataFrame) -> DataFrame:
    """Kept rows of some entities, read from their buckets alone."""
    buckets = [r[0] for r in entities.select(_bucket()).distinct().collect()]
    return spark.read.parquet(path).filter(F.col("bucket").isin(buckets)).join(entities, E.ENTITY, "left_semi")


def linked_entities(spark: SparkSession, links_path: str, entities: DataFrame) -> DataFrame:
    """The entities and all that are linked to them directly or through others."""
    found = new = entities.distinct().checkpoint(eager=True)
    while not new.isEmpty():
        beside = _of(spark, links_path, new).select(F.col("other_type").alias("entity_type"), F.col("other_id").alias("entity_id"))
        new = beside.distinct().join(found, E.ENTITY, "left_anti").checkpoint(eager=True)
        found = found.unionByName(new)
    return found


def apply_posts(spark: SparkSession, posts: DataFrame, store_dir: str, batch_id: int) -> None:
    """Fold one micro-batch of posts into the tables below ``store_dir``.

    ``entities``, ``events``, ``tags`` and ``relations`` hold the store,
    ``outcomes`` the error of each put (null if it counts), and ``quarantine``
    the bodies and entries that are no puts.
    """
    puts, quarantine = entity_puts(posts)
    _keep(quarantine.withColumn("bucket", F.lit(0)), f"{store_dir}/quarantine", batch_id)
    puts = puts.checkpoint(eager=True)
    if puts.isEmpty():
        return
    _keep(puts.withColumn("bucket", _bucket()), f"{store_dir}/puts", batch_id)
    named = puts.select(*E.ENTITY, F.explode("related").alias("r")).select(
        *E.ENTITY, F.col("r.rel_type").alias("other_type"), F.col("r.rel_id").alias("other_id"))
    back = named.select(F.col("other_type").alias("entity_type"), F.col("other_id").alias("entity_id"),
                        F.col("entity_type").alias("other_type"), F.col("entity_id").alias("other_id"))
    own = puts.select(*E.ENTITY, F.col("entity_type").alias("other_type"), F.col("entity_id").alias("other_id"))
    _keep(own.unionByName(named).unionByName(back).distinct().withColumn("bucket", _bucket()), f"{store_dir}/links", batch_id)
    touched = linked_entities(spark, f"{store_dir}/links", puts.select(*E.ENTITY))
    log = with_global_position(_of(spark, f"{store_dir}/puts", touched).drop("bucket", "batch"), [F.col(c) for c in ORDER], "seq")
    store = E.build_store(spark, log.select(*SCHEMAS["entity_puts"].names))
    outcomes = log.select("seq", "post_id", "place", *E.ENTITY).join(store.rejects.select("seq", "error"), "seq", "left").drop("seq")
    for name, rows in (("entities", store.entities), ("events", store.events), ("tags", store.tags), ("relations", store.relations),
                       ("outcomes", outcomes)):
        PartitionedTable(spark, f"{store_dir}/{name}", "bucket").upsert(rows.withColumn("bucket", _bucket()), E.ENTITY)


def entity_posts_stream(spark: SparkSession, source_dir: str, store_dir: str, checkpoint: str) -> StreamingQuery:
    """Keep the entity tables below ``store_dir`` current from a stream of posts in any order.

    A restart goes on from the checkpoint; a micro-batch that was cut short is
    applied again, which changes nothing that it had done.
    """
    ensure_checkpoint_dir(spark)
    return (file_stream(spark, source_dir, "entity_posts").writeStream
            .foreachBatch(lambda batch, batch_id: apply_posts(spark, batch, store_dir, batch_id))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).queryName("entity_posts").start())


def entity_table(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """One of the tables that the stream keeps."""
    rows = PartitionedTable(spark, f"{store_dir}/{name}", "bucket").read()
    if rows is None:
        raise FileNotFoundError(f"no entity tables below {store_dir}")
    return rows.drop("bucket")
