"""Prefix trie of conversations, some of which begin with turns of another.

Training on many conversations that share their first turns repeats the same
tokens; the trie shows where they part and what sharing would save.

A conversation may take its first turns (its head) from another one.  It is never
written out.  A sequence of turns t1..td has the fingerprint sum(h(ti) * B^i)
modulo a prime, in several lanes with bases of their own.  Fingerprints compose: a
sequence b put after a has f(a) + B^len(a) * f(b).  So three numbers per
conversation turn the running sums over its stored turns into the fingerprints of
the conversation it stands for.  Equal fingerprints make a node.  A node keeps a
reference to one stored turn, and the stored texts behind all its references are
compared, as are the nodes above them; should two differ, all is done again with
other bases.

Counts over subtrees take doubling steps: each node knows its ancestor 1, 2, 4, ...
levels up and hands its sum to it.  So long conversations need few rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.texts import stored, table

PRIME = (1 << 31) - 1
LANES = 3
#: Bits of a stored turn's number that count within one task.
ROW_BITS = 33
#: Conversation numbers that are joined to one text before a digest reads them.
ID_BITS = 12


def _lanes(name: str) -> list[str]:
    return [f"{name}{i}" for i in range(LANES)]


def powers(exponent: Column, attempt: int) -> Column:
    """Struct of each lane's base to the power of ``exponent``, which may be negative, modulo PRIME."""
    bases = np.random.default_rng(attempt).integers(1 << 20, PRIME, LANES).tolist()

    def run(exponent: pa.Array) -> pa.Array:
        n = exponent.to_numpy(zero_copy_only=False)
        out = []
        for base in bases:
            square = np.where(n < 0, pow(base, -1, PRIME), base)
            left, value = np.abs(n), np.ones(len(n), np.int64)
            while left.any():
                value = np.where(left & 1, value * square % PRIME, value)
                square, left = square * square % PRIME, left >> 1
            out.append(pa.array(value))
        return pa.StructArray.from_arrays(out, _lanes("p"))
    run.__annotations__ = {"exponent": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, ", ".join(f"{p} long" for p in _lanes("p")))(exponent)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Stored (conv_id, ref, role, text, size) of rows (conv_id, turn, role, text).

    ``ref`` numbers the turns in order: by turn, null first, then by role and
    text, of which the first letters decide, then a hash.  Rows are dealt by
    ranges, so one long conversation takes many tasks.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    role = F.coalesce(F.col("role"), F.lit(""))
    rows = (turns.filter("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
            .withColumn("row", F.monotonically_increasing_id()))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.left("role", F.lit(32)), F.left("text", F.lit(64)),
             F.xxhash64("role", "text"), F.col("row")]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                  .select("conv_id", F.monotonically_increasing_id().alias("ref"), "role", "text",
                          F.octet_length("text").cast("long").alias("size")), "turns")


def running_sums(turns: DataFrame, attempt: int) -> DataFrame:
    """Stored (conv_id, ref, place, f.., t.., bytes, size): fingerprints and bytes up to each turn.

    ``t`` is the turn's own part of the fingerprint.  Sums run within the rows
    one task has sorted; what earlier tasks hold of a conversation is added
    from a table with one row for each such piece.
    """
    piece = Window.partitionBy("conv_id", "task")
    rows = (turns.withColumn("task", F.shiftright("ref", ROW_BITS))
            .withColumn("at", F.col("ref") - F.min("ref").over(piece) + 1))
    content = [F.pmod(F.xxhash64("role", "text", F.lit(i + LANES * attempt)), F.lit(PRIME - 1)) + 1 for i in range(LANES)]
    rows = (rows.select("conv_id", "ref", "task", "at", "size", *[c.alias(h) for c, h in zip(content, _lanes("h"))])
            .withColumn("p", powers(F.col("at"), attempt))
            .select("conv_id", "ref", "task", "at", "size",
                    *[(F.col(h) * F.col(f"p.{p}") % PRIME).alias(t) for h, p, t in zip(_lanes("h"), _lanes("p"), _lanes("t"))]))
    so_far = piece.orderBy("ref").rowsBetween(Window.unboundedPreceding, 0)
    rows = stored(rows.select("*", F.sum("size").over(so_far).alias("bytes"),
                              *[(F.sum(t).over(so_far) % PRIME).alias(f) for t, f in zip(_lanes("t"), _lanes("f"))]), "sums")
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (rows.groupBy("conv_id", "task").agg(F.max("at").alias("n"), F.sum("size").alias("b"),
                                                  *[(F.sum(t) % PRIME).alias(t) for t in _lanes("t")])
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).withColumn("p", powers(F.col("before"), attempt))
              .select("conv_id", "task", "before", "p", F.coalesce(F.sum("b").over(earlier), F.lit(0)).alias("b"),
                      *[F.coalesce(F.sum(F.col(t) * F.col(f"p.{p}") % PRIME).over(earlier) % PRIME, F.lit(0)).alias(f"c{i}")
                        for i, (t, p) in enumerate(zip(_lanes("t"), _lanes("p")))]))
    lanes = [*zip(_lanes("f"), _lanes("t"), _lanes("p"), _lanes("c"))]
    return stored(rows.join(pieces, ["conv_id", "task"]).select(
        "conv_id", "ref", (F.col("before") + F.col("at")).alias("place"), (F.col("b") + F.col("bytes")).alias("bytes"), "size",
        *[((F.col(c) + F.col(f"p.{p}") * F.col(f)) % PRIME).alias(f) for f, _, p, c in lanes],
        *[(F.col(f"p.{p}") * F.col(t) % PRIME).alias(t) for _, t, p, _ in lanes]), "fingerprints")


def composed(sums: DataFrame, heads: DataFrame, attempt: int) -> DataFrame:
    """Stored rows (conv_id, base, take, drop, shift, a.., r.., more, depth, bytes, f..), one for each conversation.

    The rebuilt conversation is ``take`` turns of ``base``, then its own turns
    after the first ``drop``.  Its turn at the own place i has the depth
    i + shift and the fingerprint a + r * f(i), and ``more`` bytes up to it.
    ``depth``, ``bytes`` and ``f`` are those of the whole rebuilt conversation.
    """
    ends = stored(sums.groupBy("conv_id").agg(F.max("place").alias("length")), "lengths")
    known = (ends.join(heads, "conv_id", "left").fillna(0, ["head"])
             .join(ends.select(F.col("conv_id").alias("base"), F.col("length").alias("l")), "base", "left")
             .select("conv_id", "base", F.greatest("head", F.lit(0)).cast("long").alias("drop"), "length",
                     F.greatest(F.least("head", F.coalesce("l", F.lit(0))), F.lit(0)).cast("long").alias("take")))
    points = sums.select(F.col("conv_id").alias("of"), F.col("place").alias("at"), F.col("bytes").alias("b"), *_lanes("f"))
    wanted = known
    for name, of, at in (("head", "base", "take"), ("own", "conv_id", "drop"), ("end", "conv_id", "length")):
        point = points.select("of", "at", F.struct("b", *_lanes("f")).alias(name))
        wanted = wanted.join(point, (F.col(of) == F.col("of")) & (F.col(at) == F.col("at")), "left").drop("of", "at")
    shift = F.col("take") - F.col("drop")
    get = lambda name: F.coalesce(F.col(name), F.lit(0))
    parts = stored(wanted.withColumn("shift", shift).withColumn("r", powers(F.col("shift"), attempt)), "parts")
    add = [F.pmod(get(f"head.{f}") - F.col(f"r.{p}") * get(f"own.{f}") % PRIME, F.lit(PRIME)) for f, p in zip(_lanes("f"), _lanes("p"))]
    more, goes_on = get("head.b") - get("own.b"), F.col("length") > F.col("drop")
    return parts.select(
        "conv_id", "base", "take", "drop", "shift", more.alias("more"),
        *[a.alias(n) for a, n in zip(add, _lanes("a"))], *[F.col(f"r.{p}").alias(r) for p, r in zip(_lanes("p"), _lanes("r"))],
        F.when(goes_on, F.col("length") + F.col("shift")).otherwise(F.col("take")).alias("depth"),
        F.when(goes_on, more + F.col("end.b")).otherwise(get("head.b")).alias("bytes"),
        *[F.when(goes_on, (a + F.col(f"r.{p}") * F.col(f"end.{f}")) % PRIME).otherwise(get(f"head.{f}")).alias(f)
          for a, p, f in zip(add, _lanes("p"), _lanes("f"))])


def trie_places(sums: DataFrame, convs: DataFrame) -> DataFrame:
    """Stored (ref, depth, f.., u.., bytes, size): where each stored turn stands in the trie; u is the node above."""
    reach = convs.groupBy("base").agg(F.max("take").alias("reach")).withColumnRenamed("base", "conv_id")
    rows = (sums.join(convs.drop("bytes", "depth", "base", *_lanes("f")), "conv_id").join(reach, "conv_id", "left"))
    lanes = [*zip(_lanes("f"), _lanes("t"), _lanes("a"), _lanes("r"), _lanes("u"))]
    own = F.struct((F.col("place") + F.col("shift")).alias("depth"), (F.col("bytes") + F.col("more")).alias("bytes"),
                   *[((F.col(a) + F.col(r) * F.col(f)) % PRIME).alias(f) for f, _, a, r, _ in lanes],
                   *[F.pmod(F.col(a) + F.col(r) * (F.col(f) - F.col(t)) % PRIME, F.lit(PRIME)).alias(u) for f, t, a, r, u in lanes])
    head = F.struct(F.col("place").alias("depth"), F.col("bytes").alias("bytes"), *_lanes("f"),
                    *[F.pmod(F.col(f) - F.col(t), F.lit(PRIME)).alias(u) for f, t, _, _, u in lanes])
    # A turn stands in its own conversation, in the heads of others, in both or nowhere.
    stands = F.filter(F.array(F.when(F.col("place") > F.col("drop"), own), F.when(F.col("place") <= F.col("reach"), head)),
                      lambda x: x.isNotNull())
    return stored(rows.select("ref", "size", F.explode(F.array_distinct(stands)).alias("p")).select("ref", "size", "p.*"), "places")


def differing(places: DataFrame, turns: DataFrame) -> bool:
    """Whether any node mixes turns of different texts, depths or nodes above."""
    lanes, same = _lanes("f"), ["depth", "bytes", *_lanes("u")]
    mixed = reduce(Column.__or__, [F.min(c) != F.max(c) for c in same])
    shared = stored(places.groupBy(*lanes).agg(mixed.alias("mixed"), (F.min("ref") != F.max("ref")).alias("several"))
                    .filter("mixed or several"), "shared-nodes")
    if not shared.filter("mixed").isEmpty():
        return True
    texts = places.join(shared, lanes).select("ref", *lanes).join(turns, "ref").groupBy(*lanes, "role", "text").count()
    return not texts.groupBy(*lanes).count().filter("count > 1").isEmpty()


def subtree_sums(nodes: DataFrame, values: dict[str, str]) -> DataFrame:
    """(node, *values) of rows (node, up, *values), each value taken over the node's subtree by its function.

    ``up`` is the node above, null at the top.
    """
    merged = [F.expr(f"{how}({v})").alias(v) for v, how in values.items()]
    sums, ups = nodes.select("node", *values), nodes.filter("up is not null").select("node", "up")
    while not ups.isEmpty():
        handed = ups.join(sums, "node").select(F.col("up").alias("node"), *values)
        sums = stored(sums.union(handed).groupBy("node").agg(*merged), "subtree-sums")
        ups = stored(ups.join(ups.select(F.col("node").alias("up"), F.col("up").alias("next")), "up")
                     .select("node", F.col("next").alias("up")), "ancestors")
    return sums


def id_digests(members: DataFrame) -> DataFrame:
    """(node, ends_sha256): digest of the numbers (conv_id) of each node, ascending, with commas between.

    Numbers are joined in groups of neighbours; a digest then reads one text after the other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for of, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if of == node:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = of, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in done], pa.int64()),
                                              "ends_sha256": pa.array([d for _, d in done], pa.string())})
        if digest:
            yield pa.RecordBatch.from_pydict({"node": pa.array([node]), "ends_sha256": pa.array([digest.hexdigest()])})

    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    texts = members.groupBy("node", F.shiftright("conv_id", ID_BITS).alias("part")).agg(ids.alias("ids"))
    return (texts.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
            .mapInArrow(run, "node long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, heads: DataFrame) -> DataFrame:
    """Nodes of the trie of all conversations of rows (conv_id, turn, role, text).

    ``heads`` (conv_id, base, head) says for each conversation that its first
    ``head`` turns are those of ``base``, or as many as that has.  Null roles
    and texts count as empty; rows without a conv_id are left out; repeated
    rows are turns like any others.  No rows give no nodes.

    Columns: ref (number of a stored turn that the node ends in; null at the
    root), conv_id (lowest member), depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens (bytes that members after the first need not
    repeat, over the subtree) and ends_sha256 (of the members that end here).
    """
    rows = ordered_turns(turns)
    attempt = 0
    while True:
        sums = running_sums(rows, attempt)
        convs = composed(sums, heads, attempt)
        places = trie_places(sums, convs)
        if not differing(places, rows):
            break
        attempt += 1
    lanes, above = _lanes("f"), _lanes("u")
    root = (convs.groupBy().agg(F.count("*").alias("n")).filter("n > 0")
            .select(F.lit(None).cast("long").alias("ref"), *[F.lit(0).cast("long").alias(c) for c in ("depth", "size", "bytes", *lanes)],
                    *[F.lit(None).cast("long").alias(u) for u in above]))
    nodes = stored(places.groupBy(*lanes).agg(*[F.min(c).alias(c) for c in ("ref", "depth", "size", "bytes", *above)])
                   .unionByName(root).withColumn("node", F.monotonically_increasing_id()), "nodes")
    names = nodes.select("node", *lanes)
    ends = stored(convs.select("conv_id", F.col("bytes").alias("path"), *lanes).join(names, lanes), "ends")
    up = names.select(F.col("node").alias("up"), *[F.col(f).alias(u) for f, u in zip(lanes, above)])
    tree = stored(nodes.join(up, above, "left").select("node", "up", "ref", "depth", "size", (F.col("bytes") - F.col("size")).alias("above")),
                  "tree")
    children = tree.groupBy(F.col("up").alias("node")).agg(F.count("*").alias("n_children"))
    ended = ends.groupBy("node").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("path").alias("path"))
    own = stored(tree.join(children, "node", "left").join(ended, "node", "left")
                 .fillna(0, ["n_children", "n_convs", "path"]).withColumn("n_leaves", (F.col("n_children") == 0).cast("long")), "own-counts")
    sums = subtree_sums(own.select("node", "up", "conv_id", "n_convs", "n_leaves", "path", "size"),
                        {"conv_id": "min", "n_convs": "sum", "n_leaves": "sum", "path": "sum", "size": "sum"})
    # Members spell out their paths, less what lies above the node; the trie holds each of its nodes once.
    saved = F.col("path") - F.col("n_convs") * F.col("above") - F.col("size")
    counted = stored(sums.withColumnRenamed("size", "sizes").join(own.select("node", "up", "ref", "depth", "n_children", "above"), "node")
                     .withColumnRenamed("sizes", "size").withColumn("saved_tokens", saved), "counted")
    parents = counted.select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    return (counted.join(parents, "up", "left").join(id_digests(ends.select("node", "conv_id")), "node", "left")
            .select("ref", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trie of all stored conversations, each rebuilt on the first turns of the one that opens its group of five.

    A conversation takes up to eight turns from there, by the CRC-32 of its number.
    """
    turns = table(spark, tables_dir, "conversations")
    number = F.col("conv_id")
    heads = turns.filter("conv_id is not null").select("conv_id").distinct().select(
        "conv_id", (number - F.pmod(number, F.lit(5))).alias("base"), (F.crc32(number.cast("string").cast("binary")) % 9).alias("head"))
    return prefix_trie(turns, heads)
