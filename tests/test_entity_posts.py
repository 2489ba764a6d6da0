"""Entities from posts in any order equal one fold in the order of receipt.  All posts are made up."""

import json
import random
import tempfile


from gridlens.operators import entities as E
from gridlens.sources import SCHEMAS
from gridlens.sources.entity_posts import entity_puts
from gridlens.streaming.entity_posts import apply_posts, entity_posts_stream, entity_table


def entry(kind, name, **more):
    return {"entitytype": kind, "entity": name, **more}


def table(spark, posts):
    return spark.createDataFrame([(i, t, "user%d" % i, b if isinstance(b, str) else json.dumps({"entities": b})) for i, t, b in posts],
                                 SCHEMAS["entity_posts"])


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_entries_of_odd_forms(spark):
    posts = [(1, 10, '{"entities": ['), (2, 10, ""), (3, 10, []), (4, 10, '{"entities": 5}'), (5, 10, "[1]"),
             (6, 11, [entry("", "a"), entry("job", 5), 7, entry("job", " é ", starttime="12", events=[{"timestamp": 1.5}, {"timestamp": 3, "eventtype": "e",
                      "eventinfo": {"k": [1]}}, 4], relatedentities={"data": ["x", 3], "bad": "y"}, primaryfilters={"u": ["a", 1]}, otherinfo=[1])])]
    puts, quarantine = entity_puts(table(spark, posts))
    assert rows(quarantine) == [(1, None, "malformed"), (2, None, "malformed"), (4, None, "malformed"), (5, None, "malformed"),
                                (6, 0, "no_id_or_type"), (6, 1, "no_id_or_type"), (6, 2, "no_id_or_type")]
    r, = puts.collect()
    assert (r.post_id, r.place, r.insert_ms, r.entity_type, r.entity_id, r.start_ms, r.put_user) == (6, 3, 11, "job", " é ", None, "user6")
    assert [(e.ts_ms, e.event_type, [tuple(i) for i in e["info"]]) for e in r.events] == [(3, "e", [("k", "[1]")])]
    assert [tuple(x) for x in r.related] == [("data", "x")]
    assert [tuple(x) for x in r.primary_filters] == [("u", '"a"'), ("u", "1")] and r.other_info == []


def test_any_order_gives_the_tables_of_one_fold(spark):
    gen = random.Random(6)
    name = lambda: entry(gen.choice(["run", "stage", "data"]), str(gen.randrange(9)))
    posts = []
    for i in range(60):
        entries = []
        for _ in range(gen.randrange(3)):
            e = name()
            if gen.random() < 0.3:
                e["events"] = [{"timestamp": gen.randrange(50), "eventtype": gen.choice("ab"), "eventinfo": {"i": i}}]
            if gen.random() < 0.5:
                other = name()
                e["relatedentities"] = {other["entitytype"]: [other["entity"]]}
            entries.append({**e, "primaryfilters": {"p": [gen.randrange(3)]}, "otherinfo": {"o": i}})
        posts.append((i, gen.randrange(40), entries))
    puts = entity_puts(table(spark, posts))[0]
    order = {(r.post_id, r.place): n for n, r in enumerate(sorted(puts.select("insert_ms", "post_id", "place").collect()))}
    seq = spark.createDataFrame([(*k, n) for k, n in order.items()], "post_id long, place int, seq long")
    want = E.build_store(spark, puts.join(seq, ["post_id", "place"]).select(*SCHEMAS["entity_puts"].names))
    store = tempfile.mkdtemp(prefix="gridlens-posts-")
    for n, part in enumerate((posts[:25], posts[25:45], posts[25:45], posts[45:])):
        apply_posts(spark, table(spark, part), store, n - (n > 1))
    for found, expected in (("entities", want.entities), ("events", want.events), ("tags", want.tags), ("relations", want.relations)):
        assert rows(entity_table(spark, store, found).select(*expected.columns)) == rows(expected), found
    lost = entity_table(spark, store, "outcomes").filter("error is not null")
    assert sorted(order[r.post_id, r.place] for r in lost.collect()) == sorted(r.seq for r in want.rejects.collect())
    assert want.rejects.count() > 0


def test_a_late_post_reaches_entities_named_before(spark):
    work = tempfile.mkdtemp(prefix="gridlens-posts-")
    for n, part in enumerate(([(1, 50, [entry("data", "x", relatedentities={"data": ["y"]})]), (2, 60, [entry("run", "r", starttime=7)])],
                              [(3, 40, [entry("stage", "s", starttime=5, relatedentities={"data": ["x"]})])])):
        table(spark, part).coalesce(1).write.mode("append").parquet(f"{work}/source")
        entity_posts_stream(spark, f"{work}/source", f"{work}/store", f"{work}/ckpt").awaitTermination()
        found = {r.entity_id: (r.start_ms, r.insert_ms, r.owner) for r in entity_table(spark, f"{work}/store", "entities").collect()}
        assert found == ({"r": (7, 60, "user2")} if n == 0 else
                         {"r": (7, 60, "user2"), "s": (5, 40, "user3"), "x": (5, 40, "user1"), "y": (5, 50, None)})
