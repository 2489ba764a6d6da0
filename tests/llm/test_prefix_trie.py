"""The conversation trie against one built turn by turn."""

import hashlib
import random

import pytest

from gridlens.llm import prefix_trie

#: Made-up chat turns.
TURNS = ["Hello", "How are you?", "", None, "été 😀", "Fine, thanks", "x" * 5000]


def rebuilt(rows, heads):
    own = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [t[2:] for t in sorted(turns)] for conv, turns in own.items()}
    return {c: own.get(heads.get(c, (None, 0))[0], [])[:heads.get(c, (None, 0))[1]] + own[c][heads.get(c, (None, 0))[1]:] for c in own}


def expected(rows, heads):
    whole = rebuilt(rows, heads)
    members = {}
    for conv in sorted(whole):
        for depth in range(len(whole[conv]) + 1):
            members.setdefault(tuple(whole[conv][:depth]), []).append(conv)
    found = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = ",".join(str(c) for c in convs if len(whole[c]) == len(path))
        found.append((convs[0], len(path), members[path[:-1]][0] if path else None, len(convs),
                      sum(len(p) == len(path) + 1 for p in below),
                      sum(not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below) for p in below),
                      sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=repr)


def nodes(spark, rows, heads):
    table = spark.createDataFrame([(*r, "kept", 1.0) for r in rows], "conv_id long, turn long, role string, text string, ref string, size double")
    begins = spark.createDataFrame([(c, b, h) for c, (b, h) in heads.items()], "conv_id long, base long, head long")
    return sorted((tuple(r)[1:] for r in prefix_trie.prefix_trie(table, begins).collect()), key=repr)


@pytest.mark.parametrize("seed", range(3))
def test_matches_a_trie_built_turn_by_turn(spark, seed):
    gen = random.Random(seed)
    rows = [(conv, gen.choice([None, *range(turn + 1)]), gen.choice([None, "user", "assistant"]), gen.choice(TURNS[:3 + seed]))
            for conv in range(-2, 25) for turn in range(gen.randrange(1, 7))]
    rows += rows[:5] + [(None, 1, "user", "nobody's")]
    heads = {conv: (gen.choice([None, 99, *range(-2, 25)]), gen.randrange(7)) for conv in range(-2, 23)}
    assert nodes(spark, rows, heads) == expected(rows, heads)


def test_long_and_equal_conversations(spark):
    rows = [(conv, turn, "user", TURNS[turn % 3]) for conv in (1, 2, 6, 7000, 8000) for turn in range(150 if conv < 7 else 3)]
    heads = {2: (1, 140), 6: (1, 500)}
    assert nodes(spark, rows, heads) == expected(rows, heads)


def test_a_conversation_left_without_turns_ends_at_the_root(spark):
    assert [n[:7] for n in nodes(spark, [(3, 0, "user", "Hello")], {3: (1, 4)})] == [(3, 0, None, 1, 0, 1, 0)]
    assert nodes(spark, [], {}) == []


def test_a_clash_of_fingerprints_is_found(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (2, 1, "user", "b")], "conv_id long, ref long, role string, text string")
    place = "ref long, depth long, bytes long, " + ", ".join(f"{x}{i} long" for x in "fu" for i in range(prefix_trie.LANES))
    same = [(ref, 1, 1, *[5] * prefix_trie.LANES, *[0] * prefix_trie.LANES) for ref in (0, 1)]
    assert prefix_trie.differing(spark.createDataFrame(same, place), turns)
    assert not prefix_trie.differing(spark.createDataFrame(same[:1] * 2, place), turns)
