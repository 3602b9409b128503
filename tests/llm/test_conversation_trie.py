"""The prefix trie of conversations against prefixes counted one by one. All turns are made up."""

import random

from orderlake.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string"


def counted(conversations):
    """Every prefix with its figures, by brute force."""
    nodes = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = {}
    for prefix, members in nodes.items():
        under = [p for p in nodes if p[: len(prefix)] == prefix]
        childless = [p for p in under if not any(q[:-1] == p for q in nodes if q)]
        out[min(members), len(prefix)] = (
            min(nodes[prefix[:-1]]) if prefix else None,
            len(members),
            sum(q[:-1] == prefix for q in nodes if q),
            len(childless),
            sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in under if p),
            sorted(c for c in members if len(conversations[c]) == len(prefix)),
        )
    return out


def found(spark, rows, ids=None):
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    listed = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    nodes = trie.shared_prefixes(df, listed).collect()
    got = {
        (r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends) for r in nodes
    }
    assert len(got) == len(nodes)
    return got


def test_random_conversations(spark):
    rng = random.Random(4)
    turns = [("user", "hä?"), ("user", "a" * 7), ("assistant", ""), ("assistant", "yes")]
    conversations = {i * 3: [rng.choice(turns[:2] if rng.random() < 0.8 else turns) for _ in range(rng.randrange(9))] for i in range(150)}
    rows = [(c, n, *t) for c, ts in conversations.items() for n, t in enumerate(ts)]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert found(spark, rows, conversations) == counted(conversations)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_odd_turns(spark):
    long = "word " * 400_000
    rows = [(1, None, None, None), (1, 0, "user", long), (2, 5, "", ""), (2, 6, "user", long), (3, 1, "user", None)]
    expected = {1: [("", ""), ("user", long)], 2: [("", ""), ("user", long)], 3: [("user", "")]}
    assert found(spark, rows) == counted(expected)


def test_no_conversations(spark):
    assert found(spark, []) == {}
    assert found(spark, [], [4]) == {(4, 0): (None, 1, 0, 1, 0, [4])}


def test_search_finds_the_last_node_passed():
    rng = random.Random(2)
    built, names = trie.ZFastTrie(), {}
    named = lambda path: [trie.ROOT] + [names.setdefault(path[: i + 1], str(len(names)).encode()) for i in range(len(path))]
    paths = ["".join(rng.choice("ab") if rng.random() < 0.3 else "a" for _ in range(rng.randrange(40))) for _ in range(300)]
    for i, path in enumerate(paths):
        built.insert(named(path), i)
    ends = {built.name(n) for n in range(len(built.depth))}
    for path in paths:
        assert built.name(built.deepest(named(path))) == named(path)[-1]
        cut = named(path + "c")
        assert built.name(built.deepest(cut)) == [n for n in cut if n in ends][-1]
