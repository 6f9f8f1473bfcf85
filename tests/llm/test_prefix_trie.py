"""The conversation trie against a dictionary of all prefixes."""

import random
from collections import defaultdict

from barforge.llm.prefix_trie import KEY, prefix_trie


def expected_nodes(conversations):
    """Per prefix, what the trie says about it; ``conversations`` maps ids to turn lists."""
    members, prefixes = defaultdict(list), set()
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    want = {}
    for node in members:
        below = [n for n in members if n[:len(node)] == node]
        leaf = {n: not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below) for n in below}
        want[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                      sum(len(m) == len(node) + 1 for m in below), sum(leaf.values()),
                      sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                      tuple(sorted(c for c in members[node] if len(conversations[c]) == len(node))))
    return sorted(want.values(), key=str)


def found_nodes(trie):
    nodes, ends = trie
    at = defaultdict(list)
    for e in ends.collect():
        at[tuple(e[k] for k in KEY)].append(e["conv_id"])
    return sorted(((n["conv_id"], n["depth"], n["parent_conv_id"], n["n_convs"], n["n_children"], n["n_leaves"],
                    n["saved_tokens"], tuple(sorted(at[tuple(n[k] for k in KEY)]))) for n in nodes.collect()), key=str)


def test_trie_against_all_prefixes(spark):
    # Made-up chat turns.
    rng = random.Random(3)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["yes", "é", "", "no way"]))
                         for _ in range(rng.choice([0, 1, 2, 3, 5]))] for c in range(-4, 60)}
    long = [("user", str(i)) for i in range(150)]
    conversations |= {100: long, 101: long[:149] + [("user", "end")], 102: long[:80], 103: long}
    rows = [(c, d if d else None, role or None, text or None, c, "x")
            for c, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "nobody's", 0, "x"))
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth long, size string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found_nodes(prefix_trie(turns.repartition(5), ids)) == expected_nodes(conversations)
    some = {c: t for c, t in conversations.items() if t}
    assert found_nodes(prefix_trie(turns)) == expected_nodes(some)


def test_repeated_turns_and_no_turns(spark):
    kind = "conv_id long, turn long, role string, text string"
    twice = spark.createDataFrame([(1, 4, "user", "a"), (1, 4, "user", "a"), (2, 1, "user", "a")], kind)
    assert found_nodes(prefix_trie(twice)) == expected_nodes({1: [("user", "a")] * 2, 2: [("user", "a")]})
    nodes, ends = prefix_trie(spark.createDataFrame([], kind))
    assert nodes.count() == ends.count() == 0
