import hashlib
import random
from collections import defaultdict

from earshot.llm.conversation_trie import prefix_nodes
from earshot.llm.radix_tree import Node, insert, nodes_to


def from_plain_lists(rows, names=()):
    talks, members, below, found = defaultdict(list, {c: [] for c in names}), defaultdict(list), defaultdict(list), {}
    for conv, turn, role, text in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in talks.items()}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for start in sorted(members, key=len, reverse=True):
        n, kids = len(members[start]), [found[k] for k in below[start]]
        own = (n - 1) * len(start[-1][1].split()) if start else 0
        ends = ",".join(str(c) for c in sorted(members[start]) if len(talks[c]) == len(start))
        found[start] = (min(members[start]), len(start), min(members[start[:-1]]) if start else None, n, len(kids), sum(k[5] for k in kids) or 1,
                        own + sum(k[6] for k in kids), hashlib.sha256(ends.encode()).hexdigest())
        if start:
            below[start[:-1]].append(start)
    return sorted(found.values(), key=str)


def check(spark, rows, names=(), **options):
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, key string").repartition(5)
    names_table = spark.createDataFrame([(c,) for c in names], "conv_id long") if names else None
    assert sorted(map(tuple, prefix_nodes(turns, names_table, **options).collect()), key=str) == from_plain_lists(rows, names)


def test_shared_beginnings_over_many_tasks(spark):
    # made-up chats from few sentences, so that most beginnings are shared; some repeat whole
    pick = random.Random(4)
    rows = [(conv, turn, pick.choice(["user", "assistant"]), " ".join(["hi"] * pick.randint(0, 3))) for conv in range(300) for turn in range(pick.randint(1, 6))]
    check(spark, rows + [(c, 0, "user", "same for all") for c in range(1000, 1200)], turns_per_tree=40)


def test_odd_turns(spark):
    # made-up turns: nulls, equal turn numbers, a role that runs into the text, one very long chat and its beginning
    rows = [(1, None, None, None), (1, 0, "user", "a"), (2, 0, "", ""), (2, 5, "user", "a"), (3, 1, "usera", ""), (4, 1, "user", "a"), (4, 1, "bot", "b"),
            (None, 1, "user", "a"), (-70000, 1, "user", "a"), *((5, k, "user", f"{k} x") for k in range(3000)), *((6, k, "user", f"{k} x") for k in range(2000))]
    check(spark, rows, names=[1, 8, 9])


def test_no_conversations(spark):
    assert prefix_nodes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_radix_tree_finds_every_key_in_all_layouts():
    pick, root = random.Random(1), Node(b"")
    keys = {bytes(pick.choices(range(256), k=pick.randint(0, 3))) for _ in range(3000)} | {b"long" * 50, b"long" * 50 + b"er"}
    for key in keys:
        insert(root, key, key)
    assert root.firsts is None and all(nodes_to(root, key)[-1].end == key for key in keys)
    todo, ends = [root], 0
    for node in todo:
        todo += [c for c in node.children if c]
        ends += node.end is not None
    assert ends == len(keys)
