"""Conversations as a tree of shared beginnings.

A node stands for a sequence of turns with which one or more conversations
begin. Turns become ids of 16 bytes, conversations byte strings of such ids.
Spark sorts these over many tasks; each task puts its range into an adaptive
radix tree and reads the nodes at whole turns from it. Only nodes on the way
to a task's first and last conversation can go on in another task. They are
few, and a last step adds them up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.workspace import run_folder
from earshot.llm.radix_tree import Node, insert, nodes_to

WIDTH = 16
#: Conversation ids whose list one row carries at most.
ID_BLOCK = 1 << 16
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")
#: node: id of a node that other tasks may share; parent: id of the one above, where that may be shared.
FOUND = f"node binary, parent binary, words long, {NODES}"


def _arrow(schema: str) -> pa.Schema:
    kinds = {"binary": pa.binary(), "string": pa.string(), "long": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))])


def _ids(key: bytes) -> list[bytes]:
    """Ids of the nodes from the root to the end of a conversation."""
    sofar, found = hashlib.sha256(), []
    for at in range(0, len(key) + 1, WIDTH):
        found.append(sofar.digest()[:WIDTH])
        sofar.update(key[at:at + WIDTH])
    return found


def _tree(batches: Iterator[pa.RecordBatch]) -> tuple[Node, bytes | None, bytes | None]:
    """The tree of a task's sorted conversations, its first and its last key."""
    root, first, key = Node(b""), None, None
    for batch in batches:
        for new, words, ids, n, low in zip(*(batch.column(c) for c in ("key", "words", "ids", "n", "low")), strict=True):
            if (new := new.as_py()) != key:
                key, count, least, ends = new, 0, low.as_py(), hashlib.sha256()
                first = key if first is None else first
            else:
                ends.update(b",")
            ends.update(ids.as_py().encode())
            count += n.as_py()
            insert(root, key, (count, least, ends), words)
    return root, first, key


def _nodes_of_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes at whole turns. Those that other tasks may share leave out what lies in shared nodes below."""
    root, first, last = _tree(batches)
    if first is None:
        return
    shared = {id(node): ids for key in (first, last) for ids in [_ids(key)] for node in nodes_to(root, key)}
    todo = [(root, 0, -1)]
    for place, (node, start, _) in enumerate(todo):  # grows while it is read: parents before children
        todo += [(child, start + len(node.path), place) for child in node.children if child]
    # for each tree node: members, smallest member, leaves, saved tokens and the topmost turn nodes below it
    below = [[0, None, 0, 0, []] for _ in todo]
    rows: list[list] = []
    for place in range(len(todo) - 1, -1, -1):
        (node, start, above), (n, low, leaves, saved, tops) = todo[place], below[place]
        below[place] = None
        ends = None
        if node.end:
            count, least, digest = node.end
            n, low, ends = n + count, least if low is None else min(low, least), digest.hexdigest()
        stop, ids, words = start + len(node.path), shared.get(id(node)), None
        for depth in range(stop // WIDTH, start // WIDTH if place else -1, -1):
            if depth:
                words = words or node.sample.as_py()
            own = words[depth - 1] if depth else 0
            for top in tops:
                rows[top][1 if ids else 5] = ids[depth] if ids else low
            if ids:
                rows.append([ids[depth], ids[depth - 1] if depth else None, own, low, depth, None, n, len(tops), leaves, saved, ends])
                leaves, saved, tops = 0, 0, []
            else:
                leaves, saved = leaves or 1, saved + (n - 1) * own
                rows.append([None, None, own, low, depth, None, n, len(tops), leaves, saved, ends])
                tops = [len(rows) - 1]
            ends = None
        if place:
            up = below[above]
            up[0], up[1], up[2], up[3] = up[0] + n, low if up[1] is None else min(up[1], low), up[2] + leaves, up[3] + saved
            up[4] += tops
    schema = _arrow(FOUND)
    for at in range(0, len(rows), 1 << 16):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[at:at + (1 << 16)], strict=True), schema, strict=True)], schema=schema)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared nodes with all that lies below them."""
    nodes = {row["node"]: row for batch in batches for row in batch.to_pylist()}
    for row in sorted(nodes.values(), key=lambda row: -row["depth"]):
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["words"]
        if above := nodes.get(row["parent"]):
            row["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved_tokens"] += row["saved_tokens"]
    yield pa.RecordBatch.from_pylist(list(nodes.values()), schema=_arrow(FOUND))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, turns_per_tree: int = 1_000_000) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one on.

    `turns` has conv_id, turn, role and text. Turns are equal when role and
    text are; null counts as empty. They go by turn, null first; those that
    share a number go by role and then in a fixed order. `conversations` (conv_id) may name
    conversations without turns. Rows without a conv_id belong to none and
    are left out; other columns don't matter. No conversations give no rows.
    A conversation's turn ids, 20 bytes each, must fit in a task.

    Columns: conv_id, the smallest of the conversations that begin like this
    (members); depth in turns; parent_conv_id, conv_id of the node one turn
    shorter; n_convs, members; n_children; n_leaves, nodes below without
    children, itself included; saved_tokens, words that need not be read again
    if each node below, itself included, is read once for all its members;
    ends_sha256 of the comma-joined ids of the members that end here.
    """
    spark, path = turns.sparkSession, run_folder(turns.sparkSession, "conversation-trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.substring(F.sha2(F.concat(F.length(role), F.lit(" "), role, text), 256), 1, 2 * WIDTH).alias("id"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    known = turns.filter("conv_id is not null").select("conv_id", turn.alias("turn"))
    if conversations is not None:
        known = known.unionByName(conversations.filter("conv_id is not null").select("conv_id").distinct(), allowMissingColumns=True)
    whole = known.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.words").alias("words"))
    # Equal conversations become one row for each block of ids, however many there are.
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    (whole.groupBy("key", F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
     .agg(F.first("words").alias("words"), ids.alias("ids"), F.count("*").alias("n"), F.min("conv_id").alias("low"))
     .write.parquet(f"{path}/keys"))
    keys = spark.read.parquet(f"{path}/keys")
    size = keys.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    trees = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // turns_per_tree))
    keys.repartitionByRange(trees, "key").sortWithinPartitions("key", "block").mapInArrow(_nodes_of_range, FOUND).write.parquet(f"{path}/nodes")
    found = spark.read.schema(FOUND).parquet(f"{path}/nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = found.filter("node is not null").groupBy("node").agg(
        *(F.max(c).alias(c) for c in ("parent", "words", "depth", "parent_conv_id", "ends_sha256")), F.min("conv_id").alias("conv_id"), *sums)
    shared.select(found.columns).repartition(1).mapInArrow(_add_up, FOUND).write.parquet(f"{path}/shared")
    shared = spark.read.schema(FOUND).parquet(f"{path}/shared")
    names = [c.split()[0] for c in NODES.split(", ")]
    own = found.filter("node is null")
    inner = own.filter("parent is null").select(names)
    tops = own.filter("parent is not null").drop("parent_conv_id").join(
        shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent").select(names)
    return inner.unionByName(tops).unionByName(shared.select(names)).withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
