"""Prefix trie of conversations, built in shards from vertical bitmaps.

A shard holds some thousand conversations. For every place and turn that stands there it has a bitset of the
conversations with that turn; intersecting a node's bitset with those of the next place gives its children, and the number
of bits the conversations that pass it. Nodes of all shards are then merged by a checksum of their turns.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import staged

#: Conversations and turns from which a shard is full. A single longer conversation is a shard of its own.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 100_000

ROOT = bytes(16)
_NODE_SCHEMA = ("shard long, place int, parent_place int, depth int, node binary, parent binary, n_convs long, conv_id long, "
                "chars long, ends array<long>")


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> dict[str, list]:
    """Nodes of the trie of some conversations, parents before children.

    ``ids`` ascend; ``turns`` hold each conversation's turns as checksums and numbers of characters.
    """
    postings: defaultdict[tuple[int, bytes], int] = defaultdict(int)
    ending: defaultdict[int, int] = defaultdict(int)
    for i, own in enumerate(turns):
        ending[len(own)] |= 1 << i
        for depth, (mark, _) in enumerate(own):
            postings[depth, mark] |= 1 << i
    found: dict[str, list] = {name: [] for name in ("parent_place", "depth", "node", "parent", "n_convs", "conv_id", "chars", "ends")}
    stack = [((1 << len(ids)) - 1, 0, -1, ROOT, ROOT, 0)]
    while stack:
        members, depth, above, node, parent, chars = stack.pop()
        place = len(found["node"])
        done = members & ending[depth]
        rest, ends = members ^ done, []
        first = (members & -members).bit_length() - 1
        while done:
            low = done & -done
            ends.append(ids[low.bit_length() - 1])
            done ^= low
        for name, value in (("parent_place", above), ("depth", depth), ("node", node), ("parent", parent), ("chars", chars),
                            ("n_convs", members.bit_count()), ("conv_id", ids[first]), ("ends", ends)):
            found[name].append(value)
        while rest:
            mark, size = turns[(rest & -rest).bit_length() - 1][depth]
            child = rest & postings[depth, mark]
            rest ^= child
            stack.append((child, depth + 1, place, hashlib.md5(node + mark).digest(), node, size))
    return found


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Tries of ``most`` successive conversations each, or fewer long ones, of a task's sorted turns."""
    ids: list[int] = []
    turns: list[list[tuple[bytes, int]]] = []
    held = 0
    for batch in batches:
        for conv_id, mark, chars in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "mark", "chars"))):
            if not ids or ids[-1] != conv_id:
                if len(ids) >= most or held >= SHARD_TURNS:
                    yield _node_batch(ids, turns)
                    ids, turns, held = [], [], 0
                ids.append(conv_id)
                turns.append([])
            if mark is not None:
                turns[-1].append((mark, chars))
                held += 1
    if ids:
        yield _node_batch(ids, turns)


def _node_batch(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> pa.RecordBatch:
    found = shard_nodes(ids, turns)
    size = len(found["node"])
    types = {"parent_place": pa.int32(), "depth": pa.int32(), "node": pa.binary(), "parent": pa.binary(), "n_convs": pa.int64(),
             "conv_id": pa.int64(), "chars": pa.int64(), "ends": pa.list_(pa.int64())}
    return pa.record_batch({"shard": pa.array([ids[0]] * size, pa.int64()), "place": pa.array(range(size), pa.int32()),
                            **{name: pa.array(found[name], kind) for name, kind in types.items()}})


def _subtree_sums(table: pa.Table) -> pa.Table:
    """Sums of ``leaf`` and ``saved`` over the part of every node's subtree that is in this shard."""
    table = table.take(pa.array(np.argsort(table["place"].to_numpy())))
    above, depth = table["parent_place"].to_numpy(), table["depth"].to_numpy()
    sums = np.stack([table["leaf"].to_numpy(), table["saved"].to_numpy()], 1)
    order = np.argsort(depth, kind="stable")
    bounds = np.searchsorted(depth[order], np.arange(1, depth.max() + 2))
    for level in range(len(bounds) - 1, 0, -1):
        own = order[bounds[level - 1]:bounds[level]]
        np.add.at(sums, above[own], sums[own])
    return pa.table({"node": table["node"], "n_leaves": sums[:, 0], "saved_tokens": sums[:, 1]})


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids (``conv_id``) that end at each ``node``, in ascending order.

    Ids come sorted and pass through the checksum one by one, so a node may have any number of them.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            nodes, digests = [], []
            for own, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if own == node:
                    state.update(b",%d" % conv_id)
                else:
                    if state:
                        nodes.append(node)
                        digests.append(state.hexdigest())
                    node, state = own, hashlib.sha256(b"%d" % conv_id)
            yield pa.record_batch([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], names=["node", "ends_sha256"])
        if state:
            yield pa.record_batch([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])

    return (ends.repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                       shard_conversations: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row per different beginning of conversations: a node of their prefix trie.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation is its turns in order (null first, then by
    content). ``conversations`` may list ids (``conv_id``) that belong to the trie even without turns. Null roles and texts
    are empty; rows with a null ``conv_id`` are left out; other columns are not used. A repeated row is a turn of its own.

    Returns ``depth`` (0 for the root, which all conversations pass), ``conv_id``, the smallest conversation through the
    node, ``parent_conv_id``, the same of its parent (null for the root), ``n_convs``, the conversations through it,
    ``n_children``, ``n_leaves``, the childless nodes of its subtree, ``saved_tokens``, the characters that a shared prefix
    saves in its subtree, and ``ends_sha256``, a checksum of the ascending ids of the conversations that end there.
    Without conversations the result is empty.

    A conversation is read by one task, and its turns' checksums must fit there; hot turns and nodes need not.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.length(text).cast("long").alias("chars"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("mark"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")),
                                allowMissingColumns=True)
    # by a hash of the id, so that Spark moves the rows even where it takes a union for partitioned by the id already
    local = staged(rows.repartition(F.xxhash64("conv_id")).sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "mark")
                   .mapInArrow(lambda batches: _shards(batches, shard_conversations), _NODE_SCHEMA), "trie-shards")

    merged = staged(local.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("chars").alias("chars"),
                                              F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")), "trie-nodes")
    children = merged.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = merged.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))

    # a node's own share of the sums counts once: in the shard of its smallest conversation
    whole = nodes.select("node", F.col("conv_id").alias("owner"), (F.col("n_children") == 0).cast("long").alias("leaf"),
                         ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    owned = F.col("conv_id") == F.col("owner")
    sums = (local.select("shard", "place", "parent_place", "depth", "node", "conv_id").join(whole, "node")
            .select("shard", "place", "parent_place", "depth", "node", F.when(owned, F.col("leaf")).otherwise(0).alias("leaf"),
                    F.when(owned, F.col("saved")).otherwise(0).alias("saved"))
            .groupBy("shard").applyInArrow(_subtree_sums, "node binary, n_leaves long, saved_tokens long")
            .groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    digests = _end_digests(local.select("node", F.explode("ends").alias("conv_id")))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, "node").join(digests, "node", "left")
            .withColumn("parent", F.when(F.col("depth") > 0, F.col("parent"))).join(parents, "parent", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
