"""The tree of conversation prefixes, with totals over every subtree.

Conversations that begin with the same turns share these turns' nodes, so the
tree shows what a model that caches prefixes saves.  A prefix is known by a
128-bit fingerprint of its turns and their positions, which adds up along a
conversation: texts are hashed where they are read and never shuffled, and a
conversation of any length can be split among tasks.

Totals come from contracting the tree in rounds of joins.  A round rakes all
leaves, which add their totals to their parents, and then compresses chains:
nodes with one child that are not next to one another hand their own share to
that child and go.  Both together halve the tree every few rounds, whether it
is deep or bushy.  Afterwards the compressed nodes come back, the last ones
first, with the total of the child they left plus what they had themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortis.llm.shared import spread_join, stored

_PREFIX = ["depth", "p1", "p2"]
#: What is added up over subtrees.
_SUMS = ("leaves", "saved")
#: Ids joined into one piece of text before pieces of a node are hashed in turn.
_PIECE = 512


def in_blocks(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``rows`` dealt to ``_block`` s by ``key`` and ``order``, stored; the rows of a frequent key fill several blocks in order."""
    return stored(rows.repartitionByRange(key, *order).withColumn("_block", F.spark_partition_id()), "turn-blocks")


def running(rows: DataFrame, key: str, order: list[str], totals: dict[str, Column], combine=F.sum, plus=lambda a, b: a + b) -> DataFrame:
    """Adds running totals within ``key``, the row itself included, to rows from :func:`in_blocks`.

    Blocks are summed up apart and then continue from the total of the key's earlier blocks.
    """
    rows = rows.withColumns({f"_{name}": value for name, value in totals.items()})
    here = Window.partitionBy(key, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(key, "_block").agg(*[combine(f"_{n}").alias(f"_{n}") for n in totals])
    # Few rows: a block has at most one key that began in an earlier one.
    earlier = blocks.select(key, "_block", *[combine(f"_{n}").over(before).alias(f"_earlier_{n}") for n in totals]).where(
        " or ".join(f"_earlier_{n} is not null" for n in totals)
    )
    local = rows.withColumns({n: combine(f"_{n}").over(here) for n in totals}).join(earlier, [key, "_block"], "left")
    found = {n: plus(F.col(n), F.coalesce(f"_earlier_{n}", F.lit(0))) for n in totals}
    return local.withColumns(found).drop(*[f"_{n}" for n in totals], *[f"_earlier_{n}" for n in totals])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 1), ``role`` and ``text`` of every turn, in order of ``turn``, nulls first.

    Null roles and texts become empty.  Turns of one number follow each other in an order that their contents decide.
    Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    )
    order = ["turn", "role", "_content"]
    blocks = in_blocks(rows.withColumn("_content", F.xxhash64("text")), "conv_id", order)
    return running(blocks, "conv_id", order, {"position": F.lit(1)}).select("conv_id", "position", "role", "text")


def prefixes(turns: DataFrame) -> DataFrame:
    """Every conversation's prefixes: ``depth``, fingerprint ``p1``, ``p2``, that of the prefix before, and the last text's bytes."""
    rows = turns.select("conv_id", "position", F.xxhash64("role", "text").alias("t1"), F.xxhash64("text", "role").alias("t2"), F.octet_length("text").cast("long").alias("bytes"))
    blocks = in_blocks(rows, "conv_id", ["position"])
    placed = running(blocks, "conv_id", ["position"], {"depth": F.lit(1)})
    placed = placed.withColumns({"t1": F.xxhash64("depth", "t1"), "t2": F.xxhash64("t2", "depth")})
    sums = {"p1": F.col("t1"), "p2": F.col("t2")}
    found = running(placed, "conv_id", ["position"], sums, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    return found.select("conv_id", *_PREFIX, F.col("p1").bitwiseXOR(F.col("t1")).alias("up1"), F.col("p2").bitwiseXOR(F.col("t2")).alias("up2"), "bytes")


def joined_hashes(ends: DataFrame) -> DataFrame:
    """For each prefix in ``ends`` the SHA-256 of its ``conv_id`` s, ascending, in decimal and joined by commas.

    Blocks of ids are written out in many tasks; the hash then runs over a prefix's pieces, holding a batch at a time.
    """
    names = [*_PREFIX, "first", "ids"]

    def changes(batch: pa.RecordBatch) -> np.ndarray:
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
        return np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                begins = np.union1d(changes(batch), np.arange(0, batch.num_rows, _PIECE))
                ids = list(map(str, batch.column(3).to_pylist()))
                pieces = [",".join(ids[a:b]) for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(ids)])]
                yield pa.RecordBatch.from_arrays([*(batch.column(i).take(pa.array(begins)) for i in range(4)), pa.array(pieces)], names=names)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, state = None, None
        for batch in batches:
            rows = []
            for *key, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 4))):
                if key == open_key:
                    state.update(b",")
                else:
                    if state:
                        rows.append((*open_key, state.hexdigest()))
                    open_key, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield packed(rows)
        if state:
            yield packed([(*open_key, state.hexdigest())])

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=[*_PREFIX, "ends_sha256"])

    keys = "depth long, p1 long, p2 long"
    ordered = ends.select(*_PREFIX, F.col("conv_id").alias("first"))
    pieces = ordered.repartitionByRange(*_PREFIX, "first").sortWithinPartitions(*_PREFIX, "first").mapInArrow(write, f"{keys}, first long, ids string")
    return pieces.repartition(*_PREFIX).sortWithinPartitions(*_PREFIX, "first").mapInArrow(digest, f"{keys}, ends_sha256 string")


def subtree_totals(tree: DataFrame) -> DataFrame:
    """``node`` and the totals of ``leaves`` and ``saved`` over its subtree, itself included.

    ``tree`` has ``node``, ``parent`` (null at the root), ``children`` and each node's own ``leaves`` and ``saved``.
    """
    # What a node has gathered, and what compressed nodes between it and its parent have.
    live = tree.withColumns({f"on_way_{s}": F.lit(0).cast("long") for s in _SUMS})
    rounds: list[tuple[DataFrame, DataFrame]] = []
    while True:
        leaves = live.where("children = 0")
        raked = leaves.groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("gone"), *[F.sum(F.col(s) + F.col(f"on_way_{s}")).alias(f"raked_{s}") for s in _SUMS]
        )
        kept = live.where("children > 0").join(raked, "node", "left")
        kept = kept.withColumns({s: F.col(s) + F.coalesce(f"raked_{s}", F.lit(0)) for s in _SUMS} | {"children": F.col("children") - F.coalesce("gone", F.lit(0))})
        # A node of one child may go if a coin says so, unless its parent may go too.
        coin = (F.col("children") == 1) & F.col("parent").isNotNull() & (F.xxhash64("node", F.lit(len(rounds))) % 2 == 0)
        kept = stored(kept.select(*live.columns, coin.alias("may_go")), "raked-tree")
        chosen = kept.where("may_go").join(kept.where("may_go").select(F.col("node").alias("parent")), "parent", "left_anti")
        above = chosen.select(
            F.col("node").alias("parent"), F.col("parent").alias("next"), *[(F.col(s) + F.col(f"on_way_{s}")).alias(f"passed_{s}") for s in _SUMS], *[F.col(s).alias(f"had_{s}") for s in _SUMS]
        )
        moved = stored(kept.join(above, "parent", "left"), "compressed-tree")
        gone = moved.where("next is not null").select(
            F.col("parent").alias("node"), F.col("node").alias("child"), *[(F.col(f"had_{s}") + F.col(f"on_way_{s}")).alias(s) for s in _SUMS]
        )
        rounds.append((leaves.select("node", *_SUMS), gone))
        rest = moved.join(gone.select("node"), "node", "left_anti").select(
            "node", F.coalesce("next", "parent").alias("parent"), "children", *_SUMS,
            *[(F.col(f"on_way_{s}") + F.coalesce(f"passed_{s}", F.lit(0))).alias(f"on_way_{s}") for s in _SUMS],
        )
        live = stored(rest, "contracted-tree")
        if live.isEmpty():
            break
    known = rounds[-1][0]
    for leaves, gone in reversed(rounds[:-1]):
        below = known.select(F.col("node").alias("child"), *[F.col(s).alias(f"below_{s}") for s in _SUMS])
        back = gone.join(below, "child").select("node", *[(F.col(s) + F.col(f"below_{s}")).alias(s) for s in _SUMS])
        known = stored(known.unionByName(back).unionByName(leaves), "subtree-totals")
    return known


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct prefix of the conversations, the empty one (the root) included.

    ``turns`` has ``conv_id``, ``position``, ``role`` and ``text``, as :func:`numbered_turns` gives them; only the order
    of positions counts.  ``conversations`` has the ``conv_id`` of every conversation, also of those without turns.
    Other columns are ignored.  A prefix's members are the conversations that begin with it.  Returns ``conv_id``, the
    smallest member; ``depth``; ``parent_conv_id``, null at the root; ``n_convs``; ``n_children``; ``n_leaves``, childless
    nodes in the subtree; ``saved``, the bytes of last texts that members share with an earlier one, over the subtree; and
    ``ends_sha256`` of the ids of those members that end here.  Texts and conversations of any length count whole.
    Without conversations the result is empty.
    """
    members = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
    found = stored(prefixes(turns), "prefixes")
    nothing = F.lit(0).cast("long")
    empty = members.select("conv_id", *[nothing.alias(c) for c in [*_PREFIX, "up1", "up2", "bytes"]])
    nodes = found.unionByName(empty).groupBy(*_PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.min(c).alias(c) for c in ("up1", "up2", "bytes")]
    )
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "prefix-nodes")
    up = [(F.col("depth") - 1).alias("d"), F.col("up1"), F.col("up2")]
    above = nodes.select(F.struct(F.col("depth").alias("d"), F.col("p1").alias("up1"), F.col("p2").alias("up2")).alias("up"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = stored(spread_join(nodes.withColumn("up", F.struct(*up)), above, "up", "node").drop("up"), "linked-nodes")
    children = linked.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = stored(linked.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "prefix-tree")
    totals = subtree_totals(
        tree.select("node", "parent", F.col("n_children").alias("children"), (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    )
    last = found.groupBy("conv_id").agg(F.max(F.struct(*_PREFIX)).alias("last"))
    ends = members.join(last, "conv_id", "left").select("conv_id", *[F.coalesce(F.col(f"last.{c}"), nothing).alias(c) for c in _PREFIX])
    return (
        tree.join(totals, "node")
        .join(joined_hashes(ends), _PREFIX, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), "saved",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
