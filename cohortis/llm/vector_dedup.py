"""Near-duplicate groups of embedding vectors by cosine.

Distinct vectors are dealt into shards, and each shard is indexed by a
hierarchical small-world graph.  Every vector is searched in every shard: a
task takes two shards and searches each in the other's graph, so that a link
has two chances to be found.  Each graph's beam is widened until an audit
against exact search passes, and for a query whose beam holds nothing but
links it is widened further; one with hundreds of links is compared with all
vectors.

A task reports how many links each vector has and which vectors it joined, not
the pairs, so that a group of copies costs as many rows as it has members.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortis.llm.shared import stored
from cohortis.llm.small_world import SmallWorld
from cohortis.operators.identity import connected_components

#: The least share of links to be found, and how many vectors an audit of a graph looks up.
LEAST_RECALL, AUDITED = 0.99, 256
#: Links are looked for from both ends, so an audit, which looks from one, may miss the root of what may be missed.
AUDIT_RECALL = 1 - (1 - LEAST_RECALL) ** 0.5
#: The widest beam that is worth a walk through the graph.
WIDEST = 128
#: Single precision may put a cosine this far below its value; candidates are verified in double precision.
ROUNDING = 1e-5
#: Queries compared at a time, in the graph and with all vectors.
_BLOCK, _DENSE_BLOCK = 512, 64


def exact_matches(vectors: np.ndarray, queries: np.ndarray, floor: float) -> int:
    """How many (query, vector) pairs have a cosine of ``floor`` or more, by comparing all."""
    return sum(int((queries[i : i + _BLOCK] @ vectors.T >= floor).sum()) for i in range(0, len(queries), _BLOCK))


def matches(index: SmallWorld, queries: np.ndarray, floor: float, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector) pairs of cosine ``floor`` or more from the graph, and the queries left to compare with all vectors.

    A beam full of matches may hide others: it is widened once for that query.  What is still full then is left, so
    there are fewer pairs than four beams for each query.
    """
    rows, columns, left = [np.zeros(0, int)], [np.zeros(0, int)], np.arange(len(queries))
    for widened in (beam, 4 * beam):
        if widened >= len(index.vectors):
            break
        full = np.zeros(len(left), bool)
        for at in range(0, len(left), _BLOCK):
            part = left[at : at + _BLOCK]
            ids, cosines = index.query(queries[part], widened)
            full[at : at + _BLOCK] = cosines[:, -1] >= floor
            near = (cosines >= floor) & ~full[at : at + _BLOCK, None]
            rows.append(np.repeat(part, near.sum(1)))
            columns.append(ids[near])
        left = left[full]
    return np.concatenate(rows), np.concatenate(columns), left


def audited_beam(index: SmallWorld, floor: float) -> int:
    """The least power-of-two beam, from 16 on, that finds enough links of audit queries.

    These are vectors spread over the shard, each turned in a random direction until it only just links with its old
    place.  So there are links to find, no query finds itself, and the weakest links count.  Beyond :data:`WIDEST`,
    comparing all vectors is quicker than a beam, which is then as wide as the shard.
    """
    sample = index.vectors[:: max(1, len(index.vectors) // AUDITED)]
    away = np.random.default_rng(1).normal(size=sample.shape).astype(np.float32)
    away -= (away * sample).sum(1, keepdims=True) * sample
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    cosine = min(1.0, floor + 2 * ROUNDING)
    turned = cosine * sample + np.float32((1 - cosine**2) ** 0.5) * away
    wanted, beam = exact_matches(index.vectors, turned, floor), 16
    while beam <= min(WIDEST, len(index.vectors)):
        row, _, left = matches(index, turned, floor, beam)
        if len(row) + exact_matches(index.vectors, turned[left], floor) >= AUDIT_RECALL * wanted:
            return beam
        beam *= 2
    return len(index.vectors)


class Shard:
    """The vectors of a shard with their ids and numbers of copies, their graph and its audited beam."""

    def __init__(self, rows: pd.DataFrame, floor: float):
        vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
        vectors /= np.abs(vectors).max(1, keepdims=True)
        self.exact = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.ids, self.copies = rows["first_id"].to_numpy(), rows["copies"].to_numpy()
        self.index = SmallWorld(self.exact)
        self.beam = audited_beam(self.index, floor)

    def __setstate__(self, state: dict) -> None:
        self.__dict__ = state
        self.index.vectors = np.ascontiguousarray(self.exact, np.float32)  # the graph travels without them


def merge(hub: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """``hub``, the smallest node known to be reachable from each, after linking ``one`` and ``other``."""
    while True:
        roots = hub[one], hub[other]
        if (roots[0] == roots[1]).all():
            return hub
        low = np.minimum(*roots)
        hub = hub.copy()
        for root in roots:
            np.minimum.at(hub, root, low)
        while (hub[hub] != hub).any():
            hub = hub[hub]


def shard_links(a: Shard, b: Shard, least: float, same: bool) -> pd.DataFrame:
    """``id``, ``hub`` and ``links`` of the vectors that the two shards link: a member of its group here, its links' copies.

    Vectors with few links are looked up in the graphs.  Those with many, as in a large group of near copies, are
    compared with all vectors in blocks; their links are counted and joined at once and never listed.
    """
    floor = least - ROUNDING
    x, y, many_a = matches(b.index, a.index.vectors, floor, b.beam)
    y2, x2, many_b = (y, x, many_a) if same else matches(a.index, b.index.vectors, floor, a.beam)
    n, m = len(a.ids), len(b.ids)
    dense_a, dense_b = np.zeros(n, bool), np.zeros(m, bool)
    dense_a[many_a], dense_b[many_b] = True, True
    # One shard is its own other side: its nodes are then the same, and each pair is seen from both ends.
    shift = 0 if same else n
    links, hub = np.zeros(shift + m, np.int64), np.arange(shift + m)

    pairs = np.unique(np.concatenate([x, x2]).astype(np.int64) * m + np.concatenate([y, y2]))
    x, y = np.divmod(pairs, m)
    some = ~dense_a[x] & ~dense_b[y] & ((x < y) | (not same))
    x, y = x[some], y[some]
    if len(x):
        true = np.concatenate([np.einsum("nd,nd->n", a.exact[x[i : i + 65536]], b.exact[y[i : i + 65536]]) >= least for i in range(0, len(x), 65536)])
        x, y = x[true], y[true]
        np.add.at(links, x, b.copies[y])
        np.add.at(links, shift + y, a.copies[x])
        hub = merge(hub, x, shift + y)

    def compare(queries: np.ndarray, one: Shard, other: Shard, at: int, other_at: int, seen: np.ndarray) -> None:
        """Counts and joins all links of ``queries`` but those with vectors already ``seen`` to."""
        nonlocal hub
        for i in range(0, len(queries), _DENSE_BLOCK):
            part = queries[i : i + _DENSE_BLOCK]
            near = one.exact[part] @ other.exact.T >= least
            if same:
                near[np.arange(len(part)), part] = False
            near &= ~seen
            links[at + part] += near @ other.copies
            # Within one shard, the other end counts its own links if it has many as well.
            counted = other.copies > 0 if not same else ~dense_a
            links[other_at : other_at + len(other.ids)] += np.where(counted, one.copies[part] @ near, 0)
            while True:  # every query meets the smallest group among its links, and they meet its own
                groups = hub[other_at : other_at + len(other.ids)]
                lowest = np.minimum(hub[at + part], np.where(near, groups, len(hub)).min(1))
                reached = np.where(near, lowest[:, None], len(hub)).min(0)
                hit = np.flatnonzero(reached < groups)
                before = hub
                hub = merge(hub, np.concatenate([at + part, other_at + hit]), np.concatenate([lowest, reached[hit]]))
                if hub is before:
                    break

    compare(many_a, a, b, 0, shift, np.zeros(m, bool))
    if not same:
        compare(many_b, b, a, shift, 0, dense_a)
    linked = np.flatnonzero(links)
    ids = a.ids if same else np.concatenate([a.ids, b.ids])
    return pd.DataFrame({"id": ids[linked], "hub": ids[hub[linked]], "links": links[linked]})


def _usable(vector: Column) -> Column:
    """False for null and zero vectors and those with a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, shards: int = 12, shard_rows: int = 100_000) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    ``vectors`` has ``vec_id``, unique, and ``embedding``; other columns are ignored.  Rows are linked if their cosine in
    double precision is ``least`` or more.  ``n_links`` counts a row's links, ``component_id`` is the smallest id
    reachable by links and ``kept`` marks the rows whose own it is.  Null and zero vectors and those with null or
    non-finite components link with nothing, nor do vectors of different lengths.  An empty table gives an empty result.  There are at least ``shards``
    shards, and more if one would exceed ``shard_rows`` vectors.
    """
    rows = stored(
        vectors.select("vec_id", F.col("embedding").cast("array<double>")).withColumn("usable", _usable(F.col("embedding"))),
        "vectors",
    )
    usable = rows.where("usable")
    distinct = stored(
        usable.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "distinct-vectors"
    )
    shards = max(shards, -(-distinct.count() // shard_rows))

    def build(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"size": [key[0]], "shard": [key[1]], "data": [pickle.dumps(Shard(group, least - ROUNDING))]})

    def compare(key: tuple, one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        if one.empty or other.empty:
            return pd.DataFrame({"id": [], "hub": [], "links": []})
        return shard_links(pickle.loads(one["data"][0]), pickle.loads(other["data"][0]), least, key[1] == key[2])

    dealt = distinct.withColumns({"size": F.size("embedding"), "shard": F.pmod(F.xxhash64("first_id"), F.lit(shards)).cast("int")})
    graphs = stored(dealt.groupBy("size", "shard").applyInPandas(build, "size int, shard int, data binary"), "vector-graphs")
    ones = graphs.select("size", F.col("shard").alias("a"), F.explode(F.sequence("shard", F.lit(shards - 1))).alias("b"), "data")
    others = graphs.select("size", F.explode(F.sequence(F.lit(0), "shard")).alias("a"), F.col("shard").alias("b"), "data")
    found = stored(
        ones.groupBy("size", "a", "b").cogroup(others.groupBy("size", "a", "b")).applyInPandas(compare, "id long, hub long, links long"),
        "vector-links",
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "hub"))
    of_distinct = (
        distinct.withColumnRenamed("first_id", "id")
        .join(links, "id", "left")
        .join(groups, "id", "left")
        .select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("label", "id").alias("component_id"))
    )
    return (
        usable.join(of_distinct, "embedding")
        .select("vec_id", "n_links", "component_id")
        .unionByName(rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
