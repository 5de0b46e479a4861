"""Documents whose word shingles overlap almost fully, and the groups that they form.

Shingle hashes are dealt into groups by value. A document is then a point whose coordinates
are its group counts, and the overlap of two documents is at most the sum of the smaller
counts. That bound prunes an R-tree of points; pairs that survive are verified on their sets.

Counts alone cannot say which machine two documents should meet on, since unlike documents of
one length have similar counts. So the top of the tree is cut by group contents: two documents
that differ in at most d shingles agree in full on one of any d + 1 groups. Documents are
connected through groups with equal contents, rare ones where there is a choice, and an R-tree is
built within each such cluster. Clusters above its leaf capacity are split into tiles that share
some members; only documents that are not linked by then meet those of all other tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campanile.llm.components import connected_components
from campanile.llm.hashing import chunks, mix, shingles, word_hashes
from campanile.session import scratch_path
from campanile.sources.tables import materialize, read_table

GROUPS = 64
TILE_DOCS = 500
PIVOTS = 16
LEAF_DOCS = 8
_FLUSH = 2_000_000
#: Documents whose groups tell which ones are common.
COMMON_GROUP_DOCS = 20_000
MAX_COMMON_GROUPS = 200_000


class CommonGroups(NamedTuple):
    """Sorted hashes of groups that many documents have, and how many of the documents looked at."""

    keys: np.ndarray
    times: np.ndarray


NO_COMMON_GROUPS = CommonGroups(np.zeros(1, np.uint64), np.zeros(1, np.int64))


def _percent(threshold: float) -> int:
    return round(threshold * 100)


def _largest_partner(n: int, percent: int) -> int:
    return n * 100 // percent


@lru_cache(maxsize=4096)
def _size_class(n: int, percent: int) -> tuple[int, int, int]:
    """The class of set size n: its number, and the largest sizes in it and in the class below.

    Classes are as wide as the threshold allows partners to differ, so partners are in the same
    class or in neighbouring ones.
    """
    number, top, below = 0, 1, 0
    while top < n:
        number, below, top = number + 1, top, max(top + 1, _largest_partner(top, percent))
    return number, top, below


@lru_cache(maxsize=4096)
def _cuts(top: int, percent: int) -> tuple[np.ndarray, int]:
    """Hash values that cut sets of up to ``top`` shingles into groups, and how many to use.

    Partners differ in at most d shingles, so of d + 1 + spare groups they share spare + 1 at
    least; any ``spare`` groups of a document can then be left out, if all documents rank them alike.
    """
    differ = (100 - percent) * (top + _largest_partner(top, percent)) // (100 + percent)
    spare = 1 + differ
    m = differ + 1 + spare
    return np.array([(i << 64) // m for i in range(m)], np.uint64), differ + 1 if differ else 0


def _all_groups(items: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Content hashes and sizes of a document's groups, and how many to use, for each size class it can meet."""
    number, top, below = _size_class(len(items), percent)
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(mix(items), out=sums[1:])
    for scheme, size in ((number, top), (number - 1, below)):
        cuts, used = _cuts(size, percent) if size else (None, 0)
        if used:
            at = np.append(np.searchsorted(items, cuts), len(items))
            place = np.arange(len(cuts), dtype=np.uint64) + np.uint64(scheme << 32)
            yield mix(sums[at[1:]] - sums[at[:-1]] + mix(place)), np.diff(at), used


def group_keys(items: np.ndarray, threshold: float, common: CommonGroups = NO_COMMON_GROUPS) -> np.ndarray:
    """Hashes of the contents of a document's groups; linked documents share one at least.

    The groups left out are the most common ones, then the smallest. Any order does, as long as it
    is the same for all documents: the first of the groups that two partners share is used by both.
    """
    keys = []
    for content, sizes, used in _all_groups(items, _percent(threshold)):
        at = np.minimum(np.searchsorted(common.keys, content), len(common.keys) - 1)
        times = np.where(common.keys[at] == content, common.times[at], 0)
        keys.append(content[np.lexsort((sizes, -times))[-used:]])
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _set_id(items: np.ndarray) -> int:
    """One hash for a whole set."""
    return int(mix(np.array([mix(items).sum(dtype=np.uint64) + np.uint64(len(items))], np.uint64)).view(np.int64)[0])


def _each_set(batches, words: int):
    for part in chunks(batches):
        hashes, at = word_hashes(part.column("text"))
        yield part, [shingles(hashes[at[i]:at[i + 1]], words) for i in range(part.num_rows)]


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_id) per document; set_id is null for texts without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _each_set(batches, words):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64())],
                ["doc_id", "n_shingles", "set_id"])
    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_id long")


def _first_of_each(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with their smallest node, and links from that node to the key's others."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    first = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, bool)
    head = nodes[first][np.cumsum(first) - 1] if len(keys) else nodes
    other = nodes != head
    links = np.unique(np.stack([head[other], nodes[other]], 1), axis=0)
    return keys[first], nodes[first], links


_PACKED = "shard int, keys binary, nodes binary, links binary"


def common_groups(docs: DataFrame, words: int, threshold: float, rows: int) -> CommonGroups:
    """The groups that recur among some ``COMMON_GROUP_DOCS`` of ``rows`` documents, chosen by a hash of their text.

    They only decide which groups a document is found by; no document or link depends on the choice.
    """
    percent = _percent(threshold)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _each_set(batches, words):
            keys = [content for items in sets if len(items) for content, *_ in _all_groups(items, percent)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64))], ["key"])

    share = max(rows // COMMON_GROUP_DOCS, 1)
    found = (docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(share)) == 0).mapInArrow(send, "key long")
             .groupBy("key").agg(F.count("*").alias("times")).where("times > 2")
             .orderBy(F.desc("times"), "key").limit(MAX_COMMON_GROUPS).toArrow())
    keys = np.append(found.column("key").to_numpy().view(np.uint64), NO_COMMON_GROUPS.keys)
    order = np.argsort(keys)
    return CommonGroups(keys[order], np.append(found.column("times").to_numpy(), 0)[order])


def candidate_links(docs: DataFrame, words: int, threshold: float, common: CommonGroups = NO_COMMON_GROUPS) -> DataFrame:
    """Links (a, b) between set ids that connect all documents with a group in common.

    Each task sends every key once, with one document that has it, packed by shard; so a key
    held by very many documents arrives as one entry per task.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(keys: list, nodes: list) -> Iterator[pa.RecordBatch]:
        keys, nodes, links = _first_of_each(np.concatenate(keys), np.concatenate(nodes))
        at = np.searchsorted(keys, np.array([(i << 64) // shards for i in range(shards)], np.uint64))
        at = np.append(at, len(keys))
        pieces = np.array_split(links, shards)
        rows = [(i, keys[at[i]:at[i + 1]].tobytes(), nodes[at[i]:at[i + 1]].tobytes(), pieces[i].tobytes())
                for i in range(shards) if at[i] < at[i + 1] or len(pieces[i])]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))], ["shard", "keys", "nodes", "links"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, nodes, size = [], [], 0
        for _, sets in _each_set(batches, words):
            for items in sets:
                if len(items):
                    own = group_keys(items, threshold, common)
                    keys.append(own)
                    nodes.append(np.full(len(own), _set_id(items), np.int64))
                    size += len(own)
            if size > _FLUSH:
                yield from pack(keys, nodes)
                keys, nodes, size = [], [], 0
        if size:
            yield from pack(keys, nodes)

    def meet(table: pa.Table) -> pa.Table:
        def joined(name, kind):
            return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        _, _, links = _first_of_each(joined("keys", np.uint64), joined("nodes", np.int64))
        links = np.unique(np.concatenate([links, joined("links", np.int64).reshape(-1, 2)]), axis=0)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return docs.select("text").mapInArrow(send, _PACKED).groupBy("shard").applyInArrow(meet, "a long, b long")


class CountTree:
    """An R-tree over group counts, packed by median splits on the widest coordinate."""

    def __init__(self, counts: np.ndarray, rows: np.ndarray):
        self.rows, self.children = rows, []
        self.corner = counts[rows].max(0)
        self.smallest = counts[rows].sum(1).min()
        if len(rows) > LEAF_DOCS:
            sizes = counts[rows].sum(1, keepdims=True)
            points = np.hstack([counts[rows], sizes])
            order = np.argsort(points[:, np.ptp(points, axis=0).argmax()], kind="stable")
            half = len(rows) // 2
            self.children = [CountTree(counts, rows[order[:half]]), CountTree(counts, rows[order[half:]])]

    def search(self, counts: np.ndarray, queries: np.ndarray, share: float) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (row, queries that may link with it): overlap <= sum of smaller counts."""
        sizes = counts[queries].sum(1)
        bound = np.minimum(counts[queries], self.corner).sum(1)
        queries = queries[bound >= share * (sizes + self.smallest) - 1e-6]
        if len(queries) and self.children:
            for child in self.children:
                yield from child.search(counts, queries, share)
        elif len(queries):
            for row in self.rows:
                bound = np.minimum(counts[queries], counts[row]).sum(1)
                keep = bound >= share * (counts[queries].sum(1) + counts[row].sum()) - 1e-6
                yield row, queries[keep & (queries < row)]


def join_sets(sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Verified links that connect every group of sets linked at ``threshold``.

    A pair that is connected already is not verified again.
    """
    percent = _percent(threshold)
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    counts = np.stack([np.bincount((s >> np.uint64(20)).astype(np.int64) % GROUPS, minlength=GROUPS) for s in sets])
    links = []
    for row, near in CountTree(counts, np.arange(len(sets))).search(
            counts, np.arange(len(sets)), percent / (100 + percent)):
        for other in near:
            a, b = find(int(row)), find(int(other))
            if a != b:
                both = len(np.intersect1d(sets[row], sets[other], assume_unique=True))
                if 100 * both >= percent * (len(sets[row]) + len(sets[other]) - both):
                    root[max(a, b)] = min(a, b)
                    links.append((int(row), int(other)))
    return links


def _tile_count(rows) -> Column:
    return F.ceil(rows / TILE_DOCS).cast("int")


def _own_tiles(members: DataFrame) -> DataFrame:
    """Deal each cluster's members to tiles, adds lo, hi and tiles (the cluster's number of them).

    Some members, the pivots, take part in all tiles of a cluster, so that copies of one text are
    linked across tiles through a pivot. Clusters within the leaf capacity are one tile.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("n"))
    dealt = members.join(sizes, "component").withColumn("tiles", _tile_count(F.col("n")))
    pivot = (F.col("tiles") > 1) & (F.pmod(F.xxhash64("set_id", F.lit("pivot")), F.col("n")) < PIVOTS)
    own = F.pmod(F.xxhash64("set_id"), "tiles").cast("int")
    tiles = F.when(pivot, F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(F.array(own))
    return dealt.withColumn("lo", F.explode(tiles)).withColumn("hi", F.col("lo")).drop("n")


def _open_tiles(members: DataFrame, linked: DataFrame) -> DataFrame:
    """The tile pairs that are left for clusters of several tiles: adds lo and hi.

    ``linked`` holds the links found within tiles, as (node, component). Members of a cluster's largest
    linked group need not meet each other again; all others meet every member. The largest group's
    tiles are numbered from -1 downwards, those of the others from 0 upwards.
    """
    found = members.join(linked.select(F.col("node").alias("set_id"), F.col("component").alias("part")), "set_id", "left") \
        .withColumn("part", F.coalesce("part", "set_id"))
    parts = found.groupBy("component", "part").agg(F.count("*").alias("n"))
    sizes = (parts.groupBy("component").agg(F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("n"))
             .where("n > main.n")
             .select("component", F.col("main.part").alias("main"), _tile_count(F.col("main.n")).alias("closed"),
                     _tile_count(F.col("n") - F.col("main.n")).alias("open")))
    hashed = F.xxhash64("set_id")
    closed = F.col("part") == F.col("main")
    own = F.when(closed, -1 - F.pmod(hashed, "closed")).otherwise(F.pmod(hashed, "open")).cast("int")
    first = F.when(closed, F.lit(0)).otherwise(-F.col("closed"))
    return (found.join(sizes, "component").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(first, F.col("open") - 1)))
            .withColumn("lo", F.least("own", "other")).withColumn("hi", F.greatest("own", "other"))
            .select("component", "set_id", "doc_id", "lo", "hi"))


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets have a Jaccard similarity >= threshold.

    A word is a run without white space; ASCII letters are compared in lower case. Returns
    (doc_id, n_shingles, component_id): component_id is the smallest doc_id that can be reached
    by links. A text with fewer than ``words`` words is one shingle; a null, empty or blank text
    has none and is linked with nothing. Repeated rows count as copies; a row without doc_id
    can be linked but never names a component that has an id. The threshold is read in whole
    hundredths, and all columns but doc_id and text are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    sets = materialize(shingle_sets(docs, words), scratch_path(spark, "shingle-sets"))
    common = common_groups(docs, words, threshold, sets.count())
    clusters = connected_components(candidate_links(docs, words, threshold, common))
    distinct_sets = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    members = clusters.withColumnRenamed("node", "set_id").join(distinct_sets.where("doc_id is not null"), "set_id")

    def verify(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("set_id").to_numpy()
        found = [s for _, part in _each_set(table.select(["text"]).to_batches(), words) for s in part]
        ids, first = np.unique(ids, return_index=True)
        links = join_sets([found[i] for i in first], threshold)
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()),
                         "b": pa.array([ids[b] for _, b in links], pa.int64())})

    def verified(tiles: DataFrame) -> DataFrame:
        links = (tiles.join(docs, "doc_id").select("component", "lo", "hi", "set_id", "text")
                 .groupBy("component", "lo", "hi").applyInArrow(verify, "a long, b long"))
        return materialize(links, scratch_path(spark, "near-links"))

    tiles = materialize(_own_tiles(members), scratch_path(spark, "tiles"))
    links = verified(tiles)
    linked = connected_components(links)
    large = tiles.where("tiles > 1").select("component", "set_id", "doc_id").distinct()
    if not large.isEmpty():
        rest = materialize(_open_tiles(large, linked), scratch_path(spark, "open-tiles"))
        if not rest.isEmpty():
            linked = connected_components(links.union(verified(rest)))
    groups = distinct_sets.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id"))
    named = groups.join(groups.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component")
    return (sets.join(named.select("set_id", "component_id"), "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` linked at a Jaccard similarity of 0.9 over three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, threshold=0.9)
