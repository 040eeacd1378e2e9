"""Documents with similar word shingles, joined by set size.

Documents are sets of shingles and link when the Jaccard similarity of their
sets reaches a threshold.  Documents with equal sets are one node from the
start.  Similar nodes are found by what they must have in common:

* Small sets: two similar small sets share a subset whose size follows from
  theirs, so all subsets of these few sizes are enumerated and nodes that
  share one are compared.
* Large sets: two similar sets share at least one of their first few shingles
  in any fixed order, so only these go into inverted lists.  Shingles of few
  documents come first in it, which keeps the lists short.

The boundary is the largest size for which enumerating costs less than
scanning lists, given the lengths of the lists.

In a list of many nodes (copies of one text, say) each node is first compared
with a few others only.  That joins most of the list into few components, and
then just the nodes of different components remain to be compared, so no link
between components is lost and no group of copies is expanded into all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teleflow.llm.common import documents, stage_table, works_on
from teleflow.llm.hashing import StretchHashes, mix, text_groups
from teleflow.operators.graph import connected_components
from teleflow.sources.lookup import bounded_broadcast

SHINGLE_WORDS = 5
# Similarity from which documents link, in percent.
THRESHOLD = 75

# A shingle counts as frequent from this many nodes on.  At most MOST_FREQUENT
# shingles (12 bytes each) go to every task; the choice affects only the order
# of shingles and so the cost, not which documents link.
FREQUENT = 4
MOST_FREQUENT = 1_000_000
# Lists up to this length are compared pair by pair right away.
SHORT_LIST = 4
NEIGHBOURS = 3
# Rounds in which members of different components meet a few others before all do.
MEETINGS = 2
LARGEST_ENUMERATED = 12
POSTINGS_PER_SLICE = 300_000
# A sketch of a set has two to this power bins, one bit each.
SKETCH_BITS = 10

_GAPS = np.isin(np.arange(256), [32, *range(9, 14)])
_PLACES = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def _distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; sorting beats ``np.unique`` on short arrays."""
    values = np.sort(values)
    keep = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The set of shingle hashes of each text, in ascending order."""
    for _, data, offsets in text_groups(column):
        gap = _GAPS[data]
        before = np.r_[True, gap[:-1]] if len(gap) else gap
        after = np.r_[gap[1:], True] if len(gap) else gap
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        before[inner], after[inner - 1] = True, True
        starts, ends = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
        words = StretchHashes(data, ignore_case=True)(starts, ends)
        count = max(0, len(words) - SHINGLE_WORDS + 1)
        shingles = np.zeros(count, dtype=np.uint64)
        for k in range(SHINGLE_WORDS if count else 0):
            shingles += words[k : k + count] * _PLACES[k]
        shingles = mix(shingles)
        first = np.searchsorted(starts, offsets)
        for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
            if high - low >= SHINGLE_WORDS:
                yield _distinct(shingles[low : high - SHINGLE_WORDS + 1])
            elif high > low:
                # Too short for a shingle: all its words as one.
                yield mix((words[low:high] * _PLACES[: high - low]).sum(keepdims=True) + np.uint64(high - low))
            else:
                yield np.zeros(0, dtype=np.uint64)


def set_name(shingles: np.ndarray) -> int:
    """A number for a set; equal sets have equal names."""
    return int(mix(shingles.sum(keepdims=True) + mix(np.array([len(shingles)], dtype=np.uint64))).view(np.int64)[0])


def least_overlap(size: int) -> int:
    """Shingles that a set of ``size`` shares at least with any similar set."""
    return -(-THRESHOLD * size // 100)


def shared_sizes(size: int) -> range:
    """Subset sizes to enumerate: for each smaller or equal partner, what both must share."""

    def needed(smaller: int) -> int:
        return -(-2 * THRESHOLD * smaller // (100 + THRESHOLD))

    return range(needed(least_overlap(size)), needed(size) + 1)


@cache
def subsets(size: int) -> list[np.ndarray]:
    return [np.array(list(combinations(range(size), k))) for k in shared_sizes(size)]


def enumeration_limit(list_length: float) -> int:
    """Largest set size for which enumerating subsets costs less than scanning lists."""
    limit = 0
    for size in range(1, LARGEST_ENUMERATED + 1):
        scanned = (size - least_overlap(size) + 1) * list_length
        if sum(math.comb(size, k) for k in shared_sizes(size)) > max(scanned, size):
            break
        limit = size
    return limit


def document_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row_name``, ``n_shingles`` and ``node``, the name of the set (null if empty), of every document."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_name(s) if len(s) else None) for s in shingle_sets(batch["text"])]
            sizes, nodes = zip(*sets) if sets else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row_name"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())],
                names=["doc_id", "row_name", "n_shingles", "node"],
            )

    named = _texts(docs).withColumn("row_name", _row_name())
    return named.mapInArrow(name, "doc_id long, row_name long, n_shingles long, node long")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _row_name() -> Column:
    """A number for id and text of a row; ids alone may be null or shared by different texts."""
    return F.xxhash64("doc_id", "text")


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Shingles of many different sets, their counts, and the mean length of the list a shingle is in.

    Tasks count the shingles of all their documents and report those they met
    several times.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {set_name(s): s for s in shingle_sets(batch["text"])}
            shingles = np.sort(np.concatenate([np.zeros(0, np.uint64), *seen.values()]))
            starts = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]][: len(shingles)])
            found, counts = shingles[starts], np.diff(np.r_[starts, len(shingles)])
            often = counts >= 2
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[often].view(np.int64)), pa.array(counts[often].astype(np.int64))],
                names=["shingle", "n"],
            )

    totals = (
        _texts(docs)
        .mapInArrow(count, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= FREQUENT)
        .orderBy(F.desc("n"), "shingle")
        .limit(MOST_FREQUENT)
        .toPandas()
    )
    counts = totals["n"].to_numpy(dtype=float)
    length = float((counts**2).sum() / counts.sum()) if len(counts) else 1.0
    shingles = totals["shingle"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], counts[order].astype(np.float32), length


def _keys(shingles: np.ndarray, frequent: np.ndarray, counts: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes under which a set is listed: subsets of small sets, first shingles of the others.

    Each comes with the number of the set's shingles that precede it in the
    common order (0 for subsets).
    """
    size, keys, places = len(shingles), [], []
    if size <= limit:
        for chosen in subsets(size):
            keys.append(mix(mix(shingles)[chosen].sum(axis=1) + np.uint64(chosen.shape[1])))
            places.append(np.zeros(len(chosen), dtype=np.int32))
    if size > limit or 100 * size >= THRESHOLD * (limit + 1):
        if len(frequent):
            place = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
            shingles = shingles[np.argsort(np.where(frequent[place] == shingles, counts[place], 0), kind="stable")]
        keys.append(shingles[: size - least_overlap(size) + 1].copy())
        places.append(np.arange(len(keys[-1]), dtype=np.int32))
    return np.concatenate(keys), np.concatenate(places)


LISTS_SCHEMA = "a long, b long, list long, size long, place long"


def candidate_lists(docs: DataFrame, frequent: np.ndarray, counts: np.ndarray, limit: int, slices: int) -> DataFrame:
    """Nodes to compare: rows ``(a, b)``, where ``list`` is null.

    The members of long lists follow as rows ``(a, list, size, place)``.
    """
    frequent_everywhere = docs.sparkSession.sparkContext.broadcast((frequent, counts))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 2_500) for whole in batches for at in range(0, len(whole), 2_500)):
            nodes: dict[int, int] = {}
            keys, places = [], []
            for shingles in shingle_sets(batch["text"]):
                node = set_name(shingles)
                if len(shingles) and node not in nodes:
                    nodes[node] = len(shingles)
                    own_keys, own_places = _keys(shingles, *frequent_everywhere.value, limit)
                    keys.append(own_keys)
                    places.append(own_places)
            if not keys:
                continue
            names, sizes = np.array(list(nodes)), np.array(list(nodes.values()), dtype=np.int32)
            owner = np.repeat(np.arange(len(keys), dtype=np.int32), [len(k) for k in keys])
            listed, places = np.concatenate(keys), np.concatenate(places)
            part = (listed >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(slices + 1, dtype=np.uint64))
            rows = []
            for number, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])):
                if high > low:
                    chosen = order[low:high]
                    own, index = np.unique(owner[chosen], return_inverse=True)
                    parts = (listed[chosen], places[chosen], index.astype(np.int32), names[own], sizes[own])
                    rows.append((number, *(x.tobytes() for x in parts)))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 5])]
            yield pa.RecordBatch.from_arrays(columns, names=["slice", "keys", "places", "owners", "nodes", "sizes"])

    postings = _texts(docs).mapInArrow(post, "slice int, keys binary, places binary, owners binary, nodes binary, sizes binary")
    return postings.groupBy("slice").applyInPandas(_match_lists, LISTS_SCHEMA)


def _match_lists(postings: pd.DataFrame) -> pd.DataFrame:
    """Pairs from one slice of all lists."""
    columns: list[list[np.ndarray]] = [[], [], [], []]
    for row in postings.itertuples():
        owner = np.frombuffer(row.owners, np.int32)
        values = (
            np.frombuffer(row.keys, np.uint64),
            np.frombuffer(row.nodes, np.int64)[owner],
            np.frombuffer(row.sizes, np.int32)[owner],
            np.frombuffer(row.places, np.int32),
        )
        for column, value in zip(columns, values):
            column.append(value)
    key, node, size, place = (np.concatenate(column) for column in columns)
    # Only keys that occur again matter, and a node counts once in a list.
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    order = order[np.r_[same, False] | np.r_[False, same]]
    order = order[np.lexsort((place[order], node[order], key[order]))]
    if len(order):
        changed = (key[order[1:]] != key[order[:-1]]) | (node[order[1:]] != node[order[:-1]])
        order = order[np.r_[True, changed]]
    key, node, size, place = key[order], node[order], size[order].astype(np.int64), place[order].astype(np.int64)
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
    lengths = np.diff(np.r_[starts, len(key)])
    length, number = np.repeat(lengths, lengths), np.arange(len(key)) - np.repeat(starts, lengths)
    pairs = [np.zeros((0, 2), np.int64)]

    def compare(left: np.ndarray, right: np.ndarray) -> None:
        # If this is the first shingle that two sets share, they share at most what follows it.
        most = np.minimum(size[left] - place[left], size[right] - place[right])
        close = (100 + THRESHOLD) * most >= THRESHOLD * (size[left] + size[right])
        pairs.append(np.stack([node[left[close]], node[right[close]]], axis=1))

    for step in range(1, SHORT_LIST):
        left = np.flatnonzero((length <= SHORT_LIST) & (number + step < length))
        compare(left, left + step)
    long = np.flatnonzero(length > SHORT_LIST)
    # Long lists come in a few shuffled orders, so lists with the same nodes give the same pairs.
    for turn in range(NEIGHBOURS):
        order = long[np.lexsort((mix(node[long].view(np.uint64) + np.uint64(turn)), key[long]))]
        joined = key[order[1:]] == key[order[:-1]]
        compare(order[:-1][joined], order[1:][joined])
    found = np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0)
    pair_rows = pd.DataFrame({"a": found[:, 0], "b": found[:, 1]}, dtype="Int64")
    list_rows = pd.DataFrame(
        {"a": node[long], "list": key[long].view(np.int64), "size": size[long], "place": place[long]}, dtype="Int64"
    )
    return pd.concat([pair_rows, list_rows]).reindex(columns=["a", "b", "list", "size", "place"]).astype("Int64")


def compared_texts(docs: DataFrame, sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """A text, compressed, for each of the given ``node`` values.

    A compressed text takes a fraction of the room of its set of hashes, so
    texts are stored and moved, and sets are made again where they are compared.
    """
    chosen = sets.join(nodes, "node").groupBy("node").agg(F.min("row_name").alias("row_name")).select("row_name")
    chosen = bounded_broadcast(stage_table(chosen, "compared-documents"), MOST_FREQUENT)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        seen: set[int] = set()
        for batch in batches:
            nodes: dict[int, bytes] = {}
            for shingles, text in zip(shingle_sets(batch["text"]), batch["text"]):
                node = set_name(shingles)
                # Repeated rows have the same name; one text of a node is enough.
                if node not in seen:
                    seen.add(node)
                    nodes[node] = pack((text.as_py() or "").encode())
            columns = [pa.array(nodes.keys(), pa.int64()), pa.array(nodes.values(), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "packed"])

    texts = _texts(docs).withColumn("row_name", _row_name()).join(chosen, "row_name", "left_semi").select("text")
    return stage_table(texts.mapInArrow(packed, "node long, packed binary"), "compared-texts")


def similar(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Those of the node pairs ``(a, b)`` whose whole sets, from the texts in ``members``, reach the threshold."""

    def reaches(x: np.ndarray, y: np.ndarray) -> bool:
        common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
        return 100 * common >= THRESHOLD * (len(x) + len(y) - common)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in (whole.slice(at, 200) for whole in batches for at in range(0, len(whole), 200)):
            x, y = (
                shingle_sets(pa.array([unpack(text) for text in batch[side].to_pylist()], pa.large_binary()))
                for side in ("x", "y")
            )
            yield batch.select(["a", "b"]).filter(pa.array(map(reaches, x, y), pa.bool_()))

    # The pairs are small beside the texts, so they go to the texts and only texts in pairs move.
    pairs = stage_table(_near_pairs(stage_table(pairs.distinct(), "candidate-pairs"), members), "near-pairs")
    pairs = bounded_broadcast(pairs, MOST_FREQUENT)
    left = members.select(F.col("node").alias("a"), F.col("packed").alias("x")).join(pairs, "a")
    right = members.select(F.col("node").alias("b"), F.col("packed").alias("y")).join(pairs.select("b"), "b", "left_semi")
    both = left.join(right, "b").select("a", "b", "x", "y")
    return stage_table(both.mapInArrow(compare, "a long, b long"), "links")


def _open_lists(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Members, with their component ``part``, of the lists that hold several components."""
    named = members.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    named = stage_table(named.drop("component"), "long-lists")
    spread = named.groupBy("list").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high")
    return stage_table(named.join(spread.select("list"), "list", "left_semi"), "open-lists")


def _can_be_similar(size: Column, place: Column, other_size: Column, other_place: Column) -> Column:
    """Whether two members of a list reach the threshold if the list's shingle is the first that they share."""
    most = F.least(size - place, other_size - other_place)
    return (100 + THRESHOLD) * most >= THRESHOLD * (size + other_size)


def _next_apart(open_lists: DataFrame, meeting: int) -> DataFrame:
    """Each member of an open list with the next ones in a few shuffled orders.

    Only pairs of different components that can be similar are returned.
    """
    met = []
    for turn in range(NEIGHBOURS):
        order = Window.partitionBy("list").orderBy(F.xxhash64(F.lit(meeting), F.lit(turn), "node"), "node")
        pair = open_lists.select(
            F.col("node").alias("x"),
            F.lead("node").over(order).alias("y"),
            "part",
            F.lead("part").over(order).alias("other"),
            _can_be_similar(
                F.col("size"), F.col("place"), F.lead("size").over(order), F.lead("place").over(order)
            ).alias("close"),
        )
        pair = pair.where("part <> other AND close")
        met.append(pair.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
    return reduce(DataFrame.union, met)


def sketches(texts: DataFrame) -> DataFrame:
    """``node``, ``sketch`` and ``total`` of the given texts.

    The sketch holds the bins that an odd number of the set's shingles fall into,
    and ``total`` is the number of these shingles.
    A shingle that only one of two sets holds changes one bin, so two sets
    differ in at least as many shingles as their sketches differ in bins.
    """

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in (whole.slice(at, 200) for whole in batches for at in range(0, len(whole), 200)):
            unpacked = pa.array([unpack(text) for text in batch["packed"].to_pylist()], pa.large_binary())
            bins = [np.bincount(s >> np.uint64(64 - SKETCH_BITS), minlength=1 << SKETCH_BITS) for s in shingle_sets(unpacked)]
            drawn = [np.packbits(b & 1).view(np.int64) for b in bins]
            columns = [batch["node"], pa.array(drawn, pa.list_(pa.int64())), pa.array([b.sum() for b in bins], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "sketch", "total"])

    return texts.mapInArrow(draw, "node long, sketch array<long>, total long").distinct()


def _sketches_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Sketches of the given ``node`` values; the values go to the texts, so no text moves."""
    nodes = bounded_broadcast(stage_table(nodes.distinct(), "sketched-nodes"), MOST_FREQUENT)
    return sketches(texts.join(nodes, "node", "left_semi"))


def _near(sketch: str, total: str, other_sketch: str, other_total: str) -> Column:
    """Whether two sets may reach the threshold, judged by their sketches."""
    bins = [F.bit_count(F.col(sketch)[i].bitwiseXOR(F.col(other_sketch)[i])) for i in range((1 << SKETCH_BITS) // 64)]
    return (100 + THRESHOLD) * reduce(Column.__add__, bins) <= (100 - THRESHOLD) * (F.col(total) + F.col(other_total))


def _near_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The node pairs ``(a, b)`` that may reach the threshold; sketches take far less room to compare than texts."""
    drawn = stage_table(_sketches_of(pairs.select(F.col("a").alias("node")).union(pairs.select("b")), texts), "sketches")
    both = pairs.join(drawn.toDF("a", "x", "x_total"), "a").join(drawn.toDF("b", "y", "y_total"), "b")
    return both.where(_near("x", "x_total", "y", "y_total")).select("a", "b")


def _all_apart(open_lists: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs of members of a list that are of different components and can be similar.

    Sketches rule out nearly all pairs below the threshold, so few texts are compared in full.
    """
    drawn = stage_table(open_lists.join(_sketches_of(open_lists.select("node"), texts), "node"), "sketched-lists")
    others = drawn.toDF(*[c if c == "list" else f"other_{c}" for c in drawn.columns])
    close = _can_be_similar(*map(F.col, ("size", "place", "other_size", "other_place")))
    near = _near("sketch", "total", "other_sketch", "other_total")
    pairs = drawn.join(others, "list").where((F.col("part") < F.col("other_part")) & close & near)
    return pairs.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest id among the documents reachable by links.
    Documents without words link with nothing, and ``docs`` is read several times.
    """
    sets = stage_table(document_sets(docs), "shingle-sets")
    frequent, counts, list_length = frequent_shingles(docs)
    postings = sets.agg(F.sum("n_shingles")).first()[0] or 0
    slices = max(1, math.ceil(postings * (1 - THRESHOLD / 100) / POSTINGS_PER_SLICE))
    found = stage_table(
        candidate_lists(docs, frequent, counts, enumeration_limit(list_length), slices), "candidate-lists"
    )
    nodes = found.select(F.col("a").alias("node")).union(found.where("list IS NULL").select("b")).distinct()
    texts = compared_texts(docs, sets, nodes)
    links = similar(found.where("list IS NULL").select("a", "b"), texts)
    members = found.where("list IS NOT NULL").withColumnRenamed("a", "node").drop("b")
    for meeting in range(MEETINGS + 1):
        open_lists = _open_lists(members, connected_components(links))
        rest = _all_apart(open_lists, texts) if meeting == MEETINGS else _next_apart(open_lists, meeting)
        links = stage_table(links.union(similar(rest, texts)), "links")
        members = open_lists.drop("part")
    return _with_components(sets, connected_components(links))


def _with_components(sets: DataFrame, parts: DataFrame) -> DataFrame:
    named = sets.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    named = stage_table(named.select("doc_id", "n_shingles", "part"), "document-parts")
    smallest = named.where(F.col("part").isNotNull()).groupBy("part").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "part", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def similar_documents_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of similar documents of every document."""
    return similar_groups(documents(spark, tables_dir))


@works_on("doc_id", "text")
def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with one row of each group of similar documents: that with the smallest ``doc_id``.

    Rows are told apart by a number of their own, so ids may be null, repeated
    or shared by different texts.  All documents without words stay.
    """
    rows = stage_table(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = similar_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_group"))
    members = stage_table(rows.select("_row", "doc_id").join(groups, "_row"), "group-members")
    # Rows without an id come last.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    kept = members.groupBy("_group").agg(first.alias("first")).select("first._row")
    dropped = stage_table(members.join(kept, "_row", "left_anti").select("_row"), "dropped-rows")
    return rows.join(bounded_broadcast(dropped, MOST_FREQUENT), "_row", "left_anti").select(*docs.columns)
