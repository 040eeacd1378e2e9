"""Near copies of documents by SimHash fingerprints.

The fingerprint of a text has 64 bits; each is the majority of that bit over
the hashes of all its word shingles, so similar texts differ in few bits.
Documents link when their fingerprints differ in at most ``MOST_DIFFERENT``.

Links are found with an index in Gray order.  Neighbours in that order differ
in few bits, so a group of neighbours agrees in many.  What a group agrees in
is stored once, in the node above it, and a search adds up the differences on
its way down.  It leaves a group as soon as they exceed the limit, and takes
it whole when even its open bits can't exceed it.

The different fingerprints are sorted and cut into blocks, each with an index
of its own.  The bits that a block agrees in decide which fingerprints of
other blocks have to search it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.llm.common import documents, stage_table
from teleflow.operators.graph import connected_components

SHINGLE_WORDS = 3
MOST_DIFFERENT = 3
HASH_SEED = 42

# A table is cut into about 64 blocks, within these numbers of fingerprints a block.
BLOCKS = 64
SMALLEST_BLOCK = 20_000
LARGEST_BLOCK = 1_000_000
ROW_PRINTS = 1_000
# Children of a node, and pairs of fingerprint and node looked at together.
FAN_OUT = 4
PAIRS_AT_ONCE = 200_000


def fingerprint(text: bytes) -> int:
    """Fingerprint of a text in UTF-8, as a signed number; 0 without words."""
    # These methods of bytes treat A-Z and ASCII white space only.
    words = text.lower().split()
    if not words:
        return 0
    last = max(1, len(words) - SHINGLE_WORDS + 1)
    ones = np.zeros(64, dtype=np.int64)
    for low in range(0, last, 100_000):
        part = words[low : min(low + 100_000, last) + SHINGLE_WORDS - 1]
        shingles = zip(*(part[k:] for k in range(SHINGLE_WORDS))) if len(part) >= SHINGLE_WORDS else [part]
        hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), HASH_SEED) for shingle in shingles]
        octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def document_prints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint, of every row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].fill_null("").cast(pa.binary())
            prints = pa.array((fingerprint(text.as_py()) for text in texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], prints], names=["doc_id", "print"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(read, "doc_id long, print long")


def gray_place(prints: np.ndarray) -> np.ndarray:
    """Place of each fingerprint in Gray order, as signed numbers in the same order."""
    place = prints.copy()
    for step in (1, 2, 4, 8, 16, 32):
        place ^= place >> np.uint64(step)
    return (place ^ np.uint64(1 << 63)).view(np.int64)


class GrayIndex:
    """Search tree over different fingerprints."""

    def __init__(self, prints: np.ndarray):
        self.members = prints = prints[np.argsort(gray_place(prints))]
        # From the leaves up: the bits set in all members of a node, and in any of them.
        levels = [(prints, prints)]
        while len(levels[-1][0]) > FAN_OUT:
            firsts = np.arange(0, len(levels[-1][0]), FAN_OUT)
            levels.append(tuple(f.reduceat(v, firsts) for f, v in zip((np.bitwise_and, np.bitwise_or), levels[-1])))
        agreed = [~(every ^ some) for every, some in levels]
        self.patterns = [every for every, _ in levels]
        self.open_bits = [np.bitwise_count(~mask) for mask in agreed]
        # A node keeps only the agreed bits that the node above it doesn't have.
        above = [np.repeat(mask, FAN_OUT)[: len(below)] for below, mask in zip(agreed, agreed[1:])]
        self.masks = [mask & ~upper for mask, upper in zip(agreed, above)] + agreed[-1:]

    def within(self, queries: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places ``(query, member)`` of fingerprints that differ in at most ``most`` bits.

        Of a group that is close as a whole, only the first member is returned.
        """
        top = len(self.patterns) - 1
        width = len(self.patterns[top])
        query = np.repeat(np.arange(len(queries)), width)
        work = [(top, query, np.tile(np.arange(width), len(queries)), np.zeros(len(query), dtype=np.uint8))]
        while work:
            level, query, node, differences = work.pop()
            if len(query) > PAIRS_AT_ONCE:
                half = len(query) // 2
                work += [(level, *(v[part] for v in (query, node, differences))) for part in (np.s_[:half], np.s_[half:])]
                continue
            other = (queries[query] ^ self.patterns[level][node]) & self.masks[level][node]
            differences = differences + np.bitwise_count(other)
            near = np.flatnonzero(differences <= most)
            query, node, differences = query[near], node[near], differences[near]
            whole = differences + self.open_bits[level][node] <= most
            if whole.any():
                yield query[whole], node[whole] * FAN_OUT**level
            if level and not whole.all():
                query, node, differences = (np.repeat(v[~whole], FAN_OUT) for v in (query, node, differences))
                node = node * FAN_OUT + np.arange(len(node)) % FAN_OUT
                real = node < len(self.patterns[level - 1])
                work.append((level - 1, query[real], node[real], differences[real]))


    def links(self, queries: np.ndarray) -> np.ndarray:
        """Pairs of a query and a member that join each query to all members close to it."""
        found = [np.stack([queries[q], self.members[m]]) for q, m in self.within(queries, MOST_DIFFERENT)]
        return np.concatenate([np.zeros((2, 0), dtype=np.uint64), *found], axis=1)

    def own_links(self) -> np.ndarray:
        """Pairs that join all members close to each other."""
        # Members of a group that is taken whole are linked through their neighbours.
        near = np.flatnonzero(np.bitwise_count(self.members[1:] ^ self.members[:-1]) <= MOST_DIFFERENT)
        found = np.stack([self.members[near], self.members[near + 1]])
        for low in range(0, len(self.members), ROW_PRINTS):
            links = self.links(self.members[low : low + ROW_PRINTS])
            found = np.stack(spanning_links(*np.concatenate([found, links], axis=1)))
        return found


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that join the same values: each to the smallest place of its group."""
    names, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    group = np.arange(len(names))
    while len(a):
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        np.minimum.at(group, high, low)
        while (group[group] != group).any():
            group = group[group]
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]
    moved = np.flatnonzero(group != np.arange(len(names)))
    return names[moved], names[group[moved]]


def gray_blocks(prints: DataFrame) -> DataFrame:
    """Different fingerprints in Gray order: ``block`` and up to ``ROW_PRINTS`` of its ``members`` a row.

    ``every`` and ``some`` have the bits set in all of them and in any.
    """

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = gray_place(batch["print"].to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([batch["print"], pa.array(place)], names=["print", "place"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            rows = []
            for low in range(0, len(batch), ROW_PRINTS):
                members = batch["print"].slice(low, ROW_PRINTS).to_numpy()
                block = batch["place"][0].as_py() if block is None else block
                every, some = np.bitwise_and.reduce(members), np.bitwise_or.reduce(members)
                rows.append({"block": block, "members": members.tobytes(), "every": int(every), "some": int(some)})
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    different = stage_table(prints.select("print").distinct().mapInArrow(placed, "print long, place long"), "places")
    count = different.count()
    size = min(max(count // BLOCKS, SMALLEST_BLOCK), LARGEST_BLOCK)
    ordered = different.repartitionByRange(max(1, -(-count // size)), "place").sortWithinPartitions("place")
    return stage_table(ordered.mapInArrow(packed, "block long, members binary, every long, some long"), "gray-blocks")


def close_prints(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between fingerprints that join all within ``MOST_DIFFERENT`` bits of each other.

    The driver holds two numbers for each block, and tasks one block each.
    """
    pieces = gray_blocks(prints)
    known = pieces.groupBy("block").agg(F.bit_and("every").alias("every"), F.bit_or("some").alias("some"))
    known = known.orderBy("block").toPandas()
    numbers = {block: number for number, block in enumerate(known["block"])}
    every, some = (known[name].to_numpy(dtype=np.int64).view(np.uint64) for name in ("every", "some"))
    agreed = ~(every ^ some)
    schema = pa.schema([("block", pa.int32()), ("asks", pa.bool_()), ("members", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own, members = numbers[row["block"]], np.frombuffer(row["members"], dtype=np.uint64)
                rows = [{"block": own, "asks": False, "members": row["members"]}]
                for other in range(len(every)):
                    # Of two blocks one searches the other, and each does so in half of the cases.
                    if other != own and (other > own) == ((other + own) % 2 == 0):
                        far = np.bitwise_count((members ^ every[other]) & agreed[other])
                        asking = members[far <= MOST_DIFFERENT]
                        if len(asking):
                            rows.append({"block": other, "asks": True, "members": asking.tobytes()})
                yield pa.RecordBatch.from_pylist(rows, schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, block_rows in groupby(rows, itemgetter("block")):
            # The members of a block come first, then those of other blocks that ask for them.
            for asks, some in groupby(block_rows, itemgetter("asks")):
                parts = (np.frombuffer(row["members"], dtype=np.uint64) for row in some)
                if asks:
                    yield from (_link_batch(index.links(queries)) for queries in parts)
                else:
                    index = GrayIndex(np.concatenate(list(parts)))
                    yield _link_batch(index.own_links())

    sent = pieces.select("block", "members").mapInArrow(send, "block int, asks boolean, members binary")
    sent = sent.repartitionByRange(max(1, len(known)), "block").sortWithinPartitions("block", "asks")
    return stage_table(sent.mapInArrow(search, "a long, b long"), "print-links")


def _link_batch(links: np.ndarray) -> pa.RecordBatch:
    a, b = spanning_links(*links)
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id among the rows reachable by links, null
    if none of them has an id.  Null and empty texts have fingerprint 0 and link
    like others.  Repeated rows stay, other columns are ignored, and an empty
    table gives an empty result.
    """
    rows = stage_table(document_prints(docs), "fingerprints")
    parts = connected_components(close_prints(rows))
    firsts = rows.groupBy("print").agg(F.min("doc_id").alias("first")).join(parts, F.col("print") == F.col("node"), "left")
    firsts = stage_table(firsts.select("print", "first", F.coalesce("component", "print").alias("part")), "print-parts")
    smallest = firsts.groupBy("part").agg(F.min("first").alias("component_id"))
    named = firsts.join(smallest, "part").select("print", "component_id")
    return rows.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_copies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_copies(documents(spark, tables_dir))
