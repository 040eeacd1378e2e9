"""Best-fit-decreasing packing of tokenized documents into fixed-length sequences.

Best fit decreasing takes the pieces from long to short and puts each into the
open sequence with the least room that still holds it.  Pieces of one length
are interchangeable, so the whole table is packed by its table of lengths: for
a length, as many pieces as possible go into the tightest open sequences at
once.  A segment tree over the remaining capacities finds those sequences in
logarithmic time.  The plan has at most a few rows for each pair of lengths,
whatever the number of documents, and the tasks then look up the place of each
piece by its length and its number within that length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.llm.common import documents, running_total, stage_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
SPECIAL_TEXT = "<|endoftext|>"
# How the vocabulary's texts are split before pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES_SCHEMA = "doc_id long, piece int, start long, length int, ids_crc32 long"


# White space of this length overflows the stack of the faster encoder's pattern search.
LONG_SPACE = 100_000


@cache
def _full_tokenizer(folder: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


@cache
def byte_pair_encoder(folder: str) -> Callable[[str], list[int]]:
    """Token ids by the vocabulary ``byte_bpe_50k`` in ``folder``.

    The vocabulary comes in two forms.  The rank table encodes several times
    faster and gives the same ids.  The other form is loaded only for texts that
    spell out the special token, which has an id of its own there, and for texts
    with very long white space.
    """
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    long_space = re.compile(rf"\s{{{LONG_SPACE}}}")

    def encode(text: str) -> list[int]:
        if SPECIAL_TEXT in text or (len(text) >= LONG_SPACE and long_space.search(text)):
            return _full_tokenizer(folder).encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def token_pieces(docs: DataFrame, tokenizer_dir: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``most`` tokens of every document, with its end token.

    Every piece but a document's first is full.  A null text is an empty one:
    one piece that holds only the end token.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_encoder(tokenizer_dir)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*encode(text.as_py() or ""), END_OF_DOCUMENT], dtype="<u4")
                first = len(ids) % most or most
                starts = [0, *range(first, len(ids), most)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), _PIECE_TYPES)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES_SCHEMA)


_PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64())


class OpenCapacities:
    """Segment tree over capacities: finds the smallest one in use from a bound on."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.used = [False] * (2 * self.leaves)

    def mark(self, capacity: int, used: bool) -> None:
        node = capacity + self.leaves
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def tightest(self, least: int) -> int | None:
        node = least + self.leaves
        while not self.used[node]:
            while node % 2:  # a right child has nothing larger beside it
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_plan(counts: dict[int, int], most: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Packs ``counts[length]`` pieces of each length; one row per run of pieces.

    A row ``(length, first, sequence, offset)`` says that the pieces of that
    length numbered from ``first`` on, up to the next row's, go at ``offset``
    into the sequences numbered from ``sequence`` on, one each.
    """
    plan: list[tuple[int, int, int, int]] = []
    runs: dict[int, list[tuple[int, int]]] = {}  # remaining capacity: runs of sequences as (first, count)
    tree = OpenCapacities(most)
    sequences = 0

    def put(length: int, first: int, count: int, sequence: int, capacity: int) -> None:
        plan.append((length, first, sequence, most - capacity))
        if rest := capacity - length:
            runs.setdefault(rest, []).append((sequence, count))
            tree.mark(rest, True)

    for length in sorted(counts, reverse=True):
        done = 0
        while done < counts[length]:
            left = counts[length] - done
            capacity = tree.tightest(length)
            if capacity is None:
                # No open sequence has room: as many new ones as this length fills up.
                fresh = max(1, left // (most // length))
                runs.setdefault(most, []).append((sequences, fresh))
                tree.mark(most, True)
                sequences += fresh
                continue
            sequence, count = runs[capacity].pop()
            # A sequence that holds several of these pieces takes them all before the next one.
            filled = max(1, left // (capacity // length))
            if count > filled:
                runs[capacity].append((sequence + filled, count - filled))
                count = filled
            if not runs[capacity]:
                tree.mark(capacity, False)
            put(length, done, count, sequence, capacity)
            done += count
    return np.array(plan, dtype=np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    ``pieces`` is read several times, so it should be a stored table.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = best_fit_plan(counts, most)
    numbered = running_total(pieces, "length", F.lit(1), ["doc_id", "piece", "ids_crc32"], "number")
    starts = plan[:, 0] << 44 | plan[:, 1]
    order = np.argsort(starts)
    starts, plan = starts[order], plan[order]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch["length"].to_numpy().astype(np.int64), batch["number"].to_numpy()
            row = plan[np.searchsorted(starts, length << 44 | number, side="right") - 1]
            batch = batch.drop_columns(["number"])
            batch = batch.append_column("sequence_id", pa.array(row[:, 2] + number - row[:, 1]))
            yield batch.append_column("offset", pa.array(row[:, 3]))

    return numbered.mapInArrow(place, f"{PIECES_SCHEMA}, sequence_id long, offset long")


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place of every piece of every document; the tokenizer folder is ``TOKENIZER_DIR``."""
    pieces = token_pieces(docs, os.environ["TOKENIZER_DIR"])
    return pack(stage_table(pieces, "token-pieces")).withColumn("length", F.col("length").cast("long"))


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the table packed into sequences of 1024 tokens."""
    return pack_documents(spark, documents(spark, tables_dir), tables_dir)
