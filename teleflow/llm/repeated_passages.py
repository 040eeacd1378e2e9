"""Passages that repeat anywhere in the corpus, found by fingerprints of windows.

A passage repeats if a window of ``depth`` bytes also starts elsewhere.  Windows
are grouped by hashes in three passes, and a pass only takes on windows that the
one before left in groups of two or more:

1. The fingerprint of a window is its stretch of half the bytes with the smallest
   hash (winnowing).  Equal windows have equal fingerprints, and neighbouring
   windows mostly share theirs, so whole runs of windows are grouped as one row.
2. Runs are grouped by their whole text.  Runs with equal texts are repeated from
   end to end and need no further pass.
3. The windows of the other runs are grouped by their own hash.  Groups of two or
   more are the repeated windows.

Suffixes are not put in order, which would take a row for every byte.  Hashes
have 64 bits.  A window may start at any byte, never crosses documents, and may
overlap the one it repeats.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.llm.common import MOST_NAMES, documents, stage_table, works_on
from teleflow.llm.hashing import StretchHashes, mix, text_groups
from teleflow.sources.lookup import bounded_broadcast

DEPTH = 400
# Training texts lose passages of 50 words; in English these hardly ever take fewer bytes.
PASSAGE_BYTES = 250
WINDOWS_PER_SLICE = 2_000_000

RUNS_SCHEMA = "text_id long, gram long, whole long, first int, count int"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each place on."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1 : width - 1 + count])


def suffix_runs(data: np.ndarray, offsets: np.ndarray, depth: int = DEPTH) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring suffixes with the same fingerprint.

    Returns the text, fingerprint, hash of the covered bytes, first suffix (within
    its text) and number of suffixes of each run.
    """
    gram = depth // 2
    if len(data) < depth:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    hashes = StretchHashes(data)
    grams = hashes.every(gram)
    bits = np.uint64(len(grams).bit_length())
    # The place in the low bits makes the leftmost of equal grams the smallest.
    ranked = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    least = _sliding_least(ranked, depth - gram + 1) & ((np.uint64(1) << bits) - np.uint64(1))
    lengths = np.diff(offsets)
    opens, closes = offsets[:-1][lengths >= depth], offsets[1:][lengths >= depth] - depth + 1
    edges = np.zeros(len(least) + 1, dtype=np.int8)
    np.add.at(edges, opens, 1)
    np.add.at(edges, closes, -1)
    inside = np.cumsum(edges[:-1]).astype(bool)
    changed = np.ones(len(least), dtype=bool)
    changed[1:] = least[1:] != least[:-1]
    changed[opens] = True
    first = np.flatnonzero(changed & inside)
    ends = np.zeros(len(least) + 1, dtype=bool)
    ends[:-1] |= changed
    ends[closes] = True
    ends[-1] = True
    stops = np.flatnonzero(ends)
    last = stops[np.searchsorted(stops, first, side="right")]
    text = np.searchsorted(offsets, first, side="right") - 1
    whole = hashes(first, last + depth - 1) + mix((last - first).astype(np.uint64))
    return text, grams[least[first]].view(np.int64), whole.view(np.int64), first - offsets[text], last - first


def _with_text_id(docs: DataFrame) -> DataFrame:
    """Documents with a name for their text; documents with equal texts fare alike."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumns({"text": text, "text_id": F.xxhash64(text, F.octet_length(text))})


def _runs(texts: DataFrame, depth: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["text_id"].to_numpy()
            for row, data, offsets in text_groups(batch["text"]):
                text, gram, whole, first, count = suffix_runs(data, offsets, depth)
                columns = [names[row + text], gram, whole, first.astype(np.int32), count.astype(np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], names=["text_id", "gram", "whole", "first", "count"]
                )

    return texts.select("text_id", "text").mapInArrow(find, RUNS_SCHEMA)


def _equal_windows(texts: DataFrame, open_runs: DataFrame, depth: int) -> DataFrame:
    """Runs of suffixes whose windows repeat, among the suffixes of ``open_runs``."""
    total = open_runs.agg(F.sum("count")).first()[0] or 0
    slices = max(1, math.ceil(total / WINDOWS_PER_SLICE))
    wanted = open_runs.groupBy("text_id").agg(F.collect_list(F.struct("first", "count", "gram")).alias("runs"))

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            # Copies of a text have the same windows, so one of them speaks for all.
            fresh = []
            for name in batch["text_id"].to_pylist():
                fresh.append(name not in seen)
                seen.add(name)
            batch = batch.filter(pa.array(fresh, pa.bool_()))
            names, runs = batch["text_id"].to_numpy(), batch["runs"]
            for row, data, offsets in text_groups(batch["text"]):
                windows = StretchHashes(data).every(depth)
                found, owners, places, parts = [], [], [], []
                for text, start in enumerate(offsets[:-1].tolist()):
                    pieces = runs[row + text].values
                    firsts, counts = pieces.field("first").to_numpy(), pieces.field("count").to_numpy()
                    # Equal windows have equal fingerprints, so these decide who meets whom.
                    grams = mix(pieces.field("gram").to_numpy().view(np.uint64)) >> np.uint64(32)
                    parts.append(np.repeat(grams * np.uint64(slices) >> np.uint64(32), counts))
                    for first, count in zip(firsts.tolist(), counts.tolist()):
                        found.append(windows[start + first : start + first + count])
                        places.append(np.arange(first, first + count, dtype=np.int32))
                        owners.append(np.full(count, text, dtype=np.int32))
                if not found:
                    continue
                window, place, owner = np.concatenate(found), np.concatenate(places), np.concatenate(owners)
                part = np.concatenate(parts)
                rows = []
                for number in np.unique(part).tolist():
                    chosen = part == number
                    own, index = np.unique(owner[chosen], return_inverse=True)
                    values = (window[chosen], place[chosen], index.astype(np.int32), names[row + own])
                    rows.append((number, *(value.tobytes() for value in values)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 4])],
                    names=["slice", "windows", "places", "owners", "texts"],
                )

    def match(parts: pd.DataFrame) -> pd.DataFrame:
        columns: list[list[np.ndarray]] = [[], [], []]
        for part in parts.itertuples():
            owner = np.frombuffer(part.owners, np.int32)
            columns[0].append(np.frombuffer(part.windows, np.uint64))
            columns[1].append(np.frombuffer(part.texts, np.int64)[owner])
            columns[2].append(np.frombuffer(part.places, np.int32))
        window, text, place = (np.concatenate(column) for column in columns)
        order = np.argsort(window, kind="stable")
        same = window[order[1:]] == window[order[:-1]]
        order = order[np.r_[same, False] | np.r_[False, same]]
        # Copies of one text report the same suffixes; these don't repeat each other here.
        order = order[np.lexsort((place[order], text[order], window[order]))]
        window, text, place = window[order], text[order], place[order]
        fresh = np.ones(len(order), dtype=bool)
        fresh[1:] = (window[1:] != window[:-1]) | (text[1:] != text[:-1]) | (place[1:] != place[:-1])
        window, text, place = window[fresh], text[fresh], place[fresh]
        same = window[1:] == window[:-1]
        repeated = np.r_[same, False] | np.r_[False, same] if len(window) else np.zeros(0, dtype=bool)
        text, place = text[repeated], place[repeated]
        order = np.lexsort((place, text))
        text, place = text[order], place[order]
        starts = np.ones(len(text), dtype=bool)
        starts[1:] = (text[1:] != text[:-1]) | (place[1:] != place[:-1] + 1)
        counts = np.diff(np.r_[np.flatnonzero(starts), len(text)]).astype(np.int32)
        return pd.DataFrame({"text_id": text[starts], "first": place[starts], "count": counts})

    names = bounded_broadcast(stage_table(open_runs.select("text_id").distinct(), "open-texts"), MOST_NAMES)
    texts = texts.select("text_id", "text").join(names, "text_id", "left_semi")
    hashed = texts.join(wanted, "text_id").select("text_id", "text", "runs").mapInArrow(
        hash_windows, "slice int, windows binary, places binary, owners binary, texts binary"
    )
    return hashed.groupBy("slice").applyInPandas(match, "text_id long, first int, count int")


def repeated_windows(texts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``(text_id, first, count)``: runs of suffixes that start a repeated window."""
    runs = stage_table(_runs(texts, depth), "suffix-runs")
    again = runs.groupBy("gram").agg(F.count(F.lit(1)).alias("runs")).where("runs > 1").select("gram")
    runs = stage_table(runs.join(again, "gram", "left_semi"), "repeated-runs")
    example = F.min(F.struct("text_id", "first", "count")).alias("example")
    classes = runs.groupBy("gram", "whole").agg(F.count(F.lit(1)).alias("copies"), example)
    several = classes.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("gram")
    classes = stage_table(classes, "suffix-classes")
    whole = runs.join(classes.where("copies > 1").select("gram", "whole"), ["gram", "whole"], "left_semi")
    open_runs = stage_table(classes.join(several, "gram", "left_semi").select("gram", "example.*"), "open-runs")
    return whole.select("text_id", "first", "count").union(_equal_windows(texts, open_runs, depth))


def runs_by_text(texts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """The different ``runs`` of each ``text_id``; their number depends on the text's length, not on its copies."""
    return repeated_windows(texts, depth).groupBy("text_id").agg(F.collect_set(F.struct("first", "count")).alias("runs"))


def _with_runs(texts: DataFrame, found: DataFrame) -> DataFrame:
    """``texts`` with their ``runs`` in ``found`` or null; texts without any stay where they are."""
    if found.limit(MOST_NAMES + 1).count() > MOST_NAMES:
        return texts.join(found, "text_id", "left")
    names = F.broadcast(found.select("text_id"))
    others = texts.join(names, "text_id", "left_anti").withColumn("runs", F.lit(None).cast(found.schema["runs"].dataType))
    return texts.join(names, "text_id", "left_semi").join(found, "text_id").unionByName(others)


def _covered(data: bytes, runs: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of ``data`` that the windows of ``runs`` cover."""
    edges = np.zeros(len(data) + 1, dtype=np.int64)
    first, count = runs.field("first").to_numpy(), runs.field("count").to_numpy()
    np.add.at(edges, first, 1)
    np.add.at(edges, first + count + depth - 1, -1)
    inside = np.r_[False, np.cumsum(edges)[:-1] > 0, False]
    return np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])


def _whole_characters(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches widened so that none starts or ends within a UTF-8 character."""
    inner = np.r_[np.frombuffer(data, np.uint8) & 0xC0 == 0x80, False]
    inner[0] = False
    for _ in range(3):
        starts, ends = starts - inner[starts], ends + inner[ends]
    return starts, ends


def without_repeats(
    docs: DataFrame, keep: list[str], whole_characters: bool = False, depth: int = DEPTH
) -> DataFrame:
    """Columns ``keep`` of ``docs`` with the bytes left of each text and what was removed.

    Every byte in a window of ``depth`` bytes that also starts elsewhere is
    removed from all its places, and with ``whole_characters`` also the rest of
    a character that is removed in part.  Texts shorter than that stay, and a
    null text is an empty one.
    """
    texts = _with_text_id(docs.select(*dict.fromkeys([*keep, "text"])))
    # Stored, so that the texts moved to find the runs are gone before texts move again.
    marked = _with_runs(texts, stage_table(runs_by_text(texts, depth), "repeated-windows"))
    kept = [name for name in keep if name != "text"]
    schema = docs.select(*kept).schema
    for name, kind in (("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), ("rest", "binary")):
        schema = schema.add(name, kind)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch["text"], batch["runs"]):
                data = text.as_buffer().to_pybytes()
                size, spans = len(data), 0
                if runs.is_valid:
                    starts, ends = _covered(data, runs.values, depth)
                    if whole_characters:
                        starts, ends = _whole_characters(data, starts, ends)
                    spans = len(starts)
                    bounds = zip([0, *ends.tolist()], [*starts.tolist(), size])
                    data = b"".join([data[low:high] for low, high in bounds])
                rows.append((size, size - len(data), spans, data))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), [*[pa.int64()] * 3, pa.binary()])]
            yield pa.RecordBatch.from_arrays(
                [*[batch[name] for name in kept], *columns], names=[*kept, "n_bytes", "n_removed", "n_spans", "rest"]
            )

    return marked.select(*kept, "text", "runs").mapInArrow(cut, schema)


def repeated_passages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from every document, and the hash of what stays."""
    cut = without_repeats(documents(spark, tables_dir), ["doc_id"])
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))


@works_on("text", "n_chars")
def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with repeated passages of ``PASSAGE_BYTES`` or more cut from the texts; every document stays.

    A character of which a part is removed goes as a whole.
    """
    cut = without_repeats(docs, docs.columns, whole_characters=True, depth=PASSAGE_BYTES)
    columns = {"text": F.make_valid_utf8(F.col("rest").cast("string"))}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length("text").cast("long")
    return cut.withColumn("text", columns.pop("text")).withColumns(columns).select(*docs.columns)
