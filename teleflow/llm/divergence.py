"""How the sources of each language differ in the terms they use.

Every task folds whole documents into stripes: for each language and term, in
how many documents it occurs and how often in each source.  Stripes are handed
on when they fill the task's room, merged by key, and the merged ones give the
divergences directly: of each pair of sources, and of each source from its
language by term.

Shares of terms are whole numbers of a billionth, counted from one count more
than there is, so no share is zero and all results are exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teleflow.llm.common import documents, stage_table
from teleflow.llm.hashing import text_groups

# Documents of its language that a term must occur in.
LEAST_DOCUMENTS = 3
MOST_TERMS = 200
WHOLE = 1_000_000_000

# Counts that a task holds before it hands its stripes on.
COUNTS_HELD = 1_500_000
# Numbers in a table of terms by sources that is worked on at once.
TABLE_SIZE = 500_000

# Letters of ASCII in lower case and all bytes of other characters; the rest separates terms.
_TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)

STRIPES_SCHEMA = "lang string, term string, documents long, sources array<int>, counts array<long>"


def source_groups(docs: DataFrame) -> DataFrame:
    """Every ``lang`` and ``source`` that occur together; null counts as empty."""
    return docs.select("lang", "source").distinct()


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All terms of a group of texts one after the other, and how many each text has."""
    letters = _TERM_BYTES[data]
    inside = letters != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    starts[first] = inside[first]
    letters_before, terms_before = (np.r_[0, np.cumsum(flags)] for flags in (inside, starts))
    ends = np.r_[letters_before[:-1][starts], letters_before[-1]].astype(np.int32)
    terms = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(letters[inside])])
    return terms, np.diff(terms_before[offsets])


def _summed(parts: list[pa.Table]) -> list[pa.Table]:
    """Counts by group and term as one table."""
    sums = pa.concat_tables(parts).group_by(["group", "term"], use_threads=False)
    sums = sums.aggregate([("documents", "sum"), ("n", "sum")])
    return [sums.rename_columns(["group", "term", "documents", "n"])]


def task_stripes(docs: DataFrame, groups: list[tuple[str, str]]) -> DataFrame:
    """Stripes that the tasks made of their documents.

    Each has a ``lang`` and ``term``, the number of ``documents``, and the
    ``counts`` in ``sources``, which are places in ``groups``.
    """
    places = {group: place for place, group in enumerate(groups)}
    langs = pa.array([lang for lang, _ in groups], pa.string())

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            own = [places[group] for group in zip(batch["lang"].to_pylist(), batch["source"].to_pylist())]
            for first, data, offsets in text_groups(batch["text"]):
                terms, sizes = _terms(data, offsets)
                text = np.repeat(np.arange(first, first + len(sizes), dtype=np.int32), sizes)
                words = pa.table({"text": text, "term": terms}).group_by(["text", "term"], use_threads=False)
                words = words.aggregate([([], "count_all")])
                group = np.array(own, dtype=np.int32)[words["text"].to_numpy()]
                ones = np.ones(len(words), dtype=np.int64)
                held.append(pa.table({"group": group, "term": words["term"], "documents": ones, "n": words["count_all"]}))
                if sum(map(len, held)) > 2 * COUNTS_HELD:
                    held = _summed(held)
                    if len(held[0]) > COUNTS_HELD:
                        yield from spilled(held.pop())
        if held:
            yield from spilled(_summed(held)[0])

    def spilled(sums: pa.Table) -> Iterator[pa.RecordBatch]:
        sums = sums.append_column("lang", langs.take(sums["group"].combine_chunks()))
        stripes = sums.group_by(["lang", "term"], use_threads=False)
        stripes = stripes.aggregate([("documents", "sum"), ("group", "list"), ("n", "list")])
        # The terms are UTF-8, since only whole characters separate them.
        term = pa.chunked_array([chunk.view(pa.string()) for chunk in stripes["term"].chunks], pa.string())
        columns = [stripes["lang"], term, *(stripes[name] for name in ("documents_sum", "group_list", "n_list"))]
        yield from pa.table(columns, names=["lang", "term", "documents", "sources", "counts"]).to_batches(10_000)

    return docs.mapInArrow(fold, STRIPES_SCHEMA)


def _merged(stripes: pa.Table, width: int) -> pa.Table:
    """One stripe for each language and term of ``stripes``, which are in their order."""
    stripes = stripes.combine_chunks()
    changed = [pc.not_equal(stripes[name][1:], stripes[name][:-1]).to_numpy() for name in ("lang", "term")]
    starts = np.flatnonzero(np.r_[True, changed[0] | changed[1]])
    number = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(stripes)]))
    sources, counts = (stripes[name].combine_chunks() for name in ("sources", "counts"))
    entry = number[pc.list_parent_indices(sources).to_numpy()] * width + pc.list_flatten(sources).to_numpy()
    order = np.argsort(entry, kind="stable")
    entry, counts = entry[order], pc.list_flatten(counts).to_numpy()[order]
    firsts = np.flatnonzero(np.r_[True, entry[1:] != entry[:-1]])
    counts, entry = np.add.reduceat(counts, firsts), entry[firsts]
    ends = pa.array(np.searchsorted(entry, np.arange(len(starts) + 1) * width).astype(np.int32))
    return pa.table({
        "lang": stripes["lang"].take(starts),
        "term": stripes["term"].take(starts),
        "documents": np.add.reduceat(stripes["documents"].to_numpy(), starts),
        "sources": pa.ListArray.from_arrays(ends, pa.array((entry % width).astype(np.int32))),
        "counts": pa.ListArray.from_arrays(ends, pa.array(counts)),
    })


def merged_stripes(docs: DataFrame, groups: list[tuple[str, str]]) -> DataFrame:
    """Stripes of all documents, one for each term that occurs in enough of them."""
    width = max(1, len(groups))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if len(batch):
                rows = pa.Table.from_batches([batch])
                rows = _merged(pa.concat_tables([last, rows.cast(last.schema)]) if last else rows, width)
                # The next batch may go on with the last term.
                last, done = rows.slice(len(rows) - 1), rows.slice(0, len(rows) - 1)
                yield from done.filter(pc.field("documents") >= LEAST_DOCUMENTS).to_batches()
        if last:
            yield from last.filter(pc.field("documents") >= LEAST_DOCUMENTS).to_batches()

    sorted_stripes = task_stripes(docs, groups).repartition("lang", "term").sortWithinPartitions("lang", "term")
    return sorted_stripes.mapInArrow(merge, STRIPES_SCHEMA)


def shares(counts: np.ndarray, totals: np.ndarray | int, terms: int) -> np.ndarray:
    """``1 + floor(WHOLE * (counts + 1) / (totals + terms))`` without leaving 64 bits."""
    rest, share = counts + 1, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals + terms)
        share = share * 1000 + digits
    return share + 1


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _divergences(stripes: DataFrame, groups: list[tuple[str, str]]) -> DataFrame:
    """Rows ``(lang, source, part, item, value)``; those of part ``pair`` are sums over some of the terms."""
    entries = stripes.select(F.explode(F.arrays_zip("sources", "counts")).alias("entry"))
    sums = dict(entries.groupBy("entry.sources").agg(F.sum("entry.counts")).collect())
    kept = dict(stripes.groupBy("lang").count().collect())
    own: dict[str, list[int]] = defaultdict(list)
    for place, (lang, _) in enumerate(groups):
        own[lang].append(place)
    sizes = {lang: np.array([sums.get(place, 0) for place in places], dtype=np.int64) for lang, places in own.items()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                rows = batch.filter(pc.equal(batch["lang"], lang))
                names = np.array([groups[place][1] for place in own[lang]], dtype=object)
                total = pairs.setdefault(lang, (names, np.zeros((len(names), len(names)), dtype=np.int64)))[1]
                step = max(1, TABLE_SIZE // len(names))
                for some in (rows.slice(low, step) for low in range(0, len(rows), step)):
                    counts = np.zeros((len(some), len(names)), dtype=np.int64)
                    source = np.searchsorted(own[lang], pc.list_flatten(some["sources"]).to_numpy())
                    counts[pc.list_parent_indices(some["sources"]).to_numpy(), source] = pc.list_flatten(some["counts"]).to_numpy()
                    p = shares(counts, sizes[lang], kept[lang])
                    q = shares(counts.sum(axis=1, keepdims=True), sizes[lang].sum(), kept[lang])
                    for k in range(len(names)):
                        total[k] += excess(p[:, k : k + 1], p).sum(axis=0)
                    term, source = np.nonzero((counts > 0) & (p > q))
                    yield _rows(lang, names[source], "term", some["term"].take(pa.array(term)), excess(p, q)[term, source])
        for lang, (names, total) in pairs.items():
            source, other = np.nonzero(~np.eye(len(names), dtype=bool))
            yield _rows(lang, names[source], "pair", names[other], total[source, other])

    return stripes.mapInArrow(compare, "lang string, source string, part string, item string, value long")


def _rows(lang: str, sources: np.ndarray, part: str, items: np.ndarray | pa.Array, values: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(column, pa.string()) for column in ([lang] * len(values), sources, [part] * len(values), items)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(values)], names=["lang", "source", "part", "item", "value"])


def source_divergences(docs: DataFrame) -> DataFrame:
    """Divergence of each source from the others and from its language.

    Rows of part ``pair`` compare a source with another one of its language
    over all kept terms; rows of part ``term`` hold the terms (at most
    ``MOST_TERMS``) that a source uses more than its language does.  ``rank``
    counts from the largest ``value``, ties by ``item``.  Null texts, languages
    and sources count as empty ones, repeated rows as documents of their own,
    other columns are ignored, and an empty table gives an empty result.

    The names of all sources go to every task.  The result holds a row for each
    pair of them, so they are few beside the documents.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    known = stage_table(source_groups(docs), "source-groups")
    groups = sorted(map(tuple, known.collect()))
    stripes = stage_table(merged_stripes(docs, groups), "stripes")
    found = stage_table(_divergences(stripes, groups), "divergences")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = found.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= MOST_TERMS)
    sums = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    # Languages without kept terms have pairs too.
    pairs = known.join(known.withColumnRenamed("source", "item"), "lang").where("source <> item")
    pairs = pairs.withColumn("part", F.lit("pair")).join(sums, ["lang", "source", "part", "item"], "left").fillna(0, ["value"])
    return terms.unionByName(pairs.withColumn("rank", F.row_number().over(order)))


def source_divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergences between the sources of ``documents``."""
    return source_divergences(documents(spark, tables_dir))
