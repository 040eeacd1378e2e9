"""Quality rules whose limits adapt to each language and source.

Every document is measured in one pass over its whole text.  The limits are
not fixed numbers: for each language and source, mergeable quantile summaries
of the measures give the usual range, and a document far outside the range of
its own group is rejected.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.llm.common import MOST_NAMES, WORD_GAP, documents, stage_table, trimmed, works_on
from teleflow.sources.lookup import bounded_broadcast

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30

# Measures with adaptive limits and the least spread assumed for each, so that
# a group whose documents are all alike doesn't reject a slightly different one.
LEAST_SPREAD = {"symbol_share": 0.015, "word_length": 1.0, "dup_line_share": 0.1}
FENCE = 4.0
# With this many documents, a group's own limits count as much as those of its language.
BALANCED_DOCUMENTS = 50


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once instead of at each use."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(windows: Column) -> Column:
    """Words covered by the windows whose hash occurs more than once."""

    def covered(ordered: Column) -> Column:
        def repeated(item: Column, i: Column) -> Column:
            before, after = F.get(ordered, i - 1), F.get(ordered, i + 1)
            return F.coalesce(before["h"] == item["h"], F.lit(False)) | F.coalesce(
                after["h"] == item["h"], F.lit(False)
            )

        places = F.sort_array(F.transform(F.filter(ordered, repeated), lambda item: item["at"]))
        # Each window adds its words up to where the next window starts.
        return _bind(
            places,
            lambda p: F.aggregate(
                F.transform(
                    p,
                    lambda at, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(p, i + 1) - at, F.lit(WINDOW_WORDS))),
                ),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(_bind(ordered, covered))


def _window_hashes(words: Column) -> Column:
    """Hash of the ``WINDOW_WORDS`` words from each word on; needs at least that many words.

    Hashes of one word are joined to hashes of two, four and eight, which
    takes three steps a word instead of eight.
    """

    def joined(hashes: Column, step: int) -> Column:
        if step == WINDOW_WORDS:
            return F.slice(hashes, F.lit(1), F.size(hashes) - (WINDOW_WORDS - 1))
        return _bind(
            F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step))), lambda h: joined(h, 2 * step)
        )

    return _bind(F.transform(words, lambda word: F.xxhash64(word)), lambda h: joined(h, 1))


def _word_measures(words: Column) -> Column:
    count = F.size(words)
    return F.struct(
        count.cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.when(count <= WINDOW_WORDS, F.lit(0))
        .otherwise(_bind(_window_hashes(words), _repeated_words))
        .cast("long")
        .alias("n_repeat_words"),
    )


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of every whole text as further columns.

    A null text measures like an empty one.  Columns of ``docs`` that carry
    the name of a measure are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    body = trimmed(F.col("text"))
    words = F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, WORD_GAP))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    line_measures = _bind(
        lines, lambda kept: F.struct(F.size(kept).alias("n"), F.size(F.array_distinct(kept)).alias("distinct"))
    )
    measured = docs.withColumns(
        {
            "_words": _bind(words, _word_measures),
            "_lines": line_measures,
            "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long"),
        }
    )
    return measured.withColumns(
        {
            "n_words": F.col("_words.n_words"),
            "word_chars": F.col("_words.word_chars"),
            "n_repeat_words": F.col("_words.n_repeat_words"),
            "n_lines": F.col("_lines.n").cast("long"),
            "n_dup_lines": (F.col("_lines.n") - F.col("_lines.distinct")).cast("long"),
        }
    ).drop("_words", "_lines")


def _adaptive_measures() -> dict[str, Column]:
    return {
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }


def _blend(documents_seen: str, own: Column, general: Column) -> Column:
    """``own`` and ``general`` by weight; ``own`` counts more with each document seen."""
    share = F.col(documents_seen) / (F.col(documents_seen) + BALANCED_DOCUMENTS)
    return share * own + (1 - share) * general


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """Lowest and highest usual value of each measure for each ``lang`` and ``source``.

    The limits lie ``FENCE`` spreads outside the median, where the spread is
    the distance from the median to the lower quartile (bad documents raise
    high values, so the upper half says less about good ones).
    The fewer documents a group has, the more the limits of its language count
    beside its own.  The fewer the language has, the more the whole corpus
    widens them.  It never narrows them, since what is usual in other languages
    says nothing against a text.
    """
    quartiles = [
        F.percentile_approx(value, F.array(F.lit(0.25), F.lit(0.5)), F.lit(1000)).alias(name)
        for name, value in _adaptive_measures().items()
    ]
    sketches = (
        measured.where(~F.col("base_failed"))
        .groupingSets([["lang", "source"], ["lang"], []], "lang", "source")
        .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("level"), *quartiles)
    )
    limits = []
    for name, least in LEAST_SPREAD.items():
        middle = F.get(name, F.lit(1))
        reach = FENCE * F.greatest(middle - F.get(name, F.lit(0)), F.lit(least))
        limits += [(middle - reach).alias(f"{name}_low"), (middle + reach).alias(f"{name}_high")]
    sketches = stage_table(sketches.select("lang", "source", "level", "n", *limits), "usual-ranges")
    names = [f"{name}_{end}" for name in LEAST_SPREAD for end in ("low", "high")]
    own = sketches.where("level = 0").select("lang", "source", F.struct("n", *names).alias("own"))
    language = sketches.where("level = 1").select(F.col("lang").alias("_lang"), F.struct("n", *names).alias("language"))
    corpus = sketches.where("level = 3").select(F.struct(*names).alias("corpus"))
    chosen = []
    for name in names:
        wider = F.least if name.endswith("_low") else F.greatest
        widened = wider(f"language.{name}", f"corpus.{name}")
        usual = _blend("language.n", F.col(f"language.{name}"), widened)
        chosen.append(_blend("own.n", F.col(f"own.{name}"), usual).alias(name))
    joined = own.join(language, F.col("lang").eqNullSafe(F.col("_lang"))).join(F.broadcast(corpus), F.lit(True))
    return stage_table(joined.select("lang", "source", *chosen), "quality-limits")


def apply_rules(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every document with its measures and the verdict ``kept``.

    ``base_failed`` marks texts with under ``MIN_WORDS`` words or with more than
    ``MAX_REPEAT_PERCENT`` percent of their words in repeated windows of
    ``WINDOW_WORDS`` words.  The others are kept if every adaptive measure lies
    within the limits for their language and source (null is a group of its
    own).  No row is dropped or merged, repeated rows included.
    """
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
    columns = dict.fromkeys(c for c in [*keep, "lang", "source"] if c not in measures)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    measured = stage_table(
        measure(docs).select(*columns, *measures, failed.alias("base_failed")), "quality-measures"
    )
    limits = adaptive_limits(measured).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    limits = limits.select("_lang", "_source", F.struct(*limits.columns[2:]).alias("_limits"))
    judged = measured.join(
        limits,
        F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")),
        "left",
    )
    usual = F.lit(True)
    for name, value in _adaptive_measures().items():
        usual &= value.between(F.col(f"_limits.{name}_low"), F.col(f"_limits.{name}_high"))
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True))).select(
        *columns, *measures, "base_failed", "kept"
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return apply_rules(documents(spark, tables_dir), ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


@works_on("doc_id", "lang", "source", "text")
def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the quality rules, with their columns unchanged.

    The verdict depends on text, language and source alone, so only a hash of
    them is stored for each document, and texts are neither stored nor moved.
    """
    groups = [part for name in ("lang", "source") for part in (F.col(name), F.col(name).isNull())]
    named = docs.withColumn("_name", F.xxhash64("text", *groups))
    judged = apply_rules(named.select("_name", "lang", "source", "text"), ["_name"])
    rejected = stage_table(judged.where(~F.col("kept")).select("_name").distinct(), "rejected-documents")
    return named.join(bounded_broadcast(rejected, MOST_NAMES), "_name", "left_anti").select(*docs.columns)
