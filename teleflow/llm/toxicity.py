"""Toxic spans and document scores from a chain model over words.

The labels say only whether a whole document is toxic, so the words to learn
from are labelled first: word forms and word beginnings that occur in many
toxic documents and hardly in others mark a word as toxic.  A conditional
random field learns these labels from features of each word and its
neighbours.  Its forward-backward marginals give each word's probability, the
toxic spans, and by their union the score of the document.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teleflow.llm.common import documents
from teleflow.llm.crf import ChainModel, marginals, pad, train
from teleflow.sources.tables import read_table

# Labelled documents of each class that the model learns from, at most.
SAMPLE_DOCUMENTS = 2_500
# A word form marks toxic words if it is in this many toxic sample documents and
# chance would give its share of toxic documents to less than one form in a hundred.
LEAST_DOCUMENTS = 4
LEAST_SHARE = 0.8
# Words of a document are judged in chains of this length.
CHAIN_WORDS = 64
# Words from this probability on are toxic; less probable ones don't add up over a long text.
TOXIC_PROBABILITY = 0.5
TRAINING_CHAINS = 1_500
REMEMBERED_WORDS = 500_000

_OTHER_THAN_LETTERS = re.compile(r"[\W\d_]+")


def word_features(word: str) -> list[str]:
    """The word's letters in lower case and its beginnings of four to six letters."""
    letters = _OTHER_THAN_LETTERS.sub("", word).lower()
    return [f"={letters}", *(f"{letters[:n]}-" for n in range(4, 7) if n < len(letters))]


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> pd.DataFrame:
    """``text`` and ``toxic`` of up to ``most`` labelled documents of each class.

    Held-out documents are never in it.  A document with several labels is
    toxic if one of them says so.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [
        known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label in (0, 1)
    ]
    return (
        docs.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "text")
        .limit(2 * most)
        .select("text", "toxic")
        .toPandas()
    )


def held_out(doc_id: F.Column) -> F.Column:
    """Whether a document is kept for measuring the model: a fifth of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxic_forms(texts: list[tuple[list[str], int]]) -> set[str]:
    """Word features that set toxic texts apart from the others."""

    def forms(words: list[str]) -> set[str]:
        return {name for word in set(words) for name in word_features(word)}

    seen = Counter(name for words, toxic in texts if toxic for name in forms(words))
    tried = len(seen)
    seen = {name: n for name, n in seen.items() if n >= LEAST_DOCUMENTS}
    others = Counter(name for words, toxic in texts if not toxic for name in forms(words) if name in seen)
    usual = sum(bool(toxic) for _, toxic in texts) / max(len(texts), 1)
    marks = set()
    for name, n in seen.items():
        total = n + others[name]
        share = n / total
        if usual < 1 and share >= max(LEAST_SHARE, usual):
            # Bound on the chance of such a share among texts drawn at random.
            surprise = share * math.log(share / usual)
            if share < 1:
                surprise += (1 - share) * math.log((1 - share) / (1 - usual))
            if total * surprise > math.log(100 * tried):
                marks.add(name)
    return marks


def fit(sample: pd.DataFrame) -> ChainModel:
    """Label the words of the sample and train the chain model on them."""
    texts = [(text.split(), toxic) for text, toxic in zip(sample["text"], sample["toxic"])]
    marks = toxic_forms(texts)
    toxic_chains, clean_chains = [], []
    for words, toxic in texts:
        labels = [int(bool(toxic) and not marks.isdisjoint(word_features(word))) for word in words]
        for start in range(0, len(words), CHAIN_WORDS):
            end = start + CHAIN_WORDS
            (toxic_chains if any(labels[start:end]) else clean_chains).append((words[start:end], labels[start:end]))
    chosen = [
        chains[:: len(chains) // TRAINING_CHAINS + 1] for chains in (toxic_chains, clean_chains) if chains
    ]
    chains = [
        [(["any", *word_features(word)], label) for word, label in zip(*chain)] for part in chosen for chain in part
    ]
    if not toxic_chains:
        return ChainModel({"any": -10.0}, np.zeros((2, 2)))
    model = train(chains)
    # Features that say next to nothing only cost memory in every task.
    kept = {name: weight for name, weight in model.weights.items() if abs(weight) >= 0.05 or name == "any"}
    return ChainModel(kept, model.pairs)


class WordScores(dict):
    """Score of each word met so far; it starts anew when it has grown too large."""

    def __init__(self, model: ChainModel):
        super().__init__()
        self.weights = model.weights

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        get = self.weights.get
        score = self[word] = self.weights["any"] + sum(get(name, 0.0) for name in word_features(word))
        return score


def word_probabilities(counts: np.ndarray, scores: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Probability of each word of several texts, the texts' words one after the other."""
    chains = -(-counts // CHAIN_WORDS)
    lengths = np.full(chains.sum(), CHAIN_WORDS)
    lengths[np.cumsum(chains)[chains > 0] - 1] = (counts - (chains - 1) * CHAIN_WORDS)[chains > 0]
    if not len(lengths):
        return np.zeros(0)
    table, inside = pad(scores, lengths)
    return marginals(table, lengths, pairs)[inside]


def spans(text: str, toxic: np.ndarray) -> list[dict]:
    """Character ranges of runs of toxic words."""
    found: list[dict] = []
    last = -2
    places = [m.span() for m in re.finditer(r"\S+", text)]
    for i in np.flatnonzero(toxic).tolist():
        if i == last + 1:
            found[-1]["end"] = places[i][1]
        else:
            found.append({"start": places[i][0], "end": places[i][1]})
        last = i
    return found


def score_documents(docs: DataFrame, model: ChainModel) -> DataFrame:
    """``doc_id``, ``score`` and the toxic ``spans`` of every document.

    Null and empty texts score 0.  Rows that repeat an id are scored each.
    """
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordScores(model)
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                texts = [text or "" for text in batch["text"].to_pylist()]
                words = [text.split() for text in texts]
                counts = np.array([len(w) for w in words])
                scores = np.fromiter((known[word] for w in words for word in w), float, counts.sum())
                chances = np.split(word_probabilities(counts, scores, model.pairs), np.cumsum(counts)[:-1])
                toxic = [p >= TOXIC_PROBABILITY for p in chances]
                totals = [1 - np.prod(1 - p[t]) if t.any() else p.max(initial=0) for p, t in zip(chances, toxic)]
                found = [spans(text, t) if t.any() else [] for text, t in zip(texts, toxic)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(totals, pa.float64()), pa.array(found, span_type)],
                    names=["doc_id", "score", "spans"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double, spans array<struct<start int, end int>>"
    )


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model that learned from the labelled ones."""
    docs = documents(spark, tables_dir)
    model = fit(labelled_sample(docs, read_table(spark, tables_dir, "labels")))
    return score_documents(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_PROBABILITY).cast("int").alias("predicted"),
        "spans",
    )
