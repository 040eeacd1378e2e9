"""Fingerprints, source divergences and hard negatives against brute force on small rows made up for the tests.

The rows include null and empty texts, repeated rows, null ids and columns
with the names that the operators use themselves.
"""

import os
import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from teleflow.llm import divergence, fingerprints, hard_negatives, packing, similar_documents

SCHEMA = "doc_id long, text string, lang string, source string, n long, `group` long, print long, part string"
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def made_up_rows():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdéÖ中", k=draw.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 150))) for _ in range(80)]
    base = draw.choices(words, k=400)
    for i in range(30):
        texts.append(" ".join(w if k % 199 != i else "changed" for k, w in enumerate(base)))
    texts += [texts[0], texts[0].upper(), None, "", " \t\n", "one", "one two", "ONE\ttwo", "x1y-zé,Ab " * 50, "long" * 50_000]
    rows = [(i, t, draw.choice(["en", "de", None]), draw.choice(["s1", "s2", "é", None]), 0, 7, 5, "x") for i, t in enumerate(texts)]
    lone = [(900, "only here", "fr", "s1", 0, 7, 5, "x"), (901, "nothing shared", "fr", "s2", 0, 7, 5, "x")]
    return [*rows, *lone, rows[0], rows[0], (None, *rows[5][1:]), (None, "no one else has this", "en", "s1", 0, 7, 5, "x")]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def simple_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies_match_brute_force(docs, rows):
    prints = [simple_fingerprint(row[1]) for row in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints):
            if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    smallest = {}
    for row, g in zip(rows, group):
        if row[0] is not None:
            smallest[g] = min(row[0], smallest.get(g, row[0]))
    expected = Counter((row[0], f"{p:016x}", smallest.get(g)) for row, p, g in zip(rows, prints, group))
    assert Counter(map(tuple, fingerprints.near_copies(docs).collect())) == expected
    assert fingerprints.near_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [4, 20, 64])
def test_gray_index_joins_all_close_fingerprints(spread):
    draw = np.random.default_rng(spread)
    flips = np.uint64(1) << draw.integers(0, spread, (3_000, 4), dtype=np.uint64)
    values = np.unique(np.bitwise_xor.reduce(flips, axis=1) ^ draw.integers(0, 1 << 63, 40, dtype=np.uint64)[draw.integers(0, 40, 3_000)])
    members, queries = values[::2], values[1::2]
    links = np.concatenate([fingerprints.GrayIndex(members).own_links(), fingerprints.GrayIndex(members).links(queries)], axis=1)
    assert (np.bitwise_count(links[0] ^ links[1])[-len(queries) :] <= 3).all()
    names, roots = fingerprints.spanning_links(*links)
    root = dict(zip(names.tolist(), roots.tolist()))
    for member in members:
        for other in values[np.bitwise_count(values ^ member) <= 3].tolist():
            assert root.get(other, other) == root.get(int(member), int(member))


def test_blocks_find_links_of_each_other(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "SMALLEST_BLOCK", 50)
    monkeypatch.setattr(fingerprints, "LARGEST_BLOCK", 50)
    draw = np.random.default_rng(1)
    values = draw.integers(-(1 << 63), 1 << 63, 500)
    near = values ^ (np.int64(1) << draw.integers(0, 63, 500))
    links = fingerprints.close_prints(spark.createDataFrame([(int(v),) for v in [*values, *near]], "print long"))
    found = {frozenset(row) for row in links.collect()}
    assert found == {frozenset(pair) for pair in zip(values.tolist(), near.tolist())}


def test_source_divergences_match_brute_force(docs, rows, monkeypatch):
    monkeypatch.setattr(divergence, "COUNTS_HELD", 50)
    documents, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for _, text, lang, source, *_ in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        documents[lang or ""].update(set(terms))
        counts[lang or ""][source or ""].update(terms)
    expected = Counter()

    def add(lang, source, part, values):
        ordered = sorted(values, key=lambda row: (-row[1], row[0].encode()))
        for rank, (item, value) in enumerate(ordered[: 200 if part == "term" else None], 1):
            expected[lang, source, part, item, value, rank] += 1

    for lang, sources in counts.items():
        kept = [term for term, n in documents[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (count[term] + 1) // total for term in kept}

        whole = shares(sum(sources.values(), Counter()))
        share = {source: shares(count) for source, count in sources.items()}
        for source, p in share.items():
            others = {o: sum((p[t] - q[t]) ** 2 // q[t] for t in kept) for o, q in share.items() if o != source}
            add(lang, source, "pair", others.items())
            used = [t for t in kept if sources[source][t] and p[t] > whole[t]]
            add(lang, source, "term", [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in used])
    found = divergence.source_divergences(docs).select("lang", "source", "part", "item", "value", "rank")
    assert Counter(map(tuple, found.collect())) == expected
    assert divergence.source_divergences(docs.limit(0)).count() == 0


def test_shares_stay_exact_for_large_counts():
    counts, totals = np.array([0, 10**14, 3 * 10**14]), np.array([10**15] * 3)
    expected = [1 + 10**9 * (int(c) + 1) // (10**15 + 7) for c in counts]
    assert divergence.shares(counts, totals, 7).tolist() == expected


@pytest.mark.parametrize("size", [1, 7, 32])
def test_hard_negatives_match_brute_force(spark, size, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 15)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 4)
    draw = np.random.default_rng(size)
    centers = draw.standard_normal((6, size))
    vectors = (centers[draw.integers(0, 6, 400)] + draw.standard_normal((400, size)) / 3).round(2)
    vectors[10:20] = vectors[0]
    rows = [(i, v, int(label)) for i, (v, label) in enumerate(zip(vectors.tolist(), draw.integers(0, 3, 400)))]
    rows += [rows[10], rows[10], (1_000, [0.0] * size, 1)]
    odd = [(1_010, None, 1), (1_020, [float("nan")] * size, 1), (1_030, [None] * size, 1), (1_040, [1.0] * (size + 1), 1), (1_050, [1.0] * size, None)]
    table = spark.createDataFrame([(*row, 5, 6) for row in rows + odd], "vec_id long, embedding array<double>, label int, row long, score long")
    whole = [np.floor(256 * np.array(row[1])).astype(int) for row in rows]
    expected = Counter()
    for a, anchor in enumerate(rows):
        if anchor[0] % 10 == 0:
            scored = sorted((-int(whole[a] @ whole[o]), row[0], row[2]) for o, row in enumerate(rows) if o != a)
            for score, positive, _ in [s for s in scored if s[2] == anchor[2]][:5]:
                close = [s for s in scored if s[2] != anchor[2] and -80 * score <= -100 * s[0] <= -100 * score]
                for rank, (other, negative, _) in enumerate(close[:5], 1):
                    expected[anchor[0], positive, rank, negative, -score, -other] += 1
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert Counter(map(tuple, found.collect())) == expected and expected
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_drifting_copies_are_joined_through_each_other(spark):
    draw = random.Random(2)
    base = [f"w{k}" for k in range(120)]
    rows = []
    for i in range(60):
        # Copies drift from the text: near ones are similar, far ones only through others.
        changed = range(0, i, 2)
        rows.append((i, " ".join(f"x{k}" if k in changed else word for k, word in enumerate(base))))
    draw.shuffle(rows)

    def shingles(text):
        words = text.split()
        return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}

    sets, group = [shingles(text) for _, text in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    smallest = {g: min(row[0] for row, own in zip(rows, group) if own == g) for g in group}
    found = similar_documents.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {row[0]: smallest[g] for row, g in zip(rows, group)}


def test_texts_with_very_long_white_space_have_the_ids_of_the_full_tokenizer():
    folder = os.environ["TOKENIZER_DIR"]
    encode = packing.byte_pair_encoder(folder)
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 1_000_000, "x  y\t\t z " * 20_000, " " * 99_999 + "é", "<|endoftext|> a", ""):
        assert encode(text) == full.encode(text, add_special_tokens=False).ids


def test_members_of_a_list_that_are_not_similar_make_no_pairs(spark):
    draw = random.Random(4)
    base = [f"w{k}" for k in range(200)]
    # Each copy has 5 changed words, so two copies share about 65% of their shingles.
    copies = [" ".join("x%d" % draw.randrange(10**6) if k in changed else w for k, w in enumerate(base)) for changed in (draw.sample(range(200), 5) for _ in range(60))]
    texts = [*copies, copies[0] + " end"]
    sets = list(similar_documents.shingle_sets(pa.array(texts)))
    nodes = [similar_documents.set_name(s) for s in sets]
    members = [(node, 1, len(s), 0, node) for node, s in zip(nodes, sets)]
    lists = spark.createDataFrame(members, "node long, list long, size long, place long, part long")
    packed = [(node, bytearray(zstandard.compress(text.encode()))) for node, text in zip(nodes, texts)]
    found = similar_documents._all_apart(lists, spark.createDataFrame(packed, "node long, packed binary")).collect()
    pairs = {frozenset(row) for row in found}
    similar = set()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b)):
                similar.add(frozenset((nodes[i], nodes[j])))
    assert frozenset((nodes[0], nodes[-1])) in similar <= pairs
    assert len(pairs) <= len(similar) + len(nodes)


def test_pairs_of_texts_that_share_only_a_passage_are_not_compared_in_full(spark):
    draw = random.Random(8)
    passage = [f"p{k}" for k in range(60)]
    texts = [" ".join([*passage, *(f"w{draw.randrange(10**6)}" for _ in range(140))]) for _ in range(20)]
    texts += [texts[0] + " end", texts[1] + " other end"]
    nodes = [similar_documents.set_name(s) for s in similar_documents.shingle_sets(pa.array(texts))]
    packed = [(node, bytearray(zstandard.compress(text.encode()))) for node, text in zip(nodes, texts)]
    members = spark.createDataFrame(packed, "node long, packed binary")
    pairs = spark.createDataFrame([(a, b) for i, a in enumerate(nodes) for b in nodes[:i]], "a long, b long")
    expected = {frozenset((nodes[0], nodes[20])), frozenset((nodes[1], nodes[21]))}
    assert {frozenset(row) for row in similar_documents._near_pairs(pairs, members).collect()} == expected
    assert {frozenset(row) for row in similar_documents.similar(pairs, members).collect()} == expected
