"""Operators over documents against brute force on small rows made up for the tests.

The rows include null and empty texts, repeated rows, null ids and columns
with the names that the operators use themselves.
"""

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from teleflow.llm import mixing, packing, quality, repeated_passages, sharding, similar_documents, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, part string"


def made_up_rows():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdéö", k=draw.randint(1, 7))) for _ in range(400)]

    def text(count):
        return " ".join(draw.choices(words, k=count))

    passage = text(120)
    texts = [text(draw.randint(1, 200)) for _ in range(60)]
    texts += [f"{text(30)}\n{passage} {text(20)}" for _ in range(6)]
    texts += [texts[3], texts[3].upper(), texts[4] + " end", None, None, "", " \t\n", "a", "a b", "A b", "ab " * 900]
    near = text(150).split()
    for i in range(8):
        near[i * 9] = "changed"
        texts.append(" ".join(near))
    # Only the middle one of these, a row without an id, is similar to both others.
    ends = text(60).split()
    middle = [*ends[:20], "changed", *ends[21:]]
    texts += [" ".join(ends), " ".join([*middle[:40], "changed", *middle[41:]])]
    rows = [(i, t, draw.choice(["en", None]), draw.choice(["s1", "s2", "é", None]), 0, 7, "x") for i, t in enumerate(texts)]
    without_id = [(None, t, "en", "s1", 0, 7, "x") for t in (texts[5], " ".join(middle))]
    return [*rows, rows[0], rows[0], *without_id]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures(docs, rows, no_docs):
    expected = Counter()
    for row in rows:
        text = row[1] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {
            k + i for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for i in range(8)
        }
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        expected[row[0], len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated), failed] += 1
    names = ["doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = quality.apply_rules(docs, ["doc_id"])
    assert Counter(tuple(row) for row in judged.select(*names).collect()) == expected
    assert judged.where("kept AND base_failed").count() == 0 < judged.where("kept").count()
    assert quality.apply_rules(no_docs, ["doc_id"]).count() == 0


def test_quality_rejects_unusual_symbols(spark):
    rows = [(i, " ".join(f"word{i + k}" for k in range(80)), "en", "s") for i in range(100)]
    rows.append((100, " ".join(f"w{i}###$$$" for i in range(80)), "en", "s"))
    verdicts = quality.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), ["doc_id"])
    assert not verdicts.where("doc_id = 100").first()["kept"]


def test_quality_keeps_small_groups_with_long_words(spark):
    def text(i, word, end=""):
        return " ".join(f"{word}{i}a{k}{end}" for k in range(30))

    rows = [(i, text(i, "w"), "en", "s") for i in range(300)]
    long = "x" * 25  # stands for a script with few spaces
    rows += [(1_000 + i, text(i, long), "th", "s") for i in range(49)]
    rows += [(2_000 + i, text(i, long), "zh", f"s{i % 3}") for i in range(90)]
    rows.append((3_000, text(0, long, "###$$$"), "zh", "s0"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert [r["doc_id"] for r in quality.apply_rules(docs, ["doc_id"]).where("NOT kept").collect()] == [3_000]


def brute_groups(rows):
    sets = []
    for row in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in row[1] or "")
        words = WORD.findall(lower)
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = part[i], part[j]
                part = [new if p == old else p for p in part]
    smallest = {}
    for row, p in zip(rows, part):
        if row[0] is not None:
            smallest[p] = min(smallest.get(p, row[0]), row[0])
    return Counter((row[0], len(s), smallest.get(p)) for row, s, p in zip(rows, sets, part))


def test_similar_documents(docs, rows, no_docs):
    found = similar_documents.similar_groups(docs)
    assert Counter(tuple(row) for row in found.collect()) == brute_groups(rows)
    assert similar_documents.similar_groups(no_docs).count() == 0


def test_drop_similar_keeps_one_row_of_each_group(spark):
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(40)) for name in "abcd")
    rows = [(1, a), (1, a), (1, a + " end"), (None, b), (None, b), (3, c), (2, c), (3, d), (None, d), (4, ""), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter(tuple(row) for row in similar_documents.drop_similar(spark, docs, "").collect())
    either = kept.pop((1, a), 0) + kept.pop((1, a + " end"), 0)
    assert either == 1 and kept == Counter([(None, b), (2, c), (3, d), (4, ""), (4, None)])


def test_repeated_passages(docs, rows, no_docs):
    texts = [(row[1] or "").encode() for row in rows]
    seen = Counter(t[k : k + 400] for t in texts for k in range(len(t) - 399))
    expected = Counter()
    for row, t in zip(rows, texts):
        gone = {k + i for k in range(len(t) - 399) if seen[t[k : k + 400]] > 1 for i in range(400)}
        rest = bytes(b for k, b in enumerate(t) if k not in gone)
        expected[row[0], len(t), len(gone), sum(k - 1 not in gone for k in gone), rest] += 1
    found = repeated_passages.without_repeats(docs, ["doc_id"]).collect()
    assert Counter((*row[:4], bytes(row[4])) for row in found) == expected
    assert repeated_passages.without_repeats(no_docs, ["doc_id"]).count() == 0


def test_copies_of_a_text_add_no_runs(spark):
    text = " ".join(f"word{k}" for k in range(200))

    def runs(copies):
        rows = [(i, text) for i in range(copies)] + [(-1, text[:900] + " other end")]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = repeated_passages.runs_by_text(repeated_passages._with_text_id(docs)).collect()
        return sorted(len(row["runs"]) for row in found)

    assert runs(2) == runs(40)


def test_cut_repeats_keeps_rows_and_columns(spark, docs, rows):
    cut = repeated_passages.cut_repeats(spark, docs, "")
    assert cut.columns == docs.columns and cut.count() == len(rows)


def test_cut_repeats_removes_whole_characters_only(spark):
    passage = " ".join(f"word{k}" for k in range(100))
    # Made up for the test: the accented letters share their first or their last byte.
    rows = [(1, "a \ufffd b"), (2, f"1\u00e9{passage}\u00e9 one"), (3, f"2\u0129{passage}\u00e8 two \ufffd")]
    cut = repeated_passages.cut_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert dict(cut.collect()) == {1: "a \ufffd b", 2: "1 one", 3: "2 two \ufffd"}


def test_cut_repeats_removes_passages_of_fifty_words(spark):
    draw = random.Random(9)

    def words(count):
        return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(count))

    passage, phrase = words(51), words(20)
    own = [words(80) for _ in range(4)]
    rows = [(i, f"{own[i]}\n{passage if i < 2 else phrase}\n{own[i + 1]}") for i in (0, 2)]
    rows += [(1, f"{words(30)} {passage}"), (3, f"{phrase} {words(30)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cut = dict(repeated_passages.cut_repeats(spark, docs, "").collect())
    assert passage not in cut[0] and passage not in cut[1]
    assert cut[0].replace(" ", "").replace("\n", "") == (own[0] + own[1]).replace(" ", "")
    assert cut[2] == rows[1][1] and cut[3] == rows[3][1]


def test_mix_reaches_targets(spark, docs, rows, no_docs):
    mixed = mixing.mix_documents(spark, docs, "")
    sizes, taken = Counter(), Counter()
    for row in rows:
        sizes[row[3]] += len(WORD.findall(row[1] or ""))
    for row in mixed.collect():
        taken[row["source"]] += len(WORD.findall(row["text"]))
    weights = {"s1": 5, "s2": 2, "é": 1, None: 5}
    targets, left, open_sources = {}, sum(sizes.values()), set(sizes)
    while True:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * level > 3 * sizes[s]}
        if not full:
            break
        targets |= {s: 3 * sizes[s] for s in full}
        left, open_sources = left - sum(3 * sizes[s] for s in full), open_sources - full
    targets |= {s: weights[s] * level for s in open_sources}
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert mixed.columns == docs.columns
    assert mixing.mix_documents(spark, no_docs, "").count() == 0


def test_mix_takes_the_whole_budget(spark, docs, rows):
    sized = docs.select("doc_id", "source", mixing.word_count(docs["text"]).alias("size"))
    queued = mixing.fair_queue(sized).collect()
    assert len(queued) == len(rows)
    assert sum(sum(row["copies"]) for row in queued) == sum(row["size"] for row in queued)
    # The stream in full, packet by packet.
    stream = []
    for row in queued:
        for turn in range(3):
            start = row["sent"] + turn * row["source_size"]
            in_time = max(0, min(int(row["target"]) - start, row["size"]))
            for first, words in ((start, in_time), (start + in_time, row["size"] - in_time)):
                if words and first <= row["target"]:
                    stream.append(((first + words) / row["target"], row["source"] is None, row["source"] or "", words))
    left, taken = sum(row["size"] for row in queued), Counter()
    for _, _, source, words in sorted(stream):
        taken[source] += min(words, left)
        left -= min(words, left)
    found = Counter()
    for row in queued:
        found[row["source"] or ""] += sum(row["copies"])
    assert found == taken


@pytest.mark.parametrize(
    "stage",
    [quality.keep_good_documents, similar_documents.drop_similar, repeated_passages.cut_repeats, mixing.mix_documents],
)
def test_stages_return_further_columns_unchanged(spark, stage):
    names = (
        "base_failed _limits n_words n_lines kept _row _group text_id runs n_bytes rest source_size target sent _rank"
        " size copies carried c0 packets node"
    ).split()
    draw = random.Random(3)
    texts = {i: " ".join("".join(draw.choices("abcdefg", k=5)) for _ in range(60)) for i in range(12)}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in [*names, "a.b"]])
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, docs.collect()))


def test_first_words(spark):
    df = spark.createDataFrame([("  a b\tc\n d ", 3)], "text string, n int")
    assert df.select(mixing.first_words(df["text"], df["n"])).first()[0] == "a b\tc"


def test_differencing_balances_and_keeps_groups(spark):
    rows = [(i, 1 + (i * i) % 977, i, str(i // 2)) for i in range(3_000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, text_crc32 long, key string")
    placed = sharding.assign_shards(docs).collect()
    shards, keys = Counter(), {}
    for row in placed:
        shards[row["shard"]] += row["size"]
        assert keys.setdefault(row["key"], row["shard"]) == row["shard"]
    assert len(placed) == len(rows) and max(shards.values()) - min(shards.values()) <= 2
    slots = {s: sorted(r["slot"] for r in placed if r["shard"] == s) for s in shards}
    assert all(found == list(range(len(found))) for found in slots.values())


def brute_best_fit(lengths, most):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - length)
        else:
            rooms.append(most - length)
    return sorted(rooms)


def test_best_fit_plan_packs_like_one_piece_at_a_time():
    draw = random.Random(3)
    for _ in range(30):
        lengths = [draw.randint(1, 64) for _ in range(draw.randint(1, 200))]
        counts = Counter(lengths)
        plan = packing.best_fit_plan(counts, 64)
        used = Counter()
        for length in sorted(counts, reverse=True):
            starts = sorted(row[1:].tolist() for row in plan if row[0] == length)
            for (first, sequence, offset), after in zip(starts, [*(s[0] for s in starts[1:]), counts[length]]):
                for k in range(after - first):
                    assert used[sequence + k] == offset
                    used[sequence + k] += length
        assert sorted(64 - filled for filled in used.values()) == brute_best_fit(lengths, 64)


def test_packing_covers_every_token(spark, docs, rows, no_docs):
    packed = packing.pack_documents(spark, docs, "").collect()
    ends = Counter()
    for row in packed:
        ends[row["sequence_id"]] += row["length"]
    assert all(row["offset"] + row["length"] <= 1024 for row in packed) and max(ends.values()) <= 1024
    empty = next(row for row in packed if row["doc_id"] == next(r[0] for r in rows if r[1] is None))
    assert empty["length"] == 1 and empty["ids_crc32"] == zlib.crc32((2).to_bytes(4, "little"))
    assert packing.pack_documents(spark, no_docs, "").count() == 0


def test_toxicity_on_held_out_texts(spark, no_docs):
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(3_000)]
    rows = []
    for i in range(600):
        text = draw.choices(words, k=40)
        if i % 3 == 0:
            text[draw.randrange(40)] = "zzrotten" + draw.choice(["", "er", "est"])  # made up for the test
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    docs = spark.createDataFrame([*rows, (600, None, 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit(toxicity.labelled_sample(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")))
    scored = toxicity.score_documents(docs, model).join(docs, "doc_id").where(toxicity.held_out(F.col("doc_id")))
    right = [(row["score"] >= 0.5) == bool(row["toxic"]) for row in scored.collect()]
    assert len(right) > 80 and sum(right) >= 0.97 * len(right)
    assert toxicity.score_documents(no_docs, model).count() == 0
