"""Text jobs and dataset management on small file trees built by the tests."""

import os

import pytest
from pyspark.sql import functions as F

from teleflow.plans import datasets, incremental, jobs
from teleflow.sources import versioned
from teleflow.sources.fs import replace_file
from teleflow.sources.landing import read_numbered_lines
from teleflow.sources.text_sink import write_tsv_buckets
from tests.conftest import write_tree
from tests.test_parse import EXPECTED, GOLDEN

GOLDEN_BYTES = "".join(line + "\n" for line in GOLDEN).encode()

# File tree for listing and merging: an unterminated line, a CR LF line end,
# an empty file, a name hidden by its underscore and a subfolder.
TREE = {
    "/d/a.txt": b"a1\na2\n",
    "/d/b.txt": b"b1",
    "/d/c.txt": b"c1\r\n",
    "/d/empty.txt": b"",
    "/d/_note": b"n\n",
    "/d/sub/d.txt": b"d1\n",
}


def golden_landing(root):
    half = len(GOLDEN) // 2
    return write_tree(root, {
        "/landing/dt=2026-03-02/gw001.log": "".join(l + "\n" for l in GOLDEN[:half]).encode(),
        "/landing/dt=2026-03-02/resend/gw002.log": "".join(l + "\n" for l in GOLDEN[half:]).encode(),
    })


def test_count_job_writes_one_file_of_totals_and_refuses_existing_output(spark, workdir):
    src = golden_landing(f"{workdir}/in")
    jobs.flow_count_job(spark, src, f"{workdir}/out")
    parts = [n for n in os.listdir(f"{workdir}/out") if n.startswith("part-")]
    assert len(parts) == 1
    got = {tuple(r) for r in jobs.read_totals_text(spark, f"{workdir}/out").collect()}
    assert got == {e[:5] for e in EXPECTED}
    with pytest.raises(FileExistsError):
        jobs.flow_count_job(spark, src, f"{workdir}/out")


def test_count_job_fails_or_quarantines_bad_lines(spark, workdir):
    src = write_tree(f"{workdir}/in", {"/x.log": GOLDEN_BYTES + b"short\tline\n"})
    with pytest.raises(Exception):
        jobs.flow_count_job(spark, src, f"{workdir}/out1")
    jobs.flow_count_job(spark, src, f"{workdir}/out2", on_error="quarantine", quarantine=f"{workdir}/q")
    rejects = spark.read.parquet(f"{workdir}/q").collect()
    assert [(r.file_path, r.line_no, r.reason) for r in rejects] == [("/x.log", len(GOLDEN) + 1, "too_few_fields")]
    assert jobs.read_totals_text(spark, f"{workdir}/out2").count() == len(EXPECTED)


def test_sort_and_partition_jobs(spark, workdir):
    totals = "".join(f"{p}\t{u}\t{d}\t{uf}\t{df}\n" for p, u, d, uf, df, *_ in EXPECTED[::-1])
    src = write_tree(f"{workdir}/in", {"/e/part-r-00000": totals.encode(), "/e/part-r-00001": totals.encode()})
    jobs.flow_sort_job(spark, src, f"{workdir}/sorted")
    ranked = jobs.read_ranking_text(spark, f"{workdir}/sorted").orderBy("rank").collect()
    assert [r.phone for r in ranked] == [p for e in EXPECTED for p in (e[0], e[0])]
    jobs.flow_partition_job(spark, src, f"{workdir}/parts")
    assert sorted(n for n in os.listdir(f"{workdir}/parts") if n.startswith("bucket=")) == [f"bucket={b}" for b in range(4)]
    for bucket in range(4):
        lines = read_numbered_lines(spark, f"{workdir}/parts/bucket={bucket}").orderBy("file_path", "line_no").collect()
        phones = [r.line.split("\t")[0] for r in lines]
        assert phones == sorted(phones, key=lambda s: s.encode())
        assert sorted(set(phones)) == sorted(e[0] for e in EXPECTED if e[6] == bucket)
        assert len(phones) == 2 * len(set(phones))


def test_report_job_writes_three_outputs_from_one_read(spark, workdir):
    src = golden_landing(f"{workdir}/in")
    paths = jobs.flow_report_job(spark, src, f"{workdir}/report")
    ranking = jobs.read_ranking_text(spark, paths["ranking"])
    buckets = jobs.read_totals_text(spark, paths["buckets"]).select("phone", "bucket")
    got = {tuple(r) for r in ranking.join(buckets, "phone").select(
        "phone", "up_packets", "down_packets", "up_flow", "down_flow", "rank", "bucket").collect()}
    assert got == set(EXPECTED)
    assert jobs.read_totals_text(spark, paths["totals"]).count() == len(EXPECTED)


def test_one_scan_gives_totals_and_numbered_rejects(spark, workdir):
    lines = [GOLDEN[n % len(GOLDEN)] if n % 7 else f"bad {n}" for n in range(500)]
    data = "".join(f"{line}\n" for line in lines).encode()
    src = write_tree(f"{workdir}/in", {"/a/x.log": data, "/y.log": data[:-1]})
    plan = jobs.summed_log(spark, src)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        paths = jobs.flow_report_job(spark, src, f"{workdir}/report")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    rejects = {tuple(r) for r in spark.read.parquet(paths["quarantine"]).collect()}
    bad = [(n, line) for n, line in enumerate(lines, 1) if line.startswith("bad")]
    assert rejects == {(path, n, line, "too_few_fields") for path in ("/a/x.log", "/y.log") for n, line in bad}
    good = write_tree(f"{workdir}/good", {f"/{k}.log": "".join(f"{l}\n" for l in lines if l[:3] != "bad").encode() for k in "ab"})
    jobs.flow_count_job(spark, good, f"{workdir}/totals")
    found, expected = (sorted(jobs.read_totals_text(spark, p).collect()) for p in (paths["totals"], f"{workdir}/totals"))
    assert found == expected


def test_records_count_resent_lines_wherever_they_are(spark, workdir):
    # Made-up lines: one with a network name, one with a status in spaces, one without a report time.
    first = "1772409600000\t13000000001\tAA:net:5G\t10.0.0.1\th\t\t1\t2\t3\t4\t 200 \textra"
    second = "1772323199999\t\tBB\t\t\tc\t+1\t-2\t007\t4\t20x"
    lines = [first, second, first, "x" + first, "short", first]
    results = []
    for name, cut in (("one", 6), ("two", 2)):
        tree = {"/a.log": lines[:cut], "/b/c.log": lines[cut:] or ["short"]}
        src = write_tree(f"{workdir}/{name}", {path: "".join(f"{line}\n" for line in some).encode() for path, some in tree.items()})
        for _ in range(2):
            jobs.log_records_job(spark, src, f"{workdir}/{name}-table", f"{workdir}/{name}-bad")
        table = spark.read.parquet(f"{workdir}/{name}-table")
        millis = F.unix_millis("report_ts").alias("report_ts")
        rows = table.select(F.col("day").cast("string"), millis, *table.columns[1:-1]).collect()
        results.append({tuple(row) for row in rows})
        assert len(rows) == 2 and table.agg(F.sum("copies")).first()[0] == 4
        bad = sorted(r.reason for r in spark.read.parquet(f"{workdir}/{name}-bad").collect())
        assert bad == ["bad_time"] + ["too_few_fields"] * (2 if cut == 6 else 1)
    assert results[0] == results[1] == {
        ("2026-03-02", 1772409600000, "13000000001", "AA", "net:5G", "10.0.0.1", "h", "", 1, 2, 3, 4, 200, 3),
        ("2026-02-28", 1772323199999, "", "BB", None, "", "", "c", 1, -2, 7, 4, None, 1),
    }


def test_inventory_lists_data_files_recursively(spark, workdir):
    root = write_tree(workdir, TREE)
    got = {(r.path, r.length) for r in datasets.file_inventory(spark, f"{root}/d").collect()}
    assert got == {("/a.txt", 6), ("/b.txt", 2), ("/c.txt", 4), ("/sub/d.txt", 3)}


def test_ordered_merge_and_compaction_keep_every_line(spark, workdir):
    root = write_tree(f"{workdir}/in", TREE)
    datasets.merge_files_ordered(spark, f"{root}/d", f"{workdir}/merged")
    merged = read_numbered_lines(spark, f"{workdir}/merged").collect()
    by_folder = {}
    for r in merged:
        by_folder.setdefault(r.file_path.rsplit("/", 1)[0], []).append((r.line_no, r.line))
    assert [l for _, l in sorted(by_folder[""])] == ["a1", "a2", "b1", "c1\r"]
    assert [l for _, l in sorted(by_folder["/sub"])] == ["d1"]
    datasets.compact_files(spark, f"{root}/d", f"{workdir}/compact", num_files=2)
    rows = sorted((r.folder, r.line) for r in datasets.read_folder_lines(spark, f"{workdir}/compact").collect())
    assert rows == [("", "a1"), ("", "a2"), ("", "b1"), ("", "c1\r"), ("/sub", "d1")]
    assert len([n for n in os.listdir(f"{workdir}/compact") if n.startswith("part-")]) <= 2


def test_a_copy_serves_jobs_like_its_source(spark, workdir):
    tree = {"/d/a[1]{x}*.log": GOLDEN_BYTES, "/d/sub/b+ %41.log": GOLDEN_BYTES[:-1], "/empty.log": b"", "/_hidden": b"n"}
    root = write_tree(f"{workdir}/in", tree)
    datasets.copy_files(spark, root, f"{workdir}/out/copy")
    for name in tree:
        if name == "/_hidden":
            assert not os.path.exists(f"{workdir}/out/copy{name}")
        else:
            with open(f"{workdir}/out/copy{name}", "rb") as copied:
                assert copied.read() == (GOLDEN_BYTES if tree[name] else b"")
    assert os.listdir(f"{workdir}/out") == ["copy"]
    for source in (root, f"{workdir}/out/copy"):
        jobs.flow_count_job(spark, source, f"{source}-totals")
    totals = [sorted(jobs.read_totals_text(spark, f"{source}-totals").collect()) for source in (root, f"{workdir}/out/copy")]
    assert totals[0] == totals[1] and totals[0]
    with pytest.raises(FileExistsError):
        datasets.copy_files(spark, root, f"{workdir}/out/copy")


def test_phones_to_erase_are_derived_once(spark, workdir):
    # Made-up numbers.
    root = write_tree(f"{workdir}/in", {"/a.log": b"0\t13000000001\tx\n0\t13000000002\ty\n"})
    derived = spark.sparkContext.accumulator(0)

    def count(phone):
        derived.add(1)
        return phone

    phones = spark.range(1).select(F.udf(count, "string")(F.format_string("1300000000%d", F.col("id") + 1)).alias("phone"))
    removed = datasets.erase_phones(spark, root, 1, phones).collect()
    assert [row.removed for row in removed] == [1] and derived.value == 1


@pytest.mark.parametrize("most", [1_000, 1])
def test_erasure_reads_only_files_to_rewrite_again(spark, workdir, monkeypatch, most):
    # Made-up numbers.
    hit, other = b"0\t13000000001\tx\n0\t13000000002\ty\n", b"0\t13000000002\ty\n"
    root = write_tree(f"{workdir}/in", {"/a+b {1}%20.log": hit, "/c/d'.log": hit, "/e.log": other})
    write = datasets.write_named_files

    def without_other_file(*args, **options):
        if most > 1:
            os.rename(f"{root}/e.log", f"{workdir}/e.log")
        write(*args, **options)

    monkeypatch.setattr(datasets, "MOST_NAMED", most)
    monkeypatch.setattr(datasets, "write_named_files", without_other_file)
    removed = datasets.erase_phones(spark, root, 1, spark.createDataFrame([("13000000001",)], "phone string"))
    assert {tuple(row) for row in removed.collect()} == {("/a+b {1}%20.log", 1), ("/c/d'.log", 1)}
    for name in ("a+b {1}%20.log", "c/d'.log"):
        with open(f"{root}/{name}", "rb") as left:
            assert left.read() == other


def test_erased_phones_leave_no_line(spark, workdir, monkeypatch):
    # Made-up numbers.
    lines = ["0\t13000000001\tx", "0\t+8613000000001 \tshort", "", "0\t13000000002\ty", "0\t\tz\r"]
    tree = {"/a.log": lines, "/b/c.log": lines[3:], "/b/d.log": lines[:2]}
    root = write_tree(f"{workdir}/in", {name: "".join(f"{line}\n" for line in some).encode() for name, some in tree.items()})
    untouched = os.stat(f"{root}/b/c.log").st_mtime_ns
    phones = spark.createDataFrame([("13000000001",), ("13999999999",)], "phone string")
    # A run that stops after its first file leaves every file whole, and the next one ends the work.
    replaced = []

    def stopping(session, new, target):
        if replaced:
            raise OSError("stopped")
        replaced.append(target)
        replace_file(session, new, target)

    monkeypatch.setattr(datasets, "replace_file", stopping)
    with pytest.raises(OSError):
        datasets.erase_phones(spark, root, 1, phones)
    monkeypatch.undo()
    removed = [{row.file_path: row.removed for row in datasets.erase_phones(spark, root, 1, phones).collect()} for _ in range(2)]
    assert len(removed[0]) == 1 and removed[1] == {} and set(removed[0].values()) == {2}
    left = sorted((r.file_path, r.line_no, r.line) for r in read_numbered_lines(spark, root).collect())
    assert left == [("/a.log", n, line) for n, line in enumerate(lines[2:], 1)] + [("/b/c.log", n, line) for n, line in enumerate(lines[3:], 1)]
    assert os.stat(f"{root}/b/c.log").st_mtime_ns == untouched


def test_replace_reads_its_own_input_and_repeats(spark, workdir):
    root = f"{workdir}/table"
    versioned.write_version(spark.range(10).withColumnRenamed("id", "event_id"), root, 1)
    def even(df):
        return df.where(F.col("event_id") % 2 == 0)

    first = sorted(r.event_id for r in incremental.replace_dataset(spark, root, even).collect())
    again = sorted(r.event_id for r in incremental.replace_dataset(spark, root, even).collect())
    assert first == again == [0, 2, 4, 6, 8]
    # Readers of the whole folder see the newest version only, also after a failed replacement.
    with pytest.raises(Exception):
        incremental.replace_dataset(spark, root, lambda df: df.select(F.raise_error(F.lit("stopped")).alias("event_id")))
    assert sorted(r.event_id for r in versioned.read_version(spark, root).collect()) == first
    assert [n for n in os.listdir(root) if n.startswith("v=") and os.path.exists(f"{root}/{n}/_SUCCESS")] == ["v=00000003"]
    assert not [n for n in os.listdir(root) if n.startswith(".replaced")]


def test_file_names_keep_their_characters(spark, workdir):
    names = ("/a+b.log", "/a b.log", "/e%20f.log")
    root = write_tree(f"{workdir}/in", {name: b"x\ny\n" for name in names})
    assert sorted(r.path for r in datasets.file_inventory(spark, root).collect()) == sorted(names)
    lines = {(r.file_path, r.line_no, r.line) for r in read_numbered_lines(spark, root).collect()}
    assert lines == {(name, n, line) for name in names for n, line in ((1, "x"), (2, "y"))}


def test_one_phone_is_spread_over_the_files_of_its_bucket(spark, workdir):
    rows = [("13000000001", n, 1, 1, 1) for n in range(3_000)] + [("13000000000", 5, 1, 1, 1), ("13100000000", 5, 1, 1, 1)]
    table = spark.createDataFrame(rows, "phone string, up_packets int, down_packets int, up_flow int, down_flow int")
    table = table.withColumn("bucket", F.when(F.col("phone") < "131", 0).otherwise(1))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_tsv_buckets(table, f"{workdir}/out", jobs.TOTALS_COLUMNS)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    lines = read_numbered_lines(spark, f"{workdir}/out/bucket=0").orderBy("file_path", "line_no").collect()
    assert len({r.file_path for r in lines}) > 3
    phones = [r.line.split("\t")[0] for r in lines]
    assert phones == sorted(phones) and len(phones) == 3_001


def test_ingest_resumes_after_a_stop_without_duplicates(spark, workdir, monkeypatch):
    monkeypatch.setattr(incremental, "FILES_AT_ONCE", 1)
    landing, target, quarantine, ledger = (f"{workdir}/{n}" for n in ("l", "t", "q", "g"))
    write_tree(landing, {"/dt=1/a.log": GOLDEN_BYTES})
    assert incremental.ingest_new_files(spark, landing, target, quarantine, ledger) == 1
    # A name that would be a pattern for Spark's readers.
    write_tree(landing, {"/dt=2/b{x}[1]*.log": GOLDEN_BYTES + b"bad\n", "/dt=2/c.log": GOLDEN_BYTES})
    # A run that stopped after writing part of its rows and before its ledger entry.
    spark.range(3).write.parquet(f"{target}/run=2")
    assert incremental.ingest_new_files(spark, landing, target, quarantine, ledger) == 2
    assert incremental.ingest_new_files(spark, landing, target, quarantine, ledger) is None
    rows = incremental.read_ingested(spark, target, ledger)
    assert rows.count() == 3 * len(GOLDEN)
    assert rows.select("file_path", "line_no").distinct().count() == 3 * len(GOLDEN)
    assert spark.read.parquet(quarantine).count() == 1


def test_day_overwrite_replaces_only_that_day(spark, workdir):
    landing = write_tree(f"{workdir}/l", {"/dt=2026-03-05/a.log": GOLDEN_BYTES})
    table = f"{workdir}/table"
    old = spark.createDataFrame(
        [("2026-03-04", "/dt=2026-03-04/x.log", 1, "p", 1, 1, 1, 1), ("2026-03-05", "/stale", 1, "s", 9, 9, 9, 9)],
        "day string, file_path string, line_no bigint, phone string, up_packets int, up_flow int, down_packets int, down_flow int",
    ).withColumn("day", F.to_date("day"))
    old.write.partitionBy("day").parquet(table)
    for _ in range(2):
        incremental.overwrite_day(spark, table, landing, "2026-03-05", f"{workdir}/q")
        rows = incremental.read_day_table(spark, table)
        assert rows.where("phone = 's'").count() == 0
        assert rows.where("day = DATE'2026-03-04'").count() == 1
        assert rows.where("day = DATE'2026-03-05'").count() == len(GOLDEN)


@pytest.mark.parametrize("files", [{"/dt=2026-03-05/a.log": b"bad\n"}, {"/dt=2026-03-04/a.log": GOLDEN_BYTES}])
def test_day_without_valid_lines_becomes_empty(spark, workdir, files):
    table = f"{workdir}/table"
    for landing, landed in (("old", {"/dt=2026-03-05/a.log": GOLDEN_BYTES}), ("new", files)):
        write_tree(f"{workdir}/{landing}", landed)
        incremental.overwrite_day(spark, table, f"{workdir}/{landing}", "2026-03-05", f"{workdir}/q")
    assert incremental.read_day_table(spark, table).count() == 0


def test_failed_day_overwrite_keeps_the_old_day(spark, workdir, monkeypatch):
    landing, table = write_tree(f"{workdir}/l", {"/dt=2026-03-05/a.log": GOLDEN_BYTES}), f"{workdir}/table"
    incremental.overwrite_day(spark, table, landing, "2026-03-05", f"{workdir}/q")
    stopped = spark.range(1).select(F.raise_error(F.lit("stopped")).alias("file_path"))
    monkeypatch.setattr(incremental, "_split_checked", lambda lines: (stopped, stopped))
    with pytest.raises(Exception):
        incremental.overwrite_day(spark, table, landing, "2026-03-05", f"{workdir}/q")
    assert incremental.read_day_table(spark, table).count() == len(GOLDEN)


def test_merge_totals_adds_once_per_batch_and_fails_on_overflow(spark, workdir):
    schema = "phone string, up_packets bigint, down_packets bigint, up_flow bigint, down_flow bigint"
    root = f"{workdir}/cum"
    incremental.init_totals(spark, root, spark.createDataFrame([("a", 1, 1, 1, 1), ("b", 2, 2, 2, 2)], schema))
    batch = spark.createDataFrame([("b", 10, 0, 0, 0), ("c", 5, 5, 5, 5)], schema)
    incremental.merge_totals(spark, root, batch, "x")
    incremental.merge_totals(spark, root, batch, "x")
    got = {r.phone: tuple(r)[1:] for r in incremental.read_totals(spark, root).collect()}
    assert got == {"a": (1, 1, 1, 1), "b": (12, 2, 2, 2), "c": (5, 5, 5, 5)}
    huge = spark.createDataFrame([("a", 9223372036854775807, 0, 0, 0)], schema)
    with pytest.raises(Exception):
        incremental.merge_totals(spark, root, huge, "y")
    assert incremental.read_totals(spark, root).count() == 3
