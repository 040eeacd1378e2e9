"""Command line for the batch jobs: ``python -m teleflow <job> ...``.

Examples::

    python -m teleflow count  --src /landing/flowlog --dst /out/count --quarantine /out/count_bad
    python -m teleflow sort   --src /exports/flowtotals --dst /out/sorted
    python -m teleflow partition --src /exports/flowtotals --dst /out/buckets
    python -m teleflow report --src /landing/flowlog --dst /out/report
    python -m teleflow compact --src /landing/flowlog --dst /landing-compact --num-files 4
    python -m teleflow ingest --src /landing/flowlog --target /t/log --quarantine /t/log_bad --ledger /t/log_ledger

The session comes from ``spark-submit`` (or a local one when run directly);
set ``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from teleflow.plans import datasets, incremental, jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="teleflow")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("count", "sort", "partition"):
        p = sub.add_parser(name)
        p.add_argument("--src", required=True)
        p.add_argument("--dst", required=True)
        p.add_argument("--quarantine", help="set invalid lines aside here instead of failing")
    p = sub.add_parser("report")
    p.add_argument("--src", required=True)
    p.add_argument("--dst", required=True)
    p.add_argument("--fail-on-bad-lines", action="store_true")
    p = sub.add_parser("compact")
    p.add_argument("--src", required=True)
    p.add_argument("--dst", required=True)
    p.add_argument("--num-files", type=int, default=1)
    p = sub.add_parser("merge")
    p.add_argument("--src", required=True)
    p.add_argument("--dst", required=True)
    p = sub.add_parser("ingest")
    for flag in ("--src", "--target", "--quarantine", "--ledger"):
        p.add_argument(flag, required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"teleflow-{args.job}").getOrCreate()
    if args.job in ("count", "sort", "partition"):
        run = {"count": jobs.flow_count_job, "sort": jobs.flow_sort_job, "partition": jobs.flow_partition_job}[args.job]
        on_error = "quarantine" if args.quarantine else "fail"
        run(spark, args.src, args.dst, on_error=on_error, quarantine=args.quarantine)
    elif args.job == "report":
        jobs.flow_report_job(spark, args.src, args.dst, on_error="fail" if args.fail_on_bad_lines else "quarantine")
    elif args.job == "compact":
        datasets.compact_files(spark, args.src, args.dst, num_files=args.num_files)
    elif args.job == "merge":
        datasets.merge_files_ordered(spark, args.src, args.dst)
    elif args.job == "ingest":
        run_id = incremental.ingest_new_files(spark, args.src, args.target, args.quarantine, args.ledger)
        print(f"ingest run: {run_id}" if run_id is not None else "nothing new to ingest")


if __name__ == "__main__":
    main()
