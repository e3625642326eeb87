"""Command line: run a named job, or the whole batch pipeline on one upload.

    python -m txnscope job daily_volume --data /data/uploads [--out /data/reports/daily]
    python -m txnscope pipeline --upload /landing/folder --base /zones/payments \
        [--source-name payments] [--overrides /data/uploads/role_overrides.parquet]

``job`` runs a function of ``txnscope.plans.queries`` over a folder of
upload tables and shows its rows or writes them as Parquet. ``pipeline``
reads every data file of a landing folder, infers the roles, writes the
clean zone, scores it and writes the scored zone, the top-anomaly CSV and
the run summary below ``--base``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _jobs():
    from txnscope.plans import queries

    return {
        name: fn
        for name, fn in vars(queries).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == queries.__name__
    }


def run_job(spark: SparkSession, name: str, data: str, out: str | None, show: int) -> None:
    jobs = _jobs()
    if name not in jobs:
        raise SystemExit(f"unknown job {name!r}; known: {', '.join(sorted(jobs))}")
    df = jobs[name](spark, data)
    if out:
        df.write.mode("overwrite").parquet(out)
    else:
        df.show(show, truncate=False)


def run_pipeline(spark: SparkSession, upload: str, base: str, source_name: str, overrides: str | None) -> None:
    from txnscope.operators.roles import infer_column_roles, overrides_for
    from txnscope.plans.batch import run_batch
    from txnscope.plans.score_job import read_outputs
    from txnscope.plans.validation import require_valid, validate
    from txnscope.plans.zone_job import CleanZone
    from txnscope.sources.readers import landing_files, scan_landing_zone

    raw = scan_landing_zone(spark, upload).drop("source_file")
    given = overrides_for(spark.read.parquet(overrides), source_name) if overrides else {}
    require_valid(validate(raw, source_name, given))
    roles = infer_column_roles(raw, given)
    files = landing_files(spark, upload)
    names = sorted(p.rstrip("/").rsplit("/", 1)[-1] for paths in files.values() for p in paths)
    zone = CleanZone(spark, base)
    counts, outputs = run_batch(zone, raw, roles, source_file=",".join(names), source_format="+".join(sorted(files)))
    print(f"raw rows {counts.raw_rows}, clean rows {counts.clean_rows}")
    if outputs:
        read_outputs(spark, outputs)[1].show(truncate=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m txnscope", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run one named job over a folder of upload tables")
    job.add_argument("name")
    job.add_argument("--data", required=True)
    job.add_argument("--out")
    job.add_argument("--show", type=int, default=20)
    pipe = sub.add_parser("pipeline", help="clean and score one landing folder")
    pipe.add_argument("--upload", required=True)
    pipe.add_argument("--base", required=True)
    pipe.add_argument("--source-name", default="upload")
    pipe.add_argument("--overrides")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("txnscope").getOrCreate()
    if args.command == "job":
        run_job(spark, args.name, args.data, args.out, args.show)
    else:
        run_pipeline(spark, args.upload, args.base, args.source_name, args.overrides)


if __name__ == "__main__":
    main(sys.argv[1:])
