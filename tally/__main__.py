"""Run one job from the command line.

Jobs of ``files`` read text files and write text to a new folder:

    python -m tally files.word_count /data/speech.txt /data/out/words
    python -m tally files.cluster_report /data/readings /data/out/report --station Veldor --measure PM2.5

All others read the Parquet tables of a folder and save their result as Parquet:

    python -m tally speech.word_count /data/tables /data/out/word_count
    spark-submit --py-files tally.zip tally/__main__.py readings.station_daily_stats /data/tables /data/out/stats

The job is ``<module>.<function>`` of ``tally.plans`` (``speech``,
``integers``, ``readings``, ``clustering``, ``reports``, ``files``) or of
``tally.streaming.jobs`` (as ``streams.<function>``). The session comes from
``SparkSession.builder.getOrCreate()``, so cluster settings, including
``spark.checkpoint.dir``, come from spark-submit or the environment.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = {
    "speech": "tally.plans.speech",
    "integers": "tally.plans.integers",
    "readings": "tally.plans.readings",
    "clustering": "tally.plans.clustering",
    "reports": "tally.plans.reports",
    "files": "tally.plans.files",
    "streams": "tally.streaming.jobs",
}


def resolve(name: str):
    module, _, function = name.partition(".")
    if module not in MODULES or not function:
        raise SystemExit(f"unknown job {name!r}; use <module>.<function> with module one of {sorted(MODULES)}")
    fn = getattr(importlib.import_module(MODULES[module]), function, None)
    if fn is None or function.startswith("_"):
        raise SystemExit(f"no job {function!r} in {module}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tally", description="Run a tally job over text files or over the Parquet tables of a folder.")
    parser.add_argument("job", help="<module>.<function>, e.g. speech.word_count or files.word_count")
    parser.add_argument("source", help="folder holding <table>.parquet files; for files.* a text file or folder")
    parser.add_argument("out", help="new folder for the result")
    parser.add_argument("--station", help="station to pick from reading files")
    parser.add_argument("--measure", help="measure to pick from reading files")
    parser.add_argument("--rounds", type=int, help="rounds of clustering")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    options = {k: v for k in ("station", "measure", "rounds") if (v := getattr(args, k)) is not None}
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown))}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tally {args.job}").getOrCreate()
    if args.job.startswith("files."):
        print(job(spark, args.source, args.out, **options))
    else:
        job(spark, args.source, **options).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
