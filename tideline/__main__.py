"""Run one job from the command line and write its result as Parquet.

    python -m tideline plans.renewals.renewal_worklist_home /data/warehouse /data/out/renewals_home

The job is named by its module under ``tideline`` and its function, which
takes ``(spark, tables_dir)``.  The output folder must not exist yet.
``--master`` sets the Spark master (leave it out under spark-submit).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tideline.session import build_session


def resolve(name: str):
    """The job function ``tideline.<module>.<function>`` named by ``name``."""
    module, _, function = name.rpartition(".")
    if not module:
        raise SystemExit(f"name a job as <module>.<function>, got {name!r}")
    job = getattr(importlib.import_module(f"tideline.{module}"), function, None)
    if not callable(job):
        raise SystemExit(f"no job {function!r} in tideline.{module}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tideline", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module and function, for example plans.billing.commission_totals")
    parser.add_argument("tables_dir", help="folder holding one Parquet data set per table")
    parser.add_argument("out_path", help="new folder for the result")
    parser.add_argument("--master", default=None, help="Spark master, such as local[8]")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    # Inside an application that already has a session (a notebook, a test), use it as it is.
    spark = SparkSession.getActiveSession() or build_session(args.master, app_name=f"tideline {args.job}")
    job(spark, args.tables_dir).write.mode("errorifexists").parquet(args.out_path)


if __name__ == "__main__":
    main()
