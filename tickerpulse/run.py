"""Run one job from the command line, for a scheduler or `spark-submit`:

    spark-submit --py-files tickerpulse.zip tickerpulse/run.py build_board_date /data/tables
    python -m tickerpulse.run daily_sentiment /data/tables --save

Jobs that produce tables write them as they always do; `--save` also writes the job's result as
`<target>/<job>.parquet`.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.jobs import features, intake, pages, prices, refresh, text
from tickerpulse.session import build_session, warehouse_dir

JOB_MODULES = (features, prices, intake, pages, text, refresh)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def run_job(spark: SparkSession, name: str, root: str, target_root: str | None = None,
            save: bool = False, as_of: dt.datetime | None = None) -> DataFrame:
    fn = find_job(name)
    taken = inspect.signature(fn).parameters
    if as_of and "as_of" not in taken:
        raise SystemExit(f"{name} stamps no time")
    given = {"target_root": target_root, "as_of": as_of}
    result = fn(spark, root, **{k: v for k, v in given.items() if v is not None and k in taken})
    if save:
        out = (target_root or warehouse_dir(spark)).rstrip("/")
        result.write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    return result


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one tickerpulse job over the tables under a root folder.")
    parser.add_argument("job")
    parser.add_argument("root", help="folder holding <table>.parquet for the job's inputs")
    parser.add_argument("--target", help="folder for the tables the job writes (default: the warehouse)")
    parser.add_argument("--save", action="store_true", help="also write the job's result as <target>/<job>.parquet")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat,
                        help="the time to stamp on changed rows, such as 2024-07-01T12:00:00 (default: 2024-07-01)")
    args = parser.parse_args(argv)
    spark = build_session()
    result = run_job(spark, args.job, args.root, args.target, args.save, args.as_of)
    if not args.save:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
