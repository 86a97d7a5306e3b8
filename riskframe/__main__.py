"""Run one job from the command line.

    python -m riskframe drift_monitoring.daily_drift_job /data/tables --out /data/out/daily_drift
    python -m riskframe serving_log.roc_auc /data/tables --show 20

The job is ``<plans module>.<function>`` (or ``streaming.<function>``) taking (spark, data_dir).
Its result is written as Parquet to ``--out`` or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib

from riskframe.session import build_session


def resolve(name: str):
    module, _, function = name.rpartition(".")
    package = "riskframe.streaming.jobs" if module == "streaming" else f"riskframe.plans.{module}"
    return getattr(importlib.import_module(package), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="riskframe", description="Run a riskframe job")
    parser.add_argument("job", help="module.function, for example serving_log.roc_auc")
    parser.add_argument("data_dir", help="folder holding the tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None, help="Spark master (default: the one spark-submit gives)")
    args = parser.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=8 if args.master else None)
    result = resolve(args.job)(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
