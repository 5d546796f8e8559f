"""Run one job from the command line.

    python -m coldtrace <package.module.job> <tables_dir> [--out PATH] [--show N] [--master URL]

``job`` is a function of ``coldtrace.plans`` or ``coldtrace.streaming`` taking
``(spark, tables_dir)``, for example ``plans.bi.kpi_card`` or
``streaming.marts.stream_device_statistics``. The result is written to
``--out`` as Parquet, or its first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from coldtrace.session import build_session

_ALLOWED = ("plans.", "streaming.")


def resolve(name: str):
    """The job function for a dotted name under ``coldtrace.plans`` or ``coldtrace.streaming``."""
    if not name.startswith(_ALLOWED):
        raise SystemExit(f"job must be under plans. or streaming.: {name}")
    module_name, _, func = name.rpartition(".")
    module = importlib.import_module(f"coldtrace.{module_name}")
    job = getattr(module, func, None)
    if job is None or func.startswith("_") or not callable(job):
        raise SystemExit(f"no job {func!r} in coldtrace.{module_name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m coldtrace", description="Run one coldtrace job.")
    parser.add_argument("job", help="dotted job name, e.g. plans.bi.kpi_card")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default="local[*]", help="Spark master URL")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    spark = build_session(args.master, app_name=f"coldtrace {args.job}")
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
