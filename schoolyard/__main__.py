"""Run one job from the command line.

    python -m schoolyard JOB FOLDER [--arg NAME=VALUE ...] [--out PATH] [--show N]

The session takes its master and settings from the Spark configuration
(spark-defaults.conf, PYSPARK_SUBMIT_ARGS). FOLDER holds the tables as
``{name}.parquet``. ``--arg`` gives a job's own argument (``--list`` shows them), such
as ``--arg before=08:30:00``; dates are written 2024-05-31. With ``--out`` the result is written there as Parquet;
otherwise its first rows are printed. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from . import jobs
from .session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"] and fn.__annotations__["return"] == "DataFrame")


def job_arguments(name: str) -> dict[str, inspect.Parameter]:
    """The arguments of a job besides session and folder."""
    return dict(list(inspect.signature(getattr(jobs, name), eval_str=True).parameters.items())[2:])


def parse_arguments(name: str, given: list[str]) -> dict[str, object]:
    """``NAME=VALUE`` texts as the types that the job declares."""
    declared, values = job_arguments(name), {}
    for text in given:
        key, found, value = text.partition("=")
        if not found or key not in declared:
            raise ValueError(f"{name} has no argument {key!r}; it takes {', '.join(declared) or 'none'}")
        kind = declared[key].annotation
        values[key] = kind.fromisoformat(value) if kind in (dt.date, dt.time) else int(value) if kind is int else value
    missing = [key for key, parameter in declared.items() if parameter.default is parameter.empty and key not in values]
    if missing:
        raise ValueError(f"{name} needs --arg {'=..., --arg '.join(missing)}=...")
    return values


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="schoolyard", description="Run one schoolyard job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding the tables")
    parser.add_argument("--arg", action="append", default=[], metavar="NAME=VALUE", help="an argument of the job")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}" + "".join(f" [{argument}]" for argument in job_arguments(name)))
        return 0
    if args.job not in job_names() or not args.folder:
        parser.error("give a job name (see --list) and a folder")
    try:
        values = parse_arguments(args.job, args.arg)
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(app_name=f"schoolyard-{args.job}")
    result = getattr(jobs, args.job)(spark, args.folder, **values)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
