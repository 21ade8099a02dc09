"""Command-line runner: ``python -m featurestream JOB TABLES_DIR [NAME=VALUE ...] [--out PATH]``.

Runs one job over a folder of landed tables and writes its result as
Parquet to ``--out``, or shows the first rows when no output is given.
``python -m featurestream --list`` names every job with its parameters, such
as ``q`` of entity_search or ``as_of`` of the monitor's reports. The master and
other settings come from ``spark-submit`` unless ``--master`` is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from featurestream.jobs import JOBS
from featurestream.session import build_session


def parameters(job: Callable) -> dict[str, inspect.Parameter]:
    """What a job takes besides the session and the tables, if it can be written as text or a number."""
    own = list(inspect.signature(job).parameters.values())[2:]
    return {p.name: p for p in own if isinstance(p.default, str | int | float | None)}


def parse_settings(job: Callable, settings: list[str]) -> dict[str, str | int | float]:
    """NAME=VALUE pairs as arguments of the job, each of its default's type."""
    known, found = parameters(job), {}
    for setting in settings:
        name, equals, value = setting.partition("=")
        if not equals or name not in known:
            raise ValueError(f"{setting}: the job takes {', '.join(f'{n}=...' for n in known) or 'no parameters'}")
        default = known[name].default
        found[name] = value if default is None else type(default)(value)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="featurestream", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder of landed Parquet tables")
    parser.add_argument("settings", nargs="*", metavar="NAME=VALUE", help="parameters of the job")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--master", help="Spark master (default: as spark-submit sets it)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, job in JOBS.items():
            doc = (job.__doc__ or "").strip().splitlines()
            takes = "".join(f" [{p}]" for p in parameters(job))
            print(f"{name:34s} {doc[0] if doc else ''}{takes}")
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error("give a job name from --list and a tables folder")
    try:
        settings = parse_settings(JOBS[args.job], args.settings)
    except ValueError as problem:
        parser.error(str(problem))
    spark = build_session(master=args.master, app_name=f"featurestream-{args.job}")
    result = JOBS[args.job](spark, args.tables_dir, **settings)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
