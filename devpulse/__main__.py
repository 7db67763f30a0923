"""Run one job from the command line.

    python -m devpulse <job> <data_dir> [--show N] [--out PATH]
        [--as-of TIME] [--extraction-start TIME] [--kpi-start DATE]
    spark-submit --py-files devpulse.zip -m devpulse kpi_cycle_time /data/repo

Prints the first rows of the result, or writes it as Parquet to ``--out``
(which must not exist yet). The reporting time, which also stamps loaded rows,
is the current time unless ``--as-of`` gives another; times without zone are UTC.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from devpulse import jobs
from devpulse.config import DEFAULTS, UTC, Settings


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir", "settings"]
        and name != "models"
    )


def instant(text: str) -> dt.datetime:
    """An ISO time; one without zone is UTC."""
    t = dt.datetime.fromisoformat(text)
    return t if t.tzinfo else t.replace(tzinfo=UTC)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="devpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--as-of", type=instant, default=dt.datetime.now(UTC))
    parser.add_argument("--extraction-start", type=instant, default=DEFAULTS.extraction_start)
    parser.add_argument("--kpi-start", type=dt.date.fromisoformat, default=DEFAULTS.kpi_start)
    args = parser.parse_args(argv)
    settings = Settings(as_of=args.as_of, extraction_start=args.extraction_start, kpi_start=args.kpi_start)
    spark = SparkSession.builder.appName(f"devpulse-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.data_dir, settings)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
