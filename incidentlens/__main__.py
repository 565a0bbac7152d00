"""Command line: run one report over a folder of extracts and write its result.

    python -m incidentlens list
    python -m incidentlens run peak_months /data/crime --out /data/reports/peak_months

``spark-submit -m``-style launchers work the same way; the session is built
from whatever the launcher configures (master, executors, shared folder).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from incidentlens import streaming
from incidentlens.plans import (
    calendar,
    catalog,
    demographics,
    distances,
    from_files,
    patterns,
    periods,
    places,
    quality,
    storage,
    summary,
)
from incidentlens.session import apply_recommended_conf
from incidentlens.sources.sinks import write_report

# Functions of (spark, data_dir) in the report modules that are helpers, not reports.
_HELPERS = {"site_index", "distances_per_row", "raw_extract_views", "read_csv_lines"}


def _reports() -> dict:
    """Every report function of (spark, data_dir) defined in the report modules, by name."""
    found = {}
    for module in (calendar, catalog, demographics, distances, patterns, periods, places, quality, storage, summary,
                   streaming.extracts):
        for fn in vars(module).values():
            code = getattr(fn, "__code__", None)
            if (code is not None and code.co_varnames[:2] == ("spark", "data_dir")
                    and fn.__module__ == module.__name__ and fn.__name__ not in _HELPERS):
                found[fn.__name__] = fn
    return found | {"reports_from_files": from_files.reports_from_files}


REPORTS = _reports()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="incidentlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report", choices=sorted(REPORTS))
    run.add_argument("data_dir", help="folder with one Parquet file or folder per table")
    run.add_argument("--out", help="write the result here (default: print it)")
    run.add_argument("--format", default="csv", choices=["csv", "parquet"])
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(REPORTS):
            doc = (REPORTS[name].__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return 0

    spark = SparkSession.builder.appName(f"incidentlens-{args.report}").getOrCreate()
    apply_recommended_conf(spark)
    result = REPORTS[args.report](spark, args.data_dir)
    if args.out:
        write_report(result, args.out, args.format)
    else:
        result.show(n=100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
