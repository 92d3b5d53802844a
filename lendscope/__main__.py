"""Command line: write the seven chart reports for a folder of input tables.

    python -m lendscope --root /data/lending --out /reports/2025-06-30 [--master local[8]]

The valued positions are landed once under ``<out>/valued`` and the reports
under ``<out>/<report name>`` as CSV with a header; the row count of each
report is printed.
"""

from __future__ import annotations

import argparse

from lendscope.plans.reports import run_all_reports
from lendscope.session import build_session
from lendscope.sources.tables import Tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lendscope", description=__doc__.splitlines()[0])
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="folder for the valued table and the reports")
    parser.add_argument("--master", default=None, help="Spark master; the cluster's default when omitted")
    parser.add_argument("--partitions", type=int, default=None, help="initial shuffle partitions before AQE coalescing")
    args = parser.parse_args(argv)
    spark = build_session(args.master, initial_partitions=args.partitions)
    spark.sparkContext.setLogLevel("ERROR")
    out = args.out.rstrip("/")
    counts = run_all_reports(spark, Tables.at(spark, args.root), out, f"{out}/valued")
    for row in counts.collect():
        print(f"{row['report']}\t{row['row_count']}")


if __name__ == "__main__":
    main()
