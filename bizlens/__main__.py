"""Run one report from the command line.

    python -m bizlens REPORT DATA_DIR [--show N] [--save PATH] [--list]

``--show`` prints the first N rows, ``--save`` writes the result as Parquet
(replacing PATH), ``--list`` prints the available report names.
"""

from __future__ import annotations

import argparse
import sys

from bizlens.registry import REPORTS
from bizlens.session import builder


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m bizlens", description="Run a bizlens report.")
    parser.add_argument("report", nargs="?", help="report name, e.g. loyalty_total_spend")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--save", help="write the result as Parquet to this path")
    parser.add_argument("--list", action="store_true", help="list report names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(sorted(REPORTS)))
        return 0
    if args.report not in REPORTS or not args.data_dir:
        parser.error(f"unknown report {args.report!r} or missing data_dir")
    spark = builder().getOrCreate()
    df = REPORTS[args.report](spark, args.data_dir)
    if args.save:
        df.write.mode("overwrite").parquet(args.save)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
