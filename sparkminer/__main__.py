"""Command line: ``python -m sparkminer JOB TABLES_DIR [--out PATH] [--show N]``.

Runs one catalogued job over a folder of Parquet tables and either shows its rows or writes them
as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sparkminer.jobs import JOBS


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="sparkminer")
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("tables_dir")
    ap.add_argument("--out")
    ap.add_argument("--show", type=int, default=20)
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"sparkminer-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
