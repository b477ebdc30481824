"""Run one query over a folder of station tables and write its result as Parquet.

    python -m snowline observations.swe_distribution /data/tables /data/out/swe_distribution

The first argument names a query as ``<plans module>.<function>``; the session uses the
recommended settings and whatever ``spark-submit`` or the environment adds.
"""

from __future__ import annotations

import argparse
import importlib

from snowline.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m snowline", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="plans module and function, e.g. observations.swe_distribution")
    parser.add_argument("root", help="folder holding the station tables as <name>.parquet")
    parser.add_argument("output", help="folder to write the result to (Parquet, overwritten)")
    parser.add_argument("--partition-by", nargs="*", default=[], help="columns to partition the output by")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.query.rpartition(".")
    query = getattr(importlib.import_module(f"snowline.plans.{module_name}"), function_name)
    spark = build_session()
    writer = query(spark, args.root).write.mode("overwrite")
    if args.partition_by:
        writer = writer.partitionBy(*args.partition_by)
    writer.parquet(args.output)


if __name__ == "__main__":
    main()
