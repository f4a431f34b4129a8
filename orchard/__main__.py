"""Run one job from the command line.

    python -m orchard graphs.pagerank /path/to/tables --show 20
    python -m orchard recommenders.movie_recommender /path/to/tables --output /path/to/out

The job is ``<module>.<function>`` under ``orchard.plans``; it is called with a
session and the table folder.  Its result is shown, or written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import logging

from orchard.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orchard", description="Run an orchard job on a folder of tables.")
    parser.add_argument("job", help="module.function under orchard.plans, for example graphs.pagerank")
    parser.add_argument("data_dir", help="folder with one Parquet file per table")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--cores", default="*", help="local cores for the session")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(name)s: %(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"orchard.plans.{module_name}"), func_name)
    spark = local_session(cores=args.cores)
    spark.sparkContext.setLogLevel("WARN")
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=80)
    spark.stop()


if __name__ == "__main__":
    main()
