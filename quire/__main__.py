"""Run one catalogue job from the command line.

    python -m quire table_jobs.compute_metrics /data/catalogue --show 5
    python -m quire load_jobs.load_shop_books /data/catalogue --store /data/store
    spark-submit --py-files quire.zip -m quire log_jobs.log_top_by_price /data/catalogue

The job is named as ``<module>.<function>`` below ``quire.plans`` (or
``streaming.jobs.<function>``); it is called with the session and the folder
of tables, and its result is shown or written as Parquet.  With ``--store``, jobs
keep their tables in that folder: loads build on the last ones, reports show them.
"""

from __future__ import annotations

import argparse
import importlib
from inspect import signature

from quire.session import build_session
from quire.sources.store import TableStore


def resolve(name: str):
    module_name, _, function = name.rpartition(".")
    package = "quire" if module_name.startswith("streaming.") else "quire.plans"
    module = importlib.import_module(f"{package}.{module_name}")
    return getattr(module, function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quire", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job as <module>.<function>, e.g. table_jobs.kpis")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet datasets")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the result as Parquet here instead")
    parser.add_argument("--store", help="folder that keeps written tables between runs")
    parser.add_argument("--empty", action="store_true",
                        help="let the store begin empty, not with the tables of tables_dir")
    parser.add_argument("--master", help="Spark master, when not run by spark-submit")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    if args.store and not {"store", "kw"} & set(signature(job).parameters):
        parser.error(f"{args.job} takes no store")

    spark = build_session(master=args.master, app_name=f"quire {args.job}")
    seed = None if args.empty else args.tables_dir
    kept = {"store": TableStore(spark, args.store, seed)} if args.store else {}
    result = job(spark, args.tables_dir, **kept)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
