"""Run one named query and store its result.

    spark-submit --py-files lineworks.zip lineworks/__main__.py QUERY TABLES_DIR OUT [--format ...]
    python -m lineworks QUERY TABLES_DIR OUT [--format parquet|csv|json]
    python -m lineworks --list

QUERY is any query of ``lineworks.plans`` or ``lineworks.streaming.queries``
(for example ``inverted_index`` or ``stream_event_dedup``); TABLES_DIR holds
the ``<table>.parquet`` inputs.  A query with its own ``write_<query>`` job
(text folders, quarantine tables, the two-stage distinct count) runs that
job; any other result is written in the chosen format.  OUT must not exist.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

PLAN_MODULES = [
    "lineworks.plans.archive",
    "lineworks.plans.campaigns",
    "lineworks.plans.campaign_tables",
    "lineworks.plans.partners",
    "lineworks.plans.success_model",
    "lineworks.plans.baskets",
    "lineworks.plans.texts",
    "lineworks.plans.keyed",
    "lineworks.plans.visits",
    "lineworks.plans.visitors",
    "lineworks.plans.sales",
    "lineworks.plans.categories",
    "lineworks.plans.links",
    "lineworks.streaming.queries",
]


def named_queries() -> dict[str, tuple[Callable, Callable | None]]:
    """Every public ``(spark, tables_dir)`` function, with its ``write_*`` job if any."""
    found: dict[str, tuple[Callable, Callable | None]] = {}
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(mod_name)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod_name or name.startswith("_") or name.startswith("write_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "tables_dir"] and not extra_required:
                writer = getattr(mod, f"write_{name}", None)
                found[name] = (fn, writer if writer and writer.__module__ == mod_name else None)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lineworks", description=__doc__.split("\n")[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    args = parser.parse_args(argv)
    queries = named_queries()
    if args.list:
        for name in sorted(queries):
            doc = (queries[name][0].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.query and args.tables_dir and args.out):
        parser.error("QUERY, TABLES_DIR and OUT are required")
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see --list")
    spark = (
        SparkSession.builder.appName(f"lineworks {args.query}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    fn, writer = queries[args.query]
    if writer is not None and list(inspect.signature(writer).parameters)[:3] == ["spark", "tables_dir", "out"]:
        writer(spark, args.tables_dir, args.out)
    else:
        writer = fn(spark, args.tables_dir).write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
