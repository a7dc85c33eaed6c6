"""Command line: run an audit job or any query over a data root.

    python -m tablesift catalog ROOT OUT
    python -m tablesift audit-rows ROOT OUT [--fresh] [--massive-above N] [--schema FILE]
    python -m tablesift audit-metadata ROOT OUT [--fresh] [--massive-above N] [--schema FILE]
    python -m tablesift import-listing FILE ROOT
    python -m tablesift import-logs FOLDER ROOT
    python -m tablesift rebuild ROOT OUT [--cutoff 'yyyy-MM-dd HH:mm:ss']
    python -m tablesift status OUT
    python -m tablesift query NAME ROOT [--out PATH] [--format parquet|csv|json]

Under spark-submit the session comes from the submit options; run with plain
Python it is a local session.  The web UI is kept off.  Output folders should be shared by the
cluster, as should `spark.checkpoint.dir`.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

PLAN_MODULES = ["rows", "profiles", "catalog", "master", "logs", "audit", "migration"]
STREAM_MODULES = {"stream_dirty_rows": "dirty_rows", "stream_log_volume_findings": "log_findings",
                  "upsert_latest_reports": "upsert"}


def find_query(name: str):
    if name in STREAM_MODULES:
        return getattr(importlib.import_module(f"tablesift.streaming.{STREAM_MODULES[name]}"), name)
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"tablesift.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="tablesift", description="Audit the tables of a schema before a migration.")
    sub = p.add_subparsers(dest="cmd", required=True)
    c = sub.add_parser("catalog", help="build and store the audit catalog")
    c.add_argument("root"), c.add_argument("out")
    for name in ("audit-rows", "audit-metadata"):
        a = sub.add_parser(name, help=f"{name.split('-')[1]}-mode audit of the catalog's tables")
        a.add_argument("root"), a.add_argument("out")
        a.add_argument("--fresh", action="store_true", help="audit every table again instead of resuming")
        a.add_argument("--massive-above", type=int, default=1_000_000)
        a.add_argument("--schema", help="JSON file with owner, sources, required and keys of the schema to audit")
    for name, what in (("import-listing", "a plain-text table listing"), ("import-logs", "plain-text run logs")):
        i = sub.add_parser(name, help=f"store {what} as a table of a data root")
        i.add_argument("text"), i.add_argument("root")
    r = sub.add_parser("rebuild", help="rebuild a master report from run logs and earlier reports")
    r.add_argument("root"), r.add_argument("out")
    r.add_argument("--cutoff", default="2025-05-01 00:00:00")
    st = sub.add_parser("status", help="latest outcome of each table in a stored audit")
    st.add_argument("out")
    q = sub.add_parser("query", help="run one query and show or store its result")
    q.add_argument("name"), q.add_argument("root")
    q.add_argument("--out"), q.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName("tablesift").config("spark.ui.enabled", "false").getOrCreate()
    from tablesift.plans import audit, catalog
    from tablesift.plans.settings import AuditedSchema
    from tablesift.sources import listing, tables, textlog
    schema = AuditedSchema.load(args.schema) if getattr(args, "schema", None) else None
    if args.cmd == "catalog":
        catalog.write_catalog(spark, args.root, args.out).show(truncate=False)
    elif args.cmd == "audit-rows":
        store = audit.run_row_audit(spark, args.root, args.out, resume=not args.fresh,
                                    massive_above=args.massive_above, schema=schema)
        store.summaries().show(truncate=False)
    elif args.cmd == "audit-metadata":
        store = audit.run_metadata_audit(spark, args.root, args.out, resume=not args.fresh,
                                         massive_above=args.massive_above, schema=schema)
        store.summaries().show(truncate=False)
    elif args.cmd == "import-listing":
        listing.read_listing_text(spark, args.text).write.parquet(tables.table_path(args.root, "table_listing"))
    elif args.cmd == "import-logs":
        textlog.read_text_lines(spark, args.text, strip_cr=True).write.parquet(tables.table_path(args.root, "run_log"))
    elif args.cmd == "status":
        from tablesift.sinks.reports import ReportStore
        ReportStore(spark, args.out).latest_status().orderBy("TABLA").show(truncate=False)
    elif args.cmd == "rebuild":
        audit.rebuild_master_report(spark, args.root, args.out, cutoff=args.cutoff).show(truncate=False)
    else:
        df = find_query(args.name)(spark, args.root)
        if args.out:
            writer = df.write
            if args.format == "csv":
                writer = writer.option("header", True)
            getattr(writer, args.format)(args.out)
        else:
            df.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
