"""Command line: list the queries or run one over a folder of source tables.

    python -m rebuy list
    python -m rebuy rebuild /data/retail --tables /shared/tables --force
    python -m rebuy run segment_repeat_rate /data/retail --out /data/reports/segments --format csv
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rebuy.plans import queries
from rebuy.plans.rebuild import build_tables, rebuild_report
from rebuy.session import build_session
from rebuy.sources.invoices import read_invoice_lines, table_path


def registry() -> dict:
    """Every query function of ``rebuy.plans.queries`` taking (spark, folder)."""
    out = {}
    for name, fn in vars(queries).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != queries.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            out[name] = fn
    return dict(sorted(out.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rebuy", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("folder", help="folder holding invoice_lines.parquet and the other source tables")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    rebuild = sub.add_parser("rebuild", help="build the clean table and the panel, and tell what changed if forced")
    rebuild.add_argument("folder", help="folder holding invoice_lines.parquet")
    rebuild.add_argument("--tables", required=True, help="shared folder that keeps both tables")
    rebuild.add_argument("--force", action="store_true", help="replace both tables although they exist")
    for command in (run, rebuild):
        command.add_argument("--master", default=None)
        command.add_argument("--checkpoint-dir", default=None, help="shared folder, used when the cluster names none")
    args = parser.parse_args(argv)

    found = registry()
    if args.command == "list":
        for name, fn in found.items():
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.command == "rebuild":
        spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
        raw = read_invoice_lines(spark, table_path(args.folder, "invoice_lines"))
        if args.force:
            rebuild_report(spark, raw, args.tables).orderBy("Cutoff_Date").show(1000, truncate=False)
        else:
            tables = build_tables(spark, raw, args.tables)
            print(f"clean lines: {tables.clean.path}\npanel: {tables.panel.path}")
        return 0
    if args.query not in found:
        print(f"unknown query {args.query!r}; see `python -m rebuy list`", file=sys.stderr)
        return 2
    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    result = found[args.query](spark, args.folder)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
