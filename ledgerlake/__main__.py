"""Command line for the load-and-transform jobs and the reports.

Examples (under spark-submit the cluster's session settings apply)::

    python -m ledgerlake run-elt --workbooks /data/workbooks --warehouse /data/warehouse
    python -m ledgerlake run-elt --sheets /data/landed --warehouse /data/warehouse --append
    python -m ledgerlake run-transform --warehouse /data/warehouse
    python -m ledgerlake compact --warehouse /data/warehouse raw.transactions
    python -m ledgerlake report top_products_by_year --sheets /data/landed --output /data/out/top
    python -m ledgerlake report top_products_by_year --warehouse /data/warehouse
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerlake.plans import folder_reports, pipeline
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.plans.warehouse_jobs import sheets_from_folder
from ledgerlake.schemas import RAW_SCHEMAS, WORKBOOK_TABLES
from ledgerlake.session import configure
from ledgerlake.sources.tables import WarehouseTables
from ledgerlake.sources.workbook import read_all_workbook_sheets

REPORTS = sorted(
    name for name in dir(folder_reports) if not name.startswith("_") and callable(getattr(folder_reports, name))
    and getattr(getattr(folder_reports, name), "__module__", "") == folder_reports.__name__
)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)

    elt = commands.add_parser("run-elt", help="load every sheet, rebuild staging and marts, run the data tests")
    source = elt.add_mutually_exclusive_group(required=True)
    source.add_argument("--workbooks", help="folder of .xlsx workbooks")
    source.add_argument("--sheets", help="folder of landed sheets (<sheet>.parquet)")
    elt.add_argument("--warehouse", required=True)
    elt.add_argument("--append", action="store_true", help="append the whole fact sheet instead of new rows only")
    elt.add_argument("--no-fail-on-check", action="store_true", help="do not fail the run when a data test fails")

    transform = commands.add_parser("run-transform", help="rebuild staging and marts from stored raw tables")
    transform.add_argument("--warehouse", required=True)
    transform.add_argument("--no-fail-on-check", action="store_true")

    compact = commands.add_parser("compact", help="merge the small files of a stored table (after many loads or merges)")
    compact.add_argument("--warehouse", required=True)
    compact.add_argument("table", help="layer and name, for example raw.transactions")

    report = commands.add_parser("report", help="run one report over a folder of landed sheets")
    report.add_argument("name", choices=REPORTS)
    report_source = report.add_mutually_exclusive_group(required=True)
    report_source.add_argument("--sheets", help="folder of landed sheets (<sheet>.parquet)")
    report_source.add_argument("--warehouse", help="warehouse whose stored tables and mart to read")
    report.add_argument("--output", help="write the report here as Parquet instead of printing it")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"ledgerlake {args.command}").getOrCreate())
    if args.command == "run-elt":
        if args.workbooks:
            sheets = read_all_workbook_sheets(spark, args.workbooks, {t: RAW_SCHEMAS[t] for t in WORKBOOK_TABLES})
        else:
            sheets = sheets_from_folder(spark, args.sheets)
        result = pipeline.run_elt(
            spark, sheets, Warehouse(spark, args.warehouse), incremental=not args.append, fail_on_check=not args.no_fail_on_check
        )
    elif args.command == "compact":
        layer, name = args.table.split(".", 1)
        warehouse = Warehouse(spark, args.warehouse)
        warehouse.compact(layer, name)
        result = pipeline.count_objects([(layer, name, warehouse.read(layer, name))])
    elif args.command == "run-transform":
        result = pipeline.run_transform(spark, Warehouse(spark, args.warehouse), fail_on_check=not args.no_fail_on_check)
    else:
        source = WarehouseTables(spark, Warehouse(spark, args.warehouse)) if args.warehouse else args.sheets
        result = getattr(folder_reports, args.name)(spark, source)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
            return 0
    result.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
