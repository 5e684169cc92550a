"""Command line for scheduled runs: ``python -m skymart ...`` or ``spark-submit --py-files skymart.zip skymart/__main__.py ...``.

Subcommands:

* ``check-day``: validate one landed day folder (fails on a missing, JSON-less or empty folder);
* ``ingest``: load the landed files the store's ledger lacks;
* ``refresh``: load new files, then model them and refresh every mart (safe to rerun);
* ``replay``: rebuild a new store from the landed files of a folder-date range.
"""

from __future__ import annotations

import argparse
import json
import sys


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="skymart", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    day = sub.add_parser("check-day", help="validate one landed day folder")
    day.add_argument("--landing", required=True)
    day.add_argument("--day", required=True)
    helps = {
        "ingest": "load the landed files the store's ledger lacks",
        "refresh": "load new files, model them and refresh every mart",
        "replay": "rebuild a new store from the landed files of a date range",
    }
    for name, text in helps.items():
        cmd = sub.add_parser(name, help=text)
        cmd.add_argument("--landing", required=True, help="root of the year=/month=/day= folders")
        cmd.add_argument("--store", required=True, help="store folder (a new one for replay)")
        cmd.add_argument("--as-of", help="load time, UTC (default: now)")
        cmd.add_argument("--start", help="first folder date (inclusive)")
        cmd.add_argument("--end", help="last folder date (inclusive)")
    return p


def main(argv: list[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    if args.command == "check-day":
        from skymart.sources.landing import check_landing_day

        result = check_landing_day(args.landing, args.day)
        result["folder_day"] = str(result["folder_day"])
        print(json.dumps(result))
        return result

    from pyspark.sql import SparkSession

    from skymart.plans.ingest import ingest_landing
    from skymart.plans.refresh import build_star, refresh_marts
    from skymart.plans.store import Store
    from skymart.session import build_session

    # A session started by the launcher (or a caller) keeps its own settings.
    spark = SparkSession.getActiveSession() or build_session(f"skymart-{args.command}")
    store = Store(spark, args.store)
    load = ingest_landing(spark, store, args.landing, args.as_of, args.start, args.end)
    result = {"command": args.command, "batch_id": load.batch_id, "new_files": load.new_files}
    if args.command in ("refresh", "replay"):
        batches = build_star(store)
        refresh_marts(store)
        result["modelled_batches"] = batches
    print(json.dumps(result))
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
