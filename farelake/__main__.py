"""Run one pipeline stage: ``python -m farelake <stage> ...`` (or submit ``farelake/__main__.py`` with spark-submit).

Stages:
  ingest <data_dir> <store>        load landed batches not yet in raw
  rebuild <data_dir> <store>       rebuild the clean table from stored raw (rules from <data_dir>)
  export <data_dir> <store>        export the four reports over the stored clean table
  full <data_dir> <store>          ingest, rebuild and export
  incremental <data_dir> <landing> <store> <checkpoint> [files_per_trigger]
                                   load newly landed files, refreshing clean table and reports

A failing stage exits with a non-zero status after printing the error.
"""

import argparse
import sys

from farelake.jobs import Inputs
from farelake.plans import pipeline, storage
from farelake.session import build_session
from farelake.sources.feed import read_manifest
from farelake.streaming.incremental import incremental_refresh


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="farelake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("stage", choices=["ingest", "rebuild", "export", "full", "incremental"])
    parser.add_argument("paths", nargs="+")
    args = parser.parse_args(argv)
    spark = build_session()
    inputs = Inputs(spark, args.paths[0])
    if args.stage == "incremental":
        landing, store_root, checkpoint = args.paths[1:4]
        per_trigger = int(args.paths[4]) if len(args.paths) > 4 else None
        incremental_refresh(spark, landing, lambda: read_manifest(spark, args.paths[0]), storage.TripStore(store_root),
                            inputs.rules, inputs.labels, checkpoint, per_trigger)
        return 0
    store = storage.TripStore(args.paths[1])
    if args.stage == "ingest":
        storage.ingest(spark, inputs.feed, store).show(truncate=False)
    elif args.stage == "rebuild":
        storage.rebuild_clean(spark, store, inputs.rules).show(truncate=False)
    elif args.stage == "export":
        storage.export_reports(spark, store, inputs.labels).show(truncate=False)
    else:
        pipeline.full_refresh(spark, inputs.feed, store, inputs.rules, inputs.labels).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
