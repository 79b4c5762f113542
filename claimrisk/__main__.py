"""Command line: run one claimrisk job over a folder of tables.

    python -m claimrisk list
    python -m claimrisk segment_risk /data/claims-tables --out /data/reports/segment_risk
    python -m claimrisk one_factor_lift /data/claims-tables --show 10

Without ``--out`` the result is shown. The session's ``spark.checkpoint.dir``
must name shared storage; ``--checkpoint-dir`` sets it for this run.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from claimrisk.plans.catalog import JOBS
from claimrisk.sources.tables import write_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="claimrisk", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here (Parquet, replaced whole)")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and job outputs")
    parser.add_argument("--registry-dir", help="model registry that publishing and scoring jobs share")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name, fn in JOBS.items():
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see 'list'")
    spark = (
        SparkSession.builder.appName(f"claimrisk-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.registry_dir:
        spark.conf.set("spark.claimrisk.registry.dir", args.registry_dir)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        write_table(result, args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
