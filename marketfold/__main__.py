"""Run one job from the command line.

    python -m marketfold momentum_top10 --data /path/to/tables --show 10
    python -m marketfold target_allocation --data /path/to/tables --write /path/to/out

Jobs that write tables use ``--checkpoint-dir`` (or the session's
``spark.checkpoint.dir``) as their shared output folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from marketfold.plans.catalog import JOBS


def main() -> None:
    p = argparse.ArgumentParser(prog="marketfold")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--data", required=True, help="folder holding the input tables")
    p.add_argument("--write", help="write the result as parquet to this folder")
    p.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    p.add_argument("--checkpoint-dir", help="shared folder for checkpoints and job outputs")
    p.add_argument("--master", help="Spark master, when not given by spark-submit")
    a = p.parse_args()
    b = SparkSession.builder.appName(f"marketfold-{a.job}")
    if a.master:
        b = b.master(a.master)
    spark = b.getOrCreate()
    if a.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(a.checkpoint_dir)
    df = JOBS[a.job](spark, a.data)
    if a.write:
        df.write.mode("overwrite").parquet(a.write)
    else:
        df.show(a.show, truncate=False)


if __name__ == "__main__":
    main()
