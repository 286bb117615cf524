"""Run one job: ``python -m starloom <job> <source_dir> [rows]``."""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from starloom.jobs import JOBS


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in JOBS:
        print("usage: python -m starloom <job> <source_dir> [rows]")
        print("jobs: " + ", ".join(sorted(JOBS)))
        return 2
    spark = SparkSession.builder.appName(f"starloom-{argv[0]}").config("spark.ui.enabled", "false").getOrCreate()
    df = JOBS[argv[0]](spark, argv[1])
    df.show(int(argv[2]) if len(argv) > 2 else 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
