"""Run one job from the command line.

    spark-submit marketpanel/__main__.py JOB DATA_DIR [--output PATH] [--format parquet|csv]
    python -m marketpanel JOB DATA_DIR --show 20

The job's result is written to ``--output`` when given, otherwise shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from marketpanel.jobs import find


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketpanel", description="Run a marketpanel job.")
    parser.add_argument("job", help="job name, e.g. nightly_refresh or ticker_label_summary")
    parser.add_argument("data_dir", help="folder holding the landed tables")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"marketpanel-{args.job}").getOrCreate()
    result = find(args.job)(spark, args.data_dir)
    if args.output:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
