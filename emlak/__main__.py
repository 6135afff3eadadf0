"""Run one job or report from the command line.

    python -m emlak <query> <base_dir> [--out PATH] [--show N]
    spark-submit --py-files emlak.zip emlak/__main__.py <query> <base_dir> --out PATH

`base_dir` holds the input tables as `<name>.parquet`. With `--out` the
result is written there as parquet (replacing it); otherwise the first rows
are shown. Set `spark.checkpoint.dir` to shared storage on a cluster: the jobs
keep their intermediate tables, models and stream checkpoints under it.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from emlak.plans import queries


def available() -> dict:
    """Every query of the catalog that returns a table, by name.

    Helpers of the same signature that hand back job outputs or fitted models
    (annotated with those types) are left out.
    """
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "base_dir"]
        and fn.__annotations__.get("return") in (None, "DataFrame")
    }


def main(argv: list[str] | None = None) -> None:
    catalog = available()
    parser = argparse.ArgumentParser(prog="emlak", description="Run one listing job or report.")
    parser.add_argument("query", choices=sorted(catalog))
    parser.add_argument("base_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"emlak-{args.query}").getOrCreate()
    result = catalog[args.query](spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
