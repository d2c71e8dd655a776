"""Command-line entry point, one command per stage.

``python -m featurelab.cli import-csv --csv DIR --out DIR [--tables a,b]`` turns headered CSV
tables into the Parquet layout the jobs read.

``python -m featurelab.cli features --data DIR [--out DIR]`` builds and writes the feature table.

``python -m featurelab.cli sample --data DIR [--method oversample|undersample] [--seed 0]``
builds the feature table, rebalances it, writes it and reports row counts before and after.

``python -m featurelab.cli select --data DIR [--method simulated_annealing|hill_climb|baseline]
[--metric f1|accuracy|num_wrong] [--seed 0] [--log PATH]`` runs the selection stage (simulated
annealing by default), prints one row per classifier and the drop counts of the log.

``sample`` and ``select`` take ``--features DIR`` instead of ``--data`` to read the table that
``features`` wrote.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from featurelab.plans.features import build_feature_table, read_feature_table, write_feature_table
from featurelab.plans.modeling import METHODS, run_selection
from featurelab.plans.sampling import rebalance_and_write
from featurelab.plans.selection_log import drop_counts
from featurelab.sources.tables import CREDIT_TABLES, LABEL, import_csv_tables
from featurelab.workspace import join, run_dir


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="featurelab")
    sub = parser.add_subparsers(dest="command", required=True)
    i = sub.add_parser("import-csv", help="convert headered CSV tables to the Parquet layout")
    i.add_argument("--csv", required=True)
    i.add_argument("--out", required=True)
    i.add_argument("--tables", default=",".join(CREDIT_TABLES), help="comma-separated table names")
    f = sub.add_parser("features", help="build and write the feature table")
    f.add_argument("--data", required=True)
    f.add_argument("--out", help="folder to write to (default: a new one under the checkpoint folder)")
    r = sub.add_parser("sample", help="rebalance the feature table and write it")
    r.add_argument("--data", help="folder of the credit tables")
    r.add_argument("--features", help="feature table that the features command wrote")
    r.add_argument("--method", choices=("oversample", "undersample"), default="oversample")
    r.add_argument("--seed", type=int, default=0)
    s = sub.add_parser("select", help="search feature subsets for five classifiers")
    s.add_argument("--data", help="folder of the credit tables")
    s.add_argument("--features", help="feature table that the features command wrote")
    s.add_argument("--method", choices=METHODS, default="simulated_annealing")
    s.add_argument("--metric", choices=("f1", "accuracy", "num_wrong"), default="f1")
    s.add_argument("--seed", type=int, default=0)
    s.add_argument("--log", default=None, help="selection log to append to (default: one that all runs share)")
    args = parser.parse_args(argv)
    if args.command in ("sample", "select") and not (args.data or args.features):
        parser.error("give --data or --features")

    logging.basicConfig(level=logging.WARNING, format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("featurelab").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("featurelab").getOrCreate()
    if args.command == "import-csv":
        names = [n.strip() for n in args.tables.split(",") if n.strip()]
        for name, path in import_csv_tables(spark, args.csv, args.out, names).items():
            print(f"{name}: {path}")
        return
    if args.command == "features":
        df = write_feature_table(spark, args.data, args.out) if args.out else build_feature_table(spark, args.data)
        print(f"{df.count()} rows, {len(df.columns)} columns")
        return
    if args.command == "sample":
        root = run_dir(spark, "sampling")
        if args.features:
            features = read_feature_table(spark, args.features)
        else:
            features = write_feature_table(spark, args.data, join(root, "features"))
        out = rebalance_and_write(features, join(root, args.method), args.method, args.seed)
        for name, df in (("before", features), ("after", out)):
            counts = {r[LABEL]: r["n"] for r in df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
            print(f"{name}: {counts}")
        print(f"written to {join(root, args.method)}")
        return
    result, log_path = run_selection(spark, args.data, args.method, args.metric, args.seed, args.log, features_path=args.features)
    result.show(truncate=False)
    if log_path:
        for name, times in drop_counts(spark.read.parquet(log_path)).orderBy(F.desc("times_dropped"), "feature").collect():
            print(f"{times:6d}  {name}")


if __name__ == "__main__":
    main()
