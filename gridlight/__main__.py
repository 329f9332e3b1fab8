"""Command line: run the light-population job.

    python -m gridlight [TABLES_DIR] TARGET [--overlay FOLDER] [--light FOLDER] [--population FOLDER]
        [--format FORMAT] [--option KEY=VALUE]... [--formula as_written|apportioned] [--compat]

or the same arguments after ``spark-submit gridlight/__main__.py``.
TABLES_DIR holds the decoded input tables.  Without it the job reads the three
folders themselves: raw shapefiles and CSV tiles.  TARGET receives the documents
(each run writes a new version; readers see the newest complete one).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from gridlight.functions.ratios import FORMULAS
from gridlight.plans import etl
from gridlight.tables import DEFAULT_LAYOUT, InputLayout


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="gridlight", description="Light-to-population documents per overlay fragment.")
    parser.add_argument("tables_dir", nargs="?", help="folder with the fragments, dbf_fields, light_lines, pop_lines and folder_files tables")
    parser.add_argument("target", help="where the documents are written")
    parser.add_argument("--overlay", default=DEFAULT_LAYOUT.overlay, help="folder of the overlay shapefiles")
    parser.add_argument("--light", default=DEFAULT_LAYOUT.light, help="folder of the night-light tiles")
    parser.add_argument("--population", default=DEFAULT_LAYOUT.pop, help="folder of the population tiles")
    parser.add_argument("--format", default="parquet", help="parquet, json, orc or the name of a connector")
    parser.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="an option of the format's writer and reader")
    parser.add_argument("--formula", default="as_written", choices=FORMULAS)
    parser.add_argument("--compat", action="store_true", help="positional CSV union, blank ids as 0, values by declared DBF type")
    args = parser.parse_args(argv)
    if args.compat and args.tables_dir is None:
        parser.error("--compat needs decoded tables")
    spark = SparkSession.builder.appName("gridlight-light-population").getOrCreate()
    layout = InputLayout(args.overlay, args.light, args.population)
    options = dict(option.split("=", 1) for option in args.option)
    if args.tables_dir is None:
        docs = etl.documents_from_folders(spark, args.target, layout, args.format, args.formula, options=options)
    else:
        docs = etl.run(
            spark, args.tables_dir, args.target, fmt=args.format, formula=args.formula, compat=args.compat, layout=layout, options=options
        )
    print(f"{docs.count()} documents written to {args.target}")


if __name__ == "__main__":
    main()
