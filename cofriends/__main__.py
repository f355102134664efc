"""Command line: run a common-friends job over folders of exported text files.

    python -m cofriends all-pairs   INPUT OUTPUT [--index DIR] [--files N]
    python -m cofriends lenient     INPUT OUTPUT --quarantine DIR
    python -m cofriends roster      INPUT OUTPUT --members 100,200,300
    python -m cofriends build-index INPUT INDEX
    python -m cofriends from-index  INDEX OUTPUT

Add ``--replace`` before the command to replace output folders that exist.
INPUT is a file, folder or glob of ``person, f1 f2 ...`` lines; OUTPUT is
replaced by ``([a,b],[f1,f2])`` lines in key order.  The session is the one
``SparkSession.builder`` finds: the cluster of ``spark-submit`` (pass the
package with ``--py-files``) or a local one under plain ``python -m``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cofriends.plans import jobs
from cofriends.sources import read_friend_files, read_index_files


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cofriends", description="Common friends of every pair of people.")
    parser.add_argument("--replace", action="store_true", help="replace output folders that already exist")
    sub = parser.add_subparsers(dest="command", required=True)
    all_pairs = sub.add_parser("all-pairs", help="the index method over every pair; fails on a malformed line")
    all_pairs.add_argument("input")
    all_pairs.add_argument("output")
    all_pairs.add_argument("--index", help="also save the friend index here and pair from it")
    all_pairs.add_argument("--files", type=int, help="number of output files")
    all_pairs.add_argument("--with-duplicates", action="store_true", help="keep repeated entries and self-pairs")
    lenient = sub.add_parser("lenient", help="like all-pairs, setting malformed lines aside")
    lenient.add_argument("input")
    lenient.add_argument("output")
    lenient.add_argument("--quarantine", required=True, help="folder for the malformed lines (Parquet)")
    lenient.add_argument("--files", type=int)
    roster = sub.add_parser("roster", help="pairs of people on one roster")
    roster.add_argument("input")
    roster.add_argument("output")
    roster.add_argument("--members", required=True, help="comma-separated person ids")
    roster.add_argument("--files", type=int)
    build = sub.add_parser("build-index", help="the first stage alone: save the friend index")
    build.add_argument("input")
    build.add_argument("index")
    restart = sub.add_parser("from-index", help="finish from a saved index")
    restart.add_argument("index")
    restart.add_argument("output")
    restart.add_argument("--files", type=int)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"cofriends {args.command}").getOrCreate()
    if args.command == "all-pairs":
        lines = read_friend_files(spark, args.input)
        if args.with_duplicates:
            jobs.common_friends_with_duplicates_job(lines, args.output, args.index, args.files, replace=args.replace)
        else:
            jobs.common_friends_job(lines, args.output, args.index, "fail", args.files, replace=args.replace)
    elif args.command == "lenient":
        lines = read_friend_files(spark, args.input)
        jobs.lenient_common_friends_job(lines, args.output, args.quarantine, args.files, replace=args.replace)
    elif args.command == "roster":
        members = [(m,) for m in args.members.split(",") if m != ""]
        roster = spark.createDataFrame(members, "person string")
        lines = read_friend_files(spark, args.input)
        jobs.roster_common_friends_job(lines, roster, args.output, args.files, replace=args.replace)
    elif args.command == "build-index":
        jobs.build_index_job(read_friend_files(spark, args.input), args.index, replace=args.replace)
    elif args.command == "from-index":
        index = read_index_files(spark, args.index)
        jobs.common_friends_from_saved_index_job(index, args.output, args.files, replace=args.replace)
    return 0


if __name__ == "__main__":
    sys.exit(main())
