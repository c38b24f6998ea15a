"""Command line for the two word-count jobs.

    python -m wordtally folded <input folder>
        prints the case-insensitive report, most frequent first.
    python -m wordtally exact <input folder> <output folder>
        stores case-sensitive word<TAB>count files in key order (replacing earlier
        output) and prints the last 20 stored lines.

The Spark session comes from the environment (spark-submit or a local default); the
command sets no master or memory size of its own.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from wordtally.plans import jobs

USAGE = "usage: python -m wordtally folded <input> | exact <input> <output>"


def main(argv: list[str]) -> int:
    if len(argv) < 1 or argv[0] not in ("folded", "exact"):
        print(USAGE, file=sys.stderr)
        return 1
    if argv[0] == "folded" and len(argv) != 2 or argv[0] == "exact" and len(argv) != 3:
        print(USAGE, file=sys.stderr)
        return 1
    spark = SparkSession.builder.appName(f"wordtally-{argv[0]}").getOrCreate()
    if argv[0] == "folded":
        for row in jobs.folded_report_of_folder(spark, argv[1]).toLocalIterator():
            print(row.report)
    else:
        for row in jobs.exact_count_of_folder(spark, argv[1], argv[2]).collect():
            print(row.value)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
