"""Jobs over a landing folder of real text files, given as a table of their bytes.

Files come with byte-order marks, any line ends, and bytes that are not UTF-8. The count job
puts them on shared storage as they are and lets Spark's line reader split them, so one large
file is read by many tasks. The import job decodes each file by its own encoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions import text as T
from wordtally.operators import counts as C
from wordtally.operators import sinks
from wordtally.operators import tokenize as K
from wordtally.sources.corpus import read_table
from wordtally.sources.files import current_copies, encoding_of, lines_of_file
from wordtally.workspace import beside, check_output_clear_of_inputs, new_folder, put_in_place


def upload(files: DataFrame, folder: str) -> int:
    """Make ``folder`` hold the current files, byte for byte; returns their number.

    Each is named by its id. Its own name may end in '.gz' though it is not compressed, and
    readers go by that. An earlier upload is moved beside the folder.
    """
    spark = files.sparkSession
    written = beside(spark, folder, "new")
    named = current_copies(files).select(F.concat(F.lit("part-"), F.col("file_id"), F.lit(".txt")).alias("name"), "content")
    count = sinks.write_files(named, written)
    if count:
        put_in_place(spark, written, folder)
    return count


def report_of_folder(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Count a folder of text files without regard to case and make ``output`` hold the dotted
    report, most frequent word first; returns position, report."""
    check_output_clear_of_inputs(output, [source])
    counts = C.count_words(K.folded_words(sinks.text_scan(spark, source)))
    ranked = C.with_position(counts, C.by_frequency(), "position")
    report = ranked.select("position", T.format_report("word", "cnt").alias("report"))
    sinks.replace_text(report.orderBy("position").select("report"), output, [source])
    return report


def folder_wordcount_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload the landing folder's current files, count the words of the uploaded folder, and
    store its dotted report: position, report."""
    base = new_folder(spark, "folder-report")
    if not upload(read_table(spark, tables_dir, "raw_files"), f"{base}/input"):
        return spark.createDataFrame([], "position bigint, report string")
    return report_of_folder(spark, f"{base}/input", f"{base}/report")


def landing_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the landing folder's current files as lines: path, line_no, value, encoding.

    Each file is UTF-8 or, where it can't be, ISO 8859-1. Damaged files are written with their
    bytes unchanged to a table of their own beside the lines.
    """
    files = current_copies(read_table(spark, tables_dir, "raw_files")).withColumn("encoding", encoding_of("content"))
    base = new_folder(spark, "landing-import")
    files.filter("encoding is null").drop("encoding").write.parquet(f"{base}/damaged")
    text = F.when(F.col("encoding") == "utf-8", F.col("content").cast("string")).otherwise(F.decode("content", "ISO-8859-1"))
    lines = files.filter("encoding is not null").select("path", "encoding", F.posexplode(lines_of_file(text)).alias("at", "value"))
    lines.select("path", (F.col("at") + 1).cast("bigint").alias("line_no"), "value", "encoding").write.parquet(f"{base}/lines")
    return spark.read.parquet(f"{base}/lines")
