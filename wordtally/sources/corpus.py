"""The staged corpus: a catalogue of file versions and the lines they hold.

A corpus folder is described by two tables:

* ``corpus_files`` (file_id, path, lang, written_at, staged_at, n_bytes): one row per
  staged version of a file. A path staged again gets a new file_id; its newest version
  (latest ``staged_at``, ties to the larger ``file_id``) replaces the older ones.
* ``text_lines`` (file_id, line_no, value): one row per line of a file version. Rows
  that agree in (file_id, line_no) are re-delivered copies of one line.

Folder scans skip hidden files: any path with a segment starting with '_' or '.'.

Plans built here are meant to scale: the catalogue is reduced with partial aggregation,
the line table is joined to it (Spark broadcasts the catalogue side only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold``; otherwise a sort-merge
join with adaptive skew splitting handles a file holding a large share of all lines), and
copies are removed by a two-phase distinct: every task drops the copies it holds before
the shuffle, so even a line re-delivered a vast number of times costs one row per task,
and the shuffle spreads the remaining rows by their content, the largest file included.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions import text as T

CATALOGUE_COLUMNS = ["file_id", "path", "lang", "written_at", "staged_at", "n_bytes"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def current_versions(files: DataFrame) -> DataFrame:
    """Catalogue rows of the current version of each visible path (latest staged_at, ties:
    larger file_id).

    The winner per path is picked from (path, file_id, staged_at) alone; the catalogue is
    then semi-joined to the winners, so a plan reads only the catalogue columns it uses.
    """
    visible = visible_versions(files)
    winners = visible.groupBy("path").agg(
        F.max_by("file_id", F.struct("staged_at", "file_id")).alias("file_id")
    )
    return visible.join(winners.select("file_id"), "file_id", "left_semi").select(*CATALOGUE_COLUMNS)


def visible_versions(files: DataFrame) -> DataFrame:
    """Every staged version of a visible path."""
    return files.filter(~T.is_hidden_path("path")).select(*CATALOGUE_COLUMNS)


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no); re-delivered copies are dropped.

    Copies are equal rows, so a hash ``distinct`` removes them: partially in every task
    before the shuffle (a hot group of copies shrinks to one row per task), then finally
    after it, without sorting.
    """
    return (
        lines.select("file_id", "line_no", "value")
        .distinct()
    )


def lines_of(
    lines: DataFrame, versions: DataFrame, carry: tuple[str, ...] = (), unique: bool = False
) -> DataFrame:
    """Unique lines of the given file versions: file_id, line_no, value, then ``carry``.

    ``carry`` names catalogue columns (or columns derived on the catalogue side) that a
    plan needs per line, such as a language or a folder. They are joined before the copies
    are removed: the catalogue side is far smaller than the lines, so a broadcast join adds
    them without moving the lines. With ``unique`` (a line table already written without
    copies, as ``line_dedup`` does) the shuffle that removes copies is skipped.
    """
    if carry:
        kept = lines.join(versions.select("file_id", *carry), "file_id")
    else:
        kept = lines.join(versions.select("file_id"), "file_id", "left_semi")
    kept = kept.select("file_id", "line_no", "value", *carry)
    if unique:
        return kept
    return kept.distinct()


@dataclass
class Corpus:
    """A corpus folder as its catalogue and line tables.

    ``lines_unique`` declares that the line table holds no copies (for instance the output
    of ``line_dedup``), which lets every job skip the shuffle that removes them: at large
    sizes that shuffle of the whole text is the costliest step of a count.
    """

    files: DataFrame
    lines: DataFrame
    lines_unique: bool = False

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "Corpus":
        files = read_table(spark, tables_dir, "corpus_files")
        lines = read_table(spark, tables_dir, "text_lines")
        return cls(files=files, lines=lines)

    def with_unique_lines(self, lines: DataFrame) -> "Corpus":
        """The same corpus over a line table already written without copies."""
        return Corpus(files=self.files, lines=lines, lines_unique=True)

    # -- catalogue views ---------------------------------------------------------------

    @cached_property
    def current(self) -> DataFrame:
        """Current version of each visible path."""
        return current_versions(self.files)

    @cached_property
    def visible(self) -> DataFrame:
        """Every version of every visible path, each as it arrived."""
        return visible_versions(self.files)

    # -- lines -------------------------------------------------------------------------

    @cached_property
    def current_lines(self) -> DataFrame:
        """Unique stored rows of current visible files: file_id, line_no, value."""
        return lines_of(self.lines, self.current, unique=self.lines_unique)

    @cached_property
    def arrival_lines(self) -> DataFrame:
        """Unique stored rows of every visible version: file_id, line_no, value."""
        return lines_of(self.lines, self.visible, unique=self.lines_unique)

    def rows(self, versions: DataFrame | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
        """Unique stored rows of some versions (default: current), with catalogue columns."""
        versions = self.current if versions is None else versions
        return lines_of(self.lines, versions, tuple(carry), unique=self.lines_unique)

    def text_lines(self, rows: DataFrame | None = None) -> DataFrame:
        """Split stored values into lines (one final CR dropped; CRLF, CR, LF break).

        Returns file_id, line_no, piece (1-based within the stored row), line. Null
        values give no lines; empty lines are kept.
        """
        rows = self.current_lines if rows is None else rows
        return rows.filter(F.col("value").isNotNull()).select(
            "file_id",
            "line_no",
            F.posexplode(T.split_lines("value")).alias("piece", "line"),
        ).withColumn("piece", F.col("piece") + 1)


def attach(df: DataFrame, versions: DataFrame, *columns: str) -> DataFrame:
    """Add catalogue columns (path, lang, ...) to rows keyed by file_id."""
    return df.join(versions.select("file_id", *columns), "file_id")
