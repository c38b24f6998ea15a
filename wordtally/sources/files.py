"""Raw files of a landing folder, as a table of their bytes: file_id, path, staged_at, content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.functions import text as T

#: The UTF-8 byte-order mark, as a character.
BYTE_ORDER_MARK = "\ufeff"


def current_copies(files: DataFrame) -> DataFrame:
    """The newest copy of each visible path (latest ``staged_at``, ties: larger ``file_id``).

    The winners are picked without the bytes, which are then only filtered.
    """
    visible = files.filter(~T.is_hidden_path("path"))
    newest = visible.groupBy("path").agg(F.max_by("file_id", F.struct("staged_at", "file_id")).alias("file_id"))
    return visible.join(newest.select("file_id"), "file_id", "left_semi")


def encoding_of(content: str) -> Column:
    """'utf-8' if all bytes are well-formed UTF-8, else 'latin-1' if they can be printable
    ISO 8859-1, else null: the file is damaged.

    Bytes 0x80 to 0x9F have no printable character in ISO 8859-1, and a byte-order mark says
    that a file was meant as UTF-8.
    """
    marked = F.substring(F.hex(F.substring(content, 1, 3)), 1, 6) == "EFBBBF"
    latin = ~marked & ~F.decode(F.col(content), "ISO-8859-1").rlike(r"[\x80-\x9f]")
    return F.when(F.is_valid_utf8(F.col(content).cast("string")), "utf-8").when(latin, "latin-1")


def lines_of_file(text: str | Column) -> Column:
    """The lines of a file's text: one byte-order mark at its start dropped, then split at
    CRLF, CR or LF; what follows the last line end is a line unless it is empty."""
    text = T.col_of(text)
    text = F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(text)
    lines = F.split(text, T.LINE_BREAK)
    return F.when(F.element_at(lines, -1) == "", F.slice(lines, F.lit(1), F.size(lines) - 1)).otherwise(lines)
