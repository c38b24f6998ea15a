"""Column expressions for line splitting, tokenizing, case folding and rendering.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so the
expressions run inside whole-stage generated code and never call into Python.

The two tokenizations of the library:

* **folded**: split a line at every U+0020, drop tokens that are empty or made only of
  whitespace (without trimming the others), then apply full Unicode lower-casing.
* **exact**: maximal runs of characters other than space, tab, LF, CR and form feed,
  kept byte for byte.

Patterns are Python raw strings handed to Spark through the Column API, so Java's
regex engine sees them exactly as written here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line break: CRLF counts as one break, a lone CR or LF is a break as well.
LINE_BREAK = r"\r\n|\r|\n"

# An exact word: a maximal run of characters other than space, tab, LF, CR and form feed.
EXACT_WORD = r"[^ \t\n\r\f]+"

# Separators for folded tokens once lines are split: the space, plus the line breaks.
# Splitting a value at these gives the same non-empty tokens as splitting it into lines
# first and then at spaces; the empty pieces this adds are dropped as blank anyway.
FOLD_SEPARATOR = r"[ \r\n]"

# Whitespace for the blank-token test: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000. A token is kept when it holds
# at least one character outside this set. U+200B (zero-width space) is not whitespace.
NON_BLANK = (
    r"[^\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# A path segment that hides a file from folder scans: it starts with '_' or '.'.
HIDDEN_SEGMENT = r"(^|/)[_.]"

# A stored count: an optional minus sign and 1 to 18 decimal digits (fits in 64 bits).
STORED_COUNT = r"^-?[0-9]{1,18}$"

# Width of the word column in the dotted report.
REPORT_WIDTH = 30


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_final_cr(c: str | Column) -> Column:
    """Remove one trailing carriage return, as left behind by CRLF files."""
    c = col_of(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.char_length(c) - 1)).otherwise(c)


def split_lines(c: str | Column) -> Column:
    """Array of the lines of a value: drop one final CR, then split at CRLF, CR or LF.

    Empty pieces are kept, including one after a final line break.
    """
    return F.split(drop_final_cr(c), LINE_BREAK)


def split_cell_lines(c: str | Column) -> Column:
    """Array of the lines of a multi-line table cell, split at CRLF, CR or LF only."""
    return F.split(col_of(c), LINE_BREAK)


def space_split(c: str | Column) -> Column:
    """Split at every U+0020: n spaces give n + 1 tokens, empty ones included."""
    return F.split(col_of(c), " ")


def exact_words(c: str | Column) -> Column:
    """Array of the exact words of a value (never empty strings).

    Exact words never contain CR or LF, so this gives the same words whether or not
    the value was split into lines first.
    """
    return F.regexp_extract_all(col_of(c), F.lit(EXACT_WORD), 0)


def fold_pieces(c: str | Column) -> Column:
    """Array of raw space-split pieces of every line of a value, blank ones included."""
    return F.split(col_of(c), FOLD_SEPARATOR)


def is_non_blank(c: str | Column) -> Column:
    """True when the token holds a character that is not whitespace."""
    return col_of(c).rlike(NON_BLANK)


def fold_case(c: str | Column) -> Column:
    """Full Unicode lower-casing without locale: 'İ' becomes 'i' + U+0307, a word-final
    'Σ' becomes 'ς', 'ß' and accents stay, and no normalization is applied."""
    return F.lower(col_of(c))


def is_hidden_path(c: str | Column) -> Column:
    """True for paths with a segment starting with '_' or '.', which folder scans skip."""
    return col_of(c).rlike(HIDDEN_SEGMENT)


def format_report(word: str | Column, cnt: str | Column) -> Column:
    """Dotted report line: the word padded with '.' to 30 characters (longer words stay
    whole), one space, then the count in decimal."""
    w = col_of(word)
    padded = F.rpad(w, F.greatest(F.char_length(w), F.lit(REPORT_WIDTH)), F.lit("."))
    return F.concat(padded, F.lit(" "), col_of(cnt).cast("string"))


def kv_line(word: str | Column, cnt: str | Column) -> Column:
    """A stored result line: word, TAB, count in decimal."""
    return F.concat(col_of(word), F.lit("\t"), col_of(cnt).cast("string"))


def kv_count_text(line: str | Column) -> Column:
    """The text after the last tab of a stored line (the whole line if it has no tab)."""
    return F.substring_index(col_of(line), "\t", -1)


def kv_word_text(line: str | Column) -> Column:
    """The text before the last tab of a stored line (null if it has no tab)."""
    c = col_of(line)
    after = kv_count_text(c)
    return F.when(
        F.instr(c, "\t") > 0, c.substr(F.lit(1), F.char_length(c) - F.char_length(after) - 1)
    )


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(col_of(ts))
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(micros / hour) * hour)
