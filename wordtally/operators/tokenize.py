"""Row generators: lines to tokens, tokens to keyed pairs.

Each function takes a DataFrame and returns one, carrying any ``keep`` columns along so
that per-file or per-language counts need no join back to the line table. All of them
are an ``explode`` plus built-in expressions, which Spark pipelines into the scan's
generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions import text as T


def folded_words(
    df: DataFrame, value: str = "value", keep: Sequence[str] = (), name: str = "word"
) -> DataFrame:
    """Folded words of a text column: space-split tokens of every line, blank tokens
    dropped, the rest lower-cased (untrimmed). Null values give nothing."""
    tokens = df.select(*keep, F.explode(T.fold_pieces(value)).alias("_token"))
    return tokens.filter(T.is_non_blank("_token")).select(
        *keep, T.fold_case("_token").alias(name)
    )


def exact_tokens(
    df: DataFrame, value: str = "value", keep: Sequence[str] = (), name: str = "word"
) -> DataFrame:
    """Exact words of a text column, byte for byte. Null values give nothing."""
    return df.select(*keep, F.explode(T.exact_words(value)).alias(name))


def space_tokens(df: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Split lines at every U+0020, keeping empty tokens (an empty line gives one)."""
    return df.select(*keep, F.explode(T.space_split(line)).alias("token"))


def drop_blank(df: DataFrame, token: str = "token") -> DataFrame:
    """Drop tokens that are empty or whitespace only; the others stay untrimmed."""
    return df.filter(T.is_non_blank(token))


def with_folded_form(df: DataFrame, token: str = "token", name: str = "word") -> DataFrame:
    """Add the full Unicode lower-case form of each token."""
    return df.withColumn(name, T.fold_case(token))


def emit_pairs(df: DataFrame, token: str = "token") -> DataFrame:
    """Each token as a key with weight one: word, cnt."""
    return df.select(F.col(token).alias("word"), F.lit(1).cast("bigint").alias("cnt"))


def lines_of_cells(df: DataFrame, key: str, text: str) -> DataFrame:
    """One row per line of a multi-line text cell: key, line_no (1-based), line.

    Null cells give no rows; empty lines (also one after a final break) are kept.
    """
    return df.filter(F.col(text).isNotNull()).select(
        key,
        F.posexplode(T.split_cell_lines(text)).alias("line_no", "line"),
    ).select(key, (F.col("line_no") + 1).cast("bigint").alias("line_no"), "line")
