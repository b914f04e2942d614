"""Splitting whole-file text into numbered lines.

Each input row holds one file's full text.  ``split`` and ``posexplode`` run
inside the task that holds the row, so lines keep their order and file
without any shuffle.  Rules: split at LF; one CR right before each LF is
removed; one final line end is dropped, so a file ending in a line end has no
empty last line; an empty text gives no lines; empty lines in between stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_lines(df: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("file",),
                line_no_col: str = "line_no", line_col: str = "line", first_line_no: int = 0,
                count_col: str | None = None) -> DataFrame:
    """One row per line: the ``keep`` columns, the line position and the line text.

    With ``count_col`` each row also carries the number of lines in its file,
    which lets callers pick lines by position from the end without a shuffle.
    """
    text = F.col(text_col)
    # The piece array and the line counts are computed once per file, before
    # the explode, so the per-line work stays linear in the file's length.
    pieces = df.where(text.isNotNull() & (F.length(text) > 0)).select(
        *keep, F.split(text, "\n", -1).alias("__pieces"), text.endswith("\n").alias("__ends"))
    counted = pieces.select(
        *keep, "__pieces", F.size("__pieces").alias("__n"),
        # A text ending in LF leaves one empty piece after it, which is not a line.
        (F.size("__pieces") - F.col("__ends").cast("int")).alias("__count"))
    exploded = counted.select(*keep, "__n", "__count", F.posexplode("__pieces").alias("__pos", "__piece"))
    kept = exploded.where(F.col("__pos") < F.col("__count"))
    # Pieces followed by an LF lose one trailing CR; the last piece keeps it.
    line = F.when(F.col("__pos") < F.col("__n") - 1,
                  F.regexp_replace("__piece", "\r\\z", "")).otherwise(F.col("__piece"))
    extra = [F.col("__count").cast("int").alias(count_col)] if count_col else []
    return kept.select(*keep, (F.col("__pos") + first_line_no).cast("int").alias(line_no_col),
                       line.alias(line_col), *extra)
