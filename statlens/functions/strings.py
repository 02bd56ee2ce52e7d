"""String functions with Python semantics: indices are 0-based code points, and negative ones count from the end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import instr, length, regexp_replace

from statlens.functions.arrays import slice_bounds
from statlens.functions.columns import ColumnLike, column
from statlens.functions.patterns import DIGIT, SPACE, find_all


def split_words(text: ColumnLike) -> Column:
    """Split the text on Unicode whitespace, dropping empty tokens."""
    return find_all(text, f"[^{SPACE}]+")


def find(text: ColumnLike, substr: str) -> Column:
    """Return the index of the first occurrence of ``substr``, or -1 if it is not found."""
    return instr(column(text), substr) - 1


def is_digits(text: ColumnLike) -> Column:
    """Return whether the text is non-empty and contains only decimal digits."""
    return column(text).rlike(rf"\A{DIGIT}+\z")


def substring(
    text: ColumnLike, start: int | None = None, stop: int | None = None, step: int = 1
) -> Column:
    """Return ``text[start:stop:step]``. The step must be positive."""
    if step < 1:
        raise ValueError("step must be positive; reverse the text to walk backwards")
    text = column(text)
    if start is not None or stop is not None:
        text = F.substring(text, *slice_bounds(length(text), start, stop))
    return (
        text if step == 1 else regexp_replace(text, f"(?s)(.).{{0,{step - 1}}}", "$1")
    )
