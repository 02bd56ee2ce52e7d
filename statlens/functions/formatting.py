"""Number and text formatting for printed reports. Null input returns null."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat,
    format_string,
    length,
    lit,
    repeat,
    shiftright,
    when,
)

from statlens.functions.columns import ColumnLike, column


def format_number(
    value: ColumnLike, decimals: int = 0, *, grouped: bool = False, signed: bool = False
) -> Column:
    """Format to fixed decimals, rounding half to even, optionally with thousands separators or an explicit sign."""
    value = column(value).cast("double")
    flags = ("+" if signed else "") + ("," if grouped else "")
    return when(
        value.isNotNull(),
        format_string(f"%{flags}.{decimals}f", bround(value, decimals)),
    )


def format_percent(fraction: ColumnLike, decimals: int = 1) -> Column:
    """Format a fraction as a percentage with a ``%`` suffix."""
    return concat(format_number(column(fraction) * 100, decimals), lit("%"))


def align(text: ColumnLike, width: int, side: str = "left", fill: str = " ") -> Column:
    """Pad text to ``width``, aligned 'left', 'right' or 'centre'. Unlike ``lpad`` and ``rpad``, this never truncates."""
    text = column(text)
    padding = lit(width) - length(text)
    left_padding = {"left": lit(0), "right": padding, "centre": shiftright(padding, 1)}
    if side not in left_padding or len(fill) != 1:
        raise ValueError(
            "side must be 'left', 'right' or 'centre', and fill a single character"
        )
    return concat(
        repeat(lit(fill), left_padding[side]),
        text,
        repeat(lit(fill), padding - left_padding[side]),
    )


def fill_template(template: str, **values: ColumnLike) -> Column:
    """Fill the ``{name}`` placeholders of a template from ``values``, falling back to the columns with those names."""
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if field:
            parts.append(column(values.get(field, field)).cast("string"))
    return concat(*parts)
