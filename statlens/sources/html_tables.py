"""Extract tables from stored HTML pages. Nested tables and unclosed tags are not supported."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    exists,
    expr,
    get,
    lit,
    nullif,
    pandas_udf,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
)

from statlens.functions.columns import Names, column, columns

_COMMENT_PATTERN = r"(?s)<!--.*?(?:-->|\z)"
# Matches the rest of a tag after its name. A '>' inside a quoted attribute does not end the tag.
_TAG_TAIL_PATTERN = r"""(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+>"""
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def _extract_tag_contents(markup: Column, tag: str) -> Column:
    return regexp_extract_all(
        markup, lit(rf"(?is)<{tag}(?=[\s/>]){_TAG_TAIL_PATTERN}(.*?)</{tag}\s*>")
    )


def _unescape_cells(rows: pd.Series) -> pd.Series:
    return rows.map(lambda cells: list(map(html.unescape, cells)), na_action="ignore")


def extract_nth_table(html_col: str, table_no: int = 1) -> Column:
    """Return the inner HTML of a page's n-th table (1-based, ignoring comments), or null if there is none."""
    if table_no < 1:
        raise ValueError("tables are counted from 1")
    return get(
        _extract_tag_contents(
            regexp_replace(column(html_col), _COMMENT_PATTERN, ""), "table"
        ),
        table_no - 1,
    )


def parse_table_rows(
    pages_df: DataFrame,
    table_html: Column,
    keep_cols: Names,
    *,
    header: bool = True,
    width: int | None = None,
) -> DataFrame:
    """Parse an HTML table into rows with a 1-based ``row_no`` and plain-text ``cells``. Empty cells become null.

    ``header`` skips the first row. If ``width`` is set, rows with a different cell count, such as notes and spacers,
    are dropped before numbering. Only rows containing character references are passed to the pandas UDF.
    """
    rows = transform(
        _extract_tag_contents(table_html, "tr"),
        lambda row: _extract_tag_contents(row, "t[dh]"),
    )
    data_rows = F.filter(
        rows,
        lambda cells, index: (index >= int(header))
        & (lit(width is None) | (size(cells) == width)),
    )
    cell_texts = transform(
        "col", lambda cell: regexp_replace(cell, f"</?[A-Za-z]{_TAG_TAIL_PATTERN}", "")
    )
    rows_df = pages_df.select(*columns(keep_cols), posexplode(data_rows)).withColumn(
        "_texts", cell_texts
    )
    escaped_texts = when(
        exists("_texts", lambda text: text.contains("&")), col("_texts")
    )
    unescaped_df = rows_df.withColumn(
        "_texts",
        coalesce(pandas_udf(_unescape_cells, "array<string>")(escaped_texts), "_texts"),
    )
    cells = transform(
        "_texts", lambda text: nullif(btrim(text, lit(_WHITESPACE)), lit(""))
    )
    return unescaped_df.select(
        *columns(keep_cols), expr("pos + 1 AS row_no"), cells.alias("cells")
    )
