"""Extract the main text of web pages using text-to-tag ratios.

The standard library's HTML parser splits a page into lines at block boundaries. Each line's text-to-tag ratio is
computed, the ratios are smoothed with a Gaussian kernel, and two-means clustering sets the content threshold
(Weninger, Hsu and Han, "CETR", WWW 2010). Lines above the threshold form the content regions.
:mod:`statlens.llm.html_regions` selects the main region and aligns its boundaries with the page's blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statlens.llm.html_lines import PageParser
from statlens.llm.html_regions import ContentRegions
from statlens.llm.words import apply_text_udf


def smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing, renormalizing the truncated kernel at the edges."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        radius:-radius
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Return half the upper centroid of the optimal two-means split. Values above it are closer to content than to 0.

    A zero is always added to the lower cluster, so a page that contains only content is not split in two.
    """
    sorted_values = np.sort(np.append(values, 0))
    lower_sizes = np.arange(1, len(sorted_values))
    cumulative_deviation = lower_sizes * sorted_values.mean() - np.cumsum(
        sorted_values[:-1]
    )
    return (
        sorted_values[
            1 + np.argmax(cumulative_deviation**2 / (lower_sizes * lower_sizes[::-1])) :
        ].mean()
        / 2
    )


def find_content_regions(page: PageParser, sigma: float = 1.0) -> ContentRegions:
    """Find content regions by clustering the smoothed line ratios. The page must have at least one line.

    If all detected content is marked as boilerplate (footers, ads, etc.), the remaining lines are clustered again on
    their own, since an article may be shorter than the boilerplate around it.
    """
    density = smoothed(np.array([line.ratio for line in page.lines]), sigma)
    regions = ContentRegions(page, density, two_means_threshold(density))
    if regions.content.any() or not regions.eligible.any():
        return regions
    return ContentRegions(page, density, two_means_threshold(density[regions.eligible]))


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the article text from a single HTML page."""
    page = PageParser(html.removeprefix("\ufeff"))
    return (
        " ".join(line.text for line in find_content_regions(page, sigma).article())
        if page.lines
        else ""
    )


def extract_main_text(
    pages: DataFrame, html: str = "html", sigma: float = 1.0
) -> DataFrame:
    """Add a ``text`` column with the article, minus menus, headers, footers, sidebars, notices, ads, forms and comments.

    Character references are decoded, whitespace runs are collapsed to one space, and blocks are joined with a space.
    ``sigma`` is the width of the smoothing kernel, in lines. Null or empty pages, and pages without an article, produce
    an empty string. Pages are parsed in full regardless of length or nesting depth, and ties between regions go to the
    first. All rows are preserved, including duplicates, and empty input produces empty output. An existing ``text``
    column is overwritten. No shuffle is required.
    """
    if not sigma > 0:
        raise ValueError("sigma must be positive")

    def extract_batch(raw_pages: list[bytes]) -> pa.Array:
        return pa.array(
            [
                extract_page_text(raw_page.decode(errors="replace"), sigma)
                for raw_page in raw_pages
            ],
            pa.string(),
        )

    return pages.withColumn("text", apply_text_udf(extract_batch, "string", html))
