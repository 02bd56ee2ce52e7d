"""Collocation mining: find phrases whose words occur together far more often than apart.

All statistics come from one table of merged stripes: its entries are the candidate phrases, its totals are the
frequencies of their subphrases, and its maximum counts identify candidates that are subsumed by a longer one.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, coalesce, col, lit

from statlens.functions.columns import column, named_exprs
from statlens.llm.stripes import CHUNK_BYTES, count_stripes
from statlens.llm.tables import checkpoint_table
from statlens.operators.joins import lookup_join
from statlens.operators.ordering import Descending, top_k_per_group
from statlens.operators.sizing import materialize

SCORE_SCALE = 1_000_000


def cohesion_score(
    phrase_count: Column, left_count: Column, right_count: Column
) -> Column:
    """Compute floor(1,000,000 * a^2 / (l * r)) using decimal arithmetic, which is exact for counts below 10^16."""
    a, l, r = (
        count.cast("decimal(16, 0)")
        for count in (phrase_count, left_count, right_count)
    )
    return call_function("div", a * a * SCORE_SCALE, l * r)


def _explode_stripes(stripes: DataFrame) -> DataFrame:
    """Explode the stripes into (group, phrase, a) rows, one per phrase of two or more words."""
    entries = stripes.where("prefix != ''").selectExpr(
        "group", "prefix", "explode(next) AS (word, a)"
    )
    return entries.selectExpr("group", "concat(prefix, ' ', word) AS phrase", "a")


def _compute_phrase_stats(stripes: DataFrame) -> DataFrame:
    """Compute each phrase's prefix count (``total``), candidate count (``a``) and max extension count (``strongest``).

    A phrase is never more frequent than its subphrases, so the subsumption check only needs to consider one-word
    extensions to the left and right.
    """
    extensions = _explode_stripes(stripes)
    max_count_expr = "array_max(map_values(next))"
    prefix_rows = stripes.selectExpr(
        "group", "prefix AS phrase", "total", "0L AS a", f"{max_count_expr} AS top"
    )
    candidate_rows = extensions.selectExpr("group", "phrase", "0L", "a", "0L")
    suffix_rows = extensions.selectExpr(
        "group", "substring(phrase, instr(phrase, ' ') + 1)", "0L", "0L", "a"
    )
    by_phrase = (
        prefix_rows.union(candidate_rows).union(suffix_rows).groupBy("group", "phrase")
    )
    return checkpoint_table(
        by_phrase.agg(
            *named_exprs(total="sum(total)", a="max(a)", strongest="max(top)")
        )
    )


def _select_min_score_splits(candidates: DataFrame, totals: DataFrame) -> DataFrame:
    """Return each candidate with the score, l and r of its lowest-scoring split. Ties go to the earliest split."""
    splits = candidates.selectExpr(
        "group", "phrase", "a", "size(split(phrase, ' ')) AS words"
    )
    splits = splits.selectExpr("*", "explode(sequence(1, words - 1)) AS k")
    halves_expr = "array(substring_index(phrase, ' ', k), substring_index(phrase, ' ', k - words))"
    half_counts = lookup_join(
        splits.selectExpr("*", f"posexplode({halves_expr}) AS (side, half)"),
        totals,
        ["group", "half"],
    )
    splits = half_counts.repartition("group", "phrase").groupBy(
        "group", "phrase", "a", "k"
    )
    splits = splits.agg(*named_exprs(l="min_by(total, side)", r="max_by(total, side)"))
    splits = splits.withColumn("score", cohesion_score(col("a"), col("l"), col("r")))
    min_splits = splits.groupBy("group", "phrase", "a").agg(
        *named_exprs(cut="min(struct(score, k, l, r))")
    )
    return min_splits.select("group", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    subsumed_share: float = 0.5,
    top: int | None = None,
    *,
    text: str = "text",
    lang: str = "lang",
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Rank, per language, the phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    Text is tokenized as in :func:`count_stripes`, and overlapping occurrences are all counted. A phrase with count a
    is scored by the minimum :func:`cohesion_score` over its splits into two parts with counts l and r. It is dropped
    if a longer candidate that contains it accounts for at least ``subsumed_share`` of its occurrences.

    Returns lang, rank (from 1, up to ``top``), phrase, a, l, r, n (the language's word count) and score. Ties in score
    are broken by higher frequency, then by byte order. A null language becomes 'und'. Null and empty texts contribute
    nothing, texts are never truncated, and duplicate rows are each counted. Other columns are ignored, and an empty
    input or a language without candidates produces no rows.
    """
    if max_words < 2 or min_count < 1 or portion_bytes < 1 or not subsumed_share > 0:
        raise ValueError(
            "max_words must be at least 2, and min_count, subsumed_share and portion_bytes positive"
        )
    threshold = Fraction(subsumed_share).limit_denominator(10_000)
    group = coalesce(column(lang).cast("string"), lit("und"))
    stripes = checkpoint_table(
        count_stripes(
            docs,
            column(text).cast("string"),
            group,
            max_words - 1,
            min_count,
            portion_bytes,
        )
    )
    phrase_stats = _compute_phrase_stats(stripes)

    candidates = phrase_stats.where(
        f"a > 0 AND strongest * {threshold.denominator} < a * {threshold.numerator}"
    )
    totals = phrase_stats.where("total > 0").selectExpr(
        "group", "phrase AS half", "total"
    )
    scored = materialize(_select_min_score_splits(candidates, totals))
    ranked = top_k_per_group(
        scored, top, [Descending("score"), Descending("a"), "phrase"], "group", "rank"
    )
    word_counts = phrase_stats.where("phrase = ''").selectExpr("group", "total AS n")
    return lookup_join(ranked, word_counts, "group").selectExpr(
        "group AS lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )
