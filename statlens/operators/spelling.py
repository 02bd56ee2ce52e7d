"""Dictionary-based spelling correction, exact up to an edit distance of two.

An edit is an insertion, deletion, substitution or transposition of adjacent characters. Candidates are generated
with the symmetric delete algorithm: two words within two edits always become equal after deleting at most two
characters from each. An equi-join on these deletion variants avoids comparing each word with the whole dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat, expr, length, lit, lower, nanvl

from statlens.functions.columns import column, named_exprs
from statlens.functions.patterns import LETTER, LETTERS, find_all
from statlens.operators.joins import lookup_join
from statlens.operators.sizing import materialize, spread
from statlens.operators.text import rewrite_tokens
from statlens.session import get_shuffle_partitions

_MAX_EDIT_DISTANCE = 2


def _generate_deletion_variants(df: DataFrame, word_col: str) -> DataFrame:
    """Return one row per way of deleting up to two characters, with a hash of the resulting variant."""
    # Deleting past the end of the word is a no-op, which covers the variants with zero or one deletion.
    first_index_df = df.withColumn(
        "i", expr(f"explode(sequence(1, length({word_col}) + 1))")
    )
    index_pairs_df = first_index_df.withColumn(
        "j", expr(f"explode(sequence(i, greatest(length({word_col}), i)))")
    )
    variant_sql = (
        f"overlay(overlay({word_col} PLACING '' FROM i FOR 1) PLACING '' FROM j FOR 1)"
    )
    return index_pairs_df.select(
        "lang", word_col, expr(f"xxhash64({variant_sql}) AS remainder")
    )


def _edit_distance_sql(a: str, b: str) -> str:
    """Build SQL for the Damerau-Levenshtein distance between two different words: 1, 2, or null if greater.

    When transpositions are involved, one of them is either the first or the last edit.
    """

    def transpositions_sql(word_col: str) -> str:
        transposed_sql = (
            f"overlay({word_col} PLACING reverse(substr({word_col}, i, 2)) FROM i)"
        )
        return f"transform(sequence(1, greatest(length({word_col}) - 1, 1)), i -> {transposed_sql})"

    return f"""
        CASE WHEN levenshtein({a}, {b}, 1) = 1 OR (length({a}) = length({b}) AND array_contains({transpositions_sql(a)}, {b})) THEN 1
             WHEN levenshtein({a}, {b}, 2) = 2 THEN 2
             WHEN abs(length({a}) - length({b})) > 1 THEN NULL
             WHEN exists({transpositions_sql(a)}, swapped -> levenshtein(swapped, {b}, 1) = 1)
               OR exists({transpositions_sql(b)}, swapped -> levenshtein({a}, swapped, 1) = 1)
               OR arrays_overlap({transpositions_sql(a)}, {transpositions_sql(b)}) THEN 2 END"""


def suggest_corrections(words_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Suggest corrections for ``(lang, word, n)`` vocabulary rows missing from a ``(lang, term, weight)`` dictionary.

    ``distance`` is the minimum edit distance to any term, if it is 1 or 2, and ``n_candidates`` counts the terms at
    that distance. ``correction`` is the candidate with the highest weight, with ties broken by code point order.
    """
    terms = materialize(
        dictionary_df.select("lang", "term", nanvl("weight", lit(None)).alias("weight"))
    )
    known_words = terms.reduced(terms.df.selectExpr("lang", "term AS word"))
    unknown_df = materialize(
        lookup_join(words_df, known_words, ["lang", "word"], "left_anti")
    ).df
    eligible_df = unknown_df.where(
        length("word")
        <= terms.df.agg(F.max(length("term")) + _MAX_EDIT_DISTANCE).scalar()
    )
    pairs_df = lookup_join(
        _generate_deletion_variants(spread(eligible_df), "word"),
        _generate_deletion_variants(spread(terms.df), "term"),
        ["lang", "remainder"],
    )
    num_partitions = get_shuffle_partitions(words_df.sparkSession)
    candidates_df = (
        pairs_df.drop("remainder")
        .repartition(num_partitions, "lang", "word")
        .distinct()
    )
    candidates_df = lookup_join(
        candidates_df.withColumn("distance", expr(_edit_distance_sql("word", "term"))),
        terms,
        ["lang", "term"],
    )
    best_matches_df = candidates_df.groupBy("lang", "word").agg(
        *named_exprs(
            distance="min(distance)",
            n_candidates="int(if(min(distance) = 1, count_if(distance = 1), count_if(distance = 2)))",
            correction="min(if(distance IS NULL, NULL, struct(distance, weight IS NULL, -weight, term))).term",
        )
    )
    return unknown_df.join(best_matches_df, ["lang", "word"], "left").fillna(
        0, ["n_candidates"]
    )


def apply_corrections(
    df: DataFrame, text: str, language: str, corrections_df: DataFrame
) -> DataFrame:
    """Replace each word in the column ``text`` that has a correction, leaving the surrounding text unchanged."""
    entries_df = corrections_df.where("correction IS NOT NULL").selectExpr(
        "concat(lang, ' ', word) AS term", "correction AS replacement"
    )
    tokens_df = df.withColumn(text, find_all(text, f"{LETTERS}|[^{LETTER}]+"))
    corrected_df = rewrite_tokens(
        tokens_df,
        text,
        entries_df,
        lambda token: concat(column(language), lit(" "), lower(token)),
    )
    return corrected_df.withColumn(text, array_join(column(text), ""))
