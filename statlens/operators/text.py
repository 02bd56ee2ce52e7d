"""Text preprocessing and counting: tokens, patterns, emoji, abbreviations, stop words, stems and sentiment.

Word lists are supplied by the caller as DataFrames.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    from_json,
    get,
    inline,
    length,
    lit,
    lower,
    md5,
    pmod,
    size,
    split,
    struct,
    to_json,
    transform,
    translate,
    unhex,
    when,
    zip_with,
)

from statlens.functions import patterns
from statlens.functions.columns import Names, column, columns, named_exprs, is_finite
from statlens.functions.patterns import (
    count_matches,
    find_all,
    find_match_spans,
    remove_matches,
)
from statlens.functions.stemming import stem, stem_all
from statlens.functions.strings import split_words
from statlens.operators.joins import lookup_join
from statlens.operators.ordering import Descending, top_k
from statlens.operators.reshape import stack_rows
from statlens.operators.sizing import materialize, with_totals

# Maximum entry count and entry length (in characters) for a dictionary to be inlined into the query plan.
MOST_INLINE_TERMS = 50_000
_MAX_INLINE_ENTRY_LENGTH = 500
MAX_EMOJI = 100_000


def _inline(entries_df: DataFrame) -> Callable[[Column], Column] | None:
    """Build an inline lookup for a ``(term, replacement)`` table, or return None if the table is too large."""
    is_short = length(concat("term", "replacement")) <= _MAX_INLINE_ENTRY_LENGTH
    hashed_df = entries_df.select(
        when(is_short, struct("term", "replacement", F.hash("term")))
    )
    entries = [entry for (entry,) in hashed_df.limit(MOST_INLINE_TERMS + 1).collect()]
    if len(entries) > MOST_INLINE_TERMS or None in entries:
        return None
    # Spark map lookups are linear scans, so hash the terms into many small buckets.
    buckets = [{} for _ in range(len(entries) // 2 + 1)]
    for term, replacement, term_hash in sorted(entries):
        buckets[term_hash % len(buckets)].setdefault(term, replacement)
    hash_table = from_json(
        lit(json.dumps(buckets)), "array<map<string, string>>", {"mode": "FAILFAST"}
    )
    return lambda term: get(hash_table, pmod(F.hash(term), len(buckets)))[term]


def _with_dictionary_entries(df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Add ``_entries``, a map of the dictionary entries matching ``_terms``, built once per distinct term array."""
    keyed_df = df.withColumn("_digest", unhex(md5(to_json("_terms"))))
    terms_df = keyed_df.select(
        "_digest", explode(array_distinct("_terms")).alias("term")
    )
    matched_df = lookup_join(
        terms_df,
        entries_df.groupBy("term").agg(F.min("replacement").alias("replacement")),
        "term",
    )
    maps_df = matched_df.groupBy("_digest").agg(
        *named_exprs(
            _entries="map_from_entries(collect_set(struct(term, replacement)))"
        )
    )
    return lookup_join(keyed_df, maps_df, "_digest", "left").drop("_digest")


def rewrite_tokens(
    df: DataFrame,
    tokens: str,
    dictionary_df: DataFrame,
    key_func: Callable[[Column], Column],
) -> DataFrame:
    """In the array column ``tokens``, replace each token whose ``key_func(token)`` is in a ``(term, replacement)`` table.

    If a term has several replacements, the smallest is used; nulls are ignored. A small dictionary is inlined into
    the expression. A larger one is joined to each row's distinct terms, and only the matching entries are joined back
    to the row. Both strategies give the same result.
    """
    entries_df = dictionary_df.select("term", "replacement").dropna()
    terms_df = df.withColumn(
        "_terms", transform(column(tokens), lambda token: key_func(token))
    )
    lookup = _inline(entries_df)
    if lookup is None:
        terms_df, lookup = (
            _with_dictionary_entries(terms_df, entries_df),
            col("_entries").__getitem__,
        )
    rewritten_tokens = zip_with(
        "_terms", column(tokens), lambda term, token: coalesce(lookup(term), token)
    )
    return terms_df.withColumn(tokens, rewritten_tokens).drop("_terms", "_entries")


def replace_emoji(df: DataFrame, text: str, emoji: DataFrame, output: str) -> DataFrame:
    """Replace each emoji in a ``(term, replacement)`` table with its underscore-joined name, using the longest match.

    The terms are combined into a single regex, so at most ``MAX_EMOJI`` are allowed. Names can have any length.
    """
    emoji_name = array_join(split_words(translate("replacement", ":,", "")), "_")
    entries_df = emoji.where("term != '' AND replacement IS NOT NULL").withColumn(
        "replacement", emoji_name
    )
    terms = [
        term for (term,) in entries_df.select("term").limit(MAX_EMOJI + 1).collect()
    ]
    if len(terms) > MAX_EMOJI:
        raise ValueError(
            f"the list has over {MAX_EMOJI} terms, many times more than the emoji that Unicode defines"
        )
    if not terms:
        return df.withColumn(output, column(text))
    pattern = patterns.any_of(terms)
    replaced_df = rewrite_tokens(
        df.withColumn("_emoji", find_all(text, pattern)),
        "_emoji",
        entries_df,
        lambda match: match,
    )
    segments = zip_with(
        split(column(text), pattern),
        "_emoji",
        lambda prefix, match: concat_ws("", prefix, match),
    )
    return replaced_df.withColumn(output, array_join(segments, "")).drop("_emoji")


def expand_abbreviations(
    df: DataFrame, text: str, abbreviations: DataFrame, output: str
) -> DataFrame:
    """Strip punctuation and expand the words whose lowercase form is in a ``(term, replacement)`` table."""
    words_df = df.withColumn(
        output, split_words(remove_matches(text, patterns.PUNCTUATION))
    )
    return rewrite_tokens(words_df, output, abbreviations, lower).withColumn(
        output, array_join(column(output), " ")
    )


def remove_stop_words(
    df: DataFrame, text: str, language: str, stop_words: DataFrame, output: str
) -> DataFrame:
    """Remove the words a ``(lang, term)`` table lists for the row's language. Case-sensitive; preserves word order."""
    entries_df = stop_words.selectExpr(
        "concat(lang, ' ', term) AS term", "'' AS replacement"
    )
    words_df = df.withColumn(output, split_words(text))
    blanked_df = rewrite_tokens(
        words_df,
        output,
        entries_df,
        lambda word: concat(column(language), lit(" "), word),
    )
    return blanked_df.withColumn(
        output, array_join(array_remove(column(output), ""), " ")
    )


def tokenize(df: DataFrame, text: str, keep: Names = None) -> DataFrame:
    """Split text into ordered word and punctuation tokens, and count its tokens, words and sentences."""
    content = coalesce(column(text), lit(""))
    tokens_df = df.withColumn(
        "tokens", find_all(content, f"{patterns.WORD}|{patterns.PUNCTUATION}")
    )
    return tokens_df.select(
        *columns(keep),
        "tokens",
        size("tokens").alias("n_tokens"),
        count_matches(content, patterns.WORD).alias("n_words"),
        count_matches(content, patterns.SENTENCE).alias("n_sentences"),
    )


def extract_entities(
    df: DataFrame,
    text: str,
    keep: Names,
    entity_patterns: Mapping[str, str] = patterns.ENTITY_PATTERNS,
) -> DataFrame:
    """Return one row per match of each named pattern, with its match number and its start and end positions."""
    matches_by_kind = stack_rows(
        {"kind": kind, "matches": find_match_spans(text, pattern)}
        for kind, pattern in entity_patterns.items()
    )
    return df.select(*columns(keep), matches_by_kind).select(
        *columns(keep), "kind", inline("matches")
    )


def match_counts(df: DataFrame, key: str, text: str, pattern: str) -> DataFrame:
    """Count the occurrences (``n``) and distinct keys (``n_texts``) for each distinct ``match`` of a pattern."""
    matches_df = df.select(column(key), explode(find_all(text, pattern)).alias("match"))
    return matches_df.groupBy("match").agg(
        count("*").alias("n"), count_distinct(column(key)).alias("n_texts")
    )


def word_frequencies(
    df: DataFrame, text: str, top_n: int = 30, shortest: int = 1
) -> DataFrame:
    """Return the most frequent words of at least ``shortest`` code points, with totals over words of any length."""
    words_df = df.select(explode(find_all(text, patterns.WORD)).alias("word"))
    counts_df = materialize(words_df.groupBy("word").agg(count("*").alias("n"))).df
    top_words_df = top_k(
        counts_df.where(length("word") >= shortest), top_n, [Descending("n"), "word"]
    )
    return with_totals(
        top_words_df.select("position", "word", "n"),
        counts_df.agg(*named_exprs(n_words="sum(n)", n_distinct="count(1)")),
    )


def vocabulary(df: DataFrame, text: str, by: Names = None) -> DataFrame:
    """Return each distinct lowercased run of letters as ``word``, with its count ``n``."""
    words_df = df.select(
        *columns(by), explode(find_all(text, patterns.LETTERS)).alias("word")
    )
    return words_df.groupBy(*columns(by), lower("word").alias("word")).agg(
        count("*").alias("n")
    )


def stem_vocabulary(words_df: DataFrame) -> DataFrame:
    """Add each word's English ``stem`` to a :func:`vocabulary`, along with ``n_stem``, the total count for that stem."""
    # Window partitions stay small: the number of words per stem is bounded by the possible suffix combinations.
    stems_df = words_df.select("word", stem("word").alias("stem"), "n")
    return stems_df.withColumn("n_stem", F.sum("n").over(Window.partitionBy("stem")))


def stem_texts(df: DataFrame, text: str, output: str = "stems") -> DataFrame:
    """Replace the column ``text`` with the English stems of its words, in their original order. Needs no shuffle."""
    words = transform(find_all(text, patterns.LETTERS), lambda word: lower(word))
    return (
        df.withColumn("_stems", stem_all(words))
        .drop(text)
        .withColumnRenamed("_stems", output)
    )


def sentiment_words(df: DataFrame, text: str, weights: DataFrame) -> DataFrame:
    """Return the terms of a ``(term, weight)`` lexicon that occur in the text, with their count and total weight."""
    words_df = df.select(
        explode(find_all(text, patterns.LETTERS)).alias("word")
    ).select(lower("word").alias("token"))
    lexicon_df = weights.where(is_finite("weight")).selectExpr(
        "term AS token", "weight"
    )
    counts_df = (
        lookup_join(words_df, lexicon_df, "token")
        .groupBy("token", "weight")
        .agg(count("*").alias("n"))
    )
    return counts_df.selectExpr("token", "n", "weight", "n * weight AS cumulated")
