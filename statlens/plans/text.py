"""Text processing jobs for shopper posts and the document corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, substr

from statlens.functions import patterns
from statlens.operators import spelling, text
from statlens.operators.sizing import checkpointed, spread
from statlens.sources.outputs import Outputs
from statlens.sources.tables import read_table


def _read_posts(spark: SparkSession, data_dir: str, *languages: str) -> DataFrame:
    posts = read_table(spark, data_dir, "posts").select("post_id", "lang", "body")
    return spread(
        posts.where(col("lang").isin(*languages) & col("body").isNotNull())
        if languages
        else posts
    )


def _read_word_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lists").where(
        col("list_name") == list_name
    )


def _read_word_lists_by_language(
    spark: SparkSession, data_dir: str, prefix: str
) -> DataFrame:
    word_lists = read_table(spark, data_dir, "word_lists").where(
        col("list_name").startswith(prefix)
    )
    return word_lists.withColumn("lang", substr("list_name", lit(len(prefix) + 1)))


def prepare_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post text after each preprocessing step: emoji replacement, abbreviation expansion, stop word removal."""
    emoji = _read_word_list(spark, data_dir, "emoji")
    abbreviations = _read_word_list(spark, data_dir, "abbreviation")
    stop_words = _read_word_lists_by_language(spark, data_dir, "stop_")
    return (
        _read_posts(spark, data_dir)
        .transform(text.replace_emoji, "body", emoji, "emoji_text")
        .drop("body")
        .transform(
            text.expand_abbreviations, "emoji_text", abbreviations, "expanded_text"
        )
        .transform(
            text.remove_stop_words, "expanded_text", "lang", stop_words, "content_text"
        )
        .drop("lang")
    )


def correct_post_spelling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the out-of-dictionary words in English and German posts, with the best correction for each.

    The posts with those corrections applied are written to ``corrected_posts``.
    """
    posts = _read_posts(spark, data_dir, "en", "de")
    outputs = Outputs(spark, output_dir)
    suggestions = spelling.suggest_corrections(
        text.vocabulary(posts, "body", "lang"),
        _read_word_lists_by_language(spark, data_dir, "dict_"),
    )
    corrections = checkpointed(suggestions)
    outputs.write_table(
        "corrected_posts",
        spelling.apply_corrections(posts, "body", "lang", corrections),
    )
    return corrections


def stem_english_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the vocabulary of English posts with stems and counts. Each post's stems are written to ``stemmed_posts``."""
    posts = _read_posts(spark, data_dir, "en").drop("lang")
    Outputs(spark, output_dir).write_table(
        "stemmed_posts", text.stem_texts(posts, "body")
    )
    return text.stem_vocabulary(text.vocabulary(posts, "body"))


def extract_post_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract hashtags, mentions, URLs, phone numbers, email addresses and digit pairs from posts, with positions."""
    return text.extract_entities(_read_posts(spark, data_dir), "body", "post_id")


def post_pattern_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply regexes to each post to detect and locate digits, count words, and remove or mask punctuation and digits."""
    return _read_posts(spark, data_dir).select(
        "post_id",
        col("body").rlike(patterns.DIGIT).alias("has_digit"),
        patterns.first_position("body", patterns.DIGIT).alias("first_digit_pos"),
        patterns.count_matches("body", patterns.WORD).alias("n_words"),
        patterns.count_matches("body", "ist").alias("n_ist"),
        patterns.remove_matches("body", patterns.PUNCTUATION).alias("no_punctuation"),
        patterns.remove_matches("body", f"[^{patterns.LETTER}]+").alias("letters_only"),
        regexp_replace("body", f"{patterns.DIGIT}+", "#").alias("masked"),
    )


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each hashtag and the number of posts that contain it."""
    return text.match_counts(
        read_table(spark, data_dir, "posts"), "post_id", "body", patterns.HASHTAG
    ).toDF("hashtag", "n", "n_posts")


def sentiment_word_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment lexicon words found in the posts, with their count and total score."""
    return text.sentiment_words(
        _read_posts(spark, data_dir),
        "body",
        _read_word_list(spark, data_dir, "sentiment"),
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into ordered tokens, with word and sentence counts."""
    return text.tokenize(
        spread(read_table(spark, data_dir, "documents").select("doc_id", "text")),
        "text",
        "doc_id",
    )


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent words of at least seven characters in the corpus."""
    return text.word_frequencies(
        spread(read_table(spark, data_dir, "documents").select("text")),
        "text",
        30,
        shortest=7,
    )
