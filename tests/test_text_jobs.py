"""Test text processing jobs against pure Python reference implementations."""

import random
from collections import Counter
from itertools import product

import pytest
import regex

from statlens.functions.stemming import stem_word
from statlens.operators.spelling import suggest_corrections
from statlens.operators.text import (
    expand_abbreviations,
    remove_stop_words,
    replace_emoji,
    stem_texts,
)
from statlens.plans import fields, text
from statlens.sources.outputs import Outputs
from tests.support import assert_rows, physical_plan, records, collect_rows

WORD_PATTERN = regex.compile(r"\p{L}+")
TOKEN_PATTERN = regex.compile(r"\P{White_Space}+")


def load_word_list(data_dir, list_name, field="term"):
    return {
        entry["term"]: entry[field]
        for entry in records(data_dir, "word_lists")
        if entry["list_name"] == list_name
    }


def generate_single_edits(word, alphabet):
    splits = [(word[:index], word[index:]) for index in range(len(word) + 1)]
    edits = {
        head + letter + tail[skip:]
        for head, tail in splits
        for letter in ["", *alphabet]
        for skip in (0, 1)
    }
    return edits | {
        head + tail[1] + tail[0] + tail[2:] for head, tail in splits if len(tail) > 1
    }


def brute_force_correction(word, weights):
    """Return the edit distance, candidate count and best candidate by checking every edit against every term."""
    distances = {}
    for term in weights:
        if abs(len(term) - len(word)) <= 2 and len(set(term) ^ set(word)) <= 4:
            edits = generate_single_edits(word, set(term))
            distances[term] = (
                1
                if term in edits
                else 2 if edits & generate_single_edits(term, set(word)) else 3
            )
    min_distance = min(distances.values(), default=3)
    if min_distance == 3:
        return None, 0, None
    candidates = sorted(
        term for term, distance in distances.items() if distance == min_distance
    )
    weighted_candidates = [
        term
        for term in candidates
        if weights[term] is not None and weights[term] == weights[term]
    ]
    return (
        min_distance,
        len(candidates),
        max(weighted_candidates, key=weights.get, default=candidates[0]),
    )


def test_prepare_post_text_matches_reference(spark, data_dir):
    emoji, abbreviations = (
        {k: v for k, v in load_word_list(data_dir, name, "replacement").items() if v}
        for name in ("emoji", "abbreviation")
    )
    stop_words = {
        lang: load_word_list(data_dir, f"stop_{lang}") for lang in ("en", "de")
    }
    emoji_pattern = regex.compile("|".join(sorted(emoji, key=len, reverse=True)))
    expected = []
    for post in records(data_dir, "posts"):
        if post["body"] is None:
            expected.append((post["post_id"], None, None, None))
            continue
        emoji_replaced = emoji_pattern.sub(
            lambda match: "_".join(regex.sub("[:,]", "", emoji[match[0]]).split()),
            post["body"],
        )
        words = [
            regex.sub(r"[^\p{L}\p{Nd}_]", "", token)
            for token in TOKEN_PATTERN.findall(emoji_replaced)
        ]
        expanded = " ".join(
            abbreviations.get(word.lower(), word) for word in words if word
        )
        content = " ".join(
            word
            for word in expanded.split(" ")
            if word not in stop_words.get(post["lang"], ())
        )
        expected.append((post["post_id"], emoji_replaced, expanded, content))
    assert_rows(text.prepare_post_text(spark, data_dir), expected)


@pytest.mark.parametrize("padding", [0, 300])
def test_stages_run_independently_with_small_and_large_word_lists(
    spark, either_size, padding, monkeypatch
):
    monkeypatch.setattr("statlens.operators.text.MOST_INLINE_TERMS", 100)
    posts_df = spark.createDataFrame(
        [
            (1, "en", "The btw, the end!"),
            (1, "en", "The btw, the end!"),
            (2, None, "the"),
            (3, "en", None),
            (4, "en", " "),
        ],
        "id int, lang string, body string",
    )
    filler = [f"unused{index}" for index in range(padding)]
    abbreviations_df = spark.createDataFrame(
        [("btw", "by the way"), *zip(filler, filler)], "term string, replacement string"
    )
    stop_words_df = spark.createDataFrame(
        [("en", term) for term in ["the", *filler]], "lang string, term string"
    )
    assert_rows(
        expand_abbreviations(posts_df, "body", abbreviations_df, "out").select(
            "id", "out"
        ),
        [(1, "The by the way the end")] * 2 + [(2, "the"), (3, None), (4, "")],
    )
    assert_rows(
        remove_stop_words(posts_df, "body", "lang", stop_words_df, "out").select(
            "id", "out"
        ),
        [(1, "The btw, end!")] * 2 + [(2, "the"), (3, None), (4, "")],
    )
    assert_rows(
        replace_emoji(posts_df, "body", abbreviations_df.limit(0), "body"),
        collect_rows(posts_df),
    )


def test_spelling_corrections_and_corrected_posts(spark, data_dir, tmp_path):
    dictionaries = {
        lang: load_word_list(data_dir, f"dict_{lang}", "weight")
        for lang in ("en", "de")
    }
    posts = [
        post
        for post in records(data_dir, "posts")
        if post["lang"] in dictionaries and post["body"] is not None
    ]
    counts = Counter(
        (post["lang"], word.lower())
        for post in posts
        for word in WORD_PATTERN.findall(post["body"])
    )
    corrections = {
        (lang, word): brute_force_correction(word, dictionaries[lang])
        for lang, word in counts
        if word not in dictionaries[lang]
    }
    assert_rows(
        text.correct_post_spelling(spark, data_dir, str(tmp_path)),
        [(*key, counts[key], *correction) for key, correction in corrections.items()],
    )

    def apply_corrections(post):
        return WORD_PATTERN.sub(
            lambda match: corrections.get((post["lang"], match[0].lower()), [None])[-1]
            or match[0],
            post["body"],
        )

    expected = [
        (post["post_id"], post["lang"], apply_corrections(post)) for post in posts
    ]
    assert_rows(Outputs(spark, str(tmp_path)).read_table("corrected_posts"), expected)


def test_spelling_finds_every_term_within_two_edits(spark):
    words = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("abcä", repeat=length)
    ]
    terms = dict.fromkeys(random.Random(0).sample(words, 12), 1.0)
    actual_df = suggest_corrections(
        spark.createDataFrame(
            [("x", word, 1) for word in words], "lang string, word string, n bigint"
        ),
        spark.createDataFrame(
            [("x", term, 1.0) for term in terms],
            "lang string, term string, weight double",
        ),
    )
    assert_rows(
        actual_df,
        [
            ("x", word, 1, *brute_force_correction(word, terms))
            for word in words
            if word not in terms
        ],
    )


# Examples from Porter (1980), with all stemming steps applied.
EXPECTED_STEMS = """
    caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre plastered:plaster bled:bled
    motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop tanned:tan falling:fall
    hissing:hiss fizzed:fizz failing:fail filing:file happy:happi sky:sky relational:relat conditional:condit
    rational:ration valenci:valenc digitizer:digit conformabli:conform radicalli:radic differentli:differ vileli:vile
    analogousli:analog vietnamization:vietnam predication:predic operator:oper feudalism:feudal decisiveness:decis
    hopefulness:hope callousness:callous formaliti:formal sensitiviti:sensit sensibiliti:sensibl triplicate:triplic
    formative:form formalize:formal electriciti:electr electrical:electr goodness:good revival:reviv allowance:allow
    inference:infer airliner:airlin gyroscopic:gyroscop adjustable:adjust defensible:defens irritant:irrit
    replacement:replac adjustment:adjust dependent:depend adoption:adopt homologou:homolog communism:commun
    activate:activ angulariti:angular effective:effect bowdlerize:bowdler probate:probat rate:rate cease:ceas
    controll:control roll:roll generalizations:gener oscillators:oscil opinion:opinion is:is cafés:cafés
"""


def test_stem_word_matches_porter_examples():
    expected = dict(pair.split(":") for pair in EXPECTED_STEMS.split())
    assert {word: stem_word(word) for word in expected} == expected


def test_stem_counts_and_stemmed_posts(spark, data_dir, tmp_path):
    posts = [
        post
        for post in records(data_dir, "posts")
        if post["lang"] == "en" and post["body"] is not None
    ]
    tokenized_posts = [
        (post["post_id"], [word.lower() for word in WORD_PATTERN.findall(post["body"])])
        for post in posts
    ]
    word_counts = Counter(word for _, words in tokenized_posts for word in words)
    stem_counts = Counter(map(stem_word, word_counts.elements()))
    expected = [
        (word, stem_word(word), n, stem_counts[stem_word(word)])
        for word, n in word_counts.items()
    ]
    assert_rows(text.stem_english_posts(spark, data_dir, str(tmp_path)), expected)
    stemmed_df = Outputs(spark, str(tmp_path)).read_table("stemmed_posts")
    assert_rows(
        stemmed_df,
        [(post_id, list(map(stem_word, words))) for post_id, words in tokenized_posts],
    )


def test_very_long_word_does_not_affect_other_stems(spark):
    long_word = "ab" * 50_000
    posts_df = spark.createDataFrame(
        [(1, f"Ponies {long_word}s hopping")], "id int, body string"
    )
    stemmed_df = stem_texts(posts_df, "body")
    assert stemmed_df.first()["stems"] == ["poni", long_word, "hop"]


def test_extracts_entities_with_code_point_positions(spark, data_dir):
    entity_patterns = {
        "hashtag": r"#[\p{L}\d]+",
        "mention": r"@[\p{L}\d]+",
        "url": r"https?://\P{White_Space}+",
        "phone": r"\d{3}-\d{3}-\d{4}",
        "email": r"[\p{L}\d_.-]+@[\p{L}\d_.-]+",
        "digit_pair": r"\d\d",
    }
    expected = [
        (
            post["post_id"],
            entity_type,
            match_no,
            match[0],
            match.start() + 1,
            match.end(),
        )
        for post in records(data_dir, "posts")
        for entity_type, pattern in entity_patterns.items()
        for match_no, match in enumerate(
            regex.finditer(pattern, post["body"] or ""), start=1
        )
    ]
    assert_rows(text.extract_post_entities(spark, data_dir), expected)


def test_title_fields_match_python_string_methods(spark, data_dir):
    def derive_fields(title):
        words = TOKEN_PATTERN.findall(title)
        search_fields = (
            title.find("Turbo"),
            "Turbo" in title,
            title.replace("TOP!", "good"),
            title.isdecimal(),
        )
        slices = title[2:7], title[-3:], title[::2], title[::-1]
        return (
            title.upper(),
            title.lower(),
            len(title),
            words[0] if words else None,
            "-".join(words),
            *search_fields,
            *slices,
        )

    ads = records(data_dir, "raw_cars")
    expected = [
        (
            ad["crawl_id"],
            *([None] * 13 if ad["title"] is None else derive_fields(ad["title"])),
        )
        for ad in ads
    ]
    assert_rows(fields.title_string_fields(spark, data_dir), expected)


@pytest.mark.parametrize("unused", [[], [("never", "x" * 501)]])
def test_unused_lookup_entries_do_not_affect_rows_with_duplicate_ids(spark, unused):
    posts_df = spark.createDataFrame(
        [(1, "u one ☺"), (1, "u two")], "id int, body string"
    )
    entries = [
        ("u", "you"),
        ("u", "yourself"),
        ("one", None),
        ("☺", "long " * 200),
        *unused,
    ]
    lookup_df = spark.createDataFrame(entries, "term string, replacement string")
    expanded_df = expand_abbreviations(
        posts_df, "body", lookup_df.where("term != '☺'"), "body"
    )
    assert_rows(expanded_df, [(1, "you one"), (1, "you two")])
    emoji_replaced_df = replace_emoji(
        posts_df, "body", lookup_df.where("term != 'u'"), "body"
    )
    assert_rows(
        emoji_replaced_df, [(1, "u one " + "_".join(["long"] * 200)), (1, "u two")]
    )


def test_stem_texts_does_not_shuffle(spark):
    stemmed_df = stem_texts(
        spark.createDataFrame(
            [["Running ponies, running"], [""], [None]], "body string"
        ),
        "body",
    )
    assert_rows(stemmed_df, [[["run", "poni", "run"]], [[]], [None]])
    assert "Exchange" not in physical_plan(stemmed_df)
