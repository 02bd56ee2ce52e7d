"""Helpers for building small synthetic corpora, and a pure-Python reference tokenizer."""

import random
import re
import string

from statlens.operators.reshape import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "row key size count block root score matches copies shard slot path index _salt _right_0 a.b".split()

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text, lower=True, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(
        pattern, (text or "").translate(_ASCII_LOWERCASE_MAP) if lower else text or ""
    )


def prose(seed, length, vocab_size=3000):
    """Generate synthetic words with a long-tailed distribution: a few are common and most are rare."""
    rng = random.Random(seed)
    word_ids = [int(vocab_size ** rng.random()) for _ in range(length)]
    return [
        "".join("ta ne ri so ku mé la di vo pe".split()[int(digit)] for digit in str(n))
        for n in word_ids
    ]


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    return create_local_df(spark, rows, schema)


def make_documents_df(spark, texts):
    return table(spark, enumerate(texts))


def with_conflicting_columns(df):
    """Add columns whose names could collide with an operator's intermediate or output columns."""
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )
