"""English stemming with the original Porter (1980) suffix-stripping algorithm, without later amendments."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from collections.abc import Mapping

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, pandas_udf

from statlens.functions.columns import ColumnLike, column

# The paper's suffix tables for steps 1a, 2, 3 and 4.
_PLURAL_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)


def _cv_pattern(stem: str) -> str:
    """Map each letter to 'c' (consonant) or 'v' (vowel). The letter y is a vowel only after a consonant."""
    pattern = ""
    for letter in stem:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(stem: str) -> int:
    return _cv_pattern(stem).count("vc")


def _ends_with_cvc(stem: str) -> bool:
    return _cv_pattern(stem).endswith("cvc") and stem[-1] not in "wxy"


def _replace_longest_suffix(
    word: str, replacements: Mapping[str, str], min_measure: int
) -> str:
    suffix = max(filter(word.endswith, replacements), key=len, default="")
    stem = word.removesuffix(suffix)
    if (
        not suffix
        or _measure(stem) < min_measure
        or (suffix == "ion" and not stem.endswith(("s", "t")))
    ):
        return word
    return stem + replacements[suffix]


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    stem = re.sub("(ed|ing)$", "", word)
    if stem == word or "v" not in _cv_pattern(stem):
        return word
    if stem.endswith(("at", "bl", "iz")):
        return stem + "e"
    if stem[-2:] == stem[-1] * 2 and _cv_pattern(stem).endswith("c"):
        return stem if stem[-1] in "lsz" else stem[:-1]
    return stem + "e" if _measure(stem) == 1 and _ends_with_cvc(stem) else stem


def stem_word(word: str) -> str:
    """Return the stem of a lowercase word. Words under three letters or with characters outside a-z are unchanged."""
    if not re.fullmatch("[a-z]{3,}", word):
        return word
    word = _strip_participle(_replace_longest_suffix(word, _PLURAL_SUFFIXES, 0))
    if word.endswith("y") and "v" in _cv_pattern(word[:-1]):
        word = word[:-1] + "i"
    for replacements, min_measure in (
        (_DOUBLE_SUFFIXES, 1),
        (_DERIVATIONAL_SUFFIXES, 1),
        (_RESIDUAL_SUFFIXES, 2),
    ):
        word = _replace_longest_suffix(word, replacements, min_measure)
    if word.endswith("e") and _measure(word[:-1]) > _ends_with_cvc(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def stem(word: ColumnLike) -> Column:
    """Apply :func:`stem_word` to a column of single words. For tokenized text, see :func:`stem_all`."""

    def stem_batch(words: pd.Series) -> pd.Series:
        return words.map(stem_word, na_action="ignore")

    return pandas_udf(stem_batch, "string")(column(word))


def stem_all(words: ColumnLike) -> Column:
    """Stem every word in an array column. Stems are cached per task, so frequent words are stemmed only once."""

    def stem_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_stem = lru_cache(2**18)(stem_word)
        for batch in batches:
            encoded = batch.values.dictionary_encode()
            stems = pa.array(
                map(cached_stem, encoded.dictionary.to_pylist()), pa.string()
            ).take(encoded.indices)
            yield pa.ListArray.from_arrays(batch.offsets, stems, mask=batch.is_null())

    return arrow_udf(stem_lists, "array<string>")(column(words))
