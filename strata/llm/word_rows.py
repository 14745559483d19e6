"""Texts as rows of consecutive words, in Spark's own expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Everything between words: any characters but letters and digits.
NOT_IN_WORDS = r"[^\p{L}\p{N}]+"


def word_hashes(text: Column) -> Column:
    """64-bit hashes of a text's lower-case words, in order; null has none."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_IN_WORDS), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def word_rows(texts: DataFrame, key: str, width: int) -> DataFrame:
    """One row per word of ``texts`` (``key``, text): ``place`` from 0, and hashes w0, w1, ...

    w0 is the word itself, the others are the ``width`` - 1 words after it, null
    beyond the end. Rows are made while the text streams by; nothing is shuffled.
    """
    words = texts.select(key, word_hashes(F.col("text")).alias("words"))
    shifted = [F.slice("words", i + 1, F.greatest(F.size("words") - i, F.lit(0))).alias(f"w{i}")
               for i in range(width)]
    places = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1)).alias("place")
    return words.select(key, F.inline(F.arrays_zip(places, *shifted)))
