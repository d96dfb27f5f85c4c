"""Per-document word, symbol and repetition counts for rule-based filters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from keyturn.llm import arrays
from keyturn.llm.texts import Fields, TextSpans, TextBatch, byte_class, with_text_fields

_SYMBOLS = byte_class(rb"[#*$%&|<>]")
# Matches the leading UTF-8 byte of each non-whitespace character.
_WORD_CHARACTERS = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")


def _count_duplicate_lines(words: TextSpans) -> np.ndarray:
    lines = words.texts.lines()
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    return arrays.list_sums(
        has_word
        & arrays.duplicate_mask(arrays.group_scoped_hashes(lines.owners, lines.hashes)),
        lines.offsets,
    )


def _count_repeated_ngram_words(words: TextSpans, ngram_size: int) -> np.ndarray:
    starts, hashes = words.ngrams(ngram_size)
    _, ngram_ids, counts = np.unique(
        arrays.group_scoped_hashes(words.owners[starts], hashes),
        return_inverse=True,
        return_counts=True,
    )
    repeated_starts = starts[counts[ngram_ids] > 1]
    return arrays.list_sums(
        arrays.covered(len(words), repeated_starts, repeated_starts + ngram_size),
        words.offsets,
    )


def with_text_statistics(docs: DataFrame, ngram_size: int = 8) -> DataFrame:
    """Add five counts computed over each full text, splitting words on ASCII whitespace. Requires no shuffle.

    - ``n_words`` and ``word_chars``: the number of words and of characters in those words;
    - ``n_symbols``: the number of characters in ``#*$%&|<>``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by an n-gram of ``ngram_size`` words that repeats in the text.

    All rows are processed, including duplicates. All five counts are zero for a null or empty text.
    Output column names get a trailing underscore on collision.
    """

    def compute_statistics(texts: TextBatch) -> Fields:
        words = texts.words()
        return {
            "n_words": words.counts,
            "word_chars": arrays.list_sums(
                texts.matches(_WORD_CHARACTERS), texts.offsets
            ),
            "n_symbols": arrays.list_sums(texts.matches(_SYMBOLS), texts.offsets),
            "n_dup_lines": _count_duplicate_lines(words),
            "n_repeat_words": _count_repeated_ngram_words(words, ngram_size),
        }

    schema_ddl = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return with_text_fields(docs, compute_statistics, schema_ddl)
