"""Passage-level corpus deduplication using sliding windows of sentences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyturn.llm import arrays
from keyturn.llm.joins import join_decisions, salted_join_totals
from keyturn.llm.texts import (
    Fields,
    TextSpans,
    TextBatch,
    byte_class,
    flat_map_texts,
    with_text_fields,
)
from keyturn.sources.scratch import materialize, release

_SENTENCE_TERMINATORS = np.frombuffer(byte_class(rb"[.!?]"), bool)
_CLOSING_PUNCTUATION = np.frombuffer(byte_class(rb"[\"')\]]"), bool)


@dataclass
class Sentences:
    """The sentences in a text batch, with per-sentence hashes and word counts, and per-word hashes."""

    pieces: TextSpans
    hashes: np.ndarray
    n_words: np.ndarray
    lines: np.ndarray
    word_hashes: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> Sentences:
        """Split at line ends and after words ending in ``.``, ``!`` or ``?`` plus an optional closing quote or bracket."""
        words = texts.words()
        data = texts.data
        line_ends = texts.lines().ends
        last_byte = data[words.ends - 1]
        prev_byte = data[words.ends - 2]
        is_start = np.concatenate(
            [
                [True],
                _SENTENCE_TERMINATORS[last_byte]
                | _CLOSING_PUNCTUATION[last_byte] & _SENTENCE_TERMINATORS[prev_byte],
            ]
        )
        is_start[np.searchsorted(words.starts, line_ends)] = True
        word_offsets = np.flatnonzero(is_start)
        sentence_spans = TextSpans(
            texts, words.starts[word_offsets[:-1]], words.ends[word_offsets[1:] - 1]
        )
        line_indices = np.searchsorted(line_ends, sentence_spans.starts)
        return cls(
            sentence_spans,
            arrays.list_hashes(words.hashes, word_offsets),
            np.diff(word_offsets),
            line_indices,
            words.hashes,
        )

    def without(self, remove_mask: np.ndarray) -> pa.Array:
        """Remove the masked sentences from the texts, along with separating whitespace and any lines left empty."""
        sentence_spans = self.pieces
        lines = self.pieces.texts.lines()
        is_line_start = arrays.run_start_mask(self.lines)
        is_line_end = np.roll(is_line_start, -1)
        n_kept_before = np.cumsum(~remove_mask) - ~remove_mask
        follows_kept = n_kept_before > np.maximum.accumulate(
            n_kept_before * is_line_start
        )
        starts = np.select(
            [follows_kept, is_line_end],
            [np.roll(sentence_spans.ends, 1), lines.starts[self.lines]],
            sentence_spans.starts,
        )
        ends = np.select(
            [follows_kept, is_line_end],
            [sentence_spans.ends, lines.ends[self.lines] + 1],
            np.roll(sentence_spans.starts, -1),
        )
        return sentence_spans.texts.without(starts[remove_mask], ends[remove_mask])


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds that keep coincidental sentence matches from counting as duplicates.

    A run of sentences qualifies if it has at least ``sentences`` sentences and ``min_words`` words in total, or at
    least ``long_words`` words regardless of sentence count.

    A passage of ``passage_words`` words may start and end mid-sentence, and so contain no qualifying run. Each
    complete sentence in it has at least half of the remaining words on one side, so a sentence also forms a span with
    that many words of preceding or following context. The context must match but is not removed with the sentence.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 40
    passage_words: int = 50

    def _shortest_from_each(self, n_words: np.ndarray) -> np.ndarray:
        """Return the length of the shortest qualifying run that starts at each sentence."""
        word_offsets = arrays.lengths_to_offsets(n_words)
        start_indices = np.arange(len(n_words))
        min_run_lengths, long_run_lengths = (
            np.searchsorted(word_offsets, word_offsets[:-1] + n) - start_indices
            for n in (self.min_words, self.long_words)
        )
        return np.minimum(
            np.maximum(min_run_lengths, self.sentences), long_run_lengths
        ).clip(1)

    def spans(self, sentences: Sentences) -> tuple[np.ndarray, ...]:
        """Return the start sentence index, end index and hash of every span. Equal spans are returned in text order.

        The same words can form spans of several types. Hashes are scoped by type so a passage does not match itself.
        """
        spans_by_type = self._runs(sentences), *(
            self._in_context(sentences, preceding) for preceding in (True, False)
        )
        starts, ends, hashes = map(np.concatenate, zip(*spans_by_type, strict=True))
        type_ids = np.repeat(
            np.arange(len(spans_by_type)),
            [len(type_spans[0]) for type_spans in spans_by_type],
        )
        return (
            starts,
            ends,
            arrays.mix64(arrays.group_scoped_hashes(type_ids, hashes)).view(np.int64),
        )

    def _in_context(
        self, sentences: Sentences, preceding: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and hash of each sentence with its context on one side, if the context fits in the text."""
        word_offsets = arrays.lengths_to_offsets(sentences.n_words)
        sentence_spans = sentences.pieces
        context_size = (self.passage_words - sentences.n_words + 1).clip(0) // 2
        starts, ends = (
            (word_offsets[:-1] - context_size, word_offsets[:-1])
            if preceding
            else (word_offsets[1:], word_offsets[1:] + context_size)
        )
        text_bounds = word_offsets[sentence_spans.offsets]
        valid_indices = np.flatnonzero(
            (starts >= text_bounds[sentence_spans.owners])
            & (ends <= text_bounds[sentence_spans.owners + 1])
        )
        sentence_hashes = sentences.hashes[valid_indices]
        context_hashes = arrays.range_hashes(
            sentences.word_hashes, starts[valid_indices], ends[valid_indices]
        )
        return (
            valid_indices,
            valid_indices + 1,
            arrays.group_scoped_hashes(context_hashes, sentence_hashes).view(np.int64),
        )

    def _runs(self, sentences: Sentences) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and hash of the shortest qualifying runs that start or end at each sentence.

        Together they cover every sentence of any qualifying run without extending beyond it.
        """
        text_indices = sentences.pieces.owners
        indices = np.arange(len(sentences.pieces))
        forward_lengths, backward_lengths = (
            self._shortest_from_each(sentences.n_words[::step])[::step]
            for step in (1, -1)
        )
        starts = np.concatenate([indices, indices + 1 - backward_lengths])
        ends = np.concatenate([indices + forward_lengths, indices + 1])
        offsets = sentences.pieces.offsets
        text_indices = np.tile(text_indices, 2)
        in_bounds = (starts >= offsets[text_indices]) & (
            ends <= offsets[text_indices + 1]
        )
        keys = np.sort(starts[in_bounds] << 32 | ends[in_bounds])
        starts, ends = np.divmod(keys[arrays.run_start_mask(keys)], 1 << 32)
        return (
            starts,
            ends,
            arrays.range_hashes(sentences.hashes, starts, ends).view(np.int64),
        )


def find_duplicate_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return each ``doc_id`` with the hashes of its ``spans`` that also occur in a document with a lower id."""

    def extract_distinct_spans(texts: TextBatch) -> tuple[np.ndarray, Fields]:
        sentences = Sentences.of(texts)
        starts, _, hashes = rule.spans(sentences)
        text_indices = sentences.pieces.owners[starts]
        is_first = ~arrays.duplicate_mask(
            arrays.group_scoped_hashes(text_indices, hashes)
        )
        return text_indices[is_first], {"span": hashes[is_first]}

    non_null_docs = docs.select("doc_id", "text").dropna()
    spans = materialize(
        flat_map_texts(non_null_docs, extract_distinct_spans, "span long")
    )
    span_stats = spans.groupBy("span").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
    )
    repeated_spans = materialize(span_stats.filter("n_rows > 1"))
    later_occurrences = salted_join_totals(spans, repeated_spans, "span").filter(
        "doc_id > first_id"
    )
    duplicates_df = materialize(
        later_occurrences.groupBy("doc_id").agg(F.collect_set("span").alias("spans"))
    )
    release(spans, repeated_spans)
    return duplicates_df


def remove_repeated_spans(docs: DataFrame, rule: SpanRule | None = None) -> DataFrame:
    """Remove every sentence in a duplicate span from ``text``, and add ``n_sentences`` and ``n_removed``.

    A span is a duplicate if it occurs in a document with a lower ``doc_id`` or earlier in the same text. Spans are
    compared by a 64-bit hash of their words, ignoring whitespace. Only the hashes are aggregated; the texts are
    shuffled once, to join them with their lists of duplicate spans.

    All rows are returned. A text with no duplicates, including a null text, is unchanged, and a fully duplicated text
    becomes empty. Rows that share an id count as one document and are not deduplicated against each other. A row with
    a null id is deduplicated only within its own text. Output column names get a trailing underscore on collision.
    """
    rule = rule or SpanRule()

    def remove_duplicates(texts: TextBatch, duplicate_spans: pa.Array) -> Fields:
        sentences = Sentences.of(texts)
        starts, ends, hashes = rule.spans(sentences)
        scoped_hashes = arrays.group_scoped_hashes(
            sentences.pieces.owners[starts], hashes
        )
        is_duplicate = arrays.duplicate_mask(scoped_hashes) | arrays.listed(
            scoped_hashes, duplicate_spans
        )
        remove_mask = arrays.covered(
            len(sentences.pieces), starts[is_duplicate], ends[is_duplicate]
        )
        return {
            "text": sentences.without(remove_mask),
            "n_sentences": sentences.pieces.counts,
            "n_removed": arrays.list_sums(remove_mask, sentences.pieces.offsets),
        }

    joined_df, spans_col = join_decisions(docs, find_duplicate_spans(docs, rule))
    return with_text_fields(
        joined_df,
        remove_duplicates,
        "text string, n_sentences long, n_removed long",
        spans_col,
    ).drop(spans_col)
