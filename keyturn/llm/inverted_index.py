"""An inverted index of BM25 impacts, as a table with one row per term and segment of documents.

Each task indexes the documents that it reads, so building shuffles nothing, and no list is longer than a segment
however common its term is. For each pair of a segment's commonest terms, the two lists are intersected and the
greatest impacts in that intersection are kept. They bound what the pair can add to a score together.

The table is bucketed by segment, so a search finds each segment's lists together and shuffles none of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyturn.llm import arrays
from keyturn.llm.texts import (
    ALPHANUMERIC,
    TEXT_BITS,
    Fields,
    TextSpans,
    TextBatch,
    iter_text_batches,
    with_text_fields,
)
from keyturn.sources.scratch import materialize_bucketed

# ``docs`` are places in ``doc_ids``, which a segment has in its one row without a term. ``paired`` is a term's place
# among the paired ones. Against each of those it has, over the documents with both, its own greatest impact in
# ``own_max`` and the greatest sum of the two in ``sum_max``.
_POSTINGS_SCHEMA = """
    segment long, term string, n_docs int, docs array<smallint>, impacts array<int>,
    paired int, own_max array<int>, sum_max array<int>, doc_ids array<long>
"""
# A bucket, which one task searches, has the segments of about so many terms of text.
_TERMS_PER_BUCKET = 50_000_000


def extract_terms(texts: TextBatch) -> TextSpans:
    """The runs of ASCII letters, digits and any non-ASCII characters, with A-Z in lower case."""
    return texts.lower().words(ALPHANUMERIC)


@dataclass(frozen=True)
class Bm25:
    """BM25 in integers, so that no sum depends on its order. Its ``k1`` is in tenths and its ``b`` in percent."""

    k1_tenths: int = 12
    b_percent: int = 75

    def norms(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Each document's length against the mean, as a percentage drawn towards 100."""
        b = self.b_percent
        return np.array(
            [100 - b + b * length * n_docs // n_terms for length in lengths.tolist()],
            np.int64,
        )

    def impacts(self, frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """What so many occurrences are worth, in millionths of the term's weight."""
        return (
            1_000_000_000 * frequencies // (1000 * frequencies + self.k1_tenths * norms)
        )


def idf_weight(holders: Column, n_docs: int) -> Column:
    """The inverse document frequency of a term that so many documents hold, in thousandths."""
    return F.floor(1000 * F.ln(F.lit(2.0 * n_docs + 2) / (2 * holders + 1)))


@dataclass(frozen=True)
class InvertedIndex:
    """The ``lists`` of all segments, and the number of documents that have a term."""

    lists: DataFrame
    n_docs: int


def pair_maxima(impacts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``own_max`` and ``sum_max`` of every two columns of a matrix of impacts, with a row per document.

    Each pair is intersected once, along its later column. That is the shorter list if the commonest terms come first.
    """
    own_max, sum_max = np.zeros((2, impacts.shape[1], impacts.shape[1]), np.int32)
    for term, holders in enumerate(impacts.T > 0):
        so_far = slice(term + 1)
        theirs = impacts[holders, so_far]
        own = theirs[:, term, None] * (theirs > 0)
        own_max[so_far, term], own_max[term, so_far] = theirs.max(
            axis=0, initial=0
        ), own.max(axis=0, initial=0)
        sum_max[so_far, term] = sum_max[term, so_far] = (theirs + own).max(
            axis=0, initial=0
        )
    return own_max, sum_max


def _dictionary_encode_terms(terms: TextSpans) -> pa.DictionaryArray:
    """The result of ``terms_of`` as numbers in a vocabulary. It is all the alphanumeric bytes, cut at its lengths."""
    offsets = arrays.lengths_to_offsets(terms.ends - terms.starts).astype(np.int32)
    buffers = map(
        pa.py_buffer, (offsets, terms.texts.data[terms.texts.matches(ALPHANUMERIC)])
    )
    return pa.Array.from_buffers(
        pa.string(), len(terms), [None, *buffers]
    ).dictionary_encode()


def _build_postings(
    encoded: pa.DictionaryArray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each term's documents and its frequency in them, with the offsets of these lists, for texts of ``lengths``."""
    # In place, as an array with an entry per occurrence is larger than the segment's text.
    keys = encoded.indices.to_numpy().astype(np.int64)
    keys <<= TEXT_BITS
    keys |= np.repeat(np.arange(len(lengths), dtype=np.int16), lengths)
    keys.sort()
    firsts = np.flatnonzero(arrays.run_start_mask(keys))
    keys = keys[firsts]
    docs = (keys % (1 << TEXT_BITS)).astype(np.int16)
    return (
        docs,
        np.diff(firsts, append=len(encoded)),
        arrays.parent_indices_to_offsets(keys >> TEXT_BITS, len(encoded.dictionary)),
    )


def build_segment_postings(
    terms: TextSpans, norms: np.ndarray, scoring: Bm25, paired_terms: int
) -> Fields:
    """The rows of one segment, those of the commonest terms first."""
    encoded = _dictionary_encode_terms(terms)
    # Arrow would keep the memory of its hash table, which NumPy cannot use.
    pa.default_memory_pool().release_unused()
    docs, frequencies, offsets = _build_postings(encoded, terms.counts)
    impacts = scoring.impacts(frequencies, norms[docs]).astype(np.int32)
    sizes = np.diff(offsets)

    order = np.argsort(-sizes, kind="stable")
    paired = order[:paired_terms]
    places = np.arange(len(order), dtype=np.int32)
    postings = arrays.expand_ranges(offsets[paired], offsets[paired + 1])
    matrix = np.zeros((len(norms), len(paired)), np.int32)
    matrix[docs[postings], np.repeat(places[: len(paired)], sizes[paired])] = impacts[
        postings
    ]
    bounds = arrays.lengths_to_offsets((places < len(paired)) * len(paired))
    own_max, sum_max = (
        arrays.to_list_array(maxima.ravel(), bounds) for maxima in pair_maxima(matrix)
    )
    return {
        "term": encoded.dictionary.take(order),
        "n_docs": sizes[order].astype(np.int32),
        "docs": arrays.to_list_array(docs, offsets).take(order),
        "impacts": arrays.to_list_array(impacts, offsets).take(order),
        "paired": pa.array(places, mask=places >= len(paired)),
        "own_max": own_max,
        "sum_max": sum_max,
    }


def build_index(
    docs: DataFrame,
    scoring: Bm25 | None = None,
    *,
    paired_terms: int = 256,
    segment_bytes: int = 16 << 20,
) -> InvertedIndex:
    """Index every term of every whole text, in two passes: one for the mean length and one for the lists.

    A segment has up to 4,096 documents and ``segment_bytes`` of text, or one longer text, and pair bounds for its
    ``paired_terms`` commonest terms. Neither setting changes what a search returns.

    A null text has no terms. A row without terms or without a ``doc_id`` is in no statistic and is never found.
    Rows that share an id, repeated or not, each count as a document. Other columns are ignored.
    """
    scoring, declared = scoring or Bm25(), StructType.fromDDL(_POSTINGS_SCHEMA)
    schema = to_arrow_schema(declared)
    named = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).dropna()
    lengths = with_text_fields(
        named, lambda texts: {"n": texts.words(ALPHANUMERIC).counts}, "n long"
    )
    n_docs, n_terms = lengths.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()

    def as_rows(segment: int, fields: Fields) -> pa.RecordBatch:
        size = len(next(iter(fields.values())))
        blanks = {field.name: pa.nulls(size, field.type) for field in schema}
        return pa.record_batch(
            blanks | {"segment": np.full(size, segment), **fields}, schema=schema
        )

    def index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"], segment_bytes):
                if len(terms := extract_terms(texts)):
                    segment = next(numbers)
                    norms = scoring.norms(terms.counts, n_docs, n_terms)
                    yield as_rows(
                        segment,
                        {
                            "doc_ids": arrays.matrix_to_list_array(
                                batch["doc_id"][rows].to_numpy()[None]
                            )
                        },
                    )
                    yield as_rows(
                        segment,
                        build_segment_postings(terms, norms, scoring, paired_terms),
                    )

    buckets = max(
        2 * docs.sparkSession.sparkContext.defaultParallelism,
        (n_terms or 0) // _TERMS_PER_BUCKET,
    )
    return InvertedIndex(
        materialize_bucketed(
            named.mapInArrow(index_segments, declared), "segment", buckets
        ),
        n_docs,
    )
