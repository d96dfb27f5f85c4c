"""Finding and removing benchmark passages in a training corpus.

Each task indexes its documents shard by shard and searches every shard for all phrases of the benchmark. Matches
are exact, and no text is written on the way.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyturn.joins import join_lookup
from keyturn.llm import arrays
from keyturn.llm.fm_index import FmIndex
from keyturn.llm.texts import (
    ALPHANUMERIC,
    Fields,
    TextSpans,
    TextBatch,
    make_text_udf,
    unique_column_name,
    with_output_columns,
)
from keyturn.sources.scratch import materialize

_MATCH_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>, rest string"
# Symbol 0 terminates a shard and symbol 1 terminates a document. Word symbols start at 2.
_END_OF_DOCUMENT = 1
_PAIR_BITS = 23


@dataclass(frozen=True)
class BenchmarkPhrases:
    """Benchmark phrases as ranges over ``words``. ``words`` indexes into ``vocabulary``, and ``items`` into ``item_ids``."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    item_ids: pa.Array
    items: np.ndarray

    @classmethod
    def of(cls, benchmark: pa.Table, window: int) -> BenchmarkPhrases:
        words = (
            TextBatch.of(benchmark["text"].combine_chunks()).lower().words(ALPHANUMERIC)
        )
        phrase_lengths = np.minimum(words.counts, window)
        phrase_counts = np.where(
            phrase_lengths > 0, words.counts - phrase_lengths + 1, 0
        )
        starts = arrays.expand_ranges(
            words.offsets[:-1], words.offsets[:-1] + phrase_counts
        )
        encoded = words.to_arrow().dictionary_encode()
        item_indices = words.owners[starts]
        item_ids = benchmark["item_id"].combine_chunks()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            starts,
            starts + phrase_lengths[item_indices],
            item_ids,
            item_indices,
        )


def _prefilter_phrases(
    shard: np.ndarray, symbols: np.ndarray, phrases: BenchmarkPhrases
) -> np.ndarray:
    """Return the indices of candidate phrases, whose first word and bigram hashes all occur in the shard."""

    def hash_bigrams(sequence: np.ndarray) -> np.ndarray:
        values = sequence.astype(np.uint32)
        return (values[:-1] * np.uint32(0x9E3779B1) + values[1:]) * np.uint32(
            0x85EBCA6B
        ) >> 32 - _PAIR_BITS

    is_missing = np.ones(1 << _PAIR_BITS, bool)
    is_missing[hash_bigrams(shard)] = False
    cumulative_misses = arrays.lengths_to_offsets(is_missing[hash_bigrams(symbols)])
    candidates = np.flatnonzero(
        cumulative_misses[phrases.ends - 1] == cumulative_misses[phrases.starts]
    )
    return candidates[symbols[phrases.starts[candidates]] > 0]


def _search_phrases(
    words: TextSpans, phrases: BenchmarkPhrases
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the word ranges of all phrase matches in a shard, and the matched benchmark item ids for each text."""
    encoded = words.to_arrow().dictionary_encode()
    shard = np.insert(
        encoded.indices.to_numpy() + _END_OF_DOCUMENT + 1,
        words.offsets[1:],
        _END_OF_DOCUMENT,
    )
    vocab_symbols = (
        pc.add(
            pc.index_in(phrases.vocabulary, encoded.dictionary), _END_OF_DOCUMENT + 1
        )
        .fill_null(0)
        .to_numpy()
    )
    index = FmIndex(shard)
    symbols = vocab_symbols[phrases.words]
    candidates = _prefilter_phrases(shard, symbols, phrases)
    starts = phrases.starts[candidates]
    ends = phrases.ends[candidates]
    low, high = index.search(symbols, starts, ends)

    # Phrases with the same length and suffix array range are identical, so locate them once for all their items.
    lengths = ends - starts
    matched = np.flatnonzero(low < high)
    matched = matched[np.lexsort((lengths[matched], low[matched]))]
    group_offsets = np.append(
        np.flatnonzero(
            arrays.run_start_mask(low[matched])
            | arrays.run_start_mask(lengths[matched])
        ),
        len(matched),
    )
    distinct = matched[group_offsets[:-1]]
    match_groups = np.repeat(np.arange(len(distinct)), (high - low)[distinct])
    positions = index.locate(arrays.expand_ranges(low[distinct], high[distinct]))
    match_docs = (
        np.searchsorted(
            words.offsets + np.arange(len(words.offsets)), positions, "right"
        )
        - 1
    )
    match_starts = positions - match_docs

    doc_indices, group_indices = np.divmod(
        np.unique(match_docs << 32 | match_groups), 1 << 32
    )
    item_indices = phrases.items[
        candidates[
            matched[
                arrays.expand_ranges(
                    group_offsets[group_indices], group_offsets[group_indices + 1]
                )
            ]
        ]
    ]
    doc_indices, item_indices = np.divmod(
        np.unique(
            np.repeat(doc_indices, np.diff(group_offsets)[group_indices]) << 32
            | item_indices
        ),
        1 << 32,
    )
    item_ids = arrays.to_list_array(
        phrases.item_ids.take(item_indices),
        arrays.parent_indices_to_offsets(doc_indices, len(words.texts)),
    )
    return match_starts, match_starts + lengths[distinct][match_groups], item_ids


def _scan_shard(
    phrases: BenchmarkPhrases, texts: TextBatch, earlier: pa.Array
) -> Fields:
    """Return the match results for a shard, merging in the ``earlier`` spans from previous benchmark partitions."""
    words = texts.lower().words(ALPHANUMERIC)
    match_starts, match_ends, item_ids = _search_phrases(words, phrases)
    earlier_spans, earlier_offsets = arrays.flatten_list_array(earlier)
    text_starts = texts.offsets[arrays.offsets_to_parent_indices(earlier_offsets)]
    earlier_starts, earlier_ends = (
        np.searchsorted(words.starts, bound.to_numpy() + text_starts)
        for bound in earlier_spans.flatten()
    )
    is_hit = arrays.covered(
        len(words),
        np.append(match_starts, earlier_starts),
        np.append(match_ends, earlier_ends),
    )

    is_run_start = arrays.run_start_mask(is_hit) | arrays.run_start_mask(words.owners)
    spans = TextSpans(
        texts,
        words.starts[is_hit & is_run_start],
        words.ends[is_hit & np.roll(is_run_start, -1)],
    )
    relative_bounds = [
        bound - texts.offsets[spans.owners] for bound in (spans.starts, spans.ends)
    ]
    return {
        "n_words": words.counts,
        "n_hit": arrays.list_sums(is_hit, words.offsets),
        "item_ids": item_ids,
        "spans": arrays.to_list_array(
            pa.StructArray.from_arrays(relative_bounds, ["start", "end"]), spans.offsets
        ),
        "rest": texts.without(spans.starts, spans.ends),
    }


@dataclass(frozen=True)
class ContaminationConfig:
    """Matching thresholds and batch sizes for contamination detection.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. A phrase is
    ``window`` consecutive words of a benchmark item, or the entire item if it is shorter. A document is contaminated
    if matched phrases cover at least one of its words, and at least ``percent`` percent of them.

    Each index covers up to ``shard_bytes`` of documents. The benchmark is sent to the tasks in partitions of about
    ``part_bytes``, each of which costs one scan of the corpus. Only spans and item ids are stored between scans.
    """

    window: int = 13
    percent: int = 5
    shard_bytes: int = 4 << 20
    part_bytes: int = 16 << 20


def _digest() -> Column:
    return F.unhex(F.md5(F.col("text").cast("string"))).alias("digest")


def _find_hits(docs: DataFrame, matches: Column) -> DataFrame:
    """Return the ``spans`` and ``item_ids`` of each text with at least one match, keyed by ``digest``."""
    matched_docs = docs.select("text", matches.alias("found")).filter("found.n_hit > 0")
    return materialize(
        matched_docs.select(_digest(), "found.spans", "found.item_ids").distinct()
    )


def _join_hits(docs: DataFrame, hits: DataFrame, output_col: str) -> DataFrame:
    """Add each text's ``_find_hits`` results as a struct ``output_col``. Shuffles ``docs`` only if there are many hits."""
    agg_exprs = (
        F.flatten(F.collect_list(field)).alias(field) for field in ("spans", "item_ids")
    )
    hits_per_text = hits.groupBy("digest").agg(F.struct(*agg_exprs).alias("hits"))
    keyed_docs = docs.select(F.struct("*").alias("doc"), _digest())
    salt_cols = ["doc.doc_id" if "doc_id" in docs.columns else "digest"]
    return join_lookup(keyed_docs, hits_per_text, ["digest"], salt_cols, "left").select(
        "doc.*", F.col("hits").alias(output_col)
    )


def _with_match_results(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> tuple[DataFrame, str]:
    """Add a struct column of match results and a ``contaminated`` flag. Return the DataFrame and that column's name."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).distinct()
    n_partitions = max(
        ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
            / config.part_bytes
        ),
        1,
    )

    def match_partition(partition: int, earlier_spans: Column) -> Column:
        in_partition = (
            F.pmod(F.hash("item_id", "text"), F.lit(n_partitions)) == partition
        )
        phrases = BenchmarkPhrases.of(
            items.filter(in_partition).toArrow(), config.window
        )
        return make_text_udf(
            partial(_scan_shard, phrases), _MATCH_SCHEMA, config.shard_bytes
        )("text", earlier_spans)

    result_col = unique_column_name(docs, "findings")
    latest_col = unique_column_name(docs, "latest")
    matches = F.col(result_col)
    null_matches = F.lit(None).cast(f"struct<{_MATCH_SCHEMA}>")
    hits = [
        _find_hits(docs, match_partition(partition, null_matches.spans))
        for partition in range(1, n_partitions)
    ]
    docs = (
        _join_hits(docs, reduce(DataFrame.union, hits), result_col)
        if hits
        else docs.withColumn(result_col, null_matches)
    )
    item_ids = F.array_union(
        F.col(latest_col).item_ids, F.coalesce(matches.item_ids, F.array())
    )
    merged = F.col(latest_col).withField(
        "item_ids", F.array_sort(F.array_compact(item_ids))
    )
    docs = (
        docs.withColumn(latest_col, match_partition(0, matches.spans))
        .withColumn(result_col, merged)
        .drop(latest_col)
    )
    is_contaminated = (matches.n_hit > 0) & (
        100 * matches.n_hit >= config.percent * matches.n_words
    )
    return (
        docs.withColumn(result_col, matches.withField("contaminated", is_contaminated)),
        result_col,
    )


def with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig | None = None
) -> DataFrame:
    """Search the full text of each document for phrases from ``benchmark (item_id, text)``. Adds these columns:

    - ``n_words`` and ``n_hit``: the total word count, and the number of words covered by a matched phrase;
    - ``item_ids``: the ids of the matched benchmark items, as sorted strings;
    - ``spans``: the maximal runs of matched words, as ``(start, end)`` UTF-8 byte ranges in the text;
    - ``contaminated``: whether the document meets the threshold in ``config``.

    Each row is processed independently, including duplicates. A null document or item text has no words. Items
    that share an id are listed once, and an item with a null id still matches words but is not listed.
    If an output column name already exists, the new column gets a trailing underscore.
    """
    docs, result_col = _with_match_results(
        docs, benchmark, config or ContaminationConfig()
    )
    output_fields = ["n_words", "n_hit", "item_ids", "spans", "contaminated"]
    return with_output_columns(
        docs, {field: F.col(result_col)[field] for field in output_fields}
    ).drop(result_col)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig | None = None
) -> DataFrame:
    """Drop the rows that ``with_benchmark_matches`` flags as contaminated, and remove matched spans from the rest."""
    docs, result_col = _with_match_results(
        docs, benchmark, config or ContaminationConfig()
    )
    return (
        docs.filter(~F.col(result_col).contaminated)
        .withColumn("text", F.coalesce(F.col(result_col).rest, "text"))
        .drop(result_col)
    )
