"""Exact top-k search over an ``InvertedIndex`` for a table of queries."""

from __future__ import annotations

from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyturn.joins import join_lookup
from keyturn.llm import arrays
from keyturn.llm.inverted_index import InvertedIndex, idf_weight, extract_terms
from keyturn.llm.max_score import Segment
from keyturn.llm.texts import Fields, TextBatch, flat_map_texts
from keyturn.sources.scratch import materialize, release

# Memory overhead per query term, excluding the bytes of the term itself.
_TERM_BYTES = 32


class QueryBlock:
    """A block of queries as weighted terms, with each query's top-k scores from the segments searched so far.

    Each task has its own copy. Its score thresholds rise as it searches more segments, so later ones are pruned more.
    """

    def __init__(self, weighted_terms: pa.Table, k: int) -> None:
        rows = weighted_terms.sort_by("item_id").combine_chunks().to_batches()[0]
        items, terms = (
            rows[name].dictionary_encode("encode") for name in ("item_id", "term")
        )
        self.k = k
        self.item_ids = items.dictionary
        self.vocabulary = terms.dictionary
        self._queries = items.indices.to_numpy()
        self._terms = terms.indices.to_numpy()
        self._weights = rows["weight"].to_numpy()
        self._best: dict[int, np.ndarray] = {}

    def search(self, segment_rows: pa.Table) -> pa.Table:
        """Return each query's top-k candidates in one segment. ``number`` is a posting list's vocabulary index."""
        doc_ids = segment_rows["doc_ids"].combine_chunks().flatten().to_numpy()
        posting_lists = segment_rows.filter(segment_rows["number"].is_valid())
        segment = Segment(posting_lists, len(doc_ids))
        term_to_row = np.full(len(self.vocabulary), -1)
        term_to_row[posting_lists["number"].to_numpy()] = np.arange(len(posting_lists))
        matched = np.flatnonzero(term_to_row[self._terms] >= 0)
        results = [np.empty((3, 0), np.int64)]
        for query_rows in np.split(
            matched, np.flatnonzero(arrays.run_start_mask(self._queries[matched]))
        )[1:]:
            query = int(self._queries[query_rows[0]])
            best_scores = self._best.get(query, np.empty(0, np.int64))
            threshold = best_scores[0] if len(best_scores) == self.k else 1
            docs, scores = segment.search(
                term_to_row[self._terms[query_rows]],
                self._weights[query_rows],
                self.k,
                threshold,
            )
            top_k = np.lexsort((doc_ids[docs], -scores))[: self.k]
            self._best[query] = np.sort(np.append(best_scores, scores[top_k]))[
                -self.k :
            ]
            results.append(
                np.stack(
                    [np.full(len(top_k), query), doc_ids[docs[top_k]], scores[top_k]]
                )
            )
        queries, ids, scores = np.hstack(results)
        return pa.table(
            {"item_id": self.item_ids.take(queries), "doc_id": ids, "score": scores}
        )


def _weight_query_terms(index: InvertedIndex, queries: DataFrame) -> DataFrame:
    """Return each ``item_id`` and ``term`` with a positive ``weight``: its IDF times its frequency in the query."""

    def tokenize(texts: TextBatch) -> tuple[np.ndarray, Fields]:
        terms = extract_terms(texts)
        return terms.owners, {"term": terms.to_arrow().view(pa.string())}

    terms = flat_map_texts(
        queries.select("item_id", "text").distinct(), tokenize, "term string"
    )
    term_counts = materialize(terms.groupBy("item_id", "term").count())
    posting_lists = join_lookup(
        index.lists, term_counts.select("term").distinct(), ["term"], ["segment"]
    )
    weights = materialize(
        posting_lists.groupBy("term").agg(
            idf_weight(F.sum("n_docs"), index.n_docs).alias("weight")
        )
    )
    weighted_terms = join_lookup(
        term_counts, weights.filter("weight > 0"), ["term"], ["item_id"]
    )
    return weighted_terms.selectExpr("item_id", "term", "weight * count AS weight")


def _rank_top_k(index: InvertedIndex, weighted_terms: DataFrame, k: int) -> DataFrame:
    """Rank the top ``k`` documents for a query block. Only its terms' postings reach Python, one segment at a time."""
    candidates = weighted_terms.selectExpr(
        "item_id", "bigint(NULL) AS doc_id", "bigint(NULL) AS score"
    )
    if len(terms := weighted_terms.toArrow()):
        block = QueryBlock(terms, k)
        term_ids = pa.table(
            {"term": block.vocabulary, "number": np.arange(len(block.vocabulary))}
        )
        candidates = (
            index.lists.join(
                F.broadcast(index.lists.sparkSession.createDataFrame(term_ids)),
                "term",
                "left",
            )
            .filter("number IS NOT NULL OR term IS NULL")
            .drop("term")
            .groupBy("segment")
            .applyInArrow(lambda rows: block.search(rows), candidates.schema)
        )
    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    )
    return candidates.select("item_id", rank.alias("rank"), "doc_id", "score").filter(
        F.col("rank") <= k
    )


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 20,
    *,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return the top ``k`` documents per query ``(item_id, text)`` as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A score is the sum of weight times impact over the query's terms, including repeats, and must be positive. Ties
    are broken by ascending id. Queries are sent to tasks in blocks of about ``block_bytes``. Each block scans the
    index once and never reads the document texts.

    A query with a null text or no indexed terms has no results. Duplicate rows count once. Different texts with the
    same id, which may be null, are merged into one query. Other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    weighted_terms = materialize(_weight_query_terms(index, queries))
    total_bytes = (
        weighted_terms.agg(F.sum(F.octet_length("term") + _TERM_BYTES)).first()[0] or 1
    )
    n_blocks = ceil(total_bytes / block_bytes)
    blocks = (
        weighted_terms.filter(F.pmod(F.hash("item_id"), F.lit(n_blocks)) == i)
        for i in range(n_blocks)
    )
    ranked = [materialize(_rank_top_k(index, block, k)) for block in blocks]
    release(weighted_terms)
    return reduce(DataFrame.union, ranked)
