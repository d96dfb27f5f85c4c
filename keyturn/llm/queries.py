"""Queries that apply each corpus operator, with its production settings, to a full table in a data directory.

The directory contains ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, quality, toxic)``,
``benchmark (item_id, text)``, ``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding)``, each stored as
``<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyturn.joins import join_node_values
from keyturn.llm.compression import fit_bands, with_compression_verdict
from keyturn.llm.decontamination import with_benchmark_matches
from keyturn.llm.domains import train_domain_model
from keyturn.llm.embedding_duplicates import find_embedding_duplicates
from keyturn.llm.host_reputation import classify_urls
from keyturn.llm.inverted_index import Bm25, build_index
from keyturn.llm.lexical_search import search
from keyturn.llm.line_templates import remove_template_lines
from keyturn.llm.minhash import MinHash
from keyturn.llm.mixing import Mixture, fit_mixture, with_sampling_rates
from keyturn.llm.near_duplicates import find_near_duplicates
from keyturn.llm.quality import QualityModel, score_quality, train_quality_model
from keyturn.llm.sentence_spans import remove_repeated_spans
from keyturn.llm.text_statistics import with_text_statistics
from keyturn.llm.token_counts import with_token_counts
from keyturn.llm.toxicity import score_toxicity, train_toxicity_model
from keyturn.llm.urls import UrlRule, url_path
from keyturn.sources.inputs import input_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
# These languages are weighted equally in the mixture. All others keep their existing share.
LANGUAGE_WEIGHTS = {"de": 1.0, "en": 1.0, "es": 1.0, "fr": 1.0}

# Explicit allow/block rules that override host reputation.
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read only the required columns of ``documents`` to avoid name collisions with operator output columns."""
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def _is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out of training to evaluate classifier accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on ``labels.quality``, excluding held-out documents."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", F.col("quality").alias("label"))
    )
    return train_quality_model(_read_documents(spark, data_dir), labels)


def language_mixture(spark: SparkSession, data_dir: str, docs: DataFrame) -> Mixture:
    """Fit sampling rates so the tokens in ``docs`` match ``LANGUAGE_WEIGHTS``, using a ``documents.lang`` classifier."""
    labeled_docs = read_table(spark, data_dir, "documents")
    model = train_domain_model(
        labeled_docs, labeled_docs.select("doc_id", F.col("lang").alias("label"))
    )
    return fit_mixture(docs, model, LANGUAGE_WEIGHTS, keep_others=True)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling rates that meet the language weights while preserving the corpus size."""
    docs = _read_documents(spark, data_dir, "source")
    rates_df = with_sampling_rates(docs, language_mixture(spark, data_dir, docs))
    return rates_df.select("doc_id", "source", "n_words", "posterior", "rate", "copies")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Training uses only the positive labels and the class prior."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    labels = labels.filter(~_is_held_out())
    is_toxic = F.col("toxic") == 1
    prior = labels.agg(F.avg(is_toxic.cast("int"))).first()[0] or 0.0
    model = train_toxicity_model(
        docs.filter(~_is_held_out()), labels.filter(is_toxic), prior
    )
    return _select_predictions(score_toxicity(docs, model, "score"), TOXICITY_THRESHOLD)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, plus total and removed sentence counts."""
    cleaned_df = remove_repeated_spans(_read_documents(spark, data_dir))
    return cleaned_df.select("doc_id", "text", "n_sentences", "n_removed")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    scored_df = score_quality(
        _read_documents(spark, data_dir), quality_model(spark, data_dir), "score"
    )
    return _select_predictions(scored_df, QUALITY_THRESHOLD)


def compression_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark documents as kept if they have at least 20 words, at most 30% repeated words and typical compressibility."""
    docs = _read_documents(spark, data_dir)
    verdicts_df = with_compression_verdict(with_text_statistics(docs), fit_bands(docs))
    base_failed = (F.col("n_words") < 20) | (
        100 * F.col("n_repeat_words") > 30 * F.col("n_words")
    )
    return verdicts_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("compression_verdict") == "ok")).alias("kept"),
        "compression_ratio",
        "repetitive_share",
        "incompressible_share",
        "compression_verdict",
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with recurring template lines removed, plus total and removed line counts."""
    cleaned_df = remove_template_lines(_read_documents(spark, data_dir))
    return cleaned_df.select("doc_id", "text", "n_lines", "n_removed")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation.

    A page whose path ends in the id of a labeled document inherits that document's label: bad if it is toxic or
    low quality. All other pages are unlabeled.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    url_doc_id = F.regexp_extract(
        url_path(F.col("url")), r"/([0-9]+)(/|\.html)?\z", 1
    ).try_cast("long")
    is_bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = read_table(spark, data_dir, "labels").select("doc_id", is_bad.alias("bad"))
    page_labels = join_node_values(
        pages.withColumn("doc_id", url_doc_id), labels, "doc_id", "page_id"
    )
    return classify_urls(pages, page_labels, URL_RULES).drop("url")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens and flag documents over the context length. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts_df = with_token_counts(_read_documents(spark, data_dir), tokenizer_file)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, at a similarity of 0.85 over shingles of three words."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), MinHash(shingle_words=3, threshold=0.85)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a digest of the matching item ids."""
    matches_df = with_benchmark_matches(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25 with k1=1.2 and b=0.25."""
    index = build_index(
        _read_documents(spark, data_dir), Bm25(k1_tenths=12, b_percent=25)
    )
    return search(index, read_table(spark, data_dir, "benchmark"), k=20)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's number of links and its group of near duplicates, at a cosine of 0.95."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )
