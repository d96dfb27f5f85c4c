"""Integration tests for the queries and the corpus pipeline, run on the sample tables."""

from __future__ import annotations

import os
import shutil
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from keyturn.llm import queries
from keyturn.llm.decontamination import with_benchmark_matches
from keyturn.sources.scratch import materialize
from tests.llm.support import Writer, collect_ordered, run_reference_sql
from tests.support import assert_same_rows

TABLES = ("documents", "labels", "benchmark", "pages")


@pytest.fixture(scope="module")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def read_rows_by_id(data_dir: str, table_name: str) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet")
        .sort_by("doc_id")
        .to_pylist()
    }


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_components,
        queries.benchmark_contamination,
        queries.benchmark_rankings,
        queries.embedding_components,
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    assert_same_rows(
        query(spark, corpus_dir), run_reference_sql(query.__name__, corpus_dir)
    )


def test_base_rules_match_reference_sql_and_compression_keeps_good_documents(
    spark, corpus_dir
):
    rows = queries.compression_verdicts(spark, corpus_dir).collect()
    labels = read_rows_by_id(corpus_dir, "labels")
    assert_same_rows(
        [row[:7] for row in rows], run_reference_sql("text_statistics", corpus_dir)
    )
    assert not any(row.kept for row in rows if row.base_failed)
    assert all(
        row.kept or row.base_failed
        for row in rows
        if labels.get(row.doc_id, {}).get("quality")
    )


def test_compression_rejects_most_junk_that_passes_base_rules(spark, corpus_dir):
    rows = queries.compression_verdicts(spark, corpus_dir).collect()
    labels = read_rows_by_id(corpus_dir, "labels")
    kept_flags = [
        row.kept
        for row in rows
        if not row.base_failed and labels.get(row.doc_id, {}).get("quality") == 0
    ]
    assert sum(kept_flags) < len(kept_flags) / 2


def test_url_rules_match_reference_sql(spark, corpus_dir):
    rows = queries.url_verdicts(spark, corpus_dir).collect()
    assert_same_rows(
        [(*row[:4], row.rule and row.verdict) for row in rows],
        run_reference_sql("url_rules", corpus_dir),
    )
    assert {row.verdict for row in rows} == {"allow", "block"}


def test_token_counts_match_tokenizers_library(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    texts = [row["text"] for row in read_rows_by_id(corpus_dir, "documents").values()]
    expected = [
        len(encoding)
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        collect_ordered(queries.token_counts(spark, corpus_dir), "n_tokens") == expected
    )


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, corpus_dir, tmp_path, query, label
):
    rows = query(spark, corpus_dir).collect()
    labels = read_rows_by_id(corpus_dir, "labels")
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id][label]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)

    flipped_labels = [
        row | {label: row[label] ^ is_held_out(doc_id)}
        for doc_id, row in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{corpus_dir}/documents.parquet", tmp_path)
    assert_same_rows(query(spark, str(tmp_path)), rows)


def test_toxicity_recall_and_precision_on_held_out_documents(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    rows = queries.toxicity_scores(spark, data_dir).filter("held_out").collect()
    labels = read_rows_by_id(data_dir, "labels")
    confusion = Counter(
        (labels[row.doc_id]["toxic"], row.predicted)
        for row in rows
        if row.doc_id in labels
    )
    assert confusion[1, 1] >= 0.8 * (confusion[1, 1] + confusion[1, 0]) and confusion[
        1, 1
    ] >= 0.9 * (confusion[1, 1] + confusion[0, 1])


def test_each_pipeline_stage_takes_effect(spark, corpus_dir):
    source_df = queries.read_table(spark, corpus_dir, "documents")
    long_text = Writer(1).paragraph(20_000)
    edge_case_df = spark.createDataFrame(
        [(None, None), (-1, ""), (-1, ""), (-2, long_text)], "doc_id long, text string"
    )
    extra_columns = dict.fromkeys(
        ["quality", "rate", "copy", "n_words"], F.lit("extra")
    )
    docs = source_df.unionByName(edge_case_df, allowMissingColumns=True).withColumns(
        extra_columns
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = materialize(stage(spark, docs, corpus_dir))
        assert docs.columns[:9] == [*source_df.columns, *extra_columns] and (
            name == "mixing" or len(docs.columns) == 9
        )
        if name == "decontamination":
            assert collect_ordered(docs.filter("doc_id = -2"), "text") == [long_text]
            assert (
                corpus_pipeline.mix(spark, docs.filter("doc_id = -2"), corpus_dir)
                .first()
                .text
                == long_text
            )
            docs = docs.filter("doc_id IS DISTINCT FROM -2")
    filtered, stripped, deduplicated, decontaminated, mixed = (
        df.filter("doc_id >= 0").collect() for df in stage_outputs.values()
    )

    kept_ids = {row.doc_id for row in filtered}
    assert (
        sum(
            (doc_id in kept_ids) != row["quality"]
            for doc_id, row in read_rows_by_id(corpus_dir, "labels").items()
        )
        <= 2
    )
    line_counts_before, line_counts_after = (
        Counter(line for row in rows for line in set(row.text.split("\n")))
        for rows in (filtered, stripped)
    )
    assert max(line_counts_after.values()) < 5 < max(line_counts_before.values())
    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        < len({row.text for row in stripped})
    )
    matches_df = with_benchmark_matches(
        stage_outputs["decontamination"],
        queries.read_table(spark, corpus_dir, "benchmark"),
    )
    assert matches_df.filter("n_hit > 0").isEmpty() and 0.9 * len(deduplicated) < len(
        decontaminated
    ) < len(deduplicated)
    assert all(
        row.n_chars == len(row.text)
        and {row[name] for name in extra_columns} == {"extra"}
        for row in mixed
    )
    for language in ("de", "en", "es", "fr"):
        word_count = sum(row.n_words_ for row in mixed if row.lang == language)
        assert word_count / sum(row.n_words_ for row in mixed) == pytest.approx(
            0.25, abs=0.05
        )


def test_pipeline_accepts_empty_tables(spark, corpus_dir, tmp_path):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{corpus_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
