"""Test every operator on nulls, empty and long texts, duplicate rows, column name conflicts and empty tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from keyturn.llm.compression import fit_bands, with_compression_verdict
from keyturn.llm.decontamination import decontaminate, with_benchmark_matches
from keyturn.llm.domains import train_domain_model
from keyturn.llm.host_reputation import classify_urls
from keyturn.llm.line_templates import drop_boilerplate, remove_template_lines
from keyturn.llm.mixing import fit_mixture, resample
from keyturn.llm.near_duplicates import drop_near_duplicates
from keyturn.llm.quality import filter_by_quality, score_quality, train_quality_model
from keyturn.llm.sentence_spans import remove_repeated_spans
from keyturn.llm.text_statistics import with_text_statistics
from keyturn.llm.token_counts import with_token_counts
from keyturn.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import Writer
from tests.support import assert_same_rows

DUPLICATE_ROW = (5, "A repeated row.")
EDGE_CASE_ROWS = [
    *(
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, Writer(1).paragraph(25_000)),
        DUPLICATE_ROW,
        DUPLICATE_ROW,
    ),
    *(
        (None, "No id."),
        (None, None),
        (-(2**63), "x" * 100_000),
        (2**63 - 1, "\0 é 😀\r\n"),
    ),
]
# Intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = [
    "measured",
    "DECISION",
    "decided_id",
    "findings",
    "latest",
    "salt",
    "n_rows",
    "name",
    "page",
    "a.b c",
]
# Output column names added by the operators.
CONFLICTING_COLUMNS += [
    "rate",
    "Copy",
    "copies",
    "posterior",
    "n_words",
    "toxicity",
    "quality",
    "n_removed",
    "n_tokens",
    "spans",
]
CONFLICTING_COLUMNS += ["contaminated", "compression_verdict", "host", "verdict"]


def make_labels_df(docs):
    return docs.select("doc_id", F.lit(1).alias("label"))


def items(docs):
    return docs.select(
        F.col("doc_id").alias("item_id"),
        F.when(F.col("doc_id") > 2, "not in any text").alias("text"),
    )


def judged_as_pages(docs):
    pages = docs.withColumns(
        {"page_id": F.col("doc_id"), "url": F.concat(F.lit("http://"), "text")}
    )
    return classify_urls(pages, pages.withColumn("bad", F.col("doc_id") > 3))


OPERATORS = {
    "mixing": lambda docs: resample(
        docs, fit_mixture(docs, train_domain_model(docs, make_labels_df(docs)))
    ),
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, docs.filter("doc_id < 3"), 0.1)
    ),
    "sentence spans": remove_repeated_spans,
    "quality scores": lambda docs: score_quality(
        docs, train_quality_model(docs, make_labels_df(docs))
    ),
    "quality filter": lambda docs: filter_by_quality(
        docs, train_quality_model(docs, make_labels_df(docs))
    ),
    "quality rules": lambda docs: with_compression_verdict(
        with_text_statistics(docs), fit_bands(docs)
    ),
    "line templates": remove_template_lines,
    "boilerplate": drop_boilerplate,
    "urls": judged_as_pages,
    "token counts": lambda docs: with_token_counts(
        docs, Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ),
    "near duplicates": drop_near_duplicates,
    "benchmark passages": lambda docs: with_benchmark_matches(docs, items(docs)),
    "decontamination": lambda docs: decontaminate(docs, items(docs)),
}


@pytest.fixture(scope="module")
def results(spark, pool):
    docs = spark.createDataFrame(
        EDGE_CASE_ROWS, "doc_id long, text string"
    ).withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    inputs = {"odd": docs, "empty": docs.limit(0)}
    return {
        (name, kind): pool.submit(
            lambda operator, df: operator(df).collect(), operator, df
        )
        for name, operator in OPERATORS.items()
        for kind, df in inputs.items()
    }


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_extra_columns(results, name):
    expected = [(*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS]
    if name == "near duplicates":
        expected.remove((*DUPLICATE_ROW, *CONFLICTING_COLUMNS))
    rows = results[name, "odd"].result()
    assert_same_rows(
        [
            [row[column] for column in ("doc_id", "text", *CONFLICTING_COLUMNS)]
            for row in rows
        ],
        expected,
    )
    assert all(value == value for row in rows for value in row), "no value may be NaN"


def test_conflicting_output_column_gets_underscore_suffix(results):
    assert {
        (row.rate_, row.copies_, row.copy_) for row in results["mixing", "odd"].result()
    } == {(1.0, 1, 1)}
    assert {row.n_removed_ for row in results["line templates", "odd"].result()} == {0}
    assert {row.verdict_ for row in results["urls", "odd"].result()} <= {
        "allow",
        "block",
    }


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(results, name):
    assert results[name, "empty"].result() == []
