"""Remove boilerplate lines, including those with varying names or numbers, using log-style template mining.

As in He et al., "Drain: An Online Log Parsing Approach with Fixed Depth Tree" (2017), a line is routed to a leaf by
its token count and then its leading tokens, and is compared only with the lines in that leaf. Drain compares them
sequentially in arrival order. This module aggregates support counts per field instead, which makes the templates
independent of input order and lets Spark distribute a leaf of any size across the cluster.
"""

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
    make_text_udf,
    with_output_columns,
    with_text_fields,
)
from keyturn.sources.scratch import materialize, release

# Tokens containing these bytes (numbers, dates, ids, addresses) are masked as variables up front.
_VARIABLE_BYTES = byte_class(rb"[0-9@]")
_MASK_HASH = 0


@dataclass
class ParsedLines:
    """The non-blank lines of a batch, tokenized. A line's ``shape`` is the hash of its tokens after masking."""

    lines: TextSpans
    tokens: np.ndarray
    offsets: np.ndarray
    shapes: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> ParsedLines:
        words, lines = texts.words(), texts.lines()
        offsets = np.append(np.searchsorted(words.starts, lines.starts), len(words))
        non_blank = np.flatnonzero(np.diff(offsets))
        lines = TextSpans(texts, lines.starts[non_blank], lines.ends[non_blank])
        offsets = np.append(offsets[non_blank], len(words))
        is_variable = np.zeros(len(words), bool)
        is_variable[
            np.searchsorted(
                words.ends, np.flatnonzero(texts.matches(_VARIABLE_BYTES)), "right"
            )
        ] = True
        # Leave all-variable lines, such as rows of numbers, unmasked so that each is its own template.
        is_variable &= np.repeat(
            arrays.list_sums(~is_variable, offsets) > 0, np.diff(offsets)
        )
        tokens = np.where(is_variable, _MASK_HASH, words.hashes)
        return cls(
            lines, tokens, offsets, arrays.list_hashes(tokens, offsets).view(np.int64)
        )


@dataclass(frozen=True)
class TemplateTree:
    """Settings for generalising lines into templates.

    A leaf holds the lines with the same token count and the same first ``depth`` tokens. Every token is a field,
    regardless of line length. A field's support is the number of lines in the leaf with the same value at that position.

    A line's support is the highest support reached by at least a ``similarity`` fraction of its unmasked fields. The
    line has a template if this is at least ``min_docs``. The template's constants are the fields whose support reaches
    both ``min_docs`` and ``constant_share`` of the line's support, so a name remains a variable even if it occurs
    many times in a large corpus.
    """

    depth: int = 2
    similarity: float = 0.7
    min_docs: int = 5
    constant_share: float = 0.5

    def __post_init__(self) -> None:
        if self.depth < 0:
            raise ValueError("depth must be at least 0")
        if not 0 <= self.constant_share <= 1:
            raise ValueError("constant_share must be from 0 to 1")

    def leaves(self, parsed: ParsedLines) -> np.ndarray:
        starts = parsed.offsets[:-1]
        counts = np.diff(parsed.offsets)
        prefix_hashes = arrays.range_hashes(
            parsed.tokens, starts, starts + np.minimum(counts, self.depth)
        )
        return arrays.group_scoped_hashes(counts, prefix_hashes).view(np.int64)

    def fields(self, parsed: ParsedLines) -> pa.Array:
        """Return the hashes of each line's unmasked fields."""
        unmasked = np.flatnonzero(parsed.tokens != _MASK_HASH)
        return arrays.to_list_array(
            self._all_fields(parsed)[unmasked],
            np.searchsorted(unmasked, parsed.offsets),
        )

    def pattern(self, line: bytes, constants: list[int]) -> bytes:
        """Render a line with ``<*>`` in place of each token that is masked or whose field is not in ``constants``."""
        parsed = ParsedLines.of(TextBatch.of(pa.array([line])))
        is_constant = np.isin(self._all_fields(parsed), constants) & (
            parsed.tokens != _MASK_HASH
        )
        return b" ".join(
            token if keep else b"<*>"
            for token, keep in zip(line.split(), is_constant, strict=True)
        )

    def _all_fields(self, parsed: ParsedLines) -> np.ndarray:
        """Return a 32-bit hash of each token combined with its position in the line."""
        counts = np.diff(parsed.offsets)
        positions = arrays.expand_ranges(np.zeros_like(counts), counts)
        return arrays.mix64(
            arrays.group_scoped_hashes(positions, parsed.tokens)
        ).astype(np.int32)


def _find_candidate_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each document's distinct lines whose leaf is large enough to contain a recurring template."""

    def assign_leaves(texts: TextBatch) -> tuple[np.ndarray, Fields]:
        parsed = ParsedLines.of(texts)
        distinct_indices = np.flatnonzero(
            ~arrays.duplicate_mask(
                arrays.group_scoped_hashes(parsed.lines.owners, parsed.shapes)
            )
        )
        columns = {
            "shape": parsed.shapes,
            "leaf": tree.leaves(parsed),
            "fields": tree.fields(parsed),
        }
        return parsed.lines.owners[distinct_indices], {
            name: values.take(distinct_indices) for name, values in columns.items()
        }

    valid_docs = docs.select("doc_id", "text").dropna()
    lines = materialize(
        flat_map_texts(
            valid_docs, assign_leaves, "shape long, leaf long, fields array<int>"
        )
    )
    leaf_sizes = lines.groupBy("leaf").agg(F.count("*").alias("n_rows"))
    leaves = materialize(leaf_sizes.filter(F.col("n_rows") >= tree.min_docs))
    candidates = materialize(salted_join_totals(lines, leaves, "leaf").drop("n_rows"))
    release(lines, leaves)
    return candidates


def _map_shapes_to_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Map each ``shape`` to its ``template``, if any: a hash of its leaf and of the fields in ``constants``."""
    shapes = materialize(
        lines.groupBy("shape", "leaf", "fields").agg(F.count("*").alias("n_lines"))
    )
    shape_fields = shapes.withColumns(
        {"n_fields": F.size("fields"), "value": F.explode("fields")}
    )
    shape_fields = shape_fields.withColumn("field", F.xxhash64("leaf", "value")).drop(
        "leaf", "fields"
    )
    field_counts = shape_fields.groupBy("field").agg(
        F.sum("n_lines").alias("support"), F.count("*").alias("n_rows")
    )
    frequent_fields = materialize(
        field_counts.filter(F.col("support") >= tree.min_docs)
    )
    cutoff_field = F.get(
        F.filter("ranked", lambda _, i: (i + 1) / F.col("n_fields") >= tree.similarity),
        0,
    )
    constants = F.filter(
        "ranked",
        lambda entry: entry.support >= tree.constant_share * F.col("line_support"),
    )
    template = F.aggregate(
        constants.field, F.lit(0).cast("long"), lambda acc, field: acc.bitwiseXOR(field)
    )
    templates = materialize(
        salted_join_totals(shape_fields, frequent_fields, "field", spread_by="shape")
        .groupBy("shape", "n_lines", "n_fields")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("support", "field", "value")), asc=False
            ).alias("ranked")
        )
        .filter(F.size("ranked") / F.col("n_fields") >= tree.similarity)
        .withColumn("line_support", cutoff_field.support)
        .withColumns(
            {
                "template": template,
                "constants": constants.value,
                "n_rows": F.col("n_lines"),
            }
        )
        .select("shape", "template", "constants", "n_rows")
    )
    release(shapes, frequent_fields)
    return templates


def find_recurring_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each ``doc_id`` and line ``shape`` whose ``template`` occurs in ``n_docs >= tree.min_docs`` documents.

    ``first_id`` is the lowest id among those documents, and ``constants`` are the template's constant field hashes.
    """
    lines = _find_candidate_lines(docs, tree)
    shapes = _map_shapes_to_templates(lines, tree)
    matched = materialize(
        salted_join_totals(lines.select("doc_id", "shape"), shapes, "shape").drop(
            "n_rows"
        )
    )
    release(lines, shapes)
    template_stats = matched.groupBy("template").agg(
        F.count_distinct("doc_id").alias("n_docs"),
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("n_rows"),
    )
    return salted_join_totals(
        matched,
        materialize(template_stats.filter(F.col("n_docs") >= tree.min_docs)),
        "template",
    ).drop("n_rows")


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTree | None = None
) -> DataFrame:
    """List the templates ``remove_template_lines`` removes, for review, as ``pattern``, ``n_docs`` and ``first_id``."""
    tree = tree or TemplateTree()

    def render_patterns(texts: TextBatch, templates: pa.Array) -> Fields:
        parsed = ParsedLines.of(texts)
        lines = dict(
            zip(
                parsed.shapes.tolist(), parsed.lines.to_arrow().to_pylist(), strict=True
            )
        )
        return {
            "found": [
                [
                    (tree.pattern(lines[t["shape"]], t["constants"]), t["n_docs"])
                    for t in doc_templates
                    if t["shape"] in lines
                ]
                for doc_templates in templates.to_pylist()
            ]
        }

    first_occurrences = find_recurring_lines(docs, tree).filter("doc_id = first_id")
    templates_by_doc = first_occurrences.groupBy("doc_id").agg(
        F.collect_list(F.struct("shape", "constants", "n_docs")).alias("wanted")
    )
    examples = docs.select("doc_id", "text").join(templates_by_doc, "doc_id")
    patterns = with_text_fields(
        examples,
        render_patterns,
        "found array<struct<pattern: string, n_docs: long>>",
        "wanted",
    )
    return patterns.select(
        F.inline("found"), F.col("doc_id").alias("first_id")
    ).distinct()


def _remove_lines(texts: TextBatch, dropped: pa.Array) -> Fields:
    parsed = ParsedLines.of(texts)
    lines = parsed.lines
    is_removed = arrays.listed(
        arrays.group_scoped_hashes(lines.owners, parsed.shapes), dropped
    )
    return {
        "rest": texts.without(lines.starts[is_removed], lines.ends[is_removed] + 1),
        "n_lines": lines.counts,
        "n_removed": arrays.list_sums(is_removed, lines.offsets),
    }


def _with_lines_removed(
    docs: DataFrame, tree: TemplateTree | None, keep_first: bool
) -> tuple[DataFrame, str]:
    """Return ``docs`` with template lines removed and a struct column of line counts, plus that column's name."""
    recurring_lines = find_recurring_lines(docs, tree or TemplateTree())
    if keep_first:
        recurring_lines = recurring_lines.filter("doc_id > first_id")
    joined, result_col = join_decisions(
        docs,
        recurring_lines.groupBy("doc_id").agg(F.collect_set("shape").alias("shapes")),
    )
    remove_lines_udf = make_text_udf(
        _remove_lines, "rest string, n_lines long, n_removed long"
    )
    return (
        joined.withColumn(result_col, remove_lines_udf("text", result_col)).withColumn(
            "text", F.coalesce(F.col(result_col).rest, "text")
        ),
        result_col,
    )


def remove_template_lines(
    docs: DataFrame, tree: TemplateTree | None = None, *, keep_first: bool = False
) -> DataFrame:
    """Remove lines from ``text`` whose template recurs across documents, and add ``n_lines`` and ``n_removed``.

    With ``keep_first``, each template is kept in the document with the lowest ``doc_id``, so that one copy of a
    heavily duplicated text is retained. Aggregations use only hashes; the texts are shuffled once, to join them with
    the lines to remove.

    Every input row is returned. Blank lines are neither counted nor removed. A text with no lines to remove, including
    a null one, is unchanged. Rows that share an id are treated as one document, and rows with a null id are excluded
    from matching. An added column gets a trailing underscore if its name already exists.
    """
    cleaned, counts_col = _with_lines_removed(docs, tree, keep_first)
    return with_output_columns(
        cleaned, {name: F.col(counts_col)[name] for name in ("n_lines", "n_removed")}
    ).drop(counts_col)


def drop_boilerplate(
    docs: DataFrame, tree: TemplateTree | None = None, *, keep_first: bool = False
) -> DataFrame:
    """Like ``remove_template_lines``, but omit the count columns and drop documents whose lines were all removed."""
    cleaned, counts_col = _with_lines_removed(docs, tree, keep_first)
    return cleaned.filter(
        F.col(counts_col).n_removed < F.greatest(F.col(counts_col).n_lines, F.lit(1))
    ).drop(counts_col)
