"""Text batches stored as contiguous UTF-8 buffers, with Arrow UDF and ``mapInArrow`` helpers to process them in Spark."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyturn.llm import arrays

# Small enough for a batch's working arrays to fit in the CPU cache. A longer text gets its own batch.
BATCH_BYTES = 1 << 20
# Bits of a sort key reserved for a text's index within its batch. The remaining bits hold a hash.
TEXT_BITS = 12
_HASH_BITS = 64 - TEXT_BITS

_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)

Fields = Mapping[str, np.ndarray | pa.Array]


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass
class TextBatch:
    """Concatenated texts, each terminated by a newline. Null texts are treated as empty."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        terminated = pc.binary_join_element_wise(
            column.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        offsets = arrays.lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            (
                terminated.buffers()[2][: offsets[-1]].to_pybytes()
                if len(terminated)
                else b""
            ),
            offsets,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read ``lengths`` bytes, capped at eight, from each start offset as a little-endian uint64."""
        blocks = np.ndarray(len(self.raw), "<u8", self.raw + bytes(8), strides=1)
        return blocks[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]

    def lower(self) -> TextBatch:
        """Return the batch with ASCII letters lowercased, preserving byte offsets."""
        return TextBatch(self.raw.lower(), self.offsets)

    def matches(self, byte_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.raw.translate(byte_table), bool)

    def words(self, byte_table: bytes = NON_SPACE) -> TextSpans:
        """Return the maximal runs of bytes in a ``byte_class``, which must not include the newline."""
        boundaries = np.flatnonzero(np.diff(self.matches(byte_table), prepend=False))
        return TextSpans(self, boundaries[0::2].copy(), boundaries[1::2].copy())

    def lines(self) -> TextSpans:
        """Return the line spans, excluding newlines."""
        ends = np.flatnonzero(self.data == ord("\n"))
        return TextSpans(self, np.concatenate([[0], ends + 1])[:-1], ends)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return each text with the given byte ranges removed, or null if the text is unchanged.

        If a range includes a text's terminating newline, the newline before the range is removed from the text instead.
        """
        keep_mask = ~arrays.covered(len(self.raw), starts, ends)
        lengths = arrays.list_sums(keep_mask, self.offsets)
        remaining = pc.binary_slice(
            _binary_array(self.data[keep_mask], lengths), 0, -1
        ).view(pa.string())
        return pc.if_else(lengths < np.diff(self.offsets), remaining, None)


@dataclass
class TextSpans:
    """Sorted, non-overlapping byte ranges in a text batch, such as words or lines."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index at which each text's spans start."""
        return np.searchsorted(self.starts, self.texts.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return arrays.offsets_to_parent_indices(self.offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def heads(self) -> np.ndarray:
        """The prefix of each span, up to eight bytes, as a little-endian uint64."""
        return self.texts.read(self.starts, self.ends - self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span, computed in eight-byte blocks."""
        lengths = self.ends - self.starts
        hashes = arrays.mix64(self.heads) + lengths.view(np.uint64)
        long_indices = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_indices] - 1) // 8
        span_indices = np.repeat(long_indices, n_tail_blocks)
        block_offsets = 8 * arrays.expand_ranges(
            np.ones_like(n_tail_blocks), n_tail_blocks + 1
        )
        tail_blocks = self.texts.read(
            self.starts[span_indices] + block_offsets,
            lengths[span_indices] - block_offsets,
        )
        hashes[long_indices] = arrays.mix64(hashes[long_indices]) + arrays.list_hashes(
            tail_blocks, arrays.lengths_to_offsets(n_tail_blocks)
        )
        return arrays.mix64(hashes)

    def to_arrow(self) -> pa.Array:
        """Return the bytes of each span as an Arrow binary array."""
        span_mask = arrays.covered(len(self.texts.raw), self.starts, self.ends)
        return _binary_array(self.texts.data[span_mask], self.ends - self.starts)

    def ngrams(
        self, ngram_size: int, hashes: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every window of ``ngram_size`` consecutive spans within a single text.

        If given, ``hashes`` overrides the spans' own hashes.
        """
        ngram_hashes = arrays.window_hashes(
            self.hashes if hashes is None else hashes, ngram_size
        )
        start_indices = np.flatnonzero(
            self.owners[: len(ngram_hashes)] == self.owners[ngram_size - 1 :]
        )
        return start_indices, ngram_hashes[start_indices]


def _binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(arrays.lengths_to_offsets(lengths).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(data)]
    )


def distinct_hashes_per_text(
    text_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes of each text in a batch, truncated to 52 bits, as values and offsets."""
    keys = np.sort(text_indices.view(np.uint64) << _HASH_BITS | hashes >> TEXT_BITS)
    keys = keys[arrays.run_start_mask(keys)]
    return keys & (1 << _HASH_BITS) - 1, arrays.parent_indices_to_offsets(
        (keys >> _HASH_BITS).view(np.int64), n_texts
    )


def iter_text_batches(
    column: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[slice, TextBatch]]:
    """Split a column into batches of whole texts, yielding each batch with its source row slice."""
    byte_offsets = arrays.lengths_to_offsets(
        pc.binary_length(column).fill_null(0).to_numpy()
    )
    start = 0
    while start < len(column):
        stop = (
            np.searchsorted(byte_offsets, byte_offsets[start] + batch_bytes, "right")
            - 1
        )
        row_slice = slice(
            start, int(np.clip(stop, start + 1, start + (1 << TEXT_BITS)))
        )
        yield row_slice, TextBatch.of(column[row_slice])
        start = row_slice.stop


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def with_output_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add an operator's output columns without overwriting existing ones. Colliding names get a trailing underscore."""
    return df.withColumns(
        {unique_column_name(df, name): column for name, column in columns.items()}
    )


def make_text_udf(
    batch_fn: Callable[..., Fields], schema_ddl: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Wrap ``batch_fn(texts, *extra_arrays)`` in an Arrow UDF that returns one ``schema_ddl`` struct per text."""
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(column: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        result_batches = [
            pa.record_batch(
                batch_fn(texts, *(array[row_slice] for array in extra_arrays)),
                schema=arrow_schema,
            )
            for row_slice, texts in iter_text_batches(column, batch_bytes)
        ]
        return pa.concat_batches(result_batches).to_struct_array()

    # Mark as nondeterministic so Catalyst does not evaluate the UDF twice, for a downstream filter and the projection.
    udf = F.arrow_udf(process_batches, spark_schema).asNondeterministic()
    return lambda text_col, *extra_cols: udf(
        F.col(text_col).cast("string"), *extra_cols
    )


def with_text_fields(
    docs: DataFrame,
    batch_fn: Callable[..., Fields],
    schema_ddl: str,
    *extra_cols: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add a ``make_text_udf`` result's fields via ``with_output_columns``. A non-null ``text`` field replaces the text."""
    struct_col = unique_column_name(docs, "measured")
    result_df = docs.withColumn(
        struct_col,
        make_text_udf(batch_fn, schema_ddl, batch_bytes)("text", *extra_cols),
    )
    columns = {
        name: F.col(struct_col)[name]
        for name in result_df.schema[struct_col].dataType.names
    }
    if "text" in columns:
        result_df = result_df.withColumn(
            "text", F.coalesce(columns.pop("text"), "text")
        )
    return with_output_columns(result_df, columns).drop(struct_col)


def flat_map_texts(
    docs: DataFrame,
    batch_fn: Callable[[TextBatch], tuple[np.ndarray, Fields]],
    schema_ddl: str,
) -> DataFrame:
    """Map each text to zero or more rows. ``batch_fn(texts)`` returns each row's text index and ``schema_ddl`` fields.

    Each output row also includes all columns of its source document except ``text``.
    """
    passthrough_schema = docs.drop("text").schema
    spark_schema = StructType(
        [*passthrough_schema.toNullable(), *StructType.fromDDL(schema_ddl)]
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_batches(batch["text"]):
                text_indices, columns = batch_fn(texts)
                passthrough_columns = {
                    name: batch[name][row_slice].take(text_indices)
                    for name in passthrough_schema.names
                }
                yield pa.record_batch(
                    {**passthrough_columns, **columns}, schema=arrow_schema
                )

    return docs.withColumn("text", F.col("text").cast("string")).mapInArrow(
        expand_batches, spark_schema
    )
