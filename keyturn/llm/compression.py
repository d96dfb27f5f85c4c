"""A language-agnostic quality filter, based on prose of similar length having a similar compression ratio.

Multi-byte scripts compress much better, so texts are only compared with others of the same *width* (bytes per character).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyturn.llm import arrays
from keyturn.llm.texts import Fields, TextBatch, byte_class, with_text_fields


class RatioBand(NamedTuple):
    """The minimum and maximum expected compression ratio (compressed size / raw size) for text of ``n_bytes``.

    The band applies to text with ``width`` bytes per character, rounded to the nearest 0.5. A band without a width is
    the fallback for any width that has no bands of its own.
    """

    n_bytes: int
    least: float
    greatest: float
    width: float | None = None


# Wide enough for any prose at Zstandard level 3, so they only catch obvious junk; use ``fit_bands`` to tighten them for
# a corpus. Longer texts compress better, and the shortest ones grow because of the frame header.
PROSE_BANDS = (
    RatioBand(64, 0.50, 1.20),
    RatioBand(256, 0.36, 0.92),
    RatioBand(1024, 0.28, 0.74),
    RatioBand(4096, 0.22, 0.68),
    RatioBand(65_536, 0.15, 0.62),
    RatioBand(1_048_576, 0.12, 0.60),
)

# Histogram resolution: buckets per doubling of the length, and per unit of the compression ratio.
_LENGTH_STEPS = 16
_RATIO_STEPS = 1000
# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_SCALE = 1.4826
# Extrapolation uses a power law in length, estimated from the last few bins. Its exponent is capped so noise cannot flatten it.
_TREND_BINS = 4
_FLATTEST_TREND = -0.05
_TREND_OF_ONE_BIN = -0.2
_CONTINUATION_BYTES = byte_class(rb"[\x80-\xBF]")


def _compression_ratios(
    texts: TextBatch, starts: np.ndarray, ends: np.ndarray, level: int
) -> np.ndarray:
    compress = zstandard.ZstdCompressor(level=level, write_content_size=False).compress
    raw = memoryview(texts.raw)
    compressed_sizes = [
        len(compress(raw[start:end]))
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    return np.array(compressed_sizes) / np.maximum(ends - starts, 1)


def _bytes_per_char(
    texts: TextBatch, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    continuation_positions = np.flatnonzero(texts.matches(_CONTINUATION_BYTES))
    n_chars = (
        ends
        - starts
        - (
            np.searchsorted(continuation_positions, ends)
            - np.searchsorted(continuation_positions, starts)
        )
    )
    return np.rint(2 * (ends - starts) / n_chars.clip(1)).clip(2, 8) / 2


def _out_of_band_masks(
    ratios: np.ndarray,
    n_bytes: np.ndarray,
    widths: np.ndarray,
    bands: Sequence[RatioBand],
) -> np.ndarray:
    """Return two stacked masks: the ratios below, and the ratios above, the band for their length and width."""
    masks = np.zeros((2, len(ratios)), bool)
    fallback_bands = [band for band in bands if band.width is None]
    for width in np.unique(widths):
        if (
            width_bands := [band for band in bands if band.width == width]
            or fallback_bands
        ):
            lengths, *limits = np.array(sorted(band[:3] for band in width_bands)).T
            eligible = np.flatnonzero((widths == width) & (n_bytes >= lengths[0]))
            min_ratios, max_ratios = (
                np.interp(np.log(n_bytes[eligible]), np.log(lengths), limit)
                for limit in limits
            )
            masks[:, eligible] = (
                ratios[eligible] < min_ratios,
                ratios[eligible] > max_ratios,
            )
    return masks


def _build_ratio_histogram(docs: DataFrame, level: int) -> list[np.ndarray]:
    """Return the width, log2 length, ratio and distinct text count of each histogram bucket, sorted by length."""

    def compute_metrics(texts: TextBatch) -> Fields:
        bounds = texts.offsets[:-1], texts.offsets[1:] - 1
        return {
            "n_bytes": bounds[1] - bounds[0],
            "ratio": _compression_ratios(texts, *bounds, level),
            "width": _bytes_per_char(texts, *bounds),
        }

    texts = docs.select("text", F.xxhash64("text").alias("digest"))
    metrics = with_text_fields(
        texts, compute_metrics, "n_bytes long, ratio double, width double"
    )
    bucketed = metrics.filter(F.col("n_bytes") >= PROSE_BANDS[0].n_bytes).select(
        "width",
        (F.round(F.log2("n_bytes") * _LENGTH_STEPS) / _LENGTH_STEPS).alias("length"),
        (F.round(F.col("ratio") * _RATIO_STEPS) / _RATIO_STEPS).alias("ratio"),
        "digest",
    )
    histogram = (
        bucketed.distinct().groupBy("width", "length", "ratio").count().toArrow()
    )
    return [
        column.to_numpy()
        for column in histogram.sort_by(
            [("length", "ascending"), ("ratio", "ascending")]
        )
    ]


def _length_bins(
    lengths: np.ndarray, counts: np.ndarray, min_texts: int
) -> list[slice]:
    """Group consecutive buckets into bins that span at least half a doubling of length and hold at least ``min_texts`` texts."""
    cumulative_counts = arrays.lengths_to_offsets(counts)
    bins = []
    start = 0
    while (
        min_end := np.searchsorted(
            cumulative_counts, cumulative_counts[start] + min_texts
        )
    ) < len(cumulative_counts):
        end = np.searchsorted(
            lengths,
            max(lengths[min_end - 1], lengths[start] + 0.5 - 1 / _LENGTH_STEPS),
            "right",
        )
        bins.append(slice(start, end))
        start = end
    return bins


def fit_bands(
    docs: DataFrame,
    *,
    below: float = 4.0,
    above: float = 8.0,
    min_texts: int = 30,
    level: int = 3,
) -> tuple[RatioBand, ...]:
    """Fit compression ratio bands to all of ``docs``, which must be mostly prose. Only hashes and numbers are shuffled.

    For each width and length bin, the band runs from ``below`` standard deviations under the median ratio to ``above``
    over it. The standard deviation is estimated from the median absolute deviation, which is robust to junk. The
    default upper margin is larger because names, numbers and quotations raise the ratio of good text.

    Each bin is widened until it has ``min_texts`` texts, and bands are extrapolated beyond the outermost bins. A width
    with too few texts for one bin falls back to ``PROSE_BANDS``. Duplicate texts count once; null, empty and very short
    texts are ignored.
    """
    if min_texts < 1:
        raise ValueError("min_texts must be at least 1")
    widths, *histogram_columns = _build_ratio_histogram(docs, level)
    bands = list(PROSE_BANDS)
    for width in np.unique(widths).tolist():
        fitted = _fit_bands_for_width(
            *(column[widths == width] for column in histogram_columns),
            below,
            above,
            min_texts,
        )
        bands += [band._replace(width=width) for band in fitted]
    return tuple(bands)


def _fit_bands_for_width(
    lengths: np.ndarray,
    ratios: np.ndarray,
    counts: np.ndarray,
    below: float,
    above: float,
    min_texts: int,
) -> list[RatioBand]:
    if not (bins := _length_bins(lengths, counts, min_texts)):
        return []
    # Weight each length bucket equally within its bin, so near-duplicates of one text cannot dominate the median.
    _, length_indices = np.unique(lengths, return_inverse=True)
    weights = counts / np.bincount(length_indices, counts)[length_indices]

    def weighted_medians(values: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.quantile(
                    values[bin_slice],
                    0.5,
                    weights=weights[bin_slice],
                    method="inverted_cdf",
                )
                for bin_slice in bins
            ]
        )

    knots = weighted_medians(lengths)
    median_ratios = weighted_medians(ratios)
    deviations = np.abs(ratios - np.interp(lengths, knots, median_ratios))
    robust_stds = _MAD_SCALE * weighted_medians(deviations).clip(1 / _RATIO_STEPS)
    limits = np.column_stack(
        [median_ratios - below * robust_stds, median_ratios + above * robust_stds]
    ).tolist()
    fitted = [
        RatioBand(round(2**knot), *pair)
        for knot, pair in zip(knots, limits, strict=True)
    ]
    return _extrapolate_bands(fitted, median_ratios)


def _extrapolate_bands(
    fitted: list[RatioBand], median_ratios: np.ndarray
) -> list[RatioBand]:
    """Extend the fitted bands to cover the full length range of ``PROSE_BANDS``.

    Ratios fall with length at a diminishing rate. So after the last bin, the lower limit follows the power law of the
    last ``median_ratios`` and the upper limit is fixed. Before the first bin, the lower is fixed and the upper widens.
    """
    first = fitted[0]
    last = fitted[-1]
    trend_start = max(len(fitted) - 1 - _TREND_BINS, 0)
    log_span = np.log(last.n_bytes / fitted[trend_start].n_bytes)
    exponent = (
        min(
            np.log(median_ratios[-1] / median_ratios[trend_start]) / log_span,
            _FLATTEST_TREND,
        )
        if log_span
        else _TREND_OF_ONE_BIN
    )
    shorter_bands = [
        RatioBand(default.n_bytes, first.least, max(first.greatest, default.greatest))
        for default in PROSE_BANDS
        if default.n_bytes < first.n_bytes
    ]
    longer_bands = [
        RatioBand(
            default.n_bytes,
            float(last.least * (default.n_bytes / last.n_bytes) ** exponent),
            last.greatest,
        )
        for default in PROSE_BANDS
        if default.n_bytes > last.n_bytes
    ]
    return [*shorter_bands, *fitted, *longer_bands]


def with_compression_verdict(
    docs: DataFrame,
    bands: Sequence[RatioBand] = PROSE_BANDS,
    *,
    chunk_bytes: int = 2048,
    max_odd_share: float = 0.3,
    level: int = 3,
) -> DataFrame:
    """Classify each text by its Zstandard compression ratio, both overall and per chunk. Does not shuffle.

    Each ratio is compared with the band for its width and length, interpolated over log length. Checking
    chunks catches junk sections that the surrounding good text would mask. Adds these columns:

    - ``compression_ratio``: compressed size divided by raw size for the whole text;
    - ``repetitive_share`` and ``incompressible_share``: the fraction of bytes in chunks below and above their band;
    - ``compression_verdict``: ``repetitive`` (checked first) or ``incompressible`` if the whole text, or more than
      ``max_odd_share`` of it, is below or above its band respectively; otherwise ``ok``.

    Texts shorter than the first band are too short to classify and are ``ok``. So are null and empty texts, whose
    ratio is null. Each row is processed independently, including duplicates.
    If an output column name already exists, the new column gets a trailing underscore.
    """

    def classify_batch(texts: TextBatch) -> Fields:
        starts = texts.offsets[:-1]
        ends = texts.offsets[1:] - 1
        n_bytes = ends - starts
        ratios = _compression_ratios(texts, starts, ends, level)

        n_chunks = -(-n_bytes // chunk_bytes)
        chunk_starts = np.repeat(starts, n_chunks) + chunk_bytes * arrays.expand_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        chunk_sizes = np.minimum(np.repeat(ends, n_chunks) - chunk_starts, chunk_bytes)
        chunk_bounds = chunk_starts, chunk_starts + chunk_sizes
        chunk_masks = _out_of_band_masks(
            _compression_ratios(texts, *chunk_bounds, level),
            chunk_sizes,
            _bytes_per_char(texts, *chunk_bounds),
            bands,
        )
        shares = [
            arrays.list_sums(chunk_sizes * mask, arrays.lengths_to_offsets(n_chunks))
            / n_bytes.clip(1)
            for mask in chunk_masks
        ]

        violations = _out_of_band_masks(
            ratios, n_bytes, _bytes_per_char(texts, starts, ends), bands
        ) | (np.array(shares) > max_odd_share)
        return {
            "compression_ratio": pa.array(ratios, mask=n_bytes == 0),
            "repetitive_share": shares[0],
            "incompressible_share": shares[1],
            "compression_verdict": np.select(
                violations, ["repetitive", "incompressible"], "ok"
            ),
        }

    metrics_schema = (
        "compression_ratio double, repetitive_share double, incompressible_share double"
    )
    return with_text_fields(
        docs, classify_batch, f"{metrics_schema}, compression_verdict string"
    )
