"""Exact BPE token counting, with a fast path that skips merging for pre-tokens known to encode as a single token."""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from keyturn.llm import arrays
from keyturn.llm.pre_tokens import split_pre_tokens
from keyturn.llm.texts import Fields, TextSpans, TextBatch, with_text_fields

_BATCH_BYTES = 8 << 20
# Vectorized merging takes one pass per merge, so longer pre-tokens are tokenized individually by the library.
_MAX_VECTORIZED_BYTES = 32

# A byte-level vocabulary maps printable bytes to themselves, and the rest, in order, to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_UNICODE = {
    byte: 0x100 + index
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}


def _bytes_to_vocab_string(pre_token: bytes) -> str:
    return pre_token.decode("latin-1").translate(_BYTE_TO_UNICODE)


def _vocab_string_to_bytes(string: str) -> bytes:
    return string.translate(_UNICODE_TO_BYTE).encode("latin-1", errors="ignore")


def find_whole_tokens(tokenizer: Tokenizer) -> set[bytes]:
    """Return the vocabulary entries that encode as a single token in isolation.

    Vocabulary membership is not sufficient, because the merge order may never produce the entry.
    """
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    candidates = {
        _vocab_string_to_bytes(token.removesuffix(model.end_of_word_suffix or ""))
        for token in vocabulary
    }
    return {
        token
        for token in candidates
        if len(model.tokenize(_bytes_to_vocab_string(token))) == 1
    }


class TokenCounter:
    """Counts tokens with a byte-level BPE tokenizer, using lookup tables precomputed before the scan."""

    def __init__(self, path: str | Path) -> None:
        """Load a ``tokenizers`` JSON file on the driver. Executors do not need a copy of the file."""
        self._tokenizer = Tokenizer.from_file(str(path))
        config = json.loads(self._tokenizer.to_str())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_byte_level = (
            pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
            == "ByteLevel"
        )
        if (
            model["type"] != "BPE"
            or model["dropout"]
            or model["continuing_subword_prefix"]
            or not is_byte_level
        ):
            raise ValueError(
                f"{path} is not a BPE tokenizer over bytes, without dropout or prefixes"
            )
        unsupported_flags = [
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if config["normalizer"] else []),
        ]
        if any(
            token[flag] or "\n" in token["content"]
            for token in added_tokens
            for flag in unsupported_flags
        ):
            raise ValueError(
                f"{path} has added tokens that do not match literally within a line"
            )

        added_literals = sorted(
            (token["content"].encode() for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile(b"|".join(map(re.escape, added_literals)) or b"(?!)")
        self._plain = (
            pre_tokenizer.get("use_regex")
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
        )
        self._whole = pa.array(find_whole_tokens(self._tokenizer), pa.binary())
        vocab = model["vocab"]
        suffixes = ("", model["end_of_word_suffix"] or "")
        self._byte_ids = np.array(
            [
                [
                    vocab.get(_bytes_to_vocab_string(bytes([byte])) + suffix, -1)
                    for byte in range(256)
                ]
                for suffix in suffixes
            ]
        )
        self._pairs = pa.array(
            [vocab[left] << 32 | vocab[right] for left, right in model["merges"]],
            pa.int64(),
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in model["merges"]], np.int64
        )

    def count(self, texts: TextBatch) -> Fields:
        match_bounds = np.array(
            [match.span() for match in self._added.finditer(texts.raw)], np.int64
        ).reshape(-1, 2)
        added_spans = TextSpans(texts, *match_bounds.T)
        pre_tokens, offsets = self._pre_tokens(texts, added_spans)
        encoded = pre_tokens.dictionary_encode()
        is_whole = pc.is_in(encoded.dictionary, self._whole).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(is_whole), np.int64)
        indices = encoded.indices.to_numpy()
        counts[~is_whole] = self._merged_lengths(encoded.dictionary.filter(~is_whole))
        return {
            "n_bytes": np.diff(texts.offsets) - 1,
            "n_tokens": arrays.list_sums(counts[indices], offsets) + added_spans.counts,
            "n_whole_tokens": arrays.list_sums(is_whole[indices], offsets)
            + added_spans.counts,
        }

    def _pre_tokens(
        self, texts: TextBatch, added_spans: TextSpans
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the bytes of each text's pre-tokens, excluding added tokens, as values and offsets."""
        skip_mask = arrays.covered(len(texts.raw), added_spans.starts, added_spans.ends)
        skip_mask[texts.offsets[1:] - 1] = True
        if self._plain:
            spans = split_pre_tokens(texts, skip_mask)
            return spans.to_arrow(), spans.offsets
        segments = TextSpans(
            texts, *np.flatnonzero(np.diff(skip_mask, prepend=True)).reshape(-1, 2).T
        )
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        strings = (
            segment.decode(errors="replace")
            for segment in segments.to_arrow().to_pylist()
        )
        splits = [
            pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text) if normalizer else text
            )
            for text in strings
        ]
        values = pa.array(
            [_vocab_string_to_bytes(string) for parts in splits for string, _ in parts],
            pa.binary(),
        )
        return (
            values,
            arrays.lengths_to_offsets([len(parts) for parts in splits])[
                segments.offsets
            ],
        )

    def _merged_lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count the tokens in each pre-token. Each pass applies its best-ranked merge, taking the leftmost on ties."""
        batch = TextBatch.of(pre_tokens)
        lengths = np.diff(batch.offsets) - 1
        data = np.delete(batch.data, batch.offsets[1:] - 1)
        offsets = arrays.lengths_to_offsets(lengths)
        parents = arrays.offsets_to_parent_indices(offsets)
        symbols = self._byte_ids[
            np.roll(arrays.run_start_mask(parents), -1).astype(int), data
        ]
        use_fallback = (lengths > _MAX_VECTORIZED_BYTES) | (
            arrays.list_sums(symbols < 0, offsets) > 0
        )
        lengths[use_fallback] = [
            len(self._tokenizer.model.tokenize(_bytes_to_vocab_string(t)))
            for t in pre_tokens.filter(use_fallback).to_pylist()
        ]

        parents, symbols, no_merge_rank = (
            parents[~use_fallback[parents]],
            symbols[~use_fallback[parents]],
            len(self._pairs),
        )
        while len(symbols):
            starts = np.flatnonzero(arrays.run_start_mask(parents))
            ranks = (
                pc.index_in(symbols << 32 | np.roll(symbols, -1), self._pairs)
                .fill_null(no_merge_rank)
                .to_numpy()
            )
            sort_keys = ranks.astype(np.int64) << 32 | np.arange(len(symbols))
            sort_keys[starts - 1] = no_merge_rank << 32
            best_ranks, positions = np.divmod(
                np.minimum.reduceat(sort_keys, starts), 1 << 32
            )
            can_merge = best_ranks < no_merge_rank
            keep_mask = np.repeat(can_merge, np.diff(starts, append=len(symbols)))
            positions = positions[can_merge]
            symbols[positions], keep_mask[positions + 1] = (
                self._merged_ids[best_ranks[can_merge]],
                False,
            )
            lengths[parents[positions]] -= 1
            parents = parents[keep_mask]
            symbols = symbols[keep_mask]
        return lengths


def with_token_counts(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``n_whole_tokens`` (tokens that needed no merging) for each full text.

    Counts match the ``tokenizers`` library without padding, truncation or special tokens around the text.
    An added token within a text counts as one token. Rows are not deduplicated, and a null or empty text gets
    zero for all three counts. No shuffle is needed. A new column gets a trailing underscore if its name is taken.
    """
    schema = "n_bytes long, n_tokens long, n_whole_tokens long"
    return with_text_fields(
        docs, TokenCounter(tokenizer_file).count, schema, batch_bytes=_BATCH_BYTES
    )
