r"""Vectorised pre-tokenization of a batch of texts, equivalent to the byte-level pre-tokenizer's regex:

's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from keyturn.llm import arrays
from keyturn.llm.texts import TextSpans, TextBatch

# One example each of the regex's letter, number and whitespace classes. Masked bytes get their own class, _UNSEEN.
_CHAR_CLASS_EXAMPLES = "a0\t"
_LETTER, _NUMBER, _SPACE, _OTHER, _UNSEEN = range(5)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


def _classify_char(character: str) -> int:
    """Return the character's class according to ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            char_class
            for char_class, example in enumerate(_CHAR_CLASS_EXAMPLES)
            if len(pre_tokenize(example + character)) == 1
        ),
        _OTHER,
    )


_BYTE_CHAR_CLASSES = bytes(_classify_char(chr(value)) for value in range(128)) + bytes(
    [_OTHER] * 128
)


def _classify_bytes(texts: TextBatch) -> np.ndarray:
    """Return, for each byte, the class of the UTF-8 character it belongs to."""
    classes = np.frombuffer(
        bytearray(texts.raw.translate(_BYTE_CHAR_CLASSES)), np.uint8
    )
    data = texts.data
    starts = np.flatnonzero(data >= 0xC0)
    lengths = 2 + (data[starts] >= 0xE0).astype(np.int64) + (data[starts] >= 0xF0)
    unique_chars, inverse = np.unique(texts.read(starts, lengths), return_inverse=True)
    char_classes = [
        _classify_char(packed.to_bytes(4, "little").decode(errors="replace")[0])
        for packed in unique_chars.tolist()
    ]
    classes.put(
        arrays.expand_ranges(starts, starts + lengths),
        np.repeat(np.array(char_classes, np.uint8)[inverse], lengths),
        mode="clip",
    )
    return classes


def split_pre_tokens(texts: TextBatch, skip_mask: np.ndarray) -> TextSpans:
    """Pre-tokenize the segments between the bytes set in ``skip_mask``, which must include the end of each text."""
    data, classes = texts.data, _classify_bytes(texts)
    classes[skip_mask] = _UNSEEN
    is_start = arrays.run_start_mask(classes)

    # Split off the last character of a whitespace run. If it is a plain space, it becomes the next token's prefix.
    last_whitespace = np.flatnonzero(
        (classes[:-1] == _SPACE) & is_start[1:] & (classes[1:] != _UNSEEN)
    )
    is_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation
    is_start[last_whitespace] = True

    for contraction in _CONTRACTION.finditer(texts.raw):
        start, end = contraction.span()
        if is_start[start] and not skip_mask[start:end].any():
            is_start[start + 1], is_start[end] = False, True

    boundaries = np.flatnonzero(is_start)
    token_indices = np.flatnonzero(~skip_mask[boundaries])
    return TextSpans(texts, boundaries[token_indices], boundaries[token_indices + 1])
