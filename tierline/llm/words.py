"""Tokenisation and hashing for batches of text."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tierline.llm.batches import make_list_array, sizes_to_offsets, to_numpy

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

# Matches scripts written without spaces (captured), and any other non-ASCII, non-word character.
_UNICODE_SEPARATOR = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pN\pM]"
_ASCII_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


class Words(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        words, offsets = split_on_whitespace(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, to_numpy(encoded.indices), offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        return hash_strings(self.vocabulary)[self.codes]


def ascii_lower(text: str | Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened non-empty tokens with per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    tokens = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return tokens.flatten(), sizes_to_offsets(
        to_numpy(tokens.value_lengths().fill_null(0))
    )


def join_with_spaces(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join each list of words into a space-separated string."""
    return pc.binary_join(make_list_array(offsets, words), pa.scalar(" ", words.type))


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts, replace punctuation with spaces, and pad Chinese and Japanese characters with spaces."""
    data, offsets = utf8_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_SEPARATOR, r" \1 ")
    )
    return _from_bytes(data.tobytes().translate(_ASCII_SEPARATORS), offsets)


def normalise_short_texts(texts: pa.Array) -> pa.Array:
    """Normalise short texts like ``normalise_texts``, with a fast path when no non-ASCII character needs changing."""
    data, offsets = utf8_bytes(texts)
    non_ascii_indices = np.flatnonzero(data > 127)
    if 4 * len(non_ascii_indices) > len(data):
        return normalise_texts(texts)
    non_ascii = _from_bytes(
        data.take(non_ascii_indices), non_ascii_indices.searchsorted(offsets)
    )
    slow_mask = pc.or_(
        pc.not_equal(pc.utf8_lower(non_ascii), non_ascii),
        pc.match_substring_regex(non_ascii, _UNICODE_SEPARATOR),
    )
    fast_result = _from_bytes(
        data.tobytes().translate(_ASCII_SEPARATORS.lower()), offsets
    )
    return pc.replace_with_mask(
        fast_result, slow_mask, normalise_texts(texts.filter(slow_mask))
    )


def collapse_spaces(texts: pa.Array) -> pa.Array:
    """Trim leading and trailing spaces and collapse consecutive spaces into one."""
    data, offsets = utf8_bytes(pc.ascii_trim(texts, " "))
    is_space = data == 32
    keep_mask = np.ones(len(data), bool)
    keep_mask[1:] = ~(is_space[1:] & is_space[:-1])
    return _from_bytes(
        filter_bytes(data, keep_mask),
        offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets),
    )


def filter_bytes(data: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return ``data[mask]`` using Arrow, which is faster than NumPy when the mask selects long runs."""
    bitmap = pa.py_buffer(np.packbits(mask, bitorder="little"))
    return (
        pa.array(data)
        .filter(pa.Array.from_buffers(pa.bool_(), len(data), [None, bitmap]))
        .to_numpy()
    )


def _from_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their byte offsets."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit xxHash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_numpy(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def digest_strings(strings: pa.Array) -> pa.Array:
    """Return the 128-bit xxHash of each string, wide enough to make collisions negligible in any corpus."""
    return pa.array(
        list(map(xxhash.xxh3_128_digest, to_numpy(strings.cast(pa.binary())))),
        pa.binary(),
    )


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the polynomial hash of each sliding window of ``window_size`` hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    windows = hashes[:num_windows].copy()
    for shift in range(1, window_size):
        windows *= HASH_BASE
        windows += hashes[shift : shift + num_windows]
    return windows


def random_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate reproducible random odd 64-bit multipliers, one per hash function."""
    return np.random.PCG64(seed).random_raw(count) | np.uint64(1)
