"""Encode texts as token ids with the ``tokenizers`` library."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tierline.llm.batches import make_list_array, sizes_to_offsets, to_numpy
from tierline.llm.words import Words

# If word-by-word and whole-text encoding agree on these texts, the tokenizer treats words independently.
_PROBE_TEXTS = [
    "The cat's hat, isn't it?  Twice.\tTabbed\r\nand broken\x0b\x0c",
    " leading and trailing ",
    "Déjà vu: naïve é ́accents; ΟΔΟΣ ΟΔΟΣ. İstanbul!",
    "12 34.5, x2. (brackets). ~ a~b ... wait!? 日本語 の文。 <|endoftext|> done.",
    "",
]
# Trailing punctuation is looked up separately so that "word", "word," and "word." share one cache entry.
_CLOSING_PUNCTUATION = r"([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?]+)$"
# Uncached words are joined with this delimiter and encoded in batches.
_DELIMITER = "~"
_WORD_BATCH_SIZE = 256
# Limit cache entries because every chunk of texts scans them all, and bytes because word length is unbounded.
_MOST_REMEMBERED = 500_000
_MOST_REMEMBERED_BYTES = 16 << 20


class Encoder:
    """Encodes whole texts, without special tokens, truncation or padding.

    Most words in a corpus are repeats. If the tokenizer treats words independently, their token ids
    are cached and only new words are encoded, which gives the same ids several times faster.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider = self._encode([_DELIMITER])[0].as_py()
        self._words, self._ids = pa.array([], pa.string()), self._encode([])
        self.remembers = self._encode_by_words(pa.array(_PROBE_TEXTS)).equals(
            self._encode(_PROBE_TEXTS)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        return (
            self._encode_by_words(texts.cast(pa.string()))
            if self.remembers
            else self._encode(texts.to_pylist())
        )

    def _encode(self, texts: list[str]) -> pa.ListArray:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return make_list_array(
            sizes_to_offsets(list(map(len, ids))),
            np.fromiter(chain.from_iterable(ids), np.int32),
        )

    def _encode_by_words(self, texts: pa.Array) -> pa.ListArray:
        words = Words.split(texts)
        pre_tokens = Words.split(
            pc.replace_substring_regex(words.vocabulary, _CLOSING_PUNCTUATION, r"\1 \2")
        )
        return _assemble_token_ids(
            words, _assemble_token_ids(pre_tokens, self._look_up(pre_tokens.vocabulary))
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for distinct words, encoding and caching any cache misses."""
        while (
            len(self._words) > _MOST_REMEMBERED
            or self._words.nbytes + self._ids.nbytes > _MOST_REMEMBERED_BYTES
        ):
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        word_indices = to_numpy(pc.index_in(self._words, words).fill_null(-1))
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_words = to_numpy(misses).tolist()
        ids = [
            self._encode_words(new_words[start : start + _WORD_BATCH_SIZE])
            for start in range(0, len(misses), _WORD_BATCH_SIZE)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, *ids])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words as one delimited text to halve the cost, or separately if the delimiter is ambiguous."""
        ids = to_numpy(self._encode([f" {_DELIMITER} ".join([*words, ""])]).flatten())
        delimiter_positions = np.flatnonzero(np.isin(ids, self._divider))
        if len(self._divider) != 1 or len(delimiter_positions) != len(words):
            return self._encode(words)
        return make_list_array(
            np.append(0, delimiter_positions - np.arange(len(words))),
            np.delete(ids, delimiter_positions),
        )


def _assemble_token_ids(words: Words, ids: pa.ListArray) -> pa.ListArray:
    """Assemble each text's token ids from the token ids of its vocabulary entries."""
    ids_per_word = ids.take(words.codes)
    return make_list_array(
        to_numpy(ids_per_word.offsets)[words.offsets], ids_per_word.values
    )
