"""A noisy-OR classifier over words and word prefixes.

A single offensive word makes a text offensive regardless of its length, so each word has its own
probability of triggering a positive label, and a text is negative only if no word triggers. Most
words have zero probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm import batches
from tierline.llm.batches import to_numpy
from tierline.llm.words import Words, join_with_spaces, normalise_texts

_PREFIX_LENGTHS = range(4, 9)
# Approximate number of new terms per text that could correlate with the labels by chance.
_NOISE_TERMS_PER_TEXT = 20
# A text with more predictive words than this is likely duplicated, which makes all its rare words look predictive.
_MAX_INDEPENDENT_WORDS = 10
# Weight of a word's prior (the probability of its matching term), as a pseudo-count of documents.
_PRIOR_DOCUMENTS = 3.0
_EM_STEPS = 50


@dataclass(frozen=True)
class Lexicon:
    """Probabilities per term (a word or a prefix such as ``idiot*``) and a background rate for texts with no match."""

    chances: dict[str, float]
    background: float

    def word_chances(self, words: pa.Array) -> np.ndarray:
        """Return the probability of the most specific matching term for each word."""
        terms, word_ids = _expand_terms(words)
        term_ids = to_numpy(
            pc.index_in(terms, pa.array(self.chances, terms.type)).fill_null(-1)
        )
        matched_word_ids, first_match = np.unique(
            word_ids[term_ids >= 0], return_index=True
        )
        probs = np.zeros(len(words))
        probs[matched_word_ids] = np.array(list(self.chances.values()))[
            term_ids[term_ids >= 0][first_match]
        ]
        return probs

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is positive. Repeated words count once."""
        words, probs = self._telling_words(texts)
        log_prob_negative = np.bincount(
            batches.offsets_to_parent_indices(words.offsets),
            np.log1p(-probs[words.codes]),
            len(texts),
        )
        return pa.array(1 - (1 - self.background) * np.exp(log_prob_negative))

    def evidence(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct words with non-zero probability, sorted and joined by spaces."""
        words, _ = self._telling_words(texts)
        return join_with_spaces(words.vocabulary.take(words.codes), words.offsets)

    def _telling_words(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        words = Words.split(normalise_texts(texts))
        probs = self.word_chances(words.vocabulary)
        predictive_ids = np.flatnonzero(probs)
        predictive_ids = predictive_ids[
            to_numpy(pc.sort_indices(words.vocabulary.take(predictive_ids)))
        ]
        rank = np.zeros(len(probs), np.int64)
        rank[predictive_ids] = np.arange(len(predictive_ids))
        positions = np.flatnonzero(probs[words.codes])
        text_ids, codes = _distinct_pairs(
            np.searchsorted(words.offsets, positions, "right") - 1,
            rank[words.codes[positions]],
        )
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return (
            Words(words.vocabulary.take(predictive_ids), codes, offsets),
            probs[predictive_ids],
        )


def fit_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Fit a lexicon on a DataFrame of bounded size with ``text`` and boolean ``positive`` columns.

    Spark counts all terms and selects up to ``max_terms`` candidates that occur mostly in positive texts.
    Only words matching a candidate are collected to the driver for term selection and word weighting.
    """
    candidate_terms = (
        batches.map_texts(
            examples, _count_terms, "term string, texts long, positives long"
        )
        .groupBy("term")
        .agg(F.expr("sum(texts) AS texts"), F.expr("sum(positives) AS positives"))
        .filter("positives > 2 AND 2 * positives > texts")
        .orderBy(F.expr("positives * positives / texts").desc(), "term")
        .limit(max_terms)
    )
    candidate_lexicon = Lexicon(
        dict.fromkeys(candidate_terms.toArrow()["term"].to_pylist(), 0.5), 0.0
    )
    evidence = batches.apply_text_udf(candidate_lexicon.evidence, "string").alias(
        "evidence"
    )
    evidence_counts = (
        examples.select(evidence, "positive")
        .groupBy("evidence", "positive")
        .count()
        .toArrow()
    )
    evidence_counts = evidence_counts.sort_by(
        [("evidence", "ascending"), ("positive", "ascending")]
    )
    words = Words.split(evidence_counts["evidence"].combine_chunks())
    text_counts = evidence_counts["count"].to_numpy()
    positive_counts = text_counts * evidence_counts["positive"].to_numpy()
    selected = _select_terms(words, text_counts, positive_counts)
    initial_lexicon = Lexicon(
        selected.chances | _find_predictive_words(words, text_counts, positive_counts),
        selected.background,
    )
    return _fit_word_probabilities(initial_lexicon, words, text_counts, positive_counts)


def _expand_terms(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Expand words into terms, from whole words to shortest prefixes, with each term's source word index."""
    lengths = to_numpy(pc.utf8_length(words))
    terms, word_ids = [words], [np.arange(len(words))]
    for length in reversed(_PREFIX_LENGTHS):
        word_ids.append(np.flatnonzero(lengths > length))
        terms.append(
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words.take(word_ids[-1]), 0, length), "*", ""
            )
        )
    return pa.concat_arrays(terms), np.concatenate(word_ids)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = batches.distinct(first << 32 | second)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _term_occurrences(words: Words) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the term vocabulary and the distinct (text index, term index) pairs as parallel arrays."""
    terms, source_word_ids = _expand_terms(words.vocabulary)
    encoded = terms.dictionary_encode()
    terms_per_word = np.bincount(source_word_ids)
    term_ids_by_word = to_numpy(encoded.indices)[
        np.argsort(source_word_ids, kind="stable")
    ]
    text_ids, word_ids = _distinct_pairs(
        batches.offsets_to_parent_indices(words.offsets), words.codes
    )
    term_ids = term_ids_by_word[
        batches.ranges(
            batches.sizes_to_offsets(terms_per_word)[word_ids], terms_per_word[word_ids]
        )
    ]
    return encoded.dictionary, *_distinct_pairs(
        np.repeat(text_ids, terms_per_word[word_ids]), term_ids
    )


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    terms, text_ids, term_ids = _term_occurrences(
        Words.split(normalise_texts(batch["text"]))
    )
    positive_counts = np.bincount(
        term_ids[to_numpy(batch["positive"])[text_ids]], minlength=len(terms)
    )
    return pa.record_batch(
        {"term": terms, "texts": np.bincount(term_ids), "positives": positive_counts}
    )


def _log_likelihood(positive_counts: np.ndarray, text_counts: np.ndarray) -> np.ndarray:
    """Return the Bernoulli log-likelihood of the labels at the observed positive rate."""
    return sum(
        count * np.log(np.maximum(count, 1) / np.maximum(text_counts, 1))
        for count in (positive_counts, text_counts - positive_counts)
    )


def _min_gain_threshold(text_counts: np.ndarray) -> float:
    """Estimate the highest gain that an uninformative term would reach by chance."""
    return float(np.log(_NOISE_TERMS_PER_TEXT * (text_counts.sum() + 1)))


def _likelihood_gains(
    positive_freq: np.ndarray,
    doc_freq: np.ndarray,
    total_positives: int,
    total_texts: int,
) -> np.ndarray:
    """Return the log-likelihood gain of splitting on each term, or 0 if it does not predict a positive label."""
    split_log_likelihood = _log_likelihood(positive_freq, doc_freq) + _log_likelihood(
        total_positives - positive_freq, total_texts - doc_freq
    )
    is_predictive = (2 * positive_freq > doc_freq) & (
        positive_freq * total_texts > doc_freq * total_positives
    )
    return np.where(
        is_predictive,
        split_log_likelihood - _log_likelihood(total_positives, total_texts),
        0,
    )


def _find_predictive_words(
    words: Words, text_counts: np.ndarray, positive_counts: np.ndarray
) -> dict[str, float]:
    """Find words shared by many independent positive texts, even if they co-occur with other predictive words."""
    text_ids = batches.offsets_to_parent_indices(words.offsets)
    word_ids = words.codes
    vocab_size = len(words.vocabulary)
    negative_freq = np.bincount(
        word_ids, (text_counts - positive_counts)[text_ids], vocab_size
    )

    def meets_min_gain(positive_freq: np.ndarray, min_gain: float) -> np.ndarray:
        return (
            _likelihood_gains(
                positive_freq,
                positive_freq + negative_freq,
                positive_counts.sum(),
                text_counts.sum(),
            )
            >= min_gain
        )

    is_predictive = meets_min_gain(
        np.bincount(word_ids, positive_counts[text_ids], vocab_size),
        _min_gain_threshold(text_counts),
    )
    is_independent = (positive_counts > 0) & (
        np.bincount(text_ids, is_predictive[word_ids], len(text_counts))
        <= _MAX_INDEPENDENT_WORDS
    )
    positive_freq = np.bincount(word_ids, is_independent[text_ids], vocab_size)
    # Use a stricter threshold because a few duplicates may still be counted as independent texts.
    is_significant = meets_min_gain(
        positive_freq, 1.5 * _min_gain_threshold(text_counts)
    )
    probs = (positive_freq + 0.5) / (positive_freq + negative_freq + 1)
    return dict(
        zip(
            words.vocabulary.filter(is_significant).to_pylist(),
            probs[is_significant].tolist(),
        )
    )


def _select_terms(
    words: Words, text_counts: np.ndarray, positive_counts: np.ndarray
) -> Lexicon:
    """Greedily select the term with the highest gain on uncovered texts until no term meets the threshold.

    This avoids selecting rare words that merely co-occur with insults in a heavily duplicated text.
    """
    terms, text_ids, term_ids = _term_occurrences(words)
    uncovered = np.ones(len(text_counts), bool)
    probs = {}
    while True:
        total_texts = text_counts[uncovered].sum()
        total_positives = positive_counts[uncovered].sum()
        doc_freq, positive_freq = (
            np.bincount(term_ids, counts[text_ids], len(terms))
            for counts in (text_counts, positive_counts)
        )
        gains = _likelihood_gains(positive_freq, doc_freq, total_positives, total_texts)
        if gains.max(initial=0) < _min_gain_threshold(text_counts):
            # Smooth the background rate so that texts default to negative when there are no labels.
            return Lexicon(probs, float((total_positives + 0.1) / (total_texts + 1)))
        best = gains.argmax()
        probs[terms[best].as_py()] = float(
            (positive_freq[best] + 0.5) / (doc_freq[best] + 1)
        )
        uncovered[text_ids[term_ids == best]] = False
        text_ids, term_ids = (
            text_ids[uncovered[text_ids]],
            term_ids[uncovered[text_ids]],
        )


def _fit_word_probabilities(
    lexicon: Lexicon, words: Words, text_counts: np.ndarray, positive_counts: np.ndarray
) -> Lexicon:
    """Fit per-word probabilities by expectation-maximisation, down-weighting harmless words with an offensive prefix."""
    prior = probs = lexicon.word_chances(words.vocabulary)
    has_prior = prior[words.codes] > 0
    text_ids = batches.offsets_to_parent_indices(words.offsets)[has_prior]
    word_ids = words.codes[has_prior]
    doc_freq = np.bincount(word_ids, text_counts[text_ids], len(prior))
    for _ in range(_EM_STEPS):
        scores = 1 - (1 - lexicon.background) * np.exp(
            np.bincount(text_ids, np.log1p(-probs[word_ids]), len(text_counts))
        )
        expected_counts = probs * np.bincount(
            word_ids, (positive_counts / scores)[text_ids], len(prior)
        )
        probs = (expected_counts + _PRIOR_DOCUMENTS * prior) / (
            doc_freq + _PRIOR_DOCUMENTS
        )
    word_probs = dict(
        zip(words.vocabulary.filter(prior > 0).to_pylist(), probs[prior > 0].tolist())
    )
    return Lexicon(lexicon.chances | word_probs, lexicon.background)
