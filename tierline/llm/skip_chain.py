"""A skip-chain conditional random field (CRF) for PII tagging (Sutton and McCallum, 2004).

Chain edges connect adjacent tokens. Skip edges connect the highest-probability mention of a token to all
mentions with the same stem in the document, at any distance, so a name that follows a cue word once is
also detected elsewhere. The graph has cycles, so marginals are estimated with loopy belief propagation.

The label "none" has potential 1 on every node and edge. Clamping a token to that label is therefore
equivalent to removing it from the graph, so tokens far from any evidence are pruned.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np

from tierline.llm.batches import distinct, group_start_mask, ranges
from tierline.llm.pii_patterns import Span, find_pattern_spans
from tierline.llm.pii_tokens import (
    FEATURE_COUNT,
    GAP_KIND_COUNT,
    LAST_INNER_GAP,
    SHAPE_KIND_COUNT,
    Tokens,
    find_overlapping_tokens,
)

LABELS = ("none", "name", "secret", "phone", "id_number")

_NUM_PASSES = 6
# Include a token in the graph if its unary log-odds, or those of a token within _CONTEXT_RADIUS, exceed this.
_MIN_LOG_ODDS = -2.5
_CONTEXT_RADIUS = 5
# A mention gets skip edges if its PII probability under the linear chain alone exceeds this.
_MIN_ANCHOR_PROBABILITY = 0.3

_BATCH_SIZE = 25
_LEARNING_RATE = 0.5


class _Graph(NamedTuple):
    """Sorted token indices, with edge endpoints indexing into ``nodes``. Edges of the same kind share potentials."""

    nodes: np.ndarray
    left: np.ndarray
    right: np.ndarray
    kinds: np.ndarray


@dataclass(frozen=True, eq=False)
class SkipChainTagger:
    """A CRF tagger with unary log-potentials per feature and label, and pairwise ones per edge kind and label pair."""

    unary: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, Sequence[Span]]], epochs: int = 2
    ) -> "SkipChainTagger":
        """Train on a bounded list of (text, spans) examples by maximising the likelihood with AdaGrad."""
        num_labels = len(LABELS)
        tagger = cls(
            np.zeros((FEATURE_COUNT, num_labels)),
            np.zeros((GAP_KIND_COUNT + SHAPE_KIND_COUNT, num_labels, num_labels)),
        )
        weights = tagger.unary[:, 1:], tagger.pairwise[:, 1:, 1:]
        accumulators = [np.ones_like(weight) for weight in weights]
        for tokens, labels in [
            _label_tokens(batch) for batch in batched(examples, _BATCH_SIZE)
        ] * epochs:
            for weight, accumulator, gradient in zip(
                weights, accumulators, tagger._gradients(tokens, labels)
            ):
                accumulator += gradient**2
                weight += _LEARNING_RATE * gradient / np.sqrt(accumulator)
        return tagger

    def tag(
        self, texts: Sequence[str], pattern_spans: Sequence[Sequence[Span]]
    ) -> list[list[Span]]:
        """Predict PII spans for each text, excluding tokens already covered by ``pattern_spans``."""
        tokens = Tokens.of(texts, pattern_spans)
        scores = self._scores(tokens)
        graph = self._graph(
            tokens,
            scores,
            _context_tokens(
                tokens, np.flatnonzero(_max_entity_score(scores) > _MIN_LOG_ODDS)
            ),
        )
        labels = self._marginals(scores, graph)[0].argmax(axis=1) * (
            tokens.pattern[graph.nodes] == 0
        )
        tagged = graph.nodes[labels > 0]
        labels = labels[labels > 0]
        is_run_start = group_start_mask(
            tagged - np.arange(len(tagged))
        ) | group_start_mask(tokens.text[tagged])
        starts = np.flatnonzero(
            is_run_start
            | group_start_mask(labels)
            | (tokens.gap[tagged] > LAST_INNER_GAP)
        )
        spans = [[] for _ in texts]
        for start, end in pairwise([*starts, len(tagged)]):
            first, last = tagged[start], tagged[end - 1]
            span = Span(
                LABELS[labels[start]], int(tokens.start[first]), int(tokens.end[last])
            )
            spans[tokens.text[first]].append(span)
        return spans

    def _scores(self, tokens: Tokens) -> np.ndarray:
        """Compute the unary log-potential for each token and label."""
        weights = self.unary.astype(np.float32)
        return sum(
            weights.take(feature_ids, axis=0) for feature_ids in tokens.features
        ).take(tokens.context, axis=0)

    def _graph(self, tokens: Tokens, scores: np.ndarray, nodes: np.ndarray) -> _Graph:
        """Build a linear chain over ``nodes`` and extend it with skip edges to repeats of likely PII tokens."""
        pii_probs = (
            1 - self._marginals(scores, _build_chain_graph(tokens, nodes))[0][:, 0]
        )
        is_candidate = (pii_probs > _MIN_ANCHOR_PROBABILITY) & tokens.telling(nodes)
        anchors, repeats = _build_skip_edges(
            tokens, nodes[is_candidate], pii_probs[is_candidate]
        )
        chain = _build_chain_graph(
            tokens, distinct(np.concatenate([nodes, _context_tokens(tokens, repeats)]))
        )
        skip_edges = (
            *np.searchsorted(chain.nodes, [anchors, repeats]),
            GAP_KIND_COUNT + tokens.shape[repeats],
        )
        return _Graph(chain.nodes, *map(np.concatenate, zip(chain[1:], skip_edges)))

    def _marginals(
        self, scores: np.ndarray, graph: _Graph
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate node and edge marginals with sum-product message passing."""
        node_scores = scores[graph.nodes].astype(np.float64)
        potentials = np.exp(self.pairwise)[graph.kinds]
        beliefs = node_scores
        forward_msgs = backward_msgs = np.zeros((len(graph.kinds), len(LABELS)))
        for _ in range(_NUM_PASSES):
            from_left = _softmax(beliefs[graph.left] - backward_msgs)
            from_right = _softmax(beliefs[graph.right] - forward_msgs)
            forward_msgs = np.log(np.einsum("ei,eij->ej", from_left, potentials))
            backward_msgs = np.log(np.einsum("eij,ej->ei", potentials, from_right))
            beliefs = (
                node_scores
                + _scatter_sum(graph.right, forward_msgs, len(node_scores))
                + _scatter_sum(graph.left, backward_msgs, len(node_scores))
            )
        edge_beliefs = from_left[:, :, None] * potentials * from_right[:, None, :]
        return _softmax(beliefs), edge_beliefs / edge_beliefs.sum(
            axis=(1, 2), keepdims=True
        )

    def _gradients(
        self, tokens: Tokens, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the log-likelihood gradients as observed minus expected feature counts."""
        scores = self._scores(tokens)
        graph = self._graph(tokens, scores, np.arange(len(labels)))
        node_marginals, edge_marginals = self._marginals(scores, graph)
        node_marginals[graph.nodes, labels] -= 1
        edge_marginals[
            np.arange(len(edge_marginals)), labels[graph.left], labels[graph.right]
        ] -= 1
        unary_grad = sum(
            _scatter_sum(feature_ids[tokens.context], node_marginals, FEATURE_COUNT)
            for feature_ids in tokens.features
        )
        pairwise_grad = _scatter_sum(
            graph.kinds,
            edge_marginals.reshape(-1, len(LABELS) ** 2),
            len(self.pairwise),
        )
        return (
            -unary_grad[:, 1:],
            -pairwise_grad.reshape(self.pairwise.shape)[:, 1:, 1:],
        )


def _label_tokens(
    examples: Sequence[tuple[str, Sequence[Span]]],
) -> tuple[Tokens, np.ndarray]:
    texts = [text for text, _ in examples]
    tokens = Tokens.of(texts, [list(find_pattern_spans(text)) for text in texts])
    labels = np.zeros(len(tokens.text), np.int64)
    for text_id, (_, spans) in enumerate(examples):
        rows = slice(*np.searchsorted(tokens.text, [text_id, text_id + 1]))
        for kind, start, end in spans:
            labels[rows][
                find_overlapping_tokens(
                    tokens.start[rows], tokens.end[rows], start, end
                )
            ] = LABELS.index(kind)
    return tokens, labels


def _max_entity_score(scores: np.ndarray) -> np.ndarray:
    return reduce(np.maximum, scores.T[1:])


def _context_tokens(tokens: Tokens, centres: np.ndarray) -> np.ndarray:
    """Return the indices of tokens within ``_CONTEXT_RADIUS`` of ``centres`` in the same text."""
    neighbours = np.clip(
        centres[:, None] + np.arange(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1),
        0,
        len(tokens.text) - 1,
    )
    return distinct(neighbours[tokens.text[neighbours] == tokens.text[centres, None]])


def _tokens_in_texts(tokens: Tokens, text_ids: np.ndarray) -> np.ndarray:
    """Return the indices of all tokens in the given texts."""
    start, end = np.searchsorted(tokens.text, [text_ids, text_ids + 1])
    return ranges(start, end - start)


def _build_chain_graph(tokens: Tokens, nodes: np.ndarray) -> _Graph:
    left = np.flatnonzero((np.diff(nodes) == 1) & (np.diff(tokens.text[nodes]) == 0))
    return _Graph(nodes, left, left + 1, tokens.gap[nodes[left + 1]])


def _build_skip_edges(
    tokens: Tokens, mentions: np.ndarray, pii_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link each token to the highest-probability entry in ``mentions`` with the same text and stem, if any.

    Each token links to at most one anchor, so a frequently repeated name does not create all-pairs edges.
    """
    if not len(mentions):
        return mentions, mentions
    candidates = _tokens_in_texts(tokens, distinct(tokens.text[mentions]))
    candidates = candidates[tokens.telling(candidates)]
    keys = np.zeros(len(tokens.text), np.int64)
    keys[candidates] = tokens.text[candidates] << 32 | tokens.stems(candidates)
    ranked = mentions[np.lexsort((-pii_probs, keys[mentions]))]
    anchors = ranked[group_start_mask(keys[ranked])]
    candidate_anchors = anchors.take(
        np.searchsorted(keys[anchors], keys[candidates]), mode="clip"
    )
    is_repeat = (keys[candidate_anchors] == keys[candidates]) & (
        candidate_anchors != candidates
    )
    return candidate_anchors[is_repeat], candidates[is_repeat]


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _scatter_sum(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum ``rows`` into ``size`` output rows, grouped by ``indices``."""
    return np.column_stack([np.bincount(indices, column, size) for column in rows.T])
