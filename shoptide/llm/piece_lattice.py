"""Subword segmentation lattices and the forward-backward algorithm over them."""

import math

import numpy as np
import pandas as pd

from shoptide.llm import arrays
from shoptide.llm.words import PackedTexts

# Below this many edges per step, a Python loop is faster than NumPy calls.
_SCALAR_EDGE_THRESHOLD = 24


class PieceTrie:
    """Finds every occurrence of a set of byte strings."""

    def __init__(self, pieces: list[bytes]):
        transitions, node_to_piece = {}, {}
        for piece_id, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            node_to_piece[node] = piece_id
        # The transition at index i leads to node i + 1.
        self._steps = pd.Index(list(transitions), dtype=np.int64)
        self._pieces = np.full(len(transitions) + 1, -1, np.int32)
        self._pieces[list(node_to_piece)] = list(node_to_piece.values())

    def occurrences(
        self, words: PackedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte offset, length and piece id of every match within a word."""
        codes = words.codes
        word_ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
        starts = np.arange(len(codes), dtype=np.int32)
        nodes = np.zeros(len(codes), np.int64)
        matches, length = [], 0
        while len(starts):
            nodes = self._steps.get_indexer(nodes << 8 | codes[starts + length]) + 1
            length += 1
            piece_ids = self._pieces[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (
                    starts[matched],
                    np.full(len(matched), length, np.int32),
                    piece_ids[matched],
                )
            )
            active = np.flatnonzero((nodes > 0) & (starts + length < word_ends[starts]))
            starts, nodes = starts[active], nodes[active]
        return tuple(map(np.concatenate, zip(*matches, strict=True)))


class Lattice:
    """Segmentation lattice with a node at each byte boundary of a word and an edge per piece match.

    Requires at least one word. Every single byte must be a piece, so that each word has a path.
    """

    def __init__(
        self, words: PackedTexts, trie: PieceTrie, log_probabilities: np.ndarray
    ):
        starts, lengths, self._pieces = trie.occurrences(words)
        self._words = arrays.parent_indices(words.bounds).astype(np.int32)[starts]
        self._from = starts + self._words
        self._to = self._from + lengths
        self._firsts = words.bounds[:-1] + np.arange(len(words))
        self._lasts = words.bounds[1:] + np.arange(len(words))
        self._log_probabilities = log_probabilities

    def log_marginals(self) -> np.ndarray:
        """Return each word's log probability, marginalised over all its segmentations."""
        return self._recurse(self._firsts, self._from, self._to)[self._lasts]

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count, weighting every segmentation by its posterior."""
        forward = self._recurse(self._firsts, self._from, self._to)
        backward = self._recurse(self._lasts, self._to, self._from)
        log_joint = (
            forward[self._from]
            + self._log_probabilities[self._pieces]
            + backward[self._to]
        )
        edge_counts = (
            np.exp(log_joint - forward[self._lasts][self._words])
            * word_counts[self._words]
        )
        return np.bincount(self._pieces, edge_counts, len(self._log_probabilities))

    def _recurse(
        self, start_nodes: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log of the total probability of reaching each node from its word's start node.

        The computation is vectorised across words and advances one byte per step. The remaining
        edges of the few longest words are processed in a scalar loop.
        """
        distances = np.abs(targets - start_nodes[self._words])
        order = np.argsort(
            distances.astype(np.min_scalar_type(distances.max())), kind="stable"
        )
        node_log_probs = np.full(self._lasts[-1] + 1, -np.inf)
        node_log_probs[start_nodes] = 0.0
        sources, targets = sources[order], targets[order]
        weights = self._log_probabilities[self._pieces[order]]
        step_sizes = np.bincount(distances)
        offsets = arrays.sizes_to_offsets(
            step_sizes[
                : np.flatnonzero(step_sizes >= _SCALAR_EDGE_THRESHOLD).max(initial=0)
                + 1
            ]
        )
        for step in map(slice, offsets[:-1], offsets[1:]):
            np.logaddexp.at(
                node_log_probs,
                targets[step],
                node_log_probs[sources[step]] + weights[step],
            )
        remaining_edges = (
            memoryview(edges[offsets[-1] :]) for edges in (sources, targets, weights)
        )
        _accumulate_sequentially(memoryview(node_log_probs), *remaining_edges)
        return node_log_probs


def _accumulate_sequentially(
    node_log_probs: memoryview,
    sources: memoryview,
    targets: memoryview,
    weights: memoryview,
) -> None:
    for source, target, weight in zip(sources, targets, weights, strict=True):
        incoming = node_log_probs[source] + weight
        current = node_log_probs[target]
        node_log_probs[target] = max(incoming, current) + math.log1p(
            math.exp(-abs(incoming - current))
        )
