"""Word probabilities under a unigram subword model, marginalised over all segmentations.

The model follows Kudo, "Subword regularization", 2018. Pieces are matched on UTF-8 bytes, and byte
fallback ensures that any word can be segmented. Each word is prefixed with a space, which can only
appear at the start of a piece, so a text's probability is the product of its word probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tallywatch.llm.batches import lengths_to_offsets, ranges, slice_batches

# The forward algorithm is vectorised across all words of up to this many bytes.
SHORT_BYTES = 256
LATTICE_BYTES = 1 << 18


@dataclass(frozen=True)
class PieceTrie:
    """A byte-level trie of subword pieces and their natural log probabilities.

    Node 0 is the root. ``steps[n]`` encodes the transition to node ``n + 1`` as
    ``parent * 256 + byte``. ``scores`` has one entry per node, ``-inf`` for non-terminal nodes.
    """

    steps: pd.Index
    scores: np.ndarray

    @classmethod
    def of(cls, weights: Mapping[bytes, float]) -> PieceTrie:
        """Build a trie from unnormalised ``weights``. Missing bytes get the minimum weight."""
        byte_fallback = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(weights.values())
        )
        valid_weights = {
            piece: weight for piece, weight in weights.items() if b" " not in piece[1:]
        }
        transitions: dict[int, int] = {}
        terminal_weights = {}
        for piece, weight in (byte_fallback | valid_weights).items():
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_weights[node] = weight
        scores = np.full(len(transitions) + 1, -np.inf)
        scores[list(terminal_weights)] = np.log(
            list(terminal_weights.values())
        ) - math.log(sum(terminal_weights.values()))
        return cls(pd.Index(list(transitions)), scores)

    @classmethod
    def read(cls, path: str | Path) -> PieceTrie:
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are log probabilities. BPE scores are negated ranks, which are converted to
        probabilities using Zipf's law. BPE ranks single characters last regardless of frequency,
        so each character gets the weight of the most frequent piece that contains it.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            n
            for n in range(len(model))
            if not any(check(n) for check in special_checks)
        ]
        scores = np.array([model.get_score(n) for n in ids])
        pieces = model.id_to_piece(ids)
        weights = dict(zip(pieces, np.exp(scores)))
        if (scores == scores.round()).all():
            for rank, n in reversed(
                list(enumerate(np.argsort(-scores, kind="stable"), 1))
            ):
                weights |= dict.fromkeys([pieces[n], *pieces[n]], 1 / rank)
        return cls.of(
            {piece.replace("▁", " ").encode(): weights[piece] for piece in weights}
        )

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return the natural log probability of each word."""
        results = [np.empty(0)]
        for batch in slice_batches(
            [pa.record_batch({"word": words})], LATTICE_BYTES, "word"
        ):
            edges, starts, lengths = self._lattice(batch["word"])
            is_long = lengths > SHORT_BYTES
            log_probs = self._forward(edges, starts[~is_long], lengths[~is_long])[
                starts + lengths - 1
            ]
            for word_idx in np.flatnonzero(is_long):
                log_probs[word_idx] = self._forward_in_parts(
                    edges[starts[word_idx] :][: lengths[word_idx]]
                )
            results.append(log_probs)
        return np.concatenate(results)

    def expected_uses(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each node's piece, with words weighted by ``counts``.

        As an approximation, words longer than ``SHORT_BYTES`` are split into chunks of that
        length, which are segmented independently.
        """
        edges, starts, lengths = self._lattice(words)
        num_chunks = -(-lengths // SHORT_BYTES)
        chunk_offsets = ranges(np.zeros_like(num_chunks), num_chunks) * SHORT_BYTES
        starts = starts.repeat(num_chunks) + chunk_offsets
        lengths = np.minimum(lengths.repeat(num_chunks) - chunk_offsets, SHORT_BYTES)

        forward = self._forward(edges, starts, lengths)
        boundary_counts = np.zeros(len(edges))
        expected_counts = np.zeros(len(self.scores))
        boundary_counts[starts + lengths - 1] = counts.repeat(num_chunks)
        for depth in reversed(range(lengths.max(initial=0))):
            positions = starts[lengths > depth] + depth
            pieces, path_scores = self._paths_into(edges, forward, positions, depth)
            edge_counts = (
                np.exp(path_scores - forward[positions]) * boundary_counts[positions]
            )
            expected_counts += np.bincount(
                pieces.ravel(), edge_counts.ravel(), len(expected_counts)
            )
            for piece_length, edge_count in enumerate(edge_counts[:depth], 1):
                boundary_counts[positions - piece_length] += edge_count
        return expected_counts

    def _lattice(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the lattice and return its ``edges`` and the words' byte offsets and lengths.

        ``edges[i, n]`` is the trie node for the ``n + 1`` bytes ending at position ``i``, or the
        root if there is no match.
        """
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[
            0
        ]
        text = np.frombuffer(b" %b " % joined.as_buffer(), np.uint8)
        ends = np.arange(len(text) - 1)
        nodes = np.zeros(len(text) - 1, np.int64)
        nodes_by_length = []
        while len(ends):
            nodes = self.steps.get_indexer(nodes * 256 + text[ends]) + 1
            nodes_by_length.append(np.zeros(len(text) - 1, np.int32))
            nodes_by_length[-1][ends[nodes > 0]] = nodes[nodes > 0]
            ends = ends[nodes > 0] + 1
            nodes = nodes[nodes > 0]
        lengths = pc.binary_length(words).to_numpy().astype(np.int64) + 1
        return (
            np.stack(nodes_by_length[:-1], axis=1),
            lengths_to_offsets(lengths)[:-1],
            lengths,
        )

    def _forward(
        self, edges: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the forward log probability of the word prefix ending at each byte."""
        forward = np.zeros(len(edges))
        for depth in range(lengths.max(initial=0)):
            positions = starts[lengths > depth] + depth
            forward[positions] = _logsumexp(
                self._paths_into(edges, forward, positions, depth)[1]
            )
        return forward

    def _paths_into(
        self, edges: np.ndarray, forward: np.ndarray, positions: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces ending at word offset ``depth`` and their path scores, by length."""
        pieces = np.ascontiguousarray(edges[positions, : depth + 1].T)
        path_scores = self.scores[pieces]
        for piece_length, path_score in enumerate(path_scores[:depth], 1):
            path_score += forward[positions - piece_length]
        return pieces, path_scores

    def _forward_in_parts(self, edges: np.ndarray) -> float:
        """Run the forward algorithm on one long word in O(sqrt(n)) vectorised steps.

        The word is split into chunks that are processed together, each from every possible entry
        offset. This yields one transfer matrix per chunk, and the matrices are then multiplied in
        log space.
        """
        chunk_size = math.isqrt(len(edges))
        max_piece_length = edges.shape[1]
        chunks = edges[: len(edges) // chunk_size * chunk_size].reshape(
            -1, chunk_size, max_piece_length
        )
        identity = np.where(np.eye(max_piece_length), 0.0, -np.inf)
        transfer_matrices = np.repeat(identity[:, :, None], len(chunks), axis=2)
        for step in range(chunk_size):
            step_scores = _logsumexp(
                transfer_matrices + self.scores[chunks[:, step].T][:, None]
            )
            transfer_matrices = np.concatenate(
                [step_scores[None], transfer_matrices[:-1]]
            )
        state = identity[0]
        for matrix in transfer_matrices.T:
            state = _logsumexp(matrix + state[:, None])
        for pieces in edges[len(chunks) * chunk_size :]:
            state = np.append(_logsumexp(state + self.scores[pieces]), state[:-1])
        return state[0]


def _logsumexp(terms: np.ndarray) -> np.ndarray:
    """Compute a numerically stable log-sum-exp along the first axis."""
    max_term = np.maximum(terms.max(axis=0), -1e300)
    with np.errstate(divide="ignore"):
        return max_term + np.log(np.exp(terms - max_term).sum(axis=0))
