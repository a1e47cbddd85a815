"""Subword lattices for marginalising over all segmentations of a word in log space (Kudo, 2018)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import sentencepiece

from tillcast.llm.arrays import (
    offsets_from_flags,
    change_mask,
    group_sums,
    group_ids_from_offsets,
)
from tillcast.llm.texts import Texts

# SentencePiece's word-start marker. This module uses a leading space instead.
_WORD_MARK = "▁"
# Zipf-Mandelbrot offset: in a ranked vocabulary, the piece at rank r has weight 1 / (r + _RANK_OFFSET).
_RANK_OFFSET = 10


@dataclass(frozen=True)
class Vocabulary:
    """A byte trie of subword pieces with their natural log-probabilities. The last weight is the end-of-text token's.

    Entry ``n - 1`` of ``edges`` is the edge into trie node ``n``, encoded as ``parent * 256 + byte``.
    """

    edges: pd.Index
    piece_at_node: np.ndarray
    log_weights: np.ndarray

    @classmethod
    def of(cls, scores: dict[bytes, float]) -> Vocabulary:
        """Build a vocabulary from pieces and their log scores.

        Missing single bytes and the end-of-text token get the minimum score, so any text can be segmented.
        """
        min_score = min(scores.values(), default=0.0)
        scores = {bytes([byte]): min_score for byte in range(256)} | scores
        nodes: dict[int, int] = {}
        terminal_nodes = []
        for piece in scores:
            node = 0
            for byte in piece:
                node = nodes.setdefault(node << 8 | byte, len(nodes) + 1)
            terminal_nodes.append(node)
        piece_at_node = np.full(len(nodes) + 1, -1, np.int32)
        piece_at_node[terminal_nodes] = np.arange(len(terminal_nodes))
        log_weights = np.array([*scores.values(), min_score])
        return cls(
            pd.Index(list(nodes)),
            piece_at_node,
            log_weights - np.logaddexp.reduce(log_weights),
        )

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a SentencePiece model, keeping only the pieces that can occur in an ASCII-lowercased word.

        Unigram model scores are log-probabilities. BPE model scores are integers that only rank the pieces.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [
            n
            for n in range(len(model))
            if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n))
        ]
        scores = np.array([model.get_score(n) for n in ids])
        if (scores == np.rint(scores)).all():
            scores = -np.log(
                np.argsort(np.argsort(-scores, kind="stable")) + _RANK_OFFSET
            )
        pieces = (model.id_to_piece(n).replace(_WORD_MARK, " ").encode() for n in ids)
        return cls.of(
            {
                p: score
                for p, score in zip(pieces, scores)
                if p == p.lower() and b" " not in p[1:]
            }
        )

    def adapted(self, counts: np.ndarray, prior_mass: float) -> Vocabulary:
        """Return a copy with weights re-estimated from piece counts, using the current weights as a Dirichlet prior."""
        log_mass = np.logaddexp(
            np.log(np.maximum(counts, np.finfo(float).tiny)),
            self.log_weights + np.log(prior_mass),
        )
        return replace(self, log_weights=log_mass - np.logaddexp.reduce(log_mass))

    def matches(self, words: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and id of every piece occurrence within the words."""
        word_ends = np.repeat(words.bounds[1:].astype(np.int32), np.diff(words.bounds))
        starts = np.arange(len(words.data), dtype=np.int32)
        nodes = np.zeros(len(starts), np.int64)
        length = 0
        piece_matches = []
        while len(starts):
            nodes = self.edges.get_indexer(nodes << 8 | words.data[starts + length]) + 1
            length += 1
            piece_ids = self.piece_at_node[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            piece_matches.append(
                (starts[matched], starts[matched] + length, piece_ids[matched])
            )
            active = np.flatnonzero((nodes > 0) & (starts + length < word_ends[starts]))
            starts, nodes = starts[active], nodes[active]
        return tuple(map(np.concatenate, zip(*piece_matches)))


class Lattice:
    """Vectorised segmentation lattices for a batch of non-empty words.

    Every path passes through the positions that no piece spans, so these split a word into independent sections. Step
    ``t`` of the forward or backward pass handles the pieces that start ``t`` bytes into their section.
    """

    def __init__(self, vocabulary: Vocabulary, words: Texts):
        starts, ends, piece_ids = vocabulary.matches(words)
        self._size = size = len(words.data)
        max_ends = np.zeros(size + 1, np.int32)
        np.maximum.at(max_ends, starts + 1, ends)
        self._sections = offsets_from_flags(
            np.maximum.accumulate(max_ends[:-1]) == np.arange(size)
        )
        self._section_at = group_ids_from_offsets(self._sections)
        self._word_sections = np.searchsorted(self._sections, words.bounds)

        depths = starts - self._sections[self._section_at[starts]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._starts = starts[order]
        self._ends = ends[order]
        self._pieces = piece_ids[order]
        self._steps = offsets_from_flags(change_mask(depths[order]))
        self._log_weights = vocabulary.log_weights

    def _step(self, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        step_slice = slice(self._steps[step], self._steps[step + 1])
        return (
            self._starts[step_slice],
            self._ends[step_slice],
            self._log_weights[self._pieces[step_slice]],
        )

    def _forward(self) -> np.ndarray:
        """Return each position's forward log-probability, from the start of the section that leads up to it."""
        log_alpha = np.full(self._size + 1, -np.inf)
        for step in range(len(self._steps) - 1):
            starts, ends, log_weights = self._step(step)
            log_alpha[ends] = (
                np.logaddexp(log_alpha[ends], log_alpha[starts] + log_weights)
                if step
                else log_weights
            )
        return log_alpha

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's probability, marginalised over all its segmentations."""
        return group_sums(self._forward()[self._sections[1:]], self._word_sections)

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece in a corpus with the given word counts."""
        log_alpha = self._forward()
        # Backward pass: propagate counts from each section's end along the pieces, in proportion to path probability.
        node_counts = np.zeros(self._size + 1)
        node_counts[self._sections[1:]] = word_counts[
            group_ids_from_offsets(self._word_sections)
        ]
        edge_counts = np.empty(len(self._pieces))
        for step in reversed(range(len(self._steps) - 1)):
            starts, ends, log_weights = self._step(step)
            step_counts = node_counts[ends] * np.exp(
                (log_alpha[starts] if step else 0) + log_weights - log_alpha[ends]
            )
            edge_counts[self._steps[step] : self._steps[step + 1]] = step_counts
            if step:
                np.add.at(node_counts, starts, step_counts)
        return np.bincount(self._pieces, edge_counts, len(self._log_weights))
