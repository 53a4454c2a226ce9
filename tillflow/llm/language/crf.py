"""Linear-chain conditional random field (CRF) for word-level language identification: training and inference.

See Lafferty, McCallum and Pereira, "Conditional random fields", 2001, and for this application King and Abney,
"Labeling the languages of words in mixed-language documents using weakly supervised methods", 2013.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillflow.llm.arrays import lengths_to_offsets, concat_ranges
from tillflow.llm.language.words import SPELLING_FEATURES, WordBatch

_EPOCHS = 3
_PASSAGES_PER_UPDATE = 64
_MIN_UPDATES = 30
_FEATURE_LEARNING_RATE = 0.15
_TRANSITION_LEARNING_RATE = 0.5
_LEXICON_MIN_COUNT = 3
_MAX_CODE_SWITCH_WORDS = 25


@dataclass
class LanguageModel:
    """CRF whose ``weights`` has a row per language: spelling features, ``lexicon`` words, then out-of-vocabulary."""

    languages: list[str]
    lexicon: pd.Index
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, passages: Sequence[tuple[str, str]], seed: int = 0) -> LanguageModel:
        """Train on ``(language, text)`` passages by maximizing the likelihood with AdaGrad.

        A passage's label applies to all of its words. To learn the transitions, half of the passages are
        augmented with a few words from another passage.
        """
        languages = sorted({language for language, _ in passages})
        examples = [(languages.index(language), text) for language, text in passages]
        lexicon = _build_lexicon([text for _, text in passages])
        weights = np.zeros(
            (len(languages), SPELLING_FEATURES + len(lexicon) + 1), np.float32
        )
        model = cls(languages, lexicon, weights, np.zeros((len(languages),) * 2))
        rng = random.Random(seed)
        accumulators = (np.ones_like(model.weights), np.ones_like(model.transitions))
        for _ in range(
            max(_EPOCHS * len(examples) // _PASSAGES_PER_UPDATE, _MIN_UPDATES)
            if examples
            else 0
        ):
            model._update(*_sample_code_switched_batch(rng, examples), *accumulators)
        return model

    def marginals(self, words: WordBatch) -> np.ndarray:
        """Return the probability of each language (rows) for each word (columns), given the word's passage."""
        return forward_backward(
            self._scores(*self._features(words))[:, words.types],
            self.transitions,
            words.counts,
        )[0]

    def _features(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        char_features, affixes, lengths = words.spelling()
        lexicon_ids = self.lexicon.get_indexer(words.hashes) % (len(self.lexicon) + 1)
        return (
            char_features,
            np.vstack((affixes, SPELLING_FEATURES + lexicon_ids)),
            lengths,
        )

    def _scores(
        self, char_features: np.ndarray, type_features: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        starts = lengths_to_offsets(lengths)[:-1]
        scores = [
            np.add.reduceat(w[char_features].sum(axis=0), starts)
            + w[type_features].sum(axis=0)
            for w in self.weights
        ]
        return np.array(scores, float)

    def _update(
        self,
        words: WordBatch,
        labels: np.ndarray,
        weight_acc: np.ndarray,
        transition_acc: np.ndarray,
    ) -> None:
        """Take one AdaGrad step, using observed minus expected feature counts as the gradient."""
        char_features, type_features, lengths = self._features(words)
        scores = self._scores(char_features, type_features, lengths)[:, words.types]
        marginals, expected_transitions = forward_backward(
            scores, self.transitions, words.counts
        )

        types = np.arange(len(lengths))
        type_ids = np.concatenate(
            [np.repeat(types, lengths)] * len(char_features)
            + [types] * len(type_features)
        )
        inverse, feature_ids = pd.factorize(
            np.concatenate((*char_features, *type_features))
        )
        for language, expected in enumerate(marginals):
            residuals = np.bincount(
                words.types, (labels == language) - expected, len(types)
            )
            gradient = np.bincount(inverse, residuals[type_ids], len(feature_ids))
            weight_acc[language, feature_ids] += gradient**2
            self.weights[language, feature_ids] += (
                _FEATURE_LEARNING_RATE
                * gradient
                / np.sqrt(weight_acc[language, feature_ids])
            )

        next_indices = concat_ranges(
            lengths_to_offsets(words.counts)[:-1] + 1, np.maximum(words.counts - 1, 0)
        )
        gradient = -expected_transitions
        np.add.at(gradient, (labels[next_indices - 1], labels[next_indices]), 1)
        transition_acc += gradient**2
        self.transitions += (
            _TRANSITION_LEARNING_RATE * gradient / np.sqrt(transition_acc)
        )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute marginals and expected transition counts for sequences concatenated along the columns of ``scores``.

    Each time step is vectorized across sequences. Sorting by descending length keeps the active ones in a prefix.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    n_active = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    seq_ids = concat_ranges(np.zeros_like(n_active), n_active)
    timesteps = np.repeat(np.arange(len(n_active)), n_active)
    columns = lengths_to_offsets(lengths)[longest_first][seq_ids] + timesteps
    offsets = lengths_to_offsets(n_active).tolist()
    steps = [
        (
            slice(offsets[t - 1], offsets[t - 1] + n_active[t]),
            slice(offsets[t], offsets[t + 1]),
        )
        for t in range(1, len(n_active))
    ]
    potentials = np.exp(scores - scores.max(axis=0)).take(columns, axis=1)
    exp_transitions = np.exp(transitions)

    forward = potentials.copy()
    backward = np.ones_like(potentials)
    expected = np.zeros_like(exp_transitions)
    for prev, curr in steps:
        forward[:, curr] *= exp_transitions.T @ forward[:, prev]
        forward[:, curr] /= forward[:, curr].sum(axis=0)
    for prev, curr in reversed(steps):
        weighted_backward = potentials[:, curr] * backward[:, curr]
        message = exp_transitions @ weighted_backward
        normalizers = (forward[:, prev] * message).sum(axis=0)
        backward[:, prev] = message / normalizers
        expected += forward[:, prev] @ (weighted_backward / normalizers).T

    marginals = np.empty_like(forward)
    marginals[:, columns] = forward * backward
    return marginals / marginals.sum(axis=0), expected * exp_transitions


def _build_lexicon(texts: Sequence[str]) -> pd.Index:
    batches = (
        WordBatch(texts[start : start + 1024])
        for start in range(0, len(texts) + 1, 1024)
    )
    hashes, counts = np.unique(
        np.concatenate([batch.hashes[batch.types] for batch in batches]),
        return_counts=True,
    )
    return pd.Index(hashes[counts >= _LEXICON_MIN_COUNT])


def _sample_code_switched_batch(
    rng: random.Random, examples: Sequence[tuple[int, str]]
) -> tuple[WordBatch, np.ndarray]:
    """Sample training passages with synthetic code-switching and return them with per-word language labels."""
    passages = []
    for language, text in rng.choices(examples, k=_PASSAGES_PER_UPDATE):
        other_language, other_text = rng.choice(examples)
        tokens = text.split()
        other_tokens = other_text.split()
        insert_at = rng.randint(0, len(tokens))
        start = rng.randint(0, len(other_tokens))
        inserted = (
            other_tokens[start : start + rng.randint(2, _MAX_CODE_SWITCH_WORDS)]
            if rng.random() < 0.5
            else []
        )
        segments = (
            (language, tokens[:insert_at]),
            (other_language, inserted),
            (language, tokens[insert_at:]),
        )
        passages.append([(label, " ".join(segment)) for label, segment in segments])
    labels, segments = zip(
        *(segment for passage in passages for segment in passage), strict=True
    )
    words = WordBatch([" ".join(text for _, text in passage) for passage in passages])
    return words, np.repeat(labels, WordBatch(segments).counts)
