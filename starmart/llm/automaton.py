"""An n-gram model as a weighted automaton with failure arcs.

Every context seen in training is a state. It has an arc for each word seen after it, and a failure
arc that backs off to the context without its first word. See Allauzen, Mohri and Roark,
"Generalized Algorithms for Constructing Statistical Language Models" (2003).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

# End-of-sequence token, which also serves as the context for the first word of the next text.
EOS_ID = 0

_ROOT_STATE = 0
_LANE_TOKENS = 128


class NgramLevel(NamedTuple):
    """The distinct n-grams of one order, encoded as indices into the (n-1)-gram level.

    ``prefixes`` and ``suffixes`` index each n-gram without its last and first word, respectively,
    and ``words`` holds the last word's ID. For unigrams, the prefix and suffix are both 0 (the
    empty n-gram), and each word's ID equals its index.
    """

    prefixes: np.ndarray
    suffixes: np.ndarray
    words: np.ndarray


@dataclass(frozen=True)
class DirichletSmoothing:
    """A Dirichlet prior that smooths each context's counts toward the lower-order distribution.

    A context seen ``c`` times gets a pseudocount of ``strength * c ** growth``, since the number
    of distinct following words grows as a power of ``c``. Unigrams use additive smoothing with
    pseudocount ``added``, and all out-of-vocabulary words share a single pseudocount.
    """

    strength: float = 8.0
    growth: float = 0.75
    added: float = 0.5

    def prior(self, context_counts: np.ndarray) -> np.ndarray:
        """Return the weight of the lower-order distribution, as a pseudocount."""
        return self.strength * context_counts**self.growth

    def unigram(
        self, counts: np.ndarray, num_tokens: int, vocab_size: int
    ) -> np.ndarray:
        """Compute additively smoothed unigram probabilities from training counts."""
        return (counts + self.added) / (num_tokens + self.added * (vocab_size + 1))


class BackoffAutomaton:
    """A backoff language model built from n-gram training counts and unigram probabilities.

    The root has an arc for every word, including unknown words, so backoff always terminates.
    """

    def __init__(
        self,
        levels: Sequence[NgramLevel],
        counts: Sequence[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: DirichletSmoothing,
    ):
        self._words = np.int64(len(unigram_probs))
        self._memory = len(levels) - 1
        arcs = []
        failure_arcs = [(np.array([_ROOT_STATE], np.int32), np.zeros(1))]
        # Target state, count and probability of each n-gram in the previous level.
        prev_states = np.array([_ROOT_STATE], np.int32)
        prev_counts = None
        prev_probs = None
        num_states = 1
        for depth, (level, count) in enumerate(zip(levels, counts)):
            seen, probs = np.arange(len(count)), unigram_probs
            if depth:
                # Only a hash collision can make an n-gram more frequent than its context.
                count = np.minimum(count, prev_counts[level.prefixes])
                seen = np.flatnonzero(count)
                probs = np.zeros(len(count))
                context_counts = prev_counts[level.prefixes[seen]]
                prior = smoothing.prior(context_counts)
                backoff_probs = prev_probs[level.suffixes[seen]]
                probs[seen] = (count[seen] + prior * backoff_probs) / (
                    context_counts + prior
                )
            targets = prev_states[level.suffixes]
            if depth < self._memory:
                contexts = np.flatnonzero(
                    (count > 0) & ((level.words != EOS_ID) | (depth == 0))
                )
                prior = smoothing.prior(count[contexts])
                failure_arcs.append(
                    (targets[contexts], np.log10(prior / (count[contexts] + prior)))
                )
                targets[contexts] = num_states + np.arange(len(contexts))
                num_states += len(contexts)
            arc_keys = (
                prev_states[level.prefixes[seen]] * self._words + level.words[seen]
            )
            arcs.append((arc_keys, targets[seen], np.log10(probs[seen])))
            prev_states = targets
            prev_counts = count
            prev_probs = probs
        arc_keys, self._targets, self._weights = map(np.concatenate, zip(*arcs))
        self._failure_targets, self._failure_weights = map(
            np.concatenate, zip(*failure_arcs)
        )
        self._arcs = pd.Index(arc_keys)

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state and return the next states and log10 word probabilities."""
        states = states.copy()
        log_probs = np.zeros(len(words))
        pending = np.arange(len(words))
        while len(pending):
            arcs = self._arcs.get_indexer(
                states[pending] * self._words + words[pending]
            )
            matched = pending[arcs >= 0]
            matched_arcs = arcs[arcs >= 0]
            pending = pending[arcs < 0]
            log_probs[matched] += self._weights[matched_arcs]
            states[matched] = self._targets[matched_arcs]
            log_probs[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure_targets[states[pending]]
        return states, log_probs

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in concatenated, `EOS_ID`-terminated texts.

        Tokens are split into fixed-size lanes and scored in one vectorized left-to-right pass. A
        state depends only on the last ``n - 1`` tokens, so starting each lane that many tokens
        early recovers its exact initial state.
        """
        padding = (self._memory, -len(tokens) % _LANE_TOKENS)
        padded = np.pad(tokens, padding, constant_values=EOS_ID)
        starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(starts), _ROOT_STATE)
        log_probs = np.empty((self._memory + _LANE_TOKENS, len(starts)))
        for position in range(len(log_probs)):
            states, log_probs[position] = self.step(states, padded[starts + position])
        return log_probs[self._memory :].T.ravel()[: len(tokens)]
