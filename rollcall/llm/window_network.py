"""A small NumPy neural network that predicts each token from its left and right context, excluding the token itself.

The context embeddings feed a single tanh layer. The output is a two-level hierarchical softmax, first over token groups
and then within the token's group, which is exactly normalised at the cost of two small softmaxes. Activations have one
column per position, because NumPy reduces across rows much faster than along short rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

from rollcall.llm.words import Ragged, sizes_to_offsets

_SCORING_BATCH = 8192


class Layers(NamedTuple):
    """Views into a flat parameter vector. The last column of every matrix except the embeddings is its bias."""

    embeddings: np.ndarray
    hidden: np.ndarray
    groups: np.ndarray
    members: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """Network architecture for a vocabulary of `branching` squared tokens, with `reach` context tokens per side."""

    branching: int = 32
    reach: int = 2
    embedding_size: int = 16
    hidden_size: int = 32

    @property
    def n_tokens(self) -> int:
        """The vocabulary size, which is also the id of the padding token used before and after each text."""
        return self.branching**2

    def layers(self, parameters: np.ndarray) -> Layers:
        parts = np.split(
            parameters, np.cumsum([prod(shape) for shape in self._shapes()])[:-1]
        )
        return Layers(
            *(
                part.reshape(shape)
                for part, shape in zip(parts, self._shapes(), strict=True)
            )
        )

    def initial_parameters(self, token_counts: np.ndarray, seed: int = 0) -> np.ndarray:
        """Initialise inner layers randomly and output weights to zero, so training starts from unigram frequencies."""
        parameters = np.zeros(sum(map(prod, self._shapes())), np.float32)
        layers = self.layers(parameters)
        rng = np.random.default_rng(seed)
        layers.embeddings[:] = rng.normal(0, 0.5, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, layers.hidden.shape[1] ** -0.5, layers.hidden.shape
        )
        counts = (token_counts + 1).reshape(self.branching, self.branching)
        layers.groups[:, -1], layers.members[:, :, -1] = np.log(
            counts.sum(axis=1)
        ), np.log(counts)
        return parameters

    def batches(
        self, texts: Ragged, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (tokens, context) batches in order. Context windows never cross text boundaries."""
        positions = np.arange(len(texts.values)) + self.reach * (texts.owners + 1)
        padded = np.full(
            len(texts.values) + self.reach * len(texts.bounds), self.n_tokens
        )
        padded[positions] = texts.values
        offsets = np.r_[-self.reach : 0, 1 : self.reach + 1][:, None]
        for start in range(0, len(positions), batch_size):
            yield texts.values[start : start + batch_size], padded[
                positions[start : start + batch_size] + offsets
            ]

    def log_probabilities(self, parameters: np.ndarray, texts: Ragged) -> np.ndarray:
        """Return the log-probability of every token in `texts` given its context."""
        layers = self.layers(parameters)
        return np.concatenate(
            [
                [],
                *(
                    self.evaluate(layers, *batch)
                    for batch in self.batches(texts, _SCORING_BATCH)
                ),
            ]
        )

    def evaluate(
        self,
        layers: Layers,
        tokens: np.ndarray,
        context: np.ndarray,
        gradient: Layers | None = None,
    ) -> np.ndarray:
        """Return token log-probabilities. If given, `gradient` receives the gradient of their negated sum."""
        # Sort by group so that positions sharing a second-level matrix are contiguous.
        order = np.argsort((tokens // self.branching).astype(np.uint16), kind="stable")
        (groups, members), context = np.divmod(
            tokens[order], self.branching
        ), context.take(order, axis=1)
        spans = [
            slice(*span)
            for span in pairwise(
                sizes_to_offsets(np.bincount(groups, minlength=self.branching))
            )
        ]

        inputs = np.ones((layers.hidden.shape[1], len(tokens)), layers.hidden.dtype)
        layers.embeddings.take(
            context.ravel(),
            axis=1,
            out=inputs[:-1].reshape(self.embedding_size, -1),
            mode="clip",
        )
        hidden = np.ones((self.hidden_size + 1, len(tokens)), inputs.dtype)
        np.tanh(layers.hidden @ inputs, out=hidden[:-1])
        group_logits = layers.groups @ hidden
        member_logits = np.hstack(
            [
                weights @ hidden[:, span]
                for weights, span in zip(layers.members, spans, strict=True)
            ]
        )
        log_probs = np.empty(len(tokens))
        log_probs[order] = _softmax_error(group_logits, groups) + _softmax_error(
            member_logits, members
        )
        if gradient is None:
            return log_probs

        # `_softmax_error` has overwritten both logit arrays with their gradients.
        gradient.groups[:], hidden_grad = (
            group_logits @ hidden.T,
            layers.groups.T @ group_logits,
        )
        for group, span in enumerate(spans):
            gradient.members[group] = member_logits[:, span] @ hidden[:, span].T
            hidden_grad[:, span] += layers.members[group].T @ member_logits[:, span]
        hidden_grad = hidden_grad[:-1] * (1 - hidden[:-1] ** 2)
        gradient.hidden[:] = hidden_grad @ inputs.T
        for row, input_grad in enumerate(
            (layers.hidden[:, :-1].T @ hidden_grad).reshape(self.embedding_size, -1)
        ):
            gradient.embeddings[row] = np.bincount(
                context.ravel(), input_grad, self.n_tokens + 1
            )
        return log_probs

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.embedding_size, self.n_tokens + 1),
            (self.hidden_size, 2 * self.reach * self.embedding_size + 1),
            (self.branching, self.hidden_size + 1),
            (self.branching, self.branching, self.hidden_size + 1),
        ]


def _softmax_error(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each column's target log-probability. Overwrites `logits` with the softmax minus the one-hot targets."""
    target_indices = targets, np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits[target_indices]
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    logits /= exp_sums
    logits[target_indices] -= 1
    return target_logits - np.log(exp_sums)


class Trainer:
    """Trains its own copy of the parameters on mini-batches of tokens using Adam (Kingma and Ba, 2015)."""

    def __init__(
        self,
        network: WindowNetwork,
        parameters: np.ndarray,
        learning_rate: float,
        batch_size: int,
    ):
        self.parameters = parameters.astype(np.float32)
        self._network = network
        self._rate = learning_rate
        self._batch_size = batch_size
        self._steps = 0
        self._gradient, self._mean, self._square = (
            np.zeros_like(self.parameters) for _ in range(3)
        )

    def learn(self, texts: Ragged) -> None:
        layers = self._network.layers(self.parameters)
        gradient = self._network.layers(self._gradient)
        for tokens, context in self._network.batches(texts, self._batch_size):
            self._network.evaluate(layers, tokens, context, gradient)
            # The epsilon keeps the moments of unused tokens from decaying into subnormal floats, which are slow.
            self._gradient += 1e-12
            self._steps += 1
            self._mean += 0.1 * (self._gradient - self._mean)
            self._square += 0.01 * (self._gradient**2 - self._square)
            step_size = (
                self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
            )
            self.parameters -= step_size * self._mean / (np.sqrt(self._square) + 1e-3)
