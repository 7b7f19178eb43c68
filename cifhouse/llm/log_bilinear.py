"""A log-bilinear model that predicts a token's class from the preceding tokens, with its per-task training loop.

The predicted vector is the sum of the context embeddings, each multiplied by its position matrix. A class's logit
is the dot product of that vector with the class embedding, plus the class bias and log prior (Mnih and Hinton,
2007). Training uses noise-contrastive estimation (NCE; Mnih and Teh, 2012): it distinguishes each target class from
a few noise classes sampled from the priors, which avoids normalizing over all classes. Scoring uses the full softmax.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from cifhouse.llm.arrays import parent_indices

# Symbol and class of the end-of-text token. Also pads the context before a text's first word.
END = 0

_BATCH_TOKENS = 2048
# Number of tokens that share the same noise samples, so that the noise can be scored with a matrix multiplication.
_GROUP_TOKENS = 32
_SCORING_BATCH_SIZE = 192
# Approximate largest base-2 exponent magnitude that is safe from float32 overflow and underflow.
_MAX_SAFE_EXPONENT = 100


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters.

    Attributes:
        context: Number of preceding tokens used to predict a token.
        dimensions: Embedding size.
        context_words: Number of most frequent words with their own context embedding. Others use their suffix's.
        predicted_words: Number of those words that also get their own output class.
        endings: Number of suffix classes for all other words, assigned by hashing their last two bytes.
        noise_samples: Number of noise classes sampled per token.
        learning_rate: AdaGrad step size.
        epochs: Number of passes over the training data.
        seed: Random seed.
    """

    context: int = 3
    dimensions: int = 16
    context_words: int = 4096
    predicted_words: int = 255
    endings: int = 256
    noise_samples: int = 16
    learning_rate: float = 0.1
    epochs: int = 1
    seed: int = 0


@dataclass(frozen=True)
class Network:
    """Model parameters and optimizer state. Input tokens are **symbols**: row indices into the context embeddings.

    Attributes:
        settings: Hyperparameters.
        class_of: Class of each symbol.
        shares: Class priors, i.e. each class's relative frequency among the training tokens.
        weights: Context embeddings, position matrices and class embeddings, stacked vertically.
        squares: AdaGrad accumulator holding the running sum of squared gradients for each weight.
    """

    settings: ModelSettings
    class_of: np.ndarray
    shares: np.ndarray
    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def untrained(
        cls, settings: ModelSettings, class_of: np.ndarray, priors: np.ndarray
    ) -> Network:
        """Initialize a network that predicts the class priors regardless of context."""
        dim = settings.dimensions
        embeddings = np.random.default_rng(settings.seed).normal(
            0, 0.1, (len(class_of), dim)
        )
        weights = np.vstack(
            (
                embeddings,
                *[np.eye(dim)] * settings.context,
                np.zeros((len(priors), dim)),
            )
        )
        return cls(
            settings,
            class_of,
            priors,
            weights.astype(np.float32),
            np.ones(weights.shape, np.float32),
        )

    def learn(
        self, symbols: np.ndarray, offsets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one shuffled pass of mini-batch AdaGrad over the tokens, updating the weights in place."""
        num_groups = math.ceil(len(symbols) / _GROUP_TOKENS)
        # Repeat a few tokens to pad the last group.
        order = np.resize(rng.permutation(len(symbols)), num_groups * _GROUP_TOKENS)
        contexts = self._contexts(symbols, offsets, order)
        targets = self.class_of[symbols[order]]
        noise = rng.choice(
            len(self.shares), (num_groups, self.settings.noise_samples), p=self.shares
        )
        for start in range(0, len(order), _BATCH_TOKENS):
            stop = start + _BATCH_TOKENS
            batch_noise = noise[start // _GROUP_TOKENS : stop // _GROUP_TOKENS]
            gradient = self.gradient(
                contexts[start:stop], targets[start:stop], batch_noise
            )
            self.squares[:] += gradient * gradient
            self.weights[:] += (
                self.settings.learning_rate * gradient / np.sqrt(self.squares)
            )

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood for the target classes against their group's noise samples."""
        dim, (context_embeddings, position_weights, class_embeddings) = (
            self.settings.dimensions,
            self._parts(self.weights),
        )
        inputs, predicted = self._predict(contexts)
        grouped = predicted.reshape(len(noise), -1, dim)
        target_embeddings = class_embeddings.take(targets, 0)
        noise_embeddings = class_embeddings.take(noise, 0)
        log_odds = np.log(np.float32(noise.shape[1]))
        grad_target_logits = _sigmoid(
            log_odds - np.einsum("td,td->t", predicted, target_embeddings)
        )[:, None]
        grad_noise_logits = -_sigmoid(
            grouped @ noise_embeddings.transpose(0, 2, 1) - log_odds
        )
        grad_predicted = grad_target_logits * target_embeddings + (
            grad_noise_logits @ noise_embeddings
        ).reshape(-1, dim)
        grad_predicted[:, 0] = 0

        # Set the dtype explicitly: unpickled weights have their own dtype object, which disables `add.at`'s fast path.
        gradient = np.zeros(self.weights.shape, np.float32)
        grad_contexts, grad_positions, grad_classes = self._parts(gradient)
        grad_positions[:] = inputs.T @ grad_predicted
        _scatter_add_rows(grad_contexts, contexts, grad_predicted @ position_weights.T)
        _scatter_add_rows(grad_classes, targets, grad_target_logits * predicted)
        _scatter_add_rows(
            grad_classes, noise, grad_noise_logits.transpose(0, 2, 1) @ grouped
        )
        return gradient

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token's class, normalized over all classes."""
        output_weights = self._parts(self.weights)[2].copy()
        output_weights[:, 0] += np.log(self.shares)
        # Work in base 2 because `exp2` is the fastest exponential.
        output_weights = np.ascontiguousarray(output_weights.T / math.log(2))
        contexts = self._contexts(symbols, offsets, np.arange(len(symbols)))
        targets = self.class_of[symbols]
        log2_probs = np.empty(len(symbols))
        for start in range(0, len(symbols), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            logits = self._predict(contexts[batch])[1] @ output_weights
            log2_probs[batch] = logits[
                np.arange(len(logits)), targets[batch]
            ] - _log2_sum_exp2(logits)
        return log2_probs * math.log(2)

    def _parts(self, weights: np.ndarray) -> list[np.ndarray]:
        return np.split(weights, [len(self.class_of), len(weights) - len(self.shares)])

    def _contexts(
        self, symbols: np.ndarray, offsets: np.ndarray, token_indices: np.ndarray
    ) -> np.ndarray:
        """Return the symbols preceding each given token, padded with `END` at the start of its text."""
        context_size = self.settings.context
        padded_indices = np.arange(len(symbols)) + context_size * (
            parent_indices(offsets) + 1
        )
        padded = np.full(len(symbols) + context_size * len(offsets), END)
        padded[padded_indices] = symbols
        return padded[
            padded_indices[token_indices, None] - np.arange(1, context_size + 1)
        ]

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings and the predicted vectors.

        The first component of each prediction is fixed at 1, so a class embedding's first component acts as its bias.
        """
        context_embeddings, position_weights, _ = self._parts(self.weights)
        inputs = context_embeddings.take(contexts, 0).reshape(len(contexts), -1)
        predicted = inputs @ position_weights
        predicted[:, 0] = 1
        return inputs, predicted


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _log2_sum_exp2(logits: np.ndarray) -> np.ndarray:
    """Compute the row-wise log-sum-exp in base 2.

    NCE training keeps the sums close to 1, so the numerically stable fallback is rarely needed.
    """
    with np.errstate(over="ignore", divide="ignore"):
        log_sums = np.log2(np.exp2(logits) @ np.ones(logits.shape[1], np.float32))
    return (
        log_sums
        if np.abs(log_sums).max() < _MAX_SAFE_EXPONENT
        else np.logaddexp2.reduce(logits, axis=1)
    )


def _scatter_add_rows(
    matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add `values` to the given rows of `matrix` in place, accumulating over duplicate indices."""
    for column, updates in zip(
        matrix.T, values.reshape(-1, matrix.shape[1]).T, strict=True
    ):
        np.add.at(column, row_indices.ravel(), updates)
