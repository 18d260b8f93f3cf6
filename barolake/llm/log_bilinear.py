"""A log-bilinear language model over token IDs, trained with noise-contrastive estimation (NCE).

The embeddings of the preceding tokens are multiplied by position-specific matrices and summed into
a predicted embedding. Its dot product with a token's target embedding is that token's logit.
Training discriminates the true token from a few noise samples, which avoids the softmax (Mnih and
Teh, 2012); scoring uses the exact softmax.
"""

from collections.abc import Iterator

import numpy as np

from barolake.llm.words import factorize

# End-of-text token, also used to pad the context at the start of the next text.
END = 0

_N_NOISE_SAMPLES = 12
# Tokens in a group share noise samples, so the noise logits reduce to a matrix multiplication.
_GROUP, _GROUPS_PER_STEP = 64, 32
_LEARNING_RATE, _FIRST_SQUARES = 0.15, 4.0
_CELLS_PER_BLOCK = 2**17


class LogBilinear:
    """Log-bilinear language model with all weights stored in a single matrix.

    ``parameters`` stacks the context embeddings, target embeddings and position matrices. The last
    element of a predicted embedding is always 1, so the last element of a target embedding acts as
    its bias.
    """

    def __init__(self, parameters: np.ndarray, unigram: np.ndarray) -> None:
        self.parameters = parameters.astype(np.float32)
        self.unigram = unigram
        self._squares = np.full_like(self.parameters, _FIRST_SQUARES)

    @classmethod
    def untrained(
        cls, unigram: np.ndarray, n_context: int, n_dimensions: int
    ) -> "LogBilinear":
        """Initialize a model that predicts the ``unigram`` distribution in every context."""
        context_embeddings = np.random.default_rng(0).normal(
            0, 0.3, (len(unigram), n_dimensions)
        )
        target_embeddings = np.zeros_like(context_embeddings)
        target_embeddings[:, -1] = np.log(unigram)
        position_weights = np.tile(np.eye(n_dimensions) / n_context, (n_context, 1))
        return cls(
            np.vstack([context_embeddings, target_embeddings, position_weights]),
            unigram,
        )

    def learn(self, token_ids: np.ndarray, rng: np.random.Generator) -> None:
        """Run one AdaGrad epoch over the tokens in random order. Texts must end with ``END``."""
        contexts = self._contexts(token_ids)
        order = rng.permutation(len(token_ids))
        groups = np.resize(order, (-(-len(order) // _GROUP), _GROUP))
        noise_ids = rng.choice(
            len(self.unigram), (len(groups), _N_NOISE_SAMPLES), p=self.unigram
        )
        for start in range(0, len(groups), _GROUPS_PER_STEP):
            batch = slice(start, start + _GROUPS_PER_STEP)
            indices = groups[batch].ravel()
            gradient = self.gradient(
                contexts.take(indices, 0), token_ids[indices], noise_ids[batch]
            )
            self._squares += gradient**2
            self.parameters += _LEARNING_RATE * gradient / np.sqrt(self._squares)

    def gradient(
        self, contexts: np.ndarray, token_ids: np.ndarray, noise_ids: np.ndarray
    ) -> np.ndarray:
        """Compute the NCE gradient (ascent direction). ``noise_ids`` has one row per token group."""
        _, target_embeddings, position_weights = self._split(self.parameters)
        n_dimensions = target_embeddings.shape[1]
        log_noise = np.log(noise_ids.shape[1] * self.unigram, dtype=np.float32)
        context_vectors, predicted = self._predict(contexts)
        grouped = predicted.reshape(len(noise_ids), -1, n_dimensions)
        true_vectors = target_embeddings.take(token_ids, 0)
        noise_vectors = target_embeddings.take(noise_ids, 0)

        true_error = _sigmoid(
            log_noise[token_ids] - np.einsum("ij,ij->i", predicted, true_vectors)
        )[:, None]
        noise_error = _sigmoid(
            grouped @ noise_vectors.transpose(0, 2, 1) - log_noise[noise_ids][:, None]
        )
        predicted_grad = true_error * true_vectors - (
            noise_error @ noise_vectors
        ).reshape(-1, n_dimensions)
        predicted_grad[:, -1] = 0

        gradient = np.zeros_like(self.parameters)
        context_grad, target_grad, position_grad = self._split(gradient)
        _scatter_add(target_grad, token_ids, true_error * predicted)
        _scatter_add(
            target_grad, noise_ids, -(noise_error.transpose(0, 2, 1) @ grouped)
        )
        _scatter_add(context_grad, contexts, predicted_grad @ position_weights.T)
        position_grad += context_vectors.T @ predicted_grad
        return gradient

    def log_probabilities(self, token_ids: np.ndarray) -> np.ndarray:
        """Return each token's natural log-probability given the preceding tokens in its text."""
        contexts, (_, target_embeddings, _) = self._contexts(token_ids), self._split(
            self.parameters
        )
        # Deduplicate contexts so the softmax is computed only once for each.
        context_ids = np.zeros(len(token_ids), np.int64)
        for context_column in contexts.T:
            context_ids = factorize(
                context_ids * len(target_embeddings) + context_column
            )
        unique_contexts = np.empty(
            (context_ids.max() + 1, contexts.shape[1]), contexts.dtype
        )
        unique_contexts[context_ids] = contexts

        output_weights = np.ascontiguousarray(target_embeddings.T)
        ones = np.ones(len(target_embeddings), np.float32)
        predicted = np.empty((len(unique_contexts), len(output_weights)), np.float32)
        log_normalizers = np.empty(len(unique_contexts))
        logits = np.empty(len(token_ids))
        for block in _iter_row_blocks(len(unique_contexts), len(target_embeddings)):
            predicted[block] = self._predict(unique_contexts[block])[1]
            vocab_logits = predicted[block] @ output_weights
            # NCE keeps logits close to log-probabilities, so exp does not overflow.
            log_normalizers[block] = np.log(
                np.exp(vocab_logits, out=vocab_logits) @ ones
            )
        for block in _iter_row_blocks(len(token_ids), len(output_weights)):
            operands = predicted.take(context_ids[block], 0), target_embeddings.take(
                token_ids[block], 0
            )
            logits[block] = np.einsum("ij,ij->i", *operands)
        return logits - log_normalizers[context_ids]

    def _split(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vocab_size = len(self.unigram)
        return (
            matrix[:vocab_size],
            matrix[vocab_size : 2 * vocab_size],
            matrix[2 * vocab_size :],
        )

    def _contexts(self, token_ids: np.ndarray) -> np.ndarray:
        n_rows, n_dimensions = self._split(self.parameters)[2].shape
        lagged_ids = [np.roll(token_ids, 1)]
        while len(lagged_ids) < n_rows // n_dimensions:
            lagged_ids.append(
                np.where(lagged_ids[-1] == END, END, np.roll(lagged_ids[-1], 1))
            )
        return np.stack(lagged_ids, axis=1)

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        context_embeddings, _, position_weights = self._split(self.parameters)
        context_vectors = context_embeddings.take(contexts, 0).reshape(
            len(contexts), -1
        )
        predicted = context_vectors @ position_weights
        predicted[:, -1] = 1
        return context_vectors, predicted


def _iter_row_blocks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices that split a matrix into blocks that fit in the CPU cache."""
    step = max(1, _CELLS_PER_BLOCK // n_columns)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add ``values`` to ``table[row_indices]`` in place, accumulating repeated indices.

    The arrays are flattened because ``np.add.at`` is only fast in one dimension.
    """
    flat_indices = np.arange(table.size).reshape(table.shape).take(row_indices, 0)
    np.add.at(table.reshape(-1), flat_indices.ravel(), values.ravel())
