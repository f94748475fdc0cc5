"""NumPy implementation of a log-bilinear model trained by noise-contrastive estimation (Mnih and Teh, ICML 2012).

Each token maps to a slot, its embedding index. The embeddings of the two preceding slots are multiplied by their
position matrices and summed into a predicted vector. A slot's energy is the dot product of that vector with the
slot's target embedding, plus a bias:

    P(slot | u, v) = mass[slot] * exp(energy(slot | u, v)) / Z(u, v)

``mass`` is the slot's smoothed count. It also defines the noise distribution, so an untrained model is a unigram model.
"""

import numpy as np

from corater.llm.batches import offsets_to_segment_ids

NOISE_SAMPLES = 12
# Tokens in a group of this size share noise samples, so the noise terms become small matrix multiplications.
TOKENS_PER_NOISE_DRAW = 48
STEPS_PER_SHARD = 256
LEARNING_RATE = 0.15


class LogBilinear:
    """Model parameters, stored as views of one flat vector so they are easy to update, serialize and average."""

    def __init__(self, weights: np.ndarray, n_slots: int, embedding_dim: int):
        self.weights = weights
        self.n_slots = n_slots
        self.width = embedding_dim
        vectors, self.bias = np.split(weights, [len(weights) - n_slots])
        # The extra context row is the start-of-text embedding.
        self.context, self.target, self.positions = np.split(
            vectors.reshape(-1, embedding_dim), [n_slots + 1, 2 * n_slots + 1]
        )

    @classmethod
    def untrained(cls, n_slots: int, embedding_dim: int, seed: int) -> "LogBilinear":
        """Initialize a model with random context embeddings and zero target embeddings, so every energy is 0."""
        model = cls(
            np.zeros(
                (2 * n_slots + 1 + 2 * embedding_dim) * embedding_dim + n_slots,
                np.float32,
            ),
            n_slots,
            embedding_dim,
        )
        model.context[:] = np.random.default_rng(seed).normal(
            0, 0.1, model.context.shape
        )
        model.positions[:] = np.vstack([np.eye(embedding_dim), np.eye(embedding_dim)])
        return model

    def with_weights(self, weights: np.ndarray) -> "LogBilinear":
        """Return a model of the same shape with a copy of the given weights."""
        return LogBilinear(np.array(weights, np.float32), self.n_slots, self.width)

    def contexts_of(self, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the two slots preceding each token, for texts that start at ``offsets``."""
        positions = np.arange(len(slots)) - offsets[offsets_to_segment_ids(offsets)]
        return np.stack(
            [
                np.where(positions >= lag, np.roll(slots, lag), self.n_slots)
                for lag in (2, 1)
            ],
            axis=1,
        )

    def energies(self, contexts: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Compute the energy of each slot given its context."""
        predicted = (
            self.context.take(contexts, 0).reshape(len(slots), -1) @ self.positions
        )
        return (
            np.einsum("ij,ij->i", predicted, self.target.take(slots, 0))
            + self.bias[slots]
        )

    def log_normalisers(self, mass: np.ndarray) -> np.ndarray:
        """Compute the exact ``log Z(u, v)`` for every context.

        The energy is a term in ``u`` plus a term in ``v``, so the sums over all slots reduce to one matrix product.
        """
        u_terms, v_terms = (
            self.context @ matrix @ self.target.T
            for matrix in np.split(self.positions, 2)
        )
        v_terms += self.bias + np.log(mass, dtype=np.float32)
        row_maxima = u_terms.max(axis=1, keepdims=True), v_terms.max(
            axis=1, keepdims=True
        )
        for terms, row_max in zip((u_terms, v_terms), row_maxima, strict=True):
            np.exp(np.subtract(terms, row_max, out=terms), out=terms)
        log_z = u_terms @ v_terms.T
        np.log(log_z, out=log_z)
        log_z += row_maxima[0]
        log_z += row_maxima[1].T
        return log_z

    def trained(
        self,
        contexts: np.ndarray,
        slots: np.ndarray,
        counts: np.ndarray,
        mass: np.ndarray,
        seed: list[int],
    ) -> "LogBilinear":
        """Return a copy trained for one AdaGrad epoch over the shuffled tokens, weighted by ``counts``."""
        model = self.with_weights(self.weights)
        grad_sq_sum = np.ones_like(self.weights)
        rng = np.random.default_rng(seed)
        cumulative_mass = np.cumsum(mass)
        # Pad with zero-weight tokens so that every group is full.
        groups = rng.permutation(
            len(slots) + -len(slots) % TOKENS_PER_NOISE_DRAW
        ).reshape(-1, TOKENS_PER_NOISE_DRAW)
        for indices in np.array_split(groups, min(STEPS_PER_SHARD, len(groups))):
            valid_mask = indices < len(slots)
            indices = indices % len(slots)
            noise = np.searchsorted(
                cumulative_mass,
                rng.random((len(indices), NOISE_SAMPLES)) * cumulative_mass[-1],
            )
            gradient = model.nce_gradient(
                contexts.take(indices, 0),
                slots[indices],
                counts[indices] * valid_mask,
                noise,
            )
            grad_sq_sum += gradient * gradient
            model.weights += LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
        return model

    def nce_gradient(
        self,
        contexts: np.ndarray,
        slots: np.ndarray,
        counts: np.ndarray,
        noise: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood. Each argument has one row per group of tokens."""
        log_odds = np.float32(np.log(noise.shape[1]))
        inputs = self.context.take(contexts, 0).reshape(slots.size, -1)
        predicted = (inputs @ self.positions).reshape(*slots.shape, self.width)
        target_emb = self.target.take(slots, 0)
        noise_emb = self.target.take(noise, 0)
        pos_grad = counts * _sigmoid(
            log_odds
            - np.einsum("gtd,gtd->gt", predicted, target_emb)
            - self.bias[slots]
        )
        neg_grad = -counts[..., None] * _sigmoid(
            predicted @ noise_emb.swapaxes(1, 2)
            + (self.bias[noise] - log_odds)[:, None]
        )
        predicted_grad = (
            pos_grad[..., None] * target_emb + neg_grad @ noise_emb
        ).reshape(slots.size, -1)

        gradient = LogBilinear(np.zeros_like(self.weights), self.n_slots, self.width)
        gradient.positions[:] = inputs.T @ predicted_grad
        _scatter_add(gradient.context, contexts, predicted_grad @ self.positions.T)
        _scatter_add(gradient.target, slots, pos_grad[..., None] * predicted)
        _scatter_add(gradient.target, noise, neg_grad.swapaxes(1, 2) @ predicted)
        _scatter_add(gradient.bias[:, None], slots, pos_grad)
        _scatter_add(gradient.bias[:, None], noise, neg_grad.sum(axis=1))
        return gradient.weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-values, 30)))


def _scatter_add(table: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    """Apply ``table[indices] += values`` in place, accumulating over duplicate indices."""
    indices = indices.ravel().astype(np.intp)
    for column, updates in zip(
        table.T, values.reshape(len(indices), -1).T, strict=True
    ):
        column += np.bincount(indices, updates, len(table))
