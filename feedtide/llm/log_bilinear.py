"""A log-bilinear language model for training and inference within a Spark task.

Follows Mnih and Teh, "A Fast and Simple Algorithm for Training Neural Probabilistic Language Models"
(2012). Context embeddings are multiplied by position-specific matrices and summed into a predicted
embedding. A token's logit is its embedding's dot product with that prediction, plus a bias and its log-frequency.
"""

import numpy as np

_NOISE_SAMPLES = 16
_LEARNING_RATE = 0.1
_CONTEXTS_PER_BATCH = 512


class LogBilinear:
    """Log-bilinear model stored as one flat ``weights`` vector, so Spark can average models across tasks.

    ``frequencies`` is the unigram distribution of the training tokens. It serves as the noise distribution,
    and the untrained model approximates it. One extra token marks the start of a text.
    """

    def __init__(
        self,
        frequencies: np.ndarray,
        context: int,
        dimension: int,
        weights: np.ndarray | None = None,
    ):
        self.frequencies = frequencies
        self.context = context
        self.dimension = dimension
        if weights is None:
            embeddings = np.random.default_rng(0).normal(
                0, 0.1, dimension * (len(frequencies) + 1)
            )
            context_matrices = np.tile(np.eye(dimension), context) / context
            weights = np.concatenate(
                [embeddings, context_matrices.ravel(), np.zeros(len(frequencies))]
            )
        self.weights = np.array(weights, np.float32)

    def with_weights(self, weights: np.ndarray) -> "LogBilinear":
        """Return a model of the same shape with a copy of ``weights``."""
        return LogBilinear(self.frequencies, self.context, self.dimension, weights)

    def histories(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Build the context matrix for concatenated texts of the given ``lengths``, with one row per lag."""
        positions = np.arange(len(token_ids)) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        lags = range(1, self.context + 1)
        return np.array(
            [
                np.where(
                    positions >= lag, np.roll(token_ids, lag), len(self.frequencies)
                )
                for lag in lags
            ]
        )

    def trained(
        self,
        histories: np.ndarray,
        targets: np.ndarray,
        num_steps: int,
        seed: list[int],
    ) -> "LogBilinear":
        """Return a copy trained for one epoch of noise-contrastive estimation, in ``num_steps`` shuffled AdaGrad batches."""
        model = self.with_weights(self.weights)
        rng = np.random.default_rng(seed)
        squared_grad_sum = np.zeros_like(model.weights)
        for batch in np.array_split(
            rng.permutation(len(targets)), min(num_steps, len(targets))
        ):
            noise_ids = rng.choice(
                len(self.frequencies), _NOISE_SAMPLES, p=self.frequencies
            )
            gradient = model.nce_gradient(
                histories.take(batch, axis=1), targets[batch], noise_ids
            )
            squared_grad_sum += gradient * gradient
            model.weights -= (
                _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum + 1e-2)
            )
        return model

    def nce_gradient(
        self, histories: np.ndarray, targets: np.ndarray, noise_ids: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean logistic loss for classifying each target against the shared ``noise_ids``."""
        embeddings, context_matrices, biases = self._parts(self.weights)
        inputs = self._embed(histories)
        predicted = context_matrices @ inputs
        target_embeddings = embeddings.take(targets, axis=1)
        noise_embeddings = embeddings[:, noise_ids]
        log_noise_count = np.float32(np.log(len(noise_ids)))
        target_errors = (
            _sigmoid(
                (predicted * target_embeddings).sum(axis=0)
                + biases[targets]
                - log_noise_count
            )
            - 1
        )
        noise_errors = _sigmoid(
            noise_embeddings.T @ predicted
            + (biases[noise_ids] - log_noise_count)[:, None]
        )
        grad_predicted = (
            target_embeddings * target_errors + noise_embeddings @ noise_errors
        )

        gradient = np.zeros_like(self.weights)
        grad_embeddings, grad_matrices, grad_biases = self._parts(gradient)
        grad_matrices[:] = grad_predicted @ inputs.T
        grad_biases[:] = np.bincount(
            np.append(targets, noise_ids),
            np.append(target_errors, noise_errors.sum(axis=1)),
            len(biases),
        )
        token_ids = np.concatenate([*histories, targets, noise_ids])
        grad_inputs = np.split(context_matrices.T @ grad_predicted, self.context)
        grad_tokens = np.hstack(
            [*grad_inputs, predicted * target_errors, predicted @ noise_errors.T]
        )
        grad_embeddings[:] = [
            np.bincount(token_ids, row, embeddings.shape[1]) for row in grad_tokens
        ]
        return gradient / len(targets)

    def log_probabilities(
        self, histories: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target, normalised over the full vocabulary.

        The softmax normaliser is computed with a matrix product, once per distinct history.
        """
        embeddings, context_matrices, biases = self._parts(self.weights)
        output_embeddings = np.ascontiguousarray(embeddings[:, :-1].T)
        offsets = (biases + np.log(self.frequencies)).astype(np.float32)
        shape = (len(self.frequencies) + 1,) * self.context
        unique_histories, history_idx = np.unique(
            np.ravel_multi_index(histories, shape), return_inverse=True
        )
        predicted = context_matrices @ self._embed(
            np.unravel_index(unique_histories, shape)
        )
        log_normalisers = np.empty(len(unique_histories))
        for start in range(0, len(unique_histories), _CONTEXTS_PER_BATCH):
            logits = (
                output_embeddings @ predicted[:, start : start + _CONTEXTS_PER_BATCH]
            )
            max_logits = logits.max(axis=0)
            logits -= max_logits
            log_normalisers[start : start + _CONTEXTS_PER_BATCH] = max_logits + np.log(
                np.exp(offsets) @ np.exp(logits, out=logits)
            )
        target_logits = sum(
            embedding_row.take(targets) * predicted_row.take(history_idx)
            for embedding_row, predicted_row in zip(embeddings, predicted)
        )
        return target_logits + offsets[targets] - log_normalisers[history_idx]

    def _embed(self, histories: np.ndarray) -> np.ndarray:
        embeddings = self._parts(self.weights)[0]
        return np.vstack(
            [embeddings.take(token_ids, axis=1) for token_ids in histories]
        )

    def _parts(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split a parameter vector into views: embeddings (one per column), horizontally stacked context matrices, biases."""
        vocab_size = len(self.frequencies)
        embeddings, context_matrices, biases = np.split(
            weights, [self.dimension * (vocab_size + 1), len(weights) - vocab_size]
        )
        return (
            embeddings.reshape(self.dimension, -1),
            context_matrices.reshape(self.dimension, -1),
            biases,
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
