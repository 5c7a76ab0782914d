"""A small causal self-attention network in NumPy, with forward pass, backpropagation and optimizer.

Input is split into blocks of ``stride`` tokens. Each window spans a block and the preceding one, so windows
overlap by half, and only tokens in the second half of a window are predicted. Softmax and logarithms use
base 2, which NumPy computes twice as fast as base e.
"""

import math
from dataclasses import dataclass

import numpy as np

# Attention scores and logits are clipped to this magnitude to avoid overflow without subtracting the row maximum.
_MAX_EXPONENT = 50
# Matmuls over at most this many tokens fit in the CPU cache, where BLAS doesn't repack them.
_TOKENS_PER_MATMUL = 256


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. Per-token cost grows with all of them except ``n_inputs``. ``width`` must be even."""

    n_inputs: int = 2048
    n_classes: int = 64
    width: int = 16
    hidden: int = 32
    stride: int = 16

    def layers(self) -> dict[str, tuple[int, ...]]:
        return {
            "embedding": (self.n_inputs, self.width),
            "query_key": (self.width, self.width),
            "distance_bias": (2 * self.stride,),
            "from_token": (self.width, self.hidden),
            "from_context": (self.width, self.hidden),
            "output": (self.hidden, self.n_classes),
            "output_bias": (self.n_classes,),
        }


class Network:
    """Embedding, single-head attention with a learned relative position bias, a ReLU layer, and a softmax output.

    With a single head, the query and key projections are fused into ``query_key``, and the value projection is
    folded into ``from_context``. All weights are views into the flat ``parameters`` vector, which is what tasks
    exchange.
    """

    def __init__(self, shape: NetworkShape, parameters: np.ndarray | None = None):
        sizes = [math.prod(layer_shape) for layer_shape in shape.layers().values()]
        self.shape = shape
        self.parameters = (
            np.zeros(sum(sizes), np.float32)
            if parameters is None
            else parameters.copy()
        )
        views = np.split(self.parameters, np.cumsum(sizes)[:-1])
        self.weights = {
            name: view.reshape(dims)
            for (name, dims), view in zip(shape.layers().items(), views)
        }
        distances = (
            shape.stride
            + np.arange(shape.stride)[:, None]
            - np.arange(2 * shape.stride)
        )
        self._causal_mask = (distances >= 0).astype(self.parameters.dtype)
        self._distances = np.maximum(distances, 0)
        self._pairs_of_row = np.arange(shape.n_inputs * shape.width // 2).reshape(
            shape.n_inputs, -1
        )
        self._work: dict[str, np.ndarray] = {}

    @classmethod
    def untrained(
        cls, shape: NetworkShape, class_priors: np.ndarray, seed: int
    ) -> "Network":
        """Initialize a network with attention biased toward recent tokens and output bias set to the log priors."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        weights = network.weights
        weights["embedding"][:] = rng.normal(0, 0.3, weights["embedding"].shape)
        for name in ("query_key", "from_token", "from_context"):
            weights[name][:] = rng.normal(0, shape.width**-0.5, weights[name].shape)
        weights["distance_bias"][:] = -1.5 * np.log2(
            1 + np.abs(np.arange(2 * shape.stride) - 1)
        )
        weights["output_bias"][:] = np.log2(np.maximum(class_priors, 1e-9))
        return network

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log2 probability that class ``targets[b, i]`` follows ``inputs[b + 1, i]``.

        ``inputs`` has one more block than ``targets``; its first block is used only as context.
        """
        odds = self._forward(inputs)
        prior = np.exp2(self.weights["output_bias"])
        log_ratios = (
            np.log2(odds.take(self._cells(targets))) - np.log2(odds @ prior).ravel()
        )
        return log_ratios.reshape(targets.shape) + self.weights["output_bias"].take(
            targets
        )

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient w.r.t. ``parameters`` of the negative log-likelihood summed over ``loss_mask``."""
        weights = self.weights
        matmul = self._product
        stride = self.shape.stride
        width = self.shape.width
        d_logits = self._forward(inputs)
        prior = np.exp2(weights["output_bias"])
        activation_names = (
            "tokens",
            "windows",
            "keys",
            "queries",
            "attention",
            "context",
            "hidden",
        )
        tokens, windows, keys, queries, attention, context, hidden = map(
            self._work.get, activation_names
        )

        # Factor ``prior`` out of the large ``d_logits`` array and apply it to the smaller matrices instead.
        d_logits *= (loss_mask.reshape(hidden.shape[:2]) / (d_logits @ prior))[
            ..., None
        ]
        d_logits.ravel()[self._cells(targets)] -= (
            loss_mask / prior.take(targets)
        ).ravel()
        d_hidden = matmul("d_hidden", d_logits, (weights["output"] * prior).T.copy())
        d_hidden *= hidden > 0
        d_context = matmul(
            "d_context", d_hidden, weights["from_context"].T.copy()
        ).reshape(context.shape)
        d_scores = matmul("d_scores", d_context, keys)
        d_scores -= _row_sums(d_context * context)
        d_scores *= attention
        d_scores *= math.log(2)
        d_queries = matmul("d_queries", d_scores, windows).reshape(tokens.shape)

        # Each token acts as a key and a value in two windows, and as a query in the first of them.
        d_windows = matmul("d_keys", d_scores.mT, queries.reshape(context.shape))
        d_windows += matmul("d_values", attention.mT, d_context)
        d_tokens = matmul("d_tokens", d_queries, weights["query_key"].T.copy())
        d_tokens += matmul("d_direct", d_hidden, weights["from_token"].T.copy())
        d_tokens = d_tokens.reshape(context.shape)
        d_tokens += d_windows[:, stride:]
        d_tokens[:-1] += d_windows[1:, :stride]
        d_embedding = np.zeros((self.shape.n_inputs, width), tokens.dtype)
        self._add_rows(d_embedding, inputs[1:], d_tokens)
        self._add_rows(d_embedding, inputs[0], d_windows[0, :stride])

        gradients = {
            "embedding": d_embedding,
            "query_key": (tokens.mT @ d_queries).sum(axis=0),
            "distance_bias": np.bincount(
                self._distances.ravel(), d_scores.sum(axis=0).ravel(), 2 * stride
            ),
            "from_token": (tokens.mT @ d_hidden).sum(axis=0),
            "from_context": (context.reshape(tokens.shape).mT @ d_hidden).sum(axis=0),
            "output": (hidden.mT @ d_logits).sum(axis=0) * prior,
            "output_bias": (np.ones(tokens.shape[1], tokens.dtype) @ d_logits).sum(
                axis=0
            )
            * prior,
        }
        return np.concatenate(
            [gradients[name].ravel() for name in weights], dtype=tokens.dtype
        )

    def _forward(self, inputs: np.ndarray) -> np.ndarray:
        """Return each token's exponentiated logits, excluding the output bias. Caches activations in ``_work``."""
        weights = self.weights
        matmul = self._product
        stride = self.shape.stride
        width = self.shape.width
        embedded = weights["embedding"].take(inputs.ravel(), axis=0)
        tokens = embedded[stride:].reshape(
            -1, math.gcd(len(embedded) - stride, _TOKENS_PER_MATMUL), width
        )
        windows = _sliding_windows(embedded, stride)
        keys = _sliding_windows(np.asfortranarray(embedded), stride).mT
        self._work |= {"tokens": tokens, "windows": windows, "keys": keys}

        queries = matmul("queries", tokens, weights["query_key"]).reshape(
            -1, stride, width
        )
        attention = _exp2_in_place(matmul("attention", queries, keys))
        attention *= (
            np.exp2(weights["distance_bias"]).take(self._distances) * self._causal_mask
        )
        attention *= 1 / _row_sums(attention)
        context = matmul("context", attention, windows).reshape(tokens.shape)

        hidden = matmul("hidden", tokens, weights["from_token"])
        hidden += matmul("attended", context, weights["from_context"])
        np.maximum(hidden, self._buffer("zeros", hidden.shape), out=hidden)
        return _exp2_in_place(matmul("odds", hidden, weights["output"]))

    def _buffer(self, name: str, shape: tuple[int, ...]) -> np.ndarray:
        """Return a buffer that is reused across batches; reallocating would cost a third of the runtime."""
        if name not in self._work or self._work[name].shape != shape:
            self._work[name] = np.zeros(shape, self.parameters.dtype)
        return self._work[name]

    def _product(self, name: str, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.matmul(
            left, right, out=self._buffer(name, (*left.shape[:-1], right.shape[-1]))
        )

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        return (
            np.arange(0, targets.size * self.shape.n_classes, self.shape.n_classes)
            + targets.ravel()
        )

    def _add_rows(
        self, table: np.ndarray, rows: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Scatter-add ``vectors`` into ``table[rows]``, allowing repeats. A complex view adds two floats per step."""
        complex_dtype = np.result_type(table, np.complex64)
        indices = self._pairs_of_row.take(rows, axis=0)
        np.add.at(
            table.view(complex_dtype).ravel(),
            indices.ravel(),
            vectors.view(complex_dtype).ravel(),
        )


class Adam:
    """Adam optimizer with gradient accumulation. Updates ``parameters`` in place.

    The number of gradients accumulated per update grows by one every ``growth_interval`` updates. The growing batch
    size stabilizes the weights like learning rate decay, without needing to know the amount of data in advance.
    """

    def __init__(
        self, parameters: np.ndarray, learning_rate: float, growth_interval: int = 100
    ):
        self._parameters = parameters
        self._learning_rate = learning_rate
        self._steps_per_size = growth_interval
        self._sum, self._mean, self._square = np.zeros(
            (3, len(parameters)), parameters.dtype
        )
        self._steps = self._n_summed = 0

    def step(self, gradient: np.ndarray) -> None:
        self._sum += gradient
        self._n_summed += 1
        if self._n_summed > self._steps // self._steps_per_size:
            self.flush()

    def flush(self) -> None:
        """Apply the accumulated gradients, if any."""
        if self._n_summed:
            self._steps, self._n_summed = self._steps + 1, 0
            self._mean += 0.1 * (self._sum - self._mean)
            self._square += 0.01 * (self._sum * self._sum - self._square)
            step_size = (
                self._learning_rate
                * math.sqrt(1 - 0.99**self._steps)
                / (1 - 0.9**self._steps)
            )
            self._parameters -= step_size * self._mean / (np.sqrt(self._square) + 1e-3)
            # Resetting to exactly 0 would let the moments of unused embeddings decay into denormals, which are slow.
            self._sum.fill(1e-10)


def _exp2_in_place(values: np.ndarray) -> np.ndarray:
    if max(values.max(), -values.min()) > _MAX_EXPONENT:
        values.clip(-_MAX_EXPONENT, _MAX_EXPONENT, out=values)
    return np.exp2(values, out=values)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis, keeping that dimension. For short rows a matmul is several times faster than ``sum``."""
    *leading_dims, last_dim = values.shape
    return (values.reshape(-1, last_dim) @ np.ones(last_dim, values.dtype)).reshape(
        *leading_dims, 1
    )


def _sliding_windows(vectors: np.ndarray, stride: int) -> np.ndarray:
    """Return a zero-copy view of the token vectors with shape (window, position, width)."""
    (n_tokens, width), (row_step, col_step) = vectors.shape, vectors.strides
    return np.ndarray(
        (n_tokens // stride - 1, 2 * stride, width),
        vectors.dtype,
        vectors,
        0,
        (stride * row_step, row_step, col_step),
    )
