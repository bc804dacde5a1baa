"""A small neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and passed through one tanh layer. The token ID is then
predicted one base-32 digit at a time, each conditioned on the preceding digits. This hierarchical
softmax gives a normalised distribution over 32,768 tokens using only 96 logits. The logits are
added to log-priors from the corpus frequencies, so an untrained network is the unigram model.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

from tillsight.llm.arrays import lengths_to_offsets, lengths_to_parent_indices

BASE, DIGITS = 32, 3
VOCABULARY_SIZE = BASE**DIGITS
PADDING_TOKEN = VOCABULARY_SIZE

_TOKEN_TYPE = np.min_scalar_type(PADDING_TOKEN)
# The hidden layer has the same width as the output layer so that they can reuse one buffer.
_EMBEDDING_SIZE, _HIDDEN_SIZE = 16, BASE
_NODE_OFFSETS = lengths_to_offsets([BASE**digit for digit in range(DIGITS)])
_PLACE_VALUES = BASE ** np.arange(DIGITS)[:, None]
_ONES = np.ones(BASE, np.float32)
_BATCH_TOKENS = 512
_LOOKUP_BATCH_TOKENS = 16 * _BATCH_TOKENS
_ODDS_OFFSETS = np.arange(DIGITS * _BATCH_TOKENS) * BASE
_LEARNING_RATE = 0.1
_LOGIT_RANGE = 60
_CACHE_LINE_BYTES = 64
# Writing a row back as a single element is much faster than indexing it as a slice.
_ROW_DTYPE = np.dtype((np.void, _EMBEDDING_SIZE * _ONES.itemsize))
# Convert these once, as NumPy would otherwise convert the Python scalars on every call.
_ONE, _RATE, _LOWEST, _HIGHEST = (
    np.array(value, np.float32)
    for value in (1, _LEARNING_RATE, -_LOGIT_RANGE, _LOGIT_RANGE)
)


class WindowNetwork:
    """A model with ``reach`` context tokens on each side and priors from ``token_counts``.

    All trainable weights are stored in the flat ``parameters`` array so replicas can be averaged.
    """

    def __init__(self, token_counts: np.ndarray, reach: int, seed: int):
        self.reach = reach
        # Embeddings, hidden weights, digit-prefix states and output weights.
        self._shapes = (
            (VOCABULARY_SIZE + 1, _EMBEDDING_SIZE),
            (2 * reach * _EMBEDDING_SIZE, _HIDDEN_SIZE),
            (int(_NODE_OFFSETS[-1]), _HIDDEN_SIZE),
            (DIGITS, _HIDDEN_SIZE, BASE),
        )
        self.parameters = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        embeddings, hidden_weights, _, _ = _split_views(self.parameters, self._shapes)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, len(hidden_weights) ** -0.5, hidden_weights.shape
        )
        priors = np.concatenate(
            [_digit_priors(token_counts, digit) for digit in range(DIGITS)]
        )
        # Keep the table C-contiguous, otherwise every lookup would copy all of it.
        self._priors = np.ascontiguousarray(priors)

    def lay_out(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one sequence with ``PADDING_TOKEN`` around each text, and the token positions."""
        places = np.arange(len(tokens)) + self.reach * (
            lengths_to_parent_indices(lengths) + 1
        )
        sequence = np.full(
            len(tokens) + self.reach * (len(lengths) + 1), PADDING_TOKEN, _TOKEN_TYPE
        )
        sequence[places] = tokens
        return sequence, places

    def log_probabilities(self, sequence: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Return the log-probability of the token at each position, given only its context."""
        scores = [np.zeros(0)]
        tables = _split_views(self.parameters, self._shapes)
        get_forward_pass = cache(lambda size: _ForwardPass(size, tables, self._priors))
        for contexts, nodes, target_indices in self._batches(sequence, places):
            exp_logits, normalisers = get_forward_pass(len(contexts)).forward(
                contexts, nodes
            )
            digit_log_probs = np.log(exp_logits.take(target_indices)) - np.log(
                normalisers
            )
            scores.append(digit_log_probs.sum(axis=0, dtype=np.float64))
        return np.concatenate(scores)

    def learn(
        self, sequence: np.ndarray, places: np.ndarray, accumulator: np.ndarray
    ) -> None:
        """Run one AdaGrad step per batch of ``places``; ``accumulator`` sums squared gradients."""
        trainer_args = (
            _split_views(self.parameters, self._shapes),
            self._priors,
            self.parameters,
            accumulator,
        )
        get_trainer = cache(lambda size: _Trainer(size, *trainer_args))
        for contexts, nodes, target_indices in self._batches(sequence, places):
            get_trainer(len(contexts)).step(contexts, nodes, target_indices)

    def _batches(
        self, sequence: np.ndarray, places: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield context tokens with each target digit's prefix node and flat output index."""
        offsets = [offset for offset in range(-self.reach, self.reach + 1) if offset]
        for chunk_start in range(0, len(places), _LOOKUP_BATCH_TOKENS):
            chunk = places[chunk_start : chunk_start + _LOOKUP_BATCH_TOKENS]
            targets = sequence.take(chunk).astype(np.intp)
            contexts = np.stack(
                [sequence.take(chunk + offset) for offset in offsets],
                axis=1,
                dtype=np.intp,
            )
            nodes = _NODE_OFFSETS[:DIGITS, None] + (targets & (_PLACE_VALUES - 1))
            digits = (targets // _PLACE_VALUES) & (BASE - 1)
            for batch_start in range(0, len(chunk), _BATCH_TOKENS):
                batch = slice(batch_start, batch_start + _BATCH_TOKENS)
                labels = digits[:, batch]
                target_indices = labels + _ODDS_OFFSETS[: labels.size].reshape(
                    labels.shape
                )
                yield contexts[batch], nodes[:, batch].copy(), target_indices


def decode_token_sequence(encoded: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Reconstruct the result of ``lay_out`` from the serialised token sequence."""
    sequence = np.frombuffer(encoded, _TOKEN_TYPE)
    return sequence, np.flatnonzero(sequence != PADDING_TOKEN)


class _ForwardPass:
    """A forward pass with reusable buffers for batches of ``size`` tokens."""

    def __init__(self, size: int, tables: list, priors: np.ndarray):
        self._embeddings, self._mixing, self._states, self._outputs = tables
        self._priors = priors
        self._inputs = _allocate_aligned(size, len(self._mixing))
        self._mixed = _allocate_aligned(size, _HIDDEN_SIZE)
        self._hidden, self._odds, self._spare = _allocate_aligned(
            3, DIGITS, size, _HIDDEN_SIZE
        )

    def forward(
        self, contexts: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return exp(logits) for all digits (overwritten by the next call) and their sums."""
        inputs = self._inputs
        hidden = self._hidden
        scores = self._odds
        _take_rows(self._embeddings, contexts, inputs.reshape(*contexts.shape, -1))
        _take_rows(self._states, nodes, hidden)
        hidden += np.matmul(inputs, self._mixing, out=self._mixed)
        np.matmul(np.tanh(hidden, out=hidden), self._outputs, out=scores)
        scores += _take_rows(self._priors, nodes, self._spare)
        np.exp(scores.clip(_LOWEST, _HIGHEST, out=scores), out=scores)
        return scores, scores @ _ONES


class _Trainer(_ForwardPass):
    """A forward pass with backpropagation that updates all four weight tables in one step.

    The parameters are viewed as embedding-width rows. A batch's gradients are stored in one array
    of such rows, and an index array maps each gradient row to its parameter row.
    """

    def __init__(
        self,
        size: int,
        tables: list,
        priors: np.ndarray,
        parameters: np.ndarray,
        accumulator: np.ndarray,
    ):
        super().__init__(size, tables, priors)
        templates = (
            self._spare,
            self._states[0],
            self._mixing,
            self._outputs,
            self._inputs,
        )
        grads = _allocate_aligned(sum(x.size for x in templates))
        shapes = [x.shape for x in templates]
        self._spare, *self._dense_slopes, self._inputs = _split_views(grads, shapes)
        rows = np.empty(len(grads) // _EMBEDDING_SIZE, np.intp)
        digit_rows, root_rows, hidden_rows, output_rows, self._neighbours = _split_rows(
            rows, templates
        )
        parameter_rows = _split_rows(
            np.arange(len(parameters) // _EMBEDDING_SIZE), tables
        )
        _, hidden_rows[:], self._state_rows, output_rows[:] = parameter_rows
        # Every token's first digit has the same empty prefix, so only its summed gradient is used.
        root_rows[:], self._later_states, start = (
            self._state_rows[0],
            digit_rows[1:],
            digit_rows[0].size,
        )
        self._descent = _AdaGradOptimiser(
            parameters, accumulator, rows[start:], _as_rows(grads)[start:]
        )
        self._ones = np.ones(size)

    def step(
        self, contexts: np.ndarray, nodes: np.ndarray, target_indices: np.ndarray
    ) -> None:
        """Run the forward pass, backward pass and parameter update for one batch."""
        inputs = self._inputs
        hidden = self._hidden
        hidden_grad = self._spare
        root_grad, hidden_weight_grad, output_weight_grad = self._dense_slopes
        logit_grad, normalisers = self.forward(contexts, nodes)
        logit_grad /= normalisers[:, :, None]
        np.subtract.at(logit_grad.ravel(), target_indices.ravel(), _ONE)
        np.matmul(hidden.mT, logit_grad, out=output_weight_grad)
        np.subtract(_ONE, np.square(hidden, out=hidden), out=hidden)
        np.matmul(logit_grad, self._outputs.mT, out=hidden_grad)
        hidden_grad *= hidden
        projection_grad = hidden_grad[0]
        root_grad[:] = self._ones @ projection_grad.astype(float)
        for digit in range(1, DIGITS):
            projection_grad += hidden_grad[digit]
        np.matmul(inputs.T, projection_grad, out=hidden_weight_grad)
        np.matmul(projection_grad, self._mixing.T, out=inputs)

        self._neighbours[:] = contexts
        _take_rows(self._state_rows, nodes[1:], self._later_states)
        self._descent.step()


class _AdaGradOptimiser:
    """Sparse AdaGrad that reads the shared ``grads`` and ``rows`` (index) buffers at each step."""

    def __init__(
        self,
        parameters: np.ndarray,
        accumulator: np.ndarray,
        rows: np.ndarray,
        grads: np.ndarray,
    ):
        self._parameters = _as_rows(parameters)
        self._history = _as_rows(accumulator)
        self._rows, self._slopes = rows, grads
        self._places = np.arange(len(rows), dtype=np.min_scalar_type(len(rows)))
        self._holders = np.empty(len(self._parameters), self._places.dtype)
        self._slots = np.empty(len(rows), np.intp)
        self._cells = np.arange(grads.size // 2).reshape(len(rows), -1)

    def step(self) -> None:
        """Update each distinct parameter row once, using the sum of its gradients."""
        unique_indices = self._gather_repeats()
        rows = _take_rows(self._rows, unique_indices)
        grad = _take_rows(self._slopes, unique_indices)
        accumulator = _take_rows(self._history, rows)
        accumulator += np.square(grad)
        _put_rows(self._history, rows, accumulator)
        grad *= _RATE
        grad /= np.sqrt(np.add(accumulator, _ONE, out=accumulator), out=accumulator)
        weights = _take_rows(self._parameters, rows, accumulator)
        weights -= grad
        _put_rows(self._parameters, rows, weights)

    def _gather_repeats(self) -> np.ndarray:
        """Sum the gradients into one entry per parameter row and return those entries' indices."""
        self._holders[self._rows] = self._places
        canonical_indices = _take_rows(self._holders, self._rows)
        is_canonical = canonical_indices == self._places
        (unique_indices,), (duplicates,) = (
            is_canonical.nonzero(),
            (~is_canonical).nonzero(),
        )
        targets = _take_rows(canonical_indices, duplicates).astype(np.intp)
        (unique_targets,) = (np.bincount(targets) > 0).nonzero()
        self._slots[unique_targets] = np.arange(len(unique_targets))
        scatter_indices = _take_rows(self._cells, _take_rows(self._slots, targets))
        sums, updates = [
            _take_rows(self._slopes, x).astype(float)
            for x in (unique_targets, duplicates)
        ]
        # Viewing float pairs as complex numbers halves the number of scatter-add operations.
        np.add.at(
            sums.view(complex).ravel(),
            scatter_indices.ravel(),
            updates.view(complex).ravel(),
        )
        _put_rows(self._slopes, unique_targets, sums.astype(np.float32))
        return unique_indices


def _digit_priors(token_counts: np.ndarray, digit: int) -> np.ndarray:
    """Return the log-prior of each value of a digit, conditioned on the lower digits."""
    joint = token_counts.reshape(-1, BASE, BASE**digit).sum(axis=0).T + 1e-9
    return np.log(joint / joint.sum(axis=1, keepdims=True)).astype(np.float32)


def _allocate_aligned(*shape: int) -> np.ndarray:
    """Allocate an uninitialised, cache-aligned array so that no row straddles two cache lines."""
    buffer = np.empty(math.prod(shape) + _CACHE_LINE_BYTES, np.float32)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize
    return buffer[offset : offset + math.prod(shape)].reshape(shape)


def _split_views(flat: np.ndarray, shapes: Sequence[tuple]) -> list[np.ndarray]:
    """Split a flat array into consecutive views with the given shapes."""
    views, offset = [], 0
    for shape in shapes:
        views.append(
            flat[offset : (offset := offset + math.prod(shape))].reshape(shape)
        )
    return views


def _split_rows(flat: np.ndarray, tables: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return views shaped like ``tables``, but with one element per embedding-width row."""
    return _split_views(
        flat, [(*x.shape[:-1], x.shape[-1] // _EMBEDDING_SIZE) for x in tables]
    )


def _as_rows(flat: np.ndarray) -> np.ndarray:
    return flat.reshape(-1, _EMBEDDING_SIZE)


def _take_rows(
    table: np.ndarray, rows: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Copy rows by index. Indices must be valid, as clipping replaces the slower bounds check."""
    return table.take(rows, 0, out, "clip")


def _put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    table.view(_ROW_DTYPE).put(rows, values.view(_ROW_DTYPE), "clip")
