"""A character-level BiLSTM-CRF sequence tagger implemented in NumPy.

Inputs are character classes rather than raw characters, which makes the model language-independent:
lowercase letters map to one symbol, as do uppercase letters and each of four digit groups. Tag 0
means outside any span. Arrays are laid out as ``[time, direction, feature, window]``, so one time
step over many windows is a single matrix multiplication. The activation is softsign,
``x / (1 + |x|)``, which is several times cheaper than tanh on CPUs without wide SIMD units.
"""

import string
from dataclasses import dataclass

import numpy as np

from macropanel.llm.documents import map_characters
from macropanel.llm.paths import viterbi_decode
from macropanel.operators.arrays import spans

PADDING = 0

# Digit groups distinguish the leading digits of area codes, years and card numbers.
_DIGIT_PREDICATES = (
    "0".__contains__,
    "12".__contains__,
    "3456".__contains__,
    str.isdigit,
)
_SHAPE_PREDICATES = (
    str.isupper,
    str.isalpha,
    *_DIGIT_PREDICATES,
    "\n".__eq__,
    str.isspace,
)
_VOCAB_SIZE = 2 + len(_SHAPE_PREDICATES) + len(string.punctuation)

# Number of windows per forward pass, and number whose scores are held in memory at once.
_WINDOWS_PER_BATCH = 1024
_WINDOWS_PER_CHUNK = 4096

Arrays = list[np.ndarray]


def encode_symbols(text: str) -> np.ndarray:
    """Map each code point to its character-class symbol."""
    return map_characters(text, _encode_character, np.uint8)


def _encode_character(character: str) -> int:
    for symbol, has_shape in enumerate(_SHAPE_PREDICATES, 1):
        if has_shape(character):
            return symbol
    return 2 + len(_SHAPE_PREDICATES) + string.punctuation.find(character)


@dataclass
class Tagger:
    """BiLSTM-CRF model weights.

    ``gates`` maps the hidden state, embedding and bias term to the input, forget and output gates
    and the candidate cell state.
    """

    embedding: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    transitions: np.ndarray

    def tag(self, texts: list[str], stride: int = 320, margin: int = 32) -> np.ndarray:
        """Predict a tag for every code point, concatenated across all texts.

        The network runs on sliding windows with ``margin`` characters of context on each side, and
        each character is scored by the window whose center region contains it. Viterbi decoding
        then runs over each full text. Every text ends in padding, which is tagged as outside, so
        texts do not affect each other.
        """
        lengths = np.array([len(text) for text in texts], np.int64)
        window_size = stride + 2 * margin
        window_counts = lengths // stride + 1
        offsets = stride * spans(0, window_counts)[:, None] - margin
        positions = np.arange(window_size)
        remaining = np.repeat(lengths, window_counts)[:, None] - offsets
        text_mask = (positions >= -offsets) & (positions < remaining)
        starts = (
            np.repeat(np.cumsum(lengths) - lengths, window_counts)
            + offsets[:, 0]
            + margin
        )
        symbols = np.pad(encode_symbols("".join(texts)), (margin, window_size))
        windows = (
            np.lib.stride_tricks.sliding_window_view(symbols, window_size)[starts]
            * text_mask
        )
        center = slice(margin, margin + stride)

        def score_chunk(chunk: np.ndarray) -> tuple[np.ndarray, bool]:
            batches = np.array_split(chunk, -(-len(chunk) // _WINDOWS_PER_BATCH))
            scores = [
                self.emissions(np.ascontiguousarray(batch.T))[center]
                for batch in batches
            ]
            return np.concatenate(scores, axis=2), chunk[-1, center][-1] != PADDING

        chunks = np.array_split(windows, -(-len(windows) // _WINDOWS_PER_CHUNK))
        return viterbi_decode(map(score_chunk, chunks), self.transitions)[
            text_mask[:, center]
        ]

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Return ``[time, tag, window]`` scores, relative to tag 0, for ``[time, window]`` input."""
        num_steps, num_windows = symbols.shape
        inputs, cell = self._initial(num_windows)
        scores = np.zeros((num_steps, len(self.transitions), num_windows), cell.dtype)
        for t, step_symbols in enumerate(_stack_bidirectional(symbols)):
            self._step(step_symbols, inputs, cell)
            logits = self.readout @ inputs[:, : cell.shape[1]]
            scores[t] += logits[0]
            scores[~t] += logits[1]
        scores = _mask_padding(scores, symbols)
        return scores - scores[:, :1]

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, Arrays]:
        """Return the negative log-likelihood of the tags and its gradient for each weight array."""
        bidirectional_symbols = _stack_bidirectional(symbols)
        inputs, cell = self._initial(symbols.shape[1])
        hidden_size, history = cell.shape[1], []
        for step_symbols in bidirectional_symbols:
            history.append(
                (self._step(step_symbols, inputs, cell), inputs.copy(), cell.copy())
            )
        gates, inputs, cells = map(np.array, zip(*history))
        states = inputs[:, :, :hidden_size].copy()
        inputs[:, :, :hidden_size] = _shift_right(states)
        logits = self.readout @ states
        scores = _mask_padding(logits[:, 0] + logits[::-1, 1], symbols)
        loss, d_scores, d_transitions = _crf_loss(scores, self.transitions, tags)

        d_logits = _stack_bidirectional(d_scores)
        d_gates = self._through_time(
            self.readout.mT @ d_logits, gates, cells, bidirectional_symbols != PADDING
        )
        d_embedded = (self.gates.mT @ d_gates)[:, :, hidden_size:-1]
        one_hot = np.eye(_VOCAB_SIZE, dtype=cell.dtype)[bidirectional_symbols]
        return loss, [
            (d_embedded @ one_hot).sum(axis=(0, 1)),
            (d_gates @ inputs.mT).sum(axis=0),
            (d_logits @ states.mT).sum(axis=0),
            d_transitions,
        ]

    def _initial(self, num_windows: int) -> tuple[np.ndarray, np.ndarray]:
        inputs = np.zeros((2, self.gates.shape[2], num_windows), self.gates.dtype)
        inputs[:, -1] = 1
        return inputs, np.zeros(
            (2, self.readout.shape[2], num_windows), self.gates.dtype
        )

    def _step(
        self, step_symbols: np.ndarray, inputs: np.ndarray, cell: np.ndarray
    ) -> np.ndarray:
        """Advance both directions in place and return the gates. Padding resets the state."""
        hidden_size = cell.shape[1]
        for direction, symbols in enumerate(step_symbols):
            inputs[direction, hidden_size:-1] = self.embedding.T.take(symbols, axis=0).T
        gates = _activation(self.gates @ inputs)
        gates[:, : 3 * hidden_size] += 1
        gates[:, : 3 * hidden_size] *= 0.5
        input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
        cell *= forget_gate
        cell += input_gate * candidate
        cell *= (step_symbols != PADDING).astype(cell.dtype)[:, None]
        np.multiply(output_gate, _activation(cell), out=inputs[:, :hidden_size])
        return gates

    def _through_time(
        self,
        d_states: np.ndarray,
        gates: np.ndarray,
        cells: np.ndarray,
        text_mask: np.ndarray,
    ) -> np.ndarray:
        """Backpropagate through time and return the gradients of the gate pre-activations."""
        input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
        cell_activations = _activation(cells)
        hidden_size = cells.shape[2]
        d_state_d_cell = output_gate * _activation_derivative(cell_activations)
        d_gates = np.concatenate(
            [
                _activation_derivative(2 * input_gate - 1) / 2 * candidate,
                _activation_derivative(2 * forget_gate - 1) / 2 * _shift_right(cells),
                _activation_derivative(2 * output_gate - 1) / 2 * cell_activations,
                _activation_derivative(candidate) * input_gate,
            ],
            axis=2,
        )
        recurrent_weights = np.ascontiguousarray(self.gates.mT[:, :hidden_size])
        d_state = d_cell = 0
        for t in reversed(range(len(gates))):
            d_state = d_state + d_states[t]
            d_cell = (d_cell + d_state * d_state_d_cell[t]) * text_mask[t, :, None]
            d_gates[t] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
            d_state = recurrent_weights @ d_gates[t]
            d_cell = d_cell * forget_gate[t]
        return d_gates


def init_tagger(
    num_tags: int, hidden_size: int, embedding_size: int, seed: int = 0
) -> Tagger:
    """Create a tagger with random weights and a forget gate bias of 1."""
    rng = np.random.default_rng(seed)
    gates = rng.normal(0, 0.2, (2, 4 * hidden_size, hidden_size + embedding_size + 1))
    gates[:, hidden_size : 2 * hidden_size, -1] = 1
    embedding = rng.normal(0, 1, (embedding_size, _VOCAB_SIZE))
    weights = (
        embedding,
        gates,
        rng.normal(0, 0.3, (2, num_tags, hidden_size)),
        np.zeros((num_tags, num_tags)),
    )
    return Tagger(*(array.astype(np.float32) for array in weights))


def fit(
    model: Tagger,
    symbols: np.ndarray,
    tags: np.ndarray,
    num_steps: int,
    batch_size: int = 32,
    learning_rate: float = 0.04,
    seed: int = 0,
) -> Tagger:
    """Train in place on ``[window, time]`` examples with Adam, decaying the learning rate to 0."""
    rng, weights = np.random.default_rng(seed), list(vars(model).values())
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(symbols), size=batch_size)
        _, gradients = model.gradients(symbols[batch_indices].T, tags[batch_indices].T)
        grad_norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients))
        step_size = (
            learning_rate
            * min(1, 2 - 2 * step / num_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            clipped = gradient / max(grad_norm, batch_size)
            first_moment += 0.1 * (clipped - first_moment)
            second_moment += 0.01 * (clipped**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the CRF loss and its score and transition gradients, using scaled forward-backward."""
    max_scores = scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores - max_scores, dtype=float)
    exp_transitions = np.exp(transitions, dtype=float)
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    scales, incoming = np.empty(max_scores.shape), 1
    for t in range(len(scores)):
        unnormalized = incoming * exp_scores[t]
        scales[t] = unnormalized.sum(axis=0)
        forward[t] = unnormalized / scales[t]
        incoming = exp_transitions.T @ forward[t]
    exp_scores /= scales
    for t in range(len(scores) - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])
    one_hot_tags = np.eye(len(exp_transitions))[tags].mT
    gold_counts = (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    gold_score = (one_hot_tags * scores).sum() + (gold_counts * transitions).sum()
    loss = (np.log(scales) + max_scores).sum() - gold_score
    return (
        loss,
        (forward * backward - one_hot_tags).astype(scores.dtype),
        expected_counts - gold_counts,
    )


def _activation(values: np.ndarray) -> np.ndarray:
    result = np.abs(values)
    result += 1
    return np.divide(values, result, out=result)


def _activation_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of softsign from its output."""
    return (1 - np.abs(activations)) ** 2


def _mask_padding(scores: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    scores[:, 0][symbols == PADDING] += 100
    return scores


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _shift_right(sequence: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros_like(sequence[:1]), sequence[:-1]])


def _split_gates(gates: np.ndarray) -> Arrays:
    hidden_size = gates.shape[-2] // 4
    return [gates[..., i * hidden_size : (i + 1) * hidden_size, :] for i in range(4)]
