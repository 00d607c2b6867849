"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a text.

Gates and candidates use softsign, x / (1 + |x|), instead of sigmoid and tanh because NumPy computes
it four times faster. Array axes are ordered (time, gate, lane, unit), and the gate order is update,
reset, candidate.

Each direction propagates its hidden state through a whole text. To vectorize this, texts are
concatenated and reshaped into lanes (the batch dimension) that are processed in parallel. Each lane
first runs from a zero state, then is recomputed from the previous lane's final state until its
states converge with those already computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fundloom.llm.words import sum_segments

# Padding symbol inserted after each text. It resets the hidden state to zero.
PADDING = 256

# Symbols processed at a time, maximum number of lanes, and minimum lane length.
SEGMENT_BYTES = 1 << 20
_LANES = 512
_SHORTEST_LANE = 256

# Steps between convergence checks when recomputing a lane, and the convergence tolerance. Smaller
# differences between states are only rounding error.
_STRIDE, _REJOINED = 16, 1e-6

_GATE_SATURATION = 1e30

# Batch size and sequence length of each training step.
LANES_PER_STEP, STRETCH_BYTES = 64, 40


@dataclass(frozen=True)
class ByteGru:
    """GRU weights. The first axis of ``inputs``, ``recurrent`` and ``readout`` is the direction."""

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> ByteGru:
        """Initialize small random weights, biasing update gates so units decay at varied rates."""
        inputs = rng.normal(0, 0.1, (2, 3, PADDING + 1, hidden_size))
        inputs[:, 0] -= np.linspace(0, 4, hidden_size)
        inputs[:, :, PADDING] = [[_GATE_SATURATION], [-_GATE_SATURATION], [0]]
        recurrent = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
        readout = rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size))
        return cls(
            *(
                w.astype(np.float32)
                for w in (inputs, recurrent, readout, np.zeros(num_classes))
            )
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.readout, self.bias]

    def label_positions(self, lanes: np.ndarray) -> np.ndarray:
        """Return class probabilities for each symbol in ``lanes``, shaped (class, time, lane)."""
        return self._probabilities(
            self._states(0, lanes), self._states(1, lanes[::-1]), lanes
        )

    def label_stream(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield (class, symbol) probabilities for each segment of an arbitrarily long sequence."""
        segments = np.split(symbols, range(SEGMENT_BYTES, len(symbols), SEGMENT_BYTES))
        fwd_state = np.zeros(self.inputs.shape[-1], self.inputs.dtype)
        bwd_states = [fwd_state]
        for segment in segments[:0:-1]:
            bwd_states.append(
                self._chained(1, _reshape_to_lanes(segment), bwd_states[-1])[
                    -1, -1
                ].copy()
            )
        for segment in segments:
            lanes = _reshape_to_lanes(segment)
            forward = self._chained(0, lanes, fwd_state)
            backward = self._chained(1, lanes, bwd_states.pop())[:, ::-1]
            probs = self._probabilities(forward, backward, lanes)
            fwd_state = forward[-1, -1].copy()
            yield probs.swapaxes(1, 2).reshape(len(probs), -1)[:, : len(segment)]

    def pool(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean-pool class probabilities over the bytes of each text. Empty texts get zeros."""
        symbols = np.insert(data.astype(np.int16), offsets[1:], PADDING)
        bounds = offsets + np.arange(len(offsets))
        totals = np.zeros((len(self.bias), len(offsets) - 1))
        for segment_idx, probs in enumerate(self.label_stream(symbols)):
            local_bounds = np.clip(
                bounds - segment_idx * SEGMENT_BYTES, 0, probs.shape[1]
            )
            totals += [sum_segments(row.astype(float), local_bounds) for row in probs]
        return (totals / np.maximum(totals.sum(axis=0), 1e-9)).T

    def gradients(
        self, lanes: np.ndarray, labels: np.ndarray, hidden: np.ndarray | None = None
    ) -> list[np.ndarray]:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time.

        ``hidden`` holds each direction's initial states and is overwritten with the final states.
        """
        symbols, caches = (lanes, lanes[::-1]), ([], [])
        initial_states = (0, 0) if hidden is None else hidden
        states = [
            self._states(d, symbols[d], initial_states[d], caches[d]) for d in (0, 1)
        ]
        if hidden is not None:
            hidden[:] = [direction_states[-1] for direction_states in states]
        mask = lanes != PADDING
        one_hot = np.arange(len(self.bias))[:, None, None] == labels
        grad_logits = (self._probabilities(*states, lanes) - (one_hot & mask)) / int(
            mask.sum()
        )
        grads = []
        for direction, grad_output in enumerate((grad_logits, grad_logits[:, ::-1])):
            grad_states = np.tensordot(grad_output, self.readout[direction], (0, 0))
            gru_grads = self._unroll(
                direction, symbols[direction], caches[direction], grad_states
            )
            grads.append((*gru_grads, np.tensordot(grad_output, states[direction], 2)))
        return [*map(np.stack, zip(*grads)), grad_logits.sum(axis=(1, 2))]

    def _chained(
        self, direction: int, lanes: np.ndarray, initial_state: np.ndarray
    ) -> np.ndarray:
        """Return one direction's states in processing order, carrying state from lane to lane."""
        lanes = lanes[::-1, ::-1] if direction else lanes
        initial_states = np.zeros(
            (lanes.shape[1], len(initial_state)), initial_state.dtype
        )
        initial_states[0] = initial_state
        states = self._states(direction, lanes, initial_states)
        stale_lanes = np.arange(1, lanes.shape[1])
        while len(stale_lanes):
            prev_state = states[-1, stale_lanes - 1]
            for t in range(0, len(lanes), _STRIDE):
                window = (slice(t, t + _STRIDE), stale_lanes)
                new_states = self._states(direction, lanes[window], prev_state)
                changed = (
                    np.abs(new_states[-1] - states[window][-1]).max(axis=1) > _REJOINED
                )
                states[window] = new_states
                stale_lanes = stale_lanes[changed]
                prev_state = new_states[-1, changed]
                if not len(stale_lanes):
                    break
            # A lane that did not converge has a new final state, so recompute the next lane.
            stale_lanes = stale_lanes[stale_lanes + 1 < lanes.shape[1]] + 1
        return states

    def _states(
        self,
        direction: int,
        lanes: np.ndarray,
        initial_state: np.ndarray | int = 0,
        cache: list | None = None,
    ) -> np.ndarray:
        """Return the state after each symbol. ``cache`` collects activations for backprop."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        states = np.zeros(
            (len(lanes) + 1, lanes.shape[1], inputs.shape[-1]), inputs.dtype
        )
        states[0] = initial_state
        for symbols, prev_state, next_state in zip(lanes, states, states[1:]):
            x_proj = inputs.take(symbols, axis=1)
            h_proj = prev_state @ recurrent
            gates = _softsign(np.add(x_proj[:2], h_proj[:2], out=x_proj[:2]))
            gates *= 0.5
            gates += 0.5
            candidate = _softsign(
                np.add(x_proj[2], gates[1] * h_proj[2], out=x_proj[2])
            )
            np.subtract(candidate, prev_state, out=next_state)
            next_state *= gates[0]
            next_state += prev_state
            if cache is not None:
                cache.append((prev_state, *gates, candidate, h_proj[2]))
        return states[1:]

    def _unroll(
        self, direction: int, lanes: np.ndarray, cache: list, grad_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate state gradients through time to the input and recurrent weights."""
        recurrent_transposed = np.ascontiguousarray(
            self.recurrent[direction].swapaxes(1, 2)
        )
        grad_recurrent = np.zeros_like(recurrent_transposed)
        grad_x_proj = np.empty((3, *grad_states.shape), grad_states.dtype)
        grad_hidden = np.zeros_like(grad_states[0])
        for t in reversed(range(len(lanes))):
            prev_state, update, reset, candidate, h_proj = cache[t]
            grad_hidden += grad_states[t]
            grad_candidate = grad_hidden * update * (1 - np.abs(candidate)) ** 2
            grad_update = (
                grad_hidden * (candidate - prev_state) * _gate_derivative(update)
            )
            grad_reset = grad_candidate * h_proj * _gate_derivative(reset)
            grad_x_proj[:, t] = grad_h_proj = np.stack(
                [grad_update, grad_reset, grad_candidate]
            )
            grad_h_proj[2] *= reset
            grad_recurrent += prev_state.T @ grad_h_proj
            grad_hidden = grad_hidden * (1 - update) + (
                grad_h_proj @ recurrent_transposed
            ).sum(axis=0)
        hidden_size = grad_hidden.shape[-1]
        flat_idx = (lanes[..., None] * hidden_size + np.arange(hidden_size)).ravel()
        grad_inputs = [
            np.bincount(flat_idx, grad.ravel(), (PADDING + 1) * hidden_size)
            for grad in grad_x_proj
        ]
        return np.reshape(grad_inputs, self.inputs[direction].shape), grad_recurrent

    def _probabilities(
        self, forward: np.ndarray, backward: np.ndarray, lanes: np.ndarray
    ) -> np.ndarray:
        logits = np.tensordot(self.readout[0], forward, (1, 2))
        logits += np.tensordot(self.readout[1], backward, (1, 2))[:, ::-1]
        logits += self.bias[:, None, None]
        logits -= logits.max(axis=0)
        probs = np.exp(logits, out=logits)
        probs *= (lanes != PADDING) / probs.sum(axis=0)
        return probs


def train_gru(
    data: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    lanes_per_step: int = LANES_PER_STEP,
    lane_bytes: int = STRETCH_BYTES,
    learning_rate: float = 0.06,
) -> ByteGru:
    """Train with Adam on random windows of non-empty texts. ``labels`` are class indices.

    Every other lane keeps its hidden state from the previous step, whatever that window's language.
    This teaches the model to classify mid-text and to revise an earlier prediction.
    """
    rng = np.random.default_rng(0)
    model = ByteGru.untrained(labels.max() + 1, hidden_size, rng)
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(w) for w in model.weights] for _ in range(2)
    )
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(labels), (steps, lanes_per_step), p=sample_weights / sample_weights.sum()
    )
    hidden = np.zeros((2, lanes_per_step, hidden_size), np.float32)
    for step, indices in enumerate(batches, start=1):
        hidden[:, ::2] = 0
        starts = offsets[indices]
        ends = offsets[indices + 1]
        starts = rng.integers(
            starts, np.maximum(starts, ends - lane_bytes), endpoint=True
        )
        grads = model.gradients(
            slice_lanes(data, starts, ends, lane_bytes), labels[indices], hidden
        )
        grads[0][:, :, PADDING] = 0
        bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        step_size = (
            learning_rate * bias_correction * min(1, 2 * (1 - (step - 1) / steps))
        )
        for weight, grad, exp_avg, exp_avg_sq in zip(
            model.weights, grads, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            weight -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return model


def slice_lanes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Take ``length`` symbols from each start, shaped (time, lane) and padded from ``ends`` on."""
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PADDING)
    )


def _reshape_to_lanes(symbols: np.ndarray) -> np.ndarray:
    """Split a sequence into consecutive lanes, shaped (time, lane). Full segments are unpadded."""
    length = max(_SHORTEST_LANE, -(-len(symbols) // _LANES))
    padded = np.pad(symbols, (0, -len(symbols) % length), constant_values=PADDING)
    return np.ascontiguousarray(padded.reshape(-1, length).T, np.intp)


def _softsign(values: np.ndarray) -> np.ndarray:
    """Apply softsign to ``values`` in place and return the array."""
    denominator = np.abs(values)
    denominator += 1
    values /= denominator
    return values


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * np.minimum(gate, 1 - gate) ** 2
