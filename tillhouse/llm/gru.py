"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a window.

Inputs have shape [position, window]. Internal arrays have shape [position, direction, unit,
window], so one matrix multiplication advances all windows by a time step in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Input id used to pad a window past the end of its text.
PADDING = 256


class _Step(NamedTuple):
    inputs: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class Network(NamedTuple):
    """GRU weights. ``from_input`` and ``from_state`` stack the reset, update and candidate rows.

    The embedding can learn a constant component, so the gates need no separate bias.
    """

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_label: np.ndarray
    label_bias: np.ndarray

    @classmethod
    def untrained(cls, units: int, n_labels: int, rng: np.random.Generator) -> Network:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, units**-0.5, shape).astype(np.float32)

        gate_shape = (2, 3 * units, units)
        bias = np.zeros((n_labels, 1), np.float32)
        embedding = init_weights(PADDING + 1, units) / 4
        return cls(
            embedding,
            init_weights(*gate_shape),
            init_weights(*gate_shape),
            init_weights(2, n_labels, units),
            bias,
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return per-byte label probabilities with shape [position, label, window]."""
        return self._read_out(
            (step.state for step in self._steps(_stack_bidirectional(windows))), windows
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Network:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        sequence = _stack_bidirectional(windows)
        units = self.embedding.shape[1]
        steps = list(self._steps(sequence))
        errors = self._read_out((step.state for step in steps), windows)
        errors[:, labels, np.arange(len(labels))] -= 1
        is_valid = windows != PADDING
        errors = _stack_bidirectional(
            errors * is_valid[:, None] / max(1, int(is_valid.sum()))
        )

        grads = Network(*map(np.zeros_like, self))
        grads.label_bias[:, 0] = errors[:, 0].sum(axis=(0, 2))
        d_state = np.zeros_like(steps[0].state)
        d_inputs = []
        for step, error in zip(reversed(steps), errors[::-1]):
            reset = step.gates[:, :units]
            update = step.gates[:, units:]
            d_state = d_state + self.to_label.mT @ error
            d_candidate = d_state * (1 - update) * (1 - step.candidate**2)
            d_reset = d_candidate * step.recalled
            d_update = d_state * (step.before - step.candidate)
            d_gates = np.hstack([d_reset, d_update]) * step.gates * (1 - step.gates)
            d_input_proj = np.hstack([d_gates, d_candidate])
            d_state_proj = np.hstack([d_gates, d_candidate * reset])

            grads.to_label[:] += error @ step.state.mT
            grads.from_input[:] += d_input_proj @ step.inputs
            grads.from_state[:] += d_state_proj @ step.before.mT
            d_inputs.append(d_input_proj.mT @ self.from_input)
            d_state = d_state * update + self.from_state.mT @ d_state_proj

        flat_idx = sequence[::-1, ..., None].astype(np.int64) * units + np.arange(units)
        np.add.at(grads.embedding.reshape(-1), flat_idx.ravel(), np.ravel(d_inputs))
        return grads

    def _steps(self, sequence: np.ndarray) -> Iterator[_Step]:
        units = self.embedding.shape[1]
        state = np.zeros((2, units, sequence.shape[2]), self.embedding.dtype)
        for input_ids in sequence:
            inputs = self.embedding.take(input_ids, axis=0)
            prev_state = state
            input_proj = self.from_input @ inputs.mT
            state_proj = self.from_state @ prev_state
            gates = input_proj[:, : 2 * units] + state_proj[:, : 2 * units]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate = gates[:, :units] * state_proj[:, 2 * units :]
            candidate += input_proj[:, 2 * units :]
            np.tanh(candidate, out=candidate)
            state = prev_state - candidate
            state *= gates[:, units:]
            state += candidate
            yield _Step(
                inputs, prev_state, gates, state_proj[:, 2 * units :], candidate, state
            )

    def _read_out(
        self, states: Iterator[np.ndarray], windows: np.ndarray
    ) -> np.ndarray:
        scores = np.tile(self.label_bias, (len(windows), 1, windows.shape[1]))
        for position, state in enumerate(states):
            forward, backward = self.to_label @ state
            scores[position] += forward
            scores[-1 - position] += backward
        for position_scores in scores:
            position_scores -= position_scores.max(axis=0)
            np.exp(position_scores, out=position_scores)
            position_scores /= position_scores.sum(axis=0)
        return scores


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)
