"""A small bidirectional LSTM in NumPy for binary sequence labelling."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from bedpulse.llm.arrays import Ragged, concat_ranges, prefix_sums

_ADAM_DECAYS = (0.9, 0.99)


class _ForwardCache(NamedTuple):
    """Forward pass results, with activations indexed by direction and time-major row."""

    order: np.ndarray
    steps: list[tuple[slice, slice]]
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    logits: np.ndarray


class BiLstm:
    """A bidirectional LSTM over a `Ragged` of feature vectors, with weights stacked by direction.

    All sequences and both directions are batched into one matrix multiplication per time step.
    """

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def untrained(
        cls, n_features: int, units: int, rng: np.random.Generator
    ) -> "BiLstm":
        shapes = {
            "input": (n_features, 4 * units),
            "state": (units, 4 * units),
            "output": (units, 1),
        }
        weights = {
            name: rng.normal(0, 0.1, (2, *shape)) for name, shape in shapes.items()
        }
        weights["bias"] = np.zeros((2, 1, 4 * units))
        # Gate order: input, forget, output, candidate. A forget bias of 1 retains state initially.
        weights["bias"][..., units : 2 * units] = 1
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def logits(self, sequences: Ragged) -> np.ndarray:
        return self._forward(sequences).logits

    def fit(
        self,
        batches: Iterable[tuple[Ragged, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Run one Adam step per batch of sequences and labels, at the matching learning rate."""
        first_moments = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        beta1, beta2 = _ADAM_DECAYS
        for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
            for name, gradient in self.gradients(*batch).items():
                first_moments[name] += (1 - beta1) * (gradient - first_moments[name])
                second_moments[name] += (1 - beta2) * (
                    gradient**2 - second_moments[name]
                )
                denominator = np.sqrt(second_moments[name] / (1 - beta2**step)) + 1e-8
                self.weights[name] -= (
                    lr * first_moments[name] / (1 - beta1**step) / denominator
                )

    def gradients(self, sequences: Ragged, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
        order, steps, gates, cells, states, logits = self._forward(sequences)
        n_rows = len(labels)
        d_logits = ((_sigmoid(logits) - labels) / n_rows).astype(gates.dtype)[
            order, None
        ]
        d_states, d_cells, d_gates = map(np.zeros_like, (states, cells, gates))
        d_states[:, :n_rows] = d_logits * self.weights["output"].mT
        prev_states = np.empty_like(states[:, :n_rows])
        for curr, prev in reversed(steps):
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                gates[:, curr]
            )
            tanh_cell = np.tanh(cells[:, curr])
            d_state = d_states[:, curr]
            d_cell = d_cells[:, curr] + d_state * output_gate * (1 - tanh_cell**2)
            d_input_gate, d_forget_gate, d_output_gate, d_candidate = _split_gates(
                d_gates[:, curr]
            )
            d_input_gate[:] = d_cell * candidate * input_gate * (1 - input_gate)
            d_forget_gate[:] = d_cell * cells[:, prev] * forget_gate * (1 - forget_gate)
            d_output_gate[:] = d_state * tanh_cell * output_gate * (1 - output_gate)
            d_candidate[:] = d_cell * input_gate * (1 - candidate**2)
            d_cells[:, prev] = d_cell * forget_gate
            d_states[:, prev] += d_gates[:, curr] @ self.weights["state"].mT
            prev_states[:, curr] = states[:, prev]
        return {
            "input": sequences.values[order].mT @ d_gates,
            "state": prev_states.mT @ d_gates,
            "output": states[:, :n_rows].mT @ d_logits,
            "bias": d_gates.sum(axis=1, keepdims=True),
        }

    def _forward(self, sequences: Ragged) -> _ForwardCache:
        order, steps = _pack_time_steps(sequences)
        n_rows = len(sequences.values)
        units = self.weights["state"].shape[1]
        inputs = sequences.values @ self.weights["input"] + self.weights["bias"]
        gates = inputs[[[0], [1]], order]
        cells, states = np.zeros((2, 2, n_rows + len(sequences), units), gates.dtype)
        for curr, prev in steps:
            preactivations = gates[:, curr] + states[:, prev] @ self.weights["state"]
            gates[:, curr, : 3 * units] = _sigmoid(preactivations[..., : 3 * units])
            gates[:, curr, 3 * units :] = np.tanh(preactivations[..., 3 * units :])
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                gates[:, curr]
            )
            cells[:, curr] = forget_gate * cells[:, prev] + input_gate * candidate
            states[:, curr] = output_gate * np.tanh(cells[:, curr])
        direction_logits = states[:, :n_rows] @ self.weights["output"]
        logits = np.bincount(order.ravel(), direction_logits.ravel(), n_rows)
        return _ForwardCache(order, steps, gates, cells, states, logits)


def _pack_time_steps(sequences: Ragged) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return the time-major row order per direction and (current, previous) slices per step.

    Within a step, longer sequences come first. The first step's previous slice points to the
    initial state rows, which are stored after all data rows.
    """
    longest_first = np.argsort(-sequences.sizes, kind="stable")
    batch_sizes = np.bincount(concat_ranges(0, sequences.sizes))
    sequence = longest_first[concat_ranges(0, batch_sizes)]
    step = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    order = [
        sequences.offsets[sequence] + step,
        sequences.offsets[sequence + 1] - 1 - step,
    ]
    starts = prefix_sums(batch_sizes).tolist()
    steps = [
        (slice(start, start + size), slice(prev_start, prev_start + size))
        for start, prev_start, size in zip(
            starts, [starts[-1], *starts], batch_sizes.tolist()
        )
    ]
    return np.array(order), steps


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    units = gates.shape[-1] // 4
    return [gates[..., start : start + units] for start in range(0, 4 * units, units)]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
