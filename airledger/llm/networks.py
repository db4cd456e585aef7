"""A bidirectional recurrent layer with backpropagation, and the Adam optimiser.

Arrays have one column per item, and both directions are computed together along a leading axis of size 2.
"""

from collections.abc import Callable

import numpy as np

from airledger.llm.batches import lengths_to_offsets, offsets_to_segment_ids

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Initialise random normal weights, scaled by fan-in (the last axis) to preserve input variance."""
    return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)


class GruCell:
    """Gated recurrent unit (Cho et al., 2014). The hidden state is also the output."""

    gates, states = 3, 1

    @staticmethod
    def step(
        input_proj: np.ndarray, hidden_proj: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, Callable]:
        """Return the next state and a backward function mapping its gradient to those of the three arguments."""
        size = state.shape[1]
        gates = sigmoid(input_proj[:, size:] + hidden_proj[:, size:])
        update_gate = gates[:, :size]
        reset_gate = gates[:, size:]
        candidate = np.tanh(input_proj[:, :size] + reset_gate * hidden_proj[:, :size])

        def backward(gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            d_candidate = gradient * (1 - update_gate) * (1 - candidate**2)
            d_gates = np.hstack(
                [gradient * (state - candidate), d_candidate * hidden_proj[:, :size]]
            )
            d_gates *= gates * (1 - gates)
            return (
                np.hstack([d_candidate, d_gates]),
                np.hstack([d_candidate * reset_gate, d_gates]),
                gradient * update_gate,
            )

        return candidate + update_gate * (state - candidate), backward


class LstmCell:
    """Long short-term memory (Hochreiter and Schmidhuber, 1997). The state is the hidden state, then the cell state."""

    gates, states = 4, 2

    @staticmethod
    def step(
        input_proj: np.ndarray, hidden_proj: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, Callable]:
        """Return the next state and a backward function mapping its gradient to those of the three arguments."""
        size = state.shape[1] // 2
        preactivation = input_proj + hidden_proj
        candidate = np.tanh(preactivation[:, :size])
        gates = sigmoid(preactivation[:, size:])
        input_gate = gates[:, :size]
        forget_gate = gates[:, size : 2 * size]
        output_gate = gates[:, 2 * size :]
        cell_state = forget_gate * state[:, size:] + input_gate * candidate
        cell_tanh = np.tanh(cell_state)

        def backward(gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            d_output = gradient[:, :size]
            d_cell_state = gradient[:, size:] + d_output * output_gate * (
                1 - cell_tanh**2
            )
            d_gates = np.hstack(
                [
                    d_cell_state * candidate,
                    d_cell_state * state[:, size:],
                    d_output * cell_tanh,
                ]
            )
            d_preactivation = np.hstack(
                [
                    d_cell_state * input_gate * (1 - candidate**2),
                    d_gates * gates * (1 - gates),
                ]
            )
            return (
                d_preactivation,
                d_preactivation,
                np.hstack([np.zeros_like(d_output), d_cell_state * forget_gate]),
            )

        return np.hstack([output_gate * cell_tanh, cell_state]), backward


class BidirectionalRnn:
    """Bidirectional RNN with a linear output projection of both hidden states at each timestep."""

    def __init__(
        self,
        cell: type,
        input_size: int,
        hidden_size: int,
        output_size: int,
        rng: np.random.Generator,
    ):
        self._cell, self._hidden = cell, hidden_size
        self.weights: Weights = {
            "input": init_weights(rng, 2, cell.gates * hidden_size, input_size),
            "state": init_weights(rng, 2, cell.gates * hidden_size, hidden_size) / 2,
            "bias": np.zeros((2, cell.gates * hidden_size, 1), np.float32),
            "output": init_weights(rng, 2, output_size, hidden_size),
            "output_bias": np.zeros((output_size, 1), np.float32),
        }

    def run(
        self, inputs: np.ndarray, offsets: np.ndarray, learn: bool = False
    ) -> tuple[np.ndarray, Callable]:
        """Run the forward pass over the sequences delimited by `offsets`. Requires at least one item.

        Returns the outputs and a backward function that maps output gradients to weight and input gradients. The
        backward function is only valid when `learn` is true.
        """
        weights, size = self.weights, self._hidden
        item_indices, step_offsets = _order_by_timestep(offsets)
        ordered_inputs = np.stack(
            [inputs.take(order, axis=1) for order in item_indices]
        )
        state = np.zeros((2, self._cell.states * size, step_offsets[1]), inputs.dtype)
        hidden = np.empty((2, size, inputs.shape[1]), inputs.dtype)
        step_cache = []
        for start, end in zip(step_offsets, step_offsets[1:]):
            prev_state = state[:, :, : end - start]
            input_proj = (
                weights["input"] @ ordered_inputs[:, :, start:end] + weights["bias"]
            )
            state, step_backward = self._cell.step(
                input_proj, weights["state"] @ prev_state[:, :size], prev_state
            )
            hidden[:, :, start:end] = state[:, :size]
            if learn:
                step_cache.append((start, end, prev_state[:, :size], step_backward))

        def backward(d_outputs: np.ndarray) -> tuple[Weights, np.ndarray]:
            d_ordered_outputs = np.stack(
                [d_outputs.take(order, axis=1) for order in item_indices]
            )
            d_hidden = weights["output"].mT @ d_ordered_outputs
            d_gates = np.empty(
                (2, self._cell.gates * size, inputs.shape[1]), inputs.dtype
            )
            d_state = np.zeros(
                (2, self._cell.states * size, step_offsets[1]), inputs.dtype
            )
            d_recurrent = np.zeros_like(weights["state"])
            for start, end, prev_hidden, step_backward in reversed(step_cache):
                d_active_state = d_state[:, :, : end - start]
                d_active_state[:, :size] += d_hidden[:, :, start:end]
                d_gates[:, :, start:end], d_hidden_proj, d_active_state[:] = (
                    step_backward(d_active_state)
                )
                d_active_state[:, :size] += weights["state"].mT @ d_hidden_proj
                d_recurrent += d_hidden_proj @ prev_hidden.mT
            d_weights = {
                "input": d_gates @ ordered_inputs.mT,
                "state": d_recurrent,
                "bias": d_gates.sum(axis=2, keepdims=True),
                "output": d_ordered_outputs @ hidden.mT,
                "output_bias": d_outputs.sum(axis=1, keepdims=True),
            }
            return d_weights, _sum_directions_by_item(
                weights["input"].mT @ d_gates, item_indices
            )

        return (
            _sum_directions_by_item(weights["output"] @ hidden, item_indices)
            + weights["output_bias"],
            backward,
        )


class Adam:
    """In-place Adam optimiser (Kingma and Ba, 2015). The learning rate decays linearly to zero over `steps`."""

    def __init__(self, weights: Weights, learning_rate: float, steps: int):
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._done = 0
        self._moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }

    def update(self, gradients: Weights) -> None:
        """Apply one optimisation step to the weights."""
        learning_rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        learning_rate *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )


def _order_by_timestep(offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the item indices in time-major order for each direction, and the timestep offsets.

    Sequences are sorted longest first within a timestep, so the active ones always form a prefix and need no padding.
    """
    lengths = np.diff(offsets)
    step_offsets = lengths_to_offsets(len(lengths) - np.bincount(lengths).cumsum()[:-1])
    timesteps = offsets_to_segment_ids(step_offsets)
    sequence_ids = np.argsort(-lengths, kind="stable")[
        np.arange(len(timesteps)) - step_offsets[timesteps]
    ]
    return (
        np.stack(
            [
                offsets[sequence_ids] + timesteps,
                offsets[sequence_ids + 1] - 1 - timesteps,
            ]
        ),
        step_offsets.tolist(),
    )


def _sum_directions_by_item(values: np.ndarray, item_indices: np.ndarray) -> np.ndarray:
    """Restore the original item order in both directions and sum them."""
    inverse_indices = np.empty_like(item_indices)
    np.put_along_axis(
        inverse_indices, item_indices, np.arange(item_indices.shape[1]), axis=1
    )
    return values[0].take(inverse_indices[0], axis=1) + values[1].take(
        inverse_indices[1], axis=1
    )
