"""A unidirectional LSTM over a batch of sequences, with backpropagation through time."""

import numpy as np

from footfall.llm.arrays import packed_step_indices, sigmoid


class LSTMPass:
    """An LSTM forward pass, computed on construction.

    ``gate_inputs`` holds each element's input projection for the four gates, and ``states`` its hidden state.
    """

    def __init__(
        self,
        gate_inputs: np.ndarray,
        recurrent_weights: np.ndarray,
        lengths: np.ndarray,
        backwards: bool,
    ):
        n_hidden = len(recurrent_weights)
        self._feedback = recurrent_weights
        self._steps = packed_step_indices(lengths, backwards)
        self._gates = np.empty_like(gate_inputs)
        self.states, self._earlier_states, self._earlier_cells = np.empty(
            (3, len(gate_inputs), n_hidden), gate_inputs.dtype
        )
        state = cell = np.zeros((len(lengths), n_hidden), gate_inputs.dtype)
        for indices in self._steps:
            state = state[: len(indices)]
            cell = cell[: len(indices)]
            self._earlier_states[indices], self._earlier_cells[indices] = state, cell
            gates = gate_inputs[indices] + state @ recurrent_weights
            gates[:, :-n_hidden], gates[:, -n_hidden:] = sigmoid(
                gates[:, :-n_hidden]
            ), np.tanh(gates[:, -n_hidden:])
            forget_gate, in_gate, out_gate, candidate = _split_gates(gates)
            cell = forget_gate * cell + in_gate * candidate
            state = out_gate * np.tanh(cell)
            self._gates[indices], self.states[indices] = gates, state

    def gradients(self, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients for ``gate_inputs`` and ``recurrent_weights``, given the gradient for ``states``."""
        forget_gate, in_gate, out_gate, candidate = _split_gates(self._gates)
        tanh_cell = np.tanh(forget_gate * self._earlier_cells + in_gate * candidate)
        dstate_dcell = out_gate * (1 - tanh_cell**2)
        local_grads = [
            self._earlier_cells * forget_gate * (1 - forget_gate),
            candidate * in_gate * (1 - in_gate),
            tanh_cell * out_gate * (1 - out_gate),
        ]
        d_gate_inputs = np.concatenate(
            [*local_grads, in_gate * (1 - candidate**2)], axis=1
        )

        d_state_next = d_cell_next = d_states[:0]
        for indices in reversed(self._steps):
            d_state = d_states[indices]
            d_state[: len(d_state_next)] += d_state_next
            d_cell = d_state * dstate_dcell[indices]
            d_cell[: len(d_cell_next)] += d_cell_next
            d_gate_inputs[indices] *= np.concatenate(
                [d_cell, d_cell, d_state, d_cell], axis=1
            )
            d_state_next = d_gate_inputs[indices] @ self._feedback.T
            d_cell_next = d_cell * forget_gate[indices]
        return d_gate_inputs, self._earlier_states.T @ d_gate_inputs


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(len(gates), 4, gates.shape[1] // 4).swapaxes(0, 1)
