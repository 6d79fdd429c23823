"""A bidirectional GRU (Cho et al., 2014) that classifies every byte in a window of text."""

from dataclasses import dataclass

import numpy as np

from aeromart.llm.training import sigmoid

# Pads the last window of a text. This byte never occurs in valid UTF-8.
PADDING = 0xFF


@dataclass
class ByteGru:
    """Byte-level GRU with separate weights for each direction.

    ``inputs`` and ``recurrent`` are further indexed by update gate, reset gate and candidate state.
    Windows are batched as the columns of a byte matrix, so each time step advances all of them.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, n_classes: int, rng: np.random.Generator
    ) -> "ByteGru":
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = sample_normal(0.1, 2, 3, 256, hidden_size)
        # Saturate the update gate at zero for padding, so it leaves the state unchanged and receives no gradient.
        inputs[:, 0, PADDING] = -1e4
        recurrent = sample_normal(hidden_size**-0.5, 2, 3, hidden_size, hidden_size)
        output = sample_normal(0.3, 2, n_classes, hidden_size)
        return cls(inputs, recurrent, output, np.zeros((n_classes, 1), np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]

    def label(
        self, windows: np.ndarray, tapes: tuple[list, list] | None = None
    ) -> np.ndarray:
        """Return probabilities indexed by (position, class, window), with zeros at padded positions.

        If given, ``tapes`` records each direction's activations for backpropagation.
        """
        logits = (
            np.zeros((len(windows), len(self.bias), windows.shape[1]), self.bias.dtype)
            + self.bias
        )
        for direction, positions in enumerate(
            (range(len(windows)), reversed(range(len(windows))))
        ):
            state = np.zeros((windows.shape[1], self.output.shape[2]), self.bias.dtype)
            for position in positions:
                input_proj = self.inputs[direction].take(windows[position], axis=1)
                hidden_proj = state @ self.recurrent[direction]
                update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
                candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
                prev_state = state
                state = state + update * (candidate - state)
                logits[position] += self.output[direction] @ state.T
                if tapes:
                    tapes[direction].append(
                        (
                            position,
                            prev_state,
                            update,
                            reset,
                            candidate,
                            hidden_proj[2],
                            state,
                        )
                    )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * ((windows != PADDING) / exp_logits.sum(axis=1))[:, None]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy over unpadded positions by backpropagation through time."""
        tapes: tuple[list, list] = ([], [])
        valid_mask = windows != PADDING
        grad_logits = self.label(windows, tapes)
        grad_logits[:, labels, np.arange(len(labels))] -= valid_mask
        grad_logits /= max(valid_mask.sum(), 1)
        grad_inputs, grad_recurrent, grad_output, _ = map(
            np.zeros_like, self.parameters()
        )
        for direction, tape in enumerate(tapes):
            grad_from_next = 0
            for (
                position,
                prev_state,
                update,
                reset,
                candidate,
                hidden_proj,
                state,
            ) in reversed(tape):
                grad_output[direction] += grad_logits[position] @ state
                grad_state = (
                    grad_from_next + grad_logits[position].T @ self.output[direction]
                )
                grad_candidate = grad_state * update * (1 - candidate * candidate)
                grad_update = (
                    grad_state * (candidate - prev_state) * update * (1 - update)
                )
                grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
                grad_gates = np.stack([grad_update, grad_reset, grad_candidate])
                np.add.at(
                    grad_inputs[direction], (slice(None), windows[position]), grad_gates
                )
                grad_gates[2] *= reset
                grad_recurrent[direction] += prev_state.T @ grad_gates
                grad_from_next = grad_state * (1 - update) + (
                    grad_gates @ self.recurrent[direction].swapaxes(1, 2)
                ).sum(axis=0)
        return [
            grad_inputs,
            grad_recurrent,
            grad_output,
            grad_logits.sum(axis=(0, 2))[:, None],
        ]
