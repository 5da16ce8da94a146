"""NumPy implementation of a character-level BiLSTM-CRF and its gradients.

Arrays have shape (position, feature, window), so each recurrent step is a single matrix multiplication
over all windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from factorloom.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class BiLstmCrf:
    """Parameters of the BiLSTM-CRF model.

    ``embedding`` has one column per symbol. ``recurrent`` holds, per direction, the input, forget, output
    and candidate gate weights applied to (hidden state, embedding, 1). ``output`` projects each direction's
    hidden state to tag scores. ``transitions[a, b]`` is the score of a transition from tag a to tag b.
    """

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def random(
        cls,
        rng: np.random.Generator,
        vocab_size: int,
        num_tags: int,
        width: int,
        hidden: int,
    ) -> BiLstmCrf:
        """Randomly initialize a network with embedding size ``width`` and ``hidden`` units per direction."""
        recurrent = rng.normal(
            0, 0.5 / np.sqrt(hidden + width), (2, 4 * hidden, hidden + width + 1)
        )
        recurrent[:, hidden : 2 * hidden, -1] = 0.75
        parameters = (
            rng.normal(0, 1, (width, vocab_size)),
            recurrent,
            rng.normal(0, 0.3, (2, num_tags, hidden)),
            np.zeros((num_tags, 1)),
            np.zeros((num_tags, num_tags)),
        )
        return cls(*(parameter.astype(np.float32) for parameter in parameters))

    def parameters(self) -> list[np.ndarray]:
        """Return the trainable parameters."""
        return [
            self.embedding,
            self.recurrent,
            self.output,
            self.bias,
            self.transitions,
        ]

    def emissions(self, windows: np.ndarray, margin: int = 0) -> np.ndarray:
        """Return emission scores for symbols of shape (position, window), excluding ``margin`` positions at each end.

        Only the current step's state is kept, so all working arrays stay in the CPU cache.
        """
        (steps, batch_size), hidden = windows.shape, self.output.shape[2]
        emissions = np.tile(self.bias, (steps - 2 * margin, 1, batch_size))
        for weights, output, order in zip(self.recurrent, self.output, (1, -1)):
            state = np.ones((weights.shape[1], batch_size), weights.dtype)
            cell = np.zeros((hidden, batch_size), weights.dtype)
            state[:hidden] = 0
            for step, symbols in enumerate(windows[::order][: steps - margin]):
                self.embedding.take(symbols, axis=1, out=state[hidden:-1], mode="clip")
                _lstm_step(weights, state, cell, state[:hidden])
                if step >= margin:
                    emissions[::order][step - margin] += output @ state[:hidden]
        return emissions

    def loss_and_gradients(
        self, windows: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the negative log-likelihood of ``tags``, summed over windows, and its gradient per parameter."""
        embedded = self.embedding.take(windows, axis=1).swapaxes(0, 1)
        hidden = self.output.shape[2]
        states, caches = zip(
            _lstm_forward(self.recurrent[0], embedded),
            _lstm_forward(self.recurrent[1], embedded[::-1]),
        )
        fwd_scores, bwd_scores = (
            output @ state[1:, :hidden] for output, state in zip(self.output, states)
        )
        loss, d_emissions, d_transitions = _crf_loss(
            fwd_scores + bwd_scores[::-1] + self.bias, self.transitions, tags
        )

        d_output, d_recurrent, d_input = [], [], 0
        for direction, order in enumerate((1, -1)):
            d_scores = d_emissions[::order]
            d_output.append(
                np.tensordot(d_scores, states[direction][1:, :hidden], ([0, 2], [0, 2]))
            )
            d_hidden = self.output[direction].T @ d_scores
            d_weights, d_embedded = _lstm_backward(
                self.recurrent[direction],
                states[direction],
                caches[direction],
                d_hidden,
            )
            d_recurrent.append(d_weights)
            d_input = d_input + d_embedded[::order]
        vocab_size = self.embedding.shape[1]
        d_embedding = [
            np.bincount(windows.ravel(), row.ravel(), vocab_size)
            for row in d_input.swapaxes(0, 1)
        ]
        d_bias = d_emissions.sum(axis=(0, 2))[:, None]
        return loss, [
            np.array(d_embedding),
            np.array(d_recurrent),
            np.array(d_output),
            d_bias,
            d_transitions,
        ]


def viterbi(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring tags for sequences whose (position, tag) scores are concatenated.

    Each sequence is assumed to be preceded and followed by tag 0.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    lengths = lengths[order]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

    backpointers = np.zeros(emissions.shape, np.int8)
    scores = np.full((len(lengths), len(transitions)), -np.inf)
    scores[:, 0] = 0
    for step, num_active in enumerate(active_counts):
        positions = starts[:num_active] + step
        path_scores = scores[:num_active, :, None] + transitions
        backpointers[positions] = path_scores.argmax(axis=1)
        scores[:num_active] = path_scores.max(axis=1) + emissions[positions]

    tags = np.zeros(len(emissions), np.int64)
    current_tags = (scores + transitions[:, 0]).argmax(axis=1)
    for step, num_active in reversed(list(enumerate(active_counts))):
        positions = starts[:num_active] + step
        tags[positions] = current_tags[:num_active]
        current_tags[:num_active] = backpointers[positions, current_tags[:num_active]]
    return tags


def _lstm_step(
    weights: np.ndarray, state: np.ndarray, cell: np.ndarray, hidden: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run one LSTM step, updating ``cell`` and ``hidden`` in place. Return the gate activations and tanh(cell)."""
    gates = (weights @ state).reshape(4, *cell.shape)
    # A single tanh call covers all four gates, since a sigmoid is a shifted and scaled tanh.
    input_gate, forget_gate, output_gate, candidate = np.tanh(gates, out=gates)
    sigmoids = gates[:3]
    sigmoids += 1
    sigmoids *= 0.5
    cell *= forget_gate
    cell += input_gate * candidate
    tanh_cell = np.tanh(cell)
    np.multiply(output_gate, tanh_cell, out=hidden)
    return input_gate, forget_gate, output_gate, candidate, tanh_cell


def _lstm_forward(weights: np.ndarray, embedded: np.ndarray) -> tuple[np.ndarray, list]:
    """Run one LSTM and return each step's inputs (previous hidden state, embedding, 1) and cached activations."""
    steps, _, batch_size = embedded.shape
    hidden = len(weights) // 4
    states = np.ones((steps + 1, weights.shape[1], batch_size), weights.dtype)
    states[0, :hidden], states[:-1, hidden:-1] = 0, embedded
    cell = np.zeros((hidden, batch_size), weights.dtype)
    cache = [
        (
            cell.copy(),
            *_lstm_step(weights, states[step], cell, states[step + 1, :hidden]),
        )
        for step in range(steps)
    ]
    return states, cache


def _lstm_backward(
    weights: np.ndarray, states: np.ndarray, cache: list, d_hidden: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Backpropagate through time and return the gradients of one LSTM's weights and inputs."""
    steps, hidden, batch_size = d_hidden.shape
    prev_cell, input_gate, forget_gate, output_gate, candidate, tanh_cell = (
        np.array(column) for column in zip(*cache)
    )
    gate_value_pairs = (
        (input_gate, candidate),
        (forget_gate, prev_cell),
        (output_gate, tanh_cell),
    )
    local_grads = [2 * gate * (1 - gate) * value for gate, value in gate_value_pairs]
    d_gates = np.stack([*local_grads, input_gate * (1 - candidate**2)], axis=1)
    dh_dc = output_gate * (1 - tanh_cell**2)

    hidden_weights_t = np.ascontiguousarray(weights[:, :hidden].T)
    d_next = d_cell = 0
    for step in reversed(range(steps)):
        d_state = d_hidden[step] + d_next
        d_cell = d_cell + d_state * dh_dc[step]
        d_gates[step] *= (d_cell, d_cell, d_state, d_cell)
        d_next = hidden_weights_t @ d_gates[step].reshape(-1, batch_size)
        d_cell = d_cell * forget_gate[step]
    d_gates = d_gates.reshape(steps, -1, batch_size)
    return (
        np.tensordot(d_gates, states[:-1], ([0, 2], [0, 2])),
        weights[:, hidden:-1].T @ d_gates,
    )


def _crf_loss(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss by scaled forward-backward, and its gradients as expected minus observed counts."""
    steps, num_tags, _ = emissions.shape
    scores = emissions.astype(float) - emissions.max(axis=1, keepdims=True)
    potentials = np.exp(scores)
    trans_potentials = np.exp(transitions.astype(float))

    forward = potentials.copy()
    backward = np.ones_like(potentials)
    scales = np.empty_like(potentials[:, :1])
    for step in range(steps):
        if step:
            forward[step] *= trans_potentials.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    potentials /= scales
    for step in reversed(range(steps - 1)):
        backward[step] = trans_potentials @ (potentials[step + 1] * backward[step + 1])

    observed = tags[:, None] == np.arange(num_tags)[:, None]
    observed_trans = np.bincount(
        (tags[:-1] * num_tags + tags[1:]).ravel(), minlength=num_tags**2
    ).reshape(num_tags, num_tags)
    expected_trans = trans_potentials * np.tensordot(
        forward[:-1], (potentials * backward)[1:], ([0, 2], [0, 2])
    )
    loss = (
        np.log(scales).sum()
        - scores[observed].sum()
        - (transitions * observed_trans).sum()
    )
    return (
        float(loss),
        (forward * backward - observed).astype(emissions.dtype),
        expected_trans - observed_trans,
    )
