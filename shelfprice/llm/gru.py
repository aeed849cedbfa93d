"""A gated recurrent unit (GRU) network over a fixed symbol set, trained and evaluated within a single task.

See Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (EMNLP 2014). The output is
factored by class, as in Mikolov et al., "Extensions of Recurrent Neural Network Language Model"
(ICASSP 2011): it predicts the class of a symbol, then the symbol within that class. This replaces one
1,024-way softmax with two 32-way softmaxes.
"""

import numpy as np

from shelfprice.llm.batches import lengths_to_offsets, runs

NUM_CLASSES = 32
CLASS_SIZE = 32
NUM_SYMBOLS = NUM_CLASSES * CLASS_SIZE
# Marks the end of a document. As the first input of the next document, it resets the hidden state.
END_SYMBOL = 0
# Window length for truncated backpropagation through time.
BPTT_STEPS = 16

_TRAINING_BATCH_SIZE = 256
_SCORING_BATCH_SIZE = 512
_MIN_UPDATES = 64
_MOMENTUM, _MEMORY, _STEADYING = 0.9, 0.99, 1e-5


class Network:
    """A GRU whose parameters are views into one flat `weights` vector, which tasks exchange and average."""

    def __init__(self, hidden: int, weights: np.ndarray | None = None):
        shapes = [
            (3, NUM_SYMBOLS, hidden),
            (3, hidden, hidden),
            (NUM_CLASSES, hidden),
            (NUM_CLASSES, 1),
            (NUM_CLASSES, CLASS_SIZE, hidden),
            (NUM_CLASSES, CLASS_SIZE, 1),
        ]
        offsets = lengths_to_offsets([np.prod(shape) for shape in shapes])
        self.hidden = hidden
        self.weights = np.zeros(offsets[-1], np.float32) if weights is None else weights
        params = [
            param.reshape(shape)
            for param, shape in zip(np.split(self.weights, offsets[1:-1]), shapes)
        ]
        (
            self.inputs,
            self.recurrent,
            self.classes,
            self.class_bias,
            self.members,
            self.member_bias,
        ) = params

    @classmethod
    def untrained(cls, hidden: int, frequencies: np.ndarray, seed: int) -> "Network":
        """Initialize a network to predict symbols by frequency alone, so training starts from a unigram model."""
        network = cls(hidden)
        rng = np.random.default_rng(seed)
        network.inputs[:] = rng.normal(0, 0.3, network.inputs.shape)
        network.recurrent[:] = rng.normal(
            0, 0.5 / np.sqrt(hidden), network.recurrent.shape
        )
        # Spread the update gate biases so some units track the last word and others long-range context.
        network.inputs[0] += np.linspace(2, -3, hidden)
        freqs_by_class = frequencies.reshape(NUM_CLASSES, CLASS_SIZE, 1)
        network.class_bias[:] = np.log(
            freqs_by_class.sum(axis=1) / freqs_by_class.sum()
        )
        network.member_bias[:] = np.log(
            freqs_by_class / freqs_by_class.sum(axis=1, keepdims=True)
        )
        return network

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each concatenated document. Each must end with `END_SYMBOL`.

        Documents are batched by similar length and processed in windows, carrying the hidden state between windows.
        """
        inputs = np.roll(symbols, 1)
        starts = lengths_to_offsets(lengths)[:-1]
        totals = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(lengths), _SCORING_BATCH_SIZE):
            active_docs = longest_first[batch_start : batch_start + _SCORING_BATCH_SIZE]
            offset = 0
            state = np.zeros((len(active_docs), self.hidden), self.weights.dtype)
            while len(active_docs := active_docs[lengths[active_docs] > offset]):
                steps = np.arange(
                    offset,
                    min(
                        offset + BPTT_STEPS * _SCORING_BATCH_SIZE // len(active_docs),
                        lengths[active_docs[0]],
                    ),
                )[:, None]
                indices = starts[active_docs] + np.minimum(
                    steps, lengths[active_docs] - 1
                )
                states = self._run(inputs[indices], state[: len(active_docs)])[0]
                log_probs = self._predict(
                    states.reshape(-1, self.hidden), symbols[indices].ravel()
                ).reshape(indices.shape)
                totals[active_docs] += log_probs.sum(
                    axis=0, dtype=float, where=steps < lengths[active_docs]
                )
                state, offset = states[-1], offset + len(steps)
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the mean loss over one (step, batch) window of symbols, and the final hidden state."""
        grads = Network(self.hidden, np.zeros_like(self.weights))
        next_state_grad = np.zeros_like(state)
        states, cache = self._run(inputs, state)
        state_grads = np.empty_like(states)
        self._predict(
            states.reshape(-1, self.hidden),
            targets.ravel(),
            grads,
            state_grads.reshape(-1, self.hidden),
        )

        gate_grads = np.empty((3, *states.shape), states.dtype)
        recurrent_transposed = np.ascontiguousarray(self.recurrent.transpose(0, 2, 1))
        for step in reversed(range(len(inputs))):
            prev_state, update_gate, reset_gate, hidden_proj, candidate = cache[step]
            state_grad = state_grads[step] + next_state_grad
            step_grads = gate_grads[:, step]
            candidate_grad = state_grad * update_gate
            step_grads[2] = candidate_grad * (1 - candidate * candidate)
            step_grads[0] = (
                candidate_grad * (candidate - prev_state) * (1 - update_gate)
            )
            hidden_proj_grad = step_grads[2] * reset_gate
            step_grads[1] = hidden_proj_grad * hidden_proj * (1 - reset_gate)
            next_state_grad = state_grad - candidate_grad
            for gate, gate_grad in enumerate(
                (step_grads[0], step_grads[1], hidden_proj_grad)
            ):
                grads.recurrent[gate] += prev_state.T @ gate_grad
                next_state_grad += gate_grad @ recurrent_transposed[gate]
            next_state_grad[inputs[step] == END_SYMBOL] = 0

        flat_indices = (
            inputs.reshape(-1, 1).astype(np.intp) * self.hidden + np.arange(self.hidden)
        ).ravel()
        for gate in range(3):
            np.add.at(
                grads.inputs[gate].ravel(), flat_indices, gate_grads[gate].ravel()
            )
        return grads.weights / inputs.size, states[-1]

    def _run(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        """Run the forward pass and return each step's hidden state and the activations cached for backpropagation."""
        states = np.empty((*inputs.shape, self.hidden), state.dtype)
        cache = []
        is_doc_start = inputs == END_SYMBOL
        for step, has_doc_start in enumerate(is_doc_start.any(axis=1).tolist()):
            if has_doc_start:
                state = state * ~is_doc_start[step, :, None]
            input_proj = self.inputs.take(inputs[step], axis=1)
            hidden_proj = state @ self.recurrent
            update_gate, reset_gate = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[:2] + hidden_proj[:2])
            )
            candidate = np.tanh(input_proj[2] + reset_gate * hidden_proj[2])
            cache.append((state, update_gate, reset_gate, hidden_proj[2], candidate))
            state = np.add(state, update_gate * (candidate - state), out=states[step])
        return states, cache

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        grads: "Network | None" = None,
        state_grads: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each target's log probability. If `grads` is given, also fill its output layers and `state_grads`."""
        order = np.argsort(targets, kind="stable")
        states, (classes, members) = states.take(order, axis=0), np.divmod(
            targets[order], CLASS_SIZE
        )
        class_slices = [
            (classes[start], slice(start, stop)) for start, stop in runs(classes)
        ]
        class_logits = self.classes @ states.T + self.class_bias
        member_logits = np.empty((CLASS_SIZE, len(order)), states.dtype)
        for class_id, span in class_slices:
            np.add(
                self.members[class_id] @ states[span].T,
                self.member_bias[class_id],
                out=member_logits[:, span],
            )
        log_probs = np.empty(len(order), states.dtype)
        log_probs[order] = _target_log_probs(
            class_logits, classes, grads is not None
        ) + _target_log_probs(member_logits, members, grads is not None)
        if grads is not None:
            grads.classes[:], grads.class_bias[:, 0] = (
                class_logits @ states,
                class_logits.sum(axis=1),
            )
            sorted_state_grads = class_logits.T @ self.classes
            for class_id, span in class_slices:
                grads.members[class_id] = member_logits[:, span] @ states[span]
                grads.member_bias[class_id, :, 0] = member_logits[:, span].sum(axis=1)
                sorted_state_grads[span] += (
                    member_logits[:, span].T @ self.members[class_id]
                )
            state_grads[order] = sorted_state_grads
        return log_probs


def _target_log_probs(
    logits: np.ndarray, targets: np.ndarray, compute_grads: bool
) -> np.ndarray:
    """Return each column's target log probability. Overwrites `logits`, with the loss gradients if `compute_grads`."""
    target_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.ravel()[target_indices]
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    if compute_grads:
        logits *= 1 / exp_sums
        logits.ravel()[target_indices] -= 1
    return target_logits - np.log(exp_sums)


class Trainer:
    """Trains a network in place using truncated backpropagation through time and the Adam optimizer."""

    def __init__(self, network: Network, rate: float):
        self._network = network
        self._rate = rate
        self._updates = 0
        self._mean, self._square = np.zeros(
            (2, len(network.weights)), network.weights.dtype
        )

    def learn(self, symbols: np.ndarray) -> None:
        """Train on every symbol of the concatenated documents, split into a batch of parallel sequences."""
        batch_size = int(
            np.clip(
                len(symbols) // (BPTT_STEPS * _MIN_UPDATES), 1, _TRAINING_BATCH_SIZE
            )
        )
        shape = batch_size, -(-len(symbols) // batch_size)
        inputs, targets = (
            np.resize(stream, shape).T.copy()
            for stream in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros(
            (batch_size, self._network.hidden), self._network.weights.dtype
        )
        for start in range(0, len(inputs), BPTT_STEPS):
            window = slice(start, start + BPTT_STEPS)
            grads, state = self._network.gradient(
                inputs[window], targets[window], state
            )
            self._update(grads)

    def _update(self, grads: np.ndarray) -> None:
        self._updates += 1
        self._mean += (1 - _MOMENTUM) * (grads - self._mean)
        self._square += (1 - _MEMORY) * (grads * grads + _STEADYING**2 - self._square)
        step_size = (
            self._rate
            * (1 - _MEMORY**self._updates) ** 0.5
            / (1 - _MOMENTUM**self._updates)
        )
        self._network.weights -= step_size * self._mean / np.sqrt(self._square)
