"""A bidirectional GRU with attention pooling, implemented in NumPy.

Arrays have shape (time, direction, feature, window), so that every time step works on contiguous
memory and both directions are computed in the same matrix multiplications.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from driftmill.llm.training import Weights, sigmoid


class _StepCache(NamedTuple):
    """Activations of one time step, cached for the backward pass."""

    before: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class AttentionGru:
    """A bidirectional GRU that outputs one logit per window of input vectors.

    The first hidden unit of each direction is initialised to track the first ``cues`` input
    features, and the attention and output weights are initialised to favour that unit. All other
    weights are initialised randomly.
    """

    def __init__(
        self, inputs: int, hidden: int, cues: int, random: np.random.Generator
    ) -> None:
        weights = {
            "input": random.normal(0, inputs**-0.5, (2, 3 * hidden, inputs)),
            "state": random.normal(0, 0.5 * hidden**-0.5, (2, 3 * hidden, hidden)),
            "bias": np.zeros((2, 3 * hidden, 1)),
            "attention": random.normal(0, 0.1, 2 * hidden),
            "output": random.normal(0, 0.1, 2 * hidden),
            "offset": np.zeros(1),
        }
        weights["input"][:, ::hidden, :cues] = [[0], [0], [0.5 / max(cues, 1)]]
        weights["state"][:, ::hidden] = 0
        weights["bias"][:, ::hidden] = [[0], [3], [-1]]
        weights["attention"][::hidden], weights["output"][::hidden] = 8, 2
        self.hidden = hidden
        self.weights: Weights = {
            name: x.astype(np.float32) for name, x in weights.items()
        }

    def _states(
        self, bidir_inputs: np.ndarray, cache: list[_StepCache] | None = None
    ) -> np.ndarray:
        weights, hidden = self.weights, self.hidden
        states = np.empty(
            (len(bidir_inputs), 2, hidden, bidir_inputs.shape[-1]), bidir_inputs.dtype
        )
        state = np.zeros_like(states[0])
        for t, inputs in enumerate(bidir_inputs):
            x_proj = weights["input"] @ inputs + weights["bias"]
            h_proj = weights["state"] @ state
            gates = sigmoid(x_proj[:, :-hidden] + h_proj[:, :-hidden])
            reset = gates[:, :hidden]
            update = gates[:, hidden:]
            candidate = np.tanh(x_proj[:, -hidden:] + reset * h_proj[:, -hidden:])
            if cache is not None:
                cache.append(
                    _StepCache(state, reset, update, h_proj[:, -hidden:], candidate)
                )
            state = states[t] = state + update * (candidate - state)
        return np.concatenate([states[:, 0], states[::-1, 1]], axis=1)

    def _attend(
        self, states: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the attention weight and the logit at each position."""
        scores = np.where(mask, self.weights["attention"] @ states, -np.inf)
        attn = np.exp(scores - scores.max(axis=0))
        return (
            attn / attn.sum(axis=0),
            self.weights["output"] @ states + self.weights["offset"],
        )

    def logits(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return the logit of each window. ``mask`` is true at non-padding positions."""
        attn, values = self._attend(
            self._states(np.stack([inputs, inputs[::-1]], 1)), mask
        )
        return (attn * values).sum(axis=0)

    def gradients(
        self,
        inputs: np.ndarray,
        mask: np.ndarray,
        labels: np.ndarray,
        noise: float = 0.0,
    ) -> tuple[Weights, np.ndarray]:
        """Compute the gradients of the mean log loss with respect to the weights and the inputs.

        The loss assumes that with probability ``noise`` a window is labelled 1 regardless of its
        content, so that the network does not have to memorise mislabelled windows.
        """
        weights = self.weights
        hidden = self.hidden
        cache = []
        bidir_inputs = np.stack([inputs, inputs[::-1]], 1)
        states = self._states(bidir_inputs, cache)
        attn, values = self._attend(states, mask)
        logits = (attn * values).sum(axis=0)

        probs = sigmoid(logits.astype(np.float64))
        targets = labels * probs / np.maximum(noise + (1 - noise) * probs, 1e-300)
        d_values = attn * ((probs - targets) / len(labels)).astype(inputs.dtype)
        d_scores = d_values * (values - logits)
        d_states = weights["output"][:, None] * d_values[:, None]
        d_states += weights["attention"][:, None] * d_scores[:, None]
        d_states = np.stack([d_states[:, :hidden], d_states[::-1, hidden:]], 1)

        d_x_proj, d_h_proj = np.empty(
            (2, len(cache), 2, 3 * hidden, len(labels)), inputs.dtype
        )
        d_h_next = 0
        for t, step in reversed(list(enumerate(cache))):
            d_h = d_h_next + d_states[t]
            d_candidate = d_h * step.update * (1 - step.candidate**2)
            d_update = (
                d_h * (step.candidate - step.before) * step.update * (1 - step.update)
            )
            d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
            d_x_proj[t] = np.concatenate([d_reset, d_update, d_candidate], 1)
            d_h_proj[t] = np.concatenate(
                [d_reset, d_update, d_candidate * step.reset], 1
            )
            d_h_next = d_h * (1 - step.update) + weights["state"].mT @ d_h_proj[t]

        d_inputs = weights["input"].mT @ d_x_proj
        gradients = {
            "input": (d_x_proj @ bidir_inputs.mT).sum(axis=0),
            "state": (d_h_proj @ np.stack([step.before for step in cache]).mT).sum(
                axis=0
            ),
            "bias": d_x_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("tfw,tw->f", states, d_scores),
            "output": np.einsum("tfw,tw->f", states, d_values),
            "offset": d_values.sum().reshape(1),
        }
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]
