"""A small character tagger in NumPy: bidirectional LSTM emissions under a linear-chain CRF."""

from __future__ import annotations

import numpy as np

#: Character classes: each ASCII punctuation mark and white space by itself, digits, upper-case, lower-case
#: and all other characters together.
_CLASS = np.full(129, 3, np.int64)
for _code in range(128):
    _c = chr(_code)
    _CLASS[_code] = 0 if _c.isdigit() else 1 if _c.islower() else 2 if _c.isupper() else 5 + _code
N_CLASSES, PAD = 134, 4


def char_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return _CLASS[np.minimum(codes, 128)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class CharTagger:
    """Tags each character of equally long windows; ``weights`` is all there is to it, so it pickles small."""

    def __init__(self, n_tags: int, hidden: int = 16, seed: int = 3):
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, 0.15, shape)
        self.hidden, self.n_tags = hidden, n_tags
        self.least_margin = 0.0  # by how much a span must outscore "outside" to be believed
        self.weights = {"out": small(2 * hidden, n_tags), "bias": np.zeros(n_tags), "moves": small(n_tags, n_tags)}
        for side in ("ahead", "back"):
            self.weights |= {f"{side}_in": small(N_CLASSES, 4 * hidden), f"{side}_state": small(hidden, 4 * hidden)}
            self.weights[f"{side}_in"][:, hidden:2 * hidden] += 1.0  # gates start out remembering

    def _run(self, x: np.ndarray, side: str, keep: bool):
        """LSTM states for classes ``x`` (time, batch), and what the backward pass needs, if it is to be kept."""
        h, n = self.hidden, x.shape[1]
        state = cell = np.zeros((n, h))
        given, own = self.weights[f"{side}_in"], self.weights[f"{side}_state"]
        states, kept = np.empty((len(x), n, h)), []
        for t in range(len(x)):
            z = given[x[t]] + state @ own
            gates, new = _sigmoid(z[:, :3 * h]), np.tanh(z[:, 3 * h:])
            before, last = cell, state
            cell = gates[:, h:2 * h] * before + gates[:, :h] * new
            bent = np.tanh(cell)
            state = gates[:, 2 * h:] * bent
            states[t] = state
            if keep:
                kept.append((gates, new, before, bent, last))
        return states, kept

    def emissions(self, x: np.ndarray, keep: bool = False):
        """Tag scores (time, batch, tags) of windows ``x`` (time, batch), and with ``keep`` what training needs:
        some ten times as much memory."""
        ahead, kept_a = self._run(x, "ahead", keep)
        back, kept_b = self._run(x[::-1], "back", keep)
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["bias"], (both, kept_a, kept_b)

    def _run_back(self, x: np.ndarray, side: str, kept: list, slope: np.ndarray, grads: dict) -> None:
        h, own = self.hidden, self.weights[f"{side}_state"]
        d_state = d_cell = np.zeros(slope.shape[1:])
        slopes, d_own = np.empty((len(x), len(x[0]), 4 * h)), np.zeros_like(own)
        for t in range(len(x) - 1, -1, -1):
            gates, new, before, bent, last = kept[t]
            enter, keep, show = gates[:, :h], gates[:, h:2 * h], gates[:, 2 * h:]
            d_state = d_state + slope[t]
            d_cell = d_cell + d_state * show * (1 - bent ** 2)
            dz = np.concatenate([d_cell * new * enter * (1 - enter), d_cell * before * keep * (1 - keep),
                                 d_state * bent * show * (1 - show), d_cell * enter * (1 - new ** 2)], axis=1)
            slopes[t] = dz
            d_own += last.T @ dz
            d_state, d_cell = dz @ own.T, d_cell * keep
        used = np.eye(N_CLASSES)[x.ravel()]
        grads[f"{side}_in"], grads[f"{side}_state"] = used.T @ slopes.reshape(-1, 4 * h), d_own

    def gradients(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of ``tags`` (time, batch) under the CRF, and its gradients."""
        scores, (both, kept_a, kept_b) = self.emissions(x, keep=True)
        moves, (steps, n, k) = self.weights["moves"], scores.shape
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + _logsumexp(ahead[t - 1][:, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            back[t] = _logsumexp(moves + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        total = _logsumexp(ahead[-1], 1)
        slope = np.exp(ahead + back - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + back[1:])[:, :, None, :]
                       - total[:, None, None]).sum(axis=(0, 1))
        at = np.ix_(range(steps), range(n))
        right = scores[at[0], at[1], tags].sum() + moves[tags[:-1], tags[1:]].sum()
        slope[at[0], at[1], tags] -= 1
        np.add.at(pairs, (tags[:-1], tags[1:]), -1)
        slope /= n
        grads = {"moves": pairs / n, "bias": slope.sum(axis=(0, 1)), "out": np.einsum("tbh,tbk->hk", both, slope)}
        inner = slope @ self.weights["out"].T
        self._run_back(x, "ahead", kept_a, inner[:, :, :self.hidden], grads)
        self._run_back(x[::-1], "back", kept_b, inner[::-1, :, self.hidden:], grads)
        return float((total.sum() - right) / n), grads

    def train(self, x: np.ndarray, tags: np.ndarray, steps: int = 150, batch: int = 48, rate: float = 0.02,
              seed: int = 7) -> list[float]:
        """Adam over random batches of windows ``x`` and their ``tags`` (window, time); the losses."""
        rng, losses = np.random.default_rng(seed), []
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(x), batch)
            loss, grads = self.gradients(x[pick].T, tags[pick].T)
            losses.append(loss)
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g * g
                self.weights[k] -= now * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)
        return losses

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Best tag path (time, batch) for tag ``scores`` (time, batch, tags)."""
        moves, best = self.weights["moves"], scores[0]
        came = np.zeros(scores.shape, np.int16)
        for t in range(1, len(scores)):
            ways = best[:, :, None] + moves
            came[t] = ways.argmax(axis=1)
            best = scores[t] + ways.max(axis=1)
        path = np.empty(scores.shape[:2], np.int16)
        path[-1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            path[t - 1] = came[t][np.arange(scores.shape[1]), path[t]]
        return path
