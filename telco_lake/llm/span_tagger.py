"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

# Characters are told apart by class: letters by themselves, all digits alike, common signs.
SIGNS = " \n\t@.,;:-_+()[]<>/\\|#*%&='\"!?$"
DIGIT, OTHER_LETTER, OTHER, PAD = len(SIGNS) + 26, len(SIGNS) + 27, len(SIGNS) + 28, len(SIGNS) + 29
CLASSES = PAD + 1


def _table() -> np.ndarray:
    table = np.full(0x3000, OTHER, np.int16)
    for code in range(len(table)):
        char = chr(code)
        if char in SIGNS:
            table[code] = SIGNS.index(char)
        elif "a" <= char.lower() <= "z" and code < 128:
            table[code] = len(SIGNS) + ord(char.lower()) - ord("a")
        elif "0" <= char <= "9":
            table[code] = DIGIT
        elif char.isalpha():
            table[code] = OTHER_LETTER
    return table


CLASS_OF = _table()


def char_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return CLASS_OF[np.minimum(codes, len(CLASS_OF) - 1)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class SpanTagger:
    """Tags every character of equally long windows with one of ``n_tags`` kinds; 0 is outside."""

    def __init__(self, n_tags: int, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
        self.hidden, self.n_tags = hidden, n_tags
        self.p = {"out": draw(2 * hidden, n_tags), "bias": np.zeros(n_tags, np.float32),
                  "next": np.zeros((n_tags, n_tags), np.float32)}
        for way in "fb":
            self.p["in_" + way] = draw(CLASSES, 4 * hidden)
            self.p["rec_" + way] = draw(hidden, 4 * hidden)

    def _lstm(self, x: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, window, hidden); ``x`` is (window, time)."""
        n, h = len(x), self.hidden
        state, cell = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32)
        states = np.empty((x.shape[1], n, h), np.float32)
        for t in range(x.shape[1]) if way == "f" else reversed(range(x.shape[1])):
            z = self.p["in_" + way][x[:, t]] + state @ self.p["rec_" + way]
            gates, new = _sigmoid(z[:, :3 * h]), np.tanh(z[:, 3 * h:])
            before, previous = state, cell
            cell = gates[:, h:2 * h] * cell + gates[:, :h] * new
            squashed = np.tanh(cell)
            state = gates[:, 2 * h:] * squashed
            states[t] = state
            if keep is not None:
                keep.append((t, gates, new, before, previous, squashed))
        return states

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The score of every tag at every character: (time, window, tag)."""
        both = np.concatenate([self._lstm(x, "f"), self._lstm(x, "b")], axis=2)
        return both @ self.p["out"] + self.p["bias"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best sequence of tags of each window: (window, time)."""
        scores = self.scores(x)
        best, back = scores[0], []
        for step in scores[1:]:
            paths = best[:, :, None] + self.p["next"]
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + step
        tags = np.empty(x.shape, np.int8)
        tags[:, -1] = at = best.argmax(axis=1)
        for t in range(len(back) - 1, -1, -1):
            tags[:, t] = at = back[t][np.arange(len(x)), at]
        return tags

    def _gradients(self, x: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the negative log-likelihood of ``tags``, a window on average."""
        kept = {"f": [], "b": []}
        both = np.concatenate([self._lstm(x, way, kept[way]) for way in "fb"], axis=2)
        scores, step = both @ self.p["out"] + self.p["bias"], self.p["next"]
        length, n, k = scores.shape
        # forward and backward sums over all tag sequences give each tag's and pair's probability
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = np.logaddexp.reduce(ahead[t - 1][:, :, None] + step, axis=1) + scores[t]
        for t in range(length - 2, -1, -1):
            behind[t] = np.logaddexp.reduce(step + (scores[t + 1] + behind[t + 1])[:, None], axis=2)
        total = np.logaddexp.reduce(ahead[-1], axis=1)
        d_scores = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + step + (scores + behind)[1:, :, None]
                       - total[:, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
        d_scores[np.arange(length)[:, None], np.arange(n), tags.T] -= 1
        d_scores /= n
        grads = {"next": pairs / n, "out": both.reshape(-1, both.shape[2]).T @ d_scores.reshape(-1, k),
                 "bias": d_scores.sum(axis=(0, 1))}
        d_both, h = d_scores @ self.p["out"].T, self.hidden
        for way, part in (("f", d_both[:, :, :h]), ("b", d_both[:, :, h:])):
            d_in, d_rec = np.zeros_like(self.p["in_" + way]), np.zeros_like(self.p["rec_" + way])
            d_state, d_cell = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32)
            for t, gates, new, before, previous, squashed in reversed(kept[way]):
                d_state = d_state + part[t]
                gate_in, forget, gate_out = gates[:, :h], gates[:, h:2 * h], gates[:, 2 * h:]
                d_cell = d_cell + d_state * gate_out * (1 - squashed ** 2)
                d_gates = np.concatenate([d_cell * new, d_cell * previous, d_state * squashed], axis=1)
                d_z = np.concatenate([d_gates * gates * (1 - gates),
                                      d_cell * gate_in * (1 - new ** 2)], axis=1)
                np.add.at(d_in, x[:, t], d_z)
                d_rec += before.T @ d_z
                d_state, d_cell = d_z @ self.p["rec_" + way].T, d_cell * forget
            grads["in_" + way], grads["rec_" + way] = d_in, d_rec
        return grads

    def fit(self, x: np.ndarray, tags: np.ndarray, epochs: int = 4, batch: int = 64,
            rate: float = 0.02, seed: int = 0) -> SpanTagger:
        """Adam on shuffled batches; the same input gives the same weights."""
        rng, step = np.random.default_rng(seed), 0
        mean = {name: np.zeros_like(w) for name, w in self.p.items()}
        square = {name: np.zeros_like(w) for name, w in self.p.items()}
        steps = epochs * -(-len(x) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for start in range(0, len(x), batch):
                rows, step = order[start:start + batch], step + 1
                for name, g in self._gradients(x[rows], tags[rows]).items():
                    g = np.clip(g, -1, 1)
                    mean[name] = 0.9 * mean[name] + 0.1 * g
                    square[name] = 0.99 * square[name] + 0.01 * g * g
                    self.p[name] = (self.p[name] - rate * (1 - step / (steps + 1)) * (
                        mean[name] / (1 - 0.9 ** step)) / (np.sqrt(
                            square[name] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        return self
