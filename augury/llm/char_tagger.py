"""A character tagger: bidirectional LSTM with CRF transitions, in NumPy.

Texts come as windows of equal length, and each character gets a tag.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN = 16
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# 0 pads, 1 is any other character, then letters, digit, blank, line feed, other letters and punctuation.
SYMBOLS = 32 + len(PUNCTUATION)
_ASCII = np.ones(128, np.int64)
for _i in range(26):
    _ASCII[[65 + _i, 97 + _i]] = 2 + _i
_ASCII[48:58] = 28
_ASCII[[9, 32]] = 29
_ASCII[[10, 13]] = 30
for _i, _c in enumerate(PUNCTUATION):
    _ASCII[ord(_c)] = 32 + _i


def symbols(texts: list[str], width: int) -> np.ndarray:
    """Texts as rows of symbol numbers, padded to ``width``."""
    padded = "".join(t.ljust(width, "\0") for t in texts).encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(padded, np.uint32).astype(np.int64)
    out = np.where(codes < 128, _ASCII[np.minimum(codes, 127)], 31)
    return np.where(codes == 0, 0, out).reshape(len(texts), width)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Tagger:
    """Parameters: input, recurrent and bias weights per direction, then emission, bias and transition weights."""

    p: dict[str, np.ndarray]

    @classmethod
    def new(cls, tags: int, seed: int = 5) -> Tagger:
        r = np.random.default_rng(seed)
        p = {}
        for d in "fb":
            p[f"in_{d}"] = r.normal(0, 0.3, (SYMBOLS, 4 * HIDDEN))
            p[f"re_{d}"] = r.normal(0, HIDDEN**-0.5, (HIDDEN, 4 * HIDDEN))
            p[f"bias_{d}"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)
        p |= {"out": r.normal(0, 0.2, (2 * HIDDEN, tags)), "out_bias": np.zeros(tags), "step": np.zeros((tags, tags))}
        return cls({k: v.astype(np.float32) for k, v in p.items()})

    def _run(self, x: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, rows, HIDDEN) of one direction; ``keep`` gets what the gradient needs."""
        fed = (self.p[f"in_{d}"] + self.p[f"bias_{d}"])[x.T]
        h = c = np.zeros((len(x), HIDDEN), np.float32)
        out = np.empty((x.shape[1], len(x), HIDDEN), np.float32)
        for t in range(x.shape[1]) if d == "f" else range(x.shape[1])[::-1]:
            z = fed[t] + h @ self.p[f"re_{d}"]
            gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            before, past = c, h
            c = f * c + i * new
            bent = np.tanh(c)
            h = out[t] = o * bent
            if keep is not None:
                keep.append((t, i, f, o, new, before, past, bent))
        return out

    def scores(self, x: np.ndarray, keep: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Emission scores (time, rows, tags) and the hidden states."""
        h = np.concatenate([self._run(x, d, None if keep is None else keep.setdefault(d, [])) for d in "fb"], axis=2)
        return h @ self.p["out"] + self.p["out_bias"], h

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tags of each row (rows, time)."""
        e, _ = self.scores(x)
        best, back = e[0], np.zeros(e.shape, np.int8)
        for t in range(1, len(e)):
            every = best[:, :, None] + self.p["step"]
            back[t] = every.argmax(1)
            best = every.max(1) + e[t]
        tags = np.empty((len(e), e.shape[1]), np.int64)
        tags[-1] = best.argmax(1)
        for t in range(len(e) - 1, 0, -1):
            tags[t - 1] = back[t][np.arange(e.shape[1]), tags[t]]
        return tags.T

    def gradient(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the negative log-likelihood of the tags ``y``, per row."""
        keep: dict[str, list] = {}
        e, h = self.scores(x, keep)
        n, step = len(x), self.p["step"]

        def total(v: np.ndarray, axis: int) -> np.ndarray:
            top = v.max(axis, keepdims=True)
            return np.squeeze(top, axis) + np.log(np.exp(v - top).sum(axis))

        ahead, behind = [e[0]], [np.zeros_like(e[0])]
        for t in range(1, len(e)):
            ahead.append(total(ahead[-1][:, :, None] + step, 1) + e[t])
        for t in range(len(e) - 1, 0, -1):
            behind.append(total(step + (e[t] + behind[-1])[:, None, :], 2))
        behind = behind[::-1]
        whole = total(ahead[-1], 1)[:, None]
        de = np.exp(np.array(ahead) + np.array(behind) - whole)
        g = {"step": np.zeros_like(step)}
        for t in range(1, len(e)):
            both = ahead[t - 1][:, :, None] + step + (e[t] + behind[t])[:, None, :] - whole[:, :, None]
            g["step"] += np.exp(both).sum(0) / n
        np.add.at(g["step"], (y[:, :-1], y[:, 1:]), -1 / n)
        np.put_along_axis(de, y.T[:, :, None], np.take_along_axis(de, y.T[:, :, None], 2) - 1, 2)
        de /= n
        g["out"], g["out_bias"] = np.tensordot(h, de, ([0, 1], [0, 1])), de.sum((0, 1))
        dh = de @ self.p["out"].T
        for k, d in enumerate("fb"):
            own, re = dh[:, :, k * HIDDEN : (k + 1) * HIDDEN], self.p[f"re_{d}"]
            g[f"re_{d}"] = np.zeros_like(re)
            next_h = next_c = np.zeros((n, HIDDEN), np.float32)
            every = np.empty((x.shape[1], n, 4 * HIDDEN), np.float32)
            for t, i, f, o, new, before, past, bent in reversed(keep[d]):
                a = own[t] + next_h
                c = next_c + a * o * (1 - bent**2)
                dz = every[t]
                dz[:, :HIDDEN] = c * new * i * (1 - i)
                dz[:, HIDDEN : 2 * HIDDEN] = c * before * f * (1 - f)
                dz[:, 2 * HIDDEN : 3 * HIDDEN] = a * bent * o * (1 - o)
                dz[:, 3 * HIDDEN :] = c * i * (1 - new**2)
                next_c, next_h = c * f, dz @ re.T
                g[f"re_{d}"] += past.T @ dz
            g[f"in_{d}"] = (x.T.reshape(-1) == np.arange(SYMBOLS)[:, None]).astype(np.float32) @ every.reshape(-1, 4 * HIDDEN)
            g[f"bias_{d}"] = g[f"in_{d}"].sum(0)
        return g

    def train(self, x: np.ndarray, y: np.ndarray, passes: int = 5, rows: int = 32, rate: float = 0.03) -> Tagger:
        """Adam over shuffled batches."""
        r, n = np.random.default_rng(3), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for k in range(passes):
            order = r.permutation(len(x))
            for at in range(0, len(x), rows):
                n += 1
                for name, g in self.gradient(x[order[at : at + rows]], y[order[at : at + rows]]).items():
                    g = np.clip(g, -1, 1)
                    first[name] = 0.9 * first[name] + 0.1 * g
                    second[name] = 0.99 * second[name] + 0.01 * g**2
                    change = first[name] / (1 - 0.9**n) / (np.sqrt(second[name] / (1 - 0.99**n)) + 1e-7)
                    self.p[name] -= (rate * (1 - k / passes) * change).astype(np.float32)
        return self
