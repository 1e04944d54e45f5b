"""A small causal self-attention model over subword ids, in numpy.

One attention layer and one hidden layer read windows of ids. The output is
factored in two softmaxes, over groups of ids and over the ids of a group, so a
thousand ids cost two small softmaxes. Ids beyond those share one output and
are told apart by how frequent they are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GROUP = 32
IDS = GROUP * GROUP
MOST, LEAST = 80, np.float32(1e-35)  # a logit, and a sum of exponentials
START, OTHER = 0, 1  # ids of the window before a text and of all rare subwords


def _exp(x: np.ndarray, seen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Turns ``x`` into its exponentials, 0 where not ``seen``, and gives the sum of
    each row as well. Values are bounded, so that no sum overflows or is 0; a
    product with ones sums short rows fastest."""
    np.exp(np.minimum(x, MOST, out=x), out=x)
    if seen is not None:
        x *= seen
    total = x @ np.ones((x.shape[-1], 1), x.dtype)
    total += LEAST
    return x, total


@dataclass
class AttentionModel:
    """``names`` gives the model's id of each subword, ``rare`` the log-probability of
    each subword among those named ``OTHER`` (0 for the rest)."""

    weights: dict[str, np.ndarray]
    names: np.ndarray
    rare: np.ndarray
    window: int = 32
    overlap: int = 16

    @classmethod
    def new(cls, counts: np.ndarray, width: int = 16, hidden: int = 32, seed: int = 1) -> AttentionModel:
        """An untrained model for subwords that occur ``counts`` times."""
        common = np.argsort(-counts, kind="stable")[:IDS - 2]
        names = np.full(len(counts), OTHER)
        names[common] = np.arange(2, 2 + len(common))
        smooth = np.where(names == OTHER, counts + 0.5, 0)
        rare = np.where(names == OTHER, np.log(np.maximum(smooth, 0.5) / max(smooth.sum(), 0.5)), 0)
        rng = np.random.default_rng(seed)
        shape = {"ids": (IDS, width), "places": (cls.window, width), "query": (width, width), "key": (width, width),
                 "value": (width, width), "mix": (width, width), "up": (width, hidden), "up_bias": (hidden,),
                 "down": (hidden, width), "groups": (width, GROUP), "group_bias": (GROUP,),
                 "members": (GROUP, width, GROUP), "member_bias": (GROUP, GROUP)}
        weights = {k: (rng.normal(0, 0.2, s) if "bias" not in k else np.zeros(s)).astype(np.float32) for k, s in shape.items()}
        return cls(weights, names, rare)

    def flat(self) -> np.ndarray:
        """All weights end to end."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def set_flat(self, values: np.ndarray) -> None:
        at = np.cumsum([0, *[w.size for w in self.weights.values()]])
        self.weights = {k: values[a:b].astype(np.float32).reshape(w.shape) for (k, w), a, b in zip(self.weights.items(), at, at[1:])}

    def _read(self, x: np.ndarray):
        """Hidden states of windows of ids, with what the gradient needs."""
        w = self.weights
        e = w["ids"].take(x, axis=0)
        e += w["places"]
        q, k, v = e @ w["query"], e @ w["key"], e @ w["value"]
        s = (q / np.float32(np.sqrt(e.shape[-1]))) @ k.transpose(0, 2, 1)
        a, total = _exp(s, np.tri(s.shape[1], dtype=s.dtype))  # no id sees later ones
        a /= total
        av = a @ v
        h, r, out = self._finish(av, e)
        return out, (e, q, k, v, a, av, h, r)

    def _finish(self, av: np.ndarray, e: np.ndarray):
        w = self.weights
        h = av @ w["mix"]
        h += e
        r = h @ w["up"]
        r += w["up_bias"]
        np.maximum(r, 0, out=r)
        out = r @ w["down"]
        out += h
        return h, r, out

    def _reader(self):
        """A function like ``_read`` for the states of some places of each window only.

        All ids of a window are attended to, but only the given places ask. What an
        id or a place adds to queries, keys and values is worked out once.
        """
        w, width = self.weights, self.weights["query"].shape[0]
        scaled = w["query"] / np.float32(np.sqrt(width))
        asking = [np.hstack([t, t @ scaled]) for t in (w["ids"], w["places"])]
        asked = [np.hstack([t @ w["key"], t @ w["value"]]) for t in (w["ids"], w["places"])]
        seen = np.tri(self.window, dtype=np.float32)

        def read(x: np.ndarray, places: np.ndarray) -> np.ndarray:
            eq = asking[0].take(np.take_along_axis(x, places, axis=1), axis=0)
            eq += asking[1].take(places, axis=0)
            kv = asked[0].take(x, axis=0)
            kv += asked[1]
            a, total = _exp(eq[..., width:] @ kv[..., :width].transpose(0, 2, 1), seen.take(places, axis=0))
            av = a @ kv[..., width:]
            av /= total
            return self._finish(av, eq[..., :width])[2]

        return read

    def _output(self, h: np.ndarray, y: np.ndarray, learn: bool = False):
        """Log-probabilities of the ids ``y`` after the states ``h``, and gradients of their mean loss."""
        w = self.weights
        order = np.argsort((y // GROUP).astype(np.uint8), kind="stable")
        h, y = h.take(order, axis=0), y[order]
        group, member = y // GROUP, y % GROUP
        cuts = np.searchsorted(group, np.arange(GROUP + 1))
        grads = {k: np.zeros_like(w[k]) for k in ("members", "member_bias")} if learn else {}

        # Each state gets a 1 for the bias. Where no logit can be large, none needs a bound.
        ones = np.ones((len(h), 1), h.dtype)
        with_bias = lambda weight, bias: np.concatenate([weight, bias[..., None, :]], axis=-2)
        groups, members = with_bias(w["groups"], w["group_bias"]), with_bias(w["members"], w["member_bias"])
        longest = lambda x, axis: np.sqrt(np.square(x).sum(axis=axis).max(initial=0))
        state = np.hstack([h, ones])
        bounded = longest(state, -1) * max(longest(groups, -2), longest(members, -2)) < MOST

        def choose(state: np.ndarray, weight: np.ndarray, chosen: np.ndarray):
            """Log-probabilities of the chosen outputs and, to learn, the loss by output."""
            x, at = state @ weight, (np.arange(len(state)), chosen)
            if not bounded:
                np.minimum(x, MOST, out=x)
            own = x[at]
            np.exp(x, out=x)
            total = x @ np.ones((x.shape[-1], 1), x.dtype) + LEAST
            if learn:
                x /= total
                x[at] -= 1
                x /= len(y)
            return own - np.log(total[:, 0]), x

        logs, p = choose(state, groups, group)
        if learn:
            grads |= {"groups": h.T @ p, "group_bias": p.sum(axis=0)}
            back = p @ w["groups"].T
        for g in np.flatnonzero(np.diff(cuts)).tolist():
            rows = slice(cuts[g], cuts[g + 1])
            more, p = choose(state[rows], members[g], member[rows])
            logs[rows] += more
            if learn:
                grads["members"][g], grads["member_bias"][g] = h[rows].T @ p, p.sum(axis=0)
                back[rows] += p @ w["members"][g].T
        before = np.empty_like(order)
        before[order] = np.arange(len(order))
        return logs[before], (grads, back[before]) if learn else None

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, flat = self.weights, lambda t: t.reshape(-1, t.shape[-1])
        out, (e, q, k, v, a, av, h, r) = self._read(x)
        _, (g, back) = self._output(flat(out), y.ravel(), learn=True)
        d = back.reshape(out.shape)
        dr = (d @ w["down"].T) * (r > 0)
        g |= {"down": flat(r).T @ flat(d), "up": flat(h).T @ flat(dr), "up_bias": flat(dr).sum(axis=0)}
        d = d + dr @ w["up"].T
        dav = d @ w["mix"].T
        g["mix"] = flat(av).T @ flat(d)
        da = dav @ v.transpose(0, 2, 1)
        ds = a * (da - (da * a).sum(axis=-1, keepdims=True)) / np.float32(np.sqrt(e.shape[-1]))
        parts = {"query": ds @ k, "key": ds.transpose(0, 2, 1) @ q, "value": a.transpose(0, 2, 1) @ dav}
        for name, part in parts.items():
            g[name] = flat(e).T @ flat(part)
            d = d + part @ w[name].T
        g["places"], g["ids"] = d.sum(axis=0), np.zeros_like(w["ids"])
        np.add.at(g["ids"], x, d)
        return g

    def train(self, texts: list[np.ndarray], steps: int = 1500, batch: int = 64, rate: float = 0.01, seed: int = 2,
              every: bool = False) -> None:
        """Adam on random windows of texts, given as subword ids. With ``every``, the windows
        cover all texts before any comes again, in more than ``steps`` if need be."""
        run = np.concatenate([np.append(np.full(1, START), self.names[t]) for t in texts] + [np.full(self.window + 1, START)])
        rng = np.random.default_rng(seed)
        in_turn = rng.permutation(np.arange(0, len(run) - self.window, self.window))
        steps = max(steps, -(-len(in_turn) // batch)) if every else steps
        m, v = ({k: np.zeros_like(x) for k, x in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            at = (in_turn.take(np.arange((step - 1) * batch, step * batch), mode="wrap") if every
                  else rng.integers(0, len(run) - self.window, batch))[:, None] + np.arange(self.window)
            for k, g in self._gradients(run[at], run[at + 1]).items():
                m[k] = 0.9 * m[k] + 0.1 * g
                v[k] = 0.99 * v[k] + 0.01 * g * g
                pace = rate * min(1, step / 50, 2 * (1.02 - step / steps))
                self.weights[k] -= np.float32(pace) * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)

    def log_probabilities(self, texts: list[np.ndarray], batch: int = 256) -> np.ndarray:
        """Natural log-probability of each text, given as subword ids."""
        size = [len(t) for t in texts]
        logs = self.id_log_probabilities(np.concatenate([np.zeros(0, np.int64), *texts]), np.array(size, np.int64), batch)
        return np.bincount(np.repeat(np.arange(len(size)), size), logs, len(size))

    def id_log_probabilities(self, ids: np.ndarray, size: np.ndarray, batch: int = 256) -> np.ndarray:
        """Natural log-probability of each id of texts that lie end to end, ``size`` ids each.

        Windows overlap by half, so that every id has as many others before it to
        go by, as far as the text has them; each id is scored in one window only.
        """
        stride, place = self.window - self.overlap, np.arange(self.window + 1)
        offset, windows = np.cumsum(size + 1) - size - 1, -(-size // stride)
        text = np.repeat(np.arange(len(size)), windows)
        first = (np.arange(len(text)) - (np.cumsum(windows) - windows)[text]) * stride
        run = np.full(len(ids) + len(size) + self.window, START)  # each text follows a START
        at_id = np.arange(len(ids)) + np.repeat(np.arange(len(size)), size)  # where an id's START or predecessor is
        run[at_id + 1] = self.names[ids]
        logs = np.zeros(len(run))
        read = self._reader()
        for at in range(0, len(text), batch):
            i, f = text[at:at + batch], first[at:at + batch, None]
            begin = np.maximum(f - self.overlap, 0)
            x = run[offset[i][:, None] + begin + place]  # may run on into the next text, which nothing scored sees
            places = f - begin + np.arange(stride)  # each predicts the id after it
            scored = f + np.arange(stride) < size[i][:, None]
            out = read(x[:, :-1], places)
            logs[(offset[i][:, None] + begin + places)[scored]] = self._output(
                out[scored], np.take_along_axis(x, places + 1, axis=1)[scored])[0]
        return logs[at_id] + self.rare[ids]
