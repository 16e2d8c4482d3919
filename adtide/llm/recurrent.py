"""A gated recurrent network over word symbols, trained and run with numpy.

Texts run side by side in lanes; a lane holds several texts one after the
other.  Windows of a few steps are computed at a time and the state is
carried from each window to the next, so a text is scored as a whole however
long it is.  Gradients reach back a few steps (truncated
backpropagation).  The output is factored: known words form classes and these
form groups, and a softmax over groups is followed by one over the group's
classes and one over the class's words.  A word so takes a few dozen values a
level, not one for each class.  A window touches few of the known words, so
their weights are updated only where it does.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# Words in a class of known words, and classes in a group.
MEMBERS = 32
UNITS, LANES, STEPS = 24, 128, 16
# Windows whose words are scored together.
WINDOWS_AT_ONCE = 8


class Lanes:
    """Texts (arrays of symbols) dealt to lanes of similar length, longest lane first.

    Lanes lie one after the other and are set side by side a window at a time,
    so memory follows the words held, not the longest lane.
    """

    def __init__(self, texts: list[np.ndarray], lanes: int = LANES):
        self.most = lanes
        free = [(0, k) for k in range(min(lanes, max(len(texts), 1)))]
        held: list[list[int]] = [[] for _ in free]
        for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
            length, k = heapq.heappop(free)
            held[k].append(i)
            heapq.heappush(free, (length + len(texts[i]), k))
        free.sort(reverse=True)
        self.lengths = np.array([length for length, _ in free])
        self.first = np.cumsum(self.lengths) - self.lengths
        order = [i for _, k in free for i in held[k]]
        sizes = np.array([len(texts[i]) for i in order], dtype=np.int64)
        # One more place stands for those after the end of a lane.
        self.symbols = np.concatenate([*[texts[i] for i in order], [0]]).astype(np.int32)
        self.text = np.r_[np.repeat(order, sizes), -1].astype(np.int32)
        self.starts = np.zeros(len(self.text), dtype=bool)
        self.starts[(np.cumsum(sizes) - sizes)[sizes > 0]] = True

    def windows(self, steps: int = STEPS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Symbols, text numbers (-1: none) and starts of texts, for the lanes that reach each window.

        The fewer lanes are left, the more steps a window has, so that all
        windows hold about as many words: a nearly empty one costs much too.
        """
        at, words = 0, steps * self.most
        while at < self.lengths[0]:
            live = int((self.lengths > at).sum())
            end = min(at + words // live, int(self.lengths[0]))
            step = np.arange(at, end)[:, None]
            place = np.where(step < self.lengths[:live], self.first[:live] + step, -1)
            yield self.symbols[place], self.text[place], self.starts[place]
            at = end


class Branches:
    """Words ordered by their branch of the output tree, or by any other number that several may share.

    Branches with equally many words stand together and are computed in one
    call, as most branches have only a few words in a window.
    """

    def __init__(self, branch: np.ndarray):
        order = np.argsort(branch, kind="stable")
        first = np.flatnonzero(np.diff(branch[order], prepend=-1))
        sizes = np.diff(first, append=len(order))
        by_size = np.argsort(sizes, kind="stable")
        first, sizes = first[by_size], sizes[by_size]
        ends = np.r_[0, np.cumsum(sizes)]
        self.present = branch[order[first]]
        self.order = order[np.repeat(first - ends[:-1], sizes) + np.arange(len(order))]
        cuts = np.flatnonzero(np.diff(sizes, prepend=0, append=0)).tolist()
        self.parts = [(slice(a, b), slice(ends[a], ends[b]), (b - a, int(sizes[a]), -1)) for a, b in pairwise(cuts)]

    def times(self, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Each word's row times the matrix of its branch."""
        out = np.empty((len(words), weights.shape[2]), words.dtype)
        for some, at, shape in self.parts:
            left, right, result = words[at].reshape(shape), weights[some], out[at].reshape(shape)
            if shape[1] < 5:  # products with a single row each are faster then
                left, right, result = left[:, :, None], right[:, None], result[:, :, None]
            np.matmul(left, right, out=result)
        return out

    def outer(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each branch the sum of its words' outer products."""
        out = np.empty((len(self.present), left.shape[1], right.shape[1]), left.dtype)
        for some, at, shape in self.parts:
            np.matmul(left[at].reshape(shape).swapaxes(1, 2), right[at].reshape(shape), out=out[some])
        return out

    def sums(self, words: np.ndarray) -> np.ndarray:
        """For each branch the sum of its words' rows."""
        out = np.empty((len(self.present), words.shape[1]), words.dtype)
        for some, at, shape in self.parts:
            np.sum(words[at].reshape(shape), axis=1, out=out[some])
        return out


class Network:
    """Weights, the forward pass over a window, and its gradients."""

    def __init__(self, class_share: np.ndarray, member_share: np.ndarray, seed: int = 1):
        """Start from the given shares: an untrained network gives each word its overall frequency.

        ``member_share`` has a row for each class of known words; the classes
        after those are symbols by themselves.
        """
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.standard_normal(shape, np.float32) * np.float32(0.1)
        self.word_classes = len(member_share)
        self.known = self.word_classes * MEMBERS
        self.groups = -(-self.word_classes // MEMBERS)
        symbols = self.known + len(class_share) - self.word_classes
        inside = np.full(self.groups * MEMBERS, 1e-12)  # places that no class takes
        inside[:self.word_classes] = class_share[:self.word_classes]
        inside = inside.reshape(-1, MEMBERS)
        group_share = np.r_[inside.sum(1), class_share[self.word_classes:]]
        # The last row of the output weights is the bias.
        self.weights = {
            "inputs": small(symbols, 3 * UNITS), "gates": small(UNITS, 2 * UNITS), "state": small(UNITS, UNITS),
            "groups": np.zeros((UNITS + 1, len(group_share)), np.float32),
            "classes": np.zeros((self.groups, UNITS + 1, MEMBERS), np.float32),
            "members": np.zeros((self.word_classes, UNITS + 1, MEMBERS), np.float32)}
        self.weights["groups"][-1] = np.log(group_share)
        self.weights["classes"][:, -1] = np.log(inside / inside.sum(1, keepdims=True))
        self.weights["members"][:, -1] = np.log(member_share)

    def group_of(self, symbols: np.ndarray) -> np.ndarray:
        return np.where(symbols < self.known, symbols // MEMBERS ** 2, symbols - self.known + self.groups)

    def run(self, state: np.ndarray, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, tuple]:
        """State after a window, and what the other passes need. Each start of a text clears the state."""
        w, (steps, lanes) = self.weights, symbols.shape
        # The logistic function of x is (tanh(x / 2) + 1) / 2.
        inputs, to_gates = w["inputs"][symbols], w["gates"] * 0.5
        inputs[:, :, :2 * UNITS] *= 0.5
        before = np.empty((steps, lanes, UNITS), w["state"].dtype)
        gates = np.empty((steps, lanes, 2 * UNITS), before.dtype)
        new = np.empty_like(before)
        keep = (~starts).astype(before.dtype)[:, :, None]
        for t in range(steps):
            h = np.multiply(state, keep[t], out=before[t])
            g = gates[t]
            np.matmul(h, to_gates, out=g)
            g += inputs[t, :, :2 * UNITS]
            np.tanh(g, out=g)
            g *= 0.5
            g += 0.5
            c = new[t]
            np.matmul(g[:, UNITS:] * h, w["state"], out=c)
            c += inputs[t, :, 2 * UNITS:]
            np.tanh(c, out=c)
            state = h + g[:, :UNITS] * (c - h)
        return state, (before, gates, new, keep)

    def log_probabilities(self, before: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Natural log of each symbol's probability given the state before it, and the softmax values."""
        w, s = self.weights, symbols.ravel()
        h = np.ones((len(s), UNITS + 1), before.dtype)
        h[:, :-1] = before.reshape(-1, UNITS)

        def softmax(x, right):
            # States lie within -1 and 1, so one maximum for all rows keeps exp() in range.
            x -= x.max(initial=-np.inf)
            picked = x[np.arange(len(x)), right]
            np.exp(x, out=x)
            total = x @ np.ones(x.shape[1], x.dtype)
            return picked - np.log(total), (x, total, right)

        result, top = softmax(h @ w["groups"], self.group_of(s))
        # Sorted once here, words are quickly put in the order of each level.
        order = np.argsort(s, kind="stable")
        known, levels = order[:np.count_nonzero(s < self.known)], []
        for name, below in (("classes", s[known] // MEMBERS), ("members", s[known])):
            branches = Branches(below // MEMBERS)
            at, weights = known[branches.order], w[name][branches.present]
            rows = h[at]
            found, inside = softmax(branches.times(rows, weights), below[branches.order] % MEMBERS)
            result[at] += found
            levels.append((name, branches, at, weights, rows, inside))
        return result.reshape(symbols.shape), (h, top, order, levels)

    def gradients(self, symbols: np.ndarray, real: np.ndarray, kept: tuple, softmaxes: tuple) -> dict:
        """Gradients of the mean negative log probability over the ``real`` places of a window.

        Those of ``inputs`` and ``members`` are pairs: the rows or classes
        that the window touches, and their gradients.
        """
        w, (before, gates, new, keep) = self.weights, kept
        steps, lanes = symbols.shape
        s, n = symbols.ravel(), max(int(real.sum()), 1)
        h, top, order, levels = softmaxes
        weight = (real.ravel() / n).astype(h.dtype)

        def errors(values, total, right, weight):
            values *= (weight / total)[:, None]
            values[np.arange(len(values)), right] -= weight
            return values

        shares = errors(*top, weight)
        g = {"groups": h.T @ shares}
        out = shares @ w["groups"][:-1].T
        for name, branches, at, weights, rows, inside in levels:
            inside = errors(*inside, weight[at])
            out[at] += branches.times(inside, weights.swapaxes(1, 2))[:, :-1]
            g[name] = branches.present, branches.outer(rows, inside)
        present, found = g["classes"]
        g["classes"] = np.zeros_like(w["classes"])
        g["classes"][present] = found
        out = out.reshape(before.shape)
        moved = np.empty((steps, lanes, 3 * UNITS), h.dtype)
        back = np.zeros((lanes, UNITS), h.dtype)
        z, r = gates[:, :, :UNITS], gates[:, :, UNITS:]
        # What does not depend on the step after is computed for all steps at once.
        by_new, by_update = z * (1 - new * new), (new - before) * z * (1 - z)
        by_reset, stay = before * r * (1 - r), 1 - z
        for t in range(steps - 1, -1, -1):
            if (t + 1) % STEPS == 0:  # windows with few lanes are longer than gradients reach
                back[:] = 0
            step = moved[t]
            np.multiply(back, by_new[t], out=step[:, 2 * UNITS:])
            through = step[:, 2 * UNITS:] @ w["state"].T
            np.multiply(back, by_update[t], out=step[:, :UNITS])
            np.multiply(through, by_reset[t], out=step[:, UNITS:2 * UNITS])
            back *= stay[t]
            through *= r[t]
            back += through
            back += step[:, :2 * UNITS] @ w["gates"].T
            back += out[t]
            back *= keep[t]
        flat = moved.reshape(-1, 3 * UNITS)
        h = before.reshape(-1, UNITS)
        g["gates"] = h.T @ flat[:, :2 * UNITS]
        g["state"] = (r * before).reshape(-1, UNITS).T @ flat[:, 2 * UNITS:]
        words = Branches(s[order])
        g["inputs"] = words.present, words.sums(flat[order[words.order]])
        return g


class Trainer:
    """Gradient steps over the windows of successive texts.

    Weights that every window moves take Adam steps; those of single words
    take steps that shrink with what the word has moved already.
    """

    def __init__(self, network: Network, rate: float = 0.01, word_rate: float = 0.2):
        self.network, self.rate, self.word_rate, self.steps, self.seen = network, rate, word_rate, 0, 0
        shared = {k: v for k, v in network.weights.items() if k not in ("inputs", "members")}
        self.mean = {k: np.zeros_like(v) for k, v in shared.items()}
        self.square = {k: np.zeros_like(v) for k, v in shared.items()}
        self.moved = {"inputs": np.full(len(network.weights["inputs"]), 0.01, np.float32),
                      "members": np.ones((len(network.weights["members"]), MEMBERS), np.float32)}
        self.counts = np.zeros(len(network.weights["inputs"]))

    def learn(self, texts: list[np.ndarray]) -> None:
        lanes = Lanes(texts)
        state = np.zeros((len(lanes.lengths), UNITS), np.float32)
        for symbols, text, starts in lanes.windows():
            real = text >= 0
            state, kept = self.network.run(state[:symbols.shape[1]], symbols, starts)
            _, softmaxes = self.network.log_probabilities(kept[0], symbols)
            self._step(self.network.gradients(symbols, real, kept, softmaxes), int(real.sum()))
        self.counts += np.bincount(lanes.symbols[:-1], minlength=len(self.counts))

    def _step(self, gradients: dict, words: int) -> None:
        self.steps += 1
        self.seen += words
        # A window that few lanes reach has few words, so it moves the weights less.
        rate = np.float32(self.rate * np.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps) * words / (STEPS * LANES))
        for k in self.mean:
            g = gradients[k]
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.network.weights[k] -= rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)
        for k, moved in self.moved.items():
            at, g = gradients[k]
            # The mean square over the weights of a word: those of `inputs` are a row, those of `members` a column.
            total = moved[at] + np.einsum("ku...,ku...->k...", g, g) * np.float32(words ** 2 / g.shape[1])
            moved[at] = total
            g *= (np.float32(self.word_rate * words) / np.sqrt(total))[:, None]
            self.network.weights[k][at] -= g


def score(network: Network, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of the symbols of each whole text."""
    lanes, total = Lanes(texts), np.zeros(len(texts) + 1)
    state = np.zeros((len(lanes.lengths), UNITS), np.float32)
    for symbols, text, starts in lanes.windows(STEPS * WINDOWS_AT_ONCE):
        state, kept = network.run(state[:symbols.shape[1]], symbols, starts)
        real = text >= 0
        found, _ = network.log_probabilities(kept[0][real], symbols[real])
        total += np.bincount(text[real] + 1, found, minlength=len(texts) + 1)
    return total[1:]
