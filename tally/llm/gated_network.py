"""A small gated recurrent network that predicts the next item of many sequences at once.

An item is a slot of a class. The output is factored: first a softmax over the classes, then
one over the slots of the class. Sequences lie side by side in streams; a stream's state is
carried from one window to the next and cleared where a new sequence starts, so the
probability of a whole sequence does not depend on the windows. Training propagates errors
back within a window.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

CLASSES, SLOTS, HIDDEN = 32, 16, 16
WINDOW = 16
STREAMS = 512
RATE = 0.01

_SHAPES = {
    "inputs": (CLASSES * SLOTS, 3 * HIDDEN),
    "recurrent": (HIDDEN, 3 * HIDDEN),
    "classes": (HIDDEN + 1, CLASSES),
    "slots": (CLASSES, HIDDEN + 1, SLOTS),
}
SIZE = sum(int(np.prod(s)) for s in _SHAPES.values())


def initial() -> np.ndarray:
    """All parameters of an untrained network, as one vector."""
    return np.random.default_rng(7).normal(0, 0.1, SIZE).astype(np.float32)


def _parts(vector: np.ndarray) -> dict[str, np.ndarray]:
    """The parameters by name; they share the vector's memory."""
    found, at = {}, 0
    for name, shape in _SHAPES.items():
        size = int(np.prod(shape))
        found[name] = vector[at : at + size].reshape(shape)
        at += size
    return found


def _with_one(state: np.ndarray) -> np.ndarray:
    return np.concatenate([state, np.ones((len(state), 1), np.float32)], axis=1)


def _softmax(x: np.ndarray) -> np.ndarray:
    """Softmax of each row, in place. Outputs are far too small to overflow."""
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


def laid_out(items: np.ndarray, first: np.ndarray, most: int = STREAMS) -> tuple[np.ndarray, np.ndarray]:
    """Lay sequences into at most ``most`` streams of similar length.

    Sequence s is ``items[first[s]:first[s + 1]]``. Returns for each time and stream the place
    in ``items``, -1 after a stream's end, and whether a sequence starts there. Longer streams
    come first, so those still running at any time are the leading ones.
    """
    lengths = np.diff(first)
    loads = [(0, k) for k in range(min(most, len(lengths)))]
    members: list[list[int]] = [[] for _ in loads]
    for s in np.argsort(-lengths, kind="stable").tolist():
        load, k = heapq.heappop(loads)
        members[k].append(s)
        heapq.heappush(loads, (load + int(lengths[s]), k))
    order = [k for _, k in sorted(loads, reverse=True)]
    longest = max((load for load, _ in loads), default=0)
    places, starts = np.full((longest, len(order)), -1, np.int64), np.zeros((longest, len(order)), bool)
    for column, k in enumerate(order):
        at = 0
        for s in members[k]:
            places[at : at + lengths[s], column] = np.arange(first[s], first[s + 1])
            starts[at, column] = True
            at += int(lengths[s])
    return places, starts


def _windows(places: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive windows of the streams that still run."""
    for at in range(0, len(places), WINDOW):
        running = int((places[at] >= 0).sum())
        yield places[at : at + WINDOW, :running], starts[at : at + WINDOW, :running]


class Network:
    """Parameters, and the state that the streams have reached."""

    def __init__(self, vector: np.ndarray):
        self.vector = vector.astype(np.float32)
        self.part = _parts(self.vector)
        self.state = np.zeros((HIDDEN, STREAMS), np.float32)
        self.moments = [np.zeros_like(self.vector), np.zeros_like(self.vector)]
        self.steps = 0

    def _run(self, items: np.ndarray, starts: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The state before each item of a window; ``keep`` gets what learning needs.

        Within a window, streams are the last axis, which keeps operations on gates contiguous.
        """
        h, weights = self.state[:, : items.shape[1]], self.part["recurrent"].T
        before = np.empty((len(items), HIDDEN, items.shape[1]), np.float32)
        inputs = np.ascontiguousarray(self.part["inputs"][items].transpose(0, 2, 1))
        for t, into in enumerate(inputs):
            h = np.multiply(h, ~starts[t], out=before[t])
            back = weights @ h
            gates = into[: 2 * HIDDEN] + back[: 2 * HIDDEN]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            z, r, own = gates[:HIDDEN], gates[HIDDEN:], back[2 * HIDDEN :]
            new = r * own
            new += into[2 * HIDDEN :]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((h, z, r, own, new))
            h = z * (h - new)
            h += new
        self.state = h
        return before.transpose(0, 2, 1).reshape(-1, HIDDEN)

    def _outputs(self, before: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, slice]]]:
        """Probabilities of all classes, and of all slots of each item's class.

        The items are in order of their class; the last result says which rows a class has.
        """
        classes = _softmax(before @ self.part["classes"])
        ends = np.cumsum(np.bincount(own // SLOTS, minlength=CLASSES)).tolist()
        rows = [(k, slice(a, b)) for k, (a, b) in enumerate(zip([0, *ends], ends)) if b > a]
        slots = np.empty((len(own), SLOTS), np.float32)
        for k, part in rows:
            np.matmul(before[part], self.part["slots"][k], out=slots[part])
        return classes, _softmax(slots), rows

    def log_probabilities(self, items: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The natural logarithm of each item's probability, given those before it in its sequence."""
        found = np.zeros(len(items))
        places, starts = laid_out(items, first)
        self.state = np.zeros((HIDDEN, places.shape[1]), np.float32)
        for at, start in _windows(places, starts):
            window = items[at]
            before = self._run(window, start)
            order = np.flatnonzero(at >= 0)
            order = order[np.argsort(window.ravel()[order].astype(np.int16), kind="stable")]
            own, row = window.ravel()[order], np.arange(len(order))
            classes, slots, _ = self._outputs(_with_one(before[order]), own)
            found[at.ravel()[order]] = np.log(classes[row, own // SLOTS] * slots[row, own % SLOTS])
        return found

    def learn(self, items: np.ndarray, first: np.ndarray) -> None:
        """One pass over the sequences, a step for each window; few items get narrow windows."""
        places, starts = laid_out(items, first, max(16, min(STREAMS, len(items) // (64 * WINDOW))))
        self.state = np.zeros((HIDDEN, places.shape[1]), np.float32)
        for at, start in _windows(places, starts):
            self._step(items[at], start, at >= 0)

    def _step(self, items: np.ndarray, starts: np.ndarray, there: np.ndarray) -> None:
        p, slope = self.part, np.zeros_like(self.vector)
        g, kept = _parts(slope), []
        states = self._run(items, starts, kept)
        flat = items.ravel()
        every = np.argsort(flat.astype(np.int16), kind="stable")
        order = every[there.ravel()[every]]
        own, row = flat[order], np.arange(len(order))
        before = _with_one(states[order])

        # From the outputs back to the states.
        classes, slots, rows = self._outputs(before, own)
        classes[row, own // SLOTS] -= 1
        slots[row, own % SLOTS] -= 1
        g["classes"][:] = before.T @ classes
        back = classes @ p["classes"][:HIDDEN].T
        for k, part in rows:
            g["slots"][k] = before[part].T @ slots[part]
            back[part] += slots[part] @ p["slots"][k][:HIDDEN].T
        to_states = np.zeros((len(flat), HIDDEN), np.float32)
        to_states[order] = back
        to_states = np.ascontiguousarray(to_states.reshape(*items.shape, HIDDEN).transpose(0, 2, 1))

        # Back through the window's time steps.
        to_inputs = np.empty((len(items), 3 * HIDDEN, items.shape[1]), np.float32)
        later = np.zeros_like(to_states[0])
        for t in range(len(items) - 1, -1, -1):
            h, z, r, ahead, new = kept[t]
            to_z, to_r, to_new = to_inputs[t].reshape(3, HIDDEN, -1)
            np.multiply(later * (1 - z), 1 - new * new, out=to_new)
            np.multiply(later * (h - new), z * (1 - z), out=to_z)
            np.multiply(to_new * ahead, r * (1 - r), out=to_r)
            gates = np.concatenate([to_inputs[t, : 2 * HIDDEN], to_new * r])
            g["recurrent"] += h @ gates.T
            later *= z
            later += p["recurrent"] @ gates
            later += to_states[t]
            later *= ~starts[t]
        to_inputs = to_inputs.transpose(0, 2, 1).reshape(-1, 3 * HIDDEN)
        opens = np.flatnonzero(np.diff(flat[every], prepend=-1))
        g["inputs"][flat[every][opens]] = np.add.reduceat(to_inputs[every], opens, axis=0)
        self._move(slope / max(len(own), 1))

    def _move(self, slope: np.ndarray) -> None:
        """One step of Adam."""
        self.steps += 1
        mean, square = self.moments
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        scale = RATE * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        self.vector -= (scale * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
