"""A character tagger: a bidirectional LSTM with transition scores between tags, in numpy.

Texts are seen as classes of characters, so that the writing of a value counts and not its
digits. The weights are fitted to windows of text in which spans are labelled. Long texts are
scored in overlapping windows; every character takes its scores from the window in which it is
most central, and one best path of tags is found over all joined windows.
"""

from __future__ import annotations

import string
import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

#: Characters of a window, and the step from one window to the next.
WIDTH, STEP = 64, 32
#: ASCII marks that have a class of their own; the other classes stand for characters alike.
MARKS = string.punctuation
OTHER, LOWER, UPPER, DIGIT, BLANK, BREAK = range(6)
CLASSES = 6 + len(MARKS)


@lru_cache(maxsize=1 << 16)
def _class_of(code: int) -> int:
    plain = unicodedata.normalize("NFKC", chr(code))[:1]
    if plain in MARKS and plain:
        return 6 + MARKS.index(plain)
    if unicodedata.category(plain or " ") == "Pd":
        return 6 + MARKS.index("-")
    if plain in "\r\n":
        return BREAK
    if not plain or plain.isspace():
        return BLANK
    if plain.isdecimal():
        return DIGIT
    return UPPER if plain.isupper() else LOWER if plain.isalpha() else OTHER


def classes(text: str) -> np.ndarray:
    codes, where = np.unique(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), return_inverse=True)
    return np.array([_class_of(code) for code in codes.tolist()], np.int64)[where]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Tagger:
    """Weights of both directions (first axis), of the tags, and of steps between tags.

    Tag 0 is plain text; kind ``k`` has tag ``2k + 1`` for its first character and ``2k + 2``
    for the others.
    """

    inputs: np.ndarray
    carry: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    moves: np.ndarray

    @classmethod
    def untrained(cls, kinds: int, hidden: int = 20, seed: int = 11) -> Tagger:
        chance, tags = np.random.default_rng(seed), 2 * kinds + 1
        draw = lambda *shape: (chance.standard_normal(shape) * 0.3).astype(np.float32)
        inputs = draw(2, CLASSES, 4 * hidden)
        inputs[:, :, hidden : 2 * hidden] += 1
        return cls(inputs, draw(2, hidden, 4 * hidden), draw(2 * hidden, tags), np.zeros(tags, np.float32), np.zeros((tags, tags), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.carry, self.output, self.bias, self.moves]

    def _run(self, windows: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """States of both directions by step, and what the way back needs."""
        count, width = windows.shape
        size = self.carry.shape[1]
        both = np.stack([windows.T, windows.T[::-1]])
        state = cell = np.zeros((2, count, size), np.float32)
        states, steps = np.zeros((width, 2, count, size), np.float32), []
        for at in range(width):
            gates = np.stack([self.inputs[0][both[0, at]], self.inputs[1][both[1, at]]]) + state @ self.carry
            opened = _sigmoid(gates[..., : 3 * size])
            new = np.tanh(gates[..., 3 * size :])
            enter, keep, leave = opened[..., :size], opened[..., size : 2 * size], opened[..., 2 * size :]
            before, cell = cell, keep * cell + enter * new
            shown = np.tanh(cell)
            steps.append((state, before, enter, keep, leave, new, shown))
            state = leave * shown
            states[at] = state
        return states, steps

    def emissions(self, windows: np.ndarray) -> np.ndarray:
        """Score of every tag for every character: windows x width x tags."""
        states, _ = self._run(windows)
        joined = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)
        return (joined @ self.output + self.bias).transpose(1, 0, 2)

    def slopes(self, windows: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean log-likelihood of ``tags``, in the order of ``weights``."""
        count, width = windows.shape
        size = self.carry.shape[1]
        states, steps = self._run(windows)
        joined = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)
        chance, moves = self.marginals((joined @ self.output + self.bias).transpose(1, 0, 2))
        wanted = np.eye(len(self.bias), dtype=np.float32)[tags]
        np.add.at(moves, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        error = (wanted - chance).transpose(1, 0, 2)
        back = error @ self.output.T
        by_state = np.stack([back[..., :size], back[::-1, :, size:]], axis=1)
        both = np.stack([windows.T, windows.T[::-1]])
        seen = np.eye(CLASSES, dtype=np.float32)
        inputs, carry = np.zeros_like(self.inputs), np.zeros_like(self.carry)
        later, cells = np.zeros((2, count, size), np.float32), np.zeros((2, count, size), np.float32)
        for at in range(width - 1, -1, -1):
            state, before, enter, keep, leave, new, shown = steps[at]
            own = by_state[at] + later
            cells = cells + own * leave * (1 - shown**2)
            gates = np.concatenate(
                [
                    cells * new * enter * (1 - enter),
                    cells * before * keep * (1 - keep),
                    own * shown * leave * (1 - leave),
                    cells * enter * (1 - new**2),
                ],
                axis=2,
            )
            inputs += seen[both[:, at]].transpose(0, 2, 1) @ gates
            carry += state.transpose(0, 2, 1) @ gates
            later, cells = gates @ self.carry.transpose(0, 2, 1), cells * keep
        output = np.einsum("wch,wct->ht", joined, error)
        return [slope / count for slope in (inputs, carry, output, error.sum((0, 1)), moves)]

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of every tag for every character, and minus the expected number of each move."""
        count, width, tags = scores.shape
        weight, step = np.exp(scores - scores.max(2, keepdims=True)), np.exp(self.moves)
        ahead, back = np.zeros_like(weight), np.ones_like(weight)
        ahead[:, 0] = weight[:, 0] / weight[:, 0].sum(1, keepdims=True)
        for at in range(1, width):
            reached = (ahead[:, at - 1] @ step) * weight[:, at]
            ahead[:, at] = reached / reached.sum(1, keepdims=True)
        moves = np.zeros_like(self.moves)
        for at in range(width - 2, -1, -1):
            coming = weight[:, at + 1] * back[:, at + 1]
            reached = coming @ step.T
            total = (ahead[:, at] * reached).sum(1, keepdims=True)
            moves -= (ahead[:, at] / total).T @ coming * step
            back[:, at] = reached / reached.sum(1, keepdims=True)
        chance = ahead * back
        return chance / chance.sum(2, keepdims=True), moves

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """The most likely tags of each row of ``scores`` (rows x steps x tags).

        A tag inside a span is only reached from the same span.
        """
        count, width, tags = scores.shape
        moves = self.moves.astype(np.float64).copy()
        inside = np.arange(2, tags, 2)
        moves[:, inside] = -1e9
        moves[inside, inside], moves[inside - 1, inside] = self.moves[inside, inside], self.moves[inside - 1, inside]
        total = scores[:, 0].astype(np.float64)
        total[:, inside] = -1e9
        came = np.zeros((width, count, tags), np.int8)
        for at in range(1, width):
            routes = total[:, :, None] + moves
            came[at] = routes.argmax(1)
            total = routes.max(1) + scores[:, at]
        path = np.zeros((count, width), np.int64)
        path[:, -1] = total.argmax(1)
        for at in range(width - 1, 0, -1):
            path[:, at - 1] = came[at][np.arange(count), path[:, at]]
        return path


def fit(windows: np.ndarray, tags: np.ndarray, kinds: int, epochs: int = 6, batch: int = 64, seed: int = 5) -> Tagger:
    """Fits a tagger to labelled windows of character classes (Adam, in a fixed order)."""
    tagger, chance = Tagger.untrained(kinds), np.random.default_rng(seed)
    means, squares, turn = [np.zeros_like(w) for w in tagger.weights()], [np.zeros_like(w) for w in tagger.weights()], 0
    for epoch in range(epochs):
        order = chance.permutation(len(windows))
        for at in range(0, len(order), batch):
            turn += 1
            own = order[at : at + batch]
            pace = 0.02 * (1 - 0.9 * epoch / epochs)
            for weight, slope, mean, square in zip(tagger.weights(), tagger.slopes(windows[own], tags[own]), means, squares, strict=True):
                slope = np.clip(slope, -5, 5)
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                weight += pace * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-6)
    return tagger


def window_starts(length: int, cues: np.ndarray) -> np.ndarray:
    """Starts of the windows over a text of ``length`` that hold a cue or stand next to one that does."""
    steps = np.unique(cues // STEP)
    near = np.unique(np.concatenate([steps + shift for shift in (-2, -1, 0, 1)])) if len(steps) else steps
    return near[(near >= 0) & (near * STEP < length)] * STEP


def find_spans(tagger: Tagger, texts: list[np.ndarray], cues: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """Spans (start, kind, end) in texts of character classes, looked for around the cues."""
    starts = [window_starts(len(text), own) for text, own in zip(texts, cues, strict=True)]
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    windows, owners = [], []
    for owner, (text, own) in enumerate(zip(texts, starts, strict=True)):
        if len(own):
            padded = np.append(text, np.full(WIDTH, BREAK))
            windows.append(padded[own[:, None] + np.arange(WIDTH)])
            owners.append(np.full(len(own), owner))
    if not windows:
        return out
    scores = np.concatenate([tagger.emissions(part) for part in np.array_split(np.concatenate(windows), -(-sum(map(len, windows)) // 1024))])
    owner, start = np.concatenate(owners), np.concatenate([own for own in starts if len(own)])
    follows = np.append(False, (owner[1:] == owner[:-1]) & (start[1:] == start[:-1] + STEP))
    groups: dict[int, list[tuple[int, int]]] = {}
    heads = np.append(np.nonzero(~follows)[0], len(owner)).tolist()
    for low, high in zip(heads, heads[1:], strict=False):
        groups.setdefault((high - low).bit_length(), []).append((low, high))
    for stretches in groups.values():
        joined = [_joined(scores[low:high]) for low, high in stretches]
        longest = max(map(len, joined))
        table = np.zeros((len(joined), longest, scores.shape[2]), np.float32)
        table[:, :, 0] = 50
        for row, own in enumerate(joined):
            table[row, : len(own)] = own
        for (low, _), tags in zip(stretches, tagger.best_tags(table), strict=True):
            out[owner[low]] += _spans(tags, int(start[low]), len(texts[owner[low]]))
    return [sorted(spans) for spans in out]


def _joined(scores: np.ndarray) -> np.ndarray:
    """Scores of overlapping windows as one row; each character's most central window decides."""
    edge = (WIDTH - STEP) // 2
    return np.concatenate([scores[0, :edge], scores[:, edge : edge + STEP].reshape(-1, scores.shape[2]), scores[-1, edge + STEP :]])


def _spans(tags: np.ndarray, offset: int, length: int) -> list[tuple[int, int, int]]:
    firsts = np.nonzero((tags % 2 == 1))[0]
    ends = np.nonzero((tags > 0) & np.append((tags[1:] % 2 == 1) | (tags[1:] == 0), True))[0] + 1
    return [
        (offset + int(first), int(tags[first] // 2), min(length, offset + int(end)))
        for first, end in zip(firsts, ends, strict=True)
        if offset + first < length
    ]
