"""A linear-chain conditional random field over word shapes, in numpy.

Small enough to train in a second on a few dozen labelled lines. Decoding runs Viterbi for
many sequences at once.
"""

from __future__ import annotations

import re

import numpy as np

_LETTERS = re.compile("[^\\W\\d_]+")


def shape(word: str) -> str:
    """The word with letters as one ``a`` a run and digits as one ``9`` each, at most five a run;
    punctuation at its end is left out."""
    word = _LETTERS.sub("a", word.rstrip(".,;:!?"))
    return re.sub("9{5,}", "99999", re.sub("[0-9]", "9", word))


def features(words: list[str]) -> list[list[str]]:
    """The features of each word: its shape, by itself and with each neighbour's."""
    s = ["^", *map(shape, words), "$"]
    return [[f"0{b}", f"<{a} {b}", f">{b} {c}"] for a, b, c in zip(s, s[1:], s[2:])]


class Tagger:
    """Labels the words of a sequence; label 0 means none."""

    def __init__(self, labels: list[str], vocabulary: dict[str, int], emit: np.ndarray, move: np.ndarray):
        self.labels, self.vocabulary, self.emit, self.move = labels, vocabulary, emit, move

    @classmethod
    def train(cls, lines: list[tuple[list[str], list[str]]], rounds: int = 150, rate: float = 0.5, decay: float = 0.002) -> Tagger:
        """Fits the field to (words, labels) lines by gradient steps on the mean log-likelihood."""
        labels = ["O"] + sorted({x for _, tags in lines for x in tags} - {"O"})
        seen = [features(words) for words, _ in lines]
        vocabulary = {f: i + 1 for i, f in enumerate(sorted({f for line in seen for word in line for f in word}))}
        k = len(labels)
        tagger = cls(labels, vocabulary, np.zeros((len(vocabulary) + 1, k)), np.zeros((k, k)))
        ids = [tagger._ids(line) for line in seen]
        gold = [np.array([labels.index(t) for t in tags]) for _, tags in lines]
        for _ in range(rounds):
            emit, move = -decay * tagger.emit * len(lines), -decay * tagger.move * len(lines)
            for x, y in zip(ids, gold):
                node, edge = tagger._marginals(tagger.emit[x].sum(axis=1))
                node[np.arange(len(y)), y] -= 1
                for column in x.T:
                    np.subtract.at(emit, column, node)
                np.add.at(move, (y[:-1], y[1:]), 1)
                move -= edge
            tagger.emit += rate * emit / np.sqrt(len(lines))
            tagger.move += rate * move / np.sqrt(len(lines))
            tagger.emit[0] = 0  # an unknown feature says nothing
        return tagger

    def _ids(self, line: list[list[str]]) -> np.ndarray:
        return np.array([[self.vocabulary.get(f, 0) for f in word] for word in line], np.int64)

    def _marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each label at each word, and the expected number of each label pair."""
        def total(x, axis):
            top = x.max(axis=axis, keepdims=True)
            return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)

        n = len(scores)
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, n):
            ahead[t] += total(ahead[t - 1][:, None] + self.move, 0)
        for t in range(n - 2, -1, -1):
            back[t] = total(self.move + scores[t + 1] + back[t + 1], 1)
        whole = total(ahead[-1], 0)
        pairs = np.zeros_like(self.move)
        for t in range(n - 1):
            pairs += np.exp(ahead[t][:, None] + self.move + scores[t + 1] + back[t + 1] - whole)
        return np.exp(ahead + back - whole), pairs

    def decode(self, sequences: list[list[str]], cells: int = 200_000) -> list[list[str]]:
        """The best labels of each sequence; similar lengths are decoded together."""
        out: list[list[str]] = [[] for _ in sequences]
        order = sorted((i for i, s in enumerate(sequences) if s), key=lambda i: len(sequences[i]))
        while order:
            n = 1
            while n < len(order) and (n + 1) * len(sequences[order[n]]) <= cells:
                n += 1
            for i, tags in zip(order[:n], self._viterbi([sequences[i] for i in order[:n]])):
                out[i] = [self.labels[t] for t in tags]
            order = order[n:]
        return out

    def _viterbi(self, group: list[list[str]]) -> list[np.ndarray]:
        sizes = np.array([len(s) for s in group])
        rows, steps, k = np.arange(len(group)), int(sizes.max()), len(self.labels)
        scores = np.zeros((len(group), steps, k))
        for i, words in enumerate(group):
            scores[i, : len(words)] = self.emit[self._ids(features(words))].sum(axis=1)
        best, came = scores[:, 0], np.zeros((len(group), steps, k), np.int8)
        last = best.copy()
        for t in range(1, steps):
            paths = best[:, :, None] + self.move
            came[:, t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + scores[:, t]
            last[sizes == t + 1] = best[sizes == t + 1]
        tags = np.zeros((len(group), steps), np.int64)
        tags[rows, sizes - 1] = last.argmax(axis=1)
        for t in range(steps - 1, 0, -1):
            inside = sizes > t
            tags[inside, t - 1] = came[inside, t, tags[inside, t]]
        return [row[:n] for row, n in zip(tags, sizes)]
