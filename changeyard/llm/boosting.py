"""Gradient-boosted trees for small tables of features, fitted in one process."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Binary classifier: a sum of two-level trees fitted to the gradient of the log loss."""

    def __init__(self, rounds: int = 60, rate: float = 0.3, least_leaf: int = 5) -> None:
        self._rounds, self._rate, self._least = rounds, rate, least_leaf
        self._trees: list[list[tuple[int, float, float]]] = []
        self._base = 0.0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """``labels`` are 0 or 1, both present."""
        share = labels.mean()
        self._base = float(np.log(share / (1 - share)))
        total = np.full(len(labels), self._base)
        for _ in range(self._rounds):
            chance = 1 / (1 + np.exp(-total))
            tree = self._grow(features, labels - chance, chance * (1 - chance))
            self._trees.append(tree)
            total += self._rate * self._values(tree, features)
        return self

    def probability(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self._base)
        for tree in self._trees:
            total += self._rate * self._values(tree, features)
        return 1 / (1 + np.exp(-total))

    def _grow(self, features: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> list[tuple[int, float, float]]:
        """Nodes ``(feature, threshold, value)``: the root, its two children and their four leaves."""
        nodes = [(0, np.inf, 0.0)] * 7
        rows = {0: np.arange(len(gradient))}
        for node in range(7):
            here = rows.pop(node, np.empty(0, dtype=int))
            value = float(gradient[here].sum() / (weight[here].sum() + 1.0)) if len(here) else 0.0
            feature, cut = self._split(features[here], gradient[here], weight[here]) if node < 3 else (0, np.inf)
            nodes[node] = feature, cut, value
            if node < 3:
                left = features[here, feature] <= cut
                rows[2 * node + 1], rows[2 * node + 2] = here[left], here[~left]
        return nodes

    def _split(self, features: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
        best = (1e-9, 0, np.inf)
        for feature in range(features.shape[1]) if len(gradient) else ():
            order = np.argsort(features[:, feature], kind="stable")
            value, g, w = features[order, feature], np.cumsum(gradient[order]), np.cumsum(weight[order]) + 1.0
            last = np.flatnonzero(np.diff(value) > 0)
            last = last[(last + 1 >= self._least) & (last + 1 <= len(value) - self._least)]
            if len(last):
                gain = g[last] ** 2 / w[last] + (g[-1] - g[last]) ** 2 / (w[-1] - w[last] + 1.0) - g[-1] ** 2 / w[-1]
                at = int(np.argmax(gain))
                if gain[at] > best[0]:
                    best = float(gain[at]), feature, float((value[last[at]] + value[last[at] + 1]) / 2)
        return best[1], best[2]

    @staticmethod
    def _values(tree: list[tuple[int, float, float]], features: np.ndarray) -> np.ndarray:
        feature, cut, value = (np.array(x) for x in zip(*tree))
        rows = np.arange(len(features))
        node = np.zeros(len(features), dtype=int)
        for _ in range(2):
            node = 2 * node + 1 + (features[rows, feature[node]] > cut[node])
        return value[node]
