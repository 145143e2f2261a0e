"""A generative model of overlapping yes/no labellers: how often each fires on either class, without true labels.

It is fitted by expectation-maximisation on a table of vote patterns and how many documents have each, so its
cost doesn't depend on the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class LabelModel:
    """``tables[g][y, k]``: how often class y shows pattern k of the labellers in ``groups[g]``."""

    groups: list[list[int]]
    tables: list[np.ndarray]
    prior: float

    def posterior(self, votes: np.ndarray, known: np.ndarray | None = None, trust: float = 0.99) -> np.ndarray:
        """The probability of class 1 for each row of 0/1 votes.

        ``known`` gives classes (0 or 1) that were assigned by hand; each counts as one more witness, who is right
        with probability ``trust``.
        """
        odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        if known is not None:
            odds += (2 * np.asarray(known) - 1) * np.log(trust / (1 - trust))
        for group, table in zip(self.groups, self.tables):
            seen = _patterns(votes, group)
            odds += np.log(table[1, seen]) - np.log(table[0, seen])
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def _patterns(votes: np.ndarray, group: list[int]) -> np.ndarray:
    return votes[:, group].astype(np.int64) @ (1 << np.arange(len(group)))


def fit(
    votes: np.ndarray, counts: np.ndarray, known: np.ndarray | None = None, correlated: float | None = None,
    precise: float = 1, steps: int = 200,
) -> LabelModel:
    """Fit the model to vote patterns (rows of 0/1) that ``counts`` documents each show.

    ``known`` gives the true class where it is known (0 or 1, else -1). With ``correlated``, labellers whose
    votes correlate by at least that much within a class are modelled together by their joint frequencies, so
    that several labellers looking at the same thing don't count as independent witnesses. A labeller modelled
    alone fires at least ``precise`` times as often on class 1 as on class 0; without that, one that never
    overlaps with the others would be taken for a mark of class 0.
    """
    known = np.full(len(votes), -1) if known is None else known
    start = np.where(votes.any(1), 0.9, 0.02)
    groups = [[i] for i in range(votes.shape[1])]
    model, share = _fit(votes, counts, known, start, groups, precise, steps)
    if correlated is None:
        return model
    parent = list(range(votes.shape[1]))
    for i in range(len(parent)):
        for j in range(i):
            if not abs(_correlation(votes[:, i], votes[:, j], counts)) >= correlated:
                continue
            # Judged by the other labellers: two that always agree would otherwise define the classes.
            others = [[k] for k in range(len(parent)) if k not in (i, j)]
            seen = _fit(votes, counts, known, start, others, precise, 50)[1] if others else share
            inside = [_correlation(votes[:, i], votes[:, j], w) for w in (counts * seen, counts * (1 - seen))]
            if np.nanmin(np.abs(inside), initial=1) >= correlated:
                parent = [parent[j] if p == parent[i] else p for p in parent]
    groups = [[i for i, p in enumerate(parent) if p == top] for top in dict.fromkeys(parent)]
    return _fit(votes, counts, known, share, groups, precise, steps)[0]


def _correlation(a: np.ndarray, b: np.ndarray, weight: np.ndarray) -> float:
    """The correlation of two labellers' votes; not a number where one of them always votes alike."""
    total = max(weight.sum(), 1e-9)
    p, q, both = (weight @ a / total, weight @ b / total, weight @ (a * b) / total)
    spread = p * (1 - p) * q * (1 - q)
    return (both - p * q) / np.sqrt(spread) if spread > 1e-12 else np.nan


def _fit(votes, counts, known, share, groups, precise, steps) -> tuple[LabelModel, np.ndarray]:
    for _ in range(steps):
        share = np.where(known < 0, share, known)
        weights = np.stack([counts * (1 - share), counts * share])
        tables = []
        for group in groups:
            seen, size = _patterns(votes, group), 1 << len(group)
            table = np.stack([np.bincount(seen, w, size) for w in weights]) + 1 / size
            table /= table.sum(1, keepdims=True)
            if len(group) == 1:
                fires = min(table[0, 1], table[1, 1] / precise)
                table[0] = 1 - fires, fires
            tables.append(table)
        prior = (weights[1].sum() + 1) / (weights.sum() + 2)
        model = LabelModel(groups, tables, float(prior))
        before, share = share, model.posterior(votes)
        if np.abs(before - np.where(known < 0, share, known)).max(initial=0) < 1e-6:
            break
    return model, np.where(known < 0, share, known)
