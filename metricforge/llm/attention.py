"""A small causal self-attention model over classes of subword ids, in NumPy.

Ids are grouped into classes: the most frequent ones alone, the others in
classes of about equal weight.  One attention head weighs the last ids of the
text.  Its values are probability distributions: each id votes for the class
that comes next, the last id with a table of its own.  So a probability needs
one look-up for each id in the window, however many classes there are.  The
share of an id within its class comes from the counts of the whole training text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CLASSES, ALONE, WIDTH = 640, 560, 16
#: Ids in a window, and how many of them only give context to the others.
WINDOW, OVERLAP = 32, 8
#: Weight of the overall class frequencies in each vote, in ids.
PRIOR = 20.0

Parameters = dict[str, np.ndarray]
_LAGS = np.arange(OVERLAP, WINDOW)[:, None] - np.arange(WINDOW)
_SELF = np.arange(WINDOW - OVERLAP)


def id_classes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each id and the log probability of the id within its class."""
    order = np.argsort(-counts, kind="stable")
    rest = np.cumsum(counts[order][ALONE:] + 0.5)
    classes = np.empty(len(counts), np.int64)
    classes[order[:ALONE]] = np.arange(min(ALONE, len(counts)))
    classes[order[ALONE:]] = ALONE + np.minimum(rest * (CLASSES - ALONE) / (rest[-1:] + 1e-9), CLASSES - ALONE - 1).astype(np.int64)
    total = np.bincount(classes, counts + 0.5, CLASSES)
    return classes, np.log((counts + 0.5) / total[classes])


def new_parameters(class_counts: np.ndarray) -> Parameters:
    """A model that ignores the context: every id votes for the overall frequencies."""
    random = np.random.default_rng(3)
    head = {k: random.normal(0, 0.1, (CLASSES, WIDTH)) for k in ("query", "key")} | {"lag": -0.2 * np.arange(WINDOW)}
    return head | votes(np.zeros((2, CLASSES, CLASSES)), class_counts)


def votes(counted: np.ndarray, class_counts: np.ndarray) -> Parameters:
    """Distributions from how often each class (second axis) was credited with the next one (third axis)."""
    prior = (class_counts + 0.5) / (class_counts + 0.5).sum()
    tables = counted + PRIOR * prior
    last, earlier = tables / tables.sum(2, keepdims=True)
    return {"last": last.astype(np.float32), "earlier": earlier.astype(np.float32)}


class Attention:
    """The model with the tables that scoring needs."""

    def __init__(self, p: Parameters):
        self.look(p)
        self.last, self.earlier = (p[k].ravel() for k in ("last", "earlier"))

    def look(self, head: Parameters) -> None:
        """Take over the attention weights of ``head``."""
        self.match = np.exp(head["query"] @ head["key"].T).astype(np.float32).ravel()
        self.near = np.where(_LAGS >= 0, np.exp(head["lag"])[np.maximum(_LAGS, 0)], 0).astype(np.float32)

    def attend(self, classes: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Attention weights of the scored positions: earlier positions of the same text, and the position itself."""
        weights = self.match.take(classes[:, OVERLAP:, None] * CLASSES + classes[:, None, :], mode="clip")
        weights *= self.near
        weights *= texts[:, OVERLAP:, None] == texts[:, None, :]
        weights /= weights.sum(2, keepdims=True)
        return weights

    def vote(self, classes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The probability that each position of the window gives to the wanted class of each scored position."""
        out = self.earlier.take(classes[:, None, :] * CLASSES + wanted[:, :, None], mode="clip")
        out[:, _SELF, _SELF + OVERLAP] = self.last[classes[:, OVERLAP:] * CLASSES + wanted]
        return out

    def score(self, given: np.ndarray, wanted: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Log probability of each wanted class after the given ones; every position is scored once."""
        found = [np.einsum("bts,bts->bt", self.attend(c, t), self.vote(c, w)).ravel() for c, w, t in batches(given, wanted, texts, 64)]
        return np.log(np.concatenate(found)[:len(given)]) if found else np.zeros(0)


def batches(given: np.ndarray, wanted: np.ndarray, texts: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Overlapping windows as (classes, wanted classes of the scored positions, texts); the ends are padded."""
    step = WINDOW - OVERLAP
    starts = np.arange(0, len(given), step)
    given = np.concatenate([np.zeros(OVERLAP, np.int64), given, np.zeros(step, np.int64)])
    texts = np.concatenate([np.full(OVERLAP, -1), texts, np.full(step, -1)])
    wanted = np.concatenate([wanted, np.zeros(step, np.int64)])
    for i in range(0, len(starts), size):
        at = starts[i:i + size, None] + np.arange(WINDOW)
        yield given[at], wanted[at[:, :step]], texts[at]


def train(p: Parameters, given: np.ndarray, wanted: np.ndarray, texts: np.ndarray, rate: float = 0.05) -> tuple[Parameters, np.ndarray]:
    """One pass over all windows: a better head by Adagrad, and which class gets credit for which next one."""
    head = {k: p[k].copy() for k in ("query", "key", "lag")}
    seen = {k: np.full(v.shape, 1e-3) for k, v in head.items()}
    credit, model, lags = np.zeros((2, CLASSES * CLASSES)), Attention(p), np.maximum(_LAGS, 0).ravel()
    for classes, next_ones, owner in batches(given, wanted, texts, 1024):
        weights = model.attend(classes, owner)
        share = weights * model.vote(classes, next_ones)
        share /= share.sum(2, keepdims=True)
        valid = owner[:, OVERLAP:, None] >= 0
        weights *= valid
        share *= valid
        to_match = (weights - share) / np.float32(max(1, valid.sum()))
        own = share[:, _SELF, _SELF + OVERLAP]
        credit[0] += np.bincount((classes[:, OVERLAP:] * CLASSES + next_ones).ravel(), own.ravel(), CLASSES ** 2)
        share[:, _SELF, _SELF + OVERLAP] = 0
        credit[1] += np.bincount((classes[:, None, :] * CLASSES + next_ones[:, :, None]).ravel(), share.ravel(), CLASSES ** 2)
        both = np.bincount((classes[:, OVERLAP:, None] * CLASSES + classes[:, None, :]).ravel(), to_match.ravel(), CLASSES ** 2)
        both = both.reshape(CLASSES, CLASSES)
        grads = {"query": both @ head["key"], "key": both.T @ head["query"], "lag": np.bincount(lags, to_match.sum(0).ravel(), WINDOW)}
        for k, g in grads.items():
            seen[k] += g * g
            head[k] -= rate * g / np.sqrt(seen[k])
        model.look(head)
    return head, credit.reshape(2, CLASSES, CLASSES)
