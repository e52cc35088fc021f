"""A linear-chain conditional random field with two labels, 0 and 1, for sequences of words.

A word's features add up to its weight for label 1; pairs of neighbouring labels have weights of
their own. The forward-backward algorithm gives each word's probability of
label 1 in the light of its whole sequence.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

STEPS = 40
RATE = 1.0
SHRINK = 1e-5  # of squared weights, for each word in the sample
LIMIT = 30.0  # of a word's weight


class Chain(NamedTuple):
    weights: np.ndarray  # of every feature for label 1
    links: np.ndarray  # (label before, label): log weights
    start: np.ndarray  # log weights of a first label


def gains(chain: Chain, features: np.ndarray) -> np.ndarray:
    """The weight for label 1 of words, given their features in rows."""
    return np.clip(chain.weights[features].sum(axis=1), -LIMIT, LIMIT)


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def marginals(chain: Chain, gain: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each word's probability of label 1. ``first`` marks the words that begin a sequence.

    All sequences form one chain in which a first word forgets what was before. It is
    folded into lanes: the steps' matrices are multiplied within all lanes at a time, which tells
    what every lane gets from its neighbours.
    """
    if not len(gain):
        return np.empty(0)
    step = np.where(first[:, None, None], np.exp(chain.start)[None, None, :], np.exp(chain.links)[None])
    step[:, :, 1] *= np.exp(gain)[:, None]
    width = int(np.ceil(len(gain) ** 0.5))
    lanes = -(-len(gain) // width)
    step = np.concatenate([step, np.broadcast_to(np.eye(2), (lanes * width - len(gain), 2, 2))]).reshape(lanes, width, 2, 2)
    whole = np.broadcast_to(np.eye(2), (lanes, 2, 2))
    for i in range(width):
        whole = whole @ step[:, i]
        whole = whole / whole.sum(axis=(1, 2), keepdims=True)
    ahead, behind = np.full((lanes, 2), 0.5), np.full((lanes, 2), 0.5)
    for i in range(1, lanes):
        ahead[i] = _scaled(ahead[i - 1] @ whole[i - 1])
        behind[-i - 1] = _scaled(whole[-i] @ behind[-i])
    forward = np.empty((lanes, width, 2))
    for i in range(width):
        forward[:, i] = ahead = _scaled(np.einsum("ni,nij->nj", ahead, step[:, i]))
    for i in reversed(range(width)):
        forward[:, i] *= behind
        behind = _scaled(np.einsum("nij,nj->ni", step[:, i], behind))
    return _scaled(forward)[..., 1].reshape(-1)[: len(gain)]


def fit(features: np.ndarray, words: np.ndarray, labels: np.ndarray, size: int) -> Chain:
    """Fit a chain to labelled sequences of one length by gradient ascent with a rate for every feature.

    ``features`` has the features of every distinct word in rows, ``words`` the number of the word at each
    position of each sequence, ``labels`` its label and ``size`` the number of features there are.
    """
    before, after, n = labels[:, :-1].astype(int), labels[:, 1:].astype(int), max(1, labels.size)
    seen = np.bincount((2 * before + after).reshape(-1), minlength=4).reshape(2, 2) + 1.0
    begun = np.bincount(labels.reshape(-1).astype(int), minlength=2) + 1.0
    chain = Chain(np.zeros(size), np.log(seen / seen.sum(axis=1, keepdims=True)), np.log(begun / begun.sum()))
    if not labels.size:
        return chain
    first = np.zeros(labels.shape, bool)
    first[:, 0] = True
    steps = np.full(size, 1e-6)
    for _ in range(STEPS):
        found = marginals(chain, gains(chain, features)[words.reshape(-1)], first.reshape(-1))
        missing = np.bincount(words.reshape(-1), labels.reshape(-1) - found, minlength=len(features)) / n
        slope = np.bincount(features.reshape(-1), np.repeat(missing, features.shape[1]), minlength=size) - SHRINK * chain.weights
        steps += slope**2
        chain = chain._replace(weights=chain.weights + RATE * slope / np.sqrt(steps))
    return chain
