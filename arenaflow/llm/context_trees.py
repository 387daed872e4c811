"""Context-tree weighting over bytes, each written as eight binary decisions.

A tree node stands for the last ``d`` bytes of context and the bits of the next byte read so far. It predicts the
next bit with the Krichevsky-Trofimov estimate of the zeros and ones seen there. Instead of one depth, a bit's
probability mixes the estimates of all depths on its path: each node weighs "my own estimate" against "whatever
the deeper nodes say" by how well either explains the training counts.

A gram is a context and its next byte packed into 64 bits, the next byte lowest and older bytes higher. Counts of
grams are all that training needs, so trees are built from sums and never from a pass over text in order.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LN2 = np.log(2)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series at x + 8."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3)) - np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of any sequence with so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


class Nodes(NamedTuple):
    """Tree nodes of one depth: key (context and leading bits), counts, and log of the weighted probability."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray


def node_keys(grams: np.ndarray, depth: int, bit: int) -> np.ndarray:
    """The node that predicts a gram's bit: its last ``depth`` context bytes, and a one before the leading bits."""
    context = (grams >> np.uint64(8)) & np.uint64((1 << 8 * depth) - 1)
    lead = (grams & np.uint64(255)) >> np.uint64(8 - bit) | np.uint64(1 << bit)
    return context << np.uint64(8) | lead


def weigh(own: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log of the even mixture of two log probabilities, and the share of the first in it."""
    weighted = np.logaddexp(own, deeper) - LN2
    return weighted, np.exp(own - LN2 - weighted)


def mix_depths(grams: np.ndarray, counts: np.ndarray, deepest: int, lowest: int) -> tuple[np.ndarray, Nodes]:
    """Mix depths ``deepest`` to ``lowest`` for distinct grams with training counts (zero for unseen ones).

    Returns the probability of each gram's eight bits, and the nodes of the lowest depth. Where no deeper node
    was seen in training, the deepest one seen speaks alone.
    """
    chance = np.empty((len(grams), 8))
    lowest_nodes = []
    for bit in range(8):
        one = (grams >> np.uint64(7 - bit)) & np.uint64(1) == 1
        for depth in range(deepest, lowest - 1, -1):
            key, first, place = np.unique(node_keys(grams, depth, bit), return_index=True, return_inverse=True)
            ones = np.bincount(place, counts * one, len(key))
            zeros = np.bincount(place, counts * ~one, len(key))
            weighted = own = log_estimate(zeros, ones)
            total = (zeros + ones)[place]
            p = (np.where(one, ones[place], zeros[place]) + 0.5) / (total + 1)
            if depth < deepest:
                weighted, share = weigh(own, np.bincount(place[below_first], below, len(key)))
                share = np.where(seen, share[place], 1)
                p = share * p + (1 - share) * chance[:, bit]
            chance[:, bit] = p
            below, below_first, seen = weighted, first, total > 0
        lowest_nodes.append((key, zeros, ones, weighted))
    return chance, Nodes(*map(np.concatenate, zip(*lowest_nodes)))
