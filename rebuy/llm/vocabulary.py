"""A minimal acyclic transducer from sorted words to their ordinals.

Words that share a beginning share states, and so do words that share an end,
so the machine stays small. Every edge carries the number of words that come
before those behind it; along a word these numbers add up to its place in
byte order. Looking up many words moves all of them one byte at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from os.path import commonprefix

import numpy as np


@dataclass(frozen=True)
class Transducer:
    edges: np.ndarray  # state * 256 + byte, ascending
    targets: np.ndarray
    before: np.ndarray  # words passed by taking the edge
    ends: np.ndarray  # whether a word ends in the state
    start: int

    def ordinals(self, words: list[bytes]) -> np.ndarray:
        """Place of each word from 0, and -1 for words that are not in the vocabulary."""
        data = np.frombuffer(b"".join(words), np.uint8)
        length = np.fromiter(map(len, words), np.int64, len(words))
        first = np.cumsum(length) - length
        state, ordinal = np.full(len(words), self.start, np.int64), np.zeros(len(words), np.int64)
        moving, step = np.arange(len(words)), 0
        while len(moving := moving[length[moving] > step]):
            wanted = state[moving] * 256 + data[first[moving] + step]
            edge = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
            found = self.edges[edge] == wanted
            ordinal[moving[~found]] = -1
            moving, edge = moving[found], edge[found]
            state[moving] = self.targets[edge]
            ordinal[moving] += self.before[edge]
            step += 1
        return np.where(self.ends[state], ordinal, -1)


def build_transducer(words: list[bytes]) -> Transducer:
    """The smallest machine for distinct, non-empty words in byte order.

    Only the states along the last word are open. When the next word leaves that
    path, the states behind the fork can't change any more, and each is merged
    with an equal one if there is one.
    """
    known: dict = {}
    edges, targets, before, ends, sizes = [], [], [], [], []

    def settle(is_end: bool, following: list[tuple[int, int]]) -> int:
        key = (is_end, tuple(following))
        if key not in known:
            known[key] = len(sizes)
            passed = int(is_end)
            for byte, target in following:
                edges.append(known[key] * 256 + byte)
                targets.append(target)
                before.append(passed)
                passed += sizes[target]
            ends.append(is_end)
            sizes.append(passed)
        return known[key]

    path, last = [[False, []]], b""
    for word in [*words, b""]:
        shared = len(commonprefix([last, word]))
        while len(path) > shared + 1:
            state = settle(*path.pop())
            path[-1][1].append((last[len(path) - 1], state))
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] |= bool(word)
        last = word
    start = settle(*path[0])
    return Transducer(*[np.array(x, np.int64) for x in (edges, targets, before)], np.array(ends, bool), start)
