"""A minimal acyclic transducer from words to small numbers, held in one flat array.

Words that share an ending share its states.  Every transition carries how
many words sort before it, so that the sum along a word's path is the word's
place among all words: the automaton stays small whatever its outputs are,
and a table by place gives the token ids.  The array can be memory-mapped.
"""

from __future__ import annotations

from array import array

import numpy as np


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """One ``int64`` array holding the automaton of the words and their id sequences.

    Layout: counts of edges, words and ids; edge keys ``state << 8 | byte`` in
    order; edge targets; words before each edge; accepting flag by state; start
    of each word's ids; ids.
    """
    words = sorted(entries)
    # A state is 1 or 0 for accepting or not, then its edges, each as ``target << 8 | byte``; packed, they take little room.
    registry: dict[bytes, int] = {}
    reach: list[int] = []  # words accepted from a state on

    def freeze(final: bool, edges: list[int]) -> int:
        key = array("q", [final, *edges]).tobytes()
        state = registry.get(key)
        if state is None:
            state = registry[key] = len(reach)
            reach.append(final + sum(reach[e >> 8] for e in edges))
        return state

    # Open states along the last word: [accepting, frozen edges].
    path: list[list] = [[False, []]]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, edges = path.pop()
            path[-1][1].append(freeze(final, edges) << 8 | last[len(path) - 1])

    for word in words:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        close(shared)
        path.extend([False, []] for _ in word[shared:])
        path[len(word)][0] = True
        last = word
    close(0)
    root = freeze(*path[0])
    n = len(reach)

    keys, targets, before, accepting = array("q"), array("q"), array("q"), np.zeros(n, np.int64)
    for state, key in enumerate(registry):
        number = (state - root) % n  # the root is state 0
        seen, *edges = array("q", key)
        accepting[number] = seen
        for edge in edges:
            keys.append(number << 8 | edge & 255)
            targets.append(((edge >> 8) - root) % n)
            before.append(seen)
            seen += reach[edge >> 8]
    order = np.argsort(np.array(keys, np.int64), kind="stable")
    starts = np.cumsum([0, *(len(entries[w]) for w in words)])
    ids = [i for w in words for i in entries[w]]
    return np.concatenate([np.array([len(keys), n, len(words), len(ids)], np.int64),
                           *(np.array(x, np.int64)[order] for x in (keys, targets, before)),
                           accepting, starts, np.array(ids, np.int64)]).astype(np.int64)


class Lexicon:
    """Looks up many words at once, stepping through the automaton byte by byte."""

    def __init__(self, flat: np.ndarray):
        edges, states, words, ids = (int(x) for x in flat[:4])
        parts = np.split(flat[4:], np.cumsum([edges, edges, edges, states, words + 1]))
        self.keys, self.targets, self.before, self.accepting, self.starts, self.ids = parts

    def find(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The place of each word ``data[offsets[i]:offsets[i + 1]]`` (bytes), or -1 if it isn't held."""
        n = len(offsets) - 1
        place = np.full(n, -1, np.int64)
        if not len(self.keys):
            return place
        length = np.diff(offsets)
        live = np.arange(n)
        state, total = np.zeros(n, np.int64), np.zeros(n, np.int64)
        step = 0
        while len(live):
            done = length[live] == step
            over = live[done]
            place[over] = np.where(self.accepting[state[done]] > 0, total[done], -1)
            live, state, total = live[~done], state[~done], total[~done]
            if not len(live):
                break
            key = state << 8 | data[offsets[live] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[at] == key
            live, at = live[hit], at[hit]
            state, total = self.targets[at], total[hit] + self.before[at]
            step += 1
        return place
