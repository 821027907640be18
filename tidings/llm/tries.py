"""Double-array tries over sequences of 64-bit word codes.

A word is spelled in bytes of its place among the words that the trie knows, so a
state has at most 256 successors.  The successor of state ``s`` for byte ``b`` is
``base[s] + b`` if ``check`` there names ``s``.  All positions of a text advance
together, one level at a time, with plain array look-ups.
"""

from __future__ import annotations

import numpy as np

# States with more successors than this have 256 places of their own.
_CROWDED = 16


class PhraseTrie:
    """A trie of ``phrases``: one a row, its word codes followed by zeros."""

    def __init__(self, phrases: np.ndarray, seed: int = 0) -> None:
        self.phrases = phrases
        self.symbols = np.unique(phrases[phrases != 0])
        self.width = max(1, -(-int(len(self.symbols)).bit_length() // 8))
        spelled = np.where(phrases != 0, np.searchsorted(self.symbols, phrases), 0)
        lengths = (phrases != 0).sum(1)

        # Nodes by level; node 0 is the root.  Children of a node stand side by side.
        at = np.zeros(len(phrases), np.int64)
        parents, digits, total = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], 1
        for level in range(phrases.shape[1] * self.width):
            going = np.flatnonzero(lengths > level // self.width)
            codes, place = np.unique(at[going] * 256 + self._digit(spelled[going, level // self.width], level), return_inverse=True)
            parents.append(codes // 256)
            digits.append(codes % 256)
            at[going] = total + place
            total += len(codes)
        slots, bases = _place(np.concatenate(parents), np.concatenate(digits), np.random.default_rng(seed))
        size = int(bases.max()) + 256
        self.base, self.check = np.full(size, size - 256, np.int32), np.full(size, -1, np.int32)
        self.base[slots] = bases
        self.check[slots[1:]] = slots[np.concatenate(parents)[1:]]
        # The phrase that ends in a state.
        self.accepts = np.full(size, -1, np.int32)
        self.accepts[slots[at]] = np.arange(len(phrases))
        # States after a first word, by symbol.
        self.first = self._advance(np.full(len(self.symbols), slots[0], np.int32), np.arange(len(self.symbols)))

    def _digit(self, symbols: np.ndarray, level: int) -> np.ndarray:
        return symbols >> 8 * (self.width - 1 - level % self.width) & 255

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """States one word on; -1 where the trie has none."""
        for level in range(self.width):
            after = self.base[states] + self._digit(symbols, level).astype(np.int32)
            states = np.where((self.check[after] == states) & (states >= 0), after, -1)
        return states

    def count(self, words: np.ndarray, starts: np.ndarray | None = None, times: np.ndarray | None = None) -> np.ndarray:
        """How often each phrase stands in a sequence of word codes; a code that the
        trie doesn't know, such as zero, ends every phrase.

        With ``starts``, only phrases that begin at these places count, each as often
        as ``times`` says for its place.
        """
        symbols = np.minimum(np.searchsorted(self.symbols, words), len(self.symbols) - 1)
        known = self.symbols[symbols] == words
        if starts is None:
            starts, times = np.arange(len(words)), np.ones(len(words), np.int64)
        begun = known[starts]
        places, times = starts[begun], times[begun]
        states = self.first[symbols[places]]
        counts = np.zeros(len(self.phrases), np.int64)
        for depth in range(1, self.phrases.shape[1] + 1):
            alive = states >= 0
            places, states, times = places[alive], states[alive], times[alive]
            ends = self.accepts[states]
            np.add.at(counts, ends[ends >= 0], times[ends >= 0])
            inside = places + depth < len(words)
            places, states, times = places[inside], states[inside], times[inside]
            inside = known[places + depth]
            places, states, times = places[inside], states[inside], times[inside]
            states = self._advance(states, symbols[places + depth])
        return counts


def _place(parents: np.ndarray, digits: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A slot for every node and a base for every node's children, without clashes.

    Nodes come with the root first and children of one parent side by side.
    """
    total = len(parents)
    children = np.bincount(parents[1:], minlength=total)
    first = np.zeros(total, np.int64)
    first[parents[:0:-1]] = np.arange(total - 1, 0, -1)
    large = np.flatnonzero(children > _CROWDED)
    bases = np.zeros(total, np.int64)
    # Slot 0 is the root's.
    bases[large] = 256 * (1 + np.arange(len(large)))
    start = 256 * (1 + len(large))
    waiting = np.flatnonzero((children > 0) & (children <= _CROWDED))
    room = 4 * int(children[waiting].sum()) + 256
    taken, claims = np.zeros(room + 256, bool), np.empty(room + 256, np.int64)
    while len(waiting):
        # All parents try a random base at once; those whose places are free and unshared stay.
        tried = rng.integers(0, room, len(waiting))
        counts = children[waiting]
        heads = np.cumsum(counts) - counts
        owner = np.repeat(np.arange(len(waiting)), counts)
        nodes = np.repeat(first[waiting] - heads, counts) + np.arange(len(owner))
        wanted = tried[owner] + digits[nodes]
        claims[wanted] = owner
        placed = np.logical_and.reduceat(~taken[wanted] & (claims[wanted] == owner), heads)
        taken[wanted[placed[owner]]] = True
        bases[waiting[placed]] = start + tried[placed]
        waiting = waiting[~placed]
    slots = bases[parents] + digits
    slots[0] = 0
    # Nodes without children point behind all others, where no place is taken.
    bases[children == 0] = start + room + 256
    return slots, bases
