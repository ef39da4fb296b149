"""Regular expressions as one deterministic automaton that reads bytes.

Subset construction turns all patterns together into one table of transitions,
and minimisation joins the states that no further byte can tell apart. Patterns
have literals, escapes, classes, groups, `|` and the quantifiers `* + ? {m} {m,} {m,n}`.
"""

from __future__ import annotations

import re

import numpy as np

TOKEN = re.compile(rb"\\x[0-9A-Fa-f]{2}|\\.|\[(?:\\.|[^\]\\])+\]|\{\d+(?:,\d*)?\}|.", re.DOTALL)
REPEATS = {b"*": (0, None), b"+": (1, None), b"?": (0, 1)}
#: A byte that no pattern matches and UTF-8 never has: it ends whatever came before it.
BREAK = 0xFF
#: Bytes that each of the lanes reads which `states` moves side by side.
LANE = 256


def _parse(tokens: list[bytes], flags: int) -> list[list]:
    """Alternatives of sequences; an item is a set of bytes, a group, or (item, least, most). Takes from the end of `tokens`."""
    ways: list[list] = [[]]
    while tokens and tokens[-1] != b")":
        token = tokens.pop()
        if token == b"|":
            ways.append([])
        elif token == b"(":
            ways[-1].append(_parse(tokens, flags))
            tokens.pop()
        elif token in REPEATS or token[:1] == b"{" and len(token) > 1:
            least, comma, most = token[1:-1].partition(b",")
            times = REPEATS.get(token) or (int(least), int(most or 0) or None if comma else int(least))
            ways[-1].append((ways[-1].pop(), *times))
        else:
            ways[-1].append(frozenset(b for b in range(BREAK) if re.fullmatch(token, bytes([b]), flags)))
    return ways


class _Graph:
    """The patterns' moves from node to node: on a byte of a set, or free."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset, int]]] = []
        self.free: list[list[int]] = []

    def node(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.free) - 1

    def add(self, item: frozenset | list | tuple, start: int) -> int:
        """Add what `item` matches from `start` on; returns the node behind it."""
        end = self.node()
        if isinstance(item, frozenset):
            self.moves[start].append((item, end))
        elif isinstance(item, list):
            for way in item:
                at = start
                for part in way:
                    at = self.add(part, at)
                self.free[at].append(end)
        else:
            part, least, most = item
            for _ in range(least):
                start = self.add(part, start)
            for _ in range((most or least) - least):
                self.free[start].append(end)
                start = self.add(part, start)
            self.free[start].append(end)
            if most is None:
                self.free[self.add(part, end)].append(end)
        return end

    def reach(self, nodes: set[int]) -> frozenset[int]:
        """`nodes` and all that free moves lead to."""
        seen, todo = set(nodes), list(nodes)
        while todo:
            new = set(self.free[todo.pop()]) - seen
            seen |= new
            todo += new
        return frozenset(seen)


class Automaton:
    """`patterns` are (regular expression, flags of `re`). State 0 is the first.

    next: (state, byte), the state that follows; fits: (state,), bit k is set where a match
    of pattern k ends. With `anywhere`, a match can begin at every byte, and state 0 means
    that none is under way; else matches begin at the first byte, and `dead` is where none is possible any more.
    """

    def __init__(self, patterns: list[tuple[bytes, int]], anywhere: bool) -> None:
        graph = _Graph()
        start = graph.node()
        ends = [graph.add(_parse(TOKEN.findall(p)[::-1], flags), start) for p, flags in patterns]
        sets = {s for moves in graph.moves for s, _ in moves}
        kinds, kind_of = np.unique([[b in s for s in sets] for b in range(256)], axis=0, return_index=True, return_inverse=True)[1:]
        first = graph.reach({start})
        numbers, table, todo = {first: 0}, [], [first]
        for nodes in todo:  # grows while it is read
            row = []
            for byte in kinds.tolist():
                after = graph.reach({to for n in nodes for s, to in graph.moves[n] if byte in s} | ({start} if anywhere else set()))
                if after not in numbers:
                    numbers[after] = len(todo)
                    todo.append(after)
                row.append(numbers[after])
            table.append(row)
        moves = np.array(table)
        fits = np.array([sum(1 << k for k, end in enumerate(ends) if end in nodes) for nodes in todo])
        group = np.unique(fits, return_inverse=True)[1]
        while True:
            finer = np.unique(np.c_[group, group[moves]], axis=0, return_inverse=True)[1].ravel()
            if finer.max() == group.max():
                break
            group = finer
        order = np.unique(group, return_index=True)[1]
        place = np.argsort(np.argsort(order))  # the first state has the first place
        small = np.uint8 if len(order) <= 256 else np.uint16 if len(order) <= 65536 else np.uint32
        self.next = place[group[moves[np.sort(order)]]][:, kind_of.ravel()].astype(small)
        self.fits = fits[np.sort(order)]
        self.dead = next(iter(np.flatnonzero((self.next == np.arange(len(order))[:, None]).all(1) & (self.fits == 0)).tolist()), -1)
        self._rows = self._marks = None

    def states(self, data: np.ndarray) -> np.ndarray:
        """The state after each byte.

        Lanes of the data move side by side, each from state 0. Where the lane
        before ends in another state, the lane is read again from there until it meets the states it had.
        """
        lanes = -(-len(data) // LANE)
        text = np.full(lanes * LANE, BREAK, np.uint8)
        text[: len(data)] = data
        text = np.ascontiguousarray(text.reshape(lanes, LANE).T)
        moves, out = self.next.ravel(), np.empty((LANE, lanes), self.next.dtype)
        state = np.zeros(lanes, self.next.dtype)
        for t in range(LANE):
            state = out[t] = moves[(state.astype(np.int32) << 8) | text[t]]
        begun = np.zeros(lanes, self.next.dtype)
        while True:
            before = np.r_[begun[:1], out[-1, :-1]]
            at = np.flatnonzero(before != begun)
            if not len(at):
                return out.T.ravel()[: len(data)]
            begun, state = before, before[at]
            for t in range(LANE):
                state = moves[(state.astype(np.int32) << 8) | text[t, at]]
                new = state != out[t, at]
                at, state = at[new], state[new]
                if not len(at):
                    break
                out[t, at] = state

    def longest(self, text: bytes, at: int) -> tuple[int, int]:
        """End of the longest match that begins at `at`, and the patterns it fits as bits; (at, 0) without a match."""
        if self._rows is None:
            self._rows, self._marks = self.next.tolist(), self.fits.tolist()
        state, end, fits = 0, at, 0
        for here in range(at, len(text)):
            state = self._rows[state][text[here]]
            if state == self.dead:
                break
            if self._marks[state]:
                end, fits = here + 1, self._marks[state]
        return end, fits
