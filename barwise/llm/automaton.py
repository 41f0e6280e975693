"""One minimal automaton for many patterns, and its run over all segments of a byte buffer at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FOUND = 0  # the state that stays once any pattern has ended


class _Pattern:
    """Reads a pattern into a nondeterministic automaton.

    Known: literals, ``\\xHH`` and escaped signs, classes in brackets, groups,
    ``|``, and the counts ``? * + {m} {m,} {m,n}``.
    """

    def __init__(self, pattern: str, either_case: bool, edges: list[list[tuple[frozenset | None, int]]]):
        self.pattern, self.at, self.either_case, self.edges = pattern, 0, either_case, edges

    def state(self) -> int:
        self.edges.append([])
        return len(self.edges) - 1

    def peek(self) -> str:
        return self.pattern[self.at:self.at + 1]

    def sign(self) -> str:
        char = self.pattern[self.at]
        self.at += 1
        if char == "\\":
            char = self.pattern[self.at]
            self.at += 1
            if char == "x":
                char = chr(int(self.pattern[self.at:self.at + 2], 16))
                self.at += 2
        return char

    def choice(self, start: int) -> int:
        ends = [self.sequence(start)]
        while self.peek() == "|":
            self.at += 1
            ends.append(self.sequence(start))
        end = self.state()
        for e in ends:
            self.edges[e].append((None, end))
        return end

    def sequence(self, start: int) -> int:
        first = self.state()
        self.edges[start].append((None, first))
        start = first
        while self.peek() and self.peek() not in "|)":
            begin, before = self.at, len(self.edges[start])
            end = self.atom(start)
            least, most = self.count()
            after = self.at
            if (least, most) != (1, 1):
                del self.edges[start][before:]  # the trial reading of the atom goes
                end = self.repeated(start, begin, least, most)
                self.at = after
            start = end
        return start

    def repeated(self, start: int, begin: int, least: int, most: int | None) -> int:
        """The atom at ``begin``, as often as asked for, from a fresh state on."""
        fresh = self.state()
        self.edges[start].append((None, fresh))
        at = fresh
        for _ in range(least):
            self.at = begin
            at = self.atom(at)
        if most is None:
            loop = self.state()
            self.edges[at].append((None, loop))
            self.at = begin
            self.edges[self.atom(loop)].append((None, loop))
            return loop
        end = self.state()
        for _ in range(most - least):
            self.edges[at].append((None, end))
            self.at = begin
            at = self.atom(at)
        self.edges[at].append((None, end))
        return end

    def count(self) -> tuple[int, int | None]:
        kind = self.peek()
        if kind and kind in "?*+":
            self.at += 1
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[kind]
        if kind != "{":
            return 1, 1
        close = self.pattern.index("}", self.at)
        least, comma, most = self.pattern[self.at + 1:close].partition(",")
        self.at = close + 1
        return int(least), int(most) if most else None if comma else int(least)

    def atom(self, start: int) -> int:
        if self.peek() == "(":
            self.at += 3 if self.pattern.startswith("(?:", self.at) else 1
            end = self.choice(start)
            self.at += 1
            return end
        signs = self.bracket() if self.peek() == "[" else {self.sign()}
        if self.either_case:
            signs = {c for s in signs for c in (s.lower(), s.upper())}
        end = self.state()
        self.edges[start].append((frozenset(map(ord, signs)), end))
        return end

    def bracket(self) -> set[str]:
        self.at += 1
        signs = set()
        while self.peek() != "]":
            first = last = self.sign()
            if self.peek() == "-" and self.pattern[self.at + 1] != "]":
                self.at += 1
                last = self.sign()
            signs |= set(map(chr, range(ord(first), ord(last) + 1)))
        self.at += 1
        return signs


@dataclass
class Automaton:
    """``step[state * kinds + kind_of[byte]]`` is the next state times ``kinds``."""

    step: np.ndarray
    kind_of: np.ndarray
    kinds: int
    start: int
    cuts: np.ndarray  # bytes after which every search starts anew


def compile_patterns(patterns: list[tuple[str, bool]]) -> Automaton:
    """Subset construction over all patterns, found anywhere, then minimisation; (pattern, either case)."""
    edges: list[list[tuple[frozenset | None, int]]] = [[]]
    ends = set()
    for pattern, either_case in patterns:
        ends.add(_Pattern(pattern, either_case, edges).choice(0))

    def closed(states: set[int]) -> frozenset[int]:
        todo, seen = [*states], set(states)
        while todo:
            for signs, to in edges[todo.pop()]:
                if signs is None and to not in seen:
                    seen.add(to)
                    todo.append(to)
        return frozenset(s for s in seen if s in ends or any(signs is not None for signs, _ in edges[s]))

    sets = {signs for out in edges for signs, _ in out if signs is not None}
    groups: dict[tuple, list[int]] = {}
    for byte in range(256):
        groups.setdefault(tuple(byte in s for s in sets), []).append(byte)
    first = closed({0})
    numbers, todo, rows = {first: 1}, [first], {FOUND: [FOUND] * len(groups)}
    while todo:
        states, row = todo.pop(), []
        for members in groups.values():
            after = closed({0} | {to for s in states for signs, to in edges[s] if signs is not None and members[0] in signs})
            if after & ends:
                row.append(FOUND)
                continue
            if after not in numbers:
                numbers[after] = len(numbers) + 1
                todo.append(after)
            row.append(numbers[after])
        rows[numbers[states]] = row
    step = np.array([rows[k] for k in range(len(rows))])
    # States stay apart while they, or what follows them, differ.
    block, count = (np.arange(len(step)) != FOUND).astype(np.int64), 2
    while True:
        _, own = np.unique(np.column_stack((block, block[step])), axis=0, return_inverse=True)
        own = own.ravel()
        if own.max() + 1 == count:
            break
        block, count = own, own.max() + 1
    order = np.full(count, -1)
    for state in [FOUND, *range(1, len(step))]:  # FOUND keeps number 0
        if order[own[state]] < 0:
            order[own[state]] = order.max() + 1
    small = np.zeros((count, len(groups)), np.int64)
    small[order[own]] = order[own][step]
    start, kind_of = int(order[own[1]]), np.zeros(256, np.uint8)
    for kind, members in enumerate(groups.values()):
        kind_of[members] = kind
    resets = (small[1:] == start).all(axis=0)
    return Automaton((small * len(groups)).astype(np.int32).ravel(), kind_of, len(groups), start, resets[kind_of])


def segments_found(automaton: Automaton, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                   lanes: int = 8192) -> np.ndarray:
    """Whether any pattern lies in each segment ``data[start:end]``: one step per byte, many segments abreast."""
    kinds = automaton.kind_of[data]
    order = np.argsort(starts - ends, kind="stable")  # the longest first, so that those still running lie in front
    found = np.zeros(len(starts), bool)
    for at in range(0, len(order), lanes):
        own = order[at:at + lanes]
        here, sizes = starts[own].copy(), (ends - starts)[own]
        state = np.full(len(own), automaton.start * automaton.kinds, np.int32)
        running = len(own) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), side="right") if len(own) else []
        for n in running:
            state[:n] = automaton.step[state[:n] + kinds[here[:n]]]
            here[:n] += 1
        found[own] = state == FOUND
    return found
