"""Many regular expressions compiled into one minimal deterministic automaton over bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

REPEATS = {"?": (0, 1), "*": (0, None), "+": (1, None)}


@dataclass(frozen=True)
class Automaton:
    """Transition arrays of a search for all rules at once.

    ``step[state * classes + byte_class[byte]]`` is the next state times ``classes``.
    ``found[state]`` has bit k set where a match of rule k ends. ``resets[byte]`` tells
    whether the byte leads back to the start from everywhere, so that no match spans it.
    """

    byte_class: np.ndarray
    step: np.ndarray
    found: np.ndarray
    resets: np.ndarray
    classes: int


def compile_rules(patterns: list[str], start_limit: int = 63) -> Automaton:
    """Compile ASCII patterns of literals, ``[classes]``, groups, ``|``, ``? * + {n} {n,}``."""
    if len(patterns) > start_limit:
        raise ValueError(f"at most {start_limit} rules share one automaton")
    nodes = _Nodes()
    starts, ends = [], {}
    for rule, pattern in enumerate(patterns):
        start, end = _Reader(pattern, nodes).whole()
        starts.append(start)
        ends[end] = rule
    return _determined(nodes, starts, ends, search=True)


def compile_backwards(pattern: str) -> Automaton:
    """Compile a pattern to be read from the end of a match towards its starts."""
    nodes = _Nodes()
    start, end = _Reader(pattern, nodes).whole()
    return _determined(nodes.turned(), [end], {start: 0}, search=False)


def _determined(nodes: _Nodes, starts: list[int], ends: dict[int, int], search: bool
                ) -> Automaton:
    """Subset construction and minimisation; a search may begin anew at every byte."""
    byte_class, members = _byte_classes(nodes)
    begin = nodes.closure(starts)
    anew = begin if search else frozenset()
    leads = [[(code, nodes.closure([target])) for chars, target in moves
              for code, byte in enumerate(members) if byte in chars] for moves in nodes.moves]
    numbers, order, rows = {begin: 0}, [begin], []
    for state in order:  # grows while new subsets are found
        reached = [set(anew) for _ in members]
        for node in state:
            for code, nearby in leads[node]:
                reached[code] |= nearby
        for subset in map(frozenset, reached):
            if subset not in numbers:
                numbers[subset] = len(order)
                order.append(subset)
            rows.append(numbers[subset])
    found = np.array([sum({1 << ends[node] for node in state if node in ends})
                      for state in order], dtype=np.int64)
    step, found = _minimal(np.array(rows).reshape(len(order), -1), found)
    resets = (step == 0).all(axis=0)[byte_class]
    return Automaton(byte_class, (step * len(members)).ravel().astype(np.int32), found, resets,
                     len(members))


def _minimal(step: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no continuation tells apart; the start state stays number 0."""
    group = np.unique(found, return_inverse=True)[1]
    while True:
        told = np.column_stack([group, group[step]])
        _, first, finer = np.unique(told, axis=0, return_index=True, return_inverse=True)
        finer = finer.ravel()
        if len(first) == group.max() + 1:
            break
        group = finer
    number = np.empty(len(first), dtype=np.int64)
    number[np.argsort(first)] = np.arange(len(first))
    kept = np.sort(first)
    return number[finer[step[kept]]], found[kept]


class _Nodes:
    """Nodes of the nondeterministic automaton: byte moves and free moves."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def new(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def turned(self) -> _Nodes:
        """The same nodes with every move leading the other way."""
        other = _Nodes()
        for _ in self.moves:
            other.new()
        for node, moves in enumerate(self.moves):
            for chars, target in moves:
                other.moves[target].append((chars, node))
            for target in self.free[node]:
                other.free[target].append(node)
        return other

    def closure(self, nodes: list[int]) -> frozenset[int]:
        seen, todo = set(nodes), list(nodes)
        while todo:
            for node in self.free[todo.pop()]:
                if node not in seen:
                    seen.add(node)
                    todo.append(node)
        return frozenset(seen)


def _byte_classes(nodes: _Nodes) -> tuple[np.ndarray, list[int]]:
    """Number bytes so that those which every move treats alike share a class."""
    sets = list({chars for moves in nodes.moves for chars, _ in moves})
    numbers: dict[tuple[bool, ...], int] = {}
    members, byte_class = [], np.zeros(256, dtype=np.int32)
    for byte in range(256):
        told = tuple(byte in chars for chars in sets)
        if told not in numbers:
            numbers[told] = len(members)
            members.append(byte)
        byte_class[byte] = numbers[told]
    return byte_class, members


class _Reader:
    """Reads one pattern and adds its nodes."""

    def __init__(self, pattern: str, nodes: _Nodes):
        self.pattern, self.nodes, self.at = pattern, nodes, 0

    def peek(self) -> str:
        return self.pattern[self.at:self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.pattern[self.at - 1]

    def whole(self) -> tuple[int, int]:
        ends = self.choice()
        if self.at < len(self.pattern):
            raise ValueError(f"unexpected {self.peek()!r} in {self.pattern!r}")
        return ends

    def choice(self) -> tuple[int, int]:
        start, end = self.nodes.new(), self.nodes.new()
        while True:
            first, last = self.sequence()
            self.nodes.free[start].append(first)
            self.nodes.free[last].append(end)
            if self.peek() != "|":
                return start, end
            self.take()

    def sequence(self) -> tuple[int, int]:
        start = end = self.nodes.new()
        while self.peek() not in ("", "|", ")"):
            begin = self.at
            first, last = self.item()
            low, high = self.repeats()
            after = self.at
            for count in range(max(low, high or 1)):
                if count:  # each repetition has nodes of its own
                    self.at = begin
                    first, last = self.item()
                self.nodes.free[end].append(first)
                if count >= low:
                    self.nodes.free[first].append(last)
                end = last
            if high is None:
                self.nodes.free[last].append(first)
                if low == 0:
                    self.nodes.free[first].append(last)
            self.at = after
        return start, end

    def repeats(self) -> tuple[int, int | None]:
        if self.peek() in REPEATS and self.peek():
            return REPEATS[self.take()]
        if self.peek() != "{":
            return 1, 1
        close = self.pattern.index("}", self.at)
        low, comma, high = self.pattern[self.at + 1:close].partition(",")
        self.at = close + 1
        return int(low), int(high) if high else None if comma else int(low)

    def item(self) -> tuple[int, int]:
        if self.peek() == "(":
            self.take()
            ends = self.choice()
            self.take()
            return ends
        chars = self.set() if self.peek() == "[" else frozenset({self.char()})
        start, end = self.nodes.new(), self.nodes.new()
        self.nodes.moves[start].append((chars, end))
        return start, end

    def set(self) -> frozenset[int]:
        self.take()
        chars: set[int] = set()
        while self.peek() != "]":
            low = high = self.char()
            if self.peek() == "-" and self.pattern[self.at + 1] != "]":
                self.take()
                high = self.char()
            chars.update(range(low, high + 1))
        self.take()
        return frozenset(chars)

    def char(self) -> int:
        letter = self.take()
        if letter != "\\":
            return ord(letter)
        letter = self.take()
        if letter != "x":
            return ord(letter)
        self.at += 2
        return int(self.pattern[self.at - 2:self.at], 16)


def scan(automaton: Automaton, data: np.ndarray, stretch: int = 256
         ) -> tuple[np.ndarray, np.ndarray]:
    """Where matches end in ``data`` (bytes), in one pass for all rules.

    Returns the positions of last bytes in ascending order, and the bits of the rules that
    match up to each. The bytes are cut after resetting bytes, about every ``stretch`` bytes,
    and all pieces advance together, one byte a step.
    """
    size = len(data)
    cuts = np.flatnonzero(automaton.resets[data]) + 1
    wanted = np.searchsorted(cuts, np.arange(stretch, size, stretch))
    inner = np.unique(cuts[wanted[wanted < len(cuts)]])
    starts = np.concatenate([[0], inner[inner < size]]).astype(np.int64)
    ends = np.append(starts[1:], size)
    order = np.argsort(starts - ends, kind="stable")
    begin, lengths = starts[order], (ends - starts)[order]
    codes = automaton.byte_class[data]
    state = np.zeros(len(order), dtype=np.int32)
    accepts = np.repeat(automaton.found != 0, automaton.classes)
    places, states = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
    going = np.searchsorted(-lengths, -np.arange(lengths[0] if size else 0), side="left")
    for offset, active in enumerate(going.tolist()):
        moved = automaton.step[state[:active] + codes[begin[:active] + offset]]
        state[:active] = moved
        hits = accepts[moved]
        if hits.any():
            places.append(begin[:active][hits] + offset)
            states.append(moved[hits])
    place = np.concatenate(places)
    sort = np.argsort(place)
    return place[sort], automaton.found[np.concatenate(states)[sort] // automaton.classes]


class StartFinder:
    """Finds where a match began, walking back from its end."""

    def __init__(self, pattern: str):
        back = compile_backwards(pattern)
        table = back.step.reshape(-1, back.classes) // back.classes
        self.rows = [[row[code] for code in back.byte_class.tolist()] for row in table.tolist()]
        self.found = (back.found != 0).tolist()
        own = np.arange(len(table))[:, None]
        self.dead = ((table == own).all(axis=1) & (back.found == 0)).tolist()

    def leftmost(self, data: bytes, low: int, end: int) -> int | None:
        """The first place from ``low`` on where a match up to ``end`` (exclusive) begins."""
        state, start = 0, None
        for place in range(end - 1, low - 1, -1):
            state = self.rows[state][data[place]]
            if self.found[state]:
                start = place
            elif self.dead[state]:
                break
        return start
