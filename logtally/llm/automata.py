"""Regular expressions over bytes as one deterministic automaton.

Covers what secret patterns need: literals, ``\\xHH`` and escaped characters, classes,
groups, ``|``, ``?``, ``*``, ``+`` and ``{m}``, ``{m,}``, ``{m,n}``. Several expressions are compiled
together: subset construction turns them into one automaton that knows in each
state which of them match a string ending there, and minimisation merges states
that behave alike.
"""

from __future__ import annotations

from collections.abc import Iterable


class Pattern:
    """One expression as a nondeterministic automaton: steps on bytes and free steps."""

    def __init__(self, pattern: str, any_case: bool = False):
        self.text, self.at, self.any_case = pattern, 0, any_case
        self.steps: list[tuple[int, frozenset[int], int]] = []
        self.free: list[tuple[int, int]] = []
        self.size = 0
        self.start, self.end = self._either()
        if self.at < len(pattern):
            raise ValueError(f"unexpected {pattern[self.at]!r} at {self.at} in {pattern!r}")

    def _state(self) -> int:
        self.size += 1
        return self.size - 1

    def _peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def _take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def _either(self) -> tuple[int, int]:
        start, end = self._state(), self._state()
        while True:
            a, b = self._sequence()
            self.free += [(start, a), (b, end)]
            if self._peek() != "|":
                return start, end
            self._take()

    def _sequence(self) -> tuple[int, int]:
        start = end = self._state()
        while self._peek() not in ("", "|", ")"):
            a, b = self._repeated()
            self.free.append((end, a))
            end = b
        return start, end

    def _repeated(self) -> tuple[int, int]:
        begin = self.at
        part = self._single()
        after = self.at
        sign = self._peek()
        if sign not in ("?", "*", "+", "{") or not sign:
            return part
        self._take()
        least, most = {"?": (0, 1), "*": (0, None), "+": (1, None), "{": (0, 0)}[sign]
        if sign == "{":
            low, comma, high = self.text[self.at : self.text.index("}", self.at)].partition(",")
            self.at = self.text.index("}", self.at) + 1
            least, most = int(low), int(high) if high else None if comma else int(low)
        done = self.at

        def copy() -> tuple[int, int]:
            self.at = begin
            made = self._single()
            assert self.at == after
            return made

        start = end = self._state()
        for _ in range(least):
            a, b = copy()
            self.free.append((end, a))
            end = b
        if most is None:
            a, b = copy()
            self.free += [(end, a), (b, end)]
        else:
            last = self._state()
            for _ in range(most - least):
                a, b = copy()
                self.free += [(end, a), (end, last)]
                end = b
            self.free.append((end, last))
            end = last
        self.at = done
        return start, end

    def _single(self) -> tuple[int, int]:
        c = self._take()
        if c == "(":
            inner = self._either()
            if self._take() != ")":
                raise ValueError(f"unclosed group in {self.text!r}")
            return inner
        allowed = self._class() if c == "[" else {self._escaped() if c == "\\" else ord(c)}
        if self.any_case:
            allowed |= {ord(f(chr(b))) for b in allowed if chr(b).isascii() for f in (str.lower, str.upper)}
        start, end = self._state(), self._state()
        self.steps.append((start, frozenset(allowed), end))
        return start, end

    def _escaped(self) -> int:
        c = self._take()
        if c == "x":
            self.at += 2
            return int(self.text[self.at - 2 : self.at], 16)
        if c.isalnum():
            raise ValueError(f"unsupported escape \\{c} in {self.text!r}")
        return ord(c)

    def _class(self) -> set[int]:
        inverse = self._peek() == "^" and bool(self._take())
        found: set[int] = set()
        while (c := self._take()) != "]":
            low = high = self._escaped() if c == "\\" else ord(c)
            if self._peek() == "-" and self.text[self.at + 1] != "]":
                self._take()
                high = self._escaped() if (d := self._take()) == "\\" else ord(d)
            found |= set(range(low, high + 1))
        return set(range(256)) - found if inverse else found


class Automaton:
    """The minimal deterministic automaton of several patterns.

    ``table[state][byte]`` is the next state and ``accepts[state]`` has the numbers of
    the patterns that match there. ``anywhere`` lets a match begin at any byte; ``backward``
    reads strings from their end. State ``start`` begins; states below ``hot`` accept.
    """

    def __init__(self, patterns: Iterable[Pattern], anywhere: bool = False, backward: bool = False):
        steps: dict[int, list[tuple[frozenset[int], int]]] = {}
        free: dict[int, list[int]] = {}
        starts, ends, base = [], {}, 0
        for number, p in enumerate(patterns):
            for a, allowed, b in p.steps:
                a, b = (b, a) if backward else (a, b)
                steps.setdefault(a + base, []).append((allowed, b + base))
            for a, b in p.free:
                a, b = (b, a) if backward else (a, b)
                free.setdefault(a + base, []).append(b + base)
            start, end = (p.end, p.start) if backward else (p.start, p.end)
            starts.append(start + base)
            ends[end + base] = number
            base += p.size

        def closed(states: Iterable[int]) -> frozenset[int]:
            seen, todo = set(states), list(states)
            while todo:
                for s in free.get(todo.pop(), ()):
                    if s not in seen:
                        seen.add(s)
                        todo.append(s)
            return frozenset(s for s in seen if s in steps or s in ends)

        # Bytes that no step tells apart share a column.
        sets = {allowed for out in steps.values() for allowed, _ in out}
        kinds: dict[tuple[bool, ...], int] = {}
        column = [kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)]
        sample = [column.index(k) for k in range(len(kinds))]
        reach = {s: closed([s]) for out in steps.values() for _, s in out}
        first = closed(starts)
        numbers, rows, todo = {first: 0}, [], [first]
        for states in todo:
            row = []
            for b in sample:
                after = set(first) if anywhere else set()
                for s in states:
                    for allowed, t in steps.get(s, ()):
                        if b in allowed:
                            after |= reach[t]
                key = frozenset(after)
                if key not in numbers:
                    numbers[key] = len(numbers)
                    todo.append(key)
                row.append(numbers[key])
            rows.append(row)
        accepts = [frozenset(ends[s] for s in states if s in ends) for states in todo]

        # Refine "accepts the same patterns" until states of one block step to the same blocks.
        blocks: dict = {}
        block = [blocks.setdefault(a, len(blocks)) for a in accepts]
        while True:
            finer: dict = {}
            new = [finer.setdefault((block[i], *[block[t] for t in row]), len(finer)) for i, row in enumerate(rows)]
            if len(finer) == len(blocks):
                break
            block, blocks = new, finer
        members = {b: i for i, b in enumerate(block)}
        order = sorted(members, key=lambda b: not accepts[members[b]])
        place = {b: i for i, b in enumerate(order)}
        self.table = [[place[block[rows[members[b]][k]]] for k in column] for b in order]
        self.accepts = [accepts[members[b]] for b in order]
        self.hot = sum(map(bool, self.accepts))
        self.start = place[block[0]]
        #: The state that nothing leads out of, if there is one.
        self.dead = next((i for i, row in enumerate(self.table) if i >= self.hot and set(row) == {i}), None)
