"""Secrets in texts, found by one automaton for all rules.

The rules' patterns are compiled together: to a nondeterministic automaton, by
subset construction to a deterministic one, and by merging equal states to the
smallest one.  It reads each text once, from the last byte to the first, and
reports every place where a match of some rule begins.  Matches are then
measured from there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartwise.llm import words


def either_case(keyword: str) -> str:
    return "".join(f"[{c.upper()}{c.lower()}]" if c.isalpha() else c for c in keyword)


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and the least length of its group ``value``."""

    kind: str
    pattern: str
    least: int


KEYWORDS = "|".join(map(either_case, ("password", "passwd", "secret", "token", "api_?key")))
BASE_RULES = (
    Rule("assign", rf"""(?:{KEYWORDS})["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""", 8),
    Rule("access", r"(?P<value>AKIA[A-Z0-9]+)", 16),
    Rule("hex", r"(?P<value>[0-9a-f]{32,})", 32),
)
TOKEN_RULES = (
    Rule("github", r"(?P<value>gh[opsur]_[A-Za-z0-9]+)", 40),
    Rule("slack", r"(?P<value>xox[abprs]-[A-Za-z0-9-]+)", 15),
    Rule("google", r"(?P<value>AIza[A-Za-z0-9_-]+)", 39),
    Rule("private_key", r"(?P<value>-----BEGIN [A-Z ]*PRIVATE KEY-----)", 1),
    Rule("web_token", r"(?P<value>eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+)", 40),
)

PIECE = re.compile(r"\\x(?P<code>[0-9A-Fa-f]{2})|\\(?P<plain>.)|\[(?P<set>[^\]]+)\]|(?P<open>\((?:\?:|\?P<\w+>)?)|(?P<close>\))|(?P<or>\|)|\{(?P<least>\d+),\}|(?P<repeat>[?*+])|(?P<char>.)")


@dataclass
class Nfa:
    """States with byte moves and free moves; patterns are laid out to be read backwards."""

    moves: list[tuple[frozenset[int], int] | None] = field(default_factory=list)
    free: list[list[int]] = field(default_factory=list)

    def state(self, move: tuple[frozenset[int], int] | None = None, free: list[int] | None = None) -> int:
        self.moves.append(move)
        self.free.append(free or [])
        return len(self.moves) - 1

    def add(self, tree: tuple, then: int) -> int:
        """The state from which ``tree``, read backwards, leads to ``then``."""
        kind, value = tree
        if kind == "bytes":
            return self.state((value, then))
        if kind == "any of":
            return self.state(free=[self.add(x, then) for x in value])
        if kind == "sequence":
            for x in value:
                then = self.add(x, then)
            return then
        part, least, endless = value
        last = self.state(free=[then])
        self.free[last].append(self.add(part, last if endless else then)) if endless or not least else None
        for _ in range(least):
            last = self.add(part, last)
        return last

    def reach(self, states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            new = set(self.free[todo.pop()]) - found
            found |= new
            todo += new
        return frozenset(found)


def parsed(pattern: str) -> tuple:
    """The tree of a pattern made of characters, sets, groups, ``|``, ``?``, ``*``, ``+`` and ``{n,}``."""
    stack: list[list[list[tuple]]] = [[[]]]
    for m in PIECE.finditer(pattern):
        branch = stack[-1][-1]
        if m["open"]:
            stack.append([[]])
        elif m["close"]:
            group = stack.pop()
            stack[-1][-1].append(("any of", [("sequence", x) for x in group]))
        elif m["or"]:
            stack[-1].append([])
        elif m["repeat"] or m["least"]:
            least = int(m["least"] or m["repeat"] == "+")
            branch.append(("repeat", (branch.pop(), least, m["repeat"] != "?")))
        elif m["set"]:
            branch.append(("bytes", frozenset(b for b in range(128) if re.match(f"[{m['set']}]", chr(b)))))
        else:
            branch.append(("bytes", frozenset([int(m["code"], 16) if m["code"] else ord(m["plain"] or m["char"])])))
    return "any of", [("sequence", x) for x in stack[0]]


@dataclass
class Automaton:
    """``moves[state][byte]`` is the next state; ``begins[state]`` are the rules whose match begins here."""

    rules: tuple[Rule, ...]
    moves: list[bytes | list[int]]
    begins: list[tuple[int, ...]]

    @classmethod
    def compiled(cls, rules: tuple[Rule, ...]) -> Automaton:
        nfa = Nfa()
        ends = [nfa.state() for _ in rules]
        start = nfa.reach({nfa.add(parsed(rule.pattern), end) for rule, end in zip(rules, ends)})
        numbers, todo, moves = {start: 0}, [start], []
        alike: dict[tuple[int, ...], list[int]] = {}
        for byte in range(256):
            alike.setdefault(tuple(k for k, move in enumerate(nfa.moves) if move and byte in move[0]), []).append(byte)
        for states in todo:
            row = [0] * 256
            for readers, same in alike.items():
                after = nfa.reach({nfa.moves[k][1] for k in states.intersection(readers)}) | start
                if after not in numbers:
                    numbers[after] = len(numbers)
                    todo.append(after)
                for byte in same:
                    row[byte] = numbers[after]
            moves.append(row)
        begins = [tuple(k for k, end in enumerate(ends) if end in states) for states in todo]
        return cls(rules, *smallest(moves, begins))

    def linked(self) -> list:
        """The first state as a list of the next states by byte, with the beginning rules at 256."""
        rows: list[list] = [[] for _ in self.moves]
        for row, move, begin in zip(rows, self.moves, self.begins):
            row += [rows[k] for k in move]
            row.append(begin)
        return rows[0]


def smallest(moves: list[list[int]], begins: list[tuple[int, ...]]) -> tuple[list[list[int]], list[tuple[int, ...]]]:
    """Merge states that no text tells apart: split by what they report until nothing splits further."""
    kinds: dict = {}
    block = [kinds.setdefault(x, len(kinds)) for x in begins]
    while True:
        parts: dict = {}
        finer = [parts.setdefault((block[k], *(block[x] for x in row)), len(parts)) for k, row in enumerate(moves)]
        if len(parts) == len(set(block)):
            break
        block = finer
    first = {b: k for k, b in reversed(list(enumerate(finer)))}
    return [[finer[x] for x in moves[first[b]]] for b in range(len(first))], [begins[first[b]] for b in range(len(first))]


def secret_spans(data: bytes, start: list, patterns: list[re.Pattern], rules: tuple[Rule, ...]) -> list[tuple[int, int, int]]:
    """Start, rule and end (in bytes) of the matches of each rule, leftmost first and without overlaps."""
    state, found = start, []
    for back, byte in enumerate(reversed(data), 1):
        state = state[byte]
        if state[256]:
            found.append((len(data) - back, state[256]))
    spans, done = [], [0] * len(rules)
    for at, begins in reversed(found):
        for rule in begins:
            if at >= done[rule]:
                match = patterns[rule].match(data, at)
                done[rule] = match.end()
                if len(match["value"]) >= rules[rule].least:
                    spans.append((at, rule, match.end()))
    return sorted(spans)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + TOKEN_RULES) -> DataFrame:
    """Find the secrets of each text.

    Returns one row per row of ``documents``: ``doc_id`` and ``spans``, an array of
    ``kind``, ``start`` and ``end`` (characters, end exclusive) by start, then in
    the order of ``rules``.  Matches of a rule don't overlap; one whose value is
    too short is dropped with its place.  Null and empty texts have no spans;
    repeated rows get equal results.
    """
    automaton = Automaton.compiled(rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, patterns = automaton.linked(), [re.compile(rule.pattern.encode()) for rule in rules]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = []
            for _, data, offsets in words.text_runs(batch.column("text")):
                for a, b in zip(offsets[:-1], offsets[1:]):
                    spans = secret_spans(data[a:b].tobytes(), start, patterns, rules)
                    characters = np.concatenate([[0], np.cumsum((data[a:b] & 0xC0) != 0x80)]) if spans else None
                    found.append([{"kind": rules[k].kind, "start": int(characters[x]), "end": int(characters[y])} for x, k, y in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    columns = documents.select("doc_id", "text")
    doc_id = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(scan, f"doc_id {doc_id}, spans array<struct<kind: string, start: long, end: long>>")
