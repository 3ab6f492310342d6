"""Find credentials in whole texts with one automaton for all rules."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from logtally.llm.automata import Automaton, Pattern
from logtally.llm.texts import map_texts
from logtally.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    ``pattern`` must end in a greedy run or in fixed text. The match, or its last group
    if there is one, has ``least`` characters or more; a shorter match still uses
    up its text.
    """

    kind: str
    pattern: str
    least: int = 0
    any_case: bool = False


#: Credentials in assignments, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
        any_case=True,
    ),
    Rule("access", r"(AKIA[A-Z0-9]+)", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Published formats of private key files and of code-hosting and chat tokens.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host", r"(gh[opsru]_[A-Za-z0-9]+)", least=40),
    Rule("chat", r"(xox[abprs]-[A-Za-z0-9-]+)", least=20),
)


class Scanner:
    """Leftmost, longest, non-overlapping matches of every rule from one pass over the bytes.

    The pass tells where a rule's match ends; an automaton that reads backwards finds
    its start, and only runs there.
    """

    def __init__(self, rules: tuple[Rule, ...]):
        patterns = [Pattern(r.pattern, r.any_case) for r in rules]
        self.rules = rules
        self.forward = Automaton(patterns, anywhere=True)
        self.backward = [Automaton([p], backward=True) for p in patterns]
        self.exact = [re.compile(r.pattern.encode(), re.IGNORECASE if r.any_case else 0) for r in rules]

    def _begin(self, rule: int, data: bytes, end: int, floor: int) -> int | None:
        """The least start, from ``floor`` on, of a match of ``rule`` that ends at ``end``."""
        back = self.backward[rule]
        state, found = back.start, None
        for i in range(end - 1, floor - 1, -1):
            state = back.table[state][data[i]]
            if state < back.hot:
                found = i
            elif state == back.dead:
                break
        return found

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """``(start, end, rule)`` in code points, by start and then by rule."""
        table, accepts, hot, state = self.forward.table, self.forward.accepts, self.forward.hot, self.forward.start
        used = [0] * len(self.rules)
        found = []

        def ended(rules: frozenset[int], end: int) -> None:
            for rule in rules:
                begin = self._begin(rule, data, end, used[rule])
                if begin is None:
                    continue  # it overlaps the rule's last match
                used[rule] = end
                match = self.exact[rule].fullmatch(data, begin, end)
                size = len(match[match.lastindex or 0]) if match else 0
                if match and size >= self.rules[rule].least:
                    found.append((begin, end, rule))

        for i, byte in enumerate(data):
            after = table[state][byte]
            if state < hot:
                ended(accepts[state] - accepts[after], i)
            state = after
        ended(accepts[state], len(data))
        return self._code_points(data, sorted(found, key=lambda s: (s[0], s[2])))

    @staticmethod
    def _code_points(data: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        out, at, points = [], 0, 0
        for begin, end, rule in spans:
            points += len(data[at:begin].decode())
            at = begin
            out.append((points, points + len(data[begin:end].decode()), rule))
        return out


def find_secrets(
    docs: DataFrame,
    extra_rules: tuple[Rule, ...] = MORE_RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Secrets of every whole text: a count per base kind, and all spans.

    ``n_assign``, ``n_access`` and ``n_hex`` count the base rules' matches; ``base_sha256`` is the digest
    of their list, and ``spans`` lists the matches of all rules as ``kind:start:end`` in
    code points (end exclusive), by start and then in the order of the rules. A null or
    empty text has no spans; repeated rows are scanned each; an empty table gives
    an empty result.
    """
    scanner = Scanner((*BASE_RULES, *extra_rules))

    def prepare():
        kinds, base = [r.kind for r in scanner.rules], len(BASE_RULES)

        def of_text(data: bytes) -> tuple:
            spans = scanner.spans(data)
            listed = [f"{kinds[rule]}:{begin}:{end}" for begin, end, rule in spans]
            plain = ",".join(s for s, (_, _, rule) in zip(listed, spans, strict=True) if rule < base)
            counts = [sum(rule == k for _, _, rule in spans) for k in range(base)]
            return *counts, hashlib.sha256(plain.encode()).hexdigest(), ",".join(listed)

        return of_text

    outputs = {f"n_{r.kind}": "long" for r in BASE_RULES} | {"base_sha256": "string", "spans": "string"}
    return map_texts(docs, outputs, prepare, id_column, text_column)


def find_secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document."""
    return find_secrets(read_table(spark, tables_dir, "documents"))
