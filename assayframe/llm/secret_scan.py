"""Finding secrets in documents with a trigram index.

Each rule is a regular expression.  From it follows which trigrams every match
must hold: a Boolean query.  Every task indexes its documents block by block:
for each trigram that a rule asks for, the documents with it.  Only documents
that meet a rule's query are searched with its expression.  Rules without such
trigrams, for instance for long runs of hexadecimal digits, search every text.

Trigrams are those of the UTF-8 bytes with A-Z in lower case.  Nothing is
shuffled, and a task holds one block of texts at a time.

Defined cases: NULL is an empty text, and an empty text has no secrets; matches
of one rule never overlap, those of different rules may; repeated rows are
searched each; other columns are kept, one named like the result is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import product
from re import _constants as kind_of  # the standard library's own reading of expressions
from re import _parser as reader
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Matches of ``pattern`` count if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    flags: int = re.ASCII
    group: int = 0
    least: int = 0


#: Passwords and keys given to a name, cloud access keys, and long hexadecimal numbers.
COMMON = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         re.ASCII | re.IGNORECASE, group=2, least=12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Tokens that carry their issuer's mark, private keys, and passwords within addresses.
MARKED = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("github", r"github_pat_[A-Za-z0-9_]{22,255}"),
    Rule("gitlab", r"glpat-[A-Za-z0-9_-]{20}"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,255}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{24,255}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("address", r"://[^\s:/@]{1,255}:[^\s:/@]{3,255}@[A-Za-z0-9]"),
)
SPANS = "array<struct<kind:string,start:int,end:int>>"
#: Strings that stand for a piece of an expression at most; with more of them the piece counts as unknown.
MOST_STRINGS = 64
#: Bytes of text whose trigrams are looked up at once.
CHUNK = 1 << 22
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

#: All of the clauses must hold; a clause holds if all trigrams of one of its sets occur.
Query = list[list[frozenset[bytes]]]


def _strings(op, value) -> set[str] | None:
    """All strings that a piece of an expression stands for, in lower case, or None if they are many."""
    if op is kind_of.LITERAL:
        return {chr(value)}
    if op is kind_of.IN and all(o in (kind_of.LITERAL, kind_of.RANGE) for o, _ in value):
        spans = [(v, v) if o is kind_of.LITERAL else v for o, v in value]
        if sum(last - first + 1 for first, last in spans) <= MOST_STRINGS:
            return {chr(c) for first, last in spans for c in range(first, last + 1)}
    if op in (kind_of.AT, kind_of.ASSERT, kind_of.ASSERT_NOT):
        return {""}
    if op is kind_of.SUBPATTERN:
        return _joined(value[3])
    if op is kind_of.BRANCH:
        parts = [_joined(part) for part in value[1]]
        return None if None in parts else set().union(*parts)
    if op in (kind_of.MAX_REPEAT, kind_of.MIN_REPEAT) and value[1] <= 4:
        times = [_joined([*value[2]] * n) for n in range(value[0], value[1] + 1)]
        return None if None in times else set().union(*times)
    return None


def _joined(pieces: Iterable) -> set[str] | None:
    found = {""}
    for op, value in pieces:
        strings = _strings(op, value)
        if strings is None or len(found) * len(strings) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, strings)}
    return found


def _clause(strings: set[str]) -> Query:
    """One of ``strings`` occurs."""
    as_bytes = [s.encode().lower() for s in strings]
    sets = {frozenset(b[i:i + 3] for i in range(len(b) - 2)) for b in as_bytes}
    return [] if frozenset() in sets else [[s for s in sets if not any(other < s for other in sets)]]


def _query(pieces: Iterable) -> Query:
    clauses, run = [], {""}
    for op, value in pieces:
        strings = _strings(op, value)
        if strings is not None and len(run) * len(strings) <= MOST_STRINGS:
            run = {a + b for a, b in product(run, strings)}
            continue
        clauses += _clause(run)
        run = strings or {""}
        if strings is None and op is kind_of.SUBPATTERN:
            clauses += _query(value[3])
        elif strings is None and op in (kind_of.MAX_REPEAT, kind_of.MIN_REPEAT) and value[0]:
            clauses += _query(value[2])
        elif strings is None and op is kind_of.BRANCH:  # of each branch, what it needs in any case
            needs = [frozenset().union(*(c[0] for c in _query(part) if len(c) == 1)) for part in value[1]]
            clauses += [needs] if all(needs) else []
    return clauses + _clause(run)


def trigram_query(rule: Rule) -> Query:
    """What every match of a rule holds; no clauses if nothing is certain."""
    pieces = reader.parse(rule.pattern, rule.flags)
    other_cases = pieces.state.flags & re.IGNORECASE and not pieces.state.flags & re.ASCII  # such as the Kelvin sign
    return [] if other_cases else _query(pieces)


class TrigramIndex:
    """Which texts of a block hold each of the ``trigrams``."""

    def __init__(self, trigrams: Iterable[bytes]) -> None:
        self.rows = {t: n for n, t in enumerate(sorted(trigrams), 1)}
        self.table = np.zeros(1 << 24, np.uint16)
        for trigram, row in self.rows.items():
            self.table[int.from_bytes(trigram, "big")] = row

    def postings(self, texts: pa.BinaryArray) -> np.ndarray:
        """A row per trigram and a column per text."""
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        held = np.zeros((len(self.rows) + 1, len(texts)), bool)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        for start in range(ends[0], ends[-1] - 2, CHUNK):
            part = _LOWER[data[start:min(start + CHUNK + 2, ends[-1])]].astype(np.uint32)
            rows = self.table[part[:-2] << 16 | part[1:-1] << 8 | part[2:]]
            places = np.flatnonzero(rows)
            at = np.searchsorted(ends, places + start, side="right") - 1
            inside = places + start + 2 < ends[at + 1]
            held[rows[places[inside]], at[inside]] = True
        return held

    def candidates(self, query: Query, held: np.ndarray) -> np.ndarray:
        """Texts that meet a query."""
        found = np.ones(held.shape[1], bool)
        for clause in query:
            found &= np.any([held[[self.rows[t] for t in trigrams]].all(axis=0) for trigrams in clause], axis=0)
        return np.flatnonzero(found)


def find_spans(texts: pa.StringArray, rules: Sequence[Rule], queries: Sequence[Query], index: TrigramIndex) -> list[list[tuple]]:
    """``(start, rule, end)`` of the secrets in each text, in order."""
    held = index.postings(texts.cast(pa.binary()))
    plain = texts.to_pylist()
    found: list[list[tuple]] = [[] for _ in plain]
    for number, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        search = re.compile(rule.pattern, rule.flags).finditer
        for at in index.candidates(query, held):
            found[at] += [(m.start(), number, m.end()) for m in search(plain[at] or "")
                          if m.end(rule.group) - m.start(rule.group) >= rule.least]
    return [sorted(spans) for spans in found]


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = (*COMMON, *MARKED)) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (exclusive, in code points) of each secret in ``text``.

    Secrets are in order of their start, then of ``rules``.
    """
    queries = [trigram_query(rule) for rule in rules]
    trigrams = {t for query in queries for clause in query for needed in clause for t in needed}
    kinds = [rule.kind for rule in rules]
    made: list[TrigramIndex] = []  # in each Python worker, on first use

    @F.arrow_udf(SPANS)
    def secrets(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(TrigramIndex(trigrams))
        return pa.array([[{"kind": kinds[rule], "start": start, "end": end} for start, rule, end in spans]
                         for spans in find_spans(texts, rules, queries, made[0])],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return docs.withColumn("secrets", secrets("text"))
