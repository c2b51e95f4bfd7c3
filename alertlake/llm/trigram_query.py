"""Trigram queries of regular expressions: what a matching text must contain.

A query is a list of alternatives, each a set of trigrams that all occur in a
text which matches. The empty set stands for no demand at all.
"""

from __future__ import annotations

import re
from itertools import product

parser = re._parser

# Alternatives kept apart before their trigrams are taken and the text starts afresh.
MOST_STRINGS = 64


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i:i + 3] for i in range(len(text) - 2))


def _merged(alternatives: set[frozenset[str]]) -> set[frozenset[str]]:
    """Without alternatives that demand more than another one."""
    return {a for a in alternatives if not any(b < a for b in alternatives)}


def _strings(parts, lower: bool) -> tuple[set[str] | None, set[frozenset[str]]]:
    """All strings the parts can match, or None if too many, and their query."""
    exact, demands, closed = {""}, {frozenset()}, True

    def flush():
        nonlocal exact, demands
        demands = _merged({d | trigrams(s) for d, s in product(demands, exact)})
        exact = {""}

    for op, value in parts:
        name = str(op)
        found, query = None, {frozenset()}
        if name == "LITERAL":
            found = {chr(value).lower() if lower else chr(value)}
        elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
            found = {chr(c).lower() if lower else chr(c) for _, c in value}
        elif name == "SUBPATTERN":
            found, query = _strings(value[-1], lower)
        elif name == "BRANCH":
            branches = [_strings(branch, lower) for branch in value[1]]
            if all(strings is not None for strings, _ in branches):
                found = set().union(*(strings for strings, _ in branches))
            query = _merged(set().union(*(demand for _, demand in branches)))
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            least, most, inner = value
            strings, demand = _strings(inner, lower)
            if strings is not None and most == 1:
                found = strings | {""} if least == 0 else strings
            elif least:
                query = demand
        if found is not None:
            if len(exact) * len(found) > MOST_STRINGS:
                closed = False
                flush()
            exact = {a + b for a, b in product(exact, found)}
        else:
            closed = False
            flush()
            demands = _merged({a | b for a, b in product(demands, query)})
    if closed:
        return exact, _merged({trigrams(s) for s in exact})
    flush()
    return None, demands


def trigram_query(pattern: str, lower: bool = True) -> list[frozenset[str]]:
    """The query of ``pattern``; with ``lower``, for texts in lower case.

    An empty list means that some matches hold no certain trigram, so every
    text has to be searched.
    """
    query = _strings(parser.parse(pattern), lower)[1]
    return [] if frozenset() in query else sorted(query, key=sorted)
