"""Convert a regular expression into a trigram query that any matching text must satisfy."""

import re
import warnings
from collections.abc import Iterable
from re import _constants as nodes
from re import _parser
from typing import NamedTuple

# Subpatterns that match more strings, or character classes with more characters, are treated as unknown.
MAX_STRINGS = 32
MAX_CHAR_CLASS_SIZE = 8


class Clause(NamedTuple):
    """An AND (if `needs_all`) or OR of trigrams and nested clauses."""

    needs_all: bool
    parts: frozenset


Query = Clause | str
MATCH_ALL = Clause(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query over lowercase ASCII trigrams that every text matching `pattern` satisfies.

    Returns `MATCH_ALL` if no trigram is required or if the pattern uses Java-specific syntax.
    """
    if re.search(r"\\v|\[[^\]]*\[|\(\?[a-z]*x", pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _as_query(*_analyze_sequence(_parser.parse(pattern, re.ASCII)))
    except (re.error, ValueError, Warning):
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _build_clause(needs_all: bool, queries: Iterable[Query]) -> Query:
    parts = set()
    for query in queries:
        parts |= (
            query.parts
            if isinstance(query, Clause) and query.needs_all == needs_all
            else {query}
        )
    if MATCH_ALL in parts:
        return MATCH_ALL
    return parts.pop() if len(parts) == 1 else Clause(needs_all, frozenset(parts))


def _as_query(exact_strings: set[str] | None, query: Query = MATCH_ALL) -> Query:
    """Extend `query` to also require all trigrams of at least one of `exact_strings`, if they are known."""
    if exact_strings is None:
        return query
    alternatives = (
        _build_clause(True, (text[i : i + 3] for i in range(len(text) - 2)))
        for text in exact_strings
    )
    return _build_clause(True, [query, _build_clause(False, alternatives)])


def _analyze_sequence(items: Iterable[tuple]) -> tuple[set[str] | None, Query]:
    """Return the exact strings a concatenation can match (None if unknown or too many) and a query it also requires."""
    exact_strings, required, is_exact = {""}, [], True
    for item_strings, query in (_analyze_item(*item) for item in items):
        required.append(query)
        if (
            item_strings is not None
            and len(exact_strings) * len(item_strings) <= MAX_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in item_strings
            }
        else:
            required.append(_as_query(exact_strings))
            exact_strings, is_exact = item_strings or {""}, False
    query = _build_clause(True, required)
    return (
        (exact_strings, query) if is_exact else (None, _as_query(exact_strings, query))
    )


def _analyze_item(opcode, value) -> tuple[set[str] | None, Query]:
    if opcode is nodes.LITERAL:
        return _expand_char_class([(opcode, value)]), MATCH_ALL
    if opcode is nodes.IN:
        return _expand_char_class(value), MATCH_ALL
    if opcode in (nodes.AT, nodes.ASSERT, nodes.ASSERT_NOT):
        return {""}, MATCH_ALL
    if opcode is nodes.SUBPATTERN and not value[1] & re.UNICODE:
        return _analyze_sequence(value[-1])
    if opcode is nodes.BRANCH:
        return _analyze_alternation([_analyze_sequence(branch) for branch in value[1]])
    if opcode in (nodes.MAX_REPEAT, nodes.MIN_REPEAT, nodes.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        if (min_repeats, max_repeats) == (0, 1):
            return _analyze_alternation(
                [_analyze_sequence([]), _analyze_sequence(body)]
            )
        # Unrolling three repetitions is enough to cover every required trigram.
        unrolled = _analyze_sequence(list(body) * min(min_repeats, 3))
        return (
            unrolled
            if min_repeats == max_repeats <= 3
            else (None, _as_query(*unrolled))
        )
    return None, MATCH_ALL


def _analyze_alternation(
    branches: list[tuple[set[str] | None, Query]],
) -> tuple[set[str] | None, Query]:
    exact_sets = [strings for strings, _ in branches if strings is not None]
    if (
        len(exact_sets) == len(branches)
        and len(strings := set().union(*exact_sets)) <= MAX_STRINGS
    ):
        return strings, MATCH_ALL
    return None, _build_clause(False, (_as_query(*branch) for branch in branches))


def _expand_char_class(members: Iterable[tuple]) -> set[str] | None:
    code_points = []
    for opcode, value in members:
        if opcode not in (nodes.LITERAL, nodes.RANGE):
            return None
        first, last = value if opcode is nodes.RANGE else (value, value)
        if last >= 128:
            return None
        code_points += range(first, last + 1)
    characters = {chr(code_point).lower() for code_point in code_points}
    return characters if len(characters) <= MAX_CHAR_CLASS_SIZE else None
