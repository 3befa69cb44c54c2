"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from arrcast.llm.trigram_query import build_trigram_query
from tests.llm.support import sort_rows, collect_sorted_tuples

TEXTS = st.lists(st.sampled_from([*"abcé ", "bc", "Abc", "cab"]), max_size=8).map(
    "".join
)
PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "bc", "Abc", "cab", "[ab]", "[^a]", ".", "é", "^", r"\b", "(?=a)"]
    ),
    lambda subpatterns: st.lists(subpatterns, min_size=2, max_size=4).map("".join)
    | st.lists(subpatterns, min_size=2, max_size=3).map(
        lambda branches: f"({'|'.join(branches)})"
    )
    | st.builds(
        "(?:{}){}".format, subpatterns, st.sampled_from(["?", "*", "+", "{2}", "{2,5}"])
    ),
    max_leaves=8,
)


def find_expected_spans(text: str | None, rules) -> list[tuple]:
    spans = [
        (
            match.start(0 if rule.whole_match else rule.group),
            rule_idx,
            rule.kind,
            match.end(rule.group),
        )
        for rule_idx, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def collect_secret_spans(result_df) -> list[tuple]:
    return sort_rows(
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in result_df.select("doc_id", "secrets").collect()
    )


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(subquery, text) for subquery in query.parts
    )


@settings(max_examples=400, deadline=None)
@given(PATTERNS, st.lists(TEXTS, min_size=20))
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    assert all(
        matches_query(query, match[0])
        for text in texts
        for match in re.finditer(pattern, text)
    )
