import random
import re
from collections import Counter
from itertools import product

import pytest

from arrcast.errors import InvalidInputError
from arrcast.llm import spelling
from arrcast.llm.spelling import (
    VariantSettings,
    find_spelling_variants,
    extract_word_occurrences,
)
from arrcast.sources.warehouse import create_small_df
from tests.llm.support import (
    create_documents_df,
    get_final_plan,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    collect_sorted_tuples,
    add_conflicting_columns,
)

PERMISSIVE_SETTINGS = VariantSettings(min_length=1, min_count=1, dominance=2)


def reference_tokenize(text: str | None) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def brute_force_variants(
    occurrences: list[str], settings: VariantSettings = VariantSettings()
) -> list[tuple]:
    """Compute the expected variants by enumerating every single-character edit of every word."""
    counts = Counter(word for word in occurrences if len(word) >= settings.min_length)
    vocab_counts = {
        word: count for word, count in counts.items() if count >= settings.min_count
    }
    alphabet = ["", *set("".join(vocab_counts))]
    neighbors = {}
    preferred_form = {}
    for word in vocab_counts:
        edit_ops = product(range(len(word) + 1), alphabet, (0, 1))
        edits = {
            word[:pos] + letter + word[pos + num_deleted :]
            for pos, letter, num_deleted in edit_ops
        }
        neighbors[word] = [
            other for other in edits if other in vocab_counts and other != word
        ]
        best = min(
            neighbors[word],
            key=lambda other: (-vocab_counts[other], other),
            default=None,
        )
        preferred_form[word] = (
            best
            if best is not None
            and vocab_counts[best] >= settings.dominance * vocab_counts[word]
            else None
        )

    def find_root(word: str) -> str:
        return find_root(preferred_form[word]) if preferred_form[word] else word

    return sort_rows(
        (
            word,
            preferred_form[word],
            find_root(word),
            vocab_counts[word],
            len(neighbors[word]),
            vocab_counts.get(preferred_form[word]),
        )
        for word in vocab_counts
    )


def create_words_df(spark, words: list[str | None]):
    return create_small_df(
        spark, [(word,) for word in words], "word string"
    ).repartition(3)


def test_resolves_forms_and_roots_and_breaks_ties(spark):
    counts = {
        "letter": 125,
        "lettre": 5,
        "leter": 99,
        "latter": 25,
        "matter": 25,
        "batter": 5,
        "letters": 26,
    }
    variants_df = find_spelling_variants(
        create_words_df(spark, [None, *Counter(counts).elements(), *["lettor"] * 4])
    )
    assert collect_sorted_tuples(variants_df) == [
        ("batter", "latter", "letter", 5, 2, 25),
        ("latter", "letter", "letter", 25, 3, 125),
        ("letter", None, "letter", 125, 2, None),
        ("letters", None, "letters", 26, 1, None),
        ("lettre", None, "lettre", 5, 0, None),
        ("matter", None, "matter", 25, 2, None),
    ]


@pytest.mark.parametrize("block_words", [4, spelling.WORDS_PER_BLOCK])
def test_dense_vocabulary_matches_brute_force(spark, many_tasks, block_words):
    rng = random.Random(3)
    words = [
        "".join(rng.choices("aaabé😀\x00", k=rng.randint(1, 9))) for _ in range(6000)
    ]
    variants_df = find_spelling_variants(
        create_words_df(spark, words), PERMISSIVE_SETTINGS, block_words
    )
    assert collect_sorted_tuples(variants_df) == brute_force_variants(
        words, PERMISSIVE_SETTINGS
    )


def test_long_variant_chain_resolves_to_its_root(spark):
    words = ["a" * length for length in range(1, 11) for _ in range(2**length)]
    assert set(
        collect_sorted_tuples(
            find_spelling_variants(create_words_df(spark, words), PERMISSIVE_SETTINGS),
            "root",
        )
    ) == {("a" * 10,)}


def test_block_size_is_bounded_for_words_with_common_prefix_and_suffix(spark):
    words = [
        (f"internation{''.join(middle)}alization", 5)
        for middle in product("abcdefghijkl", repeat=3)
    ]
    blocks_df = spelling._assign_blocks(
        create_small_df(spark, words, "word string, n long"), block_words=200
    )
    assert (
        max(
            count
            for (count,) in collect_sorted_tuples(
                blocks_df.groupBy("block").count(), "count"
            )
        )
        <= 200
    )
    assert (
        "Cartesian" not in (plan := get_final_plan(blocks_df))
        and "NestedLoop" not in plan
    )


def test_edge_case_documents_match_brute_force(spark):
    rows = [
        *make_edge_case_documents(),
        (1, "ÉCOLES Écoles×2 " * 5 + "écoles " * 25 + generate_text(1, 50), None),
    ]
    occurrences_df = extract_word_occurrences(
        add_conflicting_columns(create_documents_df(spark, rows), "word", "run", "n")
    )
    variants_df = find_spelling_variants(
        add_conflicting_columns(occurrences_df, "n", "form", "root", "block")
    )
    assert collect_sorted_tuples(variants_df) == brute_force_variants(
        [word for _, text, _ in rows for word in reference_tokenize(text)]
    )


def test_very_long_words_are_compared_without_truncation(spark):
    long_word = "ab" * 50_000
    words = [long_word] * 25 + [
        long_word[:70_001] + long_word[70_002:],
        "x" + long_word[1:-1] + "x",
    ] * 5
    variants_df = find_spelling_variants(create_words_df(spark, words)).selectExpr(
        "length(word)", "length(form)", "n", "n_near"
    )
    assert collect_sorted_tuples(variants_df) == sort_rows(
        [(100_000, None, 25, 1), (99_999, 100_000, 5, 1), (100_000, None, 5, 0)]
    )


def test_empty_input_returns_empty_result(spark):
    variants_df = find_spelling_variants(
        extract_word_occurrences(create_documents_df(spark, []))
    )
    assert (
        variants_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and variants_df.isEmpty()
    )


def test_rejects_dominance_that_allows_cycles():
    with pytest.raises(InvalidInputError):
        VariantSettings(dominance=1)
