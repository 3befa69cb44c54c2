import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from arrcast.llm import queries
from arrcast.llm.benchmark_index import BenchmarkIndex, MatchSettings, hash_words
from arrcast.llm.decontamination import (
    with_benchmark_matches,
    remove_contaminated_documents,
)
from arrcast.llm.hamming_index import HammingIndex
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

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"


def brute_force_matches(
    texts: list[str], items: list[str], settings: MatchSettings
) -> list[list[tuple]]:
    """Find matches by comparing the SimHash of every sliding window of each text with every benchmark item."""

    def compute_simhash(hashes: np.ndarray) -> np.ndarray:
        return 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(
            axis=0
        ) > len(hashes)

    def get_shingles(hashes: np.ndarray, item: np.ndarray) -> list[tuple]:
        return list(
            zip(
                *(
                    hashes[offset:].tolist()
                    for offset in range(min(settings.shingle_words, len(item)))
                )
            )
        )

    texts, items = (
        [hash_words(pa.array([text]))[0] for text in group] for group in (texts, items)
    )
    item_frequency = Counter(
        shingle for item in items for shingle in set(get_shingles(item, item))
    )

    def compute_coverage(item: np.ndarray, window: np.ndarray) -> float:
        remaining = Counter(get_shingles(window, item))
        word_weights = [0.0] * len(item)
        for start, shingle in enumerate(get_shingles(item, item)):
            remaining[shingle] -= 1
            for word_idx in range(start, start + len(shingle)):
                word_weights[word_idx] = max(
                    word_weights[word_idx],
                    (remaining[shingle] >= 0) / item_frequency[shingle],
                )
        return sum(word_weights)

    def find_best_window(text: np.ndarray, item: np.ndarray) -> tuple[float, int]:
        windows = (
            text[start : start + len(item)]
            for start in range(max(len(text) - len(item), 0) + 1)
        )
        max_coverage = compute_coverage(item, item)
        item_simhash = compute_simhash(item)
        candidates = [
            (round(compute_coverage(item, window) / max_coverage, 6), -start)
            for start, window in enumerate(windows)
            if (compute_simhash(window) != item_simhash).sum() <= settings.radius
        ]
        similarity, start = max(candidates, default=(0, 0))
        return similarity, -start

    matches_per_text = (
        [(item_id, *find_best_window(text, item)) for item_id, item in enumerate(items)]
        for text in texts
    )
    return [
        [match for match in matches if match[1] >= settings.min_similarity]
        for matches in matches_per_text
    ]


def search(
    texts: list[str], items: list[str], settings: MatchSettings = MatchSettings()
) -> list[list[tuple]]:
    results = (
        BenchmarkIndex(pa.array(range(len(items))), pa.array(items), settings)
        .matches(pa.array(texts))
        .to_pylist()
    )
    return [
        [
            (hit["item_id"], round(hit["similarity"], 6), hit["first_word"])
            for hit in hits
        ]
        for hits in results
    ]


@pytest.mark.parametrize("radius", [0, 1, 6, 15, 30])
def test_hamming_index_finds_all_neighbours_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed_hashes = rng.integers(0, 2**64, 300, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, radius + i % 2, False))
        for i in range(3000)
    ]
    query_hashes = np.tile(indexed_hashes, 10) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(
        np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius
    )
    assert np.array_equal(
        HammingIndex(indexed_hashes, radius).search(query_hashes), expected
    )


@pytest.mark.parametrize(
    "settings",
    [
        MatchSettings(),
        MatchSettings(skip_unrelated=True),
        MatchSettings(2, 0.6, 8),
        MatchSettings(1, 0.9, 64),
    ],
)
def test_search_matches_brute_force(settings):
    rng = random.Random(5)
    items = [generate_text(i, 3 + 4 * i) for i in range(10)] + [
        generate_text(9, 30),
        "la " * 12,
    ]

    def perturb(item: str) -> str:
        words = item.split()[rng.choice([0, 0, 1, 4]) :]
        pos = rng.randint(0, len(words))
        words[pos : pos + rng.randint(0, 1)] = ["other"] * rng.randint(0, 1)
        return " ".join(words)

    def generate_filler() -> str:
        return generate_text(rng.randrange(100, 10**6), rng.choice([0, 0, 9]))

    texts = [
        " ".join(
            [
                generate_filler(),
                *map(perturb, rng.sample(items, i % 3)),
                generate_filler(),
            ]
        )
        for i in range(120)
    ]
    texts += [items[9][:120], items[9][120:]]
    expected = brute_force_matches(texts, items, settings)
    assert search(texts, items, settings) == expected
    assert sum(match[1] < 1 for matches in expected for match in matches) > 10


def test_matches_short_items_and_scripts_without_spaces():
    # These exam questions are synthetic test data.
    items = ["Who wrote Paradise Lost?", "下列哪一项是太阳系中最大的行星？"]
    texts = [
        items[0],
        "Quiz: who wrote paradise lost, and when",
        f"第三题{items[1]}请作答",
        "Who wrote Paradise Regained?",
    ]
    assert search(texts, items) == [[(0, 1.0, 0)], [(0, 1.0, 1)], [(1, 1.0, 3)], []]
    assert search(texts, items, MatchSettings(min_words=5)) == [
        [],
        [],
        [(1, 1.0, 3)],
        [],
    ]


def test_recall_is_at_least_90_percent_with_one_word_changed(sample_rows):
    items = [text for (text,) in sample_rows("benchmark", "text")]
    edit_positions = [
        (words, pos) for words in map(str.split, items) for pos in range(len(words))
    ]
    edited_texts = [
        " ".join([*words[:pos], "other", *words[pos + 1 :]])
        for words, pos in edit_positions
    ]
    assert np.mean([bool(hits) for hits in search(edited_texts, items)]) >= 0.9


def test_shared_template_is_not_flagged_as_contamination():
    template = generate_text(0, 80)
    items = [f"{template} {generate_text(i, 10)}" for i in range(1, 30)]
    matches = search(
        [f"{template} {generate_text(99, 10)}", f"first words {items[4]}"], items
    )
    assert matches == [[], [(4, 1.0, 2)]]


def test_splitting_benchmark_index_does_not_change_matches(spark):
    template = generate_text(0, 80)
    items = [
        (item_id, f"{template} {generate_text(item_id, 6)}") for item_id in range(1, 7)
    ]
    rows = [
        (1, f"{template} {generate_text(99, 6)}", "a"),
        *[(2, " ".join(text for _, text in items), "a")] * 2,
    ]
    docs_df = create_documents_df(spark, [*rows, (3, items[2][1][:-3], "a")])
    benchmark_df = create_small_df(spark, items, BENCHMARK_ITEM_SCHEMA)
    single_index_df, split_index_df = (
        with_benchmark_matches(docs_df, benchmark_df, index_text_bytes=size)
        for size in (10**6, 1000)
    )
    assert collect_sorted_tuples(single_index_df, "doc_id", "matches.item_id") == [
        (1, []),
        *[(2, [1, 2, 3, 4, 5, 6])] * 2,
        (3, [3]),
    ]
    assert collect_sorted_tuples(split_index_df) == collect_sorted_tuples(
        single_index_df
    )


@pytest.mark.parametrize("index_text_bytes", [10**6, 300])
def test_detects_and_removes_contamination_among_edge_case_rows(
    spark, index_text_bytes
):
    first_item = generate_text(1, 50)
    second_item = generate_text(2, 20) + " große Straße"
    edited_words = first_item.split()
    edited_words[25] = "changed"
    contaminated_rows = [
        (1, f"{generate_text(11, 200_000)} {first_item}", "a"),
        (2, f"„{second_item.upper()}“".replace(" ", "!!\u00a0"), "a"),
        (3, " ".join([generate_text(12, 9), *edited_words, second_item]), "a"),
        *[(None, first_item, None)] * 2,
    ]
    clean_rows = [*make_edge_case_documents(100), (4, " ".join(edited_words[:25]), "a")]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, contaminated_rows + clean_rows), "matches"
    )
    benchmark_df = create_small_df(
        spark,
        [
            (1, first_item),
            (7, first_item),
            (None, second_item),
            (3, None),
            (4, ""),
            (5, "?!"),
        ],
        BENCHMARK_ITEM_SCHEMA,
    )

    matched_df = with_benchmark_matches(
        docs_df, benchmark_df, index_text_bytes=index_text_bytes
    ).filter("size(matches) > 0")
    expected = [(1, [1]), (2, [None]), (3, [None, 1]), (None, [1]), (None, [1])]
    assert (
        collect_sorted_tuples(
            matched_df.selectExpr("doc_id", "sort_array(matches.item_id)")
        )
        == expected
    )
    clean_df = remove_contaminated_documents(
        docs_df, benchmark_df, index_text_bytes=index_text_bytes
    )
    assert collect_sorted_tuples(
        clean_df, "doc_id", "text", "source", "matches"
    ) == sort_rows((*row, "matches") for row in clean_rows)


@pytest.mark.parametrize("items", [[], [(1, " ... ")]])
def test_benchmark_without_valid_items_removes_nothing(spark, items):
    docs_df = create_documents_df(spark, make_edge_case_documents(100))
    assert collect_sorted_tuples(
        remove_contaminated_documents(
            docs_df, create_small_df(spark, items, BENCHMARK_ITEM_SCHEMA)
        )
    ) == collect_sorted_tuples(docs_df)


def test_empty_input_returns_no_rows(spark):
    assert with_benchmark_matches(
        create_documents_df(spark, []),
        create_small_df(spark, [(1, generate_text(1, 20))], BENCHMARK_ITEM_SCHEMA),
    ).isEmpty()


def test_report_on_sample_corpus(spark, larger_source_dir, sample_rows):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [normalize_text(text) for (text,) in sample_rows("benchmark", "text")]
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    }
    expected = sort_rows(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    report_df = queries.benchmark_leaks(spark, larger_source_dir)
    assert collect_sorted_tuples(
        report_df, "doc_id", "contaminated"
    ) == expected and any(is_contaminated for _, is_contaminated in expected)
    assert (
        "Exchange" not in get_final_plan(report_df)
        and get_final_plan(report_df).count("matches(") == 1
    )
