"""Helpers and small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrcast.sources.warehouse import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SYLLABLES = "an de ka lo mi né or pa qu ri so tü ve ño th ing".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 1, 0.3])[0]
        for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents(long_words: int = 150_000) -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and duplicate ids."""
    return [
        (1001, None, "a"),
        (1002, "", "a"),
        (1003, " \t\n\x0b\x0c\r", None),
        (1004, "One", "b"),
        (1005, "ÀB\u00a0cd 😀 \x00 \x1c 中文", "é"),
        (1006, generate_text(1006, long_words), "b"),
        (1007, generate_text(1007, 30), "a"),
        (1007, generate_text(1007, 30), "a"),
        (1008, generate_text(1008, 30), "a"),
        (1008, generate_text(1009, 30), "b"),
        (None, generate_text(1010, 30), None),
        (None, None, None),
        (-5, generate_text(1011, 30), "b"),
        (2**62, "x" * 20_000, "b"),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return create_small_df(spark, list(rows), DOCUMENT_SCHEMA).repartition(partitions)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns. Each holds its own name as a literal."""
    return df.withColumns({name: F.lit(name) for name in ("row", "a.b", *names)})


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*(columns or ["*"])).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node index in each node's connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]


def get_component_min_ids(ids: list[int | None], roots: list[int]) -> list[int | None]:
    """Return the smallest non-null id in each node's connected component."""
    min_id_by_root = {}
    for node_id, root in sorted(
        (node_id, root) for node_id, root in zip(ids, roots) if node_id is not None
    ):
        min_id_by_root.setdefault(root, node_id)
    return [min_id_by_root.get(root) for root in roots]


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
