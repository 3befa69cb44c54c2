"""Exact near-duplicate detection for embeddings using dual cover tree traversal.

Identical vectors are deduplicated first. Spark then builds the top level of each label's tree: each
vector is assigned to the cell of its nearest sampled centre (its home cell). It is replicated to another
cell only if neither that cell's covering radius nor the hyperplane between the two centres rules out a
neighbour there. Vectors in a dense core around a centre are connected without pairwise comparison. The
rest of each cell is split into tiles, and a task builds the lower levels for a pair of tiles and traverses
them together. Sampling affects only how the work is distributed, never the result.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrcast.functions import array_of, formulas, literal, named
from arrcast.llm.batches import lengths_to_offsets, concat_ranges, slice_by_size
from arrcast.llm.columns import join_lookup_table
from arrcast.llm.components import connected_components, merge_roots
from arrcast.llm.cover_tree import (
    PAIRS_PER_BATCH,
    DISTANCE_TOLERANCE,
    CoverTree,
    cosine_to_distance,
    find_similar_node_pairs,
    normalize_rows,
)
from arrcast.operators.ranking import top_n_per_key
from arrcast.sources.scratch import materialize

MIN_COSINE = 0.98

# Average vectors per cell, and the cap on their total element count. Tiles hold twice as many and bound task memory.
# A vector is replicated to every cell with a nearby boundary, so cells are as large as that memory allows.
VECTORS_PER_CELL = 16_384
VALUES_PER_CELL = 2**22
CELLS_PER_TILE = 2
MAX_CENTRES = 1000

# Number of vectors compared against all centres at once.
VECTORS_PER_CHUNK = 8192

VECTOR_COLUMNS = ("node", "first_id", "copies", "embedding")

# Concentric shells of a cell: CORE is within half the distance threshold of the centre, RING is within the threshold
# of the core, and RIM is the rest. A membership's `kind` is 2 * shell, plus 1 for a replica from another cell.
CORE, RING, RIM = range(3)
NUM_MEMBER_KINDS = 6


def find_embedding_groups(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    cell_vectors: int = VECTORS_PER_CELL,
) -> DataFrame:
    """Group near duplicates, returning vec_id, n_links, component_id and kept for each (vec_id, embedding, label) row.

    Two rows share an edge if they have the same label and dimension and their double-precision cosine
    similarity is at least `min_cosine`. `n_links` is the row's degree, `component_id` is the smallest
    vec_id in its connected component, and `kept` is true if that is the row's own vec_id. Edges are
    counted without being enumerated.

    A row has no edges if its label is null, or if its vector is null, empty, all zeros or contains a
    null or non-finite value. Duplicate rows are connected to each other. A row with a null vec_id is
    connected like any other, but never supplies the component ID and is not kept. Other columns are
    ignored, and empty input produces empty output.
    """
    keyed_vectors = _with_space_and_digest(vectors)
    distinct_vectors = _deduplicate_vectors(keyed_vectors)
    memberships = _build_cell_memberships(
        distinct_vectors, min_cosine, cell_vectors, with_cores=True
    )
    tile_edges = _map_tile_pairs(
        memberships, min_cosine, _count_edges, "a long, b long, links long"
    )
    edges = materialize(tile_edges.unionByName(_count_core_edges(memberships)))
    degrees = edges.groupBy(F.col("a").alias("node")).agg(*named(links="sum(links)"))
    node_components = materialize(
        distinct_vectors.join(degrees, "node", "left")
        .join(connected_components(edges), "node", "left")
        .select(
            "digest",
            "first_id",
            *named(
                n_links="coalesce(links, 0) + copies - 1", root="coalesce(root, node)"
            ),
        )
    )
    groups = join_lookup_table(
        node_components,
        node_components.groupBy("root").agg(*named(component_id="min(first_id)")),
        "root",
    )
    return (
        join_lookup_table(
            keyed_vectors.select("vec_id", "digest"),
            groups.select("digest", "n_links", "component_id"),
            "digest",
        )
        .select(
            "vec_id",
            *named(
                n_links="coalesce(n_links, 0)",
                component_id="coalesce(component_id, vec_id)",
            ),
        )
        .withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))
    )


def find_embedding_pairs(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    cell_vectors: int = VECTORS_PER_CELL,
) -> DataFrame:
    """Return the edges of `find_embedding_groups` between distinct vectors as (vec_id, other_id, cosine).

    Identical vectors are represented by their smallest vec_id, and each pair appears once.
    """
    memberships = _build_cell_memberships(
        _deduplicate_vectors(_with_space_and_digest(vectors)),
        min_cosine,
        cell_vectors,
        with_cores=False,
    )
    return _map_tile_pairs(
        memberships,
        min_cosine,
        _list_similar_pairs,
        "vec_id long, other_id long, cosine double",
    )


def _with_space_and_digest(vectors: DataFrame) -> DataFrame:
    """Add the blocking key `space` (label and dimension) and a 128-bit `digest`, which is null for invalid rows."""
    is_valid_expr = (
        "label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    digest_expr = "named_struct('high', xxhash64(1, label, embedding), 'low', xxhash64(2, label, embedding))"
    return vectors.select(
        "embedding",
        *named(
            vec_id="bigint(vec_id)",
            space="named_struct('label', label, 'length', size(embedding))",
            digest=f"if({is_valid_expr}, {digest_expr}, NULL)",
        ),
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    distinct_vectors = (
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            *named(
                space="first(space)",
                embedding="first(embedding)",
                first_id="min(vec_id)",
                copies="count(*)",
            )
        )
    )
    return materialize(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id())
    )


def _build_cell_memberships(
    distinct_vectors: DataFrame, min_cosine: float, cell_vectors: int, with_cores: bool
) -> DataFrame:
    """Return one row per vector and home or replica cell, with its `kind` and the cell's tile count per kind (`tiles`)."""
    max_distance = float(cosine_to_distance(min_cosine)) + DISTANCE_TOLERANCE
    tile_size_expr = f"({CELLS_PER_TILE} * max(cell_size))"
    core_radius = max_distance / 2 - 2 * DISTANCE_TOLERANCE
    shell_expr = f"if(distance <= {literal(core_radius)}, {CORE}, if(distance <= {literal(1.5 * max_distance)}, {RING}, {RIM}))"
    assignments = materialize(
        _assign_cells(distinct_vectors, max_distance, cell_vectors)
    ).select(*VECTOR_COLUMNS, "cell_size", F.inline("stays"))
    memberships = assignments.withColumns(
        formulas(kind=f"2 * {shell_expr} + int(NOT home)")
    )

    def build_tile_counts_expr(kind_expr: str) -> str:
        return f"array({', '.join(f'ceil(count_if({kind_expr} = {kind}) / {tile_size_expr})' for kind in range(NUM_MEMBER_KINDS))})"

    # Splitting into shells only helps when the core is dense. Otherwise treat every vector as RING, which is fully compared.
    undivided_kind_expr = f"{2 * RING} + int(NOT home)"
    cell_stats = memberships.groupBy("cell").agg(
        *named(
            radius="max(if(home, distance, NULL))",
            divided=f"{with_cores} AND count_if(kind div 2 = {CORE}) > max(cell_size)",
            divided_tiles=build_tile_counts_expr("kind"),
            undivided_tiles=build_tile_counts_expr(undivided_kind_expr),
            anchor=f"min(if(kind = {2 * CORE}, node, NULL))",
            core_residents=f"sum(if(kind = {2 * CORE}, copies, 0))",
            core_visitors=f"sum(if(kind = {2 * CORE + 1}, copies, 0))",
        )
    )
    pruned_memberships = join_lookup_table(memberships, cell_stats, "cell").filter(
        F.col("distance") <= F.col("radius") + max_distance
    )
    tiling_columns = formulas(
        kind=f"if(divided, kind, {undivided_kind_expr})",
        tiles="if(divided, divided_tiles, undivided_tiles)",
    )
    return pruned_memberships.withColumns(tiling_columns)


def _count_core_edges(stays: DataFrame) -> DataFrame:
    """Count edges within dense cores, like `_count_edges`. All such pairs are similar, so no comparison is needed."""
    degree_expr = "if(home, core_residents + core_visitors - copies, core_residents)"
    core_members = stays.filter(f"kind div 2 = {CORE} AND anchor IS NOT NULL")
    return core_members.select(*named(a="node", b="anchor", links=degree_expr))


def _tile_pairs(stays: DataFrame) -> DataFrame:
    """Replicate each membership row to every tile pair (`low`, `high`) that includes its tile."""

    def needs_comparison(kind_a: int, kind_b: int) -> bool:
        return not kind_a % 2 == kind_b % 2 == 1 and {kind_a // 2, kind_b // 2} not in (
            {CORE},
            {CORE, RIM},
        )

    comparable_kinds_expr = ", ".join(
        array_of(b for b in range(NUM_MEMBER_KINDS) if needs_comparison(a, b))
        for a in range(NUM_MEMBER_KINDS)
    )
    non_empty_kinds_expr = (
        f"filter(array({comparable_kinds_expr})[kind], other -> tiles[other] > 0)"
    )
    return stays.selectExpr(
        "cell",
        *VECTOR_COLUMNS,
        f"{NUM_MEMBER_KINDS} * pmod(xxhash64(node), tiles[kind]) + kind AS tile",
        f"explode(flatten(transform({non_empty_kinds_expr}, other -> sequence(other, {NUM_MEMBER_KINDS} * tiles[other] - 1, {NUM_MEMBER_KINDS})))) AS met",
    ).select(
        *named(low="least(tile, met)", high="greatest(tile, met)"),
        "cell",
        "tile",
        *VECTOR_COLUMNS,
    )


def _map_tile_pairs(
    stays: DataFrame, min_cosine: float, report: Callable[..., Iterator], schema: str
) -> DataFrame:
    """Apply `report` to each tile pair. Two similar vectors co-occur in exactly one tile pair or in one core."""

    def process_tile_pair(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        tile_ids = {rows["low"][0].as_py(), rows["high"][0].as_py()}
        tiles = [
            rows.filter(rows["tile"].to_numpy() == tile_id) for tile_id in tile_ids
        ]
        if all(tile.num_rows for tile in tiles):
            trees = [CoverTree(_to_unit_vectors(tile)) for tile in tiles]
            tree_ordered_rows = pa.concat_tables(
                tile.drop_columns("embedding").take(tree.order)
                for tile, tree in zip(tiles, trees)
            )
            yield from report(tree_ordered_rows, trees[0], trees[-1], min_cosine)

    return (
        _tile_pairs(stays)
        .groupBy("cell", "low", "high")
        .applyInArrow(process_tile_pair, schema)
    )


def _assign_cells(
    distinct_vectors: DataFrame, max_distance: float, cell_vectors: int
) -> DataFrame:
    """Add `stays`, listing each vector's home cell and any higher-numbered cells that may contain a neighbour."""
    cell_size_expr = (
        f"least({cell_vectors}, ceil({VALUES_PER_CELL} / max(space.length)))"
    )
    chunk_size = min(CELLS_PER_TILE * cell_vectors, VECTORS_PER_CHUNK)
    space_stats = distinct_vectors.groupBy("space").agg(
        *named(
            first_node="min(node)",
            cell_size=cell_size_expr,
            spacing=f"greatest({cell_size_expr}, ceil(count(*) / {MAX_CENTRES}))",
            chunks=f"ceil(count(*) / {chunk_size})",
        )
    )
    vectors_with_stats = join_lookup_table(distinct_vectors, space_stats, "space")
    sampled_vectors = vectors_with_stats.filter(
        "node = first_node OR pmod(digest.high, spacing) = 0"
    )
    centres = top_n_per_key(
        sampled_vectors, ["first_node"], "digest", MAX_CENTRES, "rank"
    ).selectExpr(
        "first_node AS centres_of",
        "explode(sequence(0, chunks - 1)) AS sent_to",
        "node AS cell",
        "embedding AS centre",
    )
    chunked_vectors = vectors_with_stats.selectExpr(
        *VECTOR_COLUMNS, "cell_size", "first_node", "pmod(digest.low, chunks) AS chunk"
    )

    def assign_chunk(rows: pa.Table, cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("cell")
        pivots = _to_unit_vectors(cells, "centre")
        cosines = (
            _to_unit_vectors(rows) @ pivots.T
            if rows.num_rows
            else np.empty((0, len(pivots)))
        )
        home_idx = cosines.argmax(axis=1)
        near_boundary = (
            cosines.max(axis=1)[:, None] - cosines
            <= max_distance * cosine_to_distance(pivots @ pivots.T)[home_idx]
            + DISTANCE_TOLERANCE
        )
        is_member = near_boundary & (np.arange(len(pivots)) >= home_idx[:, None])
        row_idx, cell_idx = np.nonzero(is_member)
        memberships = pa.StructArray.from_arrays(
            [
                cells["cell"].to_numpy()[cell_idx],
                cosine_to_distance(cosines[row_idx, cell_idx]),
                cell_idx == home_idx[row_idx],
            ],
            ["cell", "distance", "home"],
        )
        membership_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(is_member.sum(axis=1)), memberships
        )
        return rows.drop_columns(["first_node", "chunk"]).append_column(
            "stays", membership_lists
        )

    schema = (
        f"node long, first_id long, copies long, embedding {distinct_vectors.schema['embedding'].dataType.simpleString()},"
        " cell_size long, stays array<struct<cell: long, distance: double, home: boolean>>"
    )
    cogrouped = chunked_vectors.groupBy("first_node", "chunk").cogroup(
        centres.groupBy("centres_of", "sent_to")
    )
    return cogrouped.applyInArrow(assign_chunk, schema)


def _to_unit_vectors(rows: pa.Table, column: str = "embedding") -> np.ndarray:
    return normalize_rows(
        rows[column].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    )


def _count_edges(
    rows: pa.Table, left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """For each vector `a` with edges in this tile pair, yield its local degree and `b`, its local component's smallest node."""
    num_rows = rows.num_rows
    copies = rows["copies"].to_numpy()
    nodes = rows["node"].to_numpy()
    copy_offsets = lengths_to_offsets(copies)
    roots = np.arange(num_rows)
    # Tree nodes are row ranges, so record per-node updates in difference arrays and take the prefix sum afterwards.
    degree_deltas, chain_deltas = np.zeros((2, num_rows + 1), np.int64)
    for a, b in find_similar_node_pairs(left, right, min_cosine):
        starts = left.start[a], right.start[b] + num_rows - len(right.order)
        stops = starts[0] + left.size[a], starts[1] + right.size[b]
        for side, should_count in ((0, True), (1, starts[0] != starts[1])):
            neighbour_counts = should_count * (
                copy_offsets[stops[1 - side]] - copy_offsets[starts[1 - side]]
            )
            np.add.at(degree_deltas, starts[side], neighbour_counts)
            np.subtract.at(degree_deltas, stops[side], neighbour_counts)
            np.add.at(chain_deltas, starts[side], 1)
            np.subtract.at(chain_deltas, stops[side] - 1, 1)
        roots = merge_roots(roots, *starts)

    connected_to_next = np.flatnonzero(np.cumsum(chain_deltas))
    roots = merge_roots(roots, connected_to_next, connected_to_next + 1)
    degrees = np.cumsum(degree_deltas)[:-1] - (copies if left is right else 0)
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    yield pa.record_batch({"a": nodes, "b": min_nodes[roots], "links": degrees}).filter(
        degrees > 0
    )


def _list_similar_pairs(
    rows: pa.Table, left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    ids = rows["first_id"].combine_chunks()
    right_offset = rows.num_rows - len(right.order)
    for a, b in find_similar_node_pairs(left, right, min_cosine):
        left_indices = concat_ranges(left.start[a], left.size[a])
        right_nodes = np.repeat(b, left.size[a])
        for batch_slice in slice_by_size(
            right.size[right_nodes], PAIRS_PER_BATCH // left.points.shape[1]
        ):
            sizes = right.size[right_nodes[batch_slice]]
            i = np.repeat(left_indices[batch_slice], sizes)
            j = concat_ranges(right.start[right_nodes[batch_slice]], sizes)
            cosines = np.einsum("ij,ij->i", left.points[i], right.points[j])
            pairs = pa.record_batch(
                {
                    "vec_id": ids.take(i),
                    "other_id": ids.take(j + right_offset),
                    "cosine": cosines,
                }
            )
            yield pairs.filter(i < j + right_offset)
