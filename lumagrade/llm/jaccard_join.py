"""Jaccard similarity join on the word shingles of documents, using prefix filtering under multiple orderings.

Under any global ordering of shingles, two similar sets must share a shingle within their first few
elements, their *prefixes*. A candidate pair is verified only if it passes this filter under every ordering:

1. by hash, checking each document against all others at once, which prunes most documents;
2. by ascending frequency, which groups the remaining sets into *blocks*, each keyed by its most typical member;
3. by additional hashes, pairwise within a block.

The filters have no false negatives. Identical sets are deduplicated before comparison. A large block is
partitioned into a grid of *tiles*, with rows as the probe side (``asks``) and columns as the build side
(``answers``). Each tile emits one edge per member rather than every matching pair.

Texts from the same template can pass every prefix filter without matching. Their blocks are split by *signatures*
(Arasu, Ganti and Kaushik, 2006): if two sets are split into more parts than they have differences, one part is equal.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from lumagrade.llm.arrays import (
    TextBuffer,
    WordSpans,
    sizes_to_offsets,
    mix64,
    sizes_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    window_hashes,
)
from lumagrade.llm.components import connected_components
from lumagrade.llm.corpus import (
    Batches,
    get_columns,
    doc_id_sort_key,
    prepare_keyed_texts,
    map_batches,
    map_blocks,
    row_key,
    stored,
    rebatch_by_key,
)
from lumagrade.operators.joins import lookup_join, salted_lookup_join
from lumagrade.runtime import task_count

# Each side of a tile holds ``tile_size`` sets of up to this many shingles, or fewer sets if they are larger.
_TYPICAL_SET_SIZE = 512
_ITEMS_PER_BATCH = 4096
_PROBE_GROWTH_FACTOR = 8
# Consider splitting a block if tiling would replicate each member more than this many times.
_SKEW_THRESHOLD = 4
_ALL_COLUMNS = 2**31 - 1


@dataclass(frozen=True)
class _SimilarityRule:
    """The similarity criteria for linking two documents, and the prefix lengths derived from them."""

    n_words: int
    percent: int
    n_orders: int
    seed: int

    def least_overlap(self, size: int) -> int:
        return -(-size * self.percent // 100)

    def prefix(self, size: int) -> int:
        return size - self.least_overlap(size) + 1

    def extension(self, size: int) -> int:
        """Return the extra prefix length. Prefixes extended by k must share k more shingles (Wang, Li and Feng, 2012)."""
        return size // 8

    def needed_in_extended_prefix(self, size: int) -> int:
        return 1 + self.extension(self.least_overlap(size))

    def part_counts(self, size: int) -> list[int]:
        """Return the part counts a set needs to match smaller sets. The last count also covers larger sets.

        A pair uses the first value in a fixed series that exceeds the maximum differences allowed by its smaller set.
        """
        min_diff_limit, max_diff_limit = (
            n * (100 - self.percent) // self.percent
            for n in (self.least_overlap(size), size)
        )
        series = [1]
        while series[-1] <= max_diff_limit:
            series.append(series[-1] + max(1, series[-1] // 4))
        return [n_parts for n_parts in series if n_parts > min_diff_limit]


def find_near_duplicate_groups(
    docs: DataFrame,
    n_words: int = 5,
    percent: int = 80,
    n_orders: int = 4,
    count_links: bool = False,
    tile_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Link documents whose Jaccard similarity is at least ``percent`` and group them into connected components.

    A shingle set holds the 64-bit hashes of all n-grams of ``n_words`` words, with A-Z lowercased; a shorter
    text is a single shingle. For each input row, the result has ``doc_id``, ``row_key``, ``n_shingles``,
    ``component_id`` (the smallest id in the component) and ``kept`` (true for the document with that id).

    Members of a large block are compared in growing rounds, stopping early once they are connected to the
    block's main component. If many remain unconnected, the block is split instead. ``count_links`` compares
    all pairs and adds ``n_links``, the number of other rows each row links to; the cost is then quadratic in
    block size. ``n_orders``, ``tile_size`` and the hash ``seed`` affect only performance. Keep ``seed``
    secret if the input may contain deliberately crafted hash collisions.

    Texts that are null or have no words link to nothing, and long texts are not truncated. Repeated rows
    count as duplicates and get the same result. Rows that share an id are separate documents; within a
    component, the smallest ``row_key`` breaks the tie. Null ids sort last. Other columns are ignored,
    and empty input produces empty output.
    """
    if n_words < 1 or not 0 < percent <= 100 or n_orders < 2:
        raise ValueError(
            "n_words must be 1 or more, percent 1 to 100 and n_orders 2 or more"
        )
    rule = _SimilarityRule(n_words, percent, n_orders, seed)
    rows = stored(_build_shingle_sets(prepare_keyed_texts(docs), rule))
    canonical_doc = F.min(
        struct(doc_id_sort_key().alias("order"), "row_key", "doc_id")
    ).alias("earliest")
    by_digest = rows.filter("shingles IS NOT NULL").groupBy("digest", "n_shingles")
    distinct_sets = by_digest.agg(
        first("shingles").alias("shingles"),
        canonical_doc,
        F.count("*").alias("n_copies"),
    )
    sets = stored(distinct_sets.withColumn("node", monotonically_increasing_id()))

    members = stored(
        _assign_tile_columns(stored(_assign_blocks(sets, rule)), tile_size)
    ).withColumn("asks", lit(True))
    if count_links:
        edges = _compare_candidates(members, range(_ALL_COLUMNS), sets, rule)
        roots = connected_components(edges)
    else:
        roots = _find_components(members, sets, rule, tile_size)

    nodes_with_roots = _with_roots(sets.drop("shingles", "n_shingles"), roots)
    components = lookup_join(
        nodes_with_roots.drop("earliest"),
        nodes_with_roots.groupBy("root").agg(F.min("earliest").alias("earliest")),
        "root",
    )
    result_exprs = [
        "if(earliest IS NULL, doc_id, earliest.doc_id) AS component_id",
        "earliest IS NULL OR (earliest.doc_id <=> doc_id AND earliest.row_key = row_key) AS kept",
    ]
    if count_links:
        components = components.join(
            edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        result_exprs.append(
            "coalesce(n_links, 0) + coalesce(n_copies - 1, 0) AS n_links"
        )
    return rows.join(components, "digest", "left").selectExpr(
        "doc_id", "row_key", "n_shingles", *result_exprs
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns.

    Rows with identical id and text are deduplicated, even if they have no words.
    """
    key = ["doc_id", "row_key"]
    duplicate_keys = (
        find_near_duplicate_groups(docs, n_words, percent)
        .filter("NOT kept")
        .select(doc_id_sort_key().alias("doc_id"), "row_key")
    )
    keyed_docs = docs.select(
        struct("*").alias("whole_row"), doc_id_sort_key().alias("doc_id"), row_key()
    )
    return (
        keyed_docs.dropDuplicates(key)
        .join(stored(duplicate_keys), key, "left_anti")
        .select("whole_row.*")
    )


def _build_shingle_sets(texts: DataFrame, rule: _SimilarityRule) -> DataFrame:
    """Return each row's set size and digest, plus its ``shingles`` if other rows share enough of its extended prefix."""
    prefixes = map_blocks(
        texts.drop("doc_id"),
        partial(_extract_extended_prefixes, rule),
        "row_key long, shingle long",
    )
    shared_shingles = (
        prefixes.groupBy("shingle").count().filter("count > 1").select("shingle")
    )
    shared_counts = stored(
        lookup_join(prefixes, shared_shingles, "shingle")
        .groupBy("row_key")
        .agg(F.count("*").alias("n_shared"))
    )
    schema = "doc_id long, row_key long, n_shingles long, digest binary, shingles array<long>"
    return map_blocks(
        texts.join(shared_counts, "row_key", "left"),
        partial(_summarise_sets, rule),
        schema,
    )


def _assign_blocks(sets: DataFrame, rule: _SimilarityRule) -> DataFrame:
    """Assign sets whose rarest shingles overlap to the same ``block``, identified by its leader ``node``.

    The leader of a prefix shingle is the set with the fewest unshared shingles, and shingles with
    the same leader form one block. ``earlier`` lists the member's blocks that have smaller ids.
    """
    shingles = sets.select("node", "n_shingles", explode("shingles").alias("shingle"))
    frequencies = shingles.groupBy("shingle").count().filter("count > 1")
    by_frequency = sort_array(collect_list(struct("count", "shingle"))).shingle.alias(
        "shared"
    )
    sorted_sets = (
        lookup_join(shingles, frequencies, "shingle")
        .groupBy("node", "n_shingles")
        .agg(by_frequency)
    )
    prefix_length = (
        f"greatest(size(shared) - (n_shingles * {rule.percent} + 99) div 100 + 1, 0)"
    )
    prefix_expr = (
        f"posexplode(slice(shared, 1, int({prefix_length}))) AS (place, shingle)"
    )
    prefixes = stored(
        sorted_sets.selectExpr(
            "node", "n_shingles", "bigint(size(shared)) AS n_shared", prefix_expr
        )
    )

    leader = expr("min(struct(n_shingles - n_shared, node)).node AS block")
    shingle_stats = prefixes.groupBy("shingle").agg(
        leader, F.min("n_shingles").alias("smallest"), F.count("*").alias("n")
    )
    # Positional filter: if this is a pair's first shared shingle, enough must remain to match the smallest candidate.
    positional_filter = f"{100 + rule.percent} * (n_shared - place) >= {rule.percent} * (n_shingles + smallest)"
    candidates = lookup_join(prefixes, shingle_stats.filter("n > 1"), "shingle").filter(
        f"node = block OR {positional_filter}"
    )
    blocks = candidates.groupBy("node", "n_shingles").agg(
        collect_set("block").alias("blocks")
    )
    members = blocks.withColumn("block", explode("blocks"))
    return members.selectExpr(
        "block",
        "node",
        "n_shingles",
        "filter(blocks, other -> other < block) AS earlier",
    )


def _assign_tile_columns(members: DataFrame, tile_size: int) -> DataFrame:
    """Hash each block's members into ``n_columns`` tile columns. ``share`` is the fraction of a column a member fills."""
    weighted = members.withColumn(
        "share",
        expr(f"least(1, greatest(1, n_shingles / {_TYPICAL_SET_SIZE}) / {tile_size})"),
    )
    block_sizes = weighted.groupBy("block").agg(
        expr("int(ceil(sum(share))) AS n_columns"), F.count("*").alias("n")
    )
    with_column_counts = lookup_join(
        weighted, block_sizes.filter("n > 1").drop("n"), "block"
    )
    return with_column_counts.withColumn(
        "own_column", expr("pmod(hash(node), n_columns)")
    )


def _find_components(
    members: DataFrame, sets: DataFrame, rule: _SimilarityRule, tile_size: int
) -> DataFrame:
    """Find ``connected_components`` by probing each block's first column, then splitting the block or probing the rest."""
    roots = members.selectExpr("node", "node AS root").limit(0)
    for depth in count():
        roots = _merge_components(
            roots, _compare_candidates(members, range(1), sets, rule)
        )
        if (large_block_members := members.filter("n_columns > 1")).isEmpty():
            return roots
        unsplit_members, members = _split_skewed_blocks(
            large_block_members, roots, sets, rule, depth
        )
        roots = _probe_remaining_columns(unsplit_members, roots, sets, rule)
        if members.isEmpty():
            return roots
        members = stored(_assign_tile_columns(members, tile_size)).withColumn(
            "asks", lit(True)
        )


def _probe_remaining_columns(
    members: DataFrame, roots: DataFrame, sets: DataFrame, rule: _SimilarityRule
) -> DataFrame:
    """Compare members outside their block's main component against a growing range of its columns each round."""
    columns = range(1)
    while not members.filter(f"n_columns > {columns.stop}").isEmpty():
        members = stored(
            _mark_probe_members(members.filter(f"n_columns > {columns.stop}"), roots)
        )
        if members.filter("asks").isEmpty():
            break
        columns = range(columns.stop, _PROBE_GROWTH_FACTOR * columns.stop)
        roots = _merge_components(
            roots, _compare_candidates(members, columns, sets, rule)
        )
    return roots


def _split_skewed_blocks(
    members: DataFrame,
    roots: DataFrame,
    sets: DataFrame,
    rule: _SimilarityRule,
    depth: int,
) -> tuple[DataFrame, DataFrame]:
    """Split skewed blocks by signature, returning the members of the unsplit blocks and of the new blocks.

    A block is split only if that shuffles fewer sets, which guarantees termination. The initial blocks overlap
    heavily, so they share one signature ``scope``; at greater depths, each block is split independently.
    """
    skewed_blocks = stored(
        _estimate_block_loads(members, roots)
        .filter(f"load > {_SKEW_THRESHOLD} * n")
        .select("block", "load")
    )
    member_exprs = [
        "block",
        "node",
        "n_shingles",
        "cast(array() AS array<long>) AS earlier",
    ]
    if skewed_blocks.isEmpty():
        return members, members.selectExpr(*member_exprs).limit(0)
    parents = lookup_join(members, skewed_blocks, "block").withColumn(
        "scope", col("block") if depth else lit(0)
    )
    nodes = stored(
        parents.groupBy("scope", "node", "n_shingles", "share").agg(
            F.count("*").alias("n_parents")
        )
    )
    node_sets = sets.select("node", "shingles").join(
        nodes.select("node").distinct(), "node", "left_semi"
    )
    children = _assign_signature_blocks(nodes, node_sets, rule, depth)

    by_node = lookup_join(
        children, _estimate_block_loads(children, roots), "block"
    ).groupBy("scope", "node")
    node_costs = parents.join(
        by_node.agg(expr("sum(load / n / n_parents) AS cost")),
        ["scope", "node"],
        "left",
    )
    block_costs = node_costs.groupBy("block", "load").agg(
        expr("coalesce(sum(cost), 0) AS cost")
    )
    blocks_to_split = stored(block_costs.filter("cost + 1 < load").select("block"))
    reassigned = children.join(
        lookup_join(parents, blocks_to_split, "block", "left_semi"),
        ["scope", "node"],
        "left_semi",
    )
    unresolved = lookup_join(
        reassigned, _estimate_block_loads(reassigned, roots), "block", "left_semi"
    )
    return lookup_join(members, blocks_to_split, "block", "left_anti"), stored(
        unresolved.selectExpr(*member_exprs)
    )


def _assign_signature_blocks(
    nodes: DataFrame, sets: DataFrame, rule: _SimilarityRule, depth: int
) -> DataFrame:
    """Assign nodes to one ``block`` per scope and signature. Only the smaller set of a pair can create a block."""
    schema = "node long, signature long, own boolean"
    with_signatures = nodes.join(
        map_blocks(
            sets, partial(_emit_signatures, rule, depth), schema, sized_by="shingles"
        ),
        "node",
    )
    members = stored(
        with_signatures.withColumn("block", xxhash64("scope", "signature")).drop(
            "signature"
        )
    )
    candidate_blocks = (
        members.groupBy("block")
        .agg(expr("any(own) AND count(*) > 1 AS opened"))
        .filter("opened")
    )
    return stored(
        lookup_join(members.drop("own"), candidate_blocks, "block", "left_semi")
    )


def _estimate_block_loads(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return member count ``n`` and ``load``, the estimated sets sent to tiles, per block with multiple components."""
    by_component = _with_roots(members, roots).groupBy("block", "root")
    by_block = by_component.agg(
        F.count("*").alias("n"), F.sum("share").alias("width")
    ).groupBy("block")
    load = expr("sum(n) + 2 * (sum(n) - max(n)) * double(ceil(sum(width)) - 1) AS load")
    return by_block.agg(
        F.sum("n").alias("n"), load, F.count("*").alias("n_groups")
    ).filter("n_groups > 1")


def _merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    return connected_components(edges.select(roots.columns).union(roots))


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _mark_probe_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Flag members outside their block's main component: the one that stopped probing, or initially the largest."""
    members_with_roots = _with_roots(members, roots)
    components = members_with_roots.groupBy("block", "root").agg(
        expr("any(NOT asks) AS stopped"), F.count("*").alias("n")
    )
    main_components = components.groupBy("block").agg(
        expr("max(struct(stopped, n, root)).root AS main")
    )
    return (
        lookup_join(members_with_roots, main_components, "block")
        .withColumn("asks", expr("root != main"))
        .select(members.columns)
    )


def _compare_candidates(
    members: DataFrame, columns: range, sets: DataFrame, rule: _SimilarityRule
) -> DataFrame:
    """Compare probe members against the given ``columns`` of their block, skipping pairs that share an ``earlier`` block.

    Returns, per tile, each linked ``node``, the smallest node in its tile-local component as ``root``, and ``n_links``.
    """
    row_counts = (
        members.filter("asks")
        .groupBy("block")
        .agg(expr("int(ceil(sum(share))) AS n_rows"))
    )
    grid_members = lookup_join(members, row_counts, "block").withColumn(
        "own_row", expr("pmod(hash(node), n_rows)")
    )
    probed_columns = f"sequence({columns.start}, least({columns.stop}, n_columns) - 1)"
    probe_cells = (
        f"if(asks, transform({probed_columns}, j -> array(own_row, j)), array())"
    )
    is_probed = f"own_column >= {columns.start} AND own_column < {columns.stop}"
    other_rows = "filter(sequence(0, n_rows - 1), i -> NOT asks OR i != own_row)"
    build_cells = (
        f"if({is_probed}, transform({other_rows}, i -> array(i, own_column)), array())"
    )
    tile_members = grid_members.withColumn(
        "cell", expr(f"explode(concat({probe_cells}, {build_cells}))")
    ).selectExpr(
        "xxhash64(block, cell) AS tile",
        "node",
        "earlier",
        "asks AND cell[0] = own_row AS asks",
        "cell[1] = own_column AS answers",
    )
    # Force a sort-merge join: near-duplicates compress so well that file size could wrongly trigger a broadcast.
    with_shingles = salted_lookup_join(
        tile_members,
        sets.select("node", "n_copies", "shingles").hint("merge"),
        "node",
        salt_by="tile",
    )
    tiles = with_shingles.repartition(
        task_count(sets.sparkSession), "tile"
    ).sortWithinPartitions("tile", "node")
    return stored(
        map_batches(
            tiles, partial(_link_tiles, rule), "node long, root long, n_links long"
        )
    )


def _hash_shingles(texts: pa.Array, rule: _SimilarityRule) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = WordSpans(TextBuffer(texts).lowered(), seed=rule.seed)
    n_words = rule.n_words
    lengths = np.diff(words.bounds)
    offsets = sizes_to_offsets(np.maximum(lengths, n_words))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], lengths)] = words.values
    hashes = window_hashes(padded, n_words).view(np.int64)
    stops = np.where(lengths > 0, offsets[1:] - n_words + 1, offsets[:-1])
    sorted_hashes = (np.sort(hashes[start:stop]) for start, stop in zip(offsets, stops))
    return [shingles[find_run_offsets(shingles)[:-1]] for shingles in sorted_hashes]


def _extract_extended_prefixes(rule: _SimilarityRule, block: pa.RecordBatch) -> dict:
    sets = _hash_shingles(block["text"], rule)
    prefixes = [
        shingles[: rule.prefix(len(shingles)) + rule.extension(len(shingles))]
        for shingles in sets
    ]
    row_keys = np.repeat(block["row_key"].to_numpy(), list(map(len, prefixes)))
    return {"row_key": row_keys, "shingle": np.concatenate(prefixes)}


def _summarise_sets(rule: _SimilarityRule, block: pa.RecordBatch) -> dict:
    sets = _hash_shingles(block["text"], rule)
    n_shared = block["n_shared"].fill_null(0).to_pylist()
    return get_columns(block, "doc_id", "row_key") | {
        "n_shingles": list(map(len, sets)),
        "digest": list(map(xxhash.xxh3_128_digest, sets)),
        "shingles": [
            shingles if n >= rule.needed_in_extended_prefix(len(shingles)) else None
            for shingles, n in zip(sets, n_shared)
        ],
    }


def _emit_signatures(rule: _SimilarityRule, depth: int, block: pa.RecordBatch) -> dict:
    """Return one row per node and signature. ``own`` marks signatures used to match sets of equal or larger size."""
    signatures_by_node = [
        [
            _compute_signatures(shingles, n_parts, depth)
            for n_parts in rule.part_counts(len(shingles))
        ]
        for shingles in _to_numpy_arrays(block["shingles"])
    ]
    signature_arrays = [
        signatures
        for node_signatures in signatures_by_node
        for signatures in node_signatures
    ]
    sizes = list(map(len, signature_arrays))
    return {
        "node": np.repeat(
            np.repeat(block["node"].to_numpy(), list(map(len, signatures_by_node))),
            sizes,
        ),
        "signature": np.concatenate(signature_arrays),
        "own": np.repeat(
            [
                signatures is node_signatures[-1]
                for node_signatures in signatures_by_node
                for signatures in node_signatures
            ],
            sizes,
        ),
    }


def _compute_signatures(shingles: np.ndarray, n_parts: int, depth: int) -> np.ndarray:
    """Hash-partition the shingles, salted by ``depth``, and return a hash of each part, including empty ones."""
    salted_hashes = mix64(mix64(shingles) + np.uint64(depth))
    signatures = mix64(np.arange(n_parts) + (n_parts << 32))
    np.add.at(signatures, (salted_hashes % n_parts).astype(np.int64), salted_hashes)
    return signatures.view(np.int64)


def _link_tiles(rule: _SimilarityRule, batches: Batches) -> Iterator[dict]:
    for tile in rebatch_by_key(batches, "tile"):
        left, right = _find_similar_pairs(tile, rule)
        roots = np.arange(len(tile))
        while (roots[left] != roots[right]).any():
            np.minimum.at(roots, left, roots[right])
            np.minimum.at(roots, right, roots[left])
            roots = roots[roots]
        n_links = np.bincount(
            left, tile["n_copies"].to_numpy()[right], len(tile)
        ).astype(np.int64)
        linked_idx = np.flatnonzero(np.bincount(np.concatenate([left, right])))
        nodes = tile["node"].to_numpy()
        yield {
            "node": nodes[linked_idx],
            "root": nodes[roots[linked_idx]],
            "n_links": n_links[linked_idx],
        }


def _find_similar_pairs(tile: pa.RecordBatch, rule: _SimilarityRule) -> np.ndarray:
    """Return the probe and build row indices of the pairs that pass all filters and meet the Jaccard threshold."""
    sets = _to_numpy_arrays(tile["shingles"])
    sizes = np.array(list(map(len, sets)))
    is_candidate = np.outer(tile["asks"], tile["answers"]) & ~np.eye(
        len(tile), dtype=bool
    )
    passes_size_filter = 100 * sizes[:, None] >= rule.percent * sizes
    pairs = np.array(
        np.nonzero(is_candidate & passes_size_filter & passes_size_filter.T)
    )
    pairs = pairs[
        :, _compute_intersection_sizes(_to_numpy_arrays(tile["earlier"]), pairs) == 0
    ]
    for seed in range(rule.n_orders - 2):
        prefixes = [
            np.sort(mix64(shingles + seed))[: rule.prefix(len(shingles))]
            for shingles in sets
        ]
        pairs = pairs[:, _compute_intersection_sizes(prefixes, pairs) > 0]
    intersection_sizes = _compute_intersection_sizes(sets, pairs)
    return pairs[
        :,
        100 * intersection_sizes
        >= rule.percent * (sizes[pairs].sum(axis=0) - intersection_sizes),
    ]


def _to_numpy_arrays(column: pa.ListArray) -> list[np.ndarray]:
    values = column.values.to_numpy()
    return [values[start:stop] for start, stop in pairwise(column.offsets.to_numpy())]


def _compute_intersection_sizes(
    sets: list[np.ndarray], pairs: np.ndarray
) -> np.ndarray:
    """Compute each pair's intersection size by multiplying incidence matrices of the items found in multiple sets."""
    if not pairs.size:
        return np.zeros(0, np.int64)
    left_mask, right_mask = (
        np.bincount(side, minlength=len(sets)) > 0 for side in pairs
    )
    paired_idx = np.flatnonzero(left_mask | right_mask)
    items = np.concatenate([sets[index] for index in paired_idx])
    order = np.argsort(items)
    item_counts = np.diff(find_run_offsets(items[order]))
    repeated_idx = order[np.repeat(item_counts > 1, item_counts)]
    set_idx = np.repeat(paired_idx, [len(sets[index]) for index in paired_idx])[
        repeated_idx
    ]
    chunk, column = np.divmod(
        sizes_to_segment_ids(item_counts[item_counts > 1]), _ITEMS_PER_BATCH
    )

    intersection_sizes = np.zeros((left_mask.sum(), right_mask.sum()), np.int64)
    for start, stop in pairwise(find_run_offsets(chunk)):
        incidence = np.zeros((len(sets), column[stop - 1] + 1), np.float32)
        incidence[set_idx[start:stop], column[start:stop]] = 1
        intersection_sizes += (incidence[left_mask] @ incidence[right_mask].T).astype(
            np.int64
        )
    return intersection_sizes[
        sizes_to_offsets(left_mask)[pairs[0]], sizes_to_offsets(right_mask)[pairs[1]]
    ]
