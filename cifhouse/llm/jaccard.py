"""Exact Jaccard similarity self-join on document word shingles, using adaptive prefix filtering.

`shingles` computes each document's prefix and the minimum prefix overlap required for a match. Identical shingle
sets are then deduplicated. To avoid producing one row per pair of near duplicates, sets in the same family are
grouped into **cells** of bounded size; most cells contain one or two sets. The prefix join produces candidate cell
pairs, where the larger cell is the **host** and the other is the **guest**. A task uses matrix multiplication to
filter and verify a host's sets against a cell-sized batch of guests. It emits only a spanning forest and each set's
link count.

Shingles are compared by their 64-bit hashes. Counting all links among `n` distinct near duplicates takes `n * n`
comparisons, which are distributed across as many tasks as there are cell pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cifhouse.llm import blocks
from cifhouse.llm.arrays import find
from cifhouse.llm.blocks import BLOCK_BYTES, BlockedCorpus
from cifhouse.llm.shingles import build_profiles
from cifhouse.operators.graph import connected_components, local_connected_components
from cifhouse.operators.grouping import aggregate
from cifhouse.operators.joins import skew_join
from cifhouse.runtime.scratch import Scratch

# Families are split into cells of about CELL_SETS sets, or fewer if their total size would exceed CELL_SHINGLES.
CELL_SETS = 1024
CELL_SHINGLES = 1 << 19
# Number of shingle columns per batch when multiplying the incidence matrices of two cells.
_COLUMNS_PER_BATCH = 2048
_LINKS_PER_BATCH = 10_000


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    cell_sets: int = CELL_SETS,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per input row, with `doc_id`, `n_shingles`, `component_id` (the smallest ID in the row's
    connected component, including its own) and `n_links` (the number of other rows it is directly linked to).

    ASCII letters are lowercased, and text is never truncated. Text with fewer than `shingle_words` words forms a
    single shingle; text that is null or has no words has no shingles or links. Duplicate rows are treated like any
    other exact duplicates. A row with a null `doc_id` is linked as usual but never supplies a component's ID.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    with Scratch(spark, "jaccard") as scratch:
        corpus = BlockedCorpus.store(
            documents.select("doc_id", "text"), scratch, block_bytes
        )
        clusters = _assign_components(
            corpus, scratch, shingle_words, threshold, cell_sets
        )
        report = clusters.selectExpr(
            "doc_id", "n_shingles", "leader.doc_id AS component_id", "n_links"
        )
        return Scratch(spark, "classes").store(report)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    cell_sets: int = CELL_SETS,
) -> DataFrame:
    """Keep one row, with all its columns, per connected component found by `cluster_near_duplicates`.

    The row with the smallest `doc_id` is kept, with nulls sorted last and ties broken by read order. Rows
    without words have no links, so they are always kept.
    """

    def filter_block(block: pa.Table, duplicates: pa.Table) -> pa.Table:
        is_duplicate = pc.is_in(
            block["address"], duplicates["address"].combine_chunks()
        )
        return block.select(["text", "others"]).filter(pc.invert(is_duplicate))

    result_dir = Scratch(documents.sparkSession, "deduplicated")
    corpus = BlockedCorpus.store(documents, result_dir, block_bytes)
    with Scratch(documents.sparkSession, "jaccard") as scratch:
        clusters = _assign_components(
            corpus, scratch, shingle_words, threshold, cell_sets
        )
        duplicates = clusters.filter("address != leader.address").selectExpr(
            blocks.BLOCK_FROM_ADDRESS_EXPR, "address"
        )
        return corpus.rewrite(result_dir.store(duplicates), filter_block)


def _assign_components(
    corpus: BlockedCorpus,
    scratch: Scratch,
    shingle_words: int,
    threshold: float,
    cell_sets: int,
) -> DataFrame:
    """Return each row's `address`, `doc_id`, `n_shingles`, `n_links` and component representative (`leader`)."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle has at least one word, and the threshold lies above 0 and at most at 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    profiles = build_profiles(corpus, shingle_words, exact_threshold).selectExpr(
        "*", blocks.BLOCK_FROM_ADDRESS_EXPR
    )
    df = scratch.store_bucketed(
        profiles, "block", corpus.buckets, **blocks.LARGE_VALUE_WRITE_OPTIONS
    ).selectExpr("*", "struct(doc_id IS NULL AS lacks_id, doc_id, address) AS leader")
    nonempty_df = df.filter("digest IS NOT NULL")
    sets = scratch.store(_deduplicate_sets(nonempty_df, cell_sets))
    members = blocks.join_by_address(
        nonempty_df,
        sets.select("address", "cell", "load"),
        "n_shingles",
        "level",
        "prefix",
    )
    links = scratch.store(
        _verify_candidate_pairs(
            _find_candidate_cell_pairs(members, sets, exact_threshold),
            sets,
            nonempty_df,
            exact_threshold,
        )
    )

    components = connected_components(links.select("address", "root")).selectExpr(
        "node AS address", "component"
    )
    degrees = aggregate(links, ["address"], "sum(links) AS links")
    labeled_sets = scratch.store(
        sets.join(components.join(degrees, "address"), "address", "left").selectExpr(
            "digest",
            "leader",
            "coalesce(component, address) AS component",
            "copies - 1 + nvl(links, 0) AS n_links",
        )
    )
    clusters = skew_join(
        labeled_sets.drop("leader"),
        aggregate(labeled_sets, ["component"], "min(leader) AS leader"),
        ["component"],
    )
    columns = "address", "doc_id", "n_shingles"
    clustered_df = skew_join(
        nonempty_df.select(*columns, "digest"), clusters, ["digest"]
    ).select(*columns, "n_links", "leader")
    return clustered_df.union(
        df.filter("digest IS NULL").selectExpr(*columns, "0L", "leader")
    )


def _deduplicate_sets(profiles: DataFrame, cell_sets: int) -> DataFrame:
    """Return one row per `digest`: a representative `address`, `copies`, `leader`, `cell` and the cell's `load`."""
    sets = aggregate(
        profiles,
        ["digest", "family", "n_shingles"],
        "min(address) AS address",
        "count(*) AS copies",
        "min(leader) AS leader",
    )
    family_loads = aggregate(
        sets,
        ["family"],
        f"sum(greatest({CELL_SHINGLES // cell_sets}, n_shingles)) AS load",
    )
    num_cells = f"((load - 1) DIV {CELL_SHINGLES} + 1)"
    return skew_join(sets, family_loads, ["family"]).selectExpr(
        *("digest", "address", "copies", "leader"),
        f"xxhash64(family, pmod(xxhash64(digest), {num_cells})) AS cell",
        f"load DIV {num_cells} AS load",
    )


def _find_candidate_cell_pairs(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the `host` and `guest` cell pairs that pass the size and prefix filters, with the guest's `load`."""
    postings = aggregate(
        members.selectExpr(
            "cell", "load", "level", "n_shingles", "explode(prefix) AS shingle"
        ),
        ["shingle", "cell", "load"],
        "min(level) AS level",
        "min(n_shingles) AS smallest",
        "max(n_shingles) AS largest",
    )
    join_condition = f"""a.shingle = b.shingle AND (a.load, a.cell) > (b.load, b.cell)
        AND {threshold.denominator} * least(a.largest, b.largest)
            >= {threshold.numerator} * greatest(a.smallest, b.smallest)"""
    pairs = aggregate(
        postings.alias("a").join(postings.alias("b"), F.expr(join_condition)),
        ["a.cell AS host", "b.cell AS guest", "b.load"],
        "count(*) >= min(least(a.level, b.level)) AS is_candidate",
    )
    self_pairs = (
        sets.groupBy("cell", "load")
        .count()
        .filter("count > 1")
        .select("cell", "cell", "load")
    )
    return pairs.filter("is_candidate").drop("is_candidate").union(self_pairs)


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, profiles: DataFrame, threshold: Fraction
) -> DataFrame:
    """For each host and batch of guests, return each linked set's link count (`links`) and local component `root`."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_iter_members(batches), itemgetter("host", "visit"))
        links = chain.from_iterable(
            _compare_cells(list(members), threshold) for _, members in groups
        )
        for rows in batched(links, _LINKS_PER_BATCH):
            yield pa.record_batch(
                list(np.array(rows, np.int64).T), ["address", "root", "links"]
            )

    batch_expr = f"(sum(load) OVER (PARTITION BY host ORDER BY guest) - load) DIV {CELL_SHINGLES} AS visit"
    unpivoted = pairs.selectExpr("*", batch_expr).selectExpr(
        "*", "stack(2, guest, true, host, false) AS (cell, is_guest)"
    )
    batch_cells = aggregate(
        unpivoted, ["host", "visit", "cell"], "bool_or(is_guest) AS is_guest"
    )
    batch_sets = batch_cells.join(sets.select("cell", "address", "copies"), "cell")
    members = blocks.join_by_address(
        profiles, batch_sets, "n_shingles", "level", "prefix", "suffix"
    )
    partitioned = members.repartition("host", "visit").sortWithinPartitions(
        "host", "visit", "address"
    )
    return partitioned.mapInArrow(
        verify_partition, "address long, root long, links long"
    )


def _iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        rows = batch.drop_columns(["prefix", "suffix"]).to_pylist()
        for row, prefix, suffix in zip(
            rows, batch["prefix"], batch["suffix"], strict=True
        ):
            shingles = np.concatenate(
                (prefix.values.to_numpy(), np.frombuffer(suffix.as_py(), np.int64))
            )
            yield row | {"prefix": shingles[: len(prefix)], "shingles": shingles}


def _compare_cells(
    members: list[dict], threshold: Fraction
) -> list[tuple[int, int, int]]:
    """Apply the prefix and size filters to host-guest set pairs, then verify the remaining candidates."""
    address, copies, size, level, is_guest = (
        np.array([member[name] for member in members])
        for name in ("address", "copies", "n_shingles", "level", "is_guest")
    )
    is_host = np.array([member["cell"] == member["host"] for member in members])

    def compute_overlaps(field: str) -> np.ndarray:
        return _count_overlaps(
            [members[row][field] for row in left],
            [members[row][field] for row in right],
        )

    left, right = np.flatnonzero(is_host), np.flatnonzero(is_guest)
    min_size = np.minimum.outer(size[left], size[right])
    max_size = np.maximum.outer(size[left], size[right])
    is_candidate = compute_overlaps("prefix") >= np.minimum.outer(
        level[left], level[right]
    )
    is_candidate &= threshold.denominator * min_size >= threshold.numerator * max_size
    is_candidate &= ~is_host[right] | np.less.outer(left, right)
    if not is_candidate.any():
        return []

    rows = is_candidate.any(axis=1)
    columns = is_candidate.any(axis=0)
    left, right, is_candidate = (
        left[rows],
        right[columns],
        is_candidate[np.ix_(rows, columns)],
    )
    intersection = compute_overlaps("shingles")
    union = np.add.outer(size[left], size[right]) - intersection
    rows, columns = np.nonzero(
        is_candidate
        & (threshold.denominator * intersection >= threshold.numerator * union)
    )
    src, dst = left[rows], right[columns]
    degrees = np.zeros(len(members), np.int64)
    np.add.at(degrees, src, copies[dst])
    np.add.at(degrees, dst, copies[src])
    roots = local_connected_components(src, dst, len(members))
    is_linked = degrees > 0
    return list(
        zip(
            address[is_linked],
            address[roots[is_linked]],
            degrees[is_linked],
            strict=True,
        )
    )


def _count_overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right shingle sets."""
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))

    def iter_incidence_matrices(sets: list[np.ndarray]) -> Iterator[np.ndarray]:
        match_indices, columns = find(np.concatenate(sets), common)
        rows = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
            match_indices
        ]
        for start in range(0, len(common), batch_size):
            in_batch = (columns >= start) & (columns < start + batch_size)
            matrix = np.zeros(
                (len(sets), min(batch_size, len(common) - start)), np.float32
            )
            matrix[rows[in_batch], columns[in_batch] - start] = 1
            yield matrix

    batch_size = _COLUMNS_PER_BATCH * max(CELL_SETS // max(len(left), len(right)), 1)
    counts = np.zeros((len(left), len(right)), np.int64)
    for left_matrix, right_matrix in zip(
        iter_incidence_matrices(left), iter_incidence_matrices(right), strict=True
    ):
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts
