"""Polymer sequences, assembled from `bronze_entity_poly_seq`.

A polymer is one molecule of one entry. The table is shuffled once, by polymer or finer and never by entry or
monomer alone, and repeated rows are reduced to one per position. Only jobs that spell or compare whole sequences
hold one in a row; it is then no longer than the list in the one file that it came from.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cifhouse.functions.quoting import literal, string_literals
from cifhouse.operators.graph import connected_components
from cifhouse.operators.grouping import aggregate
from cifhouse.operators.joins import skew_join
from cifhouse.operators.similarity import find_similar_sets
from cifhouse.runtime.scratch import Scratch, materialize

POLYMER = ["experiment_id", "entity_id"]

# Mass in daltons lost for each bond between two monomers.
WATER_WEIGHT = 18.015
# Shorter sequences match by chance too often to indicate related entries.
MIN_RELATED_LENGTH = 20
# A segment has at most 2^12 positions.
SEGMENT_BITS = 12

_SEGMENT = [*POLYMER, "segment"]
_ALONG_POLYMER = "PARTITION BY experiment_id, entity_id ORDER BY segment"

# One token per position: `A|B` matches either monomer, and `!A` matches any monomer except A.
COMMON_MOTIFS = {"sequon": "ASN !PRO SER|THR", "his_tag": "HIS HIS HIS HIS HIS HIS"}


def positions(poly_seq: DataFrame) -> DataFrame:
    """Deduplicate by polymer and `num`, keeping the first stored `mon_id` in upper case."""
    return segments(poly_seq).selectExpr(*POLYMER, "inline_outer(own)")


def count_monomers(poly_seq: DataFrame) -> DataFrame:
    """Count `residues` per polymer and monomer."""
    return aggregate(positions(poly_seq), [*POLYMER, "mon_id"], "count(*) AS residues")


def sequences(poly_seq: DataFrame) -> DataFrame:
    """Return each polymer with its `monomers` as an ordered array."""
    return _collect_positions(poly_seq, POLYMER).selectExpr(
        *POLYMER, "own.mon_id AS monomers"
    )


def segments(poly_seq: DataFrame) -> DataFrame:
    """Split polymers into segments, with positions in `own`, to distribute long chains across tasks.

    Window functions over a polymer can then use a small summary per segment instead of individual positions.
    """
    return _collect_positions(
        poly_seq, [*POLYMER, f"shiftright(num, {SEGMENT_BITS}) AS segment"]
    )


def fingerprints(poly_seq: DataFrame) -> DataFrame:
    """Compute each polymer's `sequence_length` and `fingerprint`, an order-sensitive 128-bit hash of its monomers."""
    segments_df = segments(poly_seq)
    offset_expr = (
        f"sum(array_size(own)) OVER ({_ALONG_POLYMER}) - array_size(own) AS earlier"
    )
    offsets = segments_df.selectExpr(*_SEGMENT, offset_expr).filter("earlier > 0")
    indexed = (
        segments_df.join(offsets, _SEGMENT, "left")
        .selectExpr(
            *POLYMER, "earlier", "posexplode_outer(own.mon_id) AS (step, mon_id)"
        )
        .selectExpr(*POLYMER, "coalesce(earlier, 0) + step AS place", "mon_id")
    )
    hash_exprs = "bit_xor(xxhash64(place, mon_id)), bit_xor(xxhash64(mon_id, place))"
    return aggregate(
        indexed,
        POLYMER,
        "count(*) AS sequence_length",
        f"concat_ws(' ', {hash_exprs}) AS fingerprint",
    )


def build_sliding_windows(poly_seq: DataFrame, width: int) -> DataFrame:
    """Build a sliding window at each position: structs `at_0` to `at_<width - 1>`, null past the chain's end."""
    segments_df = segments(poly_seq)
    lookahead_window = (
        f"{_ALONG_POLYMER} ROWS BETWEEN 1 FOLLOWING AND {width} FOLLOWING"
    )
    lookahead = (
        segments_df.selectExpr(*_SEGMENT, f"slice(own, 1, {width}) AS head")
        .selectExpr(
            *_SEGMENT,
            f"flatten(collect_list(head) OVER ({lookahead_window})) AS borrowed",
        )
        .filter("array_size(borrowed) > 0")
    )
    slice_exprs = ", ".join(
        f"slice(stretch, {offset + 1}, own_length)" for offset in range(width)
    )
    aliases = ", ".join(f"at_{offset}" for offset in range(width))
    return (
        segments_df.join(lookahead, _SEGMENT, "left")
        .selectExpr(
            *POLYMER,
            "array_size(own) AS own_length",
            "own || coalesce(borrowed, array()) AS stretch",
        )
        .selectExpr(*POLYMER, f"inline(arrays_zip({slice_exprs})) AS ({aliases})")
    )


def get_sequences_with_descriptions(
    poly_seq: DataFrame, entity: DataFrame
) -> DataFrame:
    """Return each polymer's sequence as a string, such as `MET-ALA-GLY`, with its length and description."""
    sequence_strings = sequences(poly_seq).selectExpr(
        *POLYMER,
        "array_join(monomers, '-') AS monomers",
        "array_size(monomers) AS sequence_length",
    )
    return sequence_strings.join(
        _get_first_entity_value(entity, "pdbx_description", "description"),
        POLYMER,
        "left",
    )


def find_shared_sequences(poly_seq: DataFrame) -> DataFrame:
    """Find sequences that occur in more than one entry."""
    sequence_counts = aggregate(
        sequences(poly_seq),
        ["array_join(monomers, '-') AS monomers"],
        "count(*) AS polymers",
        "count(DISTINCT experiment_id) AS entries",
        "min(experiment_id) AS first_entry",
    )
    return sequence_counts.filter("entries > 1")


def find_motifs(
    poly_seq: DataFrame, motifs: Mapping[str, str] = COMMON_MOTIFS
) -> DataFrame:
    """Find all motif matches, including overlapping ones, with the `num` of their first and last monomers."""
    patterns = {name: motif.upper().split() for name, motif in motifs.items()}
    match_exprs = []
    for name, tokens in patterns.items():
        condition = " AND ".join(
            f"at_{offset}.mon_id {'NOT IN' if token[0] == '!' else 'IN'} ({string_literals(token.lstrip('!').split('|'))})"
            for offset, token in enumerate(tokens)
        )
        match_exprs.append(
            f"{literal(name)}, at_0.num, if({condition}, at_{len(tokens) - 1}.num, NULL)"
        )
    return (
        build_sliding_windows(poly_seq, max(map(len, patterns.values())))
        .selectExpr(
            *POLYMER,
            f"stack({len(match_exprs)}, {', '.join(match_exprs)}) AS (motif, start_num, end_num)",
        )
        .filter("end_num IS NOT NULL")
    )


def find_frequent_trigrams(
    poly_seq: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Find monomer trigrams with a relative frequency of at least `1 / support_denominator`, using exact counts."""
    trigrams = aggregate(
        build_sliding_windows(poly_seq, 3).filter("at_2 IS NOT NULL"),
        ["concat_ws('-', at_0.mon_id, at_1.mon_id, at_2.mon_id) AS triple"],
        "count(*) AS occurrences",
    )
    trigrams, metrics = Scratch(poly_seq.sparkSession, "triples").store_measured(
        trigrams, "sum(occurrences) AS total"
    )
    with_total = trigrams.selectExpr(
        "*", f"{metrics['total'] or 0}L AS total_occurrences"
    )
    return with_total.filter(
        f"occurrences * {support_denominator} >= total_occurrences"
    )


def check_weights(
    poly_seq: DataFrame, chem_comp: DataFrame, entity: DataFrame
) -> DataFrame:
    """Compare each polymer's stated weight with the weight computed from its sequence and its entry's components."""
    monomer_weights = aggregate(
        chem_comp,
        ["experiment_id", "upper(id) AS mon_id"],
        "min(formula_weight) AS weight",
    )
    computed_weights = aggregate(
        skew_join(
            count_monomers(poly_seq), monomer_weights, ["experiment_id", "mon_id"]
        ),
        POLYMER,
        "int(sum(residues)) AS sequence_length",
        "int(sum(if(weight IS NULL, residues, 0))) AS unweighed",
        f"""CASE WHEN count(weight) = count(*)
                 THEN sum(residues * weight) - {WATER_WEIGHT}D * (sum(residues) - 1) END AS computed_weight""",
    )
    stated_weights = _get_first_entity_value(entity, "formula_weight", "stated_weight")
    return computed_weights.join(stated_weights, POLYMER, "left").selectExpr(
        "*", "try_divide(stated_weight, computed_weight) AS weight_ratio"
    )


def cluster_entries_by_sequence(
    poly_seq: DataFrame, min_length: int = MIN_RELATED_LENGTH
) -> DataFrame:
    """Group entries into connected components linked by shared sequences.

    Entries that share a sequence are linked to the one with the smallest id rather than pairwise, so even a very
    common sequence adds only one edge per entry.
    """
    fingerprints_df = materialize(fingerprints(poly_seq), "fingerprints")
    eligible = fingerprints_df.filter(f"sequence_length >= {min_length}")
    hubs = aggregate(
        eligible, ["fingerprint"], "min(experiment_id) AS hub", "count(*) AS polymers"
    )
    edges = skew_join(
        eligible, hubs.filter("polymers > 1"), ["fingerprint"], "inner"
    ).select("experiment_id", "hub")
    clusters = connected_components(edges).withColumnRenamed("node", "experiment_id")
    return (
        fingerprints_df.select("experiment_id")
        .distinct()
        .join(clusters, "experiment_id", "left")
        .selectExpr(
            "experiment_id",
            "coalesce(component, experiment_id) AS cluster_id",
            "coalesce(component_size, 1) AS cluster_size",
        )
    )


def find_similar_sequences(
    poly_seq: DataFrame,
    threshold: float = 0.7,
    kmer_size: int = 5,
    min_length: int = MIN_RELATED_LENGTH,
) -> DataFrame:
    """Find pairs of distinct sequences whose k-mer sets have a Jaccard similarity of at least `threshold`.

    Sequences are deduplicated and identified by their smallest polymer key, so duplicates add no pairs.
    """
    deduplicated = aggregate(
        sequences(poly_seq).filter(
            f"array_size(monomers) >= {max(min_length, kmer_size)}"
        ),
        ["monomers"],
        "min(struct(experiment_id, entity_id)) AS key",
    )
    kmer = ", ".join(f"monomers[start + {offset}]" for offset in range(kmer_size))
    hashes = f"transform(sequence(0, array_size(monomers) - {kmer_size}), start -> xxhash64({kmer}))"
    return find_similar_sets(
        deduplicated.selectExpr("key", f"array_distinct({hashes}) AS tokens"), threshold
    ).selectExpr(
        "key_a.experiment_id AS experiment_a",
        "key_a.entity_id AS entity_a",
        "key_b.experiment_id AS experiment_b",
        "key_b.entity_id AS entity_b",
        "similarity",
    )


def _collect_positions(poly_seq: DataFrame, keys: list[str]) -> DataFrame:
    """Collect each group's sorted (`num`, upper-cased `mon_id`) structs as `own`, keeping the first stored per `num`."""
    valid_df = poly_seq.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in (*POLYMER, "num", "mon_id"))
    )
    collect_expr = "sort_array(collect_list(struct(num, seq_id IS NULL, seq_id, mon_id))) AS stored"
    dedup_expr = (
        "filter(stored, (item, place) -> NOT item.num <=> get(stored, place - 1).num)"
    )
    positions_expr = f"transform({dedup_expr}, item -> struct(item.num AS num, upper(item.mon_id) AS mon_id)) AS own"
    return aggregate(valid_df, keys, collect_expr).selectExpr(
        "* EXCEPT (stored)", positions_expr
    )


def _get_first_entity_value(entity: DataFrame, column: str, name: str) -> DataFrame:
    return aggregate(
        entity,
        ["experiment_id", "id AS entity_id"],
        f"min_by({column}, seq_id) AS {name}",
    )
