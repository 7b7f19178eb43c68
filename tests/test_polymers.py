"""Test that segment-based results match whole-chain results regardless of segment boundaries."""

import random
import re

import pytest

from cifhouse.analytics import polymers
from cifhouse.sources.dataset import SCHEMAS
from tests.support.plans import get_executed_plan

RNG = random.Random(4)
CHAINS = ["".join(RNG.choices("AB", k=RNG.randint(1, 9))) for _ in range(300)]


@pytest.fixture
def poly_seq(spark, monkeypatch):
    monkeypatch.setattr(polymers, "SEGMENT_BITS", 2)
    rng = random.Random(5)
    rows = [
        (0, "1AAA", str(entity_id), monomer, num, "n")
        for entity_id, chain in enumerate(CHAINS)
        for monomer, num in zip(
            chain, sorted(rng.sample(range(-9, 15), len(chain))), strict=True
        )
    ]
    return spark.createDataFrame(rows, SCHEMAS["bronze_entity_poly_seq"])


def test_fingerprints_are_equal_iff_sequences_are_equal(poly_seq):
    rows = polymers.fingerprints(poly_seq).collect()
    chain_fingerprints = {(CHAINS[int(row.entity_id)], row.fingerprint) for row in rows}
    assert (
        len(chain_fingerprints)
        == len(set(CHAINS))
        == len({row.fingerprint for row in rows})
    )
    assert sorted(row.sequence_length for row in rows) == sorted(map(len, CHAINS))


def test_finds_motifs_across_segment_boundaries(poly_seq):
    matches = polymers.find_motifs(
        poly_seq, {"AB[AB]A": "a !a a|b a", "B": "B"}
    ).collect()
    expected = [
        (str(entity_id), pattern)
        for entity_id, chain in enumerate(CHAINS)
        for pattern in ("AB[AB]A", "B")
        for _ in re.finditer(f"(?={pattern})", chain)
    ]
    assert sorted((row.entity_id, row.motif) for row in matches) == sorted(expected)


def test_duplicate_positions_keep_first_stored_monomer(spark):
    monomers = [
        (7, "ALA", 1),
        (3, "gly", 1),
        (None, "ARG", 1),
        (1, None, 2),
        (9, "SER", 2),
        (2, "VAL", None),
    ]
    rows = [
        (seq_id, "1AAA", "1", mon_id, num, "y") for seq_id, mon_id, num in monomers * 2
    ]
    poly_seq = spark.createDataFrame(rows, SCHEMAS["bronze_entity_poly_seq"])
    assert sorted(
        (row.num, row.mon_id) for row in polymers.positions(poly_seq).collect()
    ) == [(1, "GLY"), (2, "SER")]
    assert polymers.sequences(poly_seq).first().monomers == ["GLY", "SER"]


@pytest.mark.parametrize("assemble", [polymers.sequences, polymers.segments])
def test_chains_are_assembled_in_one_shuffle(poly_seq, assemble):
    chains_df = assemble(poly_seq)
    chains_df.collect()
    plan = get_executed_plan(chains_df)
    assert plan.count("Exchange") == 1 and "SortAggregate" not in plan
