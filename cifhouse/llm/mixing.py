"""Mix sources to target weights, interleaved so that any contiguous range approximates those weights.

Each source's documents are reshuffled every epoch, concatenated and split into **blocks** with a fixed word count.
The mix is a sequence of **slots**, one per block. Slot `i` of `n` maps to the point `i * step % n`, where `step / n`
is close to the inverse golden ratio (0.618). This is a low-discrepancy permutation: every value occurs once, and any
run of points is evenly spread. A slot is assigned to the source whose cumulative range contains its point, and a
source's k-th slot holds its k-th block. Each source therefore meets its target to the word, evenly across the mix.

Everything runs as joins, windows and aggregations. No source has to fit in a single task, and there is no limit on
the number of sources.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cifhouse.llm.columns import flatten_struct
from cifhouse.llm.totals import with_range_partitions, with_running_totals, with_row_ids
from cifhouse.operators.grouping import aggregate
from cifhouse.runtime.scratch import Scratch

GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2
# Bin size used to turn the range join between points and sources into an equi-join.
_CELL_POINTS = 1024


@dataclass(frozen=True)
class MixPlan:
    """The sampling and ordering plan for a data mix.

    Attributes:
        documents: Each input row as the struct `document`, with its `row_id`, `source` and `size`.
        sources: Each `source` with its `source_size` and `target`.
        pieces: The document spans that make up the mix. Each takes `words` words of document `row_id`, starting at
            `first_word`, and places them at `slot_offset` in `slot` as part of the source's `epoch`. Only a
            source's last block can be partial.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return every input row with `size`, `source_size`, `target` and `taken` (words used, including repeats)."""
        words_used = aggregate(self.pieces, ["row_id"], "sum(words) AS taken")
        doc_usage = (
            _join_sources(self.documents, self.sources)
            .join(words_used, "row_id", "left")
            .fillna({"taken": 0})
        )
        return flatten_struct(
            doc_usage, "document", "size", "source_size", "target", "taken"
        )

    def whole_documents(self) -> DataFrame:
        """Return the mix as unsplit input rows, one for each epoch that samples at least half of a document.

        Each partition is a random subset of the mix, sorted by slot.
        """
        epoch_usage = aggregate(
            self.pieces,
            ["row_id", "epoch"],
            "sum(words) AS taken",
            "min(struct(slot, slot_offset)) AS place",
        )
        selected = self.documents.join(epoch_usage, "row_id").filter(
            "2 * taken >= size"
        )
        return selected.sortWithinPartitions("place").select("document.*")


def plan_mix(
    documents: DataFrame,
    size: Column,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `total_share` times the corpus size, allocated across sources by weight.

    Each source is capped at `max_epochs` times its own size, and any shortfall is redistributed to the others by
    weight. The result is deterministic for a given input and seed, regardless of partitioning.

    A null source is treated as a regular source. Sources without a positive weight and rows with a null or zero size
    contribute nothing. Long documents span multiple blocks. Duplicate rows and rows without a `doc_id` count as
    separate documents. Other columns are passed through, and an empty input produces an empty mix.

    Args:
        documents: Rows with `doc_id` and `source`.
        size: Size of each row in words or tokens.
        weights: Rows with `source` and `weight`. Multiple weights for the same source are summed.
        total_share: Size of the mix relative to the corpus size.
        max_epochs: Maximum number of times a document may be used.
        block_words: Number of words per block.
        seed: Shuffle seed. Determines document order, and therefore which documents are dropped or repeated.
    """
    if total_share < 0 or max_epochs < 0 or block_words < 1:
        raise ValueError(
            "Shares and epochs cannot be negative, and a block has at least one word"
        )
    scratch = Scratch(documents.sparkSession, "mix")
    columns = [
        F.struct("*").alias("document"),
        "source",
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    ]
    indexed_docs = with_row_ids(documents.select(*columns), scratch)
    sources, totals = scratch.store_measured(
        _with_slots(
            _compute_source_targets(
                indexed_docs, weights, total_share, max_epochs, scratch
            ),
            block_words,
        ),
        "sum(slots) AS slots",
    )
    num_partitions = (
        2
        ** int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ).bit_length()
    )
    spans = _split_into_blocks(
        indexed_docs, sources, block_words, seed, num_partitions
    ).join(
        _schedule_slots(sources, totals["slots"] or 0, num_partitions),
        ["first_point", "block"],
    )
    return MixPlan(
        indexed_docs,
        sources,
        spans.select("slot", "slot_offset", "row_id", "epoch", "first_word", "words"),
    )


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    sources = documents.selectExpr("source IS NULL AS is_null", "source").distinct()
    sort_keys = ["is_null", "source"]
    ranked = with_running_totals(
        with_range_partitions(
            sources, sort_keys, Scratch(documents.sparkSession, "sources")
        ),
        [],
        sort_keys,
        rank="1",
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        F.expr(f"int(rank % {len(weight_cycle)})")
    ]
    return ranked.select("source", weight.alias("weight"))


def find_golden_step(num_slots: int) -> int:
    """Find the step near `num_slots * GOLDEN_FRACTION`, coprime to `num_slots`, whose multiples spread most evenly.

    Smaller terms in the continued fraction of `step / num_slots` give a more even spread.
    """

    def sum_partial_quotients(step: int) -> int:
        total, dividend = 0, num_slots
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total

    ideal_step = round(num_slots * GOLDEN_FRACTION)
    candidates = sorted(
        range(max(ideal_step - 100, 1), ideal_step + 100),
        key=lambda step: abs(step - ideal_step),
    )
    return min(
        (step for step in candidates if math.gcd(step, num_slots) == 1),
        key=sum_partial_quotients,
    )


def _compute_source_targets(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_epochs: float,
    scratch: Scratch,
) -> DataFrame:
    """Compute each source's `source_size` and its `target` by water-filling: `min(cap, scale * weight)`.

    When sources are sorted by weight per word, the capped ones come last. Any other cutoff between uncapped and
    capped sources underestimates the scale, so the correct scale is the maximum over all cutoffs.
    """
    size_rows = documents.selectExpr("source", "size", "0D AS weight")
    weight_rows = weights.selectExpr(
        "source", "bigint(NULL) AS size", "double(weight) AS weight"
    )
    totals = aggregate(
        size_rows.union(weight_rows),
        ["source"],
        "sum(size) AS source_size",
        "greatest(sum(weight), 0) AS weight",
    )
    corpus_sources = totals.filter("source_size IS NOT NULL").selectExpr(
        "*",
        f"if(weight > 0, source_size * {float(max_epochs)}D, 0) AS cap",
        "if(weight > 0 AND source_size > 0, weight / source_size, double('inf')) AS demand",
    )
    sources = with_range_partitions(corpus_sources, ["demand", "source"], scratch)
    total_size, total_cap = sources.selectExpr(
        "nvl(sum(source_size), 0)", "nvl(sum(cap), 0)"
    ).first()
    scale = f"try_divide({total_share * total_size - total_cap}D + cap_before + cap, weight_before + weight)"
    totals = with_running_totals(
        sources, [], ["demand", "source"], cap_before="cap", weight_before="weight"
    )
    scale = totals.selectExpr(f"greatest(max({scale}), 0)").first()[0]
    return sources.selectExpr("*", f"least(cap, {scale}D * weight) AS target")


def _with_slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's `quota` in whole words, its number of `slots`, and the `first_point` of its point range."""
    quotas = sources.selectExpr(
        "*",
        "least(bigint(round(target)), floor(cap)) AS quota",
        f"(quota + {block_words - 1}) DIV {block_words} AS slots",
    )
    source_ranges = with_running_totals(
        quotas, [], ["demand", "source"], first_point="slots"
    )
    return source_ranges.select(
        "source", "source_size", "target", "quota", "slots", "first_point"
    )


def _schedule_slots(
    sources: DataFrame, num_slots: int, num_partitions: int
) -> DataFrame:
    """Assign each `slot` to a source, keyed by `first_point`, and add its rank within that source as `block`."""
    points = sources.sparkSession.range(num_slots).selectExpr(
        "id AS slot",
        f"bigint(CAST(id AS decimal(19)) * {find_golden_step(num_slots)} % {num_slots}) AS point",
        f"point DIV {_CELL_POINTS} AS cell",
    )
    cells_expr = f"sequence(first_point DIV {_CELL_POINTS}, (first_point + slots - 1) DIV {_CELL_POINTS})"
    source_ranges = sources.filter("slots > 0").selectExpr(
        "first_point", "slots", f"explode({cells_expr}) AS cell"
    )
    assigned = points.join(source_ranges, "cell").filter(
        "point >= first_point AND point < first_point + slots"
    )
    partitioned = assigned.selectExpr(
        "first_point", "slot", f"slot DIV {num_slots // num_partitions + 1} AS part"
    )
    return with_running_totals(partitioned, ["first_point"], ["slot"], block="1").drop(
        "part"
    )


def _split_into_blocks(
    documents: DataFrame,
    sources: DataFrame,
    block_words: int,
    seed: int,
    num_partitions: int,
) -> DataFrame:
    """Shuffle each source per epoch and split it into blocks up to its quota, returning one row per document span."""
    eligible = _join_sources(documents.filter("size > 0"), sources.filter("quota > 0"))
    shuffled = eligible.selectExpr(
        "* EXCEPT (document)",
        "document.doc_id",
        "explode(sequence(0, (quota - 1) DIV source_size)) AS epoch",
    ).selectExpr(
        *("first_point", "source_size", "quota", "epoch", "row_id", "doc_id", "size"),
        f"xxhash64(doc_id, size, epoch, {seed}) AS draw",
        f"shiftright(draw, {65 - num_partitions.bit_length()}) AS part",
    )
    doc_ranges = with_running_totals(
        shuffled, ["first_point", "epoch"], ["draw", "doc_id", "row_id"], before="size"
    ).selectExpr(
        "*",
        "epoch * source_size + before AS start",
        "least(start + size, quota) AS stop",
    )
    spans = doc_ranges.filter("start < stop").selectExpr(
        "*",
        f"explode(sequence(start DIV {block_words}, (stop - 1) DIV {block_words})) AS block",
    )
    return spans.selectExpr(
        *("first_point", "block", "row_id", "epoch"),
        f"greatest(start - block * {block_words}, 0) AS slot_offset",
        f"greatest(block * {block_words} - start, 0) AS first_word",
        f"least(stop - start - first_word, {block_words} - slot_offset) AS words",
    )


def _join_sources(documents: DataFrame, sources: DataFrame) -> DataFrame:
    """Join documents to their sources using null-safe equality.

    Both sides are materialized, so Spark can broadcast a small sources table, or otherwise split skewed partitions.
    """
    renamed = sources.withColumnRenamed("source", "planned_source")
    return documents.join(renamed, F.expr("source <=> planned_source")).drop(
        "planned_source"
    )
