"""Merkle trees over a text's paragraphs and sections: equal roots mean equal texts, and other branches show edits.

A **paragraph** is a line. A **section** ends after an empty line, and also after about every eighth paragraph as
chosen by its hash, so that long runs are split in a way that an insertion elsewhere does not shift. The leaves are
a paragraph's **sentences**, so that an edit leaves most of even a one-paragraph text recognizable.

A tree is a struct of the `root` and the `sections`. Each section has its `hash`, the number of its `first` paragraph
and its `paragraphs`, and each of those its `hash` and the hashes of its `sentences`. All hashes are SHA-256 in hex.
A sentence's goes into its paragraph's in full, but only its first 64 bits are kept, so that trees stay small.
Everything is computed by built-in expressions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hashes below this one, an eighth of all, end a section.
_SECTION_END = "2"
# The marks that end a sentence, in their Latin and their East Asian forms.
_SENTENCE_TERMINATORS = ".!?。！？"
_SENTENCE_PATTERN = f"[^{_SENTENCE_TERMINATORS}]++[{_SENTENCE_TERMINATORS}]*+|[{_SENTENCE_TERMINATORS}]++"
_LEAF_DIGITS = 16


def merkle_tree(text: Column | str) -> Column:
    """The tree of a whole text, of any length. Null counts as the empty text, which is one empty paragraph."""

    def leaves_of(line: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(line, F.lit(_SENTENCE_PATTERN), 0),
            lambda found: _hash_node("sentence", found),
        )

    def paragraph(leaves: Column) -> Column:
        shortened = F.transform(leaves, lambda leaf: F.substring(leaf, 1, _LEAF_DIGITS))
        return F.struct(
            _hash_children("paragraph", leaves).alias("hash"),
            shortened.alias("sentences"),
        )

    def sections_of(paragraphs: Column) -> Column:
        def ends_section(count: Column) -> Column:
            last = paragraphs[count - 1]
            return (
                (count == F.size(paragraphs))
                | (last["hash"] < _SECTION_END)
                | (F.size(last["sentences"]) == 0)
            )

        def section(first: Column, end: Column) -> Column:
            own = F.slice(paragraphs, first + 1, end - first)
            digest = _hash_children("section", own["hash"])
            return F.struct(
                digest.alias("hash"), first.alias("first"), own.alias("paragraphs")
            )

        return _let(
            F.filter(F.sequence(F.lit(1), F.size(paragraphs)), ends_section),
            lambda ends: F.transform(
                ends,
                lambda end, place: section(
                    F.nvl(F.get(ends, place - 1), F.lit(0)), end
                ),
            ),
        )

    def tree(sections: Column) -> Column:
        return F.struct(
            _hash_children("root", sections["hash"]).alias("root"),
            sections.alias("sections"),
        )

    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return _let(
        _let(
            F.transform(lines, lambda line: _let(leaves_of(line), paragraph)),
            sections_of,
        ),
        tree,
    )


def with_fingerprints(documents: DataFrame) -> DataFrame:
    """Add or replace `tree`, and its root as `fingerprint`. Every row gives one row, and only its `text` counts."""
    return documents.withColumn("tree", merkle_tree("text")).withColumn(
        "fingerprint", F.col("tree.root")
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """1 for equal roots, and else the share of two trees' distinct leaves that both have."""

    def shared(ours: Column, theirs: Column) -> Column:
        return F.try_divide(
            2 * F.size(F.array_intersect(ours, theirs)), F.size(ours) + F.size(theirs)
        )

    def leaves(of: Column) -> Column:
        return F.array_distinct(
            F.flatten(F.flatten(of["sections"]["paragraphs"])["sentences"])
        )

    overlap = _let(
        leaves(tree),
        lambda ours: _let(leaves(other), lambda theirs: shared(ours, theirs)),
    )
    return F.when(tree["root"] == other["root"], 1.0).otherwise(
        F.nvl(overlap, F.lit(0.0))
    )


def locate_edits(
    before: DataFrame, after: DataFrame, by_sentence: bool = False
) -> DataFrame:
    """The paragraphs that only one of two versions of a document has, from tables of `doc_id` and `tree`.

    Returns `doc_id`, `change` ("removed" or "added"), and the numbers from 0 of the `section` and the `paragraph`
    in the version that has it. Only trees with differing roots are opened, and in them only differing sections.
    `by_sentence` opens the differing paragraphs too, and gives a row to each differing `sentence` of theirs.

    What has merely moved is no edit, and a document that one table lacks is added or removed as a
    whole. Several rows with one id count as one version with all their paragraphs; rows without one are ignored.
    """

    def unmatched(nodes: DataFrame) -> DataFrame:
        equals = "OVER (PARTITION BY doc_id, hash)"
        return nodes.selectExpr(
            "*", f"min(change) {equals} = max(change) {equals} AS differs"
        ).filter("differs")

    old, new = (
        trees.selectExpr(
            "doc_id", f"'{change}' AS change", "tree.root AS hash", "tree.sections"
        )
        for trees, change in ((before, "removed"), (after, "added"))
    )
    roots = (
        old.union(new)
        .filter("doc_id IS NOT NULL")
        .dropDuplicates(["doc_id", "change", "hash"])
    )
    opened = unmatched(roots).selectExpr(
        "doc_id", "change", "posexplode(sections) AS (section, node)"
    )
    paragraphs = unmatched(opened.selectExpr("* EXCEPT (node)", "node.*")).selectExpr(
        "doc_id",
        "change",
        "section",
        "first",
        "posexplode(paragraphs) AS (place, node)",
    )
    edited = unmatched(
        paragraphs.selectExpr(
            "doc_id", "change", "section", "first + place AS paragraph", "node.*"
        )
    )
    where = "doc_id", "change", "section", "paragraph"
    if not by_sentence:
        return edited.select(*where)
    return unmatched(
        edited.selectExpr(*where, "posexplode(sentences) AS (sentence, hash)")
    ).select(*where, "sentence")


def _hash_node(level: str, content: Column) -> Column:
    """The level is hashed too, so that no paragraph can pass for a section."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _hash_children(level: str, children: Column) -> Column:
    return _hash_node(level, F.array_join(children, ""))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute a value once, however often and in whatever lambda the body uses it."""
    return F.transform(F.array(value), body)[0]
