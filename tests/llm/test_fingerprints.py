import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from cifhouse.llm.fingerprints import (
    tree_similarity,
    locate_edits,
    merkle_tree,
    with_fingerprints,
)
from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    uses_python_udf,
)

LINES = [f"line {number}" for number in range(200)]


def reference_root_hash(text: str | None) -> str:
    def hash_node(level: str, content: str) -> str:
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for line in (text or "").split("\n"):
        sentences = filter(None, re.split("(?<=[.!?。！？])(?![.!?。！？])", line))
        paragraph_hash = hash_node(
            "paragraph",
            "".join(hash_node("sentence", sentence) for sentence in sentences),
        )
        sections[-1] += paragraph_hash
        if not line or paragraph_hash[0] in "01":
            sections.append("")
    return hash_node(
        "root",
        "".join(
            hash_node("section", child_hashes)
            for child_hashes in sections
            if child_hashes
        ),
    )


def test_edge_cases_match_reference_without_python_udfs(odd_documents):
    fingerprinted_df = with_fingerprints(odd_documents)
    assert to_multiset(fingerprinted_df, "doc_id", "fingerprint") == Counter(
        (i, reference_root_hash(text)) for i, text, _ in make_edge_case_rows()
    )
    assert not uses_python_udf(fingerprinted_df)


def test_root_hashes_match_only_for_identical_texts(spark):
    texts = [
        "",
        "\n",
        "\n\n",
        "a",
        "a\n",
        "\na",
        "a\nb",
        "b\na",
        "a\n\nb",
        "a b",
        "a\r\nb",
    ]
    texts += [".", "..", "a.b", "a. b", "a.\nb", "?!a", "🙂。漢字！", "x." * 50_000]
    root_hashes = to_multiset(
        with_fingerprints(create_documents_df(spark, texts * 2)), "fingerprint"
    )
    assert len(root_hashes) == len(texts) and root_hashes == {
        (reference_root_hash(text),): 2 for text in texts
    }


def test_similarity_is_fraction_of_shared_sentences(spark):
    cases = [
        ("a\nb", "a\nb", 1),
        (None, "", 1),
        ("a\nb", "a\nc", 0.5),
        ("a\n\nb", "c\n\nd", 0),
        ("", "\n", 0),
    ]
    cases += [
        ("One. Two! Three? Four.", "One. Two! Drei? Four.", 0.75),
        ("一。二。", "一。三。", 0.5),
    ]
    pairs = spark.createDataFrame(
        [case[:2] for case in cases], "one string, other string"
    )
    similarities = pairs.select(
        tree_similarity(merkle_tree("one"), merkle_tree("other"))
    ).collect()
    assert [row[0] for row in similarities] == [case[2] for case in cases]


def test_insertion_changes_only_surrounding_sections(spark):
    texts = ["\n".join(LINES), "\n".join([*LINES[:3], "new", *LINES[3:]])]
    old_hashes, new_hashes = (
        set(row[0])
        for row in create_documents_df(spark, texts)
        .select(merkle_tree("text")["sections"]["hash"])
        .collect()
    )
    assert len(old_hashes) > 10 and len(old_hashes - new_hashes) == 1


def test_locates_edits_by_paragraph(spark):
    edited_lines = [*LINES[:50], "inserted", *LINES[50:120], "changed", *LINES[121:]]
    before = with_fingerprints(
        create_documents_df(spark, ["\n".join(LINES), "same", "gone\nfor good"])
    )
    after = with_fingerprints(
        create_documents_df(spark, ["\n".join(edited_lines), "same"])
    )
    assert to_multiset(
        locate_edits(before, after), "doc_id", "change", "paragraph"
    ) == Counter(
        [
            (0, "added", 50),
            (0, "added", 121),
            (0, "removed", 120),
            (2, "removed", 0),
            (2, "removed", 1),
        ]
    )


def test_locates_edits_by_sentence(spark):
    before = with_fingerprints(
        create_documents_df(spark, ["Title\nOne. Two. Three. Four."])
    )
    after = with_fingerprints(
        create_documents_df(spark, ["Title\nOne. Three. Two. Vier. Five."])
    )
    edits = locate_edits(before, after, by_sentence=True)
    assert to_multiset(edits, "change", "paragraph", "sentence") == Counter(
        [("removed", 1, 3), ("added", 1, 3), ("added", 1, 4)]
    )


def test_locate_edits_merges_duplicate_ids_and_ignores_null_ids(odd_documents):
    fingerprinted_df = with_fingerprints(odd_documents.filter(F.length("text") < 1000))
    edits = locate_edits(
        fingerprinted_df,
        fingerprinted_df.filter(
            "doc_id IS NOT NULL AND NOT startswith(text, 'the same id')"
        ),
    )
    assert to_multiset(edits) == {(1, "removed", 0, 0): 1}


def test_empty_input_returns_no_rows(no_documents):
    fingerprinted_df = with_fingerprints(no_documents)
    assert (
        fingerprinted_df.collect()
        == locate_edits(fingerprinted_df, fingerprinted_df).collect()
        == []
    )
