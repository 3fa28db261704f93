import hashlib

from pyspark.sql.functions import col

from slicepost.llm.fingerprints import (
    fingerprint_documents,
    tree_similarity,
    locate_edits,
    merkle_tree,
)
from tests.llm.corpora import EDGE_CASE_ROWS, counted, documents, generate_text
from tests.support import get_executed_plan

TEXT = "One. Two!\nThree.\n\nFour? Five.\nSix."


def test_merkle_root_hashes_sections_paragraphs_and_sentences(spark):
    def hash_node(node, depth=0):
        content = (
            node
            if isinstance(node, str)
            else "".join(hash_node(child, depth + 1) for child in node)
        )
        return hashlib.sha256(f"{depth}:{content}".encode()).hexdigest()

    expected_tree = [
        [["One. ", "Two!\n"], ["Three.\n\n"]],
        [["Four? ", "Five.\n"], ["Six."]],
    ]
    result = fingerprint_documents(documents(spark, [(1, TEXT)]))
    assert result.first().fingerprint == hash_node(expected_tree)
    assert "Python" not in get_executed_plan(
        result
    ) and "Exchange" not in get_executed_plan(result)


def test_fingerprints_match_only_for_identical_texts(spark):
    long_text = "\n".join(generate_text(line, 20) + "." for line in range(8_000))
    similar_texts = [
        TEXT,
        TEXT,
        TEXT + "\n",
        "\n" + TEXT,
        TEXT.replace("\n\n", "\n"),
        long_text,
        long_text[:-1] + "!",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(similar_texts), (50, "x" * 1_000_000)]
    actual = (
        fingerprint_documents(documents(spark, rows))
        .select("doc_id", "fingerprint")
        .collect()
    )
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    pairs = {
        (text or "", row.fingerprint)
        for (_, text), row in zip(rows, actual, strict=True)
    }
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )


def test_tree_similarity_is_fraction_of_shared_nodes(spark):
    pairs = [
        (TEXT, TEXT),
        (TEXT, TEXT.replace("Six", "6")),
        (TEXT, "Other."),
        (None, ""),
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    trees_df = pairs_df.select(
        merkle_tree("one").alias("one"), merkle_tree("other").alias("other")
    )
    actual = trees_df.select(tree_similarity(col("one"), col("other"))).collect()
    assert [value for (value,) in actual] == [1.0, 9 / 13, 0.0, 1.0]


def test_locate_edits_reports_added_and_removed_sentences(spark):
    before = [
        (1, TEXT),
        (2, TEXT),
        (2, TEXT),
        (3, "Gone."),
        (4, None),
        (None, "Skipped."),
    ]
    after = [(1, TEXT.replace("Five.", "5. New.")), (2, TEXT), (4, "")]
    assert sorted(
        counted(locate_edits(documents(spark, before), documents(spark, after)))
    ) == [
        (1, "added", 1, 0, 1),
        (1, "added", 1, 0, 2),
        (1, "removed", 1, 0, 1),
        (3, "removed", 0, 0, 0),
    ]


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        fingerprint_documents(empty_df).count()
        == locate_edits(empty_df, empty_df).count()
        == 0
    )
