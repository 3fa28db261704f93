"""Merkle fingerprints of documents, in built-in functions only.

A text is a list of sections, which end at blank lines. A section is a list of paragraphs, which
end at line breaks, and a paragraph's leaves are its sentences. Every part keeps its separator, so
two roots are equal exactly when their texts are, and an edit changes only the branch above it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    struct,
    transform,
)

from slicepost.llm.corpus import select_texts

# From the root down: each level, and the pattern that cuts the level above into its parts.
_TREE_LEVELS = (
    ("section", r"(?s).+?(?:\n\r?\n[\r\n]*+|\z)"),
    ("paragraph", r"[^\n]++\n*+|\n++"),
    ("sentence", r"[^.!?。]++[.!?。\s]*+|[.!?。\s]++"),
)


def merkle_tree(text: Column | str) -> Column:
    """The tree of a text: a SHA-256 ``digest`` and the ``children``, which are trees again.

    Null is the empty text, whose root has no children.
    """
    return _build_node(coalesce(text, lit("")), 0)


def tree_similarity(tree: Column, other: Column) -> Column:
    """The share of their distinct nodes that two trees have in common: 1 only for equal texts."""
    both = array(_collect_digests(tree), _collect_digests(other))
    return _let(
        both,
        lambda sets: 2 * size(array_intersect(sets[0], sets[1])) / size(flatten(sets)),
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, its root as ``fingerprint``, and its whole ``tree``.

    Rows are independent: repeated rows and null ids are returned like any other, null text counts
    as empty, texts of any length are hashed whole, and other columns are ignored.
    """
    trees = select_texts(docs).select("doc_id", merkle_tree("text").alias("tree"))
    return trees.select("doc_id", col("tree.digest").alias("fingerprint"), "tree")


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """The sentences by which two versions of a corpus differ, matched by ``doc_id``.

    ``change`` is ``removed`` or ``added``, and ``section``, ``paragraph`` and ``sentence`` number
    the place in that version from 0. Only branches whose digest the other version lacks are
    opened, so a part that merely moved or is repeated is no edit. Rows without an id are skipped.
    """
    removed, added = (
        fingerprint_documents(docs).select(
            "doc_id", lit(change).alias("change"), "tree"
        )
        for docs, change in ((before, "removed"), (after, "added"))
    )
    nodes = removed.union(added).filter("doc_id IS NOT NULL").repartition("doc_id")
    path = ["doc_id", "change"]
    for level, _ in _TREE_LEVELS:
        nodes = _filter_differing_nodes(nodes).select(
            *path, posexplode("tree.children").alias(level, "tree")
        )
        path.append(level)
    return _filter_differing_nodes(nodes).select(*path)


def _filter_differing_nodes(nodes: DataFrame) -> DataFrame:
    twins = Window.partitionBy("doc_id", "tree.digest")
    one_sided = F.min("change").over(twins) == F.max("change").over(twins)
    return nodes.withColumn("differs", one_sided).filter("differs")


def _build_node(text: Column, depth: int) -> Column:
    def digest(content: Column) -> Column:
        # The depth keeps a leaf from ever passing for an inner node.
        return sha2(concat(lit(f"{depth}:"), content), 256).alias("digest")

    if depth == len(_TREE_LEVELS):
        return struct(digest(text))
    parts = regexp_extract_all(text, lit(_TREE_LEVELS[depth][1]), 0)
    return _let(
        transform(parts, lambda part: _build_node(part, depth + 1)),
        lambda nodes: struct(
            digest(array_join(nodes["digest"], "")), nodes.alias("children")
        ),
    )


def _collect_digests(tree: Column) -> Column:
    levels = [array(tree)]
    for _ in _TREE_LEVELS:
        levels.append(flatten(levels[-1]["children"]))
    return array_distinct(concat(*(nodes["digest"] for nodes in levels)))


def _let(value: Column, use) -> Column:
    """Compute ``value`` once, however often ``use`` refers to it."""
    return transform(array(value), lambda bound: use(bound))[0]
