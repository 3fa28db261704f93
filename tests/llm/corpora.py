"""Test data for the corpus tests. All texts, names, numbers and insults are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": "ka lo mi ta ne su ri pa ko hu".split(),
    "bb": "str ung sch ich berg wald zw eit pf au".split(),
    "cc": "жи во ра ско ня ту ле ще до ми".split(),
}

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    block bucket cell count digest document found hash item key kept label length rank score
    sketch spans tree words
""".split()

# Null and empty texts, duplicate rows, different texts with the same ID, and null IDs.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "\0"),
    (904, "one two 𝒱 é"),
    (904, "one two 𝒱 é"),
    (904, "another text"),
    (None, "no id at all"),
    (None, None),
    (-(2**63), "the first id"),
]


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object) -> str:
    words = text.split()
    for position in positions:
        words[position] = f"edit{tag}x{position}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang])`` rows, adding conflicting column names."""
    rows = [(*row, None)[:3] for row in rows]
    column_types = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    data_columns = {
        name: pa.array([r[i] for r in rows], column_types[name])
        for i, name in enumerate(column_types)
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table({**extra_columns, **data_columns})).coalesce(
        2
    )


def counted(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
