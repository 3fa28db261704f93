from collections import Counter

from slicepost.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from tests.llm.corpora import EDGE_CASE_ROWS, counted, documents, generate_text
from tests.support import get_executed_plan

# Synthetic benchmark items.
QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market by the old mill with {3} and buys {4} baskets there."
    " They go back the same way. How many {5} has {6} walked in all?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", 12, "miles", "Alice"
)
SHORT_ITEM = "which of these planets has the longest day?"
PLAIN_ITEM = generate_text("item", 40)
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (2, SHORT_ITEM),
    (3, PLAIN_ITEM),
    (3, PLAIN_ITEM),
    (4, None),
    (5, "yes"),
]

CASES = [
    (BENCHMARK_ITEM, "verbatim"),
    (BENCHMARK_ITEM.upper().replace(" ", " | "), "verbatim"),
    (SHORT_ITEM, "verbatim"),
    (" ".join(PLAIN_ITEM.split()[20:33]), "verbatim"),
    (" ".join(PLAIN_ITEM.split()[20:32]), None),
    (
        QUESTION_TEMPLATE.format("Noor", "2.5", "km", "Émile", "seven", "km", "Noor"),
        "reparameterised",
    ),
    (
        QUESTION_TEMPLATE.format("Noor", 4, "km", "Omar", 4, "km", "Noor"),
        "reparameterised",
    ),
    (QUESTION_TEMPLATE.format("Noor", 4, "km", "Omar", 9, "km", "Petra"), None),
    (QUESTION_TEMPLATE.format("Noor", 4, "km", "Noor", 9, "km", "Noor"), None),
    (QUESTION_TEMPLATE.format("Noor", 4, "km", "Omar", 9, "kg", "Noor"), None),
    ("yes", None),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def test_flags_verbatim_and_reparameterised_leaks(at_any_size, spark):
    rows = [
        (n, f"{generate_text(n, 30)} x {text} x {generate_text(-n, 5)}")
        for n, (text, _) in enumerate(CASES)
    ]
    result = flag_contamination(documents(spark, rows), benchmark(spark))
    expected = [
        (n, bool(leak), int(bool(leak)), leak) for n, (_, leak) in enumerate(CASES)
    ]
    assert sorted(counted(result)) == expected
    assert not any(
        operator in get_executed_plan(result)
        for operator in ("Python", "Arrow", "NestedLoop")
    )


def test_edge_case_rows_are_flagged_independently_on_full_text(at_any_size, spark):
    contaminated_rows = [
        (904, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (8, f"{generate_text(0, 100_000)} {SHORT_ITEM}"),
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    expected = [(doc_id, False) for doc_id, _ in EDGE_CASE_ROWS] + [
        (doc_id, True) for doc_id, _ in contaminated_rows
    ]
    flagged_df = flag_contamination(docs_df, benchmark(spark))
    assert counted(flagged_df, "doc_id", "contaminated") == Counter(expected)
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert (clean_df.columns, counted(clean_df)) == (
        docs_df.columns,
        counted(documents(spark, EDGE_CASE_ROWS)),
    )


def test_shared_template_does_not_cause_match_fan_out(spark):
    items = [
        (n, QUESTION_TEMPLATE.format("Ann", n, "m", "Bo", n + 1, "m", "Ann"))
        for n in range(300)
    ]
    leaks_df = find_leaks(
        documents(spark, [(1, items[200][1])]), benchmark(spark, items)
    )
    assert (200, True, True) in counted(leaks_df, "item_id", "verbatim", "consistent")
    assert leaks_df.count() <= 3


def test_flags_short_items_and_unsegmented_scripts(spark):
    # The benchmark items and the documents built from them are synthetic.
    items = [
        "Who wrote Pride and Prejudice?",
        "小明每天早上从家里走到学校需要多少分钟？",
        "りんごをみっつかうとぜんぶでいくらになりますか",
        "แม่น้ำสายใดยาวที่สุดในประเทศไทย",
        "Why not?",
    ]
    cases = [
        ("quiz: who wrote pride and prejudice, and when", "verbatim"),
        (f"请回答{items[1][:-1]}并说明理由", "verbatim"),
        (f"quiz{items[2]}こたえ", "verbatim"),
        (f"คำถาม{items[3]}ครับ", "verbatim"),
        ("Who wrote Sense and Sensibility?", None),
        ("who wrote pride and", None),
        ("小明每天早上喝一杯牛奶然后看报纸", None),
        ("Why not?", None),
    ]
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    flagged_df = flag_contamination(docs_df, benchmark(spark, list(enumerate(items))))
    expected = [(n, leak) for n, (_, leak) in enumerate(cases)]
    assert sorted(counted(flagged_df, "doc_id", "leak")) == expected


def test_reports_all_duplicate_and_nested_items(at_any_size, spark):
    nested_item = " ".join(PLAIN_ITEM.split()[10:30])
    items_df = benchmark(spark, [(1, PLAIN_ITEM), (2, PLAIN_ITEM), (3, nested_item)])
    docs_df = documents(spark, [(1, PLAIN_ITEM), (2, f"x y {PLAIN_ITEM}")])
    assert counted(flag_contamination(docs_df, items_df), "doc_id", "n_items") == {
        (1, 3): 1,
        (2, 3): 1,
    }
    leaks_df = find_leaks(docs_df, items_df).filter("document.doc_id = 2")
    actual = leaks_df.select(
        "item_ids", "first_token", "last_token", "verbatim"
    ).collect()
    expected_spans = [([1, 2], 2, 41), ([3], 12, 31)]
    assert sorted(map(tuple, actual)) == [
        (*span, verbatim) for span in expected_spans for verbatim in (False, True)
    ]


def test_slot_consistency_is_checked_per_item_when_windows_are_shared(spark):
    items_df = benchmark(
        spark, [(1, BENCHMARK_ITEM), (2, BENCHMARK_ITEM.split(" They")[0])]
    )
    texts = [
        QUESTION_TEMPLATE.format("Noor", 4, "km", "Omar", 9, "km", name)
        for name in ("Noor", "Petra")
    ]
    docs_df = documents(spark, enumerate(texts))
    assert counted(flag_contamination(docs_df, items_df), "doc_id", "n_items") == {
        (0, 2): 1,
        (1, 1): 1,
    }
    assert drop_contaminated(docs_df, items_df).count() == 0


def test_numeric_only_item_is_not_treated_as_template(spark):
    items = [(1, " ".join(map(str, range(20))))]
    docs_df = documents(
        spark, [(1, " ".join(map(str, range(50, 70)))), (2, items[0][1])]
    )
    flagged_df = flag_contamination(docs_df, benchmark(spark, items))
    assert counted(flagged_df, "doc_id", "contaminated") == {
        (1, False): 1,
        (2, True): 1,
    }


def test_handles_empty_input(spark):
    assert flag_contamination(documents(spark, []), benchmark(spark)).count() == 0
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
        ).count()
        == 1
    )
