import pytest

from evenkeel.llm import decontamination, queries
from evenkeel.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from evenkeel.llm.tables import BENCHMARK, DOCUMENTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sample_data_dir

# A synthetic benchmark question.
QUESTION_TEMPLATE = (
    "{0} walks {4} to the market, where {1} sells {5} pears to {2}. "
    "How far is {3} from home after carrying half of the pears back for {6}?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Ada", "Bo", "Ada", "Ada", "3 km", "12", "2 km"
)
SHORT_BENCHMARK_ITEM = "which river feeds the salt lake"


@pytest.fixture
def benchmark(spark):
    rows = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, SHORT_BENCHMARK_ITEM),
        (3, "too short"),
        (4, None),
        (None, ""),
    ]
    items_df = spark.createDataFrame(rows, BENCHMARK.schema).coalesce(1)
    return with_conflicting_columns(items_df, "code", "doc_id")


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_detects_copies_and_variants_without_false_positives(
    spark, benchmark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", broadcast_rows)
    passages = [
        BENCHMARK_ITEM,
        BENCHMARK_ITEM.upper().replace(" ", " \n").replace(",", " — "),
        QUESTION_TEMPLATE.format(
            "Jo Ann", "Émile", "Jo Ann", "Jo Ann", "7.5 miles", "forty two", "4miles"
        ),
        " ".join(BENCHMARK_ITEM.split()[5:22]),
        f"“{SHORT_BENCHMARK_ITEM}”",
        QUESTION_TEMPLATE.format("Cy", "Di", "Ed", "Flo", "5 km", "5", "5 hours"),
        " ".join(BENCHMARK_ITEM.split()[:9]),
        " ".join(reversed(BENCHMARK_ITEM.split())),
        "too short",
    ]
    texts = [
        f"{generate_text(50, n)} {passage} {generate_text(50, n)}"
        for n, passage in enumerate(passages)
    ]
    leaks = sorted(find_leaks(make_documents(spark, texts), benchmark).collect())
    assert [
        (row.doc_id, row.item_id, row.coverage, row.reparameterised) for row in leaks
    ] == [
        (0, 1, 1.0, False),
        (1, 1, 1.0, False),
        (2, 1, 1.0, True),
        (3, 1, 17 / 30, False),
        (4, 2, 1.0, False),
    ]


def test_detects_copy_when_leading_name_follows_capitalized_word(spark):
    item = "Ada keeps bees on the roof, so where does Ada go when the roof is being mended?"
    benchmark = spark.createDataFrame([(1, item)], BENCHMARK.schema).coalesce(1)
    assert drop_contaminated(
        make_documents(spark, [f"Exercise: {item}"]), benchmark
    ).isEmpty()


def test_handles_edge_case_rows_and_long_texts(spark, benchmark):
    words = SHORT_BENCHMARK_ITEM.split()
    clean = [
        *EDGE_CASE_TEXTS,
        " ".join(words[:3]),
        " ".join(words[3:]),
        "twice",
        "twice",
    ]
    contaminated = [
        f"{generate_text(300_000, 1)} {BENCHMARK_ITEM}",
        BENCHMARK_ITEM,
        BENCHMARK_ITEM,
        f"{BENCHMARK_ITEM} {SHORT_BENCHMARK_ITEM} {BENCHMARK_ITEM}",
    ]
    df = make_documents(spark, clean + contaminated, ids=[None, 1, 1] * 5)
    df = with_conflicting_columns(df, "coverage", "item_id", "slots")
    decontaminated = drop_contaminated(df, benchmark).collect()
    assert sorted(decontaminated, key=str) == sorted(
        df.collect()[: len(clean)], key=str
    )
    flagged = flag_contaminated(df, benchmark).collect()
    assert sorted(row.n_items for row in flagged) == [0] * len(clean) + [1, 1, 1, 2]
    assert all(
        row.coverage == row.contaminated == (row.text in contaminated)
        for row in flagged
    )


def test_empty_tables(spark, benchmark):
    df = make_documents(spark, [BENCHMARK_ITEM])
    assert drop_contaminated(df, benchmark.limit(0)).collect() == df.collect()
    assert flag_contaminated(df.limit(0), benchmark).collect() == []
    assert (
        find_leaks(
            make_documents(spark, [None]), benchmark.filter("item_id = 4")
        ).collect()
        == []
    )


def test_contamination_query_matches_substring_search(spark):
    sf_dir = sample_data_dir("sf0.01")
    items = [row.text for row in BENCHMARK.read(spark, sf_dir).collect()]
    texts = collect_ordered_by_id(DOCUMENTS.read(spark, sf_dir), "text")
    expected = [any(item in text for item in items) for text in texts]
    assert any(expected)
    assert (
        collect_ordered_by_id(
            queries.benchmark_contamination(spark, sf_dir), "contaminated"
        )
        == expected
    )
