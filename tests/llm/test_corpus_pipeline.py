import json

import pytest
from pyspark.sql.functions import assert_true, lit

import corpus_pipeline
from evenkeel.execution import session_default
from evenkeel.llm import bpe, settings
from evenkeel.llm.frames import materialize
from evenkeel.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import add_parquet_file, make_dataframe

# Synthetic benchmark item, IP address and insult.
BENCHMARK_ITEM = (
    "Which of the 9 lamps in the long hall did Ada light before the rain began to fall?"
)
IP_ADDRESS = "192.0.2.44"
INSULT = "grox"


@pytest.fixture(autouse=True)
def secret(spark):
    with session_default(spark, settings.SECRET_SETTING, "made-up secret"):
        yield


@pytest.fixture
def corpus(tmp_path) -> str:
    texts = [generate_text(100, n) + f" {INSULT}" * (n >= 100) for n in range(140)]
    labels = [{"doc_id": n, "toxic": int(n >= 100)} for n in range(130)]
    long_text = generate_text(30_000, 500)
    texts += [
        texts[0],
        long_text,
        f"{long_text} again",
        f"{generate_text(50, 501)} {BENCHMARK_ITEM}",
        f"write to {IP_ADDRESS}",
    ]
    rows = [
        {"doc_id": n, "text": text, "n_chars": len(text)}
        for n, text in enumerate(texts)
    ]
    add_parquet_file(tmp_path, DOCUMENTS, rows)
    add_parquet_file(tmp_path, LABELS, labels)
    add_parquet_file(tmp_path, BENCHMARK, [{"item_id": 0, "text": BENCHMARK_ITEM}])
    return str(tmp_path)


def test_applies_all_stages_and_keeps_clean_documents(spark, corpus):
    vocabulary = bpe.read_vocabulary(settings.rank_file_path())
    rows = sorted(bpe.decode(corpus_pipeline.run(spark, corpus), vocabulary).collect())
    assert [row.doc_id for row in rows] == [*range(100), 141, 144]
    assert [row.text for row in rows[:100]] == [
        generate_text(100, n) for n in range(100)
    ]
    assert rows[-1].text.startswith("write to ") and IP_ADDRESS not in rows[-1].text
    for row in rows:
        assert row.lossless and row.decoded.decode() == row.text
        assert (row.n_tokens, row.n_chars) == (len(row.token_ids), len(row.text))


def test_stages_preserve_edge_case_rows_and_extra_columns(spark, corpus):
    duplicate = {"doc_id": 2, "text": "twice"}
    input_rows = [
        {},
        {"doc_id": 1, "text": ""},
        duplicate,
        duplicate,
        {"text": "no id"},
    ]
    extra_cols = [
        "score",
        "gain_bytes",
        "fingerprint",
        "contaminated",
        "pii_kinds",
        "decoded",
    ]
    df = input_df = with_conflicting_columns(
        make_dataframe(spark, DOCUMENTS, input_rows), *extra_cols
    )
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        df = materialize(stage(spark, df, corpus), name)
    rows = sorted(df.collect(), key=lambda row: row.text)
    assert [row[:2] for row in rows] == [(1, ""), (None, "no id"), (2, "twice")]
    assert all(
        row.lossless and row[name] == f"own {name}"
        for row in rows
        for name in extra_cols
    )


def test_resumes_after_failure_and_restarts_on_new_input(
    spark, corpus, tmp_path, monkeypatch
):
    work_dir, calls = tmp_path / "work", []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id >= 143")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        return docs.filter(
            assert_true(lit(len(calls) > 2), "cut off for the test").isNull()
        )

    def run_and_get_ids():
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(spark, corpus, str(work_dir)).collect()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="cut off for the test"):
        run_and_get_ids()
    assert run_and_get_ids() == run_and_get_ids() == [143, 144] and calls == [
        "first",
        "second",
        "second",
    ]
    assert [
        json.loads(path.read_text())["n_rows"] for path in work_dir.glob("*/*.json")
    ] == [2, 2]
    add_parquet_file(tmp_path, DOCUMENTS, [{"doc_id": 200, "text": "new"}])
    assert run_and_get_ids() == [143, 144, 200] and calls[3:] == ["first", "second"]


def test_empty_tables_produce_empty_result(spark, tmp_path):
    for table in (DOCUMENTS, LABELS, BENCHMARK):
        add_parquet_file(tmp_path, table, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
