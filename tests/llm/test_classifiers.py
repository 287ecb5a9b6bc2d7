"""Toxicity and quality classifier tests: held-out accuracy, long texts, edge cases and sampling."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from evenkeel.llm import quality, queries, toxicity
from evenkeel.llm.kernels import compression, convnet
from evenkeel.llm.sampling import labelled_sample
from evenkeel.llm.tables import LABELS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sample_data_dir

# Synthetic insults.
INSULTS = ["grox", "zwarf", "quibling", "quibler", "quiblest", "quiblish"]


def insulting(seed: int) -> str:
    words = generate_text(80, seed).split() + random.Random(seed).choices(INSULTS, k=2)
    return " ".join(random.Random(seed).sample(words, len(words)))


def junk(seed: int) -> str:
    """Generate deliberately corrupted text."""
    return generate_text(80, seed).replace(" ", ["### ", " | ", "!! "][seed % 3])


def make_labelled_documents(spark, positives, negatives):
    labels = [1] * len(positives) + [0] * len(negatives)
    labels_df = spark.createDataFrame(
        [(n, v, v) for n, v in enumerate(labels)], LABELS.schema
    )
    return make_documents(spark, positives + negatives), labels_df


@pytest.fixture(scope="module")
def models(spark):
    clean = [generate_text(80, seed) for seed in range(1000, 1300)]
    toxic = list(map(insulting, range(100)))
    low_quality = list(map(junk, range(90)))
    return {
        toxicity: toxicity.fit(
            *make_labelled_documents(spark, toxic, clean + EDGE_CASE_TEXTS)
        ),
        quality: quality.fit(
            *make_labelled_documents(spark, clean, low_quality + EDGE_CASE_TEXTS),
            steps=200,
        ),
    }


def test_drops_only_toxic_texts_at_any_length(spark, models):
    long_text = generate_text(100_000, 7)
    toxic = [
        *map(insulting, range(200, 230)),
        f"{long_text} GROX, zwarf!",
        "you quiblorous quiblet",
    ]
    clean = [generate_text(80, seed) for seed in range(200, 230)] + [
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    df = with_conflicting_columns(
        make_documents(spark, toxic + clean), "score", "gain_bytes"
    )
    filtered_df = toxicity.drop_toxic(df, models[toxicity])
    assert sorted(filtered_df.collect()) == sorted(df.collect())[len(toxic) :]


def test_learns_rare_insult_alongside_common_ones():
    rare = [f"{generate_text(80, seed)} vlurk" for seed in range(500, 507)]
    toxic = [*map(insulting, range(300)), *rare]
    clean = [generate_text(80, seed) for seed in range(1000, 1600)]
    labels = np.repeat([1, 0], [len(toxic), len(clean)])
    model = compression.fit_model(
        pa.array(toxic + clean), labels, 1 / 3, toxicity.WINDOW_WORDS
    )
    scores = model.score(
        pa.array([f"{generate_text(80, 600)} vlurk", generate_text(80, 600)])
    ).field("score")
    assert (scores.to_numpy() >= toxicity.THRESHOLD).tolist() == [True, False]


def test_quality_score_separates_classes_without_truncating_text(spark, models):
    high_quality = [generate_text(80, seed) for seed in range(200, 230)] + [
        generate_text(100_000, 7)
    ]
    low_quality = [*map(junk, range(200, 230)), generate_text(3000, 1) + junk(1) * 400]
    scores = collect_ordered_by_id(
        quality.score(
            make_documents(spark, high_quality + low_quality), models[quality]
        ),
        "score",
    )
    assert (
        min(scores[: len(high_quality)]) > 0.9
        and max(scores[len(high_quality) :]) < quality.THRESHOLD
    )


@pytest.mark.parametrize("classifier", [toxicity, quality])
def test_scoring_preserves_edge_case_rows_and_extra_columns(spark, models, classifier):
    df = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS * 2, ids=[None, 1] * 7), "score", "lang"
    )
    scored_df = classifier.score(df, models[classifier])
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and scored_df.columns.count("score") == 1
    )
    rows = scored_df.collect()
    scores = {row.text: row.score for row in rows}
    assert len(rows) == 14 and scores[None] == scores[""]
    assert all(0 <= row.score == scores[row.text] <= 1 for row in rows)
    assert {row["_work"] for row in rows} == {"own _work"}
    assert classifier.score(df.filter("doc_id = 9"), models[classifier]).collect() == []


@pytest.mark.parametrize(
    ("classifier", "without_labels"), [(toxicity, 0.0), (quality, 0.5)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, classifier, without_labels):
    df, labels_df = make_labelled_documents(spark, [], ["a", "b", None])
    for train_labels_df, expected in [
        (labels_df, 0.2),
        (labels_df.limit(0), without_labels),
    ]:
        scored_df = classifier.score(df, classifier.fit(df, train_labels_df))
        assert collect_ordered_by_id(scored_df, "score") == pytest.approx(
            [expected] * 3
        )


def test_fits_with_one_example_per_class(spark):
    df, labels_df = make_labelled_documents(spark, ["grox"], [None])
    assert (
        len(
            set(
                collect_ordered_by_id(
                    toxicity.score(df, toxicity.fit(df, labels_df)), "score"
                )
            )
        )
        == 1
    )


def test_sample_is_bounded_and_independent_of_row_order(spark):
    df, labels_df = make_labelled_documents(
        spark, ["copy"] * 50, [generate_text(20, n) for n in range(200)] + ["x" * 9999]
    )
    invalid_df = spark.createDataFrame(
        [(None, 1, 1), (60, None, None), (61, 7, 7)], LABELS.schema
    )
    labels_df = with_conflicting_columns(
        labels_df.union(labels_df).union(invalid_df), "text", "label"
    )
    df = with_conflicting_columns(df.union(df), "label", "draw")
    sample = labelled_sample(df, labels_df, "toxic", max_rows=100, max_bytes=2000)
    assert sample.labels.sum() == 1 and sample.prior == 51 / 253
    assert 1900 < sum(map(len, sample.texts.to_pylist())) <= 2004
    assert (
        labelled_sample(df.repartition(5), labels_df, "toxic", 100, 2000).texts
        == sample.texts
    )
    assert len(labelled_sample(df, labels_df, "toxic", max_rows=3).texts) == 4


def test_chunks_cover_every_byte_ngram():
    def byte_ngrams(data):
        return {
            data[i : i + convnet.WIDTH] for i in range(len(data) - convnet.WIDTH + 1)
        }

    texts = [
        random.Random(n).randbytes(n).hex()[:n]
        for n in (0, 5, 133, 134, 261, 262, 1000)
    ]
    chunks = convnet.Chunks.of(pa.array(texts))
    assert np.bincount(chunks.owner, chunks.share) == pytest.approx(1)
    for n, text in enumerate(texts):
        text_chunks = [
            row.tobytes().rstrip(b"\xff") for row in chunks.rows[chunks.owner == n]
        ]
        assert set().union(*map(byte_ngrams, text_chunks)) == byte_ngrams(text.encode())


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1, 0])
    shapes = [param.shape for param in vars(convnet.Network.untrained(rng)).values()]
    weights = [rng.normal(0, 0.1, shape) for shape in shapes]
    texts = pa.array([generate_text(80, 1)[:130], junk(2)[:130]])

    def loss():
        probs = convnet.Network(*weights).probabilities(texts).to_numpy()
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    grads = convnet.Network(*weights).gradients(convnet.Chunks.of(texts).rows, labels)
    for weight, grad in zip(weights, grads):
        base_loss = loss()
        delta = rng.normal(0, 1e-8, weight.shape)
        weight += delta
        assert loss() - base_loss == pytest.approx(
            (grad * delta).sum(), rel=1e-3, abs=1e-14
        )


@pytest.mark.parametrize(
    ("query", "label", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 0.93),
        (queries.quality_scores, "quality", 0.95),
    ],
)
def test_queries_meet_held_out_accuracy(spark, query, label, accuracy):
    sf_dir = sample_data_dir("sf0.01")
    held_out_df = (
        query(spark, sf_dir)
        .filter("held_out")
        .join(LABELS.read(spark, sf_dir), "doc_id")
    )
    is_correct = (col("predicted") == col(label)).cast("int")
    assert held_out_df.agg(avg(is_correct)).first()[0] >= accuracy
