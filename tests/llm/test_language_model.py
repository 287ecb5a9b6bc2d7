import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from evenkeel.llm import language_model, queries
from evenkeel.llm.kernels import model_files
from evenkeel.llm.kernels.elias_fano import EliasFano
from evenkeel.llm.kernels.trie import GAIN, PRIOR
from evenkeel.llm.tables import DOCUMENTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sample_data_dir


class ReferenceModel:
    """Unvectorised, counter-based n-gram model with the same smoothing as the model under test."""

    def __init__(self, texts, order):
        self.order = order
        self.grams = Counter()
        self.contexts = Counter()
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.grams[context[start:], word] += 1
                    self.contexts[context[start:]] += 1
        self.vocabulary = [word for context, word in self.grams if not context]

    def events(self, text):
        tokens = (
            [None] * (self.order - 1) + (text or "").encode().lower().split() + [None]
        )
        ends = range(self.order - 1, len(tokens))
        return [
            (tuple(tokens[end - self.order + 1 : end]), tokens[end]) for end in ends
        ]

    def unigram(self, word):
        return (self.grams[(), word] + 1) / (
            self.contexts[()] + len(self.vocabulary) + 1
        )

    def probability(self, context, word):
        weights = {context[-n:]: GAIN ** (n - 1) for n in range(1, self.order)}
        ngram_count = sum(
            weight * self.grams[suffix, word] for suffix, weight in weights.items()
        )
        context_count = sum(
            weight * self.contexts[suffix] for suffix, weight in weights.items()
        )
        return (PRIOR * self.unigram(word) + ngram_count) / (PRIOR + context_count)

    def check(self, row, text):
        ngrams = self.events(text)
        assert row.n_tokens == len(ngrams)
        assert row.n_known == sum(self.grams[(), word] > 0 for _, word in ngrams)
        unigram_score = sum(math.log10(self.unigram(word)) for _, word in ngrams)
        assert row.base_score == pytest.approx(unigram_score, rel=1e-9, abs=1e-8)
        exact_score = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        assert row.score == pytest.approx(exact_score, abs=len(ngrams) / 2048)


@settings(deadline=None)
@given(st.lists(st.integers(0, 200) | st.integers(0, 2**62), min_size=1, max_size=300))
def test_elias_fano_round_trip_and_search(numbers):
    values = np.sort(numbers)
    encoded = EliasFano.of(values)
    assert encoded.at(np.arange(len(values))).tolist() == values.tolist()
    targets = np.concatenate([values, values + 1, [0, 2**62 + 9]])
    start = len(values) // 3
    indices = encoded.find(
        targets, np.full(len(targets), start), np.full(len(targets), len(values))
    )
    assert ((indices >= start) == np.isin(targets, values[start:])).all()
    assert (values[indices] == targets)[indices >= 0].all()


def test_elias_fano_is_compact_and_loads_zero_copy(tmp_path):
    values = np.cumsum(np.random.default_rng(0).integers(0, 64, 100_000))
    model_files.save(str(tmp_path / "coded"), EliasFano.of(values))
    assert 8 * (tmp_path / "coded").stat().st_size < 9 * len(values)
    allocated_before = pa.total_allocated_bytes()
    mapped = EliasFano(*model_files.load(str(tmp_path / "coded")))
    assert (
        pa.total_allocated_bytes() <= allocated_before
        and not mapped.lows.flags.writeable
    )
    assert (mapped.at(np.arange(len(values))) == values).all()


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceModel([generate_text(200, seed) for seed in range(5)], order=3)
    for context in [
        (None, None),
        (None, b"ba"),
        (b"ba", b"ba"),
        (b"ba", b"new"),
        (b"new", b"de"),
    ]:
        probabilities = [
            model.probability(context, word) for word in [*model.vocabulary, b"new"]
        ]
        assert sum(probabilities) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "shard_tokens"), [(1, 9000), (2, 10**6), (3, 3000), (4, 9000)]
)
def test_scores_match_reference_across_shard_sizes(spark, order, shard_tokens):
    texts = EDGE_CASE_TEXTS * 2 + [generate_text(90, seed) for seed in range(40)]
    texts += ["ba " * 9000, generate_text(20_000, 1)]
    df = with_conflicting_columns(
        make_documents(spark, texts), "learn", "place", "score", "shard"
    )
    scores_df, n_train_tokens = language_model.train_and_score(
        df, col("doc_id") % 3 > 0, order=order, shard_tokens=shard_tokens
    )
    model = ReferenceModel([text for n, text in enumerate(texts) if n % 3], order)
    rows = sorted(scores_df.collect())
    assert n_train_tokens == model.contexts[()] and len(rows) == len(texts)
    for row, text in zip(rows, texts):
        model.check(row, text)


def test_multi_stage_shuffle_matches_single_stage_scores(spark, monkeypatch):
    ids = [-(2**63), 2**63 - 1, *range(3000)]
    df = make_documents(
        spark, [generate_text(20, seed) for seed in range(len(ids))], ids
    )
    single_stage_df, _ = language_model.train_and_score(df, col("doc_id") % 2 == 0)
    monkeypatch.setattr(language_model, "FAN_OUT", 3)
    multi_stage_df, _ = language_model.train_and_score(
        df, col("doc_id") % 2 == 0, shard_tokens=6000
    )
    assert get_physical_plan(multi_stage_df).count("Exchange") == 6
    assert sorted(multi_stage_df.collect()) == sorted(single_stage_df.collect())
    assert collect_ordered_by_id(single_stage_df, "doc_id") == sorted(ids)


def test_frequent_bigrams_do_not_skew_shards(spark):
    texts = [
        generate_text(300, seed).replace(" ", " of the ") for seed in range(60)
    ] + ["la " * 20_000]
    df = language_model._select_texts(make_documents(spark, texts), lit(True))
    layout, _ = language_model._plan_layout(df, order=3, shard_tokens=5000)
    shard_sizes = np.bincount(layout.shards(layout.grams_of(pa.array(texts))[0]))
    assert len(shard_sizes) > 10 and shard_sizes.max() < 1.5 * shard_sizes.mean()


def test_saved_model_reproduces_scores(spark, tmp_path):
    df = make_documents(
        spark, [generate_text(100, seed) for seed in range(30)] + EDGE_CASE_TEXTS
    )
    model_dir = str(tmp_path / "kept model")
    language_model.train_and_score(
        df.filter("doc_id < 20"), lit(True), model_dir, shard_tokens=300
    )
    expected_df, _ = language_model.train_and_score(df, col("doc_id") < 20)
    assert collect_ordered_by_id(
        language_model.score(df, model_dir), "score"
    ) == collect_ordered_by_id(expected_df, "score")
    with pytest.raises(FileExistsError):
        language_model.train_and_score(df, lit(True), model_dir)


def test_handles_duplicate_rows_null_ids_and_empty_training_set(spark):
    df = make_documents(spark, ["a b", "a b", "a c", "a b"], ids=[1, 1, 1, None])
    scores_df, n_train_tokens = language_model.train_and_score(df, col("doc_id") == 1)
    rows = scores_df.collect()
    assert n_train_tokens == 9 and sorted(
        Counter(row.score for row in rows).values()
    ) == [1, 3]
    assert [row.doc_id for row in rows if not row.learned] == [None]

    scores_df, n_train_tokens = language_model.train_and_score(df, lit(False))
    assert (
        n_train_tokens == 0
        and [row[2:] for row in scores_df.collect()] == [(3, 0, 0, 0)] * 4
    )
    assert language_model.train_and_score(df.limit(0), lit(True))[0].isEmpty()


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark):
    texts = collect_ordered_by_id(
        DOCUMENTS.read(spark, sample_data_dir("sf0.001")), "text"
    )
    held_out = [zlib.crc32(b"%d" % n) % 7 == 2 for n in range(len(texts))]
    model = ReferenceModel(
        [text for text, is_held_out in zip(texts, held_out) if not is_held_out], order=3
    )
    rows = sorted(
        queries.language_model_scores(spark, sample_data_dir("sf0.001")).collect()
    )
    assert [row.held_out for row in rows] == held_out
    assert {row.train_tokens for row in rows} == {model.contexts[()]}
    for row, text in zip(rows, texts):
        model.check(row, text)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
