import hashlib
import itertools
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from evenkeel.llm import bpe, queries, settings
from evenkeel.llm.kernels.merges import Vocabulary, encode_texts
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


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(settings.rank_file_path())


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    config = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("own", **config).encode_ordinary


@examples(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text("aab 'st\n\t\x1c\x85\u00a0é²1.🙂語", max_size=200),
        min_size=1,
        max_size=20,
    )
)
def test_encoding_matches_tiktoken(vocabulary, library_ids, texts):
    actual = encode_texts(pa.array(texts), vocabulary, bpe.SPLIT_PATTERN)
    assert actual.to_pylist() == list(map(library_ids, texts))


def test_unicode_pretokenization_matches_tiktoken(vocabulary, library_ids):
    characters = [chr(code) for code in range(0x34000) if not 0xD800 <= code <= 0xDFFF]
    texts = ["'s ".join(batch) for batch in itertools.batched(characters, 512)]
    actual = encode_texts(pa.array(texts), vocabulary, bpe.SPLIT_PATTERN).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, actual)
        if ids != library_ids(text)
    ] == []


@pytest.mark.parametrize("n_pieces", [1, 20])
def test_merges_lowest_rank_first_and_leftmost_on_ties(n_pieces):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"aa": 257,
        b"ab": 258,
    }
    texts = [f"aaabc{chr(65 + n)}" for n in range(n_pieces)]
    actual = encode_texts(pa.array(texts), Vocabulary(ranks), bpe.SPLIT_PATTERN)
    assert actual.to_pylist() == [[257, ord("a"), 256, 65 + n] for n in range(n_pieces)]


def test_edge_case_and_long_texts_round_trip(spark, vocabulary, library_ids):
    long_word = "".join(random.Random(1).choices("etaoinsh", k=60_000))
    texts = EDGE_CASE_TEXTS * 2 + [
        long_word,
        "a" * 30_001,
        " " * 9000,
        generate_text(50_000, 1),
        "<|endoftext|>",
    ]
    df = with_conflicting_columns(make_documents(spark, texts), "token_ids", "decoded")
    result_df = bpe.decode(bpe.encode(df, vocabulary), vocabulary)
    assert result_df.columns == df.columns and "Exchange" not in get_physical_plan(
        result_df
    )
    for row, text in zip(sorted(result_df.collect()), texts, strict=True):
        assert row.token_ids == library_ids(text or "")
        assert row.decoded == (text or "").encode()
    assert bpe.encode(df.filter("doc_id < 0"), vocabulary).collect() == []


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [([64, 65],), ([],), (None,), ([64, None],), ([-1],), ([10**6],)]
    df = spark.createDataFrame(rows, "token_ids array<int>").coalesce(1)
    decoded = [row.decoded for row in bpe.decode(df, vocabulary).collect()]
    assert decoded == [b"ab", b"", None, None, None, None]


def test_rank_file_must_cover_every_byte(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every single byte"):
        bpe.read_vocabulary(str(tmp_path / "ranks"))


def test_token_checksums_query_matches_tiktoken(spark, library_ids):
    sf_dir, expected = sample_data_dir("sf0.01"), []
    for doc_id, text in enumerate(
        collect_ordered_by_id(DOCUMENTS.read(spark, sf_dir), "text")
    ):
        ids = library_ids(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        checksums = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        expected.append((doc_id, len(ids), *checksums))
    result_df = queries.token_checksums(spark, sf_dir)
    assert (
        get_physical_plan(result_df).count("run(coalesce(") == 1
    ), "the texts are encoded once"
    assert (
        get_physical_plan(result_df).count("ArrowEvalPython") == 1
    ), "the ids stay in one worker"
    assert sorted(result_df.collect()) == expected
