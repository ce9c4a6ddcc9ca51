"""Token ids against the tiktoken library, and exact round trips."""

import hashlib
import os
import random

import pytest
import tiktoken

from larder.llm.bpe import SPLIT_PATTERN, Merger, decode, encode, encode_texts, parse_ranks, token_digests


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(ranks_path):
    with open(ranks_path, "rb") as file:
        return parse_ranks(file.read())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_equals_the_library(ranks, library):
    rng, merger = random.Random(1), Merger(ranks)
    texts = ["", " ", "\n\n  x", "a" * 5000, "the" * 3000, "<|endoftext|>", "日本語 ñandú 🎉 x\x1c", "it's we'LL"]
    texts += ["".join(rng.choices("aabeth é.\n1", k=rng.randint(1, 300))) for _ in range(200)]
    assert [ids.tolist() for ids in encode_texts(texts, merger)] == [library.encode_ordinary(t) for t in texts]


def test_columns_and_odd_rows(spark, ranks_path, library):
    texts = [None, "", "some words here", "some words here", "x" * 20_000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    coded = decode(encode(docs, ranks_path), ranks_path).collect()
    for row in coded:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
    for row in token_digests(docs, ranks_path).collect():
        ids = library.encode_ordinary(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
    assert token_digests(docs.limit(0), ranks_path).collect() == []
