from __future__ import annotations

import base64
import os
import random

import pytest
import tiktoken
from llm_support import make_docs
from tokenizers import Tokenizer

from tallyspark.llm.bytebpe import Encoder, encode_documents, read_ranks, round_trip_digests
from tallyspark.llm.tokencount import count_tokens

# How the rank file's vocabulary splits a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path) -> tiktoken.Encoding:
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, read_ranks(ranks_path).splitlines())}
    return tiktoken.Encoding("trial", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_equals_the_library_and_decodes_back(ranks_path, library):
    rng = random.Random(5)
    parts = ["'", "s", "t", "re", "ll", " ", "  ", "\n", " ", "\x1c", "é", "中", "½", "🙂", "!", "a", "Z", "9", "\0", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(5000)]
    texts += ["", "a" * 5000, "ab" * 3000 + "!" * 3000, " " * 2000, "中" * 700]
    coder = Encoder(read_ranks(ranks_path))
    for text, ids in zip(texts, coder.encode_batch(texts), strict=True):
        assert ids == library.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()
        assert coder.offsets(ids)[-1] == len(text.encode())


def test_documents_are_encoded_whole(spark, ranks_path, library, odd_texts):
    docs = make_docs(spark, odd_texts)
    got = encode_documents(docs, ranks_path)
    assert got.columns == [*docs.columns, "token_ids"]
    assert {r.doc_id: r.token_ids for r in got.collect()} == {i: library.encode_ordinary(t or "") for i, t in enumerate(odd_texts)}
    digests = round_trip_digests(docs, ranks_path).select("doc_id", "encoded.n_tokens").collect()
    assert {r.doc_id: r.n_tokens for r in digests} == {i: len(library.encode_ordinary(t or "")) for i, t in enumerate(odd_texts)}
    assert encode_documents(docs.limit(0), ranks_path).count() == 0


def test_counts_come_from_the_cache_and_encode_only_misses(spark, scratch_dir, odd_texts):
    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), f"{scratch_dir}/cache"
    tokenizer = Tokenizer.from_file(path)
    texts = [*odd_texts, "before <|endoftext|> after"]
    expected = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)]
    for given in (odd_texts, texts, texts):
        got = count_tokens(make_docs(spark, given), path, cache, keep=["doc_id"]).collect()
        assert sorted(tuple(r) for r in got) == expected[: len(given)]
        assert spark.read.parquet(cache).count() == len({t or "" for t in given})
