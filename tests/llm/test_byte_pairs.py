import os
import random

import pytest
import tiktoken

from ridelens.llm.byte_pairs import SPLIT_PATTERN, BytePairs, decode_ids, encode_texts, read_ranks
from tests.llm.rows import ODD, documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

#: Letters of several scripts, digits, contractions and white space; then characters whose kind
#: newer and older tables of Unicode see differently.
PARTS = ["a", "e", "th", "ing", " ", "  ", "\n", " \n ", "中", "文", "한", "ा", "🙂", "é", "0", "12", "½", "'", "s", "'ll",
         "!", "_", "\x1c", "\x85", "\xa0", "<|endoftext|>", "\U00010940", "\u088f", "\U00011de1"]


@pytest.fixture(scope="module")
def codec():
    with open(RANKS, "rb") as file:
        return BytePairs(read_ranks(file.read()))


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def test_ids_equal_the_library(codec, library):
    pick = random.Random(4)
    for _ in range(4000):
        text = "".join(pick.choices(PARTS, k=pick.randrange(30)))
        ids = codec.encode(text).tolist()
        assert ids == library.encode_ordinary(text), repr(text)
        assert b"".join(map(codec.tokens.get, ids)) == text.encode()


def test_long_words_without_a_break(codec, library):
    pick = random.Random(5)
    for text in ("".join(pick.choices("abcdefgh", k=30_000)), "a" * 30_000, "中文" * 10_000, "ab" * 10_000):
        assert codec.encode(text).tolist() == library.encode_ordinary(text)


def test_a_token_that_merging_never_gives():
    # "abc" is a token, but neither "ab" nor "bc" is, so merging only gives it for a text that is just that.
    ranks = {bytes([i]): i for i in range(256)} | {b"abc": 256, b"xa": 257, b"cx": 258, b"xx": 259}
    codec = BytePairs(ranks)
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ("abc", "xabc", "abcx", "xxabcxx", "xxx", "xxxx abc"):
        assert codec.encode(text).tolist() == library.encode_ordinary(text)


def test_tables_of_texts(spark, library):
    rows = decode_ids(encode_texts(documents(spark, ODD, extra=True), RANKS), RANKS).collect()
    want = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in ODD]
    assert sorted(((r.doc_id, r.ids, bytes(r.decoded)) for r in rows), key=str) == sorted(want, key=str)
    assert encode_texts(documents(spark, []), RANKS).count() == 0
