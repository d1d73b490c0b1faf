import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ridelens.checkpoints import scratch_path
from ridelens.llm.token_counts import PrefixCounts, count_tokens
from ridelens.llm.token_files import WordEncoder, open_shard, read_token_files, write_token_files
from tests.llm.rows import ODD, documents

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

PARTS = ["a", "B", "I'm", "word", "The", "é", "é", "J̌", ".", ",", " ", "   ", "\n", "'s", "3", "½", "!", "_",
         "<s>", "<|endoftext|>", "Σ", "İ", "中", "🙂", "▁", "\x1f", "unbelievable"]


def odd_strings(count):
    """Made-up strings that mix spaces, marks, accents and special tokens."""
    pick = random.Random(5)
    return ["".join(pick.choices(PARTS, k=pick.randrange(14))) for _ in range(count)]


@pytest.fixture(scope="module")
def counter():
    with open(PIECES, "rb") as file:
        return PrefixCounts(file.read())


def test_counts_equal_the_library(counter):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for text in odd_strings(3000):
        assert counter.count(text) == len(library.encode(text)), repr(text)


def test_every_prefix_has_its_own_count(counter):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    text = "The internationalisation  of “tokens”\n\tcosts 12.5% (roughly)."
    table = counter.table(text)
    assert table.tolist() == [len(library.encode(text[:i])) for i in range(len(text) + 1)]
    for budget in range(25):
        assert counter.fitting(text, budget) == max(i for i, n in enumerate(table) if n <= budget)


def test_count_tokens_on_odd_rows(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    found = count_tokens(documents(spark, ODD, extra=True), PIECES, limit=50).collect()
    want = [(i, len((t or "").encode()), n := len(library.encode(t or "")), n > 50) for i, t in ODD]
    assert sorted((tuple(r)[:4] for r in found), key=str) == sorted(want, key=str)
    assert count_tokens(documents(spark, []), PIECES).count() == 0


def test_word_encoder_equals_the_library():
    with open(WORDS, "rb") as file:
        encoder = WordEncoder(file.read())
    library = Tokenizer.from_file(WORDS)
    texts = odd_strings(3000)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, encoder.dtype).tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark):
    library = Tokenizer.from_file(WORDS)
    folder = scratch_path(spark, "token-files-test")
    rows = [r for r in ODD if r[0] != 5]
    shards = write_token_files(documents(spark, rows, extra=True), WORDS, folder, end_id=2, sequence_length=64, shards=3)
    found = {r.doc_id: tuple(r)[1:] for r in read_token_files(shards, folder).collect()}
    start, everything = 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert found[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        everything += ids
    # Sequences and masks alone give the same ids, in order.
    read = []
    for shard in shards.orderBy("shard").collect():
        table = open_shard(pa.fs.LocalFileSystem(), f"{folder}/{shard.path}".removeprefix("file://")).read_all()
        assert table.schema.field("ids").type.list_size == 64
        ids, mask = (np.array(table.column(c).to_pylist()).ravel() for c in ("ids", "mask"))
        read += ids[mask].tolist()
    assert read == everything


def test_token_files_of_an_empty_table(spark):
    folder = scratch_path(spark, "token-files-test")
    shards = write_token_files(documents(spark, []), WORDS, folder, end_id=2)
    assert shards.count() == 0 and read_token_files(shards, folder).count() == 0
