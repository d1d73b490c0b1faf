"""Byte-level BPE: texts to token ids by a file of ranked byte strings, and back.

A list of tokens is what merging gives for a text just when each two that
stand side by side are what merging gives for those two together. So no merging
of whole texts is needed: take the longest token that fits behind the one
before, shorten it while it does not, and step back where nothing fits. A place
once left behind is never tried again, so the work grows with the text's length.

Tokens are byte strings. The automaton that finds the longest one works on
characters, so bytes are mapped to the 256 characters of Latin-1.
"""

from __future__ import annotations

import base64
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.texts import text_pieces, utf8

#: The pattern whose matches are encoded one by one, as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPLIT = regex.compile(SPLIT_PATTERN)

#: White space as tiktoken has it. No match of the pattern goes on over the start of one of these words.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORDS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

#: Words whose ids a worker keeps, and the longest it keeps, in characters.
KEPT_WORDS, KEPT_CHARS = 200_000, 32

#: Pairs of tokens for which a worker remembers how much of the second may follow the first.
KEPT_PAIRS = 1 << 18


def read_ranks(ranks_file: bytes) -> dict[bytes, int]:
    """The tokens of a vocabulary file and their ranks, which are their ids too."""
    lines = map(bytes.split, ranks_file.splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class BytePairs:
    """The ids of any text under a vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        if missing := [b for b in range(256) if bytes([b]) not in self.ranks]:
            raise ValueError(f"the vocabulary lacks the byte(s) {missing}")
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._never = max(self.tokens) + 1
        self._sizes = {rank: len(token) for token, rank in self.ranks.items()}
        self._width = max(self._sizes.values())
        self._longest = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self._longest.add_word(token.decode("latin-1"), rank)
        self._longest.make_automaton()
        self._words = _KeptWords(self._encode_word)
        self._longest_fit = lru_cache(KEPT_PAIRS)(self._longest_fit)
        self._start = lru_cache(None)(self._start)
        self._halves = lru_cache(None)(self._halves)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, special strings in it read as ordinary text."""
        return np.frombuffer(b"".join(map(self._words.__getitem__, _WORDS.findall(text))), np.int32)

    def _pieces(self, word: str) -> list[str]:
        """The matches of the split pattern, letters and numbers being what tiktoken takes for them."""
        new = set() if word.isascii() else _recent_characters().intersection(word)
        if not new:
            return _SPLIT.findall(word)
        plain = word.translate({ord(c): _stand_in(c) for c in new})
        return [word[m.start():m.end()] for m in _SPLIT.finditer(plain)]

    def merge(self, text: bytes, down_to: int = 1) -> list[int]:
        """Ids by the definition: join the neighbours of lowest rank, the first of equals, until none join."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > down_to:
            ranks = [self.ranks.get(a + b, self._never) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            if ranks[at] == self._never:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def _halves(self, token: int) -> tuple[int, ...]:
        """The two tokens that merging joins last to get this one; one or none for a byte, more if it never gets it."""
        return tuple(self.merge(self.tokens[token], down_to=2)) if len(self.tokens[token]) > 1 else ()

    def _fits(self, left: int | None, right: int) -> bool:
        """Whether merging leaves these two tokens as they are; None stands for the start of the word.

        Goes back in time from the finished tokens: whichever was joined later
        comes apart first. The two are wrong if what meets at their border at
        any time would have been joined before that.
        """
        if len(self._halves(right)) > 2:
            return False
        before = self._never
        while left is not None:
            if self.ranks.get(self.tokens[left] + self.tokens[right], before) < before:
                return False
            ends, starts = self._halves(left), self._halves(right)
            if ends and (not starts or left > right):
                before, left = left, ends[1]
            elif starts:
                # Of equal pairs the first is joined first, and the border lies before this one.
                before, right = right + 1, starts[0]
            else:
                break
        return True

    def _longest_fit(self, left: int | None, token: int | None) -> int | None:
        """The longest token that ``token`` begins with and that may follow ``left``, itself included."""
        while token is not None and not self._fits(left, token):
            token = self._start(token)
        return token

    def _encode_word(self, word: str) -> bytes:
        """The ids of a word as 32-bit integers."""
        # A word of known letters, with or without a space before it, is a match of its own.
        if not (word.isalpha() or word[0] == " " and word[1:].isalpha()):
            pieces = self._pieces(word)
            if len(pieces) > 1:
                return b"".join(map(self._words.__getitem__, pieces))
        return array("i", self._encode_piece(word.encode())).tobytes()

    def _encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        text, width, sizes, start = piece.decode("latin-1"), self._width, self._sizes, self._start
        longest, longest_fit = self._longest.iter_long, self._longest_fit
        taken: list[int | None] = [None]
        left_behind: set[int] = set()
        # Every byte is a token, so there is a longest one at each place.
        at, token = 0, next(longest(text[:width]))[1]
        while True:
            token = longest_fit(taken[-1], token)
            while token is not None and at + sizes[token] in left_behind:
                token = longest_fit(taken[-1], start(token))
            if token is None:
                left_behind.add(at)
                last = taken.pop()
                at -= sizes[last]
                token = start(last)
                continue
            taken.append(token)
            at += sizes[token]
            if at == len(text):
                return taken[1:]
            token = next(longest(text[at:at + width]))[1]

    def _start(self, token: int) -> int | None:
        """The longest other token that ``token`` begins with."""
        text = self.tokens[token]
        return next((self.ranks[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ranks), None)


class _KeptWords(dict):
    """Ids by word, found where missing. Long words are not kept; of the others, those used lately."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode
        self._earlier: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self._earlier.get(word) or self._encode(word)
        if len(word) <= KEPT_CHARS:
            if len(self) >= KEPT_WORDS:
                self._earlier = dict(self)
                self.clear()
            self[word] = ids
        return ids


@lru_cache(1)
def _recent_characters() -> frozenset[str]:
    """Letters and numbers that the pattern library knows but older tables of Unicode do not."""
    unknown = "".join(c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn")
    return frozenset(regex.findall(r"[\p{L}\p{N}]", unknown))


@lru_cache(1 << 15)
def _stand_in(character: str) -> str:
    """A letter, digit or sign for a character, whichever tiktoken takes it for."""
    ranks = {bytes([i]): i for i in range(256)}
    for sign in "a0":
        library = tiktoken.Encoding("probe", pat_str=SPLIT_PATTERN, special_tokens={},
                                    mergeable_ranks=ranks | {(sign + character).encode(): 256})
        if library.encode_ordinary(sign + character) == [256]:
            return sign
    return "#"


@lru_cache(2)
def _byte_pairs(ranks_file: bytes) -> BytePairs:
    return BytePairs(read_ranks(ranks_file))


@lru_cache(2)
def _tokens(ranks_file: bytes) -> pa.Array:
    """The byte string of each id, null where there is none."""
    ranks = read_ranks(ranks_file)
    tokens = dict(zip(ranks.values(), ranks, strict=True))
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.large_binary())


def _shared(frame: DataFrame, ranks_path: str):
    """The vocabulary file as a broadcast; some megabytes, whatever the corpus."""
    with open(ranks_path, "rb") as file:
        return frame.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(documents: DataFrame, ranks_path: str) -> DataFrame:
    """The token ids of every text.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not read.
    Returns ``doc_id`` and ``ids``, an array of ints, for each row, repeated ones
    included. A null or empty text has no ids; a null ``doc_id`` stays null.
    """
    file = _shared(documents, ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _byte_pairs(file.value)
        for batch in batches:
            for piece in text_pieces(batch):
                ids = [codec.encode(text.as_py() or "") for text in piece.column("text")]
                bounds = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                found = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), found], ["doc_id", "ids"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to ``doc_id`` and ``ids``; null ids give none.

    An id that the vocabulary lacks raises an error.
    """
    file = _shared(encoded, ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(file.value)
        for batch in batches:
            ids = batch.column("ids")
            spelt = tokens.take(ids.flatten())
            if spelt.null_count:
                raise ValueError("the vocabulary lacks some of the ids")
            # The tokens lie one after the other, so a text's bytes run from its first token to the next text's.
            data, starts = utf8(spelt)
            sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
            bounds = starts[np.cumsum(np.concatenate([[0], sizes]))]
            decoded = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded.cast(pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")
