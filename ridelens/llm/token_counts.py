"""Token counts of a text and of all its prefixes.

A SentencePiece BPE vocabulary has, for every prefix of a text, exactly one
piece that can end it: the piece that leaves a prefix whose own last piece
stays apart from it when the two are encoded together. So counts follow from
left to right: the count of a prefix is one more than the count of the prefix
before its last piece. The table of counts answers how long a text is in
tokens and how much of it fits a budget without encoding anything again.

No piece reaches over the start of a word, so each word has a table of its
own, shared by all texts of a worker, and a text's table is the running sum
over its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.texts import text_pieces, utf8

#: Words whose counts a worker keeps, beyond that it starts anew, and the longest it keeps, in characters.
KEPT_WORDS, KEPT_CHARS = 1_000_000, 64

#: Words that begin with the same so many characters share that part of their tables.
HEAD_CHARS = 8

SPACE = "▁"


class PrefixCounts:
    """Exact token counts at every prefix under a SentencePiece BPE model.

    The model must leave texts as they are but for marking spaces and putting
    one before the text; other models raise ``ValueError``.
    """

    def __init__(self, model: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=model)
        probe = " A  ﬁ\n½ "
        if self._library.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError("the model changes texts before it splits them")
        kinds = (self._library.is_byte, self._library.is_control, self._library.is_unknown)
        self._pieces = {self._library.id_to_piece(i) for i in range(len(self._library))
                        if not any(kind(i) for kind in kinds)}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self._pieces) or any("\n" in p for p in self._pieces):
            raise ValueError("the model has pieces that reach over the start of a word")
        self._longest = max(map(len, self._pieces))
        self._apart: dict[tuple[str, str], bool] = {}
        self._words: dict[str, int] = {}
        self._heads: dict[str, tuple[list[int], list[str]]] = {}

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether the library splits ``left + right`` into just these two."""
        # No piece holds a line break, so nothing before it joins what follows.
        found = self._library.encode("\n" + (left + right).replace(SPACE, " "), out_type=str)[2:]
        want = [x for p in (left, right) if p for x in self._as_pieces(p)]
        apart = self._apart[left, right] = found == want
        return apart

    def _as_pieces(self, piece: str) -> list[str]:
        return [piece] if piece in self._pieces else [f"<0x{b:02X}>" for b in piece.encode()]

    def word_table(self, word: str) -> list[int]:
        """The count at each prefix of a word, the empty one included."""
        if len(word) <= HEAD_CHARS:
            return self._extend(word, [0], [""])[0]
        head = word[:HEAD_CHARS]
        if head not in self._heads:
            self._heads[head] = self._extend(head, [0], [""])
        counts, last = self._heads[head]
        return self._extend(word, counts.copy(), last.copy())[0]

    def _extend(self, word: str, counts: list[int], last: list[str]) -> tuple[list[int], list[str]]:
        """Continue the counts and last pieces of a word's shorter prefixes."""
        pieces, apart, longest = self._pieces, self._apart, self._longest
        for end in range(len(counts), len(word) + 1):
            for start in range(end - longest if end > longest else 0, end):
                piece = word[start:end]
                if piece in pieces or start == end - 1:
                    pair = last[start], piece
                    if apart[pair] if pair in apart else self._stay_apart(*pair):
                        break
            else:
                raise ValueError(f"no piece of the model ends {word[:end]!r}")
            counts.append(counts[start] + (1 if piece in pieces else len(piece.encode())))
            last.append(piece)
        return counts, last

    def _count(self, word: str) -> int:
        count = self._words.get(word)
        if count is None:
            if len(self._words) >= KEPT_WORDS:
                self._words.clear()
                self._apart.clear()
                self._heads.clear()
            count = self.word_table(word)[-1]
            if len(word) <= KEPT_CHARS:
                self._words[word] = count
        return count

    def count(self, text: str) -> int:
        """How many tokens the whole text has."""
        known, words = self._words, split_words(text)
        try:
            return sum([known[word] for word in words])
        except KeyError:
            return sum(map(self._count, words))

    def table(self, text: str) -> np.ndarray:
        """The count at each prefix of a text, in code points, the empty one included."""
        counts, done = [], 0
        for word in split_words(text):
            table = self.word_table(word)
            counts.extend(done + n for n in table[1:])
            done += table[-1]
        # The mark put before the text belongs to the first word.
        return np.array([0, *counts[1:]] if counts else [0], np.int64)

    def fitting(self, text: str, budget: int) -> int:
        """The length of the longest prefix that has at most ``budget`` tokens."""
        done = place = 0
        for word in split_words(text):
            count = self._count(word)
            if done + count > budget:
                place += max(i for i, n in enumerate(self.word_table(word)) if done + n <= budget)
                break
            done += count
            place += len(word)
        return max(0, place - 1)


_WORDS = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")


def split_words(text: str) -> list[str]:
    """Cut a text before each run of spaces and around line breaks, with spaces marked."""
    return _WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PrefixCounts:
    return PrefixCounts(model)


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Count the tokens of every text, and how much of it fits a limit.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not read.
    Returns, for each row, repeated ones included: ``doc_id``, ``n_bytes`` of
    UTF-8, ``n_tokens`` without begin and end tokens, ``over_limit``, and
    ``fitting_chars``, the code points of the longest prefix of at most
    ``limit`` tokens. A null text counts as an empty one, which has no tokens;
    a null ``doc_id`` stays null. The model file is read where the job starts.
    """
    with open(model_file, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model.value)
        for batch in batches:
            for piece in text_pieces(batch):
                _, bounds = utf8(piece.column("text"))
                texts = piece.column("text").fill_null("").to_pylist()
                counts = list(map(counter.count, texts))
                fitting = [len(t) if n <= limit else counter.fitting(t, limit)
                           for t, n in zip(texts, counts, strict=True)]
                tokens = pa.array(counts, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(np.diff(bounds)), tokens,
                     pa.compute.greater(tokens, limit), pa.array(fitting, pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long")
