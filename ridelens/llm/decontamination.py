"""Detection of benchmark questions in a corpus, re-parameterised ones included.

Questions leak with other numbers, names or units put in. So texts are brought
to a template first: each number, unit and name becomes a placeholder of its
type. A capitalised word that begins a sentence may be a name, so it is read
both ways. Windows of template words are matched by their hashes. A match counts
only if the slots are filled consistently: wherever the benchmark item repeats
a value, the document repeats its own, so one renaming explains the whole
window. Different values of the item may be equal in the document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.checkpoints import cut_lineage
from ridelens.llm.texts import WindowHashes, mix, row_windows, text_pieces, utf8

#: Units of measure and currency that a variant of a question may exchange.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces "
    "pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours "
    "day days week weeks month months year years percent dollar dollars euro euros cent cents rupee rupees "
    "degree degrees meter meters metre metres kilometer kilometers kilometre kilometres"
).split()

#: What a byte belongs to: nothing, a word, a number, or a mark after which a capital letter says nothing.
#: Bytes outside ASCII are letters but for the punctuation that :func:`_classes` knows.
LETTER, DIGIT, MARK = 1, 2, 3
_CLASSES = np.array([LETTER if b > 127 or chr(b).isalpha() else DIGIT if chr(b).isdigit() else MARK * (chr(b) in '.!?:\n"')
                     for b in range(256)], np.uint8)

#: Kinds of words: plain ones, the three placeholders, and capitalised words that begin a sentence.
PLAIN, NUMBER, UNIT, NAME, START = range(5)


@lru_cache(1)
def _longer_capitals() -> dict[int, str]:
    """The few letters that take more or fewer bytes in lower case, and what they become."""
    letters = pa.array([chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000])
    lower = pc.utf8_lower(letters)
    differ = pc.not_equal(pc.binary_length(letters), pc.binary_length(lower))
    return {ord(a): b for a, b in zip(letters.filter(differ).to_pylist(), lower.filter(differ).to_pylist(), strict=True)}


def _classes(data: np.ndarray) -> np.ndarray:
    """The class of each byte. Points and commas between digits belong to the number."""
    classes = _CLASSES[data]
    padded = np.concatenate([data, [0, 0]])
    # Latin-1 signs, general punctuation, and that of Chinese and Japanese.
    for lead, second, size in ((0xC2, None, 2), (0xE2, (0x80, 0x81), 3), (0xE3, (0x80,), 3)):
        at = np.flatnonzero(data == lead)
        at = at if second is None else at[np.isin(padded[at + 1], second)]
        for place in range(size):
            classes[at + place] = 0
        if lead == 0xE2:
            classes[at[np.isin(padded[at + 2], (0x9C, 0x9D))]] = MARK
    inner = np.flatnonzero((data[1:-1] == 46) | (data[1:-1] == 44)) + 1
    classes[inner[(classes[inner - 1] == DIGIT) & (classes[inner + 1] == DIGIT)]] = DIGIT
    return classes


class Template:
    """The words of several texts, with the number of their text, a hash in lower case, and their kind.

    A unit counts after a number only. A name is a capitalised word that does
    not begin a sentence and is not in capitals throughout. One that begins a
    sentence may be a name or not.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        self.data, bounds = utf8(pc.utf8_lower(texts))
        written, before = utf8(texts)
        if not np.array_equal(bounds, before):
            texts = pa.array([t.translate(_longer_capitals()) for t in texts.to_pylist()], pa.large_string())
            (self.data, bounds), (written, _) = utf8(pc.utf8_lower(texts)), utf8(texts)
        size = len(written)
        classes = np.concatenate([[0], _classes(written), [0]]).astype(np.uint8)
        edge = np.zeros(size + 1, bool)
        edge[bounds] = True
        # A token begins or ends between two bytes of different classes or texts, and each mark is one.
        turn = (classes[1:] != classes[:-1]) | edge | (classes[1:] == MARK) | (classes[:-1] == MARK)
        starts = np.flatnonzero(turn[:-1] & (classes[1:-1] > 0))
        ends = np.flatnonzero(turn[1:] & (classes[1:-1] > 0)) + 1
        kind, text = classes[starts + 1], np.searchsorted(bounds, starts, side="right") - 1
        last = np.concatenate([[MARK], kind[:-1]])[:len(kind)]
        last = np.where(np.concatenate([[True], text[1:] != text[:-1]])[:len(text)], MARK, last)

        words = np.flatnonzero(kind != MARK)
        self.starts, self.ends, self.text = starts[words], ends[words], text[words]
        kind, last = kind[words], last[words]
        self.hashes = mix(WindowHashes(self.data).of(self.starts, self.ends))
        # Capitals in the first letter and in no other of several.
        capitals = np.concatenate([[0], np.cumsum(written != self.data)])
        lead = written[self.starts]
        second = np.minimum(self.starts + 1 + (lead > 0xBF) + (lead > 0xDF) + (lead > 0xEF), self.ends)
        named = ((capitals[second] > capitals[self.starts]) & (capitals[self.ends] == capitals[second])
                 & (second < self.ends))
        self.kinds = np.where(kind == DIGIT, NUMBER, np.where(named, np.where(last == MARK, START, NAME), PLAIN))
        measured = np.flatnonzero((last == DIGIT) & (kind == LETTER))
        self.kinds[measured[np.isin(self.hashes[measured], _unit_hashes())]] = UNIT

    def words(self, start: int, size: int) -> list[bytes]:
        return [self.data[a:b].tobytes() for a, b in zip(self.starts[start:start + size], self.ends[start:start + size])]


@lru_cache(1)
def _unit_hashes() -> np.ndarray:
    data, bounds = utf8(pa.array(UNITS))
    return mix(WindowHashes(data).of(bounds[:-1], bounds[1:]))


def readings(kinds: np.ndarray) -> np.ndarray:
    """The kinds in each way to read a text, a row each.

    First all words stand for themselves, then numbers, units and names are
    placeholders, and last the words that begin sentences count as names too.
    """
    return np.stack([np.zeros_like(kinds), np.where(kinds == START, PLAIN, kinds), np.where(kinds == START, NAME, kinds)])


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each window of ``size`` words, given the words' hashes along the last axis."""
    return mix(row_windows(hashes, size) + np.uint64(size))


def lookup(known: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A test which hashes are among the ``known``, which are sorted."""
    shift = np.uint64(42)
    starts = np.zeros(1 << 22, bool)
    starts[known >> shift] = True

    def among(hashes: np.ndarray) -> np.ndarray:
        out = starts[hashes >> shift]
        maybe = hashes[out]
        out[out] = known[np.minimum(np.searchsorted(known, maybe), len(known) - 1)] == maybe
        return out

    return among


def slot_pattern(words: list[bytes], kinds: np.ndarray) -> str:
    """Which slots of a window hold equal values: each slot's value by the order of first use."""
    seen: dict[tuple[int, bytes], int] = {}
    return ",".join(str(seen.setdefault((int(k), w), len(seen))) for w, k in zip(words, kinds, strict=True) if k)


def find_leaks(documents: DataFrame, benchmark: DataFrame, *, window: int = 8, share: float = 0.5,
               benchmark_block: int = 2_000_000) -> DataFrame:
    """Find the documents that hold benchmark items, as they are or with other values put in.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are not read. An item leaks into a document that
    has at least ``share`` of its distinct windows of ``window`` template
    words with consistent slots. Windows that are mostly placeholders say
    nothing and are left out. An item without any other, or of fewer than
    ``window`` words, leaks where all of it stands with its own words and
    values; an item of a word or two is thus in very many documents.

    Returns a row per pair: ``doc_id``, ``item_id``, ``found`` and ``windows``
    (matched and all windows of the item), ``exact``, whether the matched
    windows also agree in all values, and ``words``, the length of a window:
    for an item shorter than ``window``, its own. Repeated rows count once; rows with null
    ids or texts match nothing.

    The hashes of benchmark windows go to every executor, at most
    ``benchmark_block`` at a time: a larger benchmark is matched in several
    passes over the documents. Only documents' matching windows are shuffled.
    """
    spark = documents.sparkSession

    def cut(batches: Iterator[pa.RecordBatch], ids: str, known: np.ndarray | None,
            sizes: list[int]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(ids, pa.int64()), ("window", pa.int64()), ("key", pa.int64()), ("slots", pa.string()),
                            ("plain", pa.int64()), ("size", pa.int32()), ("literal", pa.bool_())])
        found_in = None if known is None else lookup(known)
        for batch in batches:
            # Items are cut one by one, as short ones are treated otherwise.
            pieces = text_pieces(batch, 1 << 20) if found_in else (batch.slice(i, 1) for i in range(batch.num_rows))
            for piece in pieces:
                found, out = Template(piece.column("text")), []
                row_ids, count = piece.column(ids).to_pylist(), len(found.text)
                ways = readings(found.kinds)
                hashes = np.where(ways > 0, ways.astype(np.uint64), found.hashes)
                for size in sizes if found_in else [min(window, count)] if count else []:
                    # Strings of fewer words are only looked for as they are.
                    keys, literal = windows(hashes if size == window else hashes[:1], size), False
                    if found_in:
                        hit = found_in(keys) & (found.text[size - 1:] == found.text[:keys.shape[-1]])
                    else:
                        hit = np.zeros(keys.shape, bool)
                        if size == window:
                            hit[:] = np.convolve(ways[1] > 0, np.ones(size, int), "valid") * 2 <= size
                        if literal := not hit.any():
                            hit[0] = True
                    # Most windows read the same in two ways or all.
                    hit[1:] &= keys[1:] != keys[:-1]
                    for way, i in np.argwhere(hit).tolist():
                        plain, key, name = keys[[0, way, 0 if literal or size < window else 1], i].view(np.int64).tolist()
                        out.append({ids: row_ids[found.text[i]], "window": name, "key": key, "plain": plain, "size": size,
                                    "slots": slot_pattern(found.words(i, size), ways[way, i:i + size]),
                                    "literal": literal})
                yield pa.RecordBatch.from_pylist(out, schema)

    def cut_windows(table: DataFrame, ids: str, known=None, sizes=()) -> DataFrame:
        rows = table.select(F.col(ids).cast("long"), F.col("text").cast("string")).dropna()
        return rows.mapInArrow(lambda batches: cut(batches, ids, None if known is None else known.value, sizes),
                               f"{ids} long, window long, key long, slots string, plain long, size int, literal boolean")

    items = cut_lineage(cut_windows(benchmark, "item_id").distinct())
    totals = (items.groupBy("item_id").agg(F.countDistinct("window").alias("windows"), F.every("literal").alias("whole"),
                                            F.max("size").alias("words"))
              .withColumn("least", F.col("windows") * F.when(F.col("whole"), 1.0).otherwise(share)))
    sizes = sorted(row["size"] for row in items.select("size").distinct().collect())
    passes = max(1, -(-items.count() // benchmark_block))
    matches = cut_windows(documents.limit(0), "doc_id")
    for number in range(passes):
        part = items.where(F.pmod("key", F.lit(passes)) == number).select("key").distinct()
        known = np.sort(part.toArrow().column("key").to_numpy().view(np.uint64))
        if len(known):
            matches = matches.unionByName(cut_windows(documents, "doc_id", spark.sparkContext.broadcast(known), sizes))
    matches = matches.groupBy("doc_id", "key", "slots").agg(F.collect_set("plain").alias("values"))
    # Equal slots of the item are equal in the document if no item value meets two document values.
    values, pairs = F.split("slots", ","), F.arrays_zip(F.split("slots", ","), F.split("filled", ","))
    consistent = F.size(F.array_distinct(pairs)) == F.size(F.array_distinct(values))
    return (matches.withColumnRenamed("slots", "filled").join(items, "key").where(consistent)
            .groupBy("doc_id", "item_id", "window").agg(F.max(F.array_contains("values", F.col("plain"))).alias("same"))
            .groupBy("doc_id", "item_id").agg(F.count("*").alias("found"), F.min("same").alias("exact"))
            .join(totals, "item_id")
            .where(F.col("found") >= F.col("least"))
            .select("doc_id", "item_id", "found", "windows", "exact", "words"))
