"""Removal of long passages that occur more than once in a corpus.

A passage counts as repeated where a string of a given length starts anywhere
else too. Sorting every suffix of a corpus would move each of its bytes many
times over, so suffixes are first dealt by anchors. The anchor of a string is
its 32-byte piece with the smallest hash: equal strings have equal anchors, and
neighbouring strings mostly share theirs, with about one anchor in 85 bytes.

* An anchor that occurs once has no repeated string around it.
* Where anchors agree in all bytes that their strings cover, all are repeated.
* The rest, mostly the edges of repeated passages, is decided by sorting the
  suffixes around each anchor and comparing neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.checkpoints import scratch_path
from ridelens.llm.suffix_sort import repeated
from ridelens.llm.texts import WindowHashes, complete_groups, mix, text_pieces, utf8
from ridelens.operators.relational import skew_safe_join

#: Bytes of an anchor.
GRAM = 32

#: Surroundings of one anchor that are sorted in one task: some 200 MB of
#: memory. Where there are more, each string is dealt by its own hashes instead.
SORTED_TOGETHER = 16_384


def find_anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The anchors of all strings of ``length`` bytes within each text.

    For each anchor: the text (``owner``), the first and last start of a
    string that has it (``low``, ``high``, from the text's start), its hash
    and the hash of all bytes these strings cover (``around``).
    """
    names = ("owner", "low", "high", "anchor", "around")
    if len(data) < length:
        return {name: np.empty(0, np.int64) for name in names}
    hashes = WindowHashes(data)
    grams = mix(hashes.rolling(GRAM))
    # The place in the low bits makes the first of equal pieces the smallest.
    mask = np.uint64((1 << max(24, len(grams).bit_length())) - 1)
    low = (grams & ~mask) | np.arange(len(grams), dtype=np.uint64)
    width, span = 1, length - GRAM + 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if span > width:
        low = np.minimum(low[:width - span], low[span - width:])
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[:len(low)]
    start = np.flatnonzero(np.arange(len(low)) + length <= bounds[1:][owner])
    owner, place = owner[start], (low[start] & mask).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1 if len(first) else first
    owner, place, low, high = owner[first], place[first], start[first], start[last]
    around = mix(hashes.of(low, high + length) ^ mix((place - low).astype(np.uint64) * np.uint64(1 << 32)
                                                     + (high - low).astype(np.uint64)))
    return dict(zip(names, (owner, low - bounds[owner], high - bounds[owner],
                            grams[place].view(np.int64), around.view(np.int64)), strict=True))


def _anchors(texts: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch, 2 << 20):
                found = find_anchors(*utf8(piece.column("text")), length)
                keys = piece.column("key").to_numpy()[found.pop("owner")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), *(pa.array(found[c].astype(np.int64)) for c in found)], ["key", *found])

    return texts.mapInArrow(find, "key long, low long, high long, anchor long, around long")


def _surroundings(asked: DataFrame, length: int) -> DataFrame:
    """The bytes around the anchors asked for, or the hashes of each string for very common ones.

    ``body`` starts at ``low`` and holds all strings that start up to
    ``high``. Without ``body``, ``anchor`` and ``more`` are hashes of the two
    halves of the one string at ``low``.
    """
    schema = pa.schema([("anchor", pa.int64()), ("more", pa.int64()), ("key", pa.int64()), ("low", pa.int64()),
                        ("high", pa.int64()), ("once", pa.bool_()), ("body", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch, 2 << 20):
                data, bounds = utf8(piece.column("text"))
                hashes, out = None, []
                for row, key in enumerate(piece.column("key").to_pylist()):
                    start = int(bounds[row])
                    for ask in piece.column("asked")[row].as_py():
                        low, high = ask["low"], ask["high"]
                        if not ask["common"]:
                            body = data[start + low:start + high + length].tobytes()
                            out.append({"anchor": ask["anchor"], "more": 0, "key": key, "low": low, "high": high,
                                        "once": ask["once"], "body": body})
                            continue
                        hashes = hashes or WindowHashes(data)
                        at = np.arange(start + low, start + high + 1)
                        halves = [mix(hashes.of(at + a, at + b)).view(np.int64)
                                  for a, b in ((0, length // 2), (length // 2, length))]
                        count = len(at)
                        places = pa.array(at - start)
                        yield pa.RecordBatch.from_arrays(
                            [*map(pa.array, halves), pa.array(np.full(count, key)), places, places,
                             pa.array(np.full(count, ask["once"])), pa.nulls(count, pa.binary())], schema=schema)
                    if len(out) >= 5000:
                        yield pa.RecordBatch.from_pylist(out, schema)
                        out = []
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema)

    return asked.mapInArrow(
        cut, "anchor long, more long, key long, low long, high long, once boolean, body binary")


def _sorted_spans(surroundings: DataFrame, length: int) -> DataFrame:
    """Runs of repeated string starts, from sorting all suffixes around each anchor."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_groups(batches, ["anchor"], 4000):
            data, bounds = utf8(table.column("body").combine_chunks())
            anchor, key, low, high = (table.column(c).to_numpy() for c in ("anchor", "key", "low", "high"))
            counts = high - low + 1
            row = np.repeat(np.arange(len(counts)), counts)
            place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            found = repeated(data, bounds[row] + place, anchor[row], length)
            found &= table.column("once").to_numpy()[row]
            hit = np.flatnonzero(found)
            if len(hit):
                fresh = np.ones(len(hit), bool)
                fresh[1:] = (np.diff(hit) > 1) | (row[hit[1:]] != row[hit[:-1]])
                first = hit[fresh]
                last = hit[np.append(np.flatnonzero(fresh)[1:], len(hit)) - 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[row[first]]), pa.array(low[row[first]] + place[first]),
                     pa.array(low[row[last]] + place[last])], ["key", "low", "high"])

    return (surroundings.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(sort, "key long, low long, high long"))


def remove_repeated(documents: DataFrame, *, length: int = 200, keep_text: bool = False,
                    sorted_together: int = SORTED_TOGETHER) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not read.
    Texts count as UTF-8 bytes, and strings never reach over the end of one. A
    string is repeated if it starts anywhere else, in the same text too;
    overlaps count, and all copies go. What is repeated is judged on the
    input, not on what is left.

    Returns a row per document, repeated ones included: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes),
    ``kept_sha256`` of the remaining bytes and, with ``keep_text``, these as
    ``kept`` (binary, since a cut may part a character). A null text counts as
    an empty one; texts shorter than ``length`` stay whole.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    spark = documents.sparkSession
    path = scratch_path(spark, "repeated-passages")
    save = lambda frame, name: frame.write.parquet(f"{path}/{name}") or spark.read.parquet(f"{path}/{name}")
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))

    anchors = _anchors(texts.select("key", "text"), length)
    often = save(anchors.groupBy("anchor").count().where("count > 1"), "often")
    # A very common anchor is dealt to many tasks; at most 1,000 can hold a thousandth of all rows.
    total = often.agg(F.sum("count")).first()[0] or 0
    anchors = save(skew_safe_join(anchors, often.select("anchor"), "anchor",
                                  hot=often.where(F.col("count") > total / 1000)), "anchors")
    kinds = save(anchors.groupBy("anchor", "around")
                 .agg(F.count("*").alias("times"), F.min(F.struct("key", "low", "high")).alias("one")), "kinds")
    whole = (anchors.join(kinds.where("times > 1").select("anchor", "around"), ["anchor", "around"])
             .select("key", "low", "high"))

    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    asked = (skew_safe_join(kinds, several, "anchor")
             .groupBy(F.col("one.key").alias("key"))
             .agg(F.collect_list(F.struct("anchor", "one.low", "one.high", (F.col("times") == 1).alias("once"),
                                          (F.col("kinds") > sorted_together).alias("common"))).alias("asked")))
    # Repeated rows share a key; one of them is enough to read the text from.
    around = save(_surroundings(texts.select("key", "text").join(asked.hint("shuffle_hash"), "key"), length), "around")
    common = around.where("body is null").select(F.struct("anchor", "more").alias("string"), "key", "low", "high", "once")
    twice = common.groupBy("string").count().where("count > 1").select("string")
    edges = (skew_safe_join(common.where("once"), twice, "string").select("key", "low", "high")
             .unionByName(_sorted_spans(around.where("body is not null"), length)))

    spans = (whole.unionByName(edges).groupBy("key")
             .agg(F.array_sort(F.collect_list(F.struct("low", "high"))).alias("spans")))
    rows = texts.join(spans.hint("shuffle_hash"), "key", "left").select("doc_id", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, found in zip(*(batch.column(c) for c in ("doc_id", "text", "spans")), strict=True):
                data, place, kept, removed, runs = text.as_buffer(), 0, [], 0, 0
                size = data.size
                for span in found.as_py() or ():
                    start, end = max(span["low"], place), span["high"] + length
                    if end <= place:
                        continue
                    if start > place or not runs:
                        runs += 1
                        kept.append(data[place:start])
                    removed += end - start
                    place = end
                kept = b"".join(kept) + data[place:size].to_pybytes()
                out.append({"doc_id": doc_id.as_py(), "n_bytes": size, "n_removed": removed, "n_spans": runs,
                            "kept_sha256": hashlib.sha256(kept).hexdigest()} | ({"kept": kept} if keep_text else {}))
            yield pa.RecordBatch.from_pylist(out, schema)

    fields = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
              ("kept_sha256", pa.string())] + [("kept", pa.binary())] * keep_text
    schema = pa.schema(fields)
    return rows.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_text)
