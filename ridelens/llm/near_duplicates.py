"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A text's shingles are all runs of five successive words. Texts with equal sets
of shingles are copies and go on as one. Each set is summed up by minima of
random hash functions, a few at a time in bands; similar sets are likely to
agree in at least one whole band. Sets that share a band are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.checkpoints import scratch_path
from ridelens.llm.texts import WindowHashes, complete_groups, mix, text_pieces, utf8
from ridelens.operators.components import connected_components

#: Texts of one band that are compared in one group; larger bands are cut into blocks.
BLOCK = 512

#: Letters, digits and all bytes outside ASCII make up words; case is dropped in ASCII.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def choose_bands(similarity: float, recall: float, hashes: int) -> tuple[int, int]:
    """How many bands of how many hash functions find pairs of a similarity with a given chance.

    Two sets agree in a hash with the chance of their similarity s, so in one
    of b bands of r rows with 1 - (1 - s^r)^b. Of the choices with at most
    ``hashes`` functions, the one with the longest bands has the fewest false pairs.
    """
    choices = []
    for rows in range(1, hashes + 1):
        miss = 1 - similarity ** rows
        bands = 1 if miss <= 1 - recall else math.ceil(math.log(1 - recall) / math.log(miss))
        if bands * rows <= hashes:
            choices.append((rows, bands))
    if not choices:
        raise ValueError("too few hashes for this recall")
    rows, bands = max(choices)
    return bands, rows


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in texts that lie one after the other, and where each text's words start."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _IN_WORD[data]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    cuts = bounds[1:-1][bounds[1:-1] < len(data)]
    first[cuts] |= inside[cuts]
    last = inside[:-1] & ~inside[1:]
    before = cuts[cuts > 0] - 1
    last[before] |= inside[before]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return mix(WindowHashes(_LOWER[data]).of(starts, ends)), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, one text after the other, and their bounds.

    A text with fewer words than a shingle has one shingle of all its words; a
    text without words has none.
    """
    hashes, bounds = word_hashes(*utf8(texts))
    counts = np.diff(bounds)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    owners = np.repeat(np.arange(len(counts)), counts)
    left = bounds[1:][owners] - np.arange(len(hashes))
    total = np.zeros(len(hashes), np.uint64)
    for place in range(words):
        total = total * np.uint64(0xD6E8FEB86659FD93) + np.where(left > place, padded[place:place + len(hashes)], 0)
    keep = (left >= words) | ((counts[owners] < words) & (left == counts[owners]))
    shingles, owners = mix(total[keep]), owners[keep]
    order = np.lexsort([shingles, owners])
    shingles, owners = shingles[order], owners[order]
    fresh = np.ones(len(shingles), bool)
    fresh[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    return shingles[fresh], np.searchsorted(owners[fresh], np.arange(len(counts) + 1))


def band_hashes(shingles: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A matrix of band hashes, a row per text that has shingles."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    factors = (mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    out = np.empty((len(starts), bands), np.uint64)
    for band in range(bands):
        total = np.full(len(starts), band + 1, np.uint64)
        for factor in factors[band * rows:(band + 1) * rows]:
            # Multiplying keeps the order of low bits, so the high ones are folded in first.
            mixed = (short ^ (short >> np.uint32(15)) ^ factor) * factor
            total = mix(total ^ np.minimum.reduceat(mixed ^ (mixed >> np.uint32(13)), starts).astype(np.uint64))
        out[:, band] = total
    return out


def _summaries(documents: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, the hash of the shingle set (null if it is empty) and its bands."""

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch, 1 << 20):
                shingles, bounds = shingle_sets(piece.column("text"), words)
                some = np.diff(bounds) > 0
                found = band_hashes(shingles, bounds, bands, rows) if some.any() else np.empty((0, bands), np.uint64)
                whole = np.zeros(len(some), np.uint64)
                if some.any():
                    starts = bounds[:-1][some]
                    whole[some] = mix(np.add.reduceat(mix(shingles), starts) ^ np.diff(bounds)[some].astype(np.uint64))
                spread = np.zeros((len(some), bands), np.int64)
                spread[some] = found.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(whole.view(np.int64), mask=~some),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * bands),
                                              pa.array(spread.ravel()))],
                    ["doc_id", "set_hash", "bands"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(sum_up, "doc_id long, set_hash long, bands array<long>"))


def _linked(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Which sets of ``left`` and which of ``right`` (places in ``sets``) are similar, as a matrix."""
    sizes = np.array([len(s) for s in sets], np.float32)
    members = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A shingle of one text only adds to no intersection.
    number = np.cumsum(times > 1) - 1
    shared = times[place] > 1
    place, members = number[place[shared]], members[shared]
    order = np.argsort(place, kind="stable")
    place, members = place[order], members[order]
    common = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, width):
        a, b = np.searchsorted(place, [start, start + width])
        grid = np.zeros((len(sets), min(width, int(place[b - 1]) - start + 1)), np.float32)
        grid[members[a:b], place[a:b] - start] = 1
        common += grid[left] @ grid[right].T
    return common >= similarity * (sizes[left][:, None] + sizes[right][None, :] - common) - 1e-4


def _compare(group: pa.Table, similarity: float) -> Iterator[dict]:
    """Links of one group: ``group`` has columns ``rep``, ``own``, ``bands``, ``band`` and ``shingles``."""
    reps = group.column("rep").to_numpy()
    if (reps[1:] == reps[:-1]).any():
        # Rows come sorted by document; one that the table repeats counts once.
        group = group.filter(pa.array(np.concatenate([[True], reps[1:] != reps[:-1]])))
        reps = group.column("rep").to_numpy()
    sides = group.column("side").to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
    every = np.arange(len(reps))
    left, right = (every, every) if sides.max() == 0 else (every[sides == 1], every[sides == 2])
    if len(reps) < 2 or not len(left) or not len(right):
        return
    linked = _linked(sets, left, right, similarity) & (reps[left][:, None] != reps[right][None, :])
    if not linked.any():
        return
    # A pair that shares several bands counts in the first of them.
    band = int(group.column("band")[0].as_py())
    bands = np.array(group.column("bands").to_pylist(), np.int64)
    counted = linked.copy()
    for earlier in range(band):
        a, b = bands[left, earlier], bands[right, earlier]
        counted &= (a[:, None] != b[None, :]) | (a == 0)[:, None]
    links = np.zeros(len(reps), np.int64)
    np.add.at(links, left, counted.sum(1))
    if left is not right:
        np.add.at(links, right, counted.sum(0))
    # Each text is tied to the smallest of its group; links go through either side.
    label = every.copy()
    order = np.argsort(reps)
    label[order] = every
    while True:
        low = np.where(linked, label[right][None, :], len(reps)).min(1)
        new = label.copy()
        new[left] = np.minimum(new[left], low)
        low = np.where(linked, new[left][:, None], len(reps)).min(0)
        new[right] = np.minimum(new[right], low)
        if (new == label).all():
            break
        label = new
    roots = reps[order][label]
    for place in np.flatnonzero((links > 0) | (roots != reps)).tolist():
        yield {"rep": int(reps[place]), "root": int(roots[place]), "links": int(links[place])}


def near_duplicates(documents: DataFrame, *, similarity: float = 0.8, words: int = 5,
                    recall: float = 0.999, hashes: int = 160) -> DataFrame:
    """Group documents whose word shingles are similar.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not read.
    Returns a row per document, repeated rows included: ``doc_id``,
    ``class_id`` (the smallest id of all documents it is linked to, directly
    or through others) and ``n_links``, how many different shingle sets are at
    least ``similarity`` alike to its own. Copies of one set share a class and
    count as one. A pair right at the limit is found with the chance
    ``recall``, a more similar one with a higher chance. Texts without words
    are linked to nothing; a null ``doc_id`` has no class.

    No pair leaves the task that compares it: a task gives each text its
    number of links and the smallest text it is tied to.
    """
    spark = documents.sparkSession
    bands, rows = choose_bands(similarity, recall, hashes)
    path = scratch_path(spark, "near-duplicates")
    _summaries(documents, words, bands, rows).write.parquet(f"{path}/summaries")
    summaries = spark.read.parquet(f"{path}/summaries")
    some = summaries.where("set_hash is not null and doc_id is not null")
    sets = some.groupBy("set_hash").agg(F.min("doc_id").alias("rep"), F.min("bands").alias("bands"))

    # Bands that more than one set has; of those with the same members, the first is enough.
    member = F.xxhash64("rep").cast("decimal(20,0)")
    spread = sets.select("rep", F.posexplode("bands").alias("band", "key"))
    shared = (spread.groupBy("band", "key")
              .agg(F.count("*").alias("members"), F.sum(member).alias("who"), F.min("rep").alias("low"))
              .where("members > 1")
              .groupBy("members", "who", "low").agg(F.min(F.struct("band", "key")).alias("first"))
              .select("first.*", "members"))
    kept = (spread.join(shared, ["band", "key"])
            .groupBy("rep").agg(F.collect_list(F.struct("band", "key", "members")).alias("kept")))
    kept.write.parquet(f"{path}/kept")
    kept = spark.read.parquet(f"{path}/kept")

    texts = documents.select(F.col("doc_id").cast("long").alias("rep"), F.col("text").cast("string"))
    # The smaller side is hashed, so that no text is sorted.
    groups = _grouped_sets(texts.join(kept.hint("shuffle_hash"), "rep"), words, bands)
    groups = (groups.repartition("key", "band", "left", "right")
              .sortWithinPartitions("key", "band", "left", "right", "rep"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("rep", pa.int64()), ("root", pa.int64()), ("links", pa.int64())])
        for group in complete_groups(batches, ["key", "band", "left", "right"]):
            found = list(_compare(group, similarity))
            if found:
                yield pa.RecordBatch.from_pylist(found, schema)

    groups.mapInArrow(compare, "rep long, root long, links long").write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    classes = connected_components(links, "rep", "root")
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"))
    found = (sets.select("set_hash", "rep")
             .join(classes, F.col("rep") == F.col("node"), "left").drop("node")
             .join(counts, "rep", "left")
             .select(F.col("set_hash").alias("of"), F.coalesce("component", "rep").alias("class"), "links"))
    return (summaries.select("doc_id", "set_hash").join(found, F.col("set_hash") == F.col("of"), "left")
            .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc_id")).alias("class_id"),
                    F.coalesce("links", F.lit(0)).alias("n_links")))


def _grouped_sets(texts: DataFrame, words: int, bands: int) -> DataFrame:
    """Each text's full shingle set, once for every group that compares it.

    A band with more than ``BLOCK`` members is dealt to blocks, and every pair
    of blocks is a group of its own: its texts are on side 1 or 2, while those
    of a block compared with itself are on side 0.
    """
    schema = pa.schema([("key", pa.int64()), ("band", pa.int32()), ("left", pa.int32()), ("right", pa.int32()),
                        ("side", pa.int32()), ("rep", pa.int64()), ("bands", pa.list_(pa.int64())),
                        ("shingles", pa.binary())])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch, 1 << 20):
                shingles, bounds = shingle_sets(piece.column("text"), words)
                out = []
                for place, (rep, kept) in enumerate(zip(piece.column("rep").to_pylist(),
                                                        piece.column("kept").to_pylist(), strict=True)):
                    own = [0] * bands
                    for group in kept:
                        own[group["band"]] = group["key"]
                    row = {"rep": rep, "bands": own, "shingles": shingles[bounds[place]:bounds[place + 1]].tobytes()}
                    for group in kept:
                        blocks = -(-group["members"] // BLOCK)
                        block = (rep * 0x9E3779B1 >> 7) % blocks
                        for other in range(blocks):
                            out.append(row | {"key": group["key"], "band": group["band"], "left": min(block, other),
                                              "right": max(block, other),
                                              "side": 0 if other == block else 1 if block < other else 2})
                    if len(out) >= 2000:
                        yield pa.RecordBatch.from_pylist(out, schema)
                        out = []
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema)

    return texts.mapInArrow(
        spread, "key long, band int, left int, right int, side int, rep long, bands array<long>, shingles binary")
