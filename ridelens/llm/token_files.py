"""Token ids of a corpus in Arrow files with equal-length sequences.

A shard is one Arrow file. Its record batches hold two fixed-size-list
columns: ``ids``, a run of token ids, and ``mask``, true for each id that is real
and false for the padding of the shard's last sequence. Documents follow each
other without gaps, each closed by an end id, and may go over the end of a
sequence. A memory-mapped shard gives any sequence by its number without
copying or decoding. Beside it lies an index file with each document's id,
first place in the shard and number of ids.

Ids take 16 bits where the vocabulary allows it, else 32.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelens.llm.texts import text_pieces

#: Words whose ids a worker keeps; beyond that it starts anew.
KEPT_WORDS = 1_000_000

#: Sequences in a record batch.
BATCH_SEQUENCES = 256


class WordEncoder:
    """Token ids of texts, as bytes, with each word encoded once.

    For tokenizers that drop white space and case and never let a token reach
    from a letter to a mark or over white space; others raise ``ValueError``.
    Ids are those of the ``tokenizers`` library.
    """

    def __init__(self, tokenizer: bytes):
        self._library = Tokenizer.from_buffer(tokenizer)
        self._library.no_truncation()
        self._library.no_padding()
        self.dtype = np.dtype("<u2" if self._library.get_vocab_size() <= 1 << 16 else "<u4")
        self._words: dict[str, bytes] = {}
        self._marks = dict(zip(("", ".", ","), self._ids(["", ".", ","]), strict=True))
        probe = ["It's", "a", "ﬁrst", "!,", "<b>12</b>", "É", "Internationally."]
        if self._ids([" \n".join(probe)])[0] != b"".join(self.encode(probe)):
            raise ValueError("the tokenizer does not treat words on their own")

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes()
                for e in self._library.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, forms: list[str]) -> None:
        """Encode new forms; plain English words go straight to the library's vocabulary model."""
        known, split, others = self._words, self._library.model.tokenize, []
        for form in forms:
            mark = form[-1:] if form[-1:] in (".", ",") else ""
            word = form[:-1] if mark else form
            if not (word.isascii() and word.isalpha()):
                others.append(form)
                continue
            word = word.lower()
            ids = known.get(word)
            if ids is None:
                ids = known[word] = np.array([token.id for token in split(word)], self.dtype).tobytes()
            known[form] = ids + self._marks[mark]
        known.update(zip(others, self._ids(others), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        forms = set().union(*split)
        new = forms.difference(self._words)
        if len(self._words) + len(new) > KEPT_WORDS:
            self._words.clear()
            new = forms
        self._learn(list(new))
        return [b"".join(map(self._words.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def _encoder(tokenizer: bytes) -> WordEncoder:
    # Spark already runs a task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(tokenizer)


class _ShardWriter:
    """Cuts a stream of ids into sequences and writes them in record batches."""

    def __init__(self, file, length: int, dtype: np.dtype):
        self._length, self._dtype, self._rest, self.count = length, dtype, b"", 0
        self._schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
                                  ("mask", pa.list_(pa.bool_(), length))])
        self._file = pa.ipc.new_file(file, self._schema)

    def add(self, ids: bytes) -> None:
        self.count += len(ids) // self._dtype.itemsize
        self._rest += ids
        whole = BATCH_SEQUENCES * self._length * self._dtype.itemsize
        while len(self._rest) >= whole:
            self._write(np.frombuffer(self._rest[:whole], self._dtype))
            self._rest = self._rest[whole:]

    def _write(self, ids: np.ndarray) -> None:
        padding = -len(ids) % self._length
        mask = np.arange(len(ids) + padding) < len(ids)
        columns = [np.concatenate([ids, np.zeros(padding, self._dtype)]), mask]
        self._file.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(c), self._length) for c in columns],
            schema=self._schema))

    def close(self) -> None:
        if self._rest:
            self._write(np.frombuffer(self._rest, self._dtype))
        self._file.close()


def _write_file(filesystem: pa.fs.FileSystem, path: str, write) -> None:
    """Write a file under another name first, so that a lost or doubled task leaves no torn file."""
    own = f"{os.path.dirname(path)}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(own) as file:
        write(file)
    filesystem.move(own, path)


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str, *,
                      end_id: int, sequence_length: int = 2048, shards: int | None = None) -> DataFrame:
    """Encode every text and write the ids in ascending ``doc_id`` order.

    ``documents`` needs ``doc_id`` and ``text``; other columns are not read.
    ``folder`` is a path or URI that all executors share. Returns a row per
    shard, in order of ``shard``: ``path``, ``documents``, ``ids`` and
    ``start``, the ids in all shards before it. A null text counts as an empty
    one and yields the end id alone; rows without ``doc_id`` come first, rows
    with equal ``doc_id`` in any order. An empty table gives no shards.

    The rows are dealt to ``shards`` ranges of ``doc_id`` (by default as many
    as the session's shuffle partitions), so no task holds more than its range.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, "rb") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, index = _encoder(tokenizer.value), []
        end = np.array([end_id], encoder.dtype).tobytes()
        batches = (piece for batch in batches for piece in text_pieces(batch))
        first = next(batches, None)
        if first is None:
            return
        shard = TaskContext.get().partitionId()
        filesystem, root = pa.fs.FileSystem.from_uri(folder)
        filesystem.create_dir(root)
        path = f"{root}/shard-{shard:06d}.arrow"
        total = 0

        def write_ids(file) -> None:
            nonlocal total
            shard_writer, piece = _ShardWriter(file, sequence_length, encoder.dtype), first
            while piece is not None:
                rows = [ids + end for ids in encoder.encode(piece.column("text").fill_null("").to_pylist())]
                sizes = np.array([len(r) // encoder.dtype.itemsize for r in rows], np.int64)
                index.append(pa.record_batch([piece.column("doc_id"), pa.array(total + np.cumsum(sizes) - sizes),
                                              pa.array(sizes)], ["doc_id", "start", "n_tokens"]))
                total += int(sizes.sum())
                shard_writer.add(b"".join(rows))
                piece = next(batches, None)
            shard_writer.close()

        def write_index(file) -> None:
            with pa.ipc.new_file(file, index[0].schema) as index_file:
                for batch in index:
                    index_file.write_batch(batch)

        _write_file(filesystem, path, write_ids)
        _write_file(filesystem, path.replace(".arrow", ".index"), write_index)
        yield pa.RecordBatch.from_pylist([{"shard": shard, "path": os.path.basename(path),
                                           "documents": sum(b.num_rows for b in index), "ids": total}])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    written = (rows.repartitionByRange(shards, F.col("doc_id").asc_nulls_first())
               .sortWithinPartitions(F.col("doc_id").asc_nulls_first())
               .mapInArrow(write, "shard long, path string, documents long, ids long").collect())
    start, listed = 0, []
    for row in sorted(written):
        listed.append((row.shard, row.path, row.documents, row.ids, start))
        start += row.ids
    return spark.createDataFrame(listed, "shard long, path string, documents long, ids long, start long")


def open_shard(filesystem: pa.fs.FileSystem, path: str) -> pa.ipc.RecordBatchFileReader:
    """Open a file, in place where it is local."""
    local = isinstance(filesystem, pa.fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(path) if local else filesystem.open_input_file(path))


def _id_run(reader: pa.ipc.RecordBatchFileReader, start: int, count: int) -> Iterator[np.ndarray]:
    """The ids from one place of a shard on, as views of its record batches."""
    length = reader.schema.field("ids").type.list_size
    held = BATCH_SEQUENCES * length
    while count:
        ids = reader.get_batch(start // held).column("ids").flatten().to_numpy()
        part = ids[start % held:start % held + count]
        yield part
        start, count = start + len(part), count - len(part)


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """Read the written files back, one row per document.

    ``shards`` is what ``write_token_files`` returned. Returns ``doc_id``,
    ``start`` (the ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pa.fs.FileSystem.from_uri(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids = open_shard(filesystem, f"{root}/{row['path']}")
            index = open_shard(filesystem, f"{root}/{row['path']}".replace(".arrow", ".index"))
            for documents in map(index.get_batch, range(index.num_record_batches)):
                sums = []
                for start, count in zip(*(documents.column(c).to_pylist() for c in ("start", "n_tokens")), strict=True):
                    crc = 0
                    for part in _id_run(ids, start, count):
                        crc = zlib.crc32(part.astype("<u4").tobytes(), crc)
                    sums.append(crc)
                yield pa.RecordBatch.from_arrays(
                    [documents.column("doc_id"), pa.compute.add(documents.column("start"), row["start"]),
                     documents.column("n_tokens"), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    count = max(1, shards.count())
    return (shards.repartitionByRange(count, "shard")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
