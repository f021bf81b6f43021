"""Token-id files: plane-shuffled, compressed blocks of ids with an index, in document order.

A file holds the documents of one range of ids. Its blocks of ``BLOCK_IDS`` ids are transposed
into byte planes (or bit planes) and each plane is compressed with zstandard. A footer holds
the document ids and lengths and the place of every plane, so a reader can fetch any block::

    "RBTOKIDS" | planes of block 0 | planes of block 1 | ... | footer | footer length (u64)
"""

from __future__ import annotations

import json
import os
import uuid
from array import array
from collections.abc import Iterator
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.planes import from_planes, to_planes
from riverbed.llm.shared import Shared
from riverbed.llm.storage import filesystem
from riverbed.llm.text import groups_of
from riverbed.session import materialise

MAGIC = b"RBTOKIDS"
BLOCK_IDS = 1 << 16
MEMO_WORDS = 1_000_000
ENDINGS = punctuation.encode()

#: Byte-level tokenizers write each byte as a visible character: itself, or one from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = {byte: 256 + n for n, byte in enumerate(sorted({*range(256)} - VISIBLE))}


class WordEncoder:
    """Encodes texts with a word-level BPE tokenizer, each distinct word once.

    For tokenizers that drop white space and split words at it, as this one must, the ids of a
    text are those of its words in turn. Shared with the tasks, the copy in each
    Python worker keeps its memo from one to the next. The memo is emptied at ``MEMO_WORDS`` words.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer_json = tokenizer_json
        self.tokenizer = None

    def __getstate__(self) -> dict:
        return {"tokenizer_json": self.tokenizer_json, "tokenizer": None}

    def start(self) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(self.tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.words: dict[bytes, bytes] = {}
        self.stems: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text; the new words of all of them are learnt together."""
        if self.tokenizer is None:
            self.start()
        if len(self.words) > MEMO_WORDS:
            self.words, self.stems = {}, {}
        split = [text.split() for text in texts]
        self.learn(set().union(*split).difference(self.words))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def learn(self, words: set[bytes]) -> None:
        """Put new ``words`` into the memo.

        The punctuation after a last letter is looked up apart, and an ASCII word in lower case,
        since the tokenizer splits there and lowers case too. What then is one run of
        small letters goes to the tokenizer's model directly, as nothing is left to normalise.
        """
        parts, new = [], set()
        for word in words:
            stem = word.rstrip(ENDINGS)
            if not stem[-1:].isalpha():  # of a byte: an ASCII letter
                stem = word
            ending = word[len(stem):]
            if word.isascii():
                stem = stem.lower()
            parts.append((word, stem, ending))
            new.add(stem)
            new.add(ending)
        mixed = []
        for stem in new.difference(self.stems):
            text = stem.decode()
            if stem.isalpha() and stem.islower():
                signs = text
            elif text.isalpha() and text == text.lower() and is_normalized("NFC", text):
                signs = stem.decode("latin-1").translate(BYTE_SIGNS)
            else:
                mixed.append(stem)
                continue
            self.stems[stem] = array("I", [t.id for t in self.tokenizer.model.tokenize(signs)]).tobytes()
        for stem, found in zip(mixed, self.tokenizer.encode_batch_fast(
                [s.decode() for s in mixed], add_special_tokens=False), strict=True):
            self.stems[stem] = array("I", found.ids).tobytes()
        for word, stem, ending in parts:
            self.words[word] = self.stems[stem] + self.stems[ending] if ending else self.stems[stem]


class IdFileWriter:
    """Writes one file of the format above; ``close`` adds the footer."""

    def __init__(self, out, bits: bool = False):
        self.out, self.bits = out, bits
        self.buffer, self.buffered = [], 0
        self.docs, self.lengths, self.planes = [], [], []
        self.at = out.write(MAGIC)
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, doc_id: int, ids: bytes) -> None:
        self.docs.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.buffer.append(ids)
        self.buffered += len(ids)
        if self.buffered >= 4 * BLOCK_IDS:
            data = b"".join(self.buffer)
            whole = len(data) - len(data) % (4 * BLOCK_IDS)
            for at in range(0, whole, 4 * BLOCK_IDS):
                self.flush(data[at:at + 4 * BLOCK_IDS])
            self.buffer, self.buffered = [data[whole:]], len(data) - whole

    def flush(self, data: bytes) -> None:
        sizes = []
        for plane in to_planes(np.frombuffer(data, "<u4"), self.bits):
            packed = self.packer.compress(plane)
            self.out.write(packed)
            sizes.append(len(packed))
        self.planes.append([self.at, len(data) // 4, sizes])
        self.at += sum(sizes)

    def close(self) -> None:
        if self.buffered:
            self.flush(b"".join(self.buffer))
        footer = self.packer.compress(json.dumps({
            "bits": self.bits, "docs": self.docs, "lengths": self.lengths,
            "blocks": self.planes}).encode())
        self.out.write(footer + len(footer).to_bytes(8, "little"))


def read_id_file(source) -> Iterator[tuple[int, int, np.ndarray]]:
    """Documents of an open id file in order: id, number of ids before it in the file, its ids."""
    size = source.seek(0, 2)
    source.seek(size - 8)
    length = int.from_bytes(source.read(8), "little")
    source.seek(size - 8 - length)
    unpacker = zstandard.ZstdDecompressor()
    footer = json.loads(unpacker.decompress(source.read(length)))
    blocks = iter(footer["blocks"])
    held, start = np.empty(0, "<u4"), 0
    for doc_id, count in zip(footer["docs"], footer["lengths"], strict=True):
        parts, have = [held], len(held)
        while have < count:
            at, n, sizes = next(blocks)
            source.seek(at)
            planes = [unpacker.decompress(source.read(s)) for s in sizes]
            parts.append(from_planes(planes, n, "<u4", footer["bits"]))
            have += n
        if len(parts) > 1:
            held = np.concatenate(parts)
        yield doc_id, start, held[:count]
        held, start = held[count:], start + count


def write_ids(docs: DataFrame, path: str, tokenizer_json: str, end_id: int | None = None,
              id_col: str = "doc_id", text_col: str = "text", bits: bool = False) -> DataFrame:
    """Encode every whole text and write the ids to files below ``path``, in order of the ids.

    ``end_id`` is appended to each document. A null text is empty. Returns the manifest, one
    row per file: ``shard`` (files in document order), ``file``, ``n_docs`` and ``n_ids``.
    A repeated task writes a file of its own; only files in the manifest count.
    """
    encoder = Shared(docs.sparkSession.sparkContext, WordEncoder(tokenizer_json))
    end = b"" if end_id is None else end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, name = TaskContext.get().partitionId(), None
        words, out = encoder.get(), None
        for batch in batches:
            if out is None:
                files, folder = filesystem(path)
                files.create_dir(folder, recursive=True)
                name = f"{folder}/ids-{shard:05d}-{uuid.uuid4().hex[:8]}.rbi"
                stream = files.open_output_stream(name, compression=None)
                out = IdFileWriter(stream, bits)
            doc_ids = iter(batch["id"].to_pylist())
            for texts in groups_of(text.as_py() for text in batch["text"]):
                for ids in words.encode_all(texts):
                    out.add(next(doc_ids), ids + end)
        if out is not None:
            out.close()
            stream.close()
            yield pa.RecordBatch.from_pydict({
                "shard": [shard], "file": [name.rsplit("/", 1)[1]],
                "n_docs": [len(out.docs)], "n_ids": [sum(out.lengths)]})

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"),
                           F.col(text_col).cast("binary").alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    return materialise(ordered.mapInArrow(
        write, "shard long, file string, n_docs long, n_ids long"), "id-manifest")


def read_ids(manifest: DataFrame, path: str) -> DataFrame:
    """Read id files back: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` of every document.

    ``start`` counts the ids of all documents before it over all files; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    files = max(1, manifest.count())
    placed = (manifest.withColumn("first", F.sum("n_ids").over(before) - F.col("n_ids"))
              .select("file", "first", "shard").repartitionByRange(files, "shard"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, folder = filesystem(path)
                with store.open_input_file(f"{folder}/{row['file']}") as source:
                    rows, held = [], 0
                    for doc_id, start, ids in read_id_file(source):
                        rows.append((doc_id, row["first"] + start, len(ids), ids.tobytes()))
                        held += len(ids)
                        if held > 1_000_000:
                            yield as_batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        ids, starts, counts, data = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()),
             pa.array(counts, pa.int64()), pa.array(data, pa.binary())],
            ["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
