"""Write token ids as length-delimited binary records, with an offset index for shuffled reads.

A record file is a run of frames, all numbers little-endian:

    uint64  length of the payload
    uint32  masked CRC-32 of those eight bytes
    payload: int64 document id, uint8 1 if the id is null, uint8 bytes of a token id (2 or 4),
             then the document's token ids, deflated
    uint32  masked CRC-32 of the payload

A checksum ``c`` is masked as ``rotate_right(c, 15) + 0xA282EAD8``, so that a checksum of data
that holds checksums stays sound.  Beside each ``part.records`` lies ``part.index``: the uint64
offset of every frame.  A reader picks records in any order by these offsets.

Files are written under a name of their own for each attempt and take part only through
the manifest, so a repeated or lost task leaves no doubles.
"""

from __future__ import annotations

import io
import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from tokenizers import Tokenizer

from demandlens.llm.text import read_table, stored
from demandlens.session import run_dir

#: UTF-8 bytes of text that go into one record file, about.
FILE_BYTES = 16 << 20
#: Words that a task remembers for good; it meets the frequent ones first.
REMEMBERED = 1 << 18
#: Texts that a task turns into Python strings at a time.
AT_ONCE = 64
_MASK = 0xA282EAD8
# white space, a space, and more white space: there the pieces of a text depend on each other
_RUN = re.compile(r"\s (?:\s|\Z)")


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK) & 0xFFFFFFFF


class ByteEncoder:
    """Token ids of texts under a byte-level BPE tokenizer, as packed little-endian integers.

    Such a tokenizer first cuts a text into pieces, and a space before another character
    always starts one.  Each task so encodes a word with its leading space once and
    remembers the ids.  Texts with longer runs of white space are encoded whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = self.tokenizer.get_vocab_size()
        self.kind = "<u2" if size <= 1 << 16 else "<u4"
        self.by_word = '"ByteLevel"' in definition and '"use_regex":true' in re.sub(r"\s", "", definition) and '"add_prefix_space":true' not in re.sub(
            r"\s", "", definition).split('"post_processor"')[0]
        # byte-level vocabularies write a space as this letter
        self.after_space = np.array([(self.tokenizer.id_to_token(i) or "").startswith("\u0120") for i in range(size)])
        #: Ids of words that follow a space, which the key leaves out.
        self.known: dict[str, bytes] = {}

    def pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.kind).tobytes()

    def whole(self, texts: list[str]) -> list[bytes]:
        return [self.pack(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: Iterable[str]) -> None:
        """Encode new words together, as one call costs more than a word; those that end in white space would run into the next."""
        joined, alone = [], []
        for word in words:
            (alone if not word or word[-1].isspace() else joined).append(word)
        self.known.update(zip(alone, self.whole([f" {w}" for w in alone])))
        if joined:
            found = self.tokenizer.encode_batch_fast([" " + " ".join(joined)], add_special_tokens=False)[0].ids
            ids = np.array(found, self.kind)
            starts = (np.flatnonzero(self.after_space[ids]) * ids.itemsize).tolist()
            packed = ids.tobytes()
            self.known.update(zip(joined, (packed[a:b] for a, b in zip(starts, [*starts[1:], len(packed)])), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        cut = [None if not self.by_word or _RUN.search(t) else t.split(" ") for t in texts]
        new = set().union(*(words[1:] for words in cut if words)).difference(self.known)
        self.learn(new)
        first = self.whole([words[0] if words else text for words, text in zip(cut, texts)])
        packed = [start + b"".join(map(self.known.__getitem__, words[1:])) if words else start for words, start in zip(cut, first)]
        if len(self.known) > REMEMBERED:
            for word in new:
                del self.known[word]
        return packed


@lru_cache(maxsize=1)
def byte_encoder(definition: str) -> ByteEncoder:
    """The encoder of this process, which later tasks find with the words that it remembers."""
    return ByteEncoder(definition)


def frame(doc_id: int | None, ids: bytes, width: int) -> bytes:
    payload = (doc_id or 0).to_bytes(8, "little", signed=True) + bytes([doc_id is None, width]) + zlib.compress(ids, 1)
    length = len(payload).to_bytes(8, "little")
    return b"".join([length, masked_crc(length).to_bytes(4, "little"), payload, masked_crc(payload).to_bytes(4, "little")])


def read_frame(file: io.IOBase, offset: int) -> tuple[int | None, np.ndarray]:
    """The document id and token ids of the record at an offset; a damaged record is an error."""
    file.seek(offset)
    head = file.read(12)
    if masked_crc(head[:8]) != int.from_bytes(head[8:], "little"):
        raise ValueError(f"damaged record length at offset {offset}")
    data = file.read(int.from_bytes(head[:8], "little") + 4)
    payload = data[:-4]
    if masked_crc(payload) != int.from_bytes(data[-4:], "little"):
        raise ValueError(f"damaged record at offset {offset}")
    ids = np.frombuffer(zlib.decompress(payload[10:]), f"<u{payload[9]}")
    return None if payload[8] else int.from_bytes(payload[:8], "little", signed=True), ids


def write_records(documents: DataFrame, folder: str, definition: str, end_id: int) -> DataFrame:
    """Encode every text, write record files in ascending order of ids, and return their manifest.

    ``definition`` is the content of a tokenizer file and ``end_id`` ends each document.  The
    manifest has (part, file, n_records, n_tokens); parts ascend with the ids, null ids first.
    A null text counts as empty and still gets its end.  Repeated ids stay, in the order of
    their texts' hashes.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // FILE_BYTES))
    where, root = fs.FileSystem.from_uri(folder)
    where.create_dir(root, recursive=True)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, place = byte_encoder(definition), fs.FileSystem.from_uri(folder)[0]
        part, name = TaskContext.get().partitionId(), f"{root}/{uuid.uuid4().hex}"
        end, width = encoder.pack([end_id]), np.dtype(encoder.kind).itemsize
        offsets, tokens, at = [], 0, 0
        with place.open_output_stream(f"{name}.records", compression=None) as file:
            for some in (batch.slice(i, AT_ONCE) for batch in batches for i in range(0, len(batch), AT_ONCE)):
                for doc_id, ids in zip(some["doc_id"].to_pylist(), encoder.encode(some["text"].to_pylist())):
                    ids += end
                    data = frame(doc_id, ids, width)
                    file.write(data)
                    offsets.append(at)
                    at += len(data)
                    tokens += len(ids) // width
        with place.open_output_stream(f"{name}.index", compression=None) as file:
            file.write(np.array(offsets, "<u8").tobytes())
        yield pa.record_batch({"part": pa.array([part], pa.int32()), "file": [name], "n_records": [len(offsets)], "n_tokens": [tokens]})

    ordered = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange(int(parts), "doc_id").sortWithinPartitions(
        "doc_id", F.xxhash64("text"))
    return stored(ordered.mapInArrow(written, "part int, file string, n_records long, n_tokens long").where("n_records > 0"), "token-records")


def read_records(manifest: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every record, read back by the offset index.

    ``start`` counts the token ids of all records before; the checksum is that of the ids as
    little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = fs.FileSystem.from_uri(folder)[0]
        for batch in batches:
            for row in batch.itertuples():
                with place.open_input_file(f"{row.file}.index") as file:
                    offsets = np.frombuffer(file.read(), "<u8")
                with place.open_input_file(f"{row.file}.records") as file:
                    found = [(i, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for i, ids in (read_frame(file, int(o)) for o in offsets)]
                ids, lengths, sums = zip(*found)
                ends = np.cumsum(lengths)
                yield pd.DataFrame({"doc_id": pd.array(ids, "Int64"), "start": row.start + ends - lengths, "n_tokens": lengths, "ids_crc32": sums})

    # one short row for each file
    before = F.sum("n_tokens").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    files = manifest.withColumn("start", F.coalesce(before, F.lit(0)))
    return files.repartition(max(1, manifest.count()), "part").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def record_documents(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Write the documents' token ids to a new folder of record files, and return what these hold."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    folder = run_dir(documents.sparkSession, "token-records")
    if "://" not in folder:
        folder = folder if folder.startswith("file:") else f"file://{folder}"
    return read_records(write_records(documents, folder, definition, end_id=2), folder)


def document_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids in the record files."""
    return record_documents(read_table(spark, folder, "documents"))
