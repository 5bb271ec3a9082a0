"""Token ids in Arrow files of equal-length sequences, open to zero-copy random access.

A shard is two Arrow IPC files: ``<name>.arrow`` holds the token stream cut into
fixed-size lists (``ids`` and ``mask``, false where the last sequence is padded), and
``<name>.docs.arrow`` holds each document's id, first token and token count. Shards follow
each other in ascending document order.
"""

from __future__ import annotations

import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from equitylake.llm.common import BYTE_LEVEL, LATIN_WORD, byte_level, load_tokenizer, text_or_empty

#: Sequences in one Arrow record batch.
BATCH_SEQUENCES = 256
#: Pieces a worker remembers before it starts afresh.
CACHED_PIECES = 1_000_000
#: A space beside other white space does not start a piece of its own.
SPACE_RUN = re.compile(r" (?:(?<=\s )|(?=\s))")
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Words, runs of ASCII marks and lone line ends are encoded each on its own. Apostrophes
#: (contractions) and angle brackets (special tokens) are left to the library.
PARTS = re.compile(rf"{LATIN_WORD.pattern}|[!-&(-/:;=?@\[-`{{-~]+|\n(?!\s)")


class PieceIds(dict):
    """Ids, as bytes, of a piece that follows a single space.

    A byte-level pre-tokenizer always cuts before a single space between two visible
    characters, so a text's ids are those of its pieces in a row.
    """

    def __init__(self, tokenizer_json: str, dtype: str):
        self.tokenizer, self.dtype = load_tokenizer(tokenizer_json), np.dtype(dtype)
        self.space, self.parts = chr(BYTE_LEVEL[32]), {}

    def direct(self, text: str) -> bytes:
        return array(self.dtype.char, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def part(self, part: str) -> bytes:
        """Ids of a part that opens no piece; a word goes straight to the merges."""
        if part not in self.parts:
            self.parts[part] = self.merged(byte_level(part)) if part[0].isalpha() else self.direct(part)
        return self.parts[part]

    def merged(self, word: str) -> bytes:
        return array(self.dtype.char, [t.id for t in self.tokenizer.model.tokenize(word)]).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if len(self) + len(self.parts) > CACHED_PIECES:
            self.clear()
            self.parts.clear()
        first, *rest = parts = PARTS.findall(piece) or [""]
        if first == piece and first[:1].isalpha():
            ids = self.merged(self.space + byte_level(piece))
        elif first[:1].isalpha() and "".join(parts) == piece:
            ids = self[first] + b"".join(map(self.part, rest))
        else:
            ids = self.direct(" " + piece)
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *rest = LONE_SPACE.split(text) if SPACE_RUN.search(text) else text.split(" ")
        return self.direct(first) + b"".join(map(self.__getitem__, rest))


_ids: dict[int, PieceIds] = {}


def _open_output(path: str):
    system, inner = fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return system.open_output_stream(inner)


def _open_input(path: str) -> pa.ipc.RecordBatchFileReader:
    system, inner = fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
    source = pa.memory_map(inner) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(inner)
    return pa.ipc.open_file(source)


class _SequenceWriter:
    """Cuts a token stream into sequences of ``length`` and writes them batch by batch."""

    def __init__(self, path: str, length: int, dtype: np.dtype):
        self.length, self.dtype, self.held, self.n_held = length, dtype, [], 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = _open_output(path)
        self.writer = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: bytes) -> None:
        self.held.append(ids)
        self.n_held += len(ids) // self.dtype.itemsize
        if self.n_held >= self.length * BATCH_SEQUENCES:
            self._write(self.n_held // self.length * self.length)

    def _write(self, n: int) -> None:
        stream = np.frombuffer(b"".join(self.held), self.dtype)
        ids, rest = stream[:n], stream[n:]
        padded = -(-n // self.length) * self.length
        mask = np.arange(padded) < n
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (np.pad(ids, (0, padded - n)), mask)]
        for batch in pa.Table.from_arrays(columns, schema=self.schema).to_batches(max_chunksize=BATCH_SEQUENCES):
            self.writer.write_batch(batch)
        self.held, self.n_held = [rest.tobytes()], len(rest)

    def close(self) -> None:
        if self.n_held:
            self._write(self.n_held)
        self.writer.close()
        self.sink.close()


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, length: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the ids in ascending id order.

    Returns the manifest, one row per shard: ``shard``, ``path`` (without ending),
    ``n_docs``, ``n_tokens``, ``start`` (tokens in all shards before it). A repeated task
    writes new files, and the manifest names only those of the attempt that counted.
    Null texts are empty and hold the end id alone; null ids come first; an empty table
    gives an empty manifest. ``folder`` must be a URI or path that every executor reaches.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    dtype = "uint16" if max(Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1, end_id) < 2**16 else "uint32"
    shared, key = spark.sparkContext.broadcast(tokenizer_json), hash(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        end = np.array([end_id], dtype).tobytes()
        writer, path, doc_ids, sizes = None, f"{folder}/part-{shard:06d}-{uuid.uuid4().hex[:8]}", [], []
        if key not in _ids:
            _ids[key] = PieceIds(shared.value, dtype)
        for batch in batches:
            if batch.num_rows and writer is None:
                writer = _SequenceWriter(f"{path}.arrow", length, np.dtype(dtype))
            for text in batch.column(1):
                ids = _ids[key].encode(text.as_py()) + end
                writer.add(ids)
                sizes.append(len(ids) // np.dtype(dtype).itemsize)
            doc_ids += batch.column(0).to_pylist()
        if writer:
            writer.close()
            n = np.array(sizes, "int64")
            index = pa.table({"doc_id": pa.array(doc_ids), "start": n.cumsum() - n, "n_tokens": n})
            with _open_output(f"{path}.docs.arrow") as sink, pa.ipc.new_file(sink, index.schema) as out:
                out.write_table(index)
            yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [path], "n_docs": [len(n)], "n_tokens": [int(n.sum())]})

    ordered = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    shards = sorted(ordered.mapInArrow(write, "shard long, path string, n_docs long, n_tokens long").collect())
    starts = np.cumsum([0] + [s.n_tokens for s in shards]).tolist()
    return spark.createDataFrame([(*s, at) for s, at in zip(shards, starts)], "shard long, path string, n_docs long, n_tokens long, start long")


def read_token_files(manifest: DataFrame, id_type: str = "long") -> DataFrame:
    """Read the files back, one row per document: ``doc_id``, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``ids_crc32`` of its ids as little-endian
    unsigned 32-bit integers."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (row for batch in batches for row in batch.itertuples()):
            index = _open_input(f"{shard.path}.docs.arrow").read_all()
            sequences = _open_input(f"{shard.path}.arrow")
            batches_read = (sequences.get_batch(i) for i in range(sequences.num_record_batches))
            blocks = (b.column("ids").flatten().to_numpy()[b.column("mask").flatten().to_numpy(zero_copy_only=False)] for b in batches_read)
            held, sums = np.empty(0, "uint32"), []
            for n in index["n_tokens"].to_pylist():
                parts, have = [held], len(held)
                while have < n:
                    parts.append(next(blocks))
                    have += len(parts[-1])
                held = np.concatenate(parts) if len(parts) > 1 else held
                sums.append(zlib.crc32(held[:n].astype("<u4").tobytes()))
                held = held[n:]
            yield pd.DataFrame({"doc_id": index["doc_id"].to_pandas(), "start": index["start"].to_numpy() + shard.start, "n_tokens": index["n_tokens"].to_numpy(), "ids_crc32": sums})

    n_shards = max(1, manifest.count())
    return manifest.repartition(n_shards).mapInPandas(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def read_sequence(manifest_row, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a shard, taken from the mapped file without reading the rest."""
    sequences = _open_input(f"{manifest_row.path}.arrow")
    batch = sequences.get_batch(number // BATCH_SEQUENCES)
    ids, mask = (batch.column(c)[number % BATCH_SEQUENCES].values for c in ("ids", "mask"))
    return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)
