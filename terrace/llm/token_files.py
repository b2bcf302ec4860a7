"""Token sequences in Arrow's file format, for zero-copy random access.

Each file holds record batches of equal-length sequences: ``input_ids`` and ``attention_mask`` are fixed-size lists,
so a memory-mapped reader finds sequence ``i`` by arithmetic. Documents lie end to end in key order and each file's last
sequence is padded, with its mask off. An index file beside it says where each document begins.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from terrace.llm.files import folder_uri, open_location
from terrace.llm.tokens import ids_crc32, worker_encoder
from terrace.session import run_dir

SEQUENCE_TOKENS = 2048
#: Sequences in one record batch of a file.
BATCH_SEQUENCES = 256


class SequenceWriter:
    """Writes ids to one file of sequences; only one record batch is held at a time."""

    def __init__(self, path: str, dtype: np.dtype, length: int):
        import pyarrow as pa

        self.pa, self.length, self.dtype = pa, length, dtype
        self.ids_type = pa.list_(pa.from_numpy_dtype(dtype), length)
        schema = pa.schema([("input_ids", self.ids_type), ("attention_mask", pa.list_(pa.bool_(), length))])
        system, name = open_location(path)
        self.sink = system.open_output_stream(name)
        self.file = pa.ipc.new_file(self.sink, schema)
        self.schema, self.waiting, self.held = schema, [], 0

    def add(self, ids: bytes) -> None:
        self.waiting.append(ids)
        self.held += len(ids) // self.dtype.itemsize
        whole = self.length * BATCH_SEQUENCES
        if self.held >= whole:
            self._flush(self.held // whole * whole)

    def _flush(self, n: int) -> None:
        """Write the first ``n`` ids and padding up to a whole sequence."""
        pa, held = self.pa, np.frombuffer(b"".join(self.waiting), self.dtype)
        size = -(-n // self.length) * self.length
        ids, mask = np.zeros(size, self.dtype), np.zeros(size, bool)
        ids[:n], mask[:n] = held[:n], True
        for a in range(0, size, self.length * BATCH_SEQUENCES):
            b = a + self.length * BATCH_SEQUENCES
            columns = [
                pa.FixedSizeListArray.from_arrays(pa.array(ids[a:b]), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(mask[a:b]), self.length),
            ]
            self.file.write_batch(pa.record_batch(columns, schema=self.schema))
        self.waiting, self.held = [held[n:].tobytes()], self.held - n

    def close(self) -> None:
        if self.held:
            self._flush(self.held)
        self.file.close()
        self.sink.close()


def read_sequence(path: str, i: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of sequence ``i`` of a file; a local file is mapped into memory and only this sequence's pages are read."""
    import pyarrow as pa

    system, name = open_location(path)
    source = pa.memory_map(name) if system.type_name == "local" else system.open_input_file(name)
    with source:
        batch, row = pa.ipc.open_file(source).get_batch(i // BATCH_SEQUENCES), i % BATCH_SEQUENCES
        ids, mask = (batch[c][row].values for c in ("input_ids", "attention_mask"))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


def write_sequences(docs: DataFrame, tokenizer_file: str, folder: str, key: str = "doc_id", text: str = "text", end_id: int = 0,
                    sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode whole texts, append ``end_id`` to each, and write them in key order; returns the files written.

    One row per file: part (files in key order), path, index_path, documents, tokens, first_token (tokens before the
    file). Null texts count as empty. A task that runs again writes under a new name, and only the names of
    finished tasks are returned. Null keys come first; rows that repeat a key are all written.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow as pa
        from pyspark import TaskContext

        part, writer, encoder = TaskContext.get().partitionId(), None, None
        keys, lengths = [], []
        for batch in batches:
            if writer is None and len(batch):
                encoder = worker_encoder(tokenizer_file)
                end = np.asarray([end_id], encoder.dtype).tobytes()
                path = f"{folder}/sequences-{part:06d}-{uuid.uuid4().hex[:8]}"
                writer = SequenceWriter(f"{path}.arrow", encoder.dtype, sequence_tokens)
            for k, t in zip(batch["key"], batch["text"]):
                ids = encoder.encode(t) + end
                writer.add(ids)
                keys.append(k)
                lengths.append(len(ids) // encoder.dtype.itemsize)
        if writer is None:
            return
        writer.close()
        n = np.asarray(lengths, np.int64)
        index = pa.table({"key": pa.array(keys, from_pandas=True), "start": np.cumsum(n) - n, "n_tokens": n})
        system, name = open_location(f"{path}.index.arrow")
        with system.open_output_stream(name) as sink, pa.ipc.new_file(sink, index.schema) as out:
            out.write_table(index)
        yield pd.DataFrame({"part": [part], "path": [f"{path}.arrow"], "index_path": [f"{path}.index.arrow"], "documents": [len(n)], "tokens": [int(n.sum())]})

    spark = docs.sparkSession
    folder = folder_uri(spark, folder)
    ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    files = ordered.mapInPandas(write, "part int, path string, index_path string, documents long, tokens long")
    files.write.parquet(f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_token", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_documents(files: DataFrame, key: str = "doc_id", key_type: str = "bigint") -> DataFrame:
    """Read written files back: per document its key, start (tokens before it in all files), n_tokens and ids_crc32."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow as pa

        for batch in batches:
            for f in batch.itertuples():
                system, name = open_location(f.index_path)
                with system.open_input_file(name) as source:
                    index = pa.ipc.open_file(source).read_all()
                ends = (index["start"].to_numpy() + index["n_tokens"].to_numpy()).tolist()
                crcs, crc, at, i = [], 0, 0, 0
                system, name = open_location(f.path)
                with system.open_input_file(name) as source:
                    sequences = pa.ipc.open_file(source)
                    for b in range(sequences.num_record_batches):
                        held = sequences.get_batch(b)
                        ids = held["input_ids"].flatten().to_numpy()[held["attention_mask"].flatten().to_numpy(zero_copy_only=False)]
                        a = 0
                        while a < len(ids):
                            z = min(len(ids), ends[i] - at)
                            crc = ids_crc32(ids[a:z], crc)
                            if z == ends[i] - at:
                                crcs.append(crc)
                                crc, i = 0, i + 1
                            a = z
                        at += len(ids)
                yield pd.DataFrame({
                    "key": index["key"].to_pandas(), "start": index["start"].to_numpy() + f.first_token,
                    "n_tokens": index["n_tokens"].to_numpy(), "ids_crc32": crcs,
                })

    each = files.select("part", "path", "index_path", "first_token")
    each = each.repartition(max(1, each.count()))  # a task per file, whatever their size in this table
    return each.mapInPandas(read, f"key {key_type}, start long, n_tokens long, ids_crc32 long").withColumnRenamed("key", key)


def encode_to_files(docs: DataFrame, tokenizer_file: str, folder: str | None = None, key: str = "doc_id", text: str = "text", end_id: int = 0) -> DataFrame:
    """Write all documents as sequences and return what the files hold of each."""
    folder = folder or run_dir(docs.sparkSession, "token-sequences")
    files = write_sequences(docs, tokenizer_file, folder, key, text, end_id)
    return read_documents(files, key, docs.schema[key].dataType.simpleString())
