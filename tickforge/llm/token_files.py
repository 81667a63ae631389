"""Token ids of whole documents as Parquet files.

Each document is one row: its id, its token ids as a list, and a few narrow
columns.  Ids are dictionary-encoded, so a common token costs few bits.  The
start offsets rise slowly and are delta-encoded by the format's second version.
Small pages with a page index let a reader fetch the ids of one document, or the
narrow columns alone, without reading the rest of a row group.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickforge.session import fresh_job_dir

#: Words of one worker whose ids are remembered; the store starts anew beyond this.
REMEMBERED_WORDS = 1_500_000
_SEPARATOR = "<|startoftext|>"


class WordEncoder:
    """Ids of texts from a tokenizer that never joins characters across blanks.

    Each different word is encoded once and remembered.  The result equals
    encoding the whole text.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.separator = self.tokenizer.token_to_id(_SEPARATOR)
        if self.separator is None:
            raise ValueError(f"the tokenizer has no token {_SEPARATOR}, by which the ids of words are told apart")
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, words: set[str]) -> None:
        plain = [w for w in words if "<|" not in w]
        if plain:
            ids = np.array(self.tokenizer.encode(_SEPARATOR.join(plain), add_special_tokens=False).ids, dtype="<u4")
            ends = np.append(np.flatnonzero(ids == self.separator), len(ids))
            starts = np.append(0, ends[:-1] + 1)
            raw = ids.tobytes()
            self.known.update((w, raw[4 * a : 4 * b]) for w, a, b in zip(plain, starts.tolist(), ends.tolist(), strict=True))
        for word in words.difference(plain):
            self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            new = set(words).difference(self.known)
            if new:
                if len(self.known) > REMEMBERED_WORDS:
                    self.known = {"": b""}
                    new = set(words) - {""}
                if new:
                    self._learn(new)
            yield b"".join(map(self.known.__getitem__, words))


@cache
def _worker_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks that a worker process runs."""
    return WordEncoder(path)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", files: int | None = None
) -> None:
    """Write ``doc_id, n_tokens, ids`` of every row to ``path``, in ascending order of id over all files.

    ``end_id`` is added after each document.  A null text counts as empty and has
    only the end id.  Rows with equal ids lie next to each other, in order of text.
    Null ids come first.  Other columns are not read.  An empty table writes no rows.
    """
    count = files or max(docs.sparkSession.sparkContext.defaultParallelism, docs.rdd.getNumPartitions())
    end = np.array([end_id], dtype="<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                raw = [ids + end for ids in encoder.encode([t or "" for t in part["text"].to_pylist()])]
                ends = np.cumsum([0] + [len(r) // 4 for r in raw])
                values = pa.array(np.frombuffer(b"".join(raw), dtype="<u4").view(np.int32))
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.diff(ends)), ids], ["doc_id", "n_tokens", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange(count, "doc_id").sortWithinPartitions("doc_id", "text")
    (
        ordered.mapInArrow(encoded, "doc_id long, n_tokens long, ids array<int>")
        .write.option("parquet.writer.version", "v2").option("parquet.enable.dictionary", "true")
        .option("parquet.block.size", 32 << 20).option("parquet.page.size", 64 << 10).option("parquet.page.row.count.limit", 1_000)
        .parquet(path)
    )


def read_token_index(spark, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files of ``path``.

    ``start`` is the number of ids in all documents before it.  ``ids_crc32`` is the
    unsigned checksum of its ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema("doc_id long, n_tokens long, ids array<int>").parquet(path)
    at = files.select("doc_id", "n_tokens", "ids", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            offsets = ids.offsets.to_numpy()
            values = ids.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes()
            sums = [zlib.crc32(values[4 * a : 4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            columns = [batch["doc_id"], batch["n_tokens"], pa.array(sums, pa.int64()), batch["file"], batch["row"]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_crc32", "file", "row"])

    rows = at.mapInArrow(checked, "doc_id long, n_tokens long, ids_crc32 long, file string, row long")
    sizes = files.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("total"))
    before = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_start"))
    inside = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(F.broadcast(starts), "file")
    return placed.select("doc_id", (F.col("file_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def tokenized(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of ``docs`` written as token files in a new folder under the shared checkpoint folder.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names; every executor must reach it.
    """
    spark = docs.sparkSession
    path = fresh_job_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id, id_col, text_col)
    return read_token_index(spark, path).withColumnRenamed("doc_id", id_col)
