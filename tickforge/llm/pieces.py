"""SentencePiece ids with the place of every piece in the original text.

A model first rewrites a text: at each place the longest prefix that its compiled
character map knows is replaced, white space may be dropped, and blanks become a
visible mark.  Here the rewriting keeps, for each byte of its result, the byte of the
source that it came from.  Pieces are cut from the rewritten text, so this record
gives every piece its span of bytes in the original.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

#: The mark that stands for a blank.
_BLANK = "▁".encode()


class CharacterMap:
    """The compiled character map of a model: a double-array trie of prefixes and their replacements."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").tolist()
        self.texts = compiled[4 + size :]
        starts = {key for key in range(128) if self._step(self._root(), key) is not None} if self.units else set()
        single = bytes(c for c in range(128) if c not in starts or not self._ascii_rule(c))
        #: Runs of ASCII bytes that no rule can touch; a rule may still join the last one to a mark behind it.
        self.plain = re.compile(b"[" + re.escape(single) + rb"]+(?=[\x00-\x7f]|\Z)") if single else None

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    def _root(self) -> int:
        return self._offset(self.units[0])

    def _step(self, node: int, key: int) -> tuple[int, int | None] | None:
        """The node below ``node`` by one byte, and the place of its replacement if a prefix ends there."""
        node ^= key
        unit = self.units[node] if node < len(self.units) else 0
        if unit & 0x800000FF != key or not unit:
            return None
        node ^= self._offset(unit)
        return node, self.units[node] & 0x7FFFFFFF if unit >> 8 & 1 else None

    def _ascii_rule(self, first: int) -> bool:
        node, value = self._step(self._root(), first)
        return value is not None or any(self._step(node, c) for c in range(128))

    def longest(self, data: bytes, at: int) -> tuple[bytes, int] | None:
        """The replacement of the longest known prefix of ``data[at:]``, and that prefix's length."""
        found, node = None, self._root() if self.units else 0
        for end in range(at, len(data) if self.units else at):
            step = self._step(node, data[end])
            if step is None:
                break
            node = step[0]
            if step[1] is not None:
                found = step[1], end + 1 - at
        if found is None:
            return None
        return self.texts[found[0] : self.texts.index(b"\0", found[0])], found[1]


class PieceEncoder:
    """Ids and source spans of texts, equal to what the library gives for the whole text."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            raw = file.read()
        model = sentencepiece_model_pb2.ModelProto.FromString(raw)
        self.library = SentencePieceProcessor(model_proto=raw)
        self.rules = sentencepiece_model_pb2.NormalizerSpec()
        self.rules.CopyFrom(model.normalizer_spec)
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.suffix_blank = model.trainer_spec.treat_whitespace_as_suffix
        own = [p.piece for p in model.pieces if p.type == model.SentencePiece.USER_DEFINED]
        self.own = re.compile(b"|".join(re.escape(p.encode()) for p in sorted(own, key=len, reverse=True))) if own else None

        # The text is already rewritten when it is cut, so this copy of the model leaves it as it is.
        model.normalizer_spec.Clear()
        model.normalizer_spec.add_dummy_prefix = False
        model.normalizer_spec.remove_extra_whitespaces = False
        self.cutter = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.widths = np.array([1 if p.type == model.SentencePiece.BYTE else len(p.piece.encode()) for p in model.pieces], dtype="<i4")
        self.unknown = self.cutter.unk_id()

    def rewritten(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text as the model reads it, and for each of its bytes, and its end, the byte of the source."""
        data = text.encode("utf-8", "replace")
        if not data:
            return b"", np.zeros(1, dtype=np.int64)
        if self.map.units or self.own:
            parts, origin, at = [], [], 0
            while at < len(data):
                own = self.own.match(data, at) if self.own else None
                plain = None if own or self.own or not self.map.plain else self.map.plain.match(data, at)
                kept = own or plain
                rule = None if kept else self.map.longest(data, at)
                if rule:
                    parts.append(rule[0])
                    origin.append(np.full(len(rule[0]), at))
                    at += rule[1]
                    continue
                end = kept.end() if kept else at + 1
                while not kept and end < len(data) and data[end] & 0xC0 == 0x80:
                    end += 1
                parts.append(data[at:end])
                origin.append(np.arange(at, end))
                at = end
            read, source = b"".join(parts), np.concatenate([*origin, [len(data)]])
        else:
            read, source = data, np.arange(len(data) + 1)
        letters = np.frombuffer(read, dtype=np.uint8)
        if self.rules.remove_extra_whitespaces:
            blank = letters == 32
            extra = blank & np.append(True, blank[:-1])
            letters, source = letters[~extra], np.append(source[:-1][~extra], source[-1])
            if not len(letters):
                return b"", source[-1:]
            read = letters.tobytes()
        if self.rules.add_dummy_prefix and not self.suffix_blank:
            read, source = b" " + read, np.append(source[:1], source)
            letters = np.frombuffer(read, dtype=np.uint8)
        blank_mark = b" "
        if self.rules.escape_whitespaces:
            blank_mark = _BLANK
            read = read.replace(b" ", blank_mark)
            source = np.repeat(source, np.append(np.where(letters == 32, len(blank_mark), 1), 1))
        if self.rules.remove_extra_whitespaces:
            while read.endswith(blank_mark):
                read = read[: -len(blank_mark)]
            source = np.append(source[: len(read)], source[-1])
        if self.rules.add_dummy_prefix and self.suffix_blank:
            read, source = read + blank_mark, np.append(source, np.repeat(source[-1], len(blank_mark)))
        return read, source

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces, and the byte of the text where each of them, and the last one's successor, starts."""
        read, source = self.rewritten(text)
        ids = self.cutter.encode(read.decode(), return_type="numpy")
        widths = self.widths[ids]
        if (ids == self.unknown).any():
            surfaces = [p.surface for p in self.cutter.encode(read.decode(), return_type="proto").pieces]
            widths = np.where(ids == self.unknown, [len(s.encode()) for s in surfaces], widths)
        return ids, source[np.append(0, np.cumsum(widths))]


@cache
def _worker_encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks that a worker process runs."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids, starts``: the piece ids of every row's whole text, with begin and end ids.

    ``starts`` has the place in the text's UTF-8 bytes where each piece begins and, as
    its last value, the length of the text; a piece ends where the next one begins.  The
    begin and end ids have empty spans.

    Null and empty texts have only the begin and end ids.  Repeated rows and null ids
    are rows like others, and an empty table has no rows.  Other columns are not read,
    whatever their names.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(model_path)
        begin, end = (np.array([i], dtype="<i4") for i in (encoder.library.bos_id(), encoder.library.eos_id()))
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                found = [encoder.encode(text or "") for text in part["text"].to_pylist()]
                columns = [part["id"]]
                for lists in ([np.concatenate((begin, ids, end)) for ids, _ in found], [np.concatenate((s[:1] * 0, s, s[-1:])) for _, s in found]):
                    ends = np.cumsum([0] + [len(values) for values in lists])
                    values = np.concatenate(lists).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)))
                yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "starts"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shape = f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, starts array<int>"
    return rows.mapInArrow(encoded, shape).withColumnRenamed("id", id_col)


def decoded_text(ids: Column | str, model_path: str) -> Column:
    """The text that the library decodes from a list of ids; null for null."""

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        library = _worker_encoder(model_path).library
        return pd.Series([None if ids is None else library.decode(ids.tolist()) for ids in lists], dtype=object)

    return decode(ids)
