"""Token ids of documents in Parquet files that can be read selectively.

One row for each document, in ascending order of its key over all files: the
key, the number of tokens and the ids as a list.  Ids are dictionary encoded, keys
and counts delta encoded; row groups and pages are small, and their indexes
let a reader with a range of keys fetch only the pages that hold them.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.llm.ordering import running_total

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}
#: Pieces of text whose ids each Python worker remembers.
REMEMBERED = 500_000
_ROWS = 256

#: Between two words that one space parts, tokens never cross, so that both sides
#: can be encoded on their own.
_PIECES = re.compile(r"(?<=\S) (?=\S)")
#: Nor do they cross from a letter to one of these marks.
_MARKS = ".,;:!?#$%&*"
#: Special tokens within a word, across a letter and a mark, or across lines.
_WITHIN_WORDS = re.compile(rf"\s*[^\W\d_]+\s*|.*[^\W\d_][{_MARKS}].*|.*\n.*", re.DOTALL)
#: Latin letters that aren't ASCII, as a byte-level model writes them: a character for each byte.
_LETTERS = {c: "".join(chr(b + 162 if b <= 160 else 323 if b == 173 else b) for b in chr(c).encode())
            for c in range(0x80, 0x250) if chr(c).isalpha()}


class _Pieces(dict):
    """Ids of pieces of text that follow ``space``, with that.  A piece is encoded when it is first looked up."""

    def __init__(self, tokenizer, space: str, after: _Pieces | None = None):
        super().__init__()
        self._tokenizer, self._model, self._space = tokenizer, tokenizer.model, space
        self._start = "\u0120" if space else ""  # the model's name for a space
        #: Pieces that follow no space.
        self._after = self if after is None else after
        self._line_end = array("I", tokenizer.encode("\n", add_special_tokens=False).ids).tobytes()
        self._by_word = tokenizer.normalizer is None and not any(
            _WITHIN_WORDS.fullmatch(t.content) for t in tokenizer.get_added_tokens_decoder().values())

    def encode(self, piece: str) -> bytes:
        found = self._tokenizer.encode_batch_fast([self._space + piece], add_special_tokens=False)
        return array("I", found[0].ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if self._by_word and piece.isalpha() and (piece.isascii() or max(piece) < "\u0250"):
            word = self._start + (piece if piece.isascii() else piece.translate(_LETTERS))
            ids = self[piece] = array("I", [t.id for t in self._model.tokenize(word)]).tobytes()
            return ids
        if not piece or piece.strip() != piece:
            raise KeyError(piece)  # there is more than one space around it
        if self._by_word:
            line, *more = piece.split("\n")
            if more and all(x and x.strip() == x for x in (line, *more)):  # hardly ever seen again, so not kept
                return self[line] + b"".join(self._line_end + self._after[x] for x in more)
            word = piece.rstrip(_MARKS)
            if word != piece and "A" <= word[-1:] < "\u0250" and word[-1].isalpha():
                again = word in self
                ids = self[word] + self._after[piece[len(word):]]
                if again:  # a rare word is hardly ever seen again with the same marks
                    self[piece] = ids
                return ids
        ids = self[piece] = self.encode(piece)
        return ids

    def forget(self) -> None:
        """Keep the half that was seen first, which has most of the frequent pieces."""
        kept = list(islice(self.items(), len(self) // 2))
        self.clear()
        self.update(kept)


class Encoder:
    """A byte-level BPE tokenizer that remembers the ids of words."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        self._first = _Pieces(tokenizer, "")
        self._known = _Pieces(tokenizer, " ", self._first)

    def _ids(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            return self._first[first] + b"".join(map(self._known.__getitem__, rest))
        except KeyError:  # more than one space somewhere
            first, *rest = _PIECES.split(text)
            return self._first.encode(first) + b"".join(
                self._known[p] if p.strip() == p else self._known.encode(p) for p in rest)

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit numbers."""
        found = [self._ids(text) for text in texts]
        if len(self._known) + len(self._first) > REMEMBERED:
            self._known.forget()
            self._first.forget()
        return found


@lru_cache(1)
def _encoder(definition: str) -> Encoder:
    """Kept for the tasks to come of the same Python worker."""
    return Encoder(definition)


def _encode(definition, end: int):
    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        encoder = _encoder(definition.value)
        last = np.array([end], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                ids = [x + last for x in encoder([t or "" for t in part.column(1).to_pylist()])]
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts), pa.ListArray.from_arrays(offsets, flat)],
                                                 ["key", "n_tokens", "ids"])
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text and write the ids, each document's followed by ``end``.

    ``tokenizer`` is the path of a tokenizer definition, read once on the
    driver.  A null text is encoded as an empty one.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    ordered = docs.select(F.col(key), F.col(text).cast("string")).repartitionByRange(key).sortWithinPartitions(key)
    ids = ordered.mapInArrow(_encode(definition, end),
                             f"key {docs.schema[key].dataType.simpleString()}, n_tokens long, ids array<int>")
    ids.withColumnRenamed("key", key).write.options(**FILE_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents; filters on the key and unused columns save reading."""
    return spark.read.parquet(path)


def _checksums(batches):
    for batch in batches:
        ids = batch.column(1)
        values, offsets = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b].astype("<i4", copy=False).tobytes()) for a, b in zip(offsets, offsets[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums, pa.int64())], ["key", "ids_crc32"])


def token_index(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """From the files: ``key``, ``start`` (tokens of all documents before it), ``n_tokens``, ``ids_crc32``."""
    stored = read_tokens(spark, path)
    starts = running_total(stored.select(key, "n_tokens"), [key], "n_tokens", "start")
    sums = stored.select(key, "ids").mapInArrow(_checksums, f"key {stored.schema[key].dataType.simpleString()}, ids_crc32 long")
    return starts.join(sums.withColumnRenamed("key", key), key).select(key, "start", "n_tokens", "ids_crc32")
