"""Token ids of whole documents, cut into pieces that fit a training window."""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from ledgerlens.llm.wordarrays import slices

CACHED_UNITS = 1 << 20  #: encodings a worker keeps before it starts afresh
JOINED_RUNS = 2048

_LETTERS = re.compile("[a-zß-öø-ÿ]+")
_CLOSING = ".,;:!?*#$%&)-\"/|"  #: split off a unit's end; none of these ends a special token


class UnitEncoder:
    """Encodes texts by the units between spaces and line feeds, each encoded once.

    Only for vocabularies that drop white space and mark word ends with
    ``</w>``: there the ids of a text are those of its units in order.  Units
    of letters skip the tokenizer's normaliser and split pattern, which leave
    them as they are but for their case.
    """

    def __init__(self, path: str, cached_units: int = CACHED_UNITS):
        self.cached_units = cached_units
        self.whole = Tokenizer.from_file(path)
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.whole.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.units: dict[str, int] = defaultdict(count().__next__)  # numbers new units as they come
        self.parts: dict[str, int] = defaultdict(count().__next__)
        self.first, self.second = array("i"), array("i")  # a unit is two parts: its body and closing punctuation
        self.start, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)  # of each part in ids
        self.ids = np.zeros(0, np.uint16 if len(self.closes) <= 1 << 16 else np.uint32)

    def _learn(self, units: list[str]) -> None:
        bodies, ends = [], []
        for unit in units:
            body = unit.rstrip(_CLOSING)
            if body[-1:].isalnum():
                ends.append(unit[len(body) :])
                bodies.append(body.lower() if body.isascii() and body.isalpha() else body)
            else:
                ends.append("")
                bodies.append(unit)
        known = len(self.parts)
        self.first.extend(map(self.parts.__getitem__, bodies))
        self.second.extend(map(self.parts.__getitem__, ends))
        new = list(islice(reversed(self.parts), len(self.parts) - known))[::-1]
        simple = np.array([bool(_LETTERS.fullmatch(p)) for p in new], bool)
        runs = [p for p, s in zip(new, simple, strict=True) if s]
        others = self.whole.encode_batch([p for p, s in zip(new, simple, strict=True) if not s], add_special_tokens=False)
        ids = np.array(
            [i for k in range(0, len(runs), JOINED_RUNS)
             for i in self.letters.encode(" ".join(runs[k : k + JOINED_RUNS]), add_special_tokens=False).ids],
            self.ids.dtype,
        )
        order = np.concatenate([np.flatnonzero(simple), np.flatnonzero(~simple)])
        sizes = np.concatenate(
            [np.diff(np.flatnonzero(self.closes[ids]) + 1, prepend=0), np.array([len(e.ids) for e in others], np.int64)]
        )
        begin = np.cumsum(sizes) - sizes + len(self.ids)
        place = np.argsort(order)
        self.start, self.size = np.append(self.start, begin[place]), np.append(self.size, sizes[place])
        self.ids = np.concatenate([self.ids, ids, *(np.array(e.ids, self.ids.dtype) for e in others)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and each text's bounds."""
        if not texts:
            return self.ids[:0], np.zeros(1, np.int64)
        counts = [1 + t.count(" ") + t.count("\n") for t in texts]
        units = "\n".join(texts).replace("\n", " ").split(" ")
        if len(self.units) > self.cached_units:
            self.forget()
        known = len(self.units)
        at = np.fromiter(map(self.units.__getitem__, units), np.int32, len(units))
        if len(self.units) > known:
            self._learn(list(islice(reversed(self.units), len(self.units) - known))[::-1])
        both = np.empty(2 * len(at), np.int32)
        both[::2], both[1::2] = np.frombuffer(self.first, np.int32)[at], np.frombuffer(self.second, np.int32)[at]
        start, size = self.start[both], self.size[both]
        upto = np.concatenate(([0], np.cumsum(size)))
        ids = self.ids[np.repeat(start - upto[:-1], size) + np.arange(upto[-1])]
        return ids, upto[2 * np.concatenate(([0], np.cumsum(counts)))]


@lru_cache(maxsize=1)
def encoder(path: str, cached_units: int) -> UnitEncoder:
    """One encoder for each worker process, which lives across its tasks."""
    return UnitEncoder(path, cached_units)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int, id_col: str = "doc_id", text_col: str = "text",
    cached_units: int = CACHED_UNITS,
) -> DataFrame:
    """Every document's token ids and a closing ``end_id``, cut into full windows and a rest.

    Columns: ``id_col``, start (ids of the document before the piece), length,
    doc_tokens (ids of the whole document), ids (binary: unsigned 32-bit
    little-endian).  A null or empty text has only the closing id.
    ``cached_units`` bounds a worker's memory: about 250 bytes for each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_path, cached_units)
        for batch in batches:
            for row, upto, data, bounds in slices(batch["text"]):
                raw = data.tobytes()
                texts = [raw[a:b].decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                ids, at = own.encode(texts)
                ids = np.insert(ids, at[1:], end_id).astype("<u4")
                at += np.arange(len(at))
                total = np.diff(at)
                pieces = -(-total // window)
                doc = np.repeat(np.arange(len(total)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                length = np.minimum(window, total[doc] - start)
                cells = np.append(at[doc] + start, len(ids)).astype(np.int64) * 4
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(doc + row)), pa.array(start), pa.array(length), pa.array(total[doc]),
                     pa.LargeBinaryArray.from_buffers(
                         pa.large_binary(), len(doc), [None, pa.py_buffer(cells), pa.py_buffer(ids)]
                     ).cast(pa.binary())],
                    ["id", "start", "length", "doc_tokens", "ids"],
                )

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    pieces = docs.mapInArrow(run, f"id {id_type}, start long, length long, doc_tokens long, ids binary")
    return pieces.withColumnRenamed("id", id_col)
