"""Token ids from SentencePiece models, and text back from ids.

A text is a lattice of vocabulary pieces. A Viterbi pass keeps, for every
position, the one piece that a byte-pair encoding of the text so far can end
with: the piece must follow the one before it in a way that merging both again
gives the same two. Only positions within the longest piece can still be
continued, and ids are committed as soon as the paths back from all of these
run through one boundary.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
#: Word beginnings, and as many pairs of pieces, that a worker remembers, about 120 MB.
CACHED = 400_000
#: Parts with more characters are not remembered.
LONG = 64


class _Answers(dict):
    """Remembered answers of a function, forgotten when there are too many.
    Long texts are not remembered."""

    def __init__(self, answer: Callable[[str], bytes]):
        self.answer = answer

    def __missing__(self, text: str) -> bytes:
        found = self.answer(text)
        if len(text) <= LONG:
            if len(self) >= CACHED:
                self.clear()
            self[text] = found
        return found


class Codec:
    """Encoder and decoder for a byte-pair SentencePiece model with byte
    fallback. ``model`` holds the bytes of the model file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        special = {i for i in ids if source.is_control(i) or source.is_unknown(i) or source.is_unused(i)}
        self.bytes = {int(source.id_to_piece(i)[1:-1], 16): i for i in ids if source.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model has no byte pieces, so it cannot give every text back")
        self.pieces = {source.id_to_piece(i): i for i in ids if i not in special and not source.is_byte(i)}
        self.rank = {p: -source.get_score(i) for p, i in self.pieces.items()}
        self.text = [b""] * len(ids)
        for piece, i in self.pieces.items():
            self.text[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.text[i] = bytes([byte])
        self.longest = max(map(len, self.pieces))
        #: Every beginning of a piece, and whether it is a piece itself.
        self.begun = {p[:n]: p[:n] in self.pieces for p in self.pieces for n in range(1, len(p) + 1)}
        joined = [p for p in self.pieces if re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", p, re.S)]
        #: Cuts where no piece reaches across, so that parts can be remembered.
        self.parts = re.compile(".+" if joined else f"{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+", re.S)
        self.pairs: dict[tuple[str, str], bool] = {}
        #: Lengths of the pieces that share their last three characters, longest first.
        lengths: defaultdict[str, set[int]] = defaultdict(lambda: {1, 2})
        for piece in self.pieces:
            lengths[piece[-3:]].add(len(piece))
        self.lengths = {end: sorted(found, reverse=True) for end, found in lengths.items()}
        #: Pieces by id, empty for bytes, and packed ids of pieces and of bytes.
        self.name = [""] * len(ids)
        for piece, i in self.pieces.items():
            self.name[i] = piece
        self.packed = {piece: array("i", [i]).tobytes() for piece, i in self.pieces.items()}
        self.packed_byte = {byte: array("i", [i]).tobytes() for byte, i in self.bytes.items()}
        self.known = _Answers(self._encode_part)

    def _merged(self, text: str) -> list[str]:
        """``text`` after merging its best-ranked neighbours until none is left."""
        parts = list(text)
        while len(parts) > 1:
            best, at = min((self.rank.get(a + b, float("inf")), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == float("inf"):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, before: str, piece: str) -> bool:
        key = (before, piece)
        if (fits := self.pairs.get(key)) is None:
            if len(self.pairs) >= CACHED:
                self.pairs.clear()
            fits = self.pairs[key] = self._merged(before + piece) == [x for x in key if x]
        return fits

    def segment(self, text: str) -> list[str]:
        """Pieces of ``text`` in order. Positions reached so far are kept in a
        window, from which settled pieces leave as the paths back converge."""
        ends, settled, done = {0: ""}, 0, []
        begun, pairs, size, patience = self.begun, self.pairs, len(text), 8 * self.longest
        for start in range(size):
            if (before := ends.get(start)) is None:
                continue
            for end in range(start + 1, size + 1):
                piece = text[start:end]
                whole = begun.get(piece)
                if whole is None and end > start + 1:
                    break
                if whole is not False and end not in ends:
                    fits = pairs.get((before, piece))
                    if self._fits(before, piece) if fits is None else fits:
                        ends[end] = piece
                if whole is None:
                    break
            if len(ends) > patience:
                paths = [self._boundaries(ends, p, settled) for p in ends if p > start]
                settled, cut = max(set(paths[0]).intersection(*paths[1:])), settled
                done += self._between(ends, cut, settled)
                ends = {p: x for p, x in ends.items() if p >= settled}
        return done + self._between(ends, settled, size)

    @staticmethod
    def _boundaries(ends: dict[int, str], at: int, back_to: int) -> list[int]:
        path = [at]
        while at > back_to:
            at -= len(ends[at])
            path.append(at)
        return path

    def _between(self, ends: dict[int, str], first: int, last: int) -> list[str]:
        return [ends[at] for at in reversed(self._boundaries(ends, last, first)[:-1])]

    def _ids(self, piece: str) -> bytes:
        """The packed id of a piece, or those of the bytes of any other text."""
        return self.packed.get(piece) or b"".join(self.packed_byte[b] for b in piece.encode())

    def _encode_part(self, text: str) -> bytes:
        """The packed ids of a part of a text.

        For short parts, only positions on the way back from the end are
        settled, and as words share their beginnings, these answers are
        remembered too.
        """
        size = len(text)
        if size > 4 * self.longest:
            return b"".join(map(self._ids, self.segment(text)))
        packed, pairs, known = self.packed, self.pairs, self.known
        for length in self.lengths.get(text[-3:], (2, 1)):
            piece = text[-length:]
            if length > size or (length > 1 and piece not in packed):
                continue
            if length == size:
                return self._ids(piece)
            rest = text[:-length]
            ids = known[rest]
            before = self.name[int.from_bytes(ids[-4:], sys.byteorder)] or rest[-1]
            fits = pairs.get((before, piece))
            if self._fits(before, piece) if fits is None else fits:
                break
        return ids + self._ids(piece)

    def encode(self, text: str) -> array:
        """Ids of ``text``. The sign that models write for a space is spelled
        in bytes where the text itself holds it, so decoding gives it back."""
        ids = array("i")
        for i, run in enumerate(text.split(SPACE) if text else ()):
            if i:
                ids.extend(self.bytes[b] for b in SPACE.encode())
            parts = self.parts.findall((SPACE if i == 0 else "") + run.replace(" ", SPACE))
            ids.frombytes(b"".join(map(self.known.__getitem__, parts)))
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``; control ids have none."""
        return b"".join(map(self.text.__getitem__, ids))[1:].decode("utf-8", "replace")


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file; by default the one in the folder that the
    environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


@lru_cache(1)
def codec_for(model: bytes) -> Codec:
    """The codec of a model, kept by a worker process from task to task."""
    return Codec(model)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids (array of int), n_ids, and exact: whether decoding the ids
    gives the text back.

    A null text has null ids; an empty one has none. Repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(model)
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids, ends, exact = array("i"), [0], []
                for text in rows.column(1).to_pylist():
                    own = codec.encode(text or "")
                    exact.append(None if text is None else codec.decode(own) == text)
                    ids.extend(own)
                    ends.append(None if text is None else len(ids))
                starts = [ends[0]]
                for e in ends[1:]:
                    starts.append(starts[-1] if e is None else e)
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.frombuffer(ids, np.int32)), mask=pa.array([e is None for e in exact]))
                yield pa.RecordBatch.from_arrays([rows.column(0), lists, pa.array(exact, pa.bool_())], ["doc_id", "ids", "exact"])

    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    encoded = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, exact boolean")
    return encoded.select("doc_id", "ids", F.when(F.col("ids").isNotNull(), F.size("ids")).alias("n_ids"), "exact")


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_model())
