"""SentencePiece encoding and decoding with a prefix table.

A byte-pair encoding has a useful property: the encoding of any beginning of a text ends in
exactly one piece.  It is the piece that matches the end of that beginning and may follow the
last piece of what comes before it, where "may follow" means that the two pieces' own text
encodes to just those two.  An automaton finds all pieces that end at each position, a table
keeps the one that fits, and the ids are read off backwards from the end.

Texts are cut where no piece can reach across (before a space and around line ends), and each
distinct stretch is encoded once per worker.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from alertlake.deploy import ship_package
from alertlake.sources.tables import read_table

SPACE = "▁"
#: Distinct stretches that a worker remembers, and the most characters of one.  Longer ones seldom come again.
_CACHE, _SHORT = 400_000, 24
_STRETCH = re.compile(r" +[^ \n]*|[^ \n]+|\n")


@dataclass(frozen=True)
class Vocabulary:
    """What a model file says about its pieces; small enough to send to every task."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    plain: tuple[bool, ...]  # neither control, unknown nor byte
    byte_ids: tuple[int, ...]
    begin: int
    end: int

    @staticmethod
    def read(path: str) -> Vocabulary:
        """Read a model of type BPE with byte fallback and without text normalisation."""
        m = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(m.get_piece_size())
        plain = tuple(not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i)) for i in ids)
        return Vocabulary(tuple(map(m.id_to_piece, ids)), tuple(map(m.get_score, ids)), plain,
                          tuple(m.piece_to_id(f"<0x{b:02X}>") for b in range(256)), m.bos_id(), m.eos_id())


class Codec:
    """Encodes and decodes whole texts; one per task."""

    def __init__(self, vocabulary: Vocabulary):
        v = self.vocabulary = vocabulary
        self.ids = {p: i for i, p in enumerate(v.pieces) if v.plain[i]}
        self.ranks = {p: v.scores[i] for p, i in self.ids.items()}
        self.matches = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.matches.add_word(piece, (i, len(piece)))
        self.matches.make_automaton()
        self.follows: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.texts = [p.replace(SPACE, " ").encode() if ok else b"" for p, ok in zip(v.pieces, v.plain)]
        for b, i in enumerate(v.byte_ids):
            self.texts[i] = bytes([b])

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best pair until none is left."""
        parts, ranks = list(text), self.ranks
        while True:
            best = at = None
            for k in range(len(parts) - 1):
                rank = ranks.get(parts[k] + parts[k + 1])
                if rank is not None and (best is None or rank > best):
                    best, at = rank, k
            if at is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether ``right`` may come after ``left``; -1 stands for the start."""
        key = left << 20 | right if left >= 0 else ~right
        fits = self.follows.get(key)
        if fits is None:
            parts = [self.vocabulary.pieces[i] for i in (left, right) if i >= 0]
            fits = self.follows[key] = self._merged("".join(parts)) == parts
        return fits

    def _ids(self, text: str) -> list[int] | None:
        """Ids of a stretch; None if a character of it is no piece."""
        last, size = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        follows, may_follow = self.follows, self._may_follow
        for end, (piece, n) in self.matches.iter(text):
            end += 1
            start = end - n
            if size[end] or start and not size[start]:
                continue
            left = last[start]
            fits = follows.get(left << 20 | piece if left >= 0 else ~piece)
            if may_follow(left, piece) if fits is None else fits:
                last[end], size[end] = piece, n
        out, at = [], len(text)
        if at and not size[at]:
            return None
        while at:
            out.append(last[at])
            at -= size[at]
        return out[::-1]

    def _stretch(self, text: str) -> bytes:
        """Packed ids of a stretch; characters that are no piece become their bytes."""
        spaced = text.replace(" ", SPACE)
        found = self._ids(spaced)
        if found is None:
            found, run = [], ""
            for c in spaced:
                if c in self.ids:
                    run += c
                else:
                    found += self._ids(run)
                    found += [self.vocabulary.byte_ids[b] for b in c.encode()]
                    run = ""
            found += self._ids(run)
        packed = array("I", found).tobytes()
        if len(text) <= _SHORT:
            if len(self.known) >= _CACHE:
                self.known.clear()
            self.known[text] = packed
        return packed

    def encode(self, text: str | None) -> array:
        """All ids of a text, with the begin and end ids; a null text is empty."""
        text = (text or "").replace(SPACE, " ")
        known, stretch = self.known.get, self._stretch
        ids = array("I", [self.vocabulary.begin])
        ids.frombytes(b"".join([known(s) or stretch(s) for s in _STRETCH.findall(" " + text)] if text else []))
        ids.append(self.vocabulary.end)
        return ids

    def decode(self, ids: array | list[int]) -> str:
        """The text of ids: control ids vanish, and so does the space that encoding puts first."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def _little(ids: array) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    if array("I", [1]).tobytes()[0] != 1:
        ids = array("I", ids)
        ids.byteswap()
    return ids.tobytes()


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` (binary: little-endian unsigned 32-bit), ``n_tokens`` and ``decoded`` of every document.

    ``model`` is a model file on the driver's machine; its vocabulary travels with the tasks.
    Null texts are encoded as empty ones; other columns are ignored.
    """
    return _coded(docs, model, lambda ids, text: (ids, text), "ids binary, decoded string",
                  [("ids", pa.binary()), ("decoded", pa.string())])


def encoding_digests(docs: DataFrame, model: str) -> DataFrame:
    """As ``encode_documents``, with SHA-256 digests (lower-case hex) in place of the ids and the decoded text."""
    digest = lambda data: hashlib.sha256(data).hexdigest()
    return _coded(docs, model, lambda ids, text: (digest(ids), digest(text.encode())),
                  "ids_sha256 string, decoded_sha256 string", [("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])


def _coded(docs: DataFrame, model: str, show, ddl: str, fields: list) -> DataFrame:
    ship_package(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(model))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary.value)
        for batch in batches:
            rows, sizes = [], []
            for text in batch.column(1):
                ids = codec.encode(text.as_py())
                rows.append(show(_little(ids), codec.decode(ids)))
                sizes.append(len(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 *(pa.array([r[k] for r in rows], kind) for k, (_, kind) in enumerate(fields))],
                ["doc_id", "n_tokens", *(name for name, _ in fields)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(each, f"doc_id {kind}, n_tokens long, {ddl}")


def default_model() -> str:
    """The 32k-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark, folder: str, model: str | None = None) -> DataFrame:
    """Token counts and digests of every document's encoding and of its decoded text."""
    return encoding_digests(read_table(spark, folder, "documents"), model or default_model())
