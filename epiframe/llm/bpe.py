"""Byte-pair encoding of whole texts, long ones in parallel halves, and decoding back.

A long text is halved until each piece is short, wherever the cuts fall. Tasks
all over the cluster encode the pieces, and one per text puts their ids
together, two neighbours at a time. A cut inside a word leaves wrong ids
around it. So the last ids of the left side and the first of the right are
turned back into characters and encoded as one window. The window grows until
it begins with the id that the left side has there and ends with the id that
the right side has there.

Then the joined ids are those of the whole text: byte-pair encoding merges
neighbours in a fixed order of priority, so a row of ids is the encoding of its
text exactly if each two neighbours are the encoding of theirs. Inside the two
sides and inside the window that holds, and each border between them is a pair
that its side has too.
"""

from __future__ import annotations

import json
import unicodedata
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from epiframe.llm.common import map_batches, partitions, stored, text_bytes
from epiframe.llm.tokens import WordEncoder, slices

PIECE = 16_384  # bytes up to which a text is encoded at once
_NEAR = 24  # characters on each side that show how words are split at a cut
_WINDOW = 4  # ids taken from each side at first


class Joiner:
    """Cuts texts and joins the ids of their pieces, for a tokenizer whose model marks word ends."""

    def __init__(self, path: str):
        self.encoder = WordEncoder(path)
        self.full = self.encoder.full
        parts = json.loads(self.full.to_str())
        self.mark = parts["model"].get("end_of_word_suffix")
        if not self.mark:
            raise ValueError(f"{path}: the tokenizer's model marks no word ends")
        self.added = [t["content"] for t in parts["added_tokens"]]

    def _model(self, mark: str | None) -> Tokenizer:
        """The model alone, for words that are normalised and split."""
        parts = json.loads(self.full.to_str()) | {"normalizer": None, "pre_tokenizer": None}
        parts["model"]["end_of_word_suffix"] = mark
        return Tokenizer.from_str(json.dumps(parts))

    @cached_property
    def ended(self) -> Tokenizer:
        return self._model(self.mark)

    @cached_property
    def unended(self) -> Tokenizer:
        """For a word that goes on after the window."""
        return self._model(None)

    @cached_property
    def characters(self) -> list[str]:
        """Each id's characters, with a space after a word's end; no word holds a space."""
        found = [""] * self.full.get_vocab_size()
        for token, i in self.full.get_vocab().items():
            whole = token in self.added
            found[i] = token + " " if whole else token.removesuffix(self.mark) + " " * token.endswith(self.mark)
        return found

    def words(self, text: str) -> list[str]:
        return [word for word, _ in self.full.pre_tokenizer.pre_tokenize_str(self.full.normalizer.normalize_str(text))]

    def cut(self, text: str, start: int) -> tuple[int, bool] | None:
        """The first place from ``start`` where a text can be cut, and whether that is inside a word.

        Both sides must split into the words of the whole, but for one word
        that may be cut in two. Added tokens stay whole.
        """
        for at in range(start, len(text)):
            if unicodedata.combining(text[at]) or any(
                    text.find(t, max(0, at - len(t) + 1), at + len(t) - 1) >= 0 for t in self.added):
                continue
            left, right = text[max(0, at - _NEAR):at], text[at:at + _NEAR]
            whole, left, right = self.words(left + right), self.words(left), self.words(right)
            if whole == left + right:
                return at, False
            if left and right and whole == [*left[:-1], left[-1] + right[0], *right[1:]]:
                return at, True
        return None

    def halves(self, text: str, most: int, inside: bool = False) -> list[tuple[bool, str]]:
        """Pieces of at most ``most`` characters where possible, each with whether it begins inside a word."""
        place = self.cut(text, len(text) // 2) if len(text) > most else None
        if place is None:
            return [(inside, text)]
        return self.halves(text[:place[0]], most, inside) + self.halves(text[place[0]:], most, place[1])

    def encode_window(self, characters: str) -> list[int]:
        *words, rest = characters.split(" ")
        ids = [i for found in self.ended.encode_batch_fast(words, add_special_tokens=False) for i in found.ids]
        return ids + self.unended.encode(rest, add_special_tokens=False).ids if rest else ids

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of two pieces in a row that were cut inside a word."""
        size = _WINDOW
        while True:
            a, b = max(0, len(left) - size), min(size, len(right))
            before = "".join(self.characters[i] for i in left[a:])
            # The left side took its end for a word's end.
            window = self.encode_window(before[:-1] + "".join(self.characters[i] for i in right[:b]))
            if (a == 0 or window[0] == left[a]) and (b == len(right) or window[-1] == right[b - 1]):
                return np.concatenate([left[:a], np.array(window, left.dtype), right[b:]])
            size *= 2

    def join_all(self, pieces: list[tuple[bool, np.ndarray]]) -> np.ndarray:
        """Join neighbours until one row of ids is left."""
        while len(pieces) > 1:
            pairs = [(left[0], self.join(left[1], right[1]) if right[0] else np.concatenate([left[1], right[1]]))
                     for left, right in zip(pieces[::2], pieces[1::2])]
            pieces = pairs + pieces[len(pairs) * 2:]
        return pieces[0][1]


@lru_cache(maxsize=2)
def _joiner(path: str) -> Joiner:
    return Joiner(path)


def _encode(batch: pa.RecordBatch, tokenizer: str) -> list[bytes]:
    """The ids of each text as little-endian unsigned 32-bit integers."""
    out = []
    for part in slices(list(text_bytes(batch.column("text")))):
        ids, sizes = _joiner(tokenizer).encoder.texts(part, 0)
        raw, ends = ids.astype("<u4").tobytes(), np.cumsum(sizes) * 4
        out += [raw[end - 4 * size:end - 4] for size, end in zip(sizes.tolist(), ends.tolist())]
    return out


def _decode(encoded: list[bytes], tokenizer: str) -> list[str]:
    full = _joiner(tokenizer).full
    return [full.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False) for ids in encoded]


def encode(docs: DataFrame, tokenizer: str, piece: int = PIECE, decoded: bool = False) -> DataFrame:
    """doc_id and ids of every text, as the tokenizers library encodes it without special tokens around it.

    ``tokenizer`` is a tokenizers file whose model marks word ends and whose
    words hold no white space. ``ids`` are little-endian unsigned 32-bit
    integers in a binary. Texts of over ``piece`` bytes are encoded in halves.
    Each row is encoded on its own, repeated rows and rows without a doc_id
    too; null is an empty text; other columns are ignored. With ``decoded``,
    ``text`` is what ``decode`` makes of the ids, in the same pass.
    """
    schema = "doc_id long, ids binary" + ", text string" * decoded

    def result(batch: pa.RecordBatch, ids: list[bytes]) -> dict[str, object]:
        return {"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary())} | (
            {"text": _decode(ids, tokenizer)} if decoded else {})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    long = F.octet_length("text") > piece

    def whole(batch: pa.RecordBatch) -> dict[str, object]:
        return result(batch, _encode(batch, tokenizer))

    def cut(batch: pa.RecordBatch) -> dict[str, object]:
        rows = [(row, doc, part, *found) for row, doc, text in zip(*(batch.column(c).to_pylist() for c in (
            "row", "doc_id", "text"))) for part, found in enumerate(_joiner(tokenizer).halves(text, piece))]
        return dict(zip(("row", "doc_id", "part", "inside", "text"), map(list, zip(*rows))))

    def encode_pieces(batch: pa.RecordBatch) -> dict[str, object]:
        return {**{c: batch.column(c) for c in ("row", "doc_id", "part", "inside")},
                "ids": pa.array(_encode(batch, tokenizer), pa.binary())}

    def join(batch: pa.RecordBatch) -> dict[str, object]:
        return result(batch, [_joiner(tokenizer).join_all(
            [(p["inside"], np.frombuffer(p["ids"], "<u4")) for p in pieces]).tobytes()
            for pieces in batch.column("pieces").to_pylist()])

    # Stored, so that the row numbers stay the same whichever task is run again.
    pieces = stored(map_batches(texts.where(long).withColumn("row", F.monotonically_increasing_id()),
                                "row long, doc_id long, part long, inside boolean, text string", cut), "bpe-pieces")
    encoded = map_batches(pieces.repartition(partitions(docs), "row", "part"),
                          "row long, doc_id long, part long, inside boolean, ids binary", encode_pieces)
    by_text = encoded.groupBy("row", "doc_id").agg(
        F.sort_array(F.collect_list(F.struct("part", "inside", "ids"))).alias("pieces"))
    return map_batches(texts.where(~long), schema, whole).union(
        map_batches(by_text.select("doc_id", "pieces"), schema, join))


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add the text that the tokenizers library decodes from ``ids``, special tokens included."""
    def run(batch: pa.RecordBatch) -> dict[str, object]:
        ids = batch.column("ids")
        return {"doc_id": batch.column("doc_id"), "ids": ids, "text": _decode(ids.to_pylist(), tokenizer)}

    return map_batches(encoded.select("doc_id", "ids"), "doc_id long, ids binary, text string", run)
