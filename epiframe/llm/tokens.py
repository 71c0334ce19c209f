"""Token ids of whole documents in compressed files, written in document order."""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from epiframe.llm import huffman, rolling
from epiframe.llm.common import map_batches, partitions, ranges, running_total, text_bytes
from epiframe.session import run_path

_SLICE = 2 << 20  # bytes of text worked on at once
_NAMED = 1 << 20  # bytes of text whose words are named at once
_ENCODED = 10_000  # words given to the tokenizer at once, which holds far more than ids for each
_PACKED = 2 << 20  # bytes of ids packed into one row
_KNOWN = 1 << 20  # words that a worker remembers

_SPACE = np.array([32], np.uint8)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, each distinct word once.

    Such a tokenizer never joins characters of two words, so a text's ids are
    its words' ids in a row. Words made of letters alone need neither
    normalising nor splitting and go straight to the tokenizer's BPE model;
    all others take the tokenizer's full path.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.full = Tokenizer.from_file(path)
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # Words met so far, by name: where their ids are in ``flat``, how many, and how often the word came.
        self.names, self.flat = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.begins, self.lengths, self.times = (np.zeros(0, np.int64) for _ in range(3))

    def words(self, words: list[str]) -> list[list[int]]:
        out: list[list[int]] = [[]] * len(words)
        plain, marks, stems, rest = [], [], [], []
        for i, word in enumerate(words):
            stem = word.rstrip(",.")
            lower = stem.lower()
            # A sigma's lower case depends on its neighbours in Python, not in the tokenizer. The lower case of a
            # letter may hold a mark that is none (the dot of a Turkish capital i), where the tokenizer splits.
            if stem.isalpha() and lower.isalpha() and "Σ" not in stem and (
                    stem.isascii() or unicodedata.is_normalized("NFC", stem)):
                plain.append(i)
                stems.append(lower)
                marks.append(word[len(stem):])
            else:
                rest.append(i)
        ends = {m: self.full.encode(m, add_special_tokens=False).ids for m in set(marks)}
        for i, mark, got in zip(plain, marks, self.letters.encode_batch_fast(stems, add_special_tokens=False)):
            out[i] = got.ids + ends[mark]
        for i, got in zip(rest, self.full.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            out[i] = got.ids
        return out

    def texts(self, texts: list[np.ndarray], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, ``end_id`` after each text, and the number of ids of each text."""
        names, begins, raw = [], [], []
        for part in slices(texts, _NAMED):
            data = np.concatenate([x for text in part for x in (text, _SPACE)])
            start, end = rolling.word_spans(data)
            names.append(rolling.names_of_words(data, start, end))
            begins.append(start + sum(map(len, raw)))
            raw.append(data.tobytes())
        start, raw = np.concatenate(begins), b"".join(raw)
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        found, first, which, times = np.unique(np.concatenate(names), return_index=True, return_inverse=True,
                                               return_counts=True)
        if len(self.names) > _KNOWN:
            self.forget()
        new = np.flatnonzero(~np.isin(found, self.names, assume_unique=True))
        self.remember(found[new], [_WORD.match(raw, at)[0].decode("utf-8") for at in start[first[new]].tolist()])
        known = np.searchsorted(self.names, found)
        self.times[known] += times
        which = known[which]
        after = np.searchsorted(start, text_ends)  # words up to the end of each text
        which = np.insert(which, after, len(self.names))
        size = np.append(self.lengths, 1)[which]
        ids = np.append(self.flat, np.uint32(end_id))[ranges(np.append(self.begins, len(self.flat))[which], size)]
        ends = np.cumsum(size)[after + np.arange(len(after))]
        return ids, np.diff(ends, prepend=0)

    def forget(self) -> None:
        """Drop the less frequent half of the words."""
        kept = np.sort(np.argpartition(self.times, len(self.times) // 2)[len(self.times) // 2:])
        self.flat = self.flat[ranges(self.begins[kept], self.lengths[kept])]
        self.names, self.lengths, self.times = self.names[kept], self.lengths[kept], self.times[kept]
        self.begins = np.cumsum(self.lengths) - self.lengths

    def remember(self, names: np.ndarray, words: list[str]) -> None:
        """Encode new words and add them to the table."""
        coded = [ids for at in range(0, len(words), _ENCODED) for ids in self.words(words[at:at + _ENCODED])]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        order = np.argsort(every := np.concatenate([self.names, names]), kind="stable")
        self.names = every[order]
        self.begins = np.concatenate([self.begins, len(self.flat) + np.cumsum(lengths) - lengths])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]
        self.times = np.concatenate([self.times, np.zeros_like(lengths)])[order]
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(coded), np.uint32, int(lengths.sum()))])


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def slices(texts: list[np.ndarray], most: int = _SLICE) -> list[list[np.ndarray]]:
    """Split texts so that each part has a bounded number of bytes (or one text)."""
    parts, size = [[]], 0
    for text in texts:
        if size + len(text) > most and parts[-1]:
            parts.append([])
            size = 0
        parts[-1].append(text)
        size += len(text)
    return parts


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Encode every text and write the ids under ``path`` in ascending doc_id order.

    ``path``/blocks holds a row per run of documents: ``doc_ids`` and
    ``n_tokens`` (little-endian 64-bit), ``bits`` (the ids' Huffman codes) and
    ``offsets`` (the bit at which every 512th id starts, so that parts can be
    decoded on their own). ``path``/codebook holds the code length of each id;
    canonical codes follow from the lengths. Codes come from the counts of all
    ids of all documents. The table of counts is as long as the vocabulary.

    Null texts have only the end id. Rows without a doc_id are left out;
    repeated rows are written each. Other columns are ignored.
    """
    spark = docs.sparkSession

    def encode(batch: pa.RecordBatch) -> dict[str, object]:
        out = []
        for part in slices(list(text_bytes(batch.column("text")))):
            ids, sizes = _encoder(tokenizer).texts(part, end_id)
            ends = np.cumsum(sizes) * 4
            raw = ids.astype("<u4").tobytes()
            out += [raw[e - 4 * s:e] for s, e in zip(sizes.tolist(), ends.tolist())]
        # Two bytes an id where the vocabulary allows it.
        return {"doc_id": batch.column("doc_id"), "ids": pa.array(map(_narrow, out), pa.binary())}

    # Sorted before encoding: finding the ranges reads its input once more, which must not encode it too.
    wanted = (docs.where("doc_id is not null").select("doc_id", "text")
              .repartitionByRange(partitions(docs), "doc_id").sortWithinPartitions("doc_id"))
    map_batches(wanted, "doc_id long, ids binary", encode).write.parquet(f"{path}/ids")
    ids = spark.read.schema("doc_id long, ids binary").parquet(f"{path}/ids")

    def count(batch: pa.RecordBatch) -> dict[str, object]:
        counts = [np.unique(np.concatenate([_wide(x.tobytes()) for x in part]), return_counts=True) for part in slices(
            [np.frombuffer(x, np.uint8) for x in batch.column("ids").to_pylist()])]
        return {c: pa.array(np.concatenate([x[i] for x in counts]).astype(np.int64)) for i, c in enumerate(("id", "n"))}

    rows = map_batches(ids, "id long, n long", count).groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r.id] = r.n
    lengths = huffman.code_lengths(counts)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").write.parquet(f"{path}/codebook")

    def pack(batch: pa.RecordBatch) -> dict[str, object]:
        out: dict[str, list] = {c: [] for c in ("first_doc", "total", "doc_ids", "n_tokens", "bits", "offsets")}
        doc_ids, at = np.asarray(batch.column("doc_id")).astype("<i8"), 0
        for part in slices([np.frombuffer(x, np.uint8) for x in batch.column("ids").to_pylist()], _PACKED):
            each = [_wide(x.tobytes()) for x in part]
            bits, offsets = huffman.encode(np.concatenate(each), lengths)
            sizes = np.array([len(x) for x in each], "<i8")
            own, at = doc_ids[at:at + len(each)], at + len(each)
            for c, v in zip(out, (int(own[0]), int(sizes.sum()), own.tobytes(), sizes.tobytes(), bits,
                                  offsets.astype("<i8").tobytes())):
                out[c].append(v)
        return {c: pa.array(v) for c, v in out.items()}

    map_batches(ids, _BLOCKS, pack).write.parquet(f"{path}/blocks")


_BLOCKS = "first_doc long, total long, doc_ids binary, n_tokens binary, bits binary, offsets binary"


def _narrow(raw: bytes) -> bytes:
    """Ids as 16-bit values after a zero byte, or as 32-bit values after a one byte."""
    ids = np.frombuffer(raw, "<u4")
    return b"\0" + ids.astype("<u2").tobytes() if not len(ids) or ids.max() < 1 << 16 else b"\1" + raw


def _wide(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, "<u4" if raw[0] else "<u2", offset=1).astype(np.uint32)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode what ``write_tokens`` wrote: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before; the checksum covers the
    document's ids as little-endian 32-bit values.
    """
    lengths = np.frombuffer(spark.read.parquet(f"{path}/codebook").first().lengths, np.uint8)
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks").withColumn("block", F.monotonically_increasing_id())
    starts = running_total(blocks.select("first_doc", "total", "block"), ["first_doc", "block"], "total",
                           "before", "token-starts").select("block", "before")

    def decode(batch: pa.RecordBatch) -> dict[str, object]:
        out: list[list] = [[], [], [], [], []]
        for row in batch.to_pylist():
            sizes = np.frombuffer(row["n_tokens"], "<i8")
            ends = np.cumsum(sizes)
            ids = huffman.decode(row["bits"], np.frombuffer(row["offsets"], "<i8"), row["total"], lengths)
            raw = memoryview(ids.astype("<u4").tobytes())
            out[0].append(np.frombuffer(row["doc_ids"], "<i8"))
            out[1].append(ends - sizes)
            out[2].append(sizes)
            out[3].append([zlib.crc32(raw[4 * (e - s):4 * e]) for s, e in zip(sizes.tolist(), ends.tolist())])
            out[4].append(np.full(len(sizes), row["block"]))
        names = ("doc_id", "within", "n_tokens", "ids_crc32", "block")
        return {name: pa.array(np.concatenate(values).astype(np.int64)) for name, values in zip(names, out)}

    decoded = map_batches(blocks, "doc_id long, within long, n_tokens long, ids_crc32 long, block long", decode)
    return decoded.join(starts, "block").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def token_store(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write a corpus to a new token store in the checkpoint folder and list it as read back."""
    path = run_path(docs.sparkSession, "corpus", "token-store")
    write_tokens(docs, tokenizer, path, end_id)
    return read_tokens(docs.sparkSession, path)
