"""Near-duplicate documents: b-bit MinHash signatures joined within a Hamming distance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from epiframe.llm import rolling
from epiframe.llm.common import map_batches, partitions, ranges, stored, text_bytes
from epiframe.llm.components import connected_components

SYMBOLS = 128  # of 16 bits each
CHUNKS, CHUNK = 24, 4  # the first 96 symbols are indexed, in 24 chunks of 4
INDEXED = CHUNKS * CHUNK
# A pair that differs in at most 47 symbols has a chunk with at most one difference, since two in
# each of the 24 chunks would make 48. At a similarity of 0.8 a pair differs in 26 on average, and
# in more than 47 for one in 200,000.
DISTANCE = 2 * CHUNKS - 1
_FACTORS = np.random.default_rng(7).integers(0, 2**64, SYMBOLS, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingles(data: np.ndarray, width: int) -> np.ndarray:
    """The distinct ``width``-word shingles of a text, sorted; a shorter text is one shingle."""
    words = rolling.word_names(_LOWER[data])
    if not len(words):
        return words
    return np.unique(rolling.gram_names(rolling.prefix_sums(words), min(width, len(words))))


def signature(found: np.ndarray) -> np.ndarray:
    """16 bits of the smallest hash under each of the hash functions."""
    low = np.full(SYMBOLS, 2**64 - 1, np.uint64)
    for at in range(0, len(found), 2048):
        np.minimum(low, (found[at:at + 2048, None] * _FACTORS).min(axis=0), out=low)
    return (rolling.mix(low) >> np.uint64(48)).astype(np.uint16)


def _profile(batch: pa.RecordBatch, width: int) -> dict[str, object]:
    sizes, sets, signatures = [], [], []
    for data in text_bytes(batch.column("text")):
        found = shingles(data, width)
        sizes.append(len(found))
        again = rolling.mix(found ^ np.uint64(0x9E3779B97F4A7C15))
        sets.append(np.array([found.sum(dtype=np.uint64), again.sum(dtype=np.uint64)], np.uint64).tobytes())
        signatures.append(signature(found).tobytes())
    return {"doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
            "shingle_set": pa.array(sets, pa.binary()), "signature": pa.array(signatures, pa.binary())}


def _keys(batch: pa.RecordBatch) -> dict[str, object]:
    """Each chunk with one symbol left out, in all four ways: equal for chunks that differ in one symbol."""
    symbols = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
    chunks = symbols.reshape(-1, SYMBOLS)[:, :INDEXED].reshape(-1, CHUNKS, CHUNK).astype(np.uint64)
    keys = np.empty((len(chunks), CHUNKS, CHUNK), np.uint64)
    for out in range(CHUNK):
        a, b, c = (chunks[:, :, i] for i in range(CHUNK) if i != out)
        keys[:, :, out] = (a << np.uint64(32)) | (b << np.uint64(16)) | c
    place = np.arange(INDEXED, dtype=np.uint64).reshape(CHUNKS, CHUNK) << np.uint64(48)
    return {"key": pa.array((keys | place).view(np.int64).ravel()),
            "doc_id": pa.array(np.repeat(np.asarray(batch.column("doc_id")), INDEXED))}


def _likely(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Keep pairs (a, b) whose set sizes and signatures allow the similarity."""
    side = profiles.select("doc_id", "n_shingles", "signature")
    left, right = (side.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"),
                               F.col("signature").alias(f"s_{c}")) for c in "ab")

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, SYMBOLS)
                        for c in ("s_a", "s_b"))
                keep = pa.array((x != y).sum(axis=1) <= DISTANCE)
                yield pa.RecordBatch.from_arrays([batch.column(c).filter(keep) for c in "ab"], ["a", "b"])

    both = pairs.join(left, "a").join(right, "b")
    return (both.where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            .mapInArrow(near, "a long, b long"))


def _mixed(placed: DataFrame, per_block: int) -> DataFrame:
    """Members of groups with several components, with the group's largest component and number of blocks.

    ``placed`` has group, doc_id, component and weight; a block holds a total
    weight of about ``per_block``.
    """
    groups = (placed.groupBy("group", "component").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"))
              .groupBy("group").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                    F.ceil(F.sum("weight") / per_block).cast("int").alias("blocks"),
                                    F.count("*").alias("components"))
              .where("components > 1").drop("components"))
    return placed.join(groups, "group").drop("weight")


# Gets the data of the documents on one side; returns a function that tells which of them match a document.
Matcher = Callable[[list[bytes]], Callable[[bytes], np.ndarray]]


def _across(mixed: DataFrame, matcher: Matcher) -> DataFrame:
    """Pairs (a, b) of components of one group that hold matching documents.

    ``mixed`` has the columns of ``_mixed`` and ``data``. Only documents
    outside the largest component are compared with all others. Both sides
    come in blocks, so a task holds two blocks of a group whatever its size.
    Components that already hang together within a task give no further pair:
    the pairs connect all that match, and are fewer than the components.
    """
    mine = mixed.withColumn("block", F.pmod(F.hash("doc_id"), "blocks"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = ["group", "i", "j", "left", "component", "data"]
    sides = (mine.where("component <> largest").withColumns({"i": F.col("block"), "left": F.lit(True)})
             .withColumn("j", every).select(columns)
             .union(mine.withColumns({"j": F.col("block"), "left": F.lit(False)}).withColumn("i", every)
                    .select(columns)))

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        group, i, j, left, component = (np.asarray(rows.column(c)) for c in columns[:-1])
        label, data, found = component.copy(), rows.column("data"), []
        starts = np.flatnonzero((np.diff(group, prepend=group[0] - 1) != 0) | (np.diff(i, prepend=-1) != 0)
                                | (np.diff(j, prepend=-1) != 0))
        for start, end in zip(starts, [*starts[1:], len(group)]):
            middle = start + int((~left[start:end]).sum())  # the right side sorts first
            if middle in (start, end):
                continue
            matches = matcher(data.slice(start, middle - start).to_pylist())
            own = label[start:end]
            for x in range(middle, end):
                other = label[start:middle] != label[x]
                if other.any():
                    for near in np.unique(label[start:middle][other & matches(data[x].as_py())]):
                        found.append(sorted((int(near), int(label[x]))))
                        own[own == near] = label[x]
        return pa.RecordBatch.from_arrays([pa.array([p[side] for p in found], pa.int64()) for side in (0, 1)], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables(
                [held, pa.Table.from_batches([batch])])
            group = np.stack([np.asarray(held.column(c)).astype(np.int64) for c in columns[:3]])
            others = np.flatnonzero((group != group[:, -1:]).any(axis=0)) if held.num_rows else []
            if len(others):  # the last group may go on in the next batch
                yield pairs(held.slice(0, others[-1] + 1))
                held = held.slice(others[-1] + 1)
        if held is not None and held.num_rows:
            yield pairs(held)

    return (sides.repartition(partitions(mixed), "group", "i", "j").sortWithinPartitions("group", "i", "j", "left")
            .mapInArrow(compare, "a long, b long").distinct())


def _near_signatures(right: list[bytes]) -> Callable[[bytes], np.ndarray]:
    """Match signatures within the distance."""
    symbols = np.frombuffer(b"".join(right), np.uint16).reshape(-1, SYMBOLS)
    return lambda data: (symbols != np.frombuffer(data, np.uint16)).sum(axis=1) <= DISTANCE


def _similar_texts(percent: int, width: int) -> Matcher:
    """Match texts by their full shingle sets, one text against a whole block at once."""
    def matcher(right: list[bytes]) -> Callable[[bytes], np.ndarray]:
        sets = [shingles(np.frombuffer(text, np.uint8), width) for text in right]
        sizes = np.array([len(x) for x in sets])
        found = np.concatenate(sets)
        order = np.argsort(found, kind="stable")
        found, owner = found[order], np.repeat(np.arange(len(sets)), sizes)[order]

        def matches(data: bytes) -> np.ndarray:
            own = shingles(np.frombuffer(data, np.uint8), width)
            first = np.searchsorted(found, own)
            held = owner[ranges(first, np.searchsorted(found, own, "right") - first)]
            common = np.bincount(held, minlength=len(sets))
            return 100 * common >= percent * (sizes + len(own) - common)

        return matches
    return matcher


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int, width: int, per_block: int = 256) -> DataFrame:
    """Keep pairs whose full shingle sets overlap enough.

    The text of ``a`` is sent once for every ``per_block`` partners, ahead of
    theirs, so a document with very many partners is spread over tasks.
    """
    blocks = pairs.groupBy("a").agg(F.ceil(F.count("*") / per_block).alias("blocks"))
    members = (pairs.join(blocks, "a").withColumn("block", F.pmod(F.xxhash64("b"), F.col("blocks")))
               .join(texts.withColumnRenamed("doc_id", "b"), "b").select("a", "block", "b", "text"))
    heads = (blocks.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .join(texts.withColumnRenamed("doc_id", "a"), "a")
             .select("a", "block", F.lit(None).cast("long").alias("b"), "text"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = None
        for batch in batches:
            linked = []
            for a, b, data in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(),
                                  text_bytes(batch.column("text"))):
                found = shingles(data, width)
                if b is None:
                    head = found
                    continue
                common = len(head) + len(found) - len(np.union1d(head, found))
                if 100 * common >= percent * (len(head) + len(found) - common):
                    linked.append((a, b))
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[i] for p in linked], pa.int64()) for i in (0, 1)], ["a", "b"])

    return (heads.union(members).repartition(partitions(pairs), "a", "block")
            .sortWithinPartitions("a", "block", F.col("b").asc_nulls_first())
            .mapInArrow(confirm, "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 4) -> DataFrame:
    """Group documents whose ``width``-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Candidates come from a multi-index join: two signatures within the
    distance share at least one chunk with at most one differing symbol, so
    every such pair meets under one of 96 keys. Each document is first compared
    with two of the smallest documents of its keys; links give components.
    Then the components of one key are joined into clusters wherever two
    signatures are near, and within a cluster full sets are compared across
    components, so no link between groups is missed. Neither step writes a row
    for each pair, however many documents look alike without being linked.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable)
    and kept, one row per document. Null texts are empty; texts without words
    link with nothing. Rows without a doc_id are left out, repeated rows of
    one doc_id count once. Other columns are ignored.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    profiles = stored(map_batches(docs, "doc_id long, n_shingles long, shingle_set binary, signature binary",
                                  partial(_profile, width=width)), "near-profiles")
    # Documents with the same set of shingles count as one from here on.
    groups = stored(profiles.where("n_shingles > 0").groupBy("shingle_set").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature")), "near-sets")
    keyed = map_batches(groups.select("doc_id", "signature"), "key long, doc_id long", _keys)
    heads = keyed.groupBy("key").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    shared = stored(keyed.join(heads, "key"), "near-shared")
    texts = stored(docs.join(shared.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"]), "near-texts")

    heads = (shared.groupBy("doc_id").agg(F.array_distinct(F.array(
        F.min("head"), F.max_by("head", F.struct("n", "key")))).alias("heads"))
        .select(F.explode("heads").alias("a"), F.col("doc_id").alias("b")).where("a <> b"))
    links = stored(_confirmed(stored(_likely(heads, groups, percent), "near-pairs"), texts, percent, width), "near-links")
    known = connected_components(links, "near-first")

    placed = stored(shared.select("key", "doc_id")
                    .join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                    .withColumn("component", F.coalesce("component", "doc_id")), "near-placed")
    by_key = _mixed(placed.withColumnRenamed("key", "group").withColumn("weight", F.lit(1)), 4096)
    alike = stored(_across(by_key.join(groups.select("doc_id", F.col("signature").alias("data")), "doc_id"),
                           _near_signatures), "near-alike")
    clusters = connected_components(alike, "near-clusters").select(
        F.col("node").alias("component"), F.col("component").alias("group"))
    by_cluster = _mixed(placed.select("doc_id", "component").distinct().join(clusters, "component")
                        .join(groups.select("doc_id", F.col("n_shingles").alias("weight")), "doc_id"), 1_000_000)
    more = stored(_across(by_cluster.join(texts.select("doc_id", F.col("text").cast("binary").alias("data")), "doc_id"),
                          _similar_texts(percent, width)), "near-more-links")
    components = connected_components(known.toDF("a", "b").union(more), "near-all") if more.head(1) else known

    whole = groups.select("shingle_set", F.col("doc_id").alias("node")).join(components, "node", "left").select(
        "shingle_set", F.coalesce("component", "node").alias("component_id"))
    return (profiles.select("doc_id", "n_shingles", "shingle_set").dropDuplicates(["doc_id"])
            .join(whole, "shingle_set", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
