"""How the wording of each source differs from its language's and from other sources'.

Texts are cut at white space into chunks, of which a corpus repeats a limited
number. Tasks count the chunks of their documents, each chunk is split into
terms once for the whole corpus, and the counts of chunks become counts of
terms by a join. No row per word of a text is ever shuffled.

Whether a term is in enough documents mostly follows from the documents of its
chunks: one chunk in enough of them decides it, and so do all chunks together
in too few. Only the documents of terms in between are compared by name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from epiframe.llm.common import map_batches, ranges, stored

# A term is a run of ASCII letters and of all characters beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
_OUTSIDE = "".join(c for c in map(chr, range(128)) if not c.isalpha())

_CHUNKS = ("lang string, chunk string, counts array<struct<source: string, n: long>>, in_docs long, "
           "documents array<long>")
GROUP = ["lang", "source"]


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins, in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def count_chunks(docs: DataFrame, min_docs: int) -> DataFrame:
    """Each chunk's occurrences by source and its number of documents, counted in each Arrow batch on its own.

    Chunks are in lower case, without characters at their ends that no term
    holds. ``documents`` names the documents if they are fewer than ``min_docs``.
    """
    def count(batch: pa.RecordBatch) -> dict[str, object]:
        # Documents in order of language and source, so that each group's lie together.
        table = pa.Table.from_batches([batch]).sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
        lang, source = (table[c].combine_chunks().dictionary_encode() for c in GROUP)
        lang_of, source_of = (np.asarray(c.indices) for c in (lang, source))
        chunks = pc.ascii_split_whitespace(pc.ascii_lower(table["text"])).combine_chunks()
        owner = np.repeat(np.arange(len(table)), np.asarray(chunks.value_lengths()))
        found = chunks.flatten().dictionary_encode()
        words = pc.ascii_trim(found.dictionary, characters=_OUTSIDE).dictionary_encode()
        word = np.asarray(words.indices)[np.asarray(found.indices)].astype(np.int64)
        held = np.asarray(pc.binary_length(words.dictionary))[word] > 0
        if not held.any():
            return {c: pa.array([]) for c in ("lang", "chunk", "counts", "in_docs", "documents")}
        pairs, times = np.unique(word[held] * len(table) + owner[held], return_counts=True)
        word, doc = np.divmod(pairs, len(table))
        by_lang, by_source = _starts(word, lang_of[doc]), _starts(word, lang_of[doc], source_of[doc])
        in_docs = np.diff(by_lang, append=len(word))
        counts = pa.StructArray.from_arrays([source.dictionary.take(pa.array(source_of[doc[by_source]])),
                                             pa.array(np.add.reduceat(times, by_source))], ["source", "n"])
        named = np.where(in_docs < min_docs, in_docs, 0)
        lists = lambda ends, values: pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)
        return {"lang": lang.dictionary.take(pa.array(lang_of[doc[by_lang]])),
                "chunk": words.dictionary.take(pa.array(word[by_lang])),
                "counts": lists(np.searchsorted(by_source, np.append(by_lang, len(word))), counts),
                "in_docs": pa.array(in_docs),
                "documents": lists(np.append(0, np.cumsum(named)),
                                   pa.array(np.asarray(table["id"])[doc[ranges(by_lang, named)]]))}

    return map_batches(docs, _CHUNKS, count)


def _share(count: Column) -> Column:
    """1 + floor(10^9 * (count + 2) / (total + 2 * terms)), exact at any size."""
    whole = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    return 1 + F.call_function("div", whole, (F.col("total") + 2 * F.col("terms")).cast("decimal(20,0)"))


def _gap(p, q):
    """How far two shares are apart, for numbers and arrays."""
    return (p - q) * (p - q) // (p + q)


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """Occurrences of each term by language and source, for terms in at least ``min_docs`` documents of the language."""
    chunks = stored(count_chunks(docs, min_docs), "divergence-chunks")
    in_docs = stored(chunks.groupBy("chunk", "lang").agg(F.sum("in_docs").alias("in_docs")), "divergence-documents")
    # Each distinct chunk is split once; "times" is how often it holds the term.
    terms = (in_docs.select("chunk").distinct()
             .select("chunk", F.explode(F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0))).alias("term"))
             .groupBy("chunk", "term").agg(F.count("*").alias("times")))
    terms = stored(in_docs.join(terms, "chunk"), "divergence-terms")
    bounds = terms.groupBy("lang", "term").agg(F.max("in_docs").alias("least"), F.sum("in_docs").alias("most"))
    bounds = stored(bounds.where(F.col("most") >= min_docs), "divergence-bounds")
    unclear = terms.join(bounds.where(F.col("least") < min_docs), ["lang", "term"], "left_semi")
    counted = (chunks.select("lang", "chunk", "documents")
               .join(unclear.select("lang", "chunk", "term"), ["lang", "chunk"])
               .select("lang", "term", F.explode("documents").alias("document"))
               .groupBy("lang", "term").agg(F.count_distinct("document").alias("n")).where(F.col("n") >= min_docs))
    kept = bounds.where(F.col("least") >= min_docs).select("lang", "term").union(counted.select("lang", "term"))
    return (chunks.select("lang", "chunk", "counts")
            .join(terms.join(kept, ["lang", "term"], "left_semi").select("lang", "chunk", "term", "times"), ["lang", "chunk"])
            .select("lang", "term", "times", F.inline("counts"))
            .groupBy(*GROUP, "term").agg(F.sum(F.col("n") * F.col("times")).alias("count")))


def _compare(cells: DataFrame) -> DataFrame:
    """The gaps of each two sources of a language, summed over terms: lang, a, b, value.

    A row holds one term's shares in the sources that have it, by place, and
    the shares of an absent term in all sources of the language.
    """
    def compare(batch: pa.RecordBatch) -> dict[str, object]:
        langs = batch.column("lang").dictionary_encode()
        out: list[list] = [[], [], [], []]
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch.filter(pc.equal(langs.indices, number))
            shares = np.tile(np.array(rows.column("absent")[0].as_py(), np.int64), (len(rows), 1))
            held = rows.column("shares")
            cell = held.flatten()
            at = np.repeat(np.arange(len(rows)), np.asarray(held.value_lengths())), np.asarray(cell.field("place"))
            shares[at] = np.asarray(cell.field("share"))
            size = shares.shape[1]
            for a in range(size):
                out[0] += [lang] * size
                out[1].append(np.full(size, a))
                out[2].append(np.arange(size))
                out[3].append(_gap(shares[:, a:a + 1], shares).sum(0))
        return dict(zip(("lang", "a", "b", "value"), (out[0], *map(np.concatenate, out[1:]))))

    return map_batches(cells, "lang string, a long, b long, value long", compare).groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the wording of each source with the other sources and the whole of its language.

    Takes doc_id, text, lang and source (other columns are ignored); a null
    text, lang or source is empty. Terms are runs of letters, with A-Z in lower
    case. A language keeps the terms that at least ``min_docs`` of its documents
    have. Rows with one doc_id are one document; those without are told apart
    by their text.

    Returns lang, source, part, item, value and rank. Part 'pair' has a row for
    each other source of the language, with the gap between the two summed over
    all terms. Part 'term' has the ``top`` terms that the source uses more than
    its language does. Ranks go by falling value, then by item. The number of
    pairs is that of the result, so sources should be collections, not pages.
    """
    texts = docs.select(F.coalesce("doc_id", F.xxhash64("text")).alias("id"),
                        *(F.coalesce(c, F.lit("")).alias(c) for c in ("text", *GROUP)))
    counts = stored(term_counts(texts, min_docs), "divergence-kept")
    in_lang = counts.groupBy("lang", "term").agg(F.sum("count").alias("count"))
    size = in_lang.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("lang_total"))
    groups = (texts.select(*GROUP).distinct()
              .join(counts.groupBy(*GROUP).agg(F.sum("count").alias("total")), GROUP, "left")
              .join(size, "lang", "left").na.fill(0)
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1))
    groups = stored(groups, "divergence-groups")

    shares = counts.join(groups, GROUP).withColumn("share", _share(F.col("count")))
    usual = in_lang.join(size.withColumnRenamed("lang_total", "total"), "lang").select(
        "lang", "term", _share(F.col("count")).alias("usual"))
    difference = F.col("share") - F.col("usual")
    telling = shares.join(usual, ["lang", "term"]).where(difference > 0).select(
        *GROUP, F.lit("term").alias("part"), F.col("term").alias("item"),
        F.call_function("div", difference * difference, F.col("share") + F.col("usual")).alias("value"))

    absent = groups.where("terms > 0").groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct(
        "place", _share(F.lit(0)).alias("share")))), lambda s: s["share"]).alias("absent"))
    cells = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "share")).alias("shares"))
    gaps = _compare(cells.join(absent, "lang").select("lang", "shares", "absent"))
    one = groups.select("lang", "source", F.col("place").alias("a"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    pairs = (one.join(other, "lang").where("a != b").join(gaps, ["lang", "a", "b"], "left")
             .select(*GROUP, F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.col("value").desc(), "item")).alias("rank")
    return pairs.select("*", rank).union(telling.select("*", rank).where(F.col("rank") <= top))
