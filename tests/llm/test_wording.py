"""Source divergence, centroid clusters and byte-pair encoding against plain versions of the same rules."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from epiframe.llm import bpe, centroids, divergence, tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_divergence(rows, min_docs, top):
    terms = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    documents, groups = Counter(), {}
    for doc, text, lang, source in {(d, t, la or "", s or "") for d, t, la, s in rows}:
        documents.update((lang, t) for t in set(terms(text)))
    for _, text, lang, source in rows:
        groups.setdefault((lang or "", source or ""), Counter()).update(terms(text))
    found = set()
    for lang in {g[0] for g in groups}:
        kept = [t for (la, t), n in documents.items() if la == lang and n >= min_docs]
        sources = {s: c for (la, s), c in groups.items() if la == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        usual, p = share(sum(sources.values(), Counter())), {s: share(c) for s, c in sources.items()}
        gap = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(o, sum(gap(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            telling = [(t, gap(p[s][t], usual[t])) for t in kept if sources[s][t] and p[s][t] > usual[t]]
            for part, items, most in (("pair", pairs, None), ("term", telling, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                found |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return found


def wording_rows():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 3))) for _ in range(150)]
    mark = lambda w: rng.choice([w, w, w + ",", w.upper(), f"({w})", f"{w}-{w}", w + " b", w + "1"])
    rows = [(i, " \n".join(mark(w) for w in rng.choices(words[i % 5 * 10:], k=rng.randint(1, 60))),
             ["x", "y", None][i % 7 % 3], f"s{i % 5}" if i % 6 else None) for i in range(400)]
    return rows + [(900, None, "x", "s1"), (901, "", "z", "only"), (902, "one two", "z", "other"), (903, " 12 ", None, None),
                   (904, "w" * 70_000, "x", "s1")]


@pytest.mark.parametrize("min_docs", [10, 40])
def test_divergence_matches_plain_counts(table, min_docs):
    rows = wording_rows()
    docs = table([(*r, "clash") for r in rows], "doc_id long, text string, lang string, source string, term string")
    found = divergence.source_divergence(docs.repartition(5), min_docs)
    assert {tuple(r) for r in found.collect()} == plain_divergence(rows, min_docs, 10)


def test_divergence_of_rows_without_doc_id_and_of_no_rows(table):
    schema = "doc_id long, text string, lang string, source string"
    rows = [(None, f"word n{'i' * i}", "x", "s") for i in range(5)]
    # Repeated rows count twice as occurrences, once as documents.
    found = divergence.source_divergence(table(rows + rows + [(1, "rest", "x", "t")], schema), 5).collect()
    assert {(r.part, r.source, r.item) for r in found} == {("pair", "s", "t"), ("pair", "t", "s")}
    assert divergence.source_divergence(table([], schema)).collect() == []


def plain_clusters(vectors, k, rounds, size):
    kept = [(i, np.floor(np.array(v, np.float64) * 256).astype(int)) for i, v in vectors
            if v is not None and len(v) == size and None not in v and np.isfinite(v).all()]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:k]
    centres = [c for _, c in start]
    x = np.array([c for _, c in kept])
    for turn in range(rounds + 1):
        distance = np.array([((x - c) ** 2).sum(1) for c in centres]).T
        cluster = distance.argmin(1)
        if turn < rounds:
            centres = [x[cluster == j].sum(0) // (cluster == j).sum() if (cluster == j).any() else c
                       for j, c in enumerate(centres)]
    least = distance.min(1)
    return {(i, int(c), int(d), int(least[cluster == c].sum()), int(least.sum()),
             hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest())
            for (i, _), c, d in zip(kept, cluster, least)}


@pytest.mark.parametrize("n", [600, 7, 1])
def test_clusters_match_all_distances(table, n):
    rng = np.random.default_rng(2)
    x = np.round(rng.standard_normal((9, 16))[rng.integers(0, 9, n)] + .3 * rng.standard_normal((n, 16)), 1)
    vectors = list(enumerate(x.tolist()))
    vectors += [(1000 + i, v) for i, v in enumerate([x[0].tolist()] * 5)]  # equal vectors, so ties between centroids
    odd = [None, [], [1.0] * 15, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    vectors += [(2000 + i, v) for i, v in enumerate(odd)]
    found = centroids.centroid_clusters(table([(*v, 1) for v in vectors], "vec_id long, embedding array<double>, cluster int"),
                                        k=12, size=16, leading=4)
    assert {tuple(r) for r in found.collect()} == plain_clusters(vectors, 12, 5, 16)


def test_clusters_of_huge_components_and_of_no_vectors(table):
    schema = "vec_id long, embedding array<double>"
    found = centroids.centroid_clusters(table([(i, [1e300 * (-1) ** i, 1.0]) for i in range(6)], schema), k=1, size=2)
    assert {r.distance for r in found.collect()} == {2**54}
    assert centroids.centroid_clusters(table([], schema)).collect() == []


def long_texts():
    """Made-up texts with long words, and with what tokenizers treat in a special way, at every place of a cut."""
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choices("aeinrst", k=n))
    odd = ["<|endoftext|>", "we'll", "x''s", "İstanbul", "ΑΣΣ", "ẹ́", "====='re", "1234567", "한국어", "한", "</w>", " ", "\n"]
    texts = [letters(5000), "ab" * 3000, "=" * 999, "12" * 500, "'" * 700, "é" * 400, "漢字" * 300, " " * 900, "a"]
    texts += ["".join(rng.choice([" ", "", letters(6), rng.choice(odd)]) for _ in range(900)) for _ in range(30)]
    return texts + [None, ""]


@pytest.mark.parametrize("piece", [20, 333, bpe.PIECE])
def test_long_texts_have_the_ids_of_the_whole(table, piece):
    texts = long_texts()
    docs = table([(i % 30, t, b"clash") for i, t in enumerate(texts)], "doc_id long, text string, ids binary")
    full = bpe.Joiner(TOKENIZER).full
    encoded = bpe.encode(docs, TOKENIZER, piece, decoded=True)
    found = encoded.collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, bpe.decode(encoded, TOKENIZER).collect()))
    expected = []
    for i, text in enumerate(texts):
        ids = full.encode(text or "", add_special_tokens=False).ids
        expected.append((i % 30, np.array(ids, "<u4").tobytes(), full.decode(ids, skip_special_tokens=False)))
    assert sorted((r.doc_id, bytes(r.ids), r.text) for r in found) == sorted(expected)


def test_encoding_of_no_rows_and_of_tokenizers_without_word_ends(table):
    assert bpe.decode(bpe.encode(table([], "doc_id long, text string"), TOKENIZER), TOKENIZER).collect() == []
    with pytest.raises(ValueError, match="word ends"):
        bpe.Joiner(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_words_that_lower_case_splits_and_regular_long_words():
    encoder = tokens.WordEncoder(TOKENIZER)
    # Two words of a thousand letters in the pattern that makes sums of powers equal, whatever the base.
    swap = str.maketrans("ab", "ba")
    pattern = "a"
    while len(pattern) < 4096:
        pattern += pattern.translate(swap)
    for text in ("İstanbul is large", pattern, pattern.translate(swap)):
        ids, _ = encoder.texts([np.frombuffer(text.encode(), np.uint8)], 2)
        assert ids.tolist() == encoder.full.encode(text, add_special_tokens=False).ids + [2]
