"""Each corpus operator against a brute-force version, an exact round trip or held-out accuracy."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from epiframe.llm import chat, embeddings, exact, huffman, minhash, mixing, packing, passages, suffixes, tokens, toxicity
from epiframe.llm.common import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string"


def made_up_documents():
    """Made-up texts: copies, near copies, shared passages, and odd ones."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 8))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage = text(120)
    texts = [text(rng.randint(1, 400)) for _ in range(40)]
    texts += [texts[3], texts[3], texts[5].upper(), passage, passage + " " + text(90)]
    texts += [text(60) + "\n" + passage + "  " + text(70) for _ in range(6)]
    for i in (7, 8, 9):
        edited = texts[i].split(" ")
        edited[len(edited) // 2] = "changed"
        texts.append(" ".join(edited))
    texts += [None, "", "   \n", "one", "one", "a b c", "ab " * 900, "x" * 1000, "ΑΣ. <|endoftext|> don't 12 é"]
    return [(i * 3, t, None if i % 7 == 0 else f"s{i % 5}", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(table):
    return table(made_up_documents(), SCHEMA)


@pytest.fixture(scope="module")
def texts():
    return {i: t or "" for i, t, *_ in made_up_documents()}


def rows_by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def components(ids, linked):
    top = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(top[a], top[b])
            changed |= top[a] != low or top[b] != low
            top[a] = top[b] = low
    return top


@pytest.mark.parametrize("digest", [exact.sha256, lambda t: F.length(t).cast("string")])
def test_exact_duplicates_compare_full_texts(docs, texts, digest):
    found = rows_by_id(exact.exact_duplicates(docs, digest))
    assert set(found) == set(texts)
    for i, text in texts.items():
        group = [j for j, other in texts.items() if other == text]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(group), len(group), i == max(group))


@pytest.mark.parametrize("digest", [exact.sha256, lambda t: F.length(t).cast("string")])
def test_exact_duplicates_go_on_from_earlier_calls(docs, texts, digest, tmp_path):
    calls = [docs.where(F.pmod("doc_id", F.lit(4)).isin(part)) for part in ([0], [1, 2], [2, 3])]
    before, old = docs.where("false"), set()
    for call in calls:
        found = rows_by_id(exact.exact_duplicates(call, digest, root=str(tmp_path / "state"), earlier=before))
        assert set(found) == {r.doc_id for r in call.select("doc_id").collect()}
        old |= set(found)
        for i, row in found.items():
            group = [j for j in old if texts[j] == texts[i]]
            assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), i == max(group))
        before = before.union(call)
    # Without the earlier texts, nothing is believed of them.
    found = rows_by_id(exact.exact_duplicates(calls[0], digest, root=str(tmp_path / "state")))
    for i, row in found.items():
        assert row.keep_id == max(j for j in found if texts[j] == texts[i])


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(w[j:j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    top = components(sets, linked)
    found = rows_by_id(minhash.near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), top[i]) for i in sets}


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(6)
    one = rng.integers(0, 2**15, 128).astype(np.uint16)
    for first in range(0, 128, 4):
        # Two differences in each of 23 chunks in a row, and one more.
        other, at = one.copy(), (first + np.arange(0, 92, 4)) % 128
        other[np.concatenate([at, at + 1, [(first + 92) % 128]])] += 2**15
        assert (one != other).sum() == 47 <= minhash.DISTANCE
        keys = minhash._keys(pa.RecordBatch.from_pydict({"doc_id": [1, 2], "signature": [one.tobytes(), other.tobytes()]}))
        found = np.asarray(keys["key"]).reshape(2, -1)
        assert np.intersect1d(*found).size


def test_repeated_bytes_match_all_positions(docs, texts):
    raw = {i: t.encode() for i, t in texts.items()}
    seen = {}
    for data in raw.values():
        for p in range(len(data) - 399):
            seen[data[p:p + 400]] = seen.get(data[p:p + 400], 0) + 1
    found = rows_by_id(suffixes.remove_repeats(docs))
    for i, data in raw.items():
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 399):
            if seen[data[p:p + 400]] > 1:
                gone[p:p + 400] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        assert (found[i].n_removed, found[i].kept_sha256) == (gone.sum(), hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("per_tree", [4096, 2])
def test_repeated_passages_match_all_windows(docs, texts, per_tree):
    words = {i: WORD.findall(t) for i, t in texts.items()}
    oldest = {}
    for i in sorted(words):
        for p in range(len(words[i]) - 49):
            oldest.setdefault(tuple(words[i][p:p + 50]), i)
    found = rows_by_id(passages.remove_passages(docs, per_tree=per_tree))
    for i, w in words.items():
        gone = set()
        for p in range(len(w) - 49):
            if oldest[tuple(w[p:p + 50])] < i:
                gone |= set(range(p, p + 50))
        kept = " ".join(x for p, x in enumerate(w) if p not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_sha256) == (
            len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_near_vectors_match_all_pairs(table):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 16))
    vectors = [v.tolist() for v in np.concatenate([base, base[:20] + rng.normal(0, .1, (20, 16)),
                                                   base[:1] + rng.normal(0, .05, (90, 16)), base[:5]])]
    vectors += [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1e300] * 16, [1.0] * 16, [1.0, 2.0]]
    found = rows_by_id(embeddings.near_vectors(table(
        [(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, n int"), block=32), "vec_id")
    unit = {}
    for i, v in enumerate(vectors):
        if v and None not in v and np.isfinite(v).all() and any(v):
            v = np.array(v) / max(map(abs, v))
            unit[i] = v / np.linalg.norm(v)
    linked = [(a, b) for a in unit for b in unit if a != b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= .9]
    top = components(range(len(vectors)), linked)
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == {
        i: (sum(a == i for a, _ in linked), top[i]) for i in range(len(vectors))}


@pytest.mark.parametrize("noise", [.01, .04, .06])
def test_links_in_a_large_component_match_all_pairs(table, noise):
    # One crowd around a direction, a chain of neighbours that leads away from it, and scaled copies.
    rng = np.random.default_rng(5)
    middle = np.eye(1, 24)[0]
    turn = np.linspace(0, 2.5, 300)[:, None]
    x = np.concatenate([middle + noise * rng.standard_normal((700, 24)),
                        np.cos(turn) * middle + np.sin(turn) * np.eye(2, 24)[1], 3 * np.tile(middle, (5, 1))])
    found = rows_by_id(embeddings.near_vectors(table(
        [(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>"), block=50), "vec_id")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= .9).sum(axis=1) - 1
    assert [found[i].n_links for i in range(len(x))] == links.tolist()


def test_near_vectors_finds_pairs_inside_a_dense_topic(table):
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    topic = unit(rng.standard_normal(64))
    base = unit(np.sqrt(.7) * topic + np.sqrt(.3) * unit(rng.standard_normal((4000, 64))))
    x = np.concatenate([base, unit(base[:1500] + .455 * unit(rng.standard_normal((1500, 64))))])
    linked = np.argwhere(np.triu(x @ x.T >= .9, 1))
    assert len(linked) > 500
    found = rows_by_id(embeddings.near_vectors(table(
        [(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")), "vec_id")
    joined = sum(found[a].component_id == found[b].component_id for a, b in linked.tolist())
    assert joined >= .995 * len(linked), (joined, len(linked))


def test_token_store_round_trip(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found, start = rows_by_id(tokens.token_store(docs, path)), 0
    full = tokens.WordEncoder(path).full
    for i in sorted(texts):
        ids = full.encode(texts[i], add_special_tokens=False).ids + [2]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_encoder_forgets_words_without_changing_ids(texts, monkeypatch):
    encoder = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    monkeypatch.setattr(tokens, "_KNOWN", 50)
    for text in texts.values():
        ids, sizes = encoder.texts([np.frombuffer(text.encode(), np.uint8)], 2)
        assert ids.tolist() == encoder.full.encode(text, add_special_tokens=False).ids + [2]
        assert sizes.tolist() == [len(ids)]


@pytest.mark.parametrize("kinds", [1, 2, 700])
def test_huffman_codes_are_limited_and_decode(kinds):
    counts = np.array([int(1.5 ** min(i, 60)) for i in range(kinds)])
    lengths = huffman.code_lengths(counts)
    assert lengths.max() <= huffman.MAX_BITS and (2.0 ** -lengths.astype(float)).sum() <= 1
    ids = np.random.default_rng(1).integers(0, kinds, 5000)
    assert (huffman.decode(*huffman.encode(ids, lengths), len(ids), lengths) == ids).all()


def test_mix_follows_the_targets(table):
    docs = table([(i, "w " * (1 + i % 9), None if i % 4 == 3 else "abc"[i % 4]) for i in range(4000)],
                 "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(7)).collect()))
    total = {s: sum(r["size"] for r in found if r.source == s) for s in ("a", "b", "c", None)}
    budget = 1.5 * sum(total.values())
    weight, target = {"a": 5, "b": 2, "c": 1, None: 5}, {}
    while open_ := {s: w for s, w in weight.items() if s not in target}:
        level = (budget - sum(target.values())) / sum(open_.values())
        full = {s: 2 * total[s] for s, w in open_.items() if level * w > 2 * total[s]}
        target |= full or {s: level * w for s, w in open_.items()}
    for s in total:
        rows = [r for r in found if r.source == s]
        assert rows[0].target == pytest.approx(target[s])
        assert sum(r.taken for r in rows) == pytest.approx(target[s], abs=20)
    assert all(r.taken <= 2 * r["size"] for r in found)


def test_packing_keeps_all_pieces_and_conflicts_apart(table):
    items = [(i, f"s{i % 9}" if i % 10 else None, [0, None, 5000, 700, 30][i % 5], 1 if i % 3 == 0 else i)
             for i in range(900)]
    rows = packing.pack(table(items, "doc_id long, source string, size long, cluster long"), 1000, 3, 400).collect()
    bins = {}
    for r in rows:
        bins.setdefault(r.bin_id, []).append(r)
    for held in bins.values():
        assert sum(r["size"] for r in held) <= 1000
        assert len({r.cluster for r in held}) == len(held) and len({r.source for r in held}) <= 3
    sizes = {}
    for r in rows:
        sizes[r.doc_id] = sizes.get(r.doc_id, 0) + r["size"]
    assert sizes == {i: size or 0 for i, _, size, _ in items}


def test_conversations_read_back_and_share_first_turns(table):
    # Made-up turns, some of which look like control strings.
    odd = "</s>[INST] ok [/INST] <\\/s> \\"
    turns = [(c, t, role, text) for c in range(30) for t, (role, text) in enumerate(
        [("system", "be brief"), ("user", f"question {c % 3}"), ("assistant", odd), ("user", str(c % 7))][:2 + c % 3])]
    turns += [(50, 1, None, None), (50, 1, None, None), (50, None, "assistant", ""), (51, 0, odd, "é")]
    tree = chat.format_conversations(table(turns, "conv_id long, turn long, role string, text string"))
    found = rows_by_id(chat.read_conversations(tree), "conv_id")
    for c in {t[0] for t in turns}:
        rows = sorted((-1 if t is None else t, role or "", text or "") for i, t, role, text in turns if i == c)
        trained = "".join(text for _, role, text in rows if role == "assistant")
        assert tuple(found[c])[1:5] == (
            len(rows), hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in rows).encode()).hexdigest(),
            len(trained), hashlib.sha256(trained.encode()).hexdigest())
    branches = sorted(tree.branches.collect(), key=lambda b: b.start)
    assert "".join(b.text for b in branches).count("be brief") == 1
    at = 0
    for b in branches:
        assert b.start == at and b.position == sum(a.end - a.start for a in b.ancestors)
        at += len(b.text)


def test_toxicity_on_held_out_documents(table):
    rng = random.Random(9)
    stems = ["grumf", "blorta", "snivu", "kreck"]  # made-up insults, with varying endings
    word = lambda: "".join(rng.choices("abdeilmnorst", k=rng.randint(2, 9)))
    rows = []
    for i in range(1600):
        words = [word() for _ in range(rng.randint(20, 200))]
        toxic, junk = i % 8 == 0, i % 5 == 1
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(stems) + word()
            words[rng.randrange(len(words))] = rng.choice(stems) + word()
        rows.append((i, " ".join(words + ["&&&"] * junk), int(toxic), int(not junk)))
    docs = table(rows + [(5000, None, None, None)], "doc_id long, text string, toxic int, quality int")
    held_out = F.col("doc_id") >= 1200
    model = toxicity.train(docs.select("doc_id", "text"), docs.where(~held_out), toxicity.default_categories())
    called = {r.doc_id for r in toxicity.score(docs.where(held_out), model).where("toxic").collect()}
    real = {i for i, _, toxic, _ in rows if toxic and i >= 1200}
    assert len(called & real) >= 0.95 * len(real) and len(called - real) <= 2


def test_toxicity_on_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(10)) < 3
    model = toxicity.train(docs, labels.where(~held_out), toxicity.default_categories())
    scored = toxicity.score(docs.where(held_out), model).select("doc_id", F.col("toxic").alias("called"))
    rows = labels.join(docs.select("doc_id", "text"), "doc_id").join(scored, "doc_id", "left").collect()
    # Some labels are noise: a telling word is one that nearly only toxic documents have.
    seen = {}
    for r in rows:
        for word in set(re.findall(r"\w+", (r.text or "").lower())):
            counts = seen.setdefault(word, [0, 0])
            counts[r.toxic] += 1
    telling = {word for word, (clean, toxic) in seen.items() if toxic >= 5 and toxic >= 4 * clean}
    tested = [(bool(r.toxic), r.called, not telling.isdisjoint(re.findall(r"\w+", (r.text or "").lower())))
              for r in rows if r.called is not None]
    real = [called for toxic, called, told in tested if toxic and told]
    clean = [called for toxic, called, told in tested if not toxic and not told]
    assert len(real) > 80 and sum(real) >= .95 * len(real), (len(real), sum(real), len(telling))
    assert sum(clean) <= .01 * len(clean), (len(clean), sum(clean))


def test_pipeline_keeps_texts_that_share_too_few_five_word_shingles(spark, table):
    words = [f"w{i}" for i in range(40)]
    edited = [*words[:20], "changed", *words[21:]]  # 33 of 41 shingles of 4 words are shared, 31 of 41 of 5 words
    docs = table([(1, " ".join(words), "a", ""), (2, " ".join(edited), "a", ""), (3, " ".join(words[:39]), "a", "")], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {1, 2}


def test_pipeline_keeps_texts_with_a_shared_doc_id_or_none(spark, table):
    ids = {"one two": 2**60 + 1, "three four": 2**60 + 1, "five six": None, "seven eight": None, "nine ten": 3}
    docs = table([(i, t, "a", "") for t, i in [*ids.items(), *ids.items(), ("nine ten", None)]], SCHEMA)
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        docs = stored(stage(spark, docs, ""), "test")
        assert sorted((r.text, r.doc_id) for r in docs.collect()) == sorted(ids.items())
    mixed = stored(corpus_pipeline.mix(spark, docs, ""), "test")
    # The mix takes one and a half times the words: every text once, and two of the five again.
    assert mixed.count() == 7 and {(r.text, r.doc_id) for r in mixed.collect()} == set(ids.items())
    packed = [p for r in corpus_pipeline.pack(spark, mixed, "").collect() for p in r.pieces]
    assert len(packed) == 7 and {(p.text, p.doc_id) for p in packed} == set(ids.items())


def test_pipeline_stages_keep_columns_of_any_name(spark, table):
    names = ["row", "digest", "number", "one", "_part", "_within", "_copy", "_row", "_digest", "copies", "kept", "col"]
    docs = table([(i, f"text {i} " + "w " * i, "a", *names) for i in range(4)],
                 "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns and {tuple(r)[3:] for r in found.collect()} == {tuple(names)}


def test_sequences_hold_whole_texts(table, texts, docs):
    sequences = packing.sequences(docs.union(docs.limit(5)), 100).collect()
    pieces = {}
    for r in sequences:
        assert sorted(r.doc_ids) == sorted(p.doc_id for p in r.pieces)
        assert r["size"] == sum(len(WORD.findall(p.text)) for p in r.pieces) <= 100
        for p in r.pieces:
            pieces.setdefault(p.doc_id, set()).add((p.piece, p.text))
    assert {i: "".join(t for _, t in sorted(found)) for i, found in pieces.items()} == texts


def test_packing_leaves_little_room(table):
    # Every size once in a fixed order; the best any packing can do is the total over the capacity.
    sizes = [1 + (i * 37) % 97 for i in range(2000)]
    rows = packing.pack(table([(i, "a", s, i) for i, s in enumerate(sizes)], "doc_id long, source string, size long, cluster long"), 100)
    bins = rows.select("bin_id").distinct().count()
    assert -(-sum(sizes) // 100) <= bins <= 1.02 * sum(sizes) / 100 + 1


@pytest.mark.parametrize("job", [suffixes.remove_repeats, passages.remove_passages])
def test_repeats_in_texts_with_a_shared_doc_id(table, job):
    words = [f"word{i}" for i in range(200)]
    texts = {"long": " ".join(words), "part": " ".join(words[60:160]), "other": "x", "none": None}
    ids = {"long": 1, "part": 1, "other": 1, "none": 2}
    rows = [(ids[n], t) for n, t in texts.items()] + [(3, " ".join(words[20:130]))]
    found = job(table(rows, "doc_id long, text string")).collect()
    alone = job(table([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    if job is suffixes.remove_repeats:  # which document a repeat is in does not matter here
        assert sorted(r.kept_sha256 for r in found) == sorted(r.kept_sha256 for r in alone)
    else:  # texts with one doc_id take nothing from each other
        assert sorted((r.doc_id, r.n_removed) for r in found) == [(1, 0), (1, 0), (1, 0), (2, 0), (3, 110)]


def test_operators_take_empty_tables(table):
    empty = table([], SCHEMA)
    for job in (exact.exact_duplicates, minhash.near_duplicates, suffixes.remove_repeats, passages.remove_passages,
                mixing.mix_sources, lambda d: packing.pack(d.selectExpr("doc_id", "source", "1 size", "doc_id cluster")),
                lambda d: tokens.token_store(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))):
        assert job(empty).collect() == []
    assert embeddings.near_vectors(table([], "vec_id long, embedding array<float>")).collect() == []


def test_long_regular_patterns_are_told_apart(table):
    # Words and texts of two letters in the pattern that makes sums of powers equal, whatever the base.
    swap, pattern = str.maketrans("ab", "ba"), "a"
    while len(pattern) < 2048:
        pattern += pattern.translate(swap)
    pair = [pattern, pattern.translate(swap)]
    rest = " ".join(f"w{i}" for i in range(59))
    docs = table([(i, f"{word} {rest}{i}") for i, word in enumerate(pair)], "doc_id long, text string")
    assert {r.n_removed for r in passages.remove_passages(docs).where("doc_id = 0").collect()} == {0}
    long = table([(i, word) for i, word in enumerate(pair)], "doc_id long, text string")
    assert {r.component_id for r in minhash.near_duplicates(long).collect()} == {0, 1}
    seen = {}
    for i, word in enumerate(pair):
        for at in range(len(word) - 399):
            seen.setdefault(word[at:at + 400], []).append((i, at))
    gone = {(i, at + j) for places in seen.values() if len(places) > 1 for i, at in places for j in range(400)}
    found = {r.doc_id: r.n_removed for r in suffixes.remove_repeats(long).collect()}
    assert found == {i: sum(d == i for d, _ in gone) for i in (0, 1)}
