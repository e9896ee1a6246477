"""The corpus operators against brute force, on small texts made up for these tests."""

import collections
import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coppice.llm import language_id, minhash, packing
from coppice.llm.bpe import BytePairCodec, decode_documents, encode_documents
from coppice.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from coppice.llm.graph import components
from coppice.llm.language_model import language_model_scores
from coppice.llm.quality_classifier import quality_scores
from coppice.llm.quality_rules import quality_rules
from coppice.llm.queries import vocabulary
from coppice.llm.substring_dedup import remove_repeated_passages
from coppice.llm.suffix_array import repeated_passages
from coppice.llm.text import slices

SCHEMA = "doc_id long, text string, lang string, source string, score double, length long"


def words(n, seed, size=900):
    r = random.Random(seed)
    return [f"w{r.randrange(size)}" for _ in range(n)]


def odd_texts():
    """Null, empty, blank, short, very long and repeated texts, with shared passages."""
    shared, long = words(60, 1), words(9000, 2)
    near = words(200, 3)
    changed = near[:100] + ["other"] + near[101:]
    return [None, "", " \n\t", "one", "one", "Ünïcode words here\nand there", " ".join(long),
            " ".join(words(70, 4) + shared + words(30, 5)), "\n".join(words(10, 6) + shared + words(90, 7)),
            " ".join(near), " ".join(changed), " ".join(near), "the same " * 300, " ".join(long[4000:4500]),
            "<|endoftext|> is plain text here", "x" * 30000]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with null languages and sources, and columns named like the operators' own."""
    rows = [(i, t, "en" if i % 3 else None, None if i % 4 else "a", 0.5, i) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_word_scan_agrees_with_splitting():
    texts = odd_texts()
    for size in (1, 1000, 1 << 20):
        counts, seen = [], {}
        for part in slices(pa.array(texts), size):
            counts += part.counts.tolist()
            for h, a, b in zip(part.hashes().tolist(), part.starts, part.ends):
                assert seen.setdefault(h, part.data[a:b].tobytes()) == part.data[a:b].tobytes()
        assert counts == [len((t or "").encode().split()) for t in texts]


def test_exact_duplicates(spark, docs, nothing):
    texts = [t or "" for t in odd_texts()]
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[t].append(i)
    # One bit of hash makes nearly everything collide; the texts still tell groups apart.
    for hash_of in (F.md5, lambda t: F.length(t) % 2):
        got = by_id(exact_duplicates(docs, keep="largest", hash_of=hash_of))
        for i, t in enumerate(texts):
            r = got[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (max(groups[t]), len(groups[t]), i == max(groups[t]))
            assert r["text_sha256"] == hashlib.sha256(t.encode()).hexdigest()
    kept = drop_exact_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(g) for g in groups.values())
    assert exact_duplicates(nothing).count() == drop_exact_duplicates(nothing).count() == 0


def test_quality_rules_counts_and_verdict(spark, docs, nothing):
    got = by_id(quality_rules(docs))
    for i, t in enumerate(odd_texts()):
        w = (t or "").encode().split()
        found = collections.Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        covered = {k + j for k in range(len(w) - 2) if found[tuple(w[k:k + 3])] > 1 for j in range(3)}
        assert (got[i]["n_words"], got[i]["n_repeat_words"]) == (len(w), len(covered))
        assert got[i]["word_chars"] == sum(len(x.decode()) for x in w)
        assert got[i]["base_failed"] == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
        assert not (got[i]["base_failed"] and got[i]["kept"])
    assert quality_rules(nothing).count() == 0
    plain = [(i, " ".join(words(200, i)), "en", "a", 0.0, 0) for i in range(60)]
    noisy = [(99, " ".join(w + "###" for w in words(200, 99)), "en", "a", 0.0, 0)]
    judged = by_id(quality_rules(spark.createDataFrame(plain + noisy, SCHEMA)))
    assert [i for i, r in judged.items() if not r["kept"]] == [99]
    assert "symbols" in judged[99]["reasons"]


def test_byte_pairs_agree_with_the_tokenizers_library(spark, docs, nothing):
    from tokenizers import Tokenizer
    text = vocabulary("byte_bpe_50k.json")
    known, own, r = Tokenizer.from_str(text), BytePairCodec(text), random.Random(3)
    letters = [*"abcdehinorst  THE'.,!?\n\t\r012é中ñß́\x1c\x85\x0b", "'s", " the", "ing", "<|endoftext|>", "  "]
    for t in ["".join(r.choice(letters) for _ in range(r.randrange(80))) for _ in range(1500)]:
        ids = own.encode([t])[0]
        assert np.frombuffer(ids, "<u4").tolist() == known.encode(t, add_special_tokens=False).ids
        assert own.decode(ids) == t
    encoded = encode_documents(docs, text)
    got = by_id(decode_documents(encoded, text))
    for i, t in enumerate(odd_texts()):
        assert got[i]["text"] == (t or "")
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == known.encode(t or "", add_special_tokens=False).ids
    assert encode_documents(nothing, text).count() == 0


def test_packing_is_gapless_and_tight(spark, docs, nothing):
    from tokenizers import Tokenizer
    text = vocabulary("word_bpe_49k.json")
    known = Tokenizer.from_str(text)
    rows = packing.pack_documents(docs, text, capacity=512, with_ids=True).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and len(r["ids"]) == 4 * r["length"]
    for i, t in enumerate(odd_texts()):
        own = sorted(pieces[i], key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == known.encode(t or "", add_special_tokens=False).ids + [1]
        assert all(r["length"] == 512 for r in own[:-1])
    for own in sequences.values():
        end = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 512
    assert len(sequences) <= sum(r["length"] for r in rows) / 512 + 2
    assert packing.pack_documents(nothing, text).count() == 0


def test_packing_plan_places_every_rank_once():
    lengths, counts = np.array([100, 1, 37, 64, 51]), np.array([7, 1000, 13, 1, 400])
    used = collections.Counter()
    for length, first, sequence, repeats, offset in packing.packing_plan(lengths, counts, 100):
        assert repeats >= 1 and offset + repeats * length <= 100
        used[length] = max(used[length], first)
    assert set(used) == set(lengths)


def test_packing_plan_works_on_until_it_is_tight():
    lengths = np.array([6, 7, 8, 10, 11, 12, 13, 15, 17, 18, 20, 22, 25, 26, 28, 29])
    counts = np.array([545, 2607, 2325, 2307, 2351, 1285, 2370, 778, 153, 1493, 1860, 1334, 1612, 2303, 7, 1550])
    plan = sorted(map(tuple, packing.packing_plan(lengths, counts, 50).tolist()))
    ends = [after[1] if after[0] == row[0] else counts[lengths == row[0]][0] for row, after in zip(plan, [*plan[1:], (0, 0)])]
    sequences = max(row[2] - (row[1] - end) // row[3] for row, end in zip(plan, ends))
    assert sequences <= 1.01 * (lengths @ counts) / 50


def test_language_id(spark, docs, nothing):
    german = "der hund und die katze gehen nicht über den weg zum haus im wald "
    english = "the dog and the cat do not walk along the way to the house in the wood "
    shuffled = lambda t, k: " ".join(random.Random(k).sample(t.split(), len(t.split())))
    known = spark.createDataFrame([(i, shuffled(t, i), lang) for i in range(40) for lang, t in
                                   (("de", german), ("en", english))], "doc_id long, text string, lang string")
    samples = language_id.language_samples(known)
    asked = spark.createDataFrame([(1, "die katze im haus"), (2, "The HOUSE in the wood"), (3, None), (4, "12 !?"),
                                   (5, german * 400)], "doc_id long, text string")
    got = by_id(language_id.identify_language(asked, samples))
    assert [got[i]["lang_pred"] for i in range(1, 6)] == ["de", "en", "und", "und", "de"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert language_id.language_samples(nothing) == ()
    assert {r["lang_pred"] for r in language_id.identify_language(docs, ()).collect()} == {"und"}


def test_language_samples_reach_past_the_opening(spark):
    """Made-up pages that open with a long English menu."""
    page = "home about contact search " * 60 + "der hund und die katze gehen nicht zum haus " * 200
    known = spark.createDataFrame([(i, page, "de") for i in range(40)], "doc_id long, text string, lang string")
    sample = dict(language_id.language_samples(known))["de"]
    assert sample.count(b"katze") > sample.count(b"contact")


def test_suffix_automaton_reads_every_substring_only():
    text = b"abracadabra abba"
    edges = language_id.suffix_automaton(text)
    found, queue = set(), [(0, b"")]
    while queue:
        state, read = queue.pop()
        found.add(read)
        queue += [(to, read + bytes([c])) for c, to in edges[state].items()]
    assert found == {text[i:j] for i in range(len(text) + 1) for j in range(i, len(text) + 1)}


def test_language_model(spark, docs, nothing):
    base = [(i, " ".join(("a b c d " if i % 2 else "p q r s ").split() * 30), None, None, 0.0, 0) for i in range(60)]
    table = spark.createDataFrame(base, SCHEMA)
    got = by_id(language_model_scores(table.union(docs.withColumn("doc_id", F.col("doc_id") + 100)), table,
                                      frequent=6, single=3))
    for i in range(60):
        tokens = [*base[i][1].split(), None]
        expected = sum(np.log10(((60 if t is None else 900) + 0.5) / (7260 + 0.5 * 10)) for t in tokens)
        assert got[i]["base_score"] == pytest.approx(expected)
        assert got[i]["n_known"] == got[i]["n_tokens"] == 121 and got[i]["train_tokens"] == 7260
    assert sum(got[i]["score"] > got[i]["base_score"] for i in range(60)) == 60
    assert got[100]["n_tokens"] == 1 and got[100]["n_known"] == 1
    assert language_model_scores(nothing, nothing).count() == 0


def test_language_model_tells_words_of_one_class_apart(spark):
    """After "left" comes one word, after "right" another, equally frequent and with the same ending."""
    def text(seed, a="norting", b="vasting"):
        pairs = [f"left {a}" if x else f"right {b}" for x in random.Random(seed).choices((0, 1), k=60)]
        return " ".join([*pairs, "left right " * 20])
    table = spark.createDataFrame([(i, text(i)) for i in range(300)], "doc_id long, text string")
    asked = spark.createDataFrame([(0, text(999)), (1, text(999, "vasting", "norting"))], "doc_id long, text string")
    got = by_id(language_model_scores(asked, table, single=2))
    assert got[0]["score"] > got[1]["score"] + 5


def test_quality_classifier(spark, nothing):
    rows = [(i, " ".join(w + ("" if i % 2 else "$$") for w in words(80, i, 60)), None, None, 0.0, 0) for i in range(400)]
    table = spark.createDataFrame([*rows, (900, None, None, None, 0.0, 0)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(900, None)], "doc_id long, quality int")
    got = by_id(quality_scores(table, labels))
    assert np.mean([(got[i]["score"] > 0.5) == i % 2 for i in range(300, 400)]) > 0.95
    assert 0 <= got[900]["score"] <= 1
    assert quality_scores(nothing, labels).count() == 0
    assert {r["score"] for r in quality_scores(table, labels.limit(0)).collect()} == {0.5}


def test_removal_of_repeated_passages(spark, docs, nothing):
    got, seen = by_id(remove_repeated_passages(docs)), set()
    for i, t in enumerate(odd_texts()):
        w = (t or "").encode().split()
        gone = bytearray(len(w))
        for k in range(len(w) - 19):
            if (key := tuple(w[k:k + 20])) in seen:
                gone[k:k + 20] = b"\1" * 20
            seen.add(key)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), sum(gone))
        assert got[i]["kept_text"].encode() == b" ".join(x for x, g in zip(w, gone) if not g)
    assert remove_repeated_passages(nothing).count() == 0
    twice = docs.select(F.lit(None).cast("long").alias("doc_id"), "text").union(docs.select("doc_id", "text"))
    assert remove_repeated_passages(twice).count() == 2 * docs.count()


def test_sparse_suffix_array(spark, docs, nothing):
    texts = {i: (t or "").encode().split() for i, t in enumerate(odd_texts())}
    found = collections.Counter(tuple(w[k:k + 50]) for w in texts.values() for k in range(len(w) - 49))
    got = {i: bytearray(len(w)) for i, w in texts.items()}
    for r in repeated_passages(docs).collect():
        assert r["n_words"] >= 50
        here, there = texts[r["doc_id"]][r["start"]:], texts[r["other_id"]][r["other_start"]:]
        alike = 50 if r["other_id"] == r["doc_id"] else r["n_words"]
        assert here[:alike] == there[:alike] and (r["doc_id"], r["start"]) != (r["other_id"], r["other_start"])
        got[r["doc_id"]][r["start"]:r["start"] + r["n_words"]] = b"\1" * r["n_words"]
    for i, w in texts.items():
        expected = bytearray(len(w))
        for k in range(len(w) - 49):
            if found[tuple(w[k:k + 50])] > 1:
                expected[k:k + 50] = b"\1" * 50
        assert got[i] == expected, i
    assert repeated_passages(nothing).count() == 0


def test_repeats_are_found_however_common_their_end_is(spark):
    """Of every 80 texts two share 60 words, and all others hold the last 30 of these."""
    texts, expected = [], []
    for group in range(0, 800, 80):
        passage, pair = words(60, 5000 + group), (group + 20, group + 70)
        texts += [words(40, k) + (passage if k in pair else words(30, 1000 + k) + passage[30:]) + words(40, 2000 + k)
                  for k in range(group, group + 80)]
        expected += [(pair[0], 40, 60, pair[1], 40), (pair[1], 40, 60, pair[0], 40)]
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert sorted(map(tuple, repeated_passages(table).collect())) == expected


def test_a_passage_stands_where_its_row_says(spark):
    """The third text joins the first two; the fifth repeats a period that the fourth has, too."""
    a, b, period = words(60, 70), words(60, 71), words(7, 72)
    texts = [a, b, a + b, period * 20, ["start"] + period * 30]
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    got = sorted(map(tuple, repeated_passages(table).collect()))
    assert [r for r in got if r[0] < 3] == [(0, 0, 60, 2, 0), (1, 0, 60, 2, 60), (2, 0, 60, 0, 0), (2, 60, 60, 1, 0)]
    assert len([r for r in got if r[0] > 2]) <= 4


def shingle_counts(text):
    w = (text or "").encode().split()
    return collections.Counter([tuple(w[k:k + 5]) for k in range(len(w) - 4)] if len(w) > 4 else [tuple(w)] * bool(w))


def test_signatures_estimate_weighted_similarity():
    base = words(300, 8, 300) + ["again"] * 60
    texts = [" ".join(base[:300 - k] + words(k, k) + base[300:]) for k in range(0, 120, 2)]
    part = next(slices(pa.array(texts), 1 << 22))
    kept = minhash.signatures(*minhash.shingles(part), len(texts))
    counts = [shingle_counts(t) for t in texts]
    true = [(counts[0] & c).total() / (counts[0] | c).total() for c in counts]
    assert np.abs((kept == kept[0]).mean(axis=1) - true).mean() < 0.06


def test_near_duplicates_are_the_components_of_links(spark, docs, nothing, monkeypatch):
    monkeypatch.setattr(minhash, "PART", 4)  # so that small buckets are split, too
    base, r, texts = words(120, 9), random.Random(5), [t or "" for t in odd_texts()]
    for _ in range(60):  # variants around one text, some linked only through others
        own = list(base)
        for _ in range(r.randrange(7)):
            own[r.randrange(120)] = f"new{r.randrange(9)}"
        texts.append(" ".join(own))
    counts, parent = [shingle_counts(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(len(texts)):
        for j in range(i):
            union = (counts[i] | counts[j]).total()
            if texts[i] == texts[j] or union and (counts[i] & counts[j]).total() / union >= 0.8:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(minhash.near_duplicates(table))
    assert [got[i]["class_id"] for i in range(len(texts))] == [root(i) for i in range(len(texts))]
    assert minhash.near_duplicates(nothing).count() == 0


def test_components_of_sparse_graphs_with_a_hub(spark):
    for seed in range(3):
        rng = np.random.default_rng(seed)
        edges = rng.integers(0, 3000, (1400, 2))
        edges[:400, 0] = 2999 if seed else 0
        label = np.arange(3000)
        for _ in range(3000):
            np.minimum.at(label, edges, label[edges].min(axis=1, keepdims=True))
            if (label[edges[:, 0]] == label[edges[:, 1]]).all():
                break
        linked = np.unique(edges[edges[:, 0] != edges[:, 1]])
        got = components(spark.createDataFrame(edges.tolist(), "a long, b long")).collect()
        assert sorted(map(tuple, got)) == [(n, label[n]) for n in linked.tolist()]


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(200)] + [(500, 400), (300, 300)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert got == dict.fromkeys(range(201), 0) | {400: 400, 500: 400}


def test_a_large_group_of_near_copies_beside_strays(spark, monkeypatch):
    """Near copies share most buckets with texts that only some of them are linked to."""
    monkeypatch.setattr(minhash, "PART", 16)
    base, texts = words(200, 60), []
    for k in range(80):  # each text differs from the last by one more word, so the ends are unlike
        base[(k * 7) % 200] = f"x{k}"
        texts.append(" ".join(base))
    texts += [" ".join(words(150, 61) + base[:50])] + texts[:1] * 50
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    shingles = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if label[a] != label[b] and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    assert {r["doc_id"]: r["class_id"] for r in minhash.near_duplicates(table).collect()} == dict(enumerate(label))
