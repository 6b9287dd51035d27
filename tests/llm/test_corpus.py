"""Corpus operators against brute-force versions, round trips and held-out accuracy, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from marketlake.llm import chat, language_model, leaks, nearest, packing, personal, quality, queries, repeats, similar, toxicity
from marketlake.llm.blockmax import NearestVectors

DOCS = "doc_id long, text string, lang string, n_shingles int, text_key string"


def words(rng, n, stems="ka lo mi ren tu sho vi da pel nor".split()):
    return " ".join("".join(rng.choices(stems, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts with shared passages, near and exact copies, periodic runs, repeated rows, nulls and empty ones."""
    rng = random.Random(11)
    passages = [words(rng, 30) for _ in range(4)] + ["ab" * 120, "z" * 300]
    out = [(i, f"{words(rng, rng.randint(0, 60))} {rng.choice(passages)} {words(rng, rng.randint(0, 30))}") for i in range(60)]
    for i in range(60, 90):
        said = out[rng.randrange(8)][1].split()
        said[rng.randrange(len(said))] = "changed"
        out.append((i, " ".join(said)))
    return out + [(90, out[3][1]), (91, ""), (92, None), (93, "  \n "), (94, "two words"), (95, "Two  WORDS"), (96, words(rng, 9000))]


@pytest.fixture(scope="module")
def documents(spark, rows):
    """Extra columns carry names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", 1, "x") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_bytes_match_a_scan_of_all_windows(documents, rows):
    seen, want = set(), {}
    for i, text in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for p in range(len(raw) - 99):
            if raw[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(raw[p : p + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        want[i] = (len(raw), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in repeats.repeated_bytes(documents).collect()}
    assert got == want


def test_similar_documents_match_all_pairs(documents, rows):
    sets = {}
    for i, text in rows:
        said = (text or "").lower().split()
        sets[i] = {tuple(said[k : k + 5]) for k in range(max(1, len(said) - 4))} if said else set()
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(group)
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar.similar_documents(documents).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert {r["doc_id"] for r in similar.one_of_each(documents).collect()} == set(group.values())


def test_short_texts_with_one_more_word_are_similar(spark):
    said = [" ".join(f"w{i}x{k}" for k in range(7)) for i in range(3000)]
    docs = spark.createDataFrame([row for i, text in enumerate(said) for row in ((2 * i, text), (2 * i + 1, text + " more"))], "doc_id long, text string")
    assert similar.similar_documents(docs).where("component_id != doc_id - doc_id % 2").count() == 0


def test_personal_data_matches_plain_patterns(spark):
    # Made up for the test: addresses and numbers that belong to nobody.
    texts = ["write a.b@c.example_d@e.example now", "hosts 10.0.0.1.9 300.1.1.1 and 8.8.8.8", "pay 4111 1111 1111 1111 or 4111111111111112", "call +1 (555) 010-9999, é +49", "", None]
    found = {r["doc_id"]: r["s"] for r in personal.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select("doc_id", personal.written(F.col("base")).alias("s")).collect()}
    emails = [(m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", texts[0])]
    assert found[0] == ",".join(f"email:{a}:{b}" for a, b in emails)
    assert found[1] == "ip:6:14,ip:31:38" and found[2] == "card:4:23" and found[3].startswith("phone:5:") and found[4] == found[5] == ""


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Made up for the test: addresses and numbers that belong to nobody.
    texts = ["8.8.8.8 then a@b.example and c@d.example", "card 4111 1111 1111 1111", "call +1 (555) 010-9999, +1 (555) 010-9998", "none", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.personal_data(spark, str(tmp_path)).select("doc_id", "n_email", "n_ip", "n_card", "n_phone").collect()
    assert sorted(map(tuple, rows)) == [(0, 2, 1, 0, 0), (1, 0, 0, 1, 0), (2, 0, 0, 0, 2), (3, 0, 0, 0, 0), (4, 0, 0, 0, 0)]


def test_masking_keeps_columns_and_other_text(spark):
    # Made up for the test.
    docs = spark.createDataFrame([(1, "to x@y.example now", "k"), (2, "clean", "k"), (3, None, "k")], "doc_id long, text string, text_key string")
    assert {r["doc_id"]: r["text"] for r in personal.masked(docs).collect()} == {1: "to [EMAIL] now", 2: "clean", 3: None}
    clashing = docs.withColumns({"spans": F.lit("kept"), "text_key": F.lit("mine"), "row": F.lit(7)})
    assert {(r["spans"], r["text_key"], r["row"]) for r in personal.masked(clashing).collect()} == {("kept", "mine", 7)}


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    data = [(i, rng.integers(-3, 4, 8).astype(float).tolist()) for i in range(70)] + [(70, None), (71, [float("nan")] * 8), (72, [1.0])]
    top = nearest.top_matches(spark.createDataFrame(data, "vec_id long, vector array<double>"), F.col("vec_id") % 10 == 0, 5).collect()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top}
    for q in range(0, 70, 10):
        best = sorted((-float(np.dot(data[q][1], v)), i) for i, v in data[:70] if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]


def test_chat_examples_read_back(spark):
    # Made up for the test: turns that say the template's own control strings.
    turns = [(1, 0, "user", "<|end|> \\<|turn|>x"), (1, 1, "assistant", " a\\"), (1, 2, "user", None), (1, 3, "assistant", "b <|end|>\n"), (1, 4, "user", "bye"), (2, 0, None, "")]
    examples = chat.chat_examples(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    said = [t for r in examples.where("conv_id = 1").orderBy("example").collect() for t in chat.read_turns(r["text"])]
    assert said == [(role, text or "") for c, _, role, text in turns if c == 1]
    whole = {r["example"]: r for r in chat.with_context(examples).collect()}
    assert [chat.unescape(whole[k]["reply"]) for k in (0, 1)] == [" a\\", "b <|end|>\n"]
    assert whole[1]["prompt"].startswith(whole[0]["prompt"] + whole[0]["reply"])


def test_chat_digests_read_whole_examples(spark):
    # Made-up turns: two replies, then a turn without one.
    turns = [(1, 0, "user", "q"), (1, 1, "assistant", "one"), (1, 2, "user", "<|end|>"), (1, 3, "assistant", "two"), (1, 4, "user", "bye")]
    examples = chat.chat_examples(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    texts = [r["text"] for r in chat.whole_examples(examples).orderBy("example").collect()]
    assert [[text for _, text in chat.read_turns(t)] for t in texts] == [["q", "one"], ["q", "one", "<|end|>", "two"], ["q", "one", "<|end|>", "two", "bye"]]
    got = chat.transcript_digests(examples).first()
    said = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
    assert got[1:] == (5, hashlib.sha256(said.encode()).hexdigest(), 6, hashlib.sha256(b"onetwo").hexdigest(), sum(map(len, texts)))


def test_packing_loses_nothing_and_leaves_no_gaps(spark):
    rng = random.Random(5)
    pieces = [(i, 0, 0, rng.choice([1, 300, 512, 700, 1024, rng.randint(1, 1024)]), i) for i in range(3000)]
    placed = packing.pack(spark.createDataFrame(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long").repartition(40)).collect()
    assert Counter(r["doc_id"] for r in placed) == Counter(p[0] for p in pieces)
    bins: dict = {}
    for r in placed:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert all(at == sum(n for _, n in sorted(b)[:k]) for b in bins.values() for k, (at, _) in enumerate(sorted(b)))
    assert all(sum(n for _, n in b) <= 1024 for b in bins.values())


def test_token_ids_are_the_librarys(spark):
    folder = os.environ["TOKENIZER_DIR"]
    library, rng = tokenizers.Tokenizer.from_file(os.path.join(folder, packing.ADDED)), random.Random(4)
    said = ["", "a <|endoftext|> b", "<|endoftext|><|endoftext|>  x", " \n <|endoftext", words(rng, 2000)]
    said += ["".join(rng.choices("abc  \n.'sé漢1😀", k=60)) for _ in range(200)]
    ids = defaultdict(list)
    rows = packing.token_pieces(spark.createDataFrame(list(enumerate(said)), "doc_id long, text string"), folder, most=100).collect()
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids[r["doc_id"]]) and r["length"] == len(r["ids"]) // 4 <= 100
        ids[r["doc_id"]] += np.frombuffer(r["ids"], dtype="<u4").tolist()
    assert ids == {i: library.encode(text, add_special_tokens=False).ids + [2] for i, text in enumerate(said)}


def test_packing_rounds_join_what_several_tasks_left_open(spark, monkeypatch):
    monkeypatch.setattr(packing, "PACKED_AT_ONCE", 300)
    rng = random.Random(9)
    sizes = [rng.choice([600, 700, 424, 324, 90, 1024]) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, 0, 0, n, i) for i, n in enumerate(sizes)], "doc_id long, piece int, start long, length long, ids_crc32 long")
    sequences = defaultdict(list)
    for r in packing.pack(pieces).collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"], r["doc_id"]))
    assert sorted(i for s in sequences.values() for _, _, i in s) == list(range(3000))
    for s in sequences.values():
        s.sort()
        assert [offset for offset, _, _ in s] == [sum(n for _, n, _ in s[:k]) for k in range(len(s))] and s[-1][0] + s[-1][1] <= 1024
    assert len(sequences) <= 1.01 * len(packing.best_fit(sizes, 1024))


def test_packing_joins_lengths_from_different_splits(spark):
    pieces = [(i, 0, 0, 600 if i < 6000 else 400, i) for i in range(12000)]
    placed = packing.pack(spark.createDataFrame(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long").coalesce(2))
    assert placed.select("sequence_id").distinct().count() == 6000


def test_leaks_are_found_and_clean_texts_left(spark, documents):
    rng = random.Random(8)
    items = [(i, words(rng, rng.randint(15, 60))) for i in range(30)]
    near = items[4][1].split()
    near[3] = "other"
    docs = spark.createDataFrame([(1, f"{words(rng, 200)} {items[2][1].upper()} {words(rng, 90)}"), (2, " ".join(near)), (3, words(rng, 400)), (4, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in leaks.benchmark_leaks(docs, benchmark).collect()} == {(1, 2), (2, 4)}
    assert {r["doc_id"] for r in leaks.without_leaks(docs, benchmark).collect()} == {3, 4}


def test_leaks_with_a_changed_word_and_of_short_items_are_found(spark):
    rng = random.Random(9)
    items = [(i, words(rng, 60)) for i in range(20)] + [(i, words(rng, i - 17)) for i in range(20, 31)]
    changed = [text.split() for _, text in items[:20]]
    for said in changed:
        said[-5] = "other"
    docs = [(i, " ".join(said)) for i, said in enumerate(changed)] + [(i, f"{words(rng, 90)} {text} {words(rng, 90)}") for i, text in items[20:]]
    docs = spark.createDataFrame([*docs, (50, words(rng, 300))], "doc_id long, text string")
    found = leaks.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i in range(31)}
    asked, answers = [words(rng, 40) for _ in range(8)], [words(rng, n) for n in range(1, 9)]
    docs = [(i, f"{words(rng, 50)} {q} {a} {words(rng, 50)}") for i, (q, a) in enumerate(zip(asked, answers))] + [(9, f"{asked[3]} {words(rng, 50)}")]
    benchmark = spark.createDataFrame(list(zip(range(8), asked, answers)), "item_id long, question string, answer string")
    found = leaks.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i in range(8)}


def test_classifiers_tell_unseen_texts_apart(spark):
    # Made up for the test: the word "zorgon" stands for an insult, rows of bars for junk.
    rng = random.Random(2)
    rows = [(i, words(rng, 60) + (" zorgon fleebers" if i % 4 == 0 else "") + (" | | | || |" * 9 if i % 3 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(200)] + [(200, None, None)], "doc_id long, quality int, toxic int")
    toxic = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(docs, toxicity.labelled_examples(docs, labels, F.lit(True))).collect()}
    good = {r["doc_id"]: r["score"] for r in quality.quality_scores(docs, quality.fit_quality(docs, labels, F.lit(True))).collect()}
    assert len(toxic) == len(good) == 402
    assert [i for i in range(200, 400) if (toxic[i] >= 0.7) != (i % 4 == 0)] == []
    assert [i for i in range(200, 400) if (good[i] >= 0.3) != (i % 3 > 0)] == []


def test_nearest_vectors_equal_all_products():
    rng = np.random.default_rng(3)
    for n, k in ((0, 4), (3, 4), (500, 15)):
        table = np.where(rng.random((n, 80)) < 0.2, rng.random((n, 80)) ** 4, 0).astype(np.float32)
        table[n // 2 :: 7] = table[:1]  # repeated items tie
        index = NearestVectors([(np.flatnonzero(v), v[v > 0]) for v in table], 80, block=16, weak=0.3)
        for _ in range(40):
            query = np.where(rng.random(80) < 0.3, rng.random(80) ** 4, 0)
            items, products = index.top(np.flatnonzero(query), query[query > 0], k)
            expected = table.astype(float) @ query
            best = np.sort(expected[expected > 0])[::-1][:k]
            assert np.allclose(products, best, atol=1e-5) and np.allclose(expected[items], best, atol=1e-5)
            assert len(set(items.tolist())) == len(items)


def test_toxic_documents_go_and_clean_odd_ones_stay(spark):
    # Made up for the test: "zorgon fleebers" stands for toxic words.
    rng = random.Random(8)
    rows = [(i, words(rng, 40) + (" Zorgon, fleebers!" if i % 5 == 0 else ""), "x") for i in range(200)]
    docs = spark.createDataFrame([*rows, (200, None, "x"), (201, "", None), (3, rows[3][1], "x"), (None, "no id", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(100)], "doc_id long, toxic int")
    kept = toxicity.without_toxic(docs, toxicity.labelled_examples(docs, labels, F.lit(True)))
    assert kept.columns == docs.columns
    left = sorted((r["doc_id"] if r["doc_id"] is not None else -1) for r in kept.collect())
    assert left == sorted([-1, 3, 200, 201, *(i for i in range(200) if i % 5)])


def test_bounded_samples_keep_the_shares_of_the_classes(spark):
    # Made up for the test: "zorgon" stands for a word that half of the toxic texts hold and, as they are many more, as many clean ones.
    rng = random.Random(6)
    rows = [(i, words(rng, 12) + (" zorgon" if i % 20 == 0 or i % 18 == 1 else "")) for i in range(3600)]
    labels = spark.createDataFrame([(i, int(i % 10 > 0), int(i % 10 == 0)) for i, _ in rows], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    telling = docs.where("text like '%zorgon'")
    toxic = [r["score"] for r in toxicity.toxicity_scores(telling, toxicity.labelled_examples(docs, labels, F.lit(True), 300)).collect()]
    assert np.mean(toxic) < 0.7
    good = [r["score"] for r in quality.quality_scores(docs, quality.fit_quality(docs, labels, F.lit(True), 300)).collect()]
    assert 0.8 < np.mean(good) < 0.97


def test_language_model_beats_word_shares(spark):
    rng = random.Random(4)
    pattern = ["the cat sat on a mat .", "un chat est sur le tapis ."]
    rows = [(i, " ".join(rng.choice([pattern[i % 2]] * 4 + [words(rng, 3)]) for _ in range(40))) for i in range(120)] + [(120, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = {r["doc_id"]: r for r in language_model.text_scores(docs, F.col("doc_id") % 5 != 1).collect()}
    assert len(held) == 121 and held[120]["n_tokens"] == 1
    assert sum(held[i]["score"] > held[i]["base_score"] for i in range(1, 120, 5)) > 20


def test_empty_tables_give_empty_results(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    none = [
        repeats.repeated_bytes(nothing), similar.similar_documents(nothing), personal.personal_spans(nothing), leaks.benchmark_leaks(nothing, benchmark),
        toxicity.toxicity_scores(nothing, toxicity.labelled_examples(nothing, labels, F.lit(True))),
        quality.quality_scores(nothing, quality.fit_quality(nothing, labels, F.lit(True))), language_model.text_scores(nothing, F.lit(True)),
        chat.chat_examples(spark.createDataFrame([], "conv_id long, turn int, role string, text string")),
        packing.pack(spark.createDataFrame([], "doc_id long, piece int, start long, length long, ids_crc32 long")),
        nearest.top_matches(spark.createDataFrame([], "vec_id long, vector array<double>"), F.lit(True), 3),
    ]
    assert [df.count() for df in none] == [0] * len(none)
