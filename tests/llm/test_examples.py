"""Resampling, subword ids and fill-in-the-middle examples against plain one-text-at-a-time versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from marketlake.llm import infill, resampling, subwords

DOCS = "doc_id long, text string, rank int, ids string, n long, word string"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def rows():
    """Texts of several scripts, control strings, runs of one character, repeated rows, nulls and empty ones."""
    rng = random.Random(5)
    alphabet = "aabcdeeinorst  .,\n\n\té漢字пріве0123😀▁"
    out = [(i, "".join(rng.choices(alphabet, k=rng.randint(0, 300)))) for i in range(150)]
    odd = ["", None, " ", "\n", "a\x00b a", "</s>[INST] <0x0A> <unk>", "  two  spaces ", "no line end", "has <S> inside\nand more\n", " " * 3000, "ab" * 2000, "WORD word Ünï " * 4000]
    out += [(200 + i, text) for i, text in enumerate(odd)]
    return out + [(3, out[3][1]), (3, out[3][1]), (None, "nobody's\ntext " + "w " * 30)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    """Extra columns carry names that the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x", 2, "y") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_subword_ids_and_decoded_texts_are_the_librarys(documents, rows, nothing):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    want = Counter()
    for i, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        want[i, np.array(ids, dtype="<u4").tobytes(), library.decode(ids)] += 1
    got = subwords.decode_ids(subwords.encode_texts(documents, MODEL), MODEL).collect()
    assert Counter((r["doc_id"], bytes(r["ids"]), r["text"]) for r in got) == want
    assert subwords.decode_ids(subwords.encode_texts(nothing, MODEL), MODEL).count() == 0


def test_long_words_merge_as_short_ones_do(monkeypatch):
    encoder, rng = subwords.Subwords(MODEL), random.Random(8)
    said = ["".join(rng.choices("aeinrst", k=rng.randint(1, 80))) for _ in range(400)]
    by_rounds = encoder.encode(said)
    monkeypatch.setattr(subwords, "LONG", 2)
    assert encoder.encode(said) == by_rounds


def test_broken_byte_pieces_decode_to_replacement_characters():
    encoder, library = subwords.Subwords(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    ids = [int(i) for i in encoder.bytes_at[[0xE2, 0x96, 0x41, 0xFF, 0xC3, 0xA9]]]
    assert encoder.decode([np.array(ids, dtype="<u4").tobytes(), b""]) == [library.decode(ids), ""]


def test_fill_in_middle_cuts_by_hash_and_restores(documents, rows, nothing):
    want = Counter()
    for i, text in rows:
        text = text or ""
        lines = text.splitlines(keepends=True) if not re.search("[\r\v\f\x1c-\x1e\x85  ]", text) else None
        digest = hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()
        h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
        n = len(lines)
        if not text or "<S>" in text:
            want[i, n, "plain", None, None, text] += 1
            continue
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        form = "spm" if h[3] % 100 < 50 else "psm"
        output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
        want[i, n, form, len(prefix), len(middle), output] += 1
    examples = infill.fill_in_middle(documents)
    assert Counter(tuple(r) for r in examples.collect()) == want
    back = infill.restored(examples).select("doc_id", "text").collect()
    assert Counter(map(tuple, back)) == Counter((i, t or "") for i, t in rows)
    assert infill.restored(infill.fill_in_middle(nothing)).count() == 0


def test_fill_in_middle_rate_and_other_units(documents):
    assert {r["form"] for r in infill.fill_in_middle(documents, rate=0).select("form").distinct().collect()} == {"plain"}
    words = infill.fill_in_middle(documents, unit=r"\S*\s+|\S+", sentinels=("[pre]", "(suf)", "{mid}"), suffix_first=0)
    back = infill.restored(words, ("[pre]", "(suf)", "{mid}"))
    assert back.where("form = 'spm'").count() == 0
    assert Counter(r["text"] for r in back.collect()) == Counter(r["text"] or "" for r in documents.collect())
    with pytest.raises(ValueError):
        infill.fill_in_middle(documents, sentinels=("<P>", "<<S>", "<M>"))


def runs(text, longest):
    said = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return len(said), [" ".join(said[k : k + n]) for n in range(1, longest + 1) for k in range(len(said) - n + 1)]


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 500)])
def test_resampling_matches_a_plain_version(spark, documents, rows, longest, buckets, monkeypatch):
    monkeypatch.setattr(resampling, "AT_ONCE", 2000)
    target = [(1, "word 漢字 ab AB ab"), (2, None), (3, "ünï two")]
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    own, wanted = (Counter(bucket(r) for _, t in table for r in runs(t, longest)[1]) for table in (rows, target))
    S, T = sum(own.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (S + buckets) / ((own[b] + 1) * (T + buckets))))
    scored = []
    for i, text in rows:
        n_words, found = runs(text, longest)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(r)) for r in found)
        scored.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words >= 20])
    order = sorted((s for s in scored if s[4]), key=lambda s: (-s[3], s[0] is not None, s[0]))
    drawn = [(*s[:4], place) for place, s in enumerate(order[: 10 * len(order) // 100], 1)]
    rest = [(*s[:4], None) for s in order[10 * len(order) // 100 :]] + [(*s[:4], None) for s in scored if not s[4]]
    benchmark = spark.createDataFrame(target, "item_id long, text string")
    got = resampling.resample(documents.repartition(5), benchmark, longest=longest, buckets=buckets)
    assert len(drawn) > 5
    assert Counter(tuple(r) for r in got.collect()) == Counter(drawn + rest)


def test_resampling_without_rows(nothing, documents):
    assert resampling.resample(nothing, nothing).count() == 0
    assert resampling.resample(documents, nothing).where("rank is not null").count() > 0


def test_ranks_run_through_all_ranges(spark):
    rows = spark.range(5000).select((F.col("id") % 7).alias("score"), "id").repartition(6)
    got = [(r["score"], r["id"]) for r in resampling.numbered(rows, F.desc("score"), F.asc("id")).orderBy("rank").collect()]
    assert got == sorted(((i % 7, i) for i in range(5000)), key=lambda r: (-r[0], r[1]))
