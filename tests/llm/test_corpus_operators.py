"""Importance resampling, repeated passages and token alignment against brute force."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from motorlens.llm.importance_sampling import resample_towards, text_features
from motorlens.llm.repeated_passages import without_repeats
from motorlens.llm.shingles import text_buffer
from motorlens.llm.token_alignment import ByteLevelTokenizer, PieceTokenizer, align_tokens

TOKENIZERS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def words(seed, n, kinds=4000):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, kinds, n)]


def frame(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "x", 1.5) for i, text in texts], "doc_id long, text string, id string, score double")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_features_fall_into_checksum_buckets():
    texts = ["Élan vital, élan!", "", "a" * 300 + " B b", "don't 3x"]
    data, offsets = text_buffer(pa.array(texts))
    text, bucket, n_words = text_features(data, offsets, 3, 10_000)
    want = set()
    for i, t in enumerate(texts):
        found = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", ascii_lower(t))
        assert n_words[i] == len(found)
        want |= {(i, zlib.crc32(" ".join(found[k : k + n]).encode()) % 10_000) for n in (1, 2, 3) for k in range(len(found) - n + 1)}
    assert set(zip(text.tolist(), bucket.tolist())) == want


def test_resampling_against_plain_sums(spark):
    docs = [(i, " ".join(words(i, 5 + i % 40, 60))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "The the " * 3000), (7, docs[7][1])]
    target = [" ".join(words(i, 30, 20)) for i in range(20)] + [None]
    buckets = lambda text: [zlib.crc32(w.encode()) % 10_000 for w in re.findall("[0-9a-z]+", ascii_lower(text))]
    s, t = (Counter(b for text in texts for b in buckets(text)) for texts in ([x for _, x in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    want = []
    for i, text in docs:
        found, drawn = buckets(text), int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        want.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), None])
    eligible = sorted((x for x in want if x[1] >= 20), key=lambda x: (-x[3], x[0]))
    for k, x in enumerate(eligible[: len(eligible) // 10]):
        x[4] = k + 1
    key = lambda x: (x[0], x[4] or 0)
    got = resample_towards(frame(spark, docs), spark.createDataFrame([(x,) for x in target], "text string")).collect()
    assert sorted(map(list, got), key=key) == sorted(want, key=key)


def test_resampling_without_rows(spark):
    docs = frame(spark, [(1, "a b c " * 10), (None, "a b " * 20)])
    none = spark.createDataFrame([], "text string")
    assert resample_towards(docs.limit(0), docs).count() == 0
    assert {r.id: r.n_features for r in resample_towards(docs, none, percent=100).where("rank is not null").collect()} == {1: 30, None: 40}


def plain_removal(texts, least):
    found = [re.findall("[^\x20\x09-\x0d]+", text or "") for _, text in texts]
    places = Counter(tuple(x[i : i + least]) for x in found for i in range(len(x) - least + 1))
    for (doc, _), x in zip(texts, found):
        gone = {k for i in range(len(x) - least + 1) if places[tuple(x[i : i + least])] > 1 for k in range(i, i + least)}
        yield doc, len(x), len(gone), " ".join(w for k, w in enumerate(x) if k not in gone)


def test_repeated_passages_against_all_windows(spark):
    shared, other = words(1, 60), words(2, 36)
    near = words(3, 400)
    edited = [w if k % 90 else "changed" for k, w in enumerate(near)]
    texts = [(i, " ".join(words(10 + i, 30 + i) + shared + words(50 + i, i))) for i in range(12)]
    texts += [(20, " ".join(near)), (21, "\n".join(edited)), (22, " ".join(near))]
    texts += [(30, " ".join(other + ["between"] + other)), (31, " ".join(other[:35])), (32, " ".join(words(4, 80) + shared[:34]))]
    texts += [(40, "same " * 100), (41, "ab " * 34), (42, None), (43, ""), (44, " \t"), (45, "É" * 5000), (None, " ".join(near[:50]))]
    texts += [(50, " ".join(words(5, 70)))] * 2 + [(51, " ".join(words(6, 70))), (51, " ".join(words(7, 70)))]
    got = without_repeats(frame(spark, texts)).collect()
    order = lambda rows: sorted(map(tuple, rows), key=repr)
    assert order(got) == order(plain_removal(texts, 35))


def test_repeated_passages_of_few_words(spark):
    texts = [(i, " ".join(words(i, 60, 3))) for i in range(30)]
    got = without_repeats(frame(spark, texts), least_words=9, seed_words=2).collect()
    assert sorted(map(tuple, got)) == sorted(plain_removal(texts, 9))
    assert without_repeats(frame(spark, texts).limit(0)).count() == 0


def plain_alignment(texts):
    """The expected rows, each token's group found by its first shared end."""
    sides = ByteLevelTokenizer(TOKENIZERS[0]), PieceTokenizer(TOKENIZERS[1])
    rows, linked, documents = [], [], Counter()
    for doc, text in texts:
        ids = [v.encode([text or ""])[0] for v in sides]
        if not text or any(v.text(x) != (" " + text).encode() for v, x in zip(sides, ids)):
            rows.append([doc, 0, 0, 0, 0, 0, 0, ""])
            linked.append(Counter())
            continue
        ends = [np.cumsum([len(v.tokens[i]) for i in x]).tolist() for v, x in zip(sides, ids)]
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups = defaultdict(lambda: ([], []))
        for side in (0, 1):
            for i, end in zip(ids[side], ends[side]):
                groups[next(x for x in shared if x >= end)][side].append(i)
        links = Counter((a, b) for x, y in groups.values() for a in x for b in y)
        groups = ";".join("|".join(",".join(map(str, x)) for x in groups[end]) for end in shared)
        rows.append([doc, *map(len, ids), len(shared), links.total(), 0, 0, groups])
        linked.append(links)
        documents.update(links.keys())
    best = defaultdict(int)
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    for row, links in zip(rows, linked):
        row[5] = sum(n for pair, n in links.items() if documents[pair] == best[pair[0]])
        row[6] = sum(n * documents[pair] for pair, n in links.items())
    return rows


def test_token_alignment_against_plain_groups(spark):
    texts = [
        (1, "The quick brown fox  jumps\n\nover 12345 lazy dogs, doesn't it?"),
        (2, "Überraschung élan 東京 привет \U0001f600\U0001f600 zzyzx"),
        (3, "<|endoftext|> </s> <0x41> quick brown fox"),  # names of special tokens, as plain text
        (4, None),
        (5, ""),
        (6, "a ▁ b"),  # the piece vocabulary's mark for a space
        (7, " "),
        (8, "東" * 200 + "x" * 300),
        (9, "\U0001f9ff\U0001faf6" * 60),
        (None, "quick quick"),
        (1, "The quick brown fox"),
    ]
    got = align_tokens(frame(spark, texts), *TOKENIZERS).collect()
    assert sorted(map(list, got), key=repr) == sorted(plain_alignment(texts), key=repr)
    assert align_tokens(frame(spark, texts).limit(0), *TOKENIZERS).count() == 0


def test_groups_with_many_links(spark, monkeypatch):
    monkeypatch.setattr("motorlens.llm.token_alignment.MANY_LINKS", 2)
    from motorlens.llm.token_alignment import Aligner

    a, b = ByteLevelTokenizer(TOKENIZERS[0]), PieceTokenizer(TOKENIZERS[1])
    texts = ["abracadabra zyzzyva hohoho", "東京都東京都 zyzzyva", "\U0001f600\U0001f600"]
    totals, _, linked = Aligner(a, b).align(a.encode(texts), b.encode(texts))
    for text, (_, links), (pairs, times) in zip(texts, totals, linked):
        want = plain_alignment([(0, text)])[0]
        assert links == want[4] == times.sum() and len(set(pairs.tolist())) == len(pairs)


@pytest.mark.parametrize("name", TOKENIZERS[:1])
def test_byte_level_ids_equal_those_of_the_tokenizers_library(name):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(name)
    plain.encode_special_tokens = True
    texts = ["it's  we'll    x\n\n\n y", "<|endoftext|>", "٣٤ ½ ǅ​﻿\x00", "a" * 5000, " \r\n\t "]
    assert ByteLevelTokenizer(name).encode(texts) == [plain.encode(" " + text, add_special_tokens=False).ids for text in texts]
