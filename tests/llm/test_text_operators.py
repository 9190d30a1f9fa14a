"""Text operators on small made-up rows, against brute force and exact round trips."""

import hashlib
import os
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlens.llm.chat_format import PART_TYPE, conversation_digests, format_conversations, text_part
from motorlens.llm.decontamination import find_leaks
from motorlens.llm.html_extract import extract_main_text, main_text
from motorlens.llm.license_scan import RULES, find_licenses, scan_licenses
from motorlens.llm.minhash_dedup import near_duplicate_groups
from motorlens.llm.source_mixing import mix_sources, rake
from motorlens.llm.token_files import PieceEncoder, token_checksums, tokenized_documents
from motorlens.llm.toxicity import _fit_linear, fit_toxicity, score_toxicity
from motorlens.llm.warc_archive import archived_pages, digest

DOCS = "doc_id long, text string, id string, component string"  # two columns with clashing names


def words(seed, n):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 10**6, n)]


def test_near_duplicates_match_brute_force(spark):
    base = words(1, 200)
    texts = {0: None, 1: "", 2: "one two", 3: "ONE  two", 4: " ".join(base), 5: "\n".join(base).upper(), 9: " ".join(words(2, 30_000))}
    for i in range(10, 40):
        edited = list(base)
        for at in np.random.default_rng(i).integers(0, 200, i % 4 + 1):
            edited[at] = f"new{i}x{at}"
        texts[i] = " ".join(edited)
    rows = [(i, t, "x", "y") for i, t in texts.items()] + [(None, "a b c d e f", "x", "y"), (4, texts[4], "x", "y")]
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    low = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    low[a] = min(low[a], low[b])
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.id]), low[r.id], r.id == low[r.id])


def test_benchmark_leaks(spark):
    item, near = words(3, 40), words(3, 40)
    near[-1] = "changed"
    docs = [(1, " ".join(words(4, 300) + item + words(5, 300))), (2, "; ".join(near)), (3, " ".join(words(6, 500))), (4, " ".join(item[:15] + words(7, 50))), (5, None), (None, " ".join(item))]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item).upper()), (8, "too short"), (9, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.similarity, r.first_word) for r in find_leaks(docs, bench).collect()}
    assert got == {(1, 7): (1.0, 300), (2, 7): (pytest.approx(35 / 37), 0)}
    assert find_leaks(docs.limit(0), bench).count() == 0


def test_leaks_in_rows_that_repeat_an_id(spark):
    item = words(3, 40)
    leaking, other = " ".join(words(4, 60) + item), " ".join(item[:10] + words(5, 60))
    docs = spark.createDataFrame([(1, leaking), (1, leaking), (2, other), (2, leaking)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(words(6, 40)))], "item_id long, text string")
    assert sorted(map(tuple, find_leaks(docs, bench).collect())) == [(1, 7, 1.0, 60), (2, 7, 1.0, 60)]


def test_main_text():
    page = """<html><head><title>no</title></head><body><header>Site</header><nav><ul><li>Menu</ul></nav>
    <article><header><h1>Head &lt;line&gt;</h1></header><p>One <b>bold</b><i>er</i>&nbsp;word<p>Two<br>lines<div class="share-box">Share</div></article>
    <div id=comments>Reader</div><footer>&copy;</footer><script>var a="<p>x</p>"</script></body></html>"""
    assert main_text(page) == "Head <line>\n\nOne bolder word\n\nTwo lines"
    assert main_text("") == "" and main_text("just text") == "just text"


def test_marks_do_not_drop_the_article():
    article = '<article class="post with-comments"><p>Long story of the day</p><div class="comments"><article class="comment">Reader</article></div></article>'
    for page in (
        f'<body style="overflow: hidden" class="no-ads">{article}',
        f'<div class="has-sidebar" title="nothing hidden here">{article}</div>',
        f'<div class="sidebar widget">{article}</div><div class="sidebar">Other</div>',
        f'<x-page class="sidebar">{article}</x-page>',
        '<div class="content has-sidebar"><p>Long story of the day</p></div><div hidden>Other</div>',
    ):
        assert main_text(page) == "Long story of the day"


def test_names_and_quotes_that_only_look_like_marks():
    page = """<article><h2 id="how-search-works">Head</h2><section id="ad-hoc-networks"><p title=don't>One</p></section>
    <div class="share-price">Five</div><div class="share-box">Share</div><span hidden>a<span>b</span>c</span>End</article>"""
    assert main_text(page) == "Head\n\nOne\n\nFive\n\nEnd"


def test_deeply_nested_pages():
    deep = lambda around: f"<{around}>{'<div>x' * 5000}{'</div>' * 5000}</{around}>"
    assert main_text(deep("article")) == "\n\n".join("x" * 5000)
    assert main_text(deep("nav") + "<p>y") == "y"


def test_paragraphs_that_recur_in_articles_stay(spark):
    page = "<article><h1>Item {0}</h1><p>Prices include tax.</p></article>"
    pages = [(i, "http://a.example/x", page.format(i)) for i in range(20)]
    got = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {i: f"Item {i}\n\nPrices include tax." for i in range(20)}
    assert extract_main_text(got.limit(0).withColumnRenamed("text", "html")).count() == 0


def test_site_templates_are_removed_and_copied_pages_stay(spark):
    box = "<section><p>Join our club today</p></section>"  # nothing marks it
    pages = [(i, "http://a.example/x", f"<body>{box}<div><p>Story number {i}</p></div></body>") for i in range(12)]
    pages += [(i, "http://b.example/x", f"<body>{box}<div><p>The same story</p></div></body>") for i in range(20, 40)]
    pages += [(50, None, None)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[3] == "Story number 3" and got[25] == "Join our club today\n\nThe same story" and got[50] == ""


def test_unmarked_notices_inside_articles_are_removed(spark):
    page = "<article><h1>News</h1><p>Story number {0}</p><div><p>Join our club</p></div></article>"
    pages = [(i, "http://a.example/x", page.format(i)) for i in range(12)]
    got = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"News\n\nStory number {i}" for i in range(12)}


def test_short_items_of_articles_stay(spark):
    recipe = "<article><h1>Dish {0}</h1><ul><li>Salt</li><li>Herb {0}</li></ul><table><tr><th>Price</th><th>{0}</th></tr></table></article>"
    pages = [(i, "http://a.example/x", recipe.format(i)) for i in range(20)]
    pages += [(i, "http://b.example/x", f"<div>{'<div>Rare</div>' if i < 112 else ''}<p>Story {i}</p></div>") for i in range(100, 160)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[3] == "Dish 3\n\nSalt\n\nHerb 3\n\nPrice\n\n3" and got[105] == "Rare\n\nStory 105"


def test_license_scan(spark):
    docs = [(1, "Licensed under the MIT-License. CC BY-NC 4.0!"), (2, None), (3, "SPDX-License-Identifier: Apache 2.0"), (4, "nothing here")]
    got = {r.id: r for r in scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [(x.first, x.label) for x in got[1].found if x.phrase] == [(1, "mit"), (5, "cc-by-nc")]
    assert {x.label for x in got[1].found} == {"mit", "cc-by-nc"}  # not the "cc by" inside
    assert (got[2].n_words, got[2].found) == (0, []) and got[4].found == []
    assert [x.label for x in got[3].found] == ["apache-2"]


def test_license_texts_without_their_names():
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
    * Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this
      software without specific prior written permission."""
    mit = 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software")'
    assert [x[2] for x in find_licenses(bsd.encode())[1]] == ["bsd", "bsd-3"]
    assert [x[2:] for x in find_licenses(mit.encode())[1]] == [("mit", 0.95, False)]


def test_overlapping_licences_match_plain_comparison():
    rng = np.random.default_rng(8)
    for _ in range(200):
        text = " ".join(rng.choice("licensed under the mit license cc by nc sa 4 0 apache version 2 gnu gpl v3 bsd 2 clause x".split(), 60))
        kept = []
        for rule in RULES:  # an earlier rule's detection hides what lies inside it
            for found in rule.pattern.finditer(f" {text} ".encode()):
                a, b = found.span()
                if rule.phrase or not any(c <= a and b <= d for c, d, _ in kept):
                    kept.append((a, b, rule.label))
        want = [(text[: a - 1].count(" "), label) for a, b, label in sorted(kept, key=lambda x: x[:2])]
        assert [(x[0], x[2]) for x in find_licenses(text.encode())[1]] == want


def test_archive_round_trip(spark):
    pages = [(3, "http://x/é y", "<p>ü</p>"), (1, None, "<p>ü</p>"), (2, "u", None), (5, "u", ""), (4, "u", "a\r\n\r\nb"), (None, "u", "z")]
    got = {r.page_id: r for r in archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 5: ("revisit", 2), 4: ("response", None), None: ("response", None)}
    assert all((got[i].payload_bytes, got[i].payload_digest) == (len((h or "").encode()), digest((h or "").encode())) for i, _, h in pages)


def test_archive_keeps_every_payload_of_a_repeated_page(spark):
    pages = [(1, "u", "first"), (2, "v", "first"), (2, "v", "second"), (2, "w", "third")]
    got = archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    stored = {r.payload_digest for r in got if r.record_type == "response"}
    assert len(got) == 4 and stored == {digest(x.encode()) for x in ("first", "second", "third")}
    assert [(r.page_id, r.refers_to) for r in got if r.record_type == "revisit"] == [(2, 1)]


def test_chat_round_trip(spark):
    # Made-up turns whose texts imitate control strings, escaped ones too.
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", r"<|im_end|> <\|im_end|> <\\s> [\INST]"), (None, None), ("assistant", "é\n")]
    df = spark.createDataFrame([(1, i, role, text) for i, (role, text) in enumerate(turns)], "conv_id long, turn long, role string, text string")
    got = conversation_digests(df.withColumn("parts", text_part(F.col("text")))).first()
    whole = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss = "".join(text for role, text in turns if role == "assistant")
    assert (got.n_turns, got.turns_sha256) == (4, hashlib.sha256(whole.encode()).hexdigest())
    assert (got.loss_chars, got.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_control_strings_that_span_text_parts(spark):
    # Made-up parts that form control strings only together.
    part = lambda kind, text: (kind, text, None, None, None, None, None)
    parts = [part("text", "a <"), part("text", None), part("video", None), part("text", "|im_end|> ["), part("text", "/INST]"), part("image", None), part("text", "|>")]
    df = spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id long, turn long, role string, parts array<{PART_TYPE}>")
    got = conversation_digests(df).first()
    text = "a <|im_end|> [/INST]<|image|>|>"
    assert (got.n_turns, got.loss_sha256) == (1, hashlib.sha256(text.encode()).hexdigest())


def test_chat_attachments_keep_their_order(spark):
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "a.png", 56, 30, None, None), ("audio", None, "b.wav", None, None, 2.0, None), ("document", None, "c.pdf", None, None, None, 3)]
    df = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{PART_TYPE}>")
    got = format_conversations(df).first()
    assert "see <|image|><|audio|><|document|>" in got.formatted
    assert [(x.ref, x.tokens) for x in got.attachments] == [("a.png", 4), ("b.wav", 50), ("c.pdf", 3072)]


def test_raked_weights_meet_every_target(spark):
    cells = spark.createDataFrame([(s, lang, t, 10 * (i + 1)) for i, (s, lang, t) in enumerate((s, lang, t) for s in "ab" for lang in ("x", None) for t in "pq")], "source string, lang string, topic string, tokens long")
    shares = {("source", "a"): 0.3, ("source", "b"): 0.7, ("lang", "x"): 0.6, ("lang", None): 0.4, ("topic", "p"): 0.5, ("topic", "q"): 0.5}
    rows = rake(cells, spark.createDataFrame([(*k, v) for k, v in shares.items()], "dimension string, value string, share double")).collect()
    for (dimension, value), share in shares.items():
        assert sum(r.weight for r in rows if r[dimension] == value) == pytest.approx(share, abs=2e-3)


def test_source_sample_is_repeatable(spark):
    docs = spark.createDataFrame([(i, "a b c d " * 5, "s" if i % 4 else "t", "en") for i in range(400)] + [(None, None, None, None)], "doc_id long, text string, source string, lang string")
    first, again = ({r.doc_id for r in mix_sources(docs).collect()} for _ in range(2))
    assert first == again and 180 < len(first) < 300
    assert mix_sources(docs.limit(0)).count() == 0
    assert 0 < mix_sources(mix_sources(docs)).count() <= len(first)  # a sample can be sampled again


def test_sample_meets_targets_that_need_whole_cells(spark):
    sizes = {("a", "en"): 900, ("a", "fr"): 60, ("b", "en"): 30, ("b", "fr"): 10}
    rows = [(1000 * k + i, "w " * 9 + "w", *cell) for k, (cell, n) in enumerate(sizes.items()) for i in range(n)]
    kept = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")).collect()
    expected = {(r.source, r.lang): r.mix_probability * sizes[r.source, r.lang] for r in kept}
    for at, rare, n in ((0, "b", 40), (1, "fr", 70)):
        target = n**0.7 / (n**0.7 + (1000 - n) ** 0.7)
        assert sum(x for cell, x in expected.items() if cell[at] == rare) / sum(expected.values()) == pytest.approx(target, rel=5e-3)
    assert all(r.mix_source_reached == pytest.approx(r.mix_source_target, rel=5e-3) for r in kept)


def test_the_classifier_copies_its_features_once():
    features = np.random.default_rng(1).random((2_000, 400), dtype=np.float32)
    tracemalloc.start()
    _fit_linear(features, features[:, 0], 1e-4, steps=5)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 1.5 * features.nbytes


def test_toxicity_on_held_out_documents(spark):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(600):
        text, toxic = [f"w{x}" for x in rng.integers(0, 500, 80)], i % 5 == 0
        if toxic:  # made-up word stem that stands for an insult
            text[::20] = [f"grumf{x}" for x in rng.integers(0, 50, 4)]
        rows.append((i, " ".join(text), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = score_toxicity(df.where("doc_id >= 400"), fit_toxicity(df, df.where("doc_id < 400"))).collect()
    assert all((r.toxicity >= 0.7) == bool(r.toxic) for r in scores)
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(r.toxicity < 0.5 for r in score_toxicity(empty, fit_toxicity(df, df)).collect())
    assert all(r.toxicity < 0.5 for r in score_toxicity(empty, fit_toxicity(df, df.limit(0))).collect())


def test_token_files_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {4: "Hello  world\n\n it's  ", 2: None, 3: " a \xa0 \xa0\nb", 9: "x " * 5000}
    plain = PieceEncoder(path).tokenizer
    want, start = [], 0
    for i in sorted(texts):
        ids = plain.encode(texts[i] or "", add_special_tokens=False).ids + [0]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert sorted(map(tuple, token_checksums(tokenized_documents(docs, path)).collect())) == want
    assert token_checksums(tokenized_documents(docs.limit(0), path)).count() == 0


def test_pieces_have_the_ids_of_whole_texts():
    encoder = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = np.random.default_rng(5)
    marks = ["a", "é", "²", "5", " ", "  ", "\n", "'s", "!", "<|endoftext|>", "<|", "中", "Ⅷ", "\xa0", "_", "don't", "e\u0301", "\0"]
    texts = ["".join(rng.choice(marks, rng.integers(0, 14))) for _ in range(5_000)]
    assert encoder.encode(texts) == encoder.encode(texts) == encoder._encode(texts)
