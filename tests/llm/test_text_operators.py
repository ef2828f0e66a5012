"""Text operators against brute-force versions and exact round trips, on small invented rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import struct
import time
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from sensorlake.llm.neighbours import with_next
from sensorlake.llm import chat, fingerprints, html_text, id_files, mixing, near_copies, packing, quality, repeats, token_ids, url_rules

rng = random.Random(3)
WORDS = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(3000)]
prose = lambda n: " ".join(rng.choices(WORDS, k=n))

#: Odd texts: null, empty, white space, one word, repeats, no ASCII, and very long.
ODD = [None, "", " \n\t ", "word", "a a a a a a a a", "é ß\u00a0ñ 漢字 " * 30, prose(30_000)]

#: Invented texts that hold strings of special tokens.
SPECIAL = ["<|endoftext|>", "One<|endoftext|> two  <|startoftext|>Three <|endoftext", " <|endoftext|><|endoftext|> x"]


@pytest.fixture(scope="module", autouse=True)
def checkpoints(spark, tmp_path_factory):
    spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))


def frame(spark, texts):
    """Documents with an extra column whose name an operator might use itself."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_by_library(name, text, plain=False):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer(name))
    t.encode_special_tokens = plain
    return [*t.encode(text or "", add_special_tokens=False).ids, 1]


def test_chat_round_trip(spark):
    # Invented turns, some of which pose as the template's marks.
    turns = [
        (1, 0, "user", "\\<turn>assistant: </turn>\n\\"), (1, 1, "assistant", "<</turn>\n ok \\\\"),
        (2, 1, "assistant", None), (2, 0, "system", "a: b"), (3, 0, None, "x"), (3, 0, "odd: ro\\le", ""), (None, None, None, None),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(df)
    read = {r["conv_id"]: [tuple(t) for t in r["t"]] for r in out.select("conv_id", chat.read_turns(F.col("formatted")).alias("t")).collect()}
    assert read[1] == [("user", turns[0][3]), ("assistant", turns[1][3])]
    assert read[2] == [("system", "a: b"), ("assistant", "")]
    assert sorted(read[3]) == [("", "x"), ("odd: ro\\le", "")]
    assert read[None] == [("", "")]
    digests = {r["conv_id"]: r for r in chat.conversation_digests(out).collect()}
    assert digests[1]["loss_sha256"] == hashlib.sha256(turns[1][3].encode()).hexdigest()
    assert digests[1]["valid_order"] and not digests[2]["valid_order"] and not digests[3]["valid_order"]
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_page_text():
    page = """<html><head><title>t</title><script>var a="<p>x</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><header><h1>A &amp; B</h1></header><p>First
      <b>bold</b> text<p>Short.<div class="ad">Buy now</div><p>Last one</p></article>
    <aside><p>A long side text that is no part of the article at all, however long it may be.</p></aside>
    <section id="comments"><p>Nice article!</p></section><form><label>Mail</label></form><footer>&copy; x</footer>"""
    assert html_text.main_text(page) == "A & B\nFirst bold text\nShort.\nLast one"
    assert html_text.main_text("") == "" and html_text.main_text("</p></b>") == ""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<head><title>t</title><body><article><p>Text</article>", "Text"),
        ("<head><title>t</title><meta name=a><article><p>Text</p></article>", "Text"),
        ("<head><title>t</title><style>b {}</style>\n<article><p>Text</article>", "Text"),
        ("<head><img src=a><title>t</title><article><p>Text</article>", "Text"),
        ("<table><tr><td class=sidebar>Side<td><article>Text</article></table>", "Text"),
        ("<table><tr><th class=sidebar>Side<tr><td><article>Text</article></table>", "Text"),
        ("<table><thead><tr><td class=sidebar>Side<tbody><tr><td><article>Text</article></table>", "Text"),
        ("<table><tr><td class=sidebar>Side<table><tr><td>In<td>it</table><p>More<td><article>Text</article></table>", "Text"),
        ("<dl><dt class=promo>Side<dd><article>Text</article><dd class=promo><p>Side<dt><article>More</article></dl>", "Text\nMore"),
        ("<ul><li class=promo><div>Side<ul><li>In<li>it</ul><li><article>Text</article></ul>", "Text"),
    ],
)
def test_page_text_with_end_tags_left_out(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<![foo bar]><article><p>One<![endif]><![ ><p>Two</article><![x", "One\nTwo"),
        ("<div class='content-with-sidebar'><article><p>Text</article><div class=sidebar>Side</div></div>", "Text"),
        ("<article><p>The article itself</article><div class=related><article>Other</article></div>", "The article itself"),
        ("<h1>Title</h1><p>Short.</p><p>" + "A long paragraph. " * 20 + "</p><p>End.</p><nav><a href=x>Home</a></nav>", None),
        ("Plain short text", "Plain short text"),
    ],
)
def test_page_text_of_unusual_pages(page, text):
    found = html_text.main_text(page)
    assert found == text if text is not None else found.split("\n")[:2] == ["Title", "Short."] and found.endswith("\nEnd.")


@pytest.mark.parametrize("part", ["<div>", "<b>", "<li><div>", "<div class=ad>", "</i><p>x<b>", "<div>x"])
def test_page_text_takes_deeply_nested_pages(part):
    start = time.perf_counter()
    html_text.main_text("<article>" + part * 100_000 + "Text")
    assert time.perf_counter() - start < 20


def test_page_text_of_odd_rows(spark):
    rows = [(1, None, None, "x"), (2, "u", "", "x"), (3, "u", "<p>a &amp;\n b", "x"), (3, "u", "<p>a &amp;\n b", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(map(tuple, html_text.extract_text(pages).collect()), key=repr) == [(1, None, ""), (2, "u", ""), (3, "u", "a & b"), (3, "u", "a & b")]
    assert html_text.extract_text(pages.limit(0)).collect() == []


def test_minimum_cut_is_cheapest():
    for _ in range(60):
        n = rng.randint(1, 7)
        main, other = ([rng.randint(0, 9) for _ in range(n)] for _ in range(2))
        edges = [(rng.randrange(n), rng.randrange(n), rng.randint(0, 5)) for _ in range(n)]
        cost = lambda kept: sum(o if k else m for k, m, o in zip(kept, main, other)) + sum(c for a, b, c in edges if kept[a] != kept[b])
        best = min(cost([bool(x >> i & 1) for i in range(n)]) for x in range(2**n))
        assert cost(html_text.minimum_cut(main, other, edges)) == pytest.approx(best)


def test_mixing_meets_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("x" * 10).alias("text"), F.when(F.col("id") < 5000, "big").otherwise("small").alias("source"))
    got = {r["source"]: r["count"] for r in mixing.mix_sources(docs, {"big": 1, "small": 1}).groupBy("source").count().collect()}
    assert got["big"] == pytest.approx(3000, rel=0.1) and got["small"] == pytest.approx(3000, rel=0.1)
    odd = frame(spark, ODD)
    assert set(odd.columns) < set(mixing.mix_sources(odd).columns) and mixing.mix_sources(odd.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_equal_the_library(name):
    encode = token_ids.encoder(token_ids.read_tokenizer(tokenizer(name))).encode
    for text in [*SPECIAL, *ODD[1:], "It's  42\n\n\u2003x"]:
        for plain in (False, True):
            assert np.frombuffer(encode(text, 1, plain), "<u4").tolist() == ids_by_library(name, text, plain)


def test_columns_of_any_name_survive(spark):
    """Extra columns named like those that an operator adds for its own use."""
    passage = prose(80)
    names = ["copy", "_rate", "_source", "order", "_order", "doc", "copies", "id", "_id", "kept", "_kept", "a.b"]
    schema = ", ".join(["doc_id long", "text string", "source string", "n_chars int", *(f"`{n}` int" for n in names)])
    docs = spark.createDataFrame([(i, f"{passage} {i}" if i < 2 else prose(40), "s", 0, *range(len(names))) for i in range(40)], schema)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == [*docs.columns, "copy_"]
    assert {tuple(r)[4:-1] for r in mixed.collect()} == {tuple(range(len(names)))}
    cut = repeats.without_repeats(docs)
    rows = cut.collect()
    assert cut.columns == docs.columns and len(rows) == 40
    assert all(r["n_chars"] == len(r["text"]) < 5 for r in rows if r["doc_id"] < 2) and {tuple(r)[4:] for r in rows} == {tuple(range(len(names)))}


def test_mixing_draws_poisson_counts(spark):
    """Counts against the inverse distribution, walked in plain Python at the same random numbers."""
    means = [0.0, 0.2, 1.0, 3.7, 15.9]
    rows = spark.range(400).select("id", F.explode(F.array(*map(F.lit, means))).alias("mean"))
    drawn = rows.select("mean", mixing._uniform(F.lit(3), F.col("id"), F.lit(1)).alias("u"), mixing.poisson_count(F.col("mean"), F.lit(3), F.col("id")).alias("n"))
    for mean, u, n in drawn.collect():
        want, term = 0, math.exp(-mean)
        total = term
        while total < u and mean:
            want += 1
            term *= mean / want
            total += term
        assert n == want


def test_packing_places_every_token(spark):
    texts = [*ODD, *SPECIAL, *(prose(rng.randint(1, 3000)) for _ in range(40))]
    rows = packing.pack_documents(frame(spark, texts), tokenizer("byte_bpe_50k.json")).collect()
    for i, text in enumerate(texts):
        mine = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = [x for r in mine for x in struct.unpack(f"<{r['length']}I", r["ids"])]
        assert ids == ids_by_library("byte_bpe_50k.json", text)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    padding = sum(2048 - n for n in ends.values() if n & (n - 1))
    assert max(ends.values()) <= 2048 and padding < 0.02 * sum(ends.values())


def test_repeats_equal_brute_force(spark):
    passage = prose(80)
    texts = [*ODD[:-1], passage, passage, prose(50) + passage + "é" + prose(9), prose(60) + passage[100:400] + prose(30), passage[:199], "ab" * 300, prose(400)]
    rows = {r["doc_id"]: r for r in repeats.find_repeats(frame(spark, texts)).collect()}
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 200] for t in data for i in range(len(t) - 199))
    for doc, t in enumerate(data):
        gone = {j for i in range(len(t) - 199) if seen[t[i : i + 200]] > 1 for j in range(i, i + 200)}
        assert rows[doc]["kept"] == bytes(b for i, b in enumerate(t) if i not in gone)
        assert {j for s in rows[doc]["spans"] for j in range(s["start"], s["start"] + s["length"])} == gone
    assert repeats.find_repeats(frame(spark, ["x"]).limit(0)).count() == 0
    assert repeats.without_repeats(frame(spark, texts)).columns == frame(spark, ["x"]).columns


def test_fingerprints_estimate_similarity(spark):
    a, b = prose(400), prose(400)
    df = frame(spark, [a, a, a[: len(a) // 2] + b[: len(b) // 2], b, None, ""])
    got = {r["doc_id"]: r["f"] for r in df.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f")).collect()}
    near = lambda i, j: spark.range(1).select(fingerprints.likeness(F.lit(got[i]), F.lit(got[j]))).first()[0]
    assert near(0, 1) == 1 and near(0, 3) < 0.05 and 0.2 < near(0, 2) < 0.5 and near(0, 5) == 0


def test_fingerprints_weigh_repeats(spark):
    """Texts with repeated lines, short and long, against their exact generalised Jaccard similarity."""
    lines = [prose(12) for _ in range(6)]
    texts = [" ".join(rng.choices(lines, [8, 4, 2, 1, 1, 1], k=k)) + " " + prose(n) for k in (2, 8, 40, 150) for n in (3, 60) for _ in range(3)]
    bags = [Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in (t.split() for t in texts)]
    prints = frame(spark, texts).select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f")).cache()
    other = prints.toDF("other", "g")
    errors = [
        r["near"] - (bags[r["doc_id"]] & bags[r["other"]]).total() / (bags[r["doc_id"]] | bags[r["other"]]).total()
        for r in prints.join(other, F.col("doc_id") < F.col("other")).select("doc_id", "other", fingerprints.likeness(F.col("f"), F.col("g")).alias("near")).collect()
    ]
    assert sum(map(abs, errors)) / len(errors) < 0.05 and max(map(abs, errors)) < 0.2
    assert abs(sum(errors)) / len(errors) < 0.03


def test_url_rules_and_reputation(spark):
    rows = [(1, "http://A.example.ORG/es/x?q"), (2, "x://example.org/en/12#a"), (3, "h://b.org/a"), (4, "h://b.org"), (5, None), (6, "nothing"), (7, "h://bad.net/1"), (8, "h://new.bad.net")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    outcomes = spark.createDataFrame([("h://bad.net/x", 1)] * 60 + [("h://good.net/x", 0)] * 60, "url string, bad int")
    got = {r["page_id"]: r for r in url_rules.judge_urls(pages, outcomes).collect()}
    assert [got[i]["rule"] for i in range(1, 7)] == ["example.org/es/", "example.org/en/1", "org/", None, None, None]
    assert (got[1]["host"], got[1]["path"], got[5]["host"], got[4]["path"]) == ("a.example.org", "/es/x", "", "")
    assert got[7]["verdict"] == "block" and got[4]["verdict"] == "allow"
    assert url_rules.judge_urls(pages, outcomes.limit(0)).count() == 8


def test_sites_under_a_public_suffix_are_judged_apart(spark):
    suffixes = ("com.cn", "co.kr", "gov.uk", "com.tr", "my.own")
    pages = spark.createDataFrame([(f"{k}.{s}", f"h://new.{k}.{s}/") for s in suffixes for k in ("bad", "good")], "page_id string, url string")
    outcomes = spark.createDataFrame([(f"h://{k}.{s}/", int(k == "bad")) for s in suffixes for k in ("bad", "good") for _ in range(60)], "url string, bad int")
    known = (*url_rules.TWO_LABEL_SUFFIXES, "my.own")
    got = {r["page_id"]: r["bad_share"] for r in url_rules.judge_urls(pages, outcomes, two_label=known).collect()}
    assert all(got[f"bad.{s}"] > 0.8 and got[f"good.{s}"] < 0.2 for s in suffixes)
    domains = spark.createDataFrame([("a.b.com.cn",), ("a.b.com",)], "host string").select(url_rules.domain_of(F.col("host"))).collect()
    assert [r[0] for r in domains] == ["b.com.cn", "b.com"]


def test_quality_counts_equal_brute_force(spark):
    import re

    texts = [*ODD, "a b c d a b c e", "x\nx\n\n \n*x|\nx", "one two three " * 40, *(" ".join(rng.choices("abc", k=60)) for _ in range(20))]
    for r in quality.judge_quality(frame(spark, texts)).collect():
        t = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)),
                len({j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 3)}))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
    assert quality.keep_good(frame(spark, texts)).columns == frame(spark, ["x"]).columns


def test_quality_rejects_text_without_common_words(spark):
    """Word lists go and prose stays, in each language and in an unknown one, short or long."""
    rows = []
    for r in quality.REFERENCES:
        common = {**r.common_words, None: 1 - sum(r.common_words.values())}
        for n in (150, 3000):
            drawn = rng.choices(list(common), list(common.values()), k=n)
            rows += [(f"prose {r.lang} {n} {lang}", " ".join(w or rng.choice(WORDS) for w in drawn), lang) for lang in (r.lang, None)]
            rows += [(f"list {r.lang} {n} {lang}", prose(n), lang) for lang in (r.lang, None)]
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id string, text string, lang string")).collect()
    assert {r["doc_id"] for r in judged if r["kept"]} == {name for name, _, _ in rows if name.startswith("prose")}
    assert not any(r["base_failed"] for r in judged)


def test_near_copies_equal_brute_force(spark):
    base = [prose(200).split() for _ in range(6)]
    texts = [*ODD, *ODD, *(" ".join(w) for w in base), *(" ".join(w[:100] + ["extra"] + w[100:]) for w in base for _ in range(2))]
    got = {r["doc_id"]: r["class_id"] for r in near_copies.near_copy_classes(frame(spark, texts)).collect()}
    first = 2 * len(ODD)
    for i in range(len(base)):
        assert got[first + 6 + 2 * i] == got[first + 7 + 2 * i] == got[first + i] == first + i
    assert got[0] == got[1] == 0 and got[7] == got[8] == 0
    assert all(got[i] == got[i + len(ODD)] for i in range(2, len(ODD)))
    assert near_copies.near_copy_classes(frame(spark, ["x"]).limit(0)).count() == 0


def test_near_copies_of_near_copies_are_found(spark):
    """Copies too far from the original to be linked to it, but not from each other."""
    original = prose(300).split()

    def edited(words, places):
        return [f"new{i}" if i in places else w for i, w in enumerate(words)]

    far = edited(original, range(90))
    texts = [original, *(edited(original, rng.sample(range(300), rng.randint(1, 12))) for _ in range(150))]
    texts += [far, edited(far, [150]), edited(far, [160, 200]), original[:262], original[:262][:-30], original[25:]]

    def shared_words(a, b):
        """Words of ``a`` in runs of five that ``b`` has too; no edit here moves any."""
        runs = {tuple(b[k : k + 5]) for k in range(len(b) - 4)}
        return len({k + n for k in range(len(a) - 4) if tuple(a[k : k + 5]) in runs for n in range(5)})

    classes = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if shared_words(texts[i], texts[j]) >= 0.8 * max(len(texts[i]), len(texts[j])) and classes[i] != classes[j]:
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
    got = near_copies.near_copy_classes(frame(spark, [" ".join(t) for t in texts]))
    assert [r["class_id"] for r in got.orderBy("doc_id").collect()] == classes
    assert len(set(classes)) > 1


def test_near_copies_are_linked_whoever_is_their_hub(spark):
    """All documents share one bucket, whose hub is a near copy of none, or just of one half of a chain."""
    base, other = prose(200).split(), prose(200).split()
    parts = [base, ["new"] * 15 + base[15:], ["new"] * 40 + base[40:170] + ["old"] * 5 + base[175:], base[:60] + other, other, prose(100).split()]
    texts = [" ".join(words) for words in parts]
    shingles = [near_copies.labelled_shingles(t) for t in texts]
    sequences = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(shingles)], "doc_id long, shingles binary")
    near = {(i, j) for i in range(6) for j in range(i) if near_copies.similarity(shingles[i], shingles[j], 0.8) >= 0.8}
    # The second and third text repeat shingles, the first does not.
    assert near == {(1, 0), (2, 1)}
    for hub in range(6):
        # Company in a bucket of their own makes one document the hub.
        members = [(0, i) for i in range(6)] + [(k, hub) for k in range(1, 9)]
        links = near_copies.near_links(spark.createDataFrame(members, "bucket long, doc_id long"), sequences, 0.8)
        classes = {r["id"]: r["class_id"] for r in near_copies.components(links).collect()}
        assert [classes.get(i, i) for i in range(6)] == [0, 0, 0, 3, 4, 5], hub


@pytest.mark.parametrize("texts", [[""], ["one text"], [*ODD, *SPECIAL, *(prose(rng.randint(1, 900)) for _ in range(60))]])
def test_id_files_round_trip(spark, tmp_path, texts):
    path, name = f"file://{tmp_path}/ids", tokenizer("word_bpe_49k.json")
    files = id_files.write_id_files(frame(spark, texts), path, name).collect()
    start = 0
    for r in sorted(id_files.read_id_files(spark, path, name).collect(), key=lambda r: r["doc_id"]):
        ids = ids_by_library("word_bpe_49k.json", texts[r["doc_id"]])
        assert (r["start"], r["n_tokens"]) == (start, len(ids)) and list(struct.unpack(f"<{len(ids)}I", r["ids"])) == ids
        start += len(ids)
    assert sum(f["n_ids"] for f in files) == start and sum(f["n_docs"] for f in files) == len(texts)
    # However small the corpus, files depend on a trained dictionary.
    dictionary = (tmp_path / "ids" / "dictionary").read_bytes()
    assert dictionary
    with open(tmp_path / "ids" / files[0]["name"], "rb") as f, pytest.raises(ValueError):
        id_files.IdFile(f, dictionary[:-1], "<u2")


def test_dictionary_shortens_short_documents():
    words = [np.array(rng.choices(range(40_000), k=6), "<u2").tobytes() for _ in range(200)]
    documents = [b"".join(rng.choices(words, k=8)) for _ in range(300)]
    shared = zstandard.ZstdCompressionDict(id_files.train_dictionary(documents[:200]))
    size = lambda compressor: sum(len(compressor.compress(d)) for d in documents[200:])
    assert size(zstandard.ZstdCompressor(dict_data=shared)) < 0.7 * size(zstandard.ZstdCompressor())
    assert id_files.train_dictionary([]) == b""


def test_a_repeated_passage_leaves_other_shingles_alike():
    words = prose(200).split()
    plain, repeating = (near_copies.labelled_shingles(" ".join(w)) for w in (words, words + ["again"] * 10))
    assert near_copies.similarity(plain, repeating, 0.8) == 200 / 210


def test_edited_copies_are_found(spark):
    """Pairs with one word in twenty changed, among texts that share a long passage but are no copies."""
    notice = prose(60)
    pairs = [prose(300).split() for _ in range(60)]
    edit = lambda words: " ".join("edited" if rng.random() < 0.05 else w for w in words)
    texts = [t for w in pairs for t in (" ".join(w), edit(w))] + [f"{notice} {prose(200)}" for _ in range(60)]
    got = [r["class_id"] for r in near_copies.near_copy_classes(frame(spark, texts)).orderBy("doc_id").collect()]
    assert sum(got[2 * i] == got[2 * i + 1] for i in range(60)) >= 54
    assert got[120:] == list(range(120, 180))


def test_pairs_grow_with_the_group(spark, monkeypatch):
    """Twice as many near copies of one text cost at most about twice as many comparisons."""
    counts = []
    linked = near_copies._linked
    monkeypatch.setattr(near_copies, "_linked", lambda pairs, *rest: counts.append(pairs.count()) or linked(pairs, *rest))
    original = prose(150).split()
    totals = []
    for n in (200, 400):
        counts.clear()
        texts = [" ".join("edited" if rng.random() < 0.03 else w for w in original) for _ in range(n)]
        near_copies.near_copy_classes(frame(spark, texts)).collect()
        totals.append(sum(counts))
    assert totals[1] <= 3 * totals[0]


@pytest.mark.parametrize("ids", [[], [5], [3, 9], [i * i * 1_000_003 - 10**9 for i in range(700)], list(range(100))])
def test_next_rows_follow_in_a_ring(spark, ids):
    rows = spark.createDataFrame([(i, f"t{i}", "x") for i in rng.sample(ids, len(ids))] + [(None, "no id", "x")], "n long, text string, top string")
    order = sorted(ids, reverse=True)
    want = {i: f"t{following}" for i, following in zip(order, order[1:] + order[:1])}
    found = with_next(rows, "n", ["text"])
    assert found.columns == ["n", "text", "top", "next_text"]
    assert {r["n"]: r["next_text"] for r in found.collect()} == want and found.count() == len(ids)
