"""The text operators on small made-up rows, against brute-force versions and on odd input."""

from __future__ import annotations

import hashlib
import math
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skewkit.llm import decontaminate, hashing, html_text, importance, language, line_rules, packing, secret_scan, substring_dedup, url_filter

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SENTENCES = [
    "the river runs slowly past the old mill and under the stone bridge near the market",
    "our neighbour keeps seven hens, two goats and a very loud dog behind the wooden fence",
    "rain fell all night long, and in the morning the garden path was covered with leaves",
    "she read the letter twice, folded it with care and put it back into the green drawer",
]


def documents(spark, texts, **columns):
    """One document per text, with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", "host", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS)
    for name in ("kept", "value", "part", "found", "words", "row", "a", "b", "id", *columns):
        docs = docs.withColumn(name, F.lit("clash"))
    return docs


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


ODD_TEXTS = [None, "", " \n\t ", "word", "word", "é ß 中 😀" * 3, "a " * 30_000, SENTENCES[0], SENTENCES[0], *SENTENCES]


def test_main_text_leaves_out_furniture():
    page = """<html><head><title>T</title></head><body><header>Site name</header><nav><ul><li><a href=/>Home</a></ul></nav>
        <div class="cookie-notice">We use cookies, please agree.</div><aside>See also</aside>
        <article><h1>Hens &amp; goats</h1><p>A  long\n paragraph, with commas, about hens<br>and goats.<p>Second &lt;one&gt;.
        <script>var p = "<p>no</p>";</script><form><p>Subscribe</p></form><ul><li>First<li>Last</ul></article>
        <div id="comments"><p>Nice text, thanks, really, very, very nice.</p></div><footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page).split("\n") == ["Hens & goats", "A long paragraph, with commas, about hens and goats.", "Second <one>.", "First", "Last"]
    assert html_text.main_text(None) == html_text.main_text("<p> </p>") == ""
    assert html_text.main_text("just text, no tags") == "just text, no tags"


@pytest.mark.parametrize("name", ['class="content with-sidebar"', 'class="elementor-widget-container"', 'id="page-header-wrap"'])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_main_text_survives_marked_wrappers(name, tag):
    body = "".join(f"<p>{s}.</p>" for s in SENTENCES)
    rest = '<div class="sidebar"><p>Other news, in short.</p></div><div id="comments"><p>Nice text, thanks.</p></div>'
    for page in (f"<div {name}><{tag}>{body}</{tag}>{rest}</div>", f"<main><div {name}><div {name}><{tag}>{body}</{tag}></div>{rest}</div></main>"):
        assert html_text.main_text(page).split("\n") == [s + "." for s in SENTENCES]


def test_main_text_keeps_a_heading_and_the_marked_body_below_it():
    body = "".join(f"<p>{s}.</p>" for s in SENTENCES)
    page = f'<article><h1>Title</h1><div class="elementor-widget-container">{body}</div></article>'
    assert html_text.main_text(page).split("\n") == ["Title", *[s + "." for s in SENTENCES]]


def test_main_text_leaves_out_comments_longer_than_the_article():
    comments = "".join(f"<p>{s}.</p>" for s in SENTENCES * 3)
    assert html_text.main_text(f'<main><article><p>{SENTENCES[0]}</p></article><div id="comments">{comments}</div></main>') == SENTENCES[0]


def test_main_text_without_an_article_prefers_text_over_links():
    links = "".join(f"<p><a href=/{i}>A rather long link text, number {i}</a></p>" for i in range(20))
    body = "".join(f"<p>{s}, {s}.</p>" for s in SENTENCES)
    assert html_text.main_text(f"<div>{links}</div><section>{body}</section>").count("\n") == len(SENTENCES) - 1


def test_main_text_without_an_article_keeps_every_section():
    links = "".join(f"<li><a href=/{i}>Another page, number {i}</a></li>" for i in range(9))
    parts = ["<h1>Title</h1>", f"<section><h2>One</h2><p>{SENTENCES[0]}</p><p>{SENTENCES[1]}</p></section>", "<h2>Two</h2>", f"<div><div><p>{SENTENCES[2]}</p></div></div>", "<section><p>The end.</p></section>"]
    expected = ["Title", "One", SENTENCES[0], SENTENCES[1], "Two", SENTENCES[2], "The end."]
    for page in ("".join(parts), "".join(f"<div>{p}</div>" for p in parts)):
        assert html_text.main_text(f"<body><div><ul>{links}</ul></div><div>{page}</div><footer>Us</footer></body>").split("\n") == expected


def brute_repeats(texts: list[tuple[int, bytes]], length: int) -> list[tuple]:
    first: dict[bytes, int] = {}
    for i, t in texts:
        for at in range(len(t) - length + 1):
            first[t[at : at + length]] = min(i, first.get(t[at : at + length], i))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for at in range(len(t) - length + 1):
            if first[t[at : at + length]] < i:
                gone[at : at + length] = b"x" * length
        left = bytes(c for c, g in zip(t, gone, strict=True) if not g)
        out.append((i, len(t), [list(m.span()) for m in re.finditer(b"x+", bytes(gone))], left))
    return out


@pytest.mark.parametrize("group_bytes", [1 << 20, 500, 60])
def test_repeated_strings_match_brute_force(spark, group_bytes):
    rng = np.random.default_rng(group_bytes)
    pieces = [*SENTENCES, "ab" * 90, "é" * 40, "x"]
    texts = [(int(i), " ".join(rng.choice(pieces, rng.integers(0, 6)))) for i in rng.integers(0, 60, 80)]
    found = substring_dedup.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string"), group_bytes=group_bytes)
    got = [(r.doc_id, r.n_bytes, [[s.start, s.end] for s in r.spans], bytes(r.kept)) for r in found.collect()]
    assert sorted(got, key=str) == sorted(brute_repeats([(i, t.encode()) for i, t in texts], 50), key=str)


def test_text_around_a_common_string_is_dealt_out(spark):
    rng = np.random.default_rng(2)
    # The common string has the least hash of many, so that it would be the trigger of every window around it.
    common = min((f"<{i:06}>" for i in range(100_000)), key=lambda t: substring_dedup.hash_strings(np.frombuffer(t.encode(), dtype=np.uint8))[0])
    texts = ["".join(rng.choice(list("abcdefghijklmnop"), 40)) + common + "".join(rng.choice(list("abcdefghijklmnop"), 40)) for _ in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    total = sum(map(len, texts))
    known = substring_dedup.common_strings(docs, total, total / 20 / 43)
    shares = []
    for strings in (None, known):
        parse = substring_dedup.Parse.of([t.encode() for t in texts], 50, 20, strings)
        sizes = np.bincount(parse.shards, weights=[len(p) for p in parse.phrases], minlength=20)
        shares.append(sizes.max() / sizes.sum())
    assert shares[0] > 0.5 and shares[1] < 0.1


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://WWW.Example.com/en/1", "http://a.example.com/en/1?x=1", "http://example.com/fr#y", "http://b.net/es/", "http://com", "no address", None, "x://h?/net/es/"]
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [found[i].rule for i in range(8)] == ["www.example.com/en/", "example.com/en/", "com/", "net/es/", None, None, None, None]
    assert [found[i].verdict for i in range(4)] == ["allow", "block", "allow", "block"]
    assert [(found[i].host, found[i].path) for i in (0, 1, 4, 5, 6, 7)] == [("www.example.com", "/en/1"), ("a.example.com", "/en/1"), ("com", ""), ("", ""), ("", ""), ("h", "")]
    assert {r.verdict for r in found.values()} <= {"allow", "block"}


def test_url_entropy(spark):
    got = spark.createDataFrame([("aabb",), ("",), ("abcd",)], "t string").select(url_filter.entropy("t")).collect()
    assert [r[0] for r in got] == [1.0, 0.0, 2.0]


def test_languages_are_told_apart(spark):
    made_up = {"xx": "zorba kolu zimra tolka ", "yy": "fenise lirent messine dile "}
    docs = spark.createDataFrame([(i, made_up[k] * (1 + i % 3), k) for i in range(20) for k in made_up], "doc_id long, text string, lang string")
    profiles = language.train_profiles(docs)
    texts = spark.createDataFrame([("tolka zorba",), ("DILE!",), ("12 34",), (None,)], "text string")
    found = [r[0] for r in texts.select(language.detect_language("text", profiles)).collect()]
    assert [r.lang for r in found] == ["xx", "yy", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)


def test_resampling_draws_k_and_prefers_good_text(spark):
    bad = "buy!! now!! cheap!! pills!! "
    docs = documents(spark, [s + f" {i}" for i in range(50) for s in SENTENCES] + [bad * 20] * 40)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 200, 2)], "doc_id long, quality int, toxic int")
    found = importance.weigh_documents(docs, labels).collect()
    assert all(r.kept == (r.doc_id < 200) for r in found)


def test_few_toxic_words_and_short_junk_are_enough_to_drop_a_document(spark):
    rng = np.random.default_rng(5)
    # Insults and junk made up for this test.
    insults, texts, labels = ["blockhead", "nitwit", "numskull", "dunce"], [], []
    for i in range(600):
        words = " ".join(rng.choice(SENTENCES, 40 if i % 2 else 2)).split()
        toxic, junk = i % 6 == 0, i % 6 == 1
        if toxic:
            for insult in rng.choice(insults, 3, replace=False):
                words.insert(int(rng.integers(len(words))), str(insult))
        texts.append(" | ".join(rng.permutation(words)[: 6 if i % 4 == 1 else 60]) if junk else " ".join(words))
        labels.append((i, int(not junk), int(toxic)))
    learnt = spark.createDataFrame(labels[:400], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in importance.weigh_documents(documents(spark, texts), learnt).where("kept").collect()}
    for own, least, most in ((0, 0, 0.05), (1, 0, 0.05), (2, 0.95, 1), (3, 0.95, 1)):
        unseen = [i for i in range(400, 600) if i % 6 == own]
        assert least <= sum(i in kept for i in unseen) / len(unseen) <= most


@pytest.mark.parametrize("k", [0, 1, 17, 500, 999, 1000, 2000])
def test_kth_largest(spark, k):
    values = [((i * 7919) % 1000) // 3 / 7 for i in range(1000)]
    frame = spark.createDataFrame([(v,) for v in values], "value double")
    expected = math.inf if k == 0 else -math.inf if k >= 1000 else sorted(values, reverse=True)[k - 1]
    assert importance.kth_largest(frame, k, few=10) == expected


def test_rules_count_repeats_and_drop_host_lines(spark):
    menu = "Home About us Contact Imprint Terms of use Privacy policy Login Register 1\n"
    texts = [menu.replace("1", str(i)) * 1 + ("short tail " + str(i)) + " and then a few more words here" for i in range(30)]
    texts += [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(5)] + ["one two three four five six seven eight " * 5]
    found = {r.doc_id: r for r in line_rules.judge_documents(documents(spark, texts)).collect()}
    assert not any(found[i].kept or found[i].base_failed for i in range(30))
    assert all(found[i].kept for i in range(30, 35))
    assert found[35].base_failed and found[35].n_repeat_words == found[35].n_words == 40


def test_tokenizer_keeps_the_words_that_come_again():
    tokenizer = packing.WordTokenizer(packing.word_vocabulary(), keep=3)
    first = list(tokenizer(["one two three four", "five"]))
    learned, learn = [], tokenizer.learn
    tokenizer.learn = lambda words: (learned.append(words), learn(words))
    assert list(tokenizer(["one two three four", "six"]))[0] == first[0]
    assert learned == [{"six"}]
    assert set(tokenizer.known) == {"one", "two", "three", "four", "six"}


def test_tokenizer_keeps_words_over_several_calls():
    tokenizer = packing.WordTokenizer(packing.word_vocabulary(), keep=8)
    learned, learn = [], tokenizer.learn
    tokenizer.learn = lambda words: (learned.extend(words), learn(words))
    for i in range(6):
        list(tokenizer([f"often new{i} more{i}" if i % 2 else f"seldom new{i} more{i}"]))
    assert learned.count("often") == learned.count("seldom") == 1
    assert len(tokenizer.known) + len(tokenizer.older) <= 12


def test_words_part_only_at_ascii_white_space_and_where_tokens_do():
    from tokenizers import Tokenizer

    text = "a\x1c! b\x1f\x1e? c\xa0d\u2003e\x85f\x0bg\n"
    ids = np.array(Tokenizer.from_file(packing.word_vocabulary()).encode(text, add_special_tokens=False).ids, dtype="<u4")
    assert list(packing.WordTokenizer(packing.word_vocabulary())([text, text.replace("\x1c", "")]))[0] == ids.tobytes()


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    texts = [None, "", *[" ".join(SENTENCES[: i % 5]) + "!?" * (i % 3) + " don't İx, e\u0301." for i in range(60)]]
    found = packing.pack_documents(documents(spark, texts), packing.word_vocabulary(), size=64, most_open=4).collect()
    encode = Tokenizer.from_file(packing.word_vocabulary()).encode
    for i, text in enumerate(texts):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        at = 0
        for piece in sorted((r for r in found if r.doc_id == i), key=lambda r: r.start):
            assert piece.start == at and piece.doc_tokens == len(ids)
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : at].tobytes())
        assert at == len(ids)
    by_sequence: dict[int, list] = {}
    for r in found:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0


def test_benchmark_items_are_found_despite_small_edits(spark):
    item = " ".join([SENTENCES[0], SENTENCES[1], SENTENCES[2]])
    # The first edit leaves 40 of 48 shingles in common; the second 39 of 49, just under 80 %.
    edited, further = item.replace("slowly", "quickly"), item.replace("stone", "iron")
    texts = [f"{SENTENCES[3]} {item} {SENTENCES[3]}", f"{SENTENCES[3]} {edited}", further, item[: len(item) // 2], " ".join(SENTENCES[3:] * 5)]
    benchmark = spark.createDataFrame([(5, item.upper()), (6, "exact words")], "item_id long, text string")
    found = decontaminate.contaminated(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start) for r in found) == [(0, 5, 17), (1, 5, 17)]


def test_secrets_are_found_and_masked(spark):
    # Credentials made up for this test.
    access, digest, random = "AKIA" + "Q7ZX" * 4, "0f9e8d7c6b5a4f3e2d1c", "Zk3vQ9xT7bLm2RpW8sYd4HnJ6cFg"
    text = f'é Token = "{access}" {digest} token=short {random} http://host/some/long/path/without/any/secret {"a" * 40}b'
    row = secret_scan.secret_report(documents(spark, [text])).first()
    start = text.index("Token")
    spans = [("assign", start, text.index(access) + len(access)), ("access", text.index(access), text.index(access) + len(access)), ("hex", text.index(digest), text.index(digest) + len(digest)), ("hex", len(text) - 41, len(text))]
    written = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 1, 2)
    assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
    assert f"entropy:{text.index(random)}:{text.index(random) + len(random)}" in row.spans
    masked = secret_scan.without_secrets(documents(spark, [text])).first()
    assert random not in masked.text and access not in masked.text and "some/long/path" in masked.text
    assert masked.n_chars == len(masked.text)


def test_only_texts_with_secrets_come_back_from_python(spark):
    # a key made up for this test
    texts = ["plain words", None, "", "key AKIA" + "Q7ZX" * 4]
    masked = secret_scan.without_secrets(documents(spark, texts))
    assert "coalesce(" in masked._jdf.queryExecution().optimizedPlan().toString()
    assert [r.text for r in masked.orderBy("doc_id").collect()] == ["plain words", None, "", "key [secret]"]


def test_window_entropy_matches_a_recount():
    string = "abcdefghijklmnop" * 2 + "z" * 30 + "Q1w2E3r4T5y6U7i8O9p0ASDFGHJK"
    size = secret_scan.WINDOW
    high = set()
    for at in range(len(string) - size + 1):
        counts = Counter(string[at : at + size]).values()
        if -sum(n / size * math.log2(n / size) for n in counts) >= 3.9 - 1e-12:
            high.update(range(at, at + size))
    got = set()
    for a, b in secret_scan.random_stretches(string, 3.9):
        got.update(range(a, b))
    assert got == high


def test_hashes_depend_on_words_alone():
    assert hashing.hash_words("One two\tone").tolist()[0] == hashing.hash_words(" x one ").tolist()[1]
    assert len(set(hashing.hash_words("ab ba a b aa").tolist())) == 5
    assert len(hashing.hash_tokens("it's 5!!")) == 5
    assert len(hashing.hash_shingles(hashing.hash_words("a b"), 3)) == 1


def test_a_text_full_of_digests_is_scanned_in_linear_time():
    # made-up digests, each a secret by its form that holds random stretches
    digests = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(100_000)]
    begun = time.monotonic()
    found = secret_scan.spans_in("\n".join(digests), re.compile(secret_scan.ALLOWED))
    assert [s for s in found if s[0] == "hex"] == [("hex", i * 65, i * 65 + 64) for i in range(100_000)]
    assert len(found) == len(digests)
    assert time.monotonic() - begun < 90
