"""Operators on small tables built here, against plain restatements of what they return."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pairbook.llm import exact_dedup, html_text, language, line_dedup, packing, quality, sharding, simhash, toxicity
from pairbook.llm.bpe import Decoder, Encoder, Vocabulary, encode_documents
from pairbook.llm.components import connected_components
from pairbook.llm.text import tokenizer_json

BASE = "the quick brown fox jumps over a lazy dog near the old river bank while seven birds watch from above "
#: Made-up texts: empty, null, repeated, differing in case only, with odd white space, and very long.
TEXTS = [
    None, "", "Same text", "same TEXT", "É same", "é same", " \n\t ", "a  b\n\n c ", "x" * 3000 + "'s", BASE * 3, BASE * 3 + "end",
    "it's <|endoftext|> here", "one\x1ctwo three", "👩‍👩‍👧 ünï 12345", "word " * 12_000, "###$$$ " * 20,
]
SCHEMA = "doc_id long, text string, source string, kept string, shard string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"s{i % 3}", "extra", None) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[2], (None, "Same text", None, None, None)], SCHEMA)


def test_exact_duplicates(spark, docs):
    rows = exact_dedup.exact_duplicates(docs, max_live=3).collect()
    groups = defaultdict(list)
    for row in docs.collect():
        groups[hashlib.sha256((row.text or "").encode().lower()).hexdigest()].append(row.doc_id)
    want = Counter((i, max((x for x in g if x is not None), default=None), len(g), d) for d, g in groups.items() for i in g)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == want
    assert Counter(r.text_sha256 for r in rows if r.kept) == Counter(groups.keys())
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_cuckoo_index_inserts_deletes_and_grows():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    index = exact_dedup.CuckooIndex(1)
    for i, digest in enumerate(digests):
        assert index.get(digest) is None
        index.insert(digest, i)
    assert [index.delete(d) for d in digests[::2]] == list(range(0, 5000, 2))
    assert [index.get(d) for d in digests[:4]] == [None, 1, None, 3] and index.size == 2500


def test_shards(spark, docs):
    rows = sharding.shard_documents(docs, 16).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (d.doc_id, len((d.text or "").encode()) + 1, zlib.crc32((d.text or "").encode())) for d in docs.collect()
    )
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    ids = spark.range(20_000)
    counts = [r["count"] for r in ids.groupBy(sharding.jump_shard(ids.id, 100).alias("s")).count().collect()]
    assert len(counts) == 100 and min(counts) > 130 and max(counts) < 270


def test_packing_covers_every_token_once(docs):
    tokenizer = Tokenizer.from_str(tokenizer_json())
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for p in packing.pack_documents(docs).collect():
        assert zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32 and len(p.ids) == p.length
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    for doc in docs.where("doc_id <> 2").collect():
        ids = [i for p in sorted(pieces[doc.doc_id], key=lambda p: p.start) for i in p.ids]
        assert ids == [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]


def test_bpe_round_trip_equals_the_tokenizer(docs):
    tokenizer = Tokenizer.from_str(tokenizer_json())
    for row, doc in zip(encode_documents(docs).collect(), docs.collect(), strict=True):
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_bpe_stream_gives_the_same_ids_for_any_chunks():
    vocabulary = Vocabulary(tokenizer_json())
    encoder, rng = Encoder(vocabulary), np.random.default_rng(0)
    text = BASE + "".join(rng.choice(list("etaoinshré"), 4000)) + "!?'" * 500 + "'s  \n done"
    want = np.frombuffer(encoder.encode(text), "<u4").tolist()
    assert want == Tokenizer.from_str(tokenizer_json()).encode(text, add_special_tokens=False).ids
    for size in (1, 7, 1000):
        got = [i for ids in encoder.stream(text[k : k + size] for k in range(0, len(text), size)) for i in ids]
        assert got == want
    decoder = Decoder(vocabulary)
    assert "".join(decoder.feed([i]) for i in want) + decoder.feed([], last=True) == text


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, docs):
    rng = np.random.default_rng(3)
    words = BASE.split()
    near = [(100 + i, " ".join(np.r_[words * 20, rng.choice(words, 3)]), "s", None, None) for i in range(60)]
    docs = docs.unionByName(spark.createDataFrame(near, SCHEMA))
    rows = docs.collect()
    prints = [_fingerprint(r.text) for r in rows]
    part = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4 and part[i] != part[j]:
                part = [part[i] if p == part[j] else p for p in part]
    low = {p: min((r.doc_id for r, q in zip(rows, part, strict=True) if q == p and r.doc_id is not None)) for p in part}
    want = Counter((r.doc_id, f"{f:016x}", low[p]) for r, f, p in zip(rows, prints, part, strict=True))
    assert Counter(tuple(r) for r in simhash.near_duplicates(docs).collect()) == want
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_walk_and_pairs_connect_the_same_fingerprints():
    rng = np.random.default_rng(5)
    prints = np.unique(rng.integers(0, 1 << 12, 300, dtype=np.uint64))
    links = list(simhash.walk(prints[::2], prints[1::2], 1))
    assert all((np.bitwise_count(found ^ current) <= 1).all() for current, found in links)


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 40).selectExpr("id AS a", "id + 1 AS b").unionByName(spark.createDataFrame([(90, 80)], "a long, b long"))
    assert {r.node: r.component for r in connected_components(edges).collect()} == {i: 1 for i in range(1, 41)} | {80: 80, 90: 80}


def test_boilerplate_lines(spark):
    rows = [(i, f"own {i}\n  shared line \n\n" + ("local" if i < 9 else ""), f"site{i}" if i >= 9 else "one") for i in range(21)]
    docs = spark.createDataFrame([*rows, (50, None, None)], "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.remove_boilerplate_lines(docs, min_sites=12).collect()}
    assert got[3] == ("own 3\n\nlocal", 1) and got[15] == ("own 15\n\n", 1) and got[50] == (None, 0)


def _statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_statistics_and_rules(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(16)], "doc_id long, quality int")
    for row in quality.judge_documents(docs, labels.limit(0)).collect():
        text = next(d.text for d in docs.collect() if d.doc_id == row.doc_id)
        n = _statistics(text)
        assert tuple(row[1:6]) == n
        assert row.base_failed == (n[0] < 10 or 100 * n[4] > 20 * n[0]) and row.kept == (not row.base_failed)
    # Made-up labels: texts with many symbols are bad.
    texts = [(i, " ".join(f"w{i}x{k}" + "##" * (i % 4 == 0) for k in range(30)), i % 4 != 0) for i in range(200)]
    made = spark.createDataFrame([(i, t) for i, t, _ in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(g)) for i, _, g in texts[:150]], "doc_id long, quality int")
    verdicts = {r.doc_id: r.kept for r in quality.judge_documents(made, labels).collect()}
    assert verdicts == {i: g for i, _, g in texts}
    assert {r.doc_id for r in quality.keep_good_documents(made, labels).collect()} == {i for i, _, g in texts if g}


def test_main_text(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div>"
        "<article><h1>Head &amp; line</h1><p>One\n <b>two<br>three<p>Four<div class='comments'>No</div></article><footer>F</footer>"
    )
    plain = "<body><div id=menu>x</div><div class=post><p>Long story told here.</p><p>More.</p></div>"
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", page), (3, "http://b.example/", plain), (4, None, None), (5, "", "<")]
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == got[2] == "Head & line\n\nOne two three\n\nFour"
    assert got[3] == "Long story told here.\n\nMore." and got[4] == ""


def _page_texts(spark, pages):
    rows = [(i, f"http://{host}/{i}", html) for i, (host, html) in enumerate(pages)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in html_text.extract_main_text(pages).orderBy("page_id").collect()]


def test_articles_whose_names_differ_between_pages(spark):
    """Made-up pages: neither a site title nor a date line takes the place of the article."""
    title = "<body><div class=title>A site with quite a long title</div>"
    named = [("a.example", f"{title}<article id=post-{i} class='{k} !m-0'><p>Story {i}.</article>") for i, k in enumerate("xyz")]
    plain = [("b.example", f"{title}<div id={k}><p>Story {k} is longer than the title of its site.</div>") for k in ("one", "two", "six")]
    texts = _page_texts(spark, named + plain)
    assert texts[:3] == ["Story 0.", "Story 1.", "Story 2."]
    assert all(f"Story {k} is longer" in text for k, text in zip(("one", "two", "six"), texts[3:], strict=True))


def test_sections_of_an_article_stay_whatever_their_names(spark):
    """Made-up pages: names that say what a section is about, and a list of comments on every page."""
    parts = "<h2 id=related-work>Work</h2><section id=search-algorithms>Trees</section><div class=social-policy>Aid</div><h2 id=share>Part</h2>"
    page = f"<body class=search><article>{parts}%s<div class=comments>Reply %s</div></article>"
    once = "<body><article>One<section id=notice>Two</section></article>"
    texts = _page_texts(spark, [("a.example", page % (i, i)) for i in range(3)] + [("b.example", once)])
    assert texts == [f"Work\n\nTrees\n\nAid\n\nPart\n\n{i}" for i in range(3)] + ["One\n\nTwo"]


def test_adverts_and_comments_go_whatever_the_other_pages_have(spark):
    """Made-up pages: parts named by class or role on one page of a host, as blocks, paragraphs and inside a line."""
    plain = "<article><p>Story.</p></article>"
    odd = (
        "<article><div class=header><h1>Head</h1></div><p class=advert>Buy <b>this</b><p>One <span class='ad'>or <span>that</span></span>two."
        "<p>Left open <a class=sponsored>now<p>three</p><a class=ad href=x><div>Deal</div></a><div data-class=ad>four</div>"
        "<pre>x = 1 <span class=comment># five</span></pre><code><i class=comment>six</i></code>"
        "<div class=comments><article class=comment>A much longer reply than the story itself, by a reader.</article></div></article>"
    )
    reply = "<div class=post><p>A short post.</p></div><div class=comments><article class=comment>Nice.</article></div>"
    texts = _page_texts(spark, [("a.example", plain)] * 5 + [("a.example", odd), ("b.example", odd), ("c.example", reply)])
    story = "Head\n\nOne two.\n\nLeft open\n\nthree\n\nfour\n\nx = 1 # five\n\nsix"
    assert texts == ["Story."] * 5 + [story, story, "A short post."]


def test_texts_of_the_template_are_not_part_of_an_article(spark):
    """Made-up pages: a line on every page goes, also in a box that some lack; a passage that many articles quote stays."""
    box, quote = "<div class=offer>Try our paper for a month</div>", "<p>As the saying goes.</p>"
    story = "<article><p>Story %s.</p>%s%s<div>All rights reserved</div></article>"
    pages = [("a.example", story % (i, quote * (i % 4 > 0), box * (i % 5 > 0))) for i in range(40)]
    copies = [("b.example", "<article><p>One story.</p><p>Its end.</p></article>")] * 20
    texts = _page_texts(spark, pages + copies)
    assert texts == [f"Story {i}." + "\n\nAs the saying goes." * (i % 4 > 0) for i in range(40)] + ["One story.\n\nIts end."] * 20


def test_rules_find_rare_junk_among_noise(spark):
    """Made-up statistics: 1 % of rows have very long words, 1 % many symbols; other bad labels are chance."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(6000):
        words, length, symbols = int(rng.integers(50, 500)), rng.normal(5, 0.5), int(rng.integers(0, 20))
        length, symbols = (length + 10 * (i % 100 == 7), symbols + 900 * (i % 100 == 8))
        rows.append((i, words, int(words * length), symbols, 0, 0, int(i % 100 not in (7, 8) and rng.random() > 0.03)))
    labelled = spark.createDataFrame(rows, ", ".join(f"{c} long" for c in ["doc_id", *quality.STATISTICS, "quality"]))
    rules = quality.learn_rules(labelled, "quality")
    dropped = {r.doc_id for r in labelled.where(~quality.kept(rules)).collect()}
    junk = {i for i in range(6000) if i % 100 in (7, 8)}
    assert junk <= dropped and len(dropped - junk) <= 12


def test_toxicity_sample_is_bounded_for_copies(spark, monkeypatch):
    """Made-up labels: all toxic rows are copies of one text."""
    labels = []
    fitted = lambda rows, own, ratios, seed: (labels.extend(own.tolist()), (np.zeros(ratios.size), 0.0))[1]
    monkeypatch.setattr(toxicity, "_logistic", fitted)
    rows = [(i, f"{BASE} {i}" if i % 2 else "an insult", 1 - i % 2) for i in range(8000)]
    toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, label int"), sample=200)
    assert 120 < sum(labels) < 280 and 120 < labels.count(0) < 280


def test_copies_fill_no_language_sample(spark, monkeypatch):
    """Made-up texts: the one that is chosen first has many copies."""
    seen = []
    monkeypatch.setattr(language, "train", lambda windows, labels, languages: seen.extend(map(bytes, windows)))
    docs = spark.range(200).selectExpr("id AS doc_id", "'en' AS lang", "concat('text number ', id) AS text")
    first = docs.where(~language.held_out()).orderBy(F.xxhash64("text")).first().text
    copies = spark.range(1000, 1100).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit(first).alias("text"))
    language.learn(docs.unionByName(copies), per_language=20)
    assert len(seen) == len(set(seen)) == 20
