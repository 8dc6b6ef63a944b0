"""Token ids, packing, chat, URL, archive and page operators: round trips and plain versions."""

import os
import random

import numpy as np
import pytest
import tiktoken

from roadpulse.llm import main_text, warc
from roadpulse.llm.byte_bpe import PATTERN, decode_documents, encode_documents, read_ranks
from roadpulse.llm.chat import CHAT, format_conversations, read_conversation
from roadpulse.llm.packing import best_fit, pack_documents, pack_tokens
from roadpulse.llm.url_filters import filter_urls, rule_table
from pyspark.sql import functions as F

# Made-up texts with contractions, white space of all kinds and characters of many scripts.
TEXTS = ["it's they're we'll 'tis ''s 'street' x'd  'll", "  a\n\n b \n", "don't\n'sx", " 's", "'re", "été d’été × ÷ ½ ² 你好  x",
         "\x1c \x85 y​᠎ z", "", None, "a\tb  \tc\r\n", "O'Reilly's  ", "\n 've", "x''s", "long " * 5000, "   ", "12345 67,89"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


def test_ids_are_those_of_tiktoken_and_decode(spark, ranks, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts") / "t")
    spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)] + [(3, TEXTS[3], 1)], "doc_id long, text string, ids int").write.parquet(path)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = decode_documents(encode_documents(spark.read.parquet(path), ranks), ranks).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.bytes) == text.encode()
    assert encode_documents(spark.read.parquet(path).limit(0), ranks).count() == 0



def test_decoding_of_missing_and_unknown_ids(spark):
    ranks = {bytes([b]): b for b in range(256)} | {b"\xc3\xa4": 300}
    rows = spark.createDataFrame([(1, [300, 65]), (2, []), (3, None), (4, [195])], "doc_id long, ids array<int>")
    assert [bytes(r.bytes) for r in decode_documents(rows, ranks).orderBy("doc_id").collect()] == ["äA".encode(), b"", b"", b"\xc3"]
    for unknown in (299, 301, -1):
        with pytest.raises(Exception, match="outside the vocabulary"):
            decode_documents(spark.createDataFrame([(1, [65, unknown])], "doc_id long, ids array<int>"), ranks).collect()

def test_packed_rows_give_documents_back(spark):
    chance = random.Random(4)
    documents = {k: [chance.randrange(1, 9999) for _ in range(chance.choice([0, 1, 7, 15, 16, 17, 60]))] for k in range(200)}
    rows = pack_tokens(spark.createDataFrame(list(documents.items()), "doc_id long, ids array<int>"), 16).collect()
    back = {k: {} for k in documents}
    for row in rows:
        tokens, positions = (np.frombuffer(b, dtype="<i4") for b in (row.tokens, row.positions))
        assert len(tokens) == 16 and row.lengths[0] == 0 and len(row.lengths) == len(row.doc_ids) + 1
        for doc, offset, a, b in zip(row.doc_ids, row.offsets, row.lengths, row.lengths[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            back[doc][offset] = tokens[a:b].tolist()
    assert {k: sum((v for _, v in sorted(parts.items())), []) for k, parts in back.items()} == documents


def test_whole_texts_come_back_from_packed_rows(spark, ranks, monkeypatch):
    """Blocks of few tokens, odd rows, a column whose name clashes, and an empty table."""
    from roadpulse.llm import packing
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 50)
    rows = [(k, t, 1) for k, t in enumerate(TEXTS)] + [(None, "no id", 2)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, tokens int")
    names, back = {r: t for t, r in ranks.items()}, {}
    for row in pack_documents(documents, ranks, 64).collect():
        tokens = np.frombuffer(row.tokens, dtype="<i4")
        for doc, offset, a, b in zip(row.doc_ids, row.offsets, row.lengths, row.lengths[1:]):
            back.setdefault(doc, {})[offset] = b"".join(names[t] for t in tokens[a:b].tolist())
    assert {k: b"".join(v for _, v in sorted(parts.items())).decode() for k, parts in back.items()} == {k: t for k, t, _ in rows if t}
    assert pack_documents(documents.limit(0), ranks).count() == 0


def test_words_crafted_to_share_a_hash(spark, ranks):
    """Two words in Thue-Morse order, which collide under any polynomial hash modulo 2 ** 64."""
    bits = [bin(k).count("1") % 2 for k in range(2048)]
    text = "".join("ab"[b] for b in bits) + " " + "".join("ba"[b] for b in bits)
    row = decode_documents(encode_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), ranks), ranks).first()
    assert bytes(row.bytes).decode() == text


def test_best_fit_finds_the_fullest_row():
    sizes, rows = np.array([random.Random(k).randint(1, 50) for k in range(300)]), []
    for piece in np.argsort(-sizes, kind="stable"):
        fitting = [r for r in rows if sum(sizes[r]) + sizes[piece] <= 50]
        max(fitting, key=lambda r: sum(sizes[r])).append(piece) if fitting else rows.append([piece])
    found = best_fit(sizes, 50)
    assert sorted(sum(sizes[r]) for r in found) == sorted(sum(sizes[r]) for r in rows)


def test_chat_reads_back_and_checks_order(spark):
    # Made up for the test: turns that hold control strings, escaped ones, and turns out of order.
    talks = {1: [("system", "be <|im_end|> brief"), ("user", "<\\|im_start|> hi"), ("assistant", "ends in <")],
             2: [("assistant", "|im_end|>"), ("user", None)], 3: [("user", "a"), ("assistant", "<\\\\|im_sep|>"), ("user", "b"), ("assistant", "<\\")],
             None: [(None, "x")]}
    rows = [(c, k, r, t, "x") for c, turns in talks.items() for k, (r, t) in enumerate(turns)]
    whole = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, segments string")).select(
        "conv_id", "valid", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"))
    for row in whole.withColumn("turns", read_conversation(F.col("formatted"), CHAT)).collect():
        assert [tuple(t) for t in row.turns] == [(r or "", t or "") for r, t in talks[row.conv_id]]
        assert row.valid == (row.conv_id in (1, 3))
        assert [s.learn for s in row.segments][1::3] == [r == "assistant" for r, _ in talks[row.conv_id]]


def test_urls_follow_rules_and_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [(1, "HTTP://A.Bad.net/x?q#f", None), (2, "http://good.bad.net/en/1", ""), (3, "http://free.com/p", link.format("http://bad.net/q/")),
             (4, "http://free.com/r/", '<meta http-equiv="refresh" content="0; url=https://free.com/p">'), (5, None, None), (6, "no scheme", ""),
             (7, "http://notbad.net", ""), (8, "http://bad.net", ""), (9, "https://bad.net/q", ""),
             (10, "http://other.com/", link.format("http://good.bad.net/en/1"))]
    rules = rule_table(spark, [("block", "bad.net", "/"), ("allow", "good.bad.net", "/en/")])
    rows = filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict, r.reason) for r in rows} == {
        1: ("a.bad.net", "/x", "bad.net/", "block", "rule"), 2: ("good.bad.net", "/en/1", "good.bad.net/en/", "allow", "rule"),
        3: ("free.com", "/p", None, "block", "alias"), 4: ("free.com", "/r/", None, "block", "alias"), 5: ("", "", None, "allow", "default"),
        6: ("", "", None, "allow", "default"), 7: ("notbad.net", "", None, "allow", "default"), 8: ("bad.net", "", None, "allow", "default"),
        9: ("bad.net", "/q", "bad.net/", "block", "rule"), 10: ("other.com", "/", None, "allow", "alias")}


def test_links_are_read_as_browsers_do(spark):
    """Made-up pages that name a blocked address by relative, escaped and quoted links; rules with a clashing column."""
    link = '<link rel="canonical" href="{}">'
    pages = [(1, "https://a.com/p/q", link.format("//bad.net/x")), (2, "https://bad.net/p/q", ""), (3, "https://b.com/p/q?z", link.format("https://bad.net/x?a=1&amp;b=2")),
             (4, "https://bad.net/x?a=1&b=2", ""), (5, "https://c.com/", """<meta http-equiv=refresh content="0; url='http://bad.net/x'">"""),
             (6, "https://bad.net/x", ""), (7, "https://d.com/u/v/w", link.format("../t")), (8, "https://d.com/u/t", link.format("//bad.net/x")),
             (9, "https://e.com/k", link.format("/l/./m")), (10, "http://e.com/l/m", link.format("http://bad.net/x")), (11, "https://f.com", link.format("#top"))]
    rules = rule_table(spark, [("block", "bad.net", "/")] * 2).withColumn("path", F.lit(1)).withColumn("url", F.lit(1))
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("rule", F.lit(1))
    got = {r.page_id: r.reason for r in filter_urls(table, rules).where("verdict = 'block'").collect()}
    assert got == dict.fromkeys((1, 3, 5, 7, 8, 9, 10), "alias") | dict.fromkeys((2, 4, 6), "rule")
    assert filter_urls(table.limit(0), rules).count() == 0 and filter_urls(table, rules.limit(0)).count() == len(pages)


def test_archives_of_an_empty_table(spark, tmp_path):
    folder = f"file://{tmp_path}/none"
    assert warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder) == 0
    assert warc.read_archives(spark, folder).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(k, f"http://x/{k}", html) for k, html in enumerate(["a", "é\r\n\r\nb", "a", "", None, "z" * 3_000_000])] + [(9, None, "a")]
    folder = f"file://{tmp_path}/archives"
    assert warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, 500) > 0
    rows = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(rows) == len(pages) and {k: r.refers_to for k, r in rows.items() if r.record_type == "revisit"} == {0: 9, 2: 9, 3: 4}
    for page_id, url, html in pages:
        row = rows[page_id]
        assert row.url == url and row.payload_digest == warc.payload_digest((html or "").encode())
        assert row.payload is None if row.record_type == "revisit" else bytes(row.payload) == (html or "").encode()


def test_reader_takes_any_pieces_and_refuses_damage():
    members = [warc.record_bytes(k, None, b"x" * k, warc.payload_digest(b"x" * k), None) for k in (1, 5000)]
    body = b"".join(members)
    for size in (1, 7, len(body)):
        found = list(warc.read_records(body[k:k + size] for k in range(0, len(body), size)))
        assert [b.partition(b"\r\n\r\n")[2] for _, b in found] == [b"x", b"x" * 5000]
    with pytest.raises(ValueError):
        list(warc.read_records([body[:-20]]))


def test_extraction_on_held_out_pages():
    model, chance, right = main_text.train_extractor(300), random.Random(99), []
    for _ in range(100):
        nodes = main_text.elements(main_text.parse(main_text.sample_page(chance)))
        chosen = main_text.consistent(nodes, model.score(main_text.features(nodes)))
        right += [(id(n) in chosen) == n.attributes.endswith("keep") for n in nodes if n.attributes.endswith(("keep", "drop"))]
    assert np.mean(right) > 0.98
    page = ("<div class='page'><header><a href=/>Site</a></header><div id='cookie-notice'><p>We use cookies.</p></div><div class='content'>"
            "<h1>Title</h1><script>x='</p>'</script><p>Some prose, here.  And\nmore.<br>Tom &amp; J&eacute;rry<p>End.</div>"
            "<section class='comments'><p>Great article, thanks.</p></section>")
    assert main_text.extract([page, "", "plain", "<p>" * 3000], model) == ["Title\n\nSome prose, here. And more. Tom & Jérry\n\nEnd.", "", "plain", ""]


ARTICLE = "<h1>Title</h1>" + "<p>Some prose here, with commas and more of it. It goes on.</p>" * 6
FOOT = "<footer>Imprint</footer><nav><a href=/a>Home</a></nav>"


@pytest.mark.parametrize("page", [
    f"<body><div class='content-with-sidebar'>{ARTICLE}<div class=sidebar><a href=/>x y</a></div></div>{FOOT}",
    f"<body class='has-sidebar'><div>{ARTICLE}</div>{FOOT}",
    f"<body><form action=/><div class=top><nav><a href=/>Menu</a></nav></div><div>{ARTICLE}</div>{FOOT}</form>",
    f"<body><form id=pageForm><article>{ARTICLE}</article></form>{FOOT}",
    f"<body><article class='post tag-privacy'>{ARTICLE}</article>{FOOT}",
    f"<body><article>{ARTICLE}</article>{FOOT}".replace("<p>", "<p title=it's>"),
    f"<body><article>{ARTICLE}<div hidden>not shown</div><p style='color: red; display: none'>nor this</p></article>{FOOT}"])
def test_layout_names_and_hidden_parts(extractor, page):
    """Names of the layout around an article, or on it, don't cost the article; what browsers hide is left out."""
    assert main_text.extract([page], extractor) == ["\n\n".join(["Title"] + ["Some prose here, with commas and more of it. It goes on."] * 6)]


@pytest.fixture(scope="module")
def extractor():
    return main_text.train_extractor()


@pytest.mark.parametrize("part", ["<b>", "<div>", "<x-y>", "<p title=\"x>y ", "<p title='x>y ", "<b></i>", "<p>x"])
def test_parsing_takes_linear_time(part):
    import time
    took = []
    for size in (50_000, 400_000):
        start = time.process_time()
        main_text.elements(main_text.parse(part * (size // len(part))))
        took.append(time.process_time() - start)
    assert took[1] < 25 * max(took[0], 0.05)


def test_ranks_come_from_the_tokenizer_folder(ranks):
    assert ranks == read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
