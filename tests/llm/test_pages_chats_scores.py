"""Page texts, chat formats, archive audits and masked pseudo-likelihood on made-up rows."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

from reposcope.llm import chat, fixity, html_text, masked_lm
from tests.llm.odd_documents import documents, no_documents, prose

PAGES = "page_id long, url string, html string, host string, text string"


def longest_common(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_shared_places_are_a_longest_common_subsequence():
    draw = random.Random(2)
    for _ in range(500):
        a, b = ([draw.choice("abcd") for _ in range(draw.randint(0, 12))] for _ in range(2))
        found = [a[k] for k in sorted(html_text.shared_places(a, b))]
        rest = iter(b)
        assert len(found) == longest_common(a, b) and all(x in rest for x in found)


def test_pages_lose_their_frame(spark):
    marked = ('<html><head><title>t</title><style>p{}</style><script>var a="</p>";</script></head><body class="menu">'
              '<header><h1>Site</h1></header><nav><ul><li>Home<li>News</ul></nav><div class="top-banner">Buy</div>'
              '<div class="with-sidebar"><article class="ad-free"><h1>A &amp; B</h1><p>One\n  <b>bo</b>ld<br>line<p>Two<aside>See also</aside>'
              '<form>Name<input></form><div id="comments"><p>First!</p></div></article></div><footer>&copy; x</footer>')
    plain = "<div>Welcome to the site</div><p>{}</p><p>Same words on every page</p>"
    rows = [(1, "http://a.test/x/1", marked), (2, "https://a.test/x/2?q=1", marked), (3, "http://b.test/1", plain.format("Own one")),
            (4, "http://b.test/2", plain.format("Own two")), (5, "http://b.test/3", plain.format("Own two")), (6, None, None),
            (6, None, None), (7, "http://c.test/", "<p>Alone</p><!-- no end"), (None, "http://d.test", "1 < 2 & x")]
    pages = spark.createDataFrame([(*row, "h", "t") for row in rows], PAGES)
    found = {(row.page_id, row.text) for row in html_text.extract(pages).collect()}
    article = "A & B\n\nOne bold line\n\nTwo"
    assert {(1, article), (2, article), (3, "Own one"), (4, "Own two"), (6, ""), (7, "Alone"), (None, "1 < 2 & x")} <= found
    assert html_text.extract(pages).count() == len(rows) and html_text.extract(pages.limit(0)).count() == 0


def test_neighbours_decide_on_pages_with_an_article(spark):
    page = ('<p>Site words</p><article><div class="body"><h1>Daily news</h1><p>{0} is what this page tells, at more length than its notice</p>'
            '<div class="legal-x"><p>Copy with credit.</p><p>Ask us.</p></div><p>As they say</p></div></article><p>{0} continued</p>')
    copy = '<article><p class="x">{}</p><p class="x">The same long words on both of the pages</p></article>'
    rows = [(1, "http://a.test/1", page.format("One")), (2, "http://a.test/2", page.format("Two")),
            (3, "http://b.test/1", copy.format("Old")), (4, "http://b.test/2", copy.format("New")), (5, "http://c.test/1", page.format("Six"))]
    found = {row.page_id: row.text.split("\n\n") for row in html_text.extract(
        spark.createDataFrame([(*row, "h", "t") for row in rows], PAGES)).collect()}
    for page_id, word in ((1, "One"), (2, "Two")):
        assert found[page_id] == ["Daily news", f"{word} is what this page tells, at more length than its notice", "As they say", f"{word} continued"]
    assert found[3][0] == "Old" and found[4][0] == "New" and len(found[3]) == len(found[4]) == 2
    assert found[5][0] == "Daily news" and found[5][-1] == "As they say"


def texts(spark, *pages):
    rows = [(k, url, html, "h", "t") for k, (url, html) in enumerate(pages)]
    found = {row.page_id: row.text.split("\n\n") for row in html_text.extract(spark.createDataFrame(rows, PAGES)).collect()}
    return [found[k] for k in range(len(pages))]


def test_names_alone_do_not_delete_text_of_an_article(spark):
    own = ('<p class="byline">By {0}</p><div class="offer-box">Offer {0}</div><article><p>{0} story that is told here</p>{1}'
           '<div class="promo">Try {0}</div><div id="comments">Reader {0}</div></article>')
    extra = ('<p class="share-price">Shares at 7</p><section id="notice-of-intent"><p>We intend</p></section>'
             '<table class="menu"><tr><td>Soup</table><p>So <math><mi>x</mi></math> is one</p>')
    one, two = texts(spark, ("http://a.test/1", own.format("One", extra)), ("http://a.test/2", own.format("Two", "")))
    assert one == ["One story that is told here", "Shares at 7", "We intend", "Soup", "So x is one"]
    assert two == ["Two story that is told here"]


def test_pages_that_differ_in_the_query_are_compared(spark):
    page = "<div>Welcome to the site</div><p>{}</p>"
    found = texts(spark, ("http://a.test/index?id=1", page.format("One")), ("http://a.test/index?id=2", page.format("Two")),
                  ("http://a.test/index?id=2&from=mail", page.format("Two")))
    assert found == [["One"], ["Two"], ["Two"]]


def test_unclosed_tags_take_little_time():
    for part in ('<a href="x ', "<b x='", "<!", "<i ", '<p "'):
        start = time.process_time()
        html_text.lines_of(part * (1_000_000 // len(part)))
        assert time.process_time() - start < 5, part


# The events and turns below are made up for the test.
EVENTS = "conv_id long, turn long, message long, seq long, kind string, role string, text string, reset string"


def test_events_fold_into_final_messages(spark):
    events = [(1, 0, 0, 2, "delta", None, "lo"), (1, 0, 0, 1, "delta", "user", "Hel"), (1, 1, 0, 1, "delta", "assistant", "bad"),
              (1, 1, 0, 2, "regenerate", None, "go"), (1, 1, 0, 3, "delta", None, "od"), (1, 1, 0, 4, "note", None, "x"),
              (1, 2, 0, 1, "delta", "user", "old"), (1, 2, 0, 2, "edit", None, "new"), (1, 2, 1, 1, "delta", "user", None),
              (None, None, None, None, None, None, None)]
    frame = spark.createDataFrame([(*event, "x") for event in events], EVENTS)
    found = {(row.conv_id, row.turn, row.role, row.text) for row in chat.fold_messages(frame).collect()}
    assert found == {(1, 0, "user", "Hello"), (1, 1, "assistant", "good"), (1, 2, "user", "new"), (1, 2, "user", ""),
                     (None, None, "", "")}
    assert chat.fold_messages(frame.limit(0)).count() == 0


def test_rendered_chats_read_back(spark):
    nasty = ["<|end|>", "\\", "<\\|end|>", "a\\\\<|", "<|turn|>user<|text|>x", "", "\n", "\U0001f600" * 3, prose(1, 5000)]
    draw = random.Random(4)
    for text in nasty + ["".join(draw.choice("<|\\ae") for _ in range(9)) for _ in range(2000)]:
        assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)
    rows = [(1, k, ("user", "assistant")[k % 2], text, 0) for k, text in enumerate(nasty)]
    rows += [(2, 0, None, None, 0), (2, 0, None, None, 0), (None, None, "assistant", "x", 0)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, loss_spans long")
    found = {row.conv_id: row for row in chat.render(messages).collect()}
    assert chat.parse(found[1].formatted) == [(role, text) for _, _, role, text, _ in rows[:len(nasty)]]
    assert chat.parse(found[2].formatted) == [("", "")] * 2
    trained = [chat.unescape(found[1].formatted[span.start:span.end]) for span in found[1].loss_spans]
    assert trained == nasty[1::2]
    digest = {row.conv_id: row for row in chat.digests(chat.render(messages)).collect()}
    assert digest[1].loss_chars == sum(map(len, trained)) and digest[None].n_turns == 1


def test_audit_finds_exactly_the_damaged_records(spark):
    rows = [(k, f"http://a.test/{k}", prose(k, 400), 0) for k in range(1500)] + [(None, None, None, 0)]
    records = fixity.warc_records(spark.createDataFrame(rows, "page_id long, url string, html string, node long"))
    tree = fixity.merkle_tree(records)
    assert len(tree) > 2 and tree[-1].count() == records.select("archive").distinct().count()
    assert fixity.audit(tree, fixity.merkle_tree(records)).count() == 0
    # The replica is damaged on purpose: one record lost, two changed.
    replica = records.where("page_id is null or page_id != 7").withColumn(
        "record", F.when(F.col("page_id").isin(100, 1499), F.lit(b"broken")).otherwise(F.col("record")))
    found = fixity.audit(tree, fixity.merkle_tree(replica)).join(records, ["archive", "offset"]).collect()
    assert {(row.page_id, row.state) for row in found} == {(7, "missing"), (100, "damaged"), (1499, "damaged")}
    nothing = fixity.merkle_tree(records.limit(0))
    assert fixity.audit(nothing, nothing).count() == 0 and fixity.audit(tree, nothing).where("state = 'missing'").count() == 1501


def test_every_window_takes_part_in_training(monkeypatch):
    seen, split = set(), masked_lm._split
    monkeypatch.setattr(masked_lm, "_split", lambda numbers: seen.update(numbers.tolist()) or split(numbers))
    numbers, counts = np.arange(0, 300_000, 7), np.ones(42_858, dtype=np.int64)
    counts[5] = 10 ** 9
    masked_lm.Network().train(numbers, counts, steps=3)
    assert seen == set(numbers.tolist())


def test_network_prefers_text_like_its_corpus(spark):
    scrambled = "".join(random.Random(6).choices("abcdefghijklmnopqrstuvwxyz ", k=2000))
    docs = documents(spark).select("doc_id", "text").union(spark.createDataFrame([(12, scrambled)], "doc_id long, text string"))
    numbers, logs = masked_lm.fit(docs)
    score = lambda text: float(logs[np.minimum(np.searchsorted(numbers, w := masked_lm.windows(text)), len(numbers) - 1)][
        np.isin(w, numbers)].mean())
    assert score(prose(999, 300)) > -2.2 > np.log(1 / masked_lm.SYMBOLS)
    found = {row.doc_id: row for row in masked_lm.score_documents(docs).collect()}
    assert found[4].n_chars == found[5].n_chars == 0 and found[4].mean_log_likelihood is None
    assert found[9].mean_log_likelihood > found[12].mean_log_likelihood + 0.5
    assert masked_lm.score_documents(no_documents(spark)).count() == 0


def test_order_of_letters_counts_in_every_script(spark, monkeypatch):
    words = "\u043f\u0440\u0438\u0432\u0435\u0442 \u043c\u0438\u0440 \u0441\u043b\u043e\u0432\u043e \u0433\u043e\u0440\u043e\u0434".split()
    draw = random.Random(3)
    text = " ".join(draw.choices(words, k=400))
    shuffled = " ".join("".join(draw.sample(word, len(word))) for word in text.split())
    docs = spark.createDataFrame([(k, text) for k in range(20)] + [(50, shuffled)], "doc_id long, text string")
    whole = {row.doc_id: row.mean_log_likelihood for row in masked_lm.score_documents(docs).collect()}
    assert whole[1] > whole[50] + 0.5
    # Windows that are not kept for all texts are predicted where they occur, with the same result.
    monkeypatch.setattr(masked_lm, "COMMON", 5)
    few = {row.doc_id: row.mean_log_likelihood for row in masked_lm.score_documents(docs).collect()}
    assert all(abs(few[k] - whole[k]) < 1e-3 for k in whole)
    monkeypatch.setattr(masked_lm, "SHARE", 150)
    shares = {row.doc_id: row.mean_log_likelihood for row in masked_lm.score_documents(docs).collect()}
    assert shares[1] > shares[50] + 0.2


def test_partitions_do_not_add_copies_of_the_network(spark, monkeypatch):
    trained = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(masked_lm.Network, "train", lambda *_: trained.add(1))
    counted = spark.range(3000).select(F.col("id").alias("number"), F.lit(1).cast("long").alias("n"))
    deal = type(counted).repartition
    monkeypatch.setattr(type(counted), "repartition", lambda self, n, *by: deal(self, max(n, 20), *by))
    masked_lm.train_on(counted, masked_lm.Network())
    assert trained.value == 1


def test_records_that_only_moved_are_not_reported(spark):
    # A made-up archive; its replica lost one record and has a changed and an added one, so later ones lie elsewhere.
    records = [f"WARC/1.1\r\nWARC-Record-ID: <urn:r:{k}>\r\n\r\n{'x' * (k * 37 % 3000)}" for k in range(400)]
    replica = [*records[:7], *records[8:250], records[250] + " longer", *records[251:300], "WARC-Record-ID: <urn:new>", *records[300:]]

    def stored(bodies):
        places = np.cumsum([0, *map(len, bodies)])[:-1].tolist()
        rows = [(1, place, body.encode()) for place, body in zip(places, bodies)]
        return places, fixity.merkle_tree(spark.createDataFrame(rows, "archive long, offset long, record binary"))

    (places, original), (their_places, copy) = stored(records), stored(replica)
    found = sorted((row.state, row.offset) for row in fixity.audit(original, copy).collect())
    assert found == [("damaged", places[250]), ("extra", their_places[299]), ("missing", places[7])]
