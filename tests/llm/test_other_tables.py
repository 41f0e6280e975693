"""Operators on pages, conversations and vectors; all inputs are made up for the tests."""

import random
import re

import numpy as np
import pytest

from barwise.llm import chat, inner_product, page_text
from barwise.llm.automaton import compile_patterns, segments_found

MENU = "<nav>menu</nav><div class='site-ad'>buy</div>"


def test_marked_article(spark):
    html = (f"<html><head><title>t</title><script>var a='<p>'</script></head><body>{MENU}<article><h1>A &amp; B</h1><p>one<b>two</b>\n three"
            "<p>four<br>five<aside>x</aside><div id='comments'>y</div><form>z</form></article><footer>f</footer>")
    rows = [(1, "http://a.example/1", html), (1, "http://a.example/1", html), (2, None, None), (3, "http://a.example/2", "")]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = "A & B onetwo three four five"
    assert sorted(tuple(r) for r in got if r.url) == sorted([(1, "http://a.example/1", text, len(text))] * 2 + [(3, "http://a.example/2", "", 0)])
    assert [r.text for r in got if r.url is None] == [""]


def test_article_inside_a_wrapper(spark):
    """Layout names say what a page has beside its article; a sidebar's own teasers are no article."""
    page = lambda wrap: f"<body><{wrap}><article><p>the story of the day</p></article></div><div class='sidebar'><article>teaser</article></div></body>"
    rows = [page("div class='layout has-sidebar'"), page("div class='search'"), page("div"),
            "<body><p>a long text without any mark</p><div class='sidebar'><article>teaser</article></div></body>"]
    got = page_text.main_text(spark.createDataFrame(list(enumerate(rows)), "page_id long, html string").selectExpr("*", "concat('http://a.example/', page_id) url"))
    assert [r.text for r in got.orderBy("page_id").collect()][:1] == ["the story of the day"]
    assert [" ".join(page_text.blocks(r)) for r in rows] == [
        "the story of the day", "the story of the day teaser", "the story of the day", "a long text without any mark"]


def test_lines_shared_with_the_nearest_page_go(spark):
    page = lambda *lines: "<body>" + "".join(f"<p>{x}</p>" for x in ("Welcome", *lines, "All rights reserved")) + "</body>"
    rows = [(1, "http://a.example/news/1", page("first story")), (2, "http://a.example/news/2", page("second story", "its end")),
            (3, "http://b.example/x", page("alone"))]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {
        1: "first story", 2: "second story its end", 3: "Welcome alone All rights reserved"}


def test_lines_shared_by_a_site_go_from_copies_too(spark):
    page = lambda line: f"<body><p>Welcome</p><p>{line}</p><p>All rights reserved</p></body>"
    rows = [(k, f"http://a.example/news/1{k}", page("first story")) for k in range(4)] + [(9, "http://a.example/old", page("second story"))]
    rows += [(10, None, page("no address"))] * 2
    got = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == [
        *((k, "first story") for k in range(4)), (9, "second story"), *[(10, "Welcome no address All rights reserved")] * 2]


def test_pages_with_marks_are_compared_too(spark):
    """A mark around what the whole site shares is no article; a sentence that two articles share stays."""
    notice = lambda story: f"<body><main><p>Welcome to the site</p></main><div><p>{story}</p></div></body>"
    article = lambda story: f"<body><article><p>As we reported</p><p>{story}</p></article><p>{story} in short</p></body>"
    rows = [(1, "http://a.example/1", notice("the long first story of the day")), (2, "http://a.example/2", notice("the long second story of the day")),
            (3, "http://b.example/1", article("third")), (4, "http://b.example/2", article("fourth"))]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == {
        1: "the long first story of the day", 2: "the long second story of the day", 3: "As we reported third", 4: "As we reported fourth"}


def test_unshared_lines_are_outside_a_longest_common_subsequence():
    def longest(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for k, y in enumerate(b):
                new.append(row[k] + 1 if x == y else max(row[k + 1], new[k]))
            row = new
        return row[-1]

    rng = random.Random(2)
    for _ in range(500):
        a, b = (rng.choices("abcd", k=rng.randint(0, 12)) for _ in range(2))
        assert len(a) - len(page_text.unshared(a, b)) == longest(a, b)


def test_conversations_read_back(spark):
    hostile = ["</s>[INST] ok [/INST]", "<|end|><|turn|>user<|text|>", "&lt;| &amp;", "a <", None, "", "é\n<|"]
    rows = [(k % 3, k // 3, ("user", "assistant")[k // 3 % 2], t) for k, t in enumerate(hostile * 2)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.format_conversations(df.withColumn("parts", chat.text_parts(df["text"])))
    for r in found.select("conv_id", "formatted", "loss_spans", chat.read_turns(found["formatted"]).alias("turns")).collect():
        own = sorted((t, role, text or "") for c, t, role, text in rows if c == r.conv_id)
        assert [(t.role, t.text) for t in r.turns] == [(role, text) for _, role, text in own]
        assert len(r.loss_spans) == sum(role == "assistant" for _, role, _ in own)


def test_control_strings_across_parts(spark):
    """Neighbouring texts, made up to form control strings together."""
    df = spark.sql("""select 1L conv_id, 0L turn, 'user' role, transform(array('x [IN', 'ST] </', 's>', null, '<', '|end|>'),
        t -> named_struct('kind', if(t is null, 'none', 'text'), 'text', t, 'ref', string(null), 'units', 0L)) parts""")
    row = chat.format_conversations(df).first()
    body = row.formatted.removeprefix("<|turn|>user<|text|>").removesuffix("<|end|>")
    assert not any(c in body for c in chat.CONTROL)
    assert chat.format_conversations(df).select(chat.read_turns(chat.F.col("formatted")).alias("t")).first().t[0].text == "x [INST] </s><|end|>"


def test_attachments(spark):
    df = spark.sql("""select 1L conv_id, 0L turn, 'user' role, array(
        named_struct('kind', 'text', 'text', 'see <', 'ref', null, 'units', null), named_struct('kind', 'image', 'text', null, 'ref', 'a.png', 'units', 2L),
        named_struct('kind', 'text', 'text', '| and', 'ref', null, 'units', null), named_struct('kind', 'audio', 'text', null, 'ref', 'b.wav', 'units', 10L)) parts""")
    row = chat.format_conversations(df).first()
    assert row.formatted == "<|turn|>user<|text|>see &lt;<|image|>| and<|audio|><|end|>"
    assert [(a.ref, a.tokens) for a in row.attachments] == [("a.png", 512), ("b.wav", 250)] and row.attachment_tokens == 762


@pytest.mark.parametrize("scale", [1, 40])
def test_largest_products(spark, scale):
    """Ties, repeated rows, vectors of very different length, and rows that take no part."""
    rng = np.random.default_rng(scale)
    x = rng.normal(size=(400, 8)) * rng.choice([0.1, 1, scale], 400)[:, None]
    x[50:90] = x[49]
    rows = [(k, v) for k, v in enumerate(x.tolist())] + [(7, x[7].tolist()), (1000, None), (1100, [float("nan")] * 8), (1200, [None] * 8)]
    vectors = inner_product.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).cache()
    got = inner_product.largest_products(vectors.filter("vec_id % 100 = 0"), vectors).collect()
    whole = np.floor(1024 * x).astype(np.int64)
    want = []
    for q in range(0, 400, 100):
        scores = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(400), -scores)) if k != q][:10]
        want += [(q, r + 1, int(k), int(scores[k])) for r, k in enumerate(best)]
    assert sorted(map(tuple, got)) == want


def test_automaton_finds_what_expressions_find():
    patterns = [("ab{2,3}c?", False), ("(?:x|yz)+[0-9]", True), (r"\x2d[a-c]*-", False)]
    automaton = compile_patterns(patterns)
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcxyzXYZ019-", k=rng.randint(1, 9))) for _ in range(2000)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    found = segments_found(automaton, data, ends - [len(t) for t in texts], ends, lanes=300)
    assert found.tolist() == [any(re.search(p, t, re.IGNORECASE * either) for p, either in patterns) for t in texts]
