"""Main text of made-up pages."""

from cardwatch.llm import html as H

LONG = "Ordinary words of an article that runs on for a while, with a comma here and there. " * 4
PAGES = [
    ("<html><head><title>t</title><style>p{}</style><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
     "<!-- <p>gone</p> --><div class=\"ad\">Buy now, a long advert with many words in it</div><article><h1>Head &amp; line</h1>"
     "<p><b>One\n  two</b><br>three<p>Yes.</p></article><footer>&copy; 2024</footer>", "Head & line\nOne two three\nYes."),
    (None, ""), ("", ""), ("just text", None), ("<p", ""), ("<article><p>a &lt;b&gt; c &#233;</article>", "a <b> c é"),
    (f"<div><p>{LONG}</p><p>{LONG}</p></div>", f"{LONG.strip()}\n{LONG.strip()}"),
    ("<article><p>Text.</p><div id='comments'><p>A reader says a lot about it</p></div><form>Mail <input></form><p>End.</p></article>", "Text.\nEnd."),
    ("<article><p title='a > b'>In a title</p><p>" + "x " * 200_000 + "</p></article>", "In a title\n" + ("x " * 200_000).strip()),
    ("<article><p>one <svg class=\"icon\"/> two</p><p>three <svg aria-label='a > b' /> four <svg><path d='M0'/><text>x</text></svg>five</p></article>",
     "one two\nthree four five"),
    ("<main class='layout has-sidebar'><p>Kept.</p><div class='sidebar'><p>Not kept</p></div></main>", "Kept."),
    ("<div class='page with-sidebar no-comments'><article class='post share-on'><p>Kept too.</p></article></div>", "Kept too."),
    ("<article><p>Text.</p></article><section class='comments'><article><p>A reader's words</p></article></section><article class='comment'>More</article>", "Text."),
    ("<article><p>Before.</p><script type='x'/>var a=1;</script><p>After.</p></article>", "Before.\nAfter."),
]
PAGES += PAGES[:2]


def test_main_text(spark):
    rows = [(i, page, "clash") for i, (page, _) in enumerate(PAGES)]
    out = H.extract_text(spark.createDataFrame(rows, "page_id long, html string, text string"), ["page_id", "text"])
    got = {r["row"]["page_id"]: r.text for r in out.collect()}
    assert len(got) == len(PAGES)
    for i, (_, text) in enumerate(PAGES):
        if text is not None:
            assert got[i] == text, i
    assert H.extract_text(spark.createDataFrame(rows, "page_id long, html string, text string").limit(0), ["page_id"]).count() == 0
