import pytest

from shelfrank.llm.main_text import extract_main_text, main_text

LONG = "It was one of the first days of the year, and there was still snow on the roof of the house by the river."
RUSSIAN = "Это был один из первых дней года, и на крыше дома у реки ещё лежал снег, который никто не убирал с зимы."

# Invented pages, each with its main text.
PAGES = {
    "parts that are no main text": (f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
        <header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookieNotice"><p>{LONG}</p></div>
        <main><h1>Title</h1><p>{LONG}</p><script>if (1<2) document.write("<p>{LONG}</p>")</script><p>Short.</p>
        <aside><p>{LONG}</p></aside><form><p>{LONG}</p><button>Send</button></form></main>
        <section id="comments"><article><p>{LONG}</p></article></section><footer><p>{LONG}</p></footer>""",
        f"Title {LONG} Short."),
    "no telling elements": (f"""<div><a href=/a>Home</a> | <a href=/b>About</a></div><div>Welcome!</div><div><h1>Title</h1>
        <p>{LONG}<p>Yes.<p>{LONG}</div><div><ul><li><a href=/c>Next</a><li><a href=/d>Previous</a></ul><p>2020</p></div>""",
        f"Title {LONG} Yes. {LONG}"),
    "short article": ("<nav><a href=/>Home</a></nav><article><h1>Hello</h1><p>World.</article><footer>2020</footer>", "Hello World."),
    "characters and white space": ("<article><p>a&nbsp;\n&amp;&lt;b&gt; &#233;&eacute &am;<br>c<b>d</b>e</p>\t<p> f </article>",
                                   "a &<b> éé &am; cde f"),
    "left-out end tags": (f"<form><div class=ad>Buy!<article><p><b>{LONG}<p><i>One<ul><li>two<li>three</ul></article>tail",
                          f"{LONG} One two three"),
    "unknown language": (f"<ul><li><a href=/>Дом</a></ul><p>{RUSSIAN}</p><p>Да.</p>", f"{RUSSIAN} Да."),
    "plain text": ("just text", "just text"),
    "names that negate": (f'<div class="content no-sidebar"><p>{LONG}</div>', LONG),
    "comment article": (f'<article><p>{LONG}</article><article class="comment"><p>{LONG}</article>', LONG),
    "cut off": (f"<article><p>{LONG}<p>end <a href='", f"{LONG} end"),
    "nothing": ("<nav>Menu</nav><!-- <p>x</p> -->", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, text = PAGES[name]
    assert main_text(html) == text


def test_deep_and_long_pages():
    assert main_text("<div>a" * 20_000) == " ".join("a" * 20_000)
    assert main_text("<article>" + f"<p>{LONG}" * 20_000) == " ".join([LONG] * 20_000)


def test_every_page_has_a_row(spark):
    pages = spark.createDataFrame([(1, "u", None, "clash"), (1, "u", "", "clash"), (None, None, f"<p>{LONG}", None)],
                                  "page_id long, url string, html string, text string")
    rows = extract_main_text(pages).collect()
    assert sorted(r.text for r in rows) == ["", "", LONG] and rows[0].__fields__ == ["page_id", "url", "text"]
    assert extract_main_text(pages.limit(0)).collect() == []
