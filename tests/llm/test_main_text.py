import pytest

from ordertide.llm.main_text import extracted, main_text

# Made-up pages, for the tests only.
ARTICLE = ["A title", "The first paragraph of the article, which is long enough & has <marks>.", "Short.", "Another one, with a link in it and some more words."]
BODY = """<h1>A  title</h1><p><b>The first
 paragraph</b> of the article,<br>which is long enough &amp; has &lt;marks&gt;.<p>Short.</p>
<p>Another one, with <a href="/x?a>b">a link</a> in it and some more words.</p>"""
AROUND = """<!DOCTYPE html><html><head><title>A title</title><style>p{}</style><script>var t="</p><p>no</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/">Home</a><li><a href="/b">Other pages</a></ul></nav><!-- <p>hidden</p> -->
<div class="cookie-notice"><p>We use cookies, as everybody does, and say so at some length in this notice.</p></div>
%s<aside>More to read in this sidebar</aside><section id="comments"><p>What a long and thoughtful comment this reader left here!</p></section>
<form><label>Your mail</label><input name="m"></form><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("shape", ["<article>%s</article>", '<div class="page"><div><div class="ad">Buy this</div>%s</div></div>', "<main>%s</main>"])
def test_article_without_its_surroundings(shape):
    assert main_text(AROUND % (shape % BODY)) == "\n\n".join(ARTICLE)


def test_lists_of_links_are_not_text():
    links = "<div>" + "".join(f'<p><a href="/{i}">Some linked headline number {i}</a></p>' for i in range(30)) + "</div>"
    assert main_text(f"<body>{links}<div>{BODY}</div></body>") == "\n\n".join(ARTICLE)


LONG, LESS = ["Long words. " * 25] * 6, ["Fewer words. " * 19] * 4
LINKS = "<div>" + '<a href="/">Some other page</a> ' * 9 + "</div>"


def paragraphs(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize("page", ["<article>%s</article>", "<main><div>%s</div></main>", "<div>%s</div>", "%s"])
@pytest.mark.parametrize("title", ["<h1>A title</h1>", '<h1><a href="/this">A title</a></h1>', "<div><h2>A title</h2></div>"])
def test_all_sections_and_the_title_belong_to_the_article(page, title):
    body = f"{title}{LINKS}<section>{paragraphs(LONG)}</section><section>{paragraphs(LESS)}</section><section><p>The end.</p></section>"
    assert main_text(AROUND % (page % body)).split("\n\n") == ["A title", *[t.strip() for t in LONG + LESS], "The end."]


@pytest.mark.parametrize("name", ["site has-sidebar", "no-sidebar", "share-enabled", "widget"])
@pytest.mark.parametrize("page", ["<article>%s</article>", "<main>%s</main>", "<div>%s</div>"])
def test_names_do_not_hide_the_article(name, page):
    assert main_text(f'<div class="{name}">{AROUND % (page % BODY)}</div>') == "\n\n".join(ARTICLE)
    assert main_text(AROUND % (page % f'<div class="{name}">{BODY}</div><div class="sidebar">Other things</div>')) == "\n\n".join(ARTICLE)


def test_names_on_every_part_of_the_article():
    parts = "".join(f'<div class="my-widget my-widget-text"><p>{text}</p></div>' for text in LONG)
    body = f'<div class="my-widget my-widget-title"><h1>A title</h1></div>{parts}'
    assert main_text(AROUND % body).split("\n\n") == ["A title", *[t.strip() for t in LONG]]


def test_long_advert_beside_a_short_article():
    assert main_text(f'<div class="ad">{LONG[0]}</div><article><h1>Short.</h1><p>Short.</p></article>') == "Short.\n\nShort."


def test_long_comments_are_no_article():
    comments = f'<div id="comments" class="comments-area"><article class="comment">{paragraphs(LONG)}</article></div>'
    assert main_text(f"<div>{BODY}</div>{comments}") == "\n\n".join(ARTICLE)


def test_titles_in_a_header_or_before_the_article():
    assert main_text(f"<article><header><h1>A title</h1></header><div>{paragraphs(LONG)}</div></article>").startswith("A title\n\nLong")
    assert main_text(f"<h1>A title</h1><p>Menu</p><article>{paragraphs(LONG)}</article><article><p>More.</p></article>").split("\n\n") == [
        "A title", *[t.strip() for t in LONG], "More."]


def test_text_beside_the_blocks_of_an_article():
    assert main_text(f"<article>First words. <div>{paragraphs(LONG)}</div>Last words.</article>").split("\n\n")[:: len(LONG) + 1] == ["First words.", "Last words."]


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("<p></p>", ""), ("plain text", "plain text"), ("<p>cut off <b", "cut off <b"), ("</p></div><p>a</p>", "a"),
    ("<article><h1>T</h1><p>Words in a page that ends too soo", "T\n\nWords in a page that ends too soo")])
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_long_page_as_a_column(spark):
    html = "<article>" + "<p>One more paragraph.</p>" * 20_000 + "</article>"
    row = spark.createDataFrame([(html,), (None,)], "html string").select(extracted("html").alias("text")).collect()
    assert [len(r.text) for r in row] == [20_000 * 21 - 2, 0]
