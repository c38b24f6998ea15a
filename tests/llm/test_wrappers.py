"""Main text of pages from made-up sites of different make, and the wrappers behind it."""

from __future__ import annotations

import random
import time

from wordtally.llm import wrappers as W


def _words(rng, n):
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def _article(rng, tag="p"):
    texts = [_words(rng, rng.randrange(5, 60)) for _ in range(rng.randrange(1, 7))]
    return texts, "".join(f"<{tag}>{t}</{tag}>" for t in texts)


def _marked(rng):
    """A site that marks its articles, with everything around them."""
    title, (texts, body) = _words(rng, 4), _article(rng)
    page = f"""<!doctype html><HTML><head><title>{title}</title><script>if (a<b) w("<p>no</p>")</script><style>p {{}}</style>
      <body class="has-sidebar no-comments"><header><h1>The Site</h1><a href=/>home</a></header><nav><ul><li><a href=x>News<li><a>Sport</ul></nav>
      <main><article class="post-{rng.randrange(99)}"><h1>{title}</h1>{body}<aside>See also</aside><form><label>Mail</label><input></form>
      <div class="share-buttons">Share</div></article><section id="comments"><article class="comment"><p>{_words(rng, 30)}</p></article></section></main>
      <footer>&copy; us</footer><div class="cookie-notice">We use cookies</div></body></html>"""
    return page, "\n\n".join([title, *texts])


def _unmarked(rng):
    """A site of plain boxes, whose names say nothing."""
    title, (texts, body) = _words(rng, 4), _article(rng)
    links = "".join(f"<a href='/{i}'>{_words(rng, 2)}</a> | " for i in range(rng.randrange(4, 9)))
    extra = f"<blockquote>{title} said</blockquote>" if rng.random() < 0.4 else ""
    page = f"""<body><div id=x1><div class=b7>{links}</div><div class=k2>Welcome to our pages, dear reader</div>
      <div class=t9><h1>{title}</h1>{body}{extra}</div><div class=q>Read us daily and tell your friends about it</div></div>"""
    return page, "\n\n".join([title, *texts, *([f"{title} said"] if extra else [])])


def test_articles_of_two_sites(spark):
    rng = random.Random(4)
    pages, expected = [], {}
    for i in range(60):
        site = i % 3 == 0
        page, text = (_marked if site else _unmarked)(rng)
        pages.append((i, f"https://me@{'A' if site else 'b'}.example:80/{i}", page, "x", 0))
        expected[i] = text
    table = spark.createDataFrame(pages, "page_id long, url string, html string, host string, text long").repartition(5)
    found = W.extract(table).collect()
    assert {r.page_id: r.text for r in found} == expected
    assert all(r.n_chars == len(r.text) and r.url == pages[r.page_id][1] for r in found)


def test_odd_pages(spark):
    cases = {
        None: "", "": "", "plain & simple &lt;text": "plain & simple <text",
        "<article><p>a&nbsp;&amp;\n b<b>c</b><br>d<p>caf&eacute; <!-- <p>no --> 3 < 4": "a & bc d\n\ncafé 3 < 4",
        "<article><table><tr><td>1<td>2<tr><td>3</table><ul><li>x<li>y</ul></article>z": "1\n\n2\n\n3\n\nx\n\ny",
        '<article title="a > b" data-x=\'"\'><p hidden>no</p><p style="display: none">no</p>yes': "yes",
        "<article></article><div>around</div>": "", "<form><h1>All in a form</h1><p>text</p></form>": "All in a form\n\ntext",
        "<script>never closed <p>x": "", "<p>one</div></p>two</article>": "one\n\ntwo", '<p class="unclosed>x': "x",
        "<div>" * 3000 + "deep": "deep",
    }
    rows = [(i, url, page) for i, page in enumerate(cases) for url in (None, "no host", f"http://h{i}.example/")]
    found = W.extract(spark.createDataFrame(rows * 2, "page_id long, url string, html string")).collect()
    assert len(found) == 2 * len(rows)
    wanted = list(cases.values())
    assert {(r.page_id, r.text) for r in found} == set(enumerate(wanted))
    assert W.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_alignment_finds_optional_and_repeated_groups_and_slots():
    pages = ["<h1>a</h1><p>x</p><p>y</p><div>same</div>", "<h1>b</h1><p>z</p><ul><li>1</ul><div>same</div>", "<h1>c</h1><h2>q</h2><p>z</p><h2>q</h2><p>w</p><div>same</div>"]
    wrapper = W.wrapper_of(pages[0])
    assert W.expression(wrapper) == '<h1>"</h1>(<p>#</p>)+<div>"</div>'
    for page in pages[1:]:
        W.join(wrapper, W.wrapper_of(page))
    assert W.expression(wrapper) == '<h1>#</h1>(<p>#</p> <h2>"</h2>)+(<ul><li>"</li></ul>)?<div>"</div>'


def test_hostile_markup_takes_no_longer_than_its_length():
    start = time.monotonic()
    for part in ('<a b="', "<p <p", "<!-", "</", "<div class='x", "<b =", "<script>", "&", "<li><ul>"):
        W.main_text(part * 10_000, W.Reading())
    assert time.monotonic() - start < 60
