"""Main text of made-up pages: two hosts with templates of their own, single pages and odd rows."""

import numpy as np

from wardline.llm import page_text as pt

RNG = np.random.default_rng(11)


def sentence(n=12):
    return " ".join("".join(RNG.choice(list("abcdefghij"), 6)) for _ in range(n)) + "."


def news_page(paragraphs):
    """Semantic elements, a notice, a form and readers' comments; all texts are made up."""
    body = "".join(f"<p>{p} &amp; <b>more</b>\n  &eacute;nd</p>" for p in paragraphs)
    return (f"<html><head><title>{sentence(3)}</title><style>p > a {{}}</style></head><body class='home'><!-- <p>no</p> -->"
            f"<nav><ul><li><a href='/x'>Home</a></li></ul></nav><div class='cookie-notice'>{sentence()}</div><main id=m1><article>"
            f"<header><h1>{paragraphs[0]}</h1></header>{body}<script>var a = '</p><p>no';</script></article>"
            f"<section class=\"comments\"><article class='comment'><p>{sentence(30)}</p></article></section></main>"
            f"<aside>{sentence(20)}</aside><form><label>Mail</label><textarea>{sentence()}</textarea></form><footer>{sentence()}</footer></body></html>")


def plain_page(paragraphs):
    """No telling names: only the template shows what is the same on every page."""
    body = "".join(f"<div class=k9>{p}<br>tail</div>" for p in paragraphs)
    return (f"<body><div class=z1><a href=/>First</a> <a href=/b>Second</a></div><div class=z2><div class=k1>Always the same words</div>{body}</div>"
            f"<div class=z3>All rights kept</div>")


def test_templates_of_two_hosts(spark):
    rows, want = [], {}
    for i in range(12):
        texts = [sentence() for _ in range(1 + i % 4)]
        rows.append((i, f"http://News.example/{i}", news_page(texts), "x"))
        want[i] = "\n\n".join([texts[0], *(f"{t} & more énd" for t in texts)])
        rows.append((100 + i, f"https://plain.example/{i}?q", plain_page(texts), None))
        want[100 + i] = "\n\n".join(f"{t} tail" for t in texts)
    rows += [(200, None, news_page(["alone"]), "x"), (201, "no address", None, "x"), (202, "http://news.example/e", "", "x"),
             (203, "http://news.example/t", "just text &lt;here", "x"), (204, "http://one.example", "<p " + "a" * 9000, "x"), rows[0]]
    want |= {200: "alone\n\nalone & more énd", 201: "", 202: "", 203: "just text <here", 204: "<p " + "a" * 9000}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = pt.main_text(pages).collect()
    assert len(found) == len(rows)
    assert {r.page_id: r.text for r in found} == want
    assert all(r.n_chars == len(r.text) for r in found)
    assert pt.main_text(pages.limit(0)).count() == 0


def test_unclosed_markup():
    page = "<article><h1>A  title</h1><p><b>One<br>two<p>Three <a href='x>y'>four</a></article><footer>no"
    blocks, _ = pt.blocks_of(page)
    assert [b.text for b in blocks] == ["A title", "One two", "Three four", "no"] and blocks[2].linked == 4
