"""Main texts of pages whose layouts are made up for the test."""

from larder.llm.article import main_texts
from larder.llm.dom import candidates, merge, read_page, slots, tree, written

WORDS = "amber birch cedar delta ember flint grove heath inlet jetty knoll larch".split()


def sentence(i, n=9):
    return " ".join(WORDS[(i * 7 + k * (i + 3)) % len(WORDS)] for k in range(n)) + f" {i}."


def marked_page(i):
    """A page whose elements say what they are."""
    want = f"Title {i} {sentence(i)} Fish & chips – {sentence(i + 100)} one {i} two {i}"
    html = (f"<!DOCTYPE html><html><head><title>no</title><style>p{{}}</style><script>var t='<p>no</p>'</script></head><body class='no-sidebar'>"
            f"<header>Site <b>{i}</b></header><nav><ul><li><a href='/'>{sentence(i)}</a></ul></nav><!-- <p>no</p> -->"
            f"<main><article class=\"post\"><header><h1>Title {i}</h1></header><p>{sentence(i)}<p><b>Fish &amp;\n chips</b> &#8211;<br>{sentence(i + 100)}"
            f"<div class='ad-slot'>Buy {i}</div><ul><li>one {i}<li>two {i}</ul></article>"
            f"<section id=comments><p>{sentence(i + 50)}</p></section></main>"
            f"<form><p>Mail<input></form><aside>{sentence(i)}</aside><footer>&copy; {i}")
    return html, want


def plain_page(i):
    """A page of nothing but div and p: only other pages of the host tell template from content."""
    body = "".join(f"<p>{sentence(i * 10 + k)}</p>" for k in range(1 + i % 4))
    links = "".join(f"<span><a href=/{k}>{WORDS[(i + k) % 12]} {i}</a></span> " for k in range(5))
    promo = "<div><div><p>Autumn sale</p></div></div>" if i % 3 else ""
    html = f"<div><p>The Daily Page</p></div>{promo}<div><div>{links}</div></div><div><h1>Head {i}</h1>{body}<p>All rights reserved, ask before copying.</p></div>"
    return html, " ".join([f"Head {i}", *(sentence(i * 10 + k) for k in range(1 + i % 4))])


def test_pages_of_two_hosts(spark):
    rows, want = [], {}
    for i in range(24):
        for host, page in (("a.example", marked_page), ("B.example:80", plain_page)):
            html, text = page(i)
            want[len(rows)] = text
            rows.append((len(rows), f"https://{host}/{i}?x=//c/", html, "clash"))
    deep = "<div>" * 3000 + "deep text" + "</div>" * 3000
    odd = [None, "", "just text", "a < b &amp; c", "<p>open <b", "</p></div>x", "<article></article>", deep, "<p>" + "long " * 200_000, "<td>c1<td>c2<tr><td>c3"]
    texts = ["", "", "just text", "a < b & c", "open <b", "x", "", "deep text", ("long " * 200_000).strip(), "c1 c2 c3"]
    for html, text in zip(odd, texts):
        want[len(rows)] = text
        rows.append((len(rows), None, html, "clash"))
    rows += [rows[1], rows[1], (None, rows[0][1], rows[0][2], None)]
    want[None] = want[0]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(4)
    got = main_texts(pages).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.text, r.n_chars) == (want[r.page_id], len(want[r.page_id])), r.page_id
    assert main_texts(pages.limit(0)).collect() == []


def test_copies_are_not_a_template(spark):
    html, text = plain_page(3)
    pages = spark.createDataFrame([(i, "http://c/", html.replace("reserved", f"reserved{i}")) for i in range(30)], "page_id long, url string, html string")
    assert all(text in r.text for r in main_texts(pages).collect())


def test_alignment_keeps_what_each_page_has():
    pages = [read_page(f"<div>{x}</div>")[0] for x in ("<p>1</p>", "<h1>1</h1><p>2</p><p>3</p>", "<p>1</p><ul><li>2</ul>", "<h1>1</h1><table><tr><td>2</table><p>3</p>")]
    whole = tree(pages[0])
    for page in pages[1:]:
        merge(whole, tree(page))
    text = written(whole)
    assert text == "0# 1div 2h1 2table 3tr 4td 2p 2ul 3li"
    for page in pages:
        paired = slots(tree(text), tree(page))
        labels = [line.lstrip("0123456789") for line in text.split()]
        assert [labels[paired[i]] for i in range(len(page.split()))] == [line.lstrip("0123456789") for line in page.split()]
    assert candidates("0# 1nav! 2p 1article 2p 1p") == [(False, False), (False, False), (False, False), (True, True), (True, True), (False, False)]
