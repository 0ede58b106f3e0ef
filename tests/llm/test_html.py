import random
import time

from tabprep.llm import html_text


def page(rng, host, article="article", copies=None):
    """A made-up page: the article, with much around and inside it that is not."""
    words = lambda n: " ".join(rng.choice("sun &amp; rain over hills café&nbsp;bar 5 &lt; 6".split()) for _ in range(n))
    blocks = copies or [words(rng.randrange(3, 40)) for _ in range(rng.randrange(1, 6))]
    body = "".join(f"<p>{b}</p>" if i % 2 else f"<p>{b}<br>\n" for i, b in enumerate(blocks))
    html = f"""<!doctype html><html><head><title>{words(4)}</title><style>p {{}}</style></head><body>
      <header><h2>Site {host}</h2></header><nav><ul><li><a href="/a>b">{words(2)}</a><li>{words(1)}</ul></nav>
      <div class="cookie-notice">{words(9)}</div><script>var x = "</p><p>no";</script>
      <div id="page"><{article} class="text"><h1>Title {words(2)}</h1><!-- <p>no</p> -->{body}
      <div class="advert big">{words(30)}</div><form><p>{words(3)}</p><input></form></{article}>
      <div class="tip">Read all about us in our daily letter.</div></div>
      <section id="comments"><p>{words(60)}</p></section><aside><p>{words(50)}</p></aside><footer>{words(5)}"""
    return html, blocks


def test_articles_among_everything_else(spark):
    rng = random.Random(8)
    rows, expected = [], {}
    for i in range(120):
        html, blocks = page(rng, i % 3, "article" if i % 3 else "div")
        rows.append((i, f"https://U@Host{i % 3}.example:80/x{i}", html, "old"))
        expected[i] = [html_text.clean(b) for b in blocks]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(5)
    out = {r.page_id: r.text.split("\n\n") for r in html_text.extract_main_text(pages).collect()}
    for i, blocks in expected.items():
        assert out[i][0].startswith("Title ") and out[i][1:] == blocks, i


def test_article_text_whatever_its_attributes_mention(spark):
    kept = ['<h2 id="related-work">a</h2>', '<section id="search-algorithms"><p>b</p></section>',
            '<p>c <a href="/hidden-gems">d</a></p>', '<p title="the hidden truth">e</p>', '<p aria-hidden="false">f</p>',
            '<div class="reply-rates social-history">g</div>', "<p data-x='role=menu' title=class=ad>h</p>"]
    left_out = ['<p hidden>no</p>', '<p HIDDEN="">no</p>', '<div class="big Advert">no</div>', '<p role=search>no</p>',
                '<p style="color: red; display: none">no</p>']
    pages = spark.createDataFrame([(1, "http://a", f"<nav>no</nav><article>{''.join(kept + left_out)}</article>")],
                                  "page_id long, url string, html string")
    assert html_text.extract_main_text(pages).first().text.split("\n\n") == ["a", "b", "c d", "e", "f", "g", "h"]


def test_constant_nodes_are_template_wherever_they_stand(spark):
    """Also as paragraphs, headings, links, long texts or items of long lists, and on hosts with few pages."""
    menu = "".join(f'<li><a href="/{i}">Item <b>{i}</b></a></li>' for i in range(20))
    fixed = f"<h1>The Daily</h1><p>Read <i>all</i> about us.</p><ul>{menu}</ul><div>{'terms and conditions ' * 40}</div>"
    rows = [(f"http://{host}/{i}", f"<article>{fixed}<h1>Title {i}</h1><p>Text {i}</p><ul><li>Point {i}</ul>after {i}</article>")
            for host, n in (("few", 2), ("many", 30)) for i in range(n)]
    pages = spark.createDataFrame(rows, "url string, html string").repartition(3)
    for row in html_text.extract_main_text(pages).collect():
        i = row.url.split("/")[-1]
        assert row.text.split("\n\n") == [f"Title {i}", f"Text {i}", f"Point {i}", f"after {i}"]


def test_copies_of_one_page_keep_their_article(spark):
    rng = random.Random(9)
    html, blocks = page(rng, "copies")
    pages = spark.createDataFrame([(i, "http://c.example/", html) for i in range(30)], "page_id long, url string, html string")
    texts = {r.text for r in html_text.extract_main_text(pages).collect()}
    assert len(texts) == 1 and html_text.clean(blocks[0]) in texts.pop()


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "x", ""), (3, None, "just text &amp; more"), (4, "http://a", "<p>one<p>two <b>x</b>y<br/>z"),
            (5, "http://a", "<script>never closed <p>x"), (None, "http://b", "<div>" * 3000 + "deep"),
            (7, "http://b", "<p>" + "long " * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    out = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert out[1] == out[2] == out[5] == "" and out[3] == "just text & more"
    assert out[4] == "one\n\ntwo xy z" and out[None] == "deep" and len(out[7]) == 499_999
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def brute_force(left, right):
    """Nodes in the largest matching of two lists of trees, by trying every choice."""
    if not left or not right:
        return 0
    (a, *more_left), (b, *more_right) = left, right
    both = 1 + brute_force(a["c"], b["c"]) + brute_force(more_left, more_right) if a["l"] == b["l"] else 0
    return max(both, brute_force(more_left, right), brute_force(left, more_right))


def test_alignment_is_the_largest_matching():
    rng = random.Random(7)

    def tree(depth):
        return {"l": rng.choice("ab"), "c": [tree(depth - 1) for _ in range(rng.randrange(4))] if depth else []}

    def size(a, b, known):
        return sum(1 + size(a[i]["c"], b[j]["c"], known) for i, j in html_text.align(a, b, known)[1])

    for _ in range(400):
        left, right = ([tree(2) for _ in range(rng.randrange(5))] for _ in range(2))
        most = brute_force(left, right)
        assert html_text.align(left, right, {})[0] == most == size(left, right, {})


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "url string, html string").repartition(4)
    return {r.url: r.text for r in html_text.extract_main_text(pages).collect()}


def test_a_form_around_the_page_is_no_aside(spark):
    furniture = '<form id="all"><div id="top"><nav>Menu</nav></div>{}<form><p>Your name</p></form><footer>End</footer></form>'
    rows = [(f"http://site/{i}", furniture.format(f"<div class=text><p>Story {i}</p><p>More {i}</p></div>")) for i in range(8)]
    rows += [(f"http://plain/{i}", f"<form><div><p>Story {i}</p></div></form>") for i in range(8)]
    rows += [("http://login/", "<p>Welcome</p><form><p>Your name</p></form>")]
    out = texts(spark, rows)
    assert all(out[f"http://plain/{i}"] == f"Story {i}" for i in range(8)) and out["http://login/"] == "Welcome"
    assert all(out[f"http://site/{i}"].startswith(f"Story {i}\n\nMore {i}") for i in range(8))


def test_headers_of_pages_go_and_those_of_articles_stay(spark):
    out = texts(spark, [("http://lone/", "<header>My Site</header><article><header><h1>Title</h1></header><p>Text</p></article>"),
                        ("http://flat/", "<div><header>My Site</header><p>Text</p></div>")])
    assert out == {"http://lone/": "Title\n\nText", "http://flat/": "Text"}


def test_class_names_with_page_numbers_align(spark):
    rows = [(f"http://blog/{i}", f'<body class="page-{i}"><div class="row-{i}x"><article class="post-{i} post"><p>Join our club.</p>'
             f'<p class="css-{i:x}f0">Text {i}</p></article></div><div class="col-8">Side {i}</div><div class="col-4">b</div>')
            for i in range(400)]
    assert all(text == f"Text {url.split('/')[-1]}" for url, text in texts(spark, rows).items())
    wrapper = html_text.induce_wrappers(spark.createDataFrame(rows, "url string, html string")).first().wrapper
    assert wrapper.count('"l"') < 12


def test_odd_markup_takes_linear_time():
    """Deep pages that differ at every level, and quotes, comments and tags that are never closed."""
    began = time.perf_counter()
    deep = ["".join(f"<div class={c}><p>{c}</p><div>" for _ in range(95)) + f"<{tag}>x" for c, tag in (("a", "table"), ("a", "ul"))]
    left, right = (html_text.skeleton(html_text.parse(page)) for page in deep)
    html_text._absorb(left, right)
    for part in ('<a href="x>t ', "<a b=' ", "<! ", "<!-- ", "<a =  ", "<a '\"", "<p don't>it's "):
        html_text.parse(part * (1_000_000 // len(part)) + "'\"")
    assert time.perf_counter() - began < 30
    kept = html_text.parse("<p don't>it's <a title=\"a>b\" href=c>fine</a>")
    assert [text for _, text in html_text._blocks(kept)] == ["it's fine"]
