"""Article extraction on the crawled pages' own layout, on other layouts, and on broken markup."""

import html
import re

from alertlake.llm.html_text import LABELLED_BLOCKS, extract_articles, grow_tree, main_text, page_articles

TREE = grow_tree(LABELLED_BLOCKS)


def between_article_tags(page):
    inner = re.sub(r"(?s)^.*?<article>|</article>.*$", "", page)
    inner = re.sub(r"<[^>]*$", "", inner)
    blocks = [" ".join(html.unescape(re.sub(r"<(?!br)[^>]*>", "", b).replace("<br>", " ")).split())
              for b in re.split(r"</?(?:p|h1)>", inner)]
    return "\n\n".join(b for b in blocks if b)


def test_pages(spark, docs_folder, odd_folder):
    for folder in docs_folder, odd_folder:
        pages = {r.page_id: r for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
        got = page_articles(spark, folder).collect()
        assert len(got) == len(pages)
        for r in got:
            assert r.text == (between_article_tags(pages[r.page_id].html) if pages[r.page_id].html else "")
            assert (r.url, r.n_chars) == (pages[r.page_id].url, len(r.text))


def test_surroundings_go():
    long = "This is a sentence of the article with quite a few words in it. " * 4
    page = f"""<html><body class="has-sidebar"><header><h1>Site name</h1></header><div id="cookie-notice"><p>{long}</p></div>
      <ul class=menu><li><a href=/>Home</a><li><a href=/b>More</a></ul>
      <main><header><h1>Title &amp; more</h1></header><p>First {long}<p>Second<br>line&nbsp;&lt;b&gt; <a href=x>link</a>
      and more<aside>Aside {long}</aside><form><p>{long}</p></form><table><tr><td>cell</td></tr></table></main>
      <section class="comments"><p>Reader: {long}</p></section><script>if (a < b) "</p>"</script><footer>Imprint</footer>"""
    assert main_text(page, TREE).split("\n\n") == [
        "Title & more", "First " + long.strip(), "Second line <b> link and more", "cell"]


def test_article_tags_outrank_their_names():
    for names in "post category-social", "post comments-open", "tag-search ad":
        for tag in "article", "main":
            assert main_text(f'<div class="ad">Buy</div><{tag} class="{names}"><p>Some words.</p></{tag}>', TREE) == "Some words."
    page = '<article class="post"><p>Some words.</p><article class="comment"><p>A reader.</p></article></article>'
    assert main_text(page, TREE) == "Some words."


def test_names_never_empty_a_page():
    """Elements that hold the article are no surroundings, whatever they are called."""
    text = "These are the words of a whole article, which is all that the page has to say. " * 3
    for start in ('<div class="post category-social"><h1>A title</h1><p>', '<div class="site-content sidebar-right"><article><h1>A title</h1><p>',
                  '<form id="aspnetForm"><article><h1>A title</h1><p>', '<div class="comments-open footer-dark"><h1>A title</h1><p>'):
        page = f'<nav><ul><li><a href=/>Home</a><li><a href=/b>More</a></ul></nav>{start}{text}</p></div><footer>Imprint</footer>'
        assert main_text(page, TREE) == "A title\n\n" + text.strip(), start
    # A teaser in a real sidebar, and comments that are longer than the article.
    page = f'<article><p>{text}</p></article><aside><article><p>Teaser</p></article></aside><div class="comments"><p>{text * 4}</p></div>'
    assert main_text(page, TREE) == text.strip()


def test_content_decides_on_pages_with_regions():
    """The same place in a page with menus and a footer: words and links make the difference."""
    long = "These are words of a text that goes on for quite a while and links to nothing. " * 3
    around = lambda part: f'<nav><a href=/>Home</a></nav><div>{long}</div><div class="social">{part}</div><div>{long}</div><footer>Imprint</footer>'
    kept = lambda part: len(main_text(around(part), TREE).split("\n\n")) == 3
    assert kept(long) and not kept(f"<a href=/x>{long}</a>") and not kept("<a href=/x>Share</a>")
    plain = lambda part: f"<nav><a href=/>Home</a></nav><div>{long}</div><div>{part}</div><div><a href=/n>Next</a></div><footer>Imprint</footer>"
    assert len(main_text(plain(long), TREE)) > len(main_text(plain("Two words"), TREE)) == len(main_text(plain(f"<a href=/>{long}</a>"), TREE))


def test_links_inside_an_article_stay():
    long = "This is a sentence of the article with quite a few words in it. " * 4
    page = f'''<nav><a href=/>Home</a></nav><article><h1><a href=/1>Title of it</a></h1><p>{long}</p><h2><a href=#s>Section</a></h2>
      <p>{long}</p><h2>References</h2><ol><li><a href=/r>Smith, a study of words</a>, 2010<li><a href=/q>Jones</a></ol></article>'''
    assert main_text(page, TREE).split("\n\n") == [
        "Title of it", long.strip(), "Section", long.strip(), "References", "Smith, a study of words, 2010", "Jones"]


def test_unmarked_page():
    long = "These are the words of a plain old page that marks nothing at all. " * 5
    page = f"<div><a href=1>One</a> <a href=2>Two</a></div><div>{long}</div><div>{long}</div><div><a href=3>Next</a></div>"
    assert main_text(page, TREE) == "\n\n".join([long.strip()] * 2)


def test_broken_markup():
    for page in ["", "<", "<p", "<article><p>a < b && c <", "<!-- open", "<script>x", "<a 'b", "</p></article>", "<article>" * 5000,
                 "<article><p title='a>b'>x", "<p>" + "<a \"" * 5000]:
        assert isinstance(main_text(page, TREE), str)
    assert main_text("<article><p>a < b && c &am", TREE) == "a < b && c &am"


def test_rows(spark):
    rows = [(1, None, None, 3), (None, "u", "<article>x</article>", 3), (2, "u", "<article>" + "<p>word" * 50_000, 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    assert sorted((r.page_id or 0, r.n_chars) for r in extract_articles(pages).collect()) == [(0, 1), (1, 0), (2, 50_000 * 6 - 2)]
    assert extract_articles(pages.limit(0)).count() == 0
