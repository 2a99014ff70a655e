"""Tests for HTML text extraction and boilerplate removal, using synthetic pages."""

import html
import re

from starsift.llm import jobs, templates
from tests.llm.corpora import generate_text, add_conflicting_columns
from tests.support import make_df, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"

STANDALONE_PAGE_CASES = {
    None: "",
    "": "",
    "just text, 1 < 2 & more": "just text, 1 < 2 & more",
    "<p>a &amp;lt; &#233;&#x41;&copy;\n\t b&nbsp;</p><p> </p>": "a &lt; éA© b",
    "<p>un<b>bro</b>ken<br>next<P>third</i></div>": "unbroken\nnext\nthird",
    '<title>t</title><script>"</p><p>"</script><style>p{}</style><!-- <p>x -->kept': "kept",
    '<p title="a > b">one</p><script>never closed': "one",
    "<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>": "one\ntwo\na\nb\nc",
    "<nav>menu</nav><div class='cookie-notice'>agree</div><footer>end</footer>": "",
    """<header><h1>Site</h1></header><div class="page has-sidebar"><article><header><h1>Title</h1>
    </header><p>Body with <a href="/">a link</a>.<span class="ad">buy</span><div id="adSlot">buy
    </div><p hidden>unseen<p>More body.<form><label>Mail</label><button>Go</button></form><section
    class="comments"><article><p>A comment far longer than the whole story above it.</article>
    </section></article><aside>tags</aside></div>""": "Title\nBody with a link.\nMore body.",
    """<form><div><a href="/">Home</a> <a href="/b">News</a></div><div><h1>Title</h1><div><p>The
    first paragraph.<p>The second one.</div></div><div>Leave a remark</div></form>""": (
        "Title\nThe first paragraph.\nThe second one."
    ),
    "<div>" * 5000 + "deep" + "<b>" * 5000: "deep",
    "<p>" + "word " * 200_000: "word " * 199_999 + "word",
}


def make_nonsemantic_html(article, notice):
    return f"<div><div>{notice}</div><div>{article}<div>Try our tea, {notice[:6]}</div></div></div>"


def run_text_extraction(spark, rows):
    extracted_df = templates.extract_text(
        add_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows).repartition(3))
    )
    return collect_sorted_tuples(extracted_df, "page_id", "text", "n_template_blocks")


def test_page_texts_job_extracts_article_blocks(spark, data_dir):
    expected = []
    for page_id, url, page_html in collect_sorted_tuples(
        spark.read.parquet(f"{data_dir}/pages.parquet")
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.S)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        expected.append((page_id, url, text, len(text)))
    extracted_df = jobs.page_texts(spark, data_dir)
    assert (
        collect_sorted_tuples(extracted_df, "page_id", "url", "text", "n_chars")
        == expected
    )


def test_pages_without_host_are_cleaned_using_markup_only(spark):
    rows = [
        (i, [None, "no host"][i % 2], page_html)
        for i, page_html in enumerate(STANDALONE_PAGE_CASES)
    ]
    actual = run_text_extraction(spark, [*rows, rows[2], (None, None, "no id")])
    assert [text for _, text, _ in actual] == list(STANDALONE_PAGE_CASES.values())


def test_removes_recurring_subtrees_per_host(spark):
    notices = [generate_text(100 + i, 60) for i in range(3)]
    articles = [
        f"<p>{generate_text(i, 90)}</p><p>{'Said often.' if i < 6 else i}</p>"
        for i in range(12)
    ]
    pages = [
        make_nonsemantic_html(article, notices[i % 3])
        for i, article in enumerate(articles)
    ]
    rows = [
        (i, f"http://Big.example/{i}", page_html) for i, page_html in enumerate(pages)
    ]
    rows.append((12, "https://small.example/", rows[0][2]))
    actual = run_text_extraction(spark, rows)
    assert actual[:12] == [
        (i, re.sub("</p><p>", "\n", articles[i])[3:-4], 2) for i in range(12)
    ]
    assert actual[12][1].startswith(notices[0]) and actual[12][2] == 0


def test_removes_sitewide_boilerplate_but_preserves_duplicate_pages(spark):
    render_page = (
        "<article><p>{}</p><p>Follow us!</p></article><div>visit {}</div>".format
    )
    rows = [
        (i, "http://site.example/", render_page(generate_text(i, 5), i))
        for i in range(6)
    ]
    rows += [
        (6 + i, "http://mirror.example/", render_page("The one story.", i))
        for i in range(6)
    ]
    expected = [generate_text(i, 5) for i in range(6)] + [
        "The one story.\nFollow us!"
    ] * 6
    assert [text for _, text, _ in run_text_extraction(spark, rows)] == expected
