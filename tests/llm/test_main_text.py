"""Main texts of pages that the tests build, whole and broken ones. All pages are made up for the test."""

import pytest

from markbook.llm.jobs import main_texts
from markbook.llm.main_text import extract_main_text, main_text
from markbook.session import new_folder

MENU = "<nav><ul><li><a href=/a>Home</a><li><a href=/b>News, sport</a></ul></nav>"
FOOT = "<footer>&copy; The paper, all rights reserved, since 1900</footer>"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        (" \n", ""),
        ("no markup,  at\nall", "no markup, at all"),
        ("<p>one<p>two", "one\ntwo"),
        (f"{MENU}{FOOT}", ""),
        (f"<title>T</title><header>Site</header>{MENU}<article><h1>T</h1><p>a &lt; b&amp;&eacute;<br>c</p><p>Be.</p></article>{FOOT}", "T\na < b&é c\nBe."),
        # Parts that no tag gives away, but their names do.
        ("<div class='content has-sidebar'><p>x</p></div><div id=mainMenu>m</div><div class='left sidebar'>s</div><div class=cookie-notice>n</div>", "x"),
        ("<article><header><h2>T</h2>by me</header><p>x <span class=ad>an <span>ad</span>!</span>y</p><div class=comments><p>good, good, good</div></article>", "T\nx y"),
        # The best of several parts, with those beside it that look alike.
        ("<h1>T</h1><section><p>long, long, long, long</section><section><p>s</section><div><a href=1>more, and, more, and, more</a></div>", "T\nlong, long, long, long\ns"),
        ("<ul><li><a href=1>a</a><li><a href=2>b</a><li><a href=3>c</a></ul><p>text", "text"),
        # Forms go, unless the page puts everything in one.
        ("<article><p>x</p><form><p>Your name, please</p><input></form></article>", "x"),
        ("<form><h1>T</h1><p>x</p><select><option>o</select></form>", "T\nx"),
        ("<article><ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>1<td>2</table>end</article>", "a\nb\nc\n1\n2\nend"),
        # Scripts, and pages that break off anywhere.
        ("<article><script>if (a<b) x = '<p>no</p>'</script><style>p{}</style><p>x</p></article>", "x"),
        ("<article><p>x</p><!-- <p>no</p>", "x"),
        ("<article><p>x</p><p class='y", "x"),
        ("<article><p>x</p></artic", "x"),
        ("<article><p>x</p><script>var no", "x"),
    ],
)
def test_pages(html, text):
    assert main_text(html) == text


def test_long_and_deep_pages_stay_whole():
    words = ", ".join(map(str, range(200_000)))
    assert main_text(f"<body><div><p>{words}</p></div>{MENU}") == words
    assert main_text("<div>" * 5000 + "<p>deep") == "deep"


def test_tables_with_clashing_columns_and_none(spark):
    rows = [(1, "<p>a</p>", "old", None), (1, "<p>a</p>", "old", None), (None, None, None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, n_chars string")
    assert sorted(map(tuple, extract_main_text(pages).select("page_id", "text", "n_chars").collect()), key=str) == [(1, "a", None), (1, "a", None), (None, "", "x")]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_job_counts_characters(spark):
    folder = new_folder(spark, "test-pages")
    spark.createDataFrame([(1, "u", "<p>é🙂 x"), (2, None, None)], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    assert sorted(map(tuple, main_texts(spark, folder).collect())) == [(1, "u", "é🙂 x", 4), (2, None, "", 0)]
