"""Main texts of made-up pages in layouts without an article tag, through the job."""

from __future__ import annotations

from lakeshore.llm import html_text

FIRST = "We walked along the river until the evening came and the lamps were lit. " * 2
LAST = "They found the letter after the winter, in a garden near the market. " * 2
PAGE = """<html><head><title>Own</title><script>var a = "<p>no</p>";</script></head><body><nav><a href="/">Home</a> <a href="/b">About us</a></nav>
{open}<h1>The old &amp; new bridge</h1><p>{first}</p><ul><li>two boats</li><li>one\n  lamp</li></ul><p>{last}</p><p>The end.</p>{close}
<div class="comments"><p>I don't agree with this at all. Where did you read that?</p></div><footer>© 2024 Us</footer></body></html>"""


def test_pages_without_an_article_keep_their_short_blocks(spark, tmp_path):
    layouts = [("<main>", "</main>"), ('<div class="post-content">', "</div>"), ("<div>", "</div>")]
    rows = [(i, f"u{i}", PAGE.format(open=a, close=b, first=FIRST, last=LAST)) for i, (a, b) in enumerate(layouts)]
    rows += [(10, None, None), (11, "u", ""), (12, "u", "<p>"), (0, "u0", rows[0][2])]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = html_text.main_texts(spark, str(tmp_path)).collect()
    text = "\n\n".join(["The old & new bridge", FIRST.strip(), "two boats", "one lamp", LAST.strip(), "The end."])
    assert sorted((r["page_id"], r["text"], r["n_chars"]) for r in found) == sorted(
        [(i, text, len(text)) for i in (0, 0, 1, 2)] + [(i, "", 0) for i in (10, 11, 12)]
    )
