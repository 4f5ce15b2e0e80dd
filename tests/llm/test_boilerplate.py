from pyspark.sql.functions import col

from shopmart.llm import boilerplate, web_pages
from tests.llm.corpus import make_documents_df, with_clashing_columns


def run_boilerplate_removal(spark, rows, **options):
    df = with_clashing_columns(make_documents_df(spark, rows))
    result = boilerplate.remove_site_boilerplate(
        df, col("source"), col("text"), **options
    )
    assert result.select("row.*").columns == df.columns
    return [
        (r.text, r.n_lines, r.n_dropped) for r in result.orderBy("row.doc_id").collect()
    ]


def test_line_frequency_threshold_applies_per_site(spark):
    small_site = [
        (n, f"own {n}\n\n footer\r\nend {n}\nfooter", "small") for n in range(3)
    ]
    large_site = [
        (10 + n, "footer" if n < 5 else f"own {n}", "large") for n in range(10)
    ]
    result = run_boilerplate_removal(
        spark, small_site + large_site, max_share=0.5, min_pages=2
    )
    assert result[:3] == [(f"own {n}\n\nend {n}", 5, 2) for n in range(3)]
    assert result[3:] == [(text, 1, 0) for _, text, _ in large_site]


def test_duplicate_lines_within_a_page_count_once(spark):
    text = "la\n" * 50_000
    assert run_boilerplate_removal(spark, [(1, text), (2, "other")], min_pages=2)[
        0
    ] == (text, 50_001, 0)


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (None, "menu\nx", "s"),
        (1, "menu", "s"),
        (1, "menu", "s"),
        (2, None, "s"),
        (3, "", "s"),
    ]
    rows += [(4, "menu", None)] * 3
    assert run_boilerplate_removal(spark, rows, min_pages=3) == [
        ("x", 2, 1),
        ("", 1, 1),
        ("", 1, 1),
        (None, 0, 0),
        ("", 1, 0),
        *[("menu", 1, 0)] * 3,
    ]
    assert run_boilerplate_removal(spark, []) == []


def test_extracts_host_and_visible_text(spark):
    html = '<title>T</title><script>a="</p>"</script><!-- <p>no --><P>1 < 2 <b>&amp;lt;</b><br/>z'
    rows = [
        ("https://me@WWW.Example.com:80/a?b=c@d", html),
        ("no host", "<style>x"),
        (None, None),
    ]
    pages = spark.createDataFrame(rows, "url string, html string")
    result = pages.select(
        web_pages.extract_host(col("url")), web_pages.extract_visible_text(col("html"))
    )
    assert result.collect() == [
        ("www.example.com", "T\n1 < 2 &lt;\nz"),
        (None, ""),
        (None, None),
    ]
