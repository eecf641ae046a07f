"""HTML pages, scraped code tables and the boarding windows on rows built here and small tables."""

from datetime import datetime

from pyspark.sql import functions as F

from skyboard.plans import codes, render
from skyboard.sources.html_tables import page_table_rows


def test_html_escapes_and_one_document_per_key(spark):
    board = spark.createDataFrame(
        [("H1", 1, "A<1>", "x&y", None), ("H1", 2, "B", "plain", "https://e.example/?a=1&b=2"), ("H2", 1, "C", "c", None)],
        "hub string, position int, flight string, city string, flight_url string",
    )
    page = render.Page(
        title="Test", keys=("hub",), order=("position",), columns=(("Flight", "flight"), ("City", "city")),
        links={"flight": "flight_url"},
    )
    pages = {r.hub: r for r in render.render_pages(board, page, F.lit(datetime(2026, 3, 15, 15, 0)).cast("timestamp_ntz")).collect()}
    assert set(pages) == {"H1", "H2"} and pages["H1"].rows == 2
    html = pages["H1"].html
    assert "A&lt;1&gt;" in html and "x&amp;y" in html and "a=1&amp;b=2" in html
    assert html.index("A&lt;1&gt;") < html.index(">B<") and "Updated 03/15/2026 03:00 PM" in html


def test_table_rows_skip_header_and_th_cells():
    # Made-up page: a navbox, a sortable code table with a link, an entity and a short row.
    html = (
        '<table class="navbox"><tr><td>A</td><td>B</td><td>C</td><td>D</td></tr></table>'
        '<table class="wikitable sortable"><tr><th>IATA</th><th>ICAO</th></tr>'
        '<tr><td> UA\n</td><td>UAL</td><td><a href="/x">Port &amp; Air</a><sup>[1]</sup></td><td>PORT</td></tr>'
        "<tr><td>X</td><td>Y</td><td>Z</td></tr></table>"
    )
    rows = page_table_rows(html, "wikitable")
    assert rows[0] == (0, 0, [])
    assert rows[1] == (0, 1, ["UA", "UAL", "Port & Air[1]", "PORT"])
    assert rows[2] == (0, 2, ["X", "Y", "Z"])


def test_scraped_lookup_override_wins(spark, sf001):
    lookup = codes.scraped_airline_codes(spark, sf001)
    assert lookup.count() == lookup.select("IATA").distinct().count()
    n3 = lookup.filter(F.col("IATA") == "N3").collect()
    assert len(n3) == 1 and n3[0].source == "override" and n3[0].ICAO == "VOS"
    assert lookup.filter(F.col("IATA").contains("*") | (F.lower("ICAO") == "n/a")).count() == 0
