"""Finding, choosing and summarising filings on small built pages and rows."""

import datetime as dt

from riskloom.functions import html as hx
from riskloom.operators import catalog

NOON = dt.datetime(2024, 1, 5, 12)
# Made-up pages with the layout of filing listings and filing indexes.
LISTING = """<a href="/cgi?CIK=0000012345&x=1">company</a><table class="tableFile2">
<tr><th>Form</th><th>Link</th><th>Text</th><th>Date</th></tr>
<tr><td>10-K/A</td><td><a href="/d/amended-index.htm">Documents</a></td><td>a</td><td>2020-05-01</td></tr>
<tr><td>10-K</td><td>no link</td><td>a</td><td>2020-04-01</td></tr>
<tr><td>10-K</td><td>short</td></tr>
<tr><td>10-K</td><td><a href="/d/first-index.htm">Documents</a></td><td>a</td><td>2020-03-01</td></tr>
<tr><td>10-K</td><td><a href="/d/second-index.htm">Documents</a></td><td>a</td><td>2020-02-01</td></tr>
<tr><td>10-K</td><td><a href="/d/older-index.htm">Documents</a></td><td>a</td><td>2019-02-01</td></tr></table>"""


def index_page(*rows):
    cells = "".join(f'<tr><td>1</td><td>x</td><td><a href="{href}">{text}</a></td><td>{kind}</td><td>9</td></tr>' for href, text, kind in rows)
    return f'<table class="tableFile">{cells}</table>'


def test_listing_rows_are_annual_reports_of_the_year(spark):
    pages = spark.createDataFrame([(1, " aaa", 2020, NOON, LISTING), (2, "BBB", 2020, NOON, "<p>nothing</p>"), (3, "CCC", 2020, NOON, None)],
                                  "page_id long, ticker string, year int, fetched_at timestamp, html string")
    got = [(r.page_id, r.ticker, r.position, r.filing_date, r.index_url) for r in catalog.listing_filing_rows(pages).orderBy("position").collect()]
    assert got == [
        (1, "AAA", 0, dt.date(2020, 3, 1), hx.SITE_ROOT + "/d/first-index.htm"),
        (1, "AAA", 1, dt.date(2020, 2, 1), hx.SITE_ROOT + "/d/second-index.htm"),
    ]


def test_primary_document_is_the_first_page_of_the_form(spark):
    base = hx.SITE_ROOT + "/d/"
    pages = {
        "rooted-index.htm": (index_page(("/d/a.pdf", "a.pdf", "10-K"), ("/d/a.htm", "A.HTM", "10-K"), ("/d/b.htm", "b.htm", "10-K")), base + "a.htm", False),
        "inline-index.htm": (index_page(("/ix?doc=/d/a.htm", "a.htm", "10-K")), hx.SITE_ROOT + "/ix?doc=/d/a.htm", True),
        "near-index.htm": (index_page(("c.htm", "c.htm", "10-K")), base + "c.htm", False),
        "other-index.htm": (index_page(("/d/a.htm", "a.htm", "EX-1")), base + "other-index.htm", False),
        "other-index.txt": (index_page(("/d/a.htm", "a.htm", "EX-1")), None, None),
    }
    rows = [(i, base + name, NOON, page[0]) for i, (name, page) in enumerate(pages.items())]
    # An earlier version of a page doesn't count.
    rows.append((9, base + "near-index.htm", NOON - dt.timedelta(days=1), index_page(("/d/old.htm", "old.htm", "10-K"))))
    got = catalog.primary_document(spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, html string")).collect()
    assert {r.url: (r.document_url, r.xbrl_compliant) for r in got} == {base + name: page[1:] for name, page in pages.items()}
    assert len(got) == len(pages)


def test_search_hits_go_before_listed_filings(spark):
    day = dt.date(2020, 3, 1)
    grid = spark.createDataFrame([(t, 2020) for t in ("HIT", "NOCIK", "LIST", "NONE")], "ticker string, year int")
    hits = spark.createDataFrame([("HIT", 2020, 0, "0001-20-7", "0042", day), ("HIT", 2020, 1, "0001-20-6", "0042", day), ("NOCIK", 2020, 0, "0001-20-8", "", day)],
                                 "ticker string, requested_year int, position int, accession_no string, cik string, filing_date date")
    listed = [("HIT", 1, 0, "u1", NOON), ("NOCIK", 2, 0, "u2", NOON), ("LIST", 3, 0, "old", NOON), ("LIST", 4, 0, "new", NOON), ("LIST", 4, 1, "next", NOON)]
    rows = spark.createDataFrame([(t, 2020, page, at, day, url, seen) for t, page, at, url, seen in listed],
                                 "ticker string, year int, page_id long, position int, filing_date date, index_url string, fetched_at timestamp")
    ciks = spark.createDataFrame([("LIST", 2020, "0000000007")], "ticker string, year int, cik string")
    documents = spark.createDataFrame([("new", "x/ix?doc=/a.htm")], "url string, document_url string")
    got = {r.ticker: (r.method, r.accession_no, r.cik, r.index_url, r.document_url, r.xbrl_compliant) for r in catalog.filing_catalog(grid, hits, rows, ciks, documents).collect()}
    assert got == {
        "HIT": ("api", "0001-20-7", "0042", hx.SITE_ROOT + "/Archives/edgar/data/42/0001207/0001-20-7-index.htm", None, None),
        "NOCIK": ("api", "0001-20-8", "", None, None, None),
        "LIST": ("scraping", None, "0000000007", "new", "x/ix?doc=/a.htm", True),
        "NONE": (None, None, None, None, None, None),
    }


def test_status_names_the_first_stage_that_failed(spark):
    stages = ["no filing", "no index url", "no index page", "no document url", "no section", "no sentences", None]
    filed = [("T%d" % i, 2020, "7", "api" if i > 0 else None, f"i{i}" if i > 1 else None, f"d{i}" if i > 3 else None, False if i > 3 else None) for i in range(7)]
    found = spark.createDataFrame(filed, "ticker string, year int, cik string, method string, index_url string, document_url string, xbrl_compliant boolean")
    pages = spark.createDataFrame([(f"i{i}",) for i in (3, 4, 5, 6, 6)], "url string")
    accepted = spark.createDataFrame([("d4", False), ("d5", True), ("d6", True)], "document_url string, accepted boolean")
    counts = spark.createDataFrame([("T4", 2020, 3), ("T6", 2020, 12)], "ticker string, year int, sentences long")
    status = catalog.filing_status(found, pages, accepted, counts)
    got = status.orderBy("ticker").collect()
    assert [r.error for r in got] == stages
    assert [r.status for r in got] == ["failed"] * 6 + ["success"]
    assert [r.sentences for r in got] == [0] * 6 + [12]


def test_run_summaries_count_years_and_companies(spark):
    rows = [("AAA", 2021, "success", "api", 10), ("AAA", 2020, "success", "scraping", 5), ("AAA", 2019, "failed", None, 0), ("BBB", 2020, "failed", "api", 0), ("CCC", 2020, "success", "api", 1)]
    status = spark.createDataFrame(rows, "ticker string, year int, status string, method string, sentences long")
    summary = catalog.company_run_summary(status, NOON)
    a, b, _ = summary.orderBy("ticker").collect()
    assert (a.status, a.years_requested, a.years_processed_successfully, a.total_sentences_success) == ("success", 3, 2, 15)
    assert (a.years_covered_success, a.methods_used, a.analysis_performed) == ([2020, 2021], {2020: "scraping", 2021: "api"}, True)
    assert (b.status, b.years_covered_success, b.methods_used, b.analysis_performed, b.total_sentences_success) == ("failed", [], {}, False, 0)
    assert tuple(catalog.batch_run_summary(summary).first()) == (3, 2, 66.7, 5, 3, 60.0, 16)
    assert tuple(catalog.batch_run_summary(summary.limit(0)).first()) == (0, 0, 0.0, 0, 0, 0.0, 0)
