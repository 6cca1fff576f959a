"""Regular-expression readers for flat, machine-generated HTML tables.

The listing and index pages hold simple ``<table>`` markup, so tables, rows,
cells and links are cut out with Java regular expressions and array
lambdas.  Nested tables are not supported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.text import WHITESPACE_RUN

SITE_ROOT = "https://filings.example.org"

# Named and numeric entities decoded in cell text and links.
ENTITIES = (
    ("&nbsp;", " "), ("&#160;", " "), ("&lt;", "<"), ("&gt;", ">"),
    ("&quot;", '"'), ("&#34;", '"'), ("&#39;", "'"), ("&apos;", "'"), ("&amp;", "&"),
)


def table_with_class(html: Column, css_class: str) -> Column:
    """Inner HTML of the first ``<table>`` whose class list holds ``css_class``
    as a whole token; '' when there is none."""
    pat = (
        r"(?is)<table\b[^>]*?\bclass\s*=\s*[\"'](?:[^\"']*\s)?"
        + css_class
        + r"(?:\s[^\"']*)?[\"'][^>]*>(.*?)</table>"
    )
    return F.regexp_extract(html, pat, 1)


def rows(table_html: Column) -> Column:
    """Array of the inner HTML of each ``<tr>``."""
    return F.regexp_extract_all(table_html, F.lit(r"(?is)<tr\b[^>]*>(.*?)</tr>"), 1)


def cells(row_html: Column) -> Column:
    """Array of the inner HTML of each ``<td>``/``<th>`` of a row."""
    return F.regexp_extract_all(row_html, F.lit(r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>"), 1)


def decode_entities(c: Column) -> Column:
    for ent, ch in ENTITIES:
        c = F.replace(c, F.lit(ent), F.lit(ch))
    return c


def cell_text(cell_html: Column) -> Column:
    """Text of a cell: tags removed, entities decoded, white space trimmed."""
    t = decode_entities(F.regexp_replace(cell_html, r"<[^>]*>", ""))
    return F.regexp_replace(t, r"^" + WHITESPACE_RUN + r"|" + WHITESPACE_RUN + r"$", "")


def first_href(cell_html: Column) -> Column:
    """Decoded href of the first link in a cell, NULL when there is none."""
    h = F.regexp_extract(cell_html, r"(?is)<a\b[^>]*?\bhref\s*=\s*[\"']([^\"']*)[\"']", 1)
    return F.when(h != "", decode_entities(h))


def first_link_text(cell_html: Column) -> Column:
    """Text of the first link in a cell, NULL when there is none."""
    t = F.regexp_extract(cell_html, r"(?is)<a\b[^>]*>(.*?)</a>", 1)
    has = F.regexp_extract(cell_html, r"(?is)(<a\b)", 1) != ""
    return F.when(has, cell_text(t))


def site_url(href: Column, root: str = SITE_ROOT) -> Column:
    """Site-rooted hrefs get the site prefix; others pass through."""
    return F.when(href.startswith("/"), F.concat(F.lit(root), href)).otherwise(href)


def resolve_against(href: Column, page_url: Column, root: str = SITE_ROOT) -> Column:
    """'/'-rooted hrefs get the site root; absolute URLs pass; others are
    resolved against the directory of ``page_url``."""
    page_dir = F.regexp_extract(page_url, r"^(.*/)", 1)
    return (
        F.when(href.startswith("/"), F.concat(F.lit(root), href))
        .when(href.rlike(r"(?i)^[a-z][a-z0-9+.-]*://"), href)
        .otherwise(F.concat(page_dir, href))
    )
