"""Column expressions for section text: cleaning, splitting, flags, keywords.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java's (?U)\s covers Unicode white space incl. no-break spaces; U+001C-U+001F
# are added so the class equals Python's str.isspace().
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"
# Control characters deleted after white space is collapsed.
CONTROL_CHARS = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f]"
# Page-break heading removed from extracted sections, in any case.
TABLE_OF_CONTENTS = r"(?iu)table of contents"
# A sentence ends at a space that follows '.', '!' or '?'.
SENTENCE_BREAK = r"(?<=[.!?]) +"
# Words are maximal runs of letters, digits and underscore.
WORD = r"[\p{L}\p{N}_]+"

# Keyword lexicon matched as whole lower-cased words.
RISK_LEXICON = (
    "adverse", "breach", "competitive", "compliance", "cybersecurity", "debt", "decline",
    "delay", "disruption", "downturn", "economic", "failure", "fluctuation", "inflationary",
    "lawsuit", "liability", "litigation", "negative", "pandemic", "recession", "regulatory",
    "risk", "shortage", "uncertainty", "volatility",
)
# Uncertainty terms matched as lower-cased substrings.
UNCERTAINTY_TERMS = ("could", "may", "might", "potential", "uncertain", "adverse")
# Risk term matched as a lower-cased substring.
RISK_TERM = "risk"

MIN_PARAGRAPH_CHARS = 50
MIN_SENTENCE_CHARS = 10


def collapse_whitespace(c: Column) -> Column:
    """Every run of Unicode white space becomes one space; ends are trimmed."""
    return F.trim(F.regexp_replace(c, WHITESPACE_RUN, " "))


def is_blank(c: Column) -> Column:
    """True for NULL or a string of white space only."""
    return F.coalesce(F.length(F.regexp_replace(c, WHITESPACE_RUN, "")) == 0, F.lit(True))


def clean_section_text(c: Column) -> Column:
    """Cleaned section text: NULL to '', white space collapsed and trimmed,
    'table of contents' deleted, then control characters deleted.

    Deletions run after collapsing, so they can leave double spaces.
    """
    t = collapse_whitespace(F.coalesce(c, F.lit("")))
    t = F.regexp_replace(t, TABLE_OF_CONTENTS, "")
    return F.regexp_replace(t, CONTROL_CHARS, "")


def paragraphs(cleaned: Column, min_chars: int = MIN_PARAGRAPH_CHARS) -> Column:
    """Array of kept paragraphs of cleaned text.

    Cleaning has removed every line break, so the whole text is paragraph 0,
    kept when longer than ``min_chars`` after trimming.
    """
    p = F.trim(cleaned)
    return F.when(F.length(p) > min_chars, F.array(p)).otherwise(F.array().cast("array<string>"))


def split_paragraphs_keep_breaks(raw: Column, min_chars: int = MIN_PARAGRAPH_CHARS) -> Column:
    """Paragraphs split at blank lines before cleaning (the ``keep_paragraphs`` mode)."""
    parts = F.split(F.coalesce(raw, F.lit("")), r"\n[ \t\r\x0b\x0c]*\n")
    cleaned = F.transform(parts, lambda x: F.trim(clean_section_text(x)))
    return F.filter(cleaned, lambda x: F.length(x) > min_chars)


def sentences(paragraph: Column, min_chars: int = MIN_SENTENCE_CHARS) -> Column:
    """Array of kept sentences of one paragraph, trimmed, longer than ``min_chars``.

    Filtering happens before numbering, so sentence indexes have no gaps.
    """
    parts = F.transform(F.split(paragraph, SENTENCE_BREAK), lambda x: F.trim(x))
    return F.filter(parts, lambda x: F.length(x) > min_chars)


def word_count(s: Column) -> Column:
    """Number of space-separated non-empty tokens."""
    return F.coalesce(F.regexp_count(s, F.lit(r"[^ ]+")), F.lit(0)).cast("int")


def contains_any(s: Column, terms) -> Column:
    low = F.lower(s)
    out = None
    for t in terms:
        e = low.contains(t)
        out = e if out is None else (out | e)
    return F.coalesce(out, F.lit(False))


def contains_risk(s: Column, term: str = RISK_TERM) -> Column:
    """'risk' occurs in any case, also inside words such as 'brisk'."""
    return contains_any(s, [term])


def contains_uncertainty(s: Column, terms=UNCERTAINTY_TERMS) -> Column:
    """Any uncertainty term occurs in any case, also inside words ('mayor')."""
    return contains_any(s, terms)


def lexicon_words(s: Column, lexicon=RISK_LEXICON) -> Column:
    """Sorted distinct lower-cased whole words of ``s`` found in ``lexicon``."""
    words = F.regexp_extract_all(F.lower(s), F.lit(WORD), 0)
    lex = F.array(*[F.lit(w) for w in lexicon])
    return F.array_sort(F.array_intersect(words, lex))


def sha256_hex(s: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(s, 256)


def text_hash(sentences: DataFrame) -> Column:
    """The hash of each sentence's text: its ``text_sha256`` if the table has one."""
    return F.col("text_sha256") if "text_sha256" in sentences.columns else sha256_hex(F.col("sentence"))


def hashed_text(sentences: DataFrame) -> DataFrame:
    """The sentence table with ``text_sha256``, and of each text only the first character.

    Scores and vectors are looked up by hash, and filing features only ask whether
    there is any text, so the rest of it needn't be shuffled for them.
    """
    return sentences.withColumn("text_sha256", text_hash(sentences)).withColumn("sentence", F.left("sentence", F.lit(1)))


def norm_ticker(c: Column) -> Column:
    """Tickers are compared trimmed and upper-cased."""
    return F.upper(F.trim(c))
