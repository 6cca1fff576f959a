"""URL filters with dated lists: a capture is judged by the entries of its day.

List entries come and go.  Their dated additions and removals become validity
intervals, and each capture is compared with the entries that were active when
it was fetched.  Entries name a domain and hold for all hosts below it; the
most specific one decides.  Everything here is built of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: The host of a URL as browsers read it: the scheme and user info can be missing,
#: and characters that URLs should escape don't matter.
HOST = (
    r"^[\s\x00-\x20]*(?:(?i:https?):[/\\]*|(?:[A-Za-z][A-Za-z0-9+.-]*:)?[/\\]{2,}|(?![A-Za-z][A-Za-z0-9+.-]*:(?!\d)[^@/\\?#]*(?:[/\\?#]|$)))"
    r"(?:[^/\\?#]*@)?(\[[^\]/\\?#]*\]|[^/\\:?#\s]*)"
)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn ``entries`` (domain, category, action, dated) into intervals.

    ``action`` is add or remove.  An entry is active from its addition until the
    next event of the same domain and category, exclusive; ``active_until`` is
    null while there is none.  Of several events at one time a removal counts.
    Repeated rows count once; rows with a null in any column are left out.
    """
    clean = entries.select(F.lower(F.trim("domain")).alias("domain"), "category", "action", "dated").dropna().distinct()
    settled = clean.groupBy("domain", "category", "dated").agg(F.max("action").alias("action"))
    order = Window.partitionBy("domain", "category").orderBy("dated")
    return settled.withColumn("active_until", F.lead("dated").over(order)).where("action = 'add'").select("domain", "category", F.col("dated").alias("active_from"), "active_until")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add host, blocked, entry and category to ``captures`` (url, fetched_at).

    Each distinct host meets the intervals of its own domain and all above it
    once, however many captures it has.  Captures without a host in their URL or
    without a time are not blocked.  All rows and other columns are kept; columns of these
    four names are replaced.
    """
    rest = captures.drop("host", "blocked", "entry", "category")
    found = rest.withColumn("host", F.nullif(F.rtrim(F.lower(F.regexp_extract("url", HOST, 1)), F.lit(".")), F.lit("")))
    hosts = found.select("host").where("host is not null").distinct()
    labels = F.split("host", r"\.")
    above = hosts.select("host", F.explode(F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))).alias("domain"))
    interval = F.struct(F.length("domain").alias("depth"), "active_from", "active_until", "domain", F.col("category").alias("kind"))
    listed = above.join(validity_intervals(entries), "domain").groupBy("host").agg(F.collect_list(interval).alias("_listed"))
    at = F.col("fetched_at")
    active = F.filter("_listed", lambda i: (i["active_from"] <= at) & (i["active_until"].isNull() | (at < i["active_until"])))
    judged = found.join(listed, "host", "left").withColumn("_entry", F.array_max(active)).drop("_listed")
    return judged.select(*rest.columns, "host", F.col("_entry").isNotNull().alias("blocked"), F.col("_entry.domain").alias("entry"), F.col("_entry.kind").alias("category"))
