"""Captured pages checked against dated lists of domains.

A list changes: domains are added and removed.  Its dated entries become
intervals in which a domain was listed, and each capture is compared with the
intervals that hold its fetch time.  So a page is judged by what was known when
it was fetched, and an old crawl is judged the same way again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ADDED, REMOVED = "add", "remove"

#: Fetch times of one host are compared with its listed intervals in periods of this many seconds.
PERIOD = 7 * 86_400


def url_host(url: str) -> Column:
    """The host of an absolute URL in small letters, without user, port and final dot; null if there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def domains_of(host: str) -> Column:
    """The host and all domains above it: a.b.c, b.c and c."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))


def period(moment: str) -> Column:
    return F.floor(F.unix_seconds(moment) / PERIOD)


def validity(entries: DataFrame) -> DataFrame:
    """The intervals in which each list held each domain: ``since`` inclusive, ``until`` exclusive or null.

    Of entries at the same time a removal counts.
    """
    later = Window.partitionBy("list", "domain").orderBy("changed_at", "action")
    dated = entries.where("domain is not null and changed_at is not null").select(
        "list", F.rtrim(F.lower("domain"), F.lit(".")).alias("domain"), "action", "changed_at"
    )
    spans = dated.distinct().withColumn("until", F.lead("changed_at").over(later)).where(F.col("action") == ADDED)
    return spans.select("list", "domain", F.col("changed_at").alias("since"), "until").where("until is null or since < until")


def check_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Which lists held the domain of each capture when it was fetched.

    ``captures`` has ``url`` and ``fetched_at``; ``entries`` has ``list``, ``domain``,
    ``action`` (``add`` or ``remove``) and ``changed_at``.  An entry covers the domain
    and all below it.  Returns the columns of ``captures`` with ``host``, ``lists``
    (sorted names) and ``blocked`` (there is one), in place of columns of these names.

    Captures without a host or a fetch time are on no list.  Entries without a
    domain or a time are left out; repeated entries count once.  Repeated
    captures get equal results.

    Hosts meet the lists once each, not once per capture, and the captures of a
    host meet its listed intervals period by period.  So neither a top-level
    domain nor a host with a third of all captures gathers them in a join.
    """
    addressed = captures.drop("host", "lists", "blocked").withColumn("host", url_host("url"))
    moments = addressed.where("host is not null and fetched_at is not null").select(F.col("host").alias("_host"), F.col("fetched_at").alias("_fetched_at")).distinct()
    periods = moments.select("_host", period("_fetched_at").alias("_period")).distinct()
    hosts = moments.select("_host").distinct().withColumn("domain", F.explode(domains_of("_host")))
    touched = (F.col("_period") >= period("since")) & (F.col("until").isNull() | (F.col("_period") <= period("until")))
    listed = hosts.join(validity(entries), "domain").join(periods, "_host").where(touched).withColumnsRenamed({"_host": "_listed_host", "_period": "_listed_period"})
    active = (F.col("_host") == F.col("_listed_host")) & (period("_fetched_at") == F.col("_listed_period")) & (F.col("_fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("_fetched_at") < F.col("until")))
    found = moments.join(listed, active).groupBy("_host", "_fetched_at").agg(F.array_sort(F.collect_set("list")).alias("lists"))
    joined = addressed.join(found, (F.col("host") == F.col("_host")) & (F.col("fetched_at") == F.col("_fetched_at")), "left").drop("_host", "_fetched_at")
    return joined.withColumn("lists", F.coalesce("lists", F.array().cast("array<string>"))).withColumn("blocked", F.size("lists") > 0)
