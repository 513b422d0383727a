"""URL filtering against dated lists, as each list stood when a page was fetched.

List changes become validity intervals per entry.  A capture looks up its exact
address and every parent domain of its host by equality, and the interval that
holds its fetch time decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Lower-case host of an absolute URL, without user, port and final dot; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+?)\.?(?:[:/?#\s]|$)", 1)
    return F.when(host != "", host)


def url_entries(url: Column) -> Column:
    """List entries that cover a URL: its host, all parent domains, and host with path."""
    labels = F.split(url_host(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(/[^?#\s]+)", 1)
    page = F.when(path != "", F.array(F.concat(url_host(url), path))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(domains, page))


def list_entry(entry: Column) -> Column:
    """An entry as URLs look it up: its host in lower case, a path as it is."""
    host = F.substring_index(F.trim(entry), "/", 1)
    return F.concat(F.lower(host), F.substring(F.trim(entry), F.length(host) + 1, F.length(entry)))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Intervals ``[since, until)`` in which each entry was listed.

    ``changes`` has ``entry``, ``changed_at`` and ``listed`` (true: added,
    false: removed).  Of changes at one time an addition wins; an open interval
    has a null ``until``.  Capitals in an entry's host don't matter.  Rows with
    a null are ignored.
    """
    order = Window.partitionBy("entry").orderBy("changed_at")
    states = changes.dropna(subset=["entry", "changed_at", "listed"]).withColumn("entry", list_entry(F.col("entry"))).groupBy("entry", "changed_at").agg(F.max("listed").alias("listed"))
    turns = states.withColumn("was", F.lag("listed", 1, False).over(order)).filter("listed <> was")
    return (turns.withColumn("until", F.lead("changed_at").over(order)).filter("listed")
            .select("entry", F.col("changed_at").alias("since"), "until"))


def filter_captures(captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """Judge every capture by the list entries active at its fetch time.

    Returns one row per row of ``captures``: id, URL, fetch time, ``blocked``,
    the most specific (longest) active ``entry`` and ``since`` when it was
    listed.  Captures with a null or unreadable URL or a null time are never
    blocked.  Repeated rows stay repeated.  Other columns are ignored.
    """
    rows = (captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(time_col).alias("time"))
            .groupBy("id", "url", "time").agg(F.count("*").alias("copies")))
    asked = rows.select("id", "url", "time", F.explode(url_entries(F.col("url"))).alias("asked"))
    listed = validity_intervals(changes)
    found = (asked.join(listed, (F.col("asked") == F.col("entry")) & (F.col("time") >= F.col("since"))
                        & (F.col("until").isNull() | (F.col("time") < F.col("until"))))
             .groupBy(F.col("id").alias("found_id"), F.col("url").alias("found_url"), F.col("time").alias("found_time"))
             .agg(F.max(F.struct(F.length("entry").alias("size"), "entry", "since")).alias("hit")))
    same = (F.col("id").eqNullSafe(F.col("found_id")) & (F.col("url") == F.col("found_url")) & (F.col("time") == F.col("found_time")))
    return (rows.join(found, same, "left").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select(F.col("id").alias(id_col), F.col("url").alias(url_col), F.col("time").alias(time_col),
                    F.col("hit").isNotNull().alias("blocked"), F.col("hit.entry").alias("entry"), F.col("hit.since").alias("since")))
