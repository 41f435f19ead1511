"""Web captures against domain lists as they stood when the page was fetched.

A list is a history of dated entries: a domain is put on it, and perhaps taken off and
put back later.  Each entry holds until the next one for its domain and list, and a
capture is judged by the entries that held at its fetch time, so a page fetched before
its host turned bad stays, whenever the filter runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#\\]*@)?(\[[^\]/?#\\]*\]|[^/?#\\:@\s]*)"


def validity(entries: DataFrame) -> DataFrame:
    """Periods from dated entries: ``domain``, ``list``, ``action``, ``since``, ``until`` (null: still holds).

    ``entries`` has ``list``, ``domain``, ``action`` ("block", "allow" or "remove") and ``since``.
    Entries without a domain, action or date are ignored.  Of several on one date for the same
    list and domain one counts: block before allow before remove.  A repeated entry changes nothing.
    """
    rank = F.when(F.col("action") == "block", 0).when(F.col("action") == "allow", 1).when(F.col("action") == "remove", 2)
    dated = (
        entries.select(F.rtrim(F.lower(F.trim("domain")), F.lit(".")).alias("domain"), "list", "action", "since", rank.alias("rank"))
        .where("domain != '' AND rank IS NOT NULL AND since IS NOT NULL")
        .groupBy("domain", "list", "since")
        .agg(F.min_by("action", "rank").alias("action"))
    )
    following = F.lead("since").over(Window.partitionBy("domain", "list").orderBy("since"))
    return dated.select("domain", "list", "action", "since", following.alias("until")).where("action != 'remove'")


def host(url: Column) -> Column:
    """The host of a URL in lower case; null if it has none.

    It is cut out of the text, without user and port, so a URL need not be well formed.
    """
    found = F.regexp_extract(url, _HOST, 1)
    return F.nullif(F.rtrim(F.lower(found), F.lit(".")), F.lit(""))


def judge(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with the entry that decides about each, and whether it is blocked.

    ``captures`` has ``url`` and ``fetched_at``.  An entry covers its domain and all below.
    The longest domain decides; on equal ones block comes before allow, then the list's name.
    A capture without a host, fetch time or active entry stays.  Adds ``blocked`` and
    ``decided_by`` (domain, list, action, since, until); other columns are kept in ``capture``.

    Entries meet each distinct host once, so a host with a large share of all captures has
    one row to join with.
    """
    rows = captures.select(F.struct("*").alias("capture"), host(F.col("url")).alias("host"), F.col("fetched_at").alias("at"))
    hosts = rows.select("host").where("host is not null").distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    entry = F.struct(
        (-F.length("domain")).alias("order"), (F.col("action") == "allow").alias("allow"),
        "list", "domain", "action", "since", "until",
    )
    known = hosts.select("host", F.explode(above).alias("domain")).join(validity(entries), "domain").groupBy("host").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    active = F.filter("entries", lambda e: (e["since"] <= F.col("at")) & (e["until"].isNull() | (F.col("at") < e["until"])))
    judged = rows.join(known, "host", "left").select("capture", F.get(active, F.lit(0)).alias("e"))
    return judged.select(
        "capture", F.coalesce(F.col("e.action") == "block", F.lit(False)).alias("blocked"),
        F.when(F.col("e").isNotNull(), F.struct("e.domain", "e.list", "e.action", "e.since", "e.until")).alias("decided_by"),
    )


def verdicts(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per capture (``page_id``, ``url``, ``fetched_at``) with its verdict and the deciding entry."""
    return judge(captures, entries).select(
        "capture.page_id", "capture.url", "capture.fetched_at", "blocked",
        F.col("decided_by.domain").alias("domain"), F.col("decided_by.list").alias("list"),
        F.col("decided_by.since").alias("listed_since"), F.col("decided_by.until").alias("listed_until"),
    )
