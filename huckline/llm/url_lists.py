"""URL filtering against dated lists: which entries were active when a page was fetched.

List entries are dated changes: from its date on, a pattern is blocked, allowed or
no longer listed, until the list changes that pattern again. They become validity
intervals, and an as-of join evaluates every capture against the intervals that
hold its fetch time. Captures and intervals meet by pattern and month. A pattern
that many captures have, such as ``com``, is left out before they meet if no list
names it, and spread over several parts if one does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huckline.llm.text import written

URL = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?([^?#\s]*)"


def patterns_of(url: Column, depth: Column) -> Column:
    """All patterns that a URL may be listed under.

    These are its host, every domain above it, and the host with each directory of
    the path down to ``depth`` slashes, as in ``a.example.com/forum/``.
    """
    host = F.regexp_replace(F.lower(F.regexp_extract(url, URL, 1)), r"\.+$", "")
    labels, folders = F.split(host, r"\."), F.split(F.regexp_extract(url, URL, 2), "/")
    count = lambda n: F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    domains = F.transform(count(F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    # The path starts with a slash, so the first of its parts is empty; the last is a file.
    paths = F.transform(count(F.least(depth, F.size(folders) - 1)), lambda k: F.concat(host, F.array_join(F.slice(folders, 1, k), "/"), F.lit("/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list_name, pattern, action, valid_from, valid_to) of dated entries; an open end is null.

    An entry holds until the next one of its list and pattern. Of several at the
    same time the strictest counts: ``block``, then ``allow``, then ``remove``.
    """
    entries = entries.select(F.col("list_name").cast("string"), F.lower(F.trim("pattern")).alias("pattern"), F.lower("action").alias("action"), F.col("dated").cast("timestamp"))
    known = entries.where("action IN ('block', 'allow', 'remove') AND pattern != '' AND dated IS NOT NULL")
    rank = F.when(F.col("action") == "block", 2).when(F.col("action") == "allow", 1).otherwise(0)
    known = known.groupBy("list_name", "pattern", F.col("dated").alias("valid_from")).agg(F.max_by("action", rank).alias("action"))
    later = F.lead("valid_from").over(Window.partitionBy("list_name", "pattern").orderBy("valid_from"))
    return known.withColumn("valid_to", later).where("action != 'remove'")


def spread(keys: DataFrame, intervals: DataFrame, share: int = 1000) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``part`` to join on beside pattern and month.

    A pattern's month with more than one in ``share`` of all keys is split into
    parts of about that size, each of which gets all its intervals. There are fewer
    than ``share`` of those, so they are broadcast. Its keys are dropped if nothing
    lists it.
    """
    at = ["pattern", "month"]
    counts = written(keys.groupBy(*at).agg(F.count("*").alias("n")), "pattern_counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    crowded = counts.where(F.col("n") * share > total).join(intervals.select(*at, F.lit(True).alias("listed")).distinct(), at, "left")
    parts = F.when(F.col("listed"), F.ceil(F.col("n") * share / F.lit(max(total, 1)))).otherwise(0).cast("int")
    crowded = F.broadcast(written(crowded.select(*at, parts.alias("parts")), "crowded_patterns"))
    one = F.coalesce("parts", F.lit(1))
    keys = keys.join(crowded, at, "left").where(one > 0).withColumn("part", F.pmod(F.xxhash64("url", "fetched_at"), one).cast("int"))
    intervals = intervals.join(crowded, at, "left").where(one > 0).withColumn("part", F.explode(F.sequence(F.lit(0), one - 1)))
    return keys.drop("parts"), intervals.drop("parts")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Whether each capture was blocked at its fetch time, and by which entry.

    ``captures`` has capture_id, url and fetched_at; ``entries`` has list_name,
    pattern (a domain, which covers its subdomains, or a host with a directory),
    action and dated. Returns capture_id, url, fetched_at, blocked, and the deciding
    entry's list_name, pattern, action and valid_from. The longest active pattern
    decides; among equals a block does, then the first list by name.

    A capture without a readable URL or a fetch time matches nothing and is not
    blocked. Entries without a pattern or date, or with another action, are ignored.
    Repeated captures are judged each, and other columns are not looked at.
    """
    captures = captures.select("capture_id", "url", F.col("fetched_at").cast("timestamp").alias("fetched_at"))
    intervals = validity_intervals(entries)
    depth = intervals.agg(F.max(F.size(F.split("pattern", "/")) - 1)).first()[0] or 0
    until = captures.agg(F.max("fetched_at")).first()[0]
    month = lambda x: F.trunc(x, "month")
    last = F.least(F.coalesce("valid_to", F.lit(until)), F.lit(until).cast("timestamp"))
    intervals = intervals.where(F.col("valid_from") <= F.lit(until)).withColumn("month", F.explode(F.sequence(month("valid_from"), month(last), F.expr("INTERVAL 1 MONTH"))))

    # Equal captures share one evaluation, which also gathers a popular page's.
    asked = written(captures.where("url IS NOT NULL AND fetched_at IS NOT NULL").select("url", "fetched_at").distinct(), "asked")
    keys = asked.select("*", month("fetched_at").alias("month"), F.explode(patterns_of(F.col("url"), F.lit(int(depth)))).alias("pattern"))
    keys, intervals = spread(keys, intervals)
    active = keys.join(intervals, ["pattern", "month", "part"]).where("valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)")
    entry = F.struct("list_name", "pattern", "action", "valid_from")
    order = F.struct(-F.length("pattern"), F.when(F.col("action") == "block", 0).otherwise(1), "list_name")
    decided = active.groupBy("url", "fetched_at").agg(F.min_by(entry, order).alias("entry"))
    return captures.join(decided, ["url", "fetched_at"], "left").select(
        "capture_id", "url", "fetched_at", F.coalesce(F.col("entry.action") == "block", F.lit(False)).alias("blocked"), "entry.*")
