"""Judging web captures by dated URL lists, as the lists stood at fetch time.

A list says on which day a domain or an address prefix was entered or taken
off.  Each entry holds until the next one for the same pattern.  A capture is
joined with the entries that held when it was fetched, not with today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 30 * 86_400


def bucket(time: Column) -> Column:
    """The number of the 30-day period in which a time lies."""
    return F.floor(F.unix_timestamp(time) / BUCKET_SECONDS).cast("long")


def plain_address(url: Column) -> Column:
    """Host and path of a URL, without scheme, user, port, query, fragment and last slash; the host in lower case."""
    rest = F.regexp_replace(F.btrim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    host = F.lower(F.regexp_replace(F.substring_index(rest, "/", 1), r"^.*@|:\d*$|\.$", ""))
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/]*(/.*)$", 1), r"/+$", "")
    return F.concat(host, path)


def patterns_of(address: Column) -> Column:
    """All patterns that cover an address: its host, the domains above it, and each prefix of its path."""
    parts = F.split(F.substring_index(address, "/", 1), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    steps = F.split(address, "/")
    numbers = F.filter(F.sequence(F.lit(1), F.size(steps)), lambda i: i > 1)
    return F.array_distinct(F.concat(domains, F.transform(numbers, lambda i: F.array_join(F.slice(steps, 1, i), "/"))))


def validity(entries: DataFrame) -> DataFrame:
    """Turn dated entries (list, pattern, since, listed) into intervals [since, until) in which a pattern is listed.

    The next entry is looked up within a 30-day period, and only the first
    entries of periods are compared beyond, so a pattern with a long history
    is spread over tasks.  Of entries with equal times, "listed" wins.
    A null list is reported as "".
    """
    keys = ["list", "pattern"]
    dated = entries.where("pattern is not null and since is not null and listed is not null")
    dated = dated.withColumn("list", F.coalesce("list", F.lit("")))
    dated = dated.groupBy(*keys, "since").agg(F.max("listed").alias("listed")).withColumn("period", bucket(F.col("since")))
    firsts = dated.groupBy(*keys, "period").agg(F.min("since").alias("first"))
    later = firsts.withColumn("next", F.lead("first").over(Window.partitionBy(*keys).orderBy("period")))
    inside = F.lead("since").over(Window.partitionBy(*keys, "period").orderBy("since"))
    held = dated.withColumn("until", inside).join(later.drop("first"), [*keys, "period"])
    return held.where("listed").select(*keys, "since", F.coalesce("until", "next").alias("until"))


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """Add ``matches`` (list and pattern of every entry in force at fetch time, sorted) and ``blocked``.

    ``entries`` has the columns list, pattern, since (timestamp) and listed.  A
    pattern is a domain, which covers its subdomains, or a host with the
    beginning of a path.  Captures without a URL or time match nothing;
    incomplete entries are ignored.  Repeated captures are judged once and all
    kept.  Existing columns with the added names are replaced.
    """
    address, time = F.col(url), F.col(fetched)
    known = captures.select(address.alias("_url"), time.alias("_time")).where("_url is not null and _time is not null").distinct()
    keyed = known.select("_url", "_time", bucket(F.col("_time")).alias("period"), F.explode(patterns_of(plain_address(F.col("_url")))).alias("pattern"))
    last = known.agg(F.max("_time").alias("last"))
    cleaned = entries.withColumn("pattern", plain_address(F.col("pattern")))
    spans = validity(cleaned).join(F.broadcast(last), F.col("since") <= F.col("last"))
    periods = F.sequence(bucket(F.col("since")), bucket(F.least(F.coalesce("until", "last"), "last")))
    spans = spans.select("list", "pattern", "since", "until", F.explode(periods).alias("period"))
    valid = (F.col("since") <= F.col("_time")) & (F.col("until").isNull() | (F.col("_time") < F.col("until")))
    found = keyed.join(spans, ["pattern", "period"]).where(valid)
    match = F.struct(F.col("list"), F.col("pattern"))
    found = found.groupBy("_url", "_time").agg(F.sort_array(F.collect_set(match)).alias("_matches"))
    judged = captures.drop("matches", "blocked").join(found, (address == F.col("_url")) & (time == F.col("_time")), "left")
    none = F.expr("cast(array() as array<struct<list:string,pattern:string>>)")
    return judged.withColumn("matches", F.coalesce("_matches", none)).withColumn("blocked", F.size("matches") > 0).drop("_url", "_time", "_matches")
