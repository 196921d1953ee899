"""Resolving "not modified" captures of a web archive.

A crawler that is told "304 Not Modified" stores a revisit record without a body. It stands
for the latest full response of the same address captured before it. The join is as-of:
captures are ordered by time per address and day, and the last response of earlier days is
carried forward from a summary, so an address with very many captures is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.storage import stored

#: Headers that describe the stored body; a 304 answer must not change them.
BODY_HEADERS = ("content-encoding", "content-length", "content-range", "content-type",
                "transfer-encoding")


def canonical_url(url: Column | str) -> Column:
    """One spelling per address: no scheme, ``www.``, default port, fragment, tracking
    parameters or final slash, and the host in lower case."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"(?i)^https?://(www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    rest = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1),
                            r"(?i)(?<=[?&])(utm_\w+|gclid|fbclid)=[^&]*(&|$)", "")
    return F.concat(host, F.regexp_replace(rest, r"/?[?&]*$", ""))


def _lower_names(headers: Column) -> Column:
    """The headers with names in lower case; of names that differ in case only, the last."""
    pairs = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    named = F.transform(pairs, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.map_from_entries(F.filter(named, lambda e, i: ~F.exists(
        F.slice(named, i + 2, F.size(named)), lambda later: later["key"] == e["key"])))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """For each revisit, the response that it stands for.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``kind`` (``response`` or
    ``revisit``) and ``headers`` (a map). Returns ``record_id``, ``response_id``, ``status``
    and ``headers``. The status is ``resolved`` if the entity tags agree (weakly) or, where
    one is missing, the modification dates; ``changed`` if they differ; ``unverified`` if
    there is nothing to compare; ``orphan`` without an earlier response. Only the first and
    third merge headers: the revisit's values win except those that describe the body. The
    others have NULL headers. Of responses at the same instant the one with the largest id
    counts. Rows with NULL in ``url`` or ``captured_at`` are orphans if they are revisits. Repeated
    rows count once; other columns are ignored. An empty table gives an empty result.
    """
    rows = stored(captures.select(
        "record_id", canonical_url(F.col("url")).alias("address"), F.to_date("captured_at").alias("day"),
        # Microseconds as numbers let a window end before the revisit's own instant.
        F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"),
        (F.col("kind") == "response").alias("full"),
        F.sort_array(F.map_entries(_lower_names(F.col("headers")))).alias("headers"))
        .filter("full is not null").distinct(), "captures")
    placed = F.col("address").isNotNull() & F.col("at").isNotNull()
    known = rows.filter(placed)
    response = F.when(F.col("full"), F.struct("at", "record_id", "headers"))
    earlier = (Window.partitionBy("address").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, -1))
    days = (known.groupBy("address", "day").agg(F.max(response).alias("last"))
            .select("address", "day", F.last("last", True).over(earlier).alias("carried")))
    so_far = (Window.partitionBy("address", "day").orderBy("at")
              .rangeBetween(Window.unboundedPreceding, -1))
    found = (known.withColumn("latest", F.max(response).over(so_far))
             .filter("not full").join(days, ["address", "day"])
             .select("record_id", "headers", F.coalesce("latest", "carried").alias("of")))
    # A revisit is no response itself, so this is NULL of the same type.
    unplaced = rows.filter(~placed & ~F.col("full")).select("record_id", "headers", response.alias("of"))
    both = found.unionByName(unplaced).select(
        "record_id", F.col("of").isNull().alias("alone"), F.col("of.record_id").alias("response_id"),
        F.map_from_entries("headers").alias("new"), F.map_from_entries("of.headers").alias("old"))

    def tag(h: str) -> Column:
        return F.regexp_replace(F.col(h)["etag"], r"^W/", "")

    same = F.coalesce(tag("new") == tag("old"),
                      F.col("new")["last-modified"] == F.col("old")["last-modified"])
    status = (F.when(F.col("alone"), "orphan").when(same, "resolved")
              .when(~same, "changed").otherwise("unverified"))
    update = F.map_filter("new", lambda k, _: ~k.isin(*BODY_HEADERS))
    keep = F.map_filter("old", lambda k, _: ~F.map_contains_key(update, k))
    return both.select("record_id", "response_id", status.alias("status"), F.when(
        status.isin("resolved", "unverified"), F.map_concat(keep, update)).alias("headers"))
