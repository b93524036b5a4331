"""IPv4 geolocation: address ranges from networks and places, and the range join.

Ranges never overlap, so an address lies in at most one range. The join is an equi-join
on a bucket of the address (its top ``bucket_bits`` bits, /16 by default) plus a
``BETWEEN``: each range is listed once per bucket it touches, which turns what would be a
nested-loop join into a hash join whose probe compares an address only with the ranges
of its own bucket. Ranges too many to send to every task are not joined so: each different
address is put in order among the starts of ranges and takes the last one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from logtally.functions.ipv4 import cidr_size, cidr_start, ipv4_number
from logtally.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded, has_at_most

# Names given to a located event that the database places nowhere in particular.
DEFAULT_COUNTRY = "US"
DEFAULT_CITY = "<empty>"

RANGE_COLUMNS = ("network", "ip_start", "ip_end", "country", "city", "lat", "lon", "accuracy_km")


def geo_ranges(blocks: DataFrame, places: DataFrame) -> DataFrame:
    """One row per IPv4 network: inclusive ``ip_start``/``ip_end`` and the place's names.

    IPv6 and malformed networks are left out. ``country`` and ``city`` are the place's
    ``country_code`` and ``city_name`` exactly as stored, NULL when the block has no place.
    """
    start, size = cidr_start(F.col("network")), cidr_size(F.col("network"))
    b = (blocks.select("network", start.alias("ip_start"), (start + size - 1).alias("ip_end"),
                       "place_id", "lat", "lon", "accuracy_km")
         .where(F.col("ip_start").isNotNull()))
    p = broadcast_if_bounded(places.select(
        "place_id", F.col("country_code").alias("country"), F.col("city_name").alias("city")))
    return b.join(p, "place_id", "left").select(*RANGE_COLUMNS)


def overlapping_ranges(ranges: DataFrame, bucket_bits: int = 16) -> DataFrame:
    """Ranges that start inside an earlier range (empty when no two ranges overlap).

    Within a bucket of starts, each range is compared with the furthest end before it;
    across buckets, with the furthest end of all earlier buckets, computed over one row
    per bucket. Nothing is compared pairwise.
    """
    r = ranges.select("network", "ip_start", "ip_end",
                      F.shiftright("ip_start", bucket_bits).alias("_b"))
    w = Window.partitionBy("_b").orderBy("ip_start", "ip_end").rowsBetween(Window.unboundedPreceding, -1)
    inside = r.withColumn("_prev_end", F.max("ip_end").over(w))
    per_bucket = r.groupBy("_b").agg(F.max("ip_end").alias("_bmax"))
    wb = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select("_b", F.max("_bmax").over(wb).alias("_before_end"))
    checked = inside.join(before, "_b")
    bad = (F.col("ip_start") <= F.col("_prev_end")) | (F.col("ip_start") <= F.col("_before_end"))
    return checked.where(bad).select("network", "ip_start", "ip_end")


def check_no_overlap(ranges: DataFrame, bucket_bits: int = 16) -> None:
    """Fail when two IPv4 ranges overlap, since located hits would then count twice."""
    bad = overlapping_ranges(ranges, bucket_bits).limit(5).collect()
    if bad:
        raise ValueError(f"overlapping address ranges, for instance {[r.network for r in bad]}")


def bucketed_ranges(ranges: DataFrame, bucket_bits: int = 16) -> DataFrame:
    """Each range once per address bucket it touches, with geo columns prefixed ``_geo_``."""
    return ranges.select(
        F.explode(F.sequence(F.shiftright("ip_start", bucket_bits),
                             F.shiftright("ip_end", bucket_bits))).alias("_geo_bucket"),
        F.col("ip_start").alias("_geo_start"), F.col("ip_end").alias("_geo_end"),
        F.col("country").alias("_geo_country"), F.col("city").alias("_geo_city"),
        F.col("lat").alias("_geo_lat"), F.col("lon").alias("_geo_lon"))


def prepare_ranges(ranges: DataFrame, bucket_bits: int = 16) -> DataFrame:
    """Bucketed ranges, cached and marked for broadcast when their size is within bound;
    prepare once and pass to ``locate`` as ``prepared`` for repeated lookups (each batch
    of a stream) so the size check runs once."""
    return broadcast_if_bounded(bucketed_ranges(ranges, bucket_bits).persist())


def ranges_of(numbers: DataFrame, ranges: DataFrame, bucket_bits: int = 16) -> DataFrame:
    """The range of each different ``ip_number`` of ``numbers``, with geo columns prefixed ``_geo_``.

    Addresses and range starts are ordered together within each bucket, and an address takes the
    last start before it. Where its bucket has none, that is the last start of the buckets
    before, found over one row per bucket. No range is listed twice, and a bucket holds an
    address once, so none outgrows the number of addresses in it."""
    found = F.struct("ip_start", "ip_end", "country", "city", "lat", "lon")
    starts = ranges.select(F.col("ip_start").alias("number"), found.alias("range"), F.lit(False).alias("address"))
    addresses = numbers.where("ip_number is not null").select(F.col("ip_number").alias("number")).distinct().select(
        "number", F.lit(None).cast(starts.schema["range"].dataType).alias("range"), F.lit(True).alias("address"))
    both = starts.unionByName(addresses).withColumn("bucket", F.shiftright("number", bucket_bits))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("bucket").agg(F.max_by("range", F.when(~F.col("address"), F.col("number"))).alias("last")).select(
        "bucket", F.last("last", ignorenulls=True).over(before).alias("carried"))
    inside = Window.partitionBy("bucket").orderBy("number", "address").rowsBetween(Window.unboundedPreceding, 0)
    placed = (both.withColumn("own", F.last("range", ignorenulls=True).over(inside)).where("address").join(carried, "bucket")
              .select(F.col("number").alias("ip_number"), F.coalesce("own", "carried").alias("r"))
              .where("ip_number <= r.ip_end"))
    return placed.select("ip_number", F.col("r.ip_start").alias("_geo_start"), *[
        F.col(f"r.{c}").alias(f"_geo_{c}") for c in ("country", "city", "lat", "lon")])


def locate(events: DataFrame, ranges: DataFrame | None, ip_col: str = "ip", how: str = "inner",
           bucket_bits: int = 16, default_country: str = DEFAULT_COUNTRY,
           default_city: str = DEFAULT_CITY, prepared: DataFrame | None = None,
           max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``country``, ``city``, ``lat``, ``lon`` (and ``ip_number``) to events by address.

    With ``how="inner"`` events whose address is not a valid IPv4 address or lies in no
    range are dropped; with ``how="left"`` they stay with NULL geo columns and
    ``located`` false. A NULL or empty country becomes ``default_country`` and a NULL or
    empty city ``default_city``; other names stay exactly as stored. ``ranges`` go to every
    task when they have at most ``max_rows`` rows, and are matched in order otherwise.
    """
    e = events.withColumn("ip_number", ipv4_number(F.col(ip_col)))
    if prepared is None and not has_at_most(ranges, max_rows):
        found = ranges_of(e, ranges, bucket_bits).withColumnRenamed("ip_number", "_geo_number")
        joined = e.join(found, F.col("ip_number") == F.col("_geo_number"), how)
        return _with_places(e, joined, how, default_country, default_city)
    r = prepared if prepared is not None else F.broadcast(bucketed_ranges(ranges, bucket_bits))
    e = e.withColumn("_bucket", F.shiftright("ip_number", bucket_bits))
    cond = ((F.col("_bucket") == F.col("_geo_bucket"))
            & F.col("ip_number").between(F.col("_geo_start"), F.col("_geo_end")))
    return _with_places(e.drop("_bucket"), e.join(r, cond, how), how, default_country, default_city)


def _with_places(events: DataFrame, joined: DataFrame, how: str, default_country: str, default_city: str) -> DataFrame:
    located = F.col("_geo_start").isNotNull()
    out = joined.select(
        *events.columns,
        F.when(located, F.coalesce(F.nullif(F.col("_geo_country"), F.lit("")), F.lit(default_country))).alias("country"),
        F.when(located, F.coalesce(F.nullif(F.col("_geo_city"), F.lit("")), F.lit(default_city))).alias("city"),
        F.col("_geo_lat").alias("lat"), F.col("_geo_lon").alias("lon"),
        located.alias("located"))
    return out if how != "inner" else out.drop("located")
