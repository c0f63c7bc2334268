"""Hotels: weekly revenue, occupancy and rating per property, and what listings earn per room.

Both reports read ``dashboard_feed``, which mixes several kinds of records.
A listing is a room type of a property; a booking takes one room of a listing.
Repeated rows of a record are copies and count once.

Bookings are summed per listing before they meet the listings, so a listing
with a large share of the bookings is one short row in that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerly.sources.tables import Tables

PROPERTY = ["city", "property_id", "property_name"]


def feed_records(feed: DataFrame, kind: str, *columns: str) -> DataFrame:
    """The records of one kind, each once."""
    return feed.filter(F.col("record_kind") == kind).select("record_id", *columns).distinct()


def _dollars(cents: Column) -> Column:
    return (cents.cast("decimal(38,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(38,2)")


def _monday(day: Column) -> Column:
    return F.to_date(F.date_trunc("week", day))


def property_kpis(feed: DataFrame) -> DataFrame:
    """Per property and week (from Monday): revenue, occupancy in percent and mean guest rating.

    Revenue and ratings belong to the week of check-in.  A stay that was
    checked out occupies a room every night from check-in to the day before
    check-out, in each week that it touches.  Weeks without either don't appear.
    """
    listings = feed_records(feed, "listing", *PROPERTY, "rooms")
    bookings = feed_records(feed, "booking", "listing_id", "check_in", "check_out", "booking_status", "rating",
                        "revenue_cents").filter(F.col("check_in").isNotNull() & F.col("listing_id").isNotNull())
    stayed = (F.col("booking_status") == "Checked Out") & (F.col("check_out") > F.col("check_in"))
    last_night = F.when(stayed, F.date_sub("check_out", 1)).otherwise(F.col("check_in"))
    weeks = F.sequence(_monday(F.col("check_in")), _monday(last_night), F.expr("interval 7 days"))
    by_week = bookings.select("*", stayed.alias("stayed"), F.explode(weeks).alias("week_start"))
    arrives = F.col("week_start") == _monday(F.col("check_in"))
    nights = F.datediff(F.least("check_out", F.date_add("week_start", 7)), F.greatest("check_in", "week_start"))
    per_listing = by_week.groupBy("listing_id", "week_start").agg(
        F.sum(F.when(arrives, F.col("revenue_cents"))).alias("cents"),
        F.sum(F.when(arrives, F.col("rating"))).alias("ratings"),
        F.count(F.when(arrives, F.col("rating"))).alias("rated"),
        F.sum(F.when(F.col("stayed"), nights).otherwise(0)).alias("nights"))
    weekly = (per_listing.join(listings.withColumnRenamed("record_id", "listing_id"), "listing_id")
              .groupBy(*PROPERTY, "week_start")
              .agg(*[F.sum(c).alias(c) for c in ("cents", "ratings", "rated", "nights")]))
    rooms = listings.groupBy(*[F.col(c).alias(f"own_{c}") for c in PROPERTY]).agg(
        F.coalesce(F.sum("rooms"), F.lit(0)).alias("all_rooms"))
    same = [F.col(c).eqNullSafe(F.col(f"own_{c}")) for c in PROPERTY]
    return weekly.join(rooms, same).select(
        *PROPERTY, "week_start", _dollars(F.coalesce("cents", F.lit(0))).alias("revenue"),
        F.try_divide(100.0 * F.col("nights"), 7 * F.col("all_rooms")).alias("occupancy_pct"),
        F.try_divide(F.col("ratings").cast("double"), F.col("rated")).alias("avg_rating"))


def listing_summary(feed: DataFrame) -> DataFrame:
    """Listings, their mean nightly price and their revenue per room, by postcode and room type.

    A listing without a postcode or room type belongs to a group of its own.
    Revenue covers all bookings whatever their status; listings that were
    never booked add their rooms and price all the same.
    """
    listings = feed_records(feed, "listing", "postcode", "room_type", "rooms", "nightly_price")
    earned = (feed_records(feed, "booking", "listing_id", "revenue_cents").groupBy("listing_id")
              .agg(F.sum("revenue_cents").alias("cents")))
    sums = (listings.join(earned, listings["record_id"] == earned["listing_id"], "left").groupBy("postcode", "room_type")
            .agg(F.count(F.lit(1)).alias("listings"), F.sum("nightly_price").cast("double").alias("prices"),
                 F.count("nightly_price").alias("priced"), F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"),
                 F.sum("rooms").alias("all_rooms")))
    return sums.select("postcode", "room_type", "listings", F.try_divide("prices", "priced").alias("avg_price"),
                       F.try_divide(F.col("cents") / 100, F.col("all_rooms")).alias("revenue_per_room"))


# --- jobs over a folder of tables -------------------------------------------

def property_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return property_kpis(Tables(spark, tables_dir).dashboard_feed)


def listing_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_summary(Tables(spark, tables_dir).dashboard_feed)
