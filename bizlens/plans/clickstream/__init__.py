"""Web shop clickstream: visits, funnels, campaigns and traffic counts.

Events (``web_events``) carry a visit id and a sequence number; a row sent
twice is counted once.  Event types: 1 page view, 2 add to cart, 3 purchase,
4 ad impression, 5 ad click.  A purchase is logged on the confirmation page,
so a product's cart add counts as purchased when its visit has a purchase.

Scale notes: the events are shuffled once, hash-partitioned by visit; the
deduplication, the visit aggregates and visit-level flags (a window per visit)
all reuse that partitioning, so a visit-level job moves the event table over
the network once.  Jobs that only need per-visit flags or distinct counts skip
deduplication, which cannot change them.  The page and campaign tables are
fixed-size lookups and are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import month_start, pct, ratio
from bizlens.operators import match_latest_interval, top_with_ties, with_share
from bizlens.sources import materialize, read_table
from bizlens.sources.sinks import pin

PAGE_VIEW, CART_ADD, PURCHASE, IMPRESSION, CLICK = 1, 2, 3, 4, 5
# Event type names by type id.
EVENT_NAMES = {1: "Page View", 2: "Add to Cart", 3: "Purchase", 4: "Ad Impression",
               5: "Ad Click"}
LOOKUP_ROWS = 10_000

VISIT_COLUMNS = ["visit_id", "user_id", "cookie_id", "visit_start", "page_views", "cart_adds",
                 "purchase", "campaign_name", "impressions", "clicks", "cart_products"]


def events_of(spark: SparkSession, data_dir: str, *types: int) -> DataFrame:
    """Events of the given types that name a page, repeats counted once.

    Repeats are identical copies, so filtering first changes nothing and keeps
    all other events out of the shuffle.
    """
    return (read_table(spark, data_dir, "web_events")
            .where(F.col("event_type").isin(*types) & F.col("page_id").isNotNull())
            .select("visit_id", "sequence_number", "event_type", "page_id")
            .dropDuplicates(["visit_id", "sequence_number"]))


def campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_identifier")


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cookie (repeated rows are copies)."""
    return read_table(spark, data_dir, "web_users").select("user_id", "cookie_id").distinct()


def _type(t: int) -> Column:
    return F.col("event_type") == t


# --- visits --------------------------------------------------------------------

def visit_rows(ev: DataFrame, page_table: DataFrame, user_table: DataFrame,
               campaign_table: DataFrame) -> DataFrame:
    """Visit table from deduplicated events: one row per visit (see :func:`visit_summary`)."""
    product_pages = page_table.where(F.col("product_id").isNotNull()).select(
        "page_id", F.col("page_name").alias("product_page"))
    tagged = ev.join(product_pages, "page_id", "left")
    carted = F.when(_type(CART_ADD) & F.col("product_page").isNotNull(),
                    F.struct("sequence_number", "product_page"))
    per_visit = tagged.groupBy("visit_id").agg(
        F.min("cookie_id").alias("cookie_id"),
        F.min("event_time").alias("visit_start"),
        F.count_if(_type(PAGE_VIEW)).alias("page_views"),
        F.count_if(_type(CART_ADD)).alias("cart_adds"),
        F.bool_or(_type(PURCHASE)).alias("purchase"),
        F.count_if(_type(IMPRESSION)).alias("impressions"),
        F.count_if(_type(CLICK)).alias("clicks"),
        F.sort_array(F.collect_list(carted)).alias("carted"))
    per_visit = per_visit.withColumn(
        "cart_products",
        F.when(F.size("carted") > 0,
               F.array_join(F.transform("carted", lambda c: c["product_page"]), ", "))
    ).drop("carted")
    # Campaigns are matched while the visits are still partitioned by visit id;
    # the user lookup, which partitions by cookie, comes last.
    with_campaign = match_latest_interval(per_visit, campaign_table, "visit_start",
                                          "start_date", "end_date", ["campaign_name"])
    return with_campaign.join(user_table, "cookie_id", "left").select(*VISIT_COLUMNS)


# --- traffic counts -------------------------------------------------------------

def user_cookie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, cookies and mean cookies per user from the user table; a missing user is none.

    Columns: users bigint, cookies bigint, avg_cookies_per_user double.
    """
    u = read_table(spark, data_dir, "web_users").select("user_id", "cookie_id")
    return (u.agg(F.count_distinct("user_id").alias("users"),
                  F.count_distinct("cookie_id").alias("cookies"))
            .withColumn("avg_cookies_per_user", ratio("cookies", "users")))


def visits_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visits with an event in each calendar month.

    Columns: month_start date, visits bigint.
    """
    return (read_table(spark, data_dir, "web_events")
            .select(month_start("event_time").alias("month_start"), "visit_id").distinct()
            .groupBy("month_start").agg(F.count(F.lit(1)).alias("visits")))


def event_name(event_type: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for kv in EVENT_NAMES.items() for x in kv]),
                        event_type)


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of each type, repeats counted once.

    Columns: event_type int, event_name string, events bigint.
    """
    once = (read_table(spark, data_dir, "web_events")
            .select("visit_id", "sequence_number", "event_type")
            .dropDuplicates(["visit_id", "sequence_number"]))
    counts = once.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    return counts.select("event_type", event_name(F.col("event_type")).alias("event_name"),
                         "events")


def _visit_flags(spark: SparkSession, data_dir: str, **flags: Column) -> DataFrame:
    raw = read_table(spark, data_dir, "web_events")
    return raw.groupBy("visit_id").agg(*[F.bool_or(c).alias(n) for n, c in flags.items()])


def purchase_visit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of all visits (robot traffic included) with a purchase.

    Repeated events cannot change a per-visit flag, so no deduplication is needed.
    Columns: visits bigint, purchase_visits bigint, pct double.
    """
    flags = _visit_flags(spark, data_dir, purchased=_type(PURCHASE))
    return (flags.agg(F.count(F.lit(1)).alias("visits"),
                      F.count_if("purchased").alias("purchase_visits"))
            .withColumn("pct", pct("purchase_visits", "visits")))


# --- funnels ----------------------------------------------------------------------

def product_funnel_from(ev: DataFrame, page_table: DataFrame) -> DataFrame:
    """Per product page: views, cart adds, abandoned and purchased cart adds."""
    products = page_table.where(F.col("product_id").isNotNull()).select(
        "page_id", "product_id", "page_name", "product_category")
    # The visit's purchase flag comes from a window over the visit partitioning
    # the deduplication already produced: no second pass over the events.
    flagged = (ev.withColumn("purchasing", F.bool_or(_type(PURCHASE)).over(
        Window.partitionBy("visit_id")))
        .where(F.col("event_type").isin(PAGE_VIEW, CART_ADD))
        .join(products.select("page_id"), "page_id", "left_semi"))
    counts = flagged.groupBy("page_id").agg(
        F.count_if(_type(PAGE_VIEW)).alias("views"),
        F.count_if(_type(CART_ADD)).alias("cart_adds"),
        F.count_if(_type(CART_ADD) & F.coalesce("purchasing", F.lit(False))).alias("purchases"))
    zero = F.lit(0).cast("bigint")
    return products.join(counts, "page_id", "left").select(
        "product_id", "page_name", "product_category",
        F.coalesce("views", zero).alias("views"),
        F.coalesce("cart_adds", zero).alias("cart_adds"),
        F.coalesce(F.col("cart_adds") - F.col("purchases"), zero).alias("abandoned"),
        F.coalesce("purchases", zero).alias("purchases"))


FUNNEL_METRICS = ["views", "cart_adds", "purchases", "abandoned", "view_to_purchase_pct"]


# --- approximate counts -------------------------------------------------------------

def approx_daily_visitors(spark: SparkSession, data_dir: str, log2_buckets: int = 14) -> DataFrame:
    """Approximate distinct cookies and visits per calendar day.

    One HyperLogLog sketch per day and measure, with a relative standard error
    below one percent at the default size; sketches hold small sets exactly and
    merge across partitions, so the events are read once and never shuffled.
    Repeated events do not change distinct counts.
    Columns: day date, cookies bigint, visits bigint.
    """
    return (read_table(spark, data_dir, "web_events").groupBy(F.to_date("event_time").alias("day"))
            .agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(log2_buckets))).alias(name)
                   for c, name in (("cookie_id", "cookies"), ("visit_id", "visits"))]))


def page_steps(views: DataFrame, stretch: int) -> DataFrame:
    """Each page view's page and the page viewed next in the visit, NULL for the last one.

    A visit is cut into stretches of ``stretch`` sequence numbers, so that an endless
    one spans many tasks.  Neighbours are found within each stretch; only the
    views at the ends of stretches move on, to meet their neighbours across.
    """
    in_stretch = Window.partitionBy("visit_id", "stretch").orderBy("sequence_number")
    near = (views.withColumn("stretch", F.floor(F.col("sequence_number") / stretch))
            .select("visit_id", "sequence_number", F.col("page_id").alias("from_page_id"),
                    F.lead("page_id").over(in_stretch).alias("to_page_id"),
                    F.lead("sequence_number").over(in_stretch).isNull().alias("last"),
                    F.lag("sequence_number").over(in_stretch).isNull().alias("first")))
    across = F.lead("from_page_id").over(Window.partitionBy("visit_id").orderBy("sequence_number"))
    ends = near.where("first OR last").withColumn("to_page_id", across).where("last")
    return near.where("NOT last").unionByName(ends).select("from_page_id", "to_page_id")


def ad_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases credited to the campaign of the visitor's last ad click, over all visits and devices.

    A visitor is the user of a cookie, or the cookie itself if it has no known user.  Each
    visit with a purchase counts once, at its first purchase event, and goes to the
    visitor's latest click up to then.  Clicks are matched within each visitor's days; only
    one row per visitor and day looks back over earlier days, so that a visitor with very
    many clicks spans many tasks.
    Columns: clicked boolean, campaign_name string, purchases bigint, pct double,
    avg_hours double.
    """
    raw = read_table(spark, data_dir, "web_events")
    visitor = F.coalesce(F.concat(F.lit("user "), "user_id"), F.concat(F.lit("cookie "), "cookie_id"))
    seen = pin(raw.groupBy("visit_id").agg(
                   F.min("cookie_id").alias("cookie_id"), F.min("event_time").alias("visit_start"),
                   F.min(F.when(_type(PURCHASE), F.col("event_time"))).alias("bought_at"), F.bool_or(_type(CLICK)).alias("clicks"))
               .where(F.col("bought_at").isNotNull() | F.col("clicks"))
               .join(users(spark, data_dir), "cookie_id", "left").withColumn("visitor", visitor), "click_and_purchase_visits")
    click_visits = match_latest_interval(seen.where("clicks").select("visit_id", "visitor", "visit_start"), campaigns(spark, data_dir),
                                         "visit_start", "start_date", "end_date", ["campaign_name"])
    click = F.struct(F.col("event_time").alias("at"), "visit_start", "visit_id", "campaign_name")
    clicks = (raw.where(_type(CLICK)).select("visit_id", "event_time").join(click_visits, "visit_id")
              .select("visitor", F.col("event_time").alias("at"), click.alias("click")))
    bought = seen.where(F.col("bought_at").isNotNull()).select("visitor", F.col("bought_at").alias("at"))
    moments = pin(clicks.unionByName(bought, allowMissingColumns=True).withColumn("day", F.to_date("at")), "clicks_and_purchases")
    # The default frame runs up to the current time, clicks at that very time included.
    same_day = F.max("click").over(Window.partitionBy("visitor", "day").orderBy("at"))
    days_before = Window.partitionBy("visitor").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (moments.groupBy("visitor", "day").agg(F.max("click").alias("click"))
               .select("visitor", "day", F.max("click").over(days_before).alias("earlier")))
    credited = (moments.withColumn("same_day", same_day).where(F.col("click").isNull()).join(earlier, ["visitor", "day"])
                .withColumn("last", F.coalesce("same_day", "earlier")))
    hours = F.timestamp_diff("MICROSECOND", F.col("last.at"), F.col("at")) / 3.6e9
    counts = (credited.groupBy(F.col("last").isNotNull().alias("clicked"), F.col("last.campaign_name").alias("campaign_name"))
              .agg(F.count(F.lit(1)).alias("purchases"), F.avg(hours).alias("avg_hours")))
    return with_share(counts, "purchases").select("clicked", "campaign_name", "purchases", "pct", "avg_hours")
