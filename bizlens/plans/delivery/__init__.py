"""Food delivery: order lines, dispatches, ingredients, runner performance and profit.

Raw order lines (``customer_orders``) hold one row per item; identical rows in
one order are real repeat items.  Their exclusion and extra lists are
delimited texts that are parsed once into ``array<int>``.  Dispatch rows
(``runner_orders``) hold distances, durations and pickup times as free text
with units and placeholders, parsed once into typed values.

All per-line logic (labels, ingredient lists, charges) is written with
array expressions evaluated row by row inside the scan: no explode and no
shuffle until an aggregate needs one.  The product, topping and recipe
catalogues are literal maps inside those expressions, so they need no join.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions import (clean_text, is_placeholder, leading_decimal, leading_integer,
                               parse_int_list, pct, whole_minutes_between)
from bizlens.sources import materialize, read_table

log = logging.getLogger(__name__)

# Products by id.
PRODUCTS = {1: "Meatlovers", 2: "Vegetarian", 3: "Supreme"}
# Topping names for topping ids 1 to 12, in id order.
TOPPINGS = ["Bacon", "BBQ Sauce", "Beef", "Cheese", "Chicken", "Mushrooms", "Onions",
            "Pepperoni", "Peppers", "Salami", "Tomatoes", "Tomato Sauce"]
# Standard recipe (topping ids) of each product.
RECIPES = {1: [1, 2, 3, 4, 5, 6, 8, 10], 2: [4, 6, 7, 9, 11, 12],
           3: [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12]}
# Prices: list price per line by product, surcharge per extra topping, runner pay per km.
LINE_PRICE = {1: "12.00"}
DEFAULT_LINE_PRICE = "10.00"
EXTRA_PRICE = {4: "2.00"}
DEFAULT_EXTRA_PRICE = "1.00"
RUNNER_COST_PER_KM = "0.30"

LINE_COLUMNS = ["order_id", "line_no", "customer_id", "pizza_id", "exclusions", "extras",
                "order_time"]


# --- lookups as expressions --------------------------------------------------

def product_name(pizza_id: Column) -> Column:
    """Product name of a product id, NULL when unknown."""
    return F.element_at(F.create_map(*[F.lit(x) for kv in PRODUCTS.items() for x in kv]),
                        pizza_id)


def topping_name(topping_id: Column) -> Column:
    """Topping name of a topping id, NULL when unknown."""
    names = F.array(*[F.lit(n) for n in TOPPINGS])
    return F.when(topping_id.between(1, len(TOPPINGS)), F.element_at(names, topping_id))


def recipe(pizza_id: Column) -> Column:
    """Standard topping ids of a product (NULL for an unknown product)."""
    return F.element_at(F.create_map(*[x for pid, ids in RECIPES.items()
                                       for x in (F.lit(pid), F.array(*[F.lit(i) for i in ids]))]),
                        pizza_id)


def known_toppings(ids: Column) -> Column:
    """Topping ids that name a known topping, repeats removed, order kept."""
    return F.array_distinct(F.filter(ids, lambda x: x.between(1, len(TOPPINGS))))


# --- cleaning ------------------------------------------------------------------

def parse_lines(raw: DataFrame) -> DataFrame:
    """Raw order lines with the exclusion and extra texts parsed into ``array<int>``."""
    return raw.select("order_id", "customer_id", "pizza_id",
                      parse_int_list("exclusions").alias("exclusions"),
                      parse_int_list("extras").alias("extras"), "order_time")


def number_lines(parsed: DataFrame) -> DataFrame:
    """Number the lines of each order 1..n by pizza_id, then exclusions, then extras.

    Lists compare element by element; identical lines are interchangeable.
    The numbering depends only on an order's full set of lines.
    """
    # Identical lines are counted once per order, numbered as a block, then
    # expanded back: the per-order sort sees each distinct line once, however
    # many times an order repeats it.
    line = ["order_id", "pizza_id", "exclusions", "extras", "customer_id", "order_time"]
    counted = parsed.groupBy(*line).agg(F.count(F.lit(1)).alias("__n"))
    before = (Window.partitionBy("order_id").orderBy(*line[1:])
              .rowsBetween(Window.unboundedPreceding, -1))
    numbered = counted.withColumn("__first", F.coalesce(F.sum("__n").over(before), F.lit(0)) + 1)
    return (numbered.withColumn("__k", F.explode(F.sequence(F.lit(0), F.col("__n") - 1)))
            .withColumn("line_no", (F.col("__first") + F.col("__k")).cast("int"))
            .select(*LINE_COLUMNS))


def unnumbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned order lines without a line number, for jobs that only count or sum lines."""
    return parse_lines(read_table(spark, data_dir, "customer_orders"))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned order lines, lazily: lists parsed and identical lines numbered per order."""
    return number_lines(parse_lines(read_table(spark, data_dir, "customer_orders")))


def clean_order_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the cleaned order-lines table to a new location and return it.

    One row per raw row (identical rows are separate items).
    Columns: order_id bigint, line_no int, customer_id bigint, pizza_id int,
    exclusions array<int>, extras array<int>, order_time timestamp_ntz.
    """
    return materialize(spark, order_lines(spark, data_dir), "clean_order_lines", path)


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned dispatch rows, lazily: one row per order with typed pickup, distance, duration."""
    return _typed_deliveries(read_table(spark, data_dir, "runner_orders").distinct())


def _typed_deliveries(raw: DataFrame) -> DataFrame:
    pickup = clean_text("pickup_time")
    reason = clean_text("cancellation")
    return raw.select(
        "order_id", "runner_id",
        F.when(pickup.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
               F.try_to_timestamp(pickup, F.lit("yyyy-MM-dd HH:mm:ss")))
        .cast("timestamp_ntz").alias("pickup_time"),
        leading_decimal("distance", 8, 2).alias("distance_km"),
        leading_integer("duration").alias("duration_min"),
        reason.alias("cancellation"),
        reason.isNotNull().alias("cancelled"))


def unparsed_measure() -> Column:
    """Whether a dispatch row has a distance or duration that is no placeholder and did not parse."""
    bad_distance = ~is_placeholder("distance") & leading_decimal("distance").isNull()
    bad_duration = ~is_placeholder("duration") & leading_integer("duration").isNull()
    return bad_distance | bad_duration


def clean_runner_orders(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the cleaned deliveries table to a new location and return it.

    Placeholders (NULL, blank, 'null' in any case) become NULL, and distance,
    duration and pickup time are parsed to typed values; a value that does not
    parse becomes NULL and is counted in the log, never failing the job.
    Columns: order_id bigint, runner_id bigint, pickup_time timestamp_ntz,
    distance_km decimal(8,2), duration_min int, cancellation string, cancelled boolean.
    """
    seen = Observation("dispatch rows")
    raw = read_table(spark, data_dir, "runner_orders").distinct().observe(
        seen, F.count_if(unparsed_measure()).alias("unparsed"))
    table = materialize(spark, _typed_deliveries(raw), "clean_runner_orders", path)
    if unparsed := seen.get["unparsed"]:
        log.warning("clean_runner_orders: %d rows with an unparsable distance or duration", unparsed)
    return table


def _lines_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with ``duration_min`` and the flags ``delivered`` and ``cancelled`` (false without a dispatch row)."""
    status = deliveries(spark, data_dir).select("order_id", "cancelled", "duration_min")
    return (unnumbered_lines(spark, data_dir).join(status, "order_id", "left")
            .withColumn("delivered", F.coalesce(~F.col("cancelled"), F.lit(False)))
            .withColumn("cancelled", F.coalesce(F.col("cancelled"), F.lit(False))))


def _has(c: str) -> Column:
    return F.size(c) > 0


# --- counts -------------------------------------------------------------------

def delivery_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts of items, orders, deliveries and cancellations, in one row.

    Columns: items_ordered bigint, orders bigint, delivered_orders bigint,
    cancelled_orders bigint, delivered_items bigint, largest_delivered_order bigint,
    items_with_both_changes bigint, duration_range_min int.
    """
    lines = _lines_with_status(spark, data_dir)
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.max(F.col("delivered").cast("int")).alias("delivered"),
        F.max(F.col("cancelled").cast("int")).alias("cancelled"),
        F.count_if(F.col("delivered") & _has("exclusions") & _has("extras")).alias("both"),
        F.min(F.when(F.col("delivered"), F.col("duration_min"))).alias("shortest"),
        F.max(F.when(F.col("delivered"), F.col("duration_min"))).alias("longest"))
    order_stats = per_order.agg(
        F.sum("items").alias("items_ordered"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("delivered").cast("bigint").alias("delivered_orders"),
        F.sum("cancelled").cast("bigint").alias("cancelled_orders"),
        F.sum(F.when(F.col("delivered") == 1, F.col("items")).otherwise(0)).alias("delivered_items"),
        F.max(F.when(F.col("delivered") == 1, F.col("items"))).alias("largest_delivered_order"),
        F.sum("both").alias("items_with_both_changes"),
        (F.max("longest") - F.min("shortest")).alias("duration_range_min"))
    return order_stats.select(
        F.coalesce("items_ordered", F.lit(0)).cast("bigint").alias("items_ordered"),
        "orders",
        F.coalesce("delivered_orders", F.lit(0)).cast("bigint").alias("delivered_orders"),
        F.coalesce("cancelled_orders", F.lit(0)).cast("bigint").alias("cancelled_orders"),
        F.coalesce("delivered_items", F.lit(0)).cast("bigint").alias("delivered_items"),
        F.col("largest_delivered_order").cast("bigint").alias("largest_delivered_order"),
        F.coalesce("items_with_both_changes", F.lit(0)).cast("bigint")
        .alias("items_with_both_changes"),
        F.col("duration_range_min").cast("int").alias("duration_range_min"))


def delivered_items_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines per product.

    Columns: pizza_id int, product_name string, delivered_items bigint.
    """
    counts = (_lines_with_status(spark, data_dir).where("delivered")
              .groupBy("pizza_id").agg(F.count(F.lit(1)).alias("delivered_items")))
    return counts.select("pizza_id", product_name(F.col("pizza_id")).alias("product_name"),
                         "delivered_items")


def items_per_customer_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered, delivered, changed and unchanged items per customer and product.

    Columns: customer_id bigint, pizza_id int, items bigint, delivered_items bigint,
    changed_items bigint, unchanged_items bigint.
    """
    changed = _has("exclusions") | _has("extras")
    return (_lines_with_status(spark, data_dir).groupBy("customer_id", "pizza_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if("delivered").alias("delivered_items"),
        F.count_if(F.col("delivered") & changed).alias("changed_items"),
        F.count_if(F.col("delivered") & ~changed).alias("unchanged_items")))


def items_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items ordered in each hour of the day (all lines, identical ones included).

    Columns: hour_of_day int, items bigint.
    """
    return (read_table(spark, data_dir, "customer_orders")
            .groupBy(F.hour("order_time").cast("int").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("items")))


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and items per weekday (full English name) of order_time.

    Columns: weekday string, orders bigint, items bigint.
    """
    return (read_table(spark, data_dir, "customer_orders")
            .groupBy(F.date_format("order_time", "EEEE").alias("weekday"))
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("items")))


# --- per-order delivery figures ------------------------------------------------

def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order: ``customer_id``, number of ``items`` and ``order_time``."""
    return (read_table(spark, data_dir, "customer_orders").groupBy("order_id")
            .agg(F.min("customer_id").alias("customer_id"), F.count(F.lit(1)).alias("items"),
                 F.min("order_time").alias("order_time")))


def pickup_wait() -> Column:
    return whole_minutes_between("order_time", "pickup_time").cast("bigint")


def speed_kmh() -> Column:
    """Average speed; NULL for a delivery that took no time."""
    speed = F.try_divide(F.col("distance_km").cast("double"), F.col("duration_min").cast("double") / 60.0)
    return F.when(F.col("duration_min") != 0, speed)


def delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered order: items, pickup wait, duration, distance and average speed.

    Lines are reduced to one row per order before the join, so order-level
    figures are never weighted by the number of lines.
    Columns: order_id bigint, customer_id bigint, runner_id bigint, items bigint,
    order_time timestamp_ntz, pickup_time timestamp_ntz, pickup_wait_min bigint,
    distance_km decimal(8,2), duration_min int, speed_kmh double.
    """
    delivered = deliveries(spark, data_dir).where(~F.col("cancelled"))
    return order_totals(spark, data_dir).join(delivered, "order_id").select(
        "order_id", "customer_id", "runner_id", "items", "order_time", "pickup_time",
        pickup_wait().alias("pickup_wait_min"), "distance_km", "duration_min", speed_kmh().alias("speed_kmh"))


def prep_time_by_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pickup wait of delivered orders grouped by their item count.

    Columns: items bigint, orders bigint, avg_pickup_wait_min double.
    """
    return (delivery_metrics(spark, data_dir).groupBy("items")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg("pickup_wait_min").cast("double").alias("avg_pickup_wait_min")))


def avg_distance_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders and mean delivery distance per customer (one value per order).

    Columns: customer_id bigint, delivered_orders bigint, avg_distance_km double.
    """
    return (delivery_metrics(spark, data_dir).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.avg(F.col("distance_km").cast("double")).alias("avg_distance_km")))


def runner_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per runner: dispatched and delivered orders, success percent, mean wait and speed.

    Means cover delivered orders whose lines are known.  Dispatches without a runner form a group.
    Columns: runner_id bigint, dispatched bigint, delivered bigint, success_pct double,
    avg_pickup_wait_min double, avg_speed_kmh double.
    """
    known = order_totals(spark, data_dir).select("order_id", "order_time", F.lit(True).alias("known"))
    delivered = ~F.col("cancelled")
    per_runner = deliveries(spark, data_dir).join(known, "order_id", "left").groupBy("runner_id").agg(
        F.count_distinct("order_id").alias("dispatched"),
        F.count_distinct(F.when(delivered, F.col("order_id"))).alias("delivered"),
        F.avg(F.when(delivered, pickup_wait())).cast("double").alias("avg_pickup_wait_min"),
        F.avg(F.when(delivered & F.col("known"), speed_kmh())).alias("avg_speed_kmh"))
    return per_runner.select(
        "runner_id", "dispatched", "delivered", pct("delivered", "dispatched").alias("success_pct"),
        "avg_pickup_wait_min", "avg_speed_kmh")


# --- toppings -------------------------------------------------------------------

def line_topping_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per exclusion or extra item of every order line, with its list position.

    Columns: order_id bigint, line_no int, kind string, pos int, topping_id int.
    """
    return (_changes(order_lines(spark, data_dir), "order_id", "line_no")
            .select("order_id", "line_no", "kind", "pos", "topping_id"))


def _changes(lines: DataFrame, *keys: str) -> DataFrame:
    """``keys`` with ``kind``, ``pos`` and ``topping_id`` for each listed exclusion and extra."""
    tagged = F.concat(
        F.transform("exclusions", lambda x, i: F.struct(F.lit("exclusion").alias("kind"),
                                                         (i + 1).alias("pos"),
                                                         x.alias("topping_id"))),
        F.transform("extras", lambda x, i: F.struct(F.lit("extra").alias("kind"),
                                                     (i + 1).alias("pos"),
                                                     x.alias("topping_id"))))
    return (lines.select(*keys, F.explode(tagged).alias("c"))
            .select(*keys, "c.kind", F.col("c.pos").cast("int").alias("pos"),
                    F.col("c.topping_id").cast("int").alias("topping_id")))


def order_line_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusions and extras of each line paired by position, the shorter list padded.

    A line with both lists empty gives one row with both items NULL.
    Columns: order_id bigint, line_no int, pos int, pizza_id int, exclusion int, extra int.
    """
    from bizlens.operators import zip_lists
    lines = order_lines(spark, data_dir).select("order_id", "line_no", "pizza_id",
                                                "exclusions", "extras")
    return zip_lists(lines, "exclusions", "extras", "exclusion", "extra").select(
        "order_id", "line_no", "pos", "pizza_id", "exclusion", "extra")


def popular_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each known topping is excluded and added, dense-ranked within each kind.

    Columns: kind string, topping_id int, topping_name string, times bigint, rank int.
    """
    counts = (_changes(unnumbered_lines(spark, data_dir))
              .where(F.col("topping_id").between(1, len(TOPPINGS)))
              .groupBy("kind", "topping_id").agg(F.count(F.lit(1)).alias("times")))
    w = Window.partitionBy("kind").orderBy(F.col("times").desc())
    return counts.select("kind", "topping_id", topping_name(F.col("topping_id")).alias("topping_name"),
                         "times", F.dense_rank().over(w).cast("int").alias("rank"))


def _names_by_id(ids: Column) -> Column:
    """Names of the distinct known toppings in ``ids``, ascending by id, joined by ', '."""
    return F.array_join(F.transform(F.array_sort(known_toppings(ids)),
                                    lambda x: topping_name(x)), ", ")


def line_label(pizza_id: Column, ex: Column, add: Column) -> Column:
    """'Meatlovers - Exclude Beef, Cheese - Extra Bacon'; empty parts omitted.

    ``ex`` and ``add`` are the joined names of the excluded and extra toppings
    (see :func:`_names_by_id`); pass them as columns so each is built once.
    """
    return F.when(product_name(pizza_id).isNotNull(), F.concat(
        product_name(pizza_id),
        F.when(ex != "", F.concat(F.lit(" - Exclude "), ex)).otherwise(F.lit("")),
        F.when(add != "", F.concat(F.lit(" - Extra "), add)).otherwise(F.lit(""))))


def order_line_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readable label per order line naming its product, exclusions and extras.

    Columns: order_id bigint, line_no int, pizza_id int, label string.
    """
    lines = order_lines(spark, data_dir).withColumns(
        {"__ex": _names_by_id(F.col("exclusions")), "__add": _names_by_id(F.col("extras"))})
    return lines.select("order_id", "line_no", "pizza_id",
                        line_label(F.col("pizza_id"), F.col("__ex"), F.col("__add"))
                        .alias("label"))


def _kept_and_extra(pizza_id: Column, exclusions: Column, extras: Column) -> tuple[Column, Column]:
    """Recipe toppings left after exclusions, and the distinct known extras."""
    kept = F.array_except(recipe(pizza_id), F.coalesce(exclusions, F.array().cast("array<int>")))
    return kept, known_toppings(extras)


def ingredient_list(pizza_id: Column, kept: Column, extra: Column) -> Column:
    """'Meatlovers: 2xBacon, Beef, ...': toppings by lower-cased name, doubles marked '2x'.

    ``kept`` and ``extra`` are the line's kept recipe toppings and distinct
    known extras (see :func:`_kept_and_extra`); pass them as columns so they
    are computed once per line.  The name order of the twelve toppings is
    fixed, so each line walks that order once; no per-line sort is needed.
    """
    by_name = sorted(range(1, len(TOPPINGS) + 1), key=lambda t: TOPPINGS[t - 1].lower())

    def entry(t: Column) -> Column:
        in_kept, in_extra = F.array_contains(kept, t), F.array_contains(extra, t)
        return (F.when(in_kept & in_extra, F.concat(F.lit("2x"), topping_name(t)))
                .when(in_kept | in_extra, topping_name(t)))

    used = F.filter(F.transform(F.array(*[F.lit(t) for t in by_name]), entry),
                    lambda e: e.isNotNull())
    return F.when(product_name(pizza_id).isNotNull(),
                  F.concat(product_name(pizza_id), F.lit(": "), F.array_join(used, ", ")))


def line_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's final ingredient list: recipe minus exclusions plus extras.

    Columns: order_id bigint, line_no int, pizza_id int, ingredients string.
    """
    kept, extra = _kept_and_extra(F.col("pizza_id"), F.col("exclusions"), F.col("extras"))
    lines = order_lines(spark, data_dir).withColumns({"__kept": kept, "__extra": extra})
    return lines.select("order_id", "line_no", "pizza_id",
                        ingredient_list(F.col("pizza_id"), F.col("__kept"), F.col("__extra"))
                        .alias("ingredients"))


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity of each topping over the lines of delivered orders.

    A line uses a topping once if its recipe keeps it and once more if it is
    an extra, matching :func:`line_ingredients`.
    Columns: topping_id int, topping_name string, quantity bigint.
    """
    lines = _lines_with_status(spark, data_dir).where("delivered")
    kept, extra = _kept_and_extra(F.col("pizza_id"), F.col("exclusions"), F.col("extras"))
    used = lines.select(F.explode(F.concat(kept, extra)).alias("topping_id"))
    counts = used.groupBy("topping_id").agg(F.count(F.lit(1)).alias("quantity"))
    return counts.select(F.col("topping_id").cast("int").alias("topping_id"),
                         topping_name(F.col("topping_id")).alias("topping_name"), "quantity")


def _price_of(key: Column, prices: dict[int, str], default: str) -> Column:
    out = F.lit(default).cast("decimal(12,2)")
    for k, v in prices.items():
        out = F.when(key == k, F.lit(v).cast("decimal(12,2)")).otherwise(out)
    return out


def delivery_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered order: list revenue, extras surcharge, runner cost and money left over.

    Runner cost is charged once per order from its distance; left_over is the
    list revenue less runner cost (extras are reported but not added).
    Columns: order_id bigint, base_revenue decimal(12,2), extras_charge decimal(12,2),
    runner_cost decimal(12,2), left_over decimal(12,2).
    """
    known_extras = F.filter("extras", lambda x: x.between(1, len(TOPPINGS)))
    surcharge = F.aggregate(known_extras, F.lit(0).cast("decimal(12,2)"),
                            lambda acc, x: (acc + _price_of(x, EXTRA_PRICE, DEFAULT_EXTRA_PRICE))
                            .cast("decimal(12,2)"))
    per_order = (unnumbered_lines(spark, data_dir)
                 .groupBy("order_id")
                 .agg(F.sum(_price_of(F.col("pizza_id"), LINE_PRICE, DEFAULT_LINE_PRICE))
                      .alias("base_revenue"),
                      F.sum(surcharge).alias("extras_charge")))
    delivered = deliveries(spark, data_dir).where(~F.col("cancelled"))
    cost = F.coalesce(F.lit(RUNNER_COST_PER_KM).cast("decimal(4,2)") * F.col("distance_km"),
                      F.lit(0)).cast("decimal(12,2)")
    return (per_order.join(delivered, "order_id")
            .select("order_id", F.col("base_revenue").cast("decimal(12,2)").alias("base_revenue"),
                    F.col("extras_charge").cast("decimal(12,2)").alias("extras_charge"),
                    cost.alias("runner_cost"))
            .withColumn("left_over",
                        (F.col("base_revenue") - F.col("runner_cost")).cast("decimal(12,2)")))


# --- runners and ratings ------------------------------------------------------------

def runner_signups_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runners registering in each week counted from 1 January: days 1-7 are week 1, 8-14 week 2.

    Runners without a registration date form a row with NULL year and week.
    Columns: registration_year int, week int, week_start date, runners bigint.
    """
    day = F.col("registration_date")
    year_start = F.make_date(F.year(day), F.lit(1), F.lit(1))
    weeks = F.floor(F.datediff(day, year_start) / 7).cast("int")
    return (read_table(spark, data_dir, "runners")
            .groupBy(F.year(day).alias("registration_year"), (weeks + 1).alias("week"),
                     F.date_add(year_start, weeks * 7).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("runners")))


def delivery_duration_spread_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest minus shortest delivery duration per runner; NULL without a timed delivery.

    Columns: runner_id bigint, longest_min int, shortest_min int, spread_min int.
    """
    minutes = F.when(~F.col("cancelled"), F.col("duration_min"))
    return (deliveries(spark, data_dir).groupBy("runner_id")
            .agg(F.max(minutes).alias("longest_min"), F.min(minutes).alias("shortest_min"))
            .withColumn("spread_min", F.col("longest_min") - F.col("shortest_min")))


def delivery_report_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful deliveries with the customer's rating, order, pickup, duration and speed.

    Unrated deliveries keep a NULL rating.
    Columns: order_id bigint, customer_id bigint, runner_id bigint, rating int,
    order_time timestamp_ntz, pickup_time timestamp_ntz, pickup_wait_min bigint,
    duration_min int, distance_km decimal(8,2), speed_kmh double, items bigint.
    """
    return (delivery_metrics(spark, data_dir)
            .join(read_table(spark, data_dir, "ratings"), "order_id", "left")
            .select("order_id", "customer_id", "runner_id", "rating", "order_time",
                    "pickup_time", "pickup_wait_min", "duration_min", "distance_km",
                    "speed_kmh", "items"))


def standard_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's recipe as a list of topping names in alphabetical order.

    A topping counts once per recipe; toppings that are unknown or have no name
    are left out, and a recipe without any other has NULL ingredients.
    Columns: pizza_id bigint, pizza_name string, ingredients string.
    """
    recipes = read_table(spark, data_dir, "pizza_recipes")
    named = F.when(F.col("topping_name").isNotNull(),
                   F.struct(F.lower("topping_name").alias("folded"), "topping_name", "topping_id"))
    return (recipes.join(read_table(spark, data_dir, "pizza_toppings"), "topping_id", "left")
            .groupBy("pizza_id")
            .agg(F.min("pizza_name").alias("pizza_name"), F.sort_array(F.collect_set(named)).alias("toppings"))
            .select("pizza_id", "pizza_name", F.when(F.size("toppings") > 0, F.array_join(
                F.transform("toppings", lambda t: t["topping_name"]), ", ")).alias("ingredients")))


def daily_peak_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day with a pickup, the most deliveries under way at once, since when, and their runners.

    A delivery is under way from its pickup up to, not including, the end of its
    duration.  Deliveries are laid out by the hours that they touch, so that a busy
    day spans many tasks; each hour counts starts against ends, and the day's peak is
    the first of the greatest counts.
    Columns: day date, pickups bigint, peak bigint, peak_from timestamp_ntz, runners bigint.
    """
    counted = (deliveries(spark, data_dir).where(~F.col("cancelled") & F.col("pickup_time").isNotNull() & (F.col("duration_min") > 0))
               .select("order_id", "runner_id", F.col("pickup_time").alias("begins"),
                       F.expr("pickup_time + make_dt_interval(0, 0, duration_min)").cast("timestamp_ntz").alias("ends")))
    last_hour = F.expr("date_trunc('hour', ends - interval 1 second)").cast("timestamp_ntz")
    by_hour = counted.withColumn("hour", F.explode(F.sequence(
        F.date_trunc("hour", "begins").cast("timestamp_ntz"), last_hour, F.expr("interval 1 hour"))))
    moments = F.array(F.struct(F.greatest("begins", "hour").alias("at"), F.lit(1).alias("change")), F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change")))
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    levels = (by_hour.select("hour", F.explode(moments).alias("m")).select("hour", "m.*")
              .where(F.col("at") < F.col("hour") + F.expr("interval 1 hour"))
              .groupBy("hour", "at").agg(F.sum("change").alias("change")).withColumn("level", F.sum("change").over(so_far)))
    # The greatest level, at its first moment.
    peaks = (levels.groupBy(F.to_date("hour").alias("day"))
             .agg(F.min(F.struct((-F.col("level")).alias("less"), F.col("at").alias("peak_from"))).alias("top"))
             .select("day", (-F.col("top.less")).alias("peak"), "top.peak_from"))
    pickups = counted.groupBy(F.to_date("begins").alias("day")).agg(F.count(F.lit(1)).alias("pickups"))
    days = pickups.join(peaks, "day").withColumn("hour", F.date_trunc("hour", "peak_from").cast("timestamp_ntz"))
    return (by_hour.join(days, "hour").where((F.col("begins") <= F.col("peak_from")) & (F.col("peak_from") < F.col("ends")))
            .groupBy("day", "pickups", "peak", "peak_from").agg(F.count_distinct("runner_id").alias("runners")))
