"""Pizza delivery: clean order lines and runner trips, then report on volume, speed and money.

``customer_orders`` holds one row per pizza (identical rows are separate
pizzas); ``runner_orders`` one row per order's trip (a repeated trip row is an
exact copy).  Raw trips carry units and sentinels in text ('12.3km',
'25 mins', 'null'); ``clean_trips`` types them and fails the job on a value in
no known form.

Lines are reduced to one row per order (count, first order time, smallest
customer) before they meet trips, so every join is one row per order on each
side and no pizza is repeated by a repeated trip.  Filters on trips are semi
joins.  "Delivered" is defined per report, as each one states.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ledgerly.functions.columns import (exact_ratio, id_list, int_div, is_empty_list, leading_int,
                                        minutes_between, nullify, number_before_unit, padded_weekday,
                                        safe_corr, week_from_jan1)
from ledgerly.operators.cleaning import check_domain
from ledgerly.operators.distinct_counts import count_ids, id_bitmaps
from ledgerly.operators.lists import explode_ids, name_lists
from ledgerly.sources.sinks import run_folder, store_and_reload, store_in_buckets
from ledgerly.sources.tables import Tables

PICKUP_FORMAT = "yyyy-MM-dd HH:mm:ss"
RATING_LABELS = ("1", "2", "3", "4", "5")
DEFAULT_RATING = "3"
PRICES = {1: 12, 2: 10}


# --- cleaning ---------------------------------------------------------------

def clean_lines(lines: DataFrame) -> DataFrame:
    """Order lines with '' and 'null' in exclusions and extras turned into NULL."""
    return lines.withColumns({"exclusions": nullify("exclusions"), "extras": nullify("extras")})


def _pickup(c: Column) -> Column:
    text = nullify(c, ["null"])
    well_formed = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    parsed = F.to_timestamp_ntz(F.when(well_formed, text), F.lit(PICKUP_FORMAT))
    return (F.when(text.isNull(), F.lit(None).cast("timestamp_ntz"))
            .when(well_formed & parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit("unparseable pickup_time: '"), text, F.lit("'")))
                       .cast("timestamp_ntz")))


def _done_orders(trips: DataFrame) -> DataFrame:
    """Orders whose trip has a duration; reads two columns, and repeated trips don't matter to a semi join."""
    duration = F.col("duration") if _are_clean(trips) else leading_int(nullify("duration", ["null"]), "duration")
    return trips.filter(duration.isNotNull()).select("order_id")


def _are_clean(trips: DataFrame) -> bool:
    return isinstance(trips.schema["duration"].dataType, IntegerType)


def clean_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """Typed trips, one per distinct raw row: pickup timestamp, km, minutes, cancellation.

    'null' and NULL give NULL in pickup_time, distance and duration;
    distance is the number before an optional 'km'; duration the leading
    digits ('105 mins' is 105); cancellation '' and 'null' become NULL.

    Only ``columns`` are read and returned, all by default.  Trips that are clean
    already, such as the stored table, are taken as they are, so every report can start from either.
    """
    columns = columns or ("order_id", "runner_id", "pickup_time", "distance", "duration", "cancellation")
    if _are_clean(trips):
        return trips.select(*columns)
    typed = {"pickup_time": lambda: _pickup(F.col("pickup_time")),
             "distance": lambda: number_before_unit(nullify("distance", ["null"]), "km", "distance"),
             "duration": lambda: leading_int(nullify("duration", ["null"]), "duration"),
             "cancellation": lambda: nullify("cancellation")}
    # a hash aggregate on the row: its partial step collapses copies before the shuffle, so an
    # order id repeated in a third of the rows leaves each task as one row
    return trips.select(*columns).distinct().select(*[typed[c]().alias(c) if c in typed else c for c in columns])


def _per_order(lines: DataFrame) -> DataFrame:
    """One row per order: pizzas, first order time and smallest customer id."""
    return lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("pizzas"),
                                         F.min("order_time").alias("order_time"),
                                         F.min("customer_id").alias("customer_id"))


def _delivered_raw(trips: DataFrame) -> DataFrame:
    """Order ids of raw trips whose cancellation is NULL, '' or 'null'."""
    return trips.filter(is_empty_list("cancellation")).select("order_id")


def _price(pizza: Column, prices: dict[int, int], default: int = 0) -> Column:
    out = None
    for pid, price in prices.items():
        out = F.when(pizza == pid, price) if out is None else out.when(pizza == pid, price)
    return out.otherwise(default)


# --- counts and volumes -----------------------------------------------------

def order_counts(lines: DataFrame) -> DataFrame:
    # one distinct count at a time: two in one aggregate would write every row once for each of them
    counts = lines.agg(F.count(F.lit(1)).alias("pizzas"), F.count_distinct("order_id").alias("orders"))
    return counts.withColumn("customers", lines.agg(F.count_distinct("customer_id")).scalar())


def customer_bitmaps(lines: DataFrame) -> DataFrame:
    """The customers of every month as bitmaps, to be stored and merged to any longer period."""
    dated = lines.filter(F.col("order_time").isNotNull()).select("customer_id", F.to_date(F.date_trunc("month", "order_time")).alias("month"))
    return id_bitmaps(dated, "customer_id", ["month"])


def customers_per_period(bitmaps: DataFrame) -> DataFrame:
    """How many different customers ordered in each month, quarter and year, from the bitmaps of the months."""
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("starts")) for p in ("month", "quarter", "year")])
    return count_ids(bitmaps.select("bucket", "ids", F.inline(periods)), ["period", "starts"], "customers")


def delivered_orders_by_runner(trips: DataFrame) -> DataFrame:
    return (trips.filter(is_empty_list("cancellation"))
            .groupBy("runner_id").agg(F.count_distinct("order_id").alias("delivered")))


def _only_delivered(lines: DataFrame, trips: DataFrame | None) -> DataFrame:
    """Lines of delivered orders when ``trips`` is given; all lines otherwise."""
    return lines if trips is None else lines.join(_delivered_raw(trips), "order_id", "left_semi")


def pizzas_by_type(lines: DataFrame, trips: DataFrame | None = None) -> DataFrame:
    """Pizzas per type; pass ``trips`` to count delivered orders only."""
    return _only_delivered(lines, trips).groupBy("pizza_id").agg(F.count(F.lit(1)).alias("orders"))


def pizzas_by_customer(lines: DataFrame, trips: DataFrame | None = None) -> DataFrame:
    """Pizzas per customer and type; pass ``trips`` to count delivered orders only."""
    return _only_delivered(lines, trips).groupBy("customer_id", "pizza_id").agg(
        F.count(F.lit(1)).alias("orders"))


def largest_orders(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Delivered orders with the most pizzas, ties kept."""
    delivered = lines.join(_delivered_raw(trips), "order_id", "left_semi")
    counts = delivered.groupBy("order_id").agg(F.count(F.lit(1)).alias("orders"))
    most = counts.agg(F.max("orders")).scalar()
    return counts.filter(F.col("orders") == most).select("order_id", "orders", F.lit(1).alias("ranking"))


def change_counts(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Per customer, delivered pizzas with at least one change and with none."""
    delivered = lines.join(_delivered_raw(trips), "order_id", "left_semi")
    changed = ~is_empty_list("exclusions") | ~is_empty_list("extras")
    return delivered.groupBy("customer_id").agg(F.count_if(changed).alias("atleastone_changes"),
                                                F.count_if(~changed).alias("no_change"))


def both_changes(lines: DataFrame, trips: DataFrame | None = None) -> DataFrame:
    """Pizzas with both exclusions and extras; pass ``trips`` to count delivered orders only."""
    both = ~is_empty_list("exclusions") & ~is_empty_list("extras")
    return _only_delivered(lines, trips).agg(F.count_if(both).alias("pizzas_with_change"))


def hourly_volume(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.hour("order_time").cast("int").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("pizza_sold"))


def weekday_volume(lines: DataFrame) -> DataFrame:
    return lines.groupBy(padded_weekday("order_time").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("pizza_sold"))


def active_customers(lines: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """For every day, how many different customers ordered in the last 1, 7 and 28 days (``active_1``, ...).

    A customer counts from each day with an order until the span is over or their next day with an order
    begins, so these stretches never overlap.  Their beginnings and ends are counted per day and added
    up over the calendar: orders are read once, and no day's customers are held in one place.
    """
    day = F.to_date("order_time")
    days = lines.select("customer_id", day.alias("day")).filter(F.col("day").isNotNull()).distinct()
    following = days.withColumn("next", F.lead("day").over(Window.partitionBy("customer_id").orderBy("day")))

    def change(at: Column, **counts: int) -> Column:
        return F.struct(at.alias("day"), *[F.lit(counts.get(f"active_{s}", 0)).alias(f"active_{s}") for s in spans])
    begins = change(F.col("day"), **{f"active_{s}": 1 for s in spans})
    ends = [change(F.least(F.date_add("day", s), "next"), **{f"active_{s}": -1}) for s in spans]
    names = [f"active_{s}" for s in spans]
    changes = (following.select(F.explode(F.array(begins, *ends)).alias("c")).select("c.*")
               .groupBy("day").agg(*[F.sum(n).alias(n) for n in names]))
    calendar = days.agg(F.min("day").alias("a"), F.max("day").alias("b")).filter("a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    upto = Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(changes, "day", "left").select("day", *[F.coalesce(F.sum(n).over(upto), F.lit(0)).cast("long").alias(n) for n in names])


# --- timing and distance ----------------------------------------------------

def _picked_up_orders(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Delivered orders with lines: runner, pickup, first order time and size."""
    picked = clean_trips(trips, "order_id", "runner_id", "pickup_time", "cancellation").filter(F.col("cancellation").isNull() & F.col("pickup_time").isNotNull())
    return picked.join(_per_order(lines), "order_id", "inner").withColumn(
        "wait", minutes_between("order_time", "pickup_time"))


def pickup_delay_by_runner(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Mean minutes from order to pickup per runner, each delivered order once."""
    return _picked_up_orders(lines, trips).groupBy("runner_id").agg(F.avg("wait").alias("avg_pickup_minutes"))


def size_prep_correlation(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """100 x Pearson correlation of pizzas per order and preparation minutes."""
    return _picked_up_orders(lines, trips).agg((F.lit(100.0) * safe_corr("pizzas", "wait")).alias("correlation"))


def customer_distance(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Mean trip distance per customer over their pizzas; cancelled orders left out."""
    typed = clean_trips(trips, "order_id", "distance", "cancellation")
    kept = lines.select("order_id", "customer_id").join(typed, "order_id", "left").filter(
        F.col("cancellation").isNull())
    return kept.groupBy("customer_id").agg(F.avg("distance").alias("avg_distance"))


def duration_range(trips: DataFrame) -> DataFrame:
    done = clean_trips(trips, "duration", "cancellation").filter(F.col("cancellation").isNull() & F.col("duration").isNotNull())
    return done.agg((F.max("duration") - F.min("duration")).cast("int").alias("diff"))


def _with_speed(df: DataFrame, out: str = "avg_speed") -> DataFrame:
    """Add ``out``: km/h from ``distance`` and ``duration``, rounded to 2 decimals.

    The quotient keeps 21 decimals of a distance with up to 10, so a value next to
    half a hundredth is still on its own side when it is rounded.
    """
    speed = F.try_divide(F.col("distance").cast("decimal(18,10)") * F.lit(60), F.col("duration").cast("decimal(10,0)"))
    return df.withColumn(out, F.round(speed, 2).cast("double"))


def delivery_speed(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Every trip with a duration: its pizza count and average speed."""
    done = clean_trips(trips, "order_id", "runner_id", "distance", "duration").filter(F.col("duration").isNotNull())
    counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("pizza_count"))
    joined = done.join(counts, "order_id", "left")
    return _with_speed(joined).select(
        "order_id", F.coalesce("pizza_count", F.lit(0)).alias("pizza_count"), "runner_id", "distance", "avg_speed")


def runner_success_rate(trips: DataFrame, rounded: bool = False) -> DataFrame:
    """Percent of each runner's trips completed (duration not NULL and not 0).

    Truncated to a whole number (2 of 3 is 66); ``rounded=True`` rounds half
    away from zero instead (67).
    """
    typed = clean_trips(trips, "order_id", "runner_id", "duration")
    done = F.col("duration").isNotNull() & (F.col("duration") != 0)
    per_runner = typed.groupBy("runner_id").agg(F.count_if(done).alias("_done"), F.count(F.lit(1)).alias("_all"))
    pct = exact_ratio("_done", "_all", 0, factor=100).cast("long") if rounded else \
        int_div(F.col("_done") * 100, F.col("_all"))
    return per_runner.select("runner_id", pct.alias("percent_delivery"))


# --- toppings ---------------------------------------------------------------

def ingredient_usage(lines: DataFrame, trips: DataFrame, register: DataFrame) -> DataFrame:
    """Portions of each registered topping that the delivered pizzas used.

    A pizza uses its recipe without its exclusions, and one more portion of each
    extra.  Pizzas are counted per (type, exclusions, extras) first, so lists are
    taken apart once per combination and not per pizza.
    """
    entries = register.select("entry_kind", "entry_id", "name", "toppings").distinct()
    recipes = entries.filter("entry_kind = 'pizza'").select(F.col("entry_id").alias("pizza_id"), F.array_distinct(id_list("toppings")).alias("recipe"))
    toppings = entries.filter("entry_kind = 'topping'").select(F.col("entry_id").alias("topping_id"), F.col("name").alias("topping_name"))
    pizzas = (lines.join(_delivered_raw(trips), "order_id", "left_semi")
              .groupBy(F.col("pizza_id").cast("long").alias("pizza_id"), "exclusions", "extras").agg(F.count(F.lit(1)).alias("n")))
    none = F.array().cast("array<int>")
    used = F.concat(F.array_except(F.coalesce("recipe", none), F.coalesce(id_list("exclusions"), none)),
                    F.array_distinct(F.coalesce(id_list("extras"), none)))
    portions = (pizzas.join(recipes, "pizza_id", "left").select("n", F.explode(used.cast("array<long>")).alias("topping_id"))
                .groupBy("topping_id").agg(F.sum("n").alias("portions")))
    return toppings.join(portions, "topping_id", "left").select(
        "topping_id", "topping_name", F.coalesce("portions", F.lit(0)).cast("long").alias("portions"))


def ingredient_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ingredient_usage(t.customer_orders, t.runner_orders, t.delivery_register)


def weekly_runner_signups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-ups per week of the runners on file; repeated entries count once, undated ones not at all."""
    runners = Tables(spark, tables_dir).delivery_register.filter("entry_kind = 'runner' and registration_date is not null")
    return weekly_runner_signups(runners.select(F.col("entry_id").alias("runner_id"), "registration_date").distinct())


def menu_on_file(register: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pizza names, recipes and topping names of the register; repeated entries count once."""
    def entries(kind: str, *columns: Column) -> DataFrame:
        return register.filter(F.col("entry_kind") == kind).select(F.col("entry_id").alias(f"{kind}_id"), *columns).distinct()
    return (entries("pizza", F.col("name").alias("pizza_name")), entries("pizza", F.col("toppings")),
            entries("topping", F.col("name").alias("topping_name")))


def recipe_ingredients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingredients of every pizza on file; one that a recipe lists twice appears once."""
    names, recipes, toppings = menu_on_file(Tables(spark, tables_dir).delivery_register)
    once = F.array_join(F.array_distinct(id_list("toppings")).cast("array<string>"), ",")
    return recipe_ingredients(recipes.withColumn("toppings", once), toppings, names)


def add_menu_item_job(spark: SparkSession, tables_dir: str, pizza_name: str = "Supreme Pizza",
                      topping_ids: Sequence[int] = tuple(range(1, 13))) -> DataFrame:
    """The menu on file with a new pizza under the next free id; a pizza without a recipe has an empty list."""
    names, recipes, _ = menu_on_file(Tables(spark, tables_dir).delivery_register)
    names, recipes = add_menu_item(names, recipes, None, pizza_name, list(topping_ids))
    return names.join(recipes, "pizza_id")



def extra_counts(lines: DataFrame) -> DataFrame:
    """How many pizzas have each topping as an extra; one listed twice for a pizza counts once."""
    return explode_ids(lines, "extras", "topping_id", once=True).groupBy("topping_id").agg(
        F.count(F.lit(1)).alias("tally"))


def exclusion_counts(lines: DataFrame) -> DataFrame:
    """How many pizzas leave each topping out; one listed twice for a pizza counts once."""
    return explode_ids(lines, "exclusions", "topping_id", once=True).groupBy("topping_id").agg(
        F.count(F.lit(1)).alias("count_exclusion"))


def recipe_ingredients(recipes: DataFrame, toppings: DataFrame, names: DataFrame) -> DataFrame:
    """One row per pizza type and topping of its packed recipe list."""
    items = explode_ids(recipes, "toppings", "topping_id", keep=["pizza_id"])
    return (items.join(toppings, "topping_id", "inner").join(names, "pizza_id", "inner")
            .select("pizza_id", "pizza_name", "topping_id", "topping_name"))


def line_labels(lines: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Each line labelled 'Name - Exclude a, b - Extra c' from the lookups, in list order.

    Labels are built once per distinct exclusions text and extras text and
    joined back, so a line costs a lookup, not an explode.  What the lookups lack
    is labelled by its id: 'Pizza 3', 'Topping 13'.
    """
    lines = clean_lines(lines)
    excl = name_lists(lines, "exclusions", toppings, "topping_id", "topping_name", "_excl", unknown="Topping ")
    extra = name_lists(lines, "extras", toppings, "topping_id", "topping_name", "_extra", unknown="Topping ")
    labelled = (lines.join(names.select("pizza_id", "pizza_name"), "pizza_id", "left")
                .join(excl, "exclusions", "left").join(extra, "extras", "left"))
    name = F.coalesce("pizza_name", F.concat(F.lit("Pizza "), F.col("pizza_id").cast("string")))
    label = F.concat_ws(" - ", name,
                        F.when(F.col("_excl") != "", F.concat(F.lit("Exclude "), F.col("_excl"))),
                        F.when(F.col("_extra") != "", F.concat(F.lit("Extra "), F.col("_extra"))))
    return labelled.select("order_id", "pizza_id", "exclusions", "extras",
                           F.when(name.isNotNull(), label).alias("pizza_type"))


def add_menu_item(names: DataFrame, recipes: DataFrame, pizza_id: int | None, pizza_name: str,
                  topping_ids: list[int]) -> tuple[DataFrame, DataFrame]:
    """Append a pizza type and its recipe; the new list is written '1, 2, 3' like the others.

    Existing recipe lists are rewritten to the same ', ' separator, so every
    list in the returned recipes has one format.  With ``pizza_id=None`` the
    new type takes the next free id (one above the largest in ``names``),
    computed by Spark as a one-row aggregate.
    """
    spark = names.sparkSession
    packed = ", ".join(str(t) for t in topping_ids)
    if pizza_id is None:
        new_id = names.agg((F.coalesce(F.max("pizza_id"), F.lit(0)) + 1).alias("pizza_id"))
        new_name = new_id.select("pizza_id", F.lit(pizza_name).alias("pizza_name"))
        new_recipe = new_id.select("pizza_id", F.lit(packed).alias("toppings"))
    else:
        new_name = spark.createDataFrame([(pizza_id, pizza_name)], names.schema)
        new_recipe = spark.createDataFrame([(pizza_id, packed)], recipes.schema)
    all_recipes = recipes.unionByName(new_recipe).withColumn(
        "toppings", F.array_join(F.transform(id_list("toppings"), lambda i: i.cast("string")), ", "))
    return names.unionByName(new_name), all_recipes


# --- money ------------------------------------------------------------------

def revenue(lines: DataFrame, trips: DataFrame, prices: dict[int, int] | None = None) -> DataFrame:
    """Revenue of delivered pizzas (trip with a duration) at fixed prices per type."""
    done = _done_orders(trips)
    delivered = lines.join(done, "order_id", "left_semi")
    return delivered.agg(F.sum(_price(F.col("pizza_id"), prices or PRICES)).cast("long").alias("profit"))


def revenue_with_extras(lines: DataFrame, base_first: int = 12, base_other: int = 10,
                        per_extra: bool = False, trips: DataFrame | None = None) -> DataFrame:
    """Revenue of all pizzas: base price plus $1 for one extra, $2 for two or more.

    ``per_extra=True`` charges $1 for every extra; pass ``trips`` to count
    delivered orders only.
    """
    n_extras = F.size(id_list("extras"))
    base = F.when(F.col("pizza_id") == 1, base_first).otherwise(base_other)
    charge = n_extras if per_extra else F.when(n_extras >= 2, 2).when(n_extras == 1, 1).otherwise(0)
    return _only_delivered(lines, trips).agg(F.sum(base + charge).cast("long").alias("revenue"))


def net_profit(lines: DataFrame, trips: DataFrame, prices: dict[int, int] | None = None,
               rate_per_km: str = "0.30", pay_per_trip: bool = False) -> DataFrame:
    """Delivered pizza revenue less ``rate_per_km`` per km for every pizza carried, 2 dp.

    ``pay_per_trip=True`` pays the runner once per trip instead of once per
    pizza.  Computed in decimals, so the result is exact before its final
    rounding.
    """
    typed = clean_trips(trips, "order_id", "distance").filter(F.col("distance").isNotNull())
    price = _price(F.col("pizza_id"), prices or PRICES)
    per_order = lines.groupBy("order_id").agg(F.sum(price).alias("income"), F.count(F.lit(1)).alias("pizzas"))
    rows = per_order.join(typed, "order_id", "inner")
    carried = F.lit(1) if pay_per_trip else F.col("pizzas")
    pay = F.col("distance").cast("decimal(18,10)") * F.lit(Decimal(rate_per_km)) * carried
    total = F.sum("income").cast("decimal(20,0)") - F.sum(pay)
    return rows.agg(F.round(total, 2).cast("double").alias("profit"))


# --- ratings and the delivery report ----------------------------------------

def _ratings_frame(spark: SparkSession, ratings) -> DataFrame | None:
    if ratings is None:
        return None
    if isinstance(ratings, DataFrame):
        return ratings.select("order_id", check_domain("rating", RATING_LABELS, "rating").alias("_given"))
    if wrong := {k: v for k, v in dict(ratings).items() if str(v) not in RATING_LABELS}:
        raise ValueError(f"rating outside {list(RATING_LABELS)}: {wrong}")
    return spark.createDataFrame([(int(k), str(v)) for k, v in dict(ratings).items()],
                                 "order_id long, _given string")


def runner_ratings(lines: DataFrame, trips: DataFrame, ratings=None) -> DataFrame:
    """One rating per order delivered (NULL cancellation): the given label, else '3'.

    ``ratings`` maps order_id to a label ('1' to '5'), as a dict or a
    DataFrame of (order_id, rating).  Any other label fails the job, also one of
    an order that was not delivered.
    """
    delivered = clean_trips(trips, "order_id", "runner_id", "cancellation").filter(F.col("cancellation").isNull()).select("order_id", "runner_id")
    customers = lines.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"))
    rated = delivered.join(customers, "order_id", "left")
    given = _ratings_frame(lines.sparkSession, ratings)
    if given is not None:
        rated = rated.join(given, "order_id", "left")
        label = F.coalesce(F.col("_given"), F.lit(DEFAULT_RATING))
    else:
        label = F.lit(DEFAULT_RATING)
    return rated.select("order_id", "runner_id", "customer_id",
                        check_domain(label, RATING_LABELS, "rating").alias("rating"))


def delivery_report(lines: DataFrame, trips: DataFrame, ratings: DataFrame | None = None) -> DataFrame:
    """One row per completed delivery (trip with a duration), whatever its pizza count.

    Lines are aggregated to the order first and the ratings are one row per
    order, so nothing multiplies.  Without ``ratings`` every delivered order
    (NULL cancellation) carries the default label, as ``runner_ratings``
    stores it; that is read off the trip row itself, with no second pass over
    the trips and lines.
    """
    typed = clean_trips(trips).filter(F.col("duration").isNotNull())
    report = typed.join(_per_order(lines), "order_id", "left")
    if ratings is not None:
        report = report.join(ratings.select("order_id", "rating"), "order_id", "left")
        rating = F.col("rating")
    else:
        rating = F.when(F.col("cancellation").isNull(), F.lit(DEFAULT_RATING))
    return _with_speed(report.withColumn("_rating", rating)).select(
        "order_id", "customer_id", "runner_id", F.col("_rating").alias("rating"), "order_time", "pickup_time",
        minutes_between("order_time", "pickup_time").alias("time_to_pickup"), "duration", "avg_speed",
        F.coalesce("pizzas", F.lit(0)).alias("total_pizza"))


def weekly_runner_signups(runners: DataFrame) -> DataFrame:
    """Runner registrations per week counted in seven-day blocks from 1 January ('01', '02', ...)."""
    reg = F.col("registration_date")
    return (runners.filter(reg.isNotNull())
            .groupBy(F.year(reg).cast("int").alias("registration_year"),
                     F.lpad(week_from_jan1(reg).cast("string"), 2, "0").alias("week"))
            .agg(F.count(F.lit(1)).alias("runners")))


# --- jobs over a folder of tables -------------------------------------------

def _tables(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    return t.customer_orders, t.runner_orders


def clean_customer_orders_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the clean order lines; returns the stored table."""
    path = out_path or f"{run_folder(spark, 'clean_customer_orders')}/customer_orders"
    return store_and_reload(clean_lines(Tables(spark, tables_dir).customer_orders), path)


def clean_runner_orders_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the typed trips; returns the stored table."""
    path = out_path or f"{run_folder(spark, 'clean_runner_orders')}/runner_orders"
    return store_and_reload(clean_trips(Tables(spark, tables_dir).runner_orders), path)


def store_delivery_tables(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                          buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Store the clean order lines and trips, both in buckets of orders; returns the two tables.

    Every report that joins orders and trips takes them in place of the raw tables, and then
    needs no shuffle for the join: rows of one order lie in the same bucket of both.
    """
    path = out_path or run_folder(spark, "delivery_tables")
    lines, trips = _tables(spark, tables_dir)
    return (store_in_buckets(clean_lines(lines), f"{path}/customer_orders", "order_id", buckets),
            store_in_buckets(clean_trips(trips), f"{path}/runner_orders", "order_id", buckets))


def order_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_counts(_tables(spark, tables_dir)[0])


def delivered_orders_by_runner_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivered_orders_by_runner(_tables(spark, tables_dir)[1])


def pizzas_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pizzas_by_type(_tables(spark, tables_dir)[0])


def pizzas_by_customer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pizzas_by_customer(_tables(spark, tables_dir)[0])


def largest_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return largest_orders(*_tables(spark, tables_dir))


def change_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_counts(*_tables(spark, tables_dir))


def both_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return both_changes(_tables(spark, tables_dir)[0])


def hourly_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_volume(_tables(spark, tables_dir)[0])


def weekday_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekday_volume(_tables(spark, tables_dir)[0])


def customers_per_period_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the monthly bitmaps at ``out_path`` and count the customers of every month, quarter and year."""
    bitmaps = customer_bitmaps(_tables(spark, tables_dir)[0])
    return customers_per_period(store_and_reload(bitmaps, out_path or f"{run_folder(spark, 'customer_bitmaps')}/bitmaps"))


def active_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_customers(_tables(spark, tables_dir)[0])


def pickup_delay_by_runner_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pickup_delay_by_runner(*_tables(spark, tables_dir))


def size_prep_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return size_prep_correlation(*_tables(spark, tables_dir))


def customer_distance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_distance(*_tables(spark, tables_dir))


def duration_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_range(_tables(spark, tables_dir)[1])


def delivery_speed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_speed(*_tables(spark, tables_dir))


def runner_success_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runner_success_rate(_tables(spark, tables_dir)[1])


def extra_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extra_counts(_tables(spark, tables_dir)[0])


def exclusion_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exclusion_counts(_tables(spark, tables_dir)[0])


def delivered_both_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pizzas of delivered orders with both exclusions and extras."""
    return both_changes(*_tables(spark, tables_dir))


def net_profit_per_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered pizza revenue less runner pay per km, the runner paid once per trip."""
    return net_profit(*_tables(spark, tables_dir), pay_per_trip=True)


def revenue_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return revenue(*_tables(spark, tables_dir), **params)


def revenue_with_extras_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return revenue_with_extras(_tables(spark, tables_dir)[0], **params)


def net_profit_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return net_profit(*_tables(spark, tables_dir), **params)


def line_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    names, _, toppings = menu_on_file(Tables(spark, tables_dir).delivery_register)
    return line_labels(_tables(spark, tables_dir)[0], names, toppings)


def runner_ratings_job(spark: SparkSession, tables_dir: str, ratings=None, out_path: str | None = None) -> DataFrame:
    """Check and store one rating per delivered order; returns the stored table."""
    path = out_path or f"{run_folder(spark, 'runner_ratings')}/runner_ratings"
    return store_and_reload(runner_ratings(*_tables(spark, tables_dir), ratings=ratings), path)


def delivery_report_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the delivery report; returns the stored table."""
    path = out_path or f"{run_folder(spark, 'delivery_report')}/delivery_report"
    return store_and_reload(delivery_report(*_tables(spark, tables_dir)), path)
