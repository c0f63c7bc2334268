"""Restaurant loyalty: spend, visits, favourite items, member purchases and points.

Tables: ``diner_sales`` (one row per item bought; identical rows are separate
purchases), ``diner_menu`` (a small price list) and ``diner_members`` (join
date per member; a repeated member row is an exact copy).

Sales are heavily skewed toward a few customers and items.  Every per-customer
result is therefore a partial aggregate, and per-customer extremes are found by
aggregate plus semi join.  Where purchases meet the members, they are first
counted per customer, day and item.  A customer with a third of all sales then brings
a few thousand counts to the join (days times menu items), and jobs that
return every purchase repeat the rows afterwards, spread over all tasks.  The menu is joined after it has
been reduced to the columns used; Spark broadcasts it when its size
estimate is below the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerly.operators.repeats import repeat_rows
from ledgerly.sources.tables import Tables


def _members(members: DataFrame) -> DataFrame:
    return members.select("customer_id", "join_date").dropDuplicates(["customer_id"])


def _menu(menu: DataFrame) -> DataFrame:
    return menu.select("product_id", "product_name", "price")


def total_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Sum of menu prices of each customer's purchases (NULL when none is priced)."""
    return (sales.join(_menu(menu), "product_id", "left")
            .groupBy("customer_id").agg(F.sum("price").cast("long").alias("total_spent")))


def visit_days(sales: DataFrame) -> DataFrame:
    """Distinct order dates per customer."""
    return sales.groupBy("customer_id").agg(F.count_distinct("order_date").alias("num_visits_date"))


def item_popularity(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases of every menu item, 0 for items never bought."""
    counts = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return (_menu(menu).join(counts, "product_id", "left")
            .select("product_name", F.coalesce("n", F.lit(0)).cast("long").alias("sales_per_dish")))


def purchase_counts(sales: DataFrame) -> DataFrame:
    """How many of each item (``n``) each customer bought on each day."""
    return sales.groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("n"))


def _member_purchases(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    return (purchase_counts(sales).join(_members(members), "customer_id", "inner")
            .join(_menu(menu), "product_id", "inner"))


def spend_before_joining(sales: DataFrame, menu: DataFrame, members: DataFrame,
                         count_items: bool = False) -> DataFrame:
    """Distinct items and amount spent by each member strictly before joining.

    ``count_items=True`` counts every item bought instead of distinct item names.
    """
    before = _member_purchases(sales, menu, members).filter(F.col("order_date") < F.col("join_date"))
    orders = F.sum("n") if count_items else F.count_distinct("product_name")
    return before.groupBy(F.col("customer_id").alias("id")).agg(
        orders.alias("total_orders"), F.sum(F.col("n") * F.col("price")).alias("total_spent"))


def loyalty_points(sales: DataFrame, menu: DataFrame, bonus_item: str = "ramen bowl",
                   rate: int = 10, bonus_rate: int = 20) -> DataFrame:
    """Points per customer: ``rate`` per dollar, ``bonus_rate`` per dollar on the bonus item."""
    priced = sales.join(_menu(menu), "product_id", "left")
    per_dollar = F.when(F.col("product_name") == bonus_item, bonus_rate).otherwise(rate)
    return priced.groupBy("customer_id").agg(
        F.sum(F.col("price") * per_dollar).cast("long").alias("total_pts"))


def promo_points(sales: DataFrame, menu: DataFrame, members: DataFrame, bonus_item: str = "ramen bowl",
                 promo_days: int = 6, month: int = 1, rate: int = 10, bonus_rate: int = 20,
                 until=None) -> DataFrame:
    """Members' points on purchases in ``month`` (any year), double on everything in the promo week.

    A purchase from the join date to ``promo_days`` days later earns
    ``bonus_rate`` per dollar; otherwise the bonus item earns ``bonus_rate``
    and everything else ``rate``.  Rates do not stack.  With ``until`` (a
    date), all purchases up to and including that date count instead of one
    calendar month.
    """
    window = (F.col("order_date") <= F.lit(until).cast("date")) if until is not None else \
        (F.month("order_date") == month)
    rows = (purchase_counts(sales.filter(window))
            .join(_members(members), "customer_id", "inner")
            .join(_menu(menu), "product_id", "left"))
    in_promo = F.col("order_date").between(F.col("join_date"), F.date_add("join_date", promo_days))
    per_dollar = (F.when(in_promo, bonus_rate).when(F.col("product_name") == bonus_item, bonus_rate)
                  .otherwise(rate))
    return rows.groupBy("customer_id").agg(F.sum(F.col("n") * F.col("price") * per_dollar).alias("total_pts"))


def _counted_ledger(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    rows = (purchase_counts(sales).join(_members(members), "customer_id", "left")
            .join(_menu(menu), "product_id", "left"))
    member = F.when(F.col("join_date").isNotNull() & (F.col("order_date") >= F.col("join_date")), "Y") \
        .otherwise("N")
    return rows.select("customer_id", "order_date", "product_name", "price", member.alias("member"), "n")


def member_ledger(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase with its item, price and 'Y' when the buyer was a member that day."""
    return repeat_rows(_counted_ledger(sales, menu, members), "n")


def ranked_member_ledger(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """The member ledger with the date rank of each member purchase within its customer (1, 1, 3)."""
    # the purchases of all earlier days, counted over one row per day and item
    earlier = Window.partitionBy("customer_id", "member").orderBy(F.unix_date("order_date")).rangeBetween(Window.unboundedPreceding, -1)
    rank = F.when(F.col("member") == "Y", F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1).cast("int")
    ledger = _counted_ledger(sales, menu, members).withColumn("ranking", rank)
    return repeat_rows(ledger, "n")


def items_bought_together(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of menu items bought on one visit (customer and day), and how much more often than by chance.

    ``lift`` compares the visits with both items to those expected if customers chose them independently.
    Visits with the same items are counted first, and only these combinations are taken apart into pairs.
    """
    known = sales.join(_menu(menu), "product_id", "left_semi")
    visits = known.groupBy("customer_id", "order_date").agg(F.sort_array(F.collect_set("product_id")).alias("items"))
    baskets = visits.groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    single = baskets.select("n", F.explode("items").alias("product_id")).groupBy("product_id").agg(F.sum("n").alias("visits"))
    firsts = baskets.select("n", "items", F.posexplode("items").alias("at", "product_id_a"))
    pairs = (firsts.select("n", "product_id_a", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("product_id_b"))
             .groupBy("product_id_a", "product_id_b").agg(F.sum("n").alias("visits_together")))
    named = single.join(menu.select("product_id", "product_name"), "product_id")
    for side in "ab":
        pairs = pairs.join(named.select(*[F.col(c).alias(f"{c}_{side}") for c in named.columns]), f"product_id_{side}")
    every = baskets.agg(F.sum("n")).scalar()
    lift = F.col("visits_together").cast("double") * every / (F.col("visits_a").cast("double") * F.col("visits_b"))
    return pairs.select("product_id_a", "product_name_a", "product_id_b", "product_name_b", "visits_together", lift.alias("lift"))


def monthly_buyers_approx(sales: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per month (HyperLogLog++; standard error ``relative_error``).

    Each task keeps a fixed-size sketch per month, so memory does not grow
    with the number of buyers and a hot customer costs nothing extra.
    """
    return sales.groupBy(F.trunc("order_date", "month").alias("month_start")).agg(
        F.approx_count_distinct("customer_id", relative_error).cast("long").alias("buyers"))


# --- jobs over a folder of tables -------------------------------------------

def total_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return total_spend(t.diner_sales, t.diner_menu)


def visit_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_days(Tables(spark, tables_dir).diner_sales)


def item_popularity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return item_popularity(t.diner_sales, t.diner_menu)


def spend_before_joining_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return spend_before_joining(t.diner_sales, t.diner_menu, t.diner_members)


def loyalty_points_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    return loyalty_points(t.diner_sales, t.diner_menu, **params)


def promo_points_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    return promo_points(t.diner_sales, t.diner_menu, t.diner_members, **params)


def member_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return member_ledger(t.diner_sales, t.diner_menu, t.diner_members)


def ranked_member_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ranked_member_ledger(t.diner_sales, t.diner_menu, t.diner_members)


def items_bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return items_bought_together(t.diner_sales, t.diner_menu)


def monthly_buyers_approx_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return monthly_buyers_approx(Tables(spark, tables_dir).diner_sales, **params)
