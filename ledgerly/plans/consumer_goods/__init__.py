"""Consumer-goods sales: markets, product ranges, gross sales, channels, quarters.

Tables: ``fact_sales_monthly`` (the large fact: one row per posting of a
month, product and customer), ``dim_customer``, ``dim_product`` and
``fact_gross_price`` (list price per product and fiscal year).  The fiscal
year starts on 1 September and is named for the calendar year it ends in.

Every aggregate over the fact table is partial (map-side) before its shuffle,
and dimension joins happen after aggregation where the grain allows, so the
shuffled data is bounded by products and customers rather than by sales rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerly.functions.columns import exact_ratio, fiscal_quarter
from ledgerly.operators.forecasts import seasonal_forecast
from ledgerly.operators.ranking import ntile_sums, rows_at_extremes, top_k_with_ties
from ledgerly.sources.sinks import run_folder, store_and_reload, write_table
from ledgerly.sources.tables import Tables


def _unique_prices(prices: DataFrame) -> DataFrame:
    # a repeated price row is an exact copy; keep one per product and year
    return prices.select("product_code", "fiscal_year", "gross_price").dropDuplicates(
        ["product_code", "fiscal_year"])


def customer_markets(customers: DataFrame, customer: str = "Brightlane Direct",
                     region: str = "APAC") -> DataFrame:
    """Distinct markets (exact text) where chain ``customer`` trades within ``region``."""
    return (customers
            .filter((F.col("customer") == customer) & (F.col("region") == region) & F.col("market").isNotNull())
            .select("market").distinct())


def product_volume_change(sales: DataFrame, y0: int = 2020, y1: int = 2021) -> DataFrame:
    """Per product sold in both fiscal years: quantities and 100*(new - old)/new.

    One pass over the two years with conditional sums; a product qualifies
    when each year has a row with a non-NULL quantity.
    """
    qty, fy = F.col("sold_quantity"), F.col("fiscal_year")
    per_product = (sales.filter(fy.isin(y0, y1))
                   .groupBy("product_code")
                   .agg(F.sum(F.when(fy == y0, qty)).alias("products_2020"),
                        F.sum(F.when(fy == y1, qty)).alias("products_2021")))
    return (per_product
            .filter(F.col("products_2020").isNotNull() & F.col("products_2021").isNotNull())
            .select("product_code",
                    F.col("products_2020").cast("long").alias("products_2020"),
                    F.col("products_2021").cast("long").alias("products_2021"),
                    exact_ratio(F.col("products_2021") - F.col("products_2020"), F.col("products_2021"),
                                2, 100).alias("percentage_chg")))


def unique_product_change(sales: DataFrame, y0: int = 2020, y1: int = 2021) -> DataFrame:
    """Distinct products sold in each of two fiscal years and the percentage increase."""
    fy = F.col("fiscal_year")
    pairs = sales.filter(fy.isin(y0, y1)).select("product_code", "fiscal_year").distinct()
    counts = pairs.agg(F.count_if(fy == y0).alias("unique_products_2020"),
                       F.count_if(fy == y1).alias("unique_products_2021"))
    return counts.select(
        F.col("unique_products_2020").cast("long").alias("unique_products_2020"),
        F.col("unique_products_2021").cast("long").alias("unique_products_2021"),
        exact_ratio(F.col("unique_products_2021") - F.col("unique_products_2020"),
                    F.col("unique_products_2020"), 2, 100).alias("percentage_chg"))


def products_per_segment(products: DataFrame) -> DataFrame:
    """Number of product rows per segment of the catalogue."""
    return products.groupBy("segment").agg(F.count(F.lit(1)).alias("product_count"))


def segment_range_growth(sales: DataFrame, products: DataFrame, y0: int = 2020, y1: int = 2021) -> DataFrame:
    """Distinct products sold per segment in two fiscal years and the difference.

    Sales are reduced to distinct (product, year) pairs before the join, so
    the join sees at most products x 2 rows.
    """
    fy = F.col("fiscal_year")
    pairs = sales.filter(fy.isin(y0, y1)).select("product_code", "fiscal_year").distinct()
    per_segment = (pairs.join(products.select("product_code", "segment"), "product_code", "inner")
                   .groupBy("segment")
                   .agg(F.count_if(fy == y1).alias("c1"), F.count_if(fy == y0).alias("c0")))
    c0 = F.when(F.col("c0") > 0, F.col("c0"))
    return (per_segment.filter(F.col("c1") > 0)
            .select("segment", F.col("c1").cast("long").alias("product_count_2021"),
                    c0.cast("long").alias("product_count_2020"),
                    (F.col("c1") - c0).cast("long").alias("difference")))


def monthly_gross_sales(sales: DataFrame, customers: DataFrame, prices: DataFrame,
                        customer: str = "Brightlane Direct") -> DataFrame:
    """Gross sales (quantity x price of the sale's fiscal year) per calendar month for one chain."""
    codes = customers.filter(F.col("customer") == customer).select("customer_code")
    # quantities are summed per month and product first, so prices meet one row per (month, product)
    quantities = (sales.join(codes, "customer_code", "left_semi")
                  .groupBy("date", "product_code", "fiscal_year").agg(F.sum("sold_quantity").alias("q")))
    priced = quantities.join(_unique_prices(prices), ["product_code", "fiscal_year"], "inner")
    return (priced.groupBy(F.month("date").alias("month"), F.year("date").alias("year"))
            .agg(F.sum(F.col("q") * F.col("gross_price")).cast("decimal(38,4)").alias("gross_sales_amount")))


def peak_fiscal_quarter(sales: DataFrame, year: int = 2020, start_month: int = 9) -> DataFrame:
    """The fiscal quarter with the largest sold quantity (lowest quarter on a tie)."""
    per_quarter = (sales.filter(F.col("fiscal_year") == year)
                   .groupBy(fiscal_quarter("date", start_month).alias("quarter"))
                   .agg(F.sum("sold_quantity").cast("long").alias("total_sold_quantity")))
    return per_quarter.orderBy(F.col("total_sold_quantity").desc_nulls_last(), F.col("quarter").asc()).limit(1)


def peak_row_quartile(sales: DataFrame, year: int = 2020, buckets: int = 4) -> DataFrame:
    """Of ``buckets`` equal-count runs of the year's rows in date order, the one with most quantity.

    Rows are ordered by date, product_code, customer_code, sold_quantity
    (NULLs first).  The runs are computed by ``ntile_sums`` without a global
    sort.
    """
    rows = sales.filter(F.col("fiscal_year") == year).select(
        "date", "product_code", "customer_code", "sold_quantity")
    totals = ntile_sums(rows, buckets, ["date", "product_code", "customer_code", "sold_quantity"], "sold_quantity",
                        bucket_col="quarter", total_col="total_sold_quantity")
    return (totals.select(F.col("quarter").cast("int"), F.col("total_sold_quantity").cast("long"))
            .orderBy(F.col("total_sold_quantity").desc_nulls_last(), F.col("quarter").asc()).limit(1))


def priced_sales(sales: DataFrame, products: DataFrame, prices: DataFrame, terms: DataFrame) -> DataFrame:
    """Every sale with its division, price, cost and discount, and whether it can be ``priced``.

    A sale can be priced if it has a quantity and its product is in the
    catalogue and has a price and a cost in its fiscal year (the highest of
    several costs).  The discount is the mean over the customer's agreements of
    that year, 0 without any.
    """
    year = ["product_code", "fiscal_year"]
    costs = terms.filter(F.col("manufacturing_cost").isNotNull()).groupBy(*year).agg(
        F.max("manufacturing_cost").alias("manufacturing_cost"))
    pct = F.col("pre_invoice_discount_pct")
    discounts = terms.filter(F.col("customer_code").isNotNull() & pct.isNotNull()).groupBy("customer_code", "fiscal_year").agg(
        (F.sum(pct).cast("double") / F.count(pct)).alias("discount"))
    known = products.select("product_code", "division", F.lit(True).alias("listed"))
    joined = (sales.join(known, "product_code", "left").join(_unique_prices(prices), year, "left").join(costs, year, "left")
              .join(discounts, ["customer_code", "fiscal_year"], "left"))
    priced = (F.col("sold_quantity").isNotNull() & F.col("listed").isNotNull() & F.col("gross_price").isNotNull()
              & F.col("manufacturing_cost").isNotNull())
    return joined.select(*sales.columns, "division", "gross_price", "manufacturing_cost",
                         F.coalesce("discount", F.lit(0.0)).alias("discount"), priced.alias("priced"))


def sales_margin(priced: DataFrame) -> DataFrame:
    """Gross and net sales, cost and margin in percent of net sales, per fiscal year and division of priced sales."""
    gross = F.col("sold_quantity") * F.col("gross_price")
    sums = priced.groupBy("fiscal_year", "division").agg(
        F.sum(gross).cast("decimal(38,4)").alias("gross_sales"),
        F.sum(gross.cast("double") * (1 - F.col("discount"))).alias("net_sales"),
        F.sum(F.col("sold_quantity") * F.col("manufacturing_cost")).cast("decimal(38,4)").alias("total_cost"))
    margin = 100 * (F.col("net_sales") - F.col("total_cost").cast("double"))
    return sums.withColumn("margin_pct", F.try_divide(margin, F.col("net_sales")))


def sales_change_breakdown(sales: DataFrame, products: DataFrame, prices: DataFrame, before: int = 2020, after: int = 2021) -> DataFrame:
    """What changed gross sales between two fiscal years, per division: volume, price, new and dropped products.

    Sales of catalogue products with a price in their year count.  Volume is valued at
    the old prices and the price change at the new volume, so the four effects add up to the change exactly.
    """
    sold = (sales.filter(F.col("fiscal_year").isin(before, after) & F.col("sold_quantity").isNotNull())
            .groupBy("product_code", "fiscal_year").agg(F.sum("sold_quantity").alias("q")))
    priced = sold.join(_unique_prices(prices), ["product_code", "fiscal_year"])

    def of(year: int, column: str) -> Column:
        return F.max(F.when(F.col("fiscal_year") == year, F.col(column)))
    both = priced.groupBy("product_code").agg(of(before, "q").alias("q0"), of(after, "q").alias("q1"),
                                              of(before, "gross_price").alias("p0"), of(after, "gross_price").alias("p1"))
    q0, q1, p0, p1 = map(F.col, ("q0", "q1", "p0", "p1"))
    parts = {"sales_before": q0 * p0, "volume_effect": (q1 - q0) * p0, "price_effect": (p1 - p0) * q1,
             "new_products": F.when(q0.isNull(), q1 * p1), "dropped_products": F.when(q1.isNull(), -q0 * p0), "sales_after": q1 * p1}
    return both.join(products.select("product_code", "division"), "product_code").groupBy("division").agg(
        *[F.coalesce(F.sum(part), F.lit(0)).cast("decimal(38,4)").alias(name) for name, part in parts.items()])


def monthly_demand(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Quantity sold per division and month; products that the catalogue lacks are left out."""
    per_product = sales.groupBy("date", "product_code").agg(F.sum("sold_quantity").alias("q"))
    return (per_product.join(products.select("product_code", "division"), "product_code")
            .groupBy("division", F.col("date").alias("month")).agg(F.sum("q").alias("quantity")))


def demand_forecast(sales: DataFrame, products: DataFrame, months: int = 12) -> DataFrame:
    """The quantity that each division will sell in each of the next ``months`` months, with a range for 19 of 20 cases."""
    return seasonal_forecast(monthly_demand(sales, products), "division", "month", "quantity", months)


def channel_share(sales: DataFrame, customers: DataFrame, prices: DataFrame, year: int = 2021) -> DataFrame:
    """Gross sales in millions per channel in a fiscal year, with each channel's share of the total."""
    # customers are few and become channels first; quantities are then summed per channel and product, so
    # prices and decimal products meet a few thousand rows however many sales there are
    quantities = (sales.filter(F.col("fiscal_year") == year).join(customers.select("customer_code", "channel"), "customer_code", "inner")
                  .groupBy("channel", "product_code", "fiscal_year").agg(F.sum("sold_quantity").alias("q")))
    priced = quantities.join(_unique_prices(prices).filter(F.col("fiscal_year") == year), ["product_code", "fiscal_year"], "inner")
    per_channel = priced.groupBy("channel").agg(F.sum(F.col("q") * F.col("gross_price")).alias("amount"))
    per_channel = per_channel.withColumn("_grand", F.sum("amount").over(Window.partitionBy(F.lit(0))))
    return per_channel.select(
        "channel",
        exact_ratio("amount", F.lit(1_000_000), 2, input_scale=4, precision=38).alias("gross_sales_mln"),
        exact_ratio("amount", "_grand", 2, factor=100, input_scale=4, precision=38).alias("percentage"))


def top_products_per_division(sales: DataFrame, products: DataFrame, year: int = 2021,
                              depth: int = 3) -> DataFrame:
    """Top ``depth`` dense ranks of products by sold quantity within each division.

    Quantities are summed per product before the join to the product table,
    so the join and the ranking window see one row per product.
    """
    per_product = (sales.filter(F.col("fiscal_year") == year)
                   .groupBy("product_code")
                   .agg(F.sum("sold_quantity").cast("long").alias("total_sold_quantity"))
                   .filter(F.col("total_sold_quantity").isNotNull()))
    named = per_product.join(products.select("product_code", "division", "product"), "product_code", "inner")
    ranked = top_k_with_ties(named, ["division"], [F.col("total_sold_quantity").desc()], depth,
                             rank_col="rank_order")
    return ranked.select("division", "product_code", "product", "total_sold_quantity", "rank_order")


def cost_extremes(costs: DataFrame, products: DataFrame) -> DataFrame:
    """Products at the lowest and at the highest yearly manufacturing cost, ties kept.

    Every product-year row takes part; a product appears once per year at
    an extreme.
    """
    named = costs.join(products.select("product_code", "product"), "product_code", "left")
    return rows_at_extremes(named, "manufacturing_cost").select(
        "product_code", "product", "cost_year", "manufacturing_cost")


def top_discounts(deductions: DataFrame, customers: DataFrame, year: int = 2021, market: str = "Pireth",
                  depth: int = 5) -> DataFrame:
    """Customers with the highest mean pre-invoice discount in one market and fiscal year.

    The mean is rounded to 2 decimal places (as a percentage) before the
    dense ranking, so customers that round alike share a rank; the top
    ``depth`` ranks are returned.
    """
    in_market = customers.filter(F.col("market") == market).select("customer_code", "customer")
    per_customer = (deductions.filter(F.col("fiscal_year") == year)
                    .join(in_market, "customer_code", "inner")
                    .groupBy("customer_code", "customer")
                    .agg(F.sum("pre_invoice_discount_pct").alias("_s"),
                         F.count("pre_invoice_discount_pct").alias("_n")))
    per_customer = per_customer.select(
        "customer_code", "customer",
        exact_ratio("_s", "_n", 2, factor=100, input_scale=4).alias("avg_discount_percentage"))
    ranked = top_k_with_ties(per_customer, [], [F.col("avg_discount_percentage").desc_nulls_last()], depth,
                             rank_col="_rank")
    return ranked.filter(F.col("avg_discount_percentage").isNotNull()).drop("_rank")


# --- jobs over a folder of tables -------------------------------------------

def cost_extremes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost extremes over the table of yearly terms; repeated cost rows count once."""
    t = Tables(spark, tables_dir)
    costs = (t.fact_yearly_terms.filter(F.col("manufacturing_cost").isNotNull())
             .select("product_code", F.col("fiscal_year").alias("cost_year"), "manufacturing_cost").distinct())
    return cost_extremes(costs, t.dim_product)


def top_discounts_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Top discounts over the agreements in the table of yearly terms."""
    t = Tables(spark, tables_dir)
    return top_discounts(t.fact_yearly_terms.filter(F.col("customer_code").isNotNull()), t.dim_customer, **params)



def sales_change_breakdown_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sales_change_breakdown(t.fact_sales_monthly, t.dim_product, t.fact_gross_price, **params)


def demand_forecast_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    return demand_forecast(t.fact_sales_monthly, t.dim_product, **params)


def customer_markets_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return customer_markets(Tables(spark, tables_dir).dim_customer, **params)


def product_volume_change_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return product_volume_change(Tables(spark, tables_dir).fact_sales_monthly, **params)


def unique_product_change_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return unique_product_change(Tables(spark, tables_dir).fact_sales_monthly, **params)


def products_per_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_per_segment(Tables(spark, tables_dir).dim_product)


def segment_range_growth_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    return segment_range_growth(t.fact_sales_monthly, t.dim_product, **params)


def monthly_gross_sales_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monthly_gross_sales(t.fact_sales_monthly, t.dim_customer, t.fact_gross_price, **params)


def peak_fiscal_quarter_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return peak_fiscal_quarter(Tables(spark, tables_dir).fact_sales_monthly, **params)


def peak_row_quartile_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    return peak_row_quartile(Tables(spark, tables_dir).fact_sales_monthly, **params)


def sales_margin_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the priced sales and those set aside as the tables ``priced`` and ``set_aside``, and report the margins."""
    t = Tables(spark, tables_dir)
    path = out_path or run_folder(spark, "sales_margin")
    sales = priced_sales(t.fact_sales_monthly, t.dim_product, t.fact_gross_price, t.fact_yearly_terms)
    write_table(sales.filter(~F.col("priced")).drop("priced"), f"{path}/set_aside")
    return sales_margin(store_and_reload(sales.filter("priced").drop("priced"), f"{path}/priced"))


def channel_share_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    return channel_share(t.fact_sales_monthly, t.dim_customer, t.fact_gross_price, **params)


def top_products_per_division_job(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_products_per_division(t.fact_sales_monthly, t.dim_product, **params)
