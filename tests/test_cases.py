"""Hand-worked cases for the jobs: boundaries, ties, NULLs and repeated rows."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerly.functions.columns import exact_ratio
from ledgerly.plans import consumer_goods as cg
from ledgerly.plans import delivery as dl
from ledgerly.plans import hospitals as ho
from ledgerly.plans import hotels as ht
from ledgerly.plans import loyalty as ly
from ledgerly.plans import subscriptions as sb
from ledgerly.plans import survey as sv
from ledgerly.plans import weekly_retail as wr
from ledgerly.sources.schemas import schema_of

D = dt.date
T = dt.datetime


def frame(spark, table, rows):
    return spark.createDataFrame(rows, schema_of(table))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect()) if cols else sorted(map(tuple, df.collect()))


# --- consumer goods ---------------------------------------------------------

def test_volume_change_is_relative_to_newer_year(spark):
    sales = frame(spark, "fact_sales_monthly", [(D(2019, 10, 1), "A", 1, 50, 2020), (D(2020, 10, 1), "A", 1, 100, 2021),
                                                (D(2020, 10, 1), "B", 1, 5, 2021), (D(2019, 10, 1), "C", 1, None, 2020),
                                                (D(2020, 10, 1), "C", 1, 3, 2021)])
    assert rows(cg.product_volume_change(sales)) == [("A", 50, 100, Decimal("50.00"))]


def test_gross_sales_use_the_price_of_the_sales_fiscal_year(spark):
    sales = frame(spark, "fact_sales_monthly", [(D(2020, 10, 1), "A", 7, 3, 2021)])
    customers = frame(spark, "dim_customer", [(7, "Chain", "E-Commerce", "Direct", "M", "EU", None)])
    prices = frame(spark, "fact_gross_price", [("A", 2020, Decimal(10)), ("A", 2021, Decimal(12)),
                                               ("A", 2021, Decimal(12))])
    got = cg.monthly_gross_sales(sales, customers, prices, customer="Chain").first()
    assert (got.month, got.year, got.gross_sales_amount) == (10, 2020, Decimal("36.0000"))


def test_top_products_keep_ties(spark):
    sales = frame(spark, "fact_sales_monthly", [(D(2020, 10, 1), f"P{i}", 1, q, 2021)
                                                for i, q in enumerate([9, 9, 7, 5, 1])])
    products = frame(spark, "dim_product", [(f"P{i}", "Div", "S", "C", f"prod{i}", None) for i in range(5)])
    got = rows(cg.top_products_per_division(sales, products), "product_code", "rank_order")
    assert got == [("P0", 1), ("P1", 1), ("P2", 2), ("P3", 3)]


def test_peak_row_quartile_splits_rows_not_months(spark):
    sales = frame(spark, "fact_sales_monthly", [(D(2019, 9, 1), "A", i, q, 2020) for i, q in
                                                enumerate([1, 1, 1, 1, 1, 100, 1, 1, 1])])
    got = cg.peak_row_quartile(sales).first()
    # 9 rows give runs of 3, 2, 2 and 2 rows; row 6 (quantity 100) is in run 3
    assert (got.quarter, got.total_sold_quantity) == (3, 101)


# --- loyalty ----------------------------------------------------------------

@pytest.fixture
def diner(spark):
    menu = frame(spark, "diner_menu", [(1, "ramen bowl", 10), (2, "gyoza", 5), (3, "chef special", None)])
    members = frame(spark, "diner_members", [("A", D(2021, 1, 10)), ("A", D(2021, 1, 10))])
    sales = frame(spark, "diner_sales", [("A", D(2021, 1, 9), 1), ("A", D(2021, 1, 10), 2),
                                         ("A", D(2021, 1, 11), 2), ("A", D(2021, 1, 11), 2),
                                         ("A", D(2021, 1, 16), 2), ("A", D(2021, 1, 17), 2),
                                         ("B", D(2021, 1, 5), 3), ("B", D(2021, 1, 5), 9)])
    return sales, menu, members


def test_promo_points_double_in_the_first_week_only(spark, diner):
    sales, menu, members = diner
    got = dict(rows(ly.promo_points(sales, menu, members)))
    # 10*20 (ramen before joining) + 5*20*3 (promo week) + 5*20 (16th) + 5*10 (17th)
    assert got == {"A": 200 + 300 + 100 + 50}


def test_spend_is_null_when_nothing_is_priced(spark, diner):
    sales, menu, _ = diner
    assert dict(rows(ly.total_spend(sales, menu)))["B"] is None
    assert dict(rows(ly.item_popularity(sales, menu)))["chef special"] == 1


# --- weekly retail ----------------------------------------------------------

def test_clean_weekly_sales_row(spark):
    raw = frame(spark, "weekly_sales", [("15/6/20", "EU", "Retail", "F3", "New", 200, 201),
                                        ("06/04/20", "EU", "Shopify", "null", "New", 0, 5),
                                        (None, "EU", "Retail", None, "Guest", 1, None)])
    got = wr.clean_weekly_sales(raw).collect()
    assert (got[0].to_date, got[0].week_num, got[0].age_band, got[0].demographic, got[0].avg_transactions) == (
        D(2020, 6, 15), 25, "Retirees", "Families", Decimal("1.01"))
    assert (got[1].segment, got[1].age_band, got[1].demographic, got[1].avg_transactions) == (
        "unknown", "unknown", "unknown", None)
    assert (got[2].to_date, got[2].segment, got[2].demographic) == (None, None, "unknown")


def test_missing_weeks_ignores_rows_without_a_date(spark):
    raw = frame(spark, "weekly_sales", [("6/4/20", "EU", "Retail", "C1", "New", 1, 1),
                                        (None, "EU", "Retail", "C1", "New", 1, 1)])
    assert wr.missing_weeks(wr.clean_weekly_sales(raw)).count() == 51
    assert wr.missing_weeks(wr.clean_weekly_sales(raw.filter("week_date is not null"))).count() == 51


def test_before_after_uses_inclusive_week_ranges(spark):
    mondays = [D(2020, 1, 6) + dt.timedelta(weeks=w - 2) for w in range(13, 38)]
    raw = frame(spark, "weekly_sales", [(f"{d.day}/{d.month}/20", "EU", "Retail", "C1", "New", 1, 10)
                                        for d in mondays])
    got = wr.before_after_change(wr.clean_weekly_sales(raw)).first()
    assert (got.before_change, got.after_change, got.diff) == (120, 130, 10)


# --- subscriptions ----------------------------------------------------------

def test_trial_conversion_follows_date_order(spark):
    subs = frame(spark, "subscriptions", [(1, 0, D(2020, 1, 1)), (1, 2, D(2020, 1, 8)), (1, 1, D(2020, 2, 8)),
                                          (1, 2, D(2020, 1, 8))])
    assert rows(sb.trial_conversions(subs), "next_plan", "conversions") == [(2, 1)]


def test_days_to_annual_bin_edges(spark):
    subs = frame(spark, "subscriptions", [(c, p, d) for c, gap in [(1, 29), (2, 30), (3, 360), (4, -1)]
                                          for p, d in [(0, D(2020, 1, 1)), (3, D(2020, 1, 1) + dt.timedelta(gap))]])
    assert rows(sb.days_to_annual_bins(subs), "bin", "customers") == [(0, 1), (1, 1), (2, 1), (13, 1)]


# --- delivery ---------------------------------------------------------------

def _lines(spark, rows_):
    return frame(spark, "customer_orders", rows_)


def _trips(spark, rows_):
    return frame(spark, "runner_orders", rows_)


def test_clean_trips_types_every_form(spark):
    trips = _trips(spark, [(1, 1, "2021-01-01 18:15:34", "7km", "25mins", ""),
                           (2, 1, "2021-01-01 19:10:54", "7.5 km", "105 mins", None),
                           (3, 1, "null", "null", "null", "Customer Cancellation"),
                           (3, 1, "null", "null", "null", "Customer Cancellation"),
                           (4, 2, "2021-01-02 00:12:37", "8", "27", "null")])
    got = rows(dl.clean_trips(trips))
    assert got == [(1, 1, T(2021, 1, 1, 18, 15, 34), 7.0, 25, None), (2, 1, T(2021, 1, 1, 19, 10, 54), 7.5, 105, None),
                   (3, 1, None, None, None, "Customer Cancellation"), (4, 2, T(2021, 1, 2, 0, 12, 37), 8.0, 27, None)]


@pytest.mark.parametrize("field,value", [("pickup_time", "yesterday"), ("distance", "far"), ("duration", "fast")])
def test_clean_trips_fails_on_unknown_forms(spark, field, value):
    row = {"order_id": 1, "runner_id": 1, "pickup_time": "2021-01-01 18:15:34", "distance": "7", "duration": "20",
           "cancellation": None, field: value}
    trips = _trips(spark, [tuple(row.values())])
    with pytest.raises(Exception, match="unparseable"):
        dl.clean_trips(trips).collect()


def test_delivery_reports_on_one_order(spark):
    t0 = T(2021, 1, 1, 18, 0, 0)
    lines = _lines(spark, [(1, 9, 1, "4", None, t0), (1, 9, 1, None, "1, 4, 5", t0), (1, 9, 2, "", "null", t0),
                           (2, 8, 1, None, None, t0)])
    trips = _trips(spark, [(1, 3, "2021-01-01 19:15:00", "10km", "20", None),
                           (1, 3, "2021-01-01 19:15:00", "10km", "20", None),
                           (2, 3, "null", "null", "null", "Restaurant Cancellation"),
                           (5, 4, "2021-01-01 19:00:00", "5", "30", "")])
    assert rows(dl.change_counts(lines, trips)) == [(9, 2, 1)]
    assert rows(dl.pickup_delay_by_runner(lines, trips)) == [(3, 75.0)]
    assert rows(dl.delivery_speed(lines, trips), "order_id", "pizza_count", "avg_speed") == [(1, 3, 30.0), (5, 0, 10.0)]
    assert rows(dl.revenue_with_extras(lines)) == [(12 + 14 + 10 + 12,)]
    assert dl.net_profit(lines, trips).first().profit == pytest.approx(12 + 12 + 10 - 3 * 3.0)
    report = dl.delivery_report(lines, trips)
    assert rows(report, "order_id", "total_pizza", "rating") == [(1, 3, "3"), (5, 0, "3")]


def test_success_rate_truncates(spark):
    trips = _trips(spark, [(1, 1, "2021-01-01 18:15:34", "1", "20", None), (2, 1, "2021-01-01 18:15:34", "1", "30", None),
                           (3, 1, "null", "null", "null", "Customer Cancellation")])
    assert rows(dl.runner_success_rate(trips)) == [(1, 66)]


def test_size_prep_correlation_is_null_for_constant_sizes(spark):
    t0 = T(2021, 1, 1, 18, 0, 0)
    lines = _lines(spark, [(i, 1, 1, None, None, t0) for i in (1, 2, 3)])
    trips = _trips(spark, [(i, 1, f"2021-01-01 18:{10 * i}:00", "1", "10", None) for i in (1, 2, 3)])
    assert dl.size_prep_correlation(lines, trips).first().correlation is None


def test_ratings_reject_labels_outside_one_to_five(spark):
    t0 = T(2021, 1, 1, 18, 0, 0)
    lines = _lines(spark, [(1, 5, 1, None, None, t0)])
    trips = _trips(spark, [(1, 2, "2021-01-01 18:30:00", "3", "15", None)])
    assert rows(dl.runner_ratings(lines, trips, {1: "5"})) == [(1, 2, 5, "5")]
    with pytest.raises(Exception, match="rating"):
        dl.runner_ratings(lines, trips, {1: "6"}).collect()


def test_labels_and_recipes_from_lookups(spark):
    from ledgerly.plans.delivery.menu import pizza_names, pizza_recipes, pizza_toppings
    t0 = T(2021, 1, 1, 18, 0, 0)
    lines = _lines(spark, [(1, 1, 1, "4, 1", "6,9", t0), (1, 1, 2, "null", "", t0), (2, 1, 1, None, "1", t0)])
    got = rows(dl.line_labels(lines, pizza_names(spark), pizza_toppings(spark)), "order_id", "pizza_type")
    assert got == [(1, "Meatlovers - Exclude Cheese, Bacon - Extra Mushrooms, Peppers"), (1, "Vegetarian"),
                   (2, "Meatlovers - Extra Bacon")]
    recipe = dl.recipe_ingredients(pizza_recipes(spark), pizza_toppings(spark), pizza_names(spark))
    assert recipe.filter("pizza_id = 2").count() == 6
    names, recipes = dl.add_menu_item(pizza_names(spark), pizza_recipes(spark), 3, "Supreme", list(range(1, 13)))
    assert names.count() == 3
    assert dict(rows(recipes))[3] == ", ".join(str(i) for i in range(1, 13))
    names, recipes = dl.add_menu_item(pizza_names(spark), pizza_recipes(spark), None, "Supreme", [1, 2])
    assert dict(rows(names))[3] == "Supreme"
    assert dict(rows(recipes)) == {1: "1, 2, 3, 4, 5, 6, 8, 10", 2: "4, 6, 7, 9, 11, 12", 3: "1, 2"}


# --- hospitals and survey ---------------------------------------------------

def _hospital(spark, rows_):
    return frame(spark, "hospital_outcomes", rows_)


def test_hospital_cleaning_and_reports(spark):
    raw = _hospital(spark, [(2016, "X", "H1", "1", "A", 1.0, 4, 10, "As Expected", "None", "1"),
                            (2018, "X", "H1", "1", "A", 1.0, 9, 10, "As Expected", "1", "1"),
                            (2018, "X", "H2", "None", "B", None, None, 10, None, "1", "1"),
                            (2018, "AAAA", "STATEWIDE", "None", "A", 1.0, 100, 1000, "x", "None", "None"),
                            (2018, None, "H3", "3", "A", 1.0, 1, 1, "x", "1", "1")])
    clean = ho.clean_hospital_outcomes(raw)
    assert clean.count() == 3
    assert rows(ho.leading_causes(clean)) == [(2016, "A"), (2018, "A")]
    change = rows(ho.yearly_condition_change(clean.filter("procedure_condition = 'A'")),
                  "incident_year", "previous_year", "diff")
    assert change == [(2016, "first year", None), (2018, "2016", 5)]
    surv = rows(ho.condition_survival(clean.filter("incident_year = 2018")), "procedure_condition", "total_cases",
                "survivors", "pct_survivors")
    assert surv == [("A", 10, 1, Decimal("10.00")), ("B", 10, None, None)]


def test_hospital_id_must_be_digits_or_none(spark):
    raw = _hospital(spark, [(2016, "X", "H1", "12a", "A", 1.0, 4, 10, "As Expected", "1", "1")])
    with pytest.raises(Exception, match="hospital id"):
        ho.clean_hospital_outcomes(raw).collect()


def test_salary_bands(spark):
    cols = schema_of("data_survey").fieldNames()
    base = dict.fromkeys(cols)
    answers = []
    # invented survey answers for the test
    for uid, band, industry, lang in [("1", "40k-65k", "Other: auto retail", "Other:MySQL"),
                                      ("2", "200k+", "Manufacturing", "Python")]:
        answers.append(tuple({**base, "unique_id": uid, "current_salary_usd": band, "industry": industry,
                              "programming_language": lang}.values()))
    clean = sv.salary_estimate(sv.clean_survey(frame(spark, "data_survey", answers)))
    got = rows(clean, "unique_id", "min_salary", "max_salary", "avg_salary", "industry_1",
               "programming_language_clean", "satisfaction_salary")
    assert got == [("1", 40, 65, 52.5, "Retail", "SQL", 0), ("2", 200, 0, 200.0, "Manufacturing", "Python", 0)]
    as_written = sv.salary_estimate(sv.clean_survey(frame(spark, "data_survey", answers)), midpoint=False)
    assert rows(as_written, "unique_id", "avg_salary") == [("1", 72.0), ("2", 200.0)]


# --- variants that answer the question as asked -----------------------------

def test_variants_differ_from_the_defaults(spark, diner):
    sales, menu, members = diner
    assert rows(ly.spend_before_joining(sales, menu, members)) == [("A", 1, 10)]
    more = sales.union(frame(spark, "diner_sales", [("A", D(2021, 1, 8), 1)]))
    assert rows(ly.spend_before_joining(more, menu, members, count_items=True)) == [("A", 2, 20)]
    assert rows(ly.promo_points(sales, menu, members, until=D(2021, 1, 11))) == [("A", 200 + 300)]

    raw = frame(spark, "weekly_sales", [("15/6/20", "EU", "Retail", "F3", "New", 200, 201)])
    assert wr.clean_weekly_sales(raw, week="jan1").first().week_num == 24

    trips = _trips(spark, [(1, 1, "2021-01-01 18:15:34", "10", "20", None), (2, 1, "2021-01-01 18:15:34", "1", "30", None),
                           (3, 1, "null", "null", "null", "Customer Cancellation")])
    assert rows(dl.runner_success_rate(trips, rounded=True)) == [(1, 67)]
    t0 = T(2021, 1, 1, 18, 0, 0)
    lines = _lines(spark, [(1, 9, 1, None, "1, 4, 5", t0), (1, 9, 1, None, None, t0), (3, 9, 2, None, None, t0)])
    assert rows(dl.revenue_with_extras(lines)) == [(14 + 12 + 10,)]
    assert rows(dl.revenue_with_extras(lines, per_extra=True)) == [(15 + 12 + 10,)]
    assert rows(dl.pizzas_by_type(lines, trips)) == [(1, 2)]
    assert dl.net_profit(lines, trips).first().profit == 24 - 6.0
    assert dl.net_profit(lines, trips, pay_per_trip=True).first().profit == 24 - 3.0

    raw = _hospital(spark, [(2018, "X", "H1", "1", "A", 1.0, 2, 10, "x", "1", "1"),
                            (2018, "X", "H2", "2", "A", None, None, 10, None, "1", "1")])
    clean = ho.clean_hospital_outcomes(raw)
    assert rows(ho.condition_survival(clean), "pct_survivors") == [(Decimal("40.00"),)]
    assert rows(ho.condition_survival(clean, complete_rows_only=True), "pct_survivors") == [(Decimal("80.00"),)]


def test_journeys_of_chosen_customers(spark):
    subs = frame(spark, "subscriptions", [(1, 0, D(2020, 1, 1)), (1, 1, D(2020, 1, 8)), (2, 0, None),
                                          (2, 4, D(2020, 1, 8)), (3, 0, D(2020, 1, 1))])
    got = rows(sb.customer_journeys(subs, customer_ids=[1, 2]), "customer_id", "plan_name", "rank_start")
    assert got == [(1, "basic monthly", 2), (1, "trial", 1), (2, "churn", 1), (2, "trial", 2)]


def test_row_after_trial_orders_null_plans_last(spark):
    subs = frame(spark, "subscriptions", [(1, 0, D(2020, 1, 1)), (1, None, D(2020, 1, 8)), (1, 4, D(2020, 1, 8)),
                                          (2, 0, D(2020, 1, 1)), (2, None, D(2020, 1, 1)),
                                          (3, 1, D(2020, 1, 1)), (4, 0, D(2020, 2, 1)), (4, 0, None)])
    got = {r.next_plan: (r.conversions, r.conversion_rate) for r in sb.trial_conversions(subs).collect()}
    assert got == {None: (2, Decimal("50.00")), 4: (1, Decimal("25.00"))}
    assert sb.trial_churn_rate(subs).first().churn_rate_from_free == Decimal("25.0")


def test_survey_profiling(spark):
    cols = schema_of("data_survey").fieldNames()
    # invented survey answers for the test
    answers = [tuple({**dict.fromkeys(cols), "unique_id": str(i), "programming_language": lang,
                      "educational_attainment": edu}.values())
               for i, (lang, edu) in enumerate([("Other:MySQL", "PhD"), ("other: r", "PhD"), ("Python", None),
                                                 ("Other:MySQL", "Masters")])]
    raw = frame(spark, "data_survey", answers)
    assert sv.distinct_answers(raw).first().n == 2
    assert rows(sv.other_answers(raw)) == [("Other:MySQL", 2), ("other: r", 1)]
    assert "educational_attainment" not in sv.working_copy(raw).columns


def test_speed_rounds_exactly_half_away_from_zero(spark):
    import random
    from decimal import ROUND_HALF_UP
    rng = random.Random(5)
    cases = [("1.005", 60), ("2.675", 60), ("10", 3), ("1", 7), ("0.125", 30), ("13.3km", 40), ("25 km", 25)]
    cases += [(f"{rng.randint(0, 40)}.{rng.randint(0, 999):03d}", rng.randint(1, 120)) for _ in range(300)]
    trips = _trips(spark, [(i + 1, 1, "2021-01-01 19:00:00", km, f"{mins} mins", None)
                           for i, (km, mins) in enumerate(cases)])
    got = dict(rows(dl.delivery_speed(_lines(spark, []), trips), "order_id", "avg_speed"))

    def want(km, mins):
        value = Decimal(km.replace("km", "").strip()) * 60 / Decimal(mins)
        return float(value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    assert got == {i + 1: want(km, mins) for i, (km, mins) in enumerate(cases)}
    assert got[1] == 1.01 and got[2] == 2.68


def test_ratios_beyond_64_bits_and_of_fractions_are_exact(spark):
    big = spark.sql("select 120020000000000000L a, 400000000000000001L b")
    assert str(big.select(exact_ratio("a", "b", 2, factor=100)).first()[0]) == "30.00"
    parts = spark.sql("select 0.6D a, 1.0D b union all select 1.5D, 2.0D")
    assert sorted(str(r[0]) for r in parts.select(exact_ratio("a", "b", 2, factor=100)).collect()) == ["60.00", "75.00"]


def test_whole_distance_counts_in_speed_and_pay(spark):
    lines = frame(spark, "customer_orders", [(1, 1, 1, None, None, None)] * 1000)
    trips = frame(spark, "runner_orders", [(1, 1, "2021-01-01 10:00:00", "1.00005km", "1 minute", None)])
    assert dl.delivery_speed(lines, trips).first().avg_speed == 60.0
    assert dl.net_profit(lines, trips).first().profit == pytest.approx(11699.99, abs=1e-9)


def test_labels_keep_ids_that_the_lookups_lack(spark):
    lines = frame(spark, "customer_orders", [(1, 1, 1, "13", None, None), (2, 1, 3, None, "1", None)])
    names, toppings = (spark.createDataFrame([(1, n)], s) for n, s in (("Meatlovers", "pizza_id int, pizza_name string"), ("Bacon", "topping_id int, topping_name string")))
    assert {r.pizza_type for r in dl.line_labels(lines, names, toppings).collect()} == {"Meatlovers - Exclude Topping 13", "Pizza 3 - Extra Bacon"}


def test_every_rating_label_is_checked(spark):
    lines = frame(spark, "customer_orders", [(1, 1, 1, None, None, None)])
    trips = frame(spark, "runner_orders", [(1, 1, "2021-01-01 10:00:00", "1km", "1 minute", None)])
    with pytest.raises(ValueError, match="rating"):
        dl.runner_ratings(lines, trips, {999: "9"})


def test_ingredient_usage_counts_recipes_less_exclusions_plus_extras(spark):
    lines = frame(spark, "customer_orders", [(1, 1, 1, "2, 2", "1,1", None), (1, 1, 1, None, "9", None), (2, 1, 1, None, None, None), (3, 1, 7, "1", "1", None)])
    trips = frame(spark, "runner_orders", [(1, 1, None, None, None, "null"), (1, 1, None, None, None, "null"), (2, 1, None, None, None, "Customer Cancellation"), (3, 1, None, None, None, None)])
    register = frame(spark, "delivery_register", [("pizza", 1, "P", "1 ,2", None)] * 2 + [("topping", i, f"t{i}", None, None) for i in (1, 2, 3)])
    assert rows(dl.ingredient_usage(lines, trips, register)) == [(1, "t1", 4), (2, "t2", 1), (3, "t3", 0)]


def test_survey_profile_and_other_answers(spark):
    answers = spark.createDataFrame([("a", "Other: x", 1), ("a", "Other: x", 1), ("b", "", None), ("c", "oTHER: x", 2)], "unique_id string, Industry string, age int")
    assert rows(sv.survey_profile(answers)) == [("age", 3, 2), ("industry", 4, 3)]
    assert rows(sv.other_answer_counts(answers, ("Industry",))) == [("industry", "Other: x", 2), ("industry", "oTHER: x", 1)]


# --- retention and hotels ---------------------------------------------------

def test_retention_marks_fall_on_the_last_day_of_short_months(spark):
    subs = frame(spark, "subscriptions", [(1, 0, D(2020, 1, 31)), (1, 4, D(2020, 2, 29)), (2, 0, D(2020, 1, 5)),
                                          (2, 4, D(2020, 2, 6)), (2, 1, D(2020, 3, 5)), (3, None, D(2020, 5, 1))])
    assert rows(sb.cohort_retention(subs)) == [(D(2020, 1, 1), 0, 2, 2, Decimal("100.00")), (D(2020, 1, 1), 1, 2, 1, Decimal("50.00")),
                                               (D(2020, 1, 1), 2, 1, 1, Decimal("100.00"))]


def test_a_stay_over_a_weekend_counts_in_both_weeks(spark):
    empty = dict.fromkeys(schema_of("dashboard_feed").names)
    listing = empty | {"record_kind": "listing", "record_id": 7, "property_id": 1, "city": "Oslo", "rooms": 2}
    stay = empty | {"record_kind": "booking", "record_id": 7, "listing_id": 7, "check_in": D(2022, 1, 8), "check_out": D(2022, 1, 11),
                    "booking_status": "Checked Out", "rating": 4, "revenue_cents": 30050}
    feed = frame(spark, "dashboard_feed", [tuple(r.values()) for r in (listing, listing, stay, stay)])
    got = rows(ht.property_kpis(feed), "week_start", "revenue", "occupancy_pct", "avg_rating")
    assert got == [(D(2022, 1, 3), Decimal("300.50"), pytest.approx(200 / 14), 4.0), (D(2022, 1, 10), Decimal("0.00"), pytest.approx(100 / 14), None)]
