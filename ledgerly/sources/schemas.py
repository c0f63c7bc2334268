"""Declared schemas of every input table.

Inputs are read with these schemas, never inferred.  Columns that arrive
dirty (numbers with units, dates as text) are declared as strings and typed by
the cleaning jobs.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D, _DT = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # consumer-goods sales
    "dim_customer": _schema(("customer_code", _L), ("customer", _S), ("platform", _S), ("channel", _S),
                            ("market", _S), ("region", _S), ("sub_zone", _S)),
    "dim_product": _schema(("product_code", _S), ("division", _S), ("segment", _S), ("category", _S),
                           ("product", _S), ("variant", _S)),
    "fact_gross_price": _schema(("product_code", _S), ("fiscal_year", _I),
                                ("gross_price", T.DecimalType(15, 4))),
    "fact_manufacturing_cost": _schema(("product_code", _S), ("cost_year", _I),
                                       ("manufacturing_cost", T.DecimalType(15, 4))),
    "fact_pre_invoice_deductions": _schema(("customer_code", _L), ("fiscal_year", _I),
                                           ("pre_invoice_discount_pct", T.DecimalType(5, 4))),
    "fact_sales_monthly": _schema(("date", _DT), ("product_code", _S), ("customer_code", _L),
                                  ("sold_quantity", _I), ("fiscal_year", _I)),
    "fact_yearly_terms": _schema(("fiscal_year", _I), ("product_code", _S), ("manufacturing_cost", T.DecimalType(15, 4)),
                                 ("customer_code", _L), ("pre_invoice_discount_pct", T.DecimalType(5, 4))),
    # restaurant loyalty
    "diner_menu": _schema(("product_id", _L), ("product_name", _S), ("price", _I)),
    "diner_sales": _schema(("customer_id", _S), ("order_date", _DT), ("product_id", _L)),
    "diner_members": _schema(("customer_id", _S), ("join_date", _DT)),
    # weekly retail
    "weekly_sales": _schema(("week_date", _S), ("region", _S), ("platform", _S), ("segment", _S),
                            ("customer_type", _S), ("transactions", _I), ("sales", _L)),
    # subscriptions
    "subscriptions": _schema(("customer_id", _L), ("plan_id", _I), ("start_date", _DT)),
    # pizza delivery
    "customer_orders": _schema(("order_id", _L), ("customer_id", _L), ("pizza_id", _I), ("exclusions", _S),
                               ("extras", _S), ("order_time", T.TimestampNTZType())),
    "runner_orders": _schema(("order_id", _L), ("runner_id", _I), ("pickup_time", _S), ("distance", _S),
                             ("duration", _S), ("cancellation", _S)),
    "delivery_register": _schema(("entry_kind", _S), ("entry_id", _L), ("name", _S), ("toppings", _S),
                                 ("registration_date", _DT)),
    "runners": _schema(("runner_id", _I), ("registration_date", _DT)),
    "pizza_names": _schema(("pizza_id", _I), ("pizza_name", _S)),
    "pizza_recipes": _schema(("pizza_id", _I), ("toppings", _S)),
    "pizza_toppings": _schema(("topping_id", _I), ("topping_name", _S)),
    # hospital outcomes
    "hospital_outcomes": _schema(("incident_year", _I), ("county", _S), ("hospital", _S), ("oshpdid", _S),
                                 ("procedure_condition", _S), ("adjusted_mortality_rate", _D),
                                 ("death_count", _I), ("cases", _I), ("hospital_ratings", _S),
                                 ("longitude", _S), ("latitude", _S)),
    # workforce survey (raw answers, as exported by the survey tool)
    "data_survey": _schema(("unique_id", _S), ("current_job", _S), ("data_career_switch", _S),
                           ("current_salary_usd", _S), ("industry", _S), ("programming_language", _S),
                           ("satisfaction_salary", _I), ("satisfaction_work_life_balance", _I),
                           ("satisfaction_coworkers", _I), ("satisfaction_management", _I),
                           ("satisfaction_upward_mobility", _I), ("satisfaction_learning", _I),
                           ("difficulty_getting_to_data", _S), ("new_job_requirements", _S),
                           ("gender", _S), ("age", _I), ("country", _S), ("educational_attainment", _S),
                           ("ethnicity", _S)),
    # dashboard sources: one feed of listings, bookings, transactions and feedback
    "dashboard_feed": _schema(("record_kind", _S), ("record_id", _L), ("property_id", _L), ("property_name", _S),
                              ("city", _S), ("postcode", _S), ("room_type", _S), ("rooms", _I),
                              ("nightly_price", T.DecimalType(10, 2)), ("listing_id", _L), ("booking_platform", _S),
                              ("check_in", _DT), ("check_out", _DT), ("booking_status", _S), ("rating", _I),
                              ("revenue_cents", _L), ("account_id", _L), ("posted_on", _DT), ("category", _S),
                              ("amount_cents", _L), ("airline", _S), ("sentiment", _S), ("message", _S)),
    # shared star-schema tables used by the dashboard metrics
    "orders": _schema(("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D),
                      ("o_orderdate", T.TimestampNTZType()), ("o_orderpriority", _S)),
    "customer": _schema(("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D),
                        ("c_mktsegment", _S)),
    "nation": _schema(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I)),
    "region": _schema(("r_regionkey", _I), ("r_name", _S)),
    "part": _schema(("p_partkey", _L), ("p_name", _S), ("p_brand", _S), ("p_type", _S), ("p_size", _I),
                    ("p_retailprice", _D)),
    "events": _schema(("event_id", _L), ("ts", T.TimestampNTZType()), ("user_id", _L), ("event_type", _S),
                      ("value", _D), ("props", _S)),
}


def schema_of(name: str) -> T.StructType:
    try:
        return SCHEMAS[name]
    except KeyError as exc:
        raise KeyError(f"no declared schema for table {name!r}") from exc


def all_strings(name: str) -> T.StructType:
    """The table's columns, all declared as strings (for raw CSV landing)."""
    return T.StructType([T.StructField(f.name, _S, True) for f in schema_of(name).fields])
