"""The pizza menu lookups: pizza names, recipes and topping names.

These are the menu tables of the delivery business as published with its
case data; jobs take them as DataFrames, so another menu can be passed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerly.sources.schemas import schema_of

# Pizza types by pizza_id.
PIZZA_NAMES = [(1, "Meatlovers"), (2, "Vegetarian")]

# Standard recipe of each pizza type: packed topping ids.
PIZZA_RECIPES = [(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")]

# Topping names by topping_id.
PIZZA_TOPPINGS = [(1, "Bacon"), (2, "BBQ Sauce"), (3, "Beef"), (4, "Cheese"), (5, "Chicken"),
                  (6, "Mushrooms"), (7, "Onions"), (8, "Pepperoni"), (9, "Peppers"), (10, "Salami"),
                  (11, "Tomatoes"), (12, "Tomato Sauce")]


def pizza_names(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PIZZA_NAMES, schema_of("pizza_names"))


def pizza_recipes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PIZZA_RECIPES, schema_of("pizza_recipes"))


def pizza_toppings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PIZZA_TOPPINGS, schema_of("pizza_toppings"))
