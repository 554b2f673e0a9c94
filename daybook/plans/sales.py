"""Sales analytics over the order extracts and the order-line feed.

Shared definitions:

* current version of an order -- its row from the latest execution_date, and
  within that date the earliest extracted_at;
* sales lines -- the distinct feed values over the five data columns (null
  equal to null, NaN equal to NaN) whose order occurs in the extracts;
* amount -- unit_price * quantity * (1 - discount) in DOUBLE, null when a
  factor is null or NaN.

Every job is a plan of grouped aggregations and equi-joins on order_id or
customer_id. Aggregations combine on the map side, so a customer or product
holding a large share of the rows is reduced before any shuffle; where rows of
one customer must be ordered (running totals, gaps), the work is first split
by order date so that no single task holds a whole customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.text import tidy, tidy_upper
from daybook.functions.values import clean_double, sales_amount
from daybook.operators.dedup import latest_version
from daybook.operators.hierarchy import ancestor_pairs, levels
from daybook.operators.joins import join_dimension
from daybook.plans.specs import FEED_COLUMNS, read_table
from daybook.session import new_workspace, path_join


def current_orders(snapshots: DataFrame, cols: list[str], as_of: dt.date | None = None) -> DataFrame:
    """One row per order: the current version, optionally as known on ``as_of``, with ``cols``.

    Only the key columns and ``cols`` are read; rows that tie on date and
    extraction time are told apart by ``cols``, which are all a caller sees.
    """
    if as_of is not None:
        snapshots = snapshots.where(F.col("execution_date") <= F.lit(as_of))
    return latest_version(snapshots, cols=cols)


def sales_lines(feed: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Distinct feed values over the five data columns whose order occurs in the extracts."""
    orders = snapshots.select("order_id").distinct()
    return (feed.select(*FEED_COLUMNS).distinct()
            .join(orders, "order_id", "left_semi")
            .withColumn("amount", sales_amount()))


def sales_with_orders(feed: DataFrame, snapshots: DataFrame, cols: list[str]) -> DataFrame:
    """Sales lines joined to the current version of their order (columns ``cols``)."""
    current = current_orders(snapshots, cols).select("order_id", *cols)
    lines = feed.select(*FEED_COLUMNS).distinct().withColumn("amount", sales_amount())
    return lines.join(current, "order_id", "inner")


def order_revenue(feed: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per order with sales lines: number of lines and revenue (0.0 when every amount is null)."""
    lines = sales_lines(feed, snapshots)
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("order_revenue"))


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "order_snapshots"), read_table(spark, folder, "order_lines")


def revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, sales lines and revenue per customer_id of the current versions (null is a group)."""
    snapshots, feed = _inputs(spark, folder)
    joined = sales_with_orders(feed, snapshots, ["customer_id"])
    return joined.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"))


def revenue_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, quantity and revenue per product category and month of order date."""
    snapshots, feed = _inputs(spark, folder)
    products = read_table(spark, folder, "products").select("product_id", "category_id")
    categories = read_table(spark, folder, "categories").select("category_id", "category_name")
    joined = sales_with_orders(feed, snapshots, ["order_date"])
    with_cat = join_dimension(joined, products.withColumn("product_id", F.col("product_id").cast("int")),
                              "product_id", "left")
    grouped = with_cat.groupBy("category_id", F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(clean_double("quantity")).alias("quantity"),
        F.sum("amount").alias("revenue"))
    return join_dimension(grouped, categories, "category_id", "left").select(
        F.col("category_id").cast("smallint"), "month", "category_name", "lines", "quantity", "revenue")


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders (current versions), their sales lines and revenue per month of order date."""
    snapshots, feed = _inputs(spark, folder)
    current = current_orders(snapshots, ["order_date"]).select("order_id", "order_date")
    per_order = order_revenue(feed, snapshots)
    return (current.join(per_order, "order_id", "left")
            .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
                 F.coalesce(F.sum("order_revenue"), F.lit(0.0)).alias("revenue")))


def top_products_by_revenue(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue over all sales lines; ties go to the smaller product_id."""
    snapshots, feed = _inputs(spark, folder)
    products = read_table(spark, folder, "products").select(
        F.col("product_id").cast("int").alias("product_id"), "product_name")
    per_product = (sales_lines(feed, snapshots).where(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
                        F.count(F.lit(1)).alias("lines")))
    best = per_product.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc())).cast("int"))
    return join_dimension(ranked, products, "product_id", "left").select(
        "rank", "product_id", "product_name", "revenue", "lines")


def shipper_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per ship_via of the current versions: orders, shipped, days to ship, late ones and freight."""
    snapshots = read_table(spark, folder, "order_snapshots")
    shippers = read_table(spark, folder, "shippers").select(
        F.col("shipper_id").alias("ship_via"), "company_name")
    cols = ["order_date", "required_date", "shipped_date", "ship_via", "freight"]
    grouped = current_orders(snapshots, cols).groupBy("ship_via").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("shipped_date").alias("shipped_orders"),
        F.avg(F.datediff("shipped_date", "order_date").cast("double")).alias("avg_days_to_ship"),
        F.count_if(F.col("shipped_date") > F.col("required_date")).alias("late_orders"),
        F.sum(F.col("freight").cast("double")).alias("total_freight"))
    return join_dimension(grouped, shippers, "ship_via", "left").select(
        "ship_via", "company_name", "orders", "shipped_orders", "avg_days_to_ship",
        "late_orders", "total_freight")


def late_shipments(spark: SparkSession, folder: str, as_of=dt.date(2024, 3, 31)) -> DataFrame:
    """Orders shipped after their required date, or unshipped past it, as known on ``as_of``."""
    as_of = dt.date.fromisoformat(str(as_of)) if not isinstance(as_of, dt.date) else as_of
    snapshots = read_table(spark, folder, "order_snapshots")
    current = current_orders(snapshots, ["customer_id", "required_date", "shipped_date"], as_of)
    late = current.where(F.col("required_date").isNotNull() & (
        (F.col("shipped_date") > F.col("required_date"))
        | (F.col("shipped_date").isNull() & (F.col("required_date") < F.lit(as_of)))))
    return late.select(
        "order_id", "customer_id", "required_date", "shipped_date",
        F.datediff(F.coalesce(F.col("shipped_date"), F.lit(as_of)), F.col("required_date")).alias("days_late"))


def employee_revenue(snapshots: DataFrame, feed: DataFrame) -> DataFrame:
    """Per employee_id of the current versions: orders and revenue of their sales lines."""
    current = current_orders(snapshots, ["employee_id"]).select("order_id", "employee_id")
    per_order = order_revenue(feed, snapshots).select("order_id", "order_revenue")
    return (current.join(per_order, "order_id", "left").groupBy("employee_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("order_revenue"), F.lit(0.0)).alias("revenue")))


def employee_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee with the orders they took and the revenue of those orders."""
    snapshots, feed = _inputs(spark, folder)
    employees = read_table(spark, folder, "employees").select("employee_id", "last_name", "first_name")
    per_emp = employee_revenue(snapshots, feed)
    return employees.join(per_emp, "employee_id", "left").select(
        "employee_id", "last_name", "first_name",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def revenue_rollup_country_city(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and revenue by ship country and city, with country subtotals and a grand total."""
    snapshots, feed = _inputs(spark, folder)
    joined = sales_with_orders(feed, snapshots, ["ship_country", "ship_city"])
    rolled = (joined.withColumn("country", tidy_upper("ship_country"))
              .withColumn("city", F.col("ship_city"))
              .rollup("country", "city")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("revenue"),
                   F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, F.lit("city"))
             .when(F.col("_gid") == 1, F.lit("country")).otherwise(F.lit("total")))
    return rolled.select(level.alias("level"), "country", "city", "lines", "revenue")


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and customers with a region, per country compared without case or outer spaces."""
    customers = read_table(spark, folder, "customers")
    return customers.groupBy(tidy_upper("country").alias("country")).agg(
        F.count(F.lit(1)).alias("customers"), F.count("region").alias("with_region"))


def order_fact_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The wide sales fact table, written as Parquet and returned as read back."""
    snapshots, feed = _inputs(spark, folder)
    customers = read_table(spark, folder, "customers").select("customer_id", "company_name")
    products = read_table(spark, folder, "products").select(
        F.col("product_id").cast("int").alias("product_id"), "category_id", "supplier_id")
    lines = feed.select(*FEED_COLUMNS).distinct()
    cols = ["customer_id", "employee_id", "order_date", "ship_via"]
    current = current_orders(snapshots, cols).select("order_id", *cols)
    fact = lines.join(current, "order_id", "inner")
    fact = join_dimension(fact, customers, "customer_id", "left")
    fact = join_dimension(fact, products, "product_id", "left")
    out = fact.select(*FEED_COLUMNS, "customer_id", "employee_id", "ship_via", "order_date",
                      "company_name", "category_id", "supplier_id", sales_amount().alias("amount"))
    target = target or path_join(new_workspace(spark, "facts"), "order_fact")
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def customer_first_last_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: first and last order date, orders (current versions) and revenue."""
    snapshots, feed = _inputs(spark, folder)
    current = current_orders(snapshots, ["customer_id", "order_date"]).where(
        F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_date")
    per_order = order_revenue(feed, snapshots).select("order_id", "order_revenue")
    return (current.join(per_order, "order_id", "left").groupBy("customer_id")
            .agg(F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"),
                 F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("order_revenue"), F.lit(0.0)).alias("revenue")))


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by month of first order, and how many are active in each later month."""
    snapshots = read_table(spark, folder, "order_snapshots")
    current = current_orders(snapshots, ["customer_id", "order_date"]).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    active = current.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    per = (active.join(cohorts, "customer_id")
           .withColumn("month_offset", F.months_between("month", "cohort").cast("int"))
           .groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("active_customers")))
    return per.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "month_offset",
        "active_customers", "cohort_size")


def customer_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's orders in date order with the order's revenue and the running total.

    The running total is computed in two levels so that no task holds all of
    one customer's orders: totals per (customer, order_date) are prefix-summed
    over the customer's dates (at most one row per day), and rows inside one
    date are numbered and summed locally, then offset by that prefix.
    """
    snapshots, feed = _inputs(spark, folder)
    current = current_orders(snapshots, ["customer_id", "order_date"]).where(
        F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_date")
    orders = current.join(order_revenue(feed, snapshots).select("order_id", "order_revenue"), "order_id")
    # Null dates sort last: give them a date after every real one.
    day = F.coalesce(F.col("order_date"), F.lit(dt.date(9999, 12, 31))).alias("_day")
    orders = orders.withColumn("_day", day)
    per_day = orders.groupBy("customer_id", "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("order_revenue").alias("_rev"))
    before = Window.partitionBy("customer_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select("customer_id", "_day",
                             F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"),
                             F.coalesce(F.sum("_rev").over(before), F.lit(0.0)).alias("_rev0"))
    within = Window.partitionBy("customer_id", "_day").orderBy("order_id")
    running = Window.partitionBy("customer_id", "_day").orderBy("order_id").rowsBetween(
        Window.unboundedPreceding, 0)
    return (orders.join(offsets, ["customer_id", "_day"])
            .select("order_id", "customer_id", "order_date",
                    (F.col("_n0") + F.row_number().over(within)).cast("int").alias("order_number"),
                    "order_revenue",
                    (F.col("_rev0") + F.sum("order_revenue").over(running)).alias("running_revenue")))


def top_orders_per_customer(spark: SparkSession, folder: str, top: int = 3) -> DataFrame:
    """Each customer's ``top`` orders by revenue; ties go to the smaller order_id."""
    snapshots, feed = _inputs(spark, folder)
    current = current_orders(snapshots, ["customer_id"]).where(
        F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    orders = current.join(order_revenue(feed, snapshots).select("order_id", "order_revenue"), "order_id")
    w = Window.partitionBy("customer_id").orderBy(F.col("order_revenue").desc(), F.col("order_id").asc())
    return (orders.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("customer_id", F.col("rank").cast("int"), "order_id", "order_revenue"))


def days_between_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per repeat customer: orders, mean and longest gap in days between consecutive orders.

    The mean gap telescopes to (last - first) / (orders - 1). The longest gap
    is taken over the customer's distinct order dates (at most one row per
    day), and is 0 when every order falls on one date.
    """
    snapshots = read_table(spark, folder, "order_snapshots")
    current = current_orders(snapshots, ["customer_id", "order_date"]).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per_day = current.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = per_day.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(w)))
    return (gaps.groupBy("customer_id")
            .agg(F.sum("_n").alias("orders"), F.min("order_date").alias("_first"),
                 F.max("order_date").alias("_last"), F.max("_gap").alias("_max_gap"))
            .where(F.col("orders") >= 2)
            .select("customer_id", F.col("orders").cast("long"),
                    (F.datediff("_last", "_first") / (F.col("orders") - 1)).cast("double").alias("mean_gap"),
                    F.coalesce(F.col("_max_gap"), F.lit(0)).cast("int").alias("max_gap")))


def customer_id_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Current versions whose customer_id matches no customer exactly, with the unique
    customer equal to it after trimming outer white space and upper-casing (else null)."""
    snapshots = read_table(spark, folder, "order_snapshots")
    customers = read_table(spark, folder, "customers").select("customer_id")
    current = current_orders(snapshots, ["customer_id"]).where(
        F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    unmatched = current.join(customers, "customer_id", "left_anti")
    candidates = (customers.groupBy(tidy_upper("customer_id").alias("_norm"))
                  .agg(F.count(F.lit(1)).alias("_n"), F.min("customer_id").alias("_cid"))
                  .select("_norm", F.when(F.col("_n") == 1, F.col("_cid")).alias("matched_customer_id")))
    return (unmatched.withColumn("_norm", tidy_upper("customer_id"))
            .join(candidates, "_norm", "left")
            .select("order_id", "customer_id", "matched_customer_id"))


def employee_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's depth in the management chart and the top manager their chain reaches."""
    employees = read_table(spark, folder, "employees")
    out = levels(employees, "employee_id", "reports_to")
    return out.select("employee_id", "level", F.col("top").cast("smallint").alias("top_manager_id"))


def team_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per employee: everyone reporting to them directly or indirectly, and the team's revenue."""
    snapshots, feed = _inputs(spark, folder)
    employees = read_table(spark, folder, "employees")
    own = employee_revenue(snapshots, feed).select("employee_id", F.col("revenue").alias("_own"))
    emp = employees.select("employee_id").join(own, "employee_id", "left").select(
        "employee_id", F.coalesce("_own", F.lit(0.0)).alias("_own"))
    pairs = ancestor_pairs(employees, "employee_id", "reports_to").where(
        F.col("member") != F.col("ancestor"))
    team = (pairs.join(emp.withColumnRenamed("employee_id", "member"), "member")
            .groupBy("ancestor").agg(F.count(F.lit(1)).alias("_size"), F.sum("_own").alias("_rev")))
    return (emp.join(team.withColumnRenamed("ancestor", "employee_id"), "employee_id", "left")
            .select("employee_id", F.coalesce("_size", F.lit(0)).cast("long").alias("team_size"),
                    (F.col("_own") + F.coalesce("_rev", F.lit(0.0))).alias("team_revenue")))


def customer_dimension(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The customer dimension, written as Parquet: tidied name and country, flags."""
    customers = read_table(spark, folder, "customers")
    ordering = read_table(spark, folder, "order_snapshots").select("customer_id").distinct().withColumn(
        "_has", F.lit(True))
    dim = customers.join(ordering, "customer_id", "left").select(
        "customer_id", tidy("company_name").alias("company_name"),
        tidy_upper("country").alias("country"),
        (F.char_length("company_name") > 40).alias("name_too_long"),
        F.coalesce("_has", F.lit(False)).alias("has_orders"))
    target = target or path_join(new_workspace(spark, "dims"), "customer_dimension")
    dim.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def product_dimension(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The product dimension, written as Parquet: category, supplier, list price and status."""
    products = read_table(spark, folder, "products")
    categories = read_table(spark, folder, "categories").select("category_id", "category_name")
    suppliers = read_table(spark, folder, "suppliers").select(
        "supplier_id", F.col("company_name").alias("supplier_name"),
        tidy_upper("country").alias("supplier_country"))
    dim = join_dimension(join_dimension(products, categories, "category_id", "left"),
                         suppliers, "supplier_id", "left").select(
        "product_id", "product_name", "category_name", "supplier_name", "supplier_country",
        F.col("unit_price").cast("double").alias("list_price"),
        (F.col("discontinued") == 1).alias("discontinued"))
    target = target or path_join(new_workspace(spark, "dims"), "product_dimension")
    dim.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def reorder_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Active products whose stock plus units on order is below the reorder level."""
    products = read_table(spark, folder, "products")
    stock = F.col("units_in_stock").cast("int") + F.col("units_on_order").cast("int")
    return (products.where((F.col("discontinued") == 0) & F.col("units_in_stock").isNotNull()
                           & F.col("units_on_order").isNotNull() & F.col("reorder_level").isNotNull()
                           & (stock < F.col("reorder_level").cast("int")))
            .select("product_id", "product_name",
                    (F.col("reorder_level").cast("int") - stock).alias("shortfall")))


def freight_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and freight of the current versions per ship country, without case or outer spaces."""
    snapshots = read_table(spark, folder, "order_snapshots")
    return current_orders(snapshots, ["freight", "ship_country"]).groupBy(
        tidy_upper("ship_country").alias("country")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.col("freight").cast("double")), F.lit(0.0)).alias("total_freight"),
        F.avg(F.col("freight").cast("double")).alias("avg_freight"))
