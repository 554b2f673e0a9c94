"""Erasing one customer's personal data from the customers table and the stored order extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.text import tidy_upper
from daybook.operators.joins import join_dimension
from daybook.plans.specs import read_table
from daybook.session import new_workspace, path_join
from daybook.sources.snapshots import read_snapshots, rewrite_dates, write_part
from daybook.sources.tables import VersionedTable

PERSONAL = ["customer_id", "ship_name", "ship_address", "ship_city", "ship_region", "ship_postal_code", "ship_country"]


def names_customer(customer_id: str) -> Column:
    """Whether ``customer_id`` is the given one, ignoring case and outer white space."""
    return F.coalesce(tidy_upper("customer_id") == tidy_upper(F.lit(customer_id)), F.lit(False))


def erase_from_extracts(spark: SparkSession, root: str, schema, customer_id: str,
                        table: str = "order_snapshots") -> list:
    """Blank the personal columns of all rows of the customer's orders; returns the rewritten dates.

    An order is the customer's if any extract of it names them, on any date. Only the dates
    that hold such an order are rewritten, all in one step; other dates keep their files.
    """
    extracts = read_snapshots(spark, root, table, schema)
    theirs = extracts.where(names_customer(customer_id)).select("order_id").distinct()
    dates = [r[0] for r in join_dimension(extracts.select("order_id", "execution_date"), theirs, "order_id", "left_semi")
             .select("execution_date").distinct().collect()]  # one for each day at most
    if dates:
        touched = read_snapshots(spark, root, table, schema, dates)
        flagged = join_dimension(touched, theirs.withColumn("_theirs", F.lit(True)), "order_id")
        blanked = {c: F.when(F.col("_theirs").isNull(), F.col(c)) for c in PERSONAL}
        rewrite_dates(flagged.withColumns(blanked).select(*schema.names), root, table, dates)
    return sorted(dates)


def erase_from_customers(customers: VersionedTable, customer_id: str) -> None:
    """Write the customers table without the customer, if they are in it."""
    if not customers.read().where(names_customer(customer_id)).isEmpty():
        customers.commit(customers.read().where(~names_customer(customer_id)))


def erase_customer(spark: SparkSession, folder: str, customer_id: str = "QWYNT-00-000000") -> DataFrame:
    """Store the order extracts and customers, erase the customer from both, and return all extracts."""
    root = new_workspace(spark, "erasure")
    extracts, people = read_table(spark, folder, "order_snapshots"), read_table(spark, folder, "customers")
    write_part(extracts.repartition("execution_date"), root, "order_snapshots", "extract")
    customers = VersionedTable(spark, path_join(root, "customers"), people.schema)
    customers.commit(people)
    # The extracts name the customer's orders, so they come last to be forgotten where a run stops between the two.
    erase_from_customers(customers, customer_id)
    erase_from_extracts(spark, root, extracts.schema, customer_id)
    return read_snapshots(spark, root, "order_snapshots", extracts.schema).select(*extracts.columns)
