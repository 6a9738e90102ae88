"""Revenue per user by device model, from a decimal-comma revenue table and
nested web-analytics audience reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricforge.sources.tables import decimal_comma, load, none_as_null

DEVICE_KEYS = ["device_category", "mobile_phone", "mobile_phone_model"]
# Report dimension and metric names for the flattened columns.
REPORT_FIELDS = {
    "device_category": "ga:deviceCategory",
    "mobile_phone": "ga:mobileDeviceBranding",
    "mobile_phone_model": "ga:mobileDeviceModel",
    "date": "ga:date",
}
REPORT_METRICS = {"users": "ga:users", "sessions": "ga:sessions"}


def parse_revenue(raw: DataFrame) -> DataFrame:
    """Typed revenue: literal 'None' is NULL, revenue read with a decimal comma."""
    return raw.select(none_as_null("deviceCategory").alias("device_category"),
                      none_as_null("mobilePhone").alias("mobile_phone"),
                      none_as_null("mobilePhoneModel").alias("mobile_phone_model"),
                      decimal_comma("revenue").alias("revenue"))


def _by_name(names: Column, values: Column, name: str) -> Column:
    """The value at the position of ``name`` in ``names`` (NULL if absent)."""
    return F.get(values, F.array_position(names, F.lit(name)).cast("int") - 1)


def flatten_reports(reports: DataFrame) -> DataFrame:
    """One row per item of every report page; dimension and metric values are
    matched by position to the names in the page's query."""
    items = reports.select("report_id", "query", F.posexplode("data").alias("item_index", "item"))
    dims = F.transform(F.col("item.dimensions"), lambda d: d["name"])
    cols = {k: _by_name(F.col("query.dimensions"), dims, v) for k, v in REPORT_FIELDS.items()}
    mets = {k: _by_name(F.col("query.metrics"), F.col("item.metrics"), v) for k, v in REPORT_METRICS.items()}
    return items.select("report_id", F.col("item_index").cast("int"),
                        cols["device_category"].alias("device_category"),
                        cols["mobile_phone"].alias("mobile_phone"),
                        cols["mobile_phone_model"].alias("mobile_phone_model"),
                        F.try_to_date(cols["date"], "yyyyMMdd").alias("date"),
                        mets["users"].cast("double").alias("users"),
                        mets["sessions"].cast("double").alias("sessions"))


def device_revenue_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed device revenue from text with decimal commas and 'None' markers."""
    return parse_revenue(load(spark, folder, "device_revenue"))


def audience_report_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Nested report pages flattened to one typed row per page item."""
    return flatten_reports(load(spark, folder, "audience_reports"))


def device_arpu(spark: SparkSession, folder: str, min_users: float = 3, keep_unknown: bool = False) -> DataFrame:
    """Device models ranked by revenue per user.

    Audience per device is the sum of users over all report items with every
    dimension known; devices with fewer than ``min_users`` are dropped.  The
    join with revenue is on the exact three-part key, NULL never matching
    (``keep_unknown=True`` matches NULL to NULL).  A model's ARPU is the
    largest over its devices.
    """
    items = flatten_reports(load(spark, folder, "audience_reports"))
    items = items.where(F.col("device_category").isNotNull() & F.col("mobile_phone").isNotNull()
                        & F.col("mobile_phone_model").isNotNull() & F.col("date").isNotNull()
                        & F.col("users").isNotNull())
    audience = (items.groupBy(*DEVICE_KEYS).agg(F.sum("users").alias("qty_user"))
                .where(F.col("qty_user") >= min_users))
    revenue = parse_revenue(load(spark, folder, "device_revenue"))
    if keep_unknown:
        cond = [audience[k].eqNullSafe(revenue[k]) for k in DEVICE_KEYS]
        joined = audience.join(revenue, cond).select(audience["mobile_phone_model"], "revenue", "qty_user")
    else:
        joined = audience.join(revenue, DEVICE_KEYS)
    per_model = (joined.groupBy("mobile_phone_model")
                 .agg(F.max(F.col("revenue") / F.col("qty_user")).alias("arpu")))
    rank = F.row_number().over(Window.orderBy(F.col("arpu").desc_nulls_last(), "mobile_phone_model"))
    return per_model.select("mobile_phone_model", "arpu", rank.alias("rank"))
