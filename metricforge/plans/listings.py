"""Property adverts: cleaning and imputation, price per square metre by
floor class, locality and distance ring, and distribution profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricforge.functions.columns import equal_width_bin, pearson, position_class, safe_ratio
from metricforge.operators.cleaning import canonical_locality, fill_group_mean, fill_median, keep_range
from metricforge.functions.timecols import utc_date, weekday_monday0
from metricforge.operators.quantiles import with_quantiles
from metricforge.sources.tables import load

CITY = "Marigrad"
CENTRE_KM = 3
CLEAN_COLUMNS = ["listing_id", "last_price", "total_area", "first_day", "rooms", "ceiling_height", "floors_total",
                 "living_area", "floor", "kitchen_area", "balcony", "locality_name", "cityCenters_nearest",
                 "days_exposition", "price_per_meter", "floor_type", "year", "month", "weekday", "living_ratio",
                 "kitchen_ratio"]
# Histogram columns and their bin counts.
HISTOGRAM_BINS = {"total_area": 100, "price_per_meter": 100, "rooms": 30, "ceiling_height": 30,
                  "days_exposition": 50}
CORRELATION_PAIRS = [("rooms", "price_per_meter"), ("cityCenters_nearest", "price_per_meter"),
                     ("total_area", "price_per_meter"), ("living_area", "total_area"),
                     ("kitchen_area", "total_area")]


def clean_listings(raw: DataFrame) -> DataFrame:
    """Typed, imputed and trimmed adverts with derived columns.

    Publication time parsed as UTC; missing balcony counts and selling times
    become 0; adverts without a building height are dropped; area and
    height truncated; living and kitchen areas filled from group means;
    ceiling height filled with the median and trimmed to 2.5-3.7 m.
    """
    first_day = F.to_timestamp(F.concat(F.col("first_day_exposition"), F.lit("Z")), "yyyy-MM-dd'T'HH:mm:ssX")
    df = (raw.withColumn("first_day", first_day)
          .withColumn("balcony", F.coalesce(F.col("balcony"), F.lit(0.0)).cast("long"))
          .withColumn("days_exposition", F.coalesce(F.col("days_exposition"), F.lit(0.0)).cast("long"))
          .where(F.col("floors_total").isNotNull())
          .withColumn("floors_total", F.col("floors_total").cast("long"))
          .withColumn("total_area", F.col("total_area").cast("long")))
    df = fill_group_mean(df, "living_area", ["total_area", "rooms"])
    df = fill_group_mean(df, "kitchen_area", ["total_area", "living_area"])
    df = fill_median(df, "ceiling_height")
    df = keep_range(df, "ceiling_height", 2.5, 3.7)
    return df.select(
        "listing_id", "last_price", "total_area", "first_day", "rooms", "ceiling_height", "floors_total",
        "living_area", "floor", "kitchen_area", "balcony", canonical_locality("locality_name").alias("locality_name"),
        "cityCenters_nearest", "days_exposition",
        safe_ratio("last_price", "total_area").cast("long").alias("price_per_meter"),
        position_class("floor", "floors_total").alias("floor_type"),
        F.col("first_day").alias("_fd"))


def _calendar(df: DataFrame) -> DataFrame:
    d = utc_date("_fd")
    return df.withColumns({"year": F.year(d), "month": F.month(d), "weekday": weekday_monday0(d),
                           "living_ratio": safe_ratio("living_area", "total_area"),
                           "kitchen_ratio": safe_ratio("kitchen_area", "total_area")}).select(*CLEAN_COLUMNS)


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned listings (see ``clean_listings``), cached for the several
    aggregates a job runs over them."""
    return _calendar(clean_listings(load(spark, folder, "listings"))).cache()


def listing_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Property adverts typed, imputed and trimmed, with price per square
    metre, floor class and calendar parts."""
    return cleaned(spark, folder)


def locality_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Raw locality spellings mapped to one canonical name, with row counts."""
    raw = load(spark, folder, "listings").where(F.col("locality_name").isNotNull())
    return (raw.groupBy(F.col("locality_name").alias("raw_name")).agg(F.count("*").alias("rows"))
            .select("raw_name", canonical_locality("raw_name").alias("canonical_name"), "rows"))


def _ring(col="cityCenters_nearest"):
    return F.bround(F.col(col) / 1000.0, 0).cast("long")


def _ppm_stats():
    return [F.count("*").alias("listings"), F.avg("price_per_meter").alias("mean_ppm")]


def _with_median(stats: DataFrame, tall: DataFrame, by: list[str]) -> DataFrame:
    return with_quantiles(stats, tall, by, "price_per_meter", {"median_ppm": 0.5})


def listing_prices(spark: SparkSession, folder: str, city: str = CITY, centre_km: int = CENTRE_KM,
                   top_localities: int = 10) -> DataFrame:
    """Price per square metre by floor class, locality and distance ring, for
    the whole market, the city and its centre.  One aggregate over every
    row's group memberships; the ten largest localities are picked from the
    aggregated rows."""
    df = cleaned(spark, folder)
    in_city = F.col("locality_name") == city
    in_centre = in_city & (_ring() < centre_km)
    s = lambda scope, kind, value: F.struct(F.lit(scope).alias("scope"), F.lit(kind).alias("group_kind"),
                                            value.alias("group_value"))
    members = F.array(
        s("market", "all", F.lit("all")), s("market", "floor_type", F.col("floor_type")),
        s("market", "locality", F.col("locality_name")),
        F.when(in_city, s("city", "all", F.lit("all"))),
        F.when(in_city, s("city", "floor_type", F.col("floor_type"))),
        F.when(in_city & F.col("cityCenters_nearest").isNotNull(), s("city", "ring", _ring().cast("string"))),
        F.when(in_centre, s("centre", "all", F.lit("all"))),
        F.when(in_centre, s("centre", "floor_type", F.col("floor_type"))))
    tall = (df.select("price_per_meter", F.explode(members).alias("g"))
            .where(F.col("g").isNotNull() & F.col("g.group_value").isNotNull()).select("g.*", "price_per_meter"))
    groups = ["scope", "group_kind", "group_value"]
    agg = _with_median(tall.groupBy(*groups).agg(*_ppm_stats()), tall, groups)
    rank = F.row_number().over(Window.partitionBy("scope", "group_kind")
                               .orderBy(F.col("listings").desc(), "group_value"))
    return (agg.withColumn("_r", F.when(F.col("group_kind") == "locality", rank))
            .where(F.col("_r").isNull() | (F.col("_r") <= top_localities)).drop("_r"))


def price_by_publication_date(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and median price per square metre by year, month and weekday of
    publication."""
    df = cleaned(spark, folder)
    tall = df.select("price_per_meter", F.explode(F.array(
        F.struct(F.lit("year").alias("part"), F.col("year").alias("value")),
        F.struct(F.lit("month").alias("part"), F.col("month").alias("value")),
        F.struct(F.lit("weekday").alias("part"), F.col("weekday").alias("value")))).alias("p")).select("p.*", "price_per_meter")
    return _with_median(tall.groupBy("part", "value").agg(*_ppm_stats()), tall, ["part", "value"])


def listing_correlations(spark: SparkSession, folder: str, city: str = CITY, centre_km: int = CENTRE_KM) -> DataFrame:
    """Pearson correlations of price per square metre and its drivers, for the
    market and the city centre, in one aggregate per scope."""
    df = cleaned(spark, folder)
    in_centre = (F.col("locality_name") == city) & (_ring() < centre_km)
    tall = df.withColumn("scope", F.explode(F.array(F.lit("market"), F.when(in_centre, F.lit("centre"))))) \
             .where(F.col("scope").isNotNull())
    aggs = []
    for i, (x, y) in enumerate(CORRELATION_PAIRS):
        aggs += [F.regr_count(F.col(y).cast("double"), F.col(x).cast("double")).alias(f"n{i}"),
                 pearson(F.col(x).cast("double"), F.col(y).cast("double")).alias(f"r{i}")]
    wide = tall.groupBy("scope").agg(*aggs)
    rows = wide.select("scope", F.explode(F.array(*[
        F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"n{i}").alias("n"), F.col(f"r{i}").alias("r"))
        for i, (x, y) in enumerate(CORRELATION_PAIRS)])).alias("p"))
    return rows.select("scope", "p.x", "p.y", "p.n", "p.r")


def histograms(df: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Equal-width histograms of several columns, empty bins included.

    The column ranges are one aggregate row brought to the driver (two
    numbers per column); the counts are one aggregate over all rows.
    """
    spark = df.sparkSession
    cols = list(bins)
    rng = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols],
                 *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols]).first()
    tall = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 equal_width_bin(F.col(c).cast("double"), F.lit(rng[f"lo_{c}"]), F.lit(rng[f"hi_{c}"]), n).alias("bin"))
        for c, n in bins.items()])).alias("h")).select("h.*").where(F.col("bin").isNotNull())
    counts = tall.groupBy("column_name", "bin").agg(F.count("*").alias("rows"))
    grid_rows = [(c, i, rng[f"lo_{c}"], rng[f"hi_{c}"]) for c, n in bins.items() for i in range(n)
                 if rng[f"lo_{c}"] is not None]
    grid = spark.createDataFrame(grid_rows, "column_name string, bin int, _lo double, _hi double")
    out = grid.join(counts, ["column_name", "bin"], "left")
    n_of = F.create_map(*[x for c, n in bins.items() for x in (F.lit(c), F.lit(n))])[F.col("column_name")]
    width = (F.col("_hi") - F.col("_lo")) / n_of
    lo = F.col("bin") * width + F.col("_lo")
    hi = F.when(F.col("bin") == n_of - 1, F.col("_hi")).otherwise((F.col("bin") + 1) * width + F.col("_lo"))
    return out.select("column_name", "bin", lo.alias("lo"), hi.alias("hi"),
                      F.coalesce(F.col("rows"), F.lit(0).cast("long")).alias("rows"))


def listing_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width histograms of area, price per square metre, rooms, ceiling
    height and selling time."""
    return histograms(cleaned(spark, folder), HISTOGRAM_BINS)


def pair_grid(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Joint equal-width bin counts of two columns (non-empty cells only)."""
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    r = both.agg(F.min("_x"), F.max("_x"), F.min("_y"), F.max("_y")).first()
    if r[0] is None:
        return both.select(F.lit(x).alias("x"), F.lit(y).alias("y"), F.lit(0).alias("x_bin"),
                           F.lit(0).alias("y_bin"), F.lit(0).cast("long").alias("rows")).limit(0)
    cells = both.select(equal_width_bin("_x", F.lit(r[0]), F.lit(r[1]), bins).alias("x_bin"),
                        equal_width_bin("_y", F.lit(r[2]), F.lit(r[3]), bins).alias("y_bin"))
    return (cells.groupBy("x_bin", "y_bin").agg(F.count("*").alias("rows"))
            .select(F.lit(x).alias("x"), F.lit(y).alias("y"), "x_bin", "y_bin", "rows"))


def area_price_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Joint distribution of price per square metre against rooms (1-5) and
    against distance to the centre."""
    df = cleaned(spark, folder)
    rooms = pair_grid(df.where((F.col("rooms") > 0) & (F.col("rooms") <= 5)), "rooms", "price_per_meter")
    dist = pair_grid(df, "cityCenters_nearest", "price_per_meter")
    return rooms.unionByName(dist)


def describe_all(df: DataFrame, stage: str, cols: list[str]) -> DataFrame:
    """Summary statistics of many columns; NaN counts as NULL."""
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])).alias("s"))
    cells = cells.select("s.column_name", F.when(~F.isnan("s.v"), F.col("s.v")).alias("v"))
    stats = cells.groupBy("column_name").agg(F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
                                             F.min("v").alias("min"), F.max("v").alias("max"))
    found = with_quantiles(stats, cells, ["column_name"], "v", {"q25": 0.25, "median": 0.5, "q75": 0.75})
    return found.select(F.lit(stage).alias("stage"), "column_name", "count", "mean", "std", "min", "q25", "median", "q75", "max")


def _numeric(df: DataFrame, skip: tuple = ("listing_id",)) -> list[str]:
    num = ("int", "bigint", "double", "float", "smallint", "tinyint", "decimal")
    return [f.name for f in df.schema.fields
            if f.name not in skip and f.dataType.simpleString().split("(")[0] in num]


def listing_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of every numeric listing column, as delivered and
    after cleaning."""
    raw = load(spark, folder, "listings")
    clean = cleaned(spark, folder)
    return describe_all(raw, "raw", _numeric(raw)).unionByName(describe_all(clean, "clean", _numeric(clean)))
