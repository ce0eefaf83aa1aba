"""What will be ordered next month and by whom, learnt from the months before."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.schema import U32_MAX
from shopkeep.session import fresh_folder, stored
from shopkeep.sources.tables import Shop

#: Months of the past that a forecast looks at, and earlier months on which its weights are learnt.
SPANS, TAUGHT = (1, 3, 12), 6
FEATURES = [f"mean_{n}" for n in SPANS]


def monthly_units(lines: DataFrame, month: str) -> DataFrame:
    """Per product, ``past``: units ordered in each month before ``month``, the latest first, as far as forecasts look back.

    Lines without a valid number of units are left out. Products ordered only
    in older months have zeros.
    """
    start = F.lit(month).cast("date")
    ago = F.months_between(start, F.trunc(F.to_date("created_at"), "month")).cast("int")
    valid = lines.filter(F.col("total").between(0, U32_MAX) & (F.col("created_at") < F.lit(month).cast("timestamp_ntz")))
    reach = max(SPANS) + TAUGHT
    sums = [F.coalesce(F.sum(F.when(F.col("ago") == i, F.col("total"))), F.lit(0)).cast("double") for i in range(1, reach + 1)]
    return valid.withColumn("ago", ago).groupBy("product_id").agg(F.array(*sums).alias("past"))


def _means(past: Column, before: int) -> list[Column]:
    """Mean monthly units over each span that ends ``before`` months ago."""
    return [
        (F.aggregate(F.slice(past, before + 1, n), F.lit(0.0), lambda a, b: a + b) / n).alias(name)
        for n, name in zip(SPANS, FEATURES)
    ]


def forecast_units(lines: DataFrame, month: str) -> DataFrame:
    """Forecast the units of every product for ``month`` from order lines created before it.

    The forecast weighs the means of the last month, quarter and year. The
    weights are those that would have forecast the last months best, each from
    the months before it. Returns ``product_id`` and ``units``, never below 0.
    """
    past = stored(monthly_units(lines, month), "monthly-units")
    if past.isEmpty():
        return past.select("product_id", F.lit(0.0).alias("units"))
    lessons = past.select(
        F.explode(F.array(*[F.struct(F.col("past")[i].alias("units"), *_means(F.col("past"), i + 1)) for i in range(TAUGHT)])).alias("l")
    ).select("l.*")
    gather = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learner = LinearRegression(labelCol="units", fitIntercept=False, standardization=False, regParam=1e-6)
    model = learner.fit(gather.transform(lessons))
    units = sum(F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients))
    return past.select("product_id", *_means(F.col("past"), 0)).select("product_id", F.greatest(F.lit(0.0), units).alias("units"))


def forecast_errors(forecast: DataFrame, lines: DataFrame, month: str) -> DataFrame:
    """Squared errors for ``month`` of the ``forecast`` and of repeating the month before, summed over all its products."""
    following = F.add_months(F.lit(month).cast("date"), 1)
    real = lines.filter(F.col("total").between(0, U32_MAX)).withColumn("day", F.to_date("created_at")).filter(
        (F.col("day") >= F.add_months(F.lit(month).cast("date"), -1)) & (F.col("day") < following)
    )
    now = F.col("day") >= F.lit(month).cast("date")
    sums = real.groupBy("product_id").agg(
        F.sum(F.when(now, F.col("total")).otherwise(0)).alias("real"), F.sum(F.when(now, 0).otherwise(F.col("total"))).alias("before")
    )
    both = forecast.join(sums, "product_id", "left").fillna(0, ["real", "before"])
    return both.agg(
        F.coalesce(F.sum((F.col("units") - F.col("real")) ** 2), F.lit(0.0)).alias("forecast_error"),
        F.coalesce(F.sum((F.col("before") - F.col("real")).cast("double") ** 2), F.lit(0.0)).alias("repeating_error"),
    )


def product_demand_forecast(spark: SparkSession, folder: str, month: str = "2024-12-01", out: str | None = None) -> DataFrame:
    """Forecast each product's units for ``month`` and store the forecast's error beside that of repeating the month before."""
    lines = Shop(spark, folder).orders_products
    out = out or fresh_folder(spark, "product-demand-forecast")
    forecast_units(lines, month).write.parquet(f"{out}/forecast")
    forecast = spark.read.parquet(f"{out}/forecast")
    forecast_errors(forecast, lines, month).write.parquet(f"{out}/errors")
    return forecast


HABITS = [*[f"orders_{n}" for n in SPANS], "recency"]


def monthly_orders(orders: DataFrame, month: str) -> DataFrame:
    """Per customer, ``past``: orders in each month before ``month``, the latest first, and ``age``: months since their first one.

    An order stored twice counts once.
    """
    before = orders.filter(F.col("created_at") < F.lit(month).cast("timestamp_ntz")).select("id", "user_id", "created_at").distinct()
    ago = F.months_between(F.lit(month).cast("date"), F.trunc(F.to_date("created_at"), "month")).cast("int")
    counts = [F.count_if(F.col("ago") == i).cast("double") for i in range(1, max(SPANS) + TAUGHT + 1)]
    return before.withColumn("ago", ago).groupBy("user_id").agg(F.array(*counts).alias("past"), F.max("ago").alias("age"))


def _habits(past: Column, before: int) -> list[Column]:
    """How often a customer had ordered until ``before`` months ago, and how lately."""
    often = [F.log1p(F.aggregate(F.slice(past, before + 1, n), F.lit(0.0), lambda a, b: a + b)) for n in SPANS]
    months = F.slice(past, before + 1, max(SPANS))
    last = F.array_position(F.transform(months, lambda n: n > 0), True)
    lately = F.when(last > 0, 1 / last).otherwise(0.0)
    return [c.alias(name) for c, name in zip([*often, lately], HABITS)]


def return_probabilities(orders: DataFrame, month: str) -> DataFrame:
    """How likely each customer known before ``month`` is to order in it: ``user_id`` and ``probability``.

    A logistic regression learns from the latest months who of the customers
    then known ordered again. Orders from ``month`` on are ignored. Without
    any customer older than a month there is nothing to learn from, and
    everybody gets 0.5.
    """
    past = stored(monthly_orders(orders, month), "monthly-orders")
    lesson = [
        F.struct((F.lit(i + 1) < F.col("age")).alias("known"), (F.col("past")[i] > 0).cast("double").alias("ordered"), *_habits(F.col("past"), i + 1))
        for i in range(TAUGHT)
    ]
    lessons = past.select(F.inline(F.array(*lesson))).filter("known")
    now = past.select("user_id", *_habits(F.col("past"), 0))
    if lessons.isEmpty():
        return now.select("user_id", F.lit(0.5).alias("probability"))
    gather = VectorAssembler(inputCols=HABITS, outputCol="features")
    model = LogisticRegression(labelCol="ordered", regParam=1e-4).fit(gather.transform(lessons))
    score = sum((F.col(name) * float(weight) for name, weight in zip(HABITS, model.coefficients)), F.lit(float(model.intercept)))
    return now.select("user_id", (1 / (1 + F.exp(-score))).alias("probability"))


def return_errors(forecast: DataFrame, orders: DataFrame, month: str) -> DataFrame:
    """Squared errors for ``month``: of the ``forecast``, of repeating the month before, and of that month's share for everybody."""
    start = F.lit(month).cast("date")
    ordered = F.trunc(F.to_date("created_at"), "month")
    seen = orders.groupBy("user_id").agg(
        F.max((ordered == start).cast("int")).alias("real"), F.max((ordered == F.add_months(start, -1)).cast("int")).alias("before")
    )
    both = forecast.join(seen, "user_id")
    share = F.avg("before")
    # The sum of (share - real)^2, written out, as real is 0 or 1.
    alike = F.count(F.lit(1)) * share * share - 2 * share * F.sum("real") + F.sum("real")
    return both.agg(
        F.sum((F.col("probability") - F.col("real")) ** 2).alias("forecast_error"),
        F.sum((F.col("before") - F.col("real")).cast("double") ** 2).alias("repeating_error"),
        alike.alias("same_for_all_error"),
    )


def customer_return_forecast(spark: SparkSession, folder: str, month: str = "2024-12-01", out: str | None = None) -> DataFrame:
    """Estimate how likely each customer is to order in ``month`` and store the estimate's error beside those of two plain ones."""
    orders = Shop(spark, folder).shop_orders
    out = out or fresh_folder(spark, "customer-return-forecast")
    return_probabilities(orders, month).write.parquet(f"{out}/forecast")
    forecast = spark.read.parquet(f"{out}/forecast")
    return_errors(forecast, orders, month).write.parquet(f"{out}/errors")
    return forecast
