"""The last report of a company that was known when a later request arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_known_report(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request, the key and year of its company's last report known by then.

    ``reports``: horizon, id, company_id, fiscal_year, received_at. ``requests``:
    request_id, company_id, fiscal_year, received_at. A report counts if it has an
    earlier fiscal year and was received before the request. The latest fiscal year
    wins, then the latest receipt, the smaller horizon and the smaller id. Requests
    without such a report have no row.

    One company can file a large share of all reports, so none is compared with
    every request of its company. Instead, both are put in order of receipt within
    each day, where the best report so far is a running maximum; a table with one
    row for each company, year and day carries it over from earlier days.
    """
    requests = requests.where(F.col("company_id").isNotNull())
    years = sorted(r["fiscal_year"] for r in requests.select("fiscal_year").distinct().collect())  # a few calendar years
    best = F.struct(
        F.col("fiscal_year").alias("year"), F.col("received_at").alias("at"), (-F.col("horizon")).alias("h"), (-F.col("id")).alias("i")
    )
    later_years = F.filter(F.array(*[F.lit(y) for y in years]).cast("array<int>"), lambda y: y > F.col("fiscal_year"))
    known = reports.where(F.col("company_id").isNotNull()).select(
        "company_id", F.explode(later_years).alias("asked_year"), "received_at", best.alias("best"), F.lit(None).cast("bigint").alias("request_id")
    )
    asked = requests.select(
        "company_id", F.col("fiscal_year").alias("asked_year"), "received_at", F.lit(None).cast(known.schema["best"].dataType).alias("best"), "request_id"
    )
    day = ["company_id", "asked_year", "day"]
    events = known.unionByName(asked).withColumn("day", F.to_date("received_at"))
    # Of equal times requests come first: a report received at the same moment was not known yet.
    so_far = Window.partitionBy(*day).orderBy("received_at", F.col("request_id").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = events.withColumn("best", F.max("best").over(so_far)).where(F.col("request_id").isNotNull())
    before = Window.partitionBy("company_id", "asked_year").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(*day).agg(F.max("best").alias("_of_day")).select(*day, F.max("_of_day").over(before).alias("_earlier"))
    found = same_day.join(carried, day).select("request_id", F.greatest("best", "_earlier").alias("best")).where(F.col("best").isNotNull())
    return found.select(
        "request_id", (-F.col("best.h")).cast("int").alias("last_horizon"), (-F.col("best.i")).alias("last_id"), F.col("best.year").alias("last_year")
    )
