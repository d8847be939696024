"""Find requests whose data never landed in usable form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REQUEST = ("table_name", "name", "endpoint", "season", "week")
# League endpoints that are fetched once a season instead of week by week.
UNNUMBERED = ("league", "users")


def open_runs(requests: DataFrame) -> DataFrame:
    """Unbroken runs of numbers from 1 to a group's highest for which nothing usable landed.

    ``requests``: the REQUEST columns, no and rejected, one row per response; rows without a
    number are left out. Only numbers that landed are held, so one stray high number costs
    nothing.
    """
    numbers = requests.where(F.col("no") >= 1).groupBy(*REQUEST, "no").agg(
        (~F.bool_and("rejected")).alias("usable"), F.count_if("rejected").alias("rejects"))
    earlier = Window.partitionBy(*REQUEST).orderBy("no").rowsBetween(Window.unboundedPreceding, -1)
    usable_no = F.when(F.col("usable"), F.col("no"))
    # Numbers behind the same usable one, up to and with the next usable one.
    behind = numbers.withColumn("first_no", F.coalesce(F.max(usable_no).over(earlier), F.lit(0)) + 1)
    runs = behind.groupBy(*REQUEST, "first_no").agg(
        F.coalesce(F.min(usable_no) - 1, F.max("no")).alias("last_no"),
        F.sum(F.when(F.col("usable"), 0).otherwise(F.col("rejects"))).alias("rejected"))
    return runs.where(F.col("first_no") <= F.col("last_no")).select(*REQUEST, "first_no", "last_no", "rejected")


def open_league_requests(requests: DataFrame) -> DataFrame:
    """Leagues seen under any endpoint whose settings or owners never landed in usable form."""
    of = lambda endpoint: F.col("endpoint") == endpoint
    checked = requests.groupBy("table_name", "name", "season").agg(F.array(*[F.struct(
        F.lit(endpoint).alias("endpoint"),
        F.count_if(of(endpoint) & ~F.col("rejected")).alias("usable"),
        F.count_if(of(endpoint) & F.col("rejected")).alias("rejected")) for endpoint in UNNUMBERED]).alias("checks"))
    none = F.lit(None).cast("int")
    return checked.select("table_name", "name", "season", F.inline("checks")).where(F.col("usable") == 0).select(
        "table_name", "name", "endpoint", "season", none.alias("week"), none.alias("first_no"), none.alias("last_no"),
        "rejected")


def refetch_list(requests: DataFrame) -> DataFrame:
    """Every request to send again; matchups without a week are ignored."""
    requests = requests.where(~F.col("endpoint").eqNullSafe("matchups") | F.col("no").isNotNull())
    numbered = requests.where(F.col("endpoint").isNull() | ~F.col("endpoint").isin(*UNNUMBERED))
    return open_runs(numbered).union(open_league_requests(requests.where(F.col("table_name") == "league_responses")))
