"""Models over reservation history: who will be active next month, typical
category mixes, and monthly demand per category.

Training data is built with DataFrame aggregations; fitting uses Spark ML,
so data never gathers on the driver.  History is first reduced to one row
per person and day, then to one row per person that holds the features at
every training cutoff, a short literal list.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.functions.time import as_of_literal
from labtally.session import ensure_checkpoint_dir
from labtally.sources.pushdown import shift_months
from labtally.spec import Catalogue

# Look-back spans (in days) of the activity features.
FEATURE_SPANS = [7, 30, 91, 182, 365]

# Number of monthly cutoffs before the report time used as training examples.
TRAINING_CUTOFFS = 12


def _daily_activity(reservations: DataFrame, before: datetime) -> DataFrame:
    """Counted rows per ``(site, email, day)`` that start before ``before``."""
    t = as_of_literal(before)
    return (
        reservations.where(
            F.col("email").isNotNull() & F.col("vm_name").isNotNull() & F.col("start_ts").isNotNull() & (F.col("start_ts") < t)
        )
        .groupBy("site", "email", F.to_date("start_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _at_cutoff(cutoff: date) -> Column:
    """What a person's days before ``cutoff`` tell, and as ``label`` whether one follows within a month."""
    cut = F.lit(cutoff.isoformat()).cast("date")
    before = F.col("day") < cut
    age = F.when(before, F.datediff(cut, F.col("day")))
    # One bit for each calendar month of the last year.
    month = F.call_function("shiftleft", F.lit(1), F.lit(cutoff.year * 12 + cutoff.month) - F.col("month"))
    follows = (F.col("day") >= cut) & (F.col("day") < F.add_months(cut, 1))
    return F.struct(
        *[F.sum(F.when(age <= s, F.col("n"))).alias(f"n_{s}d") for s in FEATURE_SPANS],
        F.sum(F.when(before, F.col("n"))).alias("n_all"),
        F.min(age).alias("days_since_last"),
        F.bit_count(F.bit_or(F.when(age <= 365, month))).alias("active_months_365d"),
        F.min(F.when(before, F.col("day"))).alias("first_day"),
        F.max(F.when(follows, F.lit(1.0))).alias("label"),
    )


def _feature_columns() -> list[str]:
    return [f"log_n_{s}d" for s in FEATURE_SPANS] + ["log_n_all", "log_days_since", "active_months_365d", "log_tenure", "never"]


def _examples(population: DataFrame, daily: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Activity features and label of every person at every cutoff.

    All days of a person meet once, and leave as one row for all cutoffs.
    """
    days = daily.withColumn("month", F.year("day") * 12 + F.month("day")).repartition("site", "email")
    known = days.groupBy("site", "email").agg(F.array(*[_at_cutoff(c) for c in cutoffs]).alias("known"))
    people = population.join(known, ["site", "email"], "left").checkpoint()
    cut = F.posexplode(F.array(*[F.lit(c.isoformat()).cast("date") for c in cutoffs])).alias("i", "cutoff")
    x = people.select("*", cut).select("site", "email", "cutoff", F.get("known", F.col("i")).alias("known")).select("site", "email", "cutoff", "known.*")
    cols = [F.log1p(F.coalesce(F.col(f"n_{s}d"), F.lit(0))).alias(f"log_n_{s}d") for s in FEATURE_SPANS]
    cols += [
        F.log1p(F.coalesce(F.col("n_all"), F.lit(0))).alias("log_n_all"),
        F.log1p(F.coalesce(F.col("days_since_last"), F.lit(3650))).alias("log_days_since"),
        F.coalesce(F.col("active_months_365d"), F.lit(0)).cast("double").alias("active_months_365d"),
        F.log1p(F.coalesce(F.datediff(F.col("cutoff"), F.col("first_day")), F.lit(0))).alias("log_tenure"),
        F.col("n_all").isNull().cast("double").alias("never"),
        F.coalesce(F.col("label"), F.lit(0.0)).alias("label"),
    ]
    return x.select("site", "email", "cutoff", *cols)


def next_month_activity(reservations: DataFrame, employees: DataFrame, as_of: datetime) -> DataFrame:
    """Score every roster ``(site, email)``: probability of a counted
    reservation in the calendar month that starts at ``as_of``.

    Only rows starting before ``as_of`` are read.  Training examples are the
    same people at the twelve month-steps before ``as_of``, labelled by their
    activity in the month after each step; a logistic regression on scaled
    log-activity features is fitted on them and applied at ``as_of``.
    """
    as_of = as_of.replace(microsecond=0)
    daily = _daily_activity(reservations, as_of)
    population = employees.where(F.col("email").isNotNull()).select("site", "email").distinct()
    base = as_of.date()
    train_cutoffs = [shift_months(datetime(base.year, base.month, base.day), -k).date() for k in range(1, TRAINING_CUTOFFS + 1)]
    score_cutoff = [date.fromordinal(base.toordinal() + 1)]

    ensure_checkpoint_dir(reservations.sparkSession)
    examples = _examples(population, daily, [*train_cutoffs, *score_cutoff])
    train = examples.where(F.col("cutoff").isin(train_cutoffs))
    assembler = VectorAssembler(inputCols=_feature_columns(), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    model = Pipeline(
        stages=[assembler, scaler, LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)]
    ).fit(train)
    scored = model.transform(examples.where(F.col("cutoff").isin(score_cutoff)))
    return scored.select("site", "email", vector_to_array("probability")[1].alias("p_active"))


def category_mix_clusters(report: DataFrame, catalogue: Catalogue, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster active people of the consolidated report by their category shares.

    Each person with category activity is a vector of shares (count / sum);
    k-means groups them.  Rows: user_name, cluster, the person's dominant
    category, the cluster's dominant category and its share in the centroid.
    """
    counts = [F.col(c) for c in catalogue.count_columns()]
    total = sum(counts[1:], counts[0])
    active = report.where(total > 0).select(
        "user_name", *[(F.col(c) / total).alias(f"share_{c}") for c in catalogue.count_columns()]
    )
    share_cols = [f"share_{c}" for c in catalogue.count_columns()]
    vec = VectorAssembler(inputCols=share_cols, outputCol="features").transform(active)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    keys = catalogue.keys
    centres = model.clusterCenters()
    profile = [
        (i, keys[int(max(range(len(keys)), key=lambda j: c[j]))], float(max(c))) for i, c in enumerate(centres)
    ]
    profiles = report.sparkSession.createDataFrame(profile, "cluster int, cluster_top_category string, cluster_top_share double")
    own = F.array_max(F.array(*[F.struct(F.col(s).alias("v"), F.lit(k_).alias("k")) for s, k_ in zip(share_cols, keys)]))
    assigned = model.transform(vec).select("user_name", F.col("cluster").cast("int"), own["k"].alias("top_category"))
    return assigned.join(F.broadcast(profiles), ["cluster"]).select(
        "user_name", "cluster", "top_category", "cluster_top_category", "cluster_top_share"
    )


def category_demand_forecast(
    monthly: DataFrame, as_of: datetime, history_months: int = 12, horizon: int = 3
) -> DataFrame:
    """Forecast counted reservations per site and category for the ``horizon``
    calendar months after ``as_of``'s month, by a least-squares line through
    the ``history_months`` months before ``as_of``'s month (missing months
    count 0), floored at 0.

    ``monthly`` has ``site, category_key, month, reservations``.  The line is
    fitted with closed-form sums in one aggregation per series.
    """
    cur = date(as_of.year, as_of.month, 1)
    first = shift_months(datetime(cur.year, cur.month, 1), -history_months).date()
    idx = (F.year("month") - cur.year) * 12 + (F.month("month") - cur.month)
    recent = monthly.where((F.col("month") >= F.lit(first)) & (F.col("month") < F.lit(cur))).select(
        "site", "category_key", idx.alias("x"), F.col("reservations").cast("double").alias("y")
    )
    n = float(history_months)
    xs = list(range(-history_months, 0))
    sx, sxx = float(sum(xs)), float(sum(x * x for x in xs))
    stats = recent.groupBy("site", "category_key").agg(F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("y")).alias("sxy"))
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(n)
    fitted = stats.select("site", "category_key", slope.alias("slope"), intercept.alias("intercept"))
    steps = F.explode(F.array(*[F.lit(h) for h in range(1, horizon + 1)])).alias("h")
    return fitted.select("site", "category_key", "slope", "intercept", steps).select(
        "site",
        "category_key",
        F.add_months(F.lit(cur), F.col("h")).alias("month"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("h")).alias("forecast"),
        "slope",
    )
