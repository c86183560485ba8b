"""Statistical models over the ledger: gas price trend, volume forecast, scam scoring.

Fits are expressed as Spark aggregates (``regr_*``) over series that Spark derives from the
tables, or as Spark ML estimators over per-address features; no table is pulled to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.session import checkpoint_dir
from ledgerscope.functions import amount_to_double, month_label
from ledgerscope.operators.sampling import exact_stratified_sample
from ledgerscope.operators.validity import valid_transactions
from ledgerscope.plans.addresses import address_activity

WALLET_FEATURES = ["sent_count", "received_count", "sent_value", "received_value"]

SERIES_START = "2015-08-01"  # month 0 of the ledger series (August 2015)


def _month_index(date_col: str) -> F.Column:
    return F.months_between(F.col(date_col), F.lit(SERIES_START).cast("date")).cast("int")


def gas_price_trend(tx: DataFrame) -> DataFrame:
    """Least-squares line through log10 of the monthly mean gas price against month number.

    y = log10(exact monthly gas price sum / count), x = months after August 2015; months with a
    zero mean are left out. Returns slope, intercept, r2 and the number of months used.
    """
    m = valid_transactions(tx).groupBy("month_start").agg(
        F.sum("gas_price").alias("total"), F.count(F.lit(1)).alias("n")
    )
    mean = amount_to_double("total") / F.col("n")
    pts = m.where(F.col("total") != 0).select(
        _month_index("month_start").cast("double").alias("x"), F.log10(mean).alias("y")
    )
    return pts.agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
        F.count(F.lit(1)).alias("months"),
    )


def monthly_tx_forecast(tx: DataFrame, horizon: int = 6, window: int = 12) -> DataFrame:
    """Forecast monthly valid-transaction counts for ``horizon`` months after the data ends.

    Fits ln(count) = a + b * month by least squares over the last ``window`` months that have
    data, and extrapolates; the 95% band is the usual prediction interval of that regression
    mapped back through exp. A last month without transactions in its last three days is only
    part of a month: it is left out of the fit and forecast like those after it. Returns month, forecast, lower, upper, fitted_months.
    """
    valid = valid_transactions(tx).withColumn("_day", F.floor(F.col("block_timestamp") / 86400))
    counts = valid.groupBy("month_start").agg(F.count(F.lit(1)).alias("n"), F.max("_day").alias("_last"))
    last_day = F.unix_date(F.last_day(F.to_date("month_start")))
    newest = counts.agg(F.max("month_start")).scalar()
    counts = counts.where((F.col("month_start") < newest) | (F.col("_last") >= last_day - 2))
    pts = counts.select("month_start", _month_index("month_start").alias("x"), F.log(F.col("n").cast("double")).alias("y"))
    last = pts.agg(F.max("x")).scalar()
    recent = pts.where(F.col("x") > last - F.lit(window))
    fit = recent.agg(
        F.regr_slope("y", "x").alias("b"),
        F.regr_intercept("y", "x").alias("a"),
        F.regr_count("y", "x").alias("k"),
        F.regr_avgx("y", "x").alias("xbar"),
        F.regr_avgy("y", "x").alias("ybar"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_r2("y", "x").alias("r2"),
        F.max("x").alias("x_last"),
        F.max("month_start").alias("last_month"),
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    x0 = F.col("x_last") + F.col("h")
    resid_var = F.when(
        F.col("k") > 2, (F.lit(1.0) - F.coalesce("r2", F.lit(1.0))) * F.col("syy") / (F.col("k") - 2)
    ).otherwise(F.lit(0.0))
    spread = F.lit(1.96) * F.sqrt(
        resid_var * (F.lit(1.0) + F.lit(1.0) / F.col("k") + F.coalesce(F.try_divide((x0 - F.col("xbar")) ** 2, F.col("sxx")), F.lit(0.0)))
    )
    centre = F.coalesce(F.col("a") + F.col("b") * x0, F.col("ybar"))  # one month has no slope
    return ahead.select(
        month_label(F.add_months("last_month", F.col("h"))).alias("month"),
        F.exp(centre).alias("forecast"),
        F.exp(centre - spread).alias("lower"),
        F.exp(centre + spread).alias("upper"),
        F.col("k").alias("fitted_months"),
    )


def sample_transactions(tx: DataFrame, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """A uniform sample of exactly max(1, round(rate * n)) valid transactions in every month."""
    v = valid_transactions(tx).select(
        "hash", "to_address", "value", "block_timestamp", "month_start"
    )
    s = exact_stratified_sample(v, ["month_start"], rate, seed)
    return s.select(
        "hash", "to_address", "value", "block_timestamp", month_label("month_start").alias("month")
    )


# Scam address scoring -------------------------------------------------------------------------

FEATURES = [
    "log_received_count",
    "log_received_value",
    "log_senders",
    "log_sent_count",
    "zero_value_share",
    "call_share",
    "log_mean_gas_price",
    "log_active_days",
    "sender_repeat_share",
    "is_contract",
]


def address_features(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per receiving address: behavioural features of its incoming and outgoing transfers."""
    v = tx.where(F.col("block_timestamp").isNotNull())
    incoming = v.where(F.col("to_address").isNotNull()).groupBy(F.col("to_address").alias("address")).agg(
        F.count(F.lit(1)).alias("rc"),
        F.sum(F.col("value").cast("double")).alias("rv"),
        F.approx_count_distinct("from_address").alias("senders"),
        F.avg((F.col("value") == 0).cast("double")).alias("zero_value_share"),
        F.avg((F.col("input") != "0x").cast("double")).alias("call_share"),
        F.avg(F.col("gas_price").cast("double")).alias("mean_gas_price"),
        ((F.max("block_timestamp") - F.min("block_timestamp")) / 86400.0).alias("active_days"),
    )
    outgoing = v.groupBy(F.col("from_address").alias("address")).agg(F.count(F.lit(1)).alias("sc"))
    known = contracts.select(F.col("address").alias("_c")).distinct()
    joined = incoming.join(outgoing, "address", "left").join(
        known, F.col("address") == F.col("_c"), "left"
    )
    return joined.select(
        "address",
        F.log1p("rc").alias("log_received_count"),
        F.log1p(F.col("rv") / 1e18).alias("log_received_value"),
        F.log1p("senders").alias("log_senders"),
        F.log1p(F.coalesce("sc", F.lit(0))).alias("log_sent_count"),
        "zero_value_share",
        "call_share",
        F.log1p(F.col("mean_gas_price") / 1e9).alias("log_mean_gas_price"),
        F.log1p("active_days").alias("log_active_days"),
        (F.lit(1.0) - F.col("senders") / F.col("rc")).alias("sender_repeat_share"),
        F.col("_c").isNotNull().cast("double").alias("is_contract"),
    )


def scam_address_scores(
    tx: DataFrame, scams: DataFrame, contracts: DataFrame, holdout: float = 0.0, seed: int = 7
) -> DataFrame:
    """Score every receiving address for the likelihood of being a reported scam address.

    Labels are membership in the scam report addresses (exact text). A class-weighted logistic
    regression on standardised behavioural features is trained on every receiving address;
    ``score`` is its probability for every address and ``listed`` the label. For evaluation,
    ``holdout`` > 0 keeps that fraction of addresses (chosen by a seeded hash of the address)
    out of training; ``holdout`` marks them in the output.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    listed = scams.select(F.col("address").alias("_s")).where(F.col("_s").isNotNull()).distinct()
    feats = address_features(tx, contracts).join(listed, F.col("address") == F.col("_s"), "left")
    data = feats.select(
        "address",
        *FEATURES,
        F.col("_s").isNotNull().cast("double").alias("label"),
        ((F.abs(F.xxhash64("address", F.lit(seed))) % 10000) < holdout * 10000).alias("holdout"),
    ).na.fill(0.0, subset=FEATURES)
    checkpoint_dir(tx.sparkSession)
    data = data.checkpoint()  # the fit reads the features many times
    positives = F.avg("label")
    share = data.where(~F.col("holdout")).agg(positives.alias("p")).first()["p"]
    weighted = data.withColumn(
        "weight",
        F.when(F.col("label") == 1.0, F.lit(0.5) / share).otherwise(F.lit(0.5) / (F.lit(1.0) - share)),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(weightCol="weight", regParam=0.01, maxIter=100),
        ]
    )
    model = pipeline.fit(weighted.where(~F.col("holdout")))
    scored = model.transform(weighted)
    return scored.select(
        "address",
        vector_to_array("probability")[1].alias("score"),
        F.col("label").cast("boolean").alias("listed"),
        "holdout",
    )


def holdout_auc(scores: DataFrame) -> float:
    """Area under the ROC curve of the scores on the held-out addresses (computed by Spark)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    held = scores.where(F.col("holdout")).select(
        F.col("score").alias("rawPrediction"), F.col("listed").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(held)


def _nearest(centres: list[tuple[float, ...]]) -> F.Column:
    """The nearest centre's ``distance`` and number ``segment``, the lower number if two are equally near."""
    def distance(centre: tuple[float, ...]) -> F.Column:
        return F.sqrt(sum((F.col(name) - x) ** 2 for name, x in zip(WALLET_FEATURES, centre)))

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("segment")) for i, c in enumerate(centres)]))


def wallet_segments(tx: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Addresses in ``k`` groups of similar behaviour, with the distance to the group's centre.

    An address is described by how often it sent and received and how much, on a logarithmic scale.
    Most addresses are used once or twice and share their description, so clustering works on the
    distinct descriptions and their numbers. Spark's k-means gives the first centres; they then move
    to the mean of their addresses until they stand still. A group left without addresses starts
    again from the address that is farthest from its centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    checkpoint_dir(tx.sparkSession)
    activity = address_activity(tx)
    coins = {c: F.log10(1 + amount_to_double(c) / 1e18).alias(c) for c in ("sent_value", "received_value")}
    counts = {c: F.log10(1.0 + F.col(c)).alias(c) for c in ("sent_count", "received_count")}
    described = activity.select("address", *[(counts | coins)[c] for c in WALLET_FEATURES]).checkpoint()
    points = described.groupBy(*WALLET_FEATURES).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    distinct = points.count()
    if not distinct:
        return described.select("address", F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
    if distinct > k:
        vectors = VectorAssembler(inputCols=WALLET_FEATURES, outputCol="features").transform(points)
        fitted = KMeans(k=k, seed=seed, weightCol="n").fit(vectors).clusterCenters()
    else:
        fitted = points.select(*WALLET_FEATURES).collect()
    centres = [tuple(map(float, c)) for c in fitted]
    moved = 1.0
    while moved > 0.001:
        assigned = points.select("*", _nearest(centres).alias("near"))
        means = assigned.groupBy("near.segment").agg(*[(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in WALLET_FEATURES])
        new = {r.segment: tuple(r)[1:] for r in means.collect()}
        vacant = min(k, distinct) - len(new)
        for r in assigned.orderBy(F.desc("near.distance"), *WALLET_FEATURES).limit(vacant).collect() if vacant else ():
            new[next(i for i in range(k) if i not in new)] = tuple(r[c] for c in WALLET_FEATURES)
            moved = None
        steps = [math.dist(centres[i], c) if i < len(centres) else 1.0 for i, c in new.items()]
        moved = 1.0 if moved is None else max(steps)
        centres = [new[i] for i in sorted(new)]
    return described.select("address", _nearest(centres).alias("near")).select("address", "near.segment", "near.distance")


# DuckDB statements of each result over the raw tables, used by the tests.

GAS_PRICE_TREND_SQL = """
WITH m AS (
  SELECT DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER) AS d,
         sum(gas_price) AS total, count(*) AS n
  FROM chain_tx WHERE block_timestamp IS NOT NULL
  GROUP BY date_trunc('month', DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER)), 1
),
mm AS (
  SELECT date_trunc('month', d) AS month_start, sum(total) AS total, sum(n) AS n FROM m GROUP BY 1
),
p AS (
  SELECT CAST((year(month_start) - 2015) * 12 + month(month_start) - 8 AS DOUBLE) AS x,
         log10(CAST(CAST(total AS VARCHAR) AS DOUBLE) / n) AS y
  FROM mm WHERE total <> 0
)
SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2, count(*) AS months FROM p
"""
