"""Model jobs: features, the success classifier, the round-size ensemble and
investor segmentation.

Training writes its scored rows and importances as versioned tables; the
reports that read a model (metrics, importances, trend line, profiles) use
the latest version trained on the same sources at the same size, and train it
when there is none, so one training run serves every report.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedstack.operators import features as feat
from seedstack.operators import models
from seedstack.plans.common import open_warehouse, output_store, source_state
from seedstack.plans.warehouse_jobs import with_warehouse_sql


Size = models.ForestSize | models.EnsembleSize | models.SegmentSize

# Raise it when features or training change, so that no report reads older models.
TRAINING_VERSION = 2


def _models_store(spark: SparkSession, source_dir: str, size: Size):
    """Models of one size, of the sources as they are now: changed files get a store of their own."""
    state = source_state(spark, source_dir, ("startups", "funding_rounds", "investors"))
    settings = hashlib.sha256(f"{TRAINING_VERSION} {size}".encode()).hexdigest()[:12]
    return output_store(spark, source_dir, f"models/{state}-{settings}")


def _star(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_warehouse(spark, source_dir).funding_star


def _written_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """The funding star, written once for jobs that take several statistics of it."""
    return output_store(spark, source_dir, "features").replace("funding_star", _star(spark, source_dir))


def startup_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-startup funding features and the success label."""
    return feat.startup_features(_star(spark, source_dir))


def category_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer codes of the categorical model inputs, in sorted label order."""
    return feat.category_codes(_star(spark, source_dir))


def holdout_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeatable 70/30 train/test assignment of the funding rounds."""
    return feat.holdout_split(_star(spark, source_dir), "funding_id")


def median_imputed_rounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valuation and multiple with missing values filled by exact medians."""
    return feat.impute_medians(_written_star(spark, source_dir)).select(
        "funding_id", "valuation_filled", "valuation_multiple_filled"
    )


def funding_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen round features and log target of the round-size regressor."""
    return feat.funding_features(_written_star(spark, source_dir))


def investor_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-investor deal metrics, the input of segmentation."""
    return feat.investor_metrics(_star(spark, source_dir))


def standardized_investor_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Z-scored investor metrics."""
    return feat.standardized_investor_features(investor_metrics(spark, source_dir))


# Training runs -------------------------------------------------------------


def train_classifier(spark: SparkSession, source_dir: str, size: models.ForestSize = models.ForestSize()):
    star = _written_star(spark, source_dir)
    run = models.train_success_classifier(feat.startup_features(star), feat.category_codes(star), size=size)
    return _models_store(spark, source_dir, size).replace_many(
        {
            "classifier_scores": run.scored,
            "classifier_importance": models.importance_table(spark, run.importances),
        }
    )


def train_regressor(spark: SparkSession, source_dir: str, size: models.EnsembleSize = models.EnsembleSize()):
    """Trains the ensemble; after a stop, from the parts that were finished."""
    store = _models_store(spark, source_dir, size)
    # A new training starts its own parts once the one before has been committed.
    before = store.paths("regressor_scores")[0].rsplit("/", 1)[-1] if store.exists("regressor_scores") else "none"
    star = _written_star(spark, source_dir)
    run = models.train_amount_ensemble(feat.funding_features(star), size=size, parts=f"{store.root}/parts-after-{before}")
    # The actual amount as raised, not as recovered from the log target.
    amounts = star.select("funding_id", F.col("amount_raised").alias("actual"))
    scored = run.scored.drop("actual").join(amounts, "funding_id").select(
        "funding_id", "split", "actual", "predicted_amount"
    )
    return store.replace_many(
        {
            "regressor_scores": scored,
            "regressor_importance": models.importance_table(spark, run.importances),
        }
    )


def train_segments(spark: SparkSession, source_dir: str, size: models.SegmentSize = models.SegmentSize()):
    metrics = feat.investor_metrics(_star(spark, source_dir))
    z = feat.standardized_investor_features(metrics)
    return _models_store(spark, source_dir, size).replace_many(
        {"investor_segments": models.segment_investors(z, metrics, size.clusters, size.starts)}
    )


def _trained(spark: SparkSession, source_dir: str, table: str, train, size: Size) -> DataFrame:
    store = _models_store(spark, source_dir, size)
    if not store.exists(table):
        train(spark, source_dir, size)
    return store.read(table)


def success_classifier(
    spark: SparkSession, source_dir: str, size: models.ForestSize = models.ForestSize()
) -> DataFrame:
    """Success probability of every startup from the classifier (trained if needed)."""
    return _trained(spark, source_dir, "classifier_scores", train_classifier, size)


def classification_metrics(
    spark: SparkSession, source_dir: str, size: models.ForestSize = models.ForestSize()
) -> DataFrame:
    """Train and test accuracy and positive rate of the success classifier."""
    return models.classification_metrics(
        _trained(spark, source_dir, "classifier_scores", train_classifier, size)
    )


def feature_importance(
    spark: SparkSession, source_dir: str, size: models.ForestSize = models.ForestSize()
) -> DataFrame:
    """Ranked feature importances of the success classifier."""
    return _trained(spark, source_dir, "classifier_importance", train_classifier, size)


def amount_regressor(
    spark: SparkSession, source_dir: str, size: models.EnsembleSize = models.EnsembleSize()
) -> DataFrame:
    """Predicted size of every round from the ensemble (trained if needed)."""
    return _trained(spark, source_dir, "regressor_scores", train_regressor, size)


def regression_metrics(
    spark: SparkSession, source_dir: str, size: models.EnsembleSize = models.EnsembleSize()
) -> DataFrame:
    """Dollar-scale accuracy of the round-size ensemble per split."""
    return models.regression_metrics(
        _trained(spark, source_dir, "regressor_scores", train_regressor, size)
    )


def ensemble_importance(
    spark: SparkSession, source_dir: str, size: models.EnsembleSize = models.EnsembleSize()
) -> DataFrame:
    """Top eight features of the ensemble by mean importance."""
    table = _trained(spark, source_dir, "regressor_importance", train_regressor, size)
    return table.filter(F.col("rank") <= 8).select("rank", "feature", "importance")


def prediction_trendline(
    spark: SparkSession, source_dir: str, size: models.EnsembleSize = models.EnsembleSize()
) -> DataFrame:
    """Least-squares trend of predicted on actual round sizes over test rows."""
    return models.prediction_trendline(
        _trained(spark, source_dir, "regressor_scores", train_regressor, size)
    )


def investor_segments(
    spark: SparkSession, source_dir: str, size: models.SegmentSize = models.SegmentSize()
) -> DataFrame:
    """Four named investor segments from k-means (trained if needed)."""
    return _trained(spark, source_dir, "investor_segments", train_segments, size)


def segment_profile(
    spark: SparkSession, source_dir: str, size: models.SegmentSize = models.SegmentSize()
) -> DataFrame:
    """Size and mean deal metrics per investor segment."""
    segments = _trained(spark, source_dir, "investor_segments", train_segments, size)
    return models.segment_profile(segments, investor_metrics(spark, source_dir))


def model_training_run(spark: SparkSession, source_dir: str, retrain: bool = False) -> DataFrame:
    """Train all three models and report their headline scores.

    One row per (model, metric): classifier test accuracy and positive rate,
    ensemble test R-squared and MAE, and the number of investors per segment.
    Models already trained for these sources are reused unless ``retrain``.
    """
    def run(train, table, size):
        return train(spark, source_dir, size)[table] if retrain else _trained(spark, source_dir, table, train, size)

    classifier = run(train_classifier, "classifier_scores", models.ForestSize())
    # Boosting leaves most cores idle, so the segments are fitted beside it.
    with ThreadPoolExecutor(1) as pool:
        fitting = pool.submit(run, train_segments, "investor_segments", models.SegmentSize())
        regressor = run(train_regressor, "regressor_scores", models.EnsembleSize())
        segments = fitting.result()
    cls = models.classification_metrics(classifier).select(
        F.lit("success_classifier").alias("model"), "split",
        F.array(
            F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
            F.struct(F.lit("positive_rate").alias("metric"), F.col("positive_rate").alias("value")),
        ).alias("m"),
    )
    reg = models.regression_metrics(regressor).select(
        F.lit("amount_regressor").alias("model"), "split",
        F.array(
            F.struct(F.lit("r2").alias("metric"), F.col("r2").alias("value")),
            F.struct(F.lit("mae").alias("metric"), F.col("mae").alias("value")),
        ).alias("m"),
    )
    seg = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("investor_segments").alias("model"), F.col("segment").alias("split"),
        F.array(F.struct(F.lit("investors").alias("metric"), F.col("n").cast("double").alias("value"))).alias("m"),
    )
    rows = cls.unionByName(reg).unionByName(seg)
    return rows.select("model", "split", F.explode("m").alias("x")).select(
        "model", "split", "x.metric", "x.value"
    )


# Equivalent SQL for DuckDB, over the raw sources registered as views; tests
# compare each job with it.

STARTUP_FEATURES_SQL = with_warehouse_sql(
    """
SELECT startup_id, sum(amount_raised::DECIMAL(20,2))::DOUBLE AS total_raised,
       count(*)::BIGINT AS funding_rounds, max(valuation) AS max_valuation,
       coalesce(sum(number_of_investors), 0)::BIGINT AS total_investors,
       max(industry) AS industry, max(stage) AS stage, max(business_model) AS business_model,
       (CASE WHEN max(stage) IN ('Series B', 'Series C', 'Growth')
                  AND sum(amount_raised::DECIMAL(20,2))::DOUBLE > 5000000 THEN 1 ELSE 0 END)::INTEGER
         AS is_successful
FROM funding_star GROUP BY startup_id
"""
)

CATEGORY_CODES_CTE_SQL = """
, category_values AS (
  SELECT DISTINCT 'industry' AS column_name, industry AS value FROM funding_star WHERE industry IS NOT NULL
  UNION ALL SELECT DISTINCT 'round_type', round_type FROM funding_star WHERE round_type IS NOT NULL
  UNION ALL SELECT DISTINCT 'investor_type', investor_type FROM funding_star WHERE investor_type IS NOT NULL
  UNION ALL SELECT DISTINCT 'stage', stage FROM funding_star WHERE stage IS NOT NULL
  UNION ALL SELECT DISTINCT 'business_model', business_model FROM funding_star WHERE business_model IS NOT NULL),
category_codes AS (
  SELECT column_name, value,
         (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS code
  FROM category_values)
"""
CATEGORY_CODES_SQL = with_warehouse_sql(CATEGORY_CODES_CTE_SQL + "SELECT * FROM category_codes")

HOLDOUT_SPLIT_SQL = with_warehouse_sql(
    """
SELECT funding_id,
       CASE WHEN ('0x' || substr(md5('split:42:' || funding_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.3
            THEN 'test' ELSE 'train' END AS split
FROM funding_star
"""
)

MEDIAN_CTE_SQL = """
, medians AS (
  SELECT median(valuation) AS mv, median(valuation_multiple) AS mm FROM funding_star)
"""
MEDIAN_IMPUTED_ROUNDS_SQL = with_warehouse_sql(
    MEDIAN_CTE_SQL
    + """
SELECT funding_id, coalesce(valuation, mv) AS valuation_filled,
       coalesce(valuation_multiple, mm) AS valuation_multiple_filled
FROM funding_star, medians
"""
)

FUNDING_FEATURES_SQL = with_warehouse_sql(
    MEDIAN_CTE_SQL
    + CATEGORY_CODES_CTE_SQL
    + """
, years AS (SELECT min(year) AS lo, max(year) AS hi FROM funding_star),
base AS (
  SELECT f.funding_id, f.employee_count::DOUBLE AS e, f.number_of_investors::DOUBLE AS n,
         coalesce(f.valuation, m.mv) AS v, coalesce(f.valuation_multiple, m.mm) AS mult,
         ci.code::DOUBLE AS ic, cr.code::DOUBLE AS rc, ct.code::DOUBLE AS tc, cs.code::DOUBLE AS sc,
         (f.year - y.lo)::DOUBLE / (y.hi - y.lo + 1) AS yn, f.quarter::DOUBLE AS q,
         ln(1 + f.amount_raised) AS target
  FROM funding_star f CROSS JOIN medians m CROSS JOIN years y
  LEFT JOIN category_codes ci ON ci.column_name = 'industry' AND ci.value = f.industry
  LEFT JOIN category_codes cr ON cr.column_name = 'round_type' AND cr.value = f.round_type
  LEFT JOIN category_codes ct ON ct.column_name = 'investor_type' AND ct.value = f.investor_type
  LEFT JOIN category_codes cs ON cs.column_name = 'stage' AND cs.value = f.stage)
SELECT funding_id, coalesce(e, 0) AS employee_count, coalesce(n, 0) AS number_of_investors,
       coalesce(v, 0) AS valuation_filled, coalesce(v * v, 0) AS valuation_squared,
       coalesce(ln(1 + v), 0) AS valuation_log, coalesce(mult, 0) AS valuation_multiple_filled,
       coalesce(n * e, 0) AS investors_x_employees, coalesce(v / (n + 1), 0) AS valuation_per_investor,
       coalesce(v / (e + 1), 0) AS valuation_per_employee, coalesce(ic, 0) AS industry_encoded,
       coalesce(rc, 0) AS round_encoded, coalesce(tc, 0) AS investor_type_encoded,
       coalesce(sc, 0) AS stage_encoded, coalesce(yn, 0) AS year_normalized,
       coalesce(q, 0) AS quarter_encoded, target
FROM base
"""
)

INVESTOR_METRICS_CTE_SQL = """
, investor_metrics AS (
  SELECT investor_name, count(*)::BIGINT AS deal_count,
         sum(amount_raised::DECIMAL(20,2))::DOUBLE AS total_invested, avg(valuation) AS avg_valuation,
         arg_min(investor_type, funding_id) AS investor_type,
         arg_min(investment_focus, funding_id) AS investment_focus,
         sum(amount_raised::DECIMAL(20,2))::DOUBLE / count(*) AS avg_investment
  FROM funding_star WHERE investor_name IS NOT NULL GROUP BY investor_name)
"""
INVESTOR_METRICS_SQL = with_warehouse_sql(INVESTOR_METRICS_CTE_SQL + "SELECT * FROM investor_metrics")

STANDARDIZED_INVESTOR_FEATURES_SQL = with_warehouse_sql(
    INVESTOR_METRICS_CTE_SQL
    + """
, filled AS (
  SELECT investor_name, coalesce(deal_count::DOUBLE, 0) AS a, coalesce(total_invested, 0) AS b,
         coalesce(avg_investment, 0) AS c, coalesce(avg_valuation, 0) AS d
  FROM investor_metrics)
SELECT investor_name,
       (a - avg(a) OVER ()) / coalesce(nullif(stddev_pop(a) OVER (), 0), 1) AS z_deal_count,
       (b - avg(b) OVER ()) / coalesce(nullif(stddev_pop(b) OVER (), 0), 1) AS z_total_invested,
       (c - avg(c) OVER ()) / coalesce(nullif(stddev_pop(c) OVER (), 0), 1) AS z_avg_investment,
       (d - avg(d) OVER ()) / coalesce(nullif(stddev_pop(d) OVER (), 0), 1) AS z_avg_valuation
FROM filled
"""
)
