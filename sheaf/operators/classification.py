"""Binary classification of clinical outcomes: features, labels, splits, fits, AUC.

Fits are Spark's elastic-net logistic regression; the AUC is Spark's exact
(unbinned) area under the ROC curve, computed from per-partition sorted
score counts, so no step gathers the scored rows in one place.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.functions.keys import md5_bucket
from sheaf.operators.relational import keyed_split, random_split_labeled, top_k

# The eight clinical measurements, in feature-vector order.
FEATURES = [
    "pregnancies",
    "glucose",
    "blood_pressure",
    "skin_thickness",
    "insulin",
    "bmi",
    "pedigree",
    "age",
]

# Split and model settings of the classifier job: seed 11, 60% train; one
# single fit with reg 0.1 / elastic net 0.3 / 1000 iterations; the sweep
# moves reg and elastic net together over 0.01 .. 0.05 with 500 iterations.
SPLIT_SEED = 11
TRAIN_SHARE = 0.6
REF_REG = 0.1
REF_ELASTIC_NET = 0.3
REF_MAX_ITER = 1000
SWEEP_VALUES = [0.01, 0.02, 0.03, 0.04, 0.05]
SWEEP_MAX_ITER = 500
# Convergence tolerance of the optimiser, tighter than Spark's default so the
# weights sit close to the unique optimum of the penalised loss.
FIT_TOL = 1e-10


def split_valid(df: DataFrame, features: list[str] = FEATURES, key: str = "record_id") -> tuple[DataFrame, DataFrame]:
    """Rows with no NULL feature, and the ``key`` of the others (quarantine).

    Zeros are ordinary values and are not imputed.
    """
    any_null = F.lit(False)
    for c in features:
        any_null = any_null | F.col(c).isNull()
    return df.where(~any_null), df.where(any_null).select(key)


def feature_arrays(valid: DataFrame, features: list[str] = FEATURES, key: str = "record_id") -> DataFrame:
    """``key`` and the features as an ordered ``array<double>``."""
    return valid.select(key, F.array(*[F.col(c).cast("double") for c in features]).alias("features"))


def assemble(valid: DataFrame, features: list[str] = FEATURES, out: str = "features") -> DataFrame:
    """Add the features as an ML vector column (no imputation)."""
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="error").transform(valid)


def fit_label_index(df: DataFrame, label: str = "outcome") -> StringIndexerModel:
    """Index the label's text by descending frequency, ties by text ascending."""
    text = df.select(F.col(label).cast("string").alias("_label_text"))
    return StringIndexer(
        inputCol="_label_text", outputCol="label", stringOrderType="frequencyDesc", handleInvalid="error"
    ).fit(text)


def apply_label_index(indexer: StringIndexerModel, df: DataFrame, label: str = "outcome") -> DataFrame:
    """Add ``label`` (double) from a fitted index."""
    return indexer.transform(df.withColumn("_label_text", F.col(label).cast("string"))).drop("_label_text")


def label_mapping(indexer: StringIndexerModel, df: DataFrame, label: str = "outcome") -> DataFrame:
    """One row per class: its text, index and row count (NULL excluded)."""
    spark = df.sparkSession
    labels = spark.createDataFrame(
        [(t, float(i)) for i, t in enumerate(indexer.labels)], "outcome_text string, label double"
    )
    counts = (
        df.where(F.col(label).isNotNull())
        .groupBy(F.col(label).cast("string").alias("outcome_text"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.join(labels, "outcome_text").select("outcome_text", "label", "n")


def keyed_parts(df: DataFrame, seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE, key: str = "record_id") -> DataFrame:
    """Add ``part`` from an MD5 bucket of ``'<seed>:<key>'``."""
    return keyed_split(df, seed, train_share, [key])


def random_parts(df: DataFrame, seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Add ``part`` by ``randomSplit`` with the given seed."""
    return random_split_labeled(df, [train_share, 1 - train_share], seed)


def logistic(reg: float, elastic_net: float, max_iter: int, tol: float = FIT_TOL) -> LogisticRegression:
    """Elastic-net logistic regression with intercept on standardised features."""
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=reg,
        elasticNetParam=elastic_net,
        maxIter=max_iter,
        tol=tol,
        standardization=True,
        fitIntercept=True,
        family="binomial",
    )


def fit_classifier(train: DataFrame, reg: float = REF_REG, elastic_net: float = REF_ELASTIC_NET,
                   max_iter: int = REF_MAX_ITER) -> LogisticRegressionModel:
    return logistic(reg, elastic_net, max_iter).fit(train)


def coefficients(model: LogisticRegressionModel, spark: SparkSession, features: list[str] = FEATURES) -> DataFrame:
    """The fitted weights by feature name, and the intercept."""
    rows = [(name, float(w)) for name, w in zip(features, model.coefficients.toArray())]
    rows.append(("(intercept)", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, weight double")


def score(model: LogisticRegressionModel, df: DataFrame, key: str = "record_id") -> DataFrame:
    """``key``, label, probability of class 1.0 and prediction (1.0 when above 0.5)."""
    p1 = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(
        key,
        "label",
        p1.alias("probability"),
        F.when(p1 > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def area_under_roc(df: DataFrame, score_col: str, label: str = "label") -> float:
    """Exact area under the ROC curve of ``score_col`` against a 0/1 ``label``.

    Equal scores form one ROC point, so ties count one half; no binning.
    """
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(df.select(F.col(score_col).cast("double").alias(score_col), label)))


def auc_table(df: DataFrame, score_col: str, label: str = "label") -> DataFrame:
    """One row ``(auc, n_pos, n_neg)``; auc is NULL when a class is empty."""
    spark = df.sparkSession
    counts = df.agg(
        F.count(F.when(F.col(label) == 1.0, 1)).alias("n_pos"),
        F.count(F.when(F.col(label) == 0.0, 1)).alias("n_neg"),
    ).collect()[0]
    auc = area_under_roc(df, score_col, label) if counts.n_pos and counts.n_neg else None
    return spark.createDataFrame(
        [(auc, int(counts.n_pos), int(counts.n_neg))], "auc double, n_pos bigint, n_neg bigint"
    )


@dataclass
class SweepResult:
    table: DataFrame
    models: list


def sweep(train: DataFrame, test: DataFrame, values: list[float] = SWEEP_VALUES,
          max_iter: int = SWEEP_MAX_ITER, parallelism: int | None = None) -> SweepResult:
    """Fit one model per setting with reg = elastic net = v and score each by test AUC.

    The train and test sets are cached once for all fits.  Fits and their
    evaluations are independent Spark jobs, so they are submitted from a
    small thread pool (as Spark's own model selection does) and run side by
    side on the cluster.  Rows: reg, elastic_net, auc, rank (auc descending,
    ties to the smaller reg).
    """
    from concurrent.futures import ThreadPoolExecutor

    spark = train.sparkSession
    cached_train = train.select("features", "label").cache()
    cached_test = test.select("record_id", "features", "label").cache()

    def run(v: float):
        model = logistic(v, v, max_iter).fit(cached_train)
        return model, area_under_roc(score(model, cached_test), "probability")

    try:
        with ThreadPoolExecutor(max_workers=parallelism or len(values)) as pool:
            results = list(pool.map(run, values))
    finally:
        cached_train.unpersist()
        cached_test.unpersist()
    rows = [(float(v), float(v), auc) for v, (_, auc) in zip(values, results)]
    table = spark.createDataFrame(rows, "reg double, elastic_net double, auc double")
    ranked = top_k(table, [F.col("auc").desc(), F.col("reg").asc()], len(values))
    return SweepResult(ranked.select("reg", "elastic_net", "auc", "rank"), [m for m, _ in results])


def cross_validate(train: DataFrame, values: list[float] = SWEEP_VALUES, folds: int = 5, max_iter: int = SWEEP_MAX_ITER,
                   seed: int = SPLIT_SEED, key: str = "record_id", parallelism: int = 8) -> DataFrame:
    """Rank the settings reg = elastic net = v by the AUC of out-of-fold probabilities.

    A row's fold comes from a hash of ``key``, so repeats of a record share a fold
    and no model scores a record it has seen.  The AUC of a setting is taken once,
    over the rows of all folds.  Rows: reg, elastic_net, cv_auc, rank (cv_auc
    descending, ties to the smaller reg).
    """
    from concurrent.futures import ThreadPoolExecutor

    fold = md5_bucket(seed, F.col(key), buckets=folds)
    rows = train.select(key, "features", "label", fold.alias("fold")).cache()

    def fit(task: tuple[float, int]) -> LogisticRegressionModel:
        value, left_out = task
        return logistic(value, value, max_iter).fit(rows.where(F.col("fold") != left_out))

    def evaluate(models: list[LogisticRegressionModel]) -> float:
        parts = [score(m, rows.where(F.col("fold") == i), key) for i, m in enumerate(models)]
        return area_under_roc(reduce(DataFrame.unionByName, parts), "probability")

    try:
        with ThreadPoolExecutor(parallelism) as pool:
            models = list(pool.map(fit, [(v, i) for v in values for i in range(folds)]))
            aucs = list(pool.map(evaluate, [models[i : i + folds] for i in range(0, len(models), folds)]))
    finally:
        rows.unpersist()
    settings = [(float(v), float(v), auc) for v, auc in zip(values, aucs)]
    table = train.sparkSession.createDataFrame(settings, "reg double, elastic_net double, cv_auc double")
    return top_k(table, [F.col("cv_auc").desc(), F.col("reg").asc()], len(values))


def best_params(results: DataFrame) -> DataFrame:
    """The setting with the largest AUC, ties to the smaller reg."""
    return results.orderBy(F.col("auc").desc(), F.col("reg").asc()).limit(1).select("reg", "elastic_net", "auc")


def top_predictions(scored: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` scored rows by prediction, probability (both descending), then id."""
    ranked = top_k(
        scored, [F.col("prediction").desc(), F.col("probability").desc(), F.col("record_id").asc()], n
    )
    return ranked.select("rank", "record_id", "label", "probability", "prediction")


def correct_counts(scored: DataFrame) -> DataFrame:
    """Rows whose prediction equals the label, and all rows."""
    return scored.agg(
        F.count(F.when(F.col("prediction") == F.col("label"), 1)).alias("n_correct"),
        F.count(F.lit(1)).alias("n_total"),
    )


# Cross-check SQL (DuckDB) over the measurements table.
MEASUREMENT_FEATURES_SQL = """
SELECT record_id, [CAST(pregnancies AS DOUBLE), CAST(glucose AS DOUBLE), CAST(blood_pressure AS DOUBLE),
        CAST(skin_thickness AS DOUBLE), CAST(insulin AS DOUBLE), bmi, pedigree, CAST(age AS DOUBLE)] AS features
FROM measurements
WHERE pregnancies IS NOT NULL AND glucose IS NOT NULL AND blood_pressure IS NOT NULL
  AND skin_thickness IS NOT NULL AND insulin IS NOT NULL AND bmi IS NOT NULL
  AND pedigree IS NOT NULL AND age IS NOT NULL
"""

OUTCOME_LABEL_MAPPING_SQL = """
SELECT outcome_text, CAST(row_number() OVER (ORDER BY n DESC, outcome_text) - 1 AS DOUBLE) AS label, n
FROM (SELECT CAST(outcome AS VARCHAR) AS outcome_text, count(*) AS n FROM measurements
      WHERE outcome IS NOT NULL GROUP BY 1)
"""

OUTCOME_LABEL_INDEX_SQL = f"""
SELECT m.record_id, m.outcome, l.label
FROM measurements m JOIN ({OUTCOME_LABEL_MAPPING_SQL}) l ON CAST(m.outcome AS VARCHAR) = l.outcome_text
"""

MEASUREMENTS_KEYED_SPLIT_SQL = """
SELECT record_id,
       CASE WHEN CAST(('0x' || substr(md5('11:' || record_id), 1, 8)) AS BIGINT) % 10000 < 6000
            THEN 'train' ELSE 'test' END AS part
FROM measurements
"""

# Exact AUC by the rank-sum formula with mid-ranks for ties.
AUC_FIXED_SCORE_SQL = f"""
WITH s AS (
  SELECT CAST(m.glucose AS DOUBLE) AS score, l.label
  FROM measurements m JOIN ({OUTCOME_LABEL_MAPPING_SQL}) l ON CAST(m.outcome AS VARCHAR) = l.outcome_text
  WHERE m.glucose IS NOT NULL
), r AS (SELECT label, avg_rank FROM (
  SELECT label, score, (rank() OVER (ORDER BY score) + count(*) OVER (PARTITION BY score) - 1 + rank() OVER (ORDER BY score)) / 2.0 AS avg_rank FROM s)
), c AS (SELECT count(*) FILTER (WHERE label = 1.0) AS n_pos, count(*) FILTER (WHERE label = 0.0) AS n_neg,
                sum(avg_rank) FILTER (WHERE label = 1.0) AS rank_sum FROM r)
SELECT CASE WHEN n_pos > 0 AND n_neg > 0
            THEN (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc,
       n_pos, n_neg
FROM c
"""

MEASUREMENT_QUARANTINE_SQL = """
SELECT record_id FROM measurements
WHERE pregnancies IS NULL OR glucose IS NULL OR blood_pressure IS NULL OR skin_thickness IS NULL
   OR insulin IS NULL OR bmi IS NULL OR pedigree IS NULL OR age IS NULL
"""
