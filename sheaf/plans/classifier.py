"""Classifier job: featurise, index the label, split 60/40, sweep five fits by AUC.

Writes the quarantined record ids, the label mapping and the sweep results,
and returns the ranked sweep.

    python -m sheaf.plans.classifier --measurements <parquet> --out <folder> [--cross-validate]

With ``--cross-validate`` the setting is chosen on folds of the training records
and only the winner meets the held-out ones.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.operators import classification as C
from sheaf.plans.ingest import write_both
from sheaf.session import load_table, scratch_path


def _measurements(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "measurements")


def _prepared(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(train, test): valid rows with features, label and keyed part."""
    m = _measurements(spark, root)
    indexer = C.fit_label_index(m)
    valid, _ = C.split_valid(m)
    data = C.keyed_parts(C.assemble(C.apply_label_index(indexer, valid))).select(
        "record_id", "features", "label", "part"
    )
    return data.where(F.col("part") == "train"), data.where(F.col("part") == "test")


def measurement_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Record id and the eight measurements as an ordered feature array, for rows with no NULL feature.

    Writes them, and the ids of the other rows as ``quarantine``, under ``out``,
    a scratch folder by default.
    """

    def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        valid, bad = C.split_valid(rows)
        return C.feature_arrays(valid), bad

    return write_both(spark, _measurements(spark, root), split, out or scratch_path(spark, "features"), "features")


def measurement_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Record ids of rows with a NULL feature."""
    return C.split_valid(_measurements(spark, root))[1]


def outcome_label_index(spark: SparkSession, root: str) -> DataFrame:
    """Each record's outcome and its class index (descending frequency)."""
    m = _measurements(spark, root)
    return C.apply_label_index(C.fit_label_index(m), m).select("record_id", "outcome", "label")


def outcome_label_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Outcome text, class index and class size."""
    m = _measurements(spark, root)
    return C.label_mapping(C.fit_label_index(m), m)


def measurements_keyed_split(spark: SparkSession, root: str) -> DataFrame:
    """Each record's part, train or test, from an MD5 bucket of its id."""
    return C.keyed_parts(_measurements(spark, root)).select("record_id", "part")


def measurements_random_split(spark: SparkSession, root: str) -> DataFrame:
    """Each record's part from a seeded 60/40 random split."""
    return C.random_parts(_measurements(spark, root).select("record_id")).select("record_id", "part")


def auc_fixed_score(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC of glucose against the outcome class, with class sizes."""
    m = _measurements(spark, root)
    labelled = C.apply_label_index(C.fit_label_index(m), m.where(F.col("glucose").isNotNull()))
    return C.auc_table(labelled, "glucose")


def outcome_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Weights and intercept of the elastic-net fit (reg 0.1, elastic net 0.3)."""
    train, _ = _prepared(spark, root)
    return C.coefficients(C.fit_classifier(train), spark)


def _scored(spark: SparkSession, root: str) -> DataFrame:
    train, test = _prepared(spark, root)
    return C.score(C.fit_classifier(train), test)


def outcome_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Held-out records with label, probability of class 1 and predicted class."""
    return _scored(spark, root)


def outcome_top_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The hundred held-out records ranked by predicted class, then probability."""
    return C.top_predictions(_scored(spark, root))


def outcome_correct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Correctly classified held-out records, out of all held-out records."""
    return C.correct_counts(_scored(spark, root))


def run_classifier_job(spark: SparkSession, measurements: DataFrame, out: str) -> DataFrame:
    """The whole sweep; writes quarantine, label mapping and results under ``out``."""
    indexer = C.fit_label_index(measurements)
    C.label_mapping(indexer, measurements).write.mode("overwrite").parquet(f"{out}/label_mapping")
    valid, bad = C.split_valid(measurements)
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    data = C.keyed_parts(C.assemble(C.apply_label_index(indexer, valid))).select(
        "record_id", "features", "label", "part"
    )
    result = C.sweep(data.where(F.col("part") == "train"), data.where(F.col("part") == "test"))
    result.table.write.mode("overwrite").parquet(f"{out}/sweep")
    written = spark.read.parquet(f"{out}/sweep")
    C.best_params(written).write.mode("overwrite").parquet(f"{out}/best")
    return written


def run_model_choice(spark: SparkSession, measurements: DataFrame, out: str) -> DataFrame:
    """Choose the penalty by cross-validation on the training records, then score the winner once on the held-out ones.

    The held-out records play no part in the choice, so ``test_auc`` is an honest
    estimate for the chosen setting; it is NULL for the others.  Writes the
    quarantined record ids, the winning model and the ranked settings under ``out``.
    """
    indexer = C.fit_label_index(measurements)
    valid, bad = C.split_valid(measurements)
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    data = C.keyed_parts(C.assemble(C.apply_label_index(indexer, valid)))
    train = data.where(F.col("part") == "train")
    ranked = C.cross_validate(train).select("reg", "elastic_net", "cv_auc", "rank")
    settings = sorted(ranked.collect(), key=lambda row: row["rank"])
    best = settings[0]
    model = C.fit_classifier(train, best["reg"], best["elastic_net"], C.SWEEP_MAX_ITER)
    model.write().overwrite().save(f"{out}/model")
    test_auc = C.area_under_roc(C.score(model, data.where(F.col("part") == "test")), "probability")
    rows = [(*row, test_auc if row is best else None) for row in settings]
    schema = "reg double, elastic_net double, cv_auc double, rank int, test_auc double"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{out}/choice")
    return spark.read.parquet(f"{out}/choice")


def outcome_crossval_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole model choice on the measurements table, written to a scratch folder."""
    return run_model_choice(spark, _measurements(spark, root), scratch_path(spark, "model-choice"))


def outcome_param_sweep(spark: SparkSession, root: str) -> DataFrame:
    """The whole sweep job on the measurements table, written to a scratch folder."""
    return run_classifier_job(spark, _measurements(spark, root), scratch_path(spark, "classifier"))


def outcome_best_params(spark: SparkSession, root: str) -> DataFrame:
    """The sweep setting with the highest AUC."""
    return C.best_params(outcome_param_sweep(spark, root))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--measurements", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--cross-validate", action="store_true")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("classifier-job").getOrCreate()
    job = run_model_choice if args.cross_validate else run_classifier_job
    job(spark, spark.read.parquet(args.measurements), args.out).orderBy("rank").show()


if __name__ == "__main__":
    main()
