"""Training, selection, evaluation and scoring jobs built on the prepared customer table."""

from __future__ import annotations

import datetime
import hashlib
import os
import uuid
from dataclasses import asdict
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from riskframe.contract import FEATURES, ID_COLUMN, LABEL_COLUMN, TRAINING_RUN_SCHEMA
from riskframe.functions.labels import decision_label, risk_tier
from riskframe.functions.numeric import mean_half_up, round_half_up
from riskframe.operators.evaluate import evaluation_table, nested_report
from riskframe.operators.prepare import PreparationState, prepare_table, upload_matrix
from riskframe.operators.requests import OK as VECTOR_OK
from riskframe.operators.runs import PROMOTION_GATE, TRAINING_GATE
from riskframe.operators.scale import fit_scaler
from riskframe.operators.split import TEST, TRAIN, VALIDATION, stratified_split as split_rows
from riskframe.operators.train import (
    BOOSTING,
    FOREST,
    Bundle,
    TreeParams,
    accuracy_of,
    assemble,
    candidates,
    fit,
    load_bundle,
    positive_probability,
    save_bundle,
    score_features,
    score_vectors,
    training_frame,
)
from riskframe.operators.uploads import uploaded_customers
from riskframe.plans.preparation import fitted_state, raw_customers
from riskframe.plans.requests import parse_vectors as parsed_uploads
from riskframe.plans.requests import unpack_requests
from riskframe.session import new_work_dir, shared_root
from riskframe.sources.tables import read_table, write_csv, write_parquet, write_report
from riskframe.sources.versions import current_version, new_version

EXPERIMENT_NAME = "churn-default"
MODEL_NAME = "churn-classifier"
SEGMENT_FOREST_TREES = 20


class GateFailed(RuntimeError):
    """Raised when a trained model misses its accuracy gate."""


# Training rows per partition of the fitting frame, as long as these are few: a fit runs thousands of
# short jobs, and each of their tasks reports to the driver.
ROWS_PER_FIT_PARTITION = 50_000
MAX_FIT_PARTITIONS = 12


def _partitions(rows: int) -> int:
    """Partitions for a fitting frame: one per ROWS_PER_FIT_PARTITION rows, up to MAX_FIT_PARTITIONS.

    A function of the data size alone, so that a refit lays rows out the same way in any session
    and MLlib's seeded sampling repeats.
    """
    return min(MAX_FIT_PARTITIONS, max(1, -(-rows // ROWS_PER_FIT_PARTITION)))


def prepared_with_state(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, PreparationState]:
    """(raw, prepared, fitted state) of the customer export; both tables cached for reuse."""
    raw = raw_customers(spark, data_dir)
    state = fitted_state(spark, data_dir)
    prepared = prepare_table(raw, state)
    return raw, prepared, state


def split_table(spark: SparkSession, data_dir: str, seed: int = 42) -> tuple[DataFrame, PreparationState]:
    _, prepared, state = prepared_with_state(spark, data_dir)
    return split_rows(prepared, LABEL_COLUMN, seed), state


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prepared row with its split: 64/16/20 train/validation/test, class shares kept."""
    split, _ = split_table(spark, data_dir)
    return split.select(ID_COLUMN, LABEL_COLUMN, "split")


def standard_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature of every row standardised with train-split mean and population std."""
    split, _ = split_table(spark, data_dir)
    shared_root(spark)
    split = split.checkpoint(eager=True)
    scaler = fit_scaler(split.where(F.col("split") == TRAIN), FEATURES)
    entries = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"),
                   scaler.column(f).alias("scaled")) for f in FEATURES]
    )
    return split.select(ID_COLUMN, "split", F.explode(entries).alias("e")).select(ID_COLUMN, "split", "e.*")


class Experiment:
    """A prepared, split and scaled table, ready for fitting candidates."""

    def __init__(self, spark: SparkSession, data_dir: str, seed: int = 42):
        self.spark = spark
        self.raw, prepared, self.state = prepared_with_state(spark, data_dir)
        self.split = split_rows(prepared, LABEL_COLUMN, seed).cache()
        self.scaler = fit_scaler(self.split.where(F.col("split") == TRAIN), FEATURES)
        scaled = self.scaler.transform(self.split)
        sizes = {r["split"]: r["n"] for r in self.split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
        self.vectors = {}
        for name in (TRAIN, VALIDATION, TEST):
            parts = _partitions(int(sizes.get(name, 0)))
            frame = training_frame(scaled.where(F.col("split") == name), FEATURES, LABEL_COLUMN, ID_COLUMN, parts)
            self.vectors[name] = frame.cache()
            self.vectors[name].count()

    def release(self) -> None:
        for v in self.vectors.values():
            v.unpersist()
        self.split.unpersist()

    def bundle(self, backend: str, model, metrics: dict, params: dict, run_id: str | None = None) -> Bundle:
        return Bundle(backend, model, self.scaler, list(FEATURES), self.state, metrics, params, run_id)


def _test_predictions(spark: SparkSession, data_dir: str, backend: str, params: TreeParams) -> DataFrame:
    exp = Experiment(spark, data_dir, params.seed)
    try:
        model = fit(backend, params, exp.vectors[TRAIN])
        scored = positive_probability(model, exp.vectors[TEST], [ID_COLUMN, "label"]).checkpoint(eager=True)
    finally:
        exp.release()
    return scored.select(
        ID_COLUMN, F.col("label").cast("int").alias(LABEL_COLUMN), "churn_probability", "predicted_churn"
    )


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (100 rounds, depth 6, rate 0.1, subsample 0.8) scored on the test split."""
    return _test_predictions(spark, data_dir, BOOSTING, TreeParams())


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 100-tree, depth-6 random forest (the fallback learner) scored on the test split."""
    return _test_predictions(spark, data_dir, FOREST, TreeParams())


def search(exp: Experiment, backend: str, base: TreeParams) -> tuple[list[dict], object]:
    """Fit each derived candidate on train, score validation; the best accuracy wins (ties to the
    first). The winner is not refitted.

    Boosted candidates are fitted at the same time, as each is a long chain of short jobs. Forests
    come one by one, as their models are large.
    """

    def attempt(p: TreeParams) -> tuple[object, float]:
        model = fit(backend, p, exp.vectors[TRAIN])
        return model, accuracy_of(model, exp.vectors[VALIDATION])

    tried = candidates(backend, base)
    rows, best, best_model = [], None, None
    with ThreadPool(len(tried) if backend == BOOSTING else 1) as pool:
        results = pool.imap(inheritable_thread_target(exp.spark)(attempt), tried)
        for i, (p, (model, acc)) in enumerate(zip(tried, results, strict=True), start=1):
            rows.append({"candidate": i, "params": p, "val_accuracy": acc})
            if best is None or acc > best["val_accuracy"]:
                best, best_model = rows[-1], model
    for r in rows:
        r["selected"] = r is best
    return rows, best_model


def _candidate_frame(spark: SparkSession, rows: list[dict], extra: dict[int, dict] | None = None) -> DataFrame:
    extra = extra or {}
    data = []
    for r in rows:
        p: TreeParams = r["params"]
        e = extra.get(r["candidate"], {})
        data.append((
            r["candidate"], p.n_estimators, p.max_depth if p.max_depth is not None else 30, float(p.learning_rate),
            p.min_samples_leaf, float(r["val_accuracy"]), bool(r["selected"]), e.get("test_accuracy"), e.get("passed_gate"),
        ))
    schema = (
        "candidate int, n_trees int, max_depth int, learning_rate double, min_leaf int, val_accuracy double, "
        "selected boolean, test_accuracy double, passed_gate boolean"
    )
    return spark.createDataFrame(data, schema)


def select_best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosting candidates of the published search with validation accuracy and the winner.

    The search runs (and publishes its bundle) when no published search exists for the data.
    """
    published_bundle(spark, data_dir)
    frame = spark.read.parquet(os.path.join(latest_bundle_path(spark, data_dir), "candidates"))
    return frame.select("candidate", "n_trees", "max_depth", "learning_rate", "min_leaf", "val_accuracy", "selected")


def forest_candidate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate search with random forests: n, n + 120 and n + 80 trees."""
    exp = Experiment(spark, data_dir)
    try:
        rows, _ = search(exp, FOREST, TreeParams())
        return _candidate_frame(spark, rows).select(
            "candidate", "n_trees", "max_depth", "min_leaf", "val_accuracy", "selected"
        )
    finally:
        exp.release()


def _data_key(data_dir: str) -> str:
    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:16]


def bundle_path(spark: SparkSession, data_dir: str) -> str:
    """Where the bundle published for a data folder lives in the shared folder."""
    return os.path.join(shared_root(spark), "bundles", _data_key(data_dir))


def runs_path(spark: SparkSession) -> str:
    return os.path.join(shared_root(spark), "runs")


def append_run(spark: SparkSession, run: dict) -> None:
    """Append one run record (same layout as the training-run table)."""
    schema = TRAINING_RUN_SCHEMA
    row = (
        run["run_id"], run.get("experiment_id", "0"), run.get("experiment_name", EXPERIMENT_NAME),
        run.get("run_name", run["run_id"][:8]), run.get("user_name", "riskframe"), run["status"],
        run["start_time"], run["end_time"], run["backend"], run.get("model_name", MODEL_NAME),
        [(k, str(v)) for k, v in run["params"].items()], [(k, float(v)) for k, v in run["metrics"].items()],
    )
    spark.createDataFrame([row], schema).write.mode("append").parquet(runs_path(spark))


def train_and_publish(spark: SparkSession, data_dir: str, backend: str = BOOSTING, base: TreeParams | None = None,
                      gate: float = TRAINING_GATE, enforce_gate: bool = True,
                      path: str | None = None) -> tuple[DataFrame, Bundle, str]:
    """Split, scale, search, test, save under a run id and record the run.

    Artifacts and the run record are written before the gate is checked, so a failed run can
    be inspected; with ``enforce_gate`` the job then fails below the gate.
    """
    base = base or TreeParams()
    started = datetime.datetime.now(datetime.timezone.utc)
    run_id = uuid.uuid4().hex
    exp = Experiment(spark, data_dir, base.seed)
    try:
        rows, model = search(exp, backend, base)
        winner = next(r for r in rows if r["selected"])
        test_scored = positive_probability(model, exp.vectors[TEST], [ID_COLUMN, "label"]).withColumn(
            "label", F.col("label").cast("int")
        )
        report = evaluation_table(test_scored, "label", "predicted_churn", "churn_probability").first()
        test_accuracy = accuracy_of(model, exp.vectors[TEST])
        passed = bool(round(test_accuracy, 4) >= gate)
        metrics = {k: report[k] for k in ("accuracy", "balanced_accuracy", "precision", "recall", "f1", "roc_auc",
                                          "average_precision") if report[k] is not None}
        metrics["test_accuracy"] = test_accuracy
        params = {k: v for k, v in asdict(winner["params"]).items()}
        params["backend"] = backend
        bundle = exp.bundle(backend, model, metrics, params, run_id)
        path = path or os.path.join(bundle_path(spark, data_dir), run_id)
        save_bundle(spark, bundle, path)
        append_run(spark, {
            "run_id": run_id, "status": "FINISHED" if passed else "FAILED", "start_time": started,
            "end_time": datetime.datetime.now(datetime.timezone.utc), "backend": backend,
            "params": {k: params[k] for k in ("n_estimators", "max_depth", "learning_rate", "subsample")},
            "metrics": {"accuracy": metrics["accuracy"], "roc_auc": metrics.get("roc_auc", 0.0), "f1_score": metrics["f1"]},
        })
        frame = _candidate_frame(
            spark, rows, {winner["candidate"]: {"test_accuracy": test_accuracy, "passed_gate": passed}}
        )
        frame.coalesce(1).write.parquet(os.path.join(path, "candidates"))
        frame = spark.read.parquet(os.path.join(path, "candidates"))
        if enforce_gate and not passed:
            raise GateFailed(f"test accuracy {test_accuracy:.4f} is below the {gate} gate")
        return frame, bundle, path
    finally:
        exp.release()


def train_select_and_gate(spark: SparkSession, data_dir: str, enforce_gate: bool = False) -> DataFrame:
    """Three boosted-tree candidates, the best by validation accuracy tested and gated at 0.75.

    Returns the candidate table with the gate decision on the selected row; with
    ``enforce_gate`` the job fails instead when the gate is not passed.
    """
    frame, _, _ = train_and_publish(spark, data_dir, enforce_gate=enforce_gate)
    return frame.select(
        "candidate", "n_trees", "max_depth", "learning_rate", "val_accuracy", "selected", "test_accuracy", "passed_gate"
    )


BUNDLE_PARTS = ("manifest", "model", "scaler", "candidates")


def latest_bundle_path(spark: SparkSession, data_dir: str) -> str | None:
    """The newest complete bundle published for this data (bundles live in one folder per run
    and are never replaced), or None."""
    root = bundle_path(spark, data_dir)
    if not _exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    newest, newest_time = None, -1
    for status in fs.listStatus(folder):
        path = status.getPath().toString()
        if not status.isDirectory() or not all(_exists(spark, os.path.join(path, p)) for p in BUNDLE_PARTS):
            continue
        written = fs.getFileStatus(jvm.org.apache.hadoop.fs.Path(os.path.join(path, "candidates"))).getModificationTime()
        if written > newest_time:
            newest, newest_time = path, written
    return newest


def published_bundle(spark: SparkSession, data_dir: str) -> Bundle:
    """The newest bundle published for this data, trained and published first if there is none."""
    path = latest_bundle_path(spark, data_dir)
    if path is None:
        _, _, path = train_and_publish(spark, data_dir, enforce_gate=False)
    return load_bundle(spark, path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _prepared_for_bundle(spark: SparkSession, data_dir: str, bundle: Bundle) -> tuple[DataFrame, DataFrame]:
    raw = raw_customers(spark, data_dir)
    return raw, prepare_table(raw, bundle.preparation)


def model_bundle_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the prepared table with the published bundle and with a copy saved to a new
    place and loaded back without refitting.

    Both models score the same rows in one pass, so the two probabilities sit on one row.
    """
    bundle = published_bundle(spark, data_dir)
    copy_path = new_work_dir(spark, "bundle-copy")
    save_bundle(spark, bundle, copy_path)
    reloaded = load_bundle(spark, copy_path)
    if reloaded.features != FEATURES or reloaded.metrics != bundle.metrics:
        raise RuntimeError("reloaded bundle differs in feature order or stored metrics")
    _, prepared = _prepared_for_bundle(spark, data_dir, reloaded)
    scaled = reloaded.scaler.transform(prepared.select(ID_COLUMN, *FEATURES), keep=[ID_COLUMN])
    vectors = assemble(scaled, FEATURES, [ID_COLUMN])
    first = bundle.model.copy().setProbabilityCol("__p1").setRawPredictionCol("__r1").setPredictionCol("__c1")
    second = reloaded.model.copy().setProbabilityCol("__p2").setRawPredictionCol("__r2").setPredictionCol("__c2")
    both = second.transform(first.transform(vectors))
    return both.select(
        ID_COLUMN,
        round_half_up(vector_to_array(F.col("__p1"))[1], 4).alias("probability_before"),
        round_half_up(vector_to_array(F.col("__p2"))[1], 4).alias("probability_after"),
    )


def evaluate_bundle(bundle: Bundle, raw: DataFrame) -> DataFrame:
    """Score every row of a raw export with the bundle's preparation and model; one evaluation
    record (counts, six threshold metrics, ROC AUC, average precision, rounded)."""
    prepared = prepare_table(raw, bundle.preparation)
    scored = score_features(bundle, prepared.withColumnRenamed(LABEL_COLUMN, "label"), ["label"])
    return evaluation_table(scored, "label", "predicted_churn", "churn_probability")


def evaluate_saved_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the whole prepared table with the published bundle and write the evaluation report."""
    bundle = published_bundle(spark, data_dir)
    report = evaluate_bundle(bundle, raw_customers(spark, data_dir))
    target = os.path.join(out_dir or new_work_dir(spark, "evaluation"), "evaluation")
    write_report(nested_report(report), target)
    return report


def score_upload(bundle: Bundle, upload: DataFrame) -> DataFrame:
    """Score a raw upload with the bundle's stored medians and codes (unseen values get code k).

    Every input column is carried unchanged, followed by predicted_churn, churn_probability and
    risk_tier. The label, if present, is carried but not used.
    """
    raw_cols = [c for c in upload.columns]
    carry = {f"__raw_{i}": c for i, c in enumerate(raw_cols)}
    matrix = upload_matrix(upload, bundle.preparation, carry=carry)
    scored = score_features(bundle, matrix, list(carry))
    return scored.select(
        *[F.col(k).alias(c) for k, c in carry.items()],
        "predicted_churn",
        "churn_probability",
        risk_tier("churn_probability").alias("risk_tier"),
    )


def score_customer_upload(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw customers scored with the published bundle: class, probability and tier per row.

    The scored rows (all input columns plus the three results) are written with a header, and
    the rows scored, predicted churners and mean probability are reported next to them.
    """
    bundle = published_bundle(spark, data_dir)
    upload = raw_customers(spark, data_dir)
    target = out_dir or new_work_dir(spark, "scored-upload")
    write_csv(score_upload(bundle, upload), os.path.join(target, "scored"))
    scored = spark.read.option("header", True).csv(current_version(spark, os.path.join(target, "scored")))
    totals = scored.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("predicted_churn").cast("int") == 1).alias("predicted_churners"),
        mean_half_up(F.col("churn_probability").cast("double"), 4).alias("mean_probability"),
    )
    write_report(totals, os.path.join(target, "totals"))
    return scored.select(
        ID_COLUMN,
        F.col("predicted_churn").cast("int").alias("predicted_churn"),
        F.col("churn_probability").cast("double").alias("churn_probability"),
        "risk_tier",
    )


def score_uploaded_records(bundle: Bundle, records: DataFrame) -> DataFrame:
    """Score the usable records of uploaded files; a feature that a file lacks is 0. Others get no result."""
    keys = ["upload_id", "line_no", ID_COLUMN, "absent"]
    matrix = upload_matrix(records.where("usable"), bundle.preparation, carry={f"__{k}": k for k in keys})
    present = [F.when(F.array_contains("__absent", c), 0.0).otherwise(F.col(c)).alias(c) for c in FEATURES]
    scored = score_features(bundle, matrix.select(*[f"__{k}" for k in keys[:3]], *present), [f"__{k}" for k in keys[:3]])
    done = scored.select(
        F.col("__upload_id").alias("upload_id"), F.col("__line_no").alias("line_no"), F.col(f"__{ID_COLUMN}").alias("customer_id"),
        F.lit(True).alias("scored"), "predicted_churn", "churn_probability", risk_tier("churn_probability").alias("risk_tier"),
    )
    left = records.where("not usable").select("upload_id", "line_no", F.lit(False).alias("scored"))
    return done.unionByName(left, allowMissingColumns=True)


def score_csv_uploads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customers of uploaded CSV files scored with the published bundle, one row for each record.

    Each file is written again with its original columns and the three results, and the rows
    scored, predicted churners and mean probability are reported for each upload.
    """
    records = uploaded_customers(read_table(spark, data_dir, "csv_uploads"))
    results = ["predicted_churn", "churn_probability", "risk_tier"]
    with new_version(spark, out_dir or new_work_dir(spark, "scored-files")) as folder:
        write_parquet(score_uploaded_records(published_bundle(spark, data_dir), records), os.path.join(folder, "records"))
        scored = spark.read.parquet(os.path.join(folder, "records"))
        texts = records.select("upload_id", "line_no", "record").join(scored, ["upload_id", "line_no"])
        values = F.concat_ws(",", "record", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in results])
        heads = records.where("header is not null").groupBy("upload_id").agg(F.first("header").alias("header"))
        lines = texts.select("upload_id", "line_no", values.alias("value")).unionByName(
            heads.select("upload_id", F.lit(1).alias("line_no"), F.concat_ws(",", "header", *map(F.lit, results)).alias("value"))
        )
        ordered = lines.repartitionByRange("upload_id", "line_no").sortWithinPartitions("upload_id", "line_no")
        ordered.drop("line_no").write.partitionBy("upload_id").text(os.path.join(folder, "files"))
        totals = scored.where("scored").groupBy("upload_id").agg(
            F.count(F.lit(1)).alias("n_scored"), F.sum("predicted_churn").alias("predicted_churners"),
            mean_half_up("churn_probability", 4).alias("mean_probability"),
        )
        totals.write.json(os.path.join(folder, "totals"))
    return scored


def score_request_rows(bundle: Bundle, vectors: DataFrame) -> DataFrame:
    """Score the valid unpacked request vectors; error rows pass through with null results."""
    good = vectors.where(F.col("error").isNull())
    scored = score_vectors(bundle, good, "features", ["request_id", "vector_index"]).select(
        "request_id", "vector_index", F.lit(None).cast("string").alias("error"),
        F.col("predicted_churn").alias("churn"), "churn_probability",
    )
    bad = vectors.where(F.col("error").isNotNull()).select(
        "request_id", "vector_index", "error", F.lit(None).cast("int").alias("churn"),
        F.lit(None).cast("double").alias("churn_probability"),
    )
    out = scored.unionByName(bad)
    return out.withColumn("label", F.when(F.col("error").isNull(), decision_label("churn")))


def score_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid request vector scored with the published bundle; error rows pass through."""
    return score_request_rows(published_bundle(spark, data_dir), unpack_requests(spark, data_dir))


def score_vector_lines(bundle: Bundle, lines: DataFrame) -> DataFrame:
    """Score the parsed upload lines whose status is ok: class, probability, label and tier."""
    ok = lines.where(F.col("status") == VECTOR_OK)
    scored = score_vectors(bundle, ok, "values", ["upload_id", "line_no"])
    return scored.select(
        "upload_id",
        "line_no",
        F.col("predicted_churn").alias("churn"),
        "churn_probability",
        decision_label("predicted_churn").alias("label"),
        risk_tier("churn_probability").alias("risk_tier"),
    )


def score_vector_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pasted vectors scored with the published bundle: class, probability, label, tier."""
    return score_vector_lines(published_bundle(spark, data_dir), parsed_uploads(spark, data_dir))


def risk_by_segment(spark: SparkSession, data_dir: str, trees: int = SEGMENT_FOREST_TREES) -> DataFrame:
    """Customers per contract type and risk tier under a freshly trained 20-tree forest."""
    exp = Experiment(spark, data_dir)
    try:
        model = fit(FOREST, TreeParams(n_estimators=trees), exp.vectors[TRAIN])
        bundle = exp.bundle(FOREST, model, {}, {})
        prepared = prepare_table(exp.raw, exp.state, keep_id=False, with_label=False, carry={"__contract": "Contract"})
        scored = score_features(bundle, prepared, ["__contract"])
        tiers = scored.withColumn("risk_tier", risk_tier("churn_probability"))
        return tiers.groupBy(F.col("__contract").alias("contract"), "risk_tier").agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("predicted_churn") == 1).alias("predicted_churners"),
            F.avg("churn_probability").alias("mean_probability"),
        )
    finally:
        exp.release()


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare, search, test, evaluate on the whole table, gate at 0.80 and, when passed,
    register the run as the model's newest version in the shared registry.

    One row: run id, test and whole-table accuracy, both gate decisions, the registered
    version (null when not promoted) and where the bundle was published.
    """
    from riskframe.plans.run_history import register_versions

    frame, bundle, path = train_and_publish(spark, data_dir, enforce_gate=False)
    _, prepared = _prepared_for_bundle(spark, data_dir, bundle)
    scored = score_features(bundle, prepared.withColumnRenamed(LABEL_COLUMN, "label"), ["label"])
    whole = evaluation_table(scored, "label", "predicted_churn", "churn_probability").first()
    test_accuracy = bundle.metrics["test_accuracy"]
    passes_training = round(test_accuracy, 4) >= TRAINING_GATE
    promoted = round(test_accuracy, 4) >= PROMOTION_GATE
    version = None
    if promoted:
        runs = spark.read.parquet(runs_path(spark)).where(F.col("run_id") == bundle.run_id).withColumn(
            "status", F.lit("FINISHED")
        )
        registry = register_versions(spark, runs, os.path.join(shared_root(spark), "registry"))
        row = registry.where(F.col("run_id") == bundle.run_id).first()
        version = None if row is None else int(row["version"])
    schema = (
        "run_id string, test_accuracy double, whole_table_accuracy double, passes_training boolean, "
        "passes_promotion boolean, registered_version bigint, bundle_path string"
    )
    return spark.createDataFrame(
        [(bundle.run_id, float(test_accuracy), float(whole["accuracy"]), bool(passes_training), bool(promoted),
          version, path)],
        schema,
    )
