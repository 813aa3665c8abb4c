"""Model jobs: the baseline forest, the classifier comparison with cross-validation and
a saved best model, one classifier per saved configuration, boosted stumps, and the
answer-level regressors.

Training tables are the question tables of the scoring jobs (one row per question),
checkpointed once so that every fit and fold starts from saved rows.
"""

from __future__ import annotations

import logging
import math
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.functions.stats import quantile
from quizlens.operators import features as FE
from quizlens.operators import metrics as ME
from quizlens.operators import splits as SP
from quizlens.operators import training as TR
from quizlens.operators.boosted_trees import boosted_trees
from quizlens.operators.boosting import boosted_stumps
from quizlens.plans import scoring as SC
from quizlens.plans.cleaning import clean_basic, clean_capped, clean_strict
from quizlens.plans.output import cut, is_complete, materialize, read_back, write_table
from quizlens.session import run_folder, use_utc
from quizlens.sources.tables import input_key, read_answer_log

log = logging.getLogger(__name__)

SCRIPT_FEATURES = ["attempts", "median_time", "time_std", "log_attempts", "time_skew", "relative_time_variance"]
BASELINE_FEATURES = ["attempts", "avg_time", "time_std"]
REGRESSION_FEATURES = ["is_correct", "user_accuracy", "avg_user_time", "attempt_order", "elapsed_time_capped"]

BOOSTED = ("adaboost", "gradient_boosting")

# The three script models in the order they are compared, with their sizes.
SCRIPT_MODELS = [
    ("logistic_regression", {"max_iter": 1000}),
    ("random_forest", {"n_estimators": 300, "max_depth": 8, "min_samples_leaf": 10}),
    ("gradient_boosting", {"n_estimators": 200, "learning_rate": 0.05, "max_depth": 3}),
]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_answer_log(spark, data_dir)


def evaluate(pred: DataFrame) -> dict:
    """Accuracy and support-weighted precision, recall and F1 of decoded predictions."""
    row = ME.classification_metrics(pred.select(F.col("difficulty_class").alias("actual"),
                                                F.col("predicted_class").alias("predicted"))).first()
    return row.asDict()


def split_questions(q: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return cut(SP.stratified_split(q, "question_id", "difficulty_class", test_size, seed))


def cross_validate(rows: DataFrame, features, model: str, params: dict, labels, folds: int = 5,
                   metric: str = "f1") -> list[tuple[int, int, float]]:
    """Stratified, unshuffled k-fold: (fold, test rows, score) per fold; folds fit in parallel."""
    assigned = cut(SP.stratified_folds(rows, "question_id", "difficulty_class", folds))

    def one(i: int):
        def run():
            train = assigned.where(F.col("fold") != i)
            test = assigned.where(F.col("fold") == i)
            fitted = TR.fit_classifier(train, features, model, labels=labels, **params)
            scores = evaluate(fitted.transform(test))
            return i, test.count(), float(scores[metric])
        return run

    return TR.run_parallel([one(i) for i in range(folds)], workers=min(folds, 4))


def _mean_std(values: list[float]) -> tuple[float | None, float | None]:
    if not values:
        return None, None
    m = sum(values) / len(values)
    return m, math.sqrt(sum((v - m) ** 2 for v in values) / len(values))


# -- the baseline forest -------------------------------------------------------------

def train_baseline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forest of 200 trees on attempts, avg_time and time_std predicting difficulty
    terciles 0/1/2; exact stratified 20% hold-out with seed 42; held-out accuracy."""
    q = SC.score_basic(clean_basic(_log(spark, data_dir)))
    return baseline_accuracy(q)


def baseline_accuracy(q: DataFrame) -> DataFrame:
    spark = q.sparkSession
    q = FE.quantile_classes(q, "difficulty", 3, labels=["0", "1", "2"])
    q = TR.encode_labels(q, ["0", "1", "2"])
    split = split_questions(q)
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    fitted = TR.fit_classifier(train, BASELINE_FEATURES, "random_forest", labels=["0", "1", "2"], n_estimators=200)
    pred = fitted.transform(test)
    acc = pred.agg(F.avg((F.col("predicted_class") == F.col("difficulty_class")).cast("double")).alias("accuracy"),
                   F.count(F.lit(1)).alias("test_rows"))
    return acc.select("accuracy", "test_rows", F.array(*[F.lit(f) for f in BASELINE_FEATURES]).alias("features"))


# -- the classifier comparison --------------------------------------------------------

def _script_table(spark: SparkSession, data_dir: str) -> DataFrame:
    q = SC.score_full(clean_strict(_log(spark, data_dir)))
    return TR.encode_labels(q, TR.label_mapping(["Easy", "Hard"]))


def classifier_results(q: DataFrame, out_dir: str, labels=("Easy", "Hard")) -> DataFrame:
    """Fit the three script models, evaluate on the test split, cross-validate the best
    on all rows, save it with its label mapping, and write its confusion matrix,
    importances and per-class report."""
    spark = q.sparkSession
    labels = TR.label_mapping(labels)
    split = split_questions(q)
    train, test = split.where("split = 'train'"), split.where("split = 'test'")

    def fit(name, params):
        return lambda: TR.fit_classifier(train, SCRIPT_FEATURES, name, labels=labels, **params)

    fitted = TR.run_parallel([fit(n, p) for n, p in SCRIPT_MODELS], workers=3)
    results = []
    for (name, _), model in zip(SCRIPT_MODELS, fitted):
        results.append((name, evaluate(model.transform(test))))
    best_i = max(range(len(results)), key=lambda i: (results[i][1]["f1"], -i))
    best_name, best_params = SCRIPT_MODELS[best_i]
    best = fitted[best_i]
    folds = cross_validate(q, SCRIPT_FEATURES, best_name, best_params, labels, 5, "f1")
    cv_mean, cv_std = _mean_std([s for _, _, s in folds])

    if not is_complete(spark, f"{out_dir}/saved_model"):
        # The table that names the model comes last, so one that was saved by half is never loaded.
        model_path = f"{out_dir}/best_model-{uuid.uuid4().hex[:8]}"
        best.save(model_path)
        write_table(spark.createDataFrame([(lab, i) for i, lab in enumerate(labels)], "label string, code int"),
                    f"{out_dir}/label_mapping")
        write_table(spark.createDataFrame([(best_name, model_path)], "model string, path string"), f"{out_dir}/saved_model")
    pred = best.transform(test).select(F.col("difficulty_class").alias("actual"), F.col("predicted_class").alias("predicted"))
    write_table(ME.confusion_matrix(pred), f"{out_dir}/confusion_matrix")
    write_table(ME.classification_report(pred), f"{out_dir}/classification_report")
    imp = TR.importance_table(spark, best, SCRIPT_FEATURES)
    if imp is not None:
        write_table(imp, f"{out_dir}/feature_importance")
    rows = [(n, r["accuracy"], r["precision"], r["recall"], r["f1"],
             cv_mean if i == best_i else None, cv_std if i == best_i else None)
            for i, (n, r) in enumerate(results)]
    return spark.createDataFrame(rows, "model string, accuracy double, precision double, recall double, f1 double, "
                                       "cv_mean double, cv_std double")


def _model_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the classifier of these tables is saved and looked for."""
    return run_folder(spark, "saved_classifier", stable_key=input_key(spark, data_dir, ["answer_log"]))


def train_classifiers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare the three classifiers and save the best one for ``score_with_saved_model``."""
    out_dir = out_dir or _model_folder(spark, data_dir)
    return materialize(classifier_results(_script_table(spark, data_dir), out_dir), f"{out_dir}/results")


def cross_validate_classifier(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Per-fold weighted F1 of the boosting model (200 rounds, rate 0.05, depth 3)."""
    q = cut(_script_table(spark, data_dir))
    name, params = SCRIPT_MODELS[2]
    rows = cross_validate(q, SCRIPT_FEATURES, name, params, TR.label_mapping(["Easy", "Hard"]), folds, "f1")
    return spark.createDataFrame([(i, n, s) for i, n, s in sorted(rows)], "fold int, test_rows bigint, weighted_f1 double")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked impurity importances of the 300-tree forest on the training split."""
    q = _script_table(spark, data_dir)
    split = split_questions(q)
    name, params = SCRIPT_MODELS[1]
    model = TR.fit_classifier(split.where("split = 'train'"), SCRIPT_FEATURES, name,
                              labels=TR.label_mapping(["Easy", "Hard"]), **params)
    return TR.importance_table(spark, model, SCRIPT_FEATURES)


def score_with_saved_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Load the saved best classifier (training and saving it first if no saved model
    exists for these tables) and predict the class of every scored question."""
    model_dir = model_dir or _model_folder(spark, data_dir)
    q = cut(_script_table(spark, data_dir))
    if not is_complete(spark, f"{model_dir}/saved_model"):
        materialize(classifier_results(q, model_dir), f"{model_dir}/results")
    model = PipelineModel.load(read_back(spark, f"{model_dir}/saved_model").first()["path"])
    labels = read_back(spark, f"{model_dir}/label_mapping").withColumnRenamed("label", "predicted_class")
    scored = model.transform(q).drop("predicted_class").withColumn("code", F.col("prediction").cast("int"))
    return scored.join(labels, "code").select("question_id", F.col("difficulty_class").alias("actual"), "predicted_class")


# -- one classifier per saved configuration ---------------------------------------------

def _config_rows(app: DataFrame, cfg: dict) -> DataFrame:
    """The config's question rows, features median-filled over all of them."""
    rows = app.where(F.col("config_id") == int(cfg["config_id"]))
    feats = list(cfg["features"])
    med = rows.select(F.struct(*[quantile(c, 0.5).alias(c) for c in feats])).scalar()
    return rows.withColumns({c: F.coalesce(F.col(c), med.getField(c)) for c in feats})


def _config_params(cfg: dict) -> dict:
    return {"n_estimators": cfg.get("n_estimators"), "max_depth": cfg.get("max_depth"),
            "min_samples_leaf": cfg.get("min_samples_leaf"), "learning_rate": cfg.get("learning_rate"),
            "max_iter": cfg.get("max_iter")}


def _prepare_config(app: DataFrame, cfg: dict):
    labels = TR.label_mapping(FE.DIFFICULTY_LABELS[: int(cfg["n_classes"])])
    rows = TR.encode_labels(_config_rows(app, cfg), labels)
    split = split_questions(rows, float(cfg["test_size"]))
    feats = list(cfg["features"])
    if cfg.get("scale_features"):
        split = cut(SP.scale_with_train(split, feats))
    return labels, feats, split


def _config_fits(app: DataFrame, cfg: dict, out_dir: str) -> list:
    """The independent fits of a configuration, as functions that return result fields.

    The first one trains on the whole training split and also writes the confusion matrix and
    the importances; each of the others scores one fold.  Boosted models train their folds together.
    """
    spark, cid, folds = app.sparkSession, int(cfg["config_id"]), int(cfg.get("cv_folds") or 0)
    labels, feats, split = _prepare_config(app, cfg)
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    if folds:
        train = cut(SP.stratified_folds(train, "question_id", "difficulty_class", folds))
    else:
        train = train.withColumn("fold", F.lit(None).cast("int"))

    def judged(pairs: DataFrame, importances: DataFrame | None) -> dict:
        pairs = cut(pairs)
        write_table(ME.confusion_matrix(pairs), f"{out_dir}/confusion_matrix/config_id={cid}")
        if importances is not None:
            write_table(importances, f"{out_dir}/feature_importance/config_id={cid}")
        return {"train_rows": train.count(), "test_rows": pairs.count(), **ME.classification_metrics(pairs).first().asDict()}

    def fit(rows: DataFrame):
        return TR.fit_classifier(rows, feats, cfg["model"], labels=labels, **_config_params(cfg))

    def whole() -> dict:
        model = fit(train)
        pairs = model.transform(test).select(F.col("difficulty_class").alias("actual"), F.col("predicted_class").alias("predicted"))
        return judged(pairs, TR.importance_table(spark, model, feats))

    def fold(i: int) -> dict:
        hit = F.col("predicted_class") == F.col("difficulty_class")
        scored = fit(train.where(F.col("fold") != i)).transform(train.where(F.col("fold") == i))
        return {"fold_accuracy": [scored.agg(F.avg(hit.cast("double"))).first()[0]]}

    def boosted() -> dict:
        rows = train.unionByName(test, allowMissingColumns=True)
        if cfg["model"] == "adaboost":
            found = boosted_stumps(rows, feats, len(labels), folds, rounds=int(cfg.get("n_estimators") or 50),
                                   rate=float(cfg.get("learning_rate") or 1.0))
        else:
            found = boosted_trees(rows, feats, len(labels), folds, rounds=int(cfg.get("n_estimators") or 100),
                                  rate=float(cfg.get("learning_rate") or 0.1), depth=int(cfg.get("max_depth") or 3),
                                  leaf=int(cfg.get("min_samples_leaf") or 1))
        names = F.array(*[F.lit(v) for v in labels])
        pairs = found.held_out.where(F.col("fit") == folds).select(
            F.get(names, F.col("label").cast("int")).alias("actual"), F.get(names, F.col("prediction").cast("int")).alias("predicted"))
        per_fold = found.held_out.where(F.col("fit") < folds).groupBy("fit").agg(
            F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy")).collect()
        importances = TR.ranked_importances(spark, list(zip(feats, found.importances)))
        return judged(pairs, importances) | {"fold_accuracy": [r.accuracy for r in per_fold]}

    if cfg["model"] in BOOSTED:
        return [boosted]
    return [whole, *[lambda i=i: fold(i) for i in range(folds)]]


GRID_SCHEMA = ("config_id bigint, model string, train_rows bigint, test_rows bigint, accuracy double, "
               "precision double, recall double, f1 double, cv_mean double, cv_std double")


def train_classifier_grid(spark: SparkSession, data_dir: str, out_dir: str | None = None, workers: int = 16) -> DataFrame:
    """One model per configuration, with held-out and cross-validated scores; writes
    per-config confusion matrices, importances and the metrics in long form.

    The fits of all configurations and folds share one pool of ``workers`` threads.
    """
    out_dir = out_dir or run_folder(spark, "train_classifier_grid")
    configs = sorted(SC.training_configs(spark, data_dir), key=lambda c: c["model"] not in BOOSTED)  # the longest start first
    app = cut(SC.score_questions_app(spark, data_dir))
    fits = TR.run_parallel([lambda c=c: _config_fits(app, c, out_dir) for c in configs], workers)
    flat = [(i, fit) for i, of_config in enumerate(fits) for fit in of_config]
    found = TR.run_parallel([fit for _, fit in flat], workers)
    rows = []
    for i, cfg in enumerate(configs):
        parts = [f for (owner, _), f in zip(flat, found) if owner == i]
        cv = _mean_std([a for f in parts for a in f.get("fold_accuracy", [])])
        rows.append((int(cfg["config_id"]), cfg["model"], *[parts[0][c] for c in (
            "train_rows", "test_rows", "accuracy", "precision", "recall", "f1")], *cv))
    result = materialize(spark.createDataFrame(sorted(rows), GRID_SCHEMA), f"{out_dir}/results")
    long = result.unpivot(["config_id", "model"], ["accuracy", "precision", "recall", "f1", "cv_mean", "cv_std"],
                          "metric", "value").select("config_id", "metric", "value")
    write_table(long, f"{out_dir}/metrics_long")
    return result


def train_adaboost(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Boosted stumps (SAMME) per 'adaboost' configuration; the ensembles are saved."""
    out_dir = out_dir or run_folder(spark, "train_adaboost")
    configs = [c for c in SC.training_configs(spark, data_dir) if c["model"] == "adaboost"]
    app = cut(SC.score_questions_app(spark, data_dir))
    out = []
    for cfg in configs:
        labels, feats, split = _prepare_config(app, cfg)
        train, test = split.where("split = 'train'"), split.where("split = 'test'")
        model = TR.fit_classifier(train, feats, "adaboost", labels=labels, **_config_params(cfg))
        model.save(spark, f"{out_dir}/config_id={int(cfg['config_id'])}")
        scores = evaluate(model.transform(test))
        out.append((int(cfg["config_id"]), len(model.ensemble.stumps), test.count(), scores["accuracy"],
                    scores["f1"]))
    return spark.createDataFrame(out, "config_id bigint, rounds_used int, test_rows bigint, accuracy double, f1 double")


# -- answer-level regressors ----------------------------------------------------------------

def train_regressors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Linear (on standardised features), forest and boosting regressors of the
    difficulty proxy; held-out MAE, RMSE and R squared; importances of the tree models."""
    out_dir = out_dir or run_folder(spark, "train_regressors")
    rows = FE.interaction_features(clean_capped(_log(spark, data_dir)), with_key=True)
    rows = rows.withColumn("elapsed_time_capped",
                           F.when(F.col("elapsed_time_seconds") > 700, 700.0).otherwise(F.col("elapsed_time_seconds")))
    rows = cut(rows.select(*REGRESSION_FEATURES, "difficulty_proxy", *FE.ANSWER_KEY).dropna())
    split = cut(SP.random_split(rows, 0.2, 42, key=FE.ANSWER_KEY).drop(*FE.ANSWER_KEY))
    scaled = cut(SP.scale_with_train(split, REGRESSION_FEATURES))
    out = []
    for name in ["linear", "random_forest", "gradient_boosting"]:
        data = scaled if name == "linear" else split
        train, test = data.where("split = 'train'"), data.where("split = 'test'")
        model = TR.fit_regressor(train, REGRESSION_FEATURES, name, "difficulty_proxy")
        m = ME.regression_metrics(model.transform(test), "difficulty_proxy", "prediction").first()
        out.append((name, m["mae"], m["rmse"], m["r2"]))
        imp = TR.importance_table(spark, model, REGRESSION_FEATURES) if name != "linear" else None
        if imp is not None:
            write_table(imp, f"{out_dir}/feature_importance/model={name}")
    return spark.createDataFrame(out, "model string, mae double, rmse double, r2 double")
