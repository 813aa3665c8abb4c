"""Reports on trained classifiers: ROC curves, and how much accuracy rests on features that give the target away."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.operators import features as FE
from quizlens.operators import metrics as ME
from quizlens.operators import training as TR
from quizlens.operators.boosted_trees import boosted_trees
from quizlens.plans import modeling as M
from quizlens.plans import scoring as SC
from quizlens.plans.output import cut


def model_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curves of the three Easy-versus-Hard classifiers on their held-out questions; Hard is positive."""
    labels = TR.label_mapping(["Easy", "Hard"])
    split = M.split_questions(M._script_table(spark, data_dir))
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    fits = [lambda n=n, p=p: TR.fit_classifier(train, M.SCRIPT_FEATURES, n, labels=labels, **p) for n, p in M.SCRIPT_MODELS]
    score = F.get(vector_to_array("probability"), labels.index("Hard")).alias("score")
    scored = None
    for (name, _), model in zip(M.SCRIPT_MODELS, TR.run_parallel(fits, workers=3)):
        rows = model.transform(test).select(F.lit(name).alias("model"), score, (F.col("difficulty_class") == "Hard").alias("positive"))
        scored = rows if scored is None else scored.unionByName(rows)
    return ME.roc_curves(cut(scored))


def held_out_hits(cfg: dict, labels: list[str], features: list[str], split: DataFrame) -> int:
    """How many test rows a configuration's model gets right when it learns from the given features."""
    if cfg["model"] == "gradient_boosting":
        sizes = {"rounds": cfg.get("n_estimators") or 100, "depth": cfg.get("max_depth") or 3, "leaf": cfg.get("min_samples_leaf") or 1}
        rows = split.withColumn("fold", F.lit(None).cast("int"))
        found = boosted_trees(rows, features, len(labels), rate=float(cfg.get("learning_rate") or 0.1), **sizes).held_out
        return found.where("label = prediction").count()
    model = TR.fit_classifier(split.where("split = 'train'"), features, cfg["model"], labels=labels, **M._config_params(cfg))
    return model.transform(split.where("split = 'test'")).where("predicted_class = difficulty_class").count()


def leakage_of_config(app: DataFrame, cfg: dict) -> tuple:
    """A configuration's accuracy with all its features, and without those that its target was made from."""
    labels, features, split = M._prepare_config(app, cfg)
    kept = [f for f in features if f not in FE.TARGET_INPUTS]
    removed = [f for f in features if f in FE.TARGET_INPUTS]
    rows = split.where("split = 'test'").count()
    share = lambda own: held_out_hits(cfg, labels, own, split) / rows if own and rows else None
    with_all = share(features)
    return int(cfg["config_id"]), cfg["model"], removed, kept, rows, with_all, share(kept) if removed else with_all


def target_leakage_report(spark: SparkSession, data_dir: str, workers: int = 8) -> DataFrame:
    """Retrain every saved configuration without unsafe features, on the same rows, and compare."""
    app = cut(SC.score_questions_app(spark, data_dir))
    found = TR.run_parallel([lambda c=c: leakage_of_config(app, c) for c in SC.training_configs(spark, data_dir)], workers)
    return spark.createDataFrame(sorted(found), "config_id bigint, model string, removed array<string>, kept array<string>, "
                                                "test_rows bigint, accuracy_all double, accuracy_kept double")
