"""Training, evaluation and scoring queries for the conversion model.

Training always runs until early stopping triggers. Queries default to the ``BRISK`` settings, with a learning
rate of 0.1, which is logged on each run. The jobs in ``cartcast.plans.predict`` default to ``THOROUGH``, with 0.01.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cartcast.features.table import STANDARD_FEATURES, FeaturePlan
from cartcast.model import baselines, evaluation, experiments, training
from cartcast.model.settings import BRISK, TreeSettings
from cartcast.plans import predict
from cartcast.queries.fragments import CLICKS, TRAIN_WITH_TIME, union_all
from cartcast.schema import LABEL, TEST_SPLITS
from cartcast.sources import submissions
from cartcast.sources.logs import Inputs, read_clicks, read_table, read_train
from cartcast.sources.scratch import resolve_output_folder, checkpoint, scratch_space

# All training days, days with the stricter repeat-click threshold, and days with the default threshold.
DAY_GROUPS = ((1, 2, 3, 4, 5, 6), (2, 3, 4, 6), (1, 5))
SEARCH_SPACE = {
    "max_leaves": (8, 16, 35, 64),
    "max_depth": (4, 8),
    "learning_rate": (0.05, 0.1, 0.25),
    "column_share": (0.6, 0.8, 1.0),
    "row_share": (0.7, 0.9, 1.0),
}


@contextmanager
def _temporary_feature_matrix(
    spark: SparkSession, data_dir: str
) -> Iterator[DataFrame]:
    """Yield the feature matrix and clean up its temporary storage on exit."""
    with scratch_space():
        yield training.training_matrix(
            read_clicks(spark, data_dir), read_table(spark, data_dir, "blocked_shops")
        )


def predict_conversions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = BRISK,
) -> DataFrame:
    """Run the end-to-end pipeline from raw logs to a submission of conversion probabilities for the test day."""
    inputs = Inputs.in_folder(data_dir)
    return predict.predict(
        spark, inputs, resolve_output_folder(spark, output_dir), settings=settings
    ).scores


def train_early_stop(
    spark: SparkSession, data_dir: str, settings: TreeSettings = BRISK
) -> DataFrame:
    """Train the model and return the validation loss per boosting iteration, flagging the best iteration."""
    with _temporary_feature_matrix(spark, data_dir) as matrix:
        return training.train(matrix, settings).curve(spark)


def write_validation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = BRISK,
) -> DataFrame:
    """Score the validation day with the trained model and write the predictions with their labels."""
    with _temporary_feature_matrix(spark, data_dir) as matrix:
        run = training.train(matrix, settings)
        report, _ = predict.report_validation(
            matrix,
            run,
            resolve_output_folder(spark, output_dir),
            submissions.run_time(),
        )
        return checkpoint(report, is_result=True)


def score_calibration(
    spark: SparkSession, data_dir: str, settings: TreeSettings = BRISK
) -> DataFrame:
    """Compare the mean score with the observed conversion rate per score decile of the validation set."""
    with _temporary_feature_matrix(spark, data_dir) as matrix:
        scores = evaluation.validation_scores(
            training.train(matrix, settings).model, matrix
        )
        return checkpoint(evaluation.fit_by_score_band(scores), is_result=True)


def feature_importance(
    spark: SparkSession, data_dir: str, settings: TreeSettings = BRISK
) -> DataFrame:
    """Rank features by their split count in the trained trees."""
    with _temporary_feature_matrix(spark, data_dir) as matrix:
        return training.train(matrix, settings).importance(spark)


def predict_proba(
    spark: SparkSession, data_dir: str, settings: TreeSettings = BRISK
) -> DataFrame:
    """Score clicks in every role with the early-stopped model, to compare training and held-out days."""
    with _temporary_feature_matrix(spark, data_dir) as matrix:
        scores = training.train(matrix, settings).model.score(
            matrix, training.ROW_COLUMNS
        )
        return checkpoint(
            scores.select("split", "row_seq", "role", LABEL, "predicted_score"),
            is_result=True,
        )


def refit_full(
    spark: SparkSession, data_dir: str, settings: TreeSettings = BRISK
) -> DataFrame:
    """Refit on all labelled days and return the daily mean score, conversion rate and log loss."""
    with _temporary_feature_matrix(spark, data_dir) as matrix:
        model, _ = training.train_and_refit(matrix, settings)
        return checkpoint(evaluation.daily_fit(model, matrix), is_result=True)


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TreeSettings = BRISK,
) -> DataFrame:
    """Save the refitted model unless it already exists, then load it and score both test splits."""
    folder = resolve_output_folder(spark, output_dir)
    predict.save_final_model(
        spark, Inputs.in_folder(data_dir), folder, settings=settings
    )
    return predict.score_from_saved(spark, folder)


def feature_ablation(
    spark: SparkSession, data_dir: str, settings: TreeSettings = BRISK
) -> DataFrame:
    """Measure the impact of the length, count and lookup features by training without each feature group."""
    with _temporary_feature_matrix(spark, data_dir) as matrix:
        return experiments.ablate_features(matrix, settings)


def select_training_days(
    spark: SparkSession, data_dir: str, settings: TreeSettings = BRISK
) -> DataFrame:
    """Compare models trained on different groups of days, to decide which days to drop."""
    with _temporary_feature_matrix(spark, data_dir) as matrix:
        return experiments.compare_training_days(matrix, settings, DAY_GROUPS)


def tune_tree_settings(
    spark: SparkSession, data_dir: str, settings: TreeSettings = BRISK, trials: int = 6
) -> DataFrame:
    """Tune leaf count, depth, learning rate and subsampling ratios to minimise validation loss."""
    with _temporary_feature_matrix(spark, data_dir) as matrix:
        return experiments.compare_settings(
            matrix, experiments.draw_settings(settings, SEARCH_SPACE, trials)
        )


def leakage_check(
    spark: SparkSession, data_dir: str, settings: TreeSettings = BRISK
) -> DataFrame:
    """Measure the effect of data leakage on validation loss by comparing standard and leak-free features."""
    plans = {
        "standard": STANDARD_FEATURES,
        "leak_free": FeaturePlan(leak_free=True, scale_by_train=True),
    }
    blocked_shops = read_table(spark, data_dir, "blocked_shops")
    return experiments.compare_plans(
        read_clicks(spark, data_dir), blocked_shops, plans, settings
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation log loss of five baselines for comparison with the model."""
    return baselines.evaluate_baselines(read_train(spark, data_dir))


_FITTED_RATE = f"SELECT avg(is_trade) FROM {TRAIN_WITH_TIME} WHERE day BETWEEN 1 AND 6"
_SCORERS = {
    "constant": "0.5::DOUBLE",
    "base_rate": f"coalesce(({_FITTED_RATE}), 0.5)",
    **{
        key: f"coalesce(({_FITTED_RATE} AND {key} = click.{key}), ({_FITTED_RATE}), 0.5)"
        for key in baselines.BASELINE_KEYS
    },
}
LOG_LOSS_SQL = union_all(
    f"""SELECT '{scorer}' AS scorer, count(*) AS row_count, avg(-ln(if(is_trade = 1, p, 1 - p))) AS loss
        FROM (SELECT is_trade, least(greatest({score}, 1e-15), 1 - 1e-15) AS p
              FROM {TRAIN_WITH_TIME} AS click WHERE day = 7)"""
    for scorer, score in _SCORERS.items()
)


def constant_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a baseline submission with a constant score of 0.5 for both test splits."""
    test_clicks = read_clicks(spark, data_dir, TEST_SPLITS).select(
        "split", "row_seq", "instance_id"
    )
    scores = baselines.predict_constant(test_clicks)
    submissions.replace_submission(
        scores,
        f"{resolve_output_folder(spark, output_dir)}/baseline",
        ["split", "row_seq"],
    )
    return scores


CONSTANT_BASELINE_SQL = f"""
SELECT split, row_seq, instance_id, 0.5::DOUBLE AS predicted_score FROM {CLICKS} WHERE split <> 'train'"""


def write_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score test_b clicks by price-level conversion rate, write the submission and read it back."""
    test_b = read_table(spark, data_dir, "test_b_log")
    scores = baselines.predict_by_key_rate(
        test_b, read_train(spark, data_dir), "item_price_level"
    )
    files = submissions.replace_submission(
        scores, f"{resolve_output_folder(spark, output_dir)}/price_baseline"
    )
    return submissions.read_submission(spark, files)


_PRICE_SCORE = """
    coalesce((SELECT avg(is_trade) FROM train_log WHERE item_price_level = click.item_price_level),
             (SELECT avg(is_trade) FROM train_log), 0.5) AS predicted_score"""
WRITE_SUBMISSION_SQL = f"SELECT instance_id, {_PRICE_SCORE} FROM test_b_log AS click"


def scores_for_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score both test splits by price-level conversion rate and return only the test_b scores."""
    test_clicks = read_clicks(spark, data_dir, TEST_SPLITS)
    scores = baselines.predict_by_key_rate(
        test_clicks, read_train(spark, data_dir), "item_price_level"
    )
    test_b_keys = test_clicks.filter("split = 'test_b'").select(
        "split", "row_seq", "instance_id"
    )
    return submissions.pick_scores(test_b_keys, scores).drop("split")


SCORES_FOR_SUBSET_SQL = (
    f"SELECT row_seq, instance_id, {_PRICE_SCORE} FROM test_b_log AS click"
)
