"""Recommender jobs over ``rating_lines``, ``catalog_lines``, ``member_lines``
and ``rating_answers``.

``rec_als_job`` is the full flow: split by epoch digit, add new users'
answers, pick the best of eight ALS models on validation, report lift over
a constant predictor and recommend unseen items. The other functions are
its steps, and the exploratory analyses that go with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import recommend as M
from eventlake.session import fresh_dir, read_lines, read_table
from eventlake.sources.ratings import parse_items, parse_ratings, parse_users

TRIAL_SCHEMA = "rank int, max_iter int, reg double, val_rmse double, chosen boolean, test_rmse double"
SEED = 0


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return parse_ratings(read_lines(spark, folder, "rating_lines"))


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return parse_items(read_table(spark, folder, "catalog_lines"))


def _answers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_answers")


def _splits(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    split = M.split_modulo(_ratings(spark, folder))
    return tuple(split.where(F.col("split") == s).drop("split") for s in ("train", "validation", "test"))


# --------------------------------------------------------------------------- parsing and analyses


def rec_ratings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ratings."""
    return _ratings(spark, folder)


def rec_items_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed catalogue items with genre lists."""
    return _items(spark, folder)


def rec_users_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed members; zip codes stay text."""
    return parse_users(read_table(spark, folder, "member_lines"))


def rec_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of ratings, users and items."""
    return M.summary(_ratings(spark, folder))


def rec_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rating count, sketched distinct users and items."""
    return M.summary_approx(_ratings(spark, folder))


def rec_popular_items(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """Most-rated items."""
    return M.popular_items(_ratings(spark, folder), k)


def rec_active_users(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Users with most ratings."""
    return M.active_users(_ratings(spark, folder), k)


def rec_item_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Highest, lowest rating and distinct raters per item, with titles."""
    return M.item_stats(_ratings(spark, folder), _items(spark, folder))


def rec_user_favourites(spark: SparkSession, folder: str, user: int | None = None, above: float = 4) -> DataFrame:
    """Titles one user rated above a threshold (default: the most active user)."""
    return M.user_favourites(_ratings(spark, folder), _items(spark, folder), user, above)


def rec_cold_start_items(spark: SparkSession, folder: str, fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Seeded sample of popular items, with titles."""
    return M.cold_start_items(M.popular_items(_ratings(spark, folder)), _items(spark, folder), fraction, seed)


def rec_split_modulo(spark: SparkSession, folder: str, report_dir: str | None = None) -> DataFrame:
    """Ratings with train / validation / test by epoch digit; writes the size of each split."""
    split = M.split_modulo(_ratings(spark, folder))
    M.split_sizes(split).write.mode("overwrite").parquet(f"{report_dir or fresh_dir(spark, 'split-report')}/split_sizes")
    return split


def rec_split_random(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Ratings with a seeded 80/20 train / test split."""
    return M.split_random(_ratings(spark, folder), (0.8, 0.2), seed)


def rec_add_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Training ratings plus the new users' valid answers."""
    train, _, _ = _splits(spark, folder)
    return M.add_ratings(train, _answers(spark, folder))


def rec_similar_items_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every item the ten items most often liked by the same users, with titles."""
    return M.similar_items(_ratings(spark, folder), _items(spark, folder), k)


# --------------------------------------------------------------------------- mean predictor checks


def _item_mean_scored(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    train, _, test = _splits(spark, folder)
    global_mean = train.agg(F.avg("rating")).collect()[0][0]
    item_mean = train.groupBy("item").agg(F.avg("rating").alias("_m"))
    pairs = test.select("user", "item").distinct().join(item_mean, "item", "left")
    predictions = pairs.select("user", "item", F.coalesce("_m", F.lit(global_mean)).alias("prediction"))
    return predictions, test


def rec_error_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE and MAE of an item-mean predictor on the test split."""
    predictions, test = _item_mean_scored(spark, folder)
    return M.error_metrics(predictions, test)


def rec_false_positives(spark: SparkSession, folder: str, low: float = 1, high: float = 4) -> DataFrame:
    """Test pairs rated at most ``low`` that the item-mean predictor scores at least ``high``."""
    predictions, test = _item_mean_scored(spark, folder)
    scored = test.select("user", "item", "rating").join(predictions, ["user", "item"], "inner")
    return M.false_positives(scored, low, high)


# --------------------------------------------------------------------------- models


def rec_als_train(spark: SparkSession, folder: str) -> DataFrame:
    """Fit ALS (rank 20, 10 iterations, reg 0.01) on all ratings; returns its factors."""
    model = M.train_als(_ratings(spark, folder), 20, 10, 0.01, SEED)
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), "id", "features")
    return users.unionByName(items)


def _predict_model(spark: SparkSession, folder: str):
    train, _, test = _splits(spark, folder)
    return M.train_als(train, 20, 10, 0.01, SEED), train, test


def rec_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Test pairs scored by a model fitted on the train split; unseen ids dropped."""
    model, _, test = _predict_model(spark, folder)
    return M.predict(model, test.select("user", "item", "rating")).select("user", "item", "rating", "prediction")


def rec_recommend_top(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top ``k`` items per training user, rated ones included."""
    model, train, _ = _predict_model(spark, folder)
    return M.recommend_top(model, train, _items(spark, folder), k)


def _grid(spark: SparkSession, folder: str):
    train, validation, test = _splits(spark, folder)
    train_plus = M.add_ratings(train, _answers(spark, folder))
    result = M.grid_search(train_plus, validation, test, seed=SEED)
    return result, train_plus, validation, test


def rec_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """One row per grid point with validation RMSE; the chosen one with test RMSE."""
    result, *_ = _grid(spark, folder)
    return spark.createDataFrame(result.trials, TRIAL_SCHEMA)


def _chosen_rmse(result: M.GridResult) -> float:
    return next(t[5] for t in result.trials if t[4])


def rec_baseline_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Constant-mean baseline RMSE on test and the chosen model's lift over it."""
    result, train_plus, validation, test = _grid(spark, folder)
    return M.baseline_lift(train_plus, validation, test, _chosen_rmse(result))


def _new_users(spark: SparkSession, folder: str) -> DataFrame:
    answers = _answers(spark, folder)
    return answers.where(F.col("rating").between(1, 5)).select(F.col("user_id").cast("int").alias("user")).distinct()


def rec_recommend_unseen(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """Top ``k`` unrated catalogue items for each new user, from the chosen model."""
    result, train_plus, _, _ = _grid(spark, folder)
    return M.recommend_unseen(result.model, _new_users(spark, folder), _items(spark, folder), train_plus, k)


def rec_als_job(spark: SparkSession, folder: str, report_dir: str | None = None, k: int = 50) -> DataFrame:
    """The full recommender run; writes split sizes, trials and lift, returns recommendations."""
    report_dir = report_dir or fresh_dir(spark, "recommender-report")
    rec_split_modulo(spark, folder, report_dir)
    result, train_plus, validation, test = _grid(spark, folder)
    spark.createDataFrame(result.trials, TRIAL_SCHEMA).write.mode("overwrite").parquet(f"{report_dir}/trials")
    M.baseline_lift(train_plus, validation, test, _chosen_rmse(result)).write.mode("overwrite").parquet(
        f"{report_dir}/lift"
    )
    return M.recommend_unseen(result.model, _new_users(spark, folder), _items(spark, folder), train_plus, k)


def rec_shell_evaluation_job(spark: SparkSession, folder: str, report_dir: str | None = None) -> DataFrame:
    """Random 80/20 split, one model, error and false-positive report; writes top-5 lists."""
    split = M.split_random(_ratings(spark, folder), (0.8, 0.2), SEED)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = M.train_als(train, 20, 10, 0.01, SEED)
    scored = M.predict(model, test.select("user", "item", "rating"))
    err = F.col("rating") - F.col("prediction")
    report = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.count_if((F.col("rating") <= 1) & (F.col("prediction") >= 4)).cast("bigint").alias("false_positives"),
    )
    report_dir = report_dir or fresh_dir(spark, "evaluation-report")
    M.recommend_top(model, train, _items(spark, folder), 5).write.mode("overwrite").parquet(f"{report_dir}/top5")
    return report
