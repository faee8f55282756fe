"""Rating analytics and ALS recommendations.

Everything but model fitting is DataFrame work: splits are pure functions of
each row (no shuffle), summaries and top-k lists are partially aggregated
groupings, and recommendations score only items that can still reach a list.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from eventlake.functions.columns import exact_ratio_desc
from eventlake.operators.top_items import top_items
from eventlake.session import materialize

RATING_COLUMNS = ["user", "item", "rating"]
HASH_RANGE = 1_000_000


def _unit_hash(seed: int, *cols: str):
    """A number in [0, 1) fixed by ``seed`` and the given columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(HASH_RANGE)) / F.lit(HASH_RANGE)


# --------------------------------------------------------------------------- splits


def split_modulo(ratings: DataFrame) -> DataFrame:
    """``split`` by the epoch's last digit: 0-5 train, 6-7 validation, 8-9 test."""
    digit = F.pmod(F.col("epoch"), F.lit(10))
    split = F.when(digit <= 5, "train").when(digit <= 7, "validation").otherwise("test")
    return ratings.withColumn("split", split)


def split_sizes(split_ratings: DataFrame) -> DataFrame:
    """Rows per split."""
    return split_ratings.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def split_random(ratings: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 0) -> DataFrame:
    """Seeded train/test ``split`` by a hash of (seed, user, item).

    All ratings of one pair land together, independent of row order and
    partitioning.
    """
    share = weights[0] / (weights[0] + weights[1])
    return ratings.withColumn(
        "split", F.when(_unit_hash(seed, "user", "item") < F.lit(share), "train").otherwise("test")
    )


def add_ratings(train: DataFrame, answers: DataFrame) -> DataFrame:
    """Training ratings plus the new users' answers of 1 to 5 (0 means unseen).

    Raises ``ValueError`` when no answer is usable.
    """
    valid = answers.where(F.col("rating").between(1, 5)).select(
        F.col("user_id").cast("int").alias("user"),
        F.col("item_id").cast("int").alias("item"),
        F.col("rating").cast("double").alias("rating"),
    )
    if valid.limit(1).count() == 0:
        raise ValueError("no answer with a rating from 1 to 5")
    return train.select(*RATING_COLUMNS).unionByName(valid)


# --------------------------------------------------------------------------- summaries


def summary(ratings: DataFrame) -> DataFrame:
    """Numbers of ratings, distinct users and distinct items."""
    return ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user").alias("n_users"),
        F.count_distinct("item").alias("n_items"),
    )


def summary_approx(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rating count with HyperLogLog++ distinct users and items.

    The sketch is merged map-side, so no shuffle carries the ids.
    """
    return ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.approx_count_distinct("user", rsd).alias("n_users"),
        F.approx_count_distinct("item", rsd).alias("n_items"),
    )


def _top_counts(ratings: DataFrame, key: str, k: int) -> DataFrame:
    counts = ratings.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.orderBy(F.col("cnt").desc(), F.col(key).asc()).limit(k)


def popular_items(ratings: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most-rated items, ties by smaller id."""
    return _top_counts(ratings, "item", k)


def active_users(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most ratings, ties by smaller id."""
    return _top_counts(ratings, "user", k)


def item_stats(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Per rated catalogue item: highest and lowest rating, distinct raters; most raters first."""
    stats = ratings.groupBy("item").agg(
        F.max("rating").alias("rmax"), F.min("rating").alias("rmin"), F.count_distinct("user").alias("ucnt")
    )
    joined = stats.join(items.select("item", "title"), "item", "inner")
    return joined.select("item", "title", "rmax", "rmin", "ucnt").orderBy(F.col("ucnt").desc(), F.col("item").asc())


def user_favourites(ratings: DataFrame, items: DataFrame, user: int | None = None, above: float = 4) -> DataFrame:
    """Distinct (title, rating) a user rated strictly above ``above``.

    Without ``user``, the most active user is taken, picked by a join with
    the top-1 list rather than on the driver.
    """
    if user is None:
        chosen = ratings.join(active_users(ratings, 1).select("user"), "user", "left_semi")
    else:
        chosen = ratings.where(F.col("user") == F.lit(user))
    liked = chosen.where(F.col("rating") > F.lit(above))
    return liked.join(items.select("item", "title"), "item", "inner").select("title", "rating").distinct()


def cold_start_items(popular: DataFrame, items: DataFrame, fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """A seeded sample of popular items, with titles, for a new user to rate."""
    kept = popular.where(_unit_hash(seed, "item") < F.lit(fraction)).select("item")
    return kept.join(items.select("item", "title"), "item", "inner")


# --------------------------------------------------------------------------- model


def train_als(
    ratings: DataFrame, rank: int = 20, max_iter: int = 10, reg: float = 0.01, seed: int = 0
) -> ALSModel:
    """Fit an explicit-feedback ALS model; unseen users or items are dropped when scoring."""
    als = ALS(
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        seed=seed,
        coldStartStrategy="drop",
        implicitPrefs=False,
    )
    return als.fit(ratings.select(*RATING_COLUMNS))


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Scores (as doubles) for the pairs whose user and item both occur in training."""
    scored = model.transform(pairs)
    return scored.withColumn("prediction", F.col("prediction").cast("double"))


def error_metrics(predictions: DataFrame, truth: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """``n``, RMSE and MAE of predictions joined to true ratings on (user, item)."""
    joined = truth.select("user", "item", "rating").join(
        predictions.select("user", "item", F.col(prediction_col).alias("_p")), ["user", "item"], "inner"
    )
    err = F.col("rating") - F.col("_p")
    return joined.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )


def false_positives(scored: DataFrame, low: float = 1, high: float = 4, prediction_col: str = "prediction") -> DataFrame:
    """Scored pairs rated at most ``low`` but predicted at least ``high``."""
    hit = (F.col("rating") <= F.lit(low)) & (F.col(prediction_col) >= F.lit(high))
    return scored.agg(F.count_if(hit).cast("bigint").alias("n"))


def rmse(model: ALSModel, truth: DataFrame) -> float | None:
    """RMSE of the model over the truth rows it can score; a pair rated twice counts twice."""
    err = F.col("rating") - F.col("prediction")
    return predict(model, truth.select(*RATING_COLUMNS)).agg(F.sqrt(F.avg(err * err))).first()[0]


DEFAULT_GRID = {"rank": [8, 12], "max_iter": [10, 20], "reg": [0.1, 0.01]}


@dataclass
class GridResult:
    model: ALSModel
    trials: list[tuple]


def grid_search(
    train: DataFrame,
    validation: DataFrame,
    test: DataFrame,
    grid: dict | None = None,
    seed: int = 0,
) -> GridResult:
    """Fit one model per grid point; the lowest validation RMSE wins (first on ties).

    The winner is scored on test without refitting. Inputs are persisted for
    the duration of the search, since every fit and score rereads them.
    """
    grid = grid or DEFAULT_GRID
    cached = [d.persist(StorageLevel.MEMORY_AND_DISK) for d in (train, validation, test)]
    try:
        best = None
        trials = []
        for rank, max_iter, reg in itertools.product(grid["rank"], grid["max_iter"], grid["reg"]):
            model = train_als(cached[0], rank, max_iter, reg, seed)
            val = rmse(model, cached[1])
            trials.append([rank, max_iter, float(reg), val])
            if val is not None and (best is None or val < best[1]):
                best = (len(trials) - 1, val, model)
        if best is None:
            raise ValueError("no validation pair could be scored")
        test_rmse = rmse(best[2], cached[2])
        rows = [tuple(t) + (i == best[0], test_rmse if i == best[0] else None) for i, t in enumerate(trials)]
        return GridResult(best[2], rows)
    finally:
        for d in cached:
            d.unpersist()


def baseline_lift(train_plus: DataFrame, validation: DataFrame, test: DataFrame, model_rmse: float) -> DataFrame:
    """Test RMSE of the train ∪ validation mean and the model's improvement in percent."""
    both = train_plus.select("rating").unionByName(validation.select("rating"))
    mean = both.agg(F.avg("rating")).collect()[0][0]
    base = test.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2)).alias("baseline_rmse"))
    return base.select(
        F.lit(mean).cast("double").alias("mean"),
        "baseline_rmse",
        F.lit(model_rmse).cast("double").alias("model_rmse"),
        ((F.col("baseline_rmse") - F.lit(model_rmse)) / F.col("baseline_rmse") * 100).alias("lift"),
    )


def recommend_top(model: ALSModel, users: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-scored items per user, rated ones included, with titles."""
    known = model.userFactors.join(users.select(F.col("user").alias("id")).distinct(), "id", "left_semi")
    titled = top_items(known, model.itemFactors, k).join(items.select("item", "title"), "item", "left")
    return titled.select("user", "rank", "item", "title", "score")


def recommend_unseen(
    model: ALSModel, users: DataFrame, items: DataFrame, seen: DataFrame, k: int = 50
) -> DataFrame:
    """The ``k`` best-scored catalogue items each user has not rated, with titles."""
    known = model.userFactors.join(users.select(F.col("user").alias("id")).distinct(), "id", "left_semi")
    listed = model.itemFactors.join(items.select(F.col("item").alias("id")), "id", "left_semi")
    own = seen.join(users.select("user").distinct(), "user", "left_semi").select("user", "item")
    titled = top_items(known, listed, k, own).join(items.select("item", "title"), "item")
    return titled.select("user", "rank", "item", "title", "score")


# --------------------------------------------------------------------------- similar items

#: Liked items of one user whose pairs are made in one step.
TOGETHER = 256


def similar_items(ratings: DataFrame, items: DataFrame, k: int = 10, least: float = 4) -> DataFrame:
    """For every item the ``k`` others most often liked by the same users: by the cosine of their likes, with titles.

    A user likes an item that it ever rated ``least`` or more. The items of a
    very active user are cut into parts, and each two parts are a piece of
    work of their own, so the pairs of one user are spread over many tasks.
    Equal similarities, compared as exact fractions, go to the smaller item.
    """
    listed = items.groupBy("item").agg(F.min("title").alias("title"))
    likes = ratings.where(F.col("rating") >= least).select("user", "item").distinct().join(listed.select("item"), "item", "left_semi")
    likes = materialize(likes, "likes")
    likers = likes.groupBy("item").agg(F.count("*").alias("n"))
    sizes = likes.groupBy("user").agg(F.ceil(F.count("*") / TOGETHER).alias("parts"))
    parts = likes.join(sizes, "user").groupBy("user", "parts", F.pmod(F.xxhash64("item"), "parts").alias("part")).agg(F.collect_list("item").alias("items"))

    each = parts.select("user", "part", "items", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("other"))
    met = each.groupBy("user", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b")).agg(
        F.min_by("items", "part").alias("x"), F.max_by("items", "part").alias("y")
    )
    two = F.flatten(F.transform("x", lambda i: F.transform("y", lambda j: F.struct(F.least(i, j).alias("i"), F.greatest(i, j).alias("j"), (i < j).alias("up")))))
    pairs = met.select("a", "b", F.inline(two)).where("i != j and (a != b or up)").groupBy("i", "j").agg(F.count("*").alias("common"))

    way = F.array(*[F.struct(F.col(a).alias("item"), F.col(b).alias("similar_item")) for a, b in ("ij", "ji")])
    both = pairs.select("common", F.inline(way)).join(likers.withColumnsRenamed({"item": "similar_item", "n": "others"}), "similar_item")
    nearest = Window.partitionBy("item").orderBy(*exact_ratio_desc(F.col("common") * F.col("common"), F.col("others")), "similar_item")
    ranked = both.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.join(likers, "item").join(listed.select(F.col("item").alias("similar_item"), F.col("title").alias("similar_title")), "similar_item").select(
        "item", "rank", "similar_item", "similar_title", "common", (F.col("common") / F.sqrt(F.col("n").cast("double") * F.col("others"))).alias("similarity")
    )
