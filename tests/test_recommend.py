"""Rating analyses against reference SQL; model steps against their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlake.operators import recommend as M
from eventlake.plans import recommend as P
from eventlake.plans import recommend_sql as S
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    ("rec_ratings_ingest", S.REC_RATINGS_INGEST_SQL, False),
    ("rec_items_ingest", S.REC_ITEMS_INGEST_SQL, False),
    ("rec_users_ingest", S.REC_USERS_INGEST_SQL, False),
    ("rec_summary", S.REC_SUMMARY_SQL, False),
    ("rec_popular_items", S.REC_POPULAR_ITEMS_SQL, True),
    ("rec_active_users", S.REC_ACTIVE_USERS_SQL, True),
    ("rec_item_stats", S.REC_ITEM_STATS_SQL, True),
    ("rec_user_favourites", S.REC_USER_FAVOURITES_SQL, False),
    ("rec_split_modulo", S.REC_SPLIT_MODULO_SQL, False),
    ("rec_add_ratings", S.REC_ADD_RATINGS_SQL, False),
    ("rec_error_metrics", S.REC_ERROR_METRICS_SQL, False),
    ("rec_false_positives", S.REC_FALSE_POSITIVES_SQL, False),
    ("rec_similar_items_job", S.REC_SIMILAR_ITEMS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql, ordered):
    folder = data_dir(scale)
    assert_same(getattr(P, name)(spark, folder), duck(folder, sql), ordered=ordered)


def test_error_metrics_on_known_pairs(spark):
    truth = spark.createDataFrame([(1, 1, 1.0), (1, 2, 3.0), (1, 3, 5.0), (1, 4, 2.0)], "user int, item int, rating double")
    pred = spark.createDataFrame([(1, 1, 4.0), (1, 2, 3.0), (1, 3, 4.0), (1, 4, 2.0)], "user int, item int, prediction double")
    row = M.error_metrics(pred, truth).collect()[0]
    assert row.n == 4 and row.mae == 1.0 and abs(row.rmse - 2.5 ** 0.5) < 1e-12
    scored = truth.join(pred, ["user", "item"])
    assert M.false_positives(scored).collect()[0].n == 1


def test_split_modulo_digits(spark):
    df = spark.createDataFrame([(1, 1, 3.0, e) for e in (1700000005, 1700000006, 1700000007, 1700000008)],
                               "user int, item int, rating double, epoch bigint")
    assert [r.split for r in M.split_modulo(df).orderBy("epoch").collect()] == ["train", "validation", "validation", "test"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_random_split_share_and_stability(spark, scale):
    df = P.rec_split_random(spark, data_dir(scale))
    counts = {r.split: r["count"] for r in df.groupBy("split").count().collect()}
    share = counts["train"] / (counts["train"] + counts["test"])
    assert abs(share - 0.8) <= 0.01
    shuffled = P.rec_split_random(spark, data_dir(scale)).repartition(7)
    assert df.exceptAll(shuffled).count() == 0
    per_pair = df.groupBy("user", "item").agg(F.count_distinct("split").alias("k"))
    assert per_pair.where("k > 1").count() == 0


def test_approx_summary_within_five_percent(spark):
    folder = data_dir("sf0.1")
    exact = P.rec_summary(spark, folder).collect()[0]
    approx = P.rec_summary_approx(spark, folder).collect()[0]
    assert approx.n_ratings == exact.n_ratings
    assert abs(approx.n_users - exact.n_users) <= 0.05 * exact.n_users
    assert abs(approx.n_items - exact.n_items) <= 0.05 * exact.n_items


def test_cold_start_sample_is_seeded(spark):
    folder = data_dir("sf0.01")
    a = sorted(P.rec_cold_start_items(spark, folder).collect())
    b = sorted(P.rec_cold_start_items(spark, folder).collect())
    assert a == b and 0 < len(a) < 50


def test_add_ratings_fails_without_valid_answers(spark):
    train = spark.createDataFrame([(1, 1, 3.0)], "user int, item int, rating double")
    answers = spark.createDataFrame([(9, 1, 0), (9, 2, None), (9, 3, 6)], "user_id bigint, item_id bigint, rating int")
    with pytest.raises(ValueError):
        M.add_ratings(train, answers)
    answers = spark.createDataFrame([(9, 1, 0), (9, 2, 3), (9, 3, 6)], "user_id bigint, item_id bigint, rating int")
    assert M.add_ratings(train, answers).count() == 2


def test_model_laws(spark):
    folder = data_dir("sf0.01")
    pred = P.rec_predict(spark, folder)
    rows = pred.collect()
    assert rows and all(r.prediction == r.prediction for r in rows)
    train, _, _ = P._splits(spark, folder)
    mean = train.agg(F.avg("rating")).collect()[0][0]
    model_rmse = (sum((r.rating - r.prediction) ** 2 for r in rows) / len(rows)) ** 0.5
    mean_rmse = (sum((r.rating - mean) ** 2 for r in rows) / len(rows)) ** 0.5
    assert model_rmse < mean_rmse

    top = P.rec_recommend_top(spark, folder).collect()
    by_user = {}
    for r in top:
        by_user.setdefault(r.user, []).append(r)
    for recs in by_user.values():
        recs.sort(key=lambda r: r.rank)
        assert [r.rank for r in recs] == [1, 2, 3, 4, 5]
        assert all(a.score >= b.score for a, b in zip(recs, recs[1:]))


def test_grid_lift_and_unseen_recommendations(spark):
    folder = data_dir("sf0.01")
    trials = P.rec_grid_search(spark, folder).collect()
    assert len(trials) == 8 and sum(t.chosen for t in trials) == 1
    chosen = next(t for t in trials if t.chosen)
    assert chosen.val_rmse == min(t.val_rmse for t in trials) and chosen.test_rmse is not None
    lift = P.rec_baseline_lift(spark, folder).collect()[0]
    assert lift.lift > 0 and lift.model_rmse < lift.baseline_rmse

    recs = P.rec_recommend_unseen(spark, folder).collect()
    seen = {(r.user, r.item) for r in P.rec_add_ratings(spark, folder).collect()}
    titles = {r.item: r.title for r in P.rec_items_ingest(spark, folder).collect()}
    users = {}
    for r in recs:
        assert (r.user, r.item) not in seen and titles[r.item] == r.title
        users.setdefault(r.user, []).append(r)
    assert users
    for rs in users.values():
        rs.sort(key=lambda r: r.rank)
        assert [r.rank for r in rs] == list(range(1, len(rs) + 1)) and len(rs) <= 50
        assert all(a.score >= b.score for a, b in zip(rs, rs[1:]))


def test_shell_evaluation(spark):
    row = P.rec_shell_evaluation_job(spark, data_dir("sf0.01")).collect()[0]
    assert 0 <= row.mae <= row.rmse and row.n > 0


class ListedModel:
    """Stands for a fitted model: every user gets the same scores."""

    def __init__(self, spark, scores):
        self.spark, self.scores = spark, scores
        self.itemFactors = spark.createDataFrame([(i,) for i in scores], "id int")

    def transform(self, pairs):
        return pairs.withColumn("prediction", F.lit(3.0))

    def recommendForUserSubset(self, users, n):
        best = sorted(self.scores.items(), key=lambda x: (-x[1], -x[0]))[:n]
        recs = F.array(*[F.struct(F.lit(i).alias("item"), F.lit(s).cast("float").alias("rating")) for i, s in best])
        return users.select("user", recs.alias("recommendations"))


def test_rmse_counts_repeated_pairs_once_each(spark):
    truth = spark.createDataFrame([(1, 1, 5.0), (1, 1, 5.0), (1, 1, 1.0), (2, 1, 3.0)], "user int, item int, rating double")
    assert M.rmse(ListedModel(spark, {}), truth) == pytest.approx(((4 + 4 + 4 + 0) / 4) ** 0.5)
