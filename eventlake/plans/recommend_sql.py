"""Reference SQL (DuckDB dialect) for the rating analyses."""

RATINGS_CTE = r"""
r0 AS (SELECT string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), '::') AS f FROM rating_lines),
ratings AS (
  SELECT TRY_CAST(f[1] AS INTEGER) AS "user", TRY_CAST(f[2] AS INTEGER) AS item,
         CAST(TRY_CAST(f[3] AS INTEGER) AS DOUBLE) AS rating, TRY_CAST(f[4] AS BIGINT) AS epoch
  FROM r0 WHERE len(f) = 4
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+')
    AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
    AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
)"""

ITEMS_CTE = r"""
i0 AS (SELECT string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), '::') AS f FROM catalog_lines),
items AS (
  SELECT TRY_CAST(f[1] AS INTEGER) AS item, f[2] AS title, string_split(f[3], '|') AS genres
  FROM i0 WHERE len(f) = 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
)"""

SPLIT_CTE = r"""
split AS (
  SELECT *, CASE WHEN epoch % 10 <= 5 THEN 'train' WHEN epoch % 10 <= 7 THEN 'validation' ELSE 'test' END AS split
  FROM ratings
)"""

REC_RATINGS_INGEST_SQL = f"WITH {RATINGS_CTE} SELECT * FROM ratings"

REC_ITEMS_INGEST_SQL = f"WITH {ITEMS_CTE} SELECT * FROM items"

REC_USERS_INGEST_SQL = r"""
WITH u0 AS (SELECT string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), '::') AS f FROM member_lines)
SELECT TRY_CAST(f[1] AS INTEGER) AS "user", f[2] AS gender, TRY_CAST(f[3] AS INTEGER) AS age,
       TRY_CAST(f[4] AS INTEGER) AS occupation, f[5] AS zip
FROM u0 WHERE len(f) = 5
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
  AND regexp_full_match(f[4], '[+-]?[0-9]+')"""

REC_SUMMARY_SQL = f"""WITH {RATINGS_CTE}
SELECT count(*) AS n_ratings, count(DISTINCT "user") AS n_users, count(DISTINCT item) AS n_items FROM ratings"""

REC_POPULAR_ITEMS_SQL = f"""WITH {RATINGS_CTE}
SELECT item, count(*) AS cnt FROM ratings GROUP BY item ORDER BY cnt DESC, item LIMIT 50"""

REC_ACTIVE_USERS_SQL = f"""WITH {RATINGS_CTE}
SELECT "user", count(*) AS cnt FROM ratings GROUP BY "user" ORDER BY cnt DESC, "user" LIMIT 10"""

REC_ITEM_STATS_SQL = f"""WITH {RATINGS_CTE}, {ITEMS_CTE}
SELECT s.item, i.title, s.rmax, s.rmin, s.ucnt FROM (
  SELECT item, max(rating) AS rmax, min(rating) AS rmin, count(DISTINCT "user") AS ucnt FROM ratings GROUP BY item
) s JOIN items i USING (item) ORDER BY ucnt DESC, item"""

REC_USER_FAVOURITES_SQL = f"""WITH {RATINGS_CTE}, {ITEMS_CTE},
top AS (SELECT "user" FROM ratings GROUP BY "user" ORDER BY count(*) DESC, "user" LIMIT 1)
SELECT DISTINCT i.title, r.rating FROM ratings r JOIN items i USING (item)
WHERE r."user" = (SELECT "user" FROM top) AND r.rating > 4"""

REC_SPLIT_MODULO_SQL = f"WITH {RATINGS_CTE}, {SPLIT_CTE} SELECT * FROM split"

REC_ADD_RATINGS_SQL = f"""WITH {RATINGS_CTE}, {SPLIT_CTE}
SELECT "user", item, rating FROM split WHERE split = 'train'
UNION ALL
SELECT CAST(user_id AS INTEGER), CAST(item_id AS INTEGER), CAST(rating AS DOUBLE) FROM rating_answers
WHERE rating BETWEEN 1 AND 5"""

_ITEM_MEAN = f"""WITH {RATINGS_CTE}, {SPLIT_CTE},
train AS (SELECT * FROM split WHERE split = 'train'),
test AS (SELECT * FROM split WHERE split = 'test'),
pred AS (
  SELECT p."user", p.item, coalesce(m.m, (SELECT avg(rating) FROM train)) AS prediction
  FROM (SELECT DISTINCT "user", item FROM test) p
  LEFT JOIN (SELECT item, avg(rating) AS m FROM train GROUP BY item) m USING (item)
),
scored AS (SELECT t.rating, p.prediction FROM test t JOIN pred p USING ("user", item))"""

REC_ERROR_METRICS_SQL = f"""{_ITEM_MEAN}
SELECT count(*) AS n, sqrt(avg((rating - prediction) ^ 2)) AS rmse, avg(abs(rating - prediction)) AS mae FROM scored"""

REC_FALSE_POSITIVES_SQL = f"""{_ITEM_MEAN}
SELECT count(*) FILTER (WHERE rating <= 1 AND prediction >= 4) AS n FROM scored"""

REC_SIMILAR_ITEMS_SQL = f"""WITH {RATINGS_CTE}, {ITEMS_CTE},
titles AS (SELECT item, min(title) AS title FROM items GROUP BY item),
likes AS (SELECT DISTINCT "user", item FROM ratings WHERE rating >= 4 AND item IN (SELECT item FROM items)),
likers AS (SELECT item, count(*) AS n FROM likes GROUP BY item),
pairs AS (
  SELECT a.item, b.item AS similar_item, count(*) AS common
  FROM likes a JOIN likes b ON a."user" = b."user" AND a.item <> b.item GROUP BY ALL
),
ranked AS (
  SELECT p.*, a.n * b.n AS nn,
         row_number() OVER (PARTITION BY p.item ORDER BY common::HUGEINT * common * 1000000000000000000 // b.n DESC, similar_item) AS rank
  FROM pairs p JOIN likers a ON a.item = p.item JOIN likers b ON b.item = p.similar_item
)
SELECT r.item, CAST(rank AS INTEGER) AS rank, similar_item, title AS similar_title, common, common / sqrt(nn) AS similarity
FROM ranked r JOIN titles t ON t.item = r.similar_item WHERE rank <= 10"""
