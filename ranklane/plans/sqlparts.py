"""SQL fragments shared by the expected-result statements of several queries."""

# The rating matrix: in-range ratings, latest write per (user, item).
CURRENT_RATINGS_CTE = """
r AS (
  SELECT user_id, item_id, CAST(rating AS DOUBLE) AS rating, rating_date, rating_id
  FROM ratings
  WHERE rating BETWEEN 1 AND 5
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rating_date DESC, rating_id DESC) = 1
)"""

# Collaborative predictions of the current model version joined to the rating matrix.
CF_PAIRS_CTE = CURRENT_RATINGS_CTE + """,
pairs AS (
  SELECT r.user_id, r.item_id, r.rating AS y, c.score AS p
  FROM candidate_scores c JOIN r ON c.user_id = r.user_id AND c.item_id = r.item_id
  WHERE c.source = 'cf' AND c.model_version = 'v1.5.0' AND c.score IS NOT NULL
)"""

DL_PAIRS_CTE = CURRENT_RATINGS_CTE + """,
pairs AS (
  SELECT r.user_id, r.item_id, r.rating AS y, c.score AS p
  FROM candidate_scores c JOIN r ON c.user_id = r.user_id AND c.item_id = r.item_id
  WHERE c.source = 'dl' AND c.model_version = 'v1.5.0' AND c.score IS NOT NULL
)"""

# Current candidate lists: per (user, source) the list generated last, blank rows dropped.
CURRENT_LISTS_CTE = """
cur AS (
  SELECT * FROM candidate_scores
  QUALIFY generated_at = max(generated_at) OVER (PARTITION BY user_id, source)
),
lists AS (SELECT * FROM cur WHERE item_id IS NOT NULL)"""


def user_similarity_cte(p: str = "") -> str:
    """User-neighbour similarity (centred cosine) over r(user_id, item_id, rating); CTE names start with ``p``."""
    return f"""
{p}mm AS (SELECT CAST(count(DISTINCT item_id) AS DOUBLE) AS m FROM r),
{p}us AS (
  SELECT user_id, sum(rating) / (SELECT m FROM {p}mm) AS mu, sum(rating * rating) AS sq FROM r GROUP BY user_id
),
{p}un AS (SELECT {p}us.user_id, {p}us.mu, {p}us.sq - {p}mm.m * {p}us.mu * {p}us.mu AS g FROM {p}us, {p}mm),
{p}dots AS (
  SELECT a.user_id AS u, b.user_id AS v, sum(a.rating * b.rating) AS dot
  FROM r a JOIN r b ON a.item_id = b.item_id AND a.user_id <> b.user_id
  GROUP BY 1, 2
),
{p}sims AS (
  SELECT d.u, d.v, (d.dot - {p}mm.m * x.mu * y.mu) / sqrt(x.g * y.g) AS sim
  FROM {p}dots d JOIN {p}un x ON d.u = x.user_id JOIN {p}un y ON d.v = y.user_id, {p}mm
  WHERE x.g > 0 AND y.g > 0
),
{p}nb AS (
  SELECT u, v, sim, row_number() OVER (PARTITION BY u ORDER BY round(sim, 12) DESC, v) AS rk
  FROM {p}sims WHERE sim > 0
  QUALIFY rk <= 5
)"""


def item_similarity_cte(p: str = "") -> str:
    """Item-neighbour similarity over r(user_id, item_id, rating); CTE names start with ``p``."""
    return f"""
{p}mm AS (SELECT CAST(count(DISTINCT item_id) AS DOUBLE) AS m FROM r),
{p}um AS (SELECT user_id, sum(rating) / (SELECT m FROM {p}mm) AS mu FROM r GROUP BY user_id),
{p}st AS (SELECT sum(mu * mu) AS s FROM {p}um),
{p}ist AS (
  SELECT r.item_id, sum(r.rating * {p}um.mu) AS a, sum(r.rating * r.rating) AS sq
  FROM r JOIN {p}um ON r.user_id = {p}um.user_id GROUP BY r.item_id
),
{p}inn AS (SELECT {p}ist.item_id, {p}ist.a, {p}ist.sq - 2 * {p}ist.a + {p}st.s AS h FROM {p}ist, {p}st),
{p}dots AS (
  SELECT a.item_id AS i, b.item_id AS j, sum(a.rating * b.rating) AS dot
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  GROUP BY 1, 2
),
{p}sims AS (
  SELECT d.i, d.j, (d.dot - x.a - y.a + {p}st.s) / sqrt(x.h * y.h) AS sim
  FROM {p}dots d JOIN {p}inn x ON d.i = x.item_id JOIN {p}inn y ON d.j = y.item_id, {p}st
  WHERE x.h > 0 AND y.h > 0
),
{p}nb AS (
  SELECT i, j, sim, row_number() OVER (PARTITION BY i ORDER BY round(sim, 12) DESC, j) AS rk
  FROM {p}sims WHERE sim > 0
  QUALIFY rk <= 5
)"""


USER_SIMILARITY_CTE = user_similarity_cte()
ITEM_SIMILARITY_CTE = item_similarity_cte()
