"""Reference SQL (DuckDB dialect) of the packaged jobs, used to test them independently.

Each constant states, over the raw tables registered as views under their own names (ratings,
genome_scores, genome_tags, movies, links, tags), what the job of the same name returns with its
default parameters: 50,000 users, seed 42, batches of 512 seeds. The statements share common
table expressions, assembled below; the jobs themselves never run this SQL.
"""

from __future__ import annotations

N_USERS = 50_000
SEED = 42
BATCH_SIZE = 512

# Valid rows, pairs, activity, chosen users, kept rows, node ids, labels, edges.
_GRAPH = f"""
valid AS (
  SELECT * FROM ratings
  WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
    AND rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2)),
pairs AS (SELECT DISTINCT userId, movieId FROM valid),
pop AS (SELECT movieId, count(*) AS watched FROM pairs GROUP BY movieId),
stats AS (
  SELECT userId, count(*) AS n, CAST(sum(watched) AS BIGINT) AS s, avg(watched) AS fame
  FROM pairs JOIN pop USING (movieId) GROUP BY userId),
top AS (
  SELECT userId, CAST(rk AS INTEGER) AS rank
  FROM (SELECT userId, row_number() OVER (ORDER BY n DESC, s DESC, userId) AS rk FROM stats) q
  WHERE rk <= {N_USERS}),
low AS (
  SELECT userId, CAST(rk AS INTEGER) AS rank
  FROM (SELECT userId, row_number() OVER (ORDER BY userId) AS rk FROM (SELECT DISTINCT userId FROM valid) u) q
  WHERE rk <= {N_USERS}),
kept AS (SELECT * FROM valid WHERE userId IN (SELECT userId FROM top)),
im AS (
  SELECT movieId, row_number() OVER (ORDER BY movieId) - 1 AS movie_node_id
  FROM (SELECT DISTINCT movieId FROM kept) q),
um AS (
  SELECT userId, row_number() OVER (ORDER BY userId) - 1 AS user_node_id
  FROM (SELECT DISTINCT userId FROM kept) q),
labelled AS (
  SELECT userId, movieId, rating,
         CASE WHEN (SELECT max(rating) FROM kept) > 0
              THEN CAST(trunc(rating / (SELECT max(rating) FROM kept) * 100) AS INTEGER) END AS label
  FROM kept),
edges AS (
  SELECT user_node_id, movie_node_id, label
  FROM labelled JOIN um USING (userId) JOIN im USING (movieId))"""

# Item features: usable scores, tags, scored cells, grid, zero fill.
_FEATURES = """
scores_ok AS (
  SELECT movieId, tagId, max(relevance) AS relevance FROM genome_scores
  WHERE tagId IS NOT NULL AND relevance IS NOT NULL AND NOT isnan(relevance)
  GROUP BY movieId, tagId),
tags_all AS (SELECT DISTINCT tagId FROM genome_scores WHERE tagId IS NOT NULL),
cells AS (SELECT movie_node_id, tagId, relevance FROM scores_ok JOIN im USING (movieId)),
grid AS (SELECT movie_node_id, tagId FROM im, tags_all),
fill0 AS (
  SELECT g.movie_node_id, g.tagId, coalesce(c.relevance, 0.0) AS relevance, c.relevance AS raw
  FROM grid g LEFT JOIN cells c USING (movie_node_id, tagId))"""

# One- and two-hop neighbour means over edge rows.
_PROPAGATE = """
deg_u AS (SELECT user_node_id, count(*) AS d FROM edges GROUP BY user_node_id),
deg_i AS (SELECT movie_node_id, count(*) AS d FROM edges GROUP BY movie_node_id),
one_sum AS (
  SELECT e.user_node_id, c.tagId, sum(c.relevance) AS s
  FROM edges e JOIN cells c USING (movie_node_id) GROUP BY e.user_node_id, c.tagId),
onehop AS (
  SELECT u.user_node_id, t.tagId, coalesce(o.s, 0.0) / u.d AS value
  FROM deg_u u CROSS JOIN tags_all t LEFT JOIN one_sum o USING (user_node_id, tagId)),
two_sum AS (
  SELECT e.movie_node_id, o.tagId, sum(o.value) AS s
  FROM edges e JOIN onehop o USING (user_node_id) GROUP BY e.movie_node_id, o.tagId),
twohop AS (
  SELECT i.movie_node_id, t.tagId, coalesce(w.s, 0.0) / i.d AS value
  FROM deg_i i CROSS JOIN tags_all t LEFT JOIN two_sum w USING (movie_node_id, tagId))"""


def _draw(cols: str) -> str:
    return (
        f"CAST('0x' || substr(md5(concat_ws('|', '{SEED}', {cols})), 1, 13) AS BIGINT)"
    )


_EDGE_TEXT = (
    "CAST(user_node_id AS VARCHAR), CAST(movie_node_id AS VARCHAR), "
    "coalesce(CAST(label AS VARCHAR), 'null'), CAST(k AS VARCHAR)"
)

# Exact split by edge row: seeded md5 draw per occurrence, cut by rank.
_SPLIT = f"""
occ AS (
  SELECT user_node_id, movie_node_id, label,
         row_number() OVER (PARTITION BY user_node_id, movie_node_id, label) - 1 AS k
  FROM edges),
hashed AS (SELECT *, {_draw(_EDGE_TEXT)} AS h FROM occ),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY h, user_node_id, movie_node_id, label NULLS FIRST, k) - 1 AS pos,
         count(*) OVER () AS n_all
  FROM hashed),
splits AS (
  SELECT user_node_id, movie_node_id, label,
         CASE WHEN pos < n_all - 2 * CAST(floor(n_all * 0.1) AS BIGINT) THEN 'train'
              WHEN pos < n_all - CAST(floor(n_all * 0.1) AS BIGINT) THEN 'val' ELSE 'test' END AS split
  FROM ranked),
msg AS (
  SELECT 'train' AS split, user_node_id, movie_node_id, label FROM splits WHERE split = 'train'
  UNION ALL SELECT 'val', user_node_id, movie_node_id, label FROM splits WHERE split = 'train'
  UNION ALL SELECT 'test', user_node_id, movie_node_id, label FROM splits WHERE split IN ('train', 'val'))"""

# Seed batches and full two-hop neighbourhoods.
_BATCHES = f"""
gpairs AS (SELECT DISTINCT user_node_id, movie_node_id FROM edges),
seeds AS (
  SELECT user_node_id, CAST(floor((row_number() OVER (ORDER BY user_node_id) - 1) / {BATCH_SIZE}) AS BIGINT) AS batch_id
  FROM (SELECT DISTINCT user_node_id FROM edges) q),
hop1 AS (SELECT DISTINCT batch_id, movie_node_id FROM seeds JOIN gpairs USING (user_node_id)),
khop AS (SELECT batch_id, user_node_id, movie_node_id FROM hop1 JOIN gpairs USING (movie_node_id))"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


_G = _with(_GRAPH)
_GF = _with(_GRAPH, _FEATURES)
_GFP = _with(_GRAPH, _FEATURES, _PROPAGATE)
_GS = _with(_GRAPH, _SPLIT)
_GB = _with(_GRAPH, _BATCHES)

VALID_RATINGS_SQL = _G + "SELECT userId, movieId, rating, timestamp FROM valid"
DISTINCT_PAIRS_SQL = _G + "SELECT userId, movieId FROM pairs"
ITEM_POPULARITY_SQL = _G + "SELECT movieId, watched FROM pop"
USER_ACTIVITY_SQL = _G + "SELECT userId, n, fame FROM stats"
TOP_USERS_SQL = _G + "SELECT userId, rank FROM top"
LOW_ID_USERS_SQL = _G + "SELECT userId, rank FROM low"
KEPT_RATINGS_SQL = _G + "SELECT userId, movieId, rating, timestamp FROM kept"
ITEM_NODE_IDS_SQL = _G + "SELECT movieId, movie_node_id FROM im"
USER_NODE_IDS_SQL = _G + "SELECT userId, user_node_id FROM um"
RESCALED_LABELS_SQL = _G + "SELECT userId, movieId, rating, label FROM labelled"
EDGES_SQL = _G + "SELECT user_node_id, movie_node_id, label FROM edges"
UNDIRECTED_EDGES_SQL = _G + """
SELECT 'rates' AS etype, user_node_id AS src, movie_node_id AS dst, label FROM edges
UNION ALL SELECT 'rev_rates', movie_node_id, user_node_id, CAST(NULL AS INTEGER) FROM edges"""
HOMOGENEOUS_NODES_SQL = _G + """
SELECT 'movie' AS node_type, movie_node_id AS node_id, movie_node_id AS global_id FROM im
UNION ALL SELECT 'user', user_node_id, user_node_id + (SELECT count(*) FROM im) FROM um"""
HOMOGENEOUS_EDGES_SQL = _G + """
SELECT 'rates' AS etype, user_node_id + (SELECT count(*) FROM im) AS src, movie_node_id AS dst, label
FROM edges
UNION ALL
SELECT 'rev_rates', movie_node_id, user_node_id + (SELECT count(*) FROM im), CAST(NULL AS INTEGER)
FROM edges"""
USER_IDENTITY_SQL = _G + """
SELECT user_node_id, (SELECT count(*) FROM um) AS size, user_node_id AS index FROM um"""
GRAPH_SUMMARY_SQL = _G + """,
deg AS (
  SELECT 'user' AS node_type, count(*) AS degree FROM edges GROUP BY user_node_id
  UNION ALL SELECT 'movie', count(*) FROM edges GROUP BY movie_node_id)
SELECT node_type, count(*) AS n_nodes, CAST(sum(degree) AS BIGINT) AS n_edges,
       min(degree) AS min_degree, max(degree) AS max_degree, sum(degree) / count(*) AS avg_degree
FROM deg GROUP BY node_type"""
DEGREE_HISTOGRAM_SQL = _G + """,
deg AS (
  SELECT 'user' AS node_type, count(*) AS degree FROM edges GROUP BY user_node_id
  UNION ALL SELECT 'movie', count(*) FROM edges GROUP BY movie_node_id)
SELECT node_type, degree, count(*) AS n_nodes FROM deg GROUP BY node_type, degree"""
DUPLICATE_PAIRS_SQL = """
SELECT userId, movieId, count(*) AS n_rows,
       count(DISTINCT CASE WHEN rating IS NOT NULL AND NOT isnan(rating) THEN rating END) AS n_ratings,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL
GROUP BY userId, movieId HAVING count(*) >= 2"""
USER_SELECTION_COVERAGE_SQL = _G + """,
kept_id AS (SELECT * FROM valid WHERE userId IN (SELECT userId FROM low))
SELECT 'activity' AS rule, count(DISTINCT userId) AS n_users_kept, count(DISTINCT movieId) AS n_items,
       count(*) AS n_edges, (SELECT count(*) FROM (SELECT DISTINCT userId, movieId FROM kept)) AS n_pairs
FROM kept
UNION ALL
SELECT 'id', count(DISTINCT userId), count(DISTINCT movieId), count(*),
       (SELECT count(*) FROM (SELECT DISTINCT userId, movieId FROM kept_id))
FROM kept_id"""

COMPLETE_GRID_SQL = _GF + "SELECT movie_node_id, tagId FROM grid"
FULL_OUTER_SCORES_SQL = _G + """
SELECT coalesce(s.movieId, i.movieId) AS movieId, i.movie_node_id, s.tagId, s.relevance
FROM im i FULL OUTER JOIN genome_scores s ON i.movieId = s.movieId"""
FILL_ZERO_SQL = _GF + "SELECT movie_node_id, tagId, relevance FROM fill0"
FILL_PREVIOUS_SQL = _GF + """
SELECT movie_node_id, tagId,
       last_value(raw IGNORE NULLS) OVER (PARTITION BY tagId ORDER BY movie_node_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS relevance
FROM fill0"""
FEATURE_VECTORS_SQL = _GF + """
SELECT movie_node_id, list(relevance ORDER BY tagId) AS x FROM fill0 GROUP BY movie_node_id"""
SPARSE_ITEM_FEATURES_SQL = _GF + "SELECT movie_node_id, tagId, relevance FROM cells"
ITEM_SCORE_COVERAGE_SQL = _GF + """
SELECT i.movie_node_id, i.movieId, coalesce(c.n, 0) AS n_scored,
       (SELECT count(*) FROM tags_all) - coalesce(c.n, 0) AS n_filled
FROM im i LEFT JOIN (SELECT movie_node_id, count(*) AS n FROM cells GROUP BY movie_node_id) c USING (movie_node_id)"""
UNMATCHED_SCORES_SQL = _G + """,
graph_items AS (
  SELECT DISTINCT movieId FROM ratings
  WHERE userId IS NOT NULL AND movieId IS NOT NULL AND userId IN (SELECT userId FROM top))
SELECT movieId, tagId, relevance FROM genome_scores
WHERE movieId IS NULL OR movieId NOT IN (SELECT movieId FROM graph_items)"""

SAGE_MEAN_ONE_HOP_SQL = _GFP + "SELECT user_node_id, tagId, value FROM onehop"
SAGE_MEAN_TWO_HOP_SQL = _GFP + "SELECT movie_node_id, tagId, value FROM twohop"
TWO_HOP_PROPAGATION_SQL = _GFP + """
SELECT 'movie' AS node_type, movie_node_id AS node_id, tagId, value FROM twohop"""
USER_FEATURE_VECTORS_SQL = _GFP + """
SELECT user_node_id, list(value ORDER BY tagId) AS x FROM onehop GROUP BY user_node_id"""

LABEL_HISTOGRAM_SQL = _G + "SELECT label, count(*) AS n FROM edges WHERE label IS NOT NULL GROUP BY label"
LABEL_WEIGHTS_SQL = _G + """
SELECT label, count(*) AS n, max(count(*)) OVER () / CAST(count(*) AS DOUBLE) AS w
FROM edges WHERE label IS NOT NULL GROUP BY label"""
WEIGHTED_MSE_SQL = _G + """,
w AS (SELECT label, max(count(*)) OVER () / CAST(count(*) AS DOUBLE) AS w
      FROM edges WHERE label IS NOT NULL GROUP BY label)
SELECT avg(w.w * power(least(greatest(1.3 * label - 9.0, 0.0), 100.0) - label, 2)) AS v, count(*) AS n
FROM edges JOIN w USING (label)"""

EDGE_SPLIT_SQL = _GS + "SELECT user_node_id, movie_node_id, label, split FROM splits"
MESSAGE_EDGES_SQL = _GS + "SELECT split, user_node_id, movie_node_id, label FROM msg"
UNDIRECTED_MESSAGE_EDGES_SQL = _GS + """
SELECT split, 'rates' AS etype, user_node_id AS src, movie_node_id AS dst, label FROM msg
UNION ALL SELECT split, 'rev_rates', movie_node_id, user_node_id, CAST(NULL AS INTEGER) FROM msg"""
SPLIT_LEAK_PAIRS_SQL = _GS + """
SELECT h.split, h.user_node_id, h.movie_node_id, h.n_held, m.n_msg
FROM (SELECT split, user_node_id, movie_node_id, count(*) AS n_held FROM splits
      WHERE split IN ('val', 'test') GROUP BY ALL) h
JOIN (SELECT split, user_node_id, movie_node_id, count(*) AS n_msg FROM msg
      WHERE split IN ('val', 'test') GROUP BY ALL) m USING (split, user_node_id, movie_node_id)"""
SPLIT_COLD_START_SQL = _GS + """,
tu AS (SELECT DISTINCT user_node_id FROM splits WHERE split = 'train'),
ti AS (SELECT DISTINCT movie_node_id FROM splits WHERE split = 'train'),
names AS (SELECT * FROM (VALUES ('train'), ('val'), ('test')) v(split))
SELECT n.split, count(s.split) AS n_edges, count(DISTINCT s.user_node_id) AS n_users,
       count(DISTINCT s.movie_node_id) AS n_items,
       count(s.split) FILTER (WHERE s.user_node_id NOT IN (SELECT user_node_id FROM tu)) AS cold_users,
       count(s.split) FILTER (WHERE s.movie_node_id NOT IN (SELECT movie_node_id FROM ti)) AS cold_items
FROM names n LEFT JOIN splits s USING (split) GROUP BY n.split"""
SEED_NODES_SQL = _GS + "SELECT DISTINCT user_node_id FROM splits WHERE split = 'train'"
RMSE_BY_SPLIT_SQL = _GS + """,
e AS (SELECT split, least(greatest(1.3 * label - 9.0, 0.0), 100.0) - label AS err FROM splits
      WHERE label IS NOT NULL)
SELECT split, count(*) AS n, sqrt(avg(err * err)) AS rmse FROM e GROUP BY split
UNION ALL SELECT 'all', count(*), sqrt(avg(err * err)) FROM e"""
EDGE_SPLIT_BY_PAIR_SQL = _G + f""",
p AS (SELECT DISTINCT user_node_id, movie_node_id FROM edges),
ph AS (SELECT *, {_draw("CAST(user_node_id AS VARCHAR), CAST(movie_node_id AS VARCHAR)")} AS h FROM p),
pr AS (SELECT *, row_number() OVER (ORDER BY h, user_node_id, movie_node_id) - 1 AS pos,
              count(*) OVER () AS n_all FROM ph),
ps AS (SELECT user_node_id, movie_node_id,
              CASE WHEN pos < n_all - 2 * CAST(floor(n_all * 0.1) AS BIGINT) THEN 'train'
                   WHEN pos < n_all - CAST(floor(n_all * 0.1) AS BIGINT) THEN 'val' ELSE 'test' END AS split
       FROM pr)
SELECT user_node_id, movie_node_id, label, split FROM edges JOIN ps USING (user_node_id, movie_node_id)"""
EDGE_SPLIT_APPROX_SQL = _G + f""",
occ AS (
  SELECT user_node_id, movie_node_id, label,
         row_number() OVER (PARTITION BY user_node_id, movie_node_id, label) - 1 AS k
  FROM edges),
u AS (SELECT *, CAST({_draw(_EDGE_TEXT)} AS DOUBLE) / 4503599627370496.0 AS draw FROM occ)
SELECT user_node_id, movie_node_id, label,
       CASE WHEN draw < 0.1 THEN 'val' WHEN draw < 0.2 THEN 'test' ELSE 'train' END AS split
FROM u"""

SEED_BATCHES_SQL = _GB + "SELECT user_node_id, batch_id FROM seeds"
KHOP_BATCH_EDGES_SQL = _GB + "SELECT batch_id, user_node_id, movie_node_id FROM khop"
KHOP_BATCH_SIZES_SQL = _GB + """
SELECT s.batch_id, s.n_seeds, coalesce(k.n_edges, 0) AS n_edges, coalesce(k.n_users, 0) AS n_users,
       coalesce(k.n_items, 0) AS n_items
FROM (SELECT batch_id, count(*) AS n_seeds FROM seeds GROUP BY batch_id) s
LEFT JOIN (SELECT batch_id, count(*) AS n_edges, count(DISTINCT user_node_id) AS n_users,
                  count(DISTINCT movie_node_id) AS n_items FROM khop GROUP BY batch_id) k USING (batch_id)"""
BATCH_REMAP_SQL = _GB + """,
nodes AS (SELECT DISTINCT batch_id, 'user' AS node_type, user_node_id AS node_id FROM khop
          UNION SELECT DISTINCT batch_id, 'movie', movie_node_id FROM khop)
SELECT batch_id, node_type, node_id,
       row_number() OVER (PARTITION BY batch_id, node_type ORDER BY node_id) - 1 AS local_id
FROM nodes"""
BATCH_INSPECT_SQL = _GB + """
SELECT k.user_node_id, k.movie_node_id,
       k.user_node_id IN (SELECT user_node_id FROM seeds WHERE batch_id = 0) AS is_seed
FROM khop k WHERE k.batch_id = 0"""

INGEST_GENOME_SCORES_SQL = """
WITH v AS (
  SELECT DISTINCT movieId, tagId, relevance FROM genome_scores
  WHERE movieId IS NOT NULL AND tagId IS NOT NULL AND relevance IS NOT NULL AND NOT isnan(relevance)
    AND relevance >= 0 AND relevance <= 1)
SELECT movieId, tagId, max(relevance) AS relevance FROM v GROUP BY movieId, tagId HAVING count(*) = 1"""

SCAN_MOVIES_SQL = "SELECT movieId, title, genres FROM movies"
SCAN_LINKS_SQL = "SELECT movieId, imdbId, tmdbId FROM links"
SCAN_USER_TAGS_SQL = "SELECT userId, movieId, tag, timestamp FROM tags"
SCAN_GENOME_TAGS_SQL = "SELECT tagId, tag FROM genome_tags"
RATINGS_AS_READ_SQL = "SELECT userId, movieId, rating, timestamp FROM ratings"
SCORES_AS_READ_SQL = "SELECT movieId, tagId, relevance FROM genome_scores"

SOURCE_KEY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
  count(*) FILTER ({column} IS NULL) AS n_null,
  count(*) FILTER ({column} NOT IN (SELECT {column} FROM {other})) AS n_unknown,
  count(DISTINCT {column}) FILTER ({column} NOT IN (SELECT {column} FROM {other})) AS n_unknown_ids
FROM {name}"""
    for name, column, other in [
        ("ratings", "movieId", "movies"), ("links", "movieId", "movies"), ("tags", "movieId", "movies"),
        ("genome_scores", "movieId", "movies"), ("genome_scores", "tagId", "genome_tags"),
    ]
)
USER_TAG_MATCHES_SQL = r"""
WITH typed AS (SELECT movieId, userId, trim(regexp_replace(lower(tag), '[\s\x0b\x{85}\pZ]+', ' ', 'g')) AS phrase FROM tags),
known AS (SELECT tagId, trim(regexp_replace(lower(tag), '[\s\x0b\x{85}\pZ]+', ' ', 'g')) AS phrase FROM genome_tags)
SELECT movieId, tagId, count(DISTINCT userId) AS n_users
FROM typed JOIN known USING (phrase) WHERE phrase != '' GROUP BY movieId, tagId"""

# Job name -> reference SQL of what it returns.
BY_JOB = {
    "source_key_report": SOURCE_KEY_REPORT_SQL,
    "user_tag_matches": USER_TAG_MATCHES_SQL,
    "scan_movies": SCAN_MOVIES_SQL,
    "scan_links": SCAN_LINKS_SQL,
    "scan_user_tags": SCAN_USER_TAGS_SQL,
    "scan_genome_tags": SCAN_GENOME_TAGS_SQL,
    "scan_ratings": RATINGS_AS_READ_SQL,
    "scan_scores": SCORES_AS_READ_SQL,
    "filter_disabled": VALID_RATINGS_SQL,
    "ingest_ratings": VALID_RATINGS_SQL,
    "ratings_stream_ingest": VALID_RATINGS_SQL,
    "ingest_genome_scores": INGEST_GENOME_SCORES_SQL,
    "pandas_api_roundtrip": RATINGS_AS_READ_SQL,
    "sink_roundtrip": EDGES_SQL,
    "distinct_pairs": DISTINCT_PAIRS_SQL,
    "item_popularity": ITEM_POPULARITY_SQL,
    "user_activity": USER_ACTIVITY_SQL,
    "top_users": TOP_USERS_SQL,
    "low_id_users": LOW_ID_USERS_SQL,
    "filter_active_users": KEPT_RATINGS_SQL,
    "duplicate_pairs_report": DUPLICATE_PAIRS_SQL,
    "user_selection_coverage": USER_SELECTION_COVERAGE_SQL,
    "item_node_ids": ITEM_NODE_IDS_SQL,
    "user_node_ids": USER_NODE_IDS_SQL,
    "rescale_labels": RESCALED_LABELS_SQL,
    "edges": EDGES_SQL,
    "undirected_edges": UNDIRECTED_EDGES_SQL,
    "homogeneous_nodes": HOMOGENEOUS_NODES_SQL,
    "homogeneous_edges": HOMOGENEOUS_EDGES_SQL,
    "user_identity": USER_IDENTITY_SQL,
    "graph_summary": GRAPH_SUMMARY_SQL,
    "degree_histogram": DEGREE_HISTOGRAM_SQL,
    "complete_grid": COMPLETE_GRID_SQL,
    "full_outer_scores": FULL_OUTER_SCORES_SQL,
    "fill_zero": FILL_ZERO_SQL,
    "fill_previous": FILL_PREVIOUS_SQL,
    "feature_vectors": FEATURE_VECTORS_SQL,
    "sparse_item_features": SPARSE_ITEM_FEATURES_SQL,
    "item_score_coverage": ITEM_SCORE_COVERAGE_SQL,
    "unmatched_scores": UNMATCHED_SCORES_SQL,
    "prepare_rating_graph": EDGES_SQL,
    "prepare_item_features": FILL_ZERO_SQL,
    "resume_from_features": EDGE_SPLIT_SQL,
    "edge_split": EDGE_SPLIT_SQL,
    "edge_split_by_pair": EDGE_SPLIT_BY_PAIR_SQL,
    "edge_split_approx": EDGE_SPLIT_APPROX_SQL,
    "message_edges": MESSAGE_EDGES_SQL,
    "undirected_message_edges": UNDIRECTED_MESSAGE_EDGES_SQL,
    "split_leak_pairs": SPLIT_LEAK_PAIRS_SQL,
    "split_cold_start_report": SPLIT_COLD_START_SQL,
    "seed_nodes": SEED_NODES_SQL,
    "label_histogram": LABEL_HISTOGRAM_SQL,
    "label_weights": LABEL_WEIGHTS_SQL,
    "weighted_mse": WEIGHTED_MSE_SQL,
    "rmse_by_split": RMSE_BY_SPLIT_SQL,
    "seed_batches": SEED_BATCHES_SQL,
    "khop_batch_edges": KHOP_BATCH_EDGES_SQL,
    "khop_batch_sizes": KHOP_BATCH_SIZES_SQL,
    "batch_remap": BATCH_REMAP_SQL,
    "batch_inspect": BATCH_INSPECT_SQL,
    "sage_mean_one_hop": SAGE_MEAN_ONE_HOP_SQL,
    "sage_mean_two_hop": SAGE_MEAN_TWO_HOP_SQL,
    "feature_propagation_k_hops": TWO_HOP_PROPAGATION_SQL,
    "user_feature_vectors": USER_FEATURE_VECTORS_SQL,
}
