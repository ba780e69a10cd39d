"""Packaged jobs: each reads the raw tables under a folder ``base`` and returns a DataFrame.

Every job has the signature ``job(spark, base, **params)`` with the documented defaults, reads
the whole tables with declared schemas, and leaves the heavy work to Spark. Jobs that store
tables take the folder to write to, or add a run to a place fixed by job, input and parameters in
the shared folder (see :mod:`edgeloom.session`). Later jobs and sessions find the newest run there.
"""

from __future__ import annotations

import dataclasses
import datetime
import functools
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators import catalog, encoder, encoder_fit, features, graph, learn, propagate, recommend, sampling, selection, similar, split
from edgeloom.operators.graph import DEFAULT_N_USERS
from edgeloom.operators.ranking import maybe_broadcast
from edgeloom.operators.split import DEFAULT_SEED
from edgeloom.plans import pipeline
from edgeloom.session import cut_lineage, last_run, new_run, table_state
from edgeloom.sources import graph_store, ingest, schemas, sinks, tables
from edgeloom.streaming import ratings_stream


def _place(spark: SparkSession, job: str, base: str, **params) -> str:
    """The name of a job's stored results for an input folder, the state of its tables, and parameters."""
    state = [table_state(spark, tables.table_path(base, name)) for name in ("ratings", "genome_scores")]
    key = repr((base.rstrip("/"), state, sorted(params.items())))
    return f"{job}/{hashlib.sha1(key.encode()).hexdigest()[:12]}"


def _store(spark: SparkSession, job: str, base: str, **params) -> str:
    """A new folder for one run of ``job``; no run replaces or removes earlier output."""
    return new_run(spark, _place(spark, job, base, **params))


def _ratings(spark, base):
    return tables.scan_ratings(spark, base)


def _scores(spark, base):
    return tables.scan_genome_scores(spark, base)


def _graph(spark, base, n_users):
    return graph.build_graph(_ratings(spark, base), n_users)


def _feats(spark, base, n_users):
    return features.item_features(_graph(spark, base, n_users), _scores(spark, base))


def _split(spark, base, n_users, seed):
    return split.edge_split(_graph(spark, base, n_users).edges, seed)


def _stored_split(spark, base, n_users, seed):
    """The split, written once for jobs that read it in several passes."""
    return cut_lineage(_split(spark, base, n_users, seed))


def _split_and_stored_feats(spark, base, n_users, seed):
    """Item features with their scored cells and the split, each written once for reuse."""
    f = _feats(spark, base, n_users)
    f = dataclasses.replace(f, cells=cut_lineage(f.cells))
    return cut_lineage(split.edge_split(f.graph.edges, seed)), f


# ----------------------------------------------------------------------------- scans and ingest


def scan_movies(spark: SparkSession, base: str) -> DataFrame:
    """Item catalog with its declared schema, values unchanged."""
    return tables.scan_movies(spark, base)


def scan_links(spark: SparkSession, base: str) -> DataFrame:
    """External-id links of items with their declared schema."""
    return tables.scan_links(spark, base)


def scan_user_tags(spark: SparkSession, base: str) -> DataFrame:
    """Free-text user tags as typed, repeats, NULL and empty strings kept."""
    return tables.scan_user_tags(spark, base)


def scan_genome_tags(spark: SparkSession, base: str) -> DataFrame:
    """Fixed tag vocabulary with its declared schema."""
    return tables.scan_genome_tags(spark, base)


def scan_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Raw ratings with their declared schema, every row as stored (dirty rows included)."""
    return tables.scan_ratings(spark, base)


def scan_scores(spark: SparkSession, base: str) -> DataFrame:
    """Raw item x tag relevance rows with their declared schema, every row as stored."""
    return tables.scan_genome_scores(spark, base)


def ingest_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Write valid rating rows and the quarantine (with reasons); return the stored clean table."""
    out = _store(spark, "ingest_ratings", base)
    result = ingest.split_ratings(_ratings(spark, base))
    ingest.write_ingested(result, f"{out}/ratings", f"{out}/quarantine")
    return tables.read_parquet(spark, f"{out}/ratings", schemas.RATINGS)


def ingest_genome_scores(spark: SparkSession, base: str) -> DataFrame:
    """Write the validated (item, tag) relevance table and its quarantine; return the table."""
    out = _store(spark, "ingest_genome_scores", base)
    result = ingest.split_genome_scores(_scores(spark, base))
    ingest.write_ingested(result, f"{out}/genome_scores", f"{out}/quarantine")
    return tables.read_parquet(spark, f"{out}/genome_scores", schemas.GENOME_SCORES)


def ratings_stream_ingest(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Stream the ratings into the clean table and the quarantine; return the clean table.

    With the same ``output`` folder a later run goes on from the checkpoint of the one before.
    """
    out = output or _store(spark, "ratings_stream_ingest", base)
    query = ratings_stream.start_ingest(
        spark,
        tables.table_path(base, "ratings"),
        f"{out}/ratings",
        f"{out}/quarantine",
        f"{out}/_checkpoint",
    )
    query.awaitTermination()
    return ratings_stream.read_clean(spark, f"{out}/ratings")


def sink_roundtrip(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Edges written as '|'-separated text with a header and read back with declared types."""
    out = _store(spark, "sink_roundtrip", base, n_users=n_users)
    edges = _graph(spark, base, n_users).edges
    return sinks.delimited_roundtrip(spark, edges, f"{out}/edges", schemas.EDGES, sep="|")


def pandas_api_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Ratings through the distributed pandas-style frame and back, unchanged."""
    return sinks.pandas_api_roundtrip(_ratings(spark, base))


# ----------------------------------------------------------------------------- user selection


def distinct_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (user, item) pairs of the valid ratings."""
    return selection.distinct_pairs(_ratings(spark, base))


def item_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raters per item."""
    return selection.item_popularity(selection.distinct_pairs(_ratings(spark, base)))


def user_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per user: distinct items rated and mean popularity of those items."""
    return selection.user_activity(selection.distinct_pairs(_ratings(spark, base)))


def top_users(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """The most active users with their rank."""
    return selection.top_users(_ratings(spark, base), n_users)


def low_id_users(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """The users with the lowest ids with their rank."""
    return selection.low_id_users(_ratings(spark, base), n_users)


def filter_active_users(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS
) -> DataFrame:
    """Valid rating rows of the chosen users."""
    return selection.filter_active_users(_ratings(spark, base), n_users)


def filter_disabled(spark: SparkSession, base: str) -> DataFrame:
    """User selection switched off (no user limit): every valid rating row passes unchanged."""
    return selection.filter_active_users(_ratings(spark, base), None)


def duplicate_pairs_report(spark: SparkSession, base: str) -> DataFrame:
    """(user, item) pairs with more than one rating row."""
    return selection.duplicate_pairs_report(_ratings(spark, base))


def user_selection_coverage(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS
) -> DataFrame:
    """Graph size kept by the activity rule and by the lowest-id rule."""
    return selection.selection_coverage(_ratings(spark, base), n_users)


# ----------------------------------------------------------------------------- graph


def item_node_ids(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Dense item node ids."""
    return _graph(spark, base, n_users).item_map


def user_node_ids(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Dense user node ids."""
    return _graph(spark, base, n_users).user_map


def rescale_labels(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Kept ratings with integer labels on a 0..100 scale."""
    return _graph(spark, base, n_users).labelled


def edges(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """User-to-item edge list: dense endpoints and label."""
    return _graph(spark, base, n_users).edges


def undirected_edges(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Each edge and its reverse, typed."""
    return graph.undirected_edges(_graph(spark, base, n_users).edges)


def homogeneous_nodes(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Items then users in one id space."""
    return graph.homogeneous_nodes(_graph(spark, base, n_users))


def homogeneous_edges(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Edges and their reverses in the single node-id space, items first."""
    return graph.homogeneous_edges(_graph(spark, base, n_users))


def user_identity(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Sparse one-hot identity features of user nodes."""
    return graph.user_identity(_graph(spark, base, n_users))


def graph_summary(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Per node type: size and degree profile."""
    return graph.graph_summary(_graph(spark, base, n_users).edges)


def degree_histogram(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Nodes per type and degree."""
    return graph.degree_histogram(_graph(spark, base, n_users).edges)


# ----------------------------------------------------------------------------- item features


def complete_grid(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Every (item node, tag) cell."""
    return features.complete_grid(_feats(spark, base, n_users))


def full_outer_scores(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Item nodes fully outer-matched with relevance rows."""
    return features.full_outer_scores(_graph(spark, base, n_users), _scores(spark, base))


def fill_zero(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Complete long item features, missing cells zero."""
    return features.fill_zero(_feats(spark, base, n_users))


def fill_previous(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Complete long item features, missing cells carried forward from lower item nodes."""
    return features.fill_previous(_feats(spark, base, n_users))


def pivot_scores(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Wide item feature matrix, one column per tag."""
    return features.pivot_scores(_feats(spark, base, n_users))


def feature_vectors(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Dense feature vector per item node."""
    return features.feature_vectors(_feats(spark, base, n_users))


def sparse_item_features(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Scored cells of graph items only."""
    return features.sparse_item_features(_feats(spark, base, n_users))


def item_score_coverage(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Scored and filled cells per item node."""
    return features.item_score_coverage(_feats(spark, base, n_users))


def unmatched_scores(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Relevance rows of items outside the graph."""
    ratings = _ratings(spark, base)
    items = pipeline.graph_items_any_rating(ratings, n_users)
    return features.unmatched_scores(_scores(spark, base), items)


# ----------------------------------------------------------------------------- stored graph


def prepare_rating_graph(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, output: str | None = None
) -> DataFrame:
    """Store edges, id maps, item features and unmatched scores; return the stored edges."""
    path = output or _store(spark, "rating_graph", base, n_users=n_users)
    pipeline.prepare_rating_graph(_ratings(spark, base), _scores(spark, base), path, n_users)
    return graph_store.read_graph(spark, path).edges


def prepare_item_features(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, fill: str = features.FILL_ZERO
) -> DataFrame:
    """Store the filled item feature table keyed by (movie_node_id, tagId); return it."""
    path = _store(spark, "item_features", base, n_users=n_users, fill=fill)
    return pipeline.prepare_item_features(_ratings(spark, base), _scores(spark, base), path, n_users, fill)


def update_rating_graph(
    spark: SparkSession, base: str, cutoff: str = "2024-01-01 00:00:00", output: str | None = None
) -> DataFrame:
    """Add the ratings from ``cutoff`` (UTC) on to the stored graph of the earlier ones; return all edges.

    The graph of the earlier ratings is found again by its name in any session, and prepared only if
    there is none. The grown graph is written next to it, so a rerun starts from the same graph.
    """
    place = _place(spark, "rating_graph_before", base, cutoff=cutoff)
    ratings, scores = _ratings(spark, base), _scores(spark, base)
    since = F.lit(datetime.datetime.fromisoformat(cutoff).replace(tzinfo=datetime.UTC))
    is_new = F.coalesce(F.col("timestamp") >= since, F.lit(False))
    path = last_run(spark, place, "unmatched_scores")
    if path is None:
        path = new_run(spark, place)
        pipeline.prepare_rating_graph(ratings.where(~is_new), scores, path, None)
    grown = output or _store(spark, "rating_graph_grown", base, cutoff=cutoff)
    pipeline.grow_stored_graph(spark, path, grown, ratings.where(~is_new), ratings.where(is_new), scores)
    return graph_store.read_graph(spark, grown).edges


def resume_from_features(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, seed: int = DEFAULT_SEED,
    graph_path: str | None = None,
) -> DataFrame:
    """Split the edges of a stored graph without the raw tables.

    The graph is the one at ``graph_path``, or the newest that :func:`prepare_rating_graph` stored
    for this input. It is prepared first only if there is none.
    """
    place = _place(spark, "rating_graph", base, n_users=n_users)
    path = graph_path or last_run(spark, place, "unmatched_scores")
    if path is None:
        prepare_rating_graph(spark, base, n_users)
        path = last_run(spark, place, "unmatched_scores")
    return pipeline.resume_split(spark, path, seed)


def full_run_rmse(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Raw tables to stored graph, fitted and saved model, RMSE per split."""
    path = _store(spark, "rating_graph", base, n_users=n_users)
    model_path = _store(spark, "rating_model_full_run", base, n_users=n_users, seed=seed)
    return pipeline.full_run(_ratings(spark, base), _scores(spark, base), path, model_path, n_users, seed)


# ----------------------------------------------------------------------------- splits


def edge_split(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exact 80/10/10 split by edge row."""
    return _split(spark, base, n_users, seed)


def edge_split_by_pair(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exact 80/10/10 split by (user, item) pair."""
    return split.edge_split_by_pair(_graph(spark, base, n_users).edges, seed)


def edge_split_approx(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Independent seeded draws per edge row, 80/10/10 in expectation."""
    return split.edge_split_approx(_graph(spark, base, n_users).edges, seed)


def message_edges(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Edges each split may pass messages over."""
    return split.message_edges(_split(spark, base, n_users, seed))


def undirected_message_edges(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per split, message edges with reverses built from them only."""
    return split.undirected_message_edges(_split(spark, base, n_users, seed))


def split_leak_pairs(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out pairs that also appear among their split's message edges."""
    return split.split_leak_pairs(_stored_split(spark, base, n_users, seed))


def split_cold_start_report(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per split, edges touching users or items without train edges."""
    return split.split_cold_start_report(_stored_split(spark, base, n_users, seed))


def seed_nodes(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, seed: int = DEFAULT_SEED,
    split_name: str = split.TRAIN,
) -> DataFrame:
    """Users with an edge in the chosen split."""
    return split.seed_nodes(_split(spark, base, n_users, seed), split_name)


# ----------------------------------------------------------------------------- labels and losses


def label_histogram(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Edge rows per label."""
    return learn.label_histogram(_graph(spark, base, n_users).edges)


def label_weights(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Inverse-frequency label weights."""
    return learn.label_weights(_graph(spark, base, n_users).edges)


def weighted_mse(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Label-weighted MSE of the clamped stand-in predictor over all labelled edges."""
    e = _graph(spark, base, n_users).edges.filter(F.col("label").isNotNull())
    scored = e.withColumn(
        "prediction", learn.clamp(learn.stand_in_prediction(F.col("label")), learn.LABEL_LO, learn.LABEL_HI)
    )
    return learn.weighted_mse(scored, learn.label_weights(e))


def rmse_by_split(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, seed: int = DEFAULT_SEED,
    lo: float = learn.LABEL_LO, hi: float = learn.LABEL_HI,
) -> DataFrame:
    """RMSE of the clamped stand-in predictor per split and overall."""
    s = _split(spark, base, n_users, seed).withColumn(
        "prediction", learn.stand_in_prediction(F.col("label"))
    )
    return learn.rmse_by_split(s, lo=lo, hi=hi, with_all=True)


# ----------------------------------------------------------------------------- sampling


def _batches(spark, base, n_users, batch_size):
    e = _graph(spark, base, n_users).edges
    # User node ids are dense, so they are their own positions.
    batch = F.floor(F.col("user_node_id") / F.lit(batch_size)).cast("long").alias("batch_id")
    return sampling.graph_pairs(e), e.select("user_node_id").distinct().select("user_node_id", batch)


def seed_batches(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS,
    batch_size: int = sampling.DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Fixed-size batches of user seeds in id order."""
    return _batches(spark, base, n_users, batch_size)[1]


def khop_batch_edges(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS,
    batch_size: int = sampling.DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Full two-hop neighbourhood of each seed batch."""
    pairs, batches = _batches(spark, base, n_users, batch_size)
    return sampling.khop_batch_edges(pairs, batches)


def khop_batch_sizes(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS,
    batch_size: int = sampling.DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Size of each batch's two-hop neighbourhood."""
    pairs, batches = _batches(spark, base, n_users, batch_size)
    return sampling.khop_batch_sizes(sampling.khop_batch_edges(pairs, batches), batches)


def fanout_sample(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS,
    batch_size: int = sampling.DEFAULT_SAMPLE_BATCH_SIZE, seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Two-hop sample with per-type, per-hop fan-out limits."""
    pairs, batches = _batches(spark, base, n_users, batch_size)
    return sampling.fanout_sample(pairs, batches, seed)


def batch_remap(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS,
    batch_size: int = sampling.DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Batch-local dense ids per node type."""
    pairs, batches = _batches(spark, base, n_users, batch_size)
    return sampling.batch_remap(sampling.khop_batch_edges(pairs, batches))


def training_batches(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, seed: int = DEFAULT_SEED,
    batch_size: int = sampling.DEFAULT_BATCH_SIZE, output: str | None = None,
) -> DataFrame:
    """Store the train edges as batches that can be loaded alone, with local ids and item vectors; return all."""
    s, f = _split_and_stored_feats(spark, base, n_users, seed)
    batches = sampling.seed_batches(split.seed_nodes(s, split.TRAIN), batch_size)
    found = sampling.training_batches(s.filter(F.col("split") == split.TRAIN), batches)
    path = output or _store(spark, "training_batches", base, n_users=n_users, seed=seed, batch_size=batch_size)
    graph_store.write_batches(found, features.feature_vectors(f), path)
    return spark.read.schema(found.schema).parquet(f"{path}/edges").select(found.columns)


def batch_inspect(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS,
    batch_size: int = sampling.DEFAULT_BATCH_SIZE, batch: int = 0,
) -> DataFrame:
    """One batch's seeds and two-hop edges."""
    pairs, batches = _batches(spark, base, n_users, batch_size)
    return sampling.batch_inspect(pairs, batches, batch)


# ----------------------------------------------------------------------------- propagation


def sage_mean_one_hop(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Per user and tag: mean item relevance over the user's edges."""
    f = _feats(spark, base, n_users)
    return propagate.one_hop_user_means(f.graph.edges, f)


def sage_mean_two_hop(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Per item and tag: mean of the raters' one-hop values."""
    f = _feats(spark, base, n_users)
    return propagate.two_hop_item_means(f.graph.edges, f)


def feature_propagation_k_hops(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, k: int = 2
) -> DataFrame:
    """Values after k alternating neighbour-mean steps."""
    f = _feats(spark, base, n_users)
    return propagate.k_hop_values(f.graph.edges, f, k)


def user_feature_vectors(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Per user: the mean feature vector of the rated items."""
    f = _feats(spark, base, n_users)
    return propagate.user_feature_vectors(f.graph.edges, f)


def edge_features(spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS) -> DataFrame:
    """Per edge: user vector followed by item vector."""
    f = _feats(spark, base, n_users)
    return propagate.edge_features(f.graph.edges, f, features.feature_vectors(f))


def sage_two_layer(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """16-wide two-layer encoder embeddings of every node."""
    f = _feats(spark, base, n_users)
    return encoder.sage_two_layer(f.graph.edges, f, seed)


def edge_scores(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Decoder score of every edge from the encoder embeddings."""
    f = _feats(spark, base, n_users)
    emb = encoder.sage_two_layer(f.graph.edges, f, seed)
    return encoder.edge_scores(f.graph.edges, emb, f.graph.n_users, f.graph.n_items, seed)


# ----------------------------------------------------------------------------- models


def train_rating_model(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Fit the graph rating model on train edges, save it, and report RMSE per split."""
    s, f = _split_and_stored_feats(spark, base, n_users, seed)
    vectors = learn.node_vectors(s, f)
    model, _ = learn.fit_rating_model(s, f, vectors=vectors)
    model.save(output or _store(spark, "rating_model", base, n_users=n_users, seed=seed))
    return learn.evaluate_model(model, s, f, vectors)


def _saved_model(
    spark: SparkSession, base: str, n_users: int | None, seed: int, model_path: str | None
) -> learn.RatingModel:
    """The model at ``model_path``, or the newest saved for this input; fitted first only if there is none."""
    place = _place(spark, "rating_model", base, n_users=n_users, seed=seed)
    path = model_path or last_run(spark, place)
    if path is None:
        train_rating_model(spark, base, n_users, seed)
        path = last_run(spark, place)
    return learn.RatingModel.load(spark, path)


def rating_predictions(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, seed: int = DEFAULT_SEED,
    model_path: str | None = None,
) -> DataFrame:
    """Predict every test edge row with a saved model.

    The model is the one at ``model_path``, or the newest that :func:`train_rating_model` saved for
    this input. It is fitted first only if there is none.
    """
    model = _saved_model(spark, base, n_users, seed, model_path)
    s, f = _split_and_stored_feats(spark, base, n_users, seed)
    pred = learn.predict(model, s, f)
    return pred.filter(F.col("split") == split.TEST).select(
        "user_node_id", "movie_node_id", "label", "prediction"
    )


def recommend_items(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, seed: int = DEFAULT_SEED, k: int = 10,
    model_path: str | None = None,
) -> DataFrame:
    """For every user the k items not rated yet with the highest predicted rating, by a saved model."""
    model = _saved_model(spark, base, n_users, seed, model_path)
    s, f = _split_and_stored_feats(spark, base, n_users, seed)
    users, items = learn.score_parts(model, learn.node_vectors(s, f), f)
    graph_ = f.graph
    found = recommend.recommend(users, items, s, graph_.n_users, graph_.n_items, model.intercept, k)
    titles = tables.scan_movies(spark, base).groupBy("movieId").agg(F.min("title").alias("title"))
    named = graph_.item_map.join(titles, "movieId", "left")
    return (
        found.join(maybe_broadcast(graph_.user_map, graph_.n_users, 16), "user_node_id")
        .join(maybe_broadcast(named, graph_.n_items, 100), "movie_node_id")
        .select("userId", "rank", "movieId", "title", "score")
    )


def recommendation_quality(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, seed: int = DEFAULT_SEED, k: int = 10,
    model_path: str | None = None,
) -> DataFrame:
    """Precision and recall of k recommended items on the test split, by a saved model and by popularity."""
    model = _saved_model(spark, base, n_users, seed, model_path)
    s, f = _split_and_stored_feats(spark, base, n_users, seed)
    _, items = learn.score_parts(model, learn.node_vectors(s, f), f)
    train_rows = s.filter(F.col("split") == split.TRAIN).groupBy("movie_node_id").agg(F.count(F.lit(1)).alias("n"))
    popular = f.graph.item_map.join(train_rows, "movie_node_id", "left").select("movie_node_id", F.coalesce("n", F.lit(0)).alias("n"))
    orders = {"model": recommend.item_order(items, "s"), "popularity": recommend.item_order(popular, "n")}
    return recommend.ranking_quality(s, orders, f.graph.n_items, k)


def similar_items(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For every scored item the k items of the most similar tag relevance."""
    return similar.similar_items(ingest.split_genome_scores(_scores(spark, base)).clean, k)


def encoder_fit_rmse(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, seed: int = DEFAULT_SEED,
    steps: int = encoder_fit.STEPS, output: str | None = None,
) -> DataFrame:
    """Fit the graph encoder and edge decoder on train edges, save all weights, and report RMSE per split."""
    s, f = _split_and_stored_feats(spark, base, n_users, seed)
    model, loss = encoder_fit.fit_encoder(s, f, seed, steps)
    model.save(output or _store(spark, "encoder", base, n_users=n_users, seed=seed))
    error = encoder_fit.encoder_error(model, s, f)
    return error.withColumn("loss", F.when((F.col("split") == split.TRAIN) & (F.col("n") > 0), F.lit(loss)))


def als_rmse(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Matrix-factorisation baseline RMSE per split."""
    return learn.als_rmse(_stored_split(spark, base, n_users, seed), seed)


def per_epoch_rmse(
    spark: SparkSession, base: str, n_users: int | None = DEFAULT_N_USERS, seed: int = DEFAULT_SEED,
    epochs: int = 15,
) -> DataFrame:
    """Loss and RMSE per split after each of 15 epochs of gradient descent."""
    s, f = _split_and_stored_feats(spark, base, n_users, seed)
    return learn.per_epoch_trace(s, f, epochs)


# ----------------------------------------------------------------------------- raw tables together


def source_key_report(spark: SparkSession, base: str) -> DataFrame:
    """Per reference between the raw tables: rows, NULL keys, and keys that the other table lacks."""
    references = [(name, "movieId", "movies") for name in ("ratings", "links", "tags", "genome_scores")]
    references.append(("genome_scores", "tagId", "genome_tags"))
    reports = [
        catalog.unknown_keys(tables.read_raw(spark, base, name), column, tables.read_raw(spark, base, other)).select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "*"
        )
        for name, column, other in references
    ]
    return functools.reduce(DataFrame.unionByName, reports)


def user_tag_matches(spark: SparkSession, base: str) -> DataFrame:
    """Per item and vocabulary tag, how many users typed that tag for the item."""
    return catalog.match_user_tags(tables.scan_user_tags(spark, base), tables.scan_genome_tags(spark, base))
