"""Every job with an exact result, against SQL on the given tables and on tables of odd rows."""

import pytest

from clusterframe.operators import categories
from clusterframe.queries import (
    experiments,
    experiments_sql,
    inspection,
    inspection_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from clusterframe.sources.tables import is_table_scan
from tests.compare import assert_matches_sql
from tests.frames import get_physical_plan

SQL_BY_JOB = {
    preparation.ingest_connection_lines: preparation_sql.PARSED_LINES,
    preparation.prepare_connections: preparation_sql.STANDARDIZED_CONNECTIONS,
    preparation.prepare_mixtures: preparation_sql.STANDARDIZED_MIXTURES,
    preparation.category_dictionary: preparation_sql.CATEGORY_DICTIONARY,
    preparation.assemble_features: preparation_sql.UNSCALED_CONNECTIONS,
    preparation.fit_scaler: preparation_sql.FEATURE_SCALER,
    preparation.standardize_feed: preparation_sql.STANDARDIZED_FEED,
    preparation.encode_customers: preparation_sql.ENCODED_CUSTOMERS,
    preparation.encode_endpoints: preparation_sql.ENCODED_ENDPOINTS,
    preparation.standardize_embeddings: preparation_sql.STANDARDIZED_EMBEDDINGS,
    preparation.validate_vectors: preparation_sql.REJECTED_VECTORS,
    scoring.centroid_distances: scoring_sql.ALL_DISTANCES,
    scoring.nearest_distance: scoring_sql.NEAREST_DISTANCES,
    scoring.assign_clusters: scoring_sql.ASSIGNMENTS,
    scoring.clustering_cost: scoring_sql.MODEL_COST,
    scoring.cluster_sizes: scoring_sql.CLUSTER_SIZES,
    scoring.cluster_stats: scoring_sql.CLUSTER_STATS,
    scoring.label_centroids: scoring_sql.CLASS_MEANS,
    scoring.baseline_cost_connections: scoring_sql.CLASS_MEANS_COST,
    scoring.baseline_cost_mixtures: scoring_sql.KNOWN_CENTRES_COST,
    scoring.baseline_cost_embeddings: scoring_sql.MEAN_EMBEDDINGS_COST,
    scoring.snapshot_cost_history: scoring_sql.SNAPSHOT_COSTS,
    scoring.check_convergence: scoring_sql.CONVERGENCE_CHECKS,
    scoring.assignment_changes: scoring_sql.ASSIGNMENT_CHANGES,
    training.lloyd_step: training_sql.ONE_LLOYD_UPDATE,
    training.fit_lloyd: training_sql.LLOYD_FIT,
    training.fit_lloyd_until_still: training_sql.LLOYD_FIT_UNTIL_CONVERGED,
    training.lloyd_cost_history: training_sql.LLOYD_COSTS,
    training.fit_lloyd_weighted: training_sql.WEIGHTED_LLOYD_FIT,
    training.fit_minibatch_full_batch: training_sql.FULL_BATCH_FIT,
    training.resume_lloyd_fit: training_sql.LLOYD_MODELS,
    training.cluster_embeddings: training_sql.EMBEDDING_CLUSTERS,
    training.cluster_line_items: training_sql.LINE_ITEM_CLUSTERS,
    experiments.compare_scaling: experiments_sql.AGREEMENT_BY_SCALING,
    inspection.cluster_label_counts: inspection_sql.LABEL_COUNTS,
    inspection.cluster_profiles: inspection_sql.CLUSTER_PROFILES,
    inspection.cluster_exemplars: inspection_sql.CLUSTER_EXEMPLARS,
    inspection.farthest_connections: inspection_sql.FARTHEST_RECORDS,
    inspection.cluster_silhouette: inspection_sql.SILHOUETTES,
    inspection.cluster_drift: inspection_sql.CLUSTER_DRIFT,
    serving.score_connection_lines: serving_sql.SCORED_LINES,
    serving.repair_incomplete_connections: serving_sql.REPAIRED_CONNECTIONS,
    serving.upsert_assignments: serving_sql.CURRENT_ASSIGNMENTS,
    serving.warm_start_refit: serving_sql.REFITTED_CLASS_MEANS,
    streams.stream_assign_connections: streams_sql.MESSAGE_ASSIGNMENTS,
    streams.stream_hourly_cluster_cost: streams_sql.HOURLY_COSTS,
    streams.stream_cluster_means: streams_sql.LATEST_MESSAGE_MEANS,
    streams.stream_minibatch_fit: streams_sql.DAILY_MINIBATCH_FIT,
    streams.stream_running_scaler: streams_sql.MIXTURE_SCALERS,
}


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_its_sql(spark, request, job, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, folder), SQL_BY_JOB[job], folder)


@pytest.mark.parametrize(
    "job",
    [preparation.encode_endpoints, preparation.standardize_feed],
    ids=lambda job: job.__name__,
)
def test_job_matches_its_sql_with_a_compact_dictionary(
    spark, data_dir, broadcast_bound, job
):
    with broadcast_bound(45):
        result = job(spark, data_dir)
    assert "rare_code(" in get_physical_plan(result)
    assert_matches_sql(result, SQL_BY_JOB[job], data_dir)


@pytest.mark.parametrize(
    "job",
    [preparation.prepare_connections, preparation.standardize_feed],
    ids=lambda job: job.__name__,
)
def test_job_matches_its_sql_if_only_rare_records_are_joined(
    spark, data_dir, broadcast_bound, monkeypatch, job
):
    verdicts = []

    def watched(rows):
        verdicts.append(is_table_scan(rows))
        return verdicts[-1]

    # Under so low a bound most services are rare, which would favour a single scan.
    monkeypatch.setattr(categories, "_BYPASS_SHARE", 1)
    monkeypatch.setattr(categories.sorted_texts, "MAX_BYTES", 0)
    monkeypatch.setattr(categories, "is_table_scan", watched)
    with broadcast_bound(45):
        result = job(spark, data_dir)
    assert verdicts and all(verdicts)
    assert_matches_sql(result, SQL_BY_JOB[job], data_dir)
