"""Every query that SQL can state is compared with its DuckDB statement on the smallest tables."""

import pytest

from compare import assert_same_rows
from conftest import tables
from orchard.plans import bayes_isotonic, patterns, preparation, recommendations, scans, streams, text

CHECKED = [
    (scans, "scan_pref_lines", "SCAN_PREF_LINES_SQL"),
    (scans, "scan_svm_lines", "SCAN_SVM_LINES_SQL"),
    (scans, "scan_dense_lines", "SCAN_DENSE_LINES_SQL"),
    (scans, "scan_count_lines", "SCAN_COUNT_LINES_SQL"),
    (scans, "scan_observation_lines", "SCAN_OBSERVATION_LINES_SQL"),
    (scans, "scan_point_lines", "SCAN_POINT_LINES_SQL"),
    (scans, "scan_topic_lines", "SCAN_TOPIC_LINES_SQL"),
    (scans, "scan_basket_lines", "SCAN_BASKET_LINES_SQL"),
    (text, "tokenize_lines", "TOKENIZE_LINES_SQL"),
    (text, "word_count_job", "WORD_COUNT_SQL"),
    (text, "word_count_top100", "WORD_COUNT_TOP100_SQL"),
    (text, "document_word_count", "DOCUMENT_WORD_COUNT_SQL"),
    (recommendations, "current_ratings", "CURRENT_RATINGS_SQL"),
    (recommendations, "item_rating_stats", "ITEM_RATING_STATS_SQL"),
    (recommendations, "item_pair_cooccurrence_counts", "ITEM_PAIR_COOCCURRENCE_COUNTS_SQL"),
    (recommendations, "item_similarity_cooccurrence", "ITEM_SIMILARITY_COOCCURRENCE_SQL"),
    (recommendations, "item_similarity_cosine", "ITEM_SIMILARITY_COSINE_SQL"),
    (recommendations, "item_similarity_euclidean", "ITEM_SIMILARITY_EUCLIDEAN_SQL"),
    (recommendations, "cf_cosine_top30_ratings", "CF_COSINE_TOP30_RATINGS_SQL"),
    (recommendations, "recommendation_reasons_job", "RECOMMENDATION_REASONS_SQL"),
    (recommendations, "similar_items_top10", "SIMILAR_ITEMS_TOP10_SQL"),
    (recommendations, "recommend_for_users", "RECOMMEND_FOR_USERS_SQL"),
    (recommendations, "recommender_comparison_job", "RECOMMENDER_COMPARISON_SQL"),
    (recommendations, "customer_part_top30", "CUSTOMER_PART_TOP30_SQL"),
    (recommendations, "cf_cooccurrence_top30_job", "CF_COOCCURRENCE_TOP30_JOB_SQL"),
    (recommendations, "recommend_all_unseen_sorted", "RECOMMEND_ALL_UNSEEN_SORTED_SQL"),
    (preparation, "keyed_train_test_split", "KEYED_TRAIN_TEST_SPLIT_SQL"),
    (preparation, "minibatch_assignment", "MINIBATCH_ASSIGNMENT_SQL"),
    (preparation, "minmax_scale_columns", "MINMAX_SCALE_COLUMNS_SQL"),
    (preparation, "column_correlations", "COLUMN_CORRELATIONS_SQL"),
    (preparation, "masking_noise", "MASKING_NOISE_SQL"),
    (preparation, "vector_mean", "VECTOR_MEAN_SQL"),
    (preparation, "regression_error_metrics", "REGRESSION_ERROR_METRICS_SQL"),
    (preparation, "kmeans_assign_given_centres", "KMEANS_ASSIGN_GIVEN_CENTRES_SQL"),
    (preparation, "kmeans_cost_given_centres", "KMEANS_COST_GIVEN_CENTRES_SQL"),
    (preparation, "nn_forward_given_weights", "NN_FORWARD_GIVEN_WEIGHTS_SQL"),
    (preparation, "nn_loss_given_weights", "NN_LOSS_GIVEN_WEIGHTS_SQL"),
    (preparation, "nn_predict_given_weights", "NN_PREDICT_GIVEN_WEIGHTS_SQL"),
    (preparation, "nn_batch_gradient_given_weights", "NN_BATCH_GRADIENT_GIVEN_WEIGHTS_SQL"),
    (bayes_isotonic, "naive_bayes_model", "NAIVE_BAYES_MODEL_SQL"),
    (bayes_isotonic, "bayes_training_metrics", "BAYES_TRAINING_METRICS_SQL"),
    (bayes_isotonic, "naive_bayes_job", "NAIVE_BAYES_JOB_SQL"),
    (bayes_isotonic, "isotonic_fit_knots", "ISOTONIC_FIT_KNOTS_SQL"),
    (bayes_isotonic, "isotonic_predict_grid", "ISOTONIC_PREDICT_GRID_SQL"),
    (bayes_isotonic, "isotonic_regression_job", "ISOTONIC_REGRESSION_JOB_SQL"),
    (patterns, "fpgrowth_job", "FPGROWTH_JOB_SQL"),
    (patterns, "frequent_itemsets_baskets", "FREQUENT_ITEMSETS_BASKETS_SQL"),
    (patterns, "basket_association_rules", "BASKET_ASSOCIATION_RULES_SQL"),
    (patterns, "basket_addon_items_job", "BASKET_ADDON_ITEMS_SQL"),
    (patterns, "brand_basket_itemsets", "BRAND_BASKET_ITEMSETS_SQL"),
    (streams, "ratings_stream_ingest", "RATINGS_STREAM_INGEST_SQL"),
    (streams, "ratings_stream_item_day_counts", "RATINGS_STREAM_ITEM_DAY_COUNTS_SQL"),
    (streams, "ratings_stream_upsert", "RATINGS_STREAM_UPSERT_SQL"),
    (streams, "streaming_word_count", "STREAMING_WORD_COUNT_SQL"),
]


@pytest.mark.parametrize("module,name,sql", CHECKED, ids=[c[1] for c in CHECKED])
def test_query_matches_sql(spark, module, name, sql):
    df = getattr(module, name)(spark, tables())
    assert_same_rows(df, getattr(module, sql), tables())
