"""Catalog of the jobs that run over a folder of tables: name -> function of (spark, tables_dir)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sparkminer.plans import baskets, graphs, logs, portfolio, stock, text, tweets, visits, vuln

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # link and social graphs
    "page_out_links": graphs.page_out_links,
    "page_rank_step": graphs.page_rank_step,
    "page_rank": graphs.page_rank,
    "page_rank_extremes": graphs.page_rank_extremes,
    "friend_triangles": graphs.friend_triangles,
    # market baskets
    "basket_frequent_items": baskets.basket_frequent_items,
    "market_basket_pairs": baskets.market_basket_pairs,
    "basket_candidate_triples": baskets.basket_candidate_triples,
    "basket_triple_support": baskets.basket_triple_support,
    "basket_frequent_itemsets": baskets.basket_frequent_itemsets,
    "basket_frequent_itemsets_fraction": baskets.basket_frequent_itemsets_fraction,
    "basket_association_rules": baskets.basket_association_rules,
    "son_candidate_pairs": baskets.son_candidate_pairs,
    "son_frequent_pairs": baskets.son_frequent_pairs,
    "pairs_in_all_chunks": baskets.pairs_in_all_chunks,
    # logs and post search
    "access_log_mining": logs.access_log_mining,
    "log_error_lines": logs.log_error_lines,
    "log_marker_union": logs.log_marker_union,
    "tweet_text_search": logs.tweet_text_search,
    # warehouse stock
    "stock_aggregate": stock.stock_aggregate,
    "stock_record_counts": stock.stock_record_counts,
    # portfolios
    "asset_return_moments": portfolio.asset_return_moments,
    "min_variance_portfolios": portfolio.min_variance_portfolios,
    # posts, lexicons and classifiers
    "tweet_count_features": tweets.tweet_count_features,
    "tweet_hashed_tfidf": tweets.tweet_hashed_tfidf,
    "sentiment_label_index": tweets.sentiment_label_index,
    "tweet_train_test_split": tweets.tweet_train_test_split,
    "verified_logistic_sgd": tweets.verified_logistic_sgd,
    "labeled_point_regression": tweets.labeled_point_regression,
    "sentiment_metrics_by_label": tweets.sentiment_metrics_by_label,
    "sentiment_metrics_weighted": tweets.sentiment_metrics_weighted,
    "sentiment_logistic": tweets.sentiment_logistic,
    "sentiment_logistic_tfidf": tweets.sentiment_logistic_tfidf,
    "sentiment_naive_bayes": tweets.sentiment_naive_bayes,
    "sentiment_tree": tweets.sentiment_tree,
    "sentiment_forest": tweets.sentiment_forest,
    "sentiment_one_vs_rest": tweets.sentiment_one_vs_rest,
    "sentiment_top_predictions": tweets.sentiment_top_predictions,
    "sentiment_model_comparison": tweets.sentiment_model_comparison,
    "corpus_model_comparison": tweets.corpus_model_comparison,
    "scripture_word_counts": tweets.scripture_word_counts,
    "scripture_lexicon_word_counts": tweets.scripture_lexicon_word_counts,
    "word_count_filtered_lists": tweets.word_count_filtered_lists,
    "scripture_word_polarity": tweets.scripture_word_polarity,
    "tweet_clean_tokens": tweets.tweet_clean_tokens,
    "tweet_sentiment_labels": tweets.tweet_sentiment_labels,
    "tweet_corpus_sentiment": tweets.tweet_corpus_sentiment,
    "tweet_corpus_category": tweets.tweet_corpus_category,
    "tweet_corpus_sentiment_wide": tweets.tweet_corpus_sentiment_wide,
    # visit stream
    "visit_parse": visits.visit_parse,
    "abandoned_carts": visits.abandoned_carts,
    "country_durations": visits.country_durations,
    "country_leaderboard": visits.country_leaderboard,
    "windowed_action_durations": visits.windowed_action_durations,
    "visit_stream_analytics": visits.visit_stream_analytics,
    "long_action_extract": visits.long_action_extract,
    "action_scorecard": visits.action_scorecard,
    "action_leaderboard": visits.action_leaderboard,
    "visit_totals": visits.visit_totals,
    # vulnerability feed and search
    "vuln_feed_index_load": vuln.feed_index_load,
    "vuln_descriptions": vuln.descriptions,
    "vuln_release_exposure": vuln.release_exposure,
    "vuln_products": vuln.products,
    "vuln_distinct_products": vuln.distinct_products,
    "vuln_products_all_nodes": vuln.products_all_nodes,
    "vuln_tokens_a": vuln.tokens_a,
    "vuln_tokens_b": vuln.tokens_b,
    "vuln_corpus_size": vuln.corpus_size,
    "vuln_top_document_frequency": vuln.top_document_frequency,
    "vuln_vocabulary": vuln.vocabulary,
    "vuln_tfidf_normalized": vuln.tfidf_normalized,
    "vuln_tfidf_raw": vuln.tfidf_raw,
    "vuln_tfidf_vectors": vuln.tfidf_vectors,
    "vuln_similarity_search": vuln.similarity_search,
    "vuln_similar_binary": vuln.similar_binary,
    "vuln_justification_groups": vuln.justification_groups,
    "vuln_keyword_match": vuln.keyword_match,
    "vuln_keyword_search": vuln.keyword_search,
    # corpus text counts
    "word_count_space": text.word_count_space,
    "word_count_nonword": text.word_count_nonword,
    "word_sample": text.word_sample,
    "word_count_boundary": text.word_count_boundary,
    "word_count_upper": text.word_count_upper,
    "keyword_count": text.keyword_count,
    "top_word": text.top_word,
    "bigram_count": text.bigram_count,
    "top_bigram": text.top_bigram,
}
