"""Reference SQL of the queries whose result plain SQL can state, keyed by query name.

Each statement runs in DuckDB over the input tables registered as views under their names; the
tests compare every query with its statement.
"""

from __future__ import annotations

from wordloom.plans import classification, stored, words


def reference_sql() -> dict[str, str]:
    return {
        "word_count_job": words.WORD_COUNT_SQL,
        "file_word_count": words.FILE_WORD_COUNT_SQL,
        "file_text_stats": words.FILE_TEXT_STATS_SQL,
        "top_words": words.TOP_WORDS_SQL,
        "stored_model_load": stored.STORED_MODEL_LOAD_SQL,
        "stored_model_summary": stored.STORED_MODEL_SUMMARY_SQL,
        "model_version_diff": stored.MODEL_VERSION_DIFF_SQL,
        "train_test_assignment": classification.TRAIN_TEST_ASSIGNMENT_SQL,
        "class_doc_counts": classification.CLASS_DOC_COUNTS_SQL,
        "class_priors": classification.CLASS_PRIORS_SQL,
        "stored_predictions_load": stored.STORED_PREDICTIONS_LOAD_SQL,
        "confusion_counts": stored.CONFUSION_COUNTS_SQL,
        "evaluation_job": stored.EVALUATION_JOB_SQL,
        "multiclass_confusion_matrix": stored.MULTICLASS_CONFUSION_MATRIX_SQL,
        "per_class_metrics": stored.PER_CLASS_METRICS_SQL,
        "averaged_metrics": stored.AVERAGED_METRICS_SQL,
        "run_comparison": stored.RUN_COMPARISON_SQL,
    }
