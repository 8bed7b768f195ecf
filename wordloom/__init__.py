"""wordloom: word counting and Naive Bayes text classification as Spark DataFrame jobs.

The package is organised by role:

- ``wordloom.functions``: column expressions (path labels, decoding, tokenizers, split hashes).
- ``wordloom.sources``: readers and writers for corpora, text lines, stored models and predictions.
- ``wordloom.operators``: DataFrame-to-DataFrame operators (word counts, training, scoring, metrics,
  corpus checks, feed maintenance).
- ``wordloom.plans``: whole jobs that read a folder of tables, run operators and store results.
- ``wordloom.streaming``: Structured Streaming versions of the feed and corpus ingestion jobs.
"""

__version__ = "0.1.0"
