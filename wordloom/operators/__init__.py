"""DataFrame-to-DataFrame operators: counting, training, scoring, evaluation and corpus checks."""
