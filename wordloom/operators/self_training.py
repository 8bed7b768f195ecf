"""Self-training: a classifier that goes on learning from its own predictions until they settle."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators import naive_bayes as nb
from wordloom.session import materialize


def relabelled(model: nb.NaiveBayesModel, docs: DataFrame) -> nb.NaiveBayesModel:
    """The model after documents (``before``, ``label``, ``terms``) moved from one class to another.

    A null ``before`` is a document that the model doesn't hold yet. Only these documents are counted.
    """
    options = {"weighting": model.weighting, "keys": model.keys}
    gained, lost = nb.fit(docs, **options), nb.fit(docs, label_col="before", **options)
    lost = replace(lost, class_counts=lost.class_counts.withColumn("n_docs", -F.col("n_docs")), term_counts=lost.term_counts.withColumn("n", -F.col("n")))
    moved = nb.merged(nb.merged(model, gained), lost)
    return replace(moved, class_counts=materialize(moved.class_counts.where("n_docs > 0")), term_counts=materialize(moved.term_counts.where("n > 0")))


def self_train(labelled: DataFrame, unlabelled: DataFrame, rounds: int = 20) -> tuple[nb.NaiveBayesModel, DataFrame]:
    """Predict the unlabelled documents, learn from that, and repeat until a round changes no prediction.

    ``labelled`` has ``label`` and ``terms``, ``unlabelled`` a unique ``doc_id`` and ``terms``. The first
    round knows the labelled documents alone; each later one also every unlabelled document under its
    latest prediction. Given labels never change. Ends after ``rounds`` at the latest. Returns the last
    round's model, and for every unlabelled document ``first_predicted`` and ``predicted``; without
    labelled documents there are no predictions.

    From round to round only documents whose prediction changed are counted anew.
    """
    model = nb.fit(labelled)
    model = replace(model, class_counts=materialize(model.class_counts), term_counts=materialize(model.term_counts))
    docs = unlabelled.select("doc_id", F.lit(None).cast("string").alias("label"), "terms")
    first = latest = None
    for step in range(1, rounds + 1):
        found = materialize(nb.predict(model, docs).select("doc_id", "predicted"))
        if first is None:
            first = latest = found
            changed = found.select("doc_id", F.lit(None).cast("string").alias("before"), F.col("predicted").alias("label"))
        else:
            changed = latest.withColumnRenamed("predicted", "before").join(found.withColumnRenamed("predicted", "label"), "doc_id")
            changed = materialize(changed.where("before != label"))
            latest = found
        if step == rounds or changed.isEmpty():
            break
        model = relabelled(model, changed.join(docs.select("doc_id", "terms"), "doc_id"))
    return model, first.withColumnRenamed("predicted", "first_predicted").join(latest, "doc_id")
