"""Naive Bayes jobs over the labelled corpus: split, train, score, predict and evaluate.

Every function takes a Spark session and the folder holding the corpus tables, runs the job on the
whole corpus, and returns the job's result as a DataFrame. Jobs that store outputs write them below
``out`` (by default a fresh folder below the shared checkpoint folder), fail if that folder already
holds them unless ``overwrite=True``, and return what they wrote, read back from storage.

Defaults throughout: the region facet, the seed-42 split at fraction 0.5, line terms,
document-frequency counts, plus-one smoothing with unseen likelihood 1/N, ties to the smallest label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import naive_bayes as nb
from wordloom.operators.documents import document_term_frequencies, top_k_per_group
from wordloom.operators.metrics import accuracy, evaluate
from wordloom.session import materialize
from wordloom.plans.common import (
    DEFAULT_SEED,
    DEFAULT_TRAIN_FRACTION,
    REGION,
    corpus_files,
    facet_listing,
    output_folder,
    split_documents,
)
from wordloom.functions.text import split_hash, split_side
from wordloom.sources.corpus import facet_documents
from wordloom.sources.sinks import (
    load_model,
    save_model,
    write_metrics,
    write_predictions,
    write_split,
)

# Reference SQL (DuckDB) for the split and document-count queries, used by the tests.
TRAIN_TEST_ASSIGNMENT_SQL = """
WITH s AS (SELECT string_split(regexp_replace(regexp_replace(path, '/+$', ''), '^/', ''), '/') AS seg
           FROM corpus_files),
d AS (SELECT seg[-2] || '/' || seg[-1] AS doc_id, seg[-2] AS label FROM s
      WHERE seg[3] = 'region' AND len(seg) >= 2),
h AS (SELECT doc_id, label, ('0x' || substr(md5('42:' || doc_id), 1, 8))::BIGINT AS h FROM d)
SELECT doc_id, label, h, CASE WHEN h < 0.5 * 4294967296 THEN 'train' ELSE 'test' END AS split FROM h
"""
CLASS_DOC_COUNTS_SQL = f"""
SELECT label, count(*)::BIGINT AS n_docs
FROM ({TRAIN_TEST_ASSIGNMENT_SQL}) a WHERE split = 'train' GROUP BY label
"""
CLASS_PRIORS_SQL = f"""
SELECT label, n_docs, (n_docs / sum(n_docs) OVER ())::DOUBLE AS prior FROM ({CLASS_DOC_COUNTS_SQL}) c
"""


# ---------------------------------------------------------------------------------------------
# Split
# ---------------------------------------------------------------------------------------------


def train_test_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Each region document's seeded hash and side: (doc_id, label, h, split). Reads paths only."""
    docs = facet_listing(spark, tables, REGION)
    h = split_hash("doc_id", DEFAULT_SEED)
    return docs.select(
        "doc_id", "label", h.alias("h"), split_side(h, DEFAULT_TRAIN_FRACTION).alias("split")
    )


def corpus_split_job(
    spark: SparkSession, tables: str, out: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Store the region corpus as train and test sets partitioned by split and label.

    The source table is only read. Returns (doc_id, label, doc_name, split, content) as stored.
    """
    docs = facet_documents(corpus_files(spark, tables), REGION)
    h = split_hash("doc_id", DEFAULT_SEED)
    table = docs.select(
        "doc_id", "label", "doc_name", split_side(h, DEFAULT_TRAIN_FRACTION).alias("split"),
        "content",
    )
    path = f"{output_folder(spark, 'corpus_split', out)}/split"
    write_split(table, path, overwrite)
    return spark.read.schema(table.schema).parquet(path).select("doc_id", "label", "doc_name", "split", "content")


# ---------------------------------------------------------------------------------------------
# Training
# ---------------------------------------------------------------------------------------------


def _train_docs(spark: SparkSession, tables: str, facet: str = REGION) -> DataFrame:
    return split_documents(spark, tables, facet).where(F.col("split") == "train")


def train_model(
    spark: SparkSession,
    tables: str,
    weighting: str = "document",
    smoothing: str = "plus_one",
    facet: str = REGION,
) -> nb.NaiveBayesModel:
    """Fit the classifier on the train side of a facet; the counts are computed once and
    checkpointed, so every later step reads them instead of re-tokenizing the corpus."""
    model = nb.fit(_train_docs(spark, tables, facet), weighting=weighting, smoothing=smoothing)
    return materialize_model(model)


def materialize_model(model: nb.NaiveBayesModel) -> nb.NaiveBayesModel:
    """The same model with both count tables computed once and checkpointed."""
    return nb.NaiveBayesModel(
        materialize(model.class_counts), materialize(model.term_counts), model.weighting,
        model.smoothing, model.tokenizer, model.keys,
    )


def class_doc_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Training documents per class (label, n_docs), counted from paths alone."""
    train = train_test_assignment(spark, tables).where(F.col("split") == "train")
    return nb.class_doc_counts(train)


def class_priors(spark: SparkSession, tables: str) -> DataFrame:
    """Unsmoothed prior per class: (label, n_docs, prior)."""
    return nb.class_priors(class_doc_counts(spark, tables))


def model_training_job(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    overwrite: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """Train and store the classifier; returns the stored term counts (label, term, n).

    Stores class counts sorted by label, term counts sorted by label then term, and the settings.
    """
    path = f"{output_folder(spark, 'model_training', out)}/model"
    # The sorted writes store the counts once; training them again is not needed.
    save_model(nb.fit(_train_docs(spark, tables)), path, fmt, overwrite)
    return load_model(spark, path, fmt).term_counts.select("label", "term", "n")


def class_term_occurrence_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Total occurrences of each term over each class's training documents: (label, term, n)."""
    return train_model(spark, tables, weighting="occurrence").term_counts


def class_term_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per class with terms: (label, class_total, class_terms)."""
    return nb.class_term_totals(train_model(spark, tables).term_counts)


def corpus_term_totals(spark: SparkSession, tables: str) -> DataFrame:
    """One row: (total, class_term_pairs, vocabulary) of the trained term counts."""
    return nb.corpus_totals(train_model(spark, tables).term_counts)


def term_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Plus-one likelihood of each seen pair: (label, term, n, likelihood)."""
    return nb.term_likelihoods(train_model(spark, tables))


def term_likelihoods_laplace(spark: SparkSession, tables: str) -> DataFrame:
    """Laplace likelihood of every class over the whole vocabulary: (label, term, n, likelihood)."""
    return nb.laplace_likelihood_table(train_model(spark, tables, smoothing="laplace"))


def top_terms_per_class(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The k terms found in the most training documents of each class: (label, rank, term, n)."""
    counts = train_model(spark, tables).term_counts
    top = top_k_per_group(counts, ["label"], [F.col("n").desc(), F.col("term")], k)
    return top.select("label", F.col("rank").cast("int"), "term", "n")


def discriminative_terms(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """Per class, the k terms (with n >= 2) whose Laplace likelihood most exceeds the rest's.

    ratio = ln(p_in / p_out) with p_in = (n+1)/(N_c+V) and p_out = (m+1)/(M+V), where m and M are the
    term's and the total counts over all other classes.
    """
    counts = train_model(spark, tables).term_counts
    class_totals = nb.class_term_totals(counts)
    term_totals = counts.groupBy("term").agg(F.sum("n").alias("_t"))
    corpus = nb.corpus_totals(counts)
    rows = (
        counts.where(F.col("n") >= 2)
        .join(class_totals, "label")
        .join(term_totals, "term")
    )
    rows = nb.attach_totals(rows, corpus, [])
    v = F.col("vocabulary")
    p_in = (F.col("n") + 1) / (F.col("class_total") + v)
    p_out = (F.col("_t") - F.col("n") + 1) / (F.col("total") - F.col("class_total") + v)
    scored = rows.select("label", "term", "n", F.ln(p_in / p_out).alias("ratio"))
    top = top_k_per_group(scored, ["label"], [F.col("ratio").desc(), F.col("term")], k)
    return top.select("label", F.col("rank").cast("int"), "term", "n", F.round("ratio", 9).alias("ratio"))


# ---------------------------------------------------------------------------------------------
# Scoring and prediction
# ---------------------------------------------------------------------------------------------


def document_class_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score of every test document against every trained class: (doc_id, label, candidate, score)."""
    docs = split_documents(spark, tables)
    model = materialize_model(nb.fit(docs.where(F.col("split") == "train")))
    scores = nb.score_documents(model, docs.where(F.col("split") == "test"))
    return scores.select("doc_id", "label", "candidate", "score")


def score_margin_review(spark: SparkSession, tables: str, threshold: float = 1.0) -> DataFrame:
    """Test documents whose winner beats the runner-up by less than ``threshold``."""
    docs = split_documents(spark, tables)
    model = materialize_model(nb.fit(docs.where(F.col("split") == "train")))
    scores = nb.score_documents(model, docs.where(F.col("split") == "test"))
    return nb.top_two(scores).where(F.col("margin") < threshold).select(
        "doc_id", "label", "predicted", "runner_up",
        "margin",
    )


def unseen_term_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each test document's term occurrences missing from the training vocabulary."""
    docs = split_documents(spark, tables)
    vocab = (
        docs.where(F.col("split") == "train")
        .select(F.explode(F.array_distinct("terms")).alias("term"))
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    test = docs.where(F.col("split") == "test").select("doc_id", "label", "terms")
    tfs = document_term_frequencies(test.select("doc_id", "terms"))
    unseen = (
        tfs.join(vocab, "term", "left")
        .groupBy("doc_id")
        .agg(F.sum(F.when(F.col("_known").isNull(), F.col("tf")).otherwise(0)).alias("unseen"))
    )
    return (
        test.select("doc_id", "label", F.size("terms").cast("bigint").alias("terms"))
        .join(unseen, "doc_id", "left")
        .select(
            "doc_id", "label", "terms",
            F.coalesce("unseen", F.lit(0)).cast("bigint").alias("unseen"),
        )
        .withColumn("rate", F.try_divide(F.col("unseen").cast("double"), F.nullif("terms", F.lit(0))))
    )


def _predict_files(model: nb.NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """Predictions with the file names, which are carried through scoring as a part of the id."""
    named = docs.select(F.struct("doc_id", "doc_name").alias("file"), "label", "terms")
    return nb.predict(model, named, id_col="file").select("label", "doc_id.doc_name", "predicted", "doc_id.doc_id")


def _classify(
    spark: SparkSession,
    tables: str,
    job: str,
    out: str | None,
    overwrite: bool,
    weighting: str = "document",
    smoothing: str = "plus_one",
    facet: str = REGION,
    labels: list[str] | None = None,
) -> tuple[str, DataFrame]:
    """Split, train, store the model, reload it, predict the test side and store predictions.

    Returns the output folder and the stored predictions (doc_id, label, doc_name, predicted).
    """
    folder = output_folder(spark, job, out)
    docs = split_documents(spark, tables, facet)
    if labels is not None:
        docs = docs.where(F.col("label").isin(labels))
    model = nb.fit(docs.where(F.col("split") == "train"), weighting=weighting, smoothing=smoothing)
    save_model(model, f"{folder}/model", "parquet", overwrite)
    stored = load_model(spark, f"{folder}/model")
    predicted = _predict_files(stored, docs.where(F.col("split") == "test"))
    write_predictions(
        predicted.select("label", "doc_name", "predicted", "doc_id"),
        f"{folder}/predictions", overwrite=overwrite,
    )
    stored_predictions = spark.read.parquet(f"{folder}/predictions")
    return folder, stored_predictions


def _with_doc_ids(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        F.concat("label", F.lit("/"), "doc_name").alias("doc_id"), "label", "predicted"
    )


def prediction_job(
    spark: SparkSession, tables: str, out: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Predict every test-side region document with the stored model: (label, doc_name, predicted)."""
    _, preds = _classify(spark, tables, "prediction", out, overwrite)
    return preds.select("label", "doc_name", "predicted")


def classification_job(
    spark: SparkSession, tables: str, out: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Split, train, predict and evaluate; stores split sets, model, predictions and metrics.

    Returns the metrics row: (positive, tp, fp, fn, tn, precision, recall, f1), positive being the
    smallest true label among test documents; no test documents gives no row.
    """
    folder = output_folder(spark, "classification", out)
    corpus_split_job(spark, tables, folder, overwrite)
    _, preds = _classify(spark, tables, "classification", folder, overwrite)
    metrics = evaluate(preds)
    write_metrics(metrics, f"{folder}/metrics", overwrite=overwrite)
    return spark.read.parquet(f"{folder}/metrics")


def _classify_and_evaluate(spark, tables, job, out, overwrite, **kwargs) -> DataFrame:
    folder, preds = _classify(spark, tables, job, out, overwrite, **kwargs)
    write_metrics(evaluate(preds), f"{folder}/metrics", overwrite=overwrite)
    return _with_doc_ids(preds)


def classify_laplace_job(
    spark: SparkSession, tables: str, out: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Classification with Laplace smoothing: (doc_id, label, predicted); stores metrics."""
    return _classify_and_evaluate(spark, tables, "classify_laplace", out, overwrite, smoothing="laplace")


def classify_occurrence_job(
    spark: SparkSession, tables: str, out: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Classification with occurrence counts: (doc_id, label, predicted); stores metrics."""
    return _classify_and_evaluate(
        spark, tables, "classify_occurrence", out, overwrite, weighting="occurrence"
    )


def sector_classification_job(
    spark: SparkSession, tables: str, out: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Classification of the sector facet into sector labels: (doc_id, label, predicted)."""
    return _classify_and_evaluate(spark, tables, "sector_classification", out, overwrite, facet="sector")


def two_class_classification_job(
    spark: SparkSession,
    tables: str,
    classes: tuple[str, str] | None = None,
    out: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Classify between exactly two region classes, from split to metrics.

    By default the two region labels with the most files (ties to the smaller label). Stores the two
    classes' split sets, the model, the predictions and metrics with the smaller label as positive.
    """
    if classes is None:
        top = (
            facet_listing(spark, tables, REGION)
            .where(F.col("label").isNotNull())
            .groupBy("label").count()
            .orderBy(F.col("count").desc(), F.col("label"))
            .limit(2)
            .collect()
        )
        classes = tuple(r["label"] for r in top)
    labels = sorted(classes)
    folder = output_folder(spark, "two_class_classification", out)
    files = facet_documents(corpus_files(spark, tables), REGION).where(F.col("label").isin(labels))
    h = split_hash("doc_id", DEFAULT_SEED)
    write_split(
        files.select(
            "doc_id", "label", "doc_name", split_side(h, DEFAULT_TRAIN_FRACTION).alias("split"), "content"
        ),
        f"{folder}/split", overwrite,
    )
    _, preds = _classify(spark, tables, "two_class", folder, overwrite, labels=labels)
    positive = labels[0] if labels else None
    write_metrics(evaluate(preds, positive=positive), f"{folder}/metrics", overwrite=overwrite)
    return _with_doc_ids(preds)


def deduplicated_training_job(
    spark: SparkSession, tables: str, out: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Train on one copy of each (body, label) and classify the test side: (doc_id, label, predicted).

    Among training documents of one label with byte-identical bodies, only the smallest doc_id is
    used. Copies are found by a digest of the body; only the digest and the id are shuffled.
    """
    folder = output_folder(spark, "deduplicated_training", out)
    docs = split_documents(spark, tables)
    train = docs.where(F.col("split") == "train")
    keep = train.groupBy("label", "digest").agg(F.min("doc_id").alias("doc_id"))
    train = train.join(keep.select("doc_id"), "doc_id", "left_semi")
    model = nb.fit(train)
    save_model(model, f"{folder}/model", "parquet", overwrite)
    stored = load_model(spark, f"{folder}/model")
    predicted = _predict_files(stored, docs.where(F.col("split") == "test"))
    write_predictions(
        predicted.select("label", "doc_name", "predicted", "doc_id"), f"{folder}/predictions",
        overwrite=overwrite,
    )
    return _with_doc_ids(spark.read.parquet(f"{folder}/predictions"))


# ---------------------------------------------------------------------------------------------
# Model comparison experiments
# ---------------------------------------------------------------------------------------------


def mode_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy of the four weighting x smoothing combinations on the same split.

    The weightings are two keys of one model, so one pass trains both, and one more for each smoothing
    scores the test documents with both.
    """
    weightings = F.explode(F.array(*map(F.lit, nb.WEIGHTINGS))).alias("weighting")
    docs = split_documents(spark, tables)
    # Counting each term of a document once makes occurrences documents.
    terms = F.when(F.col("weighting") == "document", F.array_distinct("terms")).otherwise(F.col("terms"))
    train = docs.where(F.col("split") == "train").select("*", weightings).withColumn("terms", terms)
    model = materialize_model(nb.fit(train, weighting="occurrence", keys=["weighting"]))
    both = F.array(*[F.struct(F.lit(name).alias("weighting")) for name in nb.WEIGHTINGS])
    test = docs.where(F.col("split") == "test").withColumn("weightings", both)
    found = None
    for smoothing in nb.SMOOTHINGS:
        result = accuracy(nb.predict(model.with_smoothing(smoothing), test, models_col="weightings"), ["weighting"])
        rows = spark.range(1).select(weightings).join(result, "weighting", "left").select(
            "weighting", F.lit(smoothing).alias("smoothing"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("test_docs", "correct")], "accuracy")
        found = rows if found is None else found.unionByName(rows)
    return found


def cross_validation_accuracy(spark: SparkSession, tables: str, folds: int = 5) -> DataFrame:
    """k-fold cross-validated accuracy: (fold, test_docs, correct, accuracy).

    fold = seeded hash mod k. One counting pass trains the k models, each on the documents of the other folds.
    """
    docs = split_documents(spark, tables).withColumn("fold", (F.col("h") % folds).cast("int"))
    model = materialize_model(nb.fit_subsets(docs, "fold", {fold: F.col("fold") != fold for fold in range(folds)}))
    preds = nb.predict(model, docs.select("fold", "doc_id", "label", "terms"))
    acc = accuracy(preds, ["fold"])
    all_folds = spark.range(folds).select(F.col("id").cast("int").alias("fold"))
    return all_folds.join(acc, "fold", "left").select(
        "fold",
        F.coalesce("test_docs", F.lit(0)).cast("bigint").alias("test_docs"),
        F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
        "accuracy",
    )


def learning_curve(spark: SparkSession, tables: str, steps: int = 10) -> DataFrame:
    """Accuracy as the training share grows from 1/steps to (steps-1)/steps, on a fixed hold-out.

    u = h / 2^32. The hold-out is u >= (steps-1)/steps; the model for fraction f trains on u < f.
    Documents are counted once per band of u, and each fraction's model sums the bands below it.
    """
    docs = split_documents(spark, tables)
    scale = 4294967296.0
    fractions = [k / steps for k in range(1, steps)]
    # band = the first step k whose fraction exceeds u; documents in band k train every model k..
    band = F.lit(steps)
    for k in reversed(range(1, steps)):
        band = F.when(F.col("h") < F.lit(fractions[k - 1] * scale), F.lit(k)).otherwise(band)
    docs = docs.withColumn("band", band)
    train = docs.where(F.col("band") < steps)
    per_band = nb.fit(train, keys=["band"])

    def cumulative(counts: DataFrame, value: str, by: list[str]) -> DataFrame:
        exploded = counts.select(
            *by, value, F.explode(F.sequence(F.col("band"), F.lit(steps - 1))).alias("step")
        )
        return exploded.groupBy("step", *by).agg(F.sum(value).cast("bigint").alias(value))

    model = materialize_model(nb.NaiveBayesModel(
        cumulative(per_band.class_counts, "n_docs", ["label"]),
        cumulative(per_band.term_counts, "n", ["label", "term"]),
        keys=("step",),
    ))
    holdout = docs.where(F.col("h") >= F.lit(fractions[-1] * scale)).select("doc_id", "label", "terms")
    every_step = F.array(*[F.struct(F.lit(step).alias("step")) for step in range(1, steps)])
    preds = nb.predict(model, holdout.withColumn("steps", every_step), models_col="steps")
    acc = accuracy(preds, ["step"])
    train_docs = per_band.class_counts.groupBy("band").agg(F.sum("n_docs").alias("_n")).select(
        F.explode(F.sequence(F.col("band"), F.lit(steps - 1))).alias("step"), "_n"
    ).groupBy("step").agg(F.sum("_n").cast("bigint").alias("train_docs"))
    all_steps = spark.range(1, steps).select(F.col("id").cast("int").alias("step"))
    return (
        all_steps.join(train_docs, "step", "left")
        .join(acc, "step", "left")
        .select(
            (F.col("step") / F.lit(float(steps))).alias("fraction"),
            F.coalesce("train_docs", F.lit(0)).cast("bigint").alias("train_docs"),
            F.coalesce("test_docs", F.lit(0)).cast("bigint").alias("test_docs"),
            F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
            "accuracy",
        )
    )


def split_seed_stability(spark: SparkSession, tables: str, seeds: int = 10) -> DataFrame:
    """Accuracy over seeds 1..seeds of the md5 split at fraction 0.5: (seed, test_docs, correct, accuracy).

    All seeds train and score in one plan, keyed by seed; a document moves once for all of them.
    """
    docs = split_documents(spark, tables)
    sides = {seed: split_side(split_hash("doc_id", seed), DEFAULT_TRAIN_FRACTION) for seed in range(1, seeds + 1)}
    model = materialize_model(nb.fit_subsets(docs, "seed", {seed: side == "train" for seed, side in sides.items()}))
    tested = F.array_compact(F.array(*[F.when(side == "test", F.struct(F.lit(seed).alias("seed"))) for seed, side in sides.items()]))
    preds = nb.predict(model, docs.withColumn("seeds", tested), models_col="seeds")
    acc = accuracy(preds, ["seed"])
    all_seeds = spark.range(1, seeds + 1).select(F.col("id").cast("int").alias("seed"))
    return all_seeds.join(acc, "seed", "left").select(
        "seed",
        F.coalesce("test_docs", F.lit(0)).cast("bigint").alias("test_docs"),
        F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
        "accuracy",
    )
