"""Multinomial Naive Bayes over term counts, as DataFrame operators.

A model is two count tables, never probabilities:

- class counts ``(label, n_docs)``: D_c, training documents per class (empty documents count);
- term counts ``(label, term, n)``: n(c,t), by default the number of training documents of class c
  that contain t (``weighting="document"``), or its total occurrences (``weighting="occurrence"``).

From them, N_c = sum of n(c,t) over t, N = sum of N_c and V = number of distinct terms. A document d
scores, for each class c, ``ln prior(c) + sum over the term occurrences t of d of ln L(c,t)`` with

- ``smoothing="plus_one"`` (default): L = (n+1)/N_c for a pair seen in training, 1/N otherwise;
- ``smoothing="laplace"``: L = (n+1)/(N_c+V) for every pair.

The prediction is the best-scoring class, ties going to the smallest label.

Scoring is sparse. With u_c the likelihood of an unseen pair,
``score(d,c) = ln prior(c) + |d| ln u_c + sum over t seen in c of tf(d,t) (ln L(c,t) - ln u_c)``,
so only the terms of a document that the model knows are looked up. Documents are dealt into blocks of
bounded size, and each block gets the part of the model that its terms need. What is shuffled grows with the
documents, not with documents times classes, and no task holds the whole model. A model that fits is sent to
every task when the parts are made (see ``join_by_size``).

Every operator accepts ``keys``: extra columns that identify independent models (cross-validation
folds, split seeds, training fractions). One pass then trains and scores all of them together, with
each aggregation and join keyed by them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordloom.operators.joins import join_by_size
from wordloom.session import materialize

WEIGHTINGS = ("document", "occurrence")
SMOOTHINGS = ("plus_one", "laplace")
# Scores are compared after rounding to this many decimals: logarithms of equal products can differ
# in their last bits, and such a tie still goes to the smallest label.
TIE_DECIMALS = 9
# Fractions of summed weights are counted in units of 1 / SUM_UNITS.
SUM_UNITS = 10**11
# Terms, and scores of a document and class, that a block of documents has at most on average.
BLOCK_WORK = 4_000_000
# Below this a block isn't worth a task of its own.
LEAST_WORK = 50_000
# Weights that are summed at once, few enough for a processor's cache.
CHUNK_WORK = 200_000


@dataclass
class NaiveBayesModel:
    """Fitted counts and the settings that turn them into likelihoods."""

    class_counts: DataFrame  # *keys, label, n_docs
    term_counts: DataFrame  # *keys, label, term, n
    weighting: str = "document"
    smoothing: str = "plus_one"
    tokenizer: str = "lines"
    keys: tuple[str, ...] = field(default_factory=tuple)

    def with_smoothing(self, smoothing: str) -> NaiveBayesModel:
        _check(smoothing, SMOOTHINGS, "smoothing")
        return NaiveBayesModel(
            self.class_counts, self.term_counts, self.weighting, smoothing, self.tokenizer, self.keys
        )


def _check(value: str, allowed: Sequence[str], name: str) -> None:
    if value not in allowed:
        raise ValueError(f"unknown {name} {value!r}; use one of {list(allowed)}")


# ---------------------------------------------------------------------------------------------
# Training
# ---------------------------------------------------------------------------------------------


def class_doc_counts(docs: DataFrame, keys: Sequence[str] = (), label_col: str = "label") -> DataFrame:
    """D_c: labelled documents per class. Rows with a null label are left out."""
    return (
        docs.where(F.col(label_col).isNotNull())
        .groupBy(*keys, F.col(label_col).alias("label"))
        .agg(F.count(F.lit(1)).alias("n_docs"))
    )


def class_term_counts(
    docs: DataFrame,
    weighting: str = "document",
    keys: Sequence[str] = (),
    label_col: str = "label",
    terms_col: str = "terms",
) -> DataFrame:
    """n(c,t) from documents with a term array.

    ``"document"`` counts the documents of c containing t (a term repeated inside one document counts
    once); ``"occurrence"`` counts every occurrence. The aggregation combines partially before the
    shuffle, so a hot (class, term) pair shuffles one row per task, not one per document.
    """
    _check(weighting, WEIGHTINGS, "weighting")
    terms = F.col(terms_col)
    per_doc = F.array_distinct(terms) if weighting == "document" else terms
    exploded = docs.where(F.col(label_col).isNotNull()).select(
        *keys, F.col(label_col).alias("label"), F.explode(per_doc).alias("term")
    )
    return exploded.groupBy(*keys, "label", "term").agg(F.count(F.lit(1)).alias("n"))


def fit(
    docs: DataFrame,
    *,
    weighting: str = "document",
    smoothing: str = "plus_one",
    tokenizer: str = "lines",
    keys: Sequence[str] = (),
    label_col: str = "label",
    terms_col: str = "terms",
) -> NaiveBayesModel:
    """Count classes and terms of labelled, tokenized training documents.

    ``docs`` needs the label column and an array column of terms (see ``wordloom.functions.tokenize``).
    Nothing is computed until the model is used or stored.
    """
    _check(smoothing, SMOOTHINGS, "smoothing")
    return NaiveBayesModel(
        class_doc_counts(docs, keys, label_col),
        class_term_counts(docs, weighting, keys, label_col, terms_col),
        weighting,
        smoothing,
        tokenizer,
        tuple(keys),
    )


def fit_subsets(docs: DataFrame, key: str, subsets: Mapping[int, Column]) -> NaiveBayesModel:
    """Models of overlapping sets of documents, keyed by ``key``; a condition for each value says which documents it holds.

    Terms are counted for all sets at once, so a class and term is shuffled as one row, not one for each set.
    """

    def counted(rows: DataFrame, by: list[str], name: str) -> DataFrame:
        sums = rows.groupBy(*by).agg(*[F.sum(f"_in_{value}").alias(f"_in_{value}") for value in subsets])
        each = F.array(*[F.struct(F.lit(value).alias(key), F.col(f"_in_{value}").alias(name)) for value in subsets])
        return sums.select(F.inline(each), *by).where(F.col(name) > 0).select(key, *by, name)

    held = [F.coalesce(holds, F.lit(False)).cast("bigint").alias(f"_in_{value}") for value, holds in subsets.items()]
    rows = docs.where(F.col("label").isNotNull()).select("label", "terms", *held)
    terms = rows.withColumn("term", F.explode(F.array_distinct("terms")))
    return NaiveBayesModel(counted(rows, ["label"], "n_docs"), counted(terms, ["label", "term"], "n"), keys=(key,))


def merged(old: NaiveBayesModel, new: NaiveBayesModel) -> NaiveBayesModel:
    """The model of both models' training documents, with the settings of ``old``."""
    keys = list(old.keys)
    return NaiveBayesModel(
        old.class_counts.unionByName(new.class_counts)
        .groupBy(*keys, "label").agg(F.sum("n_docs").cast("bigint").alias("n_docs")),
        old.term_counts.unionByName(new.term_counts)
        .groupBy(*keys, "label", "term").agg(F.sum("n").cast("bigint").alias("n")),
        old.weighting, old.smoothing, old.tokenizer, old.keys,
    )


# ---------------------------------------------------------------------------------------------
# Model statistics
# ---------------------------------------------------------------------------------------------


def class_priors(class_counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """prior(c) = D_c / sum of D, unsmoothed: (keys, label, n_docs, prior)."""
    totals = class_counts.groupBy(*keys).agg(F.sum("n_docs").alias("_all_docs"))
    return attach_totals(class_counts, totals, keys).select(
        *keys, "label", "n_docs", (F.col("n_docs") / F.col("_all_docs")).alias("prior")
    )


def class_term_totals(term_counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """N_c and the number of distinct terms per class: (keys, label, class_total, class_terms)."""
    return term_counts.groupBy(*keys, "label").agg(
        F.sum("n").cast("bigint").alias("class_total"),
        F.count(F.lit(1)).alias("class_terms"),
    )


def corpus_totals(term_counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """N, the number of (class, term) pairs and V: (keys, total, class_term_pairs, vocabulary).

    Without keys the result is exactly one row, with zeros when there are no term counts.
    """
    return term_counts.groupBy(*keys).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("class_term_pairs"),
        F.count_distinct("term").alias("vocabulary"),
    )


def attach_totals(
    left: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Attach a totals table holding one row per model key.

    With keys, the totals are a handful of rows (one per model) and are broadcast. Without keys they
    are a single row: it is computed once and attached as literals, so no join is planned and the
    totals are not recomputed for each column.
    """
    if keys:
        return left.join(F.broadcast(totals), list(keys), how)
    rows = totals.limit(2).collect()
    if len(rows) != 1:
        raise ValueError("a totals table without keys must hold exactly one row")
    fields = {f.name: f.dataType for f in totals.schema.fields}
    return left.select(
        "*", *[F.lit(rows[0][c]).cast(fields[c]).alias(c) for c in totals.columns]
    )


def attach_class_list(left: DataFrame, classes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``c``, a struct of a class's columns, with one row for every class of the row's model.

    For results that list every class by definition.
    """
    rest = [c for c in classes.columns if c not in keys]
    lists = classes.groupBy(*keys).agg(F.collect_list(F.struct(*rest)).alias("_classes"))
    if keys:
        listed = left.join(lists, list(keys))
    else:
        listed = left.withColumn("_classes", lists.scalar())
    return listed.select(*left.columns, F.explode("_classes").alias("c"))


def term_likelihoods(model: NaiveBayesModel) -> DataFrame:
    """Likelihood of every seen (class, term) pair: (keys, label, term, n, likelihood).

    plus_one: (n+1)/N_c, which need not sum to 1 and may exceed 1. laplace: (n+1)/(N_c+V).
    """
    keys = list(model.keys)
    totals = materialize(class_term_totals(model.term_counts, keys))
    with_totals = join_by_size(model.term_counts, totals, keys + ["label"])
    if model.smoothing == "plus_one":
        denom = F.col("class_total")
    else:
        with_totals = attach_totals(with_totals, corpus_totals(model.term_counts, keys), keys)
        denom = F.col("class_total") + F.col("vocabulary")
    return with_totals.select(
        *keys, "label", "term", "n", ((F.col("n") + 1) / denom).alias("likelihood")
    )


def laplace_likelihood_table(model: NaiveBayesModel) -> DataFrame:
    """Laplace likelihood of every class over the whole training vocabulary.

    One row per (class with training documents, vocabulary term): n (0 when unseen) and
    (n+1)/(N_c+V). The result is classes x vocabulary by definition; the vocabulary stays distributed.
    """
    keys = list(model.keys)
    vocab = model.term_counts.select(*keys, "term").distinct()
    totals = class_term_totals(model.term_counts, keys)
    v = corpus_totals(model.term_counts, keys).select(*keys, "vocabulary")
    class_params = attach_totals(
        model.class_counts.select(*keys, "label").join(totals, keys + ["label"], "left"), v, keys
    ).select(
        *keys, "label",
        (F.coalesce("class_total", F.lit(0)) + F.col("vocabulary")).alias("denom"),
    )
    grid = attach_class_list(vocab, class_params, keys).select(
        *keys, "term", F.col("c.label").alias("label"), F.col("c.denom").alias("_denom")
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return grid.join(model.term_counts, keys + ["label", "term"], "left").select(
        *keys, "label", "term", n.alias("n"), ((n + 1) / F.col("_denom")).alias("likelihood")
    )


# ---------------------------------------------------------------------------------------------
# Scoring
# ---------------------------------------------------------------------------------------------


def _class_lists(model: NaiveBayesModel) -> DataFrame:
    """One stored row per model, ``classes``: label, ln prior, ln u_c (the unseen likelihood) and ln of the seen denominator.

    Sorted by label. Without any training term ln u_c is 0, so that priors alone decide.
    """
    keys = list(model.keys)
    priors = class_priors(model.class_counts, keys)
    totals = class_term_totals(model.term_counts, keys)
    corpus = corpus_totals(model.term_counts, keys)
    params = attach_totals(priors.join(totals, keys + ["label"], "left"), corpus, keys)
    n_c = F.coalesce(F.col("class_total"), F.lit(0))
    if model.smoothing == "plus_one":
        log_u = -F.ln(F.col("total"))
        log_denom = F.ln(n_c)
    else:
        log_u = -F.ln(n_c + F.col("vocabulary"))
        log_denom = F.ln(n_c + F.col("vocabulary"))
    described = F.struct(
        F.col("label").alias("candidate"),
        F.ln("prior").alias("log_prior"),
        F.coalesce(log_u, F.lit(0.0)).alias("log_u"),
        log_denom.alias("log_denom"),
    )
    return materialize(
        params.where(F.ln("prior").isNotNull()).groupBy(*keys).agg(F.array_sort(F.collect_list(described)).alias("classes"))
    )


def _known_terms(model: NaiveBayesModel, lists: DataFrame) -> DataFrame:
    """One row per (keys, term): ``places`` of the classes that saw the term in the model's list, and their ``counts`` n(c,t)."""
    keys = list(model.keys)
    classes = lists.select(*keys, F.posexplode("classes").alias("place", "c")).select(*keys, F.col("c.candidate").alias("label"), "place")
    known = join_by_size(model.term_counts, classes, keys + ["label"]).groupBy(*keys, "term").agg(F.collect_list(F.struct("place", "n")).alias("known"))
    return known.select(*keys, "term", F.col("known.place").alias("places"), F.col("known.n").alias("counts"))


def _dealt(docs: DataFrame, keys: Sequence[str], classes: int) -> tuple[DataFrame, int]:
    """Documents with ``_block``, a part of those with the same ``keys`` that one task can hold, and the number of blocks.

    Rows that repeat an id and label have the same ``_hash`` and so the same block.
    """
    terms = F.sum(F.greatest(F.size("terms"), F.lit(0)))
    work = docs.groupBy(*keys).agg((terms + F.count(F.lit(1)) * classes).alias("work"))
    most, total, groups = work.agg(*[F.coalesce(c, F.lit(0)) for c in (F.max("work"), F.sum("work"), F.count(F.lit(1)))]).first()
    useful = min(total // LEAST_WORK, docs.sparkSession.sparkContext.defaultParallelism)
    blocks = 1 + max(most // BLOCK_WORK, useful // max(groups, 1))
    own = F.xxhash64("doc_id", "label")
    return docs.select("*", own.alias("_hash"), F.pmod(own, F.lit(blocks)).alias("_block")), blocks


def _repeats(docs: pa.Table) -> np.ndarray:
    """A number for every row, the same for rows that repeat an id and label."""
    if len(np.unique(docs["_hash"].to_numpy())) == len(docs):
        return np.arange(len(docs))
    seen: dict[str, int] = {}
    return np.array([seen.setdefault(repr(row), len(seen)) for row in docs.select(["doc_id", "label"]).to_pylist()])


def _block_scores(docs: pa.Table, model: pa.Table, together: bool) -> Iterator[tuple[int, np.ndarray]]:
    """Scores of a block's documents for all classes, some documents at a time: (first document, documents x classes).

    ``together`` takes rows that repeat an id and label as one document, numbered as in ``_repeats``.
    """
    lists = docs["terms"].combine_chunks()
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    owner = _repeats(docs) if together else np.arange(len(docs))
    times, total = np.bincount(owner), np.bincount(owner, lengths)
    classes = model.filter(pc.is_valid(model["classes"]))["classes"].combine_chunks().flatten()
    log_prior, log_u, log_denom = (classes.field(name).to_numpy(zero_copy_only=False) for name in ("log_prior", "log_u", "log_denom"))

    weights = model.filter(pc.is_valid(model["term"]))
    place, n_seen = (weights[name].combine_chunks().flatten().to_numpy(zero_copy_only=False) for name in ("places", "counts"))
    # ln L(c,t) - ln u_c as its whole part and its fraction in units of 1 / SUM_UNITS. Sums of those don't depend
    # on the order, so classes with the same weights tie exactly.
    weight = np.log(n_seen + 1.0) - log_denom[place] - log_u[place]
    whole = np.floor(weight)
    fraction = np.round((weight - whole) * SUM_UNITS)
    sizes = pc.list_value_length(weights["places"].combine_chunks()).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    term = pc.fill_null(pc.index_in(lists.flatten(), value_set=weights["term"].combine_chunks()), -1).to_numpy(zero_copy_only=False)
    held = term >= 0
    # Each different term of a document is looked at once, with its number of occurrences.
    pairs, tf = np.unique(np.repeat(owner, lengths)[held] * max(len(weights), 1) + term[held], return_counts=True)
    doc, term = np.divmod(pairs, max(len(weights), 1))
    tf = tf.astype(np.float64)

    work = np.cumsum(np.bincount(doc, sizes[term], len(times)) + len(classes)) // CHUNK_WORK
    firsts = np.flatnonzero(np.diff(work, prepend=-1))
    for first, end in zip(firsts, [*firsts[1:], len(times)]):
        part = slice(*np.searchsorted(doc, [first, end]))
        n = sizes[term[part]]
        at = np.repeat(starts[term[part]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        cell = np.repeat(doc[part] - first, n) * len(classes) + place[at]
        often = np.repeat(tf[part], n)
        summed = [np.bincount(cell, values[at] * often, (end - first) * len(classes)).reshape(-1, len(classes)) for values in (whole, fraction)]
        base = times[first:end, None] * log_prior + total[first:end, None] * log_u
        yield first, base + (summed[0] + summed[1] / SUM_UNITS)


def _every_class(docs: pa.Table, model: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, class and score for each document and class; repeated rows are one document."""
    rows = np.unique(_repeats(docs), return_index=True)[1]
    scores = np.concatenate([part for _, part in _block_scores(docs, model, together=True)])
    n = scores.shape[1]
    return np.repeat(rows, n), np.tile(np.arange(n), len(rows)), scores.ravel()


def _best_class(docs: pa.Table, model: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, class and score of each document's best class; of repeated rows the best one counts."""
    found = []
    for _, scores in _block_scores(docs, model, together=False):
        ranked = np.round(scores, TIE_DECIMALS)
        best = ranked.argmax(axis=1)
        each = np.arange(len(best))
        found.append((best, ranked[each, best], scores[each, best]))
    best, ranked, score = map(np.concatenate, zip(*found))
    owner = _repeats(docs)
    order = np.lexsort((best, -ranked, owner))
    rows = order[np.flatnonzero(np.diff(owner[order], prepend=-1))]
    return rows, best[rows], score[rows]


def _with_values(rows: pa.Table | pa.StructArray, values: dict) -> np.ndarray:
    """Places of the rows whose fields have the given values."""
    found = np.ones(len(rows), dtype=bool)
    for name, value in values.items():
        column = rows[name] if isinstance(rows, pa.Table) else rows.field(name)
        found &= pc.fill_null(pc.equal(column, pa.scalar(value, column.type)), False).to_numpy(zero_copy_only=False)
    return np.flatnonzero(found)


def _each_model(docs: pa.Table, model: pa.Table, keys: Sequence[str]) -> Iterator[tuple[pa.Table, pa.Table]]:
    """For each model its documents, with the model's keys as columns, and its part of ``model``."""
    if "models" not in docs.column_names:
        yield docs, model
        return
    lists = docs["models"].combine_chunks()
    owner, wanted = pc.list_parent_indices(lists), lists.flatten()
    for values in model.filter(pc.is_valid(model["classes"])).select(keys).to_pylist():
        own = docs.drop_columns("models").take(owner.take(pa.array(_with_values(wanted, values))))
        for name, value in values.items():
            own = own.append_column(name, pa.repeat(pa.scalar(value, model.schema.field(name).type), len(own)))
        yield own, model.take(pa.array(_with_values(model, values)))


def _score(model: NaiveBayesModel, docs: DataFrame, choose: Callable, candidate: str) -> DataFrame:
    """What ``choose`` finds for the documents (doc_id, label, terms and keys or ``models``): (keys, doc_id, label, candidate, score).

    Documents are dealt into blocks, and each block meets the terms of the model that occur in it. So a
    document moves once, for however many models, and neither its terms nor its scores are ever rows of their own.
    """
    keys = list(model.keys)
    own_keys = [] if "models" in docs.columns else keys
    lists = _class_lists(model)
    dealt, blocks = _dealt(docs, own_keys, lists.agg(F.coalesce(F.max(F.size("classes")), F.lit(0))).first()[0])
    known = materialize(_known_terms(model, lists))
    wanted = dealt.select(*own_keys, "_block", F.explode("terms").alias("term")).distinct()
    row_bytes = F.octet_length("term") + 12 * F.size("places") + 100
    met = join_by_size(wanted, known, [*own_keys, "term"], row_bytes=row_bytes).select(*keys, "_block", "term", "places", "counts")
    numbers = F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))
    every = lists.select(*keys, F.explode(numbers).alias("_block"), "classes")
    key_columns = docs.select(own_keys) if own_keys else lists.select(keys)
    schema = StructType([*key_columns.schema, *docs.select("doc_id", "label", F.lit("").alias(candidate), F.lit(0.0).alias("score")).schema])

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [pa.table({name: pa.array([], kind) for name, kind in zip(schema.names, to_arrow_schema(schema).types)})]
        for own, part in _each_model(left, right, keys):
            classes = part.filter(pc.is_valid(part["classes"]))["classes"].combine_chunks().flatten()
            if len(own) and len(classes):
                rows, best, scores = choose(own, part)
                found.append(own.select([*keys, "doc_id", "label"]).take(rows).append_column(
                    candidate, classes.field("candidate").take(pa.array(best))).append_column("score", pa.array(scores)))
        return pa.concat_tables(found[1:], promote_options="permissive") if len(found) > 1 else found[0]

    group = [*own_keys, "_block"]
    parts = met.unionByName(every, allowMissingColumns=True).withColumnsRenamed({name: f"_of{name}" for name in group})
    return dealt.groupBy(*group).cogroup(parts.groupBy(*[f"_of{name}" for name in group])).applyInArrow(score, schema)


def score_documents(
    model: NaiveBayesModel,
    docs: DataFrame,
    id_col: str = "doc_id",
    label_col: str = "label",
    terms_col: str = "terms",
) -> DataFrame:
    """Score every document against every class of its model.

    ``docs`` holds the model keys, an id, the true label (may be null) and a term array. Returns
    ``(keys, doc_id, label, candidate, score)``. Empty documents score their log prior; terms no class
    knows add ln u_c to every class. ``predict`` does not need this full listing.
    """
    return _score(model, _named(model, docs, id_col, label_col, terms_col), _every_class, "candidate")


def _named(model: NaiveBayesModel, docs: DataFrame, id_col: str, label_col: str, terms_col: str, models_col: str | None = None) -> DataFrame:
    return docs.select(
        *([F.col(models_col).alias("models")] if models_col else model.keys),
        F.col(id_col).alias("doc_id"), F.col(label_col).alias("label"), F.col(terms_col).alias("terms"),
    )


def best_class(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The top-scoring candidate per document, ties to the smallest label.

    Returns ``(keys, doc_id, label, predicted, score)``. An aggregate rather than a window, so it
    combines partially and a document's rows never need sorting.
    """
    order = F.struct(-F.round("score", TIE_DECIMALS), F.col("candidate"))
    best = scores.groupBy(*keys, "doc_id", "label").agg(
        F.min_by(F.struct("candidate", "score"), order).alias("best")
    )
    return best.select(
        *keys, "doc_id", "label", F.col("best.candidate").alias("predicted"),
        F.col("best.score").alias("score"),
    )


def predict(
    model: NaiveBayesModel,
    docs: DataFrame,
    id_col: str = "doc_id",
    label_col: str = "label",
    terms_col: str = "terms",
    models_col: str | None = None,
) -> DataFrame:
    """Predicted class per document: ``(keys, doc_id, label, predicted, score)``.

    Rows that repeat an id and label give one prediction, the best-scoring one. A document that several
    models score is one row with ``models_col``, an array of structs of the model keys, in place of the keys.
    """
    return _score(model, _named(model, docs, id_col, label_col, terms_col, models_col), _best_class, "predicted")


def top_two(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Best and runner-up candidate per document with at least two candidates.

    Returns ``(keys, doc_id, label, predicted, runner_up, margin)``; margin = best - runner-up >= 0.
    """
    key = F.struct(-F.round("score", TIE_DECIMALS), F.col("candidate"))
    ranked = scores.groupBy(*keys, "doc_id", "label").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.struct("candidate", "score"), key).alias("best"),
        F.min(key).alias("_best_key"),
        F.collect_list(F.struct(key.alias("k"), "candidate", "score")).alias("_all"),
    )
    # A document has at most one row per class, so its candidate list is bounded by the class count.
    runner = F.array_min(
        F.filter("_all", lambda x: x["k"] != F.col("_best_key"))
    )
    return ranked.where(F.col("_n") >= 2).select(
        *keys,
        "doc_id",
        "label",
        F.col("best.candidate").alias("predicted"),
        runner["candidate"].alias("runner_up"),
        (F.col("best.score") - runner["score"]).alias("margin"),
    )
