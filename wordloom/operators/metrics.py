"""Evaluation of predictions ``(label, predicted)``: confusion counts and per-class metrics.

All metrics are grouped aggregates with ``count_if``, so they combine partially on every task and
only one row per group reaches the final stage. An undefined ratio (zero denominator) is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double"))


def precision_recall_f1(tp: Column, fp: Column, fn: Column) -> list[Column]:
    """precision = tp/(tp+fp), recall = tp/(tp+fn), f1 = 2PR/(P+R); null on a zero denominator."""
    p = _ratio(tp, tp + fp)
    r = _ratio(tp, tp + fn)
    f1 = F.try_divide(2 * p * r, F.nullif(p + r, F.lit(0.0)))
    return [p.alias("precision"), r.alias("recall"), f1.alias("f1")]


def confusion_counts(
    predictions: DataFrame,
    keys: Sequence[str] = (),
    positive: str | None = None,
    label_col: str = "label",
    predicted_col: str = "predicted",
) -> DataFrame:
    """One-against-rest confusion counts per group: (keys, positive, tp, fp, fn, tn).

    The positive class is ``positive`` or, by default, the smallest true label of the group (by code
    point). Confusing two negative classes is a true negative. A missing prediction counts as wrong.
    Rows with a null true label are left out; a group without rows gives no row.
    """
    rows = predictions.where(F.col(label_col).isNotNull())
    label, pred = F.col(label_col), F.col(predicted_col)
    if positive is None:
        firsts = rows.groupBy(*keys).agg(F.min(label_col).alias("positive"))
        if keys:
            rows = rows.join(F.broadcast(firsts), list(keys))
        else:
            rows = rows.select("*", firsts.select("positive").scalar().alias("positive"))
    else:
        rows = rows.withColumn("positive", F.lit(positive))
    pos = F.col("positive")
    is_pos_label = label == pos
    is_pos_pred = F.coalesce((pred == pos) & (pred != ""), F.lit(False))
    return rows.groupBy(*keys, "positive").agg(
        F.count_if(is_pos_label & is_pos_pred).alias("tp"),
        F.count_if(~is_pos_label & is_pos_pred).alias("fp"),
        F.count_if(is_pos_label & ~is_pos_pred).alias("fn"),
        F.count_if(~is_pos_label & ~is_pos_pred).alias("tn"),
    )


def evaluate(
    predictions: DataFrame,
    keys: Sequence[str] = (),
    positive: str | None = None,
    label_col: str = "label",
    predicted_col: str = "predicted",
) -> DataFrame:
    """Confusion counts plus precision, recall and F1 for the positive class."""
    counts = confusion_counts(predictions, keys, positive, label_col, predicted_col)
    return counts.select(
        *keys, "positive", "tp", "fp", "fn", "tn",
        *precision_recall_f1(F.col("tp"), F.col("fp"), F.col("fn")),
    )


def confusion_matrix(
    predictions: DataFrame,
    keys: Sequence[str] = (),
    label_col: str = "label",
    predicted_col: str = "predicted",
) -> DataFrame:
    """Count of every (true, predicted) pair that occurs: (keys, label, predicted, n)."""
    return predictions.groupBy(*keys, label_col, predicted_col).agg(F.count(F.lit(1)).alias("n"))


def per_class_metrics(
    predictions: DataFrame,
    keys: Sequence[str] = (),
    label_col: str = "label",
    predicted_col: str = "predicted",
) -> DataFrame:
    """Precision, recall and F1 of every class one against the rest.

    Classes are those occurring as a true label or a non-empty predicted label. Built from the
    confusion matrix (one row per occurring pair), so each prediction is read once:
    tp(c) = n(c,c), fn(c) = row total - tp, fp(c) = column total - tp.
    """
    m = confusion_matrix(predictions, keys, label_col, predicted_col)
    by_label = m.groupBy(*keys, F.col(label_col).alias("class_label")).agg(
        F.sum("n").alias("_row"),
        F.sum(F.when((F.col(label_col) == F.col(predicted_col)) & (F.col(predicted_col) != ""), F.col("n")).otherwise(0)).alias("_tp"),
    )
    by_pred = (
        m.where(F.col(predicted_col).isNotNull() & (F.col(predicted_col) != ""))
        .groupBy(*keys, F.col(predicted_col).alias("class_label"))
        .agg(F.sum("n").alias("_col"))
    )
    joined = by_label.join(by_pred, [*keys, "class_label"], "full")
    tp = F.coalesce("_tp", F.lit(0)).cast("bigint")
    fn = (F.coalesce("_row", F.lit(0)) - tp).cast("bigint")
    fp = (F.coalesce("_col", F.lit(0)) - tp).cast("bigint")
    return joined.select(
        *keys, "class_label", (tp + fn).alias("support"), tp.alias("tp"), fp.alias("fp"),
        fn.alias("fn"), *precision_recall_f1(tp, fp, fn),
    )


def averaged_metrics(
    predictions: DataFrame,
    keys: Sequence[str] = (),
    label_col: str = "label",
    predicted_col: str = "predicted",
) -> DataFrame:
    """Accuracy and macro-averaged precision, recall and F1 per group.

    Macro means skip classes whose value is undefined. ``classes`` counts the classes of
    ``per_class_metrics``.
    """
    per_class = per_class_metrics(predictions, keys, label_col, predicted_col)
    macro = per_class.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("classes"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
    )
    acc = predictions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label_col) == F.col(predicted_col)).alias("_correct"),
    )
    joined = acc.join(macro, list(keys), "left") if keys else acc.select(
        "*", *[macro.select(c).scalar().alias(c) for c in macro.columns]
    )
    return joined.select(
        *keys, "rows", F.coalesce("classes", F.lit(0)).cast("bigint").alias("classes"),
        _ratio(F.col("_correct"), F.col("rows")).alias("accuracy"),
        "macro_precision", "macro_recall", "macro_f1",
    )


def accuracy(
    predictions: DataFrame,
    keys: Sequence[str] = (),
    label_col: str = "label",
    predicted_col: str = "predicted",
    count_name: str = "test_docs",
) -> DataFrame:
    """(keys, test_docs, correct, accuracy) with accuracy null when there are no rows."""
    return predictions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.count_if(F.col(label_col) == F.col(predicted_col)).alias("correct"),
    ).select(
        *keys, count_name, "correct", _ratio(F.col("correct"), F.col(count_name)).alias("accuracy")
    )
