"""Classification metrics over any table of labels, predictions and scores.

Curves and the exact AUC need, for every distinct score t, the number of
positive and negative rows scoring at or above t. A single unpartitioned
window would pull every distinct score into one task, so
:func:`score_tail_counts` cuts the scores into ranges, takes a total for each
and adds each range's offset to a running sum computed within the range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.clean import qcol
from quarry.operators.ranges import range_parts


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def confusion_counts(df: DataFrame, label: str, pred: str, group: list[str] | None = None) -> DataFrame:
    """tp, fp, tn, fn (one row, or one per group)."""
    y, p = qcol(label), qcol(pred)
    aggs = [F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"),
            F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
            F.count_if((y == 0) & (p == 0)).cast("bigint").alias("tn"),
            F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn")]
    return df.groupBy(*(group or [])).agg(*aggs)


def confusion_matrix(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Four rows (actual, predicted, rows), zero cells included."""
    c = confusion_counts(df, label, pred)
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("rows")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("rows")))
    return c.select(F.explode(cells).alias("s")).select("s.*")


def metric_columns(tp="tp", fp="fp", tn="tn", fn="fn"):
    """Accuracy, precision, recall, F1 of class 1 from count columns (0 on a
    zero denominator)."""
    tp, fp, tn, fn = (F.col(x).cast("double") for x in (tp, fp, tn, fn))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return {"accuracy": _ratio(tp + tn, tp + fp + tn + fn), "precision": precision, "recall": recall,
            "f1": _ratio(2 * precision * recall, precision + recall)}


def binary_metrics(df: DataFrame, label: str, pred: str, group: list[str] | None = None) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1."""
    m = metric_columns()
    return confusion_counts(df, label, pred, group).select(
        *(group or []), *[v.alias(k) for k, v in m.items()])


def classification_report(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Per-class precision/recall/F1/support, plus macro, weighted and accuracy rows."""
    c = confusion_counts(df, label, pred)
    tp, fp, tn, fn = (F.col(x).cast("double") for x in ("tp", "fp", "tn", "fn"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _ratio(2 * p1 * r1, p1 + r1), _ratio(2 * p0 * r0, p0 + r0)
    s1, s0 = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    n = s1 + s0
    acc = _ratio(tp + tn, n.cast("double"))

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row_name"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("bigint").alias("support"))

    def wavg(a, b):
        return _ratio(a * s0 + b * s1, n.cast("double"))

    rows = F.array(row("class_0", p0, r0, f1_0, s0), row("class_1", p1, r1, f1_1, s1),
                   row("macro", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
                   row("weighted", wavg(p0, p1), wavg(r0, r1), wavg(f1_0, f1_1), n),
                   row("accuracy", acc, acc, acc, n))
    return c.select(F.explode(rows).alias("s")).select("s.*")


def score_tail_counts(df: DataFrame, label: str, score: str, group: list[str] | None = None) -> DataFrame:
    """Per (group, distinct score t): pos/neg at t and pos/neg scoring >= t,
    plus the group's totals P and N.

    The distinct scores are cut into ranges of about equal size, however they
    are spread; range totals give each range's offset, and a window within the
    range gives the running part. No task holds all distinct scores.
    """
    group = group or []
    gcols = [qcol(g) for g in group]
    per = (df.filter(qcol(score).isNotNull() & qcol(label).isin(0, 1))
           .groupBy(*gcols, qcol(score).cast("double").alias("t"))
           .agg(F.count_if(qcol(label) == 1).cast("bigint").alias("pos"),
                F.count_if(qcol(label) == 0).cast("bigint").alias("neg")))
    per = range_parts(per, [*group, "t"], "b")
    totals = per.groupBy(*gcols, "b").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"))
    # One row for each range of a group reaches these windows.
    whole = Window.partitionBy(*gcols)
    above = whole.orderBy(F.desc("b")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*gcols, "b", F.coalesce(F.sum("bp").over(above), F.lit(0)).alias("op"),
                            F.coalesce(F.sum("bn").over(above), F.lit(0)).alias("on"),
                            F.sum("bp").over(whole).alias("P"), F.sum("bn").over(whole).alias("N"))
    within = Window.partitionBy(*gcols, "b").orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, 0)
    return (per.join(offsets, group + ["b"])
            .select(*gcols, "t", "pos", "neg", F.col("P"), F.col("N"),
                    (F.col("op") + F.sum("pos").over(within)).alias("tail_pos"),
                    (F.col("on") + F.sum("neg").over(within)).alias("tail_neg")))


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score, plus the (null, 0, 0) start."""
    tails = score_tail_counts(df, label, score)
    pts = tails.select(F.col("t").alias("threshold"),
                       F.when(F.col("N") > 0, F.col("tail_neg") / F.col("N")).alias("fpr"),
                       F.when(F.col("P") > 0, F.col("tail_pos") / F.col("P")).alias("tpr"))
    start = df.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(pts)


def pr_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """(threshold, precision, recall) at every distinct score, plus the final
    point (null, precision 1, recall 0)."""
    tails = score_tail_counts(df, label, score)
    pts = tails.select(F.col("t").alias("threshold"),
                       (F.col("tail_pos") / (F.col("tail_pos") + F.col("tail_neg"))).alias("precision"),
                       F.when(F.col("P") > 0, F.col("tail_pos") / F.col("P")).alias("recall"))
    end = df.sparkSession.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    return pts.unionByName(end)


def roc_auc(df: DataFrame, label: str, score: str, group: list[str] | None = None) -> DataFrame:
    """Exact ROC AUC (ties count one half) with the positive and negative counts.

    AUC = sum over distinct scores of pos(t) * (N - negatives >= t) + pos(t) * neg(t) / 2,
    divided by P * N; null when either class is absent.
    """
    group = group or []
    tails = score_tail_counts(df, label, score, group)
    agg = tails.groupBy(*[qcol(g) for g in group]).agg(
        F.sum(F.col("pos") * (F.col("N") - F.col("tail_neg")) + 0.5 * F.col("pos") * F.col("neg"))
        .alias("u"), F.first("P").alias("positives"), F.first("N").alias("negatives"))
    return agg.select(*group, F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                                     F.col("u") / (F.col("positives") * F.col("negatives"))).alias("auc"),
                      F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"))


def compare_models(scored: dict[str, DataFrame], label: str, pred: str, score: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and AUC per model, best AUC first."""
    parts = [df.select(F.lit(name).alias("model"), qcol(label).alias("y"), qcol(pred).alias("p"),
                       qcol(score).alias("s")) for name, df in scored.items()]
    both = reduce(DataFrame.unionByName, parts)
    m = binary_metrics(both, "y", "p", ["model"])
    auc = roc_auc(both, "y", "s", ["model"]).select("model", "auc")
    return m.join(auc, "model").select("model", "accuracy", "precision", "recall", "f1", "auc").orderBy(
        F.desc_nulls_last("auc"), "model")
