"""Labels of groups learned from the words of their texts, such as a book's genre from its reviews."""

from __future__ import annotations

import math

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.features import index_corpus, vectors
from quire.session import collect_bounded

MAX_LABELS = 10_000


def predicted_labels(train: DataFrame, new: DataFrame, id_col: str, group_col: str, label_col: str,
                     vocab_size: int = 5000, min_df: float = 2.0) -> DataFrame:
    """Return ``(group, predicted)`` for every group of ``new``, learned from ``train`` alone.

    Both tables hold texts as a ``bow``; all texts of a group in ``train`` share its label. Multinomial
    naive Bayes weighs each text, and the evidence of a group's texts is added up, with as many
    partial sums as tasks for a very large group. Groups without known words get the label that
    most groups have, the smallest of equals. Without any labelled group, predictions are null.
    """
    shares = train.select(group_col, label_col).distinct().groupBy(label_col).count()
    known = sorted(collect_bounded(shares, MAX_LABELS, "list of labels"), key=lambda r: (-r["count"], r[label_col]))
    if not known:
        return new.select(group_col, F.lit(None).cast("string").alias("predicted")).distinct()
    labels = F.array(*[F.lit(r[label_col]) for r in known])
    index = index_corpus(train, id_col, vocab_size, min_df)
    if not index.terms or len(known) == 1:
        index.release()
        return new.select(group_col, labels[0].alias("predicted")).distinct()

    numbered = index.rows.withColumn("_label", (F.array_position(labels, F.col(label_col)) - 1).cast("double"))
    model = NaiveBayes(featuresCol="vector_tf", labelCol="_label", rawPredictionCol="_raw").fit(numbered.select("_label", "vector_tf"))
    index.release()
    # A text's score holds the share of its label among texts; groups count here, whatever their size.
    weighed = model.transform(vectors(new, index.terms, index.idf)).select(group_col, vector_to_array("_raw").alias("raw"))
    total = sum(r["count"] for r in known)
    sums = [F.sum(F.col("raw")[i] - F.lit(float(model.pi[i]))) + F.lit(math.log(r["count"] / total)) for i, r in enumerate(known)]
    scored = weighed.groupBy(group_col).agg(F.array(*sums).alias("scores"))
    return scored.select(group_col, F.get(labels, F.array_position("scores", F.array_max("scores")).cast("int") - 1).alias("predicted"))
