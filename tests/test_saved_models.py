"""Saved topic files: discovery, loading, decoding, reports, checks and overlap."""

import os

import pytest
from pyspark.sql import functions as F

VOCAB = [(0, "dragon"), (1, "stori"), (2, "murder"), (3, "sword")]
TOPICS = [(0, [0, 3, 1], [0.6, 0.25, 0.1]), (1, [2, 1, 0], [0.7, 0.15, 0.1])]


def test_used_model_root_is_refused(spark, scratch_dir):
    from types import SimpleNamespace

    from quire.plans.modelling import train_topic_models

    rows = spark.range(1)
    rows.write.json(f"{scratch_dir}/lda_3_model_description")
    with pytest.raises(FileExistsError):
        train_topic_models(SimpleNamespace(rows=rows), scratch_dir, ks=(2,))
