"""Stored versions of a classifier, none of which ever changes, and which of them is in use."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.naive_bayes import NaiveBayesModel
from wordloom.session import path_exists
from wordloom.sources.sinks import load_model, save_model

VERSIONS = "version long, folder string, counts string"
USED = "step long, version long"


def counts_digest(model: NaiveBayesModel) -> str:
    """Equal for models with the same settings and counts, whatever the order of their rows."""
    def digest(rows: DataFrame) -> str:
        columns = sorted(rows.columns)
        sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")) for seed in (0, 1)]
        return ":".join(str(x) for x in rows.agg(F.count(F.lit(1)), *sums).first())

    return " ".join([model.weighting, model.smoothing, model.tokenizer, digest(model.class_counts), digest(model.term_counts)])


class ModelStore:
    """Numbered model versions below ``root``. One job may write at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _log(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _append(self, name: str, schema: str, row: tuple) -> None:
        self.spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    def add(self, model: NaiveBayesModel) -> int:
        """Store a model and return its version. A model with the same counts as a stored one is that version.

        The version counts once it is in the list, so a job that fails while it writes leaves none behind.
        """
        folder = f"models/{uuid.uuid4().hex}"
        save_model(model, f"{self.root}/{folder}")
        counts = counts_digest(load_model(self.spark, f"{self.root}/{folder}"))
        versions = self._log("versions", VERSIONS)
        same = versions.where(F.col("counts") == counts).agg(F.min("version")).first()[0]
        if same is not None:
            return same
        version = (versions.agg(F.max("version")).first()[0] or 0) + 1
        self._append("versions", VERSIONS, (version, folder, counts))
        return version

    def load(self, version: int) -> NaiveBayesModel:
        found = self._log("versions", VERSIONS).where(F.col("version") == version).first()
        if found is None:
            raise KeyError(f"no model version {version} in {self.root}")
        return load_model(self.spark, f"{self.root}/{found['folder']}")

    def use(self, version: int) -> None:
        """Make a version the current one. Earlier choices stay on record."""
        if self.current() != version:
            step = self._log("used", USED).agg(F.max("step")).first()[0] or 0
            self._append("used", USED, (step + 1, version))

    def current(self) -> int | None:
        """The version in use, or none before the first choice."""
        return self._log("used", USED).agg(F.max_by("version", "step")).first()[0]
