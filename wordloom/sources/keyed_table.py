"""A table with one row for each key, kept up to date by batches of changes.

Changes are written as they come, a folder for each batch, so a batch costs what it holds. ``compact``
merges them into the stored table: of each key only the newest row stays, and what it replaced leaves
the storage. The merged table is written beside the old one before that is emptied; whatever a crash
leaves behind, the newest whole table and the changes after it give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from wordloom.session import path_exists


class KeyedTable:
    """Rows of ``schema`` below ``root``; of rows with equal ``keys`` the one largest in ``newest`` counts.

    One job may write at a time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str], newest: Sequence[str]):
        self.spark, self.root, self.schema = spark, root, schema
        self.keys, self.newest = list(keys), list(newest)
        self._stored = StructType([*schema.fields]).add("_generation", LongType())

    def latest(self, rows: DataFrame) -> DataFrame:
        """The newest row of each key. A key with many rows is combined in each task first."""
        row = F.struct(*(F.col(c) for c in self.schema.names))
        return rows.groupBy(*self.keys).agg(F.max_by(row, F.struct(*self.newest)).alias("_row")).select("_row.*")

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Store a batch of changes. The same batch again replaces itself."""
        self.latest(changes).write.mode("overwrite").parquet(f"{self.root}/changes/{batch_id}")

    def _tables(self) -> list[tuple[int, str]]:
        """Generation and path of each whole table with rows, the newest last."""
        found = []
        for path in (f"{self.root}/even", f"{self.root}/odd"):
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                generation = self.spark.read.schema(self._stored).parquet(path).agg(F.max("_generation")).first()[0]
                if generation is not None:
                    found.append((generation, path))
        return sorted(found)

    def _changes(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/changes"):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(f"{self.root}/changes")

    def read(self) -> DataFrame:
        """The newest row of each key, changes included that aren't merged yet."""
        rows = self._changes()
        for _, path in self._tables()[-1:]:
            rows = rows.unionByName(self.spark.read.schema(self.schema).parquet(path))
        return self.latest(rows)

    def compact(self) -> DataFrame:
        """Merge all changes into the stored table, and return that."""
        tables = self._tables()
        generation, old = tables[-1] if tables else (-1, f"{self.root}/odd")
        new = f"{self.root}/even" if old.endswith("/odd") else f"{self.root}/odd"
        self.read().withColumn("_generation", F.lit(generation + 1).cast("long")).write.mode("overwrite").parquet(new)
        nothing = self.spark.createDataFrame([], self._stored)
        nothing.write.mode("overwrite").parquet(old)
        nothing.drop("_generation").write.mode("overwrite").parquet(f"{self.root}/changes")
        return self.spark.read.schema(self.schema).parquet(new)
