"""Jobs over folders of files against plain Python over the same files."""

from __future__ import annotations

import os

import pandas as pd
import pytest

import brute_force as bf
from wordloom.sources.sinks import read_count_lines, write_count_lines, write_table


def test_count_lines_keep_tabs(spark, out_dir):
    rows = [("a\tb", 1), ("", 2), ("\t", 3)]
    write_count_lines(spark.createDataFrame(rows, "word string, n long"), f"{out_dir}/counts")
    assert sorted(map(tuple, read_count_lines(spark, f"{out_dir}/counts").collect())) == sorted(rows)


def test_partitioned_tables_have_few_files(spark, out_dir):
    rows = spark.range(4000, numPartitions=20).selectExpr("id", "id % 7 as label")
    write_table(rows, f"{out_dir}/table", partition_by=["label"])
    assert sum(name.endswith(".parquet") for *_, names in os.walk(f"{out_dir}/table") for name in names) == 7
