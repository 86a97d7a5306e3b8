"""Preparation gives the same codes whether they are literals or joined."""

from pyspark.sql import functions as F

from riskframe.operators import prepare
from riskframe.plans import modeling
from support import data_dir


def test_joined_codes_equal_literal_ones_also_for_unseen_values(spark, monkeypatch):
    raw = modeling.raw_customers(spark, data_dir("sf0.001"))
    upload = raw.withColumn("Contract", F.when(F.col("tenure") > 20, "Ten year").otherwise(F.col("Contract")))
    literal = prepare.fit_preparation(raw)
    monkeypatch.setattr(prepare, "MAX_LITERAL_CODES", 3)
    joined = prepare.fit_preparation(raw)
    assert joined.codes_table is not None and not joined.codes
    a, b = (sorted(map(tuple, prepare.upload_matrix(upload, state).collect())) for state in (literal, joined))
    assert a == b


def test_fitting_layout_depends_on_rows_alone():
    assert [modeling._partitions(n) for n in (0, 1, 50_000, 50_001, 550_001, 10_000_000)] == [1, 1, 1, 2, 12, 12]
