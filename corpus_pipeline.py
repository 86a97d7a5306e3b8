"""Turn raw documents into training sequences, one written stage after another.

Each stage takes (spark, docs, sf_dir) and returns what it keeps; all but the last return the
columns of the documents. `sf_dir` holds the tables `documents`, `labels` and `benchmark`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.decontamination import find_passages
from riskframe.llm.jaccard_join import link_near_duplicates
from riskframe.llm.packing import pack
from riskframe.llm.quality_classifier import score_quality, train_quality
from riskframe.llm.queries import DECISION_CHANCE
from riskframe.llm.storage import sized, written
from riskframe.llm.tokens import token_pieces
from riskframe.llm.toxicity import score_toxicity, train_toxicity
from riskframe.sources.tables import table_path

ACCEPTED_QUALITY = 0.3


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def _wrapped(docs: DataFrame) -> DataFrame:
    """Id, text and all other columns as one, so that no operator's output can clash with them."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))


def _unwrapped(kept: DataFrame, docs: DataFrame) -> DataFrame:
    return kept.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity query does not call toxic."""
    model = train_toxicity(docs, _table(spark, sf_dir, "labels"))
    return _unwrapped(score_toxicity(_wrapped(docs), model).filter(F.col("score") < DECISION_CHANCE), docs)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that may well be of good quality."""
    model = train_quality(docs, _table(spark, sf_dir, "labels"))
    return _unwrapped(score_quality(_wrapped(docs), model).filter(F.col("score") >= ACCEPTED_QUALITY), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are near copies of one another, keep the one with the smallest id.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    linked = link_near_duplicates(docs.select("doc_id", "text")).filter("doc_id is not null")
    counted = written(linked.groupBy("doc_id").agg(F.max(F.expr("doc_id > component_id")).alias("goes"), F.count("*").alias("n")), "pipeline-groups")
    gone = sized(counted.filter("goes").select("doc_id"))
    repeated = sized(counted.filter("n > 1 and not goes").select("doc_id"))
    rest = docs.join(gone, "doc_id", "left_anti")
    once = rest.join(repeated, "doc_id", "left_anti")
    return once.unionByName(rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without a passage of the benchmark."""
    found = find_passages(_wrapped(docs), _table(spark, sf_dir, "benchmark"))
    return _unwrapped(found.filter(F.size("hit_words") == 0), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the token ids of all documents in sequences of at most 1024."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = _table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "pipeline")
    return docs
