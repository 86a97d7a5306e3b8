"""Jobs of (spark, data_dir) that run the corpus operators over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import partial_matching
from riskframe.llm.decontamination import find_passages
from riskframe.llm.html_text import extract_text
from riskframe.llm.jaccard_join import link_near_duplicates
from riskframe.llm.packing import pack
from riskframe.llm.posting_lists import nearest_vectors
from riskframe.llm.quality_classifier import score_quality, train_quality
from riskframe.llm.quality_rules import judge, measure, thresholds
from riskframe.llm.sharding import shard
from riskframe.llm.storage import written
from riskframe.llm.token_alignment import align_tokens
from riskframe.llm.tokens import token_pieces
from riskframe.llm.toxicity import score_toxicity, train_toxicity
from riskframe.llm.warc import normalise_archives, read_records, write_archives
from riskframe.llm.word_baseline import count_words, score_words
from riskframe.session import new_work_dir
from riskframe.sources.tables import table_path

DECISION_CHANCE = 0.3
SHARD_BYTES = 32 << 20


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo `folds`."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def _decided(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= DECISION_CHANCE).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of toxicity of every document; labels of every fourth fold are held out."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold(4) == 2
    model = train_toxicity(documents.filter(~held_out), _table(spark, data_dir, "labels").filter(~held_out))
    return _decided(score_toxicity(documents, model), held_out)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of good quality of every document; labels of every fifth fold are held out."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold(5) == 0
    model = train_quality(documents.filter(~held_out), _table(spark, data_dir, "labels").filter(~held_out))
    return _decided(score_quality(documents, model), held_out)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most 1024."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(token_pieces(_table(spark, data_dir, "documents"), ranks))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of ten words of a benchmark item, and those items."""
    found = find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("hit_words", F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose five-word shingles are at least 75 % alike, directly or by way of others."""
    return link_near_duplicates(_table(spark, data_dir, "documents").select("doc_id", "text"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether fixed minimums and its group's thresholds keep it."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    measured = written(measure(documents).drop("text"), "quality-measures")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge(measured, thresholds(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("accepted")).alias("kept"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents in shards of at most 32 MB of text, one folder each, and report where each one is."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    place = [F.col("_metadata.file_path"), F.col("_metadata.row_index")]
    dealt = shard(_table(spark, data_dir, "documents").withColumn("n_bytes", size), "n_bytes", SHARD_BYTES, place)
    path = f"{new_work_dir(spark, 'document-shards')}/table"
    dealt.write.partitionBy("shard").parquet(path)
    # A single shard has an empty name, which folders of partitions give back as null.
    return spark.read.schema(dealt.schema).parquet(path).select("doc_id", "n_bytes", F.coalesce("shard", F.lit("")).alias("shard"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, normalise these, and report every record as read back."""
    pages = _table(spark, data_dir, "pages")
    folder = new_work_dir(spark, "warc")
    write_archives(pages, f"{folder}/monolithic")
    records = read_records(normalise_archives(spark, f"{folder}/monolithic", folder))
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a byte-context model and under word frequencies alone.

    Both learn from four of five folds; the fifth is held out.
    """
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold(5) == 1
    training = documents.filter(~held_out)
    scored = partial_matching.score(documents, partial_matching.train(training))
    return score_words(scored, count_words(training)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(_table(spark, data_dir, "pages")).select("page_id", "url", "text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all others."""
    embeddings = _table(spark, data_dir, "embeddings")
    return nearest_vectors(embeddings, embeddings.filter(F.col("vec_id") % 100 == 0))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer align in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
