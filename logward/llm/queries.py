"""The operators of this package applied to a folder of tables.

Each function takes ``(spark, tables_dir)`` and reads whole tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.llm.curve_packing import pack_documents
from logward.llm.decontamination import find_benchmark_text
from logward.llm.language_mixture import identify_languages, train_languages
from logward.llm.length_histogram import context_totals, length_histogram
from logward.llm.line_alignment import delete_repeated_lines
from logward.llm.search import search
from logward.llm.token_cache import tokenizer_file
from logward.llm.token_files import read_digests, write_token_files
from logward.llm.toxicity import sample_labels, score_toxicity, train_toxicity
from logward.llm.url_rules import judge_urls
from logward.session import scratch_folder, work_path

#: Hosts and folders of the crawl policy.
URL_RULES = """
SELECT * FROM VALUES
  ('net', '/', 'block'),
  ('example.net', '/en/', 'allow'),
  ('example.com', '/de/', 'block'),
  ('org', '/fr/', 'allow')
AS rules(host, path, action)
"""


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fresh(spark: SparkSession, name: str) -> str:
    """A new folder in the shared work area for one run's files."""
    return work_path(spark, name, uuid.uuid4().hex)


def _fold(folds: int) -> Column:
    """The fold of a document, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as a token file set and return its per-document digests."""
    path = _fresh(spark, "tokens")
    write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_digests(spark, path)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by the crawl policy."""
    return judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), spark.sql(URL_RULES)) \
        .select("page_id", "host", "path", "rule", "verdict")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    model = train_languages(docs.where(_fold(3) != 1))
    return identify_languages(docs.select("doc_id", "text"), model) \
        .select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "languages")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)


def context_length_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens kept whole or cut by every context limit."""
    # Stored, since the totals read the histogram more than once.
    path = _fresh(spark, "histogram")
    length_histogram(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2).write.parquet(path)
    return context_totals(spark.read.parquet(path))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = sample_labels(_table(spark, tables_dir, "labels").where(_fold(4) != 2))
    with scratch_folder(spark) as folder:
        # The sample of labels is small whatever the input, and texts are joined once.
        docs.join(F.broadcast(labels), "doc_id").write.parquet(folder)
        model = train_toxicity(spark.read.parquet(folder))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "neighbours")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find every benchmark item in every document."""
    return find_benchmark_text(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def line_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete from every document the passages that an earlier one holds."""
    return delete_repeated_lines(_table(spark, tables_dir, "documents")) \
        .select("doc_id", "text", "removed_lines")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches among all documents for every hundredth one."""
    docs = _table(spark, tables_dir, "documents")
    return search(docs.where("doc_id % 100 = 0"), docs)
