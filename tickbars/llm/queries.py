"""The operators applied to whole tables: each takes ``(spark, folder)`` with one ``<table>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.hard_negatives import hard_negatives
from tickbars.llm.language_id import learn_languages, predict_languages
from tickbars.llm.license_scan import scan_licenses
from tickbars.llm.line_dedup import without_common_lines
from tickbars.llm.mixing import mix_sources, word_count
from tickbars.llm.ngram_join import ngram_groups
from tickbars.llm.packing import pack_documents
from tickbars.llm.passage_dedup import without_repeated_passages
from tickbars.llm.secret_scan import scan_secrets, span_text
from tickbars.llm.token_alignment import align_tokens, count_links, vocabulary_paths
from tickbars.llm.top_k import exact_top_k, whole_steps
from tickbars.llm.vector_dedup import vector_groups
from tickbars.llm.warc import archive_pages, register_warc
from tickbars.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document and the number of documents like it."""
    return ngram_groups(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that a fifth of the documents never teach."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn_languages(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the credentials in every document, with what owner-specific bare keys add."""
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    judged = lambda verdict: F.size(F.filter("secrets", lambda s: s["verdict"] == verdict)).cast("long")
    return scan_secrets(_table(spark, folder, "documents")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(span_text("secrets", bare=False), 256).alias("base_sha256"),
        span_text("secrets", bare=True).alias("spans"), judged("live").alias("n_live"),
        judged("example").alias("n_example"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others, by quantised inner product."""
    vectors = _table(spark, folder, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"), whole_steps("embedding", 1024).alias("vector"))
    queries = vectors.where(F.col("vec_id") % 100 == 0).withColumnRenamed("vec_id", "query_id")
    return exact_top_k(queries, vectors, 10)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every use of a document in a mix that repeats the rarest source twice."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", word_count().alias("words"))
    return mix_sources(docs, F.col("words")).select("doc.doc_id", "doc.source", "tokens", "weight", "block", "pass",
                                                    "mix_at")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The links and the component of every embedding among those of its label."""
    return vector_groups(_table(spark, folder, "embeddings"))


def lines_kept(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document loses to other documents, and a digest of what stays."""
    return without_common_lines(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_pieces(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(_table(spark, folder, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names, by phrases and by whole notices."""
    starts = F.transform("phrases", lambda p: p["start"].cast("long"))
    base, more = F.transform("phrases", lambda p: p["label"]), F.transform("notices", lambda n: n["label"])
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    best = F.coalesce(F.array_max(F.transform("notices", lambda n: n["containment"])), F.lit(0.0))
    return scan_licenses(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(base).alias("base_labels"),
        joined(F.concat(base, more)).alias("labels"), F.when(F.size("phrases") > 0, 1.0).otherwise(best).alias("score"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives and describe each record as read back from them."""
    register_warc(spark)
    path = scratch_path(spark, "archives")
    archive_pages(_table(spark, folder, "pages")).write.format("warc").mode("append").save(path)
    page = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return spark.read.format("warc").load(path).select(
        page("record_id").alias("page_id"), F.coalesce(F.length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def passages_kept(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses as passages of earlier documents, and a digest of what stays."""
    return without_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document.

    ``vocabularies`` is the folder that holds both files, by default the one that TOKENIZER_DIR names.
    """
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_tokens(_table(spark, folder, "documents"), *vocabulary_paths(vocabularies))
    return count_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth embedding, those of other labels that come near its best matches.

    The label of every seventh embedding is wrong on purpose, one further than it was.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(_table(spark, folder, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"), label.cast("string").alias("label"),
        whole_steps("embedding", 256).alias("vector"), (F.col("vec_id") % 100 == 0).alias("anchor")))
