"""Documents made ready for training: identify, clean, deduplicate, mix and pack."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickbars.llm.language_id import identified_documents, learn_languages
from tickbars.llm.line_dedup import without_common_lines
from tickbars.llm.mixing import mixed_documents
from tickbars.llm.ngram_join import one_of_each_group
from tickbars.llm.packing import pack_documents
from tickbars.session import in_written_order, materialize


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in none of the labelled languages."""
    return identified_documents(docs, learn_languages(docs))


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one copy of each long line that many documents share; ``n_chars`` follows the new text."""
    cleaned = without_common_lines(docs)
    lengths = {"n_chars": "length(text)"} if "n_chars" in docs.columns else {}
    return cleaned.selectExpr(*[f"cast({lengths[c]} as {t}) as `{c}`" if c in lengths else f"`{c}`"
                                for c, t in docs.dtypes])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of rare sources, at most twice on average, lose none, and sort by the mix."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize with the vocabulary in TOKENIZER_DIR and pack into sequences of 2048 ids, in the order of the mix."""
    return pack_documents(in_written_order(docs.select("doc_id", "text")), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("identify languages", identify_languages),
    ("drop common lines", drop_common_lines),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_to_weights),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``, each written to the shared folder for the next."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
