"""From raw documents to packed training sequences.

``STAGES`` names the stages in order.  Each takes the documents that the stage
before it kept, and all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm.decontamination import contaminated, find_benchmark
from feedmill.llm.language import identify_language, learn_profiles
from feedmill.llm.packing import pack_documents
from feedmill.llm.queries import SEQUENCE_TOKENS, WORD_TOKENIZER
from feedmill.llm.simhash import keep_one
from feedmill.llm.storage import corpus_table, free_name, stored
from feedmill.llm.tokens import tokenizer_file
from feedmill.llm.toxicity import learn_toxicity, score_toxicity

# Letter n-grams of a text in a known language are less out of place than this.
LEAST_LANGUAGE_SCORE = 0.1


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are less likely toxic than not.  Null and empty texts stay."""
    score = free_name(docs, "score")
    classifier = learn_toxicity(docs, corpus_table(spark, folder, "labels"))
    return score_toxicity(docs, classifier, score).where(F.col(score) < 0.5).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the table names.

    Texts without a letter (null and empty ones too) go, and texts that fit no
    language.  Without a named language no text can be placed and all go."""
    found = free_name(docs, "found")
    told = identify_language(docs, learn_profiles(docs), found)
    return told.where((F.col(f"{found}.lang") != "und") & (F.col(f"{found}.score") >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    return keep_one(docs, shingle=4, max_bits=4)


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not contaminated with benchmark items.  Null and empty
    texts stay."""
    found = free_name(docs, "found")
    return find_benchmark(docs, corpus_table(spark, folder, "benchmark"), found).where(~contaminated(found)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document piece and its place in the training sequences."""
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("language", keep_known_languages),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing what each returns."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
