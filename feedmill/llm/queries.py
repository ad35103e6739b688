"""The corpus operators applied to a folder of tables.

Each function takes ``(spark, folder)``, runs one operator over the whole
``documents`` table with production settings and returns one row per document
(or per piece of a document), with digests in place of texts and ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm.decontamination import contaminated, find_benchmark
from feedmill.llm.huffman import read_token_files, write_token_files
from feedmill.llm.language import identify_language, learn_profiles
from feedmill.llm.lexical_search import build_index, search_index
from feedmill.llm.licenses import scan_licenses
from feedmill.llm.line_frequency import judge_lines
from feedmill.llm.merkle import folded, merkle_proofs, row_digest
from feedmill.llm.packing import place, token_pieces
from feedmill.llm.sharding import shuffle_into_shards
from feedmill.llm.simhash import near_duplicates
from feedmill.llm.storage import corpus_table, scratch_path, stored
from feedmill.llm.token_counts import count_tokens
from feedmill.llm.tokens import tokenizer_file
from feedmill.llm.toxicity import learn_toxicity, score_toxicity
from feedmill.llm.url_rules import UrlRule, judge_urls, site_rules

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
SHARDS = 16
BEST_DOCUMENTS = 50
# Pages to leave out whatever their site: shops and traps, files, and pages without a text of their own.
PAGE_RULES = [UrlRule((f"*{word}**",), "block") for word in ("spam", "casino", "pills", "free-money")] + [
    UrlRule(("**.exe", "**.zip", "**.pdf", "**.jpg", "**.png"), "block"), UrlRule(("*/**/login**", "*/**/cart**", "*/login**", "*/cart**"), "block")]
# What is known of single sites and their subdomains goes before that.
SITE_RULES = site_rules([("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
                         ("com", "/fr/", "allow"), ("com", "/de/", "block")])


def _fold(n: int) -> Column:
    """Fold of a document among ``n``, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    pieces = stored(token_pieces(corpus_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER), SEQUENCE_TOKENS), "pieces")
    # Checksums take the place of ids before the pieces are shuffled.
    placed = place(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and how much of it fits in 2048 tokens."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file(WORD_TOKENIZER), "counts", SEQUENCE_TOKENS)
    return counted.select("doc_id", "counts.n_bytes", "counts.n_tokens", (F.col("counts.n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
                          F.col("counts.fits").alias("chars_within_limit"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out of training."""
    docs = corpus_table(spark, folder, "documents")
    held_out = _fold(4) == 2
    profiles = learn_profiles(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text"), profiles, "found")
    return found.select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth is held out of training."""
    docs, labels = (corpus_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = _fold(5) == 0
    classifier = learn_toxicity(docs.where(~held_out), labels.where(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text"), classifier, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    judged = judge_lines(corpus_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_line_words")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform shuffle of all documents into 16 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = corpus_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(docs, SHARDS).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                                                    F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"),
                                                    F.lit(None).cast("int").alias("grown_shard"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and statements of every document."""
    found = scan_licenses(corpus_table(spark, folder, "documents"), "found")
    return found.select("doc_id", "found.n_words", F.col("found.n_places").alias("n_base"), "found.first_word", "found.last_word",
                        F.array_join("found.phrase_labels", ",").alias("base_labels"), F.array_join("found.labels", ",").alias("labels"), "found.score")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as coded token files and check them in by reading back."""
    path = scratch_path(spark, "token-files")
    write_token_files(corpus_table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER), path)
    return read_token_files(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark, and whether it is contaminated."""
    docs, benchmark = (corpus_table(spark, folder, name) for name in ("documents", "benchmark"))
    found = find_benchmark(docs.select("doc_id", "text"), benchmark, "found")
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.item_ids", ",").cast("binary"), 256).alias("items_sha256"), contaminated("found").alias("contaminated"),
                        "found.spans")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its near-duplicate group."""
    groups = near_duplicates(corpus_table(spark, folder, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of every page may be crawled, and the rule that says so."""
    pages = corpus_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES + SITE_RULES, "judged").select("page_id", "judged.*")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that fit the words of each benchmark item best."""
    index = build_index(corpus_table(spark, folder, "documents"))
    return search_index(index, corpus_table(spark, folder, "benchmark"), BEST_DOCUMENTS)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digest and proof of every document in a Merkle manifest with one tree per
    language; a seventh is checked with a changed length, which the proof must expose."""
    row = lambda n_chars: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.when(_fold(7) == 0, row(F.col("n_chars") + 1))
    rows = corpus_table(spark, folder, "documents").select("doc_id", "lang", row(F.col("n_chars")).alias("leaf"), changed.alias("changed"))
    proved = merkle_proofs(rows, "proof", tree="lang", order=["doc_id"])
    checked = proved.withColumn("folded_root", folded(F.coalesce("changed", "leaf"), "proof"))
    return checked.select("doc_id", "leaf", "proof.subroot", "proof.root", F.sha2(F.array_join("proof.siblings", ""), 256).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("proof.root")).alias("verified"))
