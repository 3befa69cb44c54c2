"""Predefined reports taking `(spark, corpus_dir)`. Each runs a corpus operator on a full table with standard settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrcast.functions import named
from arrcast.llm import (
    decontamination,
    mixing,
    quality,
    sharding,
    spelling,
    token_files,
    toxicity,
    warc,
)
from arrcast.llm.boosted_trees import Forest
from arrcast.llm.capture_index import build_capture_index
from arrcast.llm.columns import text_or_empty
from arrcast.llm.embedding_dedup import find_embedding_groups
from arrcast.llm.simhash import find_simhash_groups
from arrcast.llm.token_alignment import TokenAlignment
from arrcast.llm.token_spans import load_tokenizer
from arrcast.llm.tokenizing import Vocabulary
from arrcast.llm.url_filter import with_url_verdicts
from arrcast.sources import files
from arrcast.sources.scratch import create_scratch_folder
from arrcast.sources.warehouse import create_small_df

TOKENIZER_FILE = "byte_bpe_50k.json"
SECOND_TOKENIZER_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

TRAINING_MIX = mixing.MixConfig(
    mixing.round_robin_weights(3, 1, 2), shares=(1.5,), max_repeats=2
)
NUM_SHARDS = 16

# Hold out a quarter of the documents from quality model training.
HOLDOUT_FILTER = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"

# Hold out a third of the documents from toxicity model training.
TOXICITY_HOLDOUT_FILTER = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a corpus table: documents, labels, benchmark, pages or embeddings."""
    return spark.read.parquet(files.join_path(corpus_dir, f"{table_name}.parquet"))


def fit_corpus_quality_model(spark: SparkSession, corpus_dir: str) -> Forest:
    """Train the quality classifier on the corpus's labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, corpus_dir, "labels").filter(
        f"NOT {HOLDOUT_FILTER}"
    )
    return quality.train_quality_model(
        read_corpus_table(spark, corpus_dir, "documents"), labels
    )


def stored_token_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum.

    The tokenizer is loaded from the folder set in the TOKENIZER_DIR environment variable.
    """
    vocabulary = Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), EOS_TOKEN_ID
    )
    folder = create_scratch_folder(spark)
    token_files.write_token_files(
        read_corpus_table(spark, corpus_dir, "documents"), folder, vocabulary
    )
    stored_tokens = token_files.read_token_files(spark, folder, as_bytes=True)
    return stored_tokens.select(
        "doc_id", "start", *named(n_tokens="length(ids) div 4", ids_crc32="crc32(ids)")
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's verdict under `URL_RULES` and the matching rule. Unmatched pages are allowed."""
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return with_url_verdicts(
        read_corpus_table(spark, corpus_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, its connected component, and whether it is kept."""
    return find_embedding_groups(read_corpus_table(spark, corpus_dir, "embeddings"))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words `TRAINING_MIX` samples from each document, with its source's size and target."""
    report = mixing.build_mix_report(
        read_corpus_table(spark, corpus_dir, "documents"), TRAINING_MIX
    )
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back each record with its position in the capture index."""
    folder = create_scratch_folder(spark)
    warc.write_archives(read_corpus_table(spark, corpus_dir, "pages"), folder)
    return build_capture_index(
        warc.read_archives(spark, folder, payloads=False)
    ).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "index_position", "capture_number"),
    )


def simhash_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate group."""
    groups = find_simhash_groups(read_corpus_table(spark, corpus_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class and holdout flag."""
    score = quality.quality_score(
        "text", fit_corpus_quality_model(spark, corpus_dir)
    ).alias("score")
    scored = read_corpus_table(spark, corpus_dir, "documents").select(
        "doc_id", *named(held_out=HOLDOUT_FILTER), score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.MIN_SCORE).cast("int")
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and maximum similarity (0 if none)."""
    docs = read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return decontamination.with_benchmark_matches(
        docs, read_corpus_table(spark, corpus_dir, "benchmark")
    ).select(
        "doc_id",
        *named(
            contaminated="size(matches) > 0",
            n_items="bigint(size(matches))",
            similarity="coalesce(array_max(matches.similarity), 0D)",
        ),
    )


def shard_layout(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard and slot across `NUM_SHARDS` shards balanced by byte size.

    Adding a shard repacks the whole layout, so `grown_shard` is always null.
    """
    docs = read_corpus_table(spark, corpus_dir, "documents").select(
        "doc_id",
        "text",
        sharding.stored_size_bytes("text").alias("size"),
        F.crc32(text_or_empty("text")).alias("text_crc32"),
    )
    return sharding.with_shards(docs, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def corpus_spellings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each corpus word with its count, its similar words and the more frequent spelling it is a variant of."""
    return spelling.find_spelling_variants(
        spelling.extract_word_occurrences(
            read_corpus_table(spark, corpus_dir, "documents")
        )
    )


def tokenizer_agreement(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarize each document's token alignment between two tokenizers, with a group checksum (empty if no tokens).

    The tokenizers are loaded from the folder set in the TOKENIZER_DIR environment variable.
    """
    paths = (
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in (TOKENIZER_FILE, SECOND_TOKENIZER_FILE)
    )
    summary = TokenAlignment(
        read_corpus_table(spark, corpus_dir, "documents"), *map(load_tokenizer, paths)
    ).summary()
    return summary.selectExpr(
        "* EXCEPT (groups)", "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted class, holdout flag and toxic spans."""
    docs = read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, corpus_dir, "labels").filter(
        f"NOT {TOXICITY_HOLDOUT_FILTER}"
    )
    return toxicity.with_toxicity(
        docs, toxicity.train_toxicity_model(docs, labels)
    ).select(
        "doc_id",
        *named(
            held_out=TOXICITY_HOLDOUT_FILTER,
            score="toxicity",
            predicted=f"int(toxicity >= {toxicity.MIN_SCORE}D)",
            sentences="array_join(transform(offending, span -> concat(span.start, ':', span.end)), ',')",
        ),
    )
