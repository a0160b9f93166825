"""Predefined queries that run the corpus operators on a directory of `documents`, `labels` and `benchmark` tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwatch.llm import (
    decontamination,
    importance,
    language,
    mixing,
    near_duplicates,
    quality_rules,
    sharding,
)
from stallwatch.llm.shingles import SimilarityConfig
from stallwatch.llm.token_counts import with_token_counts
from stallwatch.llm.words import word_count
from stallwatch.operators.timeline import Timeline
from stallwatch.sources.dataset import get_table_path
from stallwatch.workspace import materialize, allocate_folder

SHARDS = 16
CONTEXT_TOKENS = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
# Source weights (assigned round-robin), mix size as a multiple of the corpus size, and per-source epoch cap.
SOURCE_WEIGHTS = [3, 1, 2]
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`, inferring its schema."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def quality_selection(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> importance.Selection:
    """Sample documents that resemble those labelled as high quality and not labelled as toxic."""
    is_good = F.expr("if(toxic = 1, false, quality = 1) AS good")
    return importance.select_by_labels(
        docs, read_corpus_table(spark, data_dir, "labels").select("doc_id", is_good)
    )


def standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix that assigns `SOURCE_WEIGHTS` round-robin to the sources, in code point order with null last."""
    sources = docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    sources = materialize(
        sources.withColumns(
            {"place": F.monotonically_increasing_id(), "corpus": F.lit(0)}
        )
    )
    numbered_sources = Timeline(sources, ["corpus"], ["place"]).running_sum(
        sources, number=F.lit(1)
    )
    weight = F.lit(SOURCE_WEIGHTS)[(F.col("number") - 1) % len(SOURCE_WEIGHTS)]
    return mixing.plan_mix(
        docs,
        numbered_sources.select("source", weight.alias("weight")),
        MIX_BUDGET,
        MAX_EPOCHS,
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log importance weight and whether it is sampled."""
    return quality_selection(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    ).verdicts()


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards balanced by byte size, co-locating identical texts, and return a manifest."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded_docs = sharding.write_shards(
        sharding.with_shards(docs, SHARDS), allocate_folder(spark, "shards")
    )
    return sharded_docs.select(
        "doc_id",
        sharding.stored_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    `tokenizer_dir` defaults to $TOKENIZER_DIR.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return with_token_counts(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents when fitting the filters."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", F.expr("crc32(string(doc_id)) % 3 <=> 1"))
    filters = language.fit(docs.filter("NOT held_out").select("text", "lang"))
    return language.with_language(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to `standard_mix`, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs_with_repeats = (
        standard_mix(docs).with_repeats(docs).withColumn("size", word_count())
    )
    return docs_with_repeats.selectExpr(
        "doc_id", "size", "source_size", "target", "size * repeats AS taken", "repeats"
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using word trigram Jaccard similarity >= 0.9."""
    return near_duplicates.similarity_classes(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(3, 0.9)
    )


JACCARD_CLASSES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_text, lead(word, 2) OVER in_text) AS shingle
    FROM placed
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached
)
SELECT
    doc_id,
    n_shingles,
    (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and results under the base and current policies."""
    ledger = quality_rules.write_ledger(
        read_corpus_table(spark, data_dir, "documents"),
        allocate_folder(spark, "ledger"),
    )
    return quality_rules.apply_policy(ledger).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (quality_rules.BASE_POLICY.failures() != 0).alias("base_failed"),
        "kept",
        "failed_rules",
    )


QUALITY_LEDGER_SQL = r"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), phrases AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS phrase
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM phrases WHERE len(phrase) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated)
    GROUP BY doc_id
), measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        (n_words < 10)::BIGINT
        + 2 * (100 * n_repeat_words > 20 * n_words)::BIGINT
        + 4 * (100 * n_symbols > 25 * n_words)::BIGINT
        + 8 * (100 * n_dup_lines > 50 * len(lines))::BIGINT
        + 16 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::BIGINT
        + 32 * (100 * len(list_filter(words, lambda w: regexp_matches(w, '\pL'))) < 60 * n_words)::BIGINT
        + 64 * (
            100 * len(list_filter(words, lambda w: regexp_matches(w, '\p{Lu}') AND NOT regexp_matches(w, '\p{Ll}')))
            > 60 * n_words
        )::BIGINT AS failed_rules
    FROM worded LEFT JOIN covered USING (doc_id)
)
SELECT * EXCLUDE (failed_rules), failed_rules & 3 != 0 AS base_failed, failed_rules = 0 AS kept, failed_rules
FROM measured
"""


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, overlapping word count, matched benchmark items and spans."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table_name)
        for table_name in ("documents", "benchmark")
    )
    overlaps = decontamination.with_overlaps(docs, benchmark)
    return overlaps.select("doc_id", "contaminated", "overlap_words", "items", "spans")
