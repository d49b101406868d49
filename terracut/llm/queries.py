"""Corpus operators applied to the full tables of a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from terracut.llm.chat import render_perspectives
from terracut.llm.cross_polytope import CrossPolytopeIndex
from terracut.llm.jaccard import jaccard_join
from terracut.llm.lines import drop_duplicate_lines
from terracut.llm.mixing import SourceMix, weights_from_pattern
from terracut.llm.packing import pack_documents
from terracut.llm.pii import replace_personal_data
from terracut.llm.quality import train_quality_model
from terracut.llm.threshold_search import top_inner_products
from terracut.llm.urls import Segmenter, classify_urls, extract_visible_text
from terracut.session import create_local_dataframe
from terracut.sources.folders import Location
from terracut.sources.tables import read_table

# Minimum score for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.3

# Mixing weights, assigned to the sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)

# URL rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Spark config key for the secret used to generate PII surrogates. The default is public, so use it only for demos.
SURROGATE_KEY_SETTING = "spark.terracut.surrogateSecret"
DEMO_SURROGATE_KEY = "for trials only"


def with_checksums(sequences: DataFrame) -> DataFrame:
    """Return packed chunks with a CRC32 of their token ids. Each chunk fills its sequence, so ``offset`` is 0."""
    return sequences.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "ids",
    )


def packed_sequences(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Split all documents into unpadded sequences of up to 1,024 tokens."""
    return with_checksums(
        pack_documents(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def with_quality_score(
    documents: DataFrame, data_dir: Location, score_column: str = "score"
) -> DataFrame:
    """Score documents with a model trained on the quality labels in ``data_dir``, holding out 20% of the labels."""
    spark = documents.sparkSession
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    model = train_quality_model(read_table(spark, data_dir, "documents"), train_labels)
    return model.score(documents, score_column=score_column)


def quality_scores(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each document's quality ``score``, ``predicted`` label and ``held_out`` flag."""
    scored = with_quality_score(read_table(spark, data_dir, "documents"), data_dir)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the number of words ``taken`` from each document when sources are mixed by weight."""
    plan = SourceMix(
        read_table(spark, data_dir, "documents"), weights_from_pattern(SOURCE_WEIGHTS)
    ).plan()
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each document's near-duplicate group and link count (Jaccard threshold 0.75, five-word shingles)."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def _load_queries_and_corpus(
    spark: SparkSession, data_dir: Location
) -> tuple[DataFrame, DataFrame]:
    embeddings = read_table(spark, data_dir, "embeddings")
    return embeddings.filter("vec_id % 50 = 0"), embeddings


def nearest_by_cosine(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the five approximate nearest neighbors of each embedding whose id is divisible by 50."""
    queries, corpus = _load_queries_and_corpus(spark, data_dir)
    return CrossPolytopeIndex(corpus).search(queries)


def highest_inner_products(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the top five integer inner products for each embedding whose id is divisible by 50."""
    return top_inner_products(*_load_queries_and_corpus(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Classify each page as allow or block by rule, falling back to the words in its URL."""
    pages = read_table(spark, data_dir, "pages")
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    classified = classify_urls(
        pages.select("page_id", "url"),
        rules,
        Segmenter(pages, extract_visible_text(col("html"))),
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def chat_perspectives(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Render each conversation as training text with a loss mask, once per participant."""
    return render_perspectives(read_table(spark, data_dir, "conversations"))


def pseudonymized_texts(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each document with its PII replaced by surrogates, along with their positions."""
    secret = spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_KEY)
    return replace_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), secret
    )


def deduplicated_lines(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return drop_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
