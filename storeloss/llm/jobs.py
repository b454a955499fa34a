"""Jobs that run the operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloss.llm.embedding_dedup import EmbeddingDedup
from storeloss.llm.hamming_search import nearest_codes, sign_code
from storeloss.llm.html_extraction import extract_main_text
from storeloss.llm.jaccard_join import JaccardJoin
from storeloss.llm.licenses import scan_licenses
from storeloss.llm.mixing import SourceMix
from storeloss.llm.packing import pack_documents
from storeloss.llm.quality import QualityClassifier
from storeloss.llm.substring_dedup import SubstringDedup
from storeloss.llm.toxicity import ToxicityClassifier

TOKENIZER_FILENAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SOURCE_MIX = SourceMix(weights=(3, 1, 2), volume=1.5, max_epochs=2)

# DuckDB query that computes the sizes and targets of :func:`mix_sources` by iterative clamping.
MIX_TARGETS_SQL = r"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source,
        coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels(level) AS (
    SELECT 0::DOUBLE
    UNION
    SELECT (1.5 * sum(source_size) - sum(if(level * weight > 2 * source_size, 2 * source_size, 0)))
        / sum(if(level * weight > 2 * source_size, 0, weight))
    FROM levels, sources GROUP BY level
)
SELECT doc_id, size, source_size,
    least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``data_dir/TABLE.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out() -> Column:
    """Flag the 20% of documents whose labels are held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the held-out set."""
    return read(spark, data_dir, "labels").filter(~held_out())


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, along with its length in code points."""
    texts_df = read(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text().alias("text")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    docs_df = read(spark, data_dir, "documents")
    chunks_df = pack_documents(
        docs_df, get_tokenizer_path(tokenizer_dir), end_id=EOS_TOKEN_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's link count and cluster at Jaccard >= 0.8 on five-word shingles."""
    return JaccardJoin().link(read(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training without held-out labels."""
    docs_df = read(spark, data_dir, "documents")
    model = ToxicityClassifier().fit(docs_df, load_training_labels(spark, data_dir))
    return _classify_documents(docs_df, model.score(), TOXICITY_THRESHOLD)


def search_binary_codes(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest neighbours of every 50th embedding by sign-bit Hamming distance."""
    embeddings_df = read(spark, data_dir, "embeddings")
    codes_df = embeddings_df.select(
        "vec_id", sign_code(F.col("embedding")).alias("code")
    )
    return nearest_codes(codes_df, codes_df.filter(F.col("vec_id") % 50 == 0), k)


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses and matching sentence ids, comma-separated."""
    licenses_df = scan_licenses(read(spark, data_dir, "documents"))
    array_columns = ("licenses", "sentence_ids")
    return licenses_df.withColumns(
        {name: F.array_join(name, ",") for name in array_columns}
    )


def link_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and cluster at a cosine similarity threshold of 0.9."""
    return EmbeddingDedup().link(read(spark, data_dir, "embeddings"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each document's word count in a mix of 150% of the corpus, capped at two epochs."""
    plan_df = SOURCE_MIX.plan(read(spark, data_dir, "documents"))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training without held-out labels."""
    docs_df = read(spark, data_dir, "documents")
    model = QualityClassifier().fit(docs_df, load_training_labels(spark, data_dir))
    return _classify_documents(docs_df, model.score(), QUALITY_THRESHOLD)


def cut_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 400-byte substrings and return per-document statistics."""
    deduplicated_df = SubstringDedup(keep_first=False).cut(
        read(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _classify_documents(
    docs_df: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored_df = docs_df.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
