"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the data directory. Every stage
except the last preserves its input columns. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeloss.llm import jobs
from storeloss.llm.frames import settled
from storeloss.llm.jaccard_join import JaccardJoin
from storeloss.llm.packing import pack_documents
from storeloss.llm.quality import QualityClassifier
from storeloss.llm.substring_dedup import SubstringDedup

# A passage qualifies at either threshold. The byte threshold also covers scripts without spaces.
MAX_PASSAGE_WORDS = 51
PASSAGE_BYTES = 280


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``.

    Each row, including duplicates, is scored on its full text only. Null and blank texts are
    dropped.
    """
    training_data = jobs.read(spark, sf_dir, "documents"), jobs.load_training_labels(
        spark, sf_dir
    )
    model = QualityClassifier().fit(*training_data)
    return model.filter(docs, jobs.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster.

    Null ids sort last. Null and blank texts never match and are retained.
    """
    return JaccardJoin().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 51 words or 280 bytes, keeping the first occurrence.

    Occurrences are ordered by id, nulls last. Rows with the same id and text get the same edits.
    ``n_chars`` is recomputed, and documents left with null or blank text are dropped.
    """
    dedup = SubstringDedup(PASSAGE_BYTES, min_words=MAX_PASSAGE_WORDS)
    deduplicated = dedup.deduplicate(docs).filter(F.col("text").rlike(r"\S"))
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to meet its target.

    Upsampling adds rows with the same ``doc_id``. Null and blank texts count as zero words.
    """
    return jobs.SOURCE_MIX.apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their token ids.

    Rows with null or duplicate ids are packed too. A null or empty text yields only the EOS token.
    """
    segments = pack_documents(docs, jobs.get_tokenizer_path(), end_id=jobs.EOS_TOKEN_ID)
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory for the next stage to
    read. A stage's intermediate tables are deleted as soon as it finishes.
    """
    docs = jobs.read(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = settled(partial(apply_stage, spark))(docs, sf_dir)
    return docs
