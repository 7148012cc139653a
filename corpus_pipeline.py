"""Turn raw documents into token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the folder of the corpus tables. Every
stage but the last returns only the `documents` columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, sequence

from carelens.llm import corpus, queries
from carelens.llm.corpus import DOCUMENT_COLUMNS
from carelens.llm.decontamination import remove_leaks
from carelens.llm.jaccard_join import remove_near_duplicates
from carelens.llm.relational import lookup_join, deduplicate_by_id, stored
from carelens.llm.segments import Similarity
from carelens.llm.toxicity import score_toxicity
from carelens.runtime import create_scratch_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a toxicity score below 0.5, scored independently. Null text has no matches."""
    scored_df = score_toxicity(
        docs, queries.toxicity_model(spark, sf_dir), keep=DOCUMENT_COLUMNS
    )
    return scored_df.filter("predicted = 0").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (lowest `doc_id`), plus rows with no id or no words."""
    similarity = Similarity(shingle_words=5, threshold=0.8)
    return remove_near_duplicates(docs.select(*DOCUMENT_COLUMNS), similarity)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a benchmark item, checked independently. Rows with null text are kept."""
    return remove_leaks(
        docs.select(*DOCUMENT_COLUMNS), corpus.read(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the mixture weights, emitting up to three copies with the same id.

    Texts are never truncated, so the document at the boundary of a source's quota has its copy
    count rounded. Rows are deduplicated by id, and those with no id or no words are dropped.
    """
    deduped_df = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS), "doc_id")
    usage_df = (
        queries.mix_by_words(deduped_df)
        .usage()
        .filter("taken > 0 AND 2 * taken >= size")
    )
    copy_counts_df = stored(
        usage_df.selectExpr("doc_id", "int(round(taken / size)) AS copies"), "mix"
    )
    copy_index = explode(sequence(lit(1), "copies"))
    mixed_df = lookup_join(deduped_df, copy_counts_df, ["doc_id"]).withColumn(
        "copy", copy_index
    )
    return mixed_df.select(*DOCUMENT_COLUMNS)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every row to token files and return their index. Null text yields only the end token."""
    return queries.tokenize(docs, folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run the stages on `documents`, each reading the previous stage's Parquet output.

    A stage's output and scratch space are deleted once no longer needed. Token files are written to
    `folder`; if it is omitted, they exist only for the lifetime of the application.
    """
    docs = corpus.read(spark, sf_dir, "documents")
    previous_dir = None
    *preprocessing_stages, (_, encode) = STAGES
    for name, stage in preprocessing_stages:
        output_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.mode("append").parquet(output_dir.uri)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.parquet(output_dir.pattern)
        previous_dir = output_dir
    return encode(spark, docs, sf_dir, folder)
