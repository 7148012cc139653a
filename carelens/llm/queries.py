"""Jobs that run each operator with its production parameters on a directory of corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from carelens.llm import corpus
from carelens.llm.decontamination import flag_leaks
from carelens.llm.embedding_dedup import near_duplicate_vectors
from carelens.llm.jaccard_join import similar_groups
from carelens.llm.language import identify_languages, train_language_model
from carelens.llm.mixing import MixPlan, mix_sources, assign_cyclic_weights
from carelens.llm.segments import Similarity
from carelens.llm.token_counts import count_section_tokens
from carelens.llm.token_files import read_token_files, write_token_files
from carelens.llm.toxicity import ToxicityModel, train_toxicity_model, score_toxicity
from carelens.llm.url_filter import (
    Rule,
    classify_urls,
    label_by_host_words,
    train_url_model,
)
from carelens.runtime import create_scratch_folder

COUNTING_RANKS_FILE = "byte_bpe_50k.tiktoken"
TRAINING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = corpus.read(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~corpus.held_out()))
    )
    return _with_held_out(predictions)


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and attribute them to its lines."""
    return count_section_tokens(
        corpus.read(spark, data_dir, "documents"), COUNTING_RANKS_FILE
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    docs, benchmark = (
        corpus.read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_leaks(docs, benchmark)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL. Spam keywords in hostnames provide the training labels."""
    pages = corpus.read(spark, data_dir, "pages")
    return classify_urls(pages, train_url_model(label_by_host_words(pages)), URL_RULES)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back their index."""
    return tokenize(corpus.read(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors within each label that are connected by cosine similarity of at least 0.98."""
    return near_duplicate_vectors(
        corpus.read(spark, data_dir, "embeddings"), threshold=0.98
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    docs = corpus.read(spark, data_dir, "documents")
    return similar_groups(docs, Similarity(shingle_words=4, threshold=0.85))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set's labels."""
    docs = corpus.read(spark, data_dir, "documents")
    return _with_held_out(score_toxicity(docs, toxicity_model(spark, data_dir)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    usage = mix_by_words(corpus.read(spark, data_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, excluding the holdout set."""
    docs, labels = (
        corpus.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity_model(docs, labels.filter(~corpus.held_out()))


def mix_by_words(docs: DataFrame) -> MixPlan:
    """Plan a mix using `SOURCE_WEIGHTS`, with sizes in words and up to three epochs per source."""
    size = corpus.word_count(corpus.sanitize_text())
    return mix_sources(
        docs, size, assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=3
    )


def tokenize(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write token files to `folder` (scratch storage by default) and read back their index."""
    folder = folder or create_scratch_folder(docs.sparkSession, "tokens").uri
    write_token_files(docs, folder, TRAINING_TOKENIZER_FILE, END_OF_DOCUMENT_ID)
    return read_token_files(docs.sparkSession, folder)


def _with_held_out(results: DataFrame) -> DataFrame:
    return results.select(
        "doc_id", corpus.held_out().alias("held_out"), *results.columns[1:]
    )
