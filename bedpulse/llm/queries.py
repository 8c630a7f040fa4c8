"""Queries that run each operator with default settings on a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.llm.decontamination import flag_contaminated
from bedpulse.llm.documents import held_out, load
from bedpulse.llm.exact_dedup import find_exact_duplicates
from bedpulse.llm.extraction import extract_main_text, fit_block_labeller
from bedpulse.llm.jaccard import find_near_duplicates
from bedpulse.llm.language import fit_language_model, identify_language
from bedpulse.llm.lattice import Vocabulary
from bedpulse.llm.licenses import scan_licenses
from bedpulse.llm.lm_scoring import score_texts
from bedpulse.llm.packing import tokenize_and_split, pack_pieces
from bedpulse.llm.quality import fit_quality_model, score_quality
from bedpulse.llm.sentence_dedup import remove_repeated_spans
from bedpulse.llm.tokens import Encoder, vocabulary_path

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"

# One in N documents is held out when training the classifiers and the language model.
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split's labels."""
    documents = load(spark, data_dir, "documents")
    is_held_out = held_out(CLASSIFIER_FOLDS)
    model = fit_quality_model(
        documents, load(spark, data_dir, "labels").where(~is_held_out)
    )
    scored = score_quality(documents, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark item."""
    return flag_contaminated(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    documents = load(spark, data_dir, "documents")
    is_held_out = held_out(CLASSIFIER_FOLDS)
    predictions = identify_language(
        documents, fit_language_model(documents.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's sequence placement and a checksum of its token IDs."""
    encoder = Encoder(vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    pieces = tokenize_and_split(load(spark, data_dir, "documents"), encoder)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels. The *base* columns cover only licence name matches."""
    scanned = scan_licenses(load(spark, data_dir, "documents"))
    matches = F.col("licenses")
    name_matches = F.filter(matches, lambda match: match["is_name"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("bigint").alias("n_base"),
        F.array_min(name_matches["first_word"]).alias("first_word"),
        F.array_max(name_matches["first_word"]).alias("last_word"),
        _format_labels(name_matches["label"]).alias("base_labels"),
        _format_labels(matches["label"]).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component of near duplicates (Jaccard similarity >= 0.8)."""
    components = find_near_duplicates(load(spark, data_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with sentence spans deduplicated, keeping first occurrences."""
    return remove_repeated_spans(load(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = load(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_labeller(pages))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "kept_blocks"
    )


def exact_copy_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    duplicate_groups = find_exact_duplicates(load(spark, data_dir, "documents"))
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return duplicate_groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def text_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log-likelihood under models fitted on the training split."""
    vocabulary = Vocabulary.from_sentencepiece(
        vocabulary_path(PIECES_FILE, tokenizer_dir)
    )
    documents = load(spark, data_dir, "documents")
    return score_texts(documents, held_out(LANGUAGE_MODEL_FOLDS), vocabulary)


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
