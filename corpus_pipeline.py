"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
contains the auxiliary tables `labels` and `benchmark`. The first four stages filter rows and keep
all columns. See `bedpulse.llm.documents` for how null, empty and duplicate rows are handled.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/corpus corpus_pipeline.py DATA_DIR TARGET
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.llm.decontamination import drop_contaminated
from bedpulse.llm.documents import held_out, load
from bedpulse.llm.exact_dedup import drop_exact_duplicates
from bedpulse.llm.jaccard import drop_near_duplicates
from bedpulse.llm.packing import tokenize_and_split, pack_pieces
from bedpulse.llm.quality import drop_low_quality, fit_quality_model
from bedpulse.llm.queries import CLASSIFIER_FOLDS, TOKENIZER_FILE
from bedpulse.llm.tasks import shuffles_freed, store
from bedpulse.llm.tokens import Encoder, vocabulary_path
from bedpulse.session import build_session
from bedpulse.sinks.commits import CommitFolder
from bedpulse.sinks.parquet import Report, write_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Without usable labels, nothing is dropped."""
    train_labels = load(spark, sf_dir, "labels").where(~held_out(CLASSIFIER_FOLDS))
    return drop_low_quality(docs, fit_quality_model(docs, train_labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, treating null and empty text as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Documents without words are never clustered."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. An empty benchmark drops nothing."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    chunks = tokenize_and_split(docs, Encoder(vocabulary_path(TOKENIZER_FILE)))
    packed = pack_pieces(chunks.withColumn("ids_crc32", F.crc32("token_ids")))
    return packed.select(*packed.drop("token_ids").columns, "token_ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next."""
    docs = load(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        output = store(stage(spark, docs, sf_dir), name)
        if previous_output:
            previous_output.release()
        docs, previous_output = output.rows, output
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, target: str) -> Report:
    """Like `run`, but commit each stage under its name in `target` so that a rerun can resume.

    Resumes after the last committed stage, so different input requires a different `target`.
    Returns the row count of each executed stage, and the final output path under `result`.
    """
    outputs = [CommitFolder(spark, f"{target}/{name}") for name, _ in STAGES]
    num_completed = max(
        (stage_no for stage_no, output in enumerate(outputs, 1) if output.current()),
        default=0,
    )
    latest_path = outputs[num_completed - 1].last().path if num_completed else None
    report = {}
    for (name, stage), output in zip(STAGES[num_completed:], outputs[num_completed:]):
        docs = (
            spark.read.parquet(latest_path)
            if latest_path
            else load(spark, sf_dir, "documents")
        )
        result = stage(spark, docs, sf_dir)
        with output.rewriting() as latest_path, shuffles_freed(spark):
            report[name] = write_parquet(result, latest_path)["rows"]
    return report | {"result": latest_path}


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "target", help="folder for the stages; name it again to resume a run"
    )
    args = parser.parse_args()
    print(
        json.dumps(
            run_resumable(build_session("corpus-pipeline"), args.data_dir, args.target)
        )
    )


if __name__ == "__main__":
    main()
