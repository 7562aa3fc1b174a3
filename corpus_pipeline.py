"""Convert raw documents into packed training sequences in four stages.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last preserve their input columns. Every stage handles empty input, nulls in any column, text
of any length, duplicate rows and extra columns.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

With ``--keep-stages FOLDER``, an interrupted run resumes after its last completed stage.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmargin.llm.base.stages import compute_files_digest, run_stages
from shelfmargin.llm.base.steps import store
from shelfmargin.llm.dedup.exact_repeats import remove_repeats
from shelfmargin.llm.dedup.simhash import drop_near_duplicates
from shelfmargin.llm.filters.toxicity import CATEGORY_SEEDS, drop_toxic, train_toxicity
from shelfmargin.llm.queries import PASSAGE_WORDS, load_table, get_tokenizer_path
from shelfmargin.llm.tokens.packing import SequenceLimits, pack_documents
from shelfmargin.session import build_session
from shelfmargin.sources.files import FileSystem
from shelfmargin.sources.warehouse import Warehouse


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a classifier chain trained on the labelled data in ``sf_dir``.

    Rows are classified independently, with null text treated as empty. If there are no labels,
    no rows are dropped.
    """
    training_docs, labels = (
        load_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, train_toxicity(training_docs, labels, seeds=CATEGORY_SEEDS))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates.

    Exact duplicates count as a cluster, and all null and blank texts form a single cluster.
    Null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def without_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated substrings of at least 400 bytes and duplicated passages of over 50 words.

    ``n_chars`` is recomputed, and rows whose entire text is removed are dropped. Rows with null or
    empty input text are kept, and ids do not affect the result.
    """
    deduped_df = remove_repeats(docs, min_bytes=400, min_words=PASSAGE_WORDS)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def packed_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2,048-token sequence.

    Every row is packed, and null text encodes to just the EOS token. Other columns are dropped.
    """
    tokenizer = get_tokenizer_path("byte_bpe_50k.json")
    limits = SequenceLimits(tokens=2048)
    return pack_documents(docs, tokenizer, 0, limits).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("simhash_near_dedup", without_near_copies),
    ("suffix_array_dedup", without_repeated_strings),
    ("best_fit_packing", packed_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage in ``checkpoint_dir`` and reuse valid results.

    Changes to the documents or labels invalidate the checkpoints. Changes to the settings or
    tokenizer are not detected and require a new directory.
    """
    docs, labels = (load_table(spark, sf_dir, name) for name in ("documents", "labels"))
    checkpoint_store = Warehouse(spark, checkpoint_dir)
    return run_stages(
        STAGES, docs, sf_dir, checkpoint_store, compute_files_digest(docs, labels)
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    parser.add_argument(
        "--keep-stages", metavar="FOLDER", help="where stage results are kept"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfmargin").setLevel(logging.INFO)
    spark = build_session("corpus pipeline")
    if FileSystem(spark).exists(args.output_dir):
        parser.error(f"{args.output_dir} already exists")
    if args.keep_stages:
        packed_df = run_with_checkpoints(spark, args.data_dir, args.keep_stages)
    else:
        packed_df = run(spark, args.data_dir)
    packed_df.write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
