"""Corpus pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages
except the last preserve their input columns, regardless of name. Nulls, ties and duplicate rows are
handled as documented by each stage's operator. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, size, struct, when

from lumagrade.cli import main
from lumagrade.llm.corpus import drop_rejected, cleanup_stored_tables
from lumagrade.llm.jaccard_join import drop_near_duplicates
from lumagrade.llm.packing import assemble_sequences
from lumagrade.llm.perplexity import classify_by_perplexity
from lumagrade.llm.quality_rules import apply_quality_rules
from lumagrade.llm.queries import (
    build_packing_plan,
    read_corpus_table,
    get_trusted_documents,
)
from lumagrade.llm.suffix_dedup import remove_repeated_bytes
from lumagrade.runtime import resolve_output_folder
from lumagrade.sources.outputs import RunFolder


def filter_by_perplexity(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no words or with high perplexity under a model trained on documents labelled as good."""
    trusted_docs = get_trusted_documents(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return drop_rejected(docs, classify_by_perplexity(docs, trusted_docs))


def filter_by_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, too short, too repetitive or rejected by the quality rule vote."""
    return drop_rejected(docs, apply_quality_rules(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near duplicates (80% Jaccard on five-word shingles), keeping the smallest id."""
    return drop_near_duplicates(docs, n_words=5, percent=80)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 200-byte substrings and drop documents left with no words as a result.

    Documents with no such substring, including null and empty ones, are unchanged. The rest get ``n_chars`` updated.
    """
    nested_docs = docs.select("doc_id", "text", struct("*").alias("document"))
    cleaned_docs = remove_repeated_bytes(nested_docs, length=200, whole_characters=True)
    is_unchanged = size("spans") == 0
    text = col("kept_bytes").cast("string")
    document = col("document")
    for name, value in (("text", text), ("n_chars", length(text))):
        if name in docs.columns:
            document = document.withField(
                name, when(is_unchanged, col("document")[name]).otherwise(value)
            )
    retained_rows = when(is_unchanged | text.rlike(r"\S"), array(document))
    return cleaned_docs.select(inline(retained_rows))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return each chunk's ids and position. Null text counts as empty."""
    return build_packing_plan(docs, with_ids=True)


STAGES = [
    ("quality_classifier", filter_by_perplexity),
    ("quality_rules", filter_by_quality_rules),
    ("near_duplicates", deduplicate_documents),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, checkpointing each stage to ``<out>/<stage>``.

    Write the training sequences to ``<out>/sequences`` and return each chunk's position within them.
    Rerunning with the same ``out`` resumes an interrupted run after its last completed stage.
    """
    run_folder = RunFolder(spark, resolve_output_folder(spark, out), {"tables": sf_dir})
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        with cleanup_stored_tables(spark):
            docs = run_folder.table(name, lambda: stage(spark, docs, sf_dir))
    run_folder.table("sequences", lambda: assemble_sequences(docs))
    return docs


if __name__ == "__main__":
    main(offered={"run": run})
