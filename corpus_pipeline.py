"""Pipeline that turns raw documents into a tokenized training mix.

Each stage reads the previous stage's full output and is written to Parquet before the next begins.
All stages but the last preserve the ``documents`` schema. Run it with
``spark-submit corpus_pipeline.py DATA OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm import bpe, mixing, personal_data, toxicity
from cartcast.llm.jaccard_join import drop_near_duplicates
from cartcast.llm.queries import SOURCE_WEIGHTS, train_toxicity_model
from cartcast.llm.tables import read_table
from cartcast.llm.tokenizer import load_tokenizer
from cartcast.session import get_session
from cartcast.sources.scratch import resolve_output_folder, scratch_space


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Texts with no words are always kept.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    masked_df = personal_data.mask_personal_data(docs, personal_data.fit_tagger(docs))
    return masked_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, treating null as its own source.

    Each document is sampled up to twice, so the output can contain duplicate ids.
    """
    return mixing.mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text, returning ``doc_id``, ``lang``, ``source``, ``n_tokens``, ``ids`` and ``decoded_sha256``.

    ``decoded_sha256`` is the digest of the decoded token ids. A null text gets no ids and the digest of empty bytes.
    """
    tokenizer = load_tokenizer()
    encoded_df = bpe.encode(docs, tokenizer, keep=("doc_id", "lang", "source"))
    return bpe.decode(encoded_df, tokenizer, with_ids=True).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to a new subfolder of ``output_dir``, which defaults to a new folder under
    ``spark.checkpoint.dir``.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (stage_name, apply_stage) in enumerate(STAGES, start=1):
        path = f"{output_root}/{stage_number}_{stage_name}"
        with scratch_space():
            result_df = apply_stage(spark, docs, sf_dir)
            result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into a tokenized training mix."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="folder for the stages' results")
    arguments = parser.parse_args()
    run(get_session(), arguments.data, arguments.output)
