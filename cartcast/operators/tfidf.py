"""TF-IDF weights of the tokens in a text column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.operators.lookup import Lookup, join_lookup
from cartcast.sources.scratch import checkpoint

# A token is a sequence of two or more letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tfidf(df: DataFrame, text_col: str, id_col: str = "row_seq") -> DataFrame:
    """Return one row per ``id_col`` and lowercased token, with its term_count and TF-IDF weight.

    Each row is a document. The inverse document frequency is ln((1 + N) / (1 + df)) + 1, and each
    document's weights are L2-normalized. All clicks on an item repeat its text, so each distinct text is
    tokenized and weighted once. The weights are then joined back to the rows on a hash of the text.
    """
    text_id = F.expr(f"unhex(sha2({text_col}, 256)) AS text_id")
    texts_df = checkpoint(
        df.groupBy(text_col).agg(F.count("*").alias("copies")).select("*", text_id)
    )
    num_documents = texts_df.agg(F.sum("copies")).first()[0] or 0

    tokens_sql = f"explode(regexp_extract_all(lower({text_col}), r'{TOKEN_PATTERN}', 0)) AS token"
    tokens_df = texts_df.selectExpr("text_id", "copies", tokens_sql)
    term_counts_df = checkpoint(
        tokens_df.groupBy("text_id", "copies", "token").agg(
            F.expr("int(count(*)) AS term_count")
        )
    )
    idf = F.expr(f"ln({1 + num_documents} / (1 + sum(copies))) + 1 AS idf")
    idf_lookup = Lookup.of(
        term_counts_df.groupBy("token").agg(idf, F.count("*").alias("texts")),
        weight="texts",
    )

    raw_weight = F.col("term_count") * F.col("idf")
    weight = raw_weight / F.sqrt(
        F.sum(raw_weight * raw_weight).over(Window.partitionBy("text_id"))
    )
    weights_df = join_lookup(
        term_counts_df, idf_lookup, ["token"], spread_by=["text_id"]
    ).select("text_id", "token", "term_count", weight.alias("weight"))
    weights_lookup = Lookup.of(weights_df, weight="copies", traffic=texts_df)
    joined_df = join_lookup(
        df.select(id_col, text_id), weights_lookup, ["text_id"], [id_col]
    )
    return joined_df.filter("token IS NOT NULL").drop("text_id")
