"""Sample whole texts for classifier training, within row and character limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.literals import literal_frame
from cartcast.llm.columns import sanitize_text
from cartcast.sources.scratch import checkpoint


def sample_texts(docs: DataFrame, max_rows: int, max_chars: int) -> DataFrame:
    """Return the hash ``key`` and ``text`` of up to ``max_rows`` distinct texts, with at most ``max_chars`` in total.

    Texts are selected in hash order, skipping any that exceed the remaining character budget, so the
    sample is independent of row order and duplicates.
    """
    texts = docs.select(sanitize_text().alias("text")).withColumn(
        "key", F.xxhash64("text")
    )
    sizes = checkpoint(texts.select("key", F.length("text").alias("chars")).distinct())
    # Hashes are uniform, so the smallest fall in this fraction of the range. Without the filter,
    # every task would send ``max_rows`` rows.
    fraction = (2 * max_rows + 100) / max(sizes.count(), 1)
    candidates = (
        sizes.filter(F.col("key") / 2.0**64 + 0.5 <= fraction)
        .orderBy("key", "chars")
        .limit(max_rows)
    )
    sampled_keys, remaining_chars = [], max_chars
    for key, chars in candidates.collect():
        if chars <= remaining_chars:
            sampled_keys.append((key,))
            remaining_chars -= chars
    keys_df = F.broadcast(literal_frame(docs.sparkSession, sampled_keys, "key bigint"))
    return texts.join(keys_df, "key").groupBy("key").agg(F.min("text").alias("text"))
