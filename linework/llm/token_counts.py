"""Token counts of whole texts, with a two-tier lookup inside each map task."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import PRE_TOKEN, PreTokenTable, read_vocabulary


def frequent_lengths(docs: DataFrame, vocabulary: str, text_col: str = "text", sample_rows: int = 2_000,
                     table_size: int = 50_000) -> dict[str, int]:
    """Token lengths of at most ``table_size`` frequent pre-tokens.

    They are taken from a uniform sample of about ``sample_rows`` texts.  Counts never depend on the
    table: a pre-token that it lacks is encoded where it is met.
    """
    rows = docs.count()
    sample = docs.select(F.col(text_col).alias("text")).where(F.col(text_col).isNotNull())
    sample = sample.sample(fraction=min(1.0, sample_rows / max(rows, 1)), seed=11).repartition(1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(PRE_TOKEN.findall(text))
        table = PreTokenTable(vocabulary, len)
        top = [piece for piece, _ in islice(seen.most_common(), table_size)]
        yield pd.DataFrame({"piece": top, "length": [table[piece] for piece in top]})

    return {r.piece: r.length for r in sample.mapInPandas(count, "piece string, length int").collect()}


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 1024, sample_rows: int = 2_000, table_size: int = 50_000) -> DataFrame:
    """``(id, n_bytes, n_tokens, over_limit)`` of every row, counting whole texts.

    ``tokenizer`` names a byte-level BPE file.  Counts are those of its library without added begin or
    end tokens; a special token's string inside a text counts as that one token.  The first tier of the
    lookup is a broadcast table of frequent pre-tokens' lengths (:func:`frequent_lengths`); the second
    is what each worker remembers of the others.  Rows are never shuffled.

    Null and empty texts have 0 bytes and 0 tokens; repeated rows and ids are counted each; an empty
    table gives an empty result; other columns are ignored.
    """
    vocabulary = read_vocabulary(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, frequent_lengths(docs, vocabulary, text_col, sample_rows, table_size)))

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = PreTokenTable(shared.value[0], len, shared.value[1])
        for batch in texts:
            yield pd.Series([sum(table.values(text)) for text in batch], dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col).alias(id_col), F.octet_length(text).cast("long").alias("n_bytes"),
                          tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
