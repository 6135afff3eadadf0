"""Token counts: how many tokens each text has, without making the token ids of any text.

Each distinct pre-token is tokenized once and leaves only its number of pieces. A
document's count is the sum of those numbers over its pre-tokens, each times its
frequency in the document. The join of the two happens by look-up inside each task:
frequencies never leave it, so nothing is shuffled and frequent words need no care.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emlak.llm.common import column
from emlak.llm.pieces import blocks, pre_tokens, shared_pieces, tokenizer_json


def count_tokens(texts: list[str | None], json_text: str) -> list[int]:
    """The number of tokens of each text."""
    table, totals = shared_pieces(json_text, len), []
    for block in blocks(texts):
        split = [pre_tokens(t) for t in block]
        pieces = table.learn(split)
        totals += [sum(pieces[p] * n for p, n in Counter(parts).items()) for parts in split]
    return totals


def token_count(text: Column, tokenizer_path: str | None = None) -> Column:
    """The number of tokens of a text column; see `with_token_counts`."""
    json_text = tokenizer_json(tokenizer_path)

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(count_tokens(texts.to_pylist(), json_text), pa.int64())

    return F.arrow_udf(count, "long")(text.cast("string"))


def with_token_counts(
    docs: DataFrame, out: str = "n_tokens", text_col: str = "text", tokenizer_path: str | None = None
) -> DataFrame:
    """`docs` with a column `out`: the number of tokens of the whole text.

    Counts are those of the `tokenizers` library for the given JSON file (by default
    TOKENIZER_FILE in $TOKENIZER_DIR) without added begin or end tokens. Special
    strings inside a text count as the library handles them by default. A missing or
    empty text has 0 tokens. An existing column `out` is replaced.
    """
    return docs.withColumn(out, token_count(column(docs, text_col), tokenizer_path))
