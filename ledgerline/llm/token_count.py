"""Token counts of whole texts, with a shortcut for words that are one token.

Before the job starts, every vocabulary string is encoded alone. Those that come back as
one token are proven: wherever such a string is a whole piece of text, it counts one. Only
other pieces go through the merges of the tokenizers library, each distinct piece once per
worker.
"""

from __future__ import annotations

import functools
import json

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import pieces


def whole_tokens(tokenizer_json: str) -> list[str]:
    """The vocabulary strings that encode alone as exactly one token."""
    tokenizer = pieces.load(tokenizer_json)
    special = {t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
    ids = [i for i in range(tokenizer.get_vocab_size()) if i not in special]
    texts = [t for t in tokenizer.decode_batch([[i] for i in ids]) if t and chr(0xFFFD) not in t]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return sorted({t for t, e in zip(texts, encoded) if len(e.ids) == 1})


@functools.lru_cache(maxsize=4)
def counter(tokenizer_json: str, singles: tuple[str, ...]):
    """A function from text to its number of tokens; one per worker process."""
    tokenizer = pieces.load(tokenizer_json)
    rule = pieces.cutting_rule(tokenizer_json)
    special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
    table = pieces.PieceTable(tokenizer, len, dict.fromkeys(singles, 1))

    def count(text: str) -> int:
        if rule is None or any(s in text for s in special):
            return len(tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(table.__getitem__, rule.findall(text)))

    return count


def token_counter(spark: SparkSession, tokenizer_path: str):
    """A column function that counts the tokens of a text column.

    The count is the tokenizers library's own for the whole text, without added special
    tokens; special strings inside a text count as the library counts them. A null or
    empty text has 0 tokens.
    """
    tokenizer_json = pieces.read_tokenizer(tokenizer_path)
    shared = spark.sparkContext.broadcast((tokenizer_json, tuple(whole_tokens(tokenizer_json))))

    @F.arrow_udf("bigint")
    def n_tokens(texts: pa.Array) -> pa.Array:
        count = counter(*shared.value)
        return pa.array([count(t) if t else 0 for t in texts.to_pylist()], pa.int64())

    def apply(text: Column) -> Column:
        return n_tokens(text)

    return apply
