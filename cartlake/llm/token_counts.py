"""Exact token statistics for a corpus, computed in one pass from a histogram of document lengths.

A corpus of T tokens has fewer than sqrt(2 T) + 1 distinct lengths, so the histogram is small. Its
suffix sums give totals, quantiles and the loss at any context limit without rescanning the text.
"""

import base64
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property
from pathlib import Path
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from cartlake.llm.arrays import to_struct_array
from cartlake.llm.frames import annotate, materialize
from cartlake.operators.windows import SlicedWindow

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE vocabularies; rank files do not include it.
# The usual `\s+(?!\S)` is matched in blocks, as a million spaces would overflow the regex stack.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{4096})*\s{1,4096}(?!\S)|\s+"
)

Encoder = Callable[[str], Sequence]


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a vocabulary file, serialized with tasks so executors need no local copy."""

    suffix: str
    vocabulary: bytes

    @classmethod
    def from_file(cls, path: str | None = None) -> Self:
        """Read a `.tiktoken` rank file, a `tokenizers` `.json` file or a SentencePiece `.model`.

        Defaults to `DEFAULT_VOCABULARY` in the `$TOKENIZER_DIR` directory.
        """
        file = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY)
        if file.suffix not in _LOADERS:
            raise ValueError(f"{file} does not end in one of {', '.join(_LOADERS)}")
        return cls(file.suffix, file.read_bytes())

    @cached_property
    def encode(self) -> Encoder:
        """The text encoder. It adds no special tokens and treats any in the input as plain text."""
        return _LOADERS[self.suffix](self.vocabulary)


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Add or replace `n_tokens`, the untruncated token count of each text (0 for null)."""
    lazy_tokenizer = Tokenizer(tokenizer.suffix, tokenizer.vocabulary)

    def count_batch_tokens(texts: pa.Array) -> pa.StructArray:
        counts = [len(lazy_tokenizer.encode(text or "")) for text in texts.to_pylist()]
        return to_struct_array(n_tokens=pa.array(counts, pa.int64()))

    return annotate(docs, text_col, count_batch_tokens, "n_tokens BIGINT")


def length_histogram(token_counts: DataFrame) -> DataFrame:
    """Return one row per distinct `n_tokens` in the output of `count_tokens` (none if it is empty).

    `n_docs` counts the rows of that length, including duplicates. `docs_at_least` and
    `tokens_at_least` count the rows of at least that length and their tokens. `truncated_tokens`
    is the number of tokens left if every document is truncated to that length, and `quantile` is
    the fraction of documents left intact. `total_docs` and `total_tokens` are corpus-wide totals.
    """
    histogram = materialize(
        token_counts.groupBy("n_tokens").agg(count("*").alias("n_docs"))
    )
    length = col("n_tokens")
    n_docs = col("n_docs")
    total_docs, total_tokens = histogram.agg(
        F.sum(n_docs), F.sum(length * n_docs)
    ).first()
    length_desc_window = SlicedWindow.over(histogram, [], [-length])
    suffix_sums = length_desc_window.with_sum_before("longer_docs", n_docs)
    suffix_sums = suffix_sums.with_sum_before("longer_tokens", length * n_docs).result()
    excess_tokens = col("longer_tokens") - length * col("longer_docs")
    return suffix_sums.select(
        length,
        n_docs,
        (col("longer_docs") + n_docs).alias("docs_at_least"),
        (col("longer_tokens") + length * n_docs).alias("tokens_at_least"),
        (lit(total_tokens) - excess_tokens).alias("truncated_tokens"),
        ((lit(total_docs) - col("longer_docs")) / total_docs).alias("quantile"),
        lit(total_docs).cast("bigint").alias("total_docs"),
        lit(total_tokens).cast("bigint").alias("total_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return, for each probability (`share`), the smallest `n_tokens` whose CDF reaches it."""
    decimal_probs = array(*(lit(Decimal(str(p))) for p in probabilities))
    exploded = histogram.withColumn("share", explode(decimal_probs))
    candidates = exploded.filter(
        "total_docs - docs_at_least + n_docs >= share * total_docs"
    )
    by_share = candidates.groupBy(col("share").cast("double").alias("share"))
    return by_share.agg(F.min("n_tokens").alias("n_tokens"))


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `tokens_kept` and the truncated document count, `docs_cut`, per `context_limit`."""
    exploded = histogram.withColumn("context_limit", explode(lit(list(limits))))
    limit = col("context_limit")
    # Suffix sums decrease with length, so the maximum above a limit covers all longer documents.
    docs_over_limit, long_doc_tokens = (
        F.max(when(col("n_tokens") > limit, col(name)).otherwise(0))
        for name in ("docs_at_least", "tokens_at_least")
    )
    tokens_kept = F.max("total_tokens") - long_doc_tokens + limit * docs_over_limit
    return exploded.groupBy(limit).agg(
        tokens_kept.alias("tokens_kept"), docs_over_limit.alias("docs_cut")
    )


def _load_tiktoken(vocabulary: bytes) -> Encoder:
    import tiktoken

    lines = map(bytes.split, vocabulary.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def _load_huggingface(vocabulary: bytes) -> Encoder:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def _load_sentencepiece(vocabulary: bytes) -> Encoder:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=vocabulary).encode


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_huggingface,
    ".model": _load_sentencepiece,
}
