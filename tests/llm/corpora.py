"""Helpers for small synthetic corpora, and edge-case texts every text operator must handle."""

import random
import re
from collections.abc import Callable

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "1234 ... !!!",
    "nul\x00inside and no break here",
    "ÄÖÜ straße 東京 😀 İstanbul",
    "x" * 70_000,
    "again " * 3_000,
]


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate random words; repeated phrases are unlikely unless the vocabulary is tiny."""
    return " ".join(f"wö{rng.randrange(vocabulary)}" for _ in range(n_words))


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_doc_rows(texts: list[str | None]) -> list[tuple[int, str | None]]:
    """Build `DOCS_SCHEMA` rows with sequential document IDs."""
    return list(enumerate(texts))


def record_results(func: Callable, results: list) -> Callable:
    """Wrap `func` so that each return value is also appended to `results`."""

    def wrapper(*args):
        results.append(func(*args))
        return results[-1]

    return wrapper
