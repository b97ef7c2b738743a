"""Token counts of texts of any length, as a tokenizer file gives them.

Tokenizers slow down and need much memory on huge texts.  Those are encoded in
overlapping chunks with offsets and spliced where the two encodings are sure to
agree with the encoding of the whole text: at a token start right after white
space that both chunks have.  White space ends a token for this kind of
tokenizer, so nothing before such a place changes what comes after it.  Where
an overlap has no such place, it is widened, up to the whole previous chunk.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_KNOWN_WORDS = 400_000
WHITE_SPACE = " \t\n\r\x0b\x0c"


def token_starts(tokenizer) -> Callable[[str], np.ndarray]:
    """A function giving the character offset at which each token of a text starts."""
    def starts(text: str) -> np.ndarray:
        offsets = tokenizer.encode(text, add_special_tokens=False).offsets
        return np.fromiter((a for a, _ in offsets), np.int64, len(offsets))
    return starts


def count_in_chunks(text: str, starts: Callable[[str], np.ndarray], chunk: int = 32_768, overlap: int = 256) -> int:
    """Number of tokens in ``text``, encoding at most a few chunks at a time.

    ``starts`` must encode words apart from each other, as tokenizers do that
    drop white space.
    """
    total, trusted, end = 0, 0, min(chunk, len(text))
    left = starts(text[:end])
    while end < len(text):
        # Without a boundary the next encoding starts over, so it has to reach twice as far.
        next_end, width = min(len(text), end + max(chunk, end - trusted)), overlap
        while True:
            cut = max(trusted, end - width)
            if cut > trusted and not any(blank in text[cut:end] for blank in WHITE_SPACE):
                width *= 4
                continue
            right = starts(text[cut:next_end]) + cut
            if cut == trusted:  # covers all that the left chunk has
                break
            common = [p for p in np.intersect1d(left, right)[::-1].tolist() if p > cut and text[p - 1] in WHITE_SPACE]
            if common:
                trusted = common[0]
                total += int((left < trusted).sum())
                right = right[right >= trusted]
                break
            width *= 4
        left, end = right, next_end
    return total + len(left)


@lru_cache(maxsize=2)
def _loaded(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def count_words(text: str, tokenizer, known: dict[bytes, int]) -> int:
    """Number of tokens in ``text``; ``known`` keeps the counts of words met before."""
    words = text.encode().split()
    new = list(set(words).difference(known))
    if new:
        if len(known) > MAX_KNOWN_WORDS:
            known.clear()
            new = list(set(words))
        encoded = tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        known.update(zip(new, map(len, encoded)))
    return sum(map(known.__getitem__, words))


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text", count_col: str = "n_tokens",
                 chunk_chars: int = 32_768, overlap_chars: int = 256) -> DataFrame:
    """``docs`` with the number of tokens of each whole text.

    ``tokenizer_file`` is a definition for the ``tokenizers`` library of a kind
    that drops white space; it is read once here and sent to the tasks.  No
    begin or end token is added, and nothing is truncated.  Null and empty
    texts have 0 tokens.  An existing ``count_col`` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer, known = _loaded(definition.value)
        starts = token_starts(tokenizer)
        for texts in batches:
            yield pd.Series([
                0 if not t else count_words(t, tokenizer, known) if len(t) <= chunk_chars
                else count_in_chunks(t, starts, chunk_chars, overlap_chars) for t in texts], dtype="int64")

    return docs.withColumn(count_col, count(F.col(text_col)))
