"""Quality rules on repetition: how much of a text lies inside repeated word n-grams and repeated lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.blocks import CODES, Block, Powers, Rolling, repeated, text_blocks, within

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LINE_SHARE = 0.3
#: Largest share of a text's characters that may lie in repeated n-grams, by words in the n-gram.
MAX_GRAM_SHARES = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "line_share double, gram_shares array<double>, base_failed boolean, kept boolean"
)
SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])


def covered(marks: np.ndarray, n: int, words: int) -> np.ndarray:
    """Words inside at least one marked window of n words."""
    steps = np.zeros(words + 1, np.int64)
    steps[: len(marks)] += marks
    steps[n : n + len(marks)] -= marks
    return np.cumsum(steps[:words]) > 0


def measure(block: Block, powers: Powers, max_gram_shares: dict[int, float]) -> dict[str, np.ndarray]:
    """Counts and shares of each document of a block."""
    docs, characters = block.docs, np.append(0, np.cumsum((block.data & 0xC0) != 0x80))
    starts, ends, owner = block.words()
    lengths = characters[ends] - characters[starts]
    text = Rolling(CODES[block.data], powers)
    words = Rolling(text.of(starts, ends), powers)
    total = np.bincount(owner, lengths, docs)
    at = np.arange(len(starts))

    def windows(n: int) -> np.ndarray:
        """Keys of all windows of n words that stay inside one document, unique numbers for the others."""
        first = at[: max(0, len(at) - n + 1)]
        keys = within(words.of(first, first + n), owner[: len(first)])
        return np.where(owner[: len(first)] == owner[n - 1 : n - 1 + len(first)], keys, first.astype(np.uint64))

    gram_shares = []
    for n in max_gram_shares:
        inside = covered(repeated(windows(n))[1], n, len(starts))
        gram_shares.append(np.bincount(owner[inside], lengths[inside], docs) / np.maximum(total, 1))
    thrice = covered(repeated(windows(3))[0], 3, len(starts))
    line_starts, line_ends, line_docs = block.lines()
    solid = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_docs = line_starts[solid], line_ends[solid], line_docs[solid]
    again = repeated(within(text.of(line_starts, line_ends), line_docs))[1]
    line_chars = characters[line_ends] - characters[line_starts]
    whole = np.bincount(line_docs, line_chars, docs)
    return {
        "n_words": np.bincount(owner, minlength=docs),
        "word_chars": total.astype(np.int64),
        "n_symbols": block.count(SYMBOLS[block.data]),
        "n_dup_lines": np.bincount(line_docs[again], minlength=docs),
        "n_repeat_words": np.bincount(owner[thrice], minlength=docs),
        "line_share": np.bincount(line_docs[again], line_chars[again], docs) / np.maximum(whole, 1),
        "gram_shares": np.stack(gram_shares, 1) if gram_shares else np.zeros((docs, 0)),
    }


def judge(
    block: Block,
    powers: Powers,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    max_line_share: float = MAX_LINE_SHARE,
    max_gram_shares: dict[int, float] | None = None,
) -> dict[str, np.ndarray]:
    """The measures of each document with the two verdicts."""
    limits = MAX_GRAM_SHARES if max_gram_shares is None else max_gram_shares
    found = measure(block, powers, limits)
    failed = (found["n_words"] < min_words) | (100 * found["n_repeat_words"] > max_repeat_percent * found["n_words"])
    over = (found["gram_shares"] > np.array(list(limits.values()))).any(1) | (found["line_share"] > max_line_share)
    return found | {"base_failed": failed, "kept": ~failed & ~over}


def repetition_quality(docs: DataFrame, **limits) -> DataFrame:
    """One row per document with its repetition measures and the verdict `kept`.

    A text is rejected if it has fewer than `min_words` words, if more than `max_repeat_percent` of its words lie in
    repeated three-word windows, if repeated lines (after the first) hold more than `max_line_share` of the characters
    of its lines, or if for some n the characters inside repeated n-grams (after the first) exceed their share in
    `max_gram_shares`. Words are runs of characters other than ASCII white space. A null or empty text has no words
    and is rejected; repeated rows are judged one by one; an empty table gives an empty table.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for block in text_blocks(batches):
            found = judge(block, powers, **limits)
            found["gram_shares"] = list(found["gram_shares"])
            yield pa.RecordBatch.from_arrays([block.rows.column(0), *map(pa.array, found.values())], names)

    names = [column.split()[0] for column in SCHEMA.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, SCHEMA)


def keep_good(docs: DataFrame, **limits) -> DataFrame:
    """The rows whose text passes `repetition_quality`, all columns unchanged, whatever they are called."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for block in text_blocks(batches):
            yield block.rows.filter(pa.array(judge(block, powers, **limits)["kept"]))

    return docs.mapInArrow(keep, docs.schema)
