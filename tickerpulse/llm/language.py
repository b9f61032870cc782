"""Language identification by compression.

Each language is represented by a zstandard dictionary of raw text. A text belongs to the language whose dictionary
makes it smallest. The decision counts as unsure when the runner-up is nearly as small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.sampling import sample_per_class

#: The answer for texts without a letter.
UNDETERMINED = "und"
RESULT = "language string, score double, unsure boolean"

_NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
_LETTER = regex.compile(r"\p{L}")
#: Characters compressed at a time, so that the dictionary stays within reach of the whole text.
BLOCK_CHARS = 4_000


def normalised(text: str) -> str:
    """Lower-case words separated by single spaces; empty for a text without a letter, such as one of marks and emoji."""
    return _NOT_LETTERS.sub(" ", text.lower()).strip() if _LETTER.search(text) else ""


@dataclass(frozen=True)
class LanguageModel:
    """Raw dictionary content for each language."""

    samples: dict[str, bytes]
    level: int = 6
    #: Below this relative gain over the runner-up, a decision is unsure.
    min_margin: float = 0.01


def fit_languages(labelled: DataFrame, text_col: str = "text", language_col: str = "lang", key_col: str = "doc_id",
                  rows: int = 100, chars_per_row: int = 400) -> LanguageModel:
    """Learns one dictionary per language from about `rows` texts of each, taking `chars_per_row` from each text's middle.

    Dictionaries hold at most about 4 * rows * chars_per_row bytes per language, whatever the size of the input.
    Rows with a null language, key or text teach nothing.
    """
    sample = sample_per_class(labelled.select(key_col, language_col, text_col).where(F.col(text_col).isNotNull()),
                              language_col, key_col, rows)
    middle = F.greatest(F.lit(1), F.floor((F.length(text_col) - chars_per_row) / 2) + 1).cast("int")
    pieces = sample.select(F.col(language_col).alias("language"), F.col(key_col).cast("string").alias("key"),
                           F.substring(text_col, middle, F.lit(chars_per_row)).alias("piece"))
    by_language: dict[str, list[str]] = {}
    for row in sorted(pieces.collect(), key=lambda r: (r.language, r.key, r.piece)):
        by_language.setdefault(row.language, []).append(normalised(row.piece))
    return LanguageModel({name: " ".join(found).encode() for name, found in by_language.items() if any(found)})


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of the language, a score from 0 to 1 and whether the margin was narrow.

    Null texts and texts without a letter are `und` with score 0, and so is every text when nothing was learned.
    Equal sizes go to the language that sorts first. The score is the winner's share when each language weighs
    2 ** (-gain / 1 %), its size compared with the smallest.
    """
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = sorted(model.samples)
        compressors = []
        for name in names:
            raw = zstandard.ZstdCompressionDict(model.samples[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=model.level)
            compressors.append(zstandard.ZstdCompressor(dict_data=raw, write_content_size=False, write_dict_id=False))
        for texts in batches:
            found, scores, unsure = [], [], []
            for value in texts:
                words = normalised(value.as_py() or "")
                if not words or not names:
                    found.append(UNDETERMINED), scores.append(0.0), unsure.append(True)
                    continue
                blocks = [words[i:i + BLOCK_CHARS].encode() for i in range(0, len(words), BLOCK_CHARS)]
                sizes = [sum(len(c.compress(b)) for b in blocks) for c in compressors]
                least = min(sizes)
                over = sorted(s / least - 1 for s in sizes)
                found.append(names[sizes.index(least)])
                scores.append(1 / sum(2 ** (-x / 0.01) for x in over))
                unsure.append(len(over) > 1 and over[1] < model.min_margin)
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(unsure, pa.bool_())], ["language", "score", "unsure"])

    return F.arrow_udf(identify, RESULT)(text)
