"""Quality rules whose limits follow the corpus.

Each text is measured; quantile sketches of the measures are built for every language and source, and merged per
language. A text is dropped when a measure lies far outside the bulk of its group. No limit is a
fixed number of the measure itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.components import checkpoint_folder
from tickerpulse.llm.expressions import let

SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\f\r"
_SPACE_RUN = r"[\x20\x09-\x0D]+"
#: Words in a repeated window.
WINDOW = 5
#: Measures, each with the least spread between quartiles that counts as a difference at all.
MEASURES = {"mean_word_chars": 0.5, "symbols_per_word": 0.05, "dup_line_share": 0.05, "repeat_share": 0.06}
#: Added to the number of lines, so that one repeated line among a few says little.
_MORE_LINES = 5
#: With so many texts of a language, its limits lie twice as far out as with very many.
_FEW_TEXTS = 20


def _repeated_words(words: Column) -> Column:
    """Words that lie in windows of WINDOW words found twice or more in the text."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
                          lambda i: F.struct(F.concat_ws(" ", F.slice(words, i, WINDOW)).alias("w"), i.alias("i")))

    def places(ordered: Column) -> Column:
        # Sorted windows next to an equal one; the neighbours come from the same array, moved by one place.
        before = F.concat(F.array(F.lit(None).cast("struct<w:string,i:int>")), ordered)
        after = F.slice(ordered, F.lit(2), F.greatest(F.size(ordered), F.lit(1)))
        same = F.filter(F.arrays_zip(ordered.alias("a"), before.alias("b"), after.alias("c")),
                        lambda x: (x["a"]["w"] == x["b"]["w"]) | (x["a"]["w"] == x["c"]["w"]))
        return F.array_sort(F.transform(same, lambda x: x["a"]["i"]))

    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last"))
    counted = F.aggregate(let(F.array_sort(windows), places), start,
                          lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"),
                                                i.alias("last")), lambda a: a["n"])
    # Most texts repeat nothing, which hashes of the windows show sooner than sorting.
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                         lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    repeats = let(hashes, lambda h: F.size(F.array_distinct(h)) < F.size(h))
    return F.when((F.size(words) > WINDOW) & repeats, counted).otherwise(F.lit(0).cast("long"))


def text_measures(text: Column) -> Column:
    """A struct of n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_lines of a text; null has none."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, _SPACE_RUN), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, _SPACES, "")) > 0)
    return F.struct(
        let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("repeats"))).alias("w"),
        F.length(F.translate(text, _SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                      (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("l"))


def measured(documents: DataFrame, key_cols: list[str], text_col: str = "text") -> DataFrame:
    """The key columns with a text's counts, and base_failed: too short, or largely made of repeated passages."""
    m = documents.select(*key_cols, text_measures(F.col(text_col)).alias("_m"))
    return (m.select(*key_cols, F.col("_m.w.n_words"), F.col("_m.word_chars"), F.col("_m.n_symbols"),
                     F.col("_m.l.dup").alias("n_dup_lines"), F.col("_m.w.repeats").alias("n_repeat_words"),
                     F.col("_m.l.n_lines"))
            .withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")))


def _rates() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {"mean_word_chars": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
            "dup_line_share": F.col("n_dup_lines") / (F.col("n_lines") + _MORE_LINES),
            "repeat_share": F.col("n_repeat_words") / words}


def adaptive_limits(texts: DataFrame, group_cols: list[str], wider_rows: int = 200, fence: float = 3.0) -> DataFrame:
    """Limits of every measure for each group: the quartiles, moved outwards by `fence` times their distance.

    They are the mean of the group's own limits, which count by its rows, and those of its first column's value, which
    count as `wider_rows` rows. The fewer texts that value has, the farther out its limits lie, so that the base rules
    decide where there is little to learn from. Texts that failed them teach nothing. Null is a value like any other.
    """
    rates = _rates()
    sketches = texts.where("not base_failed").groupBy(*group_cols).agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(rate).alias(name) for name, rate in rates.items()])
    wider = sketches.groupBy(F.col(group_cols[0]).alias("_first")).agg(
        F.sum("n").alias("_all"), *[F.kll_merge_agg_double(name).alias(f"_{name}") for name in rates])
    own = F.col("n") / (F.col("n") + wider_rows)
    out = []
    for name, spread in MEASURES.items():
        ends = []
        for sketch in (name, f"_{name}"):
            low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
            reach = fence * (1 + _FEW_TEXTS / F.col("_all")) * F.greatest(high - low, F.lit(spread))
            ends.append((low - reach, high + reach))
        out += [(own * a + (1 - own) * b).alias(f"{name}_{end}") for a, b, end in zip(*ends, ("low", "high"), strict=True)]
    return sketches.join(wider, F.col(group_cols[0]).eqNullSafe(F.col("_first"))).select(*group_cols, F.struct(*out).alias("limits"))


def judged(texts: DataFrame, group_cols: list[str], wider_rows: int = 200, fence: float = 3.0) -> DataFrame:
    """Adds kept: the text passed the base rules and lies within its group's limits.

    The measures are checkpointed, since they
    serve both to learn the limits and to apply them.
    """
    checkpoint_folder(texts)
    texts = texts.checkpoint()
    limits = adaptive_limits(texts, group_cols, wider_rows, fence)
    named = limits.select(*[F.col(c).alias(f"_g{k}") for k, c in enumerate(group_cols)], F.col("limits").alias("_limits"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_g{k}")) for k, c in enumerate(group_cols)])
    within = reduce(lambda a, b: a & b, [rate.between(F.col(f"_limits.{name}_low"), F.col(f"_limits.{name}_high"))
                                         for name, rate in _rates().items()])
    return (texts.join(named, same, "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True)))
            .drop("_limits", *[f"_g{k}" for k in range(len(group_cols))]))
