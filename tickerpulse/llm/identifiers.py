"""Personal identifiers in text: what fixed patterns find, and what stands where such finds usually stand.

Matches of the base patterns are seeds. The word before a seed is a lexical pattern, such as "phone" or "password=".
Patterns and the tokens they introduce form a graph, on which patterns are scored by their tokens and tokens by their
patterns in turn. What a trusted pattern introduces is an identifier too, even if no base pattern knows its form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.components import checkpoint_folder
from tickerpulse.llm.expressions import CHUNK, chunks, let

KINDS = ["email", "ip", "card", "phone"]

# Possessive quantifiers and look-behinds keep the time linear on long runs; they change no match. \G allows a match to
# begin where the last one ended.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Groups of digits with a space, dot, hyphen or brackets between them, or else a run of identifier characters with a
#: digit or an @.
_TOKEN = (r"(?<![A-Za-z0-9@._%+-])(?:\(?\+?\(?[0-9]++(?:(?:\)?[\x20.-]?\(?|\x20-\x20)[0-9]++(?![A-Za-z0-9@_%+]))++"
          r"|[A-Za-z._%+-]*+[0-9@][A-Za-z0-9@._%+-]*+)")
#: The part of a token up to a space or bracket.
_FIRST_PART = r"^[(+]*[^\x20()]+"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: The last word before a match, with up to four marks between them.
_CONTEXT = r"((?<!\p{L})\p{L}++[^\p{L}\p{N}]{1,4})$"
_SPAN = "array<struct<start:int,rank:int,end:int,context:string,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _matches(text: Column, pattern: str, rank: int) -> Column:
    """Spans of all matches, in code points, with the word before each."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(acc: Column, x: Column) -> Column:
        first = acc["at"] + F.length(x["between"])
        end = first + F.length(x["found"])
        span = F.struct(first.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lower(F.regexp_extract(x["between"], _CONTEXT, 1)).alias("context"), x["found"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(acc["spans"], span).alias("spans"))

    def place(parts: Column) -> Column:
        pairs = F.arrays_zip(parts["between"].alias("between"), parts["found"].alias("found"))
        # The text after the last match has no match of its own.
        return let(F.filter(pairs, lambda x: x["found"].isNotNull()),
                   lambda found: let(F.transform(chunks(found), lambda c: F.aggregate(c, start, step)), joined))

    def joined(placed: Column) -> Column:
        """Spans of all chunks, each moved by the length of those before it."""
        ends = F.aggregate(placed, F.array(F.lit(0)), lambda acc, c: F.array_append(acc, F.element_at(acc, -1) + c["at"]))
        moved = let(ends, lambda at: F.flatten(F.transform(placed, lambda c, k: F.transform(c["spans"], lambda s: F.struct(
            (s["start"] + F.get(at, k)).alias("start"), s["rank"].alias("rank"), (s["end"] + F.get(at, k)).alias("end"),
            s["context"].alias("context"), s["value"].alias("value"))))))
        return F.coalesce(moved, F.array().cast(_SPAN))

    return let(F.struct(F.split(text, pattern, -1).alias("between"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")), place)


def _base_spans(text: Column) -> Column:
    """All valid matches of the base patterns by place. Each search is skipped where its characters are missing."""
    none = F.array().cast(_SPAN)
    email = F.when(F.contains(text, F.lit("@")), _matches(text, _EMAIL, 0)).otherwise(none)
    ip = F.when(text.rlike(r"[0-9]\.[0-9]"), F.filter(_matches(text, _IP, 1), lambda s: s["value"].rlike(
        rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))).otherwise(none)
    card = F.when(text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"), F.filter(_matches(text, _CARD, 2), lambda s: F.length(
        _digits(s["value"])).between(12, 19) & F.call_function("luhn_check", _digits(s["value"])))).otherwise(none)
    phone = F.when(F.contains(text, F.lit("+")), F.filter(_matches(text, _PHONE, 3), lambda s: F.length(
        _digits(s["value"])).between(9, 15))).otherwise(none)
    return F.array_sort(F.concat(email, ip, card, phone))


def found_in(text: Column) -> Column:
    """A struct of the base spans and of all other identifier-like tokens that do not overlap them. A null text is empty."""
    text = F.coalesce(text, F.lit(""))
    tokens = F.when(text.rlike("[0-9@]"), _matches(text, _TOKEN, -1)).otherwise(F.array().cast(_SPAN))

    def before(t: Column, base: Column) -> Column:
        """The token, without the groups of digits from the first one on that a base span takes."""
        later = F.array_min(F.transform(F.filter(base, lambda b: (b["start"] > t["start"]) & (b["start"] < t["end"])),
                                        lambda b: b["start"]))
        value = F.when(later.isNull(), t["value"]).otherwise(F.regexp_extract(
            F.substring(t["value"], F.lit(1), later - t["start"]), r"^(.*[0-9])[\x20()-]+$", 1))
        return F.struct(t["start"], t["rank"], (t["start"] + F.length(value)).alias("end"), t["context"], value.alias("value"))

    def apart(base: Column) -> Column:
        def free(some: Column) -> Column:
            """The tokens of a chunk, which only the base spans around it can touch."""
            near = F.filter(base, lambda b: (b["end"] > F.get(some, 0)["start"]) & (b["start"] < F.element_at(some, -1)["end"]))
            return let(near, lambda close: F.filter(F.transform(F.filter(some, lambda t: ~F.exists(
                close, lambda b: (b["start"] <= t["start"]) & (t["start"] < b["end"]))), lambda t: before(t, close)), lambda t: t["value"] != ""))

        apart = let(tokens, lambda found: F.flatten(F.transform(chunks(found), free)))
        return F.struct(base.alias("base"), F.coalesce(apart, F.array().cast(_SPAN)).alias("tokens"))

    return let(_base_spans(text), apart)


def learn_patterns(found: DataFrame, rounds: int = 3, trust: float = 0.8, least_seeds: int = 10) -> DataFrame:
    """The trusted patterns as (pattern, kind), from a column `found` made by found_in.

    A pattern's score for a kind is the mean score of the distinct tokens it introduces, with two unknown ones added;
    a seed scores 1 for its kind, any other token the best score of its patterns. A trusted pattern scores at least
    `trust` and introduces at least `least_seeds` seeds of the kind.
    """
    checkpoint_folder(found)
    each = found.select(F.explode(F.concat("found.base", "found.tokens")).alias("s")).where("s.context <> ''")
    links = (each.groupBy(F.col("s.context").alias("pattern"), F.xxhash64("s.value").alias("token"))
             .agg(F.max("s.rank").alias("seed")).checkpoint())
    sizes = links.groupBy("pattern").agg(F.count("*").alias("n"))
    seeds = links.where("seed >= 0").select("token", F.col("seed").alias("kind"), F.lit(1.0).alias("score")).distinct()
    scores = seeds
    for k in range(rounds):
        patterns = (links.join(scores, "token").groupBy("pattern", "kind")
                    .agg(F.sum("score").alias("total"), F.sum((F.col("seed") == F.col("kind")).cast("long")).alias("seeds"))
                    .join(sizes, "pattern").select("pattern", "kind", "seeds", (F.col("total") / (F.col("n") + 2)).alias("score")))
        if k + 1 < rounds:
            others = (links.where("seed < 0").join(patterns.where("score > 0.1"), "pattern").groupBy("token", "kind")
                      .agg(F.max("score").alias("score")))
            scores = seeds.unionByName(others).groupBy("token", "kind").agg(F.max("score").alias("score")).checkpoint()
    return patterns.where((F.col("score") >= trust) & (F.col("seeds") >= least_seeds)).select("pattern", "kind").checkpoint()


def _as_kind(token: Column, kind: Column) -> Column:
    """The token as a span of its kind; only card and phone numbers run over spaces and brackets."""
    value = F.when(kind >= KINDS.index("card"), token["value"]).otherwise(F.regexp_extract(token["value"], _FIRST_PART, 0))
    return F.struct(token["start"], kind.alias("rank"), (token["start"] + F.length(value)).alias("end"), token["context"],
                    value.alias("value"))


def with_all_spans(rows: DataFrame, patterns: DataFrame, found_col: str, spans_col: str) -> DataFrame:
    """Adds the base spans and the tokens that trusted patterns introduce, by place.

    Rows are matched with their tokens by two hashes of what was found in them, since equal finds have equal spans.
    """
    found = F.col(found_col)
    # Rows without tokens match nothing; their other columns keep them from meeting in one task.
    others = F.xxhash64(*[F.col(c) for c, kind in rows.dtypes if "map<" not in kind])
    keys = [F.when(F.size(found["tokens"]) > 0, F.xxhash64(found)).otherwise(others), F.xxhash64(F.lit(1), found)]
    tokens = rows.select(keys[0].alias("_a"), keys[1].alias("_b"), F.explode(found["tokens"]).alias("_t")).where("_t.context <> ''")
    known = patterns.select(F.col("pattern").alias("_pattern"), F.col("kind").alias("_kind"))
    added = (tokens.join(known, F.col("_t.context") == F.col("_pattern")).groupBy("_a", "_b")
             .agg(F.collect_set(_as_kind(F.col("_t"), F.col("_kind"))).alias("_added")))
    spans = F.array_sort(F.concat(found["base"], F.coalesce("_added", F.array().cast(_SPAN))))
    return (rows.join(added, (keys[0] == F.col("_a")) & (keys[1] == F.col("_b")), "left")
            .withColumn(spans_col, spans).drop("_a", "_b", "_added"))


def span_text(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    name = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["rank"]), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in capitals, such as [EMAIL]; of overlapping spans the first counts."""
    name = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def furthest(some: Column) -> Column:
        return F.coalesce(F.array_max(F.transform(some, lambda s: s["end"])), F.lit(0))

    def part(some: Column, k: Column) -> Column:
        """The text from where the chunks before this one end to where it ends, with its spans replaced."""
        first = furthest(F.slice(spans, 1, k * CHUNK))
        piece = F.substring(text, first + 1, F.greatest(F.lit(0), furthest(some) - first))
        start = F.struct(first.alias("first"), first.alias("at"), piece.alias("piece"), F.array().cast("array<string>").alias("parts"))
        return F.aggregate(some, start, step, lambda a: F.array_join(a["parts"], ""))

    def step(acc: Column, s: Column) -> Column:
        before = F.substring(acc["piece"], acc["at"] - acc["first"] + 1, s["start"] - acc["at"])
        parts = F.when(s["start"] >= acc["at"], F.concat(acc["parts"], F.array(before, F.get(name, s["rank"])))).otherwise(acc["parts"])
        return F.struct(acc["first"].alias("first"), F.greatest(acc["at"], s["end"]).alias("at"), acc["piece"].alias("piece"), parts.alias("parts"))

    joined = F.concat(F.array_join(F.transform(chunks(spans), part), ""), F.substring(text, furthest(spans) + 1, F.length(text)))
    return F.when(F.size(spans) > 0, joined).otherwise(text)
