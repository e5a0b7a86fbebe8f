"""Personal identifiers in text: fixed patterns, and contexts that these teach.

Emails, IP addresses, card numbers and phone numbers follow fixed patterns and checks. The words in
front of them form contexts. Where a context introduces identifiers of one kind most of the time, the
other number-like strings it introduces are probably identifiers of that kind too, written in a way
no fixed pattern covers. Contexts and strings are scored in turns over the graph that links them.

Everything here is a column expression or a DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.shared import store

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats and the look-behinds only spare useless retries: a match can start where a run
# of its characters starts, or where the match before it ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Any other string that may identify someone. Signs join its parts but never end it, so a closing full stop stays outside.
# Digits in groups, with single spaces or brackets between them: at least four digits. A group that goes on as another word isn't one.
GROUP = r"[0-9]++(?:[/-][0-9]++)*+(?![._#/-]*+[\p{L}\p{N}_@])"
GROUPED = (r"(?=\(?(?:[0-9][()\x20/-]{0,3}){3}[0-9])"
           rf"(?:\([0-9]++\)|{GROUP})(?:[\x20/-]?\([0-9]++\)|\x20{GROUP}|(?<=\))[/-]?{GROUP})++")
# Letters, digits and joining signs: at least four characters, one of the first a digit.
JOINED = r"(?=[\p{L}._#/-]{0,20}[0-9])(?=[\p{L}\p{N}._#/-]{3}[._#/-]*+[\p{L}\p{N}])[\p{L}\p{N}]++(?:[._#/-]++[\p{L}\p{N}]++)*+"
CANDIDATE = rf"(?<![\p{{L}}\p{{N}}_])(?:{GROUPED}|{JOINED})"
SPAN = "array<struct<start: int, end: int, value: string, context: string>>"
CONTEXT_CHARS = 60
BLOCK = 128


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed a single time, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def spans(text: Column, pattern: str) -> Column:
    """Array of the pattern's matches: start, end (exclusive), value, and the two words before it.

    The text between matches gives their places, so each pattern runs over the text twice at most.
    Places are added up in blocks: a list grows by copying, so it is kept short until all are joined.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        before = F.lower(F.substring(pair["gap"], -CONTEXT_CHARS, CONTEXT_CHARS))
        context = F.regexp_replace(F.regexp_extract(before, r"((?:[\p{L}\p{N}]+[^\p{L}\p{N}]+)?[\p{L}\p{N}]+)[^\p{L}\p{N}]*$", 1), r"[^\p{L}\p{N}]+", " ")
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), context.alias("context"))
        return F.struct(end.alias("at"), F.concat(so_far["found"], F.array(span)).alias("found"))

    def begin(at: Column, kind: str) -> Column:
        return F.struct(at.alias("at"), F.array().cast(kind).alias("found"))

    def add_block(so_far: Column, block: Column) -> Column:
        size = F.aggregate(block, F.lit(0), lambda n, p: n + F.length(p["gap"]) + F.length(p["value"]))
        return F.struct((so_far["at"] + size).alias("at"), F.concat(so_far["found"], F.array(so_far["at"])).alias("found"))

    def place(blocks: Column) -> Column:
        starts = F.aggregate(blocks, begin(F.lit(0), "array<int>"), add_block, lambda done: done["found"])
        return F.flatten(F.zip_with(blocks, starts, lambda block, at: F.aggregate(block, begin(at, SPAN), add, lambda done: done["found"])))

    def cut(matches: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(matches) / BLOCK).cast("int")), lambda i: F.slice(matches, i * BLOCK + 1, BLOCK))

    return once(once(F.filter(pairs, lambda p: p["value"].isNotNull()), cut), place)


def luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    def worth(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        double = digit * 2
        return F.when(i % 2 == 1, digit).when(double > 9, double - 9).otherwise(double)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def holds(kind: str, value: Column) -> Column:
    """The check that a match of the kind's pattern must pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def base_spans(text: Column) -> dict[str, Column]:
    """Per kind, the checked spans of a text. Texts without an @ or a digit are not searched."""
    found = {}
    for kind in KINDS:
        may = F.contains(text, F.lit("@")) if kind == "email" else text.rlike("[0-9]")
        checked = F.filter(spans(text, PATTERNS[kind]), lambda s: holds(kind, s["value"]))
        found[kind] = F.when(may, checked).otherwise(F.array().cast(SPAN))
    return found


def learn_contexts(mentions: DataFrame, min_values: int = 3, min_score: float = 0.6, rounds: int = 3) -> DataFrame:
    """Contexts that introduce identifiers: context, kind and score.

    ``mentions`` has the columns context, value and kind (NULL for candidates). A context's score for a
    kind is the sum of its distinct values' scores over their number, held down by one more, unscored
    value. A value of known kind scores 1. Any other value scores what its best context scored in the
    round before, if that reached ``min_score``. Contexts of fewer than ``min_values`` known values
    never count.
    """
    links = store(mentions.where("context <> ''").groupBy("context", "value").agg(F.max("kind").alias("known")), "contexts")
    sizes = links.groupBy("context").agg(F.count("*").alias("n_values"))
    scored = links.where("known is not null").select("value", F.col("known").alias("kind"), F.lit(1.0).alias("value_score")).distinct()
    contexts = None
    for _ in range(rounds):
        sums = links.join(scored, "value").groupBy("context", "kind").agg(
            F.sum("value_score").alias("total"), F.count(F.when(F.col("known") == F.col("kind"), 1)).alias("seeds"))
        contexts = store(sums.where(F.col("seeds") >= min_values).join(sizes, "context")
                         .select("context", "kind", (F.col("total") / (F.col("n_values") + 1)).alias("score")).where(F.col("score") >= min_score), "scores")
        if contexts.isEmpty():
            break
        new = (links.where("known is null").join(contexts, "context").groupBy("value", "kind").agg(F.max("score").alias("value_score")))
        scored = links.where("known is not null").select("value", F.col("known").alias("kind"), F.lit(1.0).alias("value_score")).distinct().unionByName(new)
    return contexts


def without_overlaps(mentions: DataFrame) -> DataFrame:
    """The mentions without the candidates (kind NULL) that overlap a span of known kind in their row.

    Rows are read in order of place, so the work grows with the mentions and not with their pairs.
    """
    known = F.col("kind").isNotNull()
    forward = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backward = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("end")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.coalesce(F.max(F.when(known, F.col("end"))).over(forward) > F.col("start"), F.lit(False))
    followed = F.coalesce(F.min(F.when(known, F.col("start"))).over(backward) < F.col("end"), F.lit(False))
    return mentions.withColumn("reached", reached).withColumn("followed", followed).where(known | ~(F.col("reached") | F.col("followed"))).drop("reached", "followed")


def find_identifiers(docs: DataFrame, min_values: int = 3, min_score: float = 0.6) -> DataFrame:
    """Personal identifiers of every document; one row per document.

    Columns: doc_id, the number of emails, IP addresses, card and phone numbers that match the fixed
    patterns, base_sha256 over their places, and spans: the places of all identifiers, also those
    found by context, as kind:start:end in order of start, then kind. Places count code points from 0.
    NULL and empty texts hold none. Repeated rows each keep a row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", text.alias("text")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", *[column.alias(kind) for kind, column in base_spans(F.col("text")).items()],
        F.when(F.col("text").rlike("[0-9]"), spans(F.col("text"), CANDIDATE)).otherwise(F.array().cast(SPAN)).alias("candidate"))
    found = store(found, "spans")

    def mention(kind: str | None, column: str) -> Column:
        return F.transform(column, lambda s: F.struct(F.lit(kind).cast("string").alias("kind"), s["context"].alias("context"), s["value"].alias("value"),
                                                      s["start"].alias("start"), s["end"].alias("end")))

    known = F.concat(*[mention(kind, kind) for kind in KINDS])
    mentions = without_overlaps(found.select("row", F.explode(F.concat(known, mention(None, "candidate"))).alias("m")).select("row", "m.*"))
    contexts = learn_contexts(mentions, min_values, min_score)
    best = contexts.groupBy("context").agg(F.max_by("kind", F.struct("score", "kind")).alias("new_kind"))
    learned = (mentions.where("kind is null").join(best, "context")
               .groupBy("row").agg(F.collect_list(F.struct("start", "end", F.col("new_kind").alias("kind"))).alias("learned")))

    def places(spans_: Column) -> Column:
        order = F.array(*map(F.lit, KINDS))
        keyed = F.transform(spans_, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("nth"), s["end"].alias("end"), s["kind"].alias("kind")))
        return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.transform(known, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    more = F.coalesce("learned", F.array().cast("array<struct<start: int, end: int, kind: string>>"))
    return found.join(learned, "row", "left").select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(places(base), 256).alias("base_sha256"), places(F.concat(base, more)).alias("spans"))
