"""Personal identifiers in texts: exact forms first, then what stands where such forms stand.

Identifiers of a known form are seeds. The word in front of a seed is a lexical pattern for its kind.
Patterns and the strings like numbers or addresses that follow them make a graph: a pattern is worth
the part of its occurrences that an identifier follows, a string is worth its best pattern, and both
are scored in turn. Strings behind patterns of high worth are identifiers too, though their form is unknown.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.staging import staged, text_or_empty

#: Known forms by kind. Possessive repeats and the tests in front keep long runs from being read again
#: and again; they match what the plain forms do.
EMAIL_CHAR = "[A-Za-z0-9._%+-]"
FORMS = {
    "email": rf"(?:\G|(?<!{EMAIL_CHAR})){EMAIL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What may be an identifier of unknown form: numbers with usual separators.
NUMBER_LIKE = r"(?<![0-9A-Za-z])[+(]?[0-9][\x20().0-9-]*[0-9](?![0-9A-Za-z])"
NUMBER_DIGITS = (7, 19)
#: The same for addresses: a name, some sign for "at" and a host, whose dots may be written out.
NAME_CHAR = r"[\p{L}\p{N}._%+-]"
AT = r"(?:\x20?@\x20?|\x20?[(\[{<]\x20?(?:at|@)\x20?[)\]}>]\x20?|\x20at\x20)"
DOT = r"(?:\.|\x20?[(\[{<]\x20?(?:dot|\.)\x20?[)\]}>]\x20?|\x20dot\x20)"
ADDRESS_LIKE = (
    rf"(?i)(?<!{NAME_CHAR})(?=[\p{{N}}._%+-]*+\p{{L}}){NAME_CHAR}++{AT}"
    rf"[\p{{L}}\p{{N}}-]++(?:{DOT}[\p{{L}}\p{{N}}-]++)++"
)
#: Kinds of strings whose form is unknown. Only patterns of e-mail addresses tell of addresses.
NUMBER, ADDRESS = -1, -2
#: A pattern is a word with the signs behind it, or signs alone. White space, ``+`` and ``(`` may stand
#: between it and an identifier, so patterns end there, whether a space follows them or not.
LETTERS, SIGNS = r"[\p{L}\p{M}\p{N}]", r"[^\p{L}\p{M}\p{N}\s+(]"
PATTERN_CHARS = 24
#: Characters in front of a match that its pattern is read from.
CONTEXT_CHARS = 60
#: Matches of a text whose places are added up together.
GROUP = 128
SPAN = "struct<kind:int,start:long,end:long,value:string,before:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = _digits(value)
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda so_far, i: so_far + _luhn_share(F.substring(digits, -i, F.lit(1)).cast("int"), i),
    )
    return total % 10 == 0


def _luhn_share(digit: Column, place: Column) -> Column:
    doubled = digit * 2
    return F.when(place % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)


def _valid(kind: str, value: Column) -> Column:
    count = F.length(_digits(value))
    if kind == "ip":
        parts = F.split(value, r"\.")
        return F.forall(parts, lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.when(count.between(16, 19), _passes_luhn(value)).otherwise(False)
    if kind == "phone":
        return count.between(8, 15)
    return F.lit(True)


def _valid_span(kind: str, span: Column) -> Column:
    return _valid(kind, span["value"])


def _matches(text: Column, kind: int, form: str) -> Column:
    """All matches with their places in characters and the pattern in front of each."""
    values = F.regexp_extract_all(text, F.lit(form), F.lit(0))
    pairs = F.filter(F.arrays_zip(values.alias("value"), F.split(text, form).alias("gap")), lambda p: p["value"].isNotNull())

    def placed(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda p: (F.length(p["gap"]) + F.length(p["value"])).cast("long"))
        return F.zip_with(pairs, _running(lengths, lambda a, b: a + b), span)

    def span(pair: Column, end: Column) -> Column:
        context = F.right(pair["gap"], F.lit(CONTEXT_CHARS))
        before = F.regexp_extract(context, rf"({LETTERS}*+{SIGNS}*+)[\s+(]*+$", 1)
        return F.struct(
            F.lit(kind).alias("kind"),
            (end - F.length(pair["value"])).alias("start"),
            end.alias("end"),
            pair["value"].alias("value"),
            F.right(F.lower(before), F.lit(PATTERN_CHARS)).alias("before"),
        )

    return F.when(F.size(values) > 0, _once(pairs, placed)).otherwise(F.array().cast(f"array<{SPAN}>"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where Spark computes ``value`` once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each number combined with all before it.

    Growing an array copies it, so this goes by groups: within each, over their ends, and again within each.
    """

    def last(done: Column) -> Column:
        return F.get(done, F.size(done) - 1)

    def scanned(part: Column) -> Column:
        return F.aggregate(
            part,
            F.array().cast("array<long>"),
            lambda done, x: F.concat(done, F.array(F.coalesce(combine(last(done), x), x))),
        )

    def groups(values: Column) -> Column:
        most = F.greatest(F.floor((F.size(values) - 1) / GROUP), F.lit(0))
        return F.transform(F.sequence(F.lit(0).cast("long"), most), lambda i: scanned(F.slice(values, (i * GROUP + 1).cast("int"), F.lit(GROUP))))

    def joined(parts: Column) -> Column:
        before = F.concat(F.array(F.lit(None).cast("long")), scanned(F.transform(parts, last)))
        before = F.slice(before, F.lit(1), F.size(parts))
        return F.flatten(F.zip_with(parts, before, lambda part, b: F.transform(part, lambda x: F.coalesce(combine(b, x), x))))

    return _once(_once(values, groups), joined)


def _apart(spans: str, others: str) -> Column:
    """The ``spans`` that overlap none of ``others``: in order of their starts, only neighbours can overlap."""

    def marked(name: str, other: bool) -> Column:
        return F.transform(name, lambda s: F.struct(s["start"].alias("start"), F.lit(other).alias("other"), s.alias("span")))

    def chosen(rows: Column) -> Column:
        ends = F.transform(rows, lambda r: F.when(r["other"], r["span"]["end"]).otherwise(0))
        starts = F.transform(F.reverse(rows), lambda r: F.when(r["other"], r["start"]).otherwise((1 << 62)))
        near = F.arrays_zip(
            rows.alias("row"), _running(ends, F.greatest).alias("end"), F.reverse(_running(starts, F.least)).alias("next")
        )
        free = F.filter(
            near, lambda n: ~n["row"]["other"] & (n["end"] <= n["row"]["start"]) & (n["next"] >= n["row"]["span"]["end"])
        )
        return F.transform(free, lambda n: n["row"]["span"])

    every = _once(F.array_sort(F.concat(marked(spans, False), marked(others, True))), chosen)
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), every).otherwise(F.col(spans))


def personal_data(
    docs: DataFrame,
    rounds: int = 3,
    least_score: float = 0.5,
    least_seeds: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Spans of personal identifiers in each whole text, one row per row of ``docs``.

    Returns ``<id_col>``, ``known`` (spans of known form) and ``spans`` (those and the discovered
    ones). A span has its ``kind`` (a place in :data:`FORMS`), ``start``, ``end`` (characters, end
    exclusive) and ``value``; spans are ordered by kind and start. A pattern discovers identifiers
    once ``least_seeds`` different seeds follow it and its score reaches ``least_score``. Null and
    empty texts have no spans.
    """
    text = text_or_empty(text_col)
    known = {
        name: F.filter(_matches(text, k, form), partial(_valid_span, name))
        for k, (name, form) in enumerate(FORMS.items())
    }
    likely = F.filter(
        _matches(text, NUMBER, NUMBER_LIKE),
        lambda s: F.length(_digits(s["value"])).between(*NUMBER_DIGITS),
    )
    likely = F.concat(likely, _matches(text, ADDRESS, ADDRESS_LIKE))
    found = docs.select(F.col(id_col).alias("id"), *(c.alias(n) for n, c in known.items()), likely.alias("likely"))
    found = staged(
        found.select(
            F.monotonically_increasing_id().alias("row"),
            "id",
            F.concat(*known).alias("known"),
            "likely",
        ),
        "identifiers",
    )
    others = staged(
        found.select("row", F.explode(_apart("likely", "known")).alias("span")).where("span.before != ''"), "unseen"
    )
    discovered = (
        others.join(
            _scored_patterns(docs.select(text.alias("text")), found, others, rounds, least_seeds)
            .where(F.col("score") >= least_score)
            .withColumn("form", F.explode(_forms_told()))
            .groupBy("before", "form")
            .agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind")),
            (F.col("span.before") == F.col("before")) & (F.col("span.kind") == F.col("form")),
        )
        .groupBy("row")
        .agg(F.collect_list(F.col("span").withField("kind", F.col("kind"))).alias("discovered"))
    )
    return found.join(discovered, "row", "left").select(
        F.col("id").alias(id_col),
        "known",
        F.array_sort(
            F.concat("known", F.coalesce("discovered", F.array().cast(f"array<{SPAN}>")))
        ).alias("spans"),
    )


def _forms_told() -> Column:
    """The kinds of unknown strings that a pattern of some ``kind`` tells of."""
    email = F.col("kind") == list(FORMS).index("email")
    return F.when(email, F.array(F.lit(NUMBER), F.lit(ADDRESS))).otherwise(F.array(F.lit(NUMBER)))


def _scored_patterns(
    texts: DataFrame, found: DataFrame, others: DataFrame, rounds: int, least_seeds: int
) -> DataFrame:
    """Patterns (``kind, before``) with enough seeds, and their scores after the last round."""
    seeds = found.select(F.explode("known").alias("span")).select("span.*").where("before != ''")
    patterns = (
        seeds.groupBy("kind", "before")
        .agg(F.count("*").alias("seeds"), F.approx_count_distinct("value").alias("different"))
        .where(F.col("different") >= least_seeds)
    )
    # Signs behind a word also count alone: right behind an identifier they are a pattern of their own.
    places = F.concat(
        *(
            F.regexp_extract_all(F.lower("text"), F.lit(form), F.lit(0))
            for form in (rf"{LETTERS}++{SIGNS}*+|{SIGNS}++", rf"(?<={LETTERS}){SIGNS}++")
        )
    )
    occurrences = (
        texts.select(F.explode(places).alias("before"))
        .groupBy(F.right("before", F.lit(PATTERN_CHARS)).alias("before"))
        .agg(F.count("*").alias("occurrences"))
    )
    # Signs that begin an address hide the end of the pattern, which its seeds still show.
    patterns = staged(
        patterns.join(occurrences, "before", "left").withColumn(
            "occurrences", F.greatest("occurrences", "seeds")
        ),
        "patterns",
    )
    edges = staged(
        others.groupBy(
            F.col("span.before").alias("before"),
            F.col("span.value").alias("value"),
            F.col("span.kind").alias("form"),
        )
        .count()
        .join(patterns.select("kind", "before", F.explode(_forms_told()).alias("form")), ["before", "form"]),
        "pattern-edges",
    )
    score = F.col("seeds") / (F.col("occurrences") + 1)
    scored = patterns.withColumn("score", score)
    for _ in range(rounds):
        values = (
            edges.join(scored.select("kind", "before", "score"), ["kind", "before"])
            .groupBy("kind", "value")
            .agg(F.max("score").alias("worth"))
        )
        gained = (
            edges.join(values, ["kind", "value"])
            .groupBy("kind", "before")
            .agg(F.sum(F.col("count") * F.col("worth")).alias("gained"))
        )
        scored = staged(
            patterns.join(gained, ["kind", "before"], "left").withColumn(
                "score",
                (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / (F.col("occurrences") + 1),
            ),
            "pattern-scores",
        )
    return scored


def span_list(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, FORMS))
    return F.array_join(
        F.transform(
            spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])
        ),
        ",",
    )
