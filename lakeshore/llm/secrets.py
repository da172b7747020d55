"""Find secrets in documents through an index of trigrams.

Each rule is a regular expression.  From the expression follows which strings a
match must contain, and from those a Boolean query on trigrams: every trigram of
at least one string.  An inverted index lists, for each trigram that some rule
asks for, the texts that contain it; intersecting its lists leaves few texts in
which a rule's expression has to run.  Rules whose expression has no mandatory
trigram run over every text.

Everything runs as DataFrame expressions.  Offsets count code points, and an
end is exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from re import _constants as kinds
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import matching, saved
from lakeshore.sources import read_table

#: Most alternative strings that one mandatory part of an expression expands to.
ALTERNATIVES = 64
#: Matches of a text that are placed together.
SLICE = 128


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its expression, the group that is the secret and its
    least length.  Matches that are too short are dropped after matching."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assigned passwords and keys, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=16),
    SecretRule("hex", r"[0-9a-f]+", least=32),
)
#: Private keys in text form and personal tokens with a fixed prefix.
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("personal_token", r"gh[pousr]_[A-Za-z0-9]{36}"),
)


def _strings(node) -> set[str] | None:
    """All strings that a part of an expression matches, if they are few."""
    kind, value = node
    if kind is kinds.LITERAL:
        return {chr(value)}
    if kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
        return {chr(c) for _, c in value}
    if kind is kinds.SUBPATTERN:
        return _sequence(value[-1])
    if kind is kinds.BRANCH:
        found = [_sequence(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind is kinds.MAX_REPEAT and value[:2] == (0, 1):
        once = _sequence(value[2])
        return None if once is None else once | {""}
    return None


def _sequence(nodes) -> set[str] | None:
    joined = {""}
    for node in nodes:
        found = _strings(node)
        if found is None or len(joined) * len(found) > ALTERNATIVES:
            return None
        joined = {a + b for a in joined for b in found}
    return joined


def trigram_query(pattern: str) -> list[list[str]]:
    """Trigram lists, in lower case; a text that matches ``pattern`` contains
    all trigrams of at least one list.  Empty when no trigram is mandatory."""
    best: set[str] = set()
    run = {""}
    for node in [*parser.parse(pattern), (None, None)]:
        found = _strings(node)
        if found is not None and len(run) * len(found) <= ALTERNATIVES:
            run = {a + b for a in run for b in found}
            continue
        if min(map(len, run)) > max(2, min(map(len, best), default=0)):
            best = run
        run = found or {""}
    lowered = {s.lower() for s in best}
    # A string that contains another alternative adds nothing to the query.
    needed = sorted(s for s in lowered if not any(o != s and o in s for o in lowered))
    return [sorted({s[i : i + 3] for i in range(len(s) - 2)}) for s in needed]


def _candidates(texts: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``text_key`` and the indexed rules whose trigram query the text satisfies."""
    queries = [
        (rule.kind, number, trigram, len(trigrams))
        for rule in rules
        for number, trigrams in enumerate(trigram_query(rule.pattern))
        for trigram in trigrams
    ]
    wanted = sorted({trigram for _, _, trigram, _ in queries})
    # A column of its own, so that a text is put in lower case once and not for each trigram.
    lowered = texts.select("text_key", F.lower("text").alias("lowered"))
    listed = F.array_compact(F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in wanted)))
    postings = saved(lowered.select("text_key", F.explode(listed).alias("trigram")).distinct(), "postings")
    names = ("kind", "number", "trigram", "n")
    listed_queries = F.array(*(F.struct(*(F.lit(x).alias(c) for x, c in zip(query, names))) for query in queries))
    asked = texts.sparkSession.range(1).select(F.inline(listed_queries))
    # The queries of a few rules are a few dozen rows.
    return (
        postings.join(F.broadcast(asked), "trigram")
        .groupBy("text_key", "kind", "number", "n")
        .agg(F.count("*").alias("found"))
        .where("found = n")
        .groupBy("text_key")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _slices(known: Column) -> Column:
    """The places of a list, from 1, cut into runs of ``SLICE``."""
    firsts = F.sequence(F.lit(1), F.size(known), F.lit(SLICE))
    return F.transform(firsts, lambda first: F.sequence(first, F.least(first + SLICE - 1, F.size(known))))


def _before(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each whole number of a list, what the ones before it combine to, from 0.

    Growing a list step by step would copy it each time, so every place combines
    the numbers of its own slice and the totals of the slices before.
    """

    def total(known: Column, places: Column, start: Column = F.lit(0)) -> Column:
        return F.aggregate(places, start, lambda so_far, i: combine(so_far, known[i - 1]))

    def within(known: Column) -> Column:
        totals = F.concat(F.array(F.lit(0)), F.transform(_slices(known), lambda places: total(known, places)))

        def at(totals: Column) -> Column:
            def of_slice(places: Column, k: Column) -> Column:
                start = total(totals, F.sequence(F.lit(1), k + 1))
                return _once(start, lambda s: F.transform(places, lambda i: total(known, F.sequence(places[0], i), s)))

            return F.flatten(F.transform(_slices(known), of_slice))

        return _once(totals, at)

    # Each number stands one place later, where it counts.
    return _once(F.concat(F.array(F.lit(0)), values), within)


def _spans(rule: SecretRule) -> Column:
    """Matches of a rule in ``text`` as (begin, end, kind), leftmost first."""
    pattern = rule.pattern
    if rule.group == 0 and re.fullmatch(r"\[[^]]+\]\+", pattern):
        # Runs of one class: short ones need not be listed to be dropped.
        inner = pattern[:-1]
        pattern = f"(?<!{inner}){inner}{{{rule.least},}}"
    text = F.col("text")
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secrets = F.regexp_extract_all(text, F.lit(pattern), F.lit(rule.group))
    between = F.transform(F.split(text, pattern, -1), F.char_length)
    lengths = F.arrays_zip(
        between.alias("between"),
        F.transform(matches, F.char_length).alias("match"),
        F.transform(secrets, F.char_length).alias("secret"),
    )

    def placed(parts: Column) -> Column:
        passed = F.transform(parts, lambda p: p["between"] + F.coalesce(p["match"], F.lit(0)))
        spans = F.zip_with(
            parts,
            _before(passed, lambda a, b: a + b),
            lambda p, at: F.struct(
                (at + p["between"]).alias("begin"),
                (at + p["between"] + p["match"]).alias("end"),
                F.when(p["secret"] >= rule.least, F.lit(rule.kind)).alias("kind"),
            ),
        )
        return F.filter(spans, lambda s: s["kind"].isNotNull())

    empty = F.array().cast("array<struct<begin:int,end:int,kind:string>>")
    return F.when(F.rlike(text, F.lit(pattern)), _once(lengths, placed)).otherwise(empty)


def find_secrets(documents: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES, text_column: str = "text") -> DataFrame:
    """Add ``secrets``: the spans (begin, end, kind) of each text, by begin and
    then in the order of the rules.

    Matches of one rule do not overlap; those of different rules may.  NULL and
    empty texts have no spans.  Every input row and column is kept; an existing
    column ``secrets`` is replaced.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c != "secrets"]
    texts = documents.select(
        F.struct(*others).alias("row"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ).withColumn("text_key", F.unhex(F.md5("text")))
    indexed = tuple(rule for rule in rules if trigram_query(rule.pattern))
    order = {rule.kind: place for place, rule in enumerate(rules)}
    found = texts.withColumn("kinds", F.array().cast("array<string>"))
    if indexed:
        candidates = saved(_candidates(texts.select("text_key", "text"), indexed), "candidates")
        found = matching(texts, candidates, "text_key", keep_all=True)
    columns = [
        F.when(F.array_contains("kinds", rule.kind), _spans(rule)) if rule in indexed else _spans(rule) for rule in rules
    ]
    empty = F.array().cast("array<struct<begin:int,end:int,kind:string>>")
    spans = F.concat(*(F.coalesce(c, empty) for c in columns))
    place = F.create_map(*(F.lit(x) for item in order.items() for x in item))

    keyed = F.transform("spans", lambda s: F.struct(s["begin"], place[s["kind"]], s["end"], s.alias("span")))
    listed = found.select("row", spans.alias("spans"))
    ordered = F.transform(F.sort_array(keyed), lambda k: k["span"])
    return listed.select("row.*", ordered.alias("secrets"))


def redact_secrets(found: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace every span of ``secrets`` in the text by ``[kind]``; drops ``secrets``.

    Where spans overlap, the text they cover is replaced once, by the first.
    """
    text = F.col(text_column)

    ends = F.transform("secrets", lambda s: s["end"])
    spans = F.zip_with("secrets", _before(ends, F.greatest), lambda s, at: F.when(s.isNotNull(), F.struct(s.alias("span"), at.alias("at"))))

    def marked(spans: Column) -> Column:
        def of_slice(places: Column) -> Column:
            first, last = spans[places[0] - 1], spans[F.element_at(places, -1) - 1]
            # Positions are counted from a text's start, which is slow far inside a long one.
            near = F.substring(text, first["at"] + 1, last["span"]["begin"] - first["at"])

            def mark(near: Column) -> Column:
                def one(i: Column) -> Column:
                    span, at = spans[i - 1]["span"], spans[i - 1]["at"]
                    clear = F.substring(near, at - first["at"] + 1, span["begin"] - at)
                    return F.when(span["begin"] >= at, F.concat(clear, F.lit("["), span["kind"], F.lit("]"))).otherwise("")

                return F.transform(places, one)

            return _once(near, mark)

        return F.array_join(F.flatten(F.transform(_slices(spans), of_slice)), "")

    rest = F.substring(text, F.array_max(ends) + 1, F.char_length(text))
    redacted = F.concat(_once(F.filter(spans, lambda s: s.isNotNull()), marked), rest)
    return found.withColumn(text_column, F.when(F.size("secrets") > 0, redacted).otherwise(text)).drop("secrets")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every text of the ``documents`` table: counts, a digest of the
    base rules' spans, and all spans as text."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = [rule.kind for rule in BASE_RULES]

    def written(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])))

    def of_kind(*wanted: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*wanted))

    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(written(of_kind(*base)), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
