"""Secrets in texts, found through an inverted index of trigrams.

Each rule's regular expression is turned into a Boolean query: the alternatives of the pattern, each with
the trigrams that every match must contain.  Posting lists of those trigrams are built once
over all texts.  Only texts that satisfy a rule's query are searched with its
expression.  A rule whose matches share no trigram searches every text.

Everything runs as built-in SQL functions on the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.llm.storage import read_table, stored

GAP = "\0"
#: Ids of candidates are first looked up by this many hash values, so that the lookup stays small at any number of texts.
ID_SLOTS = 1 << 20


@dataclass(frozen=True)
class Rule:
    """``value`` is the group that must have ``least`` characters or more."""
    name: str
    pattern: str
    value: int = 0
    least: int = 0


#: The kinds every scan reports, in the order in which spans with one start are listed.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         value=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
EXTRA_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + EXTRA_RULES


def _literals(items) -> set[str]:
    """Literal text of each alternative of a parsed expression, with gaps for the rest."""
    found = {""}
    for kind, value in items:
        name = str(kind)
        if name == "LITERAL":
            parts = {chr(value).lower()}
        elif name == "SUBPATTERN":
            parts = _literals(value[3])
        elif name == "BRANCH":
            parts = set().union(*(_literals(branch) for branch in value[1]))
        elif name == "MAX_REPEAT" and value[0] > 0:
            parts = {part + GAP for part in _literals(value[2])}
        else:
            parts = {GAP}
        found = {a + b for a, b in product(found, parts)}
    return found


def trigram_query(pattern: str) -> list[set[str]]:
    """Alternatives of a pattern, each as the trigrams its matches must contain.

    Trigrams are in lower case.  The list is empty when some match needs none.
    """
    alternatives = [{text[k:k + 3] for k in range(len(text) - 2) if GAP not in text[k:k + 3]}
                    for text in _literals(re._parser.parse(pattern))]
    return alternatives if all(alternatives) else []


def build_index(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Posting lists (``trigram``, ``doc_id``) of all trigrams that the rules ask for."""
    wanted = sorted(set().union(*(grams for rule in rules for grams in trigram_query(rule.pattern))))
    folded = docs.select("doc_id", F.lower("text").alias("folded"))
    return stored(folded.select("doc_id", F.explode(F.filter(
        F.array(*map(F.lit, wanted)), lambda gram: F.contains("folded", gram))).alias("trigram")), "secrets")


def candidates(index: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Texts whose trigrams satisfy the query of a rule, with the ``rules`` to search them for."""
    def satisfied(rule: Rule) -> Column:
        query = [reduce(Column.__and__, [F.array_contains("trigrams", gram) for gram in sorted(grams)])
                 for grams in trigram_query(rule.pattern)]
        return F.when(reduce(Column.__or__, query), F.lit(rule.name))

    chosen = F.array_compact(F.array(*[satisfied(rule) for rule in rules if trigram_query(rule.pattern)]))
    return index.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams")).select(
        "doc_id", chosen.alias("rules")).where(F.size("rules") > 0)


def _matches(text: Column, rule: Rule, place: int) -> Column:
    """All matches as (start, place, end, kind); positions from the lengths of texts between them."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("before"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.value)), F.length).alias("value"))
    none = F.lit([]).cast("array<struct<start: int, place: int, end: int, kind: string>>")

    def step(state: Column, match: Column) -> Column:
        start = state.at + match.before
        end = start + F.coalesce(match["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"),
                        F.lit(rule.name).alias("kind"))
        kept = F.when(match.value >= max(1, rule.least), F.concat(state.spans, F.array(span)))
        return F.struct(end.alias("at"), F.coalesce(kept, state.spans).alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(
        found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state.spans))


def _slot(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(ID_SLOTS)).alias("_slot")


def with_rules(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` with ``_rules``: those of ``chosen`` for their ``doc_id``, or null.

    Few texts are candidates, and only texts that share a hash value with one are shuffled to meet
    their rules.  All others stay where they are.
    """
    slots = F.broadcast(chosen.select(_slot("doc_id")).distinct())
    placed = docs.withColumn("_slot", _slot("doc_id"))
    rules = chosen.select(F.col("doc_id").alias("_doc_id"), F.col("rules").alias("_rules"))
    possible = placed.join(slots, "_slot", "left_semi").join(
        rules, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left").drop("_doc_id")
    others = placed.join(slots, "_slot", "left_anti").withColumn("_rules", F.lit(None).cast("array<string>"))
    return possible.unionByName(others).drop("_slot")


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` with ``spans``: start, end and kind of every secret.

    Starts and ends count code points, the end is exclusive.  A null or empty text has
    no spans.  Repeated rows and rows with a null ``doc_id`` are searched like others.  A column
    of the input named ``spans`` is replaced.
    """
    searched = with_rules(docs, stored(candidates(build_index(docs, rules), rules), "secrets"))
    text = F.coalesce("text", F.lit(""))
    found = []
    for place, rule in enumerate(rules):
        matches = _matches(text, rule, place)
        if trigram_query(rule.pattern):
            matches = F.when(F.array_contains("_rules", rule.name), matches)
        found.append(F.coalesce(matches, F.array().cast(
            "array<struct<start: int, place: int, end: int, kind: string>>")))
    return searched.withColumn("spans", F.array_sort(F.concat(*found))).drop("_rules")


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; ``n_chars`` follows the new text."""
    def step(state: Column, span: Column) -> Column:
        between = F.substring("text", state.at + 1, F.greatest(span.start - state.at, F.lit(0)))
        return F.struct(F.greatest(state.at, span.end).alias("at"), F.when(
            span.end > state.at, F.concat(state.out, between, F.lit(mask))).otherwise(state.out).alias("out"))

    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda state: F.concat(state.out, F.col("text").substr(
                             state.at + 1, F.length("text"))))
    text = F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))
    return find_secrets(docs).withColumn("text", text).withColumn(
        "n_chars", F.when(F.size("spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    ).select(*docs.columns)


def span_list(spans: Column) -> Column:
    """Spans as one string, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Counts, spans and a digest of the base spans for all ``documents``."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(rule: Rule) -> Column:
        return F.size(F.filter("spans", lambda x: x.kind == rule.name)).cast("long").alias(f"n_{rule.name}")

    base = F.filter("spans", lambda x: x.kind.isin(*[rule.name for rule in BASE_RULES]))
    return found.select("doc_id", *[count(rule) for rule in RULES],
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
