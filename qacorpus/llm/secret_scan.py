"""Find credentials in texts with an index of trigrams, in DataFrame operations only."""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as ops
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qacorpus.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if its group ``group`` has ``length`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    length: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Runs shorter than 24 would be dropped one by one; no run holds a shorter match that counts.
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
MASK = "[secret]"
CANDIDATE = "candidate_rules_of_secret_scan"


def trigram_query(pattern: str) -> list[set[str]]:
    """What a text must hold, in lower case, to match: all trigrams of one of these sets.

    An empty list means that some match needs no trigram, so the text must be scanned.
    """
    gap = "\0"

    def walk(parsed) -> list[str]:
        # Every way to match, as literal text with a gap wherever it may vary.
        found = [""]
        for op, value in parsed:
            if op is ops.LITERAL:
                ways = [chr(value).lower()]
            elif op is ops.SUBPATTERN:
                ways = walk(value[-1])
            elif op is ops.BRANCH:
                ways = [w for branch in value[1] for w in walk(branch)]
            elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT):
                low, high, inner = value
                once = walk(inner)
                if high != 1:
                    once = [w * min(low, 3) + gap for w in once]
                ways = [*once, *([""] if low == 0 else [])]
            elif op in (ops.AT, ops.ASSERT, ops.ASSERT_NOT):
                ways = [""]
            else:
                ways = [gap]
            found = sorted({f + w for f in found for w in ways})
        return found

    queries = {frozenset(way[i: i + 3] for i in range(len(way) - 2) if gap not in way[i: i + 3])
               for way in walk(_parser.parse(pattern))}
    return [] if not all(queries) else sorted(map(set, queries), key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row (trigram, doc_id) for each of ``trigrams`` that a document holds."""
    held = F.array(*(F.when(F.contains(F.col("folded"), F.lit(t)), F.lit(t)) for t in trigrams))
    return docs.select("doc_id", F.lower("text").alias("folded")).select(
        "doc_id", F.explode(F.array_compact(held)).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per doc_id, the kinds whose trigram query it satisfies; kinds without a query are not listed."""
    terms = [(r.kind, n, t, len(q)) for r in rules for n, q in enumerate(map(sorted, trigram_query(r.pattern))) for t in q]
    if not terms:
        return docs.select("doc_id", F.array().cast("array<string>").alias(CANDIDATE)).limit(0)
    # The queries are a few dozen rows that follow from the rules alone.
    row = lambda *term: F.struct(*(F.lit(v).alias(n) for v, n in zip(term, ("kind", "way", "trigram", "needed"), strict=True)))
    queries = docs.sparkSession.range(1).select(F.inline(F.array(*(row(*t) for t in terms))))
    postings = trigram_postings(docs, sorted({t for _, _, t, _ in terms}))
    met = postings.join(F.broadcast(queries), "trigram").groupBy("doc_id", "kind", "way").agg(
        (F.count_distinct("trigram") == F.first("needed")).alias("met"))
    return met.where("met").groupBy("doc_id").agg(F.collect_set("kind").alias(CANDIDATE))


def _spans(rule: Rule, order: int) -> Column:
    """All matches of a rule as an array of (start, order, end, kind), in code points, end exclusive."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    # Texts between the matches and the matches themselves, in turn, give the positions.
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("match"))
    kind = "struct<start:bigint,order:int,end:bigint,kind:string>"
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{kind}>").alias("spans"))

    def step(acc: Column, part: Column) -> Column:
        begin = acc["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        size = F.length(F.regexp_extract(part["match"], rule.pattern, rule.group)) if rule.group else F.length(part["match"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(size >= rule.length, F.array_append(acc["spans"], span))
                        .otherwise(acc["spans"]).alias("spans"))

    spans = F.aggregate(parts, start, step, lambda acc: acc["spans"])
    none = F.array().cast(f"array<{kind}>")
    wanted = text.rlike(rule.pattern)
    if trigram_query(rule.pattern):
        wanted = F.array_contains(CANDIDATE, rule.kind) & wanted
    return F.when(wanted, spans).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, name: str = "secrets") -> DataFrame:
    """Add column ``name``: the secrets of each whole text, ordered by start and then by rule.

    A secret is a struct of start, order (of its rule), end and kind; positions count
    code points, and the matches of one rule do not overlap. The regular expression of
    each rule gives a Boolean query of trigrams; postings of an inverted index are
    intersected to find candidates, and only they are searched. A rule without
    mandatory trigrams searches every text. All rows and columns are kept (a column
    called ``name`` is replaced); null texts have no secrets, and rows may repeat ids
    or lack them.
    """
    docs = docs.drop(name)
    hits = candidates(docs, rules).withColumnRenamed("doc_id", "id_of_secret_scan")
    joined = docs.join(hits, F.col("doc_id").eqNullSafe(F.col("id_of_secret_scan")), "left")
    found = F.array_sort(F.concat(*(_spans(rule, order) for order, rule in enumerate(rules))))
    return joined.select(*(F.col(f"`{c}`") for c in docs.columns), F.coalesce(found, F.array()).alias(name))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = MASK) -> DataFrame:
    """Replace every secret in text by ``mask``; overlapping ones share one mask."""
    name = "spans_of_secret_scan"
    text = F.col("text")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(acc: Column, span: Column) -> Column:
        fresh = span["start"] >= acc["at"]
        before = F.substring(text, (acc["at"] + 1).cast("int"), (span["start"] - acc["at"]).cast("int"))
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(acc["out"], before, F.lit(mask))).otherwise(acc["out"]).alias("out"))

    rest = lambda acc: F.concat(acc["out"], F.substring(text, (acc["at"] + 1).cast("int"), F.length(text)))
    masked = F.when(F.size(name) > 0, F.aggregate(name, start, step, rest)).otherwise(text)
    return find_secrets(docs, rules, name).withColumn("text", masked).select(*(F.col(f"`{c}`") for c in docs.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of the secrets in every row of ``documents``."""
    found = F.col("secrets")
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter(found, lambda s: s["order"] < len(BASE_RULES))
    return find_secrets(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", *(count(r.kind) for r in BASE_RULES), F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(found).alias("spans"))
