"""Secret scans over document histories with a ledger of what has been scanned.

Every text version is addressed by its content (SHA-256). A rule scans a content once, however many
documents and versions hold it and however often the job runs; findings are then joined back to all of
them. The ledger has one row per content and run: the rules that ran, as ``name@version``, and the spans
they found. Raising a rule's version makes the next run scan everything with that rule alone.

A match is the leftmost, matches of a rule don't overlap, and starts and ends count code points, end
exclusive. A null text counts as empty. All work is done by Spark's own functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeatlas.llm.common import stored


class Rule(NamedTuple):
    name: str
    pattern: str
    group: int = 0  # the part of the match that is measured
    least: int = 1  # shorter parts are no secret
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    # A run of these characters counts from its first one, so asking for the length at once finds the same spans.
    Rule("access", r"AKIA[A-Z0-9]{16,}+"),
    Rule("hex", r"[0-9a-f]{24,}+"),
)
#: Key blocks, signed web tokens, hosting tokens, and passwords inside addresses.
RULES = (
    *BASE_RULES,
    Rule("pem", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("jwt", r"\beyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+"),
    Rule("hosting", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}+|glpat-[A-Za-z0-9_-]{20,}+|xox[abprs]-[A-Za-z0-9-]{10,}+)"),
    Rule("address", r"://[^\s:/@]{1,64}:[^\s:/@]{1,64}@"),
)

SPANS = "array<struct<start:int,rank:int,end:int,rule:string>>"


def _matches(text: Column, rule: Rule) -> Column:
    """Per match: characters since the last match, its own length, and the length of the measured part."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    return F.arrays_zip(gaps.alias("gap"), F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("length"),
                        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("measured"))


def content_key(text: Column) -> Column:
    """The SHA-256 of a text; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def find_spans(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``blob`` and its sorted ``spans`` for each row of ``blobs`` (``blob, text, due``) with any; ``due`` names the rules to run."""
    per_rule = F.array(*[
        F.when(F.array_contains("due", r.key) & F.col("text").rlike(r.pattern),
               F.struct(F.lit(i).alias("rank"), _matches(F.col("text"), r).alias("matches")))
        for i, r in enumerate(rules)])
    matches = (blobs.select("blob", F.explode(F.filter(per_rule, lambda x: x.isNotNull())).alias("r"))
               .select("blob", "r.rank", F.posexplode("r.matches").alias("at", "match")))
    so_far = Window.partitionBy("blob", "rank").orderBy("at")
    ends = F.sum(F.col("match.gap") + F.coalesce("match.length", F.lit(0))).over(so_far).cast("int")
    placed = matches.withColumn("end", ends).where(F.col("match.measured") >= F.element_at(
        F.array(*[F.lit(r.least) for r in rules]), F.col("rank") + 1))
    span = F.struct((F.col("end") - F.col("match.length")).alias("start"), "rank", "end", F.element_at(
        F.array(*[F.lit(r.name) for r in rules]), F.col("rank") + 1).alias("rule"))
    return placed.groupBy("blob").agg(F.array_sort(F.collect_list(span)).cast(SPANS).alias("spans"))


def scan_versions(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Findings of every row of ``versions`` (``doc_id, text``), and the rows to append to the ledger.

    Findings are ``doc_id``, ``blob`` (the content's key, which tells a document's versions apart) and ``spans``,
    an empty array if there are none.
    """
    addressed = versions.select("doc_id", content_key(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    paths = stored(addressed.select("doc_id", "blob"), "paths")
    wanted = F.array(*[F.lit(r.key) for r in rules])
    unseen = paths.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
    if ledger is None:
        unseen = unseen.withColumn("due", wanted)
    else:
        done = ledger.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("done"))
        unseen = (unseen.join(done, "blob", "left").withColumn("due", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>"))))
                  .where(F.size("due") > 0).drop("done"))
    unseen = stored(unseen, "unseen-blobs")
    # A repeated row has the join's keys in common, so dropping it moves no text again.
    found = find_spans(addressed.join(unseen, ["doc_id", "blob"]).dropDuplicates(["doc_id", "blob"]), rules)
    scanned = stored(unseen.join(found, "blob", "left").select(
        "blob", F.col("due").alias("rules"), F.coalesce("spans", F.array().cast(SPANS)).alias("spans")), "scanned-blobs")
    known = scanned if ledger is None else ledger.select(*scanned.columns).union(scanned)
    # Of an older ledger only findings of the present rule versions count.
    present = F.create_map(*[F.lit(x) for r in rules for x in (r.name, r.key)])
    current = F.flatten(F.collect_list(F.filter("spans", lambda s: F.array_contains("rules", F.coalesce(F.element_at(present, s.rule), F.lit(""))))))
    by_blob = known.where(F.size("spans") > 0).groupBy("blob").agg(F.array_sort(current).alias("spans"))
    return paths.join(by_blob, "blob", "left").select("doc_id", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")), scanned


def spans_text(spans: Column) -> Column:
    """``rule:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.rule, s.start, s.end)), ",")


def redact(versions: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``versions`` with every found secret replaced by ``mask``; other columns and clean texts stay as they are."""
    findings, _ = scan_versions(versions)
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    text = F.col("text")
    cut = F.aggregate("secret_spans", begin, lambda done, s: F.when(s.end <= done.at, done).otherwise(F.struct(
        s.end.alias("at"), F.when(s.start < done.at, done.parts).otherwise(F.concat(done.parts, F.array(
            F.substring(text, done.at + 1, s.start - done.at), F.lit(mask)))).alias("parts"))),
        lambda done: F.concat(F.array_join(done.parts, ""), F.substring(text, done.at + 1, F.length(text))))
    dirty = (findings.where(F.size("spans") > 0).dropDuplicates(["doc_id", "blob"])
             .select("doc_id", F.col("blob").alias("secret_blob"), F.col("spans").alias("secret_spans")))
    return versions.withColumn("secret_blob", content_key(text)).join(dirty, ["doc_id", "secret_blob"], "left").withColumn(
        "text", F.when(F.col("secret_spans").isNull(), text).otherwise(cut)).select(*versions.columns)
