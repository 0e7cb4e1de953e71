"""Drops boilerplate lines by their templates.

Lines are parsed as a log parser's fixed-depth tree does: words that hold a digit, ``@`` or ``/`` are variable
fields and count as equal; word count and leading words lead to a leaf; and in a leaf, the positions whose words
vary from document to document are variable fields too. What is left of a line is its template. Positions are
left out only if more than half of the words stay, and one of them after the leading words; otherwise unrelated
sentences with the same beginning would be equal. A template is boilerplate if it stands in at least ``min_places``
documents, wherever it stands in them. Copies and near copies of a document count once, so copied prose isn't
taken for boilerplate; near copies are found by min-hashes of three-word shingles. Boilerplate stays in the
first document that has it and goes from all others.

Null texts stay null; blank lines and lines of fewer than ``min_words`` words always stay. All work is done
by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.llm.common import stored
from chargeatlas.llm.components import components

LEADING = 2
BANDS, BAND_SIZE = 4, 8
_PLAIN = r"(?<![^ \t\r\f\x0B])[^ \t\r\f\x0B0-9@/]++(?![^ \t\r\f\x0B])"
_FIELD = r"(?<![^ \t\r\f\x0B])[^ \t\r\f\x0B0-9@/]*+[0-9@/][^ \t\r\f\x0B]*+"


def _words(line: Column) -> Column:
    """The line's words, with variable fields masked; a line of nothing but fields stays as it is."""
    masked = F.when(line.rlike("[0-9@/]") & line.rlike(_PLAIN), F.regexp_replace(line, _FIELD, "<*>")).otherwise(line)
    return F.split(F.trim(masked), r"[ \t\r\f\x0B]+")


def _parsed(line: Column) -> Column:
    """The line's ``shape``, its ``leaf``, and a number for each of its ``words``."""
    return F.transform(F.array(_words(line)), lambda w: F.struct(
        F.xxhash64(w).alias("shape"), F.xxhash64(F.size(w), F.slice(w, 1, LEADING)).alias("leaf"), F.transform(w, lambda x: F.hash(x)).alias("words")))[0]


def _long_enough(line: Column, min_words: int) -> Column:
    return line.rlike(r"^[ \t\r\f\x0B]*+(?:[^ \t\r\f\x0B]++[ \t\r\f\x0B]*+){%d}" % min_words)


def copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``copy_group`` of each document with a text.

    Documents are linked if all min-hashes of a band are equal: nearly always if they share 95 % of their
    shingles, and one pair in 60 if they share half of them.
    """
    words = F.split(F.replace(F.col("text"), F.lit("\n"), F.lit(" ")), " ")
    shingles = F.arrays_zip(words.alias("a"), F.slice(words, 2, 1 << 30).alias("b"), F.slice(words, 3, 1 << 30).alias("c"))
    hashed = docs.select("doc_id", F.explode(shingles).alias("s")).select("doc_id", F.xxhash64("s.a", "s.b", "s.c").alias("hash"))
    # Each mask puts the hashes in another order, so each minimum picks another shingle.
    n = BANDS * BAND_SIZE
    lowest = hashed.groupBy("doc_id").agg(*[F.min(F.col("hash").bitwiseXOR(F.lit((i << 64) // n - (1 << 63)))).alias(f"m{i}") for i in range(n)])
    bands = [F.xxhash64(F.lit(b), *[f"m{i}" for i in range(b, n, BANDS)]) for b in range(BANDS)]
    sketches = stored(lowest.select("doc_id", bands[0].alias("band"), F.array(*bands[1:]).alias("others")), "sketches")
    groups = stored(components(sketches.select(F.col("band").alias("a"), F.explode("others").alias("b"))).toDF("band", "copy_group"), "copy-groups")
    return sketches.join(groups, "band").select("doc_id", "copy_group")


def merged_shapes(lines: DataFrame, groups: DataFrame, min_places: int) -> DataFrame:
    """``shape`` and ``template`` of the lines in whose leaf some positions vary.

    A position is fixed if few words make up most of it: those in an eighth of the leaf's documents, and in
    ``min_places`` at least, together hold three quarters of them.
    """
    leaves = lines.select("doc_id", "leaf").join(groups, "doc_id").select("leaf", "copy_group").distinct()
    leaves = stored(leaves.groupBy("leaf").agg(F.count("*").alias("places")).where(F.col("places") >= min_places), "leaves")
    shared = stored(lines.where(F.size("words") > LEADING + 1).join(leaves, "leaf"), "shared-leaves")
    words = shared.join(groups, "doc_id").select("leaf", "places", "copy_group", F.posexplode("words").alias("at", "word")).distinct()
    common = F.col("n") >= F.greatest(F.lit(min_places), F.col("places") / 8)
    positions = (words.groupBy("leaf", "places", "at", "word").agg(F.count("*").alias("n"))
                 .groupBy("leaf", "places", "at").agg(F.sum(F.when(common, F.col("n")).otherwise(0)).alias("held")))
    varying = stored(positions.where(F.col("held") < 0.75 * F.col("places")).groupBy("leaf").agg(F.collect_list("at").alias("varying")), "varying")
    fixed = F.filter("words", lambda w, i: ~F.array_contains("varying", i))
    return (shared.select("shape", "leaf", "words").join(varying, "leaf").select("shape", "leaf", F.size("words").alias("n"), fixed.alias("fixed"))
            .where((2 * F.size("fixed") > F.col("n")) & (F.size("fixed") > LEADING))
            .select("shape", F.xxhash64("leaf", "fixed").alias("template")).distinct())


def drop_boilerplate(docs: DataFrame, min_places: int = 10, min_words: int = 2) -> DataFrame:
    """``docs`` without boilerplate lines, with ``n_lines`` and ``n_dropped``; other columns stay as they are.

    Columns of ``docs`` with these two names are replaced.
    """
    parsed = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_at", "line")).where(_long_enough(F.col("line"), min_words))
    parsed = stored(parsed.select("doc_id", "line_at", _parsed(F.col("line")).alias("p")).select("doc_id", "line_at", "p.*"), "parsed-lines")
    groups = stored(copy_groups(docs), "copies")
    merged = stored(merged_shapes(parsed, groups, min_places), "merged-shapes")
    lines = stored(parsed.select("doc_id", "line_at", "shape").join(merged, "shape", "left")
                   .select("doc_id", "line_at", F.coalesce("template", "shape").alias("template")), "lines")
    places = lines.join(groups, "doc_id").groupBy("template", "copy_group").agg(F.min("doc_id").alias("doc_id"))
    recurring = stored(places.groupBy("template").agg(F.count("*").alias("places"), F.min("doc_id").alias("first_doc"))
                       .where(F.col("places") >= min_places).drop("places"), "boilerplate")
    extra = (lines.join(recurring, "template").where("doc_id <> first_doc")
             .groupBy("doc_id").agg(F.collect_set("line_at").alias("dropped")))
    joined, dropped = docs.join(extra, "doc_id", "left"), extra["dropped"]
    parts = F.split(docs["text"], "\n", -1)
    stay = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), dropped)
    text = F.when(dropped.isNull(), docs["text"]).otherwise(F.array_join(F.transform(stay, lambda i: F.get(parts, i)), "\n"))
    size = lambda c: F.coalesce(F.when(c.isNotNull(), F.size(c)), F.lit(0)).cast("long")
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns if c not in ("n_lines", "n_dropped")],
                         size(parts).alias("n_lines"), size(dropped).alias("n_dropped"))
