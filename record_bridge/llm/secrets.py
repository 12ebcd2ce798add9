"""Find credentials in texts: known forms by pattern, unknown ones by tests of randomness.

Everything is a SQL expression. A span is the text between two code-point offsets, the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from record_bridge.llm.scratch import Scratch
from record_bridge.sources.tables import read_table

#: Kind, pattern, and how long the match (or for ``assign`` its value) must be.
KNOWN = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"AKIA[A-Z0-9]+", 20),
    "hex": (r"[0-9a-f]+", 24),
}
KINDS = [*KNOWN, "random"]
#: What may be a random credential: a long run of the characters that the usual encodings use.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
#: The share of wrong finds that is accepted among the random spans.
FALSE_DISCOVERIES = 0.01
#: A span that random characters would give less often than this isn't random.
LEAST_CHANCE = 0.01
#: How often the class of character (lower, upper, digit, other) changes inside ordinary words and names.
CLASS_CHANGE = 0.06


def _spans(text: Column, pattern: str, keep) -> Column:
    """``array<struct<start, end, match>>`` of the leftmost matches that do not overlap, where ``keep(match)``.

    The parts between the matches give the offsets.
    """
    found = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, match: F.struct(F.char_length(gap).alias("gap"), F.char_length(match).alias("length"), match.alias("match")))
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def step(state, x):
        start = state["at"] + x["gap"]
        end = start + F.coalesce(x["length"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), end.alias("end"), x["match"].alias("match")))
        return F.struct(end.alias("at"), F.when(x["match"].isNotNull() & keep(x["match"]), F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])


def known_spans(text: Column, kind: str) -> Column:
    """The spans of one known kind, matched first and then filtered by length."""
    pattern, least = KNOWN[kind]
    if kind == "assign":
        return _spans(text, pattern, lambda m: F.char_length(F.regexp_extract(m, pattern, 2)) >= least)
    if kind == "hex":  # runs of one class: the length can go into the pattern
        pattern = f"[0-9a-f]{{{least},}}"
    return _spans(text, pattern, lambda m: F.char_length(m) >= least)


def _randomness(spans: DataFrame) -> DataFrame:
    """Add ``chance``, how often random characters look as uneven as the span, and ``evidence``, in powers of ten.

    The encoding is the smallest of hexadecimal, base 32, base 36, base 62 and base 64 that has all
    characters. Four tests look at the characters' places in its alphabet: chi-squared for even use, the
    number of runs above and below the middle, and the correlation with the next and the next but one.
    Each gives a standard normal value for random text, so the sum of their squares has a chi-squared
    distribution with four degrees of freedom.

    The evidence is the likelihood of the sequence of character classes under the encoding, divided by
    that in ordinary words. Ordinary words reach evidence of ``e`` at most once in ``10**e``, whatever
    their length, and longer random spans reach more.
    """
    lower, upper, digit = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    body = F.regexp_replace("match", "=+$", "")
    alphabet = (F.when(body.rlike("^[0-9a-f]+$"), digit + lower[:6]).when(body.rlike("^[0-9A-F]+$"), digit + upper[:6])
                .when(body.rlike("^[A-Z2-7]+$"), upper + digit[2:8]).when(body.rlike("^[0-9a-z]+$"), digit + lower)
                .when(body.rlike("^[0-9A-Za-z]+$"), upper + lower + digit).otherwise(upper + lower + digit + "+/-_"))
    coded = (
        spans.withColumn("body", body).withColumn("alphabet", alphabet)
        .withColumn("size", F.char_length("alphabet").cast("double")).withColumn("n", F.char_length("body").cast("double"))
        .withColumn("both", F.struct("alphabet", F.split("body", "").alias("chars")))
        .withColumn("codes", F.transform("both.chars", lambda c: F.instr("alphabet", c).cast("double")))
    )
    total = lambda array, of: F.aggregate(array, F.lit(0.0), lambda s, x: s + of(x))
    counts = F.transform(F.array_distinct("codes"), lambda c: F.size(F.filter("codes", lambda x: x == c)).cast("double"))
    freedom, middle = F.col("size") - 1, (F.col("size") + 1) / 2
    uneven = total(counts, lambda c: c * c) * F.col("size") / F.col("n") - F.col("n")
    step = 2 / (9 * freedom)
    even_z = F.greatest(F.lit(0.0), (F.cbrt(uneven / freedom) - (1 - step)) / F.sqrt(step))
    later = lambda k: F.slice("codes", F.lit(1 + k), F.greatest(F.size("codes") - k, F.lit(0)))
    pairs = lambda k, of: F.zip_with(later(k), F.slice("codes", F.lit(1), F.greatest(F.size("codes") - k, F.lit(0))), of)
    turns = total(pairs(1, lambda x, y: F.when((x > middle) != (y > middle), 1.0).otherwise(0.0)), lambda x: x)
    runs_z = (turns - (F.col("n") - 1) / 2) / F.sqrt((F.col("n") - 1) / 4)
    variance = (F.col("size") * F.col("size") - 1) / 12
    serial_z = lambda k: total(pairs(k, lambda x, y: (x - middle) * (y - middle)), lambda x: x) / variance / F.sqrt(F.col("n") - k)
    half = (even_z * even_z + runs_z * runs_z + serial_z(1) * serial_z(1) + serial_z(2) * serial_z(2)) / 2

    classes = F.translate("body", lower + upper + digit + "+/-_", "a" * 26 + "A" * 26 + "0" * 10 + "++++")
    kinds = F.translate("alphabet", lower + upper + digit + "+/-_", "a" * 26 + "A" * 26 + "0" * 10 + "++++")
    letters = F.array(*[F.lit(c) for c in "aA0+"])
    count = lambda s, c: F.char_length(s) - F.char_length(F.replace(s, c, F.lit("")))
    likely = total(F.transform(letters, lambda c: F.when(count(classes, c) > 0, count(classes, c) * F.log10(count(kinds, c) / F.col("size"))).otherwise(0.0)), lambda x: x)
    changes = F.char_length(F.regexp_replace(classes, r"(.)\1*", "$1")) - 1
    ordinary = changes * F.log10(F.lit(CLASS_CHANGE / 3)) + (F.col("n") - 1 - changes) * F.log10(F.lit(1 - CLASS_CHANGE)) + F.log10(F.lit(0.25))
    return coded.withColumn("chance", F.exp(-half) * (1 + half)).withColumn("evidence", likely - ordinary)


def random_spans(candidates: DataFrame, scratch: Scratch) -> DataFrame:
    """Those of ``candidates(doc_id, start, end, match)`` that are random, with few false finds among them.

    Benjamini and Hochberg's procedure over all candidates of the corpus, run apart for each doubling of
    length so that many short words do not hide a long key. Only counts per tenth of a power of ten are
    compared, which rounds the evidence down.
    """
    tested = _randomness(candidates).withColumn("octave", F.floor(F.log2("n")))
    tested = tested.withColumn("tenth", F.floor(F.greatest(F.lit(0.0), F.when(F.col("chance") >= LEAST_CHANCE, F.col("evidence")).otherwise(0.0)) * 10))
    tested = scratch.write(tested.select("doc_id", "start", "end", "octave", "tenth"), "tested")
    octave = Window.partitionBy("octave")
    bars = (
        tested.groupBy("octave", "tenth").agg(F.count("*").alias("n"))
        .withColumn("found", F.sum("n").over(octave.orderBy(F.desc("tenth")))).withColumn("all", F.sum("n").over(octave))
        .where(F.col("all") * F.pow(F.lit(10.0), -F.col("tenth") / 10) <= FALSE_DISCOVERIES * F.col("found"))
        .groupBy("octave").agg(F.min("tenth").alias("bar"))
    )
    return tested.join(bars, "octave").where("tenth >= bar").select("doc_id", "start", "end")


def scan_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans``: for each document all spans as ``array<struct<start, kind, end>>``, in that order.

    ``kind`` is the place in :data:`KINDS`. Random spans are added where no known one overlaps. Null and
    empty texts have no spans. Rows that repeat an id keep their own known spans and share the random
    ones. An empty table gives no rows. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "secrets")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    label = lambda spans, kind: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))
    scanned = docs.select(
        F.col(id_col).alias("doc_id"), F.array_sort(F.concat(*[label(known_spans(text, kind), kind) for kind in KNOWN])).alias("known"),
        _spans(text, CANDIDATE, lambda m: F.lit(True)).alias("candidates"))
    scanned = scratch.write(scanned, "scanned")
    free = F.filter("candidates", lambda c: ~F.exists("known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))
    found = random_spans(scanned.select("doc_id", F.explode(free).alias("c")).select("doc_id", "c.*"), scratch)
    found = found.groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_set(F.struct("start", F.lit(KINDS.index("random")).alias("kind"), "end")).alias("found"))
    joined = scanned.join(found, scanned["doc_id"].eqNullSafe(found["_id"]), "left")
    return joined.select("doc_id", F.array_sort(F.when(F.col("found").isNull(), F.col("known")).otherwise(F.concat("known", "found"))).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: how many of each known kind, a digest of those, and the list of all."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    known = F.filter("spans", lambda s: s["kind"] < len(KNOWN))
    of_kind = lambda k: F.filter("spans", lambda s: s["kind"] == k)  # a second parameter would be the span's place
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{name}") for k, name in enumerate(KNOWN)]
    return found.select("doc_id", *counts, F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
