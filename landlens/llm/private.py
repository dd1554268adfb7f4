"""Personal data in texts, found and judged with SQL expressions only.

Strict patterns give the certain spans. Wider generators propose further,
overlapping candidates; gradient-boosted trees judge them by format and context.
The trees learn from the whole corpus, as counts per distinct feature vector:
how often do candidates that look like this hold a certain span? Features leave
out the mark that the strict pattern asks for (such as a phone number's plus
sign), so the same data written without it is recognised too. Certain spans are
also rewritten into other common forms, as further examples of real data.

All steps over a text's spans take time in proportion to their number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.sources import tables

#: Kinds of personal data, and last the secrets that give access to an account.
KINDS = ["email", "ip", "card", "phone", "secret"]

#: Strict patterns. Possessive repeats and look-behinds keep long runs of letters or digits linear.
CERTAIN = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z0-9_/+-]{16})"
              r"(?<=(?i:token|secret|password|api.?key|access.?key)[\"']? {0,2}[:=] {0,2}[\"']?)[A-Za-z0-9_/+-]++",
}

#: Generators that propose more than the strict patterns accept.
PROPOSED = {
    "email": r"(?:\G|(?<![^\s<>,;:@]))[^\s<>,;:@]++(?:@| \(at\) | \[at\] )[^\s<>,;:@]++",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:[.,-] ?[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[ .-]?[0-9]){12,18}(?![0-9])",
    "phone": r"(?<![0-9+])\(?[0-9](?:[ ().-]{0,2}[0-9]){7,14}(?![0-9])",
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z0-9_/+-]{16})(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]++",
}

#: Other forms in which people write the same data: what to replace in a certain span, and by what.
REWRITTEN = {
    "email": [("@", " (at) "), ("@", " [at] ")],
    "ip": [("[.]", "-"), ("[.]", ", ")],
    "card": [("([0-9]{4})[ -]?(?=[0-9])", "$1."), ("([0-9]{4})[ -]?(?=[0-9])", "$1-"), ("([0-9]{4})[ -]?(?=[0-9])", "$1 ")],
    "phone": [("[ ()-]+", "."), ("[ ().]+", "-"), ("[().-]+", " ")],
    "secret": [],
}

#: What must be in a text for any pattern of the kind to match.
NEEDED = {"email": r"@|[(\[]at[)\]]", "ip": "[0-9]", "card": "[0-9]", "phone": "[0-9]", "secret": "[A-Za-z0-9_/+-]{16}"}

#: Words before a candidate that point to personal data.
CONTEXT = r"(?i)\b(?:e-?mail|contact|tel|phone|call|mobile|fax|card|visa|account|ip|host|server|address|token|key|secret|password)\W*$"
CONTEXT_CHARS = 24

#: A feature vector is accepted if its calibrated score gives candidates at least this chance of being real.
PRECISION = 0.9

#: Features and how many values each can take.
FEATURES = {"kind": 5, "digits": 32, "groups": 8, "last": 8, "marks": 16, "checked": 2, "context": 2}
FOUND = "array<struct<start:int,end:int,value:string,before:string>>"
PROPOSALS = "array<struct<start:int,end:int,code:bigint,certain:boolean>>"

#: Elements per block of a running total, and characters per piece of a text that is cut up.
BLOCK = 64
PIECE_CHARS = 1024


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column], levels: int = 2) -> Column:
    """Running totals of an array of non-negative integers, each with its own element included.

    Adding to an array copies it, so totals are built in short blocks, which
    start from the running totals of the blocks before them.
    """

    def fold(part: Column, start: Column) -> Column:
        grown = F.aggregate(part, F.array(start), lambda done, v: F.concat(done, F.array(combine(F.element_at(done, -1), v))))
        return _let(grown, lambda g: F.slice(g, F.lit(2), F.size(g)))

    if not levels:
        return fold(values, F.lit(0))

    def joined(blocks: Column) -> Column:
        totals = _running(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), combine)), combine, levels - 1)
        return _let(F.concat(F.array(F.lit(0)), totals), lambda starts: F.flatten(F.transform(blocks, lambda b, i: fold(b, F.get(starts, i)))))

    cut = lambda v: F.transform(F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(BLOCK)), lambda at: F.slice(v, at, F.lit(BLOCK)))
    return _let(_let(values, cut), joined)


def _matches(kind: str, pattern: str) -> Column:
    """All leftmost matches of ``text`` with their code-point positions and what stands before them."""
    text = F.col("text")
    pieces = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def placed(pieces: Column) -> Column:
        lengths = F.transform(pieces, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["value"]), F.lit(0)))
        return _let(_running(lengths, lambda a, b: a + b), lambda ends: F.transform(pieces, lambda p, i: F.struct(
            (F.get(ends, i) - F.length(p["value"])).alias("start"), F.get(ends, i).alias("end"), p["value"].alias("value"),
            F.right(p["gap"], F.lit(CONTEXT_CHARS)).alias("before"))))

    none = F.array().cast(FOUND)
    found = _let(pieces, lambda p: F.when(F.size(p) > 1, F.filter(placed(p), lambda s: s["value"].isNotNull())).otherwise(none))
    return F.when(text.rlike(NEEDED[kind]), found).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _holds(kind: str, value: Column) -> Column:
    """The check that a strict match must pass."""
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _compared(proposed: Column, certain: Column) -> Column:
    """The proposals, each marked ``certain`` if it overlaps one of the certain spans.

    Proposals of one kind don't overlap each other. In order of their starts, one
    can only meet a certain span that reaches past its start, or the very next one.
    """
    row = lambda s, wide, code: F.struct(s["start"].alias("start"), F.lit(wide).alias("wide"), s["end"].alias("end"), code.cast("long").alias("code"))
    merged = F.sort_array(F.concat(F.transform(certain, lambda s: row(s, 0, F.lit(0))), F.transform(proposed, lambda s: row(s, 1, s["code"]))))

    def marked(spans: Column) -> Column:
        reach = _running(F.transform(spans, lambda s: F.when(s["wide"] == 0, s["end"]).otherwise(0)), lambda a, b: F.greatest(a, b))

        def mark(s: Column, i: Column, reach: Column) -> Column:
            after = F.get(spans, i + 1)
            met = (F.get(reach, i) > s["start"]) | F.coalesce((after["wide"] == 0) & (after["start"] < s["end"]), F.lit(False))
            return F.when(s["wide"] == 1, F.struct(s["start"].alias("start"), s["end"].alias("end"), s["code"].alias("code"), met.alias("certain")))

        return _let(reach, lambda reach: F.array_compact(F.transform(spans, lambda s, i: mark(s, i, reach))))

    return F.when(F.size(proposed) > 0, _let(merged, marked)).otherwise(F.array().cast(PROPOSALS))


def _code(kind: str, value: Column, before: Column) -> Column:
    """The candidate's features, packed into one number in the order of ``FEATURES``."""
    digits = _digits(value)
    groups = F.filter(F.split(value, "[^0-9A-Za-z]+"), lambda g: g != "")
    marks = sum(value.contains(mark).cast("long") * (1 << bit) for bit, mark in enumerate(" -.("))
    checked = {"ip": _holds("ip", F.regexp_replace(value, "[.,-] ?", ".")), "card": F.call_function("luhn_check", digits)}.get(kind, F.lit(True))
    values = {
        "kind": F.lit(KINDS.index(kind)), "digits": F.length(digits), "groups": F.size(groups),
        "last": F.length(F.try_element_at(groups, F.lit(-1))), "marks": marks, "checked": checked, "context": before.rlike(CONTEXT),
    }
    code = F.lit(0).cast("long")
    for name, size in FEATURES.items():
        code = code * size + F.coalesce(F.least(values[name].cast("long"), F.lit(size - 1)), F.lit(0))
    return code


def _with_candidates(docs: DataFrame) -> DataFrame:
    """Add ``_certain`` and ``_proposed``: per kind, the spans found; proposals carry their feature code."""
    certain = docs.withColumns({f"_{k}": F.filter(_matches(k, CERTAIN[k]), lambda s: _holds(k, s["value"])) for k in KINDS})
    wide = certain.withColumns({f"_wide_{k}": _matches(k, PROPOSED[k]) for k in KINDS})
    return wide.withColumns({
        f"_wide_{k}": F.transform(f"_wide_{k}", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), _code(k, s["value"], s["before"]).alias("code")))
        for k in KINDS})


def accepted_codes(docs: DataFrame) -> list[int]:
    """Feature vectors whose candidates are redacted.

    The corpus is reduced to one row per distinct feature vector and label, a
    table that is bounded by the features, not by the documents.
    """
    example = lambda code, real: F.struct(code.alias("code"), real.cast("double").alias("label"))
    seen = [F.transform(_compared(F.col(f"_wide_{k}"), F.col(f"_{k}")), lambda s: example(s["code"], s["certain"])) for k in KINDS]
    rewritten = [
        F.transform(f"_{k}", lambda s: example(_code(k, F.regexp_replace(F.ltrim(s["value"], F.lit("+(")), form, new), s["before"]), F.lit(True)))
        for k in KINDS for form, new in REWRITTEN[k]]
    pairs = _with_candidates(docs.select("text")).select(F.explode(F.concat(*seen, *rewritten)).alias("s")).groupBy("s.code", "s.label")
    counts = pairs.agg(F.count(F.lit(1)).cast("double").alias("n")).coalesce(1).cache()
    if counts.select("label").distinct().count() < 2:
        counts.unpersist()
        return []
    values, rest = [], F.col("code")
    for size in reversed(FEATURES.values()):
        values.insert(0, (rest % size).cast("double"))
        rest = F.floor(rest / size)
    features = array_to_vector(F.array(*values))
    trees = GBTClassifier(maxIter=8, maxDepth=5, minInstancesPerNode=1, weightCol="n", stepSize=0.3, seed=7).fit(counts.withColumn("features", features))
    judge = lambda table: trees.transform(table.withColumn("features", features)).withColumn("p", vector_to_array("probability")[1])
    # Calibration: how often candidates with such a score are real, never falling as the score rises.
    curve = IsotonicRegression(featuresCol="p", labelCol="label", weightCol="n", predictionCol="chance").fit(judge(counts).select("p", "label", "n"))
    # The context is the lowest bit: forms seen with one context only are judged in the other as well.
    forms = counts.select(F.explode(F.array("code", F.col("code").bitwiseXOR(1))).alias("code")).distinct()
    codes = [r["code"] for r in curve.transform(judge(forms)).where(F.col("chance") >= PRECISION).select("code").collect()]
    counts.unpersist()
    return codes


def find_private_spans(docs: DataFrame, codes: list[int]) -> DataFrame:
    """Add ``certain_spans`` and ``private_spans``: arrays of (kind, start, end), by kind as in ``KINDS``, then start.

    Positions are code points, ends exclusive. ``private_spans`` has the certain
    spans and the accepted candidates that don't touch one. Null and empty texts
    have none.
    """
    found = _with_candidates(docs)

    def spans(k: str, column: Column) -> Column:
        return F.transform(column, lambda s: F.struct(F.lit(KINDS.index(k)).alias("order"), s["start"].alias("start"), s["end"].alias("end"), F.lit(k).alias("kind")))

    certain = F.concat(*[spans(k, F.col(f"_{k}")) for k in KINDS])
    found = found.withColumn("_certain", certain)
    more = F.concat(*[
        spans(k, F.filter(_compared(F.filter(f"_wide_{k}", lambda s: s["code"].isin(codes)), F.col("_certain")), lambda s: ~s["certain"])) for k in KINDS
    ]) if codes else F.array().cast("array<struct<order:int,start:int,end:int,kind:string>>")
    plain = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    return found.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("certain_spans", "private_spans")],
        F.transform("_certain", plain).alias("certain_spans"),
        F.transform(F.array_sort(F.concat("_certain", more)), plain).alias("private_spans"))


def redact(found: DataFrame) -> DataFrame:
    """The documents of ``find_private_spans`` with every private span replaced by its kind, as in ``<email>``."""
    text = F.col("text")
    in_order = F.sort_array(F.transform("private_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def between(pieces: Column, start: Column, end: Column) -> Column:
        first, last = (F.floor(at / PIECE_CHARS).cast("int") for at in (start, end))
        return F.substring(F.array_join(F.slice(pieces, first + 1, last - first + 1), ""), start % PIECE_CHARS + 1, end - start)

    def rebuilt(pieces: Column, spans: Column, reach: Column) -> Column:
        def replaced(s: Column, i: Column) -> Column:
            done = F.when(i > 0, F.get(reach, i - 1)).otherwise(0)
            return F.when(s["start"] >= done, F.concat(between(pieces, done, s["start"]), F.lit("<"), s["kind"], F.lit(">"))).otherwise("")

        return F.concat(F.array_join(F.transform(spans, replaced), ""), between(pieces, F.element_at(reach, -1), F.length(text)))

    ends = lambda spans: _running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
    whole = _let(pieces, lambda p: _let(in_order, lambda spans: _let(ends(spans), lambda reach: rebuilt(p, spans, reach))))
    new = F.when(F.size("private_spans") > 0, whole).otherwise(text)
    return found.withColumn("text", new).drop("certain_spans", "private_spans")


def document_private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: certain spans by kind, and all spans that would be redacted.

    The counts and the digest cover certain personal data; ``spans`` and
    ``n_spans`` also the accepted candidates and secrets.
    """
    docs = tables.read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_private_spans(docs, accepted_codes(docs))
    listed = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("certain_spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in KINDS if k != "secret"]
    personal = F.filter("certain_spans", lambda s: s["kind"] != "secret")
    return found.select(
        "doc_id", *counts, F.sha2(listed(personal).cast("binary"), 256).alias("base_sha256"), listed("private_spans").alias("spans"),
        F.size("private_spans").cast("long").alias("n_spans"))
