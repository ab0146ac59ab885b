"""Personal data: exact formats, plus looser candidates that a boosted-tree model accepts.

Emails, IP addresses, card numbers and international phone numbers are found by pattern and checked (address
parts, Luhn digit, digit counts). High-recall generators also propose looser spans: spelled-out emails, phone
numbers without a country code, grouped account numbers. Gradient-boosted trees score these by format and
context. They learn from all spans of the exact formats against all candidates that fail the same checks. The score from
which a candidate is accepted is set so that ``precision`` of these spans above it are right, each judged by trees that
have not seen it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.text import find_spans, labelled, overlaps_any, row_key, span_list

# A run of name characters can only match as a whole, from its start or from the end of the match before it.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_VALID = r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.|$)){4}$"
DIGITS = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
SPELLED_EMAIL = r"(?i)\b[a-z0-9._%+-]{1,64}\x20?[\[(]at[\])]\x20?[a-z0-9-]{1,63}(?:\x20?[\[(]dot[\])]\x20?[a-z0-9-]{1,63}){1,4}"
LOOSE_NUMBER = r"(?<![\w+.])\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,5}){2,5}(?![\w.])"
CUES = r"(?i)(phone|tel|call|mobile|fax|mail|contact|card|account|iban|address|\bip)\W{0,3}(no|number|is)?\W{0,3}$"
FEATURES = ("length", "digits", "separators", "groups", "at_signs", "cue", "after_letter", "before_letter")
FOLDS = 3


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["text"], "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit checks the others: every second digit from the right counts double."""
    total = F.aggregate(
        F.split(F.reverse(digits), ""),
        F.struct(F.lit(0).alias("sum"), F.lit(1).alias("times")),
        lambda a, d: F.struct(
            (a["sum"] + F.when(a["times"] * d.cast("int") > 9, a["times"] * d.cast("int") - 9).otherwise(a["times"] * d.cast("int"))).alias("sum"),
            (3 - a["times"]).alias("times"),
        ),
        lambda a: a["sum"],
    )
    return total % 10 == 0


def _with_context(text: Column, spans: Column, kind: str) -> Column:
    """Spans with the 24 characters before them and the one after."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["text"].alias("text"),
            F.substring(text, F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24))).alias("before"),
            F.substring(text, s["end"] + 1, F.lit(1)).alias("after"),
        ),
    )


def _features(span: Column) -> list[Column]:
    text = span["text"]
    values = (
        F.length(text),
        F.length(F.regexp_replace(text, "[^0-9]", "")),
        F.length(F.regexp_replace(text, r"[\w@]", "")),
        F.size(F.split(text, r"[^\w@]+")),
        F.when(text.rlike(r"(?i)@|[\[(]at[\])]"), 1),
        F.when(span["before"].rlike(CUES), 1),
        F.when(span["before"].rlike(r"\p{L}\W?$"), 1),
        F.when(span["after"].rlike(r"\p{L}"), 1),
    )
    return [F.coalesce(v, F.lit(0)).cast("double").alias(n) for v, n in zip(values, FEATURES, strict=True)]


def _accepted_from(scored: DataFrame, precision: float) -> float:
    """The lowest score from which ``precision`` of the spans are right; above 1 if there is none."""
    right = F.sum(F.col("weight") * F.col("label")).alias("right")
    bins = scored.groupBy(F.floor(F.col("score") * 100).alias("bin")).agg(F.sum("weight").alias("n"), right).collect()
    limit, n, right = 2.0, 0, 0.0
    for row in sorted(bins, key=lambda r: -r["bin"]):
        n, right = n + row["n"], right + row["right"]
        if right >= precision * n:
            limit = row["bin"] / 100
    return limit


def _scorer(known: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """What adds the score of trees that have learned from ``known``."""
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxDepth=4, maxIter=10, seed=7, labelCol="label", weightCol="weight").fit(vectors.transform(known))
    return lambda rows: trees.transform(vectors.transform(rows)).withColumn("score", vector_to_array("probability")[1])


def _accept_candidates(spans: DataFrame, precision: float) -> DataFrame:
    """Loose candidates that the trees accept, as (doc_id, start, end, kind).

    All labelled spans train the trees. To set the score, each fold of them is scored by trees that learned from the other folds;
    a hash parts them, whatever the partitioning. Spans with equal features count as one of their number's weight.
    """
    features = spans.select("doc_id", "s.start", "s.end", "s.kind", "label", *_features(F.col("s")))
    known = stored(features.where(F.col("label").isNotNull()), "labelled-spans")
    fold = F.pmod(F.xxhash64("doc_id", "start", "kind"), F.lit(FOLDS)).alias("fold")
    known = stored(known.groupBy(fold, "label", *FEATURES).agg(F.count("*").cast("double").alias("weight")), "weighted-spans")
    folds_of = known.groupBy("label").agg(F.countDistinct("fold").alias("n")).collect()
    if len(folds_of) < 2 or min(r["n"] for r in folds_of) < 2:  # the other folds may lack right or wrong spans
        return features.where("false").select("doc_id", "start", "end", "kind")
    parts = [_scorer(known.where(F.col("fold") != i))(known.where(F.col("fold") == i)) for i in range(FOLDS)]
    limit = _accepted_from(reduce(DataFrame.union, parts), precision)
    candidates = features.where(F.col("label").isNull())
    return _scorer(known)(candidates).where(F.col("score") >= limit).select("doc_id", "start", "end", "kind")


def find_personal_data(docs: DataFrame, precision: float = 0.95) -> DataFrame:
    """Personal data of each row of ``docs`` (doc_id, text): doc_id, base and spans.

    ``base`` holds the exact formats, ``spans`` these and the accepted candidates (kind ``likely``), both as
    (rank, start, end, kind) in order of kind, then start. The trees learn from the spans of all rows. Null
    and empty texts have none; without both right and wrong spans to learn from, no candidate is accepted.
    """
    text = F.col("text")
    raw = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        "text",
        find_spans(text, EMAIL).alias("email"),
        find_spans(text, IP).alias("ip"),
        F.filter(find_spans(text, DIGITS), lambda s: F.length(_digits(s)).between(13, 19)).alias("card"),
        find_spans(text, PHONE).alias("phone"),
        F.concat(find_spans(text, SPELLED_EMAIL), find_spans(text, LOOSE_NUMBER)).alias("loose"),
    )
    valid = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["text"].rlike(IP_VALID),
        "card": lambda s: _luhn(_digits(s)),
        "phone": lambda s: F.length(_digits(s)).between(9, 15),
    }
    wrong = lambda check: lambda s: ~check(s)
    checked = raw.select(
        "doc_id",
        "text",
        "loose",
        F.concat(*[_with_context(text, F.filter(k, valid[k]), k) for k in KINDS]).alias("right"),
        F.concat(*[_with_context(text, F.filter(k, wrong(valid[k])), k) for k in KINDS]).alias("wrong"),
    )
    rank = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    found = stored(
        checked.select(
            "doc_id",
            "right",
            "wrong",
            _with_context(text, F.filter("loose", lambda s: ~overlaps_any(s, F.col("right"))), "likely").alias("loose"),
        ),
        "personal-data",
    )
    spans = found.select("doc_id", F.explode("right").alias("s"), F.lit(1.0).alias("label")).unionByName(
        found.select("doc_id", F.explode("wrong").alias("s"), F.lit(0.0).alias("label"))
    ).unionByName(found.select("doc_id", F.explode("loose").alias("s"), F.lit(None).cast("double").alias("label")))
    likely = (
        _accept_candidates(spans, precision)
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct(F.lit(len(KINDS)).alias("rank"), "start", "end", "kind")).alias("likely"))
    )
    base = F.transform(
        "right", lambda s: F.struct(rank[s["kind"]].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    )
    return (
        found.select("doc_id", F.array_sort(base).alias("base"))
        .join(likely, "doc_id", "left")
        .select("doc_id", "base", F.concat("base", F.array_sort(F.coalesce("likely", F.filter("base", lambda s: F.lit(False))))).alias("spans"))
    )


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""

    def merge(done: Column, s: Column) -> Column:
        joined = F.when(
            s["start"] < done["end"], F.struct(done["out"].alias("out"), F.greatest(done["end"], s["end"]).alias("end"))
        ).otherwise(
            F.struct(
                F.concat(done["out"], F.substring(text, done["end"] + 1, s["start"] - done["end"]), F.lit("["), s["kind"], F.lit("]")).alias("out"),
                s["end"].alias("end"),
            )
        )
        return joined

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.aggregate(
        ordered,
        F.struct(F.lit("").alias("out"), F.lit(0).alias("end")),
        merge,
        lambda done: F.concat(done["out"], F.substring(text, done["end"] + 1, F.length(text))),
    )


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in brackets; other columns and null texts stay.

    Rows without a doc_id are told apart by their texts. Other columns may have any name.
    """
    rows = docs.select(row_key("text").alias("key"), F.struct("*").alias("doc"))
    found = find_personal_data(docs.select(row_key("text").alias("doc_id"), "text")).where(F.size("spans") > 0)
    spans = found.select(F.col("doc_id").alias("key"), "spans").dropDuplicates(["key"])
    text = F.col("doc.text")
    clean = F.when(F.col("spans").isNull(), text).otherwise(redact(text, F.col("spans")))
    columns = [(clean if name == "text" else F.col("doc")[name]).alias(name) for name in docs.columns]
    return rows.join(spans, "key", "left").select(*columns)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each exact format, a digest of their places and the list of all."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(docs).select(
        "doc_id", *[count(k) for k in KINDS], F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans")
    )
