"""Secret scan: known credential formats, plus tokens that pass a battery of randomness tests.

Known formats are found by pattern. Every other long token that mixes letters and digits is a candidate: its
encoding is inferred (hex, base32, base62, base64), and three tests ask whether its symbols look drawn at
random from that alphabet: chi-squared uniformity, the number of runs above and below the middle of the
alphabet, and serial correlation of neighbouring symbols. Fisher's method combines them. Words, paths and
identifiers fail the battery; the share of truly random tokens rejected by mistake is held at ``fdr`` by a
Benjamini-Hochberg threshold per encoding and length band, because short tokens give the tests less power.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.text import bind, find_spans, labelled, overlaps_any, span_list

ASSIGNED = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}+"
HEX_RUN = r"[0-9a-f]{32,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

# alphabet of each encoding, in the order of its symbol values
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base62": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
PROBABILITY_BINS = 300  # tenths of -log10(p); smaller p-values share the last bin


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z`` (logistic approximation, within 0.0002)."""
    bounded = F.greatest(F.least(z, F.lit(8.0)), F.lit(-8.0))
    return 1 / (1 + F.exp(1.5976 * bounded + 0.07056 * F.pow(bounded, F.lit(3))))


def _encoding(token: Column) -> Column:
    return (
        F.when(token.rlike(r"^([0-9a-f]+|[0-9A-F]+)$"), "hex")
        .when(token.rlike(r"^[A-Z2-7]+$"), "base32")
        .when(token.rlike(r"^[A-Za-z0-9]+$"), "base62")
        .otherwise("base64")
    )


def _symbols(token: Column, encoding: Column) -> Column:
    """Symbol values of a token; URL-safe base64 maps onto the standard alphabet."""
    plain = F.when(encoding == "hex", F.lower(token)).otherwise(F.translate(token, "-_", "+/"))
    alphabet = F.element_at(F.create_map(*[F.lit(x) for pair in ALPHABETS.items() for x in pair]), encoding)
    return F.transform(F.split(plain, ""), lambda c: (F.call_function("instr", alphabet, c) - 1).cast("double"))


def randomness(token: Column, encoding: Column) -> Column:
    """Combined p-value of the three tests; small where the token is not random."""
    size = F.element_at(F.create_map(*[F.lit(x) for k, v in ALPHABETS.items() for x in (k, float(len(v)))]), encoding)

    def tests(x: Column) -> Column:
        n = F.size(x).cast("double")
        squares = F.aggregate(
            F.array_distinct(x), F.lit(0.0), lambda sum_, s: sum_ + F.pow(F.size(F.filter(x, lambda y: y == s)), F.lit(2))
        )
        chi = (size * squares / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)

        high = F.aggregate(x, F.lit(0.0), lambda c, y: c + F.when(y >= size / 2, 1.0).otherwise(0.0))
        neighbours = F.zip_with(F.slice(x, 1, F.size(x) - 1), F.slice(x, 2, F.size(x) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        changes = F.aggregate(
            neighbours, F.lit(1.0), lambda c, p: c + F.when((p["a"] >= size / 2) != (p["b"] >= size / 2), 1.0).otherwise(0.0)
        )
        both = 2 * high * (n - high)
        spread = F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(1e-9))
        runs = F.when((high == 0) | (high == n), F.sqrt(n)).otherwise(F.abs(changes - (both / n + 1)) / F.sqrt(spread))

        mean = F.aggregate(x, F.lit(0.0), lambda s, y: s + y) / n
        variance = F.greatest(F.aggregate(x, F.lit(0.0), lambda s, y: s + (y - mean) * (y - mean)), F.lit(1e-9))
        serial = F.abs(F.aggregate(neighbours, F.lit(0.0), lambda s, p: s + (p["a"] - mean) * (p["b"] - mean)) / variance)

        logs = F.ln(_upper_tail(chi)) + F.ln(2 * _upper_tail(runs)) + F.ln(2 * _upper_tail(serial * F.sqrt(n)))
        half = F.greatest(-logs, F.lit(0.0))  # half of Fisher's statistic, chi-squared with six degrees of freedom
        return F.exp(-half) * (1 + half + half * half / 2)

    return bind(_symbols(token, encoding), tests)


def _band(length: Column) -> Column:
    return F.floor(F.log2(length.cast("double"))).cast("int")


def scan_secrets(docs: DataFrame, fdr: float = 0.05) -> DataFrame:
    """Secrets of each row of ``docs`` (doc_id, text): doc_id, base and spans.

    ``base`` holds the known formats, ``spans`` these and the random tokens (kind ``random``), both as
    (start, rank, end, kind) sorted by start. Null and empty texts have none; repeated rows are scanned each.
    """
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(find_spans(text, ASSIGNED), lambda s: F.length(F.regexp_extract(s["text"], ASSIGNED, 1)) >= 8)
    tokens = F.filter(
        find_spans(text, CANDIDATE), lambda s: s["text"].rlike("[0-9]") & s["text"].rlike("[A-Za-z]")
    )
    scanned = docs.select(
        "doc_id",
        F.array_sort(
            F.concat(
                labelled(assigned, "assign", 0),
                labelled(find_spans(text, ACCESS_KEY), "access", 1),
                labelled(find_spans(text, HEX_RUN), "hex", 2),
            )
        ).alias("base"),
        tokens.alias("tokens"),
    )
    tested = scanned.select(
        "doc_id",
        "base",
        F.transform(
            F.filter("tokens", lambda s: ~overlaps_any(s, F.col("base"))),
            lambda s: bind(
                _encoding(s["text"]),
                lambda encoding: F.struct(
                    s["start"].alias("start"),
                    s["end"].alias("end"),
                    F.concat_ws("/", encoding, _band(F.length(s["text"]))).alias("family"),
                    F.least(F.floor(-10 * F.log10(F.greatest(randomness(s["text"], encoding), F.lit(1e-300)))), F.lit(PROBABILITY_BINS)).cast("int").alias("bin"),
                ),
            ),
        ).alias("tokens"),
    )
    tested = stored(tested, "secrets")
    limits = _rejection_bins(tested, fdr)
    never = F.lit(PROBABILITY_BINS + 1)
    known = F.create_map(*[F.lit(x) for pair in {"": 0, **limits}.items() for x in pair])
    random = F.filter("tokens", lambda s: s["bin"] < F.coalesce(F.try_element_at(known, s["family"]), never))
    return tested.select("doc_id", "base", F.array_sort(F.concat("base", labelled(random, "random", 3))).alias("spans"))


def _rejection_bins(tested: DataFrame, fdr: float) -> dict[str, int]:
    """Per encoding and length band, the first bin whose tokens are rejected as not random.

    The step-up rule needs only how many tokens each bin holds: at most 301 bins for each of some eighty families.
    """
    rows = tested.select(F.explode("tokens").alias("t")).groupBy("t.family", "t.bin").count().collect()
    limits = {}
    for family in {r["family"] for r in rows}:
        counts = {r["bin"]: r["count"] for r in rows if r["family"] == family}
        total, below = sum(counts.values()), 0
        for at in sorted(counts, reverse=True):
            below += counts[at]
            if 10 ** (-at / 10) <= fdr * below / total:
                limits[family] = at
    return limits


def secrets_report(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each known format, a digest of their places and the list of all."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan_secrets(docs).select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )
