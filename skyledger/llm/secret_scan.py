"""Secrets in texts: known forms by pattern, unknown ones by how random their characters are.

A long token is ordinary until proven random. Three tests look at its characters as symbols of the
encoding it seems to use: a chi-squared test of how evenly they use its alphabet, a runs test of how often
they cross the alphabet's middle, and a test of their serial correlation. Each gives the probability that
a token as uneven, or as regular, as ordinary strings are would look this random. The largest of the three
counts. Among all tokens of a document, a false-discovery bound then decides which are reported; longer
tokens carry more evidence and get a larger part of the bound.

All of it runs as column expressions, in the scan of the texts.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of known form, in the order in which they are listed, with their patterns.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{16,}",
}
ASSIGNED_LENGTH = 12
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
#: Encodings in the order in which they are tried: the tokens they fit, their alphabet, and by how much
#: ordinary strings exceed an even use of it (the excess of the squared shares over those of random ones).
ENCODINGS = (
    (r"^([0-9]*[a-f][0-9a-f]*)$", digits + "abcdef", 1.0),
    (r"^([0-9]*[A-F][0-9A-F]*)$", digits + "ABCDEF", 1.0),
    (r"^[A-Z2-7]+$", ascii_uppercase + "234567", 1.0),
    (r"[^0-9]", ascii_uppercase + ascii_lowercase + digits + "+/", 2.0),
)
#: Serial correlation and excess of crossings from which a string counts as regular.
_CORRELATION, _CROSSINGS = 0.75, 0.35
FALSE_DISCOVERIES = 0.05
_BLOCK = 1000


def _running_totals(numbers: Column) -> Column:
    """Running totals of an array of numbers; long arrays are summed in blocks, to copy little."""

    def plain(values: Column, start: Column) -> Column:
        state = F.struct(start.alias("total"), F.array().cast("array<long>").alias("out"))

        def add(s: Column, x: Column) -> Column:
            total = s["total"] + x
            return F.struct(total.alias("total"), F.concat(s["out"], F.array(total)).alias("out"))

        return F.aggregate(values, state, add, lambda s: s["out"])

    zero = F.lit(0).cast("long")
    heads = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(_BLOCK))
    blocks = F.transform(heads, lambda i: F.slice(numbers, i, F.lit(_BLOCK)))
    sums = F.transform(blocks, lambda b: F.aggregate(b, zero, lambda s, x: s + x))
    starts = F.concat(F.array(zero), plain(sums, zero))
    return F.flatten(F.transform(blocks, lambda b, i: plain(b, F.get(starts, i))))


def _spans(text: Column, found: Column, pattern: str) -> Column:
    """Array of (start, end, text) of the matches `found` for `pattern`, in code points."""
    gaps = F.split(text, pattern)
    steps = F.transform(found, lambda m, i: (F.length(m) + F.length(F.get(gaps, i))).cast("long"))
    spans = F.zip_with(
        _running_totals(steps),
        found,
        lambda end, m: F.struct((end - F.length(m)).alias("start"), end.alias("end"), m.alias("text")),
    )
    none = F.array().cast("array<struct<start:bigint,end:bigint,text:string>>")
    return F.when(F.size(found) > 0, spans).otherwise(none)


def _normal(z: Column) -> Column:
    """Probability that a standard normal value is below z, to four digits."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.07056 * z * z * z)))


def _doubt(token: Column, alphabet: str, excess: float) -> Column:
    """Largest of the three tests' probabilities that an ordinary string looks as random as `token`."""
    k, n = len(alphabet), F.length(token).cast("double")
    symbols = F.array(*[F.lit(c) for c in alphabet])
    counts = F.transform(symbols, lambda c: n - F.length(F.replace(token, c, F.lit(""))))
    squares = F.aggregate(counts, F.lit(0.0), lambda s, c: s + c * c)
    uneven = k * squares / n - n - (k - 1) - n * excess
    middle = (k - 1) / 2
    places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(alphabet), c) - F.lit(1.0 + middle))
    pairs = F.zip_with(
        F.slice(places, F.lit(1), F.size(places) - 1),
        F.slice(places, F.lit(2), F.size(places) - 1),
        lambda a, b: a * b,
    )
    related = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + p) / ((n - 1) * (k * k - 1) / 12)
    crossings = F.size(F.filter(pairs, lambda p: p < 0)) / (n - 1)
    return F.greatest(
        _normal(uneven / F.sqrt(2 * (k - 1) + 4 * n * excess)),
        _normal((F.abs(related) - _CORRELATION) * F.sqrt(n - 1)),
        _normal((F.abs(crossings - 0.5) - _CROSSINGS) * 2 * F.sqrt(n - 1)),
    )


def _tested(spans: Column) -> Column:
    """The spans with `doubt`: the tests' probability over the token's share of the document's evidence."""

    def test(span: Column) -> Column:
        token = F.translate(span["text"], "-_", "+/")
        doubt = F.lit(1.0)
        for fits, alphabet, excess in reversed(ENCODINGS):
            doubt = F.when(F.rlike(token, F.lit(fits)), _doubt(token, alphabet, excess)).otherwise(doubt)
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), doubt.alias("doubt"))

    return F.transform(spans, test)


def _discoveries(tested: Column) -> Column:
    """Tokens that pass the Benjamini-Hochberg bound, weighted by length."""
    lengths = F.aggregate(tested, F.lit(0.0), lambda s, t: s + t["end"] - t["start"])
    weighed = F.array_sort(F.transform(tested, lambda t: t["doubt"] / (t["end"] - t["start"])))
    per_rank = FALSE_DISCOVERIES / lengths
    passing = F.filter(weighed, lambda d, i: d <= (i + 1) * per_rank)
    return F.filter(tested, lambda t: t["doubt"] / (t["end"] - t["start"]) <= F.array_max(passing))


def secret_spans(docs: DataFrame) -> DataFrame:
    """`docs` with `secrets`: an array of (start, kind, end) for every span found in the whole text.

    Spans count code points, end exclusive, and are sorted by start, then kind in the order of `PATTERNS`;
    kind `random` comes last and may cover a span of another kind. Matches of one kind never overlap. A
    null or empty text has none. A column named secrets is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    forms = {**PATTERNS, "random": TOKEN}
    # The input's columns travel as one, so that their names can't clash with those used here.
    found = docs.select(
        F.struct(*docs.drop("secrets").columns).alias("row"), "text", *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"_found_{k}") for k, p in forms.items()]
    )
    spans = found.withColumns({f"_{k}": _spans(text, F.col(f"_found_{k}"), p) for k, p in forms.items()})
    tested = spans.withColumns(
        {
            "_assign": F.filter("_assign", lambda s: F.length(F.regexp_extract(s["text"], PATTERNS["assign"], 1)) >= ASSIGNED_LENGTH),
            "_random": _tested(F.col("_random")),
        }
    )

    def of_kind(spans: Column, kind: int) -> Column:
        return F.transform(
            spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"))
        )

    sorted_spans = [of_kind(F.col(f"_{k}"), i) for i, k in enumerate(PATTERNS)]
    sorted_spans.append(of_kind(_discoveries(F.col("_random")), len(PATTERNS)))
    names = F.array(*[F.lit(k) for k in forms])
    return tested.withColumn("_all", F.array_sort(F.concat(*sorted_spans))).select(
        "row.*",
        F.transform(
            "_all",
            lambda s: F.struct(s["start"].alias("start"), F.get(names, s["kind"]).alias("kind"), s["end"].alias("end")),
        ).alias("secrets"),
    )


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
