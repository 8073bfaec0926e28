r"""Personal data in texts: e-mail, IP and IBAN, card, phone and social-security numbers.

Regular expressions propose spans, validators confirm them (value ranges, the
Luhn check of card numbers, the mod-97 check of IBANs, digit counts), and words
just before a span raise or lower its score.  The four base kinds count once
their validator agrees; the others also need a score of `THRESHOLD`.  All work is
done by Spark SQL expressions over whole texts, in time proportional to their
length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.llm.common import blocks, cut, running

# Characters of an IBAN by country.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban() -> str:
    """IBANs of their country's length, so that words or IBANs after them stay outside; of any length for other codes."""
    known = []
    for length, codes in IBAN_LENGTHS.items():
        fours, rest = divmod(length - 4, 4)
        known.append(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\\x20?[A-Z0-9]{{4}}){{{fours}}}" + (f"\\x20?[A-Z0-9]{{{rest}}}" if rest else ""))
    listed = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    other = rf"(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(known)}|{other})(?![A-Za-z0-9])"


# Patterns by kind, in the order in which spans of equal start are listed.  Possessive
# quantifiers and the look-behinds only spare the engine hopeless retries: a match can
# begin inside a run of its characters only where the previous match ended (\G).
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": _iban(),
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
BASE_KINDS = ("email", "ip", "card", "phone")

# A text without a match of this cannot hold the kind; cheap to test.
HINTS = {"email": "@", "phone": "+"}

# Words that speak for or against a kind when they occur shortly before a span.
CONTEXT = {
    "iban": (r"(?i)\b(iban|account|konto|cuenta|compte|bank)\b", r"(?i)\b(order|serial|version|part)\b"),
    "ssn": (r"(?i)\b(ssn|social security|tax id|taxpayer)\b", r"(?i)\b(order|serial|version|part)\b"),
}
CONTEXT_CHARS = 40

# Score of a span whose validator agrees, by kind, before its context counts.
START_SCORES = {"email": 0.9, "ip": 0.8, "card": 0.9, "phone": 0.8, "iban": 0.9, "ssn": 0.4}
FOR, AGAINST, THRESHOLD = 0.3, -0.3, 0.6

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def luhn(digits: Column) -> Column:
    """Whether up to 19 digits pass the Luhn check."""
    back = F.reverse(digits)
    doubled = F.translate(back, "0123456789", "0246813579")
    total = F.lit(0)
    for i in range(19):
        total = total + F.coalesce(F.substring(doubled if i % 2 else back, i + 1, 1).try_cast("int"), F.lit(0))
    return total % 10 == 0


def mod97(code: Column) -> Column:
    """Whether an IBAN without blanks has the remainder 1."""
    moved = F.concat(F.substring(code, 5, 60), F.substring(code, 1, 4))
    for i, letter in enumerate("ABCDEFGHIJKLMNOPQRSTUVWXYZ"):
        moved = F.replace(moved, F.lit(letter), F.lit(str(10 + i)))
    rest = F.lit(0).cast("long")
    for i in range(0, 72, 12):
        part = F.substring(moved, i + 1, 12)
        shift = F.pow(F.lit(10.0), F.length(part)).cast("long")
        rest = (rest * shift + F.coalesce(part.try_cast("long"), F.lit(0))) % 97
    return rest == 1


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "iban":
        return mod97(F.replace(match, F.lit(" "), F.lit("")))
    return F.lit(True)


def _score(kind: str, before: Column) -> Column:
    score = F.lit(START_SCORES[kind])
    if kind in CONTEXT:
        good, bad = CONTEXT[kind]
        score = score + F.when(before.rlike(good), FOR).otherwise(0.0) + F.when(before.rlike(bad), AGAINST).otherwise(0.0)
    return F.least(score, F.lit(1.0))


def _contexts(df: DataFrame) -> DataFrame:
    """``df`` with ``_contexts``: for each of ``_gaps``, the texts before the matches, the words that tell about its match.

    These are the last `CONTEXT_CHARS` before the match, where earlier matches
    do not count, nor the separators of a list: one heading holds for all its numbers.
    """

    def told(gap: Column) -> Column:
        near = F.concat(F.lit(" "), F.right(gap, F.lit(CONTEXT_CHARS)))
        return F.when(gap.rlike(r"\p{L}") | (F.length(gap) > CONTEXT_CHARS), near).otherwise("")

    def context(before: Column, own: Column) -> Column:
        end = before + F.length(own)
        return cut(F.col("_before"), F.greatest(end - CONTEXT_CHARS, F.lit(0).cast("bigint")), end)

    out = df.withColumn("_told", F.transform("_gaps", told))
    out = out.withColumn("_before", blocks(F.array_join("_told", ""))).withColumn("_sizes", F.transform("_told", lambda t: F.length(t).cast("bigint")))
    contexts = F.when(F.size("_gaps") > 0, F.zip_with(running(F.col("_sizes")), "_told", context))
    return out.withColumn("_contexts", contexts).drop("_told", "_before", "_sizes")


def _confirmed(kind: str, parts: Column) -> Column:
    """The spans of a kind's matches (start of the text before it, that text, its context, match) that count."""

    def score(p: Column) -> Column:
        return _score(kind, p["context"])

    def counts(p: Column) -> Column:
        good = F.coalesce(_valid(kind, p["match"]), F.lit(False))
        return good if kind in BASE_KINDS else good & (score(p) >= THRESHOLD)

    def span(p: Column) -> Column:
        start = p["at"] + F.length(p["gap"])
        return F.struct(
            start.alias("start"),
            F.lit(list(PATTERNS).index(kind)).alias("place"),
            (start + F.length(p["match"])).alias("end"),
            score(p).alias("score"),
        )

    return F.transform(F.filter(parts, counts), span)


def find_spans(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``pii_spans`` (a column of this name is replaced).

    An array of (start, place, end, score) in ascending order: start and end
    (exclusive) in code points, place the kind's index in `PATTERNS`.  Empty
    for a NULL text.  Spans of different kinds may overlap.
    """
    out = df.withColumn("_text", F.coalesce(F.col(text).cast("string"), F.lit("")))
    found = []
    for kind, pattern in PATTERNS.items():
        matches = F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))
        if kind in HINTS:
            matches = F.when(F.contains("_text", F.lit(HINTS[kind])), matches)
        out = out.withColumn("_matches", F.coalesce(matches, F.array().cast("array<string>")))
        # The text between matches; its last piece has no match after it.
        gaps = F.when(F.size("_matches") > 0, F.slice(F.split("_text", pattern, -1), 1, F.size("_matches")))
        out = out.withColumn("_gaps", F.coalesce(gaps, F.array().cast("array<string>")))
        out = _contexts(out) if kind in CONTEXT else out.withColumn("_contexts", F.col("_gaps"))
        lengths = F.zip_with("_gaps", "_matches", lambda g, m: (F.length(g) + F.length(m)).cast("bigint"))
        parts = F.zip_with(
            F.arrays_zip("_gaps", "_contexts", "_matches"),
            running(F.col("_lengths")),
            lambda p, at: F.struct(at.alias("at"), p["_gaps"].alias("gap"), p["_contexts"].alias("context"), p["_matches"].alias("match")),
        )
        out = out.withColumn("_lengths", lengths).withColumn("_parts", F.when(F.size("_matches") > 0, parts))

        out = out.withColumn(f"_{kind}", _confirmed(kind, F.col("_parts"))).drop("_matches", "_gaps", "_contexts", "_lengths", "_parts")
        found.append(F.coalesce(f"_{kind}", F.array().cast(SPANS)))
    return out.withColumn("pii_spans", F.sort_array(F.concat(*found))).drop("_text", *[f"_{kind}" for kind in PATTERNS])


SPANS = "array<struct<start:bigint,place:int,end:bigint,score:double>>"


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in PATTERNS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["place"]), s["start"], s["end"])), ",")


def redact(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with personal data in ``text`` replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans become one, named after the first.  Other columns and
    texts without personal data stay as they are; a NULL text stays NULL.
    """
    labels = F.array(*[F.lit(f"[{kind.upper()}]") for kind in PATTERNS])
    out = find_spans(df, text)
    ends = F.transform("pii_spans", lambda s: s["end"])
    out = out.withColumn("_ends", ends).withColumn("_pieces", F.when(F.size("_ends") > 0, blocks(F.col(text))))
    out = out.withColumn("_reach", F.when(F.size("_ends") > 0, running(F.col("_ends"), lambda a, b: F.greatest(a, b))))

    def piece(span: Column, reach: Column) -> Column:
        label = F.get(labels, span["place"])
        return F.when(span["start"] < reach, "").otherwise(F.concat(cut(F.col("_pieces"), reach, span["start"]), label))

    tail = cut(F.col("_pieces"), F.array_max("_ends"), F.length(text).cast("bigint"))
    clean = F.concat(F.array_join(F.zip_with("pii_spans", "_reach", piece), ""), tail)
    return out.withColumn(text, F.when(F.size("_ends") > 0, clean).otherwise(F.col(text))).drop("pii_spans", "_ends", "_pieces", "_reach")
