"""Personal data in texts, found with SQL functions only.

Regular expressions propose spans, checksums and digit counts confirm them, and words just
before a span raise its score. Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters before a span in which a context word counts.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.4
MIN_SCORE = 0.5


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, its score without context, and context words."""

    name: str
    pattern: str
    score: float
    context: str


# Length of account numbers by country, from the IBAN registry and, for countries that use them
# unregistered, from practice.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
                 for length, codes in IBAN_LENGTHS.items())

# Kinds in the order in which spans of one start are listed. The first four are always
# reported when their check passes; the others need a checksum or a context word.
# Possessive quantifiers and look-behinds keep the scan linear on long runs of one class.
KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9,
         r"mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, r"\bip\b|host|server|address"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", 0.6, r"card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, r"phone|call|tel\b|mobile|fax"),
    Kind("iban", rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})\b", 0.6, r"iban|account|bank"),
    Kind("local_phone", r"(?<![0-9+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])", 0.2,
         r"phone|call|tel\b|mobile|fax"),
    Kind("secret", r"\b[A-Za-z0-9_]{32,128}\b", 0.2, r"token|secret|password|passwd|api.?key"),
]
BASE_KINDS = 4

SPAN = "struct<start: int, kind: int, end: int, found: string, score: double>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def mod97_valid(code: Column) -> Column:
    """Whether an account code with country and check digits leaves 1 modulo 97."""
    moved = F.concat(F.substring(code, F.lit(5), F.length(code)), F.substring(code, 1, 4))

    def add(rest: Column, c: Column) -> Column:
        return F.when(c < "A", rest * 10 + c.cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), add) == 1


def _confirmed(kind: Kind, found: Column) -> Column:
    """The check that a proposed span of this kind must pass."""
    if kind.name == "ip":
        part = F.transform(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(part, lambda p: (F.length(p) <= 3) & (p.cast("int") <= 255))
    if kind.name == "card":
        return F.length(_digits(found)).between(14, 19) & luhn_valid(_digits(found))
    if kind.name == "phone":
        return F.length(_digits(found)).between(10, 15)
    if kind.name == "iban":
        return mod97_valid(F.regexp_replace(found, " ", ""))
    if kind.name == "secret":
        return found.rlike("[0-9]") & found.rlike("[A-Za-z]")
    return F.lit(True)


def _tail(before: Column, text: Column) -> Column:
    """The last characters of ``text``, which follows ``before``, as far as context reaches."""
    size = F.lit(CONTEXT_CHARS)
    return F.right(F.concat(before, F.right(text, size)), size)


def _spans(text: Column, kind: Kind, number: int) -> Column:
    """Confirmed spans of one kind. The pieces between matches give their positions."""
    # The piece after the last match has no partner and stays null in `found`.
    pieces = F.zip_with(F.regexp_extract_all(text, F.lit(kind.pattern), 0), F.split(text, kind.pattern, -1),
                        lambda found, gap: F.struct(found.alias("found"), gap.alias("gap")))

    def place(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["gap"])
        end = start + F.length(p["found"])
        near = _tail(state["before"], p["gap"])
        score = F.lit(kind.score) + F.when(F.lower(near).rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"),
                        p["found"].alias("found"), F.least(score, F.lit(1.0)).alias("score"))
        return F.struct(end.alias("at"), _tail(near, p["found"]).alias("before"),
                        F.concat(state["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    placed = F.aggregate(pieces, start, place, lambda state: state["spans"])
    kept = F.filter(placed, lambda s: s["found"].isNotNull() & (s["score"] >= MIN_SCORE) & _confirmed(kind, s["found"]))
    return F.when(text.rlike(kind.pattern), kept).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "personal_data") -> DataFrame:
    """``docs`` with an array column of spans: ``start, kind, end, found, score``.

    ``kind`` is an index into :data:`KINDS`. Within a kind, matches are leftmost and do not
    overlap; a match that fails its check is dropped and not tried again. Spans of different
    kinds may overlap. Sorted by start, then kind. Null and empty texts have no spans; every
    other column is kept, and a column already named like ``into`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = F.concat(*(_spans(whole, kind, i) for i, kind in enumerate(KINDS)))
    return docs.withColumn(into, F.array_sort(found))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k.name) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of each base kind, a digest of the base spans, and all spans.

    ``scores`` lists the spans' scores in the order of ``spans``.
    """
    spans = F.col("personal_data")
    base = F.filter(spans, lambda s: s["kind"] < BASE_KINDS)
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind.name}")
              for i, kind in enumerate(KINDS[:BASE_KINDS])]
    return find_personal_data(docs.select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"),
        F.array_join(F.transform(spans, lambda s: F.round(s["score"], 2).cast("string")), ",").alias("scores"))
