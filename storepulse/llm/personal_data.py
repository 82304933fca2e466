"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust the score.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in their fixed order: pattern, words nearby that support it, score of a confirmed match.
# Possessive quantifiers and the look-behinds only keep matching linear; they accept the same matches.
_LOCAL = "A-Za-z0-9._%+-"
KINDS = {
    "email": (rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", r"mail|contact|write", 0.9),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\bip\b|address|host|server", 0.6),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", r"card|visa|credit|pay", 0.8),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"phone|tel|call|mobile|fax", 0.7),
    "iban": (r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}\b", r"iban|account|bank|transfer", 0.9),
    "secret": (r"\b[0-9A-Fa-f]{32,64}\b", r"token|secret|key|password|credential", 0.3),
}
BASE_KINDS = ("email", "ip", "card", "phone")
NEARBY = 40  # characters before a match that are searched for supporting words
CONTEXT_BONUS = 0.3
LEAST_SCORE = 0.5  # of spans of the kinds beyond the base ones
MASK_ORDER = ("email", "phone", "ip", "card", "iban", "secret")  # the wider pattern of two that can overlap comes first


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod_97(value: Column) -> Column:
    """Remainder of an account number by the rule of ISO 7064: first four characters last, letters as 10 to 35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), step)


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "iban":
        return _mod_97(value) == 1
    return F.lit(True)


def _score(kind: str, value: Column, before: Column) -> Column:
    """0 for a match that its check rejects; otherwise the kind's score, higher beside supporting words."""
    _, words, score = KINDS[kind]
    near = F.lower(F.right(before, F.lit(NEARBY))).rlike(words)
    return F.when(_confirmed(kind, value), F.lit(score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)).otherwise(0.0)


def _proposed(df: DataFrame, text: str, kinds) -> DataFrame:
    """Add each kind's matches and the texts between them."""
    matches = {f"_{k}": F.regexp_extract_all(text, F.lit(KINDS[k][0]), F.lit(0)) for k in kinds}
    df = df.withColumns(matches)
    return df.withColumns({f"_{k}_gaps": F.when(F.size(f"_{k}") > 0, F.split(text, KINDS[k][0], -1)) for k in kinds})


def _spans(kind: str) -> Column:
    """Spans of one kind, from its matches and gaps."""
    order = list(KINDS).index(kind)
    pairs = F.zip_with(f"_{kind}", F.slice(f"_{kind}_gaps", F.lit(1), F.size(f"_{kind}")), lambda m, g: F.struct(m.alias("value"), g.alias("before")))
    kept = "array<struct<start:int,kind_no:int,end:int,kind:string,score:double>>"

    def step(at: Column, pair: Column) -> Column:
        start = at["pos"] + F.length(pair["before"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_no"), end.alias("end"), F.lit(kind).alias("kind"), _score(kind, pair["value"], pair["before"]).alias("score"))
        return F.struct(end.alias("pos"), F.concat(at["spans"], F.array(span).cast(kept)).alias("spans"))

    found = F.aggregate(pairs, F.struct(F.lit(0).alias("pos"), F.array().cast(kept).alias("spans")), step, lambda at: at["spans"])
    least = 1e-9 if kind in BASE_KINDS else LEAST_SCORE
    return F.when(F.size(f"_{kind}") > 0, F.filter(found, lambda s: s["score"] >= least)).otherwise(F.array().cast(kept))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal_data`` to ``docs`` (text, ...): spans (start, kind_no, end, kind, score) in order of start and kind.

    Positions count code points, ``end`` exclusive.  Matches of one kind never
    overlap; those of different kinds may.  Null and empty texts give an empty list,
    and all other columns are kept as they are.
    """
    df = docs.withColumn("_text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    df = _proposed(df, "_text", KINDS)
    df = df.withColumn("personal_data", F.array_sort(F.concat(*[_spans(k) for k in KINDS])))
    return df.select(*docs.columns, "personal_data")


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _masked(kind: str, least: float):
    def replaced(gap: Column, match: Column) -> Column:
        value = F.when(match.isNull(), "").when(_score(kind, match, gap) >= least, f"[{kind.upper()}]").otherwise(match)
        return F.concat(gap, value)  # the last gap has no match after it

    return replaced


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every piece of personal data in ``text`` replaced by its kind, like ``[EMAIL]``.

    Kinds are replaced one after another, those whose patterns can span others
    first.  Texts without personal data, null ones included, stay as they are.
    """
    df = docs
    for kind in MASK_ORDER:
        df = _proposed(df, "text", [kind])
        least = 1e-9 if kind in BASE_KINDS else LEAST_SCORE

        pieces = F.zip_with(f"_{kind}_gaps", f"_{kind}", _masked(kind, least))
        text = F.when(F.size(f"_{kind}") > 0, F.array_join(pieces, "")).otherwise(F.col("text"))
        df = df.withColumn("text", text).select(*docs.columns)
    return df
