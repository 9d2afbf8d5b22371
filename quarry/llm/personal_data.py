"""Personal data in texts: found by patterns, confirmed by checksums, weighed by context.

Everything runs on Spark's own expressions. Spark returns the matches of a pattern but
not their places, so places are added up from the pieces between the matches, which
``split`` returns for the same pattern.

The patterns are written so that matching takes time in proportion to the text: their
repetitions never give back what they took, and a match starts only where a run starts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Kind(NamedTuple):
    name: str
    pattern: str
    needs: str  # a pattern that is cheap to test and holds in every text with a match
    score: float
    context: str  # words nearby that make the find likelier
    against: str  # words nearby that make it less likely


_LOCAL = r"[A-Za-z0-9._%+-]"
_LABEL = r"[A-Za-z0-9-]++"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# Countries by the length of their IBANs, so that a match ends where the number does.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def _account(length: int, countries: str) -> str:
    """Pattern of an IBAN, also in groups of four."""
    groups, rest = divmod(length - 4, 4)
    return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}+" + (rf" ?[A-Z0-9]{{{rest}}}" if rest else "")


_ACCOUNT = "|".join(_account(*x) for x in IBAN_COUNTRIES.items())

# The first four are listed in this order by span_text().
KINDS = (
    Kind("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++", "@", 0.9, "mail|contact|write", "example|noreply"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", r"[0-9]\.[0-9]", 0.6, r"\bip\b|address|host|server|login", "version|release|section"),
    # A whole run of digits with single spaces or hyphens, if it has 16 to 19 digits.
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){15,18}+(?![ -]?[0-9])", "[0-9]", 0.8, "card|visa|pay|credit", "order|serial|isbn"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", 0.7, "phone|tel|call|mobile|fax", r"score|points"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT})(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}", 0.9, "iban|bank|account", "part|model"),
)
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.2


def passes_luhn(digits: Column) -> Column:
    """Luhn checksum: every second digit from the right counts double, less 9 above 9."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when((n - i) % 2 == 1, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """ISO 7064 check of an IBAN: first four characters last, letters as 10 to 35."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.regexp_extract_all(turned, F.lit("."), F.lit(0)), F.lit(0), add) == 1


def _confirmed(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {"email": F.lit(True), "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), "card": passes_luhn(digits),
            "phone": F.length(digits).between(8, 15), "iban": passes_mod97(value)}[kind]


def _running_sum(values: Column) -> Column:
    """Running sum of an array in log2(size) passes, each adding the value so many places
    before. (Appending to an array one by one would take quadratic time.)"""
    def add(sums: Column, step: Column) -> Column:
        far = F.pow(F.lit(2), step).cast("int")
        return F.transform(sums, lambda x, i: x + F.when(i >= far, F.get(sums, i - far)).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int")), values, add)


def _scores(kind: Kind, pieces: Column, found: Column) -> Column:
    """The score of each match; null if it fails its check. The context of a match is the
    end of the piece before it."""
    def weigh(piece: Column, value: Column) -> Column:
        before = F.lower(F.substring(piece, -CONTEXT_CHARS, CONTEXT_CHARS))
        score = F.lit(kind.score) + F.when(before.rlike(kind.context), CONTEXT_WEIGHT).otherwise(0.0) - F.when(before.rlike(kind.against), CONTEXT_WEIGHT).otherwise(0.0)
        return F.when(_confirmed(kind.name, value), F.least(F.lit(1.0), F.round(score, 2)))  # 0.7 - 0.2 is to reach 0.5

    return F.zip_with(F.slice(pieces, F.lit(1), F.size(found)), found, weigh)


def _matches(text: Column, kind: Kind) -> Column:
    none = F.expr("cast(array() as array<string>)")
    return F.when(text.rlike(kind.needs), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))).otherwise(none)


def find_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds personal_data to every row: an array of (kind, start, end, score), in code
    points, the end exclusive, sorted by kind as in KINDS and then by start.

    Matches of one kind don't overlap; a match that fails its check is dropped. Words
    up to CONTEXT_CHARS before a find, but after the last match, raise or lower its score. Null and empty texts have
    an empty array. A column named personal_data is replaced."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    out = documents.drop("personal_data")
    columns = out.columns
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,score:double>>)")
    # One step at a time, so that each pattern runs once.
    steps = {k: [F.col(f"__{step}_{k.name}") for step in ("found", "pieces", "ends", "scores")] for k in KINDS}
    out = out.withColumns({f"__found_{k.name}": _matches(text, k) for k in KINDS})
    out = out.withColumns({f"__pieces_{k.name}": F.when(F.size(steps[k][0]) > 0, F.split(text, k.pattern, -1)) for k in KINDS})
    out = out.withColumns({f"__ends_{k.name}": _running_sum(F.zip_with(F.slice(steps[k][1], F.lit(1), F.size(steps[k][0])), steps[k][0], lambda a, b: F.length(a) + F.length(b)))
                           for k in KINDS} | {f"__scores_{k.name}": _scores(k, *steps[k][1::-1]) for k in KINDS})

    def spans(kind: Kind) -> Column:
        found, _, ends, scores = steps[kind]
        placed = F.zip_with(F.zip_with(found, ends, lambda value, end: F.struct((end - F.length(value)).alias("start"), end.alias("end"))), scores,
                            lambda at, score: F.struct(F.lit(kind.name).alias("kind"), at["start"].alias("start"), at["end"].alias("end"), score.alias("score")))
        return F.coalesce(F.filter(placed, lambda s: s["score"].isNotNull()), none)

    return out.select(*(F.col(f"`{c}`") for c in columns), F.concat(*(spans(k) for k in KINDS)).alias("personal_data"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_personal_data(documents: DataFrame, text_column: str = "text", least_score: float = 0.5) -> DataFrame:
    """Replaces personal data in the texts by its kind, as in ``<email>``, one kind after
    the other. Finds that score lower stay. Texts without finds, null texts and all other
    columns stay as they are."""
    columns = documents.columns
    text = F.col(text_column)
    out = documents
    for kind in KINDS:
        found, pieces, scores = F.col("__found"), F.col("__pieces"), F.col("__scores")
        out = out.withColumn("__found", _matches(text, kind))
        out = out.withColumn("__pieces", F.when(F.size("__found") > 0, F.split(text, kind.pattern, -1)))
        out = out.withColumn("__scores", _scores(kind, pieces, found))
        kept = F.zip_with(found, scores, lambda value, score: F.when(score >= least_score, f"<{kind.name}>").otherwise(value))
        joined = F.array_join(F.zip_with(pieces, kept, lambda piece, mark: F.concat(piece, F.coalesce(mark, F.lit("")))), "")
        out = out.withColumn(text_column, F.when(F.size("__found") > 0, joined).otherwise(text))
    return out.select(*(F.col(f"`{c}`") for c in columns))
