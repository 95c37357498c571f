"""Personal data in texts: patterns propose spans, checksums and context decide on them.

All of it is built from Spark's own functions. A pattern's matches and the text between them
give the place of every match, as their lengths add up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BYTE = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
#: The countries whose bank account numbers (IBAN) have so many characters.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
IBAN = "|".join(rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_COUNTRIES.items())


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a string or pattern without which a text has none of it. ``score`` is how
    sure a confirmed match is by itself; words of ``context`` shortly before it add to that.
    """

    name: str
    hint: str
    pattern: str
    score: float = 1.0
    context: str = ""


# Possessive quantifiers and looking back keep every search linear, however long a run of
# letters or digits is. \G lets a match begin where the one before it ended.
KINDS = [
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    Kind("card", r"[0-9][\x20-]?[0-9]", r"[0-9](?:[\x20-]?[0-9])++"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
    Kind("iban", r"[A-Z]{2}[0-9]{2}", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{IBAN})(?![A-Za-z0-9])", 0.9),
    Kind("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, r"(?i)\b(?:ssn|social security|tax id|steuer-id|taxpayer)\b"),
    Kind("phone_local", r"[0-9]{3}[\x20.-][0-9]{3,4}", r"(?<![0-9+().-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])", 0.3, r"(?i)\b(?:phone|call|tel|mobile|fax|telefon|téléphone|teléfono)\b"),
]
CONTEXT_SPAN = 40
CONTEXT_SCORE = 0.5
ACCEPTED = 0.7


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def mod_97(text: Column) -> Column:
    """The remainder of an account number, its first four characters moved to the end and letters read as 10 to 35."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 100), F.substring(plain, 1, 4))

    def add(total: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, total * 100 + code - 55).otherwise(total * 10 + code - 48) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda total, char: F.when(char == "", total).otherwise(add(total, char)))


def confirmed(kind: str, found: Column) -> Column:
    """Whether a match passes the checks of its kind."""
    count = F.length(digits_of(found))
    checks = {
        "ip": found.rlike(rf"^0*{BYTE}(?:\.0*{BYTE}){{3}}$"),
        "card": count.between(13, 19) & F.call_function("luhn_check", digits_of(found)),
        "phone": count.between(9, 15),
        "iban": mod_97(found) == 1,
    }
    return checks.get(kind, F.lit(True))


SPAN = "struct<kind:string,start:int,end:int,score:double>"


def spans_of(text: Column, kind: Kind) -> Column:
    """The accepted spans of one kind, by their place in the text; the end is exclusive."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.transform(F.split(text, kind.pattern, -1), lambda x: F.length(x))

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["found"])
        # a long text may have very many numbers, of which few are kept
        longer = F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))
        return F.struct(end.alias("at"), F.when(confirmed(kind.name, pair["found"]), longer).otherwise(state["spans"]).alias("spans"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("found"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    passed = F.aggregate(pairs, start, place)["spans"]

    def scored(x: Column) -> Column:
        score = F.lit(kind.score)
        if kind.context:
            before = F.substring(text, F.greatest(x["start"] - CONTEXT_SPAN, F.lit(0)) + 1, F.least(x["start"], F.lit(CONTEXT_SPAN)))
            score = score + F.when(before.rlike(kind.context), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), score.alias("score"))

    accepted = F.filter(F.transform(passed, scored), lambda x: x["score"] >= ACCEPTED)
    hint = F.contains(text, F.lit(kind.hint)) if len(kind.hint) == 1 else text.rlike(kind.hint)
    return F.when(hint, accepted).otherwise(F.array().cast(f"array<{SPAN}>")).cast(f"array<{SPAN}>")


def find_personal_data(docs: DataFrame, text_column: str = "text", spans_column: str = "spans") -> DataFrame:
    """``docs`` with a column of the personal data in its texts, an array of ``(kind, start, end, score)``.

    Places count code points, ends are exclusive. Spans are ordered by kind, as in
    ``KINDS``, then by place; spans of different kinds may overlap. E-mail addresses, IP
    addresses, card numbers that pass the Luhn check and international phone numbers are
    always accepted; bank accounts need a right remainder by 97, and forms that many plain
    numbers share need a telling word before them. A null text counts as empty and has no
    spans. All rows and columns stay; an existing column of that name is replaced.
    """
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    return docs.withColumn(spans_column, F.concat(*(spans_of(text, kind) for kind in KINDS)))


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, such as ``<email>``.

    Spans that overlap become one, named after the kind of the first. Texts without
    personal data, null included, stay as they are.
    """
    spans, text = "__personal_spans", F.col(f"`{text_column}`")
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), (-x["end"]).alias("back"), x["kind"].alias("kind"))))

    def replace(state: Column, x: Column) -> Column:
        end = F.greatest(state["at"], -x["back"])
        more = F.concat(F.substring(text, state["at"] + 1, x["start"] - state["at"]), F.lit("<"), x["kind"], F.lit(">"))
        out = F.when(x["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], F.array(more)))
        return F.struct(end.alias("at"), out.alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    masked = F.aggregate(ordered, begin, replace, lambda state: F.concat(F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text))))
    found = find_personal_data(docs, text_column, spans)
    return found.withColumn(text_column, F.when(F.size(spans) > 0, masked).otherwise(text)).drop(spans)


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda x: x["kind"].isin(kinds))


def written(spans: Column, kinds: list[str]) -> Column:
    """Spans of these kinds as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(of_kinds(spans, kinds), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
