"""Personal data, and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern.
Words may reveal them too: if a word hardly occurs in texts without a certain address or
number, whoever reads the word can tell the address.  The corpus tells how strongly: a
word discloses a value by the pointwise mutual information of the two, over all texts, as
a share of the information that the value itself carries (1: no text has the word without
it).  Words beyond the threshold are found wherever they stand, above all in texts without
the value, and all that is found is replaced by the name of its kind.

Keys, passwords and account codes are protected as well, but have no pattern of their own.
They are long words of letters and digits that reveal where they stand: most occurrences
of a secret have the same words on both sides, as they are copies of one passage, while a
public name of that form is used in many places.  Such words count as terms too.

Positions count code points.  NULL counts as the empty text, in which nothing is found.
Rows with equal id and text get the same result; they count as often as they occur.  A
word inside an address is part of that address.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesift.session import materialize

#: What each kind looks like.  A search starts at the beginning of a run of characters only, as no later start could match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A word of ten or more characters with both letters and digits.
CODE = r"(?<![\p{L}\p{N}])(?=\p{L}*+\p{N})(?=\p{N}*+\p{L})[\p{L}\p{N}]{10,}+"
WORD = rf"(?<=[^\p{{L}}\p{{N}}])\p{{L}}{{3,}}+(?=[^\p{{L}}\p{{N}}])|{CODE}"

#: A word must share so many texts with a value, and disclose so much of it.
LEAST_SEEN = 3
DISCLOSED = 0.95
#: The share of a code's occurrences that stand between the same two words, from which on it is a secret.
SAME_PLACE = 0.5


def find(text: Column, pattern: str, wanted: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """All matches with a wanted value from left to right, as structs of start, end and value."""
    whole = rf"(?s)\G(.*?)({pattern})"
    gaps, values = (F.regexp_extract_all(text, F.lit(whole), group) for group in (1, 2))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(so_far: Column, one: Column) -> Column:
        start = so_far["at"] + F.length(one["gap"])
        end = start + F.length(one["value"])
        span = F.struct(start.alias("start"), end.alias("end"), one["value"].alias("value"))
        spans = F.when(wanted(one["value"]), F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    pairs = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda end: end["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))

    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, k, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(k % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


#: Which matches of a pattern count.
CHECKS = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^([0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$")),
    "card": lambda value: F.when(F.length(_digits(value)).between(13, 19), _luhn(value)).otherwise(False),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}
KINDS = [*PATTERNS, "term"]


def _of_kind(text: Column, kind: str) -> Column:
    good = F.filter(find(text, PATTERNS[kind]), lambda span: CHECKS[kind](span["value"]))
    return F.transform(
        good, lambda span: F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), span["value"].alias("value"))
    )


def _values(text: Column) -> Column:
    """Everything that the patterns find, by kind and then from left to right."""
    return F.concat(*(_of_kind(text, kind) for kind in PATTERNS))


def _blanked(text: Column, values: Column) -> Column:
    """The text between two spaces, with spaces in place of each value."""
    ordered = F.array_sort(F.transform(values, lambda v: F.struct(v["start"].alias("start"), v["end"].alias("end"))))

    def step(so_far: Column, one: Column) -> Column:
        start, end = F.greatest(so_far["at"], one["start"]), F.greatest(so_far["at"], one["end"])
        piece = F.concat(F.substring(text, so_far["at"] + 1, start - so_far["at"]), F.repeat(F.lit(" "), end - start))
        return F.struct(end.alias("at"), F.concat(so_far["out"], F.array(piece)).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    blanked = F.aggregate(ordered, start, step, lambda end: F.concat(F.array_join(end["out"], ""), F.substring(text, end["at"] + 1, F.length(text))))
    return F.concat(F.lit(" "), F.when(F.size(values) > 0, blanked).otherwise(text), F.lit(" "))


def _terms(blanked: Column) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(blanked, F.lit(WORD), 0), F.lower))


def _telling_terms(found: DataFrame) -> DataFrame:
    """``(term)``: words that disclose some value."""
    values = found.select(F.explode(F.array_distinct("values.value")).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n_value"))
    values = materialize(values.where(F.col("n_value") >= LEAST_SEEN), "value-counts")
    # Only values seen often enough meet the words of their texts, and pairs are counted before they are shuffled.
    holding = found.where(F.size("values") > 0).select(F.explode(F.array_distinct("values.value")).alias("value"), "blanked").join(values, "value")
    pairs = holding.select("value", "n_value", F.explode(_terms(F.col("blanked"))).alias("term"))
    together = pairs.groupBy("term", "value", "n_value").agg(F.count(F.lit(1)).alias("seen")).where(F.col("seen") >= LEAST_SEEN)
    words = found.select(F.explode(_terms(F.col("blanked"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    total = float(max(found.count(), 2))
    shared = F.log(F.col("seen") * total / (F.col("n_term") * F.col("n_value")))
    return together.join(words, "term").where(shared >= DISCLOSED * F.log(total / F.least("n_value", F.lit(total / 2)))).select("term").distinct()


def _secret_codes(found: DataFrame) -> DataFrame:
    """``(term)``: codes that mostly stand between the same two words."""
    words = F.regexp_extract_all("blanked", F.lit(r"[\p{L}\p{N}]++"), 0)
    with_codes = found.where(F.col("blanked").rlike(CODE)).select(words.alias("words"))
    before, after = F.concat(F.array(F.lit("")), "words"), F.slice("words", F.lit(2), F.size("words"))
    placed = F.arrays_zip(before.alias("before"), F.col("words").alias("word"), after.alias("after"))
    codes = with_codes.select(F.explode(F.filter(placed, lambda p: p["word"].rlike(CODE))).alias("p"))
    places = codes.groupBy(F.lower("p.word").alias("term"), F.lower("p.before"), F.lower("p.after")).agg(F.count(F.lit(1)).alias("n"))
    return places.groupBy("term").agg(F.max("n").alias("most"), F.sum("n").alias("all")).where(F.col("most") >= SAME_PLACE * F.col("all")).select("term")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, spans)`` for every row: kind, start and end of each finding, by kind and start."""
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.alias("text")).withColumn("values", _values(F.col("text")))
    found = materialize(keyed.select("doc_id", "text_key", "values", _blanked(F.col("text"), F.col("values")).alias("blanked")), "personal-data")
    telling = materialize(_telling_terms(found).unionByName(_secret_codes(found)).distinct(), "telling-terms")

    in_texts = found.select("text_key", F.explode(_terms(F.col("blanked"))).alias("term")).join(telling, "term")
    in_texts = in_texts.groupBy("text_key").agg(F.collect_set("term").alias("terms"))
    own = F.transform("values", lambda v: F.struct(v["kind"].alias("kind"), v["start"].alias("start"), v["end"].alias("end")))
    places = find(F.col("blanked"), WORD, lambda word: F.array_contains("terms", F.lower(word)))
    terms = F.transform(places, lambda t: F.struct(F.lit("term").alias("kind"), (t["start"] - 1).alias("start"), (t["end"] - 1).alias("end")))
    joined = found.join(in_texts, "text_key", "left")
    return joined.select("doc_id", "text_key", F.when(F.col("terms").isNull(), own).otherwise(F.concat(own, terms)).alias("spans"))


def sanitise(text: Column, spans: Column) -> Column:
    """The text with each finding replaced by its kind, like ``[email]``; of overlapping ones the first counts."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(so_far: Column, one: Column) -> Column:
        piece = F.concat(F.substring(text, so_far["at"] + 1, one["start"] - so_far["at"]), F.lit("["), one["kind"], F.lit("]"))
        moved = F.struct(one["end"].alias("at"), F.concat(so_far["out"], F.array(piece)).alias("out"))
        return F.when(one["start"] >= so_far["at"], moved).otherwise(so_far)

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.aggregate(ordered, start, step, lambda end: F.concat(F.array_join(end["out"], ""), F.substring(text, end["at"] + 1, F.length(text))))
