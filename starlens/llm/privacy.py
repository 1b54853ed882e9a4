"""Find personal data in whole texts, and the terms that give it away.

Values of fixed forms (e-mail and IP addresses, card and phone numbers) are
protected. The corpus then shows which terms disclose them: the information that
a term gives about a value, as a share of all there is to know about the value,
is estimated from the documents in which both stand close together. A term over
the threshold becomes a span as well, wherever it occurs, so that it can be
generalised together with the values. Spark expressions do all of the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.batches import without
from starlens.llm.keys import PART_BITS, bitmap_parts, text_key

#: Patterns by kind, in order of rank. Possessive, so that long runs take linear time and no stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A term is disclosing if it gives this share of the information about a value, seen in so many different contexts.
DISCLOSURE = 0.8
CONTEXTS = 3
#: Characters on either side of a value that count as its context.
REACH = 100
#: Terms are counted in one of so many texts, then in more, and at last in all; each count rules out terms that are too common.
SHARES = (64, 8, 1)
#: Bits of the filter that finds texts with candidate terms; false hits are joined away.
FILTER_BITS = 128 * PART_BITS
WORD = r"[^\p{L}]+"
PLACES = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def find_personal_data(docs: DataFrame, disclosure: float = DISCLOSURE, contexts: int = CONTEXTS) -> DataFrame:
    """Documents with `spans`: `start`, `rank`, `end` and `kind` of all personal data, by start and rank.

    docs: any columns, `text` among them. Offsets are in code points, the end
    exclusive. Kinds are those of `PATTERNS`, ranked in that order, then `term`.
    Spans of one kind don't overlap; those of two kinds may. A null or empty text
    has none; repeated rows have the same, and add no evidence about terms.
    Columns named like the new one are replaced.
    """
    found = without(docs, ["spans"]).withColumn("_values", values())
    found = add_terms(found, disclosing_terms(docs, disclosure, contexts))
    spans = F.transform(F.concat("_values", "_terms"), lambda x: x.dropFields("value"))
    return found.withColumn("spans", F.array_sort(spans)).drop("_values", "_terms")


def generalise(docs: DataFrame) -> DataFrame:
    """Documents of `find_personal_data` with each span in `text` replaced by its kind, as in <email>; of overlapping ones the first."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    step = lambda done, x: F.when(x.start < done.at, done).otherwise(
        F.struct(x.end.alias("at"), F.concat(done.out, F.substring("text", done.at + 1, x.start - done.at), F.lit("<"), x.kind, F.lit(">")).alias("out")))
    finish = lambda done: F.concat(done.out, F.substring("text", done.at + 1, F.length("text")))
    return docs.withColumn("text", F.when(F.size("spans") > 0, F.aggregate("spans", start, step, finish)).otherwise(F.col("text")))


def places(kind: str, pattern: Column, rank: int) -> Column:
    """All matches of a pattern in `text`, from the lengths of the matches and of what lies between them."""
    between, matches = F.split("text", pattern, -1), F.regexp_extract_all("text", pattern, F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(PLACES).alias("out"))

    def step(done: Column, x: Column) -> Column:
        begin = done.at + F.length(x["0"])
        end = begin + F.length(x["1"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), x["1"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done.out, F.array(span)).alias("out"))

    pairs = F.filter(F.arrays_zip(between.alias("0"), matches.alias("1")), lambda x: x["1"].isNotNull())
    return F.when(F.rlike("text", pattern), F.aggregate(pairs, start, step, lambda done: done.out))


def values() -> Column:
    """Spans of all protected values; what has a kind's form but breaks its rule is left out."""
    digits = lambda x: F.regexp_replace(x.value, "[^0-9]", "")
    rules = {
        "email": lambda x: F.lit(True),
        "ip": lambda x: x.value.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"),
        "card": lambda x: F.length(digits(x)).between(12, 19) & F.call_function("luhn_check", digits(x)),
        "phone": lambda x: F.length(digits(x)).between(9, 15),
    }
    none = F.array().cast(PLACES)
    return F.concat(*(F.coalesce(F.filter(places(kind, F.lit(pattern), rank), rules[kind]), none) for rank, (kind, pattern) in enumerate(PATTERNS.items())))


def disclosing_terms(docs: DataFrame, disclosure: float, contexts: int) -> DataFrame:
    """`term`: the terms that disclose a protected value."""
    texts = docs.where("text != ''").select(text_key().alias("_key"), "text")
    near = texts.select("_key", "text", F.explode(values()).alias("x")).select(
        "_key", "x.value",
        F.substring("text", F.greatest(F.col("x.start") - REACH, F.lit(0)) + 1, F.least("x.start", F.lit(REACH))).alias("before"),
        F.substring("text", F.col("x.end") + 1, REACH).alias("after"),
    ).withColumn("context", F.xxhash64("before", "after")).checkpoint()
    seen = near.groupBy("value").agg(F.count_distinct("_key").alias("n_value"), F.count_distinct("context").alias("contexts")).where(F.col("contexts") >= contexts)
    terms = near.join(seen.select("value", "n_value"), "value").withColumn("term", F.explode(words(F.concat_ws(" ", "before", "after"))))
    pairs = terms.groupBy("value", "n_value", "term").agg(F.count_distinct("_key").alias("n_both"), F.count_distinct("context").alias("contexts")).where(F.col("contexts") >= contexts)
    total = texts.select(F.approx_count_distinct("_key").alias("n")).first().n

    def discloses(n_term: Column) -> Column:
        share = F.log(F.col("n_both") * total / (F.col("n_value") * n_term)) / F.log(F.lit(total) / F.col("n_value"))
        return (F.col("n_value") < total) & (share >= disclosure)

    # A term is in at least as many texts as have it close to a value; that alone rules out most common words.
    least = terms.groupBy("term").agg(F.count_distinct("_key").alias("n_near"))
    pairs = pairs.join(least, "term").where(discloses(F.col("n_near"))).checkpoint()
    # So does their count in a part of the texts for the others, before all texts are counted for the terms that are left.
    for share in SHARES:
        counts = count_texts(texts.where(F.pmod(F.xxhash64("_key"), F.lit(share)) == 0), pairs)
        if counts is None:
            return pairs.select("term")
        # Words that a context cuts off may be in no text at all.
        pairs = pairs.join(counts, "term", "left" if share > 1 else "inner")
        pairs = pairs.where(discloses(F.greatest("n_term", "n_near"))).drop("n_term").checkpoint()
    return pairs.select("term").distinct()


def count_texts(texts: DataFrame, terms: DataFrame) -> DataFrame | None:
    """`n_term`: how many different texts hold each `term`; None if there are no terms.

    Each task counts the texts of its terms in a sketch, so pairs of text and term never move. More texts never lower a count.
    """
    held = held_words(terms)
    if held is None:
        return None
    return texts.select("_key", F.explode(held).alias("term")).groupBy("term").agg(F.approx_count_distinct("_key", 0.02).alias("n_term"))


def add_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Documents with `_terms`, the places of all terms that their text holds.

    Places of words that may be terms are found before a join tells which are, so that texts needn't be shuffled for them.
    """
    held, none = held_words(terms), F.array().cast(PLACES)
    if held is None:
        return docs.withColumn("_terms", none)
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(held, "|"), F.lit(r")(?!\p{L})"))
    found = docs.withColumn("_terms", F.coalesce(F.when(F.size(held) > 0, places("term", pattern, len(PATTERNS))), none)).withColumn("_key", text_key())
    some = F.size("_terms") > 0
    holders = found.where(some).select("_key", F.explode(F.array_distinct(F.transform("_terms", lambda x: F.lower(x.value)))).alias("term"))
    known = holders.join(terms, "term", "left_semi").groupBy("_key").agg(F.collect_set("term").alias("_known"))
    sure = F.filter("_terms", lambda x: F.array_contains("_known", F.lower(x.value)))
    return found.join(known, "_key", "left").withColumn("_terms", F.coalesce(sure, none)).drop("_key", "_known")


def held_words(terms: DataFrame) -> Column | None:
    """Words of `text` that may be among the terms, by a filter of bounded size; None if there are no terms."""
    bits = bytearray(FILTER_BITS // 8)
    for part, found in bitmap_parts(terms.select(F.xxhash64("term").alias("h")).distinct(), "h", FILTER_BITS).collect():
        bits[(part - 1) * PART_BITS // 8 : part * PART_BITS // 8] = found
    if not any(bits):
        return None
    longs = [int.from_bytes(bits[k : k + 8], "little", signed=True) for k in range(0, len(bits), 8)]
    table = F.from_json(F.lit(str(longs)), "array<bigint>")
    place = lambda w: F.pmod(F.xxhash64(w), F.lit(FILTER_BITS)).cast("int")
    return F.filter(words(F.col("text")), lambda w: F.getbit(F.get(table, F.shiftright(place(w), 6)), place(w).bitwiseAND(63)) == 1)


def words(text: Column) -> Column:
    """Distinct words of three letters or more, in lower case."""
    return F.filter(F.array_distinct(F.split(F.lower(text), WORD)), lambda w: F.length(w) >= 3)
