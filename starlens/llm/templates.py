"""Drop lines that follow a template which recurs all over a corpus, such as notices and navigation.

Lines go down a tree of fixed depth: first by their number of words, then by
their leading words, in which fields with a digit count as one and the same. All
lines that end in one leaf follow one template; words after the leading ones are
its variable fields. Lines whose template is common form runs, such as a menu or
a notice of several lines at any place of a text. What stands next to a run is
a line of the text's own, and a template recurs if its runs stand next to many
different ones. Copies of a document repeat lines too, but next to the same or
similar lines: equal texts count once, lines that share phrases count as one, and
texts with hardly a line of their own say nothing about templates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.llm.batches import keep_columns, stored, without
from starlens.llm.keys import text_key

#: Leading words that tell templates apart.
DEPTH = 8
#: Different texts that hold a common template, and different lines that must stand before or after a recurring one's runs.
SURROUNDINGS = 10
#: Of the lines of a text that shows where templates stand, one in so many at least is its own.
LINES_EACH = 5
#: Phrases of three words that stand for a line when it is compared with others.
PHRASES = 4


def drop_template_lines(docs: DataFrame, surroundings: int = SURROUNDINGS, lines_each: int = LINES_EACH) -> DataFrame:
    """Documents with `text` free of lines of recurring templates, and with `n_lines` and `n_dropped`.

    docs: any columns, `text` among them; `n_chars`, if there, is counted anew for
    texts that lose lines. Lines end at \\n; blank ones always stay. A null text
    stays null and has no lines. A text of which all lines go stays as an empty
    one. Repeated rows lose the same lines. Other columns stay as they are, but for
    those named `n_lines` or `n_dropped`, which are replaced.
    """
    lines = docs.where("text is not null").select(text_key().alias("_key"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.select("_key", "at", leaf(F.col("line")).alias("leaf"), F.split("line", " ").alias("words")).where("leaf is not null")
    lines = stored(lines.select("_key", "at", "leaf", phrases().alias("phrases")).dropDuplicates(["_key", "at"]), "lines")
    common = common_lines(lines, surroundings, lines_each)
    recurring = different_sides(common.where("shows")).where(F.col("n") >= surroundings).select("leaf").distinct()
    dropped = common.select("_key", "leaf").join(recurring, "leaf", "left_semi").groupBy("_key").agg(F.collect_set("leaf").alias("_dropped"))
    found = without(docs, ["n_lines", "n_dropped"]).withColumn("_key", text_key()).join(dropped, "_key", "left")
    split = F.split("text", "\n")
    kept = F.when(F.col("_dropped").isNull(), split).otherwise(F.filter(split, lambda line: ~F.coalesce(F.array_contains("_dropped", leaf(line)), F.lit(False))))
    found = found.withColumn("_kept", kept).withColumn("n_lines", F.coalesce(F.size(split), F.lit(0)).cast("long"))
    found = found.withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines")).cast("long"))
    found = found.withColumn("n_dropped", F.when(F.col("_dropped").isNull(), 0).otherwise(F.col("n_lines") - F.size("_kept")).cast("long"))
    found = found.withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        found = found.withColumn("n_chars", F.when(F.col("_dropped").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(kind)))
    order = [c for c in without(docs, ["n_lines", "n_dropped"]).columns]
    return found.select(*(F.col(f"`{c}`") for c in order), "n_lines", "n_dropped")


def common_lines(lines: DataFrame, texts: int, lines_each: int) -> DataFrame:
    """Lines of templates that so many texts hold, with the nearest lines of the text's own, and whether it has enough of those."""
    often = lines.groupBy("leaf").agg(F.count_distinct("_key").alias("texts")).where(F.col("texts") >= texts).select("leaf", F.lit(True).alias("common"))
    marked = lines.join(often, "leaf", "left").withColumn("own", F.when(F.col("common").isNull(), F.col("phrases")))
    text = Window.partitionBy("_key")
    nearest = lambda order: F.last("own", ignorenulls=True).over(text.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    shows = F.count("own").over(text) * lines_each >= F.count("*").over(text)
    found = marked.select("_key", "leaf", "common", shows.alias("shows"), nearest(F.col("at")).alias("before"), nearest(F.col("at").desc()).alias("after"))
    return stored(found.where("common").drop("common"), "common-lines")


def different_sides(common: DataFrame) -> DataFrame:
    """How many different lines `n` stand on each side of a template's runs; similar ones meet in the most frequent phrase that they hold."""
    sides = common.select("leaf", F.posexplode(F.array("before", "after")).alias("side", "phrases")).where("phrases is not null").distinct()
    held = sides.withColumn("phrase", F.explode("phrases"))
    often = held.groupBy("leaf", "side", "phrase").agg(F.count("*").alias("lines"))
    first = held.join(often, ["leaf", "side", "phrase"]).groupBy("leaf", "side", "phrases").agg(F.max(F.struct("lines", "phrase")).alias("first"))
    return first.groupBy("leaf", "side").agg(F.count_distinct("first.phrase").alias("n"))


def clean_template_lines(docs: DataFrame) -> DataFrame:
    """The documents with lines of recurring templates taken out of `text`, other columns unchanged but for `n_chars`."""
    return keep_columns(docs, ["n_lines", "n_dropped"], drop_template_lines)


def phrases() -> Column:
    """Hashes of a few phrases in `words`, chosen so that similar lines mostly share some; a shorter line is one phrase."""
    begins = F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(1)))
    return F.slice(F.sort_array(F.transform(begins, lambda word, k: F.xxhash64(word, F.get("words", k + 1), F.get("words", k + 2)))), 1, PHRASES)


def leaf(line: Column) -> Column:
    """The tree's leaf that a line ends in; none for a blank line."""
    lead = F.regexp_replace(F.substring_index(line, " ", DEPTH), r"[^ ]*[0-9][^ ]*", "0")
    return F.when(F.trim(line) != "", F.xxhash64(F.regexp_count(line, F.lit(" ")), lead))
