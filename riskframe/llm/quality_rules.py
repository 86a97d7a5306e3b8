"""Rules of text quality whose thresholds follow the texts of each language and source.

What counts as many symbols or long words differs between languages and sources. Each measure is
summarised by a mergeable quantile sketch for every language and source. A text fails a rule when
it lies outside the middle half of its group by more than three times that half's width. Groups
of few rows use the merged sketches of their language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.storage import sized

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
FEWEST_ROWS = 50
WIDTHS = 3.0

#: Measures, and the least width of the middle half: below it, groups of nearly equal texts would reject clean ones.
MEASURES = {"symbols_per_word": 0.05, "chars_per_word": 0.7, "repeated_share": 0.1, "dup_line_share": 0.1}


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Count the words that lie in a run of three words found twice or more in the text.

    Runs are hashed and sorted with their places, so equal ones are neighbours; then the places of
    repeated runs, in order, tell how many words they cover together.
    """
    rows = rows.withColumn("runs", F.when(F.size("words") > 2, F.slice(
        F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))), F.lit(1), F.size("words") - 2
    )))
    rows = rows.withColumn("sorted", F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ))

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["h"] == b["h"], F.lit(False))

    rows = rows.withColumn("places", F.sort_array(F.transform(
        F.filter("sorted", lambda r, i: same(r, F.get("sorted", i - 1)) | same(r, F.get("sorted", i + 1))), lambda r: r["i"]
    )))
    covered = F.transform("places", lambda p, i: F.when(i == 0, 3).otherwise(F.least(F.lit(3), p - F.get("places", i - 1))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    return rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("runs", "sorted", "places")


def measure(documents: DataFrame) -> DataFrame:
    """Append n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, all of the whole text.

    Null texts have no words. Columns already so named are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kept = documents.drop(*names)
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    inner = kept.select(
        F.struct(*kept.columns).alias("row"), text.alias("text"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"), lines.alias("lines"),
    )
    counted = _repeated_words(inner)
    return counted.select(
        "row.*", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.translate("text", BLANKS, "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
    )


def _rates() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words, "chars_per_word": F.col("word_chars") / words,
        "repeated_share": F.col("n_repeat_words") / words, "dup_line_share": F.col("n_dup_lines") / words,
    }


def thresholds(measured: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each measure, for every lang and source."""
    rates = measured.filter("n_words > 0").select("lang", "source", *(c.alias(m) for m, c in _rates().items()))
    own = rates.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    whole = own.groupBy("lang").agg(*(F.kll_merge_agg_double(m).alias(f"{m}_of_lang") for m in MEASURES)).withColumnRenamed("lang", "of_lang")
    both = own.join(whole, F.col("lang").eqNullSafe(F.col("of_lang")))
    limits = []
    for m, width in MEASURES.items():
        sketch = F.when(F.col("n") >= FEWEST_ROWS, F.col(m)).otherwise(F.col(f"{m}_of_lang"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        margin = WIDTHS * F.greatest(high - low, F.lit(width))
        limits.append(F.struct((low - margin).alias("low"), (high + margin).alias("high")).alias(m))
    return both.select("lang", "source", F.struct(*limits).alias("limits"))


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Append `accepted`: whether all measures lie within the thresholds of the row's lang and source."""
    limits = sized(limits.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "limits"))
    kept = F.struct(*measured.drop("accepted").columns).alias("row")
    rows = measured.select(kept, "lang", "source", F.struct(*(c.alias(m) for m, c in _rates().items())).alias("rates"))
    joined = rows.join(
        limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left"
    )
    within = F.lit(True)
    for m in MEASURES:
        within &= F.col(f"rates.{m}").between(F.col(f"limits.{m}.low"), F.col(f"limits.{m}.high"))
    return joined.select("row.*", F.coalesce(within, F.lit(False)).alias("accepted"))
