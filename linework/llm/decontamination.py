"""Benchmark questions in documents, also with other numbers, names or units.

Texts are reduced to templates, in which typed placeholders stand for numbers, names and units.  Windows
of template words are joined by hash, and what stands in the placeholders has to correspond throughout one copy.
Everything is a Spark SQL expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import anti_join
from ..session import scratch_path, settled

#: Placeholders, of characters for private use, which texts hardly have.
NUMBER, NAME, UNIT = "\ue001", "\ue002", "\ue003"
#: Letters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}"
#: A word, or one letter of a script without spaces.
WORD_FORM = rf"[\p{{L}}&&[^{UNSPACED}]]+|\p{{L}}"
UNITS = ("mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres mg g kg lb oz "
         "gram grams pound pounds ounce ounces ton tons ml l liter liters litre litres s sec min h hr second seconds "
         "minute minutes hour hours day days week weeks month months year years dollar dollars euro euros cent cents "
         "percent degree degrees").split()
NUMBER_FORM = r"[0-9]+(?:[.,:][0-9]+)*"
#: White space other than a single plain space.
WIDE_SPACE = r"(?! [^\s\p{Z}])[\s\p{Z}]+"
#: A capitalised word inside a sentence, behind another word or a comma.
NAME_FORM = r"\p{Lu}(?<=[\p{L},;] \p{Lu})\p{Ll}+(?!\p{L})"
UNIT_FORM = rf"(?<=[0-9] ?)(?:{'|'.join(UNITS)})(?!\p{{L}})"


def raw_words(text: Column) -> Column:
    """Words and numbers as they stand, one for each of :func:`template_words`."""
    return F.regexp_extract_all(text, F.lit(f"{NUMBER_FORM}|{WORD_FORM}"), F.lit(0))


def template_words(text: Column) -> Column:
    """Lower-case words with placeholders for units and numbers; names stay, behind the placeholder for names."""
    text = F.regexp_replace(text, WIDE_SPACE, " ")
    for form, mark in ((NAME_FORM, f"{NAME}$0"), (UNIT_FORM, UNIT), (NUMBER_FORM, NUMBER)):
        text = F.regexp_replace(text, form, f" {mark} ")
    words = F.regexp_extract_all(text, F.lit(f"{NAME}?(?:{WORD_FORM})|[{NUMBER}{UNIT}]"), F.lit(0))
    return F.transform(words, lambda w: F.lower(w))


def without_names(words: Column) -> Column:
    """Template words with nothing but the placeholder for each name."""
    return F.transform(words, lambda w: F.when(w.startswith(NAME), NAME).otherwise(w))


def with_names(words: Column) -> Column:
    """Template words with names as words like others, as where they are not capitalised."""
    return F.transform(words, lambda w: F.ltrim(w, F.lit(NAME)))


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def template_windows(words: Column, size: int) -> Column:
    """A 64-bit hash of each ``size`` consecutive words, in order; empty for fewer words."""
    def windows(hashes: Column) -> Column:
        each = F.transform(F.sequence(F.lit(1), F.greatest(F.size(hashes) - size + 1, F.lit(1))),
                           lambda at: F.xxhash64(*(F.get(hashes, at + n - 1) for n in range(size))))
        return F.when(F.size(hashes) >= size, each).otherwise(F.array().cast("array<long>"))

    return bound(F.transform(words, lambda w: F.xxhash64(w)), windows)


def window_values(text: Column, size: int, placeholders: bool = False) -> Column:
    """Of each window of ``text``, without and with names: ``at``, ``hash`` and ``values``, a hash of each word as it
    stands; with ``placeholders``, null for words that are none."""
    def windows(words: Column) -> Column:
        values = F.transform(raw_words(text), lambda w: F.xxhash64(F.lower(w)))
        if placeholders:
            values = F.zip_with(words, values, lambda w, value: F.when(w.startswith(NAME) | w.isin(NUMBER, UNIT), value))
        return bound(values, lambda values: F.concat(*(
            F.transform(template_windows(form(words), size), lambda window, at: F.struct(
                at.alias("at"), window.alias("hash"), F.slice(values, at + 1, size).alias("values")))
            for form in (without_names, with_names))))

    return bound(template_words(text), windows)


def item_windows(items: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``item_id``, ``named``, ``hash`` and ``n_windows`` of each item's distinct windows of which more than half
    the words are no placeholders, once without names and once with them (``named``)."""
    words = items.select(F.col(id_col).alias("item_id"), template_words(F.col(text_col)).alias("words"))
    forms = words.select("item_id", F.explode(F.array(*(
        F.struct(F.lit(named).alias("named"), form(F.col("words")).alias("words"))
        for named, form in ((False, without_names), (True, with_names))))).alias("form")).select("item_id", "form.*")
    found = forms.select("item_id", "named", "words", F.posexplode(template_windows(F.col("words"), size)).alias("at", "hash"))
    literal = F.size(F.filter(F.slice("words", F.col("at") + 1, size), lambda w: ~w.isin(NUMBER, NAME, UNIT)))
    distinct = found.where(2 * literal > size).select("item_id", "named", "hash").distinct()
    totals = distinct.groupBy("item_id", "named").agg(F.count(F.lit(1)).alias("n_windows"))
    return distinct.join(totals, ["item_id", "named"])


def apart(text: Column) -> Column:
    """An offset that keeps positions in different texts of one id apart."""
    return F.xxhash64(text) % 2**27 * 2**32


def compare_values(slots: DataFrame, least: float) -> DataFrame:
    """``agree`` and ``same`` of each ``doc_id`` and ``item_id``: the best share of item values that correspond
    to one value in a copy, and whether a copy with a share of ``least`` has the item's own values.

    ``slots`` has each placeholder's ``place`` in the item, its value ``there``, a value ``here`` in the document
    and the ``start`` that the item would have in the document.  Each start is tried as that of a copy, which takes
    for each place the value whose own start is nearest, so copies with words put in or left out count too.
    """
    pair = ["doc_id", "item_id"]
    slots = slots.groupBy(*pair, "place", "start").agg(F.first("there").alias("there"), F.first("here").alias("here"))
    tried = (slots.select(*pair, "start").distinct().join(slots.select(*pair, "place", "there").distinct(), pair)
             .join(slots.drop("there"), [*pair, "place", "start"], "left"))
    known = F.when(F.col("here").isNotNull(), F.struct("start", "here"))
    place = Window.partitionBy(*pair, "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tried = (tried.withColumn("left", F.last(known, True).over(place.orderBy("start")))
             .withColumn("right", F.last(known, True).over(place.orderBy(F.desc("start")))))
    nearer = F.col("right").isNull() | (F.col("start") - F.col("left.start") <= F.col("right.start") - F.col("start"))
    here = F.when(nearer & F.col("left").isNotNull(), F.col("left.here")).otherwise(F.col("right.here"))
    values = (tried.withColumn("here", here).groupBy(*pair, "start", "there")
              .agg((F.min("here") == F.max("here")).alias("one"), F.max(F.col("here") != F.col("there")).alias("other")))
    copies = values.groupBy(*pair, "start").agg(F.avg(F.col("one").cast("double")).alias("agree"), F.max("other").alias("other"))
    return copies.groupBy(*pair).agg(F.max("agree").alias("agree"),
                                     F.max((F.col("agree") >= least) & ~F.col("other")).alias("same"))


def exact_leaks(texts: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``item_id`` and ``n_windows`` where all words and numbers of an item follow each other in a text.

    Both tables have ``text``.  Items of fewer than ``size`` words are one window of their own length.
    """
    def lower_words(text: Column) -> Column:
        return F.transform(raw_words(text), lambda w: F.lower(w))

    lengths = items.select("item_id", apart(F.col("text")).alias("text_at"), lower_words(F.col("text")).alias("words")) \
        .where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(size)))
    needed = sorted(r.length for r in lengths.select("length").distinct().collect())  # at most ``size`` numbers
    if not needed:
        return texts.select("doc_id").join(items.select("item_id"), F.lit(False)).withColumn("n_windows", F.lit(0).cast("long"))

    def windows(words: Column, length: int) -> Column:
        return F.transform(template_windows(words, length), lambda window, at: F.struct(at.alias("at"), window.alias("hash")))

    chosen = reduce(lambda rest, n: F.when(F.col("length") == n, windows(F.col("words"), n)).otherwise(rest), needed,
                    F.lit(None))
    asked = lengths.select("item_id", "text_at", (F.size("words") - F.col("length") + 1).cast("long").alias("n_windows"),
                           F.inline(chosen).alias("item_at", "hash")).distinct()
    here = texts.select("doc_id", apart(F.col("text")).alias("doc_at"), F.inline(bound(lower_words(F.col("text")), lambda words: F.concat(
        *(windows(words, n) for n in needed)))).alias("at", "hash"))
    start = (F.col("doc_at") + F.col("at") - F.col("item_at")).alias("start")
    return (here.join(asked, "hash").groupBy("doc_id", "item_id", "text_at", "n_windows", start)
            .agg(F.count_distinct("item_at").alias("n_found")).where("n_found = n_windows")
            .groupBy("doc_id", "item_id").agg(F.max("n_windows").alias("n_windows")))


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", size: int = 5, least: float = 0.8) -> DataFrame:
    """Documents that contain a benchmark item or its template with other values.

    A document holds an item if at least ``least`` of the item's distinct template windows of ``size``
    words occur in it, with names either left open or as they are in lower case, and at least ``least`` of the item's placeholder values each correspond to one value
    in one of its copies there.  Returns ``doc_id``, ``item_id``, ``n_windows`` (of the item), ``n_found`` and
    ``same_values`` (false if the question was given other values in every copy).

    Items shorter than a window and items that are nearly all placeholders have no such windows; they are held
    by documents in which all their words and numbers follow each other, whatever signs stand between.  So an item
    of one word is held by every document with that word.  Null texts and texts without words match nothing.  Rows that share a document id are one document, rows that share an item id one item; null
    ids are left out; other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "leaks")
    item_windows(items.where(F.col(item_col).isNotNull()), item_col, item_text_col, size).write.parquet(f"{path}/windows")
    windows = spark.read.parquet(f"{path}/windows")  # now of known size, and broadcast only if that is small
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    found = texts.select("doc_id", F.explode(bound(template_words(F.col("text")), lambda words: F.array_union(
        template_windows(without_names(words), size), template_windows(with_names(words), size)))).alias("hash"))
    hits = (found.join(windows, "hash").groupBy("doc_id", "item_id", "named")
            .agg(F.count_distinct("hash").alias("n_found"), F.first("n_windows").alias("n_windows"))
            .where(F.col("n_found") >= least * F.col("n_windows"))
            .groupBy("doc_id", "item_id").agg(F.min(F.struct("named", "n_windows", "n_found")).alias("best"))
            .select("doc_id", "item_id", "best.n_windows", "best.n_found"))
    hits.write.parquet(f"{path}/hits")
    hits = spark.read.parquet(f"{path}/hits")

    # What stands in the placeholders of the windows that a found document shares with the item.
    placed = texts.join(hits.select("doc_id").distinct(), "doc_id") \
        .select("doc_id", apart(F.col("text")).alias("text_at"), F.inline(window_values(F.col("text"), size)).alias("at", "hash", "here"))
    asked = items.select(F.col(item_col).alias("item_id"), apart(F.col(item_text_col)).alias("item_text_at"),
                         F.inline(window_values(F.col(item_text_col), size, placeholders=True))
                         .alias("item_at", "hash", "there")).where(F.exists("there", lambda v: v.isNotNull())).distinct()
    slots = (placed.join(asked, "hash").join(hits.select("doc_id", "item_id"), ["doc_id", "item_id"])
             .select("doc_id", "item_id", (F.col("item_text_at") + F.col("item_at")).alias("item_at"),
                     (F.col("text_at") + F.col("at") - F.col("item_at")).alias("start"),
                     F.posexplode(F.arrays_zip("there", "here")).alias("n", "slot"))
             .where("slot.there is not null")
             .select("doc_id", "item_id", "start", (F.col("item_at") + F.col("n")).alias("place"), "slot.there", "slot.here"))
    leaks = (hits.join(compare_values(slots, least), ["doc_id", "item_id"], "left")
            .where(F.coalesce("agree", F.lit(1.0)) >= least)
            .select("doc_id", "item_id", "n_windows", "n_found", F.coalesce("same", F.lit(True)).alias("same_values")))
    rest = (items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).where("item_id is not null")
            .join(windows.select("item_id").distinct(), "item_id", "left_anti"))
    exact = exact_leaks(texts, rest, size)
    return leaks.unionByName(exact.select("*", F.col("n_windows").alias("n_found"), F.lit(True).alias("same_values")))


def without_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` in which :func:`find_leaks` finds no item; rows without an id stay."""
    leaks = find_leaks(docs, items, id_col, **options).select(F.col("doc_id").alias(id_col)).distinct()
    return anti_join(docs, settled(leaks, "leaking-documents"), id_col)
