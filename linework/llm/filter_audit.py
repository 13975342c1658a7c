"""What each document filter removes, in every order in which the filters can be applied.

Documents that fail the same filters behave alike in every order, so they are first counted by the set of
filters they fail: at most 2^k cells a part, however many documents there are.  A recursive query then
extends orders of filters letter by letter, carries the filters applied so far as bits, and works out each
step from the cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import settled

SPACES = r"[\x20\x09-\x0D]+"


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: A few words, B repeated words, C capitals, D symbols."""
    words = F.array_remove(F.split(text, SPACES), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 100,
            "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * capitals > 10 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def failed_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], copies: str, part: str = "lang",
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents counted by ``part`` and ``mask``: bit k is set if the k-th filter, by letter, fails them.

    ``filters`` are conditions on the columns of ``docs``; the filter ``copies`` is added to them and fails a
    document whose text stands under a smaller id, anywhere in ``docs``.  Of each cell ``n`` counts all
    documents, ``good`` and ``toxic`` those that ``labels`` (id, quality, toxic) marks with 1.
    """
    letters = sorted([*filters, copies])
    mask = sum((filters[name].cast("int") * (1 << at) for at, name in enumerate(letters) if name != copies), F.lit(0))
    facts = settled(docs.select(F.col(id_col).alias("id"), F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"),
                                F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256)).alias("digest")), "failed-filters")
    # The first copy is met on its id and text together, so a text with many copies is no hot key.
    firsts = facts.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    marked = labels.groupBy(F.col(id_col).alias("id")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                                           F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copied = (F.col("first").isNull() & F.col("id").isNotNull()).cast("int") * (1 << letters.index(copies))
    return (facts.join(firsts, ["id", "digest"], "left").join(marked, "id", "left")
            .groupBy("part", (F.col("mask") + copied).alias("mask"))
            .agg(F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")]))


def _total(what: str, where: str) -> str:
    return f"aggregate(filter(cells, c -> {where}), 0L, (sum, c) -> sum + c.{what})"


_REMOVED = "c.mask & applied = 0 and c.mask & bit <> 0"

# Every level extends the orders of the level before by one unused letter and appends that step's counts.
FILTER_ORDERS_SQL = f"""
WITH RECURSIVE orders (part, filter_order, applied, steps) AS (
  SELECT part, '', 0, CAST(array() AS array<struct<kept: bigint, removed: bigint, redundant: bigint,
                                                   unique_fails: bigint, good_lost: bigint, toxic_lost: bigint>>)
  FROM {{cells}}
  UNION ALL
  SELECT part, filter_order || letter, applied | bit, array_append(steps, named_struct(
    'kept', {_total('n', 'c.mask & (applied | bit) = 0')},
    'removed', {_total('n', _REMOVED)},
    'redundant', {_total('n', 'c.mask & applied <> 0 and c.mask & bit <> 0')},
    'unique_fails', {_total('n', 'c.mask = bit')},
    'good_lost', {_total('good', _REMOVED)},
    'toxic_lost', {_total('toxic', _REMOVED)}))
  FROM (SELECT orders.*, cells, letter, shiftleft(1, at) AS bit
        FROM orders JOIN {{cells}} USING (part) LATERAL VIEW posexplode(split({{letters}}, '')) AS at, letter)
  WHERE applied & bit = 0
)
SELECT part, filter_order, steps FROM orders WHERE length(filter_order) = length({{letters}})
"""


def audit_orders(counts: DataFrame, letters: str) -> DataFrame:
    """One row per part, order of all ``letters`` and step, from the cells of :func:`failed_filters`.

    ``kept`` documents are left after the step, ``removed`` ones go in it (``good_lost`` and ``toxic_lost`` of
    them), ``redundant`` ones fail its filter but went before, ``unique_fails`` fail no other filter.
    ``shapley`` sums what the step's filter removes over all orders, as in its Shapley value.

    Spark limits the rows of a recursive query (``spark.sql.cteRecursionRowLimit``): a million rows are
    3000 parts with five filters; past it the query fails and never returns less.
    """
    cells = settled(counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")),
                    "filter-cells")
    orders = cells.sparkSession.sql(FILTER_ORDERS_SQL, cells=cells, letters="".join(sorted(letters)))
    steps = orders.select("part", "filter_order", F.posexplode("steps").alias("at", "s")) \
        .select("part", "filter_order", (F.col("at") + 1).alias("step"), "s.*",
                F.substring("filter_order", F.col("at") + 1, F.lit(1)).alias("filter"))
    removed = steps.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return steps.join(removed, ["part", "filter"]).drop("filter")


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang", id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """:func:`audit_orders` for the filters of :func:`text_filters` and E, a copy of an earlier text.

    A null part counts as '' and a null text as empty; a document without an id is neither a copy nor an
    original.  Rows that share an id and a text are not copies of each other.  Labels of unknown documents
    count nowhere, and repeated labels count once.  No documents give no rows.  Other columns are ignored.
    """
    filters = text_filters(F.coalesce(F.col(text_col), F.lit("")))
    counts = failed_filters(docs, labels, filters, "E", part, id_col, text_col)
    return audit_orders(counts, "ABCDE")
