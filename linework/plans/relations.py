"""Queries over the two relations of the lookup join.

``relation_a(id, value, join_key)`` is the fact relation (one key holds about a tenth of its rows);
``relation_b(join_key, description)`` is the lookup relation, where a key may occur twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import parse_grouped, plain_key
from ..operators import joins, windows
from .tables import load

LOOKUP_JOIN_SQL = """
SELECT a.id, a.value, b.description FROM relation_a a JOIN relation_b b ON a.join_key = b.join_key
"""


def lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact row with the description of its key: a true many-to-one inner join.

    Keys holding at least 1 % of the fact rows (one holds about a tenth) are salted over 16 tasks,
    so the join does not wait on one task whether or not the lookup side is broadcast.
    """
    fact, dim = load(spark, folder, "relation_a"), load(spark, folder, "relation_b")
    return joins.salted_lookup_join(fact, dim, joins.heavy_key_values(fact, "join_key", 0.01))


LOOKUP_JOIN_ORPHANS_SQL = """
SELECT id, value, join_key FROM relation_a a
WHERE join_key IS NULL OR NOT EXISTS (SELECT 1 FROM relation_b b WHERE b.join_key = a.join_key)
"""


def lookup_join_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose key is null or absent from the lookup relation."""
    return joins.orphans(load(spark, folder, "relation_a"), load(spark, folder, "relation_b"))


JOIN_KEY_FANOUT_SQL = """
SELECT join_key, a_rows, b_rows, (a_rows * b_rows)::BIGINT AS pairs FROM
  (SELECT join_key, count(*)::BIGINT AS a_rows FROM relation_a WHERE join_key IS NOT NULL GROUP BY 1)
JOIN (SELECT join_key, count(*)::BIGINT AS b_rows FROM relation_b GROUP BY 1) USING (join_key)
"""


def join_key_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per key on both sides: fact rows, lookup rows and the joined rows they yield."""
    return joins.key_fanout(load(spark, folder, "relation_a"), load(spark, folder, "relation_b"))


DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT join_key, count(*)::BIGINT AS n_rows, count(DISTINCT description)::BIGINT AS n_descriptions
FROM relation_b GROUP BY join_key HAVING count(*) >= 2
"""


def duplicate_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup keys on more than one row, which multiply the join's output."""
    return joins.duplicate_keys(load(spark, folder, "relation_b"))


HEAVY_JOIN_KEYS_SQL = """
SELECT join_key, count(*)::DOUBLE AS approx_rows FROM relation_a WHERE join_key IS NOT NULL
GROUP BY join_key
HAVING count(*) * 100 >= (SELECT count(*) FROM relation_a WHERE join_key IS NOT NULL)
"""


def heavy_join_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact-relation keys holding at least 1 % of the keyed rows (skew candidates)."""
    return joins.heavy_keys(load(spark, folder, "relation_a"), "join_key", 0.01)


def tagged_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Both relations stacked as ``(join_key, source, payload, value)`` rows, null keys left out."""
    a = load(spark, folder, "relation_a").select("join_key", F.col("id").alias("payload"), "value")
    b = load(spark, folder, "relation_b").select("join_key", F.col("description").alias("payload"))
    stacked = windows.tagged_union({"B": b, "A": a})
    return stacked.where(F.col("join_key").isNotNull()).select("join_key", "source", "payload", "value")


def relation_order():
    """Within a key: B rows first, then payload, then value; nulls first."""
    return [F.col("source").desc(), F.col("payload").asc_nulls_first(), F.col("value").asc_nulls_first()]


_TAGGED_SQL = """
SELECT join_key, 'B' AS source, description AS payload, NULL::VARCHAR AS value FROM relation_b
WHERE join_key IS NOT NULL
UNION ALL SELECT join_key, 'A', id, value FROM relation_a WHERE join_key IS NOT NULL
"""

SECONDARY_SORTED_RELATIONS_SQL = f"""
SELECT join_key, source, payload, value,
       row_number() OVER (PARTITION BY join_key ORDER BY source DESC, payload NULLS FIRST, value NULLS FIRST)::BIGINT AS seq
FROM ({_TAGGED_SQL})
"""

FIRST_ROW_CARRY_SQL = f"""
SELECT join_key, source, payload, value, carried FROM (
  SELECT *, first_value(payload) OVER (PARTITION BY join_key ORDER BY seq) AS carried
  FROM ({SECONDARY_SORTED_RELATIONS_SQL})) WHERE seq > 1
"""


def secondary_sorted_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged rows of both relations numbered within each key, B rows first."""
    rows = tagged_relations(spark, folder)
    return windows.number_within_key(rows, "join_key", relation_order(), "seq").select(
        "join_key", "source", "payload", "value", "seq")


def first_row_carry(spark: SparkSession, folder: str) -> DataFrame:
    """A naive reduce-side join's rule: each key's first sorted row lends its payload to the rest.

    With a B row the carried value is its description; a key with only A rows carries the id of
    its first A row.
    """
    rows = tagged_relations(spark, folder)
    # min_by order: B before A, then payload, then value (nulls sort first in a struct).
    order = F.struct((F.col("source") == "A").alias("_a"), "payload", "value")
    return windows.carry_first(rows, "join_key", order, "payload", "carried").select(
        "join_key", "source", "payload", "value", "carried")


DESCRIPTION_VALUE_TOTALS_SQL = """
SELECT description, count(*)::BIGINT AS n_pairs, count(v)::BIGINT AS n_numbers, sum(v) AS total
FROM (SELECT join_key, CASE WHEN regexp_full_match(value, '[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)([.][0-9]+)?')
                            THEN replace(value, ',', '')::DOUBLE END AS v FROM relation_a)
JOIN relation_b USING (join_key) GROUP BY description
"""


def description_value_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per description of the lookup join: joined rows, those with a number as value, and the numbers' total."""
    facts = load(spark, folder, "relation_a").select("join_key", parse_grouped("value").alias("value"))
    return joins.totals_by_description(facts, load(spark, folder, "relation_b"))


ORPHAN_KEY_REPAIRS_SQL = r"""
WITH b AS (SELECT DISTINCT join_key AS k FROM relation_b WHERE join_key IS NOT NULL),
a AS (SELECT join_key AS k, count(*) AS n FROM relation_a WHERE join_key NOT IN (SELECT k FROM b) GROUP BY 1),
p AS (SELECT k, regexp_replace(translate(regexp_replace(k, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '(^|[^0-9])0+([0-9])', '\1\2', 'g') AS p
      FROM (SELECT k FROM a UNION SELECT k FROM b))
SELECT a.k, any_value(a.n)::BIGINT, count(b.k)::BIGINT, CASE WHEN count(b.k) = 1 THEN min(b.k) END
FROM a JOIN p x ON x.k = a.k LEFT JOIN (SELECT b.k, p.p FROM b JOIN p ON p.k = b.k) b ON b.p = x.p GROUP BY a.k
"""


def orphan_key_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """For each fact key that the lookup join loses, the lookup key that was probably meant.

    Keys that differ only in blanks around them, in case or in leading zeros are alike; a key is suggested if it is
    the only one like the lost key.
    """
    return joins.key_repairs(load(spark, folder, "relation_a"), load(spark, folder, "relation_b"), plain_key)
