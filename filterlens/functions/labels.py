"""Class labels: decoding ids to names, validity, label-set keys and the coarse class.

The taxonomy is a small lookup table (nine classes in the benchmark corpus). When it
is small enough it becomes a literal map inside the expressions, so decoding stays in
generated code with no join at all; a taxonomy above the bound is decoded with a
join instead (see :func:`decode_with_join`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Name of the benign class; every other class counts as harmful.
BENIGN = "Not Hate Speech"
HARMFUL = "Hate Speech"

# Taxonomies with more entries than this are decoded with a join, not a literal map.
MAX_LITERAL_TAXONOMY = 10_000


@dataclass(frozen=True)
class Taxonomy:
    """Class id to class name, held as a literal map expression."""

    names: tuple[tuple[int, str], ...]

    @classmethod
    def from_table(cls, label_names: DataFrame) -> "Taxonomy | None":
        """Read a bounded taxonomy; None when the table is over the literal bound."""
        rows = label_names.select("class_id", "class_name").limit(MAX_LITERAL_TAXONOMY + 1).collect()
        if len(rows) > MAX_LITERAL_TAXONOMY:
            return None
        return cls(tuple(sorted((int(r.class_id), r.class_name) for r in rows)))

    def lookup(self) -> Column:
        if not self.names:
            return F.create_map().cast("map<int,string>")
        return F.create_map(*[F.lit(x) for pair in self.names for x in pair]).cast("map<int,string>")

    def decode(self, label: Column) -> Column:
        """Names in list order, repeats kept; null when the list is null or has an unknown id."""
        lookup = self.lookup()
        return F.when(labels_known(label, lookup), F.transform(label, lambda i: F.element_at(lookup, i)))

    def valid(self, label: Column) -> Column:
        return labels_known(label, self.lookup())


def labels_known(label: Column, lookup: Column) -> Column:
    """True when the list is non-null and every id is a key of the lookup map."""
    return F.coalesce(
        label.isNotNull() & F.forall(label, lambda i: i.isNotNull() & F.map_contains_key(lookup, i)),
        F.lit(False),
    )


def decode_with_join(df: DataFrame, key: list[str], label_col: str, label_names: DataFrame) -> DataFrame:
    """Decode labels of a large taxonomy by joining on class id instead of a literal map.

    Adds ``category`` (null when the list is null or holds an unknown id). Rows are
    identified by ``key``; the label list is exploded with positions, joined to the
    taxonomy, and re-assembled in list order.
    """
    exploded = df.select(*key, F.posexplode(label_col).alias("pos", "class_id"))
    named = exploded.join(label_names.select("class_id", "class_name"), "class_id", "left")
    regrouped = named.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("pos", "class_name"))).alias("_pairs"),
        F.count_if(F.col("class_name").isNull()).alias("_unknown"),
    )
    decoded = regrouped.select(
        *key,
        F.when(F.col("_unknown") == 0, F.transform("_pairs", lambda p: p["class_name"])).alias("_decoded"),
    )
    out = df.join(decoded, key, "left")
    return out.withColumn(
        "category",
        F.when(F.col(label_col).isNull(), F.lit(None))
        .when(F.size(label_col) == 0, F.array().cast("array<string>"))
        .otherwise(F.col("_decoded")),
    ).drop("_decoded")


def label_set_key(category: Column) -> Column:
    """A list of names written as the reports' key: ``['A', 'B']``; ``[]`` when empty."""
    quoted = F.transform(category, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def is_benign(category: Column) -> Column:
    """Benign when the benign name is present, even next to harmful names."""
    return F.coalesce(F.array_contains(category, BENIGN), F.lit(False))


def coarse_class(category: Column) -> Column:
    return F.when(is_benign(category), F.lit(BENIGN)).otherwise(F.lit(HARMFUL))


def position_in(partition: list[str], order: list[str]) -> Column:
    """1-based position within a partition, for report ordering."""
    return F.row_number().over(Window.partitionBy(*partition).orderBy(*order)).cast("int")
