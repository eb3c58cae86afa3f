"""Names that are a few edits apart, found through the rare pairs of characters that they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _grams(names: DataFrame, name: str) -> DataFrame:
    """(name, gram): the different pairs of neighbouring characters, edges included."""
    padded = F.concat(F.lit("\u0002"), name, F.lit("\u0003"))
    pairs = F.transform(F.sequence(F.lit(1), F.length(name) + 1), lambda i: F.substring(padded, i, F.lit(2)))
    return names.select(name, F.explode(F.array_distinct(pairs)).alias("gram"))


def _rarest(grams: DataFrame, name: str, counts: DataFrame, most: int) -> DataFrame:
    """Each name's ``most`` rarest pairs; names with fewer pairs also meet one another."""
    order = Window.partitionBy(name).orderBy("n", "gram")
    ranked = grams.join(counts, "gram").withColumn("place", F.row_number().over(order))
    few = grams.groupBy(name).agg(F.count("*").alias("n")).where(F.col("n") < most).select(name, F.lit("").alias("gram"))
    return ranked.where(F.col("place") <= most).select(name, "gram").union(few)


def similar_names(names: DataFrame, known: DataFrame, max_edits: int = 2) -> DataFrame:
    """(name, known_name, edits): every pair at most ``max_edits`` edits apart.

    ``names`` has a column ``name`` and ``known`` a column ``known_name``; repeats count once and NULL never matches. An edit
    inserts, removes or replaces one character.

    One edit changes two pairs of characters at most. So of the 2 * max_edits + 1 rarest pairs of two such
    names, in an order that both share, at least one is common; only names that meet on one are compared.
    """
    names = names.where("name IS NOT NULL").select("name").distinct()
    known = known.where("known_name IS NOT NULL").select("known_name").distinct()
    own, others = _grams(names, "name"), _grams(known, "known_name")
    counts = own.select("gram").union(others.select("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    most = 2 * max_edits + 1
    met = _rarest(own, "name", counts, most).join(_rarest(others, "known_name", counts, most), "gram")
    close = met.where(F.abs(F.length("name") - F.length("known_name")) <= max_edits).select("name", "known_name").distinct()
    return close.withColumn("edits", F.levenshtein("name", "known_name", max_edits)).where("edits >= 0")
