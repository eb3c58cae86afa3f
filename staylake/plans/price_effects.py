"""What capacity, room type and superhost status are worth in nightly price."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.text import trim_spaces

# A sum of squares, or a direction, below this share of the largest counts as zero.
TOLERANCE = 1e-9


def _solve(terms: list[str], moments: np.ndarray, scale: np.ndarray) -> dict[str, float | None]:
    """Least-squares coefficients from centred cross products, whose last row and column are the outcome's.

    A term gets None if other coefficients could make up for any change of it.
    """
    scale = np.sqrt(np.where(scale > 0, scale, 1))
    x = moments[:-1, :-1] / np.outer(scale, scale)
    values, vectors = np.linalg.eigh(x)
    firm = values > TOLERANCE * max(1, len(terms))
    found = vectors[:, firm] @ ((vectors[:, firm].T @ (moments[:-1, -1] / scale)) / values[firm]) / scale
    loose = (vectors[:, ~firm] ** 2).sum(axis=1) > TOLERANCE
    return {t: None if unknown else float(v) for t, v, unknown in zip(terms, found, loose)}


def listing_price_effects(latest: DataFrame) -> DataFrame:
    """Effects on ln(price), with month and neighbourhood held equal; one row per term.

    Ordinary least squares over all listing-months with a price above 0. Rows
    are first summed per combination of their values. Spark then centres all
    cross products within neighbourhoods, which takes the neighbourhoods'
    effects out, however many they are. What is left to solve has one row per
    month, room type, capacity and superhost status.
    """
    area = F.upper(trim_spaces("listing_neighbourhood")).alias("area")
    known = latest.where("price > 0").dropna(subset=["listing_neighbourhood", "room_type", "accommodates", "host_is_superhost"])
    keys = ["area", "month_year", "room_type", "accommodates", "host_is_superhost"]
    cells = known.select(area, *keys[1:], F.ln(F.col("price").cast("double")).alias("y")).groupBy(*keys).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.avg("y").alias("y")
    )
    term = lambda name, value: F.struct(name.alias("term"), value.cast("double").alias("value"))
    terms = F.array(
        term(F.concat(F.lit("month="), F.col("month_year").cast("string")), F.lit(1)),
        term(F.concat(F.lit("room_type="), F.col("room_type")), F.lit(1)),
        term(F.lit("accommodates"), F.col("accommodates")),
        term(F.lit("superhost"), F.col("host_is_superhost").cast("int")),
        term(F.lit("y"), F.col("y")),
    )
    one = cells.select("area", "n", terms.alias("terms"), F.inline(terms).alias("a", "va"))
    pairs = one.select("area", "n", "a", "va", F.inline("terms").alias("b", "vb"))
    squares = pairs.groupBy("area", "a", "b").agg(F.sum(F.expr("n * va * vb")).alias("ab"))
    sums = one.groupBy("area", "a").agg(F.sum(F.expr("n * va")).alias("s"))
    sizes = cells.groupBy("area").agg(F.sum("n").alias("size"))
    # Pairs of an area's terms: at most the square of months and room types, whatever the rows.
    means = sums.join(sums.select("area", F.col("a").alias("b"), F.col("s").alias("t")), "area").join(sizes, "area")
    centred = squares.select("a", "b", "ab", F.lit(0.0).alias("mean")).union(means.select("a", "b", F.lit(0.0), F.expr("s * t / size")))
    moments = {(r.a, r.b): (r.ab, r.mean) for r in centred.groupBy("a", "b").agg(F.sum("ab").alias("ab"), F.sum("mean").alias("mean")).collect()}

    rooms = sorted({a for a, _ in moments if a.startswith("room_type=")}, key=lambda a: a.encode())[1:]
    months = sorted({a for a, _ in moments if a.startswith("month=")})[1:]
    asked = ["accommodates", "superhost", *rooms]
    names = [*asked, *months, "y"]
    table = np.array([[moments.get((a, b), (0.0, 0.0)) for b in names] for a in names])
    found = _solve(names[:-1], table[..., 0] - table[..., 1], table[..., 0].diagonal()[:-1])
    rows = [(t, found[t]) for t in asked]
    effects = latest.sparkSession.createDataFrame(rows, "term string, coefficient double")
    return effects.withColumn("price_effect_pct", 100 * (F.exp("coefficient") - 1))
