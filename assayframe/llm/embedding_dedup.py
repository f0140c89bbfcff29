"""Near-duplicate vectors: spherical k-means cells, blocked cosine products within cells.

Vectors of one label are near duplicates if their cosine reaches a threshold.  A
vector belongs to the cell of its nearest centroid and also visits every cell of a
lower number in which a partner can live: if two unit vectors are at most ``d``
apart, neither lies further than ``d`` beyond the plane between their cells.  So
no link is lost at cell borders, and each is found once.

Equal vectors form a class that takes part once.  A cell is compared in blocks of
bounded size, whose tasks return link counts and joining links instead of pairs.

Defined cases: vectors that are NULL, empty, all zero or hold NULL or non-finite
components, and vectors without label, link with nothing and are kept; vectors of
different length do not meet; rows that share an id are one vector if they are
equal; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.llm.components import connected_components
from assayframe.llm.vectors import is_finite

#: The centroids are fitted on at most this many vectors; all vectors are assigned and compared.
SAMPLE = 20_000
MOST_CELLS = 1024
CELL_ROWS = 4096
BLOCK = 1024


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, cells: int, turns: int = 10, seed: int = 11) -> np.ndarray:
    """Unit centroids of unit rows, by cosine; a cell that runs empty keeps its centroid."""
    centroids = rows[np.random.default_rng(seed).permutation(len(rows))[:cells]]
    for _ in range(turns):
        nearest = (rows @ centroids.T).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centroids)
    return centroids


def cells_of(rows: np.ndarray, centroids: np.ndarray, reach: float) -> list[np.ndarray]:
    """Each row's own cell, then the lower cells that it visits."""
    cosines = rows @ centroids.T
    home = cosines.argmax(1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centroids @ centroids.T))
    near = cosines - cosines[np.arange(len(rows)), home][:, None] >= -reach * apart[home]
    near &= np.arange(len(centroids)) < home[:, None]
    return [np.append(h, np.flatnonzero(n)) for h, n in zip(home, near, strict=True)]


def compare_blocks(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Link counts and joining links of one pair of blocks.

    Rows ``(id, links, other)``: ``links`` vectors are linked with ``id``; ``other``
    is NULL or a class linked with it.  Two visitors of a cell meet elsewhere.
    """
    left = rows[rows["own"] == rows["low"]].reset_index(drop=True)
    same = rows["low"].iat[0] == rows["high"].iat[0]
    right = left if same else rows[rows["own"] == rows["high"]].reset_index(drop=True)
    if left.empty or right.empty:
        return pd.DataFrame({"id": [], "links": [], "other": []}, dtype="Int64")
    linked = unit_rows(left["vector"]) @ unit_rows(right["vector"]).T >= threshold
    linked &= left["home"].to_numpy()[:, None] | right["home"].to_numpy()
    if same:
        np.fill_diagonal(linked, False)
    counts = [pd.DataFrame({"id": left["id"], "links": linked @ right["copies"].to_numpy()})]
    if not same:
        counts.append(pd.DataFrame({"id": right["id"], "links": left["copies"].to_numpy() @ linked}))
    counts = pd.concat(counts)
    counts["other"] = pd.NA
    ids = np.concatenate([left["id"], right["id"]])
    group = np.arange(len(ids)) if not same else np.tile(np.arange(len(left)), 2)
    joins = []
    for row in np.flatnonzero(linked.any(1)):
        partners = np.flatnonzero(linked[row]) + len(left)
        groups, firsts = np.unique(group[partners], return_index=True)
        new = groups != group[row]
        if new.any():
            joins += [(ids[row], 0, other) for other in ids[partners[firsts[new]]]]
            group[np.isin(group, groups)] = group[row]
    return pd.concat([counts[counts["links"] > 0], pd.DataFrame(joins, columns=["id", "links", "other"])]).astype("Int64")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, block: int = BLOCK) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row of ``vectors(id, vector, label)``.

    ``component_id`` is the smallest id reachable by links; that vector is kept.
    """
    comparable = is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    key = F.when(comparable, F.struct("label", F.xxhash64("vector").alias("h"), F.xxhash64(F.lit(1), "vector").alias("g")))
    keyed = vectors.select("id", "vector", key.alias("key"))
    classes = (keyed.filter("key is not null").groupBy("key")
               .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
               .withColumn("width", F.size("vector")).checkpoint())
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-9
    sample = classes.orderBy(F.xxhash64("id", F.lit(7))).limit(SAMPLE).select("width", "vector").toPandas()
    wanted = min(MOST_CELLS, -(-classes.count() // CELL_ROWS))
    centroids = {width: spherical_kmeans(unit_rows(rows["vector"]), wanted) for width, rows in sample.groupby("width")}

    @F.pandas_udf("array<int>")
    def cells(column: pd.Series) -> pd.Series:
        found = [[0]] * len(column)  # a length unknown to the sample has one cell
        for width, rows in column.groupby(column.map(len).to_numpy()):
            if width in centroids:
                for row, own in zip(rows.index, cells_of(unit_rows(rows), centroids[width], reach), strict=True):
                    found[row] = own.tolist()
        return pd.Series(found)

    place = ["label", "width", "cell"]
    placed = (classes.select("id", "copies", "vector", "width", "key.label", F.posexplode(cells("vector")).alias("visit", "cell"))
              .withColumn("home", F.col("visit") == 0).checkpoint())
    sizes = placed.groupBy(*place).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    met = (placed.join(sizes, place).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
           .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select(*place, F.least("own", "_other").alias("low"), F.greatest("own", "_other").alias("high"),
                   "own", "id", "copies", "vector", "home"))
    found = (met.groupBy(*place, "low", "high")
             .applyInPandas(lambda rows: compare_blocks(rows, threshold), "id long, links long, other long").checkpoint())
    components = connected_components(found.filter("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    by_key = (classes.select("key", "id", "copies").join(links, "id", "left").join(components, "id", "left")
              .select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return (keyed.select("id", "key").join(by_key, "key", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("id")))
