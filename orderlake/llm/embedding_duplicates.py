"""Near-duplicate embeddings by spherical k-means cells and blocked cosine products.

Vectors of one label are dealt into cells, each around a centre, and large cells are split
again by centres of their own. A vector lives in the cell of its nearest centre. It also
visits each other cell that may hold a vector within the similarity limit: the angle to the
border between two centres bounds the angle to everything behind it. So no pair is lost at
a border. Within a cell, blocks of vectors are multiplied with each other, and each group
of linked vectors keeps one representative.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.components import components, paired_blocks
from orderlake.llm.neighbours import usable
from orderlake.session import require_checkpoint_dir

#: Cells that one cell is split into at most, and rounds of refining their centres.
FANOUT, ROUNDS = 64, 8
#: Tasks that the vectors of one cell are dealt to while they look for their next cells.
DEALS = 32
#: A cell stays whole where its vectors would visit more cells than this on average.
MOST_VISITS = 8.0


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """`vec_id`, `cell` (label and length), `code` (equal for equal vectors of a cell) and `unit`; NULL where unusable."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes, units = [], []
            for cell, vector in zip(batch["cell"], batch["vector"], strict=True):
                if cell is None:
                    codes.append(None)
                    units.append(None)
                    continue
                vector = vector / np.abs(vector).max()
                units.append((vector / np.sqrt((vector**2).sum())).tobytes())
                codes.append(hashlib.blake2b(cell.encode() + units[-1], digest_size=16).digest())
            yield pd.DataFrame({"vec_id": batch["vec_id"], "cell": batch["cell"], "code": codes, "unit": units})

    fits = usable(F.col("embedding")) & F.col("label").isNotNull()
    rows = vectors.select(
        "vec_id",
        F.when(fits, F.concat_ws("/", F.col("label").cast("string"), F.size("embedding"))).alias("cell"),
        F.when(fits, F.col("embedding").cast("array<double>")).alias("vector"),
    )
    return rows.mapInPandas(measure, "vec_id long, cell string, code binary, unit binary")


def visits(x: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centre, and which other cells may hold a vector whose angle to it has a sine of `reach` or less."""
    near = x @ centres.T
    home = near.argmax(1)
    between = np.sqrt(np.maximum(2 - 2 * (centres @ centres.T), 0))
    gap = near[np.arange(len(x)), home][:, None] - near
    meets = gap <= reach * between[home] + 1e-9
    meets[np.arange(len(x)), home] = False
    return home, meets


def _one_way(home: np.ndarray, cells: int) -> np.ndarray:
    """Of two cells, the one whose vectors visit the other; every cell has about as many hosts as guests."""
    ahead = (home[:, None] - np.arange(cells)) % cells
    return (2 * ahead < cells) | ((2 * ahead == cells) & (home[:, None] > np.arange(cells)))


def fit_centres(x: np.ndarray, cells: int, similarity: float) -> np.ndarray:
    """Spherical k-means: start from rows far apart, then move each centre to the mean direction of its rows.

    Returns a single centre where splitting would send most rows to many cells.
    """
    whole = x[:1]
    chosen, like = [0], x @ x[0]
    while len(chosen) < cells and like.min() < similarity:
        chosen.append(int(like.argmin()))
        like = np.maximum(like, x @ x[chosen[-1]])
    centres = x[chosen]
    for _ in range(ROUNDS):
        home = (x @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, x)
        size = np.sqrt((sums**2).sum(1))
        centres = np.where(size[:, None] > 1e-9, sums / np.maximum(size, 1e-9)[:, None], centres)
    home, meets = visits(x, centres, math.sqrt(1 - similarity**2))
    return centres if (meets & _one_way(home, len(centres))).sum(1).mean() <= MOST_VISITS else whole


def split_cells(rows: DataFrame, similarity: float, cell_rows: int) -> DataFrame:
    """Deal the rows of every cell larger than `cell_rows` into cells around centres fitted on a sample of it.

    `rows` has `cell`, `id`, `copies`, `unit` and `guest`. A sample holds 4 * `cell_rows` rows at
    most. The centres travel to the tasks as rows ahead of the cell's own.
    """
    reach = math.sqrt(1 - similarity**2)
    by_hash = F.row_number().over(Window.partitionBy("cell").orderBy(F.xxhash64("id"), "id"))
    sample = rows.where("NOT guest").select("cell", "unit", by_hash.alias("n")).where(F.col("n") <= 4 * cell_rows)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        x = np.frombuffer(b"".join(group["unit"])).reshape(len(group), -1)
        wanted = -(-len(x) // cell_rows) if len(x) < 4 * cell_rows else FANOUT
        centres = fit_centres(x, wanted, similarity) if wanted > 1 else x[:1]
        return pd.DataFrame({"cell": group["cell"][:1], "centres": [centres.tobytes()]})

    centres = sample.groupBy("cell").applyInPandas(fit, "cell string, centres binary")
    deals = F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1)))
    dealt = centres.select("cell", deals.alias("deal"), "centres").unionByName(
        rows.withColumn("deal", F.pmod(F.xxhash64("id"), F.lit(DEALS)).cast("int")), allowMissingColumns=True
    )

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = b""
        for batch in batches:
            for (cell, _), part in batch.groupby(["cell", "deal"], sort=False):
                if part["centres"].iloc[0] is not None:
                    held = part["centres"].iloc[0]
                    part = part.iloc[1:]
                if not len(part):
                    continue
                x = np.frombuffer(b"".join(part["unit"])).reshape(len(part), -1)
                around = np.frombuffer(held).reshape(-1, x.shape[1])
                home, meets = visits(x, around, reach)
                guest = part["guest"].to_numpy(bool)
                meets &= guest[:, None] | _one_way(home, len(around))
                row, other = np.nonzero(meets)
                row, into = np.concatenate((np.arange(len(x)), row)), np.concatenate((home, other))
                out = part.iloc[row][["id", "copies", "unit"]]
                lives = (np.arange(len(row)) < len(x)) & ~guest[row]
                yield out.assign(cell=[f"{cell}/{i}" for i in into], guest=~lives)

    return (
        dealt.repartition("cell", "deal")
        .sortWithinPartitions("cell", "deal", F.col("centres").isNull())
        .mapInPandas(assign, "cell string, id long, copies long, unit binary, guest boolean")
    )


def _groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it can reach."""
    first = np.full(len(linked), -1)
    for i in range(len(linked)):
        if first[i] < 0:
            edge = np.array([i])
            while len(edge):
                first[edge] = i
                edge = np.flatnonzero(linked[edge].any(0) & (first < 0))
    return first


def linked_vectors(rows: DataFrame, similarity: float, block_rows: int) -> DataFrame:
    """`id`, `n` (copies linked with it, found in one pair of blocks) and `head`, which it is connected with there."""

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("id", ignore_index=True)
        x = np.frombuffer(b"".join(cell["unit"])).reshape(len(cell), -1)
        guest, block, ids = cell["guest"].to_numpy(), cell["block"].to_numpy(), cell["id"].to_numpy()
        linked = x @ x.T >= similarity
        np.fill_diagonal(linked, False)
        linked &= ~(guest[:, None] & guest)
        if cell["first"].iloc[0] != cell["second"].iloc[0]:
            linked &= block[:, None] != block
        some = np.flatnonzero(linked.any(1))
        linked = linked[np.ix_(some, some)]
        counts = linked.astype(np.float64) @ cell["copies"].to_numpy(np.float64)[some]
        heads = ids[some][_groups(linked)]
        return pd.DataFrame({"id": ids[some], "n": counts.astype(np.int64), "head": heads})

    return (
        paired_blocks(rows, "cell", "id", block_rows)
        .groupBy("cell", "first", "second")
        .applyInPandas(compare, "id long, n long, head long")
    )


def near_duplicates(
    vectors: DataFrame, similarity: float = 0.98, cell_rows: int = 1024, block_rows: int = 1024
) -> DataFrame:
    """Groups of vectors of one label, linked where their cosine is `similarity` or more.

    `vectors` needs `vec_id`, `embedding` and `label`; other columns are ignored. Returns one row
    for each: vec_id, n_links (other vectors linked directly), component_id (the smallest
    vec_id that links lead to) and kept (whether it is that one). Vectors that are missing, zero
    or hold missing or non-finite numbers, and those without a label, have no links; nor do
    vectors of different lengths. Equal vectors are compared once and count as often as they
    occur. Every link is found: cells are only a way to skip pairs that can't be linked.
    """
    require_checkpoint_dir(vectors.sparkSession)
    measured = unit_vectors(vectors)
    classes = measured.where("code IS NOT NULL").groupBy("code").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("cell").alias("cell"), F.first("unit").alias("unit")
    )
    classes = classes.checkpoint()
    rows = classes.select("cell", "id", "copies", "unit", F.lit(False).alias("guest"))
    largest = rows.groupBy("cell").count().agg(F.max("count")).first()[0] or 0
    while largest > cell_rows:
        rows = split_cells(rows, similarity, cell_rows).checkpoint()
        largest //= FANOUT

    found = linked_vectors(rows, similarity, block_rows).checkpoint()
    groups = components(found.select("id", "head")).withColumnRenamed("node", "id")
    totals = found.groupBy("id").agg(F.sum("n").alias("n"))
    named = classes.select("code", "id", "copies").join(totals, "id", "left").join(groups, "id", "left").select(
        "code",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    component = F.coalesce("component_id", "vec_id")
    return (
        measured.select("vec_id", "code")
        .join(named, "code", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            (F.col("vec_id") == component).alias("kept"),
        )
    )
