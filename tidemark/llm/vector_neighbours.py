"""Near duplicates among embedding vectors: cells around landmarks, compared cell by cell.

Landmarks are sampled vectors, and every vector lives in the cell of its nearest one. Two linked vectors in different
cells are both close to the border between them, so a vector also visits the cells whose border is within reach, and
each cell compares those who live there with each other and with its visitors. Half the distance of the
farthest linked vectors as reach would find every link. As only the part of that distance across the border counts,
which is small in many dimensions, the reach is shorter: see ``landmarks``. Sampled vectors are then compared
with all others, and the reach grows if their links need more. A task gets a district of several cells; districts with
very many vectors are split among tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components
from tidemark.session import stage
from tidemark.sources.tables import read_table

LEAST_COSINE = 0.95
_LEAST_CELLS, _MOST_CELLS, _CELL_ROWS = 32, 4096, 1024   # a cell has about so many vectors, within these numbers of cells
_LEAST_DISTRICTS, _DISTRICT_CELLS = 16, 16
_PART_ROWS = 32_768                # districts with more vectors than this are split
_FARTHEST = np.sqrt(2 - 2 * LEAST_COSINE) / 2            # this reach finds every link
_DEVIATIONS = 2.5                  # reach in standard deviations of the distance across a border
_AUDITED, _LEAST_RECALL, _STEP = 256, 0.999, 0.004       # the reach grows in such steps
_SLACK = 1e-4                      # single-precision cosines this near to the limit are checked again in double
_ROWS, _COSINES = 1024, 1 << 22    # vectors and cosines looked at together


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)).astype(np.float32)


def landmarks(sample: np.ndarray, cells: int) -> tuple[np.ndarray, float]:
    """At most so many of the sampled unit vectors, none linked with another, and the reach of their cells.

    A difference of two vectors that spreads over the dimensions as the vectors themselves do has a variance across
    a border of its squared length divided by the effective number of dimensions.
    """
    close, kept = sample @ sample.T >= LEAST_COSINE, np.zeros(len(sample), bool)
    for i in range(len(sample)):
        kept[i] = not (close[i, :i] & kept[:i]).any()
    centred = sample[kept] - sample[kept].mean(0)
    products = centred.T @ centred
    dimensions = np.trace(products) ** 2 / max((products ** 2).sum(), 1e-9)
    return sample[kept][:cells], _FARTHEST * min(1, _DEVIATIONS / np.sqrt(max(dimensions, 1)))


def _distances(marks: np.ndarray) -> np.ndarray:
    apart = np.sqrt(np.maximum(2 - 2 * marks @ marks.T, 0))
    np.fill_diagonal(apart, 1)
    return apart


def borders(units: np.ndarray, marks: np.ndarray, apart: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each vector, and its distance to the border of that cell with every other one."""
    cosines = units @ marks.T
    home = cosines.argmax(1)
    apart = _distances(marks) if apart is None else apart
    return home, (cosines[np.arange(len(units)), home][:, None] - cosines) / apart[home]


def _join(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Give the nodes that the links (x, y) join, and all others of their groups, the same label."""
    while True:
        apart = label[x] != label[y]
        if not apart.any():
            return
        x, y = x[apart], y[apart]
        low = np.minimum(label[x], label[y])
        np.minimum.at(label, label[x], low)
        np.minimum.at(label, label[y], low)
        while (label[label] != label).any():
            label[:] = label[label]


def _read(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float32).reshape(-1, dim)


def _by_length(batches: Iterable[pa.RecordBatch], most: int = _ROWS) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """(dimensions, rows, unit vectors) for small parts of the batches, each with vectors of one length."""
    for batch in batches:
        dims = batch["dim"].to_numpy()
        for dim in np.unique(dims):
            own = np.flatnonzero(dims == dim)
            for at in range(0, len(own), most):
                rows = batch.take(pa.array(own[at:at + most]))
                yield int(dim), rows, _unit(_read(rows["vector"], dim))


_CLASS_DDL = "vec_id long, copies long, key_a long, key_b long, dim int, vector binary"
_AUDIT_DDL = "dim int, steps int, n long"
_PLACED_DDL = ("dim int, district int, parts int, lives boolean, home int, visits array<int>, "
               "vec_id long, copies long, vector binary")
_FOUND_DDL = "vec_id long, links long, label long"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = np.diff(batch["embedding"].offsets.to_numpy())
        ends = np.append(0, np.cumsum(4 * dims)).astype(np.int32)
        values = batch["embedding"].flatten().to_numpy().astype(np.float32)
        vectors = pa.Array.from_buffers(pa.binary(), len(dims), [None, pa.py_buffer(ends), pa.py_buffer(values)])
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("vec_id", "copies", "key_a", "key_b")), pa.array(dims), vectors],
                                         ["vec_id", "copies", "key_a", "key_b", "dim", "vector"])


class _Cells:
    """The cells for vectors of one length, and sampled vectors to compare with all others.

    Cells form districts, so that a vector travels once to all the cells that it visits in one.
    """

    def __init__(self, ids: np.ndarray, sample: np.ndarray, number: int, share: float):
        self.marks, self.reach = landmarks(sample, number)
        self.district = (self.marks @ self.marks[:max(number // _DISTRICT_CELLS, _LEAST_DISTRICTS)].T).argmax(1)
        living = np.bincount(self.district[borders(sample, self.marks)[0]], minlength=self.district.max() + 1)
        self.parts = np.maximum(np.ceil(living / share / _PART_ROWS), 1).astype(np.int32)
        self.ids, self.audited = ids[-_AUDITED:], sample[-_AUDITED:]

    @cached_property
    def apart(self) -> np.ndarray:
        """Distances between the landmarks; each task computes them once, as they are too large to send."""
        return _distances(self.marks)

    def steps(self, ids: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Steps of reach that each link of these vectors with an audited one needs."""
        x, y = np.nonzero(units @ self.audited.T >= LEAST_COSINE)
        x, y = (p[ids[x] != self.ids[y]] for p in (x, y))
        (home_x, border_x), (home_y, border_y) = (borders(u, self.marks, self.apart) for u in (units[x], self.audited[y]))
        link = np.arange(len(x))
        return np.ceil(np.minimum(border_x[link, home_y], border_y[link, home_x]) / _STEP).astype(np.int32)

    def widen(self, steps: np.ndarray, links: np.ndarray) -> None:
        """Grow the reach until it finds enough of the audited links."""
        enough = np.searchsorted(np.cumsum(links), _LEAST_RECALL * links.sum())
        self.reach = max(self.reach, steps[enough] * _STEP)


def _sampled_cells(sample: pa.Table, number: int, share: float) -> dict[int, _Cells]:
    rows = sample.sort_by("vec_id").take(np.random.default_rng(0).permutation(len(sample))).combine_chunks()
    return {dim: _Cells(part["vec_id"].to_numpy(), units, number, share)
            for dim, part, units in _by_length(rows.to_batches(), len(rows))}


def _audit(cells: dict[int, _Cells]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, rows, units in _by_length(batches):
            if dim in cells:
                steps, n = np.unique(cells[dim].steps(rows["vec_id"].to_numpy(), units), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), dim, np.int32)), pa.array(steps, pa.int32()),
                                                  pa.array(n, pa.int64())], ["dim", "steps", "n"])
    return run


def _place(cells: dict[int, _Cells]):
    """A row for each district in which a vector lives or visits a cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, rows, units in _by_length(batches):
            # A length that the sample lacks is rare, so its vectors share a cell.
            own = cells.get(dim) or _Cells(np.empty(0, np.int64), np.zeros((1, dim), np.float32), 1, 1)
            home, border = borders(units, own.marks, own.apart)
            near = border <= own.reach
            near[np.arange(len(home)), home] = True
            row, cell = np.nonzero(near)
            visits = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(near.sum(1))), pa.int32()), pa.array(cell, pa.int32()))
            row, district = np.divmod(np.unique(row * len(own.parts) + own.district[cell]), len(own.parts))
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(row), dim, np.int32)), pa.array(district, pa.int32()), pa.array(own.parts[district]),
                 pa.array(own.district[home[row]] == district), pa.array(home[row], pa.int32()), visits.take(at),
                 *(rows[c].take(at) for c in ("vec_id", "copies", "vector"))],
                ["dim", "district", "parts", "lives", "home", "visits", "vec_id", "copies", "vector"])
    return run


def _compare(table: pa.Table) -> pa.Table:
    """Links in the cells of a district between those who live there, of one part, and all members of another part."""
    dim, part, other = (table[c][0].as_py() for c in ("dim", "part", "other"))
    vectors = _read(table["vector"], dim)
    ids, copies, home, own, lives = (table[c].to_numpy() for c in ("vec_id", "copies", "home", "own", "lives"))
    units, label, links = _unit(vectors), np.arange(len(ids)), np.zeros(len(ids), np.int64)
    visits = table["visits"].combine_chunks()
    row, cell = np.repeat(np.arange(len(ids)), np.diff(visits.offsets.to_numpy())), visits.flatten().to_numpy()
    visited = row * _MOST_CELLS + cell
    members = np.flatnonzero(own[row] == other)
    members = members[np.argsort(cell[members], kind="stable")]
    row, cell = row[members], cell[members]
    living = np.flatnonzero(lives & (own == part))
    living = living[np.argsort(home[living], kind="stable")]
    for here in np.unique(home[living]):
        hosts = living[slice(*np.searchsorted(home[living], (here, here + 1)))]
        guests = row[slice(*np.searchsorted(cell, (here, here + 1)))]
        step = min(_ROWS, _COSINES // len(hosts) + 1)
        for at in range(0, len(guests), step):
            cosines = (units[guests[at:at + step]] @ units[hosts].T).ravel()
            pairs = np.flatnonzero(cosines >= LEAST_COSINE - _SLACK)
            x, y = guests[at + pairs // len(hosts)], hosts[pairs % len(hosts)]
            # A pair of one cell meets twice, and so does one of two cells that visit each other: the first time counts.
            key = y * _MOST_CELLS + home[x]
            both = visited[np.minimum(np.searchsorted(visited, key), len(visited) - 1)] == key
            kept = np.where(home[x] == here, (part < other) | ((part == other) & (x < y)), (home[x] > here) | ~both)
            x, y, unsure = x[kept], y[kept], cosines[pairs[kept]] < LEAST_COSINE + _SLACK
            u, v = vectors[x[unsure]].astype(np.float64), vectors[y[unsure]].astype(np.float64)
            linked = ~unsure
            linked[unsure] = np.einsum("nd,nd->n", u, v) >= LEAST_COSINE * np.sqrt(
                np.einsum("nd,nd->n", u, u) * np.einsum("nd,nd->n", v, v))
            x, y = x[linked], y[linked]
            if len(x):
                for a, b in ((x, y), (y, x)):
                    links += np.bincount(a, copies[b], len(ids)).astype(np.int64)
                _join(label, x, y)
    found = np.flatnonzero(links)
    return pa.table({"vec_id": ids[found], "links": links[found], "label": ids[label[found]]})


def link_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for vectors with ``vec_id`` and ``embedding``.

    Two vectors link when their cosine is at least 0.95, checked in double precision; ``n_links`` counts
    the other vectors linked directly and ``component_id`` is the smallest id reachable. Vectors that
    are null, empty, zero or have a null or non-finite component link with nothing, nor do vectors of
    different lengths. Equal vectors are searched once. Rows with a null id are left out.
    """
    vectors = vectors.where("vec_id is not null").select("vec_id", "embedding")
    proper = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(proper & F.exists("embedding", lambda x: x != 0), F.lit(False))
    # Spark groups equal arrays by value, so copies of one vector never meet as pairs. Two hashes stand for the value later.
    keys = [F.xxhash64("embedding").alias("key_a"), F.xxhash64(F.lit(1), "embedding").alias("key_b")]
    classes = stage(vectors.where(usable).groupBy("embedding")
                    .agg(F.min("vec_id").cast("long").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
                    .select("*", *keys).mapInArrow(_pack, _CLASS_DDL), "vector-links")
    count = classes.count()
    number = min(max(count // _CELL_ROWS, _LEAST_CELLS), _MOST_CELLS)
    one_in = max(-(-count // _MOST_CELLS), 1)
    sample = classes.where(F.pmod(F.xxhash64("vec_id"), F.lit(one_in)) == 0).select("vec_id", "dim", "vector")
    cells = _sampled_cells(sample.limit(2 * _MOST_CELLS).toArrow(), number, 1 / one_in)
    needed = classes.mapInArrow(_audit(cells), _AUDIT_DDL).groupBy("dim", "steps").agg(F.sum("n")).orderBy("steps").collect()
    for dim in {r.dim for r in needed}:
        cells[dim].widen(*np.array([r[1:] for r in needed if r.dim == dim]).T)
    # Task (part, other) of a district compares those who live in one part with the members of the other.
    tasks = F.expr("""filter(array(if(lives, struct(own as part, every as other), null),
                                   if(not lives or every != own, struct(every as part, own as other), null)),
                             task -> task is not null)""")
    placed = (classes.mapInArrow(_place(cells), _PLACED_DDL)
              .withColumn("own", F.expr("cast(pmod(xxhash64(vec_id, 1), parts) as int)"))
              .withColumn("every", F.explode(F.expr("sequence(0, parts - 1)"))).withColumn("task", F.explode(tasks))
              .select("dim", "district", "task.*", "own", "lives", "home", "visits", "vec_id", "copies", "vector"))
    task = ["dim", "district", "part", "other"]
    found = stage(placed.repartition(max(number // _DISTRICT_CELLS, _LEAST_DISTRICTS) * 2, *task).groupBy(*task)
                  .applyInArrow(_compare, _FOUND_DDL), "vector-links")
    groups = connected_components(found.select("vec_id", "label"), "vec_id", "label")
    sums = classes.join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left") \
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left") \
        .select("key_a", "key_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("label", "vec_id").alias("component_id"))
    rows = vectors.select("vec_id", *(F.when(usable, key).alias(name) for key, name in zip(keys, ("key_a", "key_b"), strict=True)))
    out = rows.join(sums, ["key_a", "key_b"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def link_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector of the ``embeddings`` table."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
