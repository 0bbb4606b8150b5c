"""Leading principal directions of an embedding table, to double precision, and whitened vectors.

The covariance matrix is never formed.  One distributed pass over the vectors multiplies it with a
few directions at once: each task centres its vectors, then returns one small partial product.  The
Jacobi-Davidson method needs nothing else:

1. Rayleigh-Ritz in a small subspace gives approximate directions and their residuals.
2. For each direction still wanted, MINRES solves the correction equation, projected against the
   directions found so far.  The inner solvers advance together and share their passes.
3. The corrections widen the subspace.  A direction whose residual has reached double precision is
   locked; the search ends when all are.

Vectors are first put on a grid of ``1 / scale``, so that sums are exact, and each distinct one counts
once.  The driver holds a few directions and receives at most ``MAX_PARTS`` partial products a pass.

Odd rows: vectors that are null, or hold a null or a number that is not finite, are dropped, and so are
those whose length is not the table's most common one.  Equal rows each get their result.  Where the
vectors do not vary in a direction, ``whitened`` is null.  An empty table gives no rows, and other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsift.llm.text import ensure_checkpoint_dir, read_table

SCALE = 256
COMPONENTS = 4
INNER_STEPS = 4
SUBSPACE = 32
START = 16
GUARDS = 4  # directions corrected beyond those wanted, which speeds up the last of them
ROUNDS = 60
BLOCK_VECTORS = 4096
PART_BYTES = 1 << 25
MAX_PARTS = 2048

Product = Callable[[np.ndarray], np.ndarray]


def orthonormal(vectors: np.ndarray, against: np.ndarray) -> np.ndarray:
    """A basis of what the columns of ``vectors`` add to the orthonormal columns of ``against``."""
    basis = against
    for column in vectors.T:
        size = np.linalg.norm(column)
        for _ in range(3):
            column = column - basis @ (basis.T @ column)
        if size > 0 and np.linalg.norm(column) > 1e-10 * size:
            basis = np.column_stack([basis, column / np.linalg.norm(column)])
    return basis[:, against.shape[1] :]


def correct(product: Product, found: np.ndarray, values: np.ndarray, residuals: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions t of (V - value) t = -residual in the space orthogonal to ``found``.

    One MINRES solver per column; all of them take their next product from the same pass.
    """

    def project(x: np.ndarray) -> np.ndarray:
        return x - found @ (found.T @ x)

    v = project(-residuals)
    beta = np.linalg.norm(v, axis=0)
    live = beta > 0
    v = np.where(live, v / np.where(live, beta, 1), 0)
    before, right = np.zeros_like(v), beta.copy()
    beta = np.zeros_like(beta)
    cosine, sine = [np.ones_like(beta)] * 2, [np.zeros_like(beta)] * 2
    direction, older, solution = np.zeros_like(v), np.zeros_like(v), np.zeros_like(v)
    for _ in range(steps):
        image = project(product(v) - v * values)
        alpha = (v * image).sum(axis=0)
        image = image - alpha * v - beta * before
        following = np.linalg.norm(image, axis=0)
        # The new column of the tridiagonal matrix, turned by the last two rotations.
        far, near = sine[0] * beta, cosine[0] * beta
        side, corner = cosine[1] * near + sine[1] * alpha, cosine[1] * alpha - sine[1] * near
        length = np.hypot(corner, following)
        safe = np.where(length > 0, length, 1)
        cosine, sine = [cosine[1], corner / safe], [sine[1], following / safe]
        older, direction = direction, np.where(length > 0, (v - far * older - side * direction) / safe, 0)
        solution = solution + direction * (cosine[1] * right)
        right = -sine[1] * right
        before, beta = v, following
        v = np.where(following > 0, image / np.where(following > 0, following, 1), 0)
    return project(solution)


def leading_directions(product: Product, size: int, wanted: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors.

    ``product`` multiplies the matrix with the columns it is given.  The search stops when every residual
    is down to rounding error, and fails if that takes more than ``ROUNDS`` rounds.
    """
    wanted = min(wanted, size)
    basis = orthonormal(np.random.default_rng(seed).standard_normal((size, min(size, START))), np.zeros((size, 0)))
    images = product(basis)
    for _ in range(ROUNDS):
        small = basis.T @ images
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        if basis.shape[1] > min(SUBSPACE, size):
            turns = turns[:, : 3 * wanted]
            values = values[: 3 * wanted]
        basis, images = basis @ turns, images @ turns
        width = min(wanted + GUARDS, basis.shape[1])
        top = basis[:, :width]
        residuals = images[:, :width] - top * values[:width]
        limit = 64 * np.finfo(float).eps * max(abs(values[0]), np.finfo(float).tiny)
        open_ = np.linalg.norm(residuals, axis=0) > limit
        if not open_[:wanted].any() or basis.shape[1] == size:
            return values[:wanted], basis[:, :wanted] / np.linalg.norm(basis[:, :wanted], axis=0)
        added = correct(product, top, values[:width][open_], residuals[:, open_], INNER_STEPS)
        fresh = orthonormal(added, basis)
        if not fresh.shape[1]:
            fresh = orthonormal(np.random.default_rng(seed + 1).standard_normal((size, 1)), basis)
        basis, images = np.column_stack([basis, fresh]), np.column_stack([images, product(fresh)])
    raise RuntimeError(f"residuals above {limit:.1e} after {ROUNDS} rounds")


def on_grid(vector: Column, scale: int = SCALE) -> Column:
    """The vector in whole steps of ``1 / scale``, rounded down; null where it is not all finite numbers."""
    fine = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(fine, F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_VECTORS):
            block = _matrix(batch.column(0).slice(at, BLOCK_VECTORS))
            yield pa.RecordBatch.from_pydict({"vectors": [len(block)], "block": [block.tobytes()]})


class Vectors:
    """The distinct vectors of a table, stored in blocks, with exact sums and products over them."""

    def __init__(self, grid: DataFrame):
        ensure_checkpoint_dir(grid.sparkSession)
        blocks = grid.distinct().mapInArrow(_to_blocks, "vectors long, block binary").checkpoint()
        self.blocks = blocks.coalesce(MAX_PARTS)
        parts = self._pass(lambda x: np.concatenate([[len(x)], [np.einsum("ij,ij", x, x)], x.sum(axis=0)]), whole=True)
        sums = [sum(column) for column in zip(*(part.tolist() for part in parts))] or [0, 0]
        self.count, self.squares, self.sums = sums[0], sums[1], sums[2:]
        self.mean = np.array([s / self.count for s in self.sums])
        # Many passes follow, so small partitions are read together.
        parts_of_size = 8 * self.count * len(self.sums) // PART_BYTES
        self.blocks = blocks.coalesce(min(MAX_PARTS, max(parts_of_size, grid.sparkSession.sparkContext.defaultParallelism)))

    def _pass(self, partial: Callable[[np.ndarray], np.ndarray], whole: bool = False) -> list[np.ndarray]:
        """``partial`` of every block, summed within each task."""
        kind = np.int64 if whole else np.float64

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for size, block in zip(batch.column(0).to_pylist(), batch.column(1)):
                    made = partial(np.frombuffer(block.as_buffer(), np.int64).reshape(size, -1))
                    total = made if total is None else total + made
            if total is not None:
                yield pa.RecordBatch.from_pydict({"part": [total.astype(kind).tobytes()]})

        return [np.frombuffer(row.part, kind) for row in self.blocks.mapInArrow(run, "part binary").collect()]

    def product(self, directions: np.ndarray) -> np.ndarray:
        """The covariance matrix (divisor: the count) times the columns of ``directions``."""
        mean = self.mean

        def partial(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ directions)).ravel()

        return sum(self._pass(partial)).reshape(directions.shape) / self.count

    def identity_error(self, whitener: np.ndarray) -> float:
        """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
        mean, width = self.mean, whitener.shape[1]

        def partial(x: np.ndarray) -> np.ndarray:
            white = (x - mean) @ whitener
            return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

        total = sum(self._pass(partial)) / self.count
        centre, products = total[:width], total[width:].reshape(width, width)
        return float(np.abs(products - np.outer(centre, centre) - np.eye(width)).max(initial=0.0))


def whiten(table: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Project every vector on the leading principal directions, scaled to variance 1.

    ``table`` has ``vec_id`` and ``embedding``.  One row per vector and component: ``vec_id``, ``component``
    (1 varies most), ``n`` (distinct vectors), ``deviation`` (squared distance from their mean, times
    n squared, exact; null beyond 64 bits), ``whitened``, ``explained`` (share of all variance) and
    ``identity_error``.
    """
    grid = table.select("vec_id", on_grid(F.col("embedding"), scale).alias("grid")).filter("grid is not null")
    length = grid.agg(F.mode(F.size("grid"), True)).first()[0]
    key = table.schema["vec_id"].dataType.simpleString()
    if not length:
        return table.sparkSession.createDataFrame([], f"vec_id {key}, {RESULT}")
    grid = grid.filter(F.size("grid") == length)
    vectors = Vectors(grid.select("grid"))
    values, directions = leading_directions(vectors.product, length, components)
    n, sums = vectors.count, vectors.sums
    spread = (n * vectors.squares - sum(s * s for s in sums)) / n**2
    varies = values > 1e-12 * spread
    whitener = directions[:, varies] / np.sqrt(values[varies])
    error = vectors.identity_error(whitener)
    explained = (values / spread).tolist() if spread else [0.0] * len(values)
    mean, total = vectors.mean, np.array(sums, np.int64)
    width, live = len(values), int(varies.sum())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(at, BLOCK_VECTORS)
                x = _matrix(part.column(1))
                white = np.zeros((len(x), width))
                white[:, :live] = (x - mean) @ whitener
                unknown = np.tile(np.arange(width) >= live, len(x))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(np.repeat(np.arange(len(x)), width))),
                        pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                        pa.array(white.ravel(), mask=unknown),
                        pa.array(np.repeat(np.einsum("ij,ij->i", x, x), width)),
                        pa.array(np.repeat(x @ total, width)),
                    ],
                    names=["vec_id", "component", "whitened", "squares", "cross"],
                )

    # |n x - S|^2 = n^2 |x|^2 - 2 n x.S + |S|^2, in decimals, which hold every term exactly.
    def whole(number: int) -> Column:
        return F.lit(Decimal(number)).cast("decimal(38,0)")

    deviation = whole(n * n) * F.col("squares") - whole(2 * n) * F.col("cross") + whole(sum(s * s for s in sums))
    rows = grid.mapInArrow(project, f"vec_id {key}, component int, whitened double, squares long, cross long")
    return rows.select(
        "vec_id",
        "component",
        F.lit(n).cast("long").alias("n"),
        deviation.try_cast("long").alias("deviation"),
        "whitened",
        F.element_at(F.array(*map(F.lit, explained)), F.col("component")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def embedding_whitening(spark: SparkSession, tables: str) -> DataFrame:
    """The table ``embeddings`` projected on its four leading directions."""
    return whiten(read_table(spark, tables, "embeddings"))
