"""Searches over embeddings: near-duplicates by binary codes, nearest neighbours by posting lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.llm.components import by_part, components

#: Vectors that rotations and centroids are learnt from, at most; all are searched.
SAMPLE = 20_000
#: Rows of one bucket or list that a task compares with as many others at once.
BLOCK_ROWS = 2048
TABLE_BITS, MOST_BITS = 8, 64
#: Centroids, links of each in the graph, lists kept in a search at first, and lists that a vector may lie in.
CENTROIDS, NEIGHBOURS, BEAM, COPIES = 1024, 12, 48, 4
#: Rows that the lists opened for a query hold for each neighbour wanted, at least; a vector may be among them COPIES times.
CANDIDATES = 10
RECALL = 0.97


def usable(column: str):
    """Not null, finite in all components, and not zero."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(column, number) & F.exists(column, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def learning_sample(rows: DataFrame, most: int) -> np.ndarray:
    """At most ``most`` vectors of the commonest dimension, chosen by a hash; rows of ``rows`` (id, vector)."""
    found = [row[0] for row in rows.orderBy(F.xxhash64("id"), "id").limit(most).select("vector").collect()]
    sizes = np.bincount([len(v) for v in found]) if found else [0]
    return np.array([v for v in found if len(v) == int(np.argmax(sizes))], np.float64)


def quantiser(sample: np.ndarray, steps: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Mean, and the projection whose signs are the code: principal directions, rotated by iterative quantisation
    so that the projected vectors lie close to the corners of a cube and the bits are balanced."""
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    mean = sample.mean(axis=0)
    _, directions = np.linalg.eigh(np.cov((sample - mean).T) if len(sample) > 1 else np.eye(len(mean)))
    directions = directions.reshape(len(mean), -1)[:, ::-1][:, :MOST_BITS]
    projected = (sample - mean) @ directions
    rotation = np.linalg.qr(np.random.default_rng(3).normal(size=(directions.shape[1],) * 2))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.where(projected @ rotation > 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    return mean, directions @ rotation


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, sample: int = SAMPLE) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per row of ``vectors`` (vec_id, embedding, label, any others).

    Links vectors of one label, not null, whose cosine is ``threshold`` or more.  Candidates share one of the eight-bit
    parts of their codes, each part being the key of a hash table; the cosine of the original vectors decides.  A null
    or zero vector, one with null or non-finite components, or one of another dimension than most, has no links.

    Equal vectors are compared once.  A bucket is cut into blocks that meet in pairs, so no task holds all of it.
    Buckets grow with the rows of a label: a pair that tasks compare costs nanoseconds and is never written."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.withColumn("vector", F.when(usable("vector") & F.col("label").isNotNull(), F.col("vector")))
    texts = rows.where("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    known = learning_sample(texts, sample)
    if not len(known):
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    mean, projection = quantiser(known)
    dimension = len(mean)

    def code(batches):
        for batch in batches:
            x = matrix(batch.column("vector"))
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            codes = np.packbits((x - mean) @ projection > 0, axis=1)
            table = np.tile(np.arange(codes.shape[1], dtype=np.int32), len(x))
            rows = np.repeat(np.arange(len(x)), codes.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), batch.column("label").take(pa.array(rows)), pa.array(table), pa.array(codes.ravel().astype(np.int32))], ["id", "label", "table", "code"])

    fitting = texts.where(F.size("vector") == dimension)
    places = fitting.select("id", "label", "vector").mapInArrow(code, "id long, label string, table int, code int")
    places = places.withColumn("cluster", F.xxhash64("label", "table", "code")).checkpoint()
    blocks = places.groupBy("cluster").agg(F.count("*").alias("n")).where("n > 1").select("cluster", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    parts = places.join(blocks, "cluster").select("id", "cluster", "table", own.alias("block"), F.explode(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.least(k, own) * F.col("blocks") + F.greatest(k, own))).alias("part"))

    def compare(batches):
        for part in by_part(batches):
            x = matrix(part.column("vector"))
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            ids, block, copies = (part.column(c).to_numpy() for c in ("id", "block", "copies"))
            table, codes = part.column("table")[0].as_py(), np.packbits((x - mean) @ projection > 0, axis=1)
            linked = x @ x.T >= threshold
            np.fill_diagonal(linked, False)
            label = np.unique(part.column("label").to_numpy(zero_copy_only=False), return_inverse=True)[1]
            linked &= label[:, None] == label
            if (block != block[0]).any():  # pairs inside a block are counted where it meets itself
                linked &= block[:, None] != block
            for earlier in range(table):  # pairs that share an earlier table are counted there
                linked &= codes[:, earlier, None] != codes[:, earlier]
            low = ids.copy()
            some = linked.any(axis=1)
            while some.any():
                least = np.minimum(low, np.where(linked, low, low.max()).min(axis=1))
                if (least == low).all():
                    break
                low = least
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(low[some]), pa.array((linked @ copies)[some])], ["a", "b", "links"])

    found = parts.join(fitting, "id").repartition("cluster", "part").sortWithinPartitions("cluster", "part").mapInArrow(compare, "a long, b long, links long").checkpoint()
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = components(found).withColumnRenamed("node", "id")
    known = texts.join(links, "id", "left").join(groups, "id", "left").select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.join(known, ["label", "vector"], "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
                                                             ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


class Lists:
    """Centroids of posting lists in a graph, and the ratios of distances that decide which lists count."""

    def __init__(self, sample: np.ndarray, count: int, neighbours: int, beam: int):
        draw = np.random.default_rng(5)
        self.centroids = sample[draw.permutation(len(sample))[:count]].copy()
        for _ in range(12):
            nearest = np.argmin(self._distances(sample, self.centroids), axis=1)
            sizes = np.bincount(nearest, minlength=len(self.centroids))
            sums = np.zeros_like(self.centroids)
            np.add.at(sums, nearest, sample)
            # An empty list takes a vector of the largest ones, which balances the lists.
            large = np.flatnonzero(sizes[nearest] > 2 * len(sample) / len(self.centroids))
            self.centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], sample[draw.choice(large if len(large) else len(sample), len(sizes))])
        near = np.argsort(self._distances(self.centroids, self.centroids), axis=1)[:, 1:neighbours + 1]
        far = draw.integers(0, len(self.centroids), (len(self.centroids), 4))  # a few long links join all regions
        self.graph = np.concatenate((near, far), axis=1)
        self.beam = min(beam, len(self.centroids))
        self.copy_ratio, self.search_ratio = 1.15, 1.0
        self.sizes = np.zeros(len(self.centroids), np.int64)

    @staticmethod
    def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * x @ y.T, 0))

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The closest lists found by walking the graph from spread-out entries, nearest first, and their distances."""
        count = len(self.centroids)
        if count <= 4 * self.beam:
            return self._all(x, self.beam)
        at = np.tile(np.linspace(0, count - 1, self.beam).astype(int), (len(x), 1))
        far = self._pairs(x, at)
        while True:
            new = np.sort(np.concatenate((at, self.graph[at[:, :self.beam]].reshape(len(x), -1)), axis=1), axis=1)
            gaps = self._pairs(x, new)
            gaps[:, 1:][new[:, 1:] == new[:, :-1]] = np.inf
            order = np.argsort(gaps, axis=1)[:, :self.beam]
            at, last, far = np.take_along_axis(new, order, axis=1), far, np.take_along_axis(gaps, order, axis=1)
            if np.array_equal(np.sort(last, axis=1), far):
                return at, far

    def _all(self, x: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        far = self._distances(x, self.centroids)
        at = np.argsort(far, axis=1, kind="stable")[:, :most]
        return at, np.take_along_axis(far, at, axis=1)

    def _pairs(self, x: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.take_along_axis(self._distances(x, self.centroids), at, axis=1) if len(self.centroids) <= 4 * at.shape[1] else np.linalg.norm(self.centroids[at] - x[:, None], axis=2)

    def chosen(self, x: np.ndarray, ratio: float, most: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Rows and their lists: those up to ``ratio`` times as far as the nearest one, of the ``most`` nearest, and further ones until they hold ``least`` rows."""
        rows, lists = [], []

        def take(numbers, at, far):
            near = far <= far[:, :1] * ratio + 1e-12 if np.isfinite(ratio) else np.ones(far.shape, bool)
            near[:, most:] = False
            before = np.cumsum(self.sizes[at], axis=1) - self.sizes[at]
            row, place = np.nonzero(near | (before < least))
            rows.append(numbers[row])
            lists.append(at[row, place])

        for k in range(0, len(x), 256):
            some = x[k:k + 256]
            at, far = self.nearest(some)
            short = self.sizes[at].sum(axis=1) < least
            take(np.flatnonzero(~short) + k, at[~short], far[~short])
            if short.any():
                take(np.flatnonzero(short) + k, *self._all(some[short], len(self.centroids)))
        return np.concatenate(rows or [np.zeros(0, int)]), np.concatenate(lists or [np.zeros(0, int)])

    def tune(self, sample: np.ndarray, lift, k: int, recall: float) -> None:
        """Take the least search ratio that finds ``recall`` of the true ``k`` nearest of trial queries in the sample.

        If none does, twice as many lists are kept in a search, up to all of them."""
        trial = sample[:: max(1, len(sample) // 300)][:300]
        truth = np.argsort(-(trial @ sample[:, :].T), axis=1)[:, :k + 1]
        rows, lists = self.chosen(lift(sample, False), self.copy_ratio, COPIES)
        holds = np.zeros((len(sample), len(self.centroids)), bool)
        holds[rows, lists] = True
        while True:
            for ratio in (1.05, 1.1, 1.15, 1.2, 1.25, 1.3, 1.4, 1.5, 1.7, 2.0, np.inf):
                self.search_ratio = ratio
                rows, lists = self.chosen(lift(trial, True), ratio, self.beam)
                opened = np.zeros((len(trial), len(self.centroids)), bool)
                opened[rows, lists] = True
                if np.mean([(holds[t] & o).any(axis=1).mean() for t, o in zip(truth, opened)]) >= recall:
                    return
            if self.beam == len(self.centroids):
                return
            self.beam = min(2 * self.beam, len(self.centroids))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, sample: int = SAMPLE) -> DataFrame:
    """(query_id, rank, vec_id, score): for each of ``queries`` the ``k`` vectors of largest inner product, its own id left out.

    Both tables have vec_id and embedding.  Vectors lie in the posting lists of their nearest centroids, boundary
    vectors in several; a query opens the lists whose distance is within a ratio of the nearest, tuned on the sample,
    and further ones until they hold well over ``k`` vectors, so that each query gets ``k`` if there are as many.
    An added coordinate turns the largest inner product into the least distance.  Ties go to the smaller vec_id.
    Null or zero vectors, those with null or non-finite components, or of another dimension than most take no part."""
    plain = lambda frame: frame.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector")).where(F.col("id").isNotNull() & usable("vector"))
    rows, asked = plain(vectors), plain(queries)
    known = learning_sample(rows, sample)
    result = "query_id long, rank int, vec_id long, score double"
    if not len(known):
        return vectors.sparkSession.createDataFrame([], result)
    dimension = known.shape[1]
    rows, asked = rows.where(F.size("vector") == dimension), asked.where(F.size("vector") == dimension)
    longest, count = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)), F.count("*")).first()

    def lift(x, query):
        # Queries are scaled to the common length, which changes no ranking.
        squares = (x * x).sum(axis=1)
        return np.column_stack((x * np.sqrt(longest / squares)[:, None], np.zeros(len(x)))) if query else np.column_stack((x, np.sqrt(np.maximum(longest - squares, 0))))

    lists = Lists(lift(known, False), int(min(CENTROIDS, max(1, count // 200), len(known))), NEIGHBOURS, BEAM)
    lists.tune(known, lift, k, RECALL)
    spark = vectors.sparkSession

    def place(query):
        shared = spark.sparkContext.broadcast(lists)
        least = CANDIDATES * k if query else 0

        def run(batches):
            own = shared.value
            for batch in batches:
                if batch.num_rows:
                    row, at = own.chosen(lift(matrix(batch.column("vector")), query), *((own.search_ratio, own.beam, least) if query else (own.copy_ratio, COPIES)))
                    yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)), batch.column("vector").take(pa.array(row)), pa.array(at.astype(np.int64))], ["id", "vector", "cluster"])
        return run

    kind = "id long, vector array<double>, cluster long"
    held = rows.mapInArrow(place(False), kind)
    # One count per list and side: at most twice the number of centroids.
    counts = held.groupBy("cluster").agg(F.count("*").alias("n")).checkpoint()
    for row in counts.collect():
        lists.sizes[row.cluster] = row.n
    open_ = asked.mapInArrow(place(True), kind)
    sizes = {c: F.broadcast(frame.select("cluster", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias(c))) for c, frame in (("held", counts), ("asked", open_.groupBy("cluster").agg(F.count("*").alias("n"))))}
    block = lambda c: F.pmod(F.xxhash64("id"), F.col(c)).cast("int")
    both = [frame.join(sizes["held"], "cluster").join(sizes["asked"], "cluster") for frame in (held, open_)]
    held = both[0].select("id", "vector", "cluster", F.lit(False).alias("query"), F.explode(F.sequence(F.lit(0), F.col("asked") - 1)).alias("q"), block("held").alias("b"), "asked")
    open_ = both[1].select("id", "vector", "cluster", F.lit(True).alias("query"), block("asked").alias("q"), F.explode(F.sequence(F.lit(0), F.col("held") - 1)).alias("b"), "asked")
    parts = held.unionByName(open_).select("id", "vector", "cluster", "query", (F.col("b") * F.col("asked") + F.col("q")).alias("part"))

    def compare(batches):
        for part in by_part(batches):
            query = part.column("query").to_numpy()
            ids, x = part.column("id").to_numpy(), matrix(part.column("vector"))
            order = np.flatnonzero(~query)[np.argsort(ids[~query], kind="stable")]
            if not query.any() or not len(order):
                continue
            scores = x[query] @ x[order].T
            scores[ids[query][:, None] == ids[order]] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            score = np.take_along_axis(scores, best, axis=1).ravel()
            some = score > -np.inf
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids[query], best.shape[1])[some]), pa.array(ids[order][best].ravel()[some]), pa.array(score[some])], ["query_id", "vec_id", "score"])

    found = parts.repartition("cluster", "part").sortWithinPartitions("cluster", "part").mapInArrow(compare, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def near_duplicate_embeddings(spark, base: str) -> DataFrame:
    """Near-duplicate groups of the table ``embeddings`` within each label."""
    return near_duplicate_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))


def nearest_embeddings(spark, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one of the table ``embeddings``."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
