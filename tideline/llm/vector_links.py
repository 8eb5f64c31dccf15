"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by fast Hadamard rotations with random signs; the coordinate
that is largest then, with its sign, names the vertex of a cross-polytope next to
it.  One or more of these make a bucket.  Each vector lies in its nearest buckets
of several tables, as many as pairs at the bound need to meet almost surely.

1.  Within a bucket, 64 signs of a further rotation tell which vectors may be
    close.  Each of these is paired with one of them, the one with most others
    around it, and the pair is verified with the whole vectors.
2.  What these links connect is settled.  Vectors that share a bucket and are
    still apart are compared in a second pass.
3.  All links of a vector lie in its component, so they are counted there, and
    pairs are never written out.  A component too large for one task is cut into
    bands by the angle to its centre: whole bands link, or can't, by the triangle
    inequality, and only what lies between is compared, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import workspace
from tideline.llm.components import connected_components
from tideline.llm.key_filter import with_keys
from tideline.sources.tables import read_source

_PROBES = 3  # buckets of each table that a vector lies in
_BUCKET_ROWS = 1000  # that a bucket should hold at most, groups of near copies aside
_BLOCK_ROWS = 4096  # rows of a bucket or component that are compared at once
_LARGE_BUCKETS = 100_000  # at most, so that their table can be broadcast
_MISSED = 0.001  # share of the pairs at the bound that may meet in no table
_BAND = np.pi / 180  # width of a band of angles


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the width is a power of two."""
    width, step = x.shape[1], 1
    while step < width:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(len(x), width)
        step *= 2
    return x / np.sqrt(width)


def _rotated(x: np.ndarray, seed: int) -> np.ndarray:
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, x.shape[1]))
    for s in signs:
        x = _hadamard(x * s)
    return x


def _padded(x: np.ndarray) -> np.ndarray:
    width = max(64, 1 << (x.shape[1] - 1).bit_length())
    return np.pad(x, ((0, 0), (0, width - x.shape[1])))


def marks(x: np.ndarray) -> np.ndarray:
    """64 signs of each padded unit vector after a rotation."""
    return np.packbits(_rotated(x, 0)[:, :64] > 0, axis=1).view(np.int64).ravel()


def _reach(cosine: float) -> int:
    """Signs in which vectors of that cosine differ at most, but for one pair in a million."""
    share = np.arccos(cosine) / np.pi
    return int(64 * share + 5 * np.sqrt(64 * share * (1 - share)))


def buckets(x: np.ndarray, table: int, vertices: int) -> np.ndarray:
    """The nearest buckets of each padded unit vector in one table.

    A bucket is a sequence of ``vertices`` vertices.  Its distance is that of the
    chosen coordinates from the largest ones.
    """
    code, miss = np.full((len(x), 1), table, np.int64), np.zeros((len(x), 1))
    for k in range(vertices):
        y = _rotated(x, 1 + table * 16 + k)
        top = np.argpartition(-np.abs(y), _PROBES, axis=1)[:, :_PROBES]
        value = np.take_along_axis(y, top, 1)
        away = (np.abs(value).max(1, keepdims=True) - np.abs(value)) ** 2
        code = (code[:, :, None] * (2 * x.shape[1]) + (2 * top + (value < 0))[:, None, :]).reshape(len(x), -1)
        miss = (miss[:, :, None] + away[:, None, :]).reshape(len(x), -1)
        best = np.argsort(miss, axis=1, kind="stable")[:, :_PROBES]
        code, miss = np.take_along_axis(code, best, 1), np.take_along_axis(miss, best, 1)
    return code


@cache
def tables_needed(size: int, cosine: float, vertices: int) -> int:
    """Number of tables in which pairs of exactly that cosine meet, by trial."""
    rng = np.random.default_rng(7)
    a, b = rng.normal(size=(2, 5000, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = cosine * a + np.sqrt(1 - cosine**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    a, b, apart, tables = _padded(a), _padded(b), np.ones(len(a), bool), 0
    while apart.mean() > _MISSED and tables < 64:
        x, y = buckets(a[apart], tables, vertices), buckets(b[apart], tables, vertices)
        apart[apart] = ~(x[:, :, None] == y[:, None, :]).any((1, 2))
        tables += 1
    return tables


def _unit(column: pa.Array, size: int) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    x = x / np.abs(x).max(1, keepdims=True)  # lengths of extreme vectors would overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of each key, from rows that come sorted by ``keys``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(values[:, a])
            if held and key != last:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.concat_batches(held)


def _dealt(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def _verified(pairs: DataFrame, vectors: DataFrame, size: int, cosine: float) -> DataFrame:
    """The pairs (a, b) of nodes whose vectors have at least that cosine."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (_unit(batch.column("x"), size) * _unit(batch.column("y"), size)).sum(1) >= cosine
            yield batch.select(["a", "b"]).filter(pa.array(found))

    path = workspace.new_run_dir(pairs.sparkSession, "vector-pairs") + "/pairs"
    pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().write.parquet(path)
    pairs = pairs.sparkSession.read.parquet(path)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    some = with_keys(vectors.select("node", "vector"), ends, "node")
    both = pairs.join(some.toDF("a", "x"), "a").join(some.toDF("b", "y"), "b")
    return both.select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint")


def _filed(vectors: DataFrame, size: int, cosine: float, n: int) -> DataFrame:
    """(bucket, node, mark) for every bucket that a vector lies in."""
    width = 2 * max(64, 1 << (size - 1).bit_length())
    vertices = max(1, int(np.ceil(np.log(n * _PROBES / _BUCKET_ROWS / 2) / np.log(width))))
    tables = tables_needed(size, cosine, vertices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                x = _padded(_unit(part.column("vector"), size))
                node, mark = np.repeat(part.column("node").to_numpy(), _PROBES), np.repeat(marks(x), _PROBES)
                for table in range(tables):
                    yield pa.RecordBatch.from_pydict({"bucket": buckets(x, table, vertices).ravel(), "node": node, "mark": mark})

    return vectors.select("node", "vector").mapInArrow(run, "bucket bigint, node bigint, mark bigint")


def _close(mark: np.ndarray, at: slice, reach: int) -> np.ndarray:
    return np.bitwise_count((mark[at, None] ^ mark[None, :]).view(np.uint64)) <= reach


def _links(vectors: DataFrame, size: int, cosine: float, n: int) -> DataFrame:
    """Links (a, b) between nodes that connect all that is linked."""
    spark, reach = vectors.sparkSession, _reach(cosine)
    root = workspace.new_run_dir(spark, "vector-links")
    _filed(vectors, size, cosine, n).write.parquet(f"{root}/posts")
    posts = spark.read.parquet(f"{root}/posts")
    block = max(_BLOCK_ROWS, posts.count() // _LARGE_BUCKETS)
    large = posts.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > block)
    large = large.select("bucket", F.ceil(F.col("rows") / block).alias("parts"))
    posts = posts.join(F.broadcast(large), "bucket", "left").withColumn("part", F.coalesce(F.pmod(F.xxhash64("node", "bucket"), "parts"), F.lit(0)))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, ["bucket", "part"]):
            mark, node = run.column("mark").to_numpy(), run.column("node").to_numpy()
            steps = [slice(i, i + 512) for i in range(0, len(mark), 512)]
            around = np.concatenate([_close(mark, at, reach).sum(1) for at in steps]) - 1
            if not around.any() and run.column("parts")[0].as_py() is None:
                continue
            partner = np.arange(len(mark))
            for at in steps:
                some = np.flatnonzero(around[at]) + at.start
                weight = np.where(_close(mark, some, reach), around, -1)
                weight[np.arange(len(some)), some] = -1
                partner[some] = weight.argmax(1)
            kept = (around > 0) | run.column("parts").is_valid().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({
                "bucket": run.column("bucket").to_numpy()[kept], "node": node[kept], "mark": mark[kept], "partner": node[partner][kept]})

    found = _dealt(posts, ["bucket", "part"]).mapInArrow(pair, "bucket bigint, node bigint, mark bigint, partner bigint")
    found.write.parquet(f"{root}/near")
    near = spark.read.parquet(f"{root}/near")
    pairs = near.filter("node <> partner").select(F.col("node").alias("a"), F.col("partner").alias("b"))
    _verified(pairs, vectors, size, cosine).write.parquet(f"{root}/first")
    links = spark.read.parquet(f"{root}/first")

    # The component with most rows of a bucket isn't compared with itself.  Other
    # rows meet all blocks of it, and each other.
    settled = near.drop("partner").join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = settled.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("k"))
    mixed = sizes.groupBy("bucket").agg(F.max_by("component", F.struct("k", "component")).alias("main"), F.max("k").alias("mains"), F.sum("k").alias("all"))
    mixed = mixed.filter(F.col("all") > F.col("mains")).select(
        "bucket", "main", F.ceil(F.col("mains") / block).alias("m"), F.ceil((F.col("all") - F.col("mains")) / block).alias("o"))
    rows = settled.join(mixed, "bucket").withColumn("is_main", F.col("component") == F.col("main"))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("node"), F.when(F.col("is_main"), F.col("m")).otherwise(F.col("o"))))

    def cell(a: Column, b: Column) -> Column:
        return F.struct(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))

    of_main = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("o") - 1), lambda i: cell(i, F.col("o") + F.col("own")))
    of_other = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("o") + F.col("m") - 1), lambda i: cell(i, F.col("own")))
    rows = rows.select("bucket", "node", "mark", "component", F.explode(F.when(F.col("is_main"), of_main).otherwise(of_other)).alias("cell"))
    rows = rows.select("bucket", "node", "mark", "component", "cell.low", "cell.high")

    def cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, ["bucket", "low", "high"]):
            mark, node, component = (run.column(c).to_numpy() for c in ("mark", "node", "component"))
            for i in range(0, len(mark), 512):
                at = slice(i, i + 512)
                a, b = np.nonzero(_close(mark, at, reach) & (component[at, None] < component[None, :]))
                if len(a):
                    yield pa.RecordBatch.from_pydict({"a": node[a + i], "b": node[b]})

    more = _dealt(rows, ["bucket", "low", "high"]).mapInArrow(cross, "a bigint, b bigint")
    _verified(more, vectors, size, cosine).write.parquet(f"{root}/second")
    return links.unionByName(spark.read.parquet(f"{root}/second"))


def _in_bands(rows: DataFrame, size: int, cosine: float) -> DataFrame:
    """Rows of large components with ``sure``, the weight of the bands that they
    link to as a whole, and a copy for every block that they must be compared with."""

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = np.clip((_unit(batch.column("vector"), size) * _unit(batch.column("centre"), size)).sum(1), -1, 1)
            band = (np.arccos(away) / _BAND).astype(np.int64)
            yield batch.drop_columns(["centre"]).append_column("band", pa.array(band))

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v))
    unit = rows.select("component", F.transform("vector", lambda v: v / length).alias("u"))
    centres = unit.groupBy("component").agg(F.array(*[F.avg(F.get("u", i)) for i in range(size)]).alias("centre"))
    path = workspace.new_run_dir(rows.sparkSession, "vector-bands") + "/rows"
    schema = "component bigint, node bigint, weight bigint, vector array<double>, band bigint"
    rows.select("component", "node", "weight", F.col("vector").cast("array<double>").alias("vector")).join(centres, "component").mapInArrow(turn, schema).write.parquet(path)
    rows = rows.sparkSession.read.parquet(path)
    bands = rows.groupBy("component", "band").agg(F.sum("weight").alias("weight"), F.ceil(F.count(F.lit(1)) / _BLOCK_ROWS).alias("parts"))
    bands = bands.groupBy("component").agg(F.collect_list(F.struct("band", "weight", "parts")).alias("bands"))
    angle = float(np.arccos(cosine) / _BAND)
    rows = rows.join(bands, "component")

    def surely(b: Column) -> Column:
        return F.col("band") + b["band"] + 2 <= angle - 1e-6

    def maybe(b: Column) -> Column:
        return ~surely(b) & (F.abs(F.col("band") - b["band"]) - 1 <= angle + 1e-6)

    sure = F.aggregate(F.filter("bands", surely), F.lit(0).cast("bigint"), lambda s, b: s + b["weight"])
    parts = F.aggregate(F.filter("bands", lambda b: b["band"] == F.col("band")), F.lit(0).cast("bigint"), lambda s, b: s + b["parts"])
    own = F.col("band") * (1 << 40) + F.pmod(F.xxhash64("node"), parts)
    blocks = F.flatten(F.transform(F.filter("bands", maybe), lambda b: F.transform(F.sequence(F.lit(0).cast("bigint"), b["parts"] - 1), lambda p: b["band"] * (1 << 40) + p)))
    rows = rows.select("component", "node", "weight", "vector", sure.alias("sure"), own.alias("own"), blocks.alias("blocks"))
    copies = rows.select("component", "node", "weight", "vector", "own", F.posexplode_outer("blocks").alias("at", "other"), "sure")
    return copies.select(
        "component", F.when(F.col("other").isNotNull(), F.least("own", "other")).alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "weight",
        F.when(F.col("at") > 0, 0).otherwise(F.col("sure")).alias("sure"), "vector")


def _count_links(rows: DataFrame, size: int, cosine: float) -> DataFrame:
    """(node, links): the weight of all that each node links to in its component,
    itself included."""
    sizes = rows.groupBy("component").agg(F.count(F.lit(1)).alias("k"))
    rows = rows.join(sizes, "component")
    zero = F.lit(0).cast("bigint")
    small = rows.filter(F.col("k") <= _BLOCK_ROWS).select(
        "component", zero.alias("low"), zero.alias("high"), zero.alias("own"), "node", "weight", zero.alias("sure"), "vector")
    large = rows.filter(F.col("k") > _BLOCK_ROWS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, ["component", "low", "high"]):
            x, weight = _unit(run.column("vector"), size), run.column("weight").to_numpy()
            own, low, high = (run.column(c).to_numpy() for c in ("own", "low", "high"))
            total = run.column("sure").to_numpy().copy()
            for i in range(0, len(x), 512):
                at = slice(i, i + 512)
                other = own[None, :] == np.where(own[at] == low[at], high[at], low[at])[:, None]
                total[at] += ((x[at] @ x.T >= cosine) & other) @ weight
            yield pa.RecordBatch.from_pydict({"node": run.column("node"), "links": total})

    schema = "node bigint, links bigint"
    found = _dealt(small, ["component", "low", "high"]).mapInArrow(count, schema)
    if not large.isEmpty():
        banded = _in_bands(large, size, cosine)
        found = found.unionByName(banded.filter("low is null").select("node", F.col("sure").alias("links")))
        found = found.unionByName(_dealt(banded.filter("low is not null"), ["component", "low", "high"]).mapInArrow(count, schema))
    return found.groupBy("node").agg(F.sum("links").alias("links"))


def near_vectors(vectors: DataFrame, cosine: float = 0.95, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Link all vectors whose cosine is at least ``cosine`` (0.5 or more).

    Returns for each row its key, ``n_links`` (other rows that it links with),
    ``component_id`` (the smallest key that links reach from it, its own included)
    and ``kept`` (whether that is its own).

    A vector that is null, empty, zero, or has an entry that is null or not
    finite, links with nothing; so does one of another length than most.  Equal
    vectors are one until their links are counted.  Rows with a null key take part
    and have a null ``component_id`` if they are alone; repeated keys stay
    different rows.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    path = workspace.new_run_dir(spark, "vectors") + "/rows"
    bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) | ~F.exists("vector", lambda v: v != 0)
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(column).alias("vector"))
    rows = rows.withColumn("vector", F.when(~bad, F.col("vector")))
    hashes = F.xxhash64("vector").alias("h"), F.xxhash64(F.lit("second"), "vector").alias("g")
    rows.select(F.monotonically_increasing_id().alias("node"), "id", "vector", *hashes).write.parquet(path)
    rows = spark.read.parquet(path)
    sizes = rows.filter("vector is not null").groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    most = sizes.agg(F.max(F.struct("n", "size")).alias("most")).first().most
    if most is None:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    usable = rows.filter(F.size("vector") == most["size"])
    copies = usable.groupBy("h", "g").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("weight")).filter("weight > 1")
    copies.write.parquet(f"{path}-copies")
    copies = spark.read.parquet(f"{path}-copies")
    single = usable.join(copies, ["h", "g"], "left").filter("first is null or first = node")
    single = single.select("node", "vector", F.coalesce("weight", F.lit(1)).cast("bigint").alias("weight"))

    parts = connected_components(_links(single, most["size"], cosine, most["n"]))
    parts.write.parquet(f"{path}-parts")
    parts = spark.read.parquet(f"{path}-parts")
    linked = with_keys(single, parts, "node").join(parts, "node")
    links = _count_links(linked, most["size"], cosine)

    owners = rows.select("node", "id", "h", "g", F.col("vector").isNotNull().alias("full")).join(copies, ["h", "g"], "left")
    owners = owners.select("id", F.coalesce(F.when(F.col("full"), F.col("first")), "node").alias("node"), F.coalesce("weight", F.lit(1)).alias("weight"))
    owners = owners.join(parts, "node", "left").join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = owners.groupBy("component").agg(F.min("id").alias("component_id"))
    return owners.join(smallest, "component").select(
        F.col("id").alias(key), (F.coalesce("links", "weight") - 1).cast("bigint").alias("n_links"), "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def linked_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near duplicates among all embeddings: cosine 0.95."""
    return near_vectors(read_source(spark, source_dir, "embeddings"))
