"""Customer segmentation: RFM values, scaled features, K-means, silhouette, PCA.

Per-customer aggregates are two-level (customer × invoice, then customer), so
map-side partial aggregation absorbs a wholesale customer that holds a large
share of all lines. Global scalars (anchor dates, means, deviations) are
one-row aggregates joined back with a broadcast of exactly one row.

K-means and silhouette are the only places where Python runs in tasks: the
numeric kernels are NumPy inside ``mapInPandas`` over bounded blocks of
customers, while Spark partitions, shuffles and aggregates
the work. The driver only holds centroids (k × 3 numbers per start).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import exact_sum
from ledgerlens.session import Workspace, cut_lineage

FEATURES = ["ScaledRecency", "ScaledFrequency", "ScaledMonetary"]


def customer_totals(lines: DataFrame) -> DataFrame:
    """Per customer: invoices, exact net amount, latest invoice start."""
    per_invoice = lines.groupBy("CustomerID", "InvoiceNo").agg(
        F.sum(F.col("TotalAmount").cast("decimal(28,4)")).alias("_amount"),
        F.min("InvoiceDate").alias("_start"),
        F.max("InvoiceDate").alias("_last"),
    )
    return per_invoice.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("Frequency"),
        F.sum("_amount").cast("double").alias("Monetary"),
        F.max("_start").alias("LastPurchase"),
        F.max("_last").alias("_last"),
    )


def sale_rfm(identified: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer over identified sales.

    Recency counts days from the customer's latest sale date to one day after
    the latest sale date of all customers, so it is at least 1.
    """
    # Materialised once: both the rows and their anchor date read it.
    per_customer = cut_lineage(customer_totals(identified))
    anchor = per_customer.agg(F.date_add(F.to_date(F.max("_last")), 1).alias("_anchor"))
    return per_customer.crossJoin(F.broadcast(anchor)).select(
        "CustomerID",
        F.datediff("_anchor", F.to_date("_last")).cast("int").alias("Recency"),
        F.col("Frequency").cast("bigint"),
        "Monetary",
    )


def net_rfm(clean: DataFrame) -> DataFrame:
    """RFM of identified customers over all transaction types, cancellations included.

    Recency runs to the latest InvoiceDate of the whole table, anonymous lines
    included, and can be 0; Monetary can be 0 or negative.
    """
    identified = clean.where(F.col("CustomerID").isNotNull()).select(
        "CustomerID", "InvoiceNo", "InvoiceDate", "TotalAmount"
    )
    per_customer = customer_totals(identified)
    anchor = clean.agg(F.to_date(F.max("InvoiceDate")).alias("_anchor"))
    return per_customer.crossJoin(F.broadcast(anchor)).select(
        "CustomerID",
        F.datediff("_anchor", F.to_date("LastPurchase")).cast("int").alias("Recency"),
        F.col("Frequency").cast("bigint"),
        "Monetary",
        "LastPurchase",
    )


def signed_log_features(rfm: DataFrame) -> DataFrame:
    """ln(1 + F) and sign(M) × ln(1 + |M|), for plotting negative net spend."""
    return rfm.select(
        "CustomerID",
        F.log1p(F.col("Frequency").cast("double")).alias("LogFrequency"),
        (F.signum("Monetary") * F.log1p(F.abs("Monetary"))).alias("SignedLogMonetary"),
    )


def log_features(rfm: DataFrame) -> DataFrame:
    """ln(1 + x) of recency, frequency and monetary value."""
    return rfm.withColumns(
        {
            "LogRecency": F.log1p(F.col("Recency").cast("double")),
            "LogFrequency": F.log1p(F.col("Frequency").cast("double")),
            "LogMonetary": F.log1p(F.col("Monetary").cast("double")),
        }
    )


def standardize(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """z-scores with the population deviation; a constant column scales to 0.

    ``columns`` maps each input column to its output name. Means and
    deviations are one global aggregate, broadcast back as one row.
    """
    moments = df.agg(
        *[F.avg(c).alias(f"_mean_{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(c).alias(f"_sd_{i}") for i, c in enumerate(columns)],
    )
    out = df.crossJoin(F.broadcast(moments))
    scaled = {
        name: F.when(F.col(f"_sd_{i}") > 0, (F.col(c) - F.col(f"_mean_{i}")) / F.col(f"_sd_{i}")).otherwise(
            F.lit(0.0)
        )
        for i, (c, name) in enumerate(columns.items())
    }
    return out.withColumns(scaled).drop(*[c for c in out.columns if c.startswith("_mean_") or c.startswith("_sd_")])


def scaled_rfm_features(rfm: DataFrame) -> DataFrame:
    """Log-transformed and standardised R, F and M per customer."""
    logs = log_features(rfm)
    scaled = standardize(
        logs,
        {"LogRecency": "ScaledRecency", "LogFrequency": "ScaledFrequency", "LogMonetary": "ScaledMonetary"},
    )
    return scaled.select("CustomerID", "LogRecency", "LogFrequency", "LogMonetary", *FEATURES)


# ---------------------------------------------------------------------------
# K-means: many starts and many k share every pass over the customers.
# ---------------------------------------------------------------------------

DRAW_SCHEMA = "start int, order double, x double, y double, z double"
SUM_SCHEMA = "config int, cluster int, number bigint, x double, y double, z double, inertia double"


def _squares(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances by the matrix-product form, a row for each point."""
    return np.maximum((x**2).sum(axis=1)[:, None] - 2 * x @ centers.T + (centers**2).sum(axis=1), 0)


def _uniform(ids: np.ndarray, salt: int) -> np.ndarray:
    """A number in (0, 1) for each id, fixed by id and salt."""
    with np.errstate(over="ignore"):
        h = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt * 0xD1B54A32D192ED03 % 2**64)
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((h ^ (h >> np.uint64(31))) >> np.uint64(11)).astype(float) / 2**53 + 2**-54


def _first_centers(points: DataFrame, k: int, starts: int, seed: int) -> np.ndarray:
    """k-means++ centres drawn from all points: an array (starts, k, features).

    A point is drawn with a chance in proportion to its squared distance from
    the centres so far: the one with the least −ln(u) / distance² wins, u being
    its own random number. Each of the k draws is one pass for all starts.
    """
    centers = np.empty((starts, 0, len(FEATURES)))
    for step in range(k):

        def draw(batches, centers=centers, step=step):
            best = [(np.inf, None)] * starts
            for batch in batches:
                x, ids = batch[FEATURES].to_numpy(float), batch["CustomerID"].to_numpy(np.int64)
                for s in range(starts if len(x) else 0):
                    far = _squares(x, centers[s]).min(axis=1) if step else 1.0
                    order = -np.log(_uniform(ids, seed + 1_000 * s + step)) / np.maximum(far, 1e-300)
                    at = order.argmin()
                    if order[at] < best[s][0]:
                        best[s] = (order[at], x[at])
            rows = [(s, order, *x) for s, (order, x) in enumerate(best) if x is not None]
            yield pd.DataFrame(rows, columns=["start", "order", "x", "y", "z"])

        drawn = points.mapInPandas(draw, DRAW_SCHEMA).groupBy("start").agg(F.min(F.struct("order", "x", "y", "z")).alias("d"))
        found = sorted((r["start"], r["d"]["x"], r["d"]["y"], r["d"]["z"]) for r in drawn.collect())
        if not found:
            raise ValueError("no points to cluster")
        centers = np.concatenate([centers, np.array(found)[:, None, 1:]], axis=1)
    return centers


def _settled_centers(points: DataFrame, configs: list[np.ndarray]) -> list[tuple[float, np.ndarray]]:
    """Lloyd's algorithm from every set of centres until none moves: (inertia, centres) of each.

    Every task adds up its points by nearest centre, Spark adds up the tasks,
    and the driver holds centres only. Sets that have settled leave the passes.
    A set that lost a cluster gets infinite inertia.
    """
    done: list[tuple[float, np.ndarray] | None] = [None] * len(configs)
    configs = list(configs)
    while moving := [c for c, d in enumerate(done) if d is None]:
        sets = [(c, configs[c]) for c in moving]

        def add_up(batches, sets=sets):
            sums = {c: np.zeros((len(centers), len(FEATURES) + 2)) for c, centers in sets}
            for batch in batches:
                x = batch[FEATURES].to_numpy(float)
                for c, centers in sets:
                    squares = _squares(x, centers)
                    nearest = squares.argmin(axis=1)
                    for column, weights in enumerate([np.ones(len(x)), *x.T, squares[np.arange(len(x)), nearest]]):
                        sums[c][:, column] += np.bincount(nearest, weights, len(centers))
            rows = [(c, j, int(r[0]), *r[1:]) for c, table in sums.items() for j, r in enumerate(table)]
            yield pd.DataFrame(rows, columns=["config", "cluster", "number", "x", "y", "z", "inertia"])

        totals = points.mapInPandas(add_up, SUM_SCHEMA).groupBy("config", "cluster")
        totals = totals.agg(*[F.sum(c).alias(c) for c in ("number", "x", "y", "z", "inertia")]).toPandas()
        for c, table in totals.groupby("config"):
            table, old = table.sort_values("cluster"), configs[c]
            number = table["number"].to_numpy()[:, None]
            new = np.where(number > 0, table[["x", "y", "z"]].to_numpy() / np.maximum(number, 1), old)
            configs[c] = new
            if np.abs(new - old).max() <= 1e-9:
                done[c] = (float(table["inertia"].sum()) if number.all() else np.inf, new)
    return done


def _labelled(points: DataFrame, chosen: dict[str, np.ndarray]) -> DataFrame:
    """Each customer with the number of its nearest centre, in a column for each set of centres."""

    def label(batches):
        for batch in batches:
            out = batch[["CustomerID"]].copy()
            for name, centers in chosen.items():
                out[name] = _squares(batch[FEATURES].to_numpy(float), centers).argmin(axis=1).astype(np.int32)
            yield out

    return points.mapInPandas(label, "CustomerID bigint, " + ", ".join(f"{name} int" for name in chosen))


def _best_labels(features: DataFrame, ks: list[int], starts: int, seed: int) -> tuple[DataFrame, DataFrame, dict[int, float]]:
    """Stored points, labels ``k<k>`` of the best start for each k, and the inertia of each k.

    The draws for the largest k begin with those for any smaller one.
    """
    space = Workspace(features.sparkSession, "segments")
    slots = features.sparkSession.sparkContext.defaultParallelism
    points = space.write("points", features.select("CustomerID", *FEATURES).repartition(slots, "CustomerID"))
    first = _first_centers(points, max(ks), starts, seed)
    configs = [(k, first[s, :k]) for k in ks for s in range(starts)]
    best: dict[int, tuple[float, np.ndarray]] = {}
    for (k, _), result in zip(configs, _settled_centers(points, [c for _, c in configs])):
        if k not in best or result[0] < best[k][0]:
            best[k] = result
    labels = _labelled(points, {f"k{k}": centers for k, (_, centers) in best.items()})
    inertia = _inertia(points, best)
    return points, space.write("labels", labels), inertia


def _inertia(points: DataFrame, best: dict[int, tuple[float, np.ndarray]]) -> dict[int, float]:
    """Inertia by direct differences, free of the rounding that the passes allow."""
    wanted = {}
    for k, (_, centers) in best.items():
        to_each = [sum((F.col(f) - F.lit(float(v))) ** 2 for f, v in zip(FEATURES, c)) for c in centers]
        wanted[k] = F.sum(F.least(*to_each) if len(to_each) > 1 else to_each[0]).alias(f"k{k}")
    row = points.agg(*wanted.values()).first()
    return {k: row[f"k{k}"] for k in wanted}


def kmeans_segments(features: DataFrame, rfm: DataFrame, k: int = 2, starts: int = 20, seed: int = 42) -> DataFrame:
    """K-means segments of customers on the scaled RFM features, best of ``starts`` starts.

    Segments are numbered by ascending median Recency, ties by descending
    mean Monetary. Inertia is the within-segment sum of squares.
    """
    _, labels, inertia = _best_labels(features, [k], starts, seed)
    out = _renumber(labels.withColumnRenamed(f"k{k}", "_raw"), rfm)
    return out.select("CustomerID", "Segment", F.lit(float(inertia[k])).alias("Inertia"))


def _renumber(labels: DataFrame, rfm: DataFrame) -> DataFrame:
    """Renumber raw cluster labels by ascending median Recency, ties by descending mean Monetary."""
    joined = labels.join(rfm.select("CustomerID", "Recency", "Monetary"), "CustomerID")
    order = joined.groupBy("_raw").agg(
        F.median("Recency").alias("_med"), F.avg("Monetary").alias("_mon")
    )
    ranked = order.withColumn(
        "Segment",
        (F.row_number().over(Window.orderBy(F.col("_med").asc(), F.col("_mon").desc(), F.col("_raw"))) - 1).cast(
            "int"
        ),
    ).select("_raw", "Segment")
    return labels.join(F.broadcast(ranked), "_raw").drop("_raw")


# ---------------------------------------------------------------------------
# Silhouette: exact, each task scoring a strip of customers against all.
# ---------------------------------------------------------------------------

#: Customers that one task scores at most.
STRIP = 2**15


def silhouettes(labelled: DataFrame, label_cols: list[str], block_size: int = STRIP) -> DataFrame:
    """Mean Euclidean silhouette of each labelling: (labelling, Silhouette, Points, Clusters).

    Customers are dealt into strips of at most about ``block_size``. All
    customers stream past each strip, whose task adds up distances by label, so
    memory is bounded and no distance is ever shuffled.
    """
    spark = labelled.sparkSession
    labels = [f"_l{i}" for i in range(len(label_cols))]
    named = [F.col(c).cast("int").alias(name) for c, name in zip(label_cols, labels)]
    points = Workspace(spark, "silhouettes").write("points", labelled.select("CustomerID", *named, *FEATURES))
    cells = points.groupBy(*labels).count().toPandas()
    number = int(cells["count"].sum())
    sizes = [cells.groupby(name)["count"].sum() for name in labels]
    strips = max(1, -(-number // block_size), min(number // 512, 4 * spark.sparkContext.defaultParallelism))

    scored = points.select(F.pmod(F.xxhash64("CustomerID"), F.lit(strips)).cast("int").alias("_strip"), F.lit(0).alias("_side"), *labels, *FEATURES)
    others = points.select(F.explode(F.sequence(F.lit(0), F.lit(strips - 1))).alias("_strip"), F.lit(1).alias("_side"), *labels, *FEATURES)
    dealt = scored.unionByName(others).repartitionById(strips, "_strip").sortWithinPartitions("_side", *labels)
    sums = dealt.mapInPandas(_strip_scorer(labels, sizes), "labelling int, total double").groupBy("labelling").agg(F.sum("total").alias("total"))
    totals = {r["labelling"]: r["total"] for r in sums.collect()}
    rows = [(i, totals[i] / number if len(s) > 1 else None, number, len(s)) for i, s in enumerate(sizes) if number]
    return spark.createDataFrame(rows, "labelling int, Silhouette double, Points bigint, Clusters bigint")


def _strip_scorer(labels: list[str], sizes: list[pd.Series]):
    """Add up the silhouettes of a strip (side 0), which comes before all customers (side 1), sorted by their labels."""
    starts = np.cumsum([0, *map(len, sizes)])
    members = np.concatenate([s.to_numpy() for s in sizes]).astype(float)

    def columns(rows: pd.DataFrame) -> np.ndarray:
        """The column of each row's label in a table of all labels of all labellings."""
        return np.stack([starts[i] + sizes[i].index.get_indexer(rows[name]) for i, name in enumerate(labels)], axis=1)

    def score(batches):
        held, near, sums = [], None, None
        for batch in batches:
            held.append(batch[batch["_side"] == 0])
            batch = batch[batch["_side"] == 1]
            if batch.empty:
                continue
            if sums is None:
                own = pd.concat(held)
                x = own[FEATURES].to_numpy(float)
                near = np.column_stack([-2 * x, (x**2).sum(axis=1), np.ones(len(x))])
                sums = np.zeros((len(x), len(members)))
            y, of = batch[FEATURES].to_numpy(float), columns(batch)
            # What is taken off exceeds the rounding, so that equal points have no distance.
            far = np.column_stack([y, np.ones(len(y)), (y**2).sum(axis=1) - 1e-12]).T
            turns = np.flatnonzero((of[1:] != of[:-1]).any(axis=1)) + 1
            cuts = np.unique([0, *turns, *range(0, len(y), 1024), len(y)])
            for start, end in zip(cuts[:-1], cuts[1:]):
                part = np.ascontiguousarray(far[:, start:end])
                for row in range(0, len(near), 256):
                    squares = near[row : row + 256] @ part
                    distances = np.sqrt(np.maximum(squares, 0, out=squares), out=squares)
                    sums[row : row + 256, of[start]] += distances.sum(axis=1)[:, None]
        if sums is None or not len(sums):
            return
        at, every = columns(own), np.arange(len(sums))
        for i in range(len(labels)):
            mine = at[:, i]
            within = sums[every, mine] / np.maximum(members[mine] - 1, 1)
            means = sums / members
            means[every, mine] = np.inf
            between = means[:, starts[i] : starts[i + 1]].min(axis=1)
            larger = np.maximum(within, between)
            known = (members[mine] > 1) & (larger > 0) & np.isfinite(larger)
            total = ((between - within)[known] / larger[known]).sum()
            yield pd.DataFrame({"labelling": [i], "total": [total]})

    return score


def silhouette(features: DataFrame, labels: DataFrame, label_col: str = "Segment", block_size: int = STRIP) -> DataFrame:
    """Mean Euclidean silhouette of one labelling of customers; one row."""
    labelled = features.select("CustomerID", *FEATURES).join(labels.select("CustomerID", label_col), "CustomerID")
    return silhouettes(labelled, [label_col], block_size).drop("labelling")


def default_labelling(features: DataFrame) -> DataFrame:
    """Rule-based labelling used when none is given: above-average frequency."""
    return features.select("CustomerID", (F.col("ScaledFrequency") > 0).cast("int").alias("Segment"))


def kmeans_sweep(
    features: DataFrame,
    ks: tuple[int, ...] = tuple(range(2, 11)),
    starts: int = 20,
    seed: int = 42,
    block_size: int = STRIP,
) -> DataFrame:
    """Inertia and silhouette of the best K-means labelling for each k, flagging the best k.

    All starts of all k share each pass, and the chosen labellings share one
    silhouette pass.
    """
    points, labels, inertia = _best_labels(features, list(ks), starts, seed)
    scores = silhouettes(labels.join(points, "CustomerID"), [f"k{k}" for k in ks], block_size).collect()
    by_index = {r["labelling"]: r["Silhouette"] for r in scores}
    rows = [(int(k), float(inertia[k]), by_index.get(i)) for i, k in enumerate(ks)]
    valid = [(s, -k) for k, _, s in rows if s is not None]
    best_k = -max(valid)[1] if valid else None
    return features.sparkSession.createDataFrame(
        [(k, value, s, k == best_k) for k, value, s in rows],
        "k int, Inertia double, Silhouette double, IsBest boolean",
    )


def cluster_profile(rfm: DataFrame, labels: DataFrame, label_col: str = "Segment") -> DataFrame:
    """Size, share, and exact median and mean of raw R, F and M per segment.

    Medians use the distributed exact percentile, so a segment holding most
    customers is not gathered into one task.
    """
    from ledgerlens.operators.profiling import exact_percentiles

    joined = cut_lineage(rfm.join(labels.select("CustomerID", F.col(label_col).alias("Segment")), "CustomerID"))
    total = joined.agg(F.count(F.lit(1)).alias("_all"))
    per = joined.groupBy("Segment").agg(
        F.count(F.lit(1)).alias("Customers"),
        F.avg("Recency").alias("MeanRecency"),
        F.avg("Frequency").alias("MeanFrequency"),
        F.avg("Monetary").alias("MeanMonetary"),
    )
    long = joined.select(
        "Segment",
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("f"), F.col(c).cast("double").alias("x")) for c in ("Recency", "Frequency", "Monetary")]
            )
        ).alias("_v"),
    ).select("Segment", "_v.f", "_v.x")
    medians = exact_percentiles(long, "x", ["Segment", "f"], [0.5], ["_median"])
    wide = medians.groupBy("Segment").agg(
        *[F.max(F.when(F.col("f") == c, F.col("_median"))).alias(f"Median{c}") for c in ("Recency", "Frequency", "Monetary")]
    )
    return per.join(wide, "Segment", "left").crossJoin(F.broadcast(total)).select(
        F.col("Segment").cast("int"),
        F.col("Customers").cast("bigint"),
        (F.lit(100.0) * F.col("Customers") / F.col("_all")).alias("SharePct"),
        "MedianRecency",
        "MeanRecency",
        "MedianFrequency",
        "MeanFrequency",
        "MedianMonetary",
        "MeanMonetary",
    )


def segment_extremes(profile: DataFrame) -> DataFrame:
    """Most and least recently active segments by median recency; ties to the smaller number."""
    return profile.agg(
        F.min_by("Segment", F.struct(F.col("MedianRecency"), F.col("Segment"))).alias("MostActive"),
        F.min("MedianRecency").alias("MostActiveMedianRecency"),
        F.min_by("Segment", F.struct(-F.col("MedianRecency"), F.col("Segment"))).alias("LeastActive"),
        F.max("MedianRecency").alias("LeastActiveMedianRecency"),
    )


def pca_fit(features: DataFrame, columns: list[str] = FEATURES, n_components: int = 2):
    """Principal axes of the feature covariance: (mean, components, explained variance ratios).

    The covariance is one distributed aggregate of sums of products; only the
    3 × 3 matrix reaches the driver. Each component is signed so that its
    loading of largest magnitude is positive.
    """
    p = len(columns)
    exprs = [F.count(F.lit(1)).alias("n")] + [F.sum(c).alias(f"s{i}") for i, c in enumerate(columns)]
    for i in range(p):
        for j in range(i, p):
            exprs.append(F.sum(F.col(columns[i]) * F.col(columns[j])).alias(f"p{i}_{j}"))
    row = features.agg(*exprs).first()
    n = row["n"]
    mean = np.array([row[f"s{i}"] / n for i in range(p)])
    cov = np.empty((p, p))
    for i in range(p):
        for j in range(i, p):
            v = (row[f"p{i}_{j}"] - n * mean[i] * mean[j]) / max(n - 1, 1)
            cov[i, j] = cov[j, i] = v
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for c in range(p):
        if vecs[np.argmax(np.abs(vecs[:, c])), c] < 0:
            vecs[:, c] = -vecs[:, c]
    total = vals.sum()
    ratios = vals / total if total > 0 else np.zeros_like(vals)
    return mean, vecs[:, :n_components], ratios[:n_components]


def pca_projection(features: DataFrame, columns: list[str] = FEATURES, n_components: int = 2) -> DataFrame:
    """Customers projected onto the first principal components (PC1, PC2, ...)."""
    mean, comps, _ = pca_fit(features, columns, n_components)
    projected = [
        sum(((F.col(c) - F.lit(float(mean[i]))) * F.lit(float(comps[i, k])) for i, c in enumerate(columns)), F.lit(0.0)).alias(
            f"PC{k + 1}"
        )
        for k in range(n_components)
    ]
    return features.select("CustomerID", *projected)


def pca_summary(features: DataFrame, columns: list[str] = FEATURES, n_components: int = 2) -> DataFrame:
    """Explained variance ratio and loadings of each principal component."""
    _, comps, ratios = pca_fit(features, columns, n_components)
    rows = [
        (f"PC{k + 1}", float(ratios[k]), *[float(comps[i, k]) for i in range(len(columns))])
        for k in range(n_components)
    ]
    schema = "Component string, ExplainedVarianceRatio double, " + ", ".join(f"Loading{c.replace('Scaled', '')} double" for c in columns)
    return features.sparkSession.createDataFrame(rows, schema)
