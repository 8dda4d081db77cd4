"""Segment all products by traffic, conversion and price using deterministic k-means.

MLlib's k-means initialization depends on partitioning, so reruns may differ. Here random draws come from a hash of the
product key, and sums use fixed-point integers. Each iteration is a single aggregation covering several initializations,
and only centroids and their counts are collected to the driver.
"""

from pyspark.sql import DataFrame

from tillhouse.functions.sql import comma_separated, aliased_columns
from tillhouse.reports.sales import compute_product_totals
from tillhouse.schemas import SOLD_PRODUCT_KEY
from tillhouse.scratch import materialize

FEATURES = {
    "log_sessions": "ln(sessions / weeks)",
    "log_conversion": "ln(units / sessions)",
    "log_price": "ln(double(revenue) / units)",
}
# Fixed-point scale for summing standardized features: integer units per standard deviation.
RESOLUTION = 2**24

# One list of centroids per initialization.
CentroidSets = list[list[list[float]]]


def _standardize_sql(points: DataFrame) -> list[str]:
    """Build SQL that scales features to mean 0 and variance 1, rounding the moments to remove summation-order noise."""
    moments = points.selectExpr(
        *(f"struct(avg({name}), stddev_pop({name}))" for name in FEATURES)
    ).first()
    return [
        f"(({name} - {mean or 0:.9f}D) / {round(stddev or 0, 9) or 1}D)"
        for name, (mean, stddev) in zip(FEATURES, moments)
    ]


def _array_literal(values) -> str:
    return (
        f"array({comma_separated(map(_array_literal, values))})"
        if isinstance(values, list)
        else f"{values!r}D"
    )


def _nearest_centroid_sql(centroids: str) -> str:
    """Build SQL for the squared `distance` from `point` to its nearest centroid, and that centroid's `segment`."""
    squared_distance = " + ".join(
        f"pow(point[{axis}] - centre[{axis}], 2)" for axis in range(len(FEATURES))
    )
    return f"array_min(transform({centroids}, (centre, n) -> struct({squared_distance} AS distance, n AS segment)))"


def _init_centroids(
    replicated_points: DataFrame, starts: int, segments: int
) -> CentroidSets:
    """Initialize with k-means++, sampling each new centroid in proportion to squared distance from the earlier ones."""
    exponential_draw = f"-ln((shiftrightunsigned(xxhash64({comma_separated(SOLD_PRODUCT_KEY)}, start, {{}}), 11) + 1) / {2**53}D)"
    centroids: CentroidSets = [[] for _ in range(starts)]
    for step in range(segments):
        weight = (
            f"{_nearest_centroid_sql(f'{_array_literal(centroids)}[start]')}.distance"
            if step
            else "1"
        )
        sampled = replicated_points.groupBy("start").agg(
            *aliased_columns(
                centre=f"min_by(point, try_divide({exponential_draw.format(step)}, {weight}))"
            )
        )
        for start, centroid in sampled.dropna().collect():
            centroids[start].append(centroid)
    return centroids


def _run_lloyd(
    replicated_points: DataFrame, centroids: CentroidSets, tolerance: float
) -> list[list[float]]:
    """Run Lloyd's algorithm until another iteration would reassign at most `tolerance` of the best run's products."""
    sums = f"array({comma_separated(f'sum(bigint(point[{axis}] * {RESOLUTION}))' for axis in range(len(FEATURES)))})"
    cluster_aggs = aliased_columns(
        n="count(*)",
        sums=sums,
        cost=f"sum(bigint(now.distance * {RESOLUTION}))",
        moved="count_if(moves)",
    )
    previous = None
    while True:
        is_reassigned = (
            f"now.segment != {_nearest_centroid_sql(f'{_array_literal(previous)}[start]')}.segment"
            if previous
            else "true"
        )
        assigned = replicated_points.selectExpr(
            "*",
            f"{_nearest_centroid_sql(f'{_array_literal(centroids)}[start]')} AS now",
            f"{is_reassigned} AS moves",
        )
        clusters = assigned.groupBy("start", "now.segment").agg(*cluster_aggs).collect()
        runs = [
            [cluster for cluster in clusters if cluster.start == start]
            for start in range(len(centroids))
        ]
        best_run = min(
            runs, key=lambda run: (-len(run), sum(cluster.cost for cluster in run))
        )
        if sum(cluster.moved for cluster in best_run) <= tolerance * sum(
            cluster.n for cluster in best_run
        ):
            return (previous or centroids)[best_run[0].start]
        previous, centroids = centroids, [
            list(centroid_set) for centroid_set in centroids
        ]
        for cluster in clusters:
            centroids[cluster.start][cluster.segment] = [
                total / RESOLUTION / cluster.n for total in cluster.sums
            ]


def product_segments(
    weekly: DataFrame, segments: int = 6, starts: int = 5, tolerance: float = 0.02
) -> DataFrame:
    """Return the features and `segment` of each product with positive sessions, units and revenue.

    Segment 0 has the least traffic. All but a `tolerance` fraction of products are nearest to their own segment's mean.
    """
    totals = compute_product_totals(weekly, weeks="count(*)").filter(
        "sessions > 0 AND units > 0 AND revenue > 0"
    )
    products = materialize(
        totals.select(*SOLD_PRODUCT_KEY, *aliased_columns(**FEATURES)), "segment-points"
    )
    if products.isEmpty():
        return products.selectExpr("*", "0 AS segment")
    coordinates = comma_separated(
        f"rint({feature} * {RESOLUTION}) / {RESOLUTION}"
        for feature in _standardize_sql(products)
    )
    points = products.selectExpr("*", f"array({coordinates}) AS point")
    replicated_points = points.selectExpr(
        "*", f"explode(sequence(0, {starts - 1})) AS start"
    )
    centroids = sorted(
        _run_lloyd(
            replicated_points,
            _init_centroids(replicated_points, starts, segments),
            tolerance,
        )
    )
    return points.selectExpr(
        *products.columns,
        f"{_nearest_centroid_sql(_array_literal(centroids))}.segment AS segment",
    )
