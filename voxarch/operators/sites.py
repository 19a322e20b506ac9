"""Per-site intensity statistics for comparing and calibrating scanners.

Non-finite voxels are ignored. Volumes of unknown patients or patients without a site are grouped under a null site.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxarch.functions.numeric import is_finite
from voxarch.operators.joins import broadcast_or_salted_join, fits_broadcast
from voxarch.operators.volumes import explode_voxels
from voxarch.sources.scratch import checkpoint

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# At this size the sketch's rank error is below 0.02% with 99% confidence and has a Gaussian-like tail.
SKETCH_SIZE = 1 << 14
SKETCH_MERGE_BUCKETS = 1024

# Typical intensities of air, soft tissue, bone and teeth.
TISSUE_LEVELS = (-1000.0, 0.0, 800.0, 1600.0)


def with_site(slabs: DataFrame, patients: DataFrame) -> DataFrame:
    """Add the patient's ``site`` to each slab."""
    return broadcast_or_salted_join(
        slabs,
        patients.select("patient_id", "site"),
        ["patient_id"],
        spread_by=["k_start"],
        how="left",
    )


def _finite_values(slabs: DataFrame, key: str) -> DataFrame:
    return slabs.select(key, F.explode("voxels").alias("value")).filter(
        is_finite(F.col("value"))
    )


def site_intensity_histogram(
    slabs: DataFrame, patients: DataFrame, bin_width: float = 64.0
) -> DataFrame:
    """Return the voxel count, volume count and share of the site's voxels for each site and bin."""
    scaled_value = F.col("value") / bin_width
    # Avoid floor(): it casts to a 64-bit integer, which a corrupt voxel can overflow.
    rounded = F.rint(scaled_value)
    bin_start = (rounded - (rounded > scaled_value).cast("int")) * bin_width
    counts_per_volume = (
        _finite_values(slabs, "patient_id")
        .groupBy("patient_id", bin_start.alias("bin_start"))
        .count()
    )
    # Wrap the site in a struct to make the join key null-safe.
    bins = checkpoint(
        counts_per_volume.join(patients, "patient_id", "left")
        .groupBy(F.struct("site").alias("clinic"), "bin_start")
        .agg(F.sum("count").alias("n_voxels"), F.count("*").alias("n_volumes"))
    )
    site_totals = bins.groupBy("clinic").agg(F.sum("n_voxels").alias("total"))
    return broadcast_or_salted_join(
        bins, site_totals, ["clinic"], spread_by=["bin_start"]
    ).select(
        "clinic.site",
        "bin_start",
        "n_voxels",
        "n_volumes",
        (F.col("n_voxels") / F.col("total")).alias("share"),
    )


def site_intensity_quantiles(
    slabs: DataFrame, patients: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate intensity percentiles per site. Each is an actual voxel value with a rank error within 0.1%.

    Each task builds one KLL sketch per site. Sketches are merged in two stages because a large site
    receives one from nearly every task.
    """
    voxels = explode_voxels(with_site(slabs, patients)).filter(
        is_finite(F.col("intensity"))
    )
    site_sketches = (
        voxels.withColumn("lane", F.spark_partition_id() % SKETCH_MERGE_BUCKETS)
        .groupBy("site", "lane")
        .agg(F.kll_sketch_agg_double("intensity", SKETCH_SIZE).alias("sketch"))
        .groupBy("site")
        .agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([pct / 100 for pct in percentiles])
    )
    quantile_cols = F.inline(F.arrays_zip(F.lit(list(percentiles)), quantiles)).alias(
        "pct", "intensity"
    )
    with_counts = site_sketches.withColumn(
        "n_voxels", F.kll_sketch_get_n_double("sketch")
    )
    return with_counts.select("site", "n_voxels", quantile_cols).select(
        "site", "pct", "n_voxels", "intensity"
    )


def site_tissue_levels(
    slabs: DataFrame,
    patients: DataFrame,
    start: Sequence[float] = TISSUE_LEVELS,
    iterations: int = 10,
) -> DataFrame:
    """Estimate each site's typical intensity per tissue by running k-means on all sites at once.

    K-means runs on counts and sums pre-aggregated into integer intensity bins, a few thousand rows per site.
    This is exact unless a cluster boundary splits a bin, which requires fractional intensities. In that case,
    only the split bins and their neighbours are re-aggregated by exact value, and k-means is rerun.
    Ties go to the lower level, and an empty cluster keeps its previous centroid.
    """
    voxels = _finite_values(with_site(slabs, patients), "site").withColumn(
        "bin", F.rint("value")
    )
    bins = checkpoint(_aggregate_bins(voxels))
    while True:
        state = _k_means(bins, start, iterations)
        split_bins = state.select("clinic", F.explode("crossed").alias("bin"))
        if split_bins.isEmpty():
            break
        neighbour_bin = F.explode(
            F.array(*[F.col("bin") + offset for offset in (-1, 0, 1)])
        )
        bins_to_refine = split_bins.select(
            "clinic", neighbour_bin.alias("bin")
        ).distinct()
        join_keys = ["clinic", "bin"]
        keyed_voxels = voxels.withColumn("clinic", F.struct("site"))
        matched_voxels = broadcast_or_salted_join(
            keyed_voxels,
            bins_to_refine,
            join_keys,
            spread_by=["value"],
            how="left_semi",
        )
        bins = checkpoint(
            bins.join(bins_to_refine, join_keys, "left_anti").unionByName(
                _aggregate_bins(matched_voxels, "value")
            )
        )

    level_cols = F.posexplode(F.arrays_zip("centres", "sizes")).alias(
        "tissue_level", "level"
    )
    tissue_levels = state.select("clinic.site", level_cols).select(
        "site", "tissue_level", "level.*"
    )
    return tissue_levels.withColumnsRenamed({"centres": "centre", "sizes": "n_voxels"})


def _aggregate_bins(voxels: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Compute the count, sum, min and max of voxel values by site, bin and any ``extra_group_cols``."""
    agg_exprs = {
        "count": F.count("*"),
        "total": F.sum("value"),
        "lowest": F.min("value"),
        "highest": F.max("value"),
    }
    aggregated = voxels.groupBy("site", "bin", *extra_group_cols).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    return aggregated.select(F.struct("site").alias("clinic"), "bin", *agg_exprs)


def _k_means(bins: DataFrame, start: Sequence[float], iterations: int) -> DataFrame:
    """Run k-means per site, returning ``centres``, cluster ``sizes`` and the bins a boundary ``crossed`` in any iteration."""

    def nearest_cluster(value_col: str) -> Column:
        distances = F.array(
            *[
                F.abs(F.col(value_col) - F.col("centres")[cluster])
                for cluster in range(len(start))
            ]
        )
        return F.array_position(distances, F.array_min(distances)) - 1

    def sum_for_cluster(cluster: int, column: str) -> Column:
        return F.sum(F.when(F.col("level") == cluster, F.col(column)).otherwise(0))

    sizes = [sum_for_cluster(cluster, "count") for cluster in range(len(start))]
    centroids = [
        F.coalesce(
            F.try_divide(sum_for_cluster(cluster, "total"), size),
            F.first(F.col("centres")[cluster]),
        )
        for cluster, size in enumerate(sizes)
    ]
    split_bins = F.collect_set(
        F.when(F.col("level") != nearest_cluster("highest"), F.col("bin"))
    )
    update_exprs = [
        F.array(*centroids).alias("centres"),
        F.array(*sizes).alias("sizes"),
        F.array_union(F.first("crossed"), split_bins).alias("crossed"),
    ]

    initial_cols = {
        "centres": F.lit(list(map(float, start))),
        "crossed": F.array().cast("array<double>"),
    }
    state = bins.select("clinic").distinct().withColumns(initial_cols)
    assigned_cluster = nearest_cluster("lowest")
    worst_case_state = state.withColumn(
        "crossed", F.array_repeat(F.lit(0.0), iterations * len(start))
    )
    can_broadcast = fits_broadcast(worst_case_state)
    for _ in range(iterations):
        joined = broadcast_or_salted_join(
            bins,
            state.select("clinic", *initial_cols),
            ["clinic"],
            spread_by=["lowest"],
            fits=can_broadcast,
        )
        state = checkpoint(
            joined.withColumn("level", assigned_cluster)
            .groupBy("clinic")
            .agg(*update_exprs)
        )
    return state
