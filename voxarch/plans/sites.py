"""Reports for comparing and calibrating scanners across clinical sites."""

from pyspark.sql import DataFrame, SparkSession

from voxarch.operators import sites
from voxarch.plans.volumes import VOXELS_CTE
from voxarch.sources.tables import read_slabs, read_table


def site_intensity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of voxel intensities for each site."""
    return sites.site_intensity_histogram(
        read_slabs(spark, data_dir), read_table(spark, data_dir, "patients")
    )


SITE_INTENSITY_HISTOGRAM_SQL = f"""
WITH {VOXELS_CTE}
SELECT site, 64 * floor(intensity / 64) AS bin_start, count(*) AS n_voxels,
       count(DISTINCT patient_id) AS n_volumes, count(*) / sum(count(*)) OVER (PARTITION BY site) AS share
FROM finite LEFT JOIN patients USING (patient_id) GROUP BY site, bin_start
"""


def site_intensity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate intensity percentiles per site, for choosing display windows."""
    return sites.site_intensity_quantiles(
        read_slabs(spark, data_dir), read_table(spark, data_dir, "patients")
    )


def site_tissue_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's typical intensity for air, soft tissue, bone and teeth."""
    return sites.site_tissue_levels(
        read_slabs(spark, data_dir), read_table(spark, data_dir, "patients")
    )
