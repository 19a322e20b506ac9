"""Reconcile each patient's three expected assets (the CT volume and both jaw scans) with a storage listing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxarch.functions.paths import as_prefix, ascii_lower, file_name
from voxarch.functions.text import format_template
from voxarch.operators.joins import broadcast_or_salted_join, salted_join
from voxarch.operators.storage import OBJECT_KEY

VOLUME_SUFFIX = ".nii.gz"
SCAN_SUFFIX = ".stl"

# The layout of a study folder.
ASSET_PATHS = {
    "cbct": "{id}/{id}_cbct/{id}_cbct.nii.gz",
    "lower": "{id}/{id}_ios/{id}_LowerJawScan.stl",
    "upper": "{id}/{id}_ios/{id}_UpperJawScan.stl",
}


def asset_type_for_path(patient_id: Column, path: Column) -> Column:
    """Return the patient's asset type for a path relative to the base folder, or null if none matches."""
    return F.coalesce(
        *[
            F.when(path == format_template(template, id=patient_id), asset)
            for asset, template in ASSET_PATHS.items()
        ]
    )


def patient_asset_paths(patients: DataFrame, scheme: str = "s3") -> DataFrame:
    """Return a ``(patient_id, bucket_name, asset, object_key, uri)`` row for each of a patient's three assets."""
    prefix = as_prefix(F.col("base_dir"))
    patient_id = F.col("patient_id")
    assets = [
        F.struct(
            F.lit(asset).alias("asset"),
            F.concat(prefix, format_template(template, id=patient_id)).alias(
                "object_key"
            ),
        )
        for asset, template in ASSET_PATHS.items()
    ]
    uri = F.concat(F.lit(f"{scheme}://"), "bucket_name", F.lit("/"), "object_key")
    return patients.select(
        "patient_id", "bucket_name", F.inline(F.array(*assets))
    ).withColumn("uri", uri)


def _filter_study_objects(listing: DataFrame) -> DataFrame:
    """Filter to volumes and scans by suffix, ignoring ASCII case, so that logs and slices are never shuffled."""
    suffix = ascii_lower(F.right("object_key", F.lit(len(VOLUME_SUFFIX))))
    return listing.filter(suffix.endswith(VOLUME_SUFFIX) | suffix.endswith(SCAN_SUFFIX))


def _with_stored_flag(assets: DataFrame, listing: DataFrame) -> DataFrame:
    objects = (
        _filter_study_objects(listing)
        .select(*OBJECT_KEY)
        .distinct()
        .withColumn("stored", F.lit(True))
    )
    return assets.join(objects, OBJECT_KEY, "left").fillna({"stored": False})


def patient_completeness(assets: DataFrame, listing: DataFrame) -> DataFrame:
    """Report, per patient, which assets exist at their exact expected keys and whether all of them do."""
    asset_flags = [
        F.bool_or(F.col("stored") & (F.col("asset") == asset)).alias(f"has_{asset}")
        for asset in ASSET_PATHS
    ]
    return (
        _with_stored_flag(assets, listing)
        .groupBy("patient_id")
        .agg(*asset_flags, F.bool_and("stored").alias("complete"))
    )


def find_unexpected_study_objects(assets: DataFrame, listing: DataFrame) -> DataFrame:
    """Find volumes and scans at unexpected keys and match them to expected assets by file name.

    ``fills_gap`` flags objects whose matching asset is missing. These were most likely stored under the wrong path.
    """
    normalized_name = ascii_lower(file_name(F.col("object_key"))).alias("name")
    objects = _filter_study_objects(listing).select(*OBJECT_KEY).distinct()
    unmatched = broadcast_or_salted_join(
        objects, assets, OBJECT_KEY, how="left_anti"
    ).select(*OBJECT_KEY, normalized_name)
    first_asset = F.min(F.struct("patient_id", "asset", "stored")).alias("owner")
    assets_by_name = (
        _with_stored_flag(assets, listing).groupBy(normalized_name).agg(first_asset)
    )
    return salted_join(unmatched, assets_by_name, ["name"], OBJECT_KEY, "left").select(
        *OBJECT_KEY,
        "owner.patient_id",
        "owner.asset",
        F.col("owner.stored").eqNullSafe(False).alias("fills_gap"),
    )


def asset_arrivals(assets: DataFrame, listing: DataFrame) -> DataFrame:
    """Return when each expected asset was first seen, as ``(patient_id, asset, arrived_at)``.

    Supports streaming input. The listing is aggregated before the join, so an object that is listed many
    times does not cause skew.
    """
    first_seen = (
        _filter_study_objects(listing)
        .groupBy(*OBJECT_KEY)
        .agg(F.min("modified_at").alias("arrived_at"))
    )
    return broadcast_or_salted_join(first_seen, assets, OBJECT_KEY).select(
        "patient_id", "asset", "arrived_at"
    )


def study_readiness(arrivals: DataFrame) -> DataFrame:
    """Aggregate :func:`asset_arrivals` per patient into asset count, first arrival time and completion time."""
    return arrivals.groupBy("patient_id").agg(
        F.count("*").cast("int").alias("n_assets"),
        F.min("arrived_at").alias("first_at"),
        F.when(F.count("*") == len(ASSET_PATHS), F.max("arrived_at")).alias("ready_at"),
    )
