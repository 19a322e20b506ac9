"""Build a file inventory of a live store for the preflight checks and storage reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from voxarch.jobs.command import parse_arguments, command_session
from voxarch.sources.filesystem import validate_output_dir
from voxarch.sources.inventory import list_store
from voxarch.sources.tables import table_path, write_table


def storage_inventory_job(
    spark: SparkSession, store_dir: str, data_dir: str
) -> DataFrame:
    """Overwrite the archive's ``object_listing`` with the store's files. If listing fails, the old table is kept."""
    output_path = table_path(data_dir, "object_listing")
    validate_output_dir(spark, output_path, store_dir)
    return write_table(list_store(spark, store_dir), output_path)


def main(argv: Sequence[str] | None = None) -> None:
    dirs = parse_arguments("inventory", argv, "store_dir", "data_dir")
    with command_session("inventory") as spark:
        print(f"{storage_inventory_job(spark, *dirs).count()} files")


if __name__ == "__main__":
    main()
