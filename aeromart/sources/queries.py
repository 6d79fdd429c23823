"""Self-contained ingestion jobs: each writes to scratch storage and reports what it stored."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.sources.dump import DumpImport
from aeromart.sources.readers import FileSource
from aeromart.sources.tables import DUMP_LINE
from aeromart.storage.scratch import create_scratch_folder


def import_source_dump(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import the text export into typed tables and a quarantine, and return one row per line with its outcome."""
    importer = DumpImport(spark, create_scratch_folder(spark))
    importer.run(FileSource(spark, source_dir).read(DUMP_LINE))
    return importer.report()
