"""List and read the files in the landing folder. A landing file may be a folder of part files."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr, substring_index, zeroifnull

from assayer.operators.frames import create_local_dataframe
from assayer.sources.csv_files import read_csv
from assayer.sources.folders import list_entries, escape_glob, qualify_folder_path
from assayer.sources.json_files import read_json

# The class ships with Spark itself, while the short name "avro" needs an extra package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "csv": read_csv,
    "parquet": lambda spark, path: spark.read.parquet(path),
    "json": read_json,
    "avro": lambda spark, path: spark.read.format(AVRO_FORMAT).load(path),
    "orc": lambda spark, path: spark.read.orc(path),
}


@dataclass(frozen=True)
class LandingFile:
    """A file in the landing folder. Its format and target table are derived from its name alone."""

    folder: str
    name: str

    def __str__(self) -> str:
        return self.name

    @property
    def format(self) -> str | None:
        """The file extension if it is a supported format (case-sensitive), otherwise ``None``."""
        _, dot, extension = self.name.rpartition(".")
        return extension if dot and extension in READERS else None

    @property
    def table(self) -> str | None:
        return self.name.partition(".")[0].lower() if self.format else None

    @property
    def path(self) -> str:
        return escape_glob(f"{self.folder.rstrip('/')}/{self.name}")

    def read(self, spark: SparkSession) -> DataFrame:
        if self.format is None:
            raise ValueError(f"{self.name} does not end in one of {', '.join(READERS)}")
        return READERS[self.format](spark, self.path)


def list_landing_files(spark: SparkSession, folder: str) -> list[LandingFile]:
    """List all files in the folder, including unsupported formats, in code point order."""
    return [LandingFile(folder, name) for name in list_entries(spark, folder)]


def describe_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landing file's size, format and target table, and whether another file targets that table.

    Sizes come from Spark's file listing, summed over part files; no file content is read.
    """
    files = list_landing_files(spark, folder)
    files_per_table = Counter(file.table for file in files if file.table)
    files_df = create_local_dataframe(
        spark,
        [
            (file.name, 0, file.format, file.table, files_per_table[file.table] > 1)
            for file in files
        ],
        "file_name string, size_bytes bigint, format string, table_name string, collides boolean",
    )
    if not files:
        return files_df
    parts_df = spark.read.format("binaryFile").load(
        escape_glob(folder), recursiveFileLookup=True
    )
    relative_path = substr("path", lit(len(qualify_folder_path(spark, folder)) + 2))
    sizes_df = parts_df.groupBy(
        substring_index(relative_path, "/", 1).alias("file_name")
    ).sum("length")
    joined_df = files_df.join(sizes_df, "file_name", "left").withColumn(
        "size_bytes", zeroifnull("sum(length)")
    )
    return joined_df.select(*files_df.columns)
