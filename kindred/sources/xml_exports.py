"""Read and parse XML list exports, which contain one ``<anime>`` element per list entry."""

from contextlib import suppress
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, udf, xxhash64
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from kindred import schemas
from kindred.runtime import ensure_min_parallelism
from kindred.sources.files import HadoopFileSystem, path_segment

# XML tag of a list entry and the child elements to extract from it.
ENTRY_TAG = "anime"
ENTRY_CHILDREN = ("series_animedb_id", "my_score", "my_status")
ENTRIES_SCHEMA = ArrayType(
    StructType([StructField(tag, StringType()) for tag in ENTRY_CHILDREN])
)


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read exports from ``.xml`` files, a directory of them, or a Parquet table of uploads.

    For XML files, ``user_name`` is the file stem and ``exported_at`` is the modification time.
    """
    if not path.endswith(".xml") and not HadoopFileSystem(spark, path).matching(
        f"{path}/*.xml"
    ):
        return spark.read.schema(schemas.EXPORT_SCHEMA).parquet(path)
    return spark.read.text(path, wholetext=True, pathGlobFilter="*.xml").select(
        xxhash64("_metadata.file_path").alias("export_id"),
        regexp_replace(path_segment(1), r"\.xml\z", "").alias("user_name"),
        col("_metadata.file_modification_time").alias("exported_at"),
        col("value").alias("xml_text"),
    )


def parse_exports(exports: DataFrame) -> DataFrame:
    """Replace ``xml_text`` with a parsed ``entries`` column, which is null for malformed XML.

    Spark's built-in XML functions match tags case-insensitively and accept content after the root
    element, so a corrupt export could overwrite a user's list. A row-at-a-time UDF runs a conforming
    parser instead. Arrow is disabled because a batch would load thousands of documents into a
    worker's memory at once.
    """
    # Mark the UDF nondeterministic so the optimiser does not duplicate it in downstream filters.
    parse_udf = udf(_entries, ENTRIES_SCHEMA, useArrow=False).asNondeterministic()
    entries = parse_udf(col("xml_text").cast("binary"))
    return (
        ensure_min_parallelism(exports).withColumn("entries", entries).drop("xml_text")
    )


def _entries(document: bytes | None) -> list[tuple] | None:
    if document is None:
        return None
    # Stored text is UTF-8 regardless of its XML declaration. Only raw files may be encoded otherwise.
    with suppress(UnicodeDecodeError):
        document = document.decode()
    try:
        root = ElementTree.fromstring(document)
    except (ElementTree.ParseError, LookupError, ValueError):
        return None
    entries = (
        {child.tag: child.text for child in entry} for entry in root.iterfind(ENTRY_TAG)
    )
    return [tuple(map(fields.get, ENTRY_CHILDREN)) for fields in entries]
