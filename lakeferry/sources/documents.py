"""Read and write directories with one document per file, as ``file_name`` and ``body`` rows."""

from collections.abc import Mapping
from urllib.parse import quote, urlencode

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from lakeferry.functions.dates import add_seconds, timestamp_ntz_literal
from lakeferry.functions.envelopes import parse_document_fields, is_valid_json
from lakeferry.functions.text import ColumnOrName
from lakeferry.operators.columns import with_columns_once
from lakeferry.schemas import as_schema
from lakeferry.session import get_settings_by_prefix
from lakeferry.sources import files

STORE_SETTINGS = "spark.lakeferry.store"

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}

_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def scan_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty UTF-8 file as one row, with its modification time in UTC."""
    return _as_documents(spark.read.format("binaryFile").load(path))


def stream_documents(reader: DataStreamReader, path: str) -> DataFrame:
    """Stream files as they arrive, in the same format as `scan_documents`."""
    return _as_documents(reader.format("binaryFile").schema(_BINARY_FILE).load(path))


def scan_json_multiline(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read each valid JSON file as one row with its ``file_name`` and parsed fields.

    If no schema is given, it is inferred with an extra pass over all files.
    """
    if schema is None:
        schema = spark.read.json(path, multiLine=True, mode="DROPMALFORMED").schema
    document = parse_document_fields("body", as_schema(schema))
    parsed = with_columns_once(scan_documents(spark, path), {"document": document})
    valid = parsed.filter(F.col("document").isNotNull() | is_valid_json("body"))
    return valid.select("file_name", "document.*")


def sink_documents(
    documents: DataFrame, path: str, store_options: Mapping[str, str] | None = None
) -> None:
    """Write each ``body``, byte for byte, to a file named after its ``file_name``.

    Spark's writers do not support custom file names, so tasks write through Arrow's file systems.
    Each file is written atomically, and task retries are idempotent. Names are URL-encoded
    to prevent path traversal; `document_name` decodes them.

    Arrow does not read the Hadoop configuration. Pass its options, such as ``region`` or
    ``endpoint_override``, as ``store_options`` or as settings under ``spark.lakeferry.store``.
    """
    spark = documents.sparkSession
    options = {**get_settings_by_prefix(spark, STORE_SETTINGS), **(store_options or {})}
    output_uri = arrow_uri(files.qualified(spark, path), options)

    def write_files(batches):
        import uuid

        from pyarrow.fs import FileSystem

        file_system, output_dir = FileSystem.from_uri(output_uri)
        file_system.create_dir(output_dir)
        for batch in batches:
            for name, body in zip(
                batch["file_name"].to_pylist(), batch["body"], strict=True
            ):
                temp_path = f"{output_dir}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(body.as_buffer())
                file_system.move(temp_path, f"{output_dir}/{name}")
            yield batch.select(["file_name"])

    encoded = documents.select(
        _encode_file_name("file_name").alias("file_name"), "body"
    )
    encoded.mapInArrow(write_files, "file_name string").write.save(
        format="noop", mode="append"
    )
    files.touch(spark, f"{path}/_SUCCESS")


def arrow_uri(hadoop_path: str, options: Mapping[str, str]) -> str:
    """Convert a fully qualified Hadoop path to an Arrow file system URI."""
    scheme, _, path = hadoop_path.partition(":")
    query = f"?{urlencode(options)}" if options and scheme != "file" else ""
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe='/:@')}{query}"


def source_file_name() -> Column:
    """Return the name of the file that each row was read from."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def document_name(encoded_name: ColumnOrName) -> Column:
    """Decode a stored file name to the name originally passed to `sink_documents`."""
    return F.url_decode(encoded_name)


def _as_documents(binary_files: DataFrame) -> DataFrame:
    modified = add_seconds(
        timestamp_ntz_literal("1970-01-01"), F.unix_seconds("modificationTime")
    )
    return binary_files.select(
        source_file_name().alias("file_name"),
        modified.alias("modified_at"),
        F.col("content").cast("string").alias("body"),
    )


def _encode_file_name(column: str) -> Column:
    # Spark's readers skip files whose names start with a dot or an underscore, and infer a
    # compression codec from some extensions.
    encoded = F.regexp_replace(
        F.url_encode(column), r"^\.|\.(?!(json|csv|txt)\z)", "%2E"
    )
    return F.replace(F.regexp_replace(encoded, "^_", "%5F"), F.lit("*"), F.lit("%2A"))
