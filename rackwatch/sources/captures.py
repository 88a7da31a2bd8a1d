"""Read the JSON Lines capture files that producers write locally, as rows of `file_name` and `content`."""

from pyspark.sql import DataFrame

from rackwatch.storage import Folder


def stream_capture_files(folder: Folder) -> DataFrame:
    """Stream each file added to the folder once. Files are read whole so that their lines can be numbered."""
    files_df = folder.spark.readStream.schema("value string").text(
        folder.pattern, wholetext=True
    )
    return files_df.selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "value AS content",
    )


def unpack_capture_files(archive_df: DataFrame, folder: Folder) -> DataFrame:
    """Extract new capture files from a streaming archive into `folder`, and stream them from there.

    Spark picks its own output file names, and no file system accepts every name, so the original name is stored
    in a hex-encoded header line. The header and the trailing newline that Spark adds are stripped on read.
    """
    spark = folder.spark
    files_folder = folder / "files"
    with_header_df = archive_df.selectExpr(r"concat(hex(file_name), '\n', content)")
    writer = with_header_df.repartition(
        spark.sparkContext.defaultParallelism
    ).writeStream.trigger(availableNow=True)
    checkpoint = (folder / "checkpoint").path
    writer.start(
        files_folder.path,
        format="text",
        maxRecordsPerFile=1,
        checkpointLocation=checkpoint,
    ).awaitTermination()
    unpacked_df = spark.readStream.schema("value string").text(
        files_folder.pattern, wholetext=True
    )
    parts_df = unpacked_df.selectExpr(
        r"split(left(value, length(value) - 1), '\n', 2) AS parts"
    )
    return parts_df.selectExpr(
        "string(unhex(parts[0])) AS file_name", "parts[1] AS content"
    )
