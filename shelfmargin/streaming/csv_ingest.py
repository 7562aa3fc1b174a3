"""Watch a folder for a source table's CSV files and ingest each file exactly once."""

from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmargin.operators.combining import union_all
from shelfmargin.schemas import get_delivery_schema
from shelfmargin.session import create_small_df
from shelfmargin.sources.csv_declared import check_header, check_records
from shelfmargin.sources.csv_file import CsvFile, read_header
from shelfmargin.sources.csv_lines import with_split
from shelfmargin.sources.files import has_wildcards, escape_glob
from shelfmargin.sources.store import get_rejects_table_name
from shelfmargin.streaming.feeds import create_file_stream_reader
from shelfmargin.streaming.sinks import StreamTarget


def start_csv_ingest(
    folder: str, source: str, target: StreamTarget, files_per_batch: int = 1000
) -> StreamingQuery:
    """Append valid records to the target table and invalid ones to its rejects table.

    ``source`` names the source table whose schema applies. Column order may vary between files;
    a header with a missing column fails the stream before the batch is written. Files must
    appear atomically, for example by being moved into the folder.
    """
    warehouse = target.warehouse
    schema = get_delivery_schema(source)
    target.prepare(create_small_df(warehouse.spark, [], schema))

    def append_batch(lines_df: DataFrame, batch_id: int) -> None:
        files = _group_files_by_header(lines_df)
        for file in files:
            check_header(file, schema)
        if results := [check_records(file, schema) for file in files]:
            rejected_df = union_all(result.rejected for result in results)
            warehouse.append(
                get_rejects_table_name(target.table), rejected_df, batch_id
            )
            warehouse.append(
                target.table, union_all(result.accepted for result in results), batch_id
            )

    reader = create_file_stream_reader(warehouse.spark, files_per_batch).option(
        "lineSep", "\n"
    )
    return target.start(with_split(reader.text(escape_glob(str(folder)))), append_batch)


def _group_files_by_header(lines_df: DataFrame) -> list[CsvFile]:
    """Group a batch's files (at most ``files_per_batch``) into one CsvFile per distinct header."""
    spark = lines_df.sparkSession
    paths = {
        uri: unquote(uri) for (uri,) in lines_df.select("file").distinct().collect()
    }
    if any(map(has_wildcards, paths.values())):
        # A single name with glob characters, like "sales[1].csv", makes Spark duplicate the batch.
        escaped_paths = [escape_glob(path) for path in paths.values()]
        lines_df = with_split(spark.read.text(escaped_paths, lineSep="\n"))

    uris_by_header = defaultdict(list)
    for uri, path in paths.items():
        uris_by_header[read_header(spark, path)].append(uri)
    return [
        CsvFile.from_lines(
            paths[uris[0]], header, lines_df.filter(F.col("file").isin(uris))
        )
        for header, uris in uris_by_header.items()
    ]
