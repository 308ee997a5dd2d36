"""Read raw JSON, JSON Lines and CSV files as schemaless records.

A file's format is detected from its content, never from its name or size. Both readers return one row per record:
``object_key``, ``position`` (sorts in file order), ``file_format``, the ``record`` and its original ``text``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchloom.functions import delimited
from watchloom.functions.columns import evaluate_once, is_true, union_all
from watchloom.functions.records import parse_json_object
from watchloom.functions.text import decode_dropping_invalid
from watchloom.operators.groups import Groups, MergeableAggregate
from watchloom.operators.joins import broadcast_if_small, join_skewed
from watchloom.session import configure, materialize, shuffle_partitions, spread
from watchloom.sources import files
from watchloom.sources.store import qualified_path

# Files up to this size are parsed by a single task without a shuffle. Larger files are split across tasks.
WHOLE_FILE_BYTES = 8 * 2**20


def detect_format(text: Column) -> Column:
    """Return ``json`` for a single line starting with a brace, ``jsonl`` if more lines follow, or else ``csv``."""
    brace_pattern = r"(?U)\A\s*+\{"
    return (
        F.when(text.rlike(brace_pattern + r"[^\n]*+\n\s*+\S"), "jsonl")
        .when(text.rlike(brace_pattern), "json")
        .otherwise("csv")
    )


def parse_object_records(
    objects_df: DataFrame,
    input_format: str = "auto",
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Parse records from a DataFrame with one ``(object_key, body)`` row per file."""
    is_small = F.length("body") <= whole_file_bytes
    small_df = _split_files_into_records(
        spread(objects_df.filter(is_small), "object_key"), input_format
    )
    large_df = _split_files_into_records(objects_df.filter(~is_small), input_format)
    repartitioned_df = large_df.repartition(
        shuffle_partitions(objects_df.sparkSession), "object_key", "position"
    )
    return _parse_records(small_df.unionByName(repartitioned_df))


class LandingFolder:
    """A directory of raw files. Each file's object key is its relative path, percent-decoded if ``encoded_names``."""

    def __init__(
        self, spark: SparkSession, folder: str, encoded_names: bool = False
    ) -> None:
        self.spark = configure(spark)
        self.folder = qualified_path(spark, folder)
        decoded_path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
        self._key = (decoded_path if encoded_names else F.col("path")).alias(
            "object_key"
        )

    def objects(self) -> DataFrame:
        """Return ``(object_key, path, size)`` for the files currently in the directory, including empty ones."""
        return files.list_files(self.spark, self.folder).select(
            self._key, "path", "size"
        )

    def records(
        self,
        objects_df: DataFrame,
        input_format: str = "auto",
        whole_file_bytes: int = WHOLE_FILE_BYTES,
    ) -> DataFrame:
        """Parse files from :meth:`objects`. With ``input_format="json"``, each is one record that may span lines."""
        is_small = (
            F.lit(True) if input_format == "json" else F.col("size") <= whole_file_bytes
        )
        bodies_df = files.read_whole_files(
            objects_df.filter(is_small), self.folder
        ).select(self._key, "body")
        raw_records_df = _split_files_into_records(bodies_df, input_format)
        if not (large_files_df := objects_df.filter(~is_small)).isEmpty():
            lines_df = files.read_lines(
                large_files_df, self.folder, whole_file_bytes
            ).select(
                self._key,
                F.array("position").alias("position"),
                decode_dropping_invalid("line").alias("text"),
            )
            raw_records_df = union_all(
                [raw_records_df, _convert_lines_to_records(lines_df, input_format)]
            )
        return _parse_records(raw_records_df)


def build_json_line() -> Column:
    """Serialize a record with all its fields as one JSON line. JSON input reuses its original text."""
    original_json = F.trim(F.translate("text", "\r\n", "  "))
    return F.when(F.col("file_format") == "csv", F.to_json("record")).otherwise(
        original_json
    )


def _split_files_into_records(objects_df: DataFrame, input_format: str) -> DataFrame:
    """Split whole files into unparsed records, attaching the file's ``header`` to each CSV row."""
    content = F.col("_content")
    is_csv = F.col("file_format") == "csv"
    json_records = (
        F.array(content) if input_format == "json" else F.split(content, "\n")
    )
    return (
        objects_df.select(
            "object_key", decode_dropping_invalid("body").alias("_content")
        )
        .withColumn(
            "file_format",
            detect_format(content) if input_format == "auto" else F.lit(input_format),
        )
        .withColumn(
            "_texts",
            evaluate_once(
                F.when(is_csv, delimited.split_rows(content)).otherwise(json_records)
            ),
        )
        .withColumn("header", F.when(is_csv, delimited.split_cells(F.get("_texts", 0))))
        .select(
            "object_key",
            "file_format",
            "header",
            F.posexplode("_texts").alias("position", "text"),
        )
        .filter(~is_csv | (F.col("position") > 0))
        .withColumn("position", F.expr("array(bigint(position))"))
    )


def _convert_lines_to_records(lines_df: DataFrame, input_format: str) -> DataFrame:
    """Like :func:`_split_files_into_records`, for large files read in parallel as lines. JSON lines are not shuffled."""
    non_blank_position = F.when(F.col("text").rlike(r"(?U)\S"), F.col("position"))
    is_csv = F.min_by(detect_format(F.col("text")) == "csv", non_blank_position)
    detected_format = F.when(
        is_true(~is_csv),
        F.when(F.count(non_blank_position) > 1, "jsonl").otherwise("json"),
    ).otherwise("csv")
    file_format = detected_format if input_format == "auto" else F.lit(input_format)
    formats_df = broadcast_if_small(
        lines_df.groupBy("object_key").agg(file_format.alias("file_format"))
    )
    csv_files_df = formats_df.filter("file_format = 'csv'")
    json_records_df = join_skewed(
        lines_df, formats_df.filter("file_format != 'csv'"), ["object_key"]
    )
    if csv_files_df.isEmpty():
        return json_records_df
    csv_rows_df = materialize(
        _merge_multiline_csv_rows(
            join_skewed(lines_df, csv_files_df, ["object_key"], "left_semi")
        )
    )
    headers_df = csv_rows_df.groupBy("object_key").agg(
        F.min("position").alias("_header_position"),
        delimited.split_cells(F.min_by("text", "position")).alias("header"),
        F.lit("csv").alias("file_format"),
    )
    csv_records_df = join_skewed(
        csv_rows_df, broadcast_if_small(headers_df), ["object_key"]
    ).filter("position > _header_position")
    return union_all([json_records_df, csv_records_df.drop("_header_position")])


def _merge_multiline_csv_rows(lines_df: DataFrame) -> DataFrame:
    """Reassemble CSV rows that contain quoted line breaks, without scanning a file sequentially in one task.

    Each line either resets the quote state (open or closed) to a known value, preserves it, or toggles it. The state
    after a line is therefore the state at the last reset, inverted once for every toggling line since.
    """
    open_if_unquoted, open_if_quoted = (
        delimited.ends_in_quotes(F.col("text"), starts_quoted)
        for starts_quoted in (False, True)
    )
    reset_state = F.struct(
        "position", (F.col("_flips") + open_if_unquoted.cast("int")).alias("parity")
    )
    row_end_flag = (F.col("_flips") + F.coalesce("_settled.parity", F.lit(0)) + 1) % 2
    sorted_lines = F.sort_array(F.collect_list(F.struct("position", "text")))["text"]
    return (
        Groups.of(lines_df, ["object_key"])
        .running(
            ["position"],
            _flips=MergeableAggregate(
                "sum", (open_if_unquoted & ~open_if_quoted).cast("int")
            ),
        )
        .running(
            ["position"],
            _settled=MergeableAggregate(
                "max", F.when(open_if_unquoted == open_if_quoted, reset_state)
            ),
        )
        .running(["position"], _closed=MergeableAggregate("sum", row_end_flag))
        .rows()
        .groupBy("object_key", (F.col("_closed") - row_end_flag).alias("_row"))
        .agg(F.array_join(sorted_lines, "\n").alias("text"))
        .select(
            "object_key",
            "_row",
            F.posexplode(delimited.split_rows(F.col("text"))).alias("_part", "text"),
        )
        .selectExpr("object_key", "array(_row, _part) AS position", "text")
    )


def _parse_records(raw_records_df: DataFrame) -> DataFrame:
    is_csv = F.col("file_format") == "csv"
    text = F.col("text")
    record = F.when(
        is_csv, delimited.cells_to_record(F.col("header"), F.col("_cells"))
    ).otherwise(parse_json_object(text))
    return (
        raw_records_df.withColumn("_cells", F.when(is_csv, delimited.split_cells(text)))
        .select(
            "object_key",
            "position",
            "file_format",
            "text",
            evaluate_once(record).alias("record"),
        )
        .filter("record IS NOT NULL")
    )
