"""Write the filtered zone, which mirrors the raw zone with one directory per output key.

Spark's commit protocol processes directories sequentially. With one directory per input file, that would take longer
than the filtering, so tasks write the files directly. File names and contents are deterministic and each write is
atomic, which makes retried and speculative tasks idempotent.
"""

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchloom.functions.columns import union_all
from watchloom.operators.groups import map_whole_groups
from watchloom.session import max_group_rows
from watchloom.sources.files import resolve_filesystem, write_file_atomically
from watchloom.sources.store import qualified_path


def output_key(object_key_col: str = "object_key") -> Column:
    """Derive the output key by replacing ``raw/`` with ``filtered/``, falling back to ``filtered/<basename>``."""
    mirrored_key = F.replace(object_key_col, F.lit("raw/"), F.lit("filtered/"))
    fallback_key = F.concat(
        F.lit("filtered/"), F.substring_index(object_key_col, "/", -1)
    )
    return F.when(F.col(object_key_col).contains("raw/"), mirrored_key).otherwise(
        fallback_key
    )


def encode_key_as_path(key: str) -> str:
    """Percent-encode ``key`` as a relative path, preventing path traversal and names that look like temporary files."""
    unsafe_pattern = r"[%:\x00-\x1f]|(?<![^/])(?:[./]|_(?=SUCCESS|temporary))|/\Z"
    return re.sub(unsafe_pattern, lambda match: f"%{ord(match[0]):02X}", key)


def write_filtered(filtered_df: DataFrame, manifest_df: DataFrame, folder: str) -> None:
    """Write the ``line`` of each record in ``filtered_df`` to ``<folder>/<output_key>/<source>-<part>.jsonl``.

    Records are numbered by ``record_no``, and ``manifest_df`` has each raw file's ``kept`` count. Each raw file yields
    one or more parts that sort in input order. ``<source>`` is a hash of its key, as files may share an output key.
    """
    spark = filtered_df.sparkSession
    root = qualified_path(spark, folder)

    def write_parts(pdf: pd.DataFrame) -> pd.DataFrame:
        filesystem, base_path = resolve_filesystem(root)
        pdf = pdf.sort_values("record_no")
        lines = pdf["line"].to_numpy()
        for (source_key, target_key, part), indices in pdf.groupby(
            ["object_key", "output_key", "part"]
        ).indices.items():
            stem = f"{base_path}/{encode_key_as_path(target_key)}/{hashlib.sha256(source_key.encode()).hexdigest()[:24]}"
            write_file_atomically(
                filesystem,
                f"{stem}-{part:05}.jsonl",
                "".join(f"{line}\n" for line in lines[indices] if line).encode(),
            )
            # Truncate stale part files left by a previous run that wrote more parts.
            while (
                lines[indices[-1]] is None
                and filesystem.get_file_info(
                    f"{stem}-{(part := part + 1):05}.jsonl"
                ).is_file
            ):
                write_file_atomically(filesystem, f"{stem}-{part:05}.jsonl", b"")
        return pd.DataFrame()

    # A sentinel row with a null line marks the end of each raw file.
    sentinels_df = manifest_df.selectExpr(
        "object_key", "output_key", "kept + 1 AS record_no"
    )
    part_expr = f"(record_no - 1) div {max_group_rows(spark)} AS part"
    parts_df = union_all([filtered_df, sentinels_df]).selectExpr(
        "object_key", "output_key", part_expr, "record_no", "line"
    )
    map_whole_groups(
        parts_df, ["object_key", "part"], write_parts, "nothing INT"
    ).write.format("noop").save(mode="append")
