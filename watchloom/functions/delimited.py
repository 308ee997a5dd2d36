"""CSV parsing with standard quoting, per-file headers and per-cell type inference.

``spark.read.csv`` applies one header to all files in a scan and one type to a whole column, so landing folders with
mixed schemas are parsed with regular expressions instead. All quantifiers are possessive, so matching takes linear
time and stack usage does not grow with cell length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_IN_QUOTES = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_IN_QUOTES}"?)?+[^,\r\n]*+'
_ENDS_IN_QUOTES = rf'(?:{_CELL}[,\r])*+"{_IN_QUOTES}\z'


def split_rows(text: Column) -> Column:
    """Split CSV text into non-empty rows. A line break inside quotes does not end a row."""
    return F.regexp_extract_all(text, F.lit(rf"(?=[^\r\n]){_CELL}(?:,{_CELL})*+"), 0)


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether a quoted cell is still open at the end of a physical line."""
    return (F.concat(F.lit('"'), line) if starts_in_quotes else line).rlike(
        rf"\A{_ENDS_IN_QUOTES}"
    )


def split_cells(row: Column) -> Column:
    """Split a CSV row into cells and unquote them."""

    def unquote(cell: Column) -> Column:
        pattern = rf'(?s)\A"({_IN_QUOTES})"?(.*)'
        unescaped = F.replace(
            F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"')
        )
        return F.when(
            cell.startswith('"'),
            F.concat(unescaped, F.regexp_extract(cell, pattern, 2)),
        ).otherwise(cell)

    raw_cells = F.regexp_extract_all(F.concat(F.lit(","), row), F.lit(f",({_CELL})"), 1)
    return F.when(row.contains('"'), F.transform(raw_cells, unquote)).otherwise(
        F.split(row, ",")
    )


def parse_cell(cell: Column) -> Column:
    """Parse a cell into a variant: an integer if it is all digits, null if it is missing, otherwise a string."""
    return (
        F.when(cell.isNull(), F.parse_json(F.lit("null")))
        .when(
            cell.rlike(r"\A[0-9]+\z"),
            F.try_parse_json(F.regexp_replace(cell, r"\A0+(?=.)", "")),
        )
        .otherwise(cell.cast("variant"))
    )


def cells_to_record(header: Column, cells: Column) -> Column:
    """Build a record from a row, or return null if it has extra cells. Duplicate column names keep the last value."""
    entries = F.zip_with(
        header,
        cells,
        lambda name, cell: F.struct(name.alias("name"), parse_cell(cell).alias("cell")),
    )
    deduplicated_entries = F.filter(
        entries,
        lambda entry, index: F.array_position(F.reverse(header), entry["name"])
        == F.size(header) - index,
    )
    return F.when(
        F.size(cells) <= F.size(header), F.map_from_entries(deduplicated_entries)
    )
