"""Monthly trip CSV files held as text lines.

Input layout: one row per text line, ``(source_file, line_number, line)``,
with line 1 holding the header. File names follow
``<service>_tripdata_<YYYY>-<MM>-<chunk>.csv``.

Headers change between months (columns move, one appears later), so fields
are bound to columns by the header's names, not by position. Every line is
parsed by Spark's CSV field parser (quotes handled); the header row of each
file is joined back to its records, one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.casts import text_to, unreadable

FILE_PATTERN = r"^([A-Za-z]+)_tripdata_(\d{4})-(\d{2})(?:-(\d+))?\.csv$"


def file_service(name: Column) -> Column:
    return F.regexp_extract(name, FILE_PATTERN, 1)


def file_year(name: Column) -> Column:
    return F.regexp_extract(name, FILE_PATTERN, 2).cast("int")


def file_month(name: Column) -> Column:
    return F.regexp_extract(name, FILE_PATTERN, 3).cast("int")


def file_month_start(name: Column) -> Column:
    """First day of the month named in the file name."""
    return F.make_date(file_year(name), file_month(name), F.lit(1))


def files_of(lines: DataFrame, service: str, months: list[str] | None = None, year: int | None = None) -> DataFrame:
    """Lines of one service's files, optionally only some months ('YYYY-MM') or one year.

    Written as prefix tests on ``source_file`` so they reach the Parquet scan.
    """
    name = F.col("source_file")
    if months:
        cond = None
        for m in months:
            c = name.startswith(f"{service}_tripdata_{m}")
            cond = c if cond is None else (cond | c)
    elif year is not None:
        cond = name.startswith(f"{service}_tripdata_{year}-")
    else:
        cond = name.startswith(f"{service}_tripdata_")
    return lines.filter(cond)


def split_fields(line: Column, width: int) -> Column:
    """One CSV line to an array of ``width`` field texts (NULL for empty or missing fields).

    Quoted fields keep their commas and lose their quotes; fields beyond
    ``width`` are ignored.
    """
    schema = ", ".join(f"f{i} STRING" for i in range(width))
    s = F.from_csv(line, schema, {"mode": "PERMISSIVE"})
    return F.array(*[s[f"f{i}"] for i in range(width)])


# A field after its comma: quoted (a doubled quote stands for one), or all up to the next comma.
QUOTED_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def csv_fields(line: Column) -> Column:
    """One CSV line to an array of all its field texts, however many there are.

    Quotes around a field are removed. An empty field is an empty text.
    """
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(QUOTED_FIELD), F.lit(1))
    bare = F.transform(
        found,
        lambda f: F.when(f.startswith('"'), F.replace(F.regexp_replace(f, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(f),
    )
    return F.when(F.contains(line, F.lit('"')), bare).otherwise(F.split(line, ",", -1))


def header_names(lines: DataFrame) -> DataFrame:
    """``(source_file, header)``: each file's column names in file order.

    Empty names stay as NULL entries so later columns keep their positions.
    """
    headers = lines.filter(F.col("line_number") == 1)
    # Quoted commas make this an upper bound, so no header is ever cut.
    widest = headers.agg(F.max(F.size(F.split("line", ",")))).first()[0]
    return headers.select("source_file", split_fields(F.col("line"), widest or 1).alias("header"))


def header_positions(lines: DataFrame, names: list[str]) -> DataFrame:
    """``(source_file, __pos0, __pos1, ...)``: 1-based position of each name in a file's header, 0 if absent."""
    headers = header_names(lines)
    return headers.select(
        "source_file", *[F.array_position("header", F.lit(n)).cast("int").alias(f"__pos{i}") for i, n in enumerate(names)]
    )


def records_by_header(
    lines: DataFrame,
    columns: list[tuple[str, T.DataType]],
    keep: list[str] | tuple[str, ...] = ("source_file", "line_number"),
) -> DataFrame:
    """Parse record lines, binding each declared column to the field of that name.

    The header side (one row per file) resolves every declared name to a
    position once per file; each record then only indexes its parsed fields. A
    file without a header line fails the query by name. A column absent from a file's header
    is NULL; a short line has NULL in its missing fields. Values are cast
    leniently to the declared types.
    """
    names = [n for n, _ in columns]
    positions = header_positions(lines, names)
    width = positions.agg(F.greatest(*[F.max(f"__pos{i}") for i in range(len(names))], F.lit(1))).first()[0] or 1
    records = lines.filter(F.col("line_number") > 1).select(
        "source_file", "line_number", split_fields(F.col("line"), int(width)).alias("__fields")
    )
    problem = F.raise_error(F.concat(F.lit("no header line in "), F.col("source_file"))).cast("boolean")
    joined = records.join(positions, "source_file", "left").filter(F.when(F.col("__pos0").isNotNull(), True).otherwise(problem))
    out = []
    for i, (name, dtype) in enumerate(columns):
        pos = F.col(f"__pos{i}")
        text = F.when(pos > 0, F.get(F.col("__fields"), pos - 1))
        out.append(text_to(text, dtype).alias(name))
    return joined.select(*[F.col(k) for k in keep], *out)


def checked_records(lines: DataFrame, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Record lines typed by header name, none of them lost or failing.

    Returns ``source_file``, ``line_number``, ``line``, the declared columns
    and ``unreadable``: the names of columns whose value their type can't
    hold (that value is NULL). In a file without a header line nothing can be
    bound, so all its values are NULL.
    """
    headers = lines.filter(F.col("line_number") == 1).select("source_file", csv_fields(F.col("line")).alias("__header"))
    positions = headers.select(
        "source_file", *[F.array_position("__header", F.lit(n)).alias(f"__pos{i}") for i, (n, _) in enumerate(columns)]
    )
    records = lines.filter(F.col("line_number") > 1).withColumn("__fields", csv_fields(F.col("line")))
    joined = records.join(positions, "source_file", "left")
    texts = [F.when(F.col(f"__pos{i}") > 0, F.get("__fields", F.col(f"__pos{i}") - 1)) for i in range(len(columns))]
    bad = [F.when(unreadable(t, dtype), F.lit(name)) for t, (name, dtype) in zip(texts, columns)]
    return joined.select(
        "source_file",
        "line_number",
        "line",
        *[F.when(~unreadable(t, dtype), text_to(t, dtype)).alias(name) for t, (name, dtype) in zip(texts, columns)],
        F.array_compact(F.array(*bad)).alias("unreadable"),
    )


def records_by_position(
    lines: DataFrame,
    columns: list[tuple[str, T.DataType]],
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Parse record lines binding fields to the declared columns by position."""
    records = lines.filter(F.col("line_number") > 1).select(*keep, split_fields(F.col("line"), len(columns)).alias("__fields"))
    out = [text_to(F.get(F.col("__fields"), i), dtype).alias(name) for i, (name, dtype) in enumerate(columns)]
    return records.select(*[F.col(k) for k in keep], *out)
