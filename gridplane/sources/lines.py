"""Readers for comma-separated coordinate files.

Raw files are handled as tables of lines (``file_name, line_no, line``), which
is how they are stored in Parquet and what ``read_text_lines`` builds from
plain text files. Each parser splits a line on commas, trims every field of
white space (carriage returns included) and checks it against its layout. A
line that fails is not an error: it goes to a quarantine table together with
its file name, line number and the reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridplane.functions.numbers import field, fields, parse_double, parse_integral

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


@dataclass(frozen=True)
class Layout:
    """Field layout of one kind of coordinate file."""

    key: str | None  # None, "integral" or "text"
    numbers: tuple[str, ...]
    rectangle: bool

    @property
    def n_fields(self) -> int:
        return len(self.numbers) + (1 if self.key else 0)


LAYOUTS = {
    "xy": Layout(None, ("x", "y"), False),
    "ixy": Layout("integral", ("x", "y"), False),
    "rect": Layout(None, ("x1", "y1", "x2", "y2"), True),
    "irect": Layout("integral", ("x1", "y1", "x2", "y2"), True),
    "window": Layout("text", ("x1", "y1", "x2", "y2"), True),
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of raw lines with its explicit schema."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain text files into ``file_name, line_no, line`` rows.

    Large files are split over tasks. Spark numbers the lines within each block of a
    file, and the line counts of the blocks before it give the rest. Lines end at
    ``\\n``; a carriage return stays in the line (the parsers trim it).
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_n"), F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_name", "_block").agg(F.min("_n").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    return raw.join(starts, ["file_name", "_block"]).select(
        "file_name", (F.col("_n") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "line"
    )


def _checked(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add parsed fields and a ``reason`` column (null for an accepted line).

    Each step has columns of its own, so that a line is split once and a field parsed once.
    """
    texts = [f"_f{i}" for i in range(layout.n_fields)]
    split = lines.withColumn("_parts", fields(F.col("line")))
    split = split.select(
        "file_name", "line_no", "line", F.size("_parts").alias("_n"), *[field(F.col("_parts"), i).alias(t) for i, t in enumerate(texts)])
    offset = 1 if layout.key else 0
    cols: dict[str, Column] = {}
    checks: list[tuple[Column, str]] = [(F.col("_n") < layout.n_fields, "too few fields")]
    if layout.key == "integral":
        cols["id"] = parse_integral(F.col(texts[0]))
        checks.append((F.col("id").isNull(), "id is not an integral 64-bit number"))
    elif layout.key == "text":
        cols["window_id"] = F.col(texts[0])
        checks.append((F.coalesce(F.length("window_id") == 0, F.lit(True)), "empty id"))
    for name, text in zip(layout.numbers, texts[offset:]):
        cols[name] = parse_double(F.col(text))
        checks.append((F.col(name).isNull(), f"{name} is not a finite number"))
    reason = F.lit(None).cast("string")
    for failed, text in reversed(checks):
        reason = F.when(failed, F.lit(text)).otherwise(reason)
    parsed = split.select("file_name", "line_no", "line", "_n", *[c.alias(n) for n, c in cols.items()])
    # Filters on a generated column stay behind it. Otherwise they would parse each line again.
    return parsed.select("file_name", "line_no", "line", *cols, F.explode_outer(F.array(reason)).alias("reason"))


def _shaped(checked: DataFrame, layout: Layout) -> DataFrame:
    key = {"integral": ["id"], "text": ["window_id"], None: []}[layout.key]
    if layout.rectangle:
        x1, y1, x2, y2 = (F.col(c) for c in layout.numbers)
        coords = [
            F.least(x1, x2).alias("xmin"),
            F.least(y1, y2).alias("ymin"),
            F.greatest(x1, x2).alias("xmax"),
            F.greatest(y1, y2).alias("ymax"),
        ]
    else:
        coords = [F.col("x"), F.col("y")]
    return checked.select("file_name", "line_no", *key, *coords)


def parse_lines(lines: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Split raw lines of layout ``kind`` into (accepted rows, quarantined lines).

    Kinds: ``xy`` gives ``x, y``; ``ixy`` gives ``id, x, y``; ``rect`` gives
    ``xmin, ymin, xmax, ymax``; ``irect`` adds ``id``; ``window`` adds a text
    ``window_id``. Every row keeps ``file_name`` and ``line_no``.
    """
    layout = LAYOUTS[kind]
    checked = _checked(lines, layout)
    good = _shaped(checked.filter(F.col("reason").isNull()), layout)
    bad = checked.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return good, bad


def accepted(lines: DataFrame, kind: str) -> DataFrame:
    """Only the accepted rows of ``parse_lines``."""
    return parse_lines(lines, kind)[0]


def line_counts(lines: DataFrame, kind: str, source: str) -> DataFrame:
    """Per file: all lines, accepted lines and rejected lines."""
    checked = _checked(lines, LAYOUTS[kind])
    ok = F.col("reason").isNull().cast("long")
    return (
        checked.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(ok).alias("accepted"))
        .select(
            F.lit(source).alias("source"),
            "file_name",
            "lines",
            "accepted",
            (F.col("lines") - F.col("accepted")).alias("rejected"),
        )
    )


def first_valid_window(lines: DataFrame) -> DataFrame:
    """Per file, the rectangle on its first accepted line (least ``line_no``).

    Files without an accepted line give no row.
    """
    rects = accepted(lines, "rect")
    first = rects.groupBy("file_name").agg(
        F.min_by(F.struct("line_no", "xmin", "ymin", "xmax", "ymax"), F.col("line_no")).alias("w")
    )
    return first.select("file_name", "w.line_no", "w.xmin", "w.ymin", "w.xmax", "w.ymax")
