"""Render the HTML report, with one SVG line chart per station, using Spark expressions.

Markup is aggregated in stages: a line per series, a chart per station, and a page per fixed number
of charts. This bounds the data held in memory at each stage.
"""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    date_add,
    datediff,
    format_number,
    get,
    greatest,
    lit,
    log10,
    regexp_extract,
    rint,
    sequence,
    signum,
    sort_array,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from smogmill.functions.lists import collect_in_order
from smogmill.functions.markup import escape_markup, render_template
from smogmill.operators.ordering import with_row_number
from smogmill.plans.report.series import DropFolder, build_line_captions, utc_today
from smogmill.session import materialize
from smogmill.sources.folders import Folder
from smogmill.sources.tables import read_table

CHARTS_PER_PAGE = 50
STATIONS_PER_LIST = 2_000
INDEX_NAME = "index.html"

# (light theme, dark theme) colours per parameter, shared by all charts. Other parameters are grey
# and labelled at the end of their line.
COLOURS = {
    "pm25": ("#2a78d6", "#3987e5"),
    "pm10": ("#eb6834", "#d95926"),
    "o3": ("#1baf7a", "#199e70"),
    "no2": ("#eda100", "#c98500"),
    "so2": ("#e87ba4", "#d55181"),
    "co": ("#008300", "#008300"),
    "pm1": ("#4a3aa7", "#9085e9"),
    "bc": ("#e34948", "#e66767"),
}

_LEFT, _RIGHT, _TOP, _BOTTOM = 70, 870, 16, 330
_DATE_TICKS = 6

_STYLE = """
:root{color-scheme:light dark}
body{background:light-dark(#fcfcfb,#1a1a19);color:light-dark(#0b0b0b,#fff);
font:14px system-ui,sans-serif;max-width:960px;margin:24px auto;padding:0 16px}
figure{margin:40px 0;--hue:#898781}figcaption{font-weight:600}
text{fill:light-dark(#52514e,#c3c2b7);font-size:12px}
.grid{stroke:light-dark(#e1e0d9,#2c2c2a)}
.series{fill:none;stroke:var(--hue);stroke-width:2;stroke-linecap:round;stroke-linejoin:round}
.series:hover{stroke-width:4}.norm{stroke:var(--hue)}
.key{display:inline-block;width:24px;margin:0 8px 4px 0;border-top:2px solid var(--hue)}
.dashed{border-top-style:dashed}
th,td{padding:2px 20px 2px 0;text-align:left;font-variant-numeric:tabular-nums}
""" + "".join(
    f".{name}{{--hue:light-dark({a},{b})}}" for name, (a, b) in COLOURS.items()
)

_PAGE = (
    '<!DOCTYPE html>\n<html lang="en"><head><meta charset="utf-8"/>'
    "<title>Air quality report {date}</title><style>{style}</style></head><body>"
    "<h1>Daily mean pollution, report of {date}</h1>"
    "{up}\n{content}\n</body></html>"
)
_INDEX_LINK = f'<nav><a href="../../{INDEX_NAME}">All stations</a></nav>'
_LIST_ENTRY = '<p><a href="{link}">Stations {first} to {last}</a></p>'
_STATION_ENTRY = '<p><a href="../../{link}#chart-{place}">{title}</a>: {parameters}</p>'
_CHART_SECTION = '<section id="chart-{place}">{html}</section>'
_CHART = (
    '<figure><figcaption>{title}</figcaption><svg viewBox="0 0 960 380" role="img"'
    ' aria-label="{title}">{axes}<text x="470" y="372" text-anchor="middle">Date</text>'
    '<text transform="translate(14 173) rotate(-90)" text-anchor="middle">'
    "Daily mean (logarithmic scale)</text>{marks}</svg>"
    '<table class="legend"><tr><th>Series</th><th>Days</th><th>Mean</th><th>Highest</th>'
    "<th>Norm</th></tr>{legend}</table></figure>"
)
_SERIES = '<path class="series {hue}" d="{path}"><title>{label}</title></path>'
_END_LABEL = '<text x="{x}" y="{y}" dx="6" dy="4">{name}</text>'
_NORM = (
    '<line class="norm {hue}" stroke-dasharray="6 4" x1="{left}" x2="{right}" y1="{y}" y2="{y}">'
    "<title>{label}</title></line>"
)
_LEGEND_ROW = (
    '<tr class="{hue}"><td><span class="key"></span>{label}</td>'
    "<td>{days}</td><td>{mean}</td><td>{highest}</td><td>{norm}</td></tr>"
)
_NORM_KEY = '<span class="key dashed"></span>{label}: {value}'
_VALUE_TICK = (
    '<line class="grid" x1="{left}" x2="{right}" y1="{y}" y2="{y}"/>'
    '<text x="{left}" y="{y}" dx="-8" dy="4" text-anchor="end">{value}</text>'
)
_DATE_TICK = '<text x="{x}" y="350" text-anchor="middle">{day}</text>'


def build_station_charts(daily: DataFrame) -> DataFrame:
    """Build each station's chart: ``title``, ``parameters``, line and point counts, and ``html``.

    Rows with the same parameter and day are averaged into one point. A day without a finite value
    leaves a gap in the line.
    """
    lines = build_line_captions(daily).join(
        _aggregate_line_points(daily), ["station_id", "parameter"], "left"
    )
    station_window = Window.partitionBy("station_id")
    lines_with_bounds = lines.withColumns(
        {
            "first_day": F.min(get("points", 0)["day"]).over(station_window),
            "last_day": F.max(_last_point()["day"]).over(station_window),
            "top": _decades(
                F.max(greatest("highest", "norm_value", lit(1))).over(station_window)
            ),
            "bottom": -_decades(
                F.max(greatest(-col("lowest"), lit(0))).over(station_window)
            ),
        }
    )

    def concat_in_order(markup: Column) -> Column:
        return array_join(collect_in_order(markup, col("parameter")), "")

    charts = lines_with_bounds.groupBy(
        "station_id", "title", "first_day", "last_day", "top", "bottom"
    ).agg(
        count("parameter").alias("lines"),
        count("norm_value").alias("norm_lines"),
        coalesce(F.sum(array_size("points")), lit(0)).alias("point_count"),
        array_join(sort_array(collect_list("parameter")), ", ").alias("parameters"),
        concat_in_order(_render_marks()).alias("marks"),
        concat_in_order(when(col("parameter").isNotNull(), _render_legend_row())).alias(
            "legend"
        ),
    )
    html = render_template(
        _CHART,
        title=escape_markup(col("title")),
        axes=_render_axes(),
        marks=col("marks"),
        legend=col("legend"),
    )
    count_cols = ["lines", "norm_lines", "point_count"]
    return charts.select(
        "station_id", "title", "parameters", *count_cols, html.alias("html")
    )


def run_chart_report(
    daily: DataFrame,
    drop_folder: DropFolder,
    report_date: datetime.date,
    charts_per_page: int = CHARTS_PER_PAGE,
    stations_per_list: int = STATIONS_PER_LIST,
) -> DataFrame:
    """Publish the charts in station order, and return them with their ``page`` number.

    ``index.html`` links to station lists, which link to the charts. Spark generates the file names
    of pages and lists, so each level builds its links by listing the files of the level below.
    """
    spark = daily.sparkSession
    station_positions = with_row_number(
        daily.select("station_id").distinct(), ["station_id"], "place"
    )
    charts = materialize(
        build_station_charts(daily)
        .join(station_positions, "station_id")
        .withColumn("page", ceil(col("place") / charts_per_page))
    )
    entries = charts.withColumn("list", ceil(col("place") / stations_per_list))
    page_context = {"date": report_date, "style": _STYLE}

    def publish_level(
        df: DataFrame, level: str, item_html: Column, staging: Folder
    ) -> DataFrame:
        """Write one file per value of the column ``level``, and return the ``link`` to each."""
        content = array_join(collect_in_order(item_html, col("place")), "\n")
        literals = {
            name: lit(text)
            for name, text in {**page_context, "up": _INDEX_LINK}.items()
        }
        documents = df.groupBy(level).agg(
            render_template(_PAGE, content=content, **literals).alias("value")
        )
        documents.write.partitionBy(level).text((staging / f"{level}s").path)
        written_files = spark.read.format("binaryFile").load(
            (staging / f"{level}s").path
        )
        partition_value = regexp_extract("path", r"=(\d+)/[^/]+$", 1).cast("bigint")
        return written_files.select(
            partition_value.alias(level), substring_index("path", "/", -3).alias("link")
        )

    def write_report(staging: Folder) -> None:
        position, link = col("place"), col("link")
        chart = render_template(_CHART_SECTION, place=position, html=col("html"))
        pages = publish_level(charts, "page", chart, staging)
        escaped_fields = {
            name: escape_markup(col(name)) for name in ("title", "parameters")
        }
        entry = render_template(
            _STATION_ENTRY, link=link, place=position, **escaped_fields
        )
        lists = publish_level(entries.join(pages, "page"), "list", entry, staging)
        id_bounds = {
            "first": escape_markup(F.min("station_id")),
            "last": escape_markup(F.max("station_id")),
        }
        entries_by_list = entries.join(lists, "list").groupBy("list", link)
        # Only one row per list is collected to the driver.
        index_rows = sorted(
            entries_by_list.agg(
                render_template(_LIST_ENTRY, link=link, **id_bounds)
            ).collect()
        )
        content = "\n".join(item_html for _, _, item_html in index_rows)
        staging.write_text(
            INDEX_NAME, _PAGE.format(up="", content=content, **page_context)
        )

    drop_folder.part(report_date, "charts").publish(write_report)
    return charts.drop("place")


def _aggregate_line_points(daily: DataFrame) -> DataFrame:
    value = col("value")
    return (
        daily.filter(col("parameter").isNotNull() & (F.abs("avg_value") < math.inf))
        .groupBy("station_id", "parameter", "day")
        .agg(avg("avg_value").alias("value"))
        .groupBy("station_id", "parameter")
        .agg(
            sort_array(collect_list(struct("day", value))).alias("points"),
            F.min(value).alias("lowest"),
            avg(value).alias("mean"),
            F.max(value).alias("highest"),
        )
    )


def _last_point() -> Column:
    return try_element_at("points", lit(-1))


def _decades(magnitude: Column) -> Column:
    """Return the number of powers of ten an axis needs to cover ``magnitude``."""
    return ceil(log10(1 + magnitude))


def _scale_x(day: Column) -> Column:
    span_days = greatest(datediff("last_day", "first_day"), lit(1))
    return _round_to_tenths(
        _LEFT + datediff(day, "first_day") / span_days * (_RIGHT - _LEFT)
    )


def _scale_y(value: Column) -> Column:
    """Map a value to y on a symmetric log scale, to fit both zeros and guidelines from 5 to 4000."""
    height = signum(value) * log10(1 + F.abs(value)) - col("bottom")
    return _round_to_tenths(
        _BOTTOM - height / (col("top") - col("bottom")) * (_BOTTOM - _TOP)
    )


def _round_to_tenths(number: Column) -> Column:
    return rint(number * 10) / 10


def _colour_class() -> Column:
    return when(col("parameter").isin(*COLOURS), col("parameter")).otherwise("other")


def _render_marks() -> Column:
    def render_segment(point: Column, index: Column) -> Column:
        coords = concat_ws(" ", _scale_x(point["day"]), _scale_y(point["value"]))
        is_next_day = datediff(point["day"], get("points", index - 1)["day"]) == 1
        # A zero-length segment renders as a dot, which keeps an isolated point visible.
        return when(is_next_day, render_template("L{at}", at=coords)).otherwise(
            render_template("M{at}h0", at=coords)
        )

    path = array_join(transform("points", render_segment), "")
    end_point = _last_point()
    parameter = escape_markup(col("parameter"))
    end_label = render_template(
        _END_LABEL,
        x=_scale_x(end_point["day"]),
        y=_scale_y(end_point["value"]),
        name=parameter,
    )
    guideline_y = _scale_y(col("norm_value"))
    guideline_label = col("norm_label")
    return concat_ws(
        "",
        render_template(
            _NORM,
            hue=_colour_class(),
            left=_LEFT,
            right=_RIGHT,
            y=guideline_y,
            label=guideline_label,
        ),
        render_template(
            _SERIES, hue=_colour_class(), path=path, label=escape_markup(col("label"))
        ),
        when(_colour_class() == "other", end_label),
    )


def _render_legend_row() -> Column:
    def fill_null_with_dash(text: Column) -> Column:
        return coalesce(text, lit("–"))

    guideline_html = render_template(
        _NORM_KEY, label=col("norm_label"), value=format_number("norm_value", 0)
    )
    return render_template(
        _LEGEND_ROW,
        hue=_colour_class(),
        label=escape_markup(col("label")),
        days=coalesce(array_size("points"), lit(0)),
        mean=fill_null_with_dash(format_number("mean", 1)),
        highest=fill_null_with_dash(format_number("highest", 1)),
        norm=fill_null_with_dash(guideline_html),
    )


def _render_axes() -> Column:
    def render_value_tick(decade: Column) -> Column:
        value = signum(decade) * F.pow(10, F.abs(decade))
        text = format_number(value, 0)
        return render_template(
            _VALUE_TICK, left=_LEFT, right=_RIGHT, y=_scale_y(value), value=text
        )

    def get_tick_day(tick_index: Column) -> Column:
        offset = datediff("last_day", "first_day") * tick_index / (_DATE_TICKS - 1)
        return date_add("first_day", offset.cast("int"))

    tick_days = array_distinct(transform(lit(list(range(_DATE_TICKS))), get_tick_day))
    return concat_ws(
        "",
        transform(sequence("bottom", "top"), render_value_tick),
        transform(
            tick_days, lambda day: render_template(_DATE_TICK, x=_scale_x(day), day=day)
        ),
    )


def station_chart_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the report as HTML pages with one chart per station, plus a station index.

    Returns one row per chart, with its ``title``, ``parameters``, counts of series lines, guideline
    lines and points, ``html`` and ``page`` number.
    """
    daily = read_table(spark, data_dir, "daily_averages")
    return run_chart_report(daily, DropFolder.for_one_run(spark), utc_today())
